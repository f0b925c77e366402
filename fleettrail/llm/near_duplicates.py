"""Near-duplicate document detection over word shingles, using MinHash and an LSH forest.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each representative is compared with its nearest neighbour in the forest, and with the most central document of its
   largest branch. Two comparisons per document connect nearly all of a group, regardless of its size.
3. In sparse branches, all remaining neighbours are compared, unless they are already connected.
4. Neighbours do not cover every pair in a dense (``crowded``) branch. If one still contains several groups, an exact
   search (:mod:`fleettrail.llm.crowds`) finds the links between them, so descending deep into a tree loses no links.

Every candidate pair is verified against the full shingle sets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettrail.llm.crowds import find_cross_group_links
from fleettrail.llm.expressions import unique_column_name
from fleettrail.llm.forest import LSHForest, minhash
from fleettrail.llm.shingles import JaccardSimilarity
from fleettrail.llm.words import iter_utf8_texts
from fleettrail.operators.graphs import connected_components
from fleettrail.operators.spreading import lookup, repartition_small_input
from fleettrail.session import checkpoint

_MAX_BROADCAST_IDS = 2_000_000


def find_duplicate_groups(
    documents: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    forest: LSHForest = LSHForest(),
) -> DataFrame:
    """Group near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the connected component, and that document is marked as ``kept``. Null and
    empty texts form singleton groups, as do rows with a null id, which are kept. Duplicate rows are preserved. If
    different texts share an id, the links of each apply to that id. Long texts are not truncated. Other columns are
    ignored, and empty input returns no rows.
    """
    signatures = checkpoint(_compute_signatures(documents, similarity, forest))
    valid_signatures = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    representatives = valid_signatures.groupBy(
        "digest_high", "digest_low", "n_shingles"
    ).agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        F.first("signature").alias("signature"),
    )
    representatives = checkpoint(representatives)
    leaves = checkpoint(forest.leaves(representatives))
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    texts = checkpoint(
        _filter_by_ids(texts, leaves.select("doc_id").distinct(), "left_semi")
    )

    groups = connected_components(
        _verify_pairs(
            _find_top_candidate_pairs(leaves, representatives), texts, similarity
        )
    )
    grouped_leaves = checkpoint(_with_group(leaves, "doc_id", groups, "group"))
    sparse_pairs = _find_cross_group_neighbours(
        grouped_leaves.filter("NOT crowded"), groups
    )
    dense_pairs = find_cross_group_links(
        grouped_leaves.filter("crowded"), representatives, texts, similarity
    )
    cross_group_links = _verify_pairs(
        sparse_pairs.unionByName(dense_pairs), texts, similarity
    )
    cross_group_links = _with_group(
        _with_group(cross_group_links, "a", groups, "a"), "b", groups, "b"
    )
    merged_groups = connected_components(cross_group_links)

    canonical_ids = representatives.filter("copies > 1").selectExpr(
        "digest_high", "digest_low", "doc_id AS first_copy"
    )
    members = lookup(
        signatures.drop("signature"), canonical_ids, ["digest_high", "digest_low"]
    )
    members = members.selectExpr(
        "doc_id",
        "n_shingles",
        "if(first_copy < doc_id, first_copy, doc_id) AS component_id",
    )
    for components in (groups, merged_groups):
        members = _with_group(members, "component_id", components, "component_id")
    return members.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def deduplicate(
    documents: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    forest: LSHForest = LSHForest(),
) -> DataFrame:
    """Return the documents that :func:`find_duplicate_groups` marks as kept, with all their columns.

    Rows with the same id and text are deduplicated. Rows with a null id are always retained.
    """
    by_doc_id = find_duplicate_groups(documents, similarity, forest).groupBy("doc_id")
    id_summary = by_doc_id.agg(
        F.max("kept").alias("kept"), F.count("doc_id").alias("rows")
    )
    duplicate_ids = checkpoint(id_summary.filter("NOT kept OR rows > 1"))
    unaffected_docs = _filter_by_ids(documents, duplicate_ids, "left_anti")
    if duplicate_ids.filter("kept").isEmpty():
        return unaffected_docs
    return unaffected_docs.union(
        _filter_by_ids(
            documents, duplicate_ids.filter("kept"), "left_semi"
        ).dropDuplicates(["doc_id", "text"])
    )


def _compute_signatures(
    documents: DataFrame, similarity: JaccardSimilarity, forest: LSHForest
) -> DataFrame:
    """Compute the size, 128-bit digest and MinHash signature of each document's shingle set."""
    permutations = forest.permutations()

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for shingles in map(similarity.hashed_set, iter_utf8_texts(batch["text"])):
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                signatures.append(minhash(shingles, permutations))
            digest_halves = np.frombuffer(b"".join(digests), np.int64)
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(sizes, pa.int64()),
            }
            columns |= {
                "digest_high": digest_halves[0::2],
                "digest_low": digest_halves[1::2],
            }
            yield pa.record_batch(
                {**columns, "signature": pa.array(signatures, pa.binary())}
            )

    schema = "doc_id bigint, n_shingles bigint, digest_high bigint, digest_low bigint, signature binary"
    return repartition_small_input(
        documents.select(F.col("doc_id").cast("bigint"), "text")
    ).mapInArrow(hash_batches, schema)


def _find_top_candidate_pairs(
    leaves: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Pair each document with its nearest neighbour by total common prefix length and its largest dense branch's centre."""
    both_directions = "inline(array(struct(doc_id AS a, other.doc_id AS b), struct(other.doc_id AS a, doc_id AS b)))"
    neighbour_pairs = leaves.selectExpr(
        "doc_id", "explode(neighbours) AS other"
    ).selectExpr(both_directions, "other.prefix")
    pair_scores = neighbour_pairs.groupBy("a", "b").agg(
        F.sum("prefix").alias("closeness")
    )
    nearest = pair_scores.groupBy("a").agg(
        F.max_by("b", F.struct("closeness", "b")).alias("b")
    )

    # The source text of a cluster of near-duplicates falls in the cluster's largest branch in every tree.
    dense_leaves = leaves.filter("crowded").select("doc_id", "branch", "branch_size")
    centrality = dense_leaves.groupBy("doc_id").agg(
        F.sum("branch_size").alias("centrality"),
        F.max_by("branch", F.struct("branch_size", "branch")).alias("home"),
    )
    centrality = centrality.join(representatives.select("doc_id", "copies"), "doc_id")
    centre = F.max_by("doc_id", F.struct("centrality", "copies", "doc_id"))
    centres = centrality.groupBy("home").agg(centre.alias("b"))
    return nearest.unionByName(
        lookup(centrality, centres, ["home"]).selectExpr("doc_id AS a", "b")
    )


def _find_cross_group_neighbours(
    grouped_leaves: DataFrame, groups: DataFrame
) -> DataFrame:
    pairs = grouped_leaves.selectExpr(
        "doc_id AS a", "group", "explode(neighbours.doc_id) AS b"
    )
    return (
        _with_group(pairs, "b", groups, "other_group")
        .filter("group <> other_group")
        .select("a", "b")
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the candidate pairs ``(a, b)`` whose texts meet the similarity threshold."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_similar = list(
                map(
                    similarity.links,
                    iter_utf8_texts(batch["a_text"]),
                    iter_utf8_texts(batch["b_text"]),
                )
            )
            yield batch.select(["a", "b"]).filter(pa.array(is_similar, pa.bool_()))

    pairs = (
        pairs.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    for side in ("a", "b"):
        pairs = lookup(pairs, texts.toDF(side, f"{side}_text"), [side], "inner")
    return pairs.mapInArrow(verify_batches, "a bigint, b bigint")


def _with_group(
    df: DataFrame, id_col: str, components: DataFrame, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the component root of the document in ``id_col``, defaulting to the document's own id."""
    joined = lookup(df, components.selectExpr(f"node AS {id_col}", "root"), [id_col])
    return joined.withColumn(output_col, F.coalesce("root", id_col)).drop("root")


def _filter_by_ids(documents: DataFrame, filter_df: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on ``doc_id``. Small id sets are broadcast to avoid shuffling the texts."""
    join_key = unique_column_name(documents, "chosen_id")
    ids = checkpoint(filter_df.select(F.col("doc_id").alias(join_key)))
    ids = F.broadcast(ids) if ids.count() <= _MAX_BROADCAST_IDS else ids
    return documents.join(ids, F.col("doc_id") == F.col(join_key), how)
