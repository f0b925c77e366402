"""Exact similarity join between groups that share an oversized branch of an LSH forest.

Documents outside their branch's largest group (``is_stray``) are used as *probes*, since every cross-group link
includes at least one. All documents in these branches are partitioned into blocks of bounded size. A prefix filter
finds each probe's candidate blocks (usually none), and a task then compares the probe against a whole block at once.
Only matching pairs are materialised.

For pages generated from one template, nearly all documents are probes and no shingle is rare, so the filter prunes
nothing. Block size then scales with the branch, as in the theta-join of Okcan and Riedewald (2011), which keeps each
text's replication factor roughly constant until blocks reach ``MAX_BLOCK_SHINGLES``. Overlap counting remains quadratic
so that no link is missed, but it runs as a matrix multiplication.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleettrail.llm.shingles import JaccardSimilarity
from fleettrail.llm.words import iter_utf8_texts
from fleettrail.operators.spreading import lookup
from fleettrail.session import checkpoint

BLOCK_SHINGLES = 100_000
MAX_BLOCK_SHINGLES = 4_000_000

# A shingle is common if at least 1 in N of a block's documents contain it, capping the matrix at N cells per shingle.
_COMMON_ONE_IN = 8
_PROBE_BATCH_SIZE = 128


def find_cross_group_links(
    branch_docs: DataFrame,
    sizes: DataFrame,
    texts: DataFrame,
    similarity: JaccardSimilarity,
) -> DataFrame:
    """Return a pair ``(a, b)`` for each probe and each other group it matches, based on hashed shingles.

    All inputs have ``doc_id``, plus ``(branch, group)``, ``n_shingles`` and ``text`` respectively.
    """
    members = checkpoint(_assign_blocks(branch_docs, sizes))
    postings = checkpoint(_build_postings(texts.join(members, "doc_id"), similarity))
    candidates = checkpoint(_find_candidate_blocks(postings, similarity.percent))

    # Salt each block's probes into buckets (``shift``) sized to its capacity, and replicate the block to every bucket.
    block_loads = candidates.select("block", "size").unionByName(
        members.select("block", "capacity"), allowMissingColumns=True
    )
    block_loads = (
        block_loads.groupBy("block")
        .agg(F.ceil(F.sum("size") / F.max("capacity")).alias("shifts"))
        .filter("shifts > 0")
    )
    salt_expr = "pmod(hash(doc_id), shifts) AS shift"
    all_salts_expr = "explode(sequence(0L, shifts - 1)) AS shift"
    probes = lookup(candidates, block_loads, ["block"]).selectExpr(
        "block", salt_expr, "doc_id", "group", "true AS visits"
    )
    block_docs = lookup(members, block_loads, ["block"], "inner").selectExpr(
        "block", all_salts_expr, "doc_id", "group", "false"
    )
    buckets = lookup(probes.union(block_docs), texts, ["doc_id"], "inner").groupBy(
        "block", "shift"
    )

    def search_bucket(bucket: pa.Table) -> pa.Table:
        return _search_block(
            bucket.filter(pc.field("visits")),
            bucket.filter(~pc.field("visits")),
            similarity,
        )

    return buckets.applyInArrow(search_bucket, "a bigint, b bigint")


def _assign_blocks(branch_docs: DataFrame, sizes: DataFrame) -> DataFrame:
    """Assign documents in multi-group branches to blocks. Those with the same largest group (``host``) share blocks.

    A block's ``capacity`` is the side length that tiles the probes-by-documents join matrix into one square per task.
    """
    group_counts = branch_docs.groupBy("branch", "group").count().groupBy("branch")
    branch_stats = group_counts.agg(
        F.max(F.struct("count", "group")).alias("host"), F.count("*").alias("groups")
    )
    grouped_docs = lookup(
        branch_docs, branch_stats.filter("groups > 1"), ["branch"], "inner"
    ).groupBy("doc_id", "group")
    members = grouped_docs.agg(
        F.expr("any(group <> host.group) AS is_stray"),
        F.max("host")["group"].alias("host"),
    )
    members = checkpoint(members.join(sizes.select("doc_id", "n_shingles"), "doc_id"))

    n_partitions = int(
        branch_docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tile_size_expr = (
        f"sqrt(sum(n_shingles) / {n_partitions} * sum(if(is_stray, n_shingles, 0)))"
    )
    capacity = F.expr(
        f"least(greatest({tile_size_expr}, {BLOCK_SHINGLES}), {MAX_BLOCK_SHINGLES})"
    )
    n_blocks = F.ceil(F.sum("n_shingles") / capacity)
    block_counts = members.groupBy("host").agg(
        capacity.alias("capacity"), n_blocks.alias("blocks")
    )
    block_id = F.xxhash64("host", F.pmod(F.xxhash64("doc_id"), "blocks")).alias("block")
    return lookup(members, block_counts, ["host"]).select(
        "doc_id", "group", "is_stray", block_id, "capacity"
    )


def _build_postings(members: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Build a partially aggregated inverted index keyed by shingle and block.

    Each row has the document count (``holders``), minimum document size (``least_size``) and probes (``strays``).
    """

    def build_inverted_index(
        documents: pa.RecordBatch, shingle_sets: list[np.ndarray]
    ) -> pa.RecordBatch:
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        shingles, doc_indices = np.concatenate(shingle_sets).view(np.int64), np.repeat(
            np.arange(len(shingle_sets)), sizes
        )
        blocks = documents["block"].to_numpy()[doc_indices]
        order = np.lexsort((shingles, blocks))
        shingles, blocks, doc_indices = (
            shingles[order],
            blocks[order],
            doc_indices[order],
        )
        is_boundary = np.ones(len(order) + 1, bool)
        is_boundary[1:-1] = (shingles[1:] != shingles[:-1]) | (
            blocks[1:] != blocks[:-1]
        )
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        probe_positions = np.flatnonzero(
            documents["is_stray"].to_numpy(zero_copy_only=False)[doc_indices]
        )
        metadata = (
            documents.select(["doc_id", "group"])
            .append_column("size", pa.array(sizes))
            .to_struct_array()
        )
        probes = pa.ListArray.from_arrays(
            probe_positions.searchsorted(boundaries).astype(np.int32),
            metadata.take(doc_indices[probe_positions]),
        )
        stats = {
            "holders": np.diff(boundaries),
            "least_size": np.minimum.reduceat(sizes[doc_indices], starts),
        }
        return pa.record_batch(
            {
                "shingle": shingles[starts],
                "block": blocks[starts],
                **stats,
                "strays": probes,
            }
        )

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets, n_buffered = [], 0
            for end, text in enumerate(iter_utf8_texts(batch["text"]), 1):
                shingle_sets.append(similarity.hashed_set(text))
                n_buffered += len(shingle_sets[-1])
                if n_buffered >= 5 * BLOCK_SHINGLES or end == len(batch):
                    yield build_inverted_index(
                        batch[end - len(shingle_sets) : end], shingle_sets
                    )
                    shingle_sets, n_buffered = [], 0

    probes_ddl = "strays array<struct<doc_id: bigint, group: bigint, size: bigint>>"
    return members.mapInArrow(
        index_batches,
        f"shingle bigint, block bigint, holders bigint, least_size bigint, {probes_ddl}",
    )


def _find_candidate_blocks(postings: DataFrame, threshold_pct: int) -> DataFrame:
    """Pair each probe with every block that may contain a match, using a prefix filter.

    A probe's shingles are ranked by ascending frequency. Missing the first ``skipped`` shingles puts an upper bound on
    a match's size, which soon becomes unsatisfiable, so only the rarest shingles need to be looked up.
    """
    shingle_stats = postings.groupBy("shingle").agg(
        F.sum("holders").alias("frequency"), F.min("least_size").alias("least")
    )
    frequency_window = Window.partitionBy("doc_id", "size").orderBy(
        "frequency", "shingle"
    )
    prefix_shingles = (
        lookup(
            postings.select("shingle", F.inline("strays")), shingle_stats, ["shingle"]
        )
        .withColumn("skipped", F.dense_rank().over(frequency_window) - 1)
        .withColumn(
            "max_size", F.expr(f"100 * (size - skipped) DIV {threshold_pct} - skipped")
        )
        .filter(
            f"frequency > 1 AND 100 * (size - skipped) >= {threshold_pct} * size AND least <= max_size"
        )
    )
    block_min_sizes = postings.groupBy("shingle", "block").agg(
        F.min("least_size").alias("least_size")
    )
    candidates = lookup(prefix_shingles, block_min_sizes, ["shingle"], "inner").filter(
        "least_size <= max_size"
    )
    return candidates.select("doc_id", "group", "size", "block").distinct()


class _BlockIndex:
    """Index of shingle sets, using a dense matrix for common shingles and posting lists for rare ones."""

    def __init__(self, shingle_sets: list[np.ndarray]):
        self.sizes = np.array([len(shingles) for shingles in shingle_sets])
        shingles = np.concatenate(shingle_sets)
        self._owners = np.repeat(
            np.arange(len(shingle_sets), dtype=np.int32), self.sizes
        )[shingles.argsort()]
        self._vocabulary, self._holders = np.unique(shingles, return_counts=True)
        self._ends = self._holders.cumsum()
        self._is_common = self._holders >= max(
            _COMMON_ONE_IN, len(shingle_sets) / _COMMON_ONE_IN
        )
        self._matrix_rows = self._is_common.cumsum() - 1
        self._matrix = np.zeros((self._is_common.sum(), len(shingle_sets)), np.float32)
        rows = np.repeat(np.arange(len(self._matrix)), self._holders[self._is_common])
        self._matrix[rows, self._owners[np.repeat(self._is_common, self._holders)]] = 1

    def shared_with(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return the intersection sizes between the given sets (rows) and the indexed sets (columns)."""
        probe_matrix = np.zeros((len(shingle_sets), len(self._matrix)), np.float32)
        rare_overlaps = np.zeros((len(shingle_sets), len(self.sizes)), np.int64)
        for row, shingles in enumerate(shingle_sets):
            vocab_ids = self._vocabulary.searchsorted(shingles).clip(
                max=len(self._vocabulary) - 1
            )
            vocab_ids = vocab_ids[self._vocabulary[vocab_ids] == shingles]
            probe_matrix[
                row, self._matrix_rows[vocab_ids[self._is_common[vocab_ids]]]
            ] = 1
            rare_ids = vocab_ids[~self._is_common[vocab_ids]]
            lengths = self._holders[rare_ids]
            postings = np.repeat(
                self._ends[rare_ids] - lengths.cumsum(), lengths
            ) + np.arange(lengths.sum())
            rare_overlaps[row] = np.bincount(
                self._owners[postings], minlength=len(self.sizes)
            )
        return rare_overlaps + (probe_matrix @ self._matrix).astype(np.int64)


def _search_block(
    probes: pa.Table, block_docs: pa.Table, similarity: JaccardSimilarity
) -> pa.Table:
    """Pair each probe with one of the block's documents from every other group it matches."""
    index = _BlockIndex(
        [similarity.hashed_set(text) for text in iter_utf8_texts(block_docs["text"])]
    )
    doc_ids = block_docs["doc_id"].to_numpy()
    groups = block_docs["group"].to_numpy()

    probe_ids, match_ids = [], []
    for batch in probes.to_batches(max_chunksize=min(_PROBE_BATCH_SIZE, len(doc_ids))):
        shingle_sets = [
            similarity.hashed_set(text) for text in iter_utf8_texts(batch["text"])
        ]
        probe_rows = zip(
            batch["doc_id"].to_pylist(),
            batch["group"].to_pylist(),
            shingle_sets,
            index.shared_with(shingle_sets),
        )
        for doc_id, group, shingles, overlaps in probe_rows:
            is_similar = 100 * overlaps >= similarity.percent * (
                len(shingles) + index.sizes - overlaps
            )
            matches = np.flatnonzero(is_similar & (overlaps > 0) & (groups != group))
            first_per_group = matches[np.unique(groups[matches], return_index=True)[1]]
            probe_ids += [doc_id] * len(first_per_group)
            match_ids += doc_ids[first_per_group].tolist()
    return pa.table(
        {"a": pa.array(probe_ids, pa.int64()), "b": pa.array(match_ids, pa.int64())}
    )
