"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from fleettrail.llm import crowds, near_duplicates, queries
from fleettrail.llm.forest import LSHForest
from fleettrail.llm.shingles import JaccardSimilarity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    documents,
    make_prose,
    read_saved_texts,
    table,
    words,
    write_corpus,
)
from tests.support import collect_column, make_df


def brute_force_clusters(texts, shingle_size):
    def extract_shingles(text):
        tokens = (text or "").encode().lower().split()
        return {
            tuple(tokens[start : start + shingle_size])
            for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }

    shingle_sets, roots = list(map(extract_shingles, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if roots[a] != roots[b] and 0 < 80 * max_size <= 100 * min_size:
            intersection_size = len(shingle_sets[a] & shingle_sets[b])
            if 100 * intersection_size >= 80 * (
                min_size + max_size - intersection_size
            ):
                min_root, max_root = sorted((roots[a], roots[b]))
                roots = [min_root if root == max_root else root for root in roots]
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in enumerate(roots)
    ]


def make_near_duplicates(count, seed):
    """Generate variants of one text by replacing or dropping words.

    Their similarity ranges from nearly identical to well below the threshold.
    """
    rng, texts = random.Random(seed), []
    for variant in range(count):
        tokens = words(100, seed)
        for edit in range(rng.randrange(12)):
            tokens[rng.randrange(100)] = rng.choice(
                ["", f"typo{edit}", f"typo{variant}x{edit}"]
            )
        texts.append(" ".join(tokens))
    return texts


def make_templated_pages(count, length, seed):
    """Generate pages from one template in which every eighth word takes one of four values.

    All pages are similar, but few pairs reach the near-duplicate threshold.
    """
    rng = random.Random(seed)
    template = words(length, seed)
    return [
        " ".join(
            word + rng.choice("abcd") * (position % 8 == 4)
            for position, word in enumerate(template)
        )
        for _ in range(count)
    ]


def test_clusters_match_brute_force(spark, medium_data, tmp_path):
    boundary_texts = [" ".join(words(count, 7)) for count in (81, 101, 127)]
    transitive_chain = [
        " ".join(words(200, 8)[start : start + 100]) for start in range(0, 100, 10)
    ]
    long_texts = [make_prose(60_000, 9), make_prose(55_000, 9)]
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "ONE",
        "é",
        "É",
        *boundary_texts,
        *transitive_chain,
        *long_texts,
        *read_saved_texts(medium_data),
    ]
    clusters_df = queries.near_duplicate_groups(
        spark, write_corpus(tmp_path, documents=make_document_rows(texts))
    )
    assert sorted(clusters_df.collect()) == brute_force_clusters(texts, 2)


@pytest.mark.parametrize("size", [2, 5])
def test_no_false_negatives_in_dense_branches(spark, monkeypatch, size):
    monkeypatch.setattr(crowds, "BLOCK_SHINGLES", 3_000)
    shared_prefix_texts = [
        " ".join(words(30, 3) + words(i % 12, 100 + i)) for i in range(120)
    ]
    texts = (
        make_near_duplicates(400, 1) + make_near_duplicates(40, 2) + shared_prefix_texts
    )
    forest = LSHForest(region_size=2, slice_size=16)
    clusters_df = near_duplicates.find_duplicate_groups(
        documents(spark, texts), JaccardSimilarity(size), forest
    )
    expected = brute_force_clusters(texts, size)
    assert sorted(clusters_df.collect()) == expected
    assert 20 < sum(row[3] for row in expected) < len(texts) - 100


def test_no_false_negatives_in_templated_pages(spark, monkeypatch):
    monkeypatch.setattr(crowds, "BLOCK_SHINGLES", 3_000)
    texts = make_templated_pages(600, 200, 4)
    expected = brute_force_clusters(texts, 2)
    assert (
        sorted(
            near_duplicates.find_duplicate_groups(
                documents(spark, texts), JaccardSimilarity(2)
            ).collect()
        )
        == expected
    )
    assert 300 < sum(row[3] for row in expected) < 550


def test_block_size_grows_with_singleton_count_up_to_limit(spark):
    def count_blocks(n_docs, n_singletons):
        group_expr = f"if(id < {n_singletons}, id, -1) AS group"
        members_df = spark.range(n_docs).selectExpr(
            "id AS doc_id", "0 AS branch", group_expr, "1000 AS n_shingles"
        )
        return (
            crowds._assign_blocks(members_df.drop("n_shingles"), members_df)
            .select("block")
            .distinct()
            .count()
        )

    assert count_blocks(1_000, n_singletons=3) == 1_000 * 1_000 / crowds.BLOCK_SHINGLES
    assert (
        count_blocks(1_000, n_singletons=900)
        == count_blocks(4_000, n_singletons=3_600)
        < 10
    )
    assert (
        count_blocks(40_000, n_singletons=36_000)
        == 40_000 * 1_000 / crowds.MAX_BLOCK_SHINGLES
    )


def test_region_depth_increases_only_in_dense_branches(spark):
    paths = ["aaaa", "aaab", "aaba", "abaa", "bbaa", "bcaa", "caaa"]
    rows = [(doc_id, path.encode("utf-16-le")) for doc_id, path in enumerate(paths)]
    forest = LSHForest(trees=1, min_depth=1, max_depth=4, region_size=2)
    leaves = (
        forest.leaves(make_df(spark, {"doc_id": "bigint", "signature": "binary"}, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [(leaf.depth, leaf.crowded) for leaf in leaves] == [(3, True)] * 3 + [
        (2, True)
    ] + [(1, False)] * 2
    assert [leaf.neighbours for leaf in leaves] == [
        [(1, 3)],
        [(2, 2)],
        [(3, 1)],
        [],
        [(5, 1)],
        [],
    ]


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_deduplicate_keeps_lowest_id_and_preserves_columns(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(near_duplicates, "_MAX_BROADCAST_IDS", broadcast_limit)
    text = make_prose(100, 1)
    rows = [
        (5, text),
        *[(-3, text + " more")] * 2,
        (9, text.upper()),
        (None, text),
        (7, None),
        (8, None),
    ]
    docs_df = table(spark, "documents", rows).withColumns(
        dict.fromkeys(["kept", "_chosen_id"], F.lit("own"))
    )
    deduplicated_df = near_duplicates.deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_column(deduplicated_df, "doc_id") == [None, -3, 7, 8]
