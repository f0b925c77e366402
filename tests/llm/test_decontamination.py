"""Test benchmark overlap detection against a brute-force n-gram search."""

import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from fleettrail.llm import decontamination, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    documents,
    make_prose,
    read_saved_rows,
    read_saved_texts,
    table,
    words,
    write_corpus,
)
from tests.support import collect_column


def normalised(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(texts, benchmark_items):
    ngram_index = {}
    for item_id, item_text in benchmark_items:
        tokens = normalised(item_text)
        for start in range(max(len(tokens) - 12, bool(tokens))):
            ngram_index.setdefault(tuple(tokens[start : start + 13]), set()).add(
                str(item_id)
            )
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, tokens in enumerate(map(normalised, texts)):
        spans = [
            range(start, start + size)
            for size in ngram_sizes
            for start in range(len(tokens) - size + 1)
        ]
        matches = {
            span: ngram_index[ngram]
            for span in spans
            if (ngram := tuple(tokens[span.start : span.stop])) in ngram_index
        }
        hit_positions = set().union(*matches)
        item_ids = sorted(set().union(*matches.values()))
        digest = sha256(",".join(item_ids).encode()).hexdigest()
        yield doc_id, len(tokens), len(hit_positions), len(item_ids), digest, 0 < len(
            tokens
        ) <= 20 * len(hit_positions)


def test_overlaps_match_brute_force(spark, medium_data, tmp_path):
    passage = " ".join(words(13, 1))
    items = [
        (900, passage),
        (1000, passage),
        (1000, passage),
        (901, "Éa 7"),
        (902, None),
        (903, "?!"),
        (904, "same"),
    ]
    items += read_saved_rows(medium_data, "benchmark")
    boundary_texts = [
        f"{passage.upper().replace(' ', '_')} {make_prose(count, 2)}"
        for count in (247, 248)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        " ".join(words(12, 1)),
        "éa 7, ÉA-7",
        f"{make_prose(80_000, 3)} {passage}",
    ]
    texts += read_saved_texts(medium_data)
    overlaps_df = queries.benchmark_overlaps(
        spark,
        write_corpus(tmp_path, documents=make_document_rows(texts), benchmark=items),
    )
    assert sorted(overlaps_df.collect()) == list(
        brute_force_contamination(texts, items)
    )


def test_benchmark_over_broadcast_limit_gives_same_result(spark):
    benchmark_df = table(
        spark,
        "benchmark",
        [
            (item_id, " ".join(words(60, 1)[4 * item_id :][:20]))
            for item_id in range(10)
        ],
    )
    docs_df = documents(
        spark, [make_prose(60, 1), make_prose(30, 1), make_prose(60, 2), None]
    )
    single_pass_rows = (
        decontamination.find_overlaps(docs_df, benchmark_df).orderBy("doc_id").collect()
    )
    assert (
        decontamination.find_overlaps(docs_df, benchmark_df, max_broadcast_bytes=900)
        .orderBy("doc_id")
        .collect()
        == single_pass_rows
    )
    assert [row.hit_spans for row in single_pass_rows] == [[(0, 56)], [(0, 30)], [], []]


def test_checkpoints_only_deduplicated_hits_between_passes(spark, monkeypatch):
    checkpoints = []
    original_checkpoint = decontamination.checkpoint
    monkeypatch.setattr(
        decontamination,
        "checkpoint",
        lambda df: checkpoints.append(original_checkpoint(df)) or checkpoints[-1],
    )
    benchmark_df = table(
        spark, "benchmark", [(item_id, make_prose(20, item_id)) for item_id in range(3)]
    )
    overlapping_text = " ".join(
        [make_prose(2_000, 9), *(make_prose(20, item_id) for item_id in range(3))]
    )
    rows = [
        *[(None, overlapping_text)] * 30,
        *((item_id, make_prose(20, item_id)) for item_id in range(3)),
        (7, None),
        (8, ""),
        (9, "clean"),
    ]
    docs_df = table(spark, "documents", rows).withColumns(
        dict.fromkeys(["found", "_digest", "_overlap"], F.lit("own"))
    )

    redacted_df = decontamination.decontaminate(
        docs_df, benchmark_df, cut_spans=True, max_broadcast_bytes=100
    )
    assert [
        (hits_df.count(), "text" in hits_df.columns) for hits_df in checkpoints[1:]
    ] == [(2, False), (2, False), (3, False)]
    assert redacted_df.columns == docs_df.columns
    assert collect_column(redacted_df, "text", "doc_id") == [
        f"{make_prose(2_000, 9)} ."
    ] * 30 + [None, "", "clean"]


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        decontamination, "word_hashes", lambda tokens: np.ones(len(tokens), np.uint64)
    )
    items = pa.table({"item_id": ["1", "2"], "text": ["a b", "c d"]})
    overlap = decontamination._ShardIndex(
        *decontamination._ShardIndex.parts(items, 13)
    ).overlap(b"x y c d", None)
    assert overlap == {
        "n_words": 4,
        "hit_spans": [{"start": 2, "end": 4}],
        "item_ids": ["2"],
    }


def test_drops_contaminated_documents_and_optionally_removes_small_overlaps(spark):
    benchmark_df = table(spark, "benchmark", [(None, "What is 2 + 2?")])
    overlapping_text = f"{make_prose(100, 1)} “é” WHAT is 2+2? {make_prose(100, 2)}"
    conflicting_columns = dict.fromkeys(["n_hit", "_overlap"], F.lit("own"))
    docs_df = documents(
        spark, ["what is 2 2", overlapping_text, None, "clean"]
    ).withColumns(conflicting_columns)
    filtered_df = decontamination.decontaminate(docs_df.union(docs_df), benchmark_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_column(filtered_df, "text", "doc_id") == [
        overlapping_text,
        overlapping_text,
        None,
        None,
        "clean",
        "clean",
    ]
    redacted_df = decontamination.decontaminate(docs_df, benchmark_df, cut_spans=True)
    assert collect_column(redacted_df, "text", "doc_id") == [
        overlapping_text.replace("WHAT is 2+2", ""),
        None,
        "clean",
    ]
