"""Tests for sequence packing: exact round trips and bounds on the number of sequences."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleettrail.llm import packing, queries
from fleettrail.llm.packing_plan import plan_layouts
from fleettrail.llm.tokens import DEFAULT_VOCABULARY, Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    documents,
    make_prose,
    read_saved_texts,
    write_corpus,
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def get_validated_sequence_lengths(pieces, capacity):
    """Assert that sequences are numbered from 0, contiguous and within capacity, and return their lengths."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= capacity
    )
    return list(lengths.values())


def test_packing_preserves_all_tokens_and_fills_sequences(
    spark, medium_data, tmp_path, ids_of
):
    boundary_texts = [" a" * count for count in (1022, 1023, 1024, 2047)]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        make_prose(40_000, 1),
        *read_saved_texts(medium_data),
    ]
    corpus_dir = write_corpus(tmp_path, documents=make_document_rows(texts))
    pieces = (
        queries.packed_pieces(spark, corpus_dir).orderBy("doc_id", "piece").collect()
    )

    expected = []
    for doc_id, ids in enumerate(map(ids_of, texts)):
        ends = list(range(len(ids), 0, -1024))[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    end - start,
                    zlib.crc32(np.array(ids[start:end], "<u4").tobytes()),
                )
            )
    assert [piece[:5] for piece in pieces] == expected
    lengths = get_validated_sequence_lengths(pieces, 1024)
    assert len(lengths) <= 1.005 * sum(lengths) / 1024


def test_documents_round_trip_through_assembled_sequences(spark, ids_of):
    texts = [make_prose(count, count) for count in range(1, 9)]
    pieces_df = packing.split_into_pieces(
        documents(spark, texts), Vocabulary.load(spark), capacity=64
    )
    restored = {}
    for sequence in packing.assemble_sequences(
        packing.pack(pieces_df, capacity=64)
    ).collect():
        parts = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
        restored |= {
            doc_id: part.tolist() for doc_id, part in zip(sequence.doc_ids, parts)
        }
    assert restored == dict(enumerate(map(ids_of, texts)))


def test_pack_handles_duplicate_rows_and_skewed_lengths(spark):
    id_expr = "nullif(id % 2000, 5) AS doc_id"
    length_expr = "if(id % 2 = 0, 7, id % 20) AS length"
    pieces_df = spark.range(6_000).selectExpr(id_expr, "0 AS piece", length_expr)
    packed = packing.pack(
        pieces_df.withColumns(dict.fromkeys(["offset", "_rank"], F.lit("own"))),
        capacity=20,
    ).collect()
    assert len(packed) == 6_000 and {piece["_rank"] for piece in packed} == {"own"}
    get_validated_sequence_lengths(packed, 20)


@pytest.mark.parametrize("length", ["0", "21", "int(NULL)"])
def test_pack_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 20"):
        packing.pack(
            spark.range(1).selectExpr(
                "id AS doc_id", "0 AS piece", f"{length} AS length"
            ),
            capacity=20,
        )


@settings(max_examples=200, deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 5) | st.integers(1, 10**11)),
    st.integers(1, 40),
)
def test_plan_piece_counts_match_histogram(histogram, num_groups):
    piece_counts = Counter()
    for layout in plan_layouts(histogram, 60, num_groups, 1 / 8):
        assert (
            layout.count > 0
            and 0
            <= layout.free
            == 60 - sum(length * count for length, count in layout.contents)
            < 60
        )
        for length, count in layout.contents:
            piece_counts[length] += layout.count * count
    assert piece_counts == histogram


def test_grouped_plan_is_optimal_where_best_fit_is_not():
    histogram = {51: 6_000, 27: 6_000, 26: 6_000, 23: 12_000}
    grouped_plan, best_fit_plan = (
        plan_layouts(histogram, 100, 10, small_fraction)
        for small_fraction in (1 / 8, 1)
    )
    assert sum(layout.count for layout in grouped_plan) == 9_000
    assert sum(layout.count for layout in best_fit_plan) == 11_000


def test_trillion_piece_plan_has_few_layouts_and_low_padding():
    rng = random.Random(1)
    histogram = {
        length: rng.randrange(10**9, 2 * 10**9) // (1 + length // 600)
        for length in range(1, 1025)
    }
    layouts = plan_layouts(histogram, 1024, 256, 1 / 8)
    assert len(layouts) < 4_000
    total_capacity = 1024 * sum(layout.count for layout in layouts)
    assert (
        sum(layout.count * layout.free for layout in layouts) < 0.006 * total_capacity
    )


def test_repacking_reduces_padding_caused_by_rounding(monkeypatch):
    rng = random.Random(1)
    histogram = Counter(
        int(rng.lognormvariate(6, 1)) % 1024 + 1 for _ in range(200_000)
    )

    def compute_padding():
        return sum(
            layout.count * layout.free
            for layout in plan_layouts(histogram, 1024, 256, 1 / 8)
        )

    repacked_padding = compute_padding()
    monkeypatch.setattr("fleettrail.llm.packing_plan._REPACKINGS", 0)
    assert repacked_padding < 0.7 * compute_padding()
