"""Tests for token shards: exact round trips and comparison with the reference tokenizer on each full text."""

import os
import random
import zlib
from collections import Counter
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleettrail import session
from fleettrail.llm import queries, token_shards, word_encoder
from fleettrail.llm.grammar import MIN_PAIR_FREQUENCY, Grammar, _count_unique_keys
from fleettrail.llm.tokens import DEFAULT_VOCABULARY, Vocabulary
from fleettrail.llm.word_encoder import WordEncoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    documents,
    make_prose,
    read_saved_texts,
    table,
    write_corpus,
)
from tests.support import make_df

WORD_TOKENIZER_FILE = Path(os.environ["TOKENIZER_DIR"], queries.WORD_VOCABULARY)
BYTE_TOKENIZER_FILE = WORD_TOKENIZER_FILE.with_name(DEFAULT_VOCABULARY)
EDGE_CASE_FRAGMENTS = [
    *" \n\t\x0b\x1c\x85\xa0 ́\a\0'esS9.ΣİÉ迂😀",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'re",
]


def make_reference_encoder(file):
    tokenizer = Tokenizer.from_file(str(file))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def compute_reference_grammar_size(symbols):
    """Return the total number of symbols in the rules and final sequence produced by classic Re-Pair."""
    num_rules = 0
    while (most_frequent := Counter(pairwise(symbols)).most_common(1)[0])[
        1
    ] >= MIN_PAIR_FREQUENCY:
        num_rules, replaced = num_rules + 1, []
        for symbol in symbols:
            replaced.append(symbol)
            if tuple(replaced[-2:]) == most_frequent[0]:
                replaced[-2:] = [-num_rules]
        symbols = replaced
    return 2 * num_rules + len(symbols)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from([0, 1, 2, 70_000]), max_size=9)),
    st.integers(1, 9),
    st.data(),
)
def test_deserialized_grammar_expands_any_span_to_original_ids(phrases, repeats, data):
    ids = [symbol for phrase in phrases for symbol in phrase * repeats]
    grammar = Grammar.from_bytes(
        Grammar.compress(np.array(ids, np.uint32), min_uses=2).to_bytes()
    )
    start, stop = (data.draw(st.integers(0, len(ids) + 2)) for _ in range(2))
    assert (grammar.expand().tolist(), len(grammar)) == (ids, len(ids))
    assert grammar.expand(start, stop).tolist() == ids[start:stop]


def test_grammar_size_is_close_to_classic_re_pair():
    ids = make_reference_encoder(WORD_TOKENIZER_FILE)(
        make_prose(2_000, 1, vocabulary=150)
    )
    grammar = Grammar.compress(np.array(ids, np.uint32))
    assert 2 * len(grammar.left) + len(
        grammar.sequence
    ) <= 1.15 * compute_reference_grammar_size(ids)


def test_runs_and_repeated_passages_compress_well():
    passage = np.random.default_rng(1).integers(50_000, size=1_000, dtype=np.uint32)
    assert len(Grammar.compress(np.full(100_000, 7, np.uint32)).to_bytes()) < 200
    assert len(Grammar.compress(np.tile(passage, 100)).to_bytes()) < 8_000


def test_random_access_does_not_expand_preceding_tokens():
    # Each of the 30 rules doubles the previous one, so the last expands to about a billion token IDs.
    child_symbols = np.arange(1, 31)
    grammar = Grammar(
        np.array([5, 6]),
        child_symbols,
        child_symbols,
        2**child_symbols,
        np.array([31, 0, 31]),
    )
    assert grammar.expand(2**30 - 2, 2**30 + 2).tolist() == [6, 6, 5, 6]


def test_key_counts_match_when_keys_are_too_wide_to_pack_with_index():
    keys = np.random.default_rng(1).integers(20, size=100)
    assert all(
        map(np.array_equal, _count_unique_keys(keys, 5), _count_unique_keys(keys, 62))
    )


def test_from_bytes_rejects_wrong_format_and_truncated_input():
    serialized = Grammar.compress(np.arange(100, dtype=np.uint32)).to_bytes()
    for corrupted in (b"", b"PAR1" + serialized[4:], serialized[:-1], serialized[:6]):
        with pytest.raises(ValueError):
            Grammar.from_bytes(corrupted)


def test_word_encoder_matches_full_text_encoding_under_cache_eviction(monkeypatch):
    monkeypatch.setattr(word_encoder, "_REMEMBERED_BYTES", 20_000)
    encode = WordEncoder(WORD_TOKENIZER_FILE.read_text())
    reference_encode = make_reference_encoder(WORD_TOKENIZER_FILE)
    rng = random.Random(1)
    for seed in range(20):
        texts = [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=size))
            for size in range(60 * (seed % 2))
        ] + [make_prose(300, seed)]
        texts += [
            f"Ab{char}c, {char}. x{char} {char}.,"
            for char in map(chr, range(seed, 400, 20))
        ]
        assert encode(pa.array(texts)).to_pylist() == [
            reference_encode(text)[:-1] for text in texts
        ]
    assert [
        WordEncoder.suits(file.read_text())
        for file in (WORD_TOKENIZER_FILE, BYTE_TOKENIZER_FILE)
    ] == [True, False]


def test_documents_round_trip_with_correct_offsets(spark, medium_data, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_FRAGMENTS,
        make_prose(40_000, 1),
        *read_saved_texts(medium_data),
    ]
    rows = random.Random(1).sample(make_document_rows(texts), len(texts))
    ids_by_doc = list(map(make_reference_encoder(WORD_TOKENIZER_FILE), texts))
    checksums = (
        zlib.crc32(np.array(token_ids, "<u4").tobytes()) for token_ids in ids_by_doc
    )
    expected = zip(
        range(len(ids_by_doc)),
        accumulate(map(len, ids_by_doc), initial=0),
        map(len, ids_by_doc),
        checksums,
    )
    assert sorted(
        queries.stored_token_ids(
            spark, write_corpus(tmp_path, documents=rows)
        ).collect()
    ) == list(expected)


@pytest.mark.parametrize(
    "file", [WORD_TOKENIZER_FILE, BYTE_TOKENIZER_FILE], ids=["words", "bytes"]
)
def test_reads_windows_across_document_shard_and_part_boundaries(spark, tmp_path, file):
    texts = [make_prose(size, size, vocabulary=20) for size in (*range(40), 900)]
    shards_dir = str(tmp_path / "ids")
    stream = list(chain(*map(make_reference_encoder(file), texts)))
    with session.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        token_shards.write(
            documents(spark, texts),
            shards_dir,
            Vocabulary.load(spark, str(file)),
            shard_tokens=100,
        )
    shards_df = token_shards.open_shards(spark, shards_dir)
    assert (
        shards_df.count() > 10 and spark.read.parquet(f"{shards_dir}/parts").count() > 1
    )

    valid_starts = [-10, *range(0, len(stream), 37), 0, len(stream) - 1]
    starts_df = make_df(
        spark,
        {"start": "bigint"},
        [(start,) for start in [*valid_starts, -250, len(stream), None]],
    )
    windows = {
        start: unpack_token_ids(ids)
        for start, ids in token_shards.read_windows(shards_df, starts_df, 250).collect()
    }
    assert windows == {
        start: stream[max(start, 0) : start + 250] for start in valid_starts
    }


def test_write_handles_duplicate_rows_null_ids_and_column_name_collisions(
    spark, tmp_path
):
    rows = [(2, "last"), (1, "same"), (None, "first"), (1, "same"), (1, "other")]
    docs_df = table(spark, "documents", rows).withColumns(
        dict.fromkeys(["part", "start", "ids"], F.lit("own"))
    )
    shards_dir = str(tmp_path / "ids")
    vocabulary = Vocabulary.load(spark, str(WORD_TOKENIZER_FILE))
    token_shards.write(docs_df, shards_dir, vocabulary)
    stored_rows = (
        token_shards.read_documents(token_shards.open_shards(spark, shards_dir))
        .orderBy("start")
        .collect()
    )
    assert [row[:3] for row in stored_rows] == [
        (None, 0, 2),
        (1, 2, 2),
        (1, 4, 2),
        (1, 6, 2),
        (2, 8, 2),
    ]
    expected = map(
        make_reference_encoder(WORD_TOKENIZER_FILE), (text for _, text in rows)
    )
    assert sorted(unpack_token_ids(row.ids) for row in stored_rows) == sorted(expected)
    with pytest.raises(AnalysisException, match="already exists"):
        token_shards.write(docs_df, shards_dir, vocabulary)


def test_empty_corpus_has_no_shards(spark, tmp_path):
    assert queries.stored_token_ids(spark, write_corpus(tmp_path)).collect() == []
