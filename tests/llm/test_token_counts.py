"""Tests that compare incrementally maintained token totals with a full recount of the final corpus."""

import os
import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleettrail.llm import decontamination, queries
from fleettrail.llm.corpus import read_table
from fleettrail.llm.token_counts import TokenLedger
from fleettrail.llm.tokens import Vocabulary
from fleettrail.sinks.tables import Table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    read_saved_rows,
    table,
    words,
    write_corpus,
)
from tests.support import collect_column

TOKENIZER_FILES = [
    os.path.join(os.environ["TOKENIZER_DIR"], name)
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json")
]


@pytest.fixture(scope="module")
def tokenizers(spark):
    return {
        Vocabulary.load(spark, file): Tokenizer.from_file(file)
        for file in TOKENIZER_FILES
    }


def compute_expected_counts(rows, tokenizers):
    totals = defaultdict(lambda: (0, 0, 0))
    for _, text, lang, source, _ in rows:
        for vocabulary, tokenizer in tokenizers.items():
            doc_counts = (
                1,
                len(tokenizer.encode(text or "", add_special_tokens=False)),
                len((text or "").encode()),
            )
            key = source, lang, vocabulary.version
            totals[key] = tuple(map(sum, zip(totals[key], doc_counts)))
    return dict(totals)


def as_dict(totals_df):
    return {row[:3]: row[3:] for row in totals_df.collect()}


def test_fast_encoder_matches_reference_tokenizer(tokenizers):
    vocabulary, tokenizer = next(iter(tokenizers.items()))
    encode = vocabulary.encoder()

    @settings(max_examples=500, deadline=None)
    @given(
        st.lists(
            st.text()
            | st.sampled_from([" ", "  ", "\n", "'s", "'LL", "<|endoftext|>", "the"])
        ).map("".join)
    )
    def assert_ids_match(text):
        assert (
            encode(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )

    assert_ids_match()
    assert (
        encode(" " * 1_200_000 + "a").tolist()
        == tokenizer.encode(" " * 1_200_000 + "a").ids
    )


def test_batch_totals_match_full_recount_and_replay_is_idempotent(
    spark, small_data, tmp_path, tokenizers
):
    passage = " ".join(words(15, 1))
    before = make_prose(200, 2)
    after = make_prose(200, 3)
    clean_rows = read_saved_rows(small_data, "documents")
    contaminated_row = (-2, f"{before} {passage} {after}", "en", None, 0)
    raw_rows = [*clean_rows, (-1, passage, "en", "exams", 0), contaminated_row]
    corpus_dir = write_corpus(tmp_path, documents=raw_rows, benchmark=[(1, passage)])
    tables = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    trimmed_rows = decontamination.decontaminate(*tables, cut_spans=True).collect()
    rows_by_batch = {
        "collected": raw_rows,
        "dropped": [*clean_rows, contaminated_row],
        "trimmed": trimmed_rows,
    }

    default_tokenizers = dict([next(iter(tokenizers.items()))])
    expected = {
        batch: compute_expected_counts(rows, default_tokenizers)
        for batch, rows in rows_by_batch.items()
    }
    assert expected["collected"] != expected["dropped"] != expected["trimmed"]
    for _ in range(2):
        history = queries.token_totals(
            spark, corpus_dir, str(tmp_path / "ledger")
        ).collect()
        assert len(history) == sum(map(len, expected.values()))
        assert {
            batch: {row[1:4]: row[4:] for row in history if row.batch == batch}
            for batch in rows_by_batch
        } == expected


def test_commit_reads_only_affected_buckets_regardless_of_history_length(
    spark, tmp_path, tokenizers
):
    ledger = TokenLedger(spark, str(tmp_path), list(tokenizers)[:1], settle_every=2)
    ids = [bucket * 2**16 for bucket in range(10)]
    ledger.commit("all", table(spark, "documents", [(doc_id, "a") for doc_id in ids]))
    for length in range(2, 7):
        updates_df = table(
            spark,
            "documents",
            [(doc_id, " ".join("a" * length)) for doc_id in (ids[0], ids[-1])],
        )
        ledger.commit(f"length-{length}", updates_df)
        assert len(ledger.counts_of(updates_df).inputFiles()) == (
            4 if length % 2 else 2
        )
    assert collect_column(ledger.counts_of(updates_df), "n_tokens") == [6, 6]
    assert collect_column(ledger.totals(), "n_tokens") == [20]
    assert collect_column(ledger.totals(after="length-3"), "n_tokens") == [14]
    assert collect_column(ledger.deltas("length-2"), "n_tokens") == [1, 1]


def test_totals_match_full_recount_after_upserts_and_deletes(
    spark, tmp_path, tokenizers
):
    rng, corpus = random.Random(1), []
    texts = [*EDGE_CASE_TEXTS, make_prose(20, 1), make_prose(3_000, 2)]
    for batch in range(4):
        ids = [*rng.choices(range(15), k=10), None]
        upserts = [
            (doc_id, *map(rng.choice, (texts, ["en", None], ["a", None])), 0)
            for doc_id in ids
        ]
        upserts, deletes = upserts + upserts[:1], [
            (doc_id,) for doc_id in rng.sample(range(20), 4)
        ]
        affected_ids = {row[0] for row in upserts + deletes} - {None}
        corpus = [row for row in corpus if row[0] not in affected_ids] + upserts

        ledger = TokenLedger(spark, str(tmp_path), list(tokenizers), settle_every=3)
        upserts_df = table(spark, "documents", upserts).withColumn(
            "n_tokens", F.lit("own")
        )
        assert ledger.commit(
            f"batch-{batch}", upserts_df, table(spark, "documents", deletes)
        )
        assert not ledger.commit("batch-0", upserts_df)
        assert as_dict(ledger.totals()) == compute_expected_counts(corpus, tokenizers)


def test_deltas_are_net_changes_and_interrupted_commit_applies_once(
    spark, tmp_path, tokenizers, monkeypatch
):
    ledger = TokenLedger(spark, str(tmp_path), list(tokenizers)[:1])
    ledger.commit("first", documents(spark, ["a b c", "a"]))
    with monkeypatch.context() as patch:
        patch.setattr(Table, "replace", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            ledger.commit("second", documents(spark, ["a b", "a"]))
    assert (
        collect_column(ledger.totals(), "n_tokens")
        == collect_column(ledger.totals(after="second"), "n_tokens")
        == [3]
    )
    assert not ledger.commit("second", documents(spark, ["a b", "a"]))
    assert collect_column(ledger.totals(), "n_tokens") == [3]
    assert ledger.deltas("second").select(
        "doc_id", "n_documents", "n_tokens"
    ).collect() == [(0, 0, -1)]

    ledger.commit("third", deletes=documents(spark, [None, None]))
    assert ledger.totals().isEmpty()
