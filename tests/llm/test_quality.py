"""Tests for the quality rules against a pure-Python reference. The low-quality texts are synthetic."""

import re
from collections import Counter

from pyspark.sql import functions as F

from fleettrail.llm import quality, queries
from fleettrail.llm.quality import (
    BASE_POLICY,
    CURRENT_POLICY,
    RULES,
    QualityPolicy,
    rule_mask,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    documents,
    make_prose,
    read_saved_texts,
    words,
    write_corpus,
)
from tests.support import collect_column


def lines(count, template="{}.", seed=0):
    return [
        template.format(" ".join(words(10, seed + index))) for index in range(count)
    ]


LOW_QUALITY_TEXTS = {
    "too_short": make_prose(49, 1),
    "repeated_phrases": " ".join([make_prose(20, 1)] * 3),
    "many_symbols": " | ".join(words(60, 1)) + ".",
    "repeated_lines": "\n".join([make_prose(60, 1), *["menu", "home"] * 3]),
    "few_letters": " ".join(f"ab{number:05}" for number in range(60)) + ".",
    "shouting": make_prose(60, 1).upper(),
    "short_words": " ".join(a + b for a in "abcdefgh" for b in "stuvwxyz") + ".",
    "long_words": " ".join(word * 3 for word in words(60, 1)) + ".",
    "bullet_list": "\n".join(lines(8, "• {}.")),
    "teaser_lines": "\n".join(lines(8, "{}...")),
    "some_repeated_lines": "\n".join([make_prose(60, 1), "menu", "menu"]),
    "no_sentences": " ".join(words(60, 1)),
}


def counted(text):
    text = text or ""
    tokens = re.findall(r"[^ \t-\r]+", text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    nonblank_lines = [
        line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)
    ]
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    base_failed = len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(nonblank_lines) - len(set(nonblank_lines)),
        len(repeated_positions),
        base_failed,
    )


def test_metrics_match_reference_implementation(spark, medium_data, tmp_path):
    repetitive_texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "x\nx\r\nx\n \n ",
        " ".join(words(150_000, 1, vocabulary=90)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        *LOW_QUALITY_TEXTS.values(),
        make_prose(50, 1),
        *read_saved_texts(medium_data),
    ]
    corpus_dir = write_corpus(tmp_path, documents=make_document_rows(texts))
    rows = queries.quality_ledger(spark, corpus_dir).orderBy("doc_id").collect()
    assert [row[1:7] for row in rows] == list(map(counted, texts))
    assert not any(row.kept and row.base_failed for row in rows)


def test_each_rule_flags_its_low_quality_text_but_not_clean_prose(spark):
    ledger_df = quality.ledger(
        documents(spark, [*LOW_QUALITY_TEXTS.values(), make_prose(50, 1)])
    )
    *low_quality_failures, clean_failures = collect_column(
        ledger_df.withColumn("failed", quality.rule_names(F.col("failure_bits"))),
        "failed",
        "doc_id",
    )
    assert list(LOW_QUALITY_TEXTS) == list(RULES)
    assert all(
        rule in failed_rules
        for rule, failed_rules in zip(LOW_QUALITY_TEXTS, low_quality_failures)
    )
    assert clean_failures == []


def test_filter_decisions_match_labels(spark, medium_data):
    labels_df = spark.read.parquet(f"{medium_data}/labels.parquet")
    labelled_df = queries.quality_ledger(spark, medium_data).join(labels_df, "doc_id")
    assert labelled_df.filter("NOT base_failed AND kept <> (quality = 1)").count() == 0


def test_ablations_match_policy_with_each_rule_disabled(spark, tmp_path):
    two_soft_failures = "\n".join(lines(8, "• {}"))
    quality.ledger(
        documents(
            spark,
            [*LOW_QUALITY_TEXTS.values(), two_soft_failures, two_soft_failures, None],
        )
    ).write.parquet(f"{tmp_path}/ledger")
    ledger_df = spark.read.parquet(f"{tmp_path}/ledger")
    entries = ledger_df.collect()

    def get_passing_rows(disabled_mask=0):
        failures = ((row, row.failure_bits & ~disabled_mask) for row in entries)
        hard_mask = CURRENT_POLICY.fatal
        soft_mask = CURRENT_POLICY.doubtful
        return {
            row
            for row, bits in failures
            if not bits & hard_mask and (bits & soft_mask).bit_count() <= 1
        }

    report = {
        row.rule: row for row in quality.compute_rule_ablations(ledger_df).collect()
    }
    for rule in RULES:
        regained_rows = (
            get_passing_rows(disabled_mask=rule_mask(rule)) - get_passing_rows()
        )
        num_failed = sum(bool(row.failure_bits & rule_mask(rule)) for row in entries)
        assert report[rule][1:4] == (
            num_failed,
            len(regained_rows),
            sum(row.n_words for row in regained_rows),
        )
    assert report["bullet_list"].n_regained == 2
    assert "some_repeated_lines" in report["repeated_lines"].always_with
    assert report["bullet_list"][4:] == ([], ["no_sentences"])

    comparison_df = quality.compare_policies(ledger_df, BASE_POLICY, CURRENT_POLICY)
    changes = {row[:2]: row.n_documents for row in comparison_df.collect()}
    assert changes == {(True, True): 6, (True, False): 6, (False, False): 3}
    lenient_df = quality.apply_policy(ledger_df, QualityPolicy(7, fatal=0))
    assert set(lenient_df.select("kept", "policy_version").collect()) == {(True, 7)}


def test_filter_preserves_duplicate_rows_and_colliding_columns(spark):
    docs_df = documents(spark, [make_prose(60, 1), None]).withColumns(
        dict.fromkeys(["n_words", "_failure_bits"], F.lit("own"))
    )
    assert (
        quality.filter_by_policy(docs_df.union(docs_df)).collect()
        == docs_df.take(1) * 2
    )
    assert collect_column(quality.ledger(docs_df), "n_words") == [0, 60]


def test_ledger_plan_has_no_python_udf_or_shuffle(spark, small_data):
    plan = (
        quality.ledger(spark.read.parquet(f"{small_data}/documents.parquet"))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert not re.search("Exchange|Python|Arrow", plan.toString())
