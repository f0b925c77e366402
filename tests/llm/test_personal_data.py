"""Tests for PII detection: reference regexes and held-out accuracy. All addresses, numbers and secrets are synthetic."""

import random
import re
from hashlib import sha256
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from fleettrail.llm import personal_data, queries
from fleettrail.llm.learning import BoostedTrees
from fleettrail.llm.span_examples import generate_synthetic_examples
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    documents,
    make_prose,
    read_saved_texts,
    write_corpus,
)
from tests.support import collect_column


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_validated_spans(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def redacted(spark, texts):
    docs_df = documents(spark, texts).withColumns(
        dict.fromkeys(["spans", "_redacted"], F.lit("own"))
    )
    result_df = personal_data.redact(docs_df, personal_data.default_model(spark))
    assert result_df.columns == docs_df.columns
    return collect_column(result_df, "text", "doc_id")


def annotated_sentences():
    """Yield each hand-written sentence with its set of ground-truth ``(kind, start, end)`` spans."""
    for line in (
        Path(__file__)
        .with_name("annotated_sentences.txt")
        .read_text("utf-8")
        .splitlines()
    ):
        if line.startswith("#"):
            continue
        if match := re.fullmatch(r"(.*)«(\w+):(.*)»(.*)", line):
            before, kind, value, after = match.groups()
            yield before + value + after, {(kind, len(before), len(before + value))}
        else:
            yield line, set()


def test_rule_based_spans_match_reference_patterns(spark, medium_data, tmp_path):
    rng = random.Random(1)
    fragments = [
        *"a_@.+-( )😀\n",
        "x.y",
        "@b.c",
        "1",
        "0255",
        "256",
        ".7.7",
        "4111111111111111",
        "4111 1111",
        "+49 30",
    ]
    fuzz_texts = ["".join(rng.choices(fragments, k=30)) for _ in range(1_500)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        *fuzz_texts,
        *read_saved_texts(medium_data),
    ]
    spans_df = queries.personal_data_spans(
        spark, write_corpus(tmp_path, documents=make_document_rows(texts))
    ).orderBy("doc_id")
    for row, text in zip(spans_df.collect(), texts, strict=True):
        expected = find_validated_spans(text)
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in expected)
            for kind in REFERENCE_PATTERNS
        ), text
        assert row.base_sha256 == sha256(",".join(expected).encode()).hexdigest()
        assert [span for span in row.spans.split(",") if span in expected] == expected
        assert re.search("[0-9@]|AKIA", text or "") or not row.spans
    assert not re.search(
        "Python|Arrow|RDD", spans_df._jdf.queryExecution().executedPlan().toString()
    )


def test_model_based_redaction_uses_format_and_context(spark):
    cases = {
        "Call me at 555-867-5309 😀 or j@x.example.": "Call me at [PHONE] 😀 or [EMAIL].",
        "Your order 555-867-5309 has shipped": None,
        "ring +1 (979) 555-6697 now": "ring [PHONE] now",
        "password=e3b3ed3cc8548923d6 ok": "password=[SECRET] ok",
        "fixed in commit e3b3ed3cc8548923d6 ok": None,
        "she was born on 12.03.1985": "she was born on [BIRTH_DATE]",
        "the shop opened on 12.03.1985": None,
        "saved 2002-10-27 12:00:00 with key=str.lower": None,
        "jo [at] mail [dot] example": "[EMAIL]",
        "pay GB82WEST12345698765432 today": "pay [BANK_ACCOUNT] today",
        "Licensed under CC BY-NC 4.0, 1999-2024.": None,
        "root@192.0.2.1": "[EMAIL]",
    }
    assert redacted(spark, [*cases, *EDGE_CASE_TEXTS]) == [
        *(after or before for before, after in cases.items()),
        *EDGE_CASE_TEXTS,
    ]


def test_redacts_adjacent_numbers(spark):
    phone = "+1 (843) 555-0172"
    card = "4111111111111111"
    address = "192.0.2.44"
    cases = {
        f"dann {phone} {address} und": "dann [PHONE] [IP] und",
        f"dann {phone} {card} und": "dann [PHONE] [CARD] und",
        f"dann {address} {card} und": "dann [IP] [CARD] und",
        f"dann {card} {card} und": "dann [CARD] [CARD] und",
        "paid with 4111 1111 1111 1111 09 27 today": "paid with [CARD] 09 27 today",
        "try 843-555-0172 843-555-0173 today": "try [PHONE] [PHONE] today",
        "codes 4111111111111112 4111111111111113 here": None,
        "sizes 100 250 1000 2500 5000 10000 here": None,
    }
    assert redacted(spark, list(cases)) == [
        after or before for before, after in cases.items()
    ]


def test_handles_long_texts_and_character_runs_without_truncation(spark):
    runs = ["7" * 200_000, "a" * 200_000 + " @", "1 " * 100_000, "+1" + "(" * 100_000]
    dense = "é a@b.example " * 10_000
    sparse = f"{make_prose(100_000, 1)} 192.0.2.7"
    assert redacted(spark, [*runs, dense, sparse]) == [
        *runs,
        "é [EMAIL] " * 10_000,
        f"{make_prose(100_000, 1)} [IP]",
    ]


def test_model_is_accurate_and_calibrated_on_held_out_sentences(spark):
    held_out_df = generate_synthetic_examples(
        spark, per_template=60, seed=1
    ).withColumnRenamed("spans", "truth")
    rows = personal_data.find_spans(
        held_out_df, personal_data.default_model(spark)
    ).collect()
    positives = [row for row in rows if row.truth]
    true_positives = [
        row
        for row in positives
        if any(span[:3] == tuple(row.truth[0]) for span in row.spans)
    ]
    predictions = [
        (span.probability, bool(row.truth)) for row in rows for span in row.spans
    ]
    mean_probability, precision = np.mean(predictions, axis=0)
    assert len(true_positives) >= 0.95 * len(positives)
    assert precision >= 0.95 and abs(mean_probability - precision) < 0.03


def test_model_spans_have_high_precision_and_recall_on_hand_written_text(spark):
    texts, annotations = zip(*annotated_sentences())
    spans_df = personal_data.find_spans(
        documents(spark, texts), personal_data.default_model(spark)
    )
    predicted = {
        (row.text, *span[:3])
        for row in spans_df.collect()
        for span in row.spans
        if not span.certain
    }
    expected = {
        (text, *span) for text, spans in zip(texts, annotations) for span in spans
    }
    precision, recall = (
        len(predicted & expected) / len(spans) for spans in (predicted, expected)
    )
    assert len(texts) >= 200
    assert min(precision, recall) >= 0.9, (
        precision,
        recall,
        sorted(predicted ^ expected),
    )


def test_boosted_trees_learn_xor_interaction(spark):
    trees = BoostedTrees.fit(
        np.arange(4),
        positives=np.array([0, 90, 100, 0]),
        totals=np.array([100, 90, 100, 110]),
    )
    margins = collect_column(
        spark.range(4).withColumn("margin", trees.margin(F.col("id"))), "margin", "id"
    )
    assert (
        [margin > 3 for margin in margins]
        == [margin > -3 for margin in margins]
        == [False, True, True, False]
    )
