"""Test the sparse source divergence audit against a dense pure-Python reference."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import functions as F

from fleettrail.llm import queries
from fleettrail.llm.divergence import Smoothing, SourceAudit
from tests.llm.support import EDGE_CASE_TEXTS, make_prose, table, write_corpus


def compute_dense_audit(rows, top_k):
    """Compute the source-pair and distinctive-term reports from a dense vector per (lang, source) group."""
    term_counts = defaultdict(Counter)
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        term_counts[lang or "", source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_distribution(lang, counts):
        vocabulary = [
            term for term, doc_freq in doc_freqs[lang].items() if doc_freq >= 3
        ]
        total = sum(counts[term] + 1 for term in vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocabulary}

    def rank_items(group, scores):
        ordered = sorted(scores.items(), key=lambda pair: (-pair[1], pair[0].encode()))
        return [
            (*group, item, score, rank) for rank, (item, score) in enumerate(ordered, 1)
        ]

    pairs, terms = [], []
    for (lang, source), source_counts in term_counts.items():
        counts_by_source = {
            other: other_counts
            for (other_lang, other), other_counts in term_counts.items()
            if other_lang == lang
        }
        p, baseline = compute_distribution(lang, source_counts), compute_distribution(
            lang, sum(counts_by_source.values(), Counter())
        )
        other_distributions = {
            other: compute_distribution(lang, other_counts)
            for other, other_counts in counts_by_source.items()
            if other != source
        }
        divergences = {
            other: sum((p[term] - q[term]) ** 2 // q[term] for term in p)
            for other, q in other_distributions.items()
        }
        term_scores = {
            term: (p[term] - q) ** 2 // q
            for term, q in baseline.items()
            if source_counts[term] and p[term] > q
        }
        pairs += rank_items((lang, source), divergences)
        terms += rank_items((lang, source), term_scores)[:top_k]
    return sorted(pairs), sorted(terms)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = rng.choices(["web", "web", "web", "books", "news", None, ""], k=90)
    docs = [
        (make_prose(rng.randrange(60), n, 40 * len(source or "x")), "en", source)
        for n, source in enumerate(sources)
    ]
    docs += [
        (make_prose(50_000, 1, vocabulary=300), "en", "books"),
        ("1 2 3", "en", "no terms"),
        ("rare", "en", "rare"),
    ]
    docs += [
        (text, None, source)
        for text in [*EDGE_CASE_TEXTS, "ÉCOLE école Ecole ～ 😀"]
        for source in "aa～😀"
    ]
    docs += [
        ("only twice", "de", "a"),
        ("only twice", "de", "b"),
        ("once", "de", "c"),
        ("alone", "fr", "a"),
    ]
    return [(index % 50, *row) for index, row in enumerate(docs)]


@pytest.mark.parametrize("shelf_terms", [10_000, 120])
def test_reports_match_dense_reference_regardless_of_vocabulary_shard_size(
    spark, rows, shelf_terms, monkeypatch
):
    original_fit, models = CountVectorizer.fit, []
    monkeypatch.setattr(
        CountVectorizer,
        "fit",
        lambda *args: models.append(original_fit(*args)) or models[-1],
    )
    conflicting_columns = dict.fromkeys(
        ["term", "terms", "count", "shelf", "vector", "item", "rank"], F.lit("own")
    )
    audit = SourceAudit.of(
        table(spark, "documents", rows).withColumns(conflicting_columns),
        shelf_terms=shelf_terms,
    )
    assert (
        sorted(audit.source_pairs().collect()),
        sorted(audit.telling_terms(7).collect()),
    ) == compute_dense_audit(rows, 7)
    assert max(len(model.vocabulary) for model in models) <= 1.2 * shelf_terms


def test_report_matches_hand_computed_example(spark, tmp_path):
    # The smoothed probabilities of x and y are 4/6 and 2/6 in a, 2/6 and 4/6 in b, and 5/10 each across the language.
    rows = [
        (0, "x X", "en", "a"),
        (1, "x y", "en", "a"),
        (2, "x, y", "en", "b"),
        (3, "y y z", "en", "b"),
    ]
    report_df = queries.source_divergences(
        spark, write_corpus(tmp_path, documents=rows)
    )
    assert sorted(report_df.filter("source = 'a'").collect()) == [
        ("en", "a", "pair", "b", 333_333_332 + 166_666_666, 1),
        ("en", "a", "term", "x", 55_555_555, 1),
    ]


def test_smoothing_is_exact_for_counts_above_nine_billion(spark):
    count = 7 * 10**12 + 1
    total = 2 * 10**13
    n_terms = 10**9
    counts_df = spark.sql(
        f"SELECT {count}L AS count, {total}L AS total, {n_terms}L AS n_terms"
    )
    assert counts_df.select(Smoothing().share("count", "total")).first()[
        0
    ] == 1 + 10**9 * (count + 1) // (total + n_terms)


def test_empty_corpus_produces_empty_reports(spark, tmp_path):
    assert queries.source_divergences(spark, write_corpus(tmp_path)).collect() == []
