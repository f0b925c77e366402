"""Tests for toxicity scoring: held-out accuracy and automata versus brute-force edit distance. Insults are synthetic."""

import os
import random
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleettrail.llm import queries, toxicity
from fleettrail.llm.lexicon import Lexicon, max_edit_distance
from fleettrail.llm.toxicity import ToxicityModel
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


def edit_distance(word, term):
    row = list(range(len(term) + 1))
    for i, word_char in enumerate(word, 1):
        prev_row, row = row, [i]
        for j, term_char in enumerate(term):
            row.append(
                min(
                    prev_row[j] + (word_char != term_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def score_texts(spark, model, texts):
    return collect_column(
        toxicity.score(
            documents(spark, texts).withColumn("score", F.lit("own")), model
        ),
        "score",
        "doc_id",
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("abé", min_size=1, max_size=11)),
    st.lists(st.text("abéx", max_size=12)),
)
def test_automata_find_nearest_term(terms, query_words):
    lexicon = Lexicon(terms)
    for word in [
        *query_words,
        *(term[1:] for term in terms),
        *(term[:2] + "x" + term[3:] + "a" for term in terms),
    ]:
        candidates = [(edit_distance(word, term), term) for term in terms]
        assert lexicon.match(word) == min(
            (pair for pair in candidates if pair[0] <= max_edit_distance(pair[1])),
            default=None,
        )


def test_obfuscated_abuse_scores_high_and_quotations_score_low(spark):
    abusive = [
        "You idiot!",
        "you are a stupid m0r0n",
        "what a worthles, pathetik loozer",
    ]
    abusive += ['"Fine," you idiot', "idiot$$$"]
    harmless = [
        'The letter read "go away, you idiot" and was unsigned.',
        "The word moron was once a medical term.",
        "> you idiot\nPlease keep it civil.",
        "He is not stupid.",
        "A scrum on the lawn.",
        "Move your batch closer and lower.",
    ]
    assert all(score >= 0.7 for score in score_texts(spark, ToxicityModel(), abusive))
    assert all(
        0 < score < 0.5
        for score in score_texts(spark, ToxicityModel(), [*harmless, *EDGE_CASE_TEXTS])
    )


def test_detects_toxicity_at_end_of_long_text(spark):
    clean_score, toxic_score = score_texts(
        spark,
        ToxicityModel(),
        [make_prose(100_000, 1), make_prose(100_000, 1) + " you idiot" * 500],
    )
    assert clean_score < 0.1 and toxic_score > 0.9


def test_single_direct_insult_or_threat_is_not_diluted_by_long_text(spark):
    openings = [
        "You are an idiot.",
        "I will fucking end you.",
        "I will kill you.",
        "Kill the job that you began.",
    ]
    scores = score_texts(
        spark,
        ToxicityModel(),
        [f"{opening} {make_prose(900, 1)}" for opening in openings],
    )
    assert [
        scores[0] >= 0.7,
        scores[1] > 4 * scores[3],
        scores[2] >= 0.7,
        scores[3] < 0.05,
    ] == [True] * 4


def test_scores_match_brute_force_lexicon(spark, monkeypatch):
    class BruteForceLexicon(list):
        def match(self, word):
            candidates = ((edit_distance(word, term), term) for term in self)
            return min(
                (pair for pair in candidates if pair[0] <= max_edit_distance(pair[1])),
                default=None,
            )

    rng = random.Random(1)
    model = ToxicityModel(learned_terms=["grobnak"], uses={"grobnak": (0, 30)})
    terms = [*model.seed_terms, *model.learned_terms]
    misspellings = [
        term[:index] + replacement + term[index + 1 :]
        for term in terms
        for index in (0, 3)
        for replacement in ("", "x", "xy")
    ]
    texts = [
        " ".join(
            rng.choices([*terms, *misspellings, *["you", "said", "plain"] * 200], k=12)
        )
        for _ in range(60)
    ]
    automata_scores = score_texts(spark, model, texts)
    monkeypatch.setattr(toxicity, "Lexicon", BruteForceLexicon)
    margins = (
        np.array(list(map(toxicity._FeatureExtractor(model).features, texts)))
        @ model.weights
    )
    assert (
        np.allclose(automata_scores, 1 / (1 + np.exp(-margins)))
        and len(set(automata_scores)) > 40
    )


def test_fit_does_not_limit_learned_term_count_or_length(spark):
    terms = sorted({*words(2_200, 1), "x" * 60})
    texts = [
        (
            " ".join(random.Random(n).sample(terms, len(terms)))
            if n < 6
            else make_prose(9, n, 5)
        )
        for n in range(80)
    ]
    labels_df = table(
        spark, "labels", [(doc_id, 1, int(doc_id < 6)) for doc_id in range(80)]
    )
    assert (
        sorted(toxicity.fit(documents(spark, texts), labels_df).learned_terms) == terms
        and len(terms) > 2_000
    )


def test_fit_learns_new_terms_without_flagging_similar_benign_words(spark):
    rng, texts = random.Random(1), []
    for doc_id in range(300):
        injected = (
            rng.choices(["grobnak", "snarfle", "drekkit"], k=3)
            if doc_id % 5 == 0
            else ["closer", "laser"]
        )
        texts.append(
            " ".join(
                rng.sample(
                    [*words(80, doc_id, vocabulary=500), *injected], 80 + len(injected)
                )
            )
        )
    duplicates = [f"{make_prose(40, 0)} grobnak grobnak"] * 150
    labels = [
        (doc_id, 1, int(doc_id % 5 == 0 or doc_id >= 300)) for doc_id in range(451)
    ]
    labels += [(1, None, None), (0, 1, 1)]
    model = toxicity.fit(
        documents(spark, [*texts, *duplicates, None]), table(spark, "labels", labels)
    )

    assert set(model.learned_terms[:3]) == {"grobnak", "snarfle", "drekkit"}
    suffixes = [
        "snarfle grobnak",
        "grobnack snarffle drekit",
        "closer laser closer laser",
        "",
    ]
    scores = score_texts(
        spark, model, [f"{make_prose(40, 0)} {suffix}" for suffix in suffixes]
    )
    assert [score >= 0.7 for score in scores] == [True, True, False, False]


def test_model_has_high_precision_and_recall_on_held_out_documents(spark):
    corpus_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored_df = queries.toxicity_scores(spark, corpus_dir).join(
        spark.read.parquet(f"{corpus_dir}/labels.parquet"), "doc_id"
    )
    rows = scored_df.filter("held_out").collect()
    true_positives = sum(row.toxic and row.predicted for row in rows)
    assert sum(row.predicted and not row.toxic for row in rows) <= 0.03 * true_positives
    assert true_positives >= 0.9 * sum(row.toxic for row in rows)
    # Low-quality documents inherit their source text's label but often none of its insults.
    # Require higher recall on the remaining documents.
    assert (
        sum(row.toxic and row.quality and not row.predicted for row in rows)
        <= 0.05 * true_positives
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_data, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 3 == 1

    flipped_labels = [
        (doc_id, 1, toxic ^ is_held_out(doc_id))
        for doc_id, _, toxic in read_saved_rows(small_data, "labels")
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=read_saved_rows(small_data, "documents"),
        labels=flipped_labels,
    )
    baseline_rows, flipped_rows = (
        sorted(queries.toxicity_scores(spark, path).collect())
        for path in (small_data, corpus_dir)
    )
    assert baseline_rows == flipped_rows
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.7)
        for row in baseline_rows
    )
