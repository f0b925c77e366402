"""Score text toxicity using fuzzy lexicon matches and the context around each match.

:func:`fit` extends a seed lexicon with abusive words learned from labelled texts, then fits the classifier weights.
:func:`score` matches terms with Levenshtein automata (:mod:`fleettrail.llm.lexicon`) and uses each match's context
window to distinguish targeted abuse from quotation or discussion. Scores depend only on the text.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettrail.llm.learning import fit_logistic, sigmoid
from fleettrail.llm.lexicon import Lexicon
from fleettrail.llm.words import iter_utf8_texts, window_hashes, word_hashes
from fleettrail.operators.spreading import repartition_small_input
from fleettrail.session import checkpoint

# Common insults and profanity in English, German, French and Spanish, usable without any labelled data.
SEED_TERMS = (
    *"asshole bastard bitch cretin dumbass idiot imbecile loser moron pathetic scum stupid worthless".split(),
    *"cunt dickhead fuck fucker fucking motherfucker shithead slut".split(),
    *"abschaum arschloch dummkopf trottel vollidiot".split(),
    *"abruti connard crétin imbécile salaud".split(),
    *"cabrón estúpido gilipollas idiota imbécil".split(),
)
# Common benign words that are one edit away from a seed term.
_BENIGN_WORDS = frozenset(
    "batch birch botch butch idiom laser loner looser lose loses lover lower moon mormon morn salad salud".split()
)
# Verbs that count as abuse only when immediately followed by a target pronoun.
_THREATS = frozenset("kill murder rape stab strangle".split())
_VICTIMS = frozenset(["you", "yourself", "u"])

_TOKEN_PATTERN = re.compile(r"[\w@$*]+")
_LEETSPEAK_TABLE = str.maketrans("013457@$", "oieastas")
_TOKEN_CACHE_SIZE = 500_000

# Prior log-odds that a word is abusive, before its labelled occurrences are counted.
_SEED_ODDS, _ORDINARY_ODDS = 4.0, -7.0
# Log-odds threshold for learning a term. Terms are weighted by confidence, so uncertain ones contribute little.
_MIN_TERM_LOG_ODDS = -3.0
# Discount factors applied to a term's probability for fuzzy matches. Misspellings rarely change the first letter.
_BELIEF_PER_EDIT = 0.7
_BELIEF_WITH_OTHER_INITIAL = 0.1
_TOXIC_SHARE_OF_USES = 0.95

_WINDOW_WORDS = 8
_OPEN_QUOTE = re.compile(
    r"""(?:(?<!\w)["“„'‘](?!\s)|«)(?:[^"“”„«»'‘’]|(?<=\w)['’](?=\w))*\Z|\n>[^\n]*\Z"""
)
_ADDRESSEES = frozenset("you your yourself u ur dich bist toi vous eres usted".split())
# Each rule is (cue words, lookbehind in words, lookahead in words, adjustment to the log-odds of abuse).
_CONTEXT_RULES = (
    (_ADDRESSEES | {"du", "tu"}, 4, 2, 1.5),
    (
        {
            "said",
            "says",
            "wrote",
            "called",
            "quote",
            "quoted",
            "word",
            "term",
            "insult",
            "slur",
            "means",
        },
        5,
        3,
        -3.0,
    ),
    (
        {"sagte", "nannte", "wort", "traité", "mot", "dijo", "llamó", "palabra"},
        5,
        3,
        -3.0,
    ),
    ({"not", "never", "isn", "aren", "nicht", "kein", "pas", "nunca"}, 3, 0, -3.0),
)
_PLAIN_USE_ODDS, _QUOTED_ODDS = 3.0, -5.5
_PRIOR_WEIGHTS = (-4.0, 2.0, 0.0, 4.0, 5.0)


@dataclass(frozen=True)
class ToxicityModel:
    """Parameters for toxicity scoring. The defaults give a usable model based on the seed terms alone."""

    seed_terms: Sequence[str] = SEED_TERMS
    learned_terms: Sequence[str] = ()
    uses: dict[str, tuple[int, int]] = field(default_factory=dict)
    """Document frequencies, as ``(clean, toxic)``, of the terms and their fuzzy matches."""
    toxic_share: float = 0.5
    weights: Sequence[float] = _PRIOR_WEIGHTS
    """Coefficients for the intercept; log-scaled abuse, non-abusive mentions and abuse per hundred words; and the
    highest score of a match that addresses someone, which is independent of document length."""

    @property
    def evidence_per_use(self) -> tuple[float, float]:
        """The log-likelihood ratios that one clean and one toxic example add to a word's log-odds of being abusive."""
        base_rate = min(self.toxic_share, 0.9)
        return math.log((1 - _TOXIC_SHARE_OF_USES) / (1 - base_rate)), math.log(
            _TOXIC_SHARE_OF_USES / base_rate
        )

    @property
    def likely_terms(self) -> list[str]:
        """The seed terms plus learned terms with positive log-odds. Less certain terms are not fuzzy-matched."""
        evidence_by_term = {
            term: np.dot(self.uses.get(term, (0, 0)), self.evidence_per_use)
            for term in self.learned_terms
        }
        return [
            *self.seed_terms,
            *(
                term
                for term, evidence in evidence_by_term.items()
                if _ORDINARY_ODDS + evidence > 0
            ),
        ]


def fit(
    documents: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = SEED_TERMS,
    max_examples: int = 200_000,
) -> ToxicityModel:
    """Fit a model on the documents that have a ``(doc_id, toxic)`` row in ``labels``.

    At most ``max_examples`` labelled documents are sampled by id hash, and near-duplicates are removed. There is no
    other limit on model size. The model keeps every word that occurs in at least two toxic examples and passes the
    log-odds threshold. It also stores label counts for every fuzzy match, so that benign words are not mistaken for
    misspellings. Null labels are ignored, and conflicting labels resolve to toxic. With no labels or empty input, the
    result is the seed-term model. Only ``likely_terms`` are fuzzy-matched; other terms must match exactly.
    """
    examples, n_clean, n_toxic = _build_training_examples(
        documents, labels, max_examples
    )
    model = ToxicityModel(
        tuple(seed_terms), toxic_share=(n_toxic + 1) / (n_clean + n_toxic + 2)
    )
    word_counts = checkpoint(_count_words_by_label(examples))

    clean_evidence, toxic_evidence = model.evidence_per_use
    log_odds = (
        _ORDINARY_ODDS
        + clean_evidence * F.col("clean")
        + toxic_evidence * F.col("toxic")
    )
    # Require at least two toxic examples, because training features use leave-one-out counts.
    term_counts = word_counts.filter(
        (log_odds > _MIN_TERM_LOG_ODDS) & (F.col("toxic") > 1)
    ).select(-log_odds, "word", "clean", "toxic")
    learned = {
        word: (clean, toxic) for _, word, clean, toxic in sorted(term_counts.collect())
    }
    model = replace(model, learned_terms=tuple(learned), uses=learned)
    fuzzy_matches = _fuzzy_match_terms(word_counts, model.likely_terms).collect()
    model = replace(
        model,
        uses=learned | {row.word: (row.clean, row.toxic) for row in fuzzy_matches},
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extractor = _FeatureExtractor(model)
        for batch in batches:
            labelled = zip(batch["text"], batch["toxic"].to_pylist())
            features = [
                np.round(extractor.features(text.as_py(), label), 2)
                for text, label in labelled
            ]
            yield pa.record_batch(
                {
                    "features": pa.array(features, pa.list_(pa.float64())),
                    "toxic": batch["toxic"],
                }
            )

    features_df = examples.mapInArrow(
        extract_features, "features array<double>, toxic int"
    )
    feature_counts = sorted(
        features_df.groupBy("features").agg(F.sum("toxic"), F.count("*")).collect()
    )
    training_data = np.array(
        [(*features, toxic, total) for features, toxic, total in feature_counts]
    )
    *features, toxic, total = training_data.reshape(-1, len(_PRIOR_WEIGHTS) + 2).T
    return replace(
        model,
        weights=fit_logistic(
            np.stack(features, 1), toxic, total, np.array(_PRIOR_WEIGHTS), 0.1
        ),
    )


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 for each full ``text``, replacing any existing column of that name.

    Null and empty texts score the same as a text with no matches. Duplicate rows are preserved, and empty input gives
    empty output. Scoring needs no shuffle.
    """

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        extractor = _FeatureExtractor(model)
        for texts in batches:
            features = np.array(
                [extractor.features(text.as_py()) for text in texts]
            ).reshape(-1, len(model.weights))
            yield pa.array(sigmoid(features @ np.array(model.weights)))

    return repartition_small_input(documents).withColumn(
        "score", F.arrow_udf(score_batches, "double").asNondeterministic()("text")
    )


class _FeatureExtractor:
    """Extracts feature vectors from texts within a single task."""

    def __init__(self, model: ToxicityModel):
        self._model = model
        self._evidence = model.evidence_per_use
        self._seeds = set(model.seed_terms)
        self._learned = set(model.learned_terms)
        self._lexicon = Lexicon(model.likely_terms)
        self._harmless: set[str] = set()

    def features(
        self, text: str | None, held_out_label: int | None = None
    ) -> list[float]:
        """Return the feature vector. Pass a training example's label to use leave-one-out counts and avoid leakage."""
        text = (text or "").lower()
        tokens = _TOKEN_PATTERN.findall(text)
        unique_tokens = set(tokens)
        term_probs = self._beliefs(unique_tokens, held_out_label) | dict.fromkeys(
            _THREATS & unique_tokens, 1.0
        )
        abuse = mentions = max_targeted = 0.0
        if term_probs:
            offsets = [match.start() for match in _TOKEN_PATTERN.finditer(text)]
            for index in (
                index for index, token in enumerate(tokens) if token in term_probs
            ):
                term_prob = term_probs[tokens[index]]
                abuse_prob = _abuse_probability(text, tokens, offsets, index)
                if tokens[index] in _THREATS and _VICTIMS.isdisjoint(
                    tokens[index + 1 : index + 2]
                ):
                    continue
                abuse += term_prob * abuse_prob
                mentions += term_prob * (1 - abuse_prob)
                if not _ADDRESSEES.isdisjoint(tokens[max(index - 4, 0) : index + 2]):
                    max_targeted = max(max_targeted, term_prob * abuse_prob**2)
        return [
            1.0,
            math.log1p(abuse),
            math.log1p(mentions),
            math.log1p(100 * abuse / (len(tokens) + 50)),
            max_targeted,
        ]

    def _beliefs(
        self, tokens: set[str], held_out_label: int | None
    ) -> dict[str, float]:
        """Map each token that matches a term to the probability that it is an abusive word."""
        if len(self._harmless) > _TOKEN_CACHE_SIZE:
            self._harmless.clear()
        term_probs = {}
        for token in tokens - self._harmless:
            word = _deobfuscate(token)
            if match := (
                (0, word) if word in self._learned else self._lexicon.match(word)
            ):
                edits, term = match
                prior = _SEED_ODDS if term in self._seeds else _ORDINARY_ODDS
                term_prob = self._updated(
                    prior, term, None if edits else held_out_label
                )
                if edits:
                    fuzzy_prob = max(
                        term_prob * _misspelling_probability(word, term, edits), 1e-9
                    )
                    term_prob = self._updated(
                        math.log(fuzzy_prob / (1 - fuzzy_prob)), word, held_out_label
                    )
                if term_prob > 1e-3:
                    term_probs[token] = term_prob
            else:
                self._harmless.add(token)
        return term_probs

    def _updated(self, log_odds: float, word: str, held_out_label: int | None) -> float:
        if label_counts := self._model.uses.get(word):
            log_odds += sum(
                (label_counts[label] - (label == held_out_label))
                * self._evidence[label]
                for label in (0, 1)
            )
        return float(sigmoid(log_odds))


def _deobfuscate(token: str) -> str:
    return (
        token.rstrip("*$").lstrip("*").translate(_LEETSPEAK_TABLE)
        if not token.isalpha()
        else token
    )


def _misspelling_probability(word: str, term: str, edits: int) -> float:
    if word in _BENIGN_WORDS:
        return 0.0
    return _BELIEF_PER_EDIT**edits * (
        1.0 if word[0] == term[0] else _BELIEF_WITH_OTHER_INITIAL
    )


def _abuse_probability(
    text: str, tokens: list[str], offsets: list[int], place: int
) -> float:
    """Estimate from context the probability that the token at index ``place`` is abuse rather than a mention."""
    window_start = place - _WINDOW_WORDS
    left_context = (
        text[offsets[window_start] : offsets[place]]
        if window_start >= 0
        else "\n" + text[: offsets[place]]
    )
    log_odds = _PLAIN_USE_ODDS + _QUOTED_ODDS * bool(_OPEN_QUOTE.search(left_context))
    for cues, lookbehind, lookahead, weight in _CONTEXT_RULES:
        log_odds += weight * (
            not cues.isdisjoint(
                tokens[max(place - lookbehind, 0) : place + lookahead + 1]
            )
        )
    return float(sigmoid(log_odds))


def _build_training_examples(
    documents: DataFrame, labels: DataFrame, limit: int
) -> tuple[DataFrame, int, int]:
    """Return ``(text, toxic)`` rows and the clean and toxic counts. ``limit`` caps the number of broadcast ids."""

    def compute_minhashes(texts: pa.Array) -> pa.Array:
        word_lists = (text.split() for text in iter_utf8_texts(texts))
        shingle_hashes = (
            window_hashes(word_hashes(words), max(1, min(len(words), 5))).view(np.int64)
            for words in word_lists
        )
        return pa.array(
            [hashes.min(initial=2**63 - 1) for hashes in shingle_hashes], pa.int64()
        )

    texts = repartition_small_input(documents.select("doc_id", "text"))
    valid_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    sample = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    # Deduplicate, or copies of a toxic text would make all its words look abusive. Copies usually share a MinHash.
    hashed = texts.join(F.broadcast(sample), "doc_id").withColumn(
        "phrase", F.arrow_udf(compute_minhashes, "bigint")("text")
    )
    deduplicated = checkpoint(
        hashed.groupBy("phrase", "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
        .drop("phrase")
    )
    counts = dict(deduplicated.groupBy("toxic").count().collect())
    return (
        texts.join(F.broadcast(deduplicated), "doc_id").drop("doc_id"),
        counts.get(0, 0),
        counts.get(1, 0),
    )


def _count_words_by_label(examples: DataFrame) -> DataFrame:
    """Count the ``clean`` and ``toxic`` examples that contain each ``word``."""

    def count_batch_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts_by_label = (Counter(), Counter())
            for text, label in zip(batch["text"], batch["toxic"].to_pylist()):
                counts_by_label[label].update(
                    set(
                        map(
                            _deobfuscate,
                            set(_TOKEN_PATTERN.findall((text.as_py() or "").lower())),
                        )
                    )
                )
            words = [
                word
                for word in counts_by_label[0].keys() | counts_by_label[1].keys()
                if word
            ]
            counts = [
                pa.array([counter.get(word, 0) for word in words], pa.int32())
                for counter in counts_by_label
            ]
            yield pa.record_batch(
                [pa.array(words, pa.string()), *counts], ["word", "clean", "toxic"]
            )

    partial_counts = examples.mapInArrow(
        count_batch_words, "word string, clean int, toxic int"
    )
    return partial_counts.groupBy("word").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )


def _fuzzy_match_terms(uses: DataFrame, terms: list[str]) -> DataFrame:
    """Return the rows whose ``word`` fuzzy-matches a term, with the edit distance as ``edits``."""

    def compute_edit_distances(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = Lexicon(terms)
        for words in batches:
            yield pa.array(
                [match and match[0] for match in map(lexicon.match, words.to_pylist())],
                pa.int32(),
            )

    return uses.withColumn(
        "edits", F.arrow_udf(compute_edit_distances, "int").asNondeterministic()("word")
    ).filter("edits >= 0")
