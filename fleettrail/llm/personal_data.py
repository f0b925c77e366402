"""Personal data (PII) detection and redaction with gradient-boosted trees, using only Spark built-in functions.

Generators propose overlapping candidate spans (:mod:`fleettrail.llm.span_candidates`). Boosted trees score each by its
format and context, the score is calibrated into a probability, and a threshold per kind selects the spans to redact.
Well-formed e-mail addresses, IPv4 addresses, card numbers and international phone numbers are always selected.
Each row is processed independently, so there is no shuffle.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettrail.llm.expressions import (
    typed_literal,
    let,
    null_to_empty,
    cumulative_aggregate,
    unique_column_name,
)
from fleettrail.llm.learning import BoostedTrees, fit_logistic, sigmoid
from fleettrail.llm.span_candidates import KINDS, find_candidates
from fleettrail.llm.span_examples import generate_synthetic_examples
from fleettrail.operators.spreading import prevent_inlining
from fleettrail.session import checkpoint


@dataclass(frozen=True)
class SpanModel:
    """Span classifier: boosted trees, a calibration slope and intercept, and a redaction threshold per kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def probability(self, features: Column) -> Column:
        """Return the calibrated probability that a candidate is personal data."""
        return 1 / (
            1 + F.exp(-(self.slope * self.trees.margin(features) + self.intercept))
        )


def fit(
    examples: DataFrame, false_negative_cost: float = 2.0, max_patterns: int = 50_000
) -> SpanModel:
    """Train a model on rows of ``text`` and labelled ``spans`` ``(kind, start, end)``.

    A candidate is positive if it lies within a labelled span of the same kind. Three quarters of the texts train the
    trees. The rest are held out for calibration and for choosing the lowest-cost thresholds, where
    ``false_negative_cost`` is relative to the cost of a false positive. Spark aggregates the candidates into counts
    per feature pattern, and the ``max_patterns`` most frequent are used.
    """
    candidate = F.col("candidate")

    def contains_candidate(span: Column) -> Column:
        return (
            (span.kind == candidate.kind)
            & (span.start <= candidate.start)
            & (candidate.end <= span.end)
        )

    held_out = (F.pmod(F.xxhash64("text"), 4) == 0).alias("held_out")
    patterns = checkpoint(
        examples.select(
            "spans",
            held_out,
            F.explode(find_candidates(null_to_empty("text"))).alias("candidate"),
        )
        .groupBy("held_out", "candidate.kind", "candidate.features")
        .agg(
            F.count_if(F.exists("spans", contains_candidate)).alias("positives"),
            F.count("*").alias("total"),
        )
        .orderBy(F.desc("total"), "features", "held_out")
        .limit(max_patterns)
    )
    training_rows = sorted(
        patterns.filter("NOT held_out")
        .select("features", "positives", "total")
        .collect()
    )
    trees = BoostedTrees.fit(*np.array(training_rows, np.int64).reshape(-1, 3).T)

    scored = patterns.filter("held_out").select(
        "kind", trees.margin(F.col("features")), "positives", "total"
    )
    calibration_rows = sorted(scored.collect())
    margins, positives, totals = (
        np.array([row[1:] for row in calibration_rows], float).reshape(-1, 3).T
    )
    design_matrix = np.column_stack([margins, np.ones_like(margins)])
    slope, intercept = fit_logistic(
        design_matrix, positives, totals, prior=np.array([1.0, 0.0]), stiffness=1.0
    )
    probabilities = sigmoid(slope * margins + intercept)

    def select_threshold(kind: str) -> float:
        kind_mask = np.array([row.kind == kind for row in calibration_rows], bool)

        def cost(threshold: float) -> tuple[float, float]:
            errors = np.where(
                probabilities >= threshold,
                totals - positives,
                false_negative_cost * positives,
            )
            return errors[kind_mask].sum(), abs(
                threshold - 1 / (1 + false_negative_cost)
            )

        # Avoid values near 0 or 1, where a single outlier could determine the threshold.
        return min((percent / 100 for percent in range(20, 85, 5)), key=cost)

    return SpanModel(
        trees, slope, intercept, {kind: select_threshold(kind) for kind in KINDS}
    )


@cache
def default_model(spark: SparkSession) -> SpanModel:
    """Return a model trained on synthetic sentences, cached per session. Use :func:`fit` if you have labelled data."""
    return fit(generate_synthetic_examples(spark))


def find_spans(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Add or replace a ``spans`` column listing the personal data found in ``text``.

    A span is ``(kind, start, end, certain, probability)``. Offsets are 0-based, in code points, and end-exclusive.
    Spans are sorted by start and may overlap, but one selected only by the model is dropped if another contains it.
    Null and empty texts have no spans, and long texts are not truncated. Duplicate rows are preserved, and empty
    input returns no rows.
    """
    return documents.withColumn(
        "spans", prevent_inlining(_select_spans(null_to_empty("text"), model))
    )


def redact(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each detected span in ``text`` with a placeholder for its kind, e.g. ``[EMAIL]``. Nulls are preserved.

    Overlapping spans are merged into one placeholder, using the kind of the first.
    """
    temp_col = unique_column_name(documents, "redacted")
    text = F.col("text")
    redacted_text = let(
        _select_spans(null_to_empty(text), model),
        lambda spans: F.when(F.size(spans) > 0, _replace_spans(text, spans)).otherwise(
            text
        ),
    )
    return (
        documents.withColumn(temp_col, prevent_inlining(redacted_text))
        .withColumn("text", F.col(temp_col))
        .drop(temp_col)
    )


def _select_spans(text: Column, model: SpanModel) -> Column:
    thresholds = typed_literal(model.thresholds, "map<string, double>")

    def score_candidate(candidate: Column) -> Column:
        fields = (
            candidate[name].alias(name) for name in ("kind", "start", "end", "certain")
        )
        return F.struct(
            *fields, model.probability(candidate.features).alias("probability")
        )

    def with_sort_key(span: Column) -> Column:
        return F.struct(
            span.start, -span.end, ~span.certain, -span.probability, span.alias("span")
        )

    def drop_nested_spans(spans: Column, max_ends: Column) -> Column:
        return F.filter(
            spans, lambda span, index: span.certain | (span.end > max_ends[index])
        )

    selected = F.filter(
        F.transform(find_candidates(text), score_candidate),
        lambda span: span.certain | (span.probability >= thresholds[span.kind]),
    )
    sorted_spans = F.sort_array(F.transform(selected, with_sort_key))["span"]
    return let(
        sorted_spans,
        lambda spans: let(
            _running_max_end(spans), lambda max_ends: drop_nested_spans(spans, max_ends)
        ),
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return F.array_prepend(cumulative_aggregate(spans["end"], F.greatest), 0)


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, slicing a character array because each substring would rescan from the start."""

    def rebuild_text(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def redact_segment(span: Column, index: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            return F.when(
                span.start >= max_ends[index],
                F.concat(slice_text(max_ends[index], span.start), placeholder),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.size(characters))
        return F.concat(F.array_join(F.transform(spans, redact_segment), ""), suffix)

    return let(
        F.split(text, ""),
        lambda characters: let(
            _running_max_end(spans), lambda max_ends: rebuild_text(characters, max_ends)
        ),
    )
