"""Audit how term distributions differ between the sources of each language, using exact integer arithmetic.

A *group* is a ``(lang, source)`` pair. For each group, and each language overall, every term in the language's
vocabulary has a *share*: its smoothed relative frequency in fixed point. The chi-square divergence is the sum over
all terms of ``floor((p - q)^2 / q)``, where p is the term's share and q is its reference share.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleettrail.llm.expressions import null_to_empty
from fleettrail.llm.term_vectors import (
    MIN_DOCUMENT_FREQUENCY,
    TERMS_PER_SHARD,
    count_terms,
)
from fleettrail.operators.spreading import lookup
from fleettrail.session import checkpoint

TOP_TERMS = 200

_GROUP_KEYS = ["lang", "source"]
_PAIR_KEYS = ["group_id", "other_id"]


@dataclass(frozen=True)
class Smoothing:
    """Additive smoothing of counts into shares: ``1 + floor(scale * (count + prior) / (total + prior * n_terms))``."""

    scale: int = 1_000_000_000
    prior: int = 1

    def share(self, count: str, total: str) -> Column:
        """Return the smoothed share, or 1 if the vocabulary is empty. Falls back to decimals to avoid 64-bit overflow."""
        smoothed = f"bigint({count} + {self.prior})"
        div_sql = f"DIV nullif({total} + {self.prior} * n_terms, 0)"
        bigint_sql, decimal_sql = (
            f"{expr} * {self.scale} {div_sql}"
            for expr in (smoothed, f"{smoothed}::decimal(20, 0)")
        )
        return F.expr(
            f"1 + coalesce(if({smoothed} < {2**63 // self.scale}, {bigint_sql}, {decimal_sql}), 0)"
        )


@dataclass(frozen=True)
class SourceAudit:
    """Precomputed term counts for building reports without rescanning the corpus."""

    groups: DataFrame
    """One row per group, with its ``group_id`` and ``total`` and its language's ``lang_total`` and ``n_terms``."""
    vocabulary: DataFrame
    shares: DataFrame
    """The ``count`` and ``share`` of each term seen in a group, plus ``blank``, the group's share for an unseen term."""
    smoothing: Smoothing

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        min_documents: int = MIN_DOCUMENT_FREQUENCY,
        smoothing: Smoothing = Smoothing(),
        shelf_terms: int = TERMS_PER_SHARD,
    ) -> "SourceAudit":
        """Build an audit from the term counts of untruncated texts; see :func:`fleettrail.llm.term_vectors.count_terms`.

        A null ``text``, ``lang`` or ``source`` is treated as an empty string. Groups with no terms are included. Duplicate
        rows are each counted, other columns are ignored regardless of name, and empty input gives empty reports.
        """
        vocabulary, counts = count_terms(documents, min_documents, shelf_terms)
        zeros_df = documents.select(
            *(null_to_empty(name).alias(name) for name in _GROUP_KEYS),
            F.lit(0).alias("count"),
        )
        totals = (
            zeros_df.union(counts.select(*_GROUP_KEYS, "count"))
            .groupBy(*_GROUP_KEYS)
            .agg(F.sum("count").alias("total"))
        )
        stats_df = lookup(
            totals,
            vocabulary.groupBy("lang").agg(F.count("*").alias("n_terms")),
            ["lang"],
        ).fillna(0)
        derived_columns = {
            "lang_total": F.sum("total").over(Window.partitionBy("lang")),
            "blank": smoothing.share("0", "total"),
        }
        groups = checkpoint(
            stats_df.withColumns(derived_columns).withColumn(
                "group_id", F.monotonically_increasing_id()
            )
        )
        share = smoothing.share("count", "total").alias("share")
        shares = lookup(counts, groups, _GROUP_KEYS, "inner").select(
            "term_id", "group_id", share, "blank", "count"
        )
        return cls(groups, vocabulary, checkpoint(shares), smoothing)

    def source_pairs(self) -> DataFrame:
        """Return each group's divergence from every other source in its language: ``lang, source, item, value, rank``.

        ``item`` is the other source. Ranks start at 1 in descending ``value`` order, with ties broken by ``item`` bytes.

        To avoid dense vectors, a baseline is computed as if the two groups had no terms in common, which needs only a
        histogram of each group's shares. Corrections for common terms are then computed for both directions in one
        pass, and partially aggregated before the shuffle.
        """
        other_groups = self.groups.selectExpr(
            "lang", "source AS item", "group_id AS other_id", "blank AS other_blank"
        )
        pairs = checkpoint(
            lookup(self.groups, other_groups, ["lang"], "inner").filter(
                "group_id <> other_id"
            )
        )
        histograms = checkpoint(
            self.shares.groupBy("group_id", "share").agg(F.count("*").alias("terms"))
        )
        left_df = lookup(histograms, pairs, ["group_id"], "inner")
        right_df = lookup(
            histograms.toDF("other_id", "other_share", "terms"),
            pairs,
            ["other_id"],
            "inner",
        )
        unseen_divergence = _divergence("blank", "other_blank")
        contributions = (
            pairs.select(
                *_PAIR_KEYS, (F.col("n_terms") * unseen_divergence).alias("amount")
            )
            .union(
                left_df.select(
                    *_PAIR_KEYS,
                    F.col("terms")
                    * (_divergence("share", "other_blank") - unseen_divergence),
                )
            )
            .union(
                right_df.select(
                    *_PAIR_KEYS,
                    F.col("terms")
                    * (_divergence("blank", "other_share") - unseen_divergence),
                )
            )
            .union(self._corrections())
        )
        divergences = contributions.groupBy(*_PAIR_KEYS).agg(
            F.sum("amount").alias("value")
        )
        return _rank_within_group(
            pairs.join(divergences, _PAIR_KEYS).select(*_GROUP_KEYS, "item", "value")
        )

    def telling_terms(self, top_n: int = TOP_TERMS) -> DataFrame:
        """Return each group's ``top_n`` most overrepresented terms for its language, ranked as in :meth:`source_pairs`.

        Each task emits only its local top terms per group, so a large source is never shuffled into a single task.
        """
        terms = (
            self.shares.groupBy("term_id")
            .agg(F.sum("count").alias("lang_count"))
            .join(self.vocabulary, "term_id")
        )
        stats_df = lookup(
            terms,
            self.groups.select("lang", "lang_total", "n_terms").distinct(),
            ["lang"],
            "inner",
        )
        baseline_df = stats_df.select(
            "term_id",
            "term",
            self.smoothing.share("lang_count", "lang_total").alias("usual"),
        )
        overused_df = lookup(
            self.shares.join(baseline_df, "term_id").filter("share > usual"),
            self.groups,
            ["group_id"],
            "inner",
        )
        scored_df = overused_df.select(
            *_GROUP_KEYS,
            F.col("term").alias("item"),
            _divergence("share", "usual").alias("value"),
        )
        return _rank_within_group(scored_df).filter(F.col("rank") <= top_n)

    def _corrections(self) -> DataFrame:
        """Compute the common-term correction for each ordered pair of groups. A term has at most one row per source."""

        def sum_corrections(
            share: str, unseen_share: str, other_share: str, other_unseen_share: str
        ) -> Column:
            baseline = _divergence(share, other_unseen_share) + _divergence(
                unseen_share, other_share
            )
            return F.sum(
                _divergence(share, other_share)
                + _divergence(unseen_share, other_unseen_share)
                - baseline
            )

        shares = self.shares.drop("count")
        common_terms = shares.join(
            shares.toDF("term_id", "other_id", "other_share", "other_blank"), "term_id"
        )
        corrections = (
            common_terms.filter("group_id < other_id")
            .groupBy(*_PAIR_KEYS)
            .agg(
                sum_corrections("share", "blank", "other_share", "other_blank").alias(
                    "forth"
                ),
                sum_corrections("other_share", "other_blank", "share", "blank").alias(
                    "back"
                ),
            )
        )
        return corrections.selectExpr(
            "stack(2, group_id, other_id, forth, other_id, group_id, back)"
        )


def _divergence(share: str, reference: str) -> Column:
    return F.expr(f"({share} - {reference}) * ({share} - {reference}) DIV {reference}")


def _rank_within_group(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy(*_GROUP_KEYS).orderBy(F.desc("value"), "item")
        ),
    )
