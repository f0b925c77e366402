"""An additive model for high-cardinality categorical features, such as map cells or stop pairs.

It is fitted with aggregations and applied with joins, so neither the data nor the model has to fit on a single node.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettrail.operators.spreading import lookup
from fleettrail.session import checkpoint


@dataclass(frozen=True)
class GroupEffects:
    """A global mean and a table of additive effects for each set of grouping keys."""

    mean: float | None
    effects: Mapping[tuple[str, ...], DataFrame]

    @classmethod
    def fit(
        cls, df: DataFrame, target: str, groupings: Mapping[tuple[str, ...], float]
    ) -> "GroupEffects":
        """Fit each grouping in order on the residuals of the previous ones.

        ``groupings`` maps grouping keys to a pseudo-count that is added to every group's row count. This shrinks the
        effects of groups with few observations towards zero.
        """
        model = cls(df.agg(F.avg(target)).first()[0], {})
        for keys, pseudo_count in groupings.items():
            effect = F.sum(F.col(target) - F.col("estimate")) / (
                F.count("*") + pseudo_count
            )
            effects_df = checkpoint(
                model.estimate(df).groupBy(*keys).agg(effect.alias("effect"))
            )
            model = cls(model.mean, {**model.effects, keys: effects_df})
        return model

    def estimate(self, df: DataFrame) -> DataFrame:
        """Add the prediction as ``estimate``. Unseen groups have zero effect; a model fitted on no rows gives null."""
        df = df.withColumn("estimate", F.lit(self.mean).cast("double"))
        for keys, effects_df in self.effects.items():
            adjusted = lookup(df, effects_df, keys).withColumn(
                "estimate", F.expr("estimate + coalesce(effect, 0)")
            )
            df = adjusted.drop("effect")
        return df
