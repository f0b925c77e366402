"""A live map of speeds by grid cell and hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettrail.functions import speeds, times
from fleettrail.jobs.warehouse import Warehouse
from fleettrail.streaming.rollups import EXACT_SUM_TYPE, FactRollup

_CELL_HOUR_KEY_SCHEMA = {
    "cell_x": "bigint",
    "cell_y": "bigint",
    "hour_start": "timestamp_ntz",
}
_SUM_SCHEMA = {"points": "bigint", "slow_points": "bigint", "speed_sum": EXACT_SUM_TYPE}


class LiveSpeedMap(FactRollup):
    """Tracks the point count, slow point count and mean speed per grid cell and hour."""

    def __init__(self, warehouse: Warehouse):
        table = warehouse.table(
            "speed_map",
            {**_CELL_HOUR_KEY_SCHEMA, **_SUM_SCHEMA, "day": "date"},
            "day",
            tuple(_CELL_HOUR_KEY_SCHEMA),
        )
        super().__init__(warehouse, "speed_map", table)

    def read(self) -> DataFrame:
        """Return the current speed map, excluding rows with no points."""
        non_empty = self.table.read().filter("points > 0")
        return non_empty.selectExpr(
            *_CELL_HOUR_KEY_SCHEMA,
            "points",
            "slow_points",
            "double(speed_sum) / points AS mean_speed"
        )

    def _terms(self, facts: DataFrame) -> DataFrame:
        return facts.withColumns(
            {
                "hour_start": times.period_start(
                    times.period_index(F.col("tstamp"), 3600), 3600
                ),
                "points": F.col("sign"),
                "slow_points": F.col("sign") * speeds.is_slow().cast("int"),
                "speed_sum": (F.col("sign") * F.col("speed")).cast("decimal(18, 16)"),
            }
        )

    def _add_up(self, partial_sums: DataFrame) -> DataFrame:
        totals = partial_sums.groupBy(*_CELL_HOUR_KEY_SCHEMA).agg(
            *(F.sum(name).alias(name) for name in _SUM_SCHEMA)
        )
        return totals.withColumn("day", F.col("hour_start").cast("date"))
