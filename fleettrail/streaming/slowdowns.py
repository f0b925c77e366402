"""Streaming alerts for buses moving well below the baseline speed for their location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettrail.functions import times
from fleettrail.functions.geo import CELL_KEYS
from fleettrail.jobs.warehouse import Warehouse
from fleettrail.operators.cells import assign_cells
from fleettrail.operators.spreading import lookup
from fleettrail.streaming.rollups import EXACT_SUM_TYPE, FactRollup

_WINDOW_KEY_SCHEMA = {"trip_id": "bigint", "window_start": "timestamp_ntz"}
_MEAN_COLUMN_NAMES = {
    "longitude": "longitude",
    "latitude": "latitude",
    "speed": "mean_speed",
    "usual_speed": "usual_speed",
}
_SUM_SCHEMA = {
    "readings": "bigint",
    **{f"{name}_sum": EXACT_SUM_TYPE for name in _MEAN_COLUMN_NAMES},
}


class SlowdownAlerts(FactRollup):
    """Aggregates readings per trip and time window and flags slowdowns. A late ping may raise or clear an alert.

    Baseline speeds are computed from ``history`` once, when the alerts are first initialised for a warehouse.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        history: DataFrame,
        window_seconds: int = 600,
        min_cell_points: int = 10,
        min_readings: int = 5,
        speed_ratio_threshold: float = 0.5,
    ):
        schema = {
            **_WINDOW_KEY_SCHEMA,
            **_SUM_SCHEMA,
            "is_alert": "boolean",
            "day": "date",
        }
        super().__init__(
            warehouse,
            "slowdowns",
            warehouse.table("slowdowns", schema, "day", tuple(_WINDOW_KEY_SCHEMA)),
        )
        self._window_start = times.period_start(
            times.period_index(F.col("tstamp"), window_seconds), window_seconds
        )
        is_slow = F.col("speed_sum") < speed_ratio_threshold * F.col("usual_speed_sum")
        self._is_alert = (F.col("readings") >= min_readings) & is_slow

        self.usual_speeds = warehouse.table(
            "usual_speeds",
            {**dict.fromkeys(CELL_KEYS, "bigint"), "usual_speed": "double"},
        )
        per_cell = assign_cells(history).groupBy(*CELL_KEYS)
        baselines = per_cell.agg(
            F.avg("speed").alias("usual_speed"), F.count("*").alias("points")
        )
        self.usual_speeds.append(
            baselines.filter(F.col("points") >= min_cell_points), "history"
        )

    def read(self) -> DataFrame:
        """Return the currently active alerts."""
        mean_exprs = (
            f"double({name}_sum) / readings AS {alias}"
            for name, alias in _MEAN_COLUMN_NAMES.items()
        )
        return (
            self.table.read()
            .filter("is_alert")
            .selectExpr(*_WINDOW_KEY_SCHEMA, "readings", *mean_exprs)
        )

    def _terms(self, facts: DataFrame) -> DataFrame:
        delta_cols = {
            f"{name}_sum": (F.col("sign") * F.col(name)).cast(EXACT_SUM_TYPE)
            for name in _MEAN_COLUMN_NAMES
        }
        with_baseline = lookup(facts, self.usual_speeds.read(), CELL_KEYS, "inner")
        return with_baseline.withColumns(
            {
                "window_start": self._window_start,
                "readings": F.col("sign"),
                **delta_cols,
            }
        )

    def _add_up(self, partial_sums: DataFrame) -> DataFrame:
        totals = partial_sums.groupBy(*_WINDOW_KEY_SCHEMA).agg(
            *(F.sum(name).alias(name) for name in _SUM_SCHEMA)
        )
        return totals.withColumns(
            {"is_alert": self._is_alert, "day": F.col("window_start").cast("date")}
        )
