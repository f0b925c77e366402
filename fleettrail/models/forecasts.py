"""Cell speed and travel time forecasts. Each trains on the days before a cutoff date and predicts the rest."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrail.functions.geo import CELL_KEYS
from fleettrail.functions.speeds import MAX_PLAUSIBLE_SPEED
from fleettrail.models.effects import GroupEffects
from fleettrail.operators import calls
from fleettrail.operators.cells import assign_cells
from fleettrail.operators.motion import TRIP_DAY_KEYS
from fleettrail.operators.ordering import (
    Ordering,
    apply_ordered,
    row_number,
    sum_before,
)
from fleettrail.session import checkpoint

_BLOCK_CELLS = 3
_PRIOR_HOP_COUNT = 3


def forecast_speeds(breadcrumbs: DataFrame, cutoff_date: datetime.date) -> DataFrame:
    """Return the actual and predicted mean speed per cell, date and hour, on and after ``cutoff_date``.

    The prediction sums the effects of the time of week, the surrounding block of cells, and the cell itself.
    """
    time_keys = (
        F.col("tstamp").cast("date").alias("reading_date"),
        F.hour("tstamp").alias("hour_of_day"),
    )
    hourly_speeds = checkpoint(
        assign_cells(breadcrumbs)
        .groupBy(*CELL_KEYS, *time_keys)
        .agg(F.avg("speed").alias("actual_speed"))
    )
    block_columns = {
        f"block_{axis}": F.floor(F.col(f"cell_{axis}") / _BLOCK_CELLS) for axis in "xy"
    }
    features = hourly_speeds.withColumns(
        {"weekend": _is_weekend("reading_date"), **block_columns}
    )

    is_training = F.col("reading_date") < cutoff_date
    groupings = {("weekend", "hour_of_day"): 20, tuple(block_columns): 2, CELL_KEYS: 1}
    model = GroupEffects.fit(features.filter(is_training), "actual_speed", groupings)
    clamped = f"CASE WHEN estimate < 0 THEN 0 WHEN estimate > {MAX_PLAUSIBLE_SPEED} THEN {MAX_PLAUSIBLE_SPEED} ELSE estimate END"
    return model.estimate(features.filter(~is_training)).selectExpr(
        *hourly_speeds.columns, f"{clamped} AS predicted_speed"
    )


def forecast_hops(stop_events: DataFrame, cutoff_date: datetime.date) -> DataFrame:
    """Return the actual and predicted duration of each hop in seconds, on and after ``cutoff_date``.

    Delays are multiplicative, so the model uses a log scale. The prediction sums the effects of the time of week and
    the stop pair, then adds the smoothed mean residual of the trip's earlier hops.
    """
    hops = checkpoint(
        calls.hops(calls.sequence_calls(stop_events)).drop("next", "arrival", "reports")
    ).withColumns(
        {
            "weekend": _is_weekend("service_date"),
            "hour": F.expr("arrive_time DIV 3600"),
            "lesser_stop": F.least("from_stop", "to_stop"),
            "greater_stop": F.greatest("from_stop", "to_stop"),
            "log_seconds": F.log("seconds"),
        }
    )
    is_training = F.col("service_date") < cutoff_date
    groupings = {("weekend", "hour"): 20, ("lesser_stop", "greater_stop"): 1}
    model = GroupEffects.fit(hops.filter(is_training), "log_seconds", groupings)

    holdout = model.estimate(hops.filter(~is_training)).withColumn(
        "surprise", F.expr("log_seconds - estimate")
    )
    with_prior_residuals = apply_ordered(
        holdout,
        TRIP_DAY_KEYS,
        ["seq"],
        _add_prior_residuals,
        sizes_from=hops.filter(~is_training),
    )
    predicted = f"exp(estimate + surprises / (hop_no - 1 + {_PRIOR_HOP_COUNT})) AS predicted_seconds"
    hop_columns = ("service_date", "trip_id", "seq", "from_stop", "to_stop")
    return with_prior_residuals.selectExpr(
        *hop_columns, "seconds AS actual_seconds", predicted
    )


def _add_prior_residuals(hops: DataFrame, ordering: Ordering) -> DataFrame:
    return ordering.annotate(
        hops, hop_no=row_number(), surprises=sum_before(F.col("surprise"))
    )


def _is_weekend(date_column: str) -> Column:
    return F.weekday(date_column) >= 5
