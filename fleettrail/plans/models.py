"""Models trained on the stored history. Forecasts return their holdout rows with actual and predicted values."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettrail.models import forecasts, route_recognition, route_shapes, street_kinds
from fleettrail.models.call_recovery import CallRecoveryConfig
from fleettrail.operators import calls, validation
from fleettrail.sources.datasets import Dataset

FIRST_HELD_OUT_TRACK_DAY = datetime.date(2024, 2, 19)
FIRST_HELD_OUT_STOP_DAY = datetime.date(2024, 3, 6)


def speed_forecast(
    spark: SparkSession,
    folder: str,
    split_date: datetime.date = FIRST_HELD_OUT_TRACK_DAY,
) -> DataFrame:
    """Forecast speeds from ``split_date`` onward by location, hour and day type, training on the preceding weeks."""
    return forecasts.forecast_speeds(
        Dataset(spark, folder).table("stored_breadcrumbs"), split_date
    )


def next_stop_forecast(
    spark: SparkSession,
    folder: str,
    split_date: datetime.date = FIRST_HELD_OUT_STOP_DAY,
) -> DataFrame:
    """Forecast each bus's travel time to its next stop, in seconds, from ``split_date`` onward."""
    return forecasts.forecast_hops(
        Dataset(spark, folder).table("stop_events"), split_date
    )


def stop_call_recovery(
    spark: SparkSession,
    folder: str,
    split_date: datetime.date = FIRST_HELD_OUT_STOP_DAY,
) -> DataFrame:
    """Infer stops and arrival times from pings alone for trips with no stop page before ``split_date``."""
    pings, roster, stop_events = Dataset(spark, folder).tables(
        "raw_pings", "vehicle_roster", "stop_events"
    )
    training_calls = calls.filter_valid_calls(stop_events).filter(
        F.col("service_date") < split_date
    )
    return CallRecoveryConfig().recover(
        validation.valid_pings(pings, roster), training_calls
    )


def placeholder_route_model(
    spark: SparkSession,
    folder: str,
    split_date: datetime.date = FIRST_HELD_OUT_TRACK_DAY,
) -> DataFrame:
    """Predict the route of each placeholder trip, training on the tracks of trips with a known route."""
    return route_recognition.recognise_routes(
        *_read_breadcrumbs_and_trips(spark, folder), split_date
    )


def cell_speed_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster map cells into five street types by their speed distribution."""
    return street_kinds.cluster_cells(
        Dataset(spark, folder).table("stored_breadcrumbs")
    )


def route_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inferred polyline of each route and direction as GeoJSON, to draw under the speed points."""
    return route_shapes.to_line_strings(
        route_shapes.infer_route_lines(*_read_breadcrumbs_and_trips(spark, folder))
    )


def route_shape_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Project every reading with a known route onto the polyline inferred for its route and direction."""
    breadcrumbs, trips = _read_breadcrumbs_and_trips(spark, folder)
    return route_shapes.project_readings(
        breadcrumbs, trips, route_shapes.infer_route_lines(breadcrumbs, trips)
    )


def route_speed_by_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate speeds per 200-metre segment of each route and direction, to show where delays occur."""
    return route_shapes.speeds_by_distance(route_shape_inference(spark, folder))


def _read_breadcrumbs_and_trips(spark: SparkSession, folder: str) -> list[DataFrame]:
    return Dataset(spark, folder).tables("stored_breadcrumbs", "stored_trips")
