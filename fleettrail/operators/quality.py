"""Data quality reports for feeds, on-board units and loads."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrail import schemas
from fleettrail.functions import times
from fleettrail.operators import motion, trips, validation
from fleettrail.operators.validation import DEFAULT_LIMITS, PingLimits


def outcome_counts(validated_pings: DataFrame) -> DataFrame:
    """Count pings and vehicles per ingest date and outcome (``valid`` or a rule name), with the daily ping share."""
    outcome = F.coalesce("reject_reason", F.lit("valid")).alias("outcome")
    counts = validated_pings.groupBy("ingest_date", outcome).agg(
        F.count("*").alias("pings"), F.count_distinct("vehicle_id").alias("vehicles")
    )
    # Window partitions are small: one row per outcome.
    return counts.withColumn(
        "day_share", F.expr("pings / sum(pings) OVER (PARTITION BY ingest_date)")
    )


def null_counts(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Build an aggregate expression for each column that counts its nulls and NaNs."""
    float_cols = {name for name, dtype in df.dtypes if dtype in ("float", "double")}
    return {
        name: F.expr(
            f"count_if({name} IS NULL OR isnan({name}))"
            if name in float_cols
            else f"count_if({name} IS NULL)"
        )
        for name in columns
    }


def null_profile(df: DataFrame, date_col: str, columns: Sequence[str]) -> DataFrame:
    """Count rows and missing values per ``load_date`` (taken from ``date_col``) and ``column_name``."""
    null_aggs = (count.alias(name) for name, count in null_counts(df, columns).items())
    wide_df = df.groupBy(F.col(date_col).alias("load_date")).agg(
        F.count("*").alias("row_count"), *null_aggs
    )
    long_df = wide_df.unpivot(
        ["load_date", "row_count"], list(columns), "column_name", "null_count"
    )
    return long_df.select("load_date", "column_name", "row_count", "null_count")


def rule_failures(
    pings: DataFrame, roster: DataFrame, limits: PingLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the failure count, rate and date range per vehicle and rule. A ping can fail multiple rules."""
    rules = limits.rules()
    failure_aggs = [
        F.count_if(rule.fails_on_its_own()).alias(rule.name) for rule in rules
    ]
    daily_counts = (
        validation.with_rule_inputs(pings.filter("vehicle_id IS NOT NULL"), roster)
        .groupBy("vehicle_id", "ingest_date")
        .agg(F.count("*").alias("pings"), *failure_aggs)
        .unpivot(
            ["vehicle_id", "ingest_date", "pings"],
            [rule.name for rule in rules],
            "rule_name",
            "failures",
        )
    )
    failure_date = F.when(F.col("failures") > 0, F.col("ingest_date"))
    totals = daily_counts.groupBy("vehicle_id", "rule_name").agg(
        F.sum("failures").alias("failures"),
        F.sum("pings").alias("pings"),
        (F.sum("failures") / F.sum("pings")).alias("failure_rate"),
        F.min(failure_date).alias("first_seen"),
        F.max(failure_date).alias("last_seen"),
    )
    return totals.filter("failures > 0")


def cross_join_roster_dates(
    roster: DataFrame, df: DataFrame, date_col: str
) -> DataFrame:
    """Cross join roster vehicles with the distinct dates in ``date_col``, which are few enough to fit in one array."""
    dates = df.select(date_col).distinct().agg(F.collect_list(date_col)).scalar()
    vehicles = validation.get_roster_vehicles(roster).withColumn("days", dates)
    return vehicles.select("vehicle_id", F.explode("days").alias(date_col))


def roster_coverage(
    pings: DataFrame, roster: DataFrame, limits: PingLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return each roster vehicle's reporting status per ingest date, plus any unlisted vehicles that reported."""
    received = validation.validate_pings(
        pings.filter("vehicle_id IS NOT NULL"), roster, limits
    ).selectExpr(
        "vehicle_id", "ingest_date", "false AS listed", "reject_reason IS NULL AS valid"
    )
    expected = cross_join_roster_dates(roster, pings, "ingest_date").selectExpr(
        "*", "true AS listed", "false AS valid"
    )
    counts = (
        received.unionByName(expected)
        .groupBy("vehicle_id", "ingest_date")
        .agg(
            F.count_if(~F.col("listed")).alias("pings"),
            F.count_if("valid").alias("valid_pings"),
            F.max("listed").alias("listed"),
        )
    )
    status = """CASE WHEN NOT listed THEN 'unlisted'
                     WHEN pings = 0 THEN 'silent'
                     WHEN valid_pings = 0 THEN 'all_rejected'
                     ELSE 'reporting' END"""
    return counts.withColumn("status", F.expr(status)).drop("listed")


def delivery_delays(valid_messages: DataFrame) -> DataFrame:
    """Count messages published more than a minute, an hour and a day after their ping, per service date."""
    delay = times.whole_seconds_between(motion.ping_time(), F.col("published_at"))
    delays = valid_messages.select(
        "service_date", "message_id", delay.alias("delay")
    ).distinct()
    thresholds = {
        "over_a_minute": 60,
        "over_an_hour": 3600,
        "over_a_day": times.SECONDS_PER_DAY,
    }
    return delays.groupBy("service_date").agg(
        F.count("*").alias("messages"),
        *(
            F.count_if(F.col("delay") > seconds).alias(name)
            for name, seconds in thresholds.items()
        ),
        F.max("delay").alias("max_delay_seconds"),
    )


def find_service_conflicts(
    breadcrumbs: DataFrame, stored_trips: DataFrame, day_start_hour: int = 4
) -> DataFrame:
    """Return trips whose stored service key does not match the service date on which they started.

    Placeholder trips are always Weekday, which distorts any filter on service key. Other conflicts may be holidays.
    """
    service_date = F.expr(
        f"date(min(tstamp) - INTERVAL {day_start_hour} HOURS) AS service_date"
    )
    dated_trips = stored_trips.join(
        breadcrumbs.filter("trip_id > 0").groupBy("trip_id").agg(service_date),
        "trip_id",
    )
    return dated_trips.selectExpr(
        "trip_id",
        "service_date",
        f"route_id <=> {schemas.UNKNOWN_ROUTE} AS is_placeholder",
        "service_key",
        "CASE weekday(service_date) WHEN 5 THEN 'Saturday' WHEN 6 THEN 'Sunday' ELSE 'Weekday' END AS calendar_key",
    ).filter("service_key IS DISTINCT FROM calendar_key")


def audit_load(
    pings: DataFrame, stop_events: DataFrame, roster: DataFrame, stored_trips: DataFrame
) -> DataFrame:
    """Count input, valid, candidate and new records across load stages, as rows of ``measure`` and ``total``."""
    ping_outcomes = validation.validate_pings(pings, roster).selectExpr(
        f"if(reject_reason IS NULL, nullif(event_no_trip, {schemas.NO_TRIP}), NULL) AS trip_id",
        "if(reject_reason IS NULL, 'valid', 'rejected') AS source",
    )
    stop_trips = trips.get_unambiguous_records(stop_events).selectExpr(
        "trip_id", "'described'"
    )
    trip_sources = ping_outcomes.union(stop_trips).union(
        stored_trips.selectExpr("trip_id", "'stored'")
    )
    sources = ("valid", "rejected", "described", "stored")
    per_trip = trip_sources.groupBy("trip_id").agg(
        *(F.count_if(F.col("source") == name).alias(name) for name in sources)
    )
    stage_totals = [
        per_trip.selectExpr(
            "coalesce(sum(valid + rejected), 0) AS pings_read",
            "coalesce(sum(valid), 0) AS pings_valid",
            "coalesce(sum(rejected), 0) AS pings_rejected",
            "count(trip_id) FILTER (WHERE valid > 0) AS ping_trips_offered",
            "count(trip_id) FILTER (WHERE valid > 0 AND stored = 0) AS ping_trips_new",
            "count(trip_id) FILTER (WHERE described > 0) AS stop_trips_offered",
            "count(trip_id) FILTER (WHERE described > 0 AND stored = 0) AS stop_trips_new",
            "count(trip_id) AS trips_after_load",
        ),
        motion.facts(validation.valid_pings(pings, roster), pings).selectExpr(
            "count(*) AS facts_loaded"
        ),
        stop_events.selectExpr(
            "count(DISTINCT page_path) AS stop_pages_read", "count(*) AS stop_rows_read"
        ),
    ]
    return reduce(
        DataFrame.union,
        (
            totals.unpivot([], totals.columns, "measure", "total")
            for totals in stage_totals
        ),
    )
