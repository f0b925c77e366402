"""Parsing, validation and timing analysis of raw pings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettrail import schemas
from fleettrail.functions.geo import Area
from fleettrail.jobs.warehouse import report
from fleettrail.operators import motion, quality, trips, validation
from fleettrail.operators.spreading import repartition_small_input
from fleettrail.operators.validation import DEFAULT_LIMITS, PingLimits
from fleettrail.plans.workspace import open_warehouse
from fleettrail.sinks.tables import new_batch_label
from fleettrail.sources import messages, ping_json
from fleettrail.sources.datasets import Dataset

CITY_CENTRE = Area(west=-122.70, east=-122.60, south=45.48, north=45.54)


def ping_file_scan(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Parse the saved ``.json`` files into typed ping rows, upsert each file's status and log the totals."""
    parsed = ping_json.parse_files(Dataset(spark, folder).table("ping_files"))
    status_table = open_warehouse(spark, output).file_statuses
    report(
        "ping files read",
        status_table.upsert(
            parsed, new_batch_label("scan"), **ping_json.build_status_counts()
        ),
    )
    return ping_json.pings_in(parsed)


def ping_validate(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    limits: PingLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Tag each raw ping with its first failed rule. If ``output`` is set, write valid and rejected pings separately."""
    pings, roster = _read_pings_and_roster(spark, folder)
    if output:
        for name, df in zip(
            ("valid", "rejected"), validation.split_pings(pings, roster, limits)
        ):
            df.write.parquet(f"{output}/{name}")
    return validation.validate_pings(pings, roster, limits).drop("service_date")


def validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count valid and rejected pings per ingest date and rule."""
    return quality.outcome_counts(
        validation.validate_pings(*_read_pings_and_roster(spark, folder))
    )


def vehicle_rule_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Count failures per vehicle and rule, to find devices that need repair."""
    return quality.rule_failures(*_read_pings_and_roster(spark, folder))


def roster_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report which roster vehicles did or did not send pings each day, and which unlisted vehicles did."""
    return quality.roster_coverage(*_read_pings_and_roster(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing values per day and column in the raw pings and the stop records."""

    def profile_table(
        table_name: str, date_column: str, schema: dict[str, str]
    ) -> DataFrame:
        counts = quality.null_profile(
            Dataset(spark, folder).table(table_name), date_column, list(schema)
        )
        return counts.select(F.lit(table_name).alias("table_name"), "*")

    ping_profile = profile_table("raw_pings", "ingest_date", schemas.PING_SCHEMA)
    return ping_profile.union(
        profile_table("stop_events", "folder_date", schemas.STOP_RECORD_SCHEMA)
    )


def ping_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each pair of date string and seconds offset in the raw pings into a calendar date and time."""
    return motion.decode_times(Dataset(spark, folder).table("raw_pings"))


def ping_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Return every valid ping in trip order, with its speed and the distance and time since the previous ping."""
    return motion.ping_speeds(*_read_valid_and_raw_pings(spark, folder))


def area_speeds_from_pings(
    spark: SparkSession, folder: str, area: Area = CITY_CENTRE
) -> DataFrame:
    """Return bus speeds in an area directly from raw pings. Speeds are computed over whole trips before filtering."""
    area_facts = motion.facts(*_read_valid_and_raw_pings(spark, folder)).filter(
        area.contains()
    )
    return area_facts.select(
        "service_date", "trip_id", "tstamp", "longitude", "latitude", "speed"
    )


def drop_redundant_pings(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate valid pings to one per vehicle and second, with the original row count for each."""
    return motion.deduplicate_pings(_read_valid_pings(spark, folder))


def ping_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of over a minute between pings within a trip, to detect dead spots and failing devices."""
    return motion.gaps(*_read_valid_and_raw_pings(spark, folder))


def signal_dead_spots(spark: SparkSession, folder: str) -> DataFrame:
    """Count the buses that lost signal in each map cell, to distinguish poor coverage from faulty devices."""
    return motion.find_dead_spots(*_read_valid_and_raw_pings(spark, folder))


def ping_delivery_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Measure ping delivery latency to the broker per service date, to determine when a day's speeds are final."""
    ping_messages, roster = Dataset(spark, folder).tables(
        "ping_messages", "vehicle_roster"
    )
    pings = messages.extract_pings(
        messages.decode_pings(repartition_small_input(ping_messages))
    )
    return quality.delivery_delays(validation.valid_pings(pings, roster))


def vehicle_daily_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each vehicle's daily odometer and GPS distances, to detect odometers that distort speeds."""
    return motion.daily_distances(*_read_valid_and_raw_pings(spark, folder))


def trips_from_pings(spark: SparkSession, folder: str) -> DataFrame:
    """Build a placeholder for every trip in the valid pings, and flag the trips that are not stored yet."""
    placeholders = trips.build_placeholder_trips(
        _read_valid_pings(spark, folder)
    ).select(*schemas.TRIP_SCHEMA)
    return trips.flag_new(placeholders, Dataset(spark, folder).table("stored_trips"))


def _read_pings_and_roster(spark: SparkSession, folder: str) -> list[DataFrame]:
    return Dataset(spark, folder).tables("raw_pings", "vehicle_roster")


def _read_valid_pings(spark: SparkSession, folder: str) -> DataFrame:
    return validation.valid_pings(*_read_pings_and_roster(spark, folder))


def _read_valid_and_raw_pings(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    raw_pings, roster = _read_pings_and_roster(spark, folder)
    return validation.valid_pings(raw_pings, roster), raw_pings
