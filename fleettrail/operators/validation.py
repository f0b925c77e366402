"""Validation rules for pings. They apply to both batch and streaming DataFrames."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrail import schemas
from fleettrail.functions import times
from fleettrail.functions.geo import Area
from fleettrail.operators.spreading import prevent_inlining, flag_present


@dataclass(frozen=True)
class Rule:
    """A named SQL condition over the ping fields, ``service_date`` and ``on_roster``."""

    name: str
    fields: tuple[str, ...]
    """The ping fields required to evaluate the rule."""
    condition: str

    def fails(self) -> Column:
        """Return whether a ping fails the rule. A null result counts as a failure."""
        return F.expr(f"({self.condition}) IS NOT TRUE")

    def fails_on_its_own(self) -> Column:
        """Return whether a ping fails the rule even though all of the rule's required fields are non-null."""
        not_null_checks = [f"{field} IS NOT NULL" for field in self.fields]
        return F.expr(
            " AND ".join([*not_null_checks, f"({self.condition}) IS NOT TRUE"])
        )


@dataclass(frozen=True)
class PingLimits:
    """Inclusive thresholds for the built-in rules, plus any extra rules to check after them."""

    min_meters: int = 0
    area: Area = Area(west=-124.0, east=-122.0, south=45.0, north=46.0)
    max_hdop: float = 20.0
    min_satellites: float = 2.0
    min_act_time: int = 0
    max_act_time: int = times.LAST_SERVICE_SECOND
    extra_rules: tuple[Rule, ...] = ()

    def rules(self) -> list[Rule]:
        """Return all rules in evaluation order."""
        area = self.area
        return [
            Rule(
                "required",
                (),
                " AND ".join(f"{field} IS NOT NULL" for field in schemas.PING_SCHEMA),
            ),
            Rule("roster", ("vehicle_id",), "on_roster"),
            Rule("odometer", ("meters",), f"meters >= {self.min_meters}"),
            Rule(
                "longitude",
                ("gps_longitude",),
                f"gps_longitude BETWEEN {area.west} AND {area.east}",
            ),
            Rule(
                "latitude",
                ("gps_latitude",),
                f"gps_latitude BETWEEN {area.south} AND {area.north}",
            ),
            Rule(
                "gps_quality",
                ("gps_hdop", "gps_satellites"),
                f"gps_hdop <= {self.max_hdop} OR gps_satellites >= {self.min_satellites}",
            ),
            Rule("trip_number", ("event_no_trip",), "event_no_trip <> 0"),
            Rule("stop_number", ("event_no_stop",), "event_no_stop <> 0"),
            Rule("date", ("opd_date",), "service_date IS NOT NULL"),
            Rule(
                "time_range",
                ("act_time",),
                f"act_time BETWEEN {self.min_act_time} AND {self.max_act_time}",
            ),
            *self.extra_rules,
        ]


DEFAULT_LIMITS = PingLimits()


def with_rule_inputs(pings: DataFrame, roster: DataFrame | None) -> DataFrame:
    """Replace NaN with null and add the derived columns that the rules need: ``service_date`` and ``on_roster``.

    If ``roster`` is None, ``on_roster`` is true for every vehicle.
    """
    double_fields = [
        field for field, dtype in schemas.PING_SCHEMA.items() if dtype == "double"
    ]
    nan_to_null = {field: F.expr(f"nanvl({field}, NULL)") for field in double_fields}
    with_date = pings.withColumns(nan_to_null).withColumn(
        "service_date", prevent_inlining(times.service_date(F.col("opd_date")))
    )
    if roster is None:
        return with_date.withColumn("on_roster", F.lit(True))
    return flag_present(
        with_date, get_roster_vehicles(roster), ["vehicle_id"], "on_roster"
    )


def get_roster_vehicles(roster: DataFrame) -> DataFrame:
    """Return the distinct, non-null vehicle IDs from the manually maintained roster."""
    return roster.select("vehicle_id").filter("vehicle_id IS NOT NULL").distinct()


def validate_pings(
    pings: DataFrame, roster: DataFrame | None, limits: PingLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Add ``service_date`` and ``reject_reason`` (the first failed rule, or null if valid) to every ping."""
    reason = F.coalesce(*(F.when(rule.fails(), rule.name) for rule in limits.rules()))
    return (
        with_rule_inputs(pings, roster)
        .withColumn("reject_reason", reason)
        .drop("on_roster")
    )


def valid_pings(
    pings: DataFrame, roster: DataFrame | None, limits: PingLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the pings that pass all rules, with ``service_date``. Uses plain filters to allow predicate pushdown."""
    passes_all = " AND ".join(f"({rule.condition})" for rule in limits.rules())
    return with_rule_inputs(pings, roster).filter(passes_all).drop("on_roster")


def split_pings(
    pings: DataFrame, roster: DataFrame, limits: PingLimits = DEFAULT_LIMITS
) -> tuple[DataFrame, DataFrame]:
    """Split pings into valid and rejected DataFrames. Rejected rows include their ``reject_reason``."""
    return valid_pings(pings, roster, limits), validate_pings(
        pings, roster, limits
    ).filter("reject_reason IS NOT NULL")
