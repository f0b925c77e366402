"""Speed statistics by route."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleettrail.functions import speeds
from fleettrail.functions.geo import CELL_KEYS
from fleettrail.operators import quantiles
from fleettrail.operators.cells import assign_cells, additive_speed_aggregates
from fleettrail.operators.points import clean_points, join_known_routes
from fleettrail.operators.spreading import lookup
from fleettrail.session import checkpoint

THREE_SIGMA_IN_MADS = 4.4478
"""Three standard deviations of a normal distribution, in median absolute deviations."""


def speed_profile(breadcrumbs: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute mean speed and exact percentiles by route, direction, service key and hour of day."""
    keys = ["route_id", "direction", "service_key", "hour_of_day"]
    trip_metadata = trips.dropna(subset=["direction", "service_key"])
    points = join_known_routes(clean_points(breadcrumbs), trip_metadata).withColumn(
        "hour_of_day", F.hour("tstamp")
    )
    counts = checkpoint(points.groupBy(*keys, "trip_id", "speed").count())
    totals = counts.groupBy(*keys).agg(
        F.sum("count").alias("points"),
        F.count_distinct("trip_id").alias("trips"),
        F.expr("sum(speed * count) / sum(count) AS mean_speed"),
    )
    return totals.join(
        quantiles.percentiles(
            counts, keys, "speed", {"p15": 0.15, "p50": 0.5, "p85": 0.85}
        ),
        keys,
    )


def approximate_quantiles(
    breadcrumbs: DataFrame, trips: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate speed quantiles per route with bounded-size, mergeable sketches. Placeholder trips form route -1."""
    fractions = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "speed", list(fractions.values()), int(1 / rank_error)
    )
    return (
        lookup(
            clean_points(breadcrumbs),
            trips.filter("route_id IS NOT NULL"),
            ["trip_id"],
            "inner",
        )
        .groupBy("route_id")
        .agg(
            F.count("*").alias("points"),
            *(estimates[index].alias(name) for index, name in enumerate(fractions)),
        )
    )


def speed_bands(breadcrumbs: DataFrame, trips: DataFrame) -> DataFrame:
    """Count points per speed band by route and direction, with route and network rollups."""
    band_counts = {
        f"band_{band}": F.count_if(F.col("band") == band) for band in speeds.COLOUR_RAMP
    }
    per_trip = (
        clean_points(breadcrumbs)
        .withColumn("band", speeds.band(F.col("speed")))
        .groupBy("trip_id")
        .agg(
            *additive_speed_aggregates(),
            *(count.alias(name) for name, count in band_counts.items()),
        )
    )
    rolled_up = (
        join_known_routes(per_trip, trips)
        .rollup("route_id", "direction")
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'direction' WHEN 1 THEN 'route' ELSE 'network' END AS grain"
            ),
            F.sum("points").alias("points"),
            F.count("*").alias("trips"),
            (F.sum("speed_sum") / F.sum("points")).alias("mean_speed"),
            *(F.sum(name).alias(name) for name in band_counts),
        )
    )
    return rolled_up.select(
        "grain", "route_id", "direction", "points", "trips", "mean_speed", *band_counts
    )


def speed_trend(breadcrumbs: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute each route's daily mean speed, 7-day rolling mean and mean for the same day a week earlier."""
    daily_totals = (
        join_known_routes(clean_points(breadcrumbs), trips)
        .groupBy("route_id", F.col("tstamp").cast("date").alias("reading_date"))
        .agg(*additive_speed_aggregates())
        .withColumn("day_no", F.unix_date("reading_date"))
    )

    def mean_speed_over(start_offset: int, end_offset: int) -> Column:
        # Window partitions are small: one row per day.
        window = (
            Window.partitionBy("route_id")
            .orderBy("day_no")
            .rangeBetween(start_offset, end_offset)
        )
        return F.sum("speed_sum").over(window) / F.sum("points").over(window)

    return daily_totals.select(
        "route_id",
        "reading_date",
        "points",
        (F.col("speed_sum") / F.col("points")).alias("mean_speed"),
        mean_speed_over(-6, 0).alias("trailing_speed"),
        mean_speed_over(-7, -7).alias("week_before_speed"),
    )


def slowest_cells(
    breadcrumbs: DataFrame, trips: DataFrame, top_n: int = 5, min_points: int = 10
) -> DataFrame:
    """Return each route's ``top_n`` grid cells, ranked by share of slow points."""
    cells = (
        join_known_routes(assign_cells(breadcrumbs), trips)
        .groupBy("route_id", *CELL_KEYS)
        .agg(*additive_speed_aggregates(), F.count_distinct("trip_id").alias("trips"))
        .filter(F.col("points") >= min_points)
        .withColumn("slow_share", F.col("slow_points") / F.col("points"))
    )
    rank_window = Window.partitionBy("route_id").orderBy(
        F.desc("slow_share"), F.desc("points"), *CELL_KEYS
    )
    ranked = cells.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top_n
    )
    return ranked.select(
        "route_id", "place", *CELL_KEYS, "points", "slow_points", "trips", "slow_share"
    )


def speed_outliers(
    breadcrumbs: DataFrame, trips: DataFrame, min_points: int = 10, min_trips: int = 5
) -> DataFrame:
    """Compute each trip's median speed and flag outliers within its route by median absolute deviation (MAD)."""
    trip_medians = quantiles.lower_median(
        clean_points(breadcrumbs),
        ["trip_id"],
        "speed",
        breadcrumbs.filter("trip_id > 0"),
    )
    with_routes = join_known_routes(
        trip_medians.filter(F.col("size") >= min_points), trips
    )
    trip_speeds = checkpoint(
        with_routes.selectExpr("trip_id", "route_id", "median AS trip_speed")
    )

    route_medians = quantiles.lower_median(trip_speeds, ["route_id"], "trip_speed")
    deviations = lookup(
        trip_speeds,
        route_medians.toDF("route_id", "route_speed", "route_trips"),
        ["route_id"],
        "inner",
    )
    deviations = deviations.withColumn(
        "deviation", F.expr("abs(trip_speed - route_speed)")
    )
    route_mads = quantiles.lower_median(
        deviations, ["route_id"], "deviation", sizes_from=trip_speeds
    )
    return lookup(
        deviations,
        route_mads.selectExpr("route_id", "median AS route_spread"),
        ["route_id"],
        "inner",
    ).selectExpr(
        "trip_id",
        "route_id",
        "trip_speed",
        "route_speed",
        "route_spread",
        f"""CASE WHEN route_trips < {min_trips} OR route_spread = 0 THEN 'unknown'
                 WHEN deviation <= {THREE_SIGMA_IN_MADS} * route_spread THEN 'usual'
                 WHEN trip_speed < route_speed THEN 'slow'
                 ELSE 'fast' END AS verdict""",
    )
