"""Infer the stops a trip served, and its arrival times, from pings alone.

Every ping carries the on-board unit's stop event counter. When the counter changes, the bus called at a stop on the
*stretch* (the segment since its previous ping). The stop is predicted from trips with known calls: each known call
adds votes for its stop to the grid cells along its stretch. A stop lies on all of its stretches, so its votes peak at
its location. Stops are not assumed to have a single position, since routes may serve them from different streets.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleettrail.functions import geo
from fleettrail.functions.speeds import MAX_PLAUSIBLE_SPEED
from fleettrail.operators.motion import TRIP_DAY_KEYS
from fleettrail.operators.spreading import lookup
from fleettrail.session import checkpoint

_CELL_KEYS = ["east", "north"]
_TRIP_SECOND_KEYS = [*TRIP_DAY_KEYS, "second"]


@dataclass(frozen=True)
class CallRecoveryConfig:
    """Parameters of the call recovery model."""

    cell_meters: int = 50
    max_stretch_seconds: int = 120
    """Maximum gap between pings. Over longer gaps, linear interpolation approximates the path too poorly."""
    min_seconds_between_visits: int = 60

    def recover(self, valid_pings: DataFrame, known_calls: DataFrame) -> DataFrame:
        """Return the ``pings`` count and visits of each real trip and service date with valid pings but no known call.

        Visits are two parallel, possibly empty arrays: ``stops`` and ascending ``arrive_times``. Pings are first
        aggregated to one row per second, which bounds each window partition by the seconds in a service day.
        """
        pings_by_second = checkpoint(_aggregate_pings_by_second(valid_pings))
        calls = checkpoint(known_calls.distinct())
        stretches = checkpoint(self._stretches(pings_by_second))
        known_trips = calls.select(*TRIP_DAY_KEYS).distinct()
        visits = self._visits(
            lookup(stretches, known_trips, TRIP_DAY_KEYS, "left_anti"),
            self._votes(stretches, calls),
        )
        sorted_visits = F.sort_array(
            F.collect_list(F.struct("arrive_time", "location_id"))
        ).alias("visits")

        ping_counts = pings_by_second.groupBy(*TRIP_DAY_KEYS).agg(
            F.sum("pings").alias("pings")
        )
        target_trips = ping_counts.join(known_trips, list(TRIP_DAY_KEYS), "left_anti")
        return target_trips.join(
            visits.groupBy(*TRIP_DAY_KEYS).agg(sorted_visits),
            list(TRIP_DAY_KEYS),
            "left",
        ).selectExpr(
            "service_date",
            "trip_id",
            "pings",
            "coalesce(visits.location_id, array()) AS stops",
            "coalesce(visits.arrive_time, array()) AS arrive_times",
        )

    def _stretches(self, pings_by_second: DataFrame) -> DataFrame:
        """Return plausible ping-to-ping segments with non-zero ``calls``. A trip's first ping also counts as one."""
        position = F.struct("second", "x", "y")
        trip_window = Window.partitionBy(*TRIP_DAY_KEYS).orderBy("second")
        call_count = F.coalesce(
            F.try_subtract("stop_event", F.lag("stop_event").over(trip_window)),
            F.lit(1),
        )
        steps = pings_by_second.withColumns(
            {
                "before": F.coalesce(F.lag(position).over(trip_window), position),
                "calls": call_count,
            }
        )
        stretches = steps.filter("calls <> 0").selectExpr(
            "*",
            "second - before.second AS seconds",
            "hypot(x - before.x, y - before.y) AS meters",
        )
        max_meters = f"{MAX_PLAUSIBLE_SPEED} * seconds + {self.cell_meters}"
        return stretches.filter(
            f"seconds <= {self.max_stretch_seconds} AND meters <= {max_meters}"
        )

    def _along(self, stretches: DataFrame) -> DataFrame:
        """Explode each stretch into evenly spaced ``samples``, each with its grid cell and ``progress`` from 0 to 1."""
        with_sample_count = stretches.withColumn(
            "samples", F.floor(2 * F.col("meters") / self.cell_meters) + 1
        )
        samples = with_sample_count.withColumn(
            "sample", F.expr("explode(sequence(1L, samples))")
        )
        return samples.selectExpr(
            "*",
            "(sample - 0.5D) / samples AS progress",
            f"floor((before.x + (x - before.x) * progress) / {self.cell_meters}) AS east",
            f"floor((before.y + (y - before.y) * progress) / {self.cell_meters}) AS north",
        )

    def _votes(self, stretches: DataFrame, calls: DataFrame) -> DataFrame:
        """Compute each stop's ``votes`` and vote ``share`` per cell, smoothed over adjacent cells as GPS is noisy."""
        bucket_sql = f"DIV {self.max_stretch_seconds}"
        bucketed = stretches.selectExpr(
            "*",
            f"explode(sequence(before.second {bucket_sql}, second {bucket_sql})) AS period",
        )
        joined = lookup(
            calls.selectExpr("*", f"arrive_time {bucket_sql} AS period"),
            bucketed,
            [*TRIP_DAY_KEYS, "period"],
            "inner",
        )
        labelled = joined.filter(
            "arrive_time BETWEEN least(before.second + 1, second) AND second"
        )
        by_cell_and_stop = self._along(labelled).groupBy(*_CELL_KEYS, "location_id")
        raw_votes = by_cell_and_stop.agg(
            F.expr("sum(1 / samples / greatest(calls, 1)) AS votes")
        )

        offsets = F.expr("explode(array(-1, 0, 1))")
        neighbours = raw_votes.withColumn("dx", offsets).withColumn("dy", offsets)
        by_neighbour = neighbours.groupBy(
            F.expr("east + dx AS east"), F.expr("north + dy AS north"), "location_id"
        )
        votes = by_neighbour.agg(
            F.expr("sum(votes / (1 + 3 * (dx * dx + dy * dy))) AS votes")
        )
        return checkpoint(
            votes.withColumn(
                "share",
                F.col("votes") / F.sum("votes").over(Window.partitionBy(*_CELL_KEYS)),
            )
        )

    def _visits(self, stretches: DataFrame, votes: DataFrame) -> DataFrame:
        """Select each stretch's top stops by vote share, one per call, and estimate arrival where their votes peak."""
        sample_time = "before.second + seconds * progress"
        candidates = lookup(self._along(stretches), votes, _CELL_KEYS, "inner").groupBy(
            *_TRIP_SECOND_KEYS, "calls", "location_id"
        )
        scored = candidates.agg(
            F.expr("round(sum(share), 9) AS score"),
            F.expr(
                f"bigint(round(sum(votes * votes * ({sample_time})) / sum(votes * votes), 3) + 0.5) AS arrive_time"
            ),
        )
        rank = F.row_number().over(
            Window.partitionBy(*_TRIP_SECOND_KEYS).orderBy(
                F.desc("score"), "location_id"
            )
        )
        top_stops = scored.withColumn("place", rank).filter(
            "place <= greatest(calls, 1)"
        )
        prev_arrival = F.lag("arrive_time").over(
            Window.partitionBy(*TRIP_DAY_KEYS, "location_id").orderBy("arrive_time")
        )
        with_gaps = top_stops.withColumn("since", F.col("arrive_time") - prev_arrival)
        return with_gaps.filter(
            f"since IS NULL OR since > {self.min_seconds_between_visits}"
        )


def _aggregate_pings_by_second(valid_pings: DataFrame) -> DataFrame:
    """Return one row per real trip and second: the ``pings`` count, and one reading's ``stop_event`` and position."""
    renames = {
        "event_no_trip": "trip_id",
        "act_time": "second",
        "gps_longitude": "longitude",
        "gps_latitude": "latitude",
    }
    pings = (
        valid_pings.withColumnsRenamed(renames)
        .filter("trip_id > 0")
        .withColumns(geo.plane_columns())
    )
    reading = F.expr("min(struct(event_no_stop AS stop_event, x, y)) AS reading")
    return (
        pings.groupBy(*_TRIP_SECOND_KEYS)
        .agg(F.count("*").alias("pings"), reading)
        .select(*_TRIP_SECOND_KEYS, "pings", "reading.*")
    )
