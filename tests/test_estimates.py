"""Tests of approximate aggregations and sampling against exact results."""

import pytest

from fleettrail.operators import cells
from fleettrail.plans import maps, service
from fleettrail.sources.datasets import Dataset
from tests.support import assert_same_rows, run_sql_statement

CELL_COLUMNS = ["cell_x", "cell_y"]


@pytest.mark.parametrize("data", ["awkward_data", "medium_data"])
def test_quantile_rank_error_is_within_one_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    trips = (
        Dataset(spark, data_dir)
        .table("stored_trips")
        .where("route_id IS NOT NULL")
        .toPandas()
    )
    speeds = dict(
        list(
            run_sql_statement(data_dir, "points")
            .to_pandas()
            .merge(trips, on="trip_id")
            .groupby("route_id")
            .speed
        )
    )
    for row in service.approx_speed_quantiles(spark, data_dir).collect():
        route_speeds = speeds.pop(row.route_id)
        assert row.points == len(route_speeds)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), row[2:]):
            assert (route_speeds < estimate).sum() <= (quantile + 0.01) * len(
                route_speeds
            ) + 1
            assert (route_speeds <= estimate).sum() >= (quantile - 0.01) * len(
                route_speeds
            ) - 1
    assert not speeds


def test_approx_weekly_cell_trips_are_within_tolerance(spark, medium_data):
    pdf = (
        Dataset(spark, medium_data)
        .table("stored_breadcrumbs")
        .where("trip_id > 0")
        .toPandas()
    )
    pdf = pdf.assign(
        day=pdf.tstamp.dt.date, week=pdf.tstamp.dt.to_period("W").dt.start_time.dt.date
    )
    groups = pdf.groupby([pdf.longitude * 400 // 1, pdf.latitude * 500 // 1, "week"])
    exact = groups.agg(
        readings=("day", "size"), days=("day", "nunique"), trips=("trip_id", "nunique")
    ).to_dict("index")
    for row in maps.approx_cell_trips(spark, medium_data).collect():
        expected = exact.pop(row[:3])
        assert (row.readings, row.active_days) == (
            expected["readings"],
            expected["days"],
        )
        assert row.trips == pytest.approx(expected["trips"], rel=0.05, abs=1)
    assert not exact


def test_sketches_deduplicate_trips_across_days_with_bounded_size(spark):
    df = spark.range(300_000).selectExpr(
        "timestamp_ntz'2024-02-05 08:00:00' + make_dt_interval(id % 7) AS tstamp",
        "45.5D AS latitude",
        "-122.6D AS longitude",
        "1 + id % 100000 AS trip_id",
    )
    daily_df = cells.daily_cell_summaries(df)
    week = cells.weekly_cell_trips(daily_df).first()
    assert (week.readings, week.active_days, week.trips) == (
        300_000,
        7,
        pytest.approx(100_000, rel=0.05),
    )
    assert daily_df.selectExpr("max(length(trip_sketch))").first()[0] < 9000


def test_sample_is_unbiased_weighted_and_independent_of_row_order(spark, medium_data):
    stored_df = Dataset(spark, medium_data).table("stored_breadcrumbs")
    assert_same_rows(
        cells.sample_points(stored_df),
        cells.sample_points(stored_df.repartition(7).union(stored_df)),
    )

    points = run_sql_statement(medium_data, "points").to_pandas()
    sample = maps.map_point_sample(spark, medium_data).toPandas()
    cell_counts = points.groupby(CELL_COLUMNS).size()
    sample_by_cell = sample.groupby(CELL_COLUMNS)
    assert len(sample.merge(points).drop(columns="pick_no").drop_duplicates()) == len(
        sample
    )
    assert (
        list(sample_by_cell.size())
        == list(sample_by_cell.pick_no.max())
        == list(cell_counts.clip(upper=20))
    )
    assert list(sample_by_cell.weight.sum()) == pytest.approx(list(cell_counts))
    downsampled_speeds = sample.speed[sample.weight > 1]
    true_mean = points.groupby(CELL_COLUMNS).speed.mean()[cell_counts > 20].mean()
    assert downsampled_speeds.mean() == pytest.approx(
        true_mean, abs=10 / len(downsampled_speeds) ** 0.5
    )
