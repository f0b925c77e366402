"""Test the properties that let operators scale on a cluster: skew handling and predicate pushdown."""

import random
import re

import pytest
from pyspark.sql import functions as F
from fleettrail.jobs import loading
from fleettrail.operators import ordering, trips
from fleettrail.operators.ordering import MAX_GROUP_ROWS_SETTING, apply_ordered
from fleettrail.operators.spreading import (
    filter_by_ids,
    lookup,
    repartition_small_input,
)
from fleettrail.session import settings
from tests.support import assert_same_rows, collect_column, make_df

SCHEMA = {"key": "bigint", "time": "bigint", "tie": "double", "value": "bigint"}


def get_query_plan(rows, capsys):
    rows.explain("formatted")
    return capsys.readouterr().out


def with_every_value(rows, order):
    value = F.col("value")
    annotated_df = order.annotate(
        rows,
        place=ordering.row_number(),
        before=ordering.lag_struct("time", "value"),
        after=ordering.following("value"),
        so_far=ordering.running_sum(value),
        earlier=ordering.sum_before(value),
        in_all=ordering.total(value),
        record=ordering.max_before(F.when(value % 7 == 0, value)),
    )
    return annotated_df.withColumn("sliced", F.lit(order.is_sliced))


@pytest.mark.parametrize(
    "keys",
    [[1] * 900 + list(range(300)) * 3, list(range(1100)) * 5],
    ids=["one", "countless"],
)
def test_slices_only_hot_keys_without_changing_results(spark, keys):
    rng = random.Random(1)
    df = make_df(
        spark,
        SCHEMA,
        [(key, rng.randrange(20), rng.random(), rng.randrange(999)) for key in keys],
    )
    unsliced_df = apply_ordered(df, ["key"], ["time", "tie"], with_every_value)
    with settings(spark, {MAX_GROUP_ROWS_SETTING: 4}):
        sliced_df = apply_ordered(df, ["key"], ["time", "tie"], with_every_value)
    assert unsliced_df.filter("sliced").isEmpty()
    assert_same_rows(
        sliced_df,
        unsliced_df.withColumn(
            "sliced", F.expr("count(*) OVER (PARTITION BY key) > 4")
        ),
    )


def test_hot_key_is_split_across_partitions_despite_identical_timestamps(spark):
    df = spark.range(200_000).selectExpr(
        "1L AS key", "0L AS time", "double(id) AS tie", "id AS value"
    )
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 16,
        },
    ):
        numbered_df = apply_ordered(df, ["key"], ["time", "tie"], with_every_value)
        partition_counts = (
            numbered_df.filter("place = tie + 1")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert sum(row["count"] for row in partition_counts) == 200_000
    assert max(row["count"] for row in partition_counts) < 40_000


def test_lookup_uses_skew_join_when_too_large_to_broadcast(spark, capsys):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    skewed_df = spark.range(100_000, numPartitions=8).selectExpr(
        "if(id % 50 = 0, id, 7) AS key", "id"
    )
    lookup_df = spark.range(1000).groupBy((F.col("id") % 500).alias("key")).count()
    with settings(spark, skew_conf):
        sums = (
            lookup(skewed_df, lookup_df, ["key"])
            .groupBy("key")
            .agg(F.sum(F.col("id") * F.col("count")))
        )
        sums.collect()
        assert "skew=true" in get_query_plan(sums, capsys)


@pytest.mark.parametrize(
    ("ids", "found"), [([7, 3, 3, None, 99], [3, 7]), ([None], []), ([], [])]
)
def test_filter_by_ids_handles_duplicate_null_and_missing_ids(spark, ids, found):
    df = spark.range(10).selectExpr("nullif(id, 5) AS key")
    assert (
        collect_column(
            filter_by_ids(df, make_df(spark, {"key": "bigint"}, list(zip(ids))), "key"),
            "key",
            "key",
        )
        == found
    )


def test_incremental_load_pushes_down_trip_filter_without_shuffle(
    spark, warehouse, monkeypatch, capsys
):
    def make_candidates(first_id, last_id):
        fields = (
            "15L AS route_id",
            "1L AS vehicle_id",
            "'Weekday' AS service_key",
            "'Out' AS direction",
        )
        return spark.range(first_id, last_id + 1).selectExpr(
            "id AS trip_id", *fields, f"'{trips.FROM_STOPS}' AS origin"
        )

    def classify_spy(candidates, current, upgrade_placeholders):
        query_plans.append(get_query_plan(current, capsys))
        return original_classify(candidates, current, upgrade_placeholders)

    loading.merge_trips(warehouse, make_candidates(1, 1000), "monday")
    loading.merge_trips(warehouse, make_candidates(1001, 2000), "tuesday")
    query_plans = []
    original_classify = trips.classify_offers
    monkeypatch.setattr(trips, "classify_offers", classify_spy)
    counts = loading.merge_trips(warehouse, make_candidates(1991, 2005), "wednesday")

    assert counts == {"trips_offered": 15, "trips_new": 5, "trips_replaced": 0}
    assert collect_column(warehouse.trips(), "trip_id", "trip_id") == list(
        range(1, 2006)
    )
    (query_plan,) = query_plans
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(trip_id,1991\), LessThanOrEqual\(trip_id,2005\)",
        query_plan,
    )
    assert ") Exchange" not in query_plan


def test_single_file_is_repartitioned_only_when_small(spark, tmp_path, monkeypatch):
    folder = tmp_path / "100% a+b"
    spark.range(0, 10_000, 1, 1).write.parquet(str(folder))
    df = spark.read.parquet(str(folder))
    cores = spark.sparkContext.defaultParallelism
    assert (
        repartition_small_input(df).select(F.spark_partition_id()).distinct().count()
        == cores
    )

    (file,) = folder.glob("*.parquet")
    monkeypatch.setattr(
        "fleettrail.operators.spreading._ROW_GROUP_BYTES", file.stat().st_size // cores
    )
    assert repartition_small_input(df) is df
