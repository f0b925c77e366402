import datetime
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fleettrail.operators.footprints import NUM_BUCKETS, Footprint
from fleettrail.session import glob
from fleettrail.sinks import tables
from fleettrail.sinks.tables import Table
from tests.support import collect_column, make_df

SCHEMA = {"id": "bigint", "text": "string", "day": "date"}
MONDAY = datetime.date(2024, 3, 4)
TUESDAY = datetime.date(2024, 3, 5)


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "a table"), SCHEMA, "day", key=("id",))
    rows = [(1, "a", MONDAY), (1, "b", MONDAY), (2, "c", MONDAY), (3, "d", TUESDAY)]
    table.append(make_df(spark, SCHEMA, rows), "first")
    return table


def test_a_label_is_written_once_and_counted_alike_each_time(spark, table):
    for _ in range(2):
        assert table.append(
            make_df(spark, SCHEMA, [(4, "e", None)]), "second", added=F.count("*")
        ) == {"added": 1}
    assert collect_column(table.read(), "text") == list("abcde")


def test_upsert_supersedes_all_rows_of_a_key_but_not_later_ones(spark, table):
    opened_earlier = table.read()
    table.upsert(make_df(spark, SCHEMA, [(1, "x", MONDAY)]), "revision")
    table.append(make_df(spark, SCHEMA, [(1, "y", MONDAY)]), "addition")
    assert collect_column(table.read(), "text") == list("cdxy")
    assert (
        collect_column(table.read(before="revision"), "text")
        == collect_column(opened_earlier, "text")
        == list("abcd")
    )


def test_replace_leaves_other_partitions_alone(spark, table):
    table.replace(make_df(spark, SCHEMA, [(9, "z", MONDAY)]), "monday-again")
    assert collect_column(table.read(), "text") == list("dz")
    assert collect_column(table.read([str(TUESDAY)]), "text") == ["d"]


def test_compaction_rewrites_only_crowded_partitions(spark, table):
    table.upsert(make_df(spark, SCHEMA, [(1, "x", MONDAY)]), "revision")
    table.compact()
    assert collect_column(table.read(), "text") == list("cdx")
    assert all("compact" in file for file in table.read([str(MONDAY)]).inputFiles())
    assert all("first" in file for file in table.read([str(TUESDAY)]).inputFiles())
    assert [pattern.partition("batch=")[2] for pattern in table.replaced_files()] == [
        f"00000001/write=append_first/day={MONDAY}/part-*",
        f"00000002/write=upsert_revision/day={MONDAY}/part-*",
    ]


def test_a_failed_write_leaves_the_table_as_it_was_and_can_be_repeated(spark, table):
    rows = make_df(spark, SCHEMA, [(1, "x", MONDAY)])
    with pytest.raises(PySparkException):
        table.upsert(rows.withColumn("text", F.raise_error("out of luck")), "revision")
    assert collect_column(table.read(), "text") == list("abcd")
    table.upsert(rows, "revision")
    assert collect_column(table.read(), "text") == list("cdx")


def test_files_without_a_success_marker_are_not_read(spark, table):
    rows = make_df(spark, SCHEMA, [(1, "x", MONDAY)])
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).partitionBy("day")
    writer.parquet(f"{table.path}/batch=00000002/write=append_cut-short")
    assert table.labels() == ["first"]
    table.append(rows, "cut-short")
    assert collect_column(table.read(), "text") == list("abcdx")


def test_a_label_cannot_leave_the_folder(spark, table):
    with pytest.raises(ValueError, match="label"):
        table.append(table.read(), "../elsewhere")


def test_a_table_is_listed_once_and_still_sees_what_others_add(
    spark, table, monkeypatch
):
    table.labels()
    Table(spark, table.path, SCHEMA, "day").append(
        make_df(spark, SCHEMA, [(4, "e", MONDAY)]), "second"
    )
    patterns = []
    monkeypatch.setattr(
        tables,
        "glob",
        lambda session, pattern: patterns.append(pattern) or glob(session, pattern),
    )
    assert collect_column(table.read(), "text") == list("abcde")
    assert not any(
        "batch=*" in pattern or "batch=00000001" in pattern for pattern in patterns
    )


def test_opening_a_table_costs_the_same_after_20_and_2000_batches(
    spark, table, monkeypatch
):
    def calls_after(batches):
        # Batches without rows, made up for the test by repeating the receipt of a real one.
        for number in range(3, batches + 1):
            receipt.with_name(f"{number:08d}_append_idle-{number}.json").write_text(
                receipt.read_text()
            )
        calls.clear()
        reopened = Table(spark, table.path, SCHEMA, "day")
        assert (len(reopened.labels()), collect_column(reopened.read(), "text")) == (
            batches,
            list("abcd"),
        )
        return dict(calls)

    def counted(function):
        return lambda *arguments: calls.update([function.__name__]) or function(
            *arguments
        )

    table.append(table.read([]), "idle")
    receipt = Path(table.path, "_receipts", "00000002_append_idle.json")
    calls = Counter()
    for name in ("glob", "exists", "read_text"):
        monkeypatch.setattr(tables, name, counted(getattr(tables, name)))
    assert (
        calls_after(20)
        == calls_after(2_000)
        == {"glob": 1, "exists": 2, "read_text": 1}
    )


def test_only_batches_that_share_a_day_and_a_bucket_are_near(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA, "day", bucket_by="id")
    batches = {
        "same": [(-5, MONDAY), (90_000, MONDAY)],
        "other-day": [(90_000, TUESDAY)],
        "around": [(89_999, MONDAY), (90_001, MONDAY), (None, MONDAY)],
        "far": [(90_000 + 9 * NUM_BUCKETS, MONDAY)],
        "undated": [(7, None)],
        "new": [(90_000, MONDAY), (None, MONDAY), (7, None)],
        "later": [(90_000, MONDAY)],
    }
    for label, keys in batches.items():
        table.append(
            make_df(spark, SCHEMA, [(key, label, day) for key, day in keys]), label
        )
    assert table.footprint("new") == Footprint.of(table.read_batch("new"), "day", "id")
    for opened in (table, Table(spark, table.path, SCHEMA, "day", bucket_by="id")):
        assert sorted(opened.near(opened.footprint("new"), "new")) == [
            "same",
            "undated",
        ]


def test_a_day_that_has_gone_quiet_is_merged_too(spark, table):
    for label, day in (("late", MONDAY), ("next", TUESDAY), ("last", TUESDAY)):
        assert len(table.read([str(MONDAY)]).inputFiles()) == 1 + (label != "late")
        table.append(make_df(spark, SCHEMA, [(9, label, day)]), label)
        table.compact(min_batches=4)
    assert [len(table.read([str(day)]).inputFiles()) for day in (MONDAY, TUESDAY)] == [
        1,
        3,
    ]
