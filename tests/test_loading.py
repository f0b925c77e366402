"""Tests of batch loading. Truncated files and malformed pages are synthetic."""

import json

import pytest

from fleettrail.jobs import loading
from fleettrail.jobs.compaction import DailyArchives
from fleettrail.jobs.day_trees import load_directory_trees
from fleettrail.jobs.repair import repair_breadcrumbs
from fleettrail.sources.folders import read_files
from tests.support import (
    VEHICLE_ID,
    DAY,
    at,
    collect_column,
    make_df,
    ping,
    make_ping_file,
    make_ping_json,
    roster,
    make_stop_page,
    make_stop_table,
)

MORNING_FILE = (
    f"{DAY}/a.json",
    DAY,
    make_ping_file(
        make_ping_json(0, 0), make_ping_json(10, 107), make_ping_json(7, -1)
    ),
)
LATE_FILE = (f"{DAY}/b.json", DAY, make_ping_json(5, 50))
STOP_ROW = (VEHICLE_ID, 15, 1, "W", 3600, 1)


def load_files(warehouse, *files):
    return loading.load(
        warehouse,
        "breadcrumb",
        make_df(warehouse.spark, "ping_files", files),
        roster(warehouse.spark),
    )


def pages(spark, *bodies):
    return make_df(
        spark,
        "ping_files",
        [(f"{DAY}/{index}.html", DAY, body) for index, body in enumerate(bodies)],
    )


def tree(spark, root, files):
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(text)
    return read_files(spark, str(root))


def test_ping_load_reports_stage_counts_and_skips_loaded_files(warehouse):
    files = (
        MORNING_FILE,
        (f"{DAY}/cut.json", DAY, "[{"),
        (f"{DAY}/notes.txt", DAY, make_ping_json()),
    )
    assert load_files(warehouse, *files) == {
        "files_read": 1,
        "files_unreadable": 1,
        "files_not_json": 1,
        "pings_kept": 2,
        "pings_removed": 1,
        "trips_offered": 1,
        "trips_new": 1,
        "trips_replaced": 0,
        "rows_loaded": 2,
    }
    rerun_counts = load_files(warehouse, *files, LATE_FILE)
    assert (
        rerun_counts["files_read"],
        rerun_counts["pings_kept"],
        rerun_counts["trips_new"],
    ) == (1, 1, 0)
    assert collect_column(warehouse.breadcrumbs(), "speed", "tstamp") == [10, 10, 11.4]
    assert warehouse.trips().collect() == [(1001, -1, VEHICLE_ID, "Weekday", "Out")]


@pytest.mark.parametrize("step", ["store_pings", "merge_trips", "refresh_facts"])
def test_interrupted_ping_load_recovers_on_next_run(warehouse, monkeypatch, step):
    with monkeypatch.context() as patch:
        patch.setattr(loading, step, lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load_files(warehouse, MORNING_FILE)
    load_files(warehouse, MORNING_FILE, LATE_FILE)
    assert collect_column(warehouse.breadcrumbs(), "speed", "tstamp") == [10, 10, 11.4]
    assert warehouse.trips().count() == 1


def test_rewritten_file_replaces_its_previous_pings(warehouse):
    def load_and_get_speeds(*pings):
        load_files(warehouse, (f"{DAY}/a.json", DAY, make_ping_file(*pings)))
        return collect_column(warehouse.breadcrumbs(), "speed", "tstamp")

    first = make_ping_json(0, 0)
    second = make_ping_json(10, 100)
    third = make_ping_json(20, 150)
    assert load_and_get_speeds(first, second) == [10, 10]
    assert load_and_get_speeds(first, second, third) == [10, 10, 5]
    assert (
        load_and_get_speeds(
            make_ping_json(event_no_trip=7, opd_date="01MAR2024:00:00:00")
        )
        == []
    )
    assert load_and_get_speeds(first, second) == [10, 10]
    load_files(warehouse, (f"{DAY}/b.json", DAY, make_ping_json(5, 20)))
    warehouse.breadcrumb.compact()
    assert collect_column(warehouse.breadcrumbs(), "speed", "tstamp") == [4, 4, 16]


def test_same_name_files_across_roots_are_deduplicated_by_content(
    spark, warehouse, tmp_path
):
    for root, text in (
        ("depot", make_ping_json(0, 0)),
        ("garage", make_ping_json(10, 100)),
        ("moved", make_ping_json(0, 0)),
    ):
        loading.load(
            warehouse,
            "breadcrumb",
            tree(spark, tmp_path / root, {"a.json": text}),
            roster(spark),
        )
    assert collect_column(warehouse.breadcrumbs(), "speed") == [10, 10]


@pytest.mark.parametrize(
    "loads",
    [
        [("a", 2), ("b", 2), ("b", 3)],
        [("a", 2), ("b", 3)],
        [("a", 2), ("b", 3), ("a", 2), ("backup", 2)],
        [("a", 4), ("b", 4), ("b", 3)],
    ],
    ids=[
        "moved and then grown",
        "grown while moved",
        "old copies loaded again",
        "moved and then cut",
    ],
)
def test_moved_and_modified_file_produces_same_facts_as_fresh_load(
    spark, warehouse, loads
):
    pings = [
        make_ping_json(0, 0),
        make_ping_json(10, 100),
        make_ping_json(20, 150),
        make_ping_json(30, 160),
    ]
    for root, count in loads:
        files = make_df(
            spark,
            "ping_files",
            [(f"{DAY}/a.json", DAY, make_ping_file(*pings[:count]))],
        )
        loading.load(
            warehouse,
            "breadcrumb",
            files.selectExpr("*", f"'{root}' AS root"),
            roster(spark),
        )
    assert collect_column(warehouse.breadcrumbs(), "speed", "tstamp") == [10, 10, 5]


def test_new_file_can_reuse_original_path_of_moved_file(spark, warehouse):
    for root, body in (
        ("inbox", make_ping_json(0, 0)),
        ("done", make_ping_json(0, 0)),
        ("inbox", make_ping_json(10, 100)),
    ):
        files = make_df(spark, "ping_files", [("a.json", None, body)]).selectExpr(
            "*", f"'{root}' AS root"
        )
        loading.load(warehouse, "breadcrumb", files, roster(spark))
    assert collect_column(warehouse.breadcrumbs(), "speed") == [10, 10]


def test_new_day_is_appended_even_if_both_loads_have_an_invalid_date(
    spark, warehouse, tmp_path
):
    for label, date in (
        ("first", "29FEB2024:00:00:00"),
        ("second", "01MAR2024:00:00:00"),
    ):
        pings = [
            ping(0, 0, opd_date=date),
            ping(5, 5, opd_date=date),
            ping(opd_date="31FEB2024:00:00:00"),
        ]
        loading.load_pings(
            warehouse, make_df(spark, "raw_pings", pings), roster(spark), label
        )
    assert list(tmp_path.glob("warehouse/breadcrumb/*/write=append_second"))


def test_directory_tree_matches_equivalent_file_table(spark, tmp_path):
    bodies = {
        "2024/2/29/1.json": make_ping_json(),
        "2024/2/29/2.json": "",
        "2024/2/29/_3.json": make_ping_json(5),
    }
    bodies |= {"2024/2/29/.4 [é%20].gz": "text", "_old/2024-02-28/1.json": ""}
    expected = [
        (path, DAY.replace(day=28) if "28" in path else DAY, body)
        for path, body in bodies.items()
    ]
    files_df = tree(spark, tmp_path / "a #tree", bodies)
    assert sorted(files_df.drop("root").collect()) == sorted(expected)
    days = (
        DailyArchives(spark, str(tmp_path / "merged"))
        .compact(files_df)
        .orderBy("folder_date")
        .collect()
    )
    assert [day[2:6] for day in days] == [(1, 0, 1, 0), (3, 1, 1, 2)]


def test_undated_directories_load_as_separate_days_in_lexicographic_order(
    spark, warehouse, tmp_path
):
    stop_files = {
        "9/a.html": make_stop_page(
            make_stop_table(1001, STOP_ROW, STOP_ROW), make_stop_table(2, STOP_ROW)
        ),
        "9/empty.html": "",
    }
    stop_files["10/a.html"] = make_stop_page(
        make_stop_table(1001, (VEHICLE_ID, 77, 1, "W", 3600, 1))
    )
    ping_files = {"x/y/_a.json": MORNING_FILE[2], "x/y/notes.txt": ""}
    ping_files["b.json"] = make_ping_file(LATE_FILE[2], make_ping_json(event_no_trip=3))
    trees = tree(spark, tmp_path / "stops", stop_files), tree(
        spark, tmp_path / "pings", ping_files
    )
    for _ in range(2):
        assert sorted(
            load_directory_trees(warehouse, *trees, roster(spark)).collect()
        ) == [
            ("pings", "", 1, 0, 2, 2, 1, 0),
            ("pings", "x/y", 2, 1, 3, 1, 0, 0),
            ("stops", "10", 1, 0, 1, 1, 1, 3),
            ("stops", "9", 2, 1, 3, 2, 1, 0),
        ]
    assert collect_column(warehouse.trips(), "route_id", "trip_id") == [15, -1, 77]


def test_late_pings_do_not_modify_imported_rows_or_other_partitions(spark, warehouse):
    warehouse.adopt_breadcrumbs(
        make_df(spark, "stored_breadcrumbs", [(at(0), 45.51, -122.65, 99.0, 1001)])
    )
    next_day = {"opd_date": "01MAR2024:00:00:00"}
    on_time_pings = [
        ping(0, 0),
        ping(10, 107),
        ping(0, 0, **next_day),
        ping(5, 5, **next_day),
    ]
    loading.load_pings(
        warehouse, make_df(spark, "raw_pings", on_time_pings), roster(spark), "on-time"
    )
    for _ in range(2):
        loading.load_pings(
            warehouse,
            make_df(spark, "raw_pings", [ping(0, 0), ping(5, 50)]),
            roster(spark),
            "late",
        )

    assert collect_column(warehouse.breadcrumbs(), "speed", "tstamp") == [
        99,
        10,
        11.4,
        1,
        1,
    ]
    assert warehouse.breadcrumb.partitions_of("late") == [str(DAY)]
    changes = collect_column(
        loading.get_fact_changes(warehouse, "late"), "change_type", "tstamp"
    )
    assert changes == ["deleted", "inserted", "updated"]


def test_page_load_quarantines_bad_pages_reports_counts_and_is_idempotent(
    spark, warehouse
):
    ambiguous_table = make_stop_table(2, STOP_ROW, (VEHICLE_ID, 15, 1, "M", 3700, 2))
    pages_df = pages(
        spark,
        make_stop_page(
            make_stop_table(230000012, STOP_ROW, (VEHICLE_ID, "", 1, "W", 3690, 2)),
            ambiguous_table,
        ),
        "<table>",
    )
    counts = loading.load(warehouse, "trip", pages_df)
    assert {name: count for name, count in counts.items() if count} == dict.fromkeys(
        [
            "pages_quarantined",
            "null_route_number",
            "stop_records_kept",
            "trips_offered",
            "trips_new",
        ],
        1,
    )
    assert loading.load(warehouse, "trip", pages_df)["trips_new"] == 0
    assert warehouse.trips().collect() == [
        (230000012, 15, VEHICLE_ID, "Weekday", "Back")
    ]
    assert warehouse.bad_pages.read().select("html", "status").collect() == [
        ("<table>", "broken_table")
    ]


def test_placeholders_are_replaced_only_on_request(spark, warehouse):
    existing_trips = [(1, -1, 7000, "Weekday", "Out"), (2, 99, 7000, "Sunday", "Out")]
    warehouse.adopt_trips(make_df(spark, "stored_trips", existing_trips))
    pages_df = pages(
        spark,
        make_stop_page(make_stop_table(1, STOP_ROW), make_stop_table(2, STOP_ROW)),
    )
    loading.load_stop_pages(warehouse, pages_df)
    assert collect_column(warehouse.trips(), "route_id", "trip_id") == [-1, 99]
    loading.load_stop_pages(warehouse, pages_df, upgrade_placeholders=True)
    assert collect_column(warehouse.trips(), "route_id", "trip_id") == [15, 99]


def test_load_rejects_unknown_table(spark, warehouse):
    with pytest.raises(ValueError, match="no table 'stop'"):
        loading.load(warehouse, "stop", pages(spark))


def test_recompaction_replaces_daily_archive(spark, tmp_path):
    archives = DailyArchives(spark, str(tmp_path))
    other_day = DAY.replace(day=28)
    nonconforming_record = '{"UNIT": {"note": "two\\nlines"},\n "METERS": "7"}'
    archives.compact(
        make_df(
            spark,
            "ping_files",
            [MORNING_FILE, (f"{other_day}/a.json", other_day, nonconforming_record)],
        )
    )
    archives.compact(make_df(spark, "ping_files", [LATE_FILE]))
    archived_records = collect_column(archives.records.read(), "record", "archive_name")
    assert list(map(json.loads, archived_records)) == [
        json.loads(nonconforming_record),
        json.loads(LATE_FILE[2]),
    ]

    archives.compact(make_df(spark, "ping_files", [(f"{DAY}/a.json", DAY, "[]")]))
    assert collect_column(archives.pings(), "folder_date") == [other_day]


def test_direct_read_returns_each_record_once_after_recompaction(spark, tmp_path):
    duplicate = (f"{DAY}/c.json", DAY, LATE_FILE[2])
    modified = (f"{DAY}/c.json", DAY, make_ping_json(6, 60))
    archives = DailyArchives(spark, str(tmp_path))
    paths = []
    for extra_files, seconds in (
        ([], []),
        ([], []),
        ([LATE_FILE, duplicate], [5, 5]),
        ([LATE_FILE, modified], [5, 6]),
    ):
        (day,) = archives.compact(
            make_df(spark, "ping_files", [MORNING_FILE, *extra_files])
        ).collect()
        assert collect_column(spark.read.json(day.current_path), "ACT_TIME") == [
            0,
            *seconds,
            7,
            10,
        ]
        assert (day.record_count, day.current_path) == (
            3 + len(seconds),
            archives.records.path(DAY),
        )
        paths.append(day.current_path)
    assert paths[0] == paths[1] and len(archives.records.superseded()) == 2


def test_repair_counts_removals_by_reason_and_is_idempotent(spark, tmp_path):
    rows = [
        (at(0), 45.5, -122.6, speed, trip)
        for speed, trip in [(1.0, 5), (1.0, 5), (float("inf"), 5), (1.0, -1)]
    ]
    trips = make_df(spark, "stored_trips", [])
    repaired_df, counts = repair_breadcrumbs(
        make_df(spark, "stored_breadcrumbs", rows), trips, str(tmp_path)
    )
    assert counts == {
        "rows_kept": 1,
        "removed_repeats": 1,
        "removed_no_trip": 1,
        "removed_not_finite": 1,
    }
    _, counts = repair_breadcrumbs(repaired_df, trips, str(tmp_path))
    assert counts == {
        "rows_kept": 1,
        "removed_repeats": 0,
        "removed_no_trip": 0,
        "removed_not_finite": 0,
    }
