"""Tests of the nightly close that read its output by path and format only. All messages are synthetic."""

import datetime
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleettrail.jobs.closing import DATASETS, DayCloser
from fleettrail.sinks import closed_days
from fleettrail.sinks.closed_days import ClosedDayArchive
from fleettrail.sinks.tables import Table
from tests.support import DAY, at, make_df, make_ping_file, make_ping_json, roster

NEXT_DAY = DAY + datetime.timedelta(days=1)
DAY_SECONDS = 86_400


def read_json_records(path):
    return [
        json.loads(line)
        for file in Path(path).glob("*.json")
        for line in file.read_text().splitlines()
    ]


def speeds(path):
    return pq.read_table(path, partitioning=None).sort_by("tstamp")["speed"].to_pylist()


def test_recloses_days_when_files_are_added_rewritten_or_removed(spark, warehouse):
    def close(files):
        rows = [(f"{day}/{name}", day, body) for (day, name), body in files.items()]
        days = DayCloser(warehouse).close(make_df(spark, "ping_files", rows)).collect()
        assert all(
            len(read_json_records(day.current_path)) == day.record_count for day in days
        )
        return {day.archive_date: (day.record_count, day.changed) for day in days}

    ping1 = make_ping_json(1)
    ping2 = make_ping_json(2)
    files = {
        (DAY, "a.json"): make_ping_file(ping1, ping2),
        (DAY, "cut.json"): "[{",
        (NEXT_DAY, "a.json"): ping1,
    }
    assert close({**files, (DAY.replace(day=1), "none.json"): "[]"}) == {
        DAY: (2, True),
        NEXT_DAY: (1, True),
    }
    assert close({(DAY, "b.json"): ping2, (DAY, "c.json"): ping1}) == {
        DAY: (2, False),
        NEXT_DAY: (0, True),
    }
    assert close({(DAY, "b.json"): ping2, (DAY, "c.json"): ping2}) == {DAY: (2, True)}
    assert (
        read_json_records(DayCloser(warehouse).current_path("files", DAY))
        == [json.loads(ping2)] * 2
    )
    for dataset in DATASETS:
        with pytest.raises(LookupError, match="not been closed"):
            DayCloser(warehouse).current_path(dataset, DAY.replace(day=2))


def test_failed_close_keeps_previous_version_current(spark, tmp_path, monkeypatch):
    archive = ClosedDayArchive(
        spark, str(tmp_path), "facts", {"tstamp": "bigint", "speed": "double"}
    )

    def close(*values):
        records = make_df(
            spark,
            {**archive.columns, "archive_name": "string"},
            [(1, v, f"facts_{DAY}") for v in values],
        )
        archive.close(records, {f"facts_{DAY}": None})
        return speeds(archive.path(DAY))

    assert close(1.0) == [1]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(closed_days, "write_text", lambda *_: 1 / 0)
        close(2.0)
    assert speeds(archive.path(DAY)) == [1]
    assert (close(2.0), close(), len(archive.superseded())) == ([2], [], 3)
