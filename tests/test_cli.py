"""End-to-end CLI tests using synthetic files on disk."""

import json

import pytest

from fleettrail.cli import main
from fleettrail.sources.folders import read_files
from tests.support import (
    VEHICLE_ID,
    collect_column,
    make_ping_file,
    make_ping_json,
    make_stop_page,
    make_stop_table,
)

FILES = {
    "roster.txt": f" {VEHICLE_ID}\r\n\nspare\n{VEHICLE_ID}\n4000",
    f"saved pings/2024-03-01/{VEHICLE_ID}.json": make_ping_file(
        make_ping_json(0, 0), make_ping_json(5, 50), make_ping_json(10, 107)
    ),
    "saved pings/2024-03-01/notes.txt": "nothing",
    f"pages/1/{VEHICLE_ID}.html": make_stop_page(
        make_stop_table(1001, (VEHICLE_ID, 15, 1, "S", 3600, 1))
    ),
    "dumps/west.tsv": " longitude | latitude | speed\n -122.61 | 45.51 | 9\n -122.62 | 45.52 | 11.4\n(2 rows)\n",
}


@pytest.fixture
def cli(spark, tmp_path):
    """Return a CLI runner that replaces ``@`` in its arguments with a directory containing :data:`FILES`."""
    for name, text in FILES.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    return lambda *args: main([arg.replace("@", str(tmp_path)) for arg in args])


def assert_loaded(warehouse):
    assert warehouse.trips().collect() == [(1001, 15, VEHICLE_ID, "Saturday", "Back")]
    assert collect_column(warehouse.breadcrumbs(), "speed") == [10, 10, 11.4]


def test_read_files_derives_paths_and_dates_relative_to_root(cli, spark, tmp_path):
    for root, month in (
        (f"{tmp_path}/saved pings/", None),
        (f"{tmp_path}/pages", "2024-03"),
    ):
        file = read_files(spark, root, month).orderBy("file_path").first()
        assert (str(file.folder_date), file.body) == (
            "2024-03-01",
            (tmp_path / root / file.file_path).read_text(),
        )
    with pytest.raises(FileNotFoundError):
        read_files(spark, f"{tmp_path}/nowhere")
