"""Test data builders and result assertion helpers."""

import datetime
import json
import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleettrail import schemas
from fleettrail.plans import sql
from fleettrail.sources.datasets import TABLE_SCHEMAS

DAY = datetime.date(2024, 2, 29)
MIDNIGHT = datetime.datetime(2024, 2, 29)
VEHICLE_ID = 2902


def at(seconds):
    return MIDNIGHT + datetime.timedelta(seconds=seconds)


def ping(act_time=3600, meters=100, **overrides):
    """Build a ping record from valid defaults and optional field overrides."""
    return {
        "event_no_trip": 1001,
        "event_no_stop": 5001,
        "opd_date": "29FEB2024:00:00:00",
        "vehicle_id": VEHICLE_ID,
        "meters": meters,
        "act_time": act_time,
        "gps_longitude": -122.65,
        "gps_latitude": 45.51,
        "gps_satellites": 9.0,
        "gps_hdop": 1.0,
        **overrides,
    }


def make_ping_json(*args, **overrides):
    return json.dumps(
        {name.upper(): value for name, value in ping(*args, **overrides).items()}
    )


def make_ping_file(*json_records):
    return f"[{', '.join(json_records)}]"


def make_stop_record(trip_id="1001", **overrides):
    defaults = {
        "route_number": 15,
        "vehicle_number": VEHICLE_ID,
        "service_key": "W",
        "direction": 1,
    }
    return {"trip_id": trip_id, **defaults, **overrides}


def make_stop_payload(*records):
    return json.dumps(json.dumps(list(records)))


def make_stop_table(trip_id, *rows, headers=tuple(schemas.STOP_FIELDS)):
    lines = ["".join(f"<th>{header}</th>" for header in headers)]
    lines += ["".join(f"<td>{cell}</td>" for cell in row) for row in rows]
    body = "\n".join(f"<tr>{line}</tr>" for line in lines)
    return f"<h2>Stop events for PDX_TRIP {trip_id}</h2>\n<table>\n{body}\n</table>\n"


def make_stop_page(*tables, day=DAY):
    return f"<html><body><h1>Fleet CAD/AVL stop data for {day}</h1>\n{''.join(tables)}</body></html>"


def make_arrow_table(columns, rows):
    """Build an Arrow table from tuple or dict rows. ``columns`` maps column names to Spark types."""
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(schemas.to_ddl(columns)))
    )


def make_df(spark, table, rows):
    """Build a DataFrame. ``table`` is a dataset table name or a mapping of column names to Spark types."""
    columns = TABLE_SCHEMAS[table] if isinstance(table, str) else table
    return spark.createDataFrame(
        make_arrow_table(columns, rows), schemas.to_ddl(columns)
    )


def roster(spark, *vehicle_ids):
    return make_df(
        spark,
        "vehicle_roster",
        [(vehicle_id,) for vehicle_id in vehicle_ids or [VEHICLE_ID]],
    )


def collect_column(df, column, order_by=None):
    return [row[column] for row in df.orderBy(order_by or column).collect()]


def run_sql_statement(data_dir, name):
    """Run one of the library's SQL statements against a dataset in DuckDB and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(sql.statement(name)).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert equal columns and rows, ignoring row order. Floats use a tolerance, as summation order can vary."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        *(sorted(table.to_pylist(), key=_sort_key) for table in (actual, expected))
    ):
        assert all(
            _is_close(actual_row[col], expected_row[col]) for col in actual_row
        ), f"{actual_row} != {expected_row}"


def _sort_key(row):
    non_floats = [repr(value) for value in row.values() if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.9g}" for value in row.values() if isinstance(value, float)
    ]


def _is_close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
