"""Parse pings in the feed format: JSON objects keyed by upper-case ping field names."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrail import schemas
from fleettrail.functions import json_text
from fleettrail.operators.spreading import prevent_inlining, repartition_small_input

FEED_KEYS = {name.upper(): dtype for name, dtype in schemas.PING_SCHEMA.items()}

READ = "read"
UNREADABLE = "unreadable"
NOT_JSON = "not_json"


def parse_ping(text: Column, fields: Iterable[str] = schemas.PING_SCHEMA) -> Column:
    """Parse ``fields`` into a struct named by feed keys, or null if the text is not a single JSON object.

    Use the result as a standalone column.
    """
    return prevent_inlining(
        json_text.parse_object(
            text, {name.upper(): schemas.PING_SCHEMA[name] for name in fields}
        )
    )


def ping_columns(
    struct_col: str, fields: Iterable[str] = schemas.PING_SCHEMA
) -> list[Column]:
    """Select ping fields from a struct column, aliasing each feed key to its schema name."""
    return [F.expr(f"{struct_col}.{name.upper()} AS {name}") for name in fields]


def parse_files(files: DataFrame, as_text: bool = False) -> DataFrame:
    """Add each file's parse ``status`` and, on success, its ``items``: typed pings, or raw JSON if ``as_text``."""
    is_json = F.col("file_path").endswith(".json")
    body = F.col("body")
    items = (
        json_text.extract_raw_objects(body)
        if as_text
        else json_text.parse_objects(body, FEED_KEYS)
    )
    parsed = (
        repartition_small_input(files)
        .withColumn("items", prevent_inlining(F.when(is_json, items)))
        .drop("body")
    )
    status = (
        F.when(~is_json, NOT_JSON)
        .when(F.col("items").isNull(), UNREADABLE)
        .otherwise(READ)
    )
    return parsed.withColumn("status", status)


def pings_in(parsed: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode parsed files into typed ping rows, numbered per file by ``item_no``, keeping ``passthrough_cols``."""
    file_cols = ("file_path", "folder_date", *passthrough_cols)
    items = parsed.select(*file_cols, F.posexplode("items").alias("index", "ping"))
    return items.select(
        *file_cols, (F.col("index") + 1).alias("item_no"), *ping_columns("ping")
    )


def build_status_counts() -> dict[str, Column]:
    """Build aggregate expressions that count parsed files by status."""
    return {
        f"files_{status}": F.count_if(F.col("status") == status)
        for status in (READ, UNREADABLE, NOT_JSON)
    }
