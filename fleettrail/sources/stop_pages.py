"""Parse HTML stop pages: an ``h1`` with the date, followed by an ``h2`` and a ``table`` for each trip."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrail import schemas
from fleettrail.functions import html, times
from fleettrail.operators.spreading import prevent_inlining, repartition_small_input

OK = "ok"

# Prefixes before the date in a page title and before the trip ID in a table heading.
_TITLE_PREFIX = "stop data for "
_HEADING_PREFIX = "Stop events for PDX_TRIP "


def audit_pages(pages: DataFrame) -> DataFrame:
    """Add each page's ``heading_count``, ``table_count`` and ``status``.

    The status is either ``ok`` or the reason the tables in the page's ``body`` cannot be safely matched to headings.
    """
    with_tags = repartition_small_input(pages).withColumn(
        "tags", prevent_inlining(html.tags(F.col("body"), "h2|table"))
    )
    with_counts = with_tags.selectExpr(
        "*",
        "size(filter(tags, tag -> tag = 'h2')) AS heading_count",
        "size(filter(tags, tag -> tag = 'table')) AS table_count",
    )
    unpaired_tags = (
        "replace(array_join(filter(tags, tag -> tag LIKE '%table'), ''), 'table/table')"
    )
    status = f"""CASE WHEN table_count = 0 THEN 'no_table'
                      WHEN {unpaired_tags} <> '' THEN 'broken_table'
                      WHEN table_count > heading_count THEN 'missing_heading'
                      ELSE '{OK}' END"""
    return with_counts.withColumn("status", F.expr(status)).drop("tags")


def extract_page_rows(audited: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Extract typed data rows from the pages that passed the audit, keeping ``passthrough_cols``.

    Fields are matched by header name, so column order is irrelevant. Unrecognised columns are kept in ``extra_cells``.
    """
    rows = _extract_tables(
        audited.filter(F.col("status") == OK), passthrough_cols
    ).selectExpr(
        "* EXCEPT (lines)",
        "posexplode(slice(lines, 2, array_size(lines))) AS (row_index, line)",
    )
    rows = rows.withColumn(
        "cells", prevent_inlining(html.extract_inner_html(F.col("line"), "t[dh]"))
    )

    def get_cell_text(index: Column) -> Column:
        return html.extract_text(F.get("cells", index))

    def parse_field(name: str, dtype: str) -> Column:
        text = get_cell_text(F.col(f"places.{name}"))
        return (
            F.nullif(text, F.lit("")) if dtype == "string" else text.try_cast(dtype)
        ).alias(name)

    non_empty_indices = F.filter("other_places", lambda i: get_cell_text(i) != "")
    extra_cells = F.transform(
        non_empty_indices,
        lambda i: F.concat(F.get("headers", i), F.lit("="), get_cell_text(i)),
    )
    return rows.select(
        *passthrough_cols,
        (F.col("table_index") + 1).alias("table_no"),
        (F.col("row_index") + 1).alias("row_no"),
        "page_date",
        "trip_id",
        *(parse_field(name, dtype) for name, dtype in schemas.STOP_FIELDS.items()),
        extra_cells.alias("extra_cells"),
    )


def _extract_tables(pages: DataFrame, passthrough_cols: tuple[str, ...]) -> DataFrame:
    """Return one row per HTML table with its trip ID, row markup (``lines``) and column indices from the header."""
    body = F.col("body")
    title = html.extract_text(F.get(html.extract_inner_html(body, "h1"), 0))
    tables = pages.select(
        *passthrough_cols,
        times.extract_iso_date(title, after=_TITLE_PREFIX).alias("page_date"),
        html.extract_inner_html(body, "h2").alias("heading"),
        html.extract_inner_html(body, "table").alias("markup"),
    ).selectExpr(
        *passthrough_cols,
        "page_date",
        "posexplode(arrays_zip(heading, markup)) AS (table_index, pair)",
    )

    heading = F.regexp_replace(
        html.extract_text(F.col("pair.heading")), rf"\A{_HEADING_PREFIX}", ""
    )
    header_cells = html.extract_inner_html(F.get("lines", 0), "t[dh]")
    field_indices = ", ".join(
        f"int(array_position(headers, '{name}')) - 1 AS {name}"
        for name in schemas.STOP_FIELDS
    )
    mapped_indices = ", ".join(f"places.{name}" for name in schemas.STOP_FIELDS)
    extra_indices = f"filter(sequence(0, size(headers)), index -> get(headers, index) <> '' AND index NOT IN ({mapped_indices}))"
    return (
        tables.withColumn("trip_id", F.nullif(heading, F.lit("")))
        .withColumn("lines", html.extract_inner_html(F.col("pair.markup"), "tr"))
        .withColumn(
            "headers", F.transform(header_cells, lambda cell: html.extract_text(cell))
        )
        .withColumn("places", F.expr(f"struct({field_indices})"))
        .withColumn("other_places", F.expr(extra_indices))
        .drop("pair")
    )
