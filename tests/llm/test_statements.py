"""Tests that compare the reports with their reference SQL queries, run in DuckDB."""

import duckdb
import pytest

from fleettrail.llm import queries, statements
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TABLE_SCHEMAS,
    read_saved_rows,
    write_corpus,
)
from tests.support import assert_same_rows

# These URLs are synthetic test data.
EDGE_CASE_URLS = [
    None,
    "",
    "http://NET/",
    "http://a.example.net:80/de/",
    "http://me@example.net/en/",
]


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (queries.near_duplicate_groups, statements.NEAR_DUPLICATE_GROUPS),
        (queries.url_verdicts, statements.URL_VERDICTS),
        (queries.benchmark_overlaps, statements.BENCHMARK_OVERLAPS),
        (queries.source_divergences, statements.SOURCE_DIVERGENCES),
        (queries.infilling_examples, statements.INFILLING_EXAMPLES),
    ],
    ids=[
        "near_duplicate_groups",
        "url_verdicts",
        "benchmark_overlaps",
        "source_divergences",
        "infilling_examples",
    ],
)
def test_report_matches_reference_sql(spark, medium_data, tmp_path, report, statement):
    edge_cases = {
        "documents": EDGE_CASE_TEXTS,
        "benchmark": EDGE_CASE_TEXTS,
        "pages": EDGE_CASE_URLS,
    }
    tables = {
        name: [*read_saved_rows(medium_data, name), *enumerate(values, -50)]
        for name, values in edge_cases.items()
    }
    corpus_dir = write_corpus(tmp_path, **tables)
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'"
            )
        assert_same_rows(
            report(spark, corpus_dir), connection.sql(statement).to_arrow_table()
        )
