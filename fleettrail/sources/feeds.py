"""Fetch the live feeds with one request per vehicle, or replay their responses from saved files.

Both produce *responses*: ``folder_date``, ``vehicle_id``, ``body``, and an ``error`` that is null on success.
"""

import datetime
import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettrail import schemas
from fleettrail.operators.quality import cross_join_roster_dates
from fleettrail.operators.spreading import lookup
from fleettrail.operators.validation import get_roster_vehicles

RESPONSE_SCHEMA = {
    "feed": "string",
    "folder_date": "date",
    "vehicle_id": "bigint",
    "body": "string",
    "error": "string",
}

_MAX_BUFFERED_RESPONSES = 64


@dataclass(frozen=True)
class FetchPolicy:
    """Concurrency, timeout and retry settings. At most ``tasks * threads`` requests are in flight at a time."""

    tasks: int = 8
    threads: int = 4
    timeout_seconds: float = 30.0
    attempts: int = 3
    pause_seconds: float = 1.0

    def get(self, url: str) -> tuple[str | None, str | None]:
        """Fetch a URL and return ``(body, error)``, retrying transient errors with exponential backoff."""
        for attempt in range(self.attempts):
            time.sleep(self.pause_seconds * (2**attempt - 1))
            try:
                with urllib.request.urlopen(
                    url, timeout=self.timeout_seconds
                ) as response:
                    return response.read().decode("utf-8", errors="replace"), None
            except urllib.error.HTTPError as http_error:
                error, is_retryable = (
                    f"HTTP {http_error.code}",
                    http_error.code == 429 or http_error.code >= 500,
                )
            except (OSError, http.client.HTTPException) as exc:
                # Record only the exception type, because the message may include a URL containing an API key.
                cause = (
                    exc.__context__ if isinstance(exc, urllib.error.URLError) else None
                )
                error, is_retryable = type(cause or exc).__name__, not isinstance(
                    cause, FileNotFoundError
                )
            if not is_retryable:
                break
        return None, error


def build_requests(
    roster: DataFrame, urls: Mapping[str, str], day: datetime.date
) -> DataFrame:
    """Build a request ``url`` for each ``feed`` and roster vehicle, replacing ``{vehicle}`` with the vehicle ID."""
    template_map = F.create_map(
        *(F.lit(text) for feed in urls.items() for text in feed)
    )
    vehicle_feeds_df = get_roster_vehicles(roster).select(
        "vehicle_id", F.explode(template_map).alias("feed", "template")
    )
    url = F.replace("template", F.lit("{vehicle}"), F.col("vehicle_id").cast("string"))
    return vehicle_feeds_df.select(
        "feed", F.lit(day).alias("folder_date"), "vehicle_id", url.alias("url")
    )


def fetch(requests_df: DataFrame, policy: FetchPolicy = FetchPolicy()) -> DataFrame:
    """Fetch the responses to requests from :func:`build_requests`.

    Every action on the result resends the requests, so materialize it first, as ``Publisher.collect`` does.
    """

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(policy.threads) as pool:
            for batch in batches:
                for start in range(0, len(batch), _MAX_BUFFERED_RESPONSES):
                    chunk = batch.iloc[start : start + _MAX_BUFFERED_RESPONSES]
                    bodies, errors = zip(*pool.map(policy.get, chunk["url"]))
                    yield chunk.drop(columns="url").assign(body=bodies, error=errors)

    return requests_df.repartition(policy.tasks).mapInPandas(
        fetch_partition, schemas.to_ddl(RESPONSE_SCHEMA)
    )


def get_saved_responses(files: DataFrame, roster: DataFrame, suffix: str) -> DataFrame:
    """Build a response from ``<day>/<vehicle><suffix>`` for each roster vehicle on each day that has any files."""
    file_stem = F.substring_index(F.substring_index("file_path", "/", -1), ".", 1)
    parsed_df = files.withColumn("vehicle_id", file_stem.try_cast("bigint"))
    daily_files_df = parsed_df.where(
        F.col("file_path")
        == F.concat(F.concat_ws("/", "folder_date", "vehicle_id"), F.lit(suffix))
    )
    matched_df = lookup(
        daily_files_df.drop("file_path"),
        get_roster_vehicles(roster),
        ["vehicle_id"],
        "left_semi",
    )
    missing_df = cross_join_roster_dates(roster, files, "folder_date").join(
        daily_files_df, ["folder_date", "vehicle_id"], "left_anti"
    )
    return matched_df.unionByName(
        missing_df.withColumn("error", F.lit("missing")), allowMissingColumns=True
    )
