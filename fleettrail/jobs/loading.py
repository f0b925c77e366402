"""Load pings and stop pages into the warehouse.

A load is a sequence of idempotent steps that share a batch label. Each step reads the previous step's output and is
skipped if its own batch already exists, so an interrupted load can be resumed by rerunning it.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager, nullcontext

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fleettrail import schemas
from fleettrail.functions import times
from fleettrail.jobs.warehouse import WITHDRAWN, Warehouse, report
from fleettrail.operators import file_identity, motion, quality, trips, validation
from fleettrail.operators.footprints import NULL_DAY_PARTITION
from fleettrail.operators.ordering import max_group_rows
from fleettrail.operators.spreading import filter_by_ids, lookup
from fleettrail.operators.validation import DEFAULT_LIMITS, PingLimits
from fleettrail.session import cached, checkpoint
from fleettrail.sinks.tables import Counts, new_batch_label
from fleettrail.sources import ping_json, stop_pages
from fleettrail.sources.folders import parent_folder

_FILES = "files"
_FILE_VERSION_KEYS = ["location", "digest"]
_SOURCE_FILE_COLUMNS = ("file_id", "file_path")


def load(
    warehouse: Warehouse,
    table: str,
    files: DataFrame,
    roster: DataFrame | None = None,
    upgrade_placeholders: bool = False,
) -> Counts:
    """Load saved stop pages into ``trip``, or ping files into ``breadcrumb``. Ping files require a roster."""
    if table == "trip":
        return load_stop_pages(warehouse, files, upgrade_placeholders)
    if table != "breadcrumb":
        raise ValueError(f"There is no table {table!r}; load 'trip' or 'breadcrumb'.")
    if roster is None:
        raise ValueError("Pings cannot be validated without a roster.")
    return load_ping_files(warehouse, files, roster)


def load_stop_pages(
    warehouse: Warehouse, pages: DataFrame, upgrade_placeholders: bool = False
) -> Counts:
    """Quarantine malformed pages and insert the unambiguous trips from the valid ones."""
    with parsed_pages(pages) as (audited_pages, records):
        return load_parsed_pages(
            warehouse, audited_pages, records, upgrade_placeholders
        )


@contextmanager
def parsed_pages(pages: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Cache and yield the audited pages and each page's distinct stop records, with occurrence counts in ``reports``.

    A record's ``folder_date`` is a string here: an undated folder counts as a separate day, identified by its path.
    """
    day_key = F.coalesce(
        F.col("folder_date").cast("string"), parent_folder(F.col("file_path"))
    ).alias("folder_date")
    with cached(stop_pages.audit_pages(pages)) as audited_pages:
        rows = stop_pages.extract_page_rows(audited_pages, "file_path", "folder_date")
        grouped = rows.groupBy(
            day_key, F.col("file_path").alias("page_path"), *schemas.STOP_RECORD_SCHEMA
        )
        with cached(grouped.agg(F.count("*").alias("reports"))) as records:
            yield audited_pages, records


def load_parsed_pages(
    warehouse: Warehouse,
    audited_pages: DataFrame,
    records: DataFrame,
    upgrade_placeholders: bool = False,
) -> Counts:
    """Load the output of :func:`parsed_pages`."""
    counts = quarantine_pages(warehouse, audited_pages)
    null_counts = quality.null_counts(records, list(schemas.STOP_RECORD_SCHEMA))
    counts |= (
        records.agg(
            *(count.alias(f"null_{name}") for name, count in null_counts.items())
        )
        .first()
        .asDict()
    )
    unambiguous_records = trips.get_unambiguous_records(records)
    counts["stop_records_kept"] = unambiguous_records.count()
    counts |= merge_trips(
        warehouse,
        trips.trips_from_records(unambiguous_records),
        new_batch_label("pages"),
        upgrade_placeholders,
    )
    return report("stop pages loaded", counts)


def quarantine_pages(warehouse: Warehouse, audited_pages: DataFrame) -> Counts:
    """Upsert pages that cannot be parsed safely into ``bad_pages``, with their HTML and failure reason."""
    malformed_pages = audited_pages.filter(
        F.col("status") != stop_pages.OK
    ).withColumnRenamed("body", "html")
    return warehouse.bad_pages.upsert(
        malformed_pages, new_batch_label("pages"), pages_quarantined=F.count("*")
    )


def ingest_ping_files(warehouse: Warehouse, files: DataFrame) -> Counts:
    """Parse and upsert files with a new location or changed content, assigning each a stable file ID."""
    table = warehouse.ping_files
    load_no = len(table.labels())
    known_files = table.read()
    parsed_files = ping_json.parse_files(
        lookup(
            file_identity.add_location_and_digest(files),
            known_files.select(*_FILE_VERSION_KEYS),
            _FILE_VERSION_KEYS,
            "left_anti",
        )
    )
    with cached(parsed_files) if load_no else nullcontext():
        files_with_ids = file_identity.assign_file_identity(
            parsed_files, known_files if load_no else None, load_no
        )
        return report(
            "ping files read",
            table.upsert(
                files_with_ids,
                new_batch_label(_FILES),
                **ping_json.build_status_counts(),
            ),
        )


def get_stored_versions(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Return the stored rows for already ingested files, with ``status`` and ``items`` but without ``body``."""
    locations = checkpoint(
        file_identity.add_location_and_digest(files).select("location", "file_path")
    )
    return lookup(
        warehouse.ping_files.read().drop("file_path"), locations, ["location"], "inner"
    )


def load_ping_files(
    warehouse: Warehouse,
    files: DataFrame,
    roster: DataFrame,
    limits: PingLimits = DEFAULT_LIMITS,
) -> Counts:
    """Incrementally load ping files. Pings from a changed file replace those from its previous version.

    A directory tree may be moved or copied between loads, and its files may have been appended to; see
    :mod:`fleettrail.operators.file_identity`. The resulting facts match those of a single full load.
    """
    files_table = warehouse.ping_files
    counts = ingest_ping_files(warehouse, files)
    # Also resume any batches that an interrupted run ingested but did not load.
    completed_labels = set(warehouse.breadcrumb.labels())
    for label in files_table.labels():
        if label.startswith(_FILES) and label not in completed_labels:
            pings = ping_json.pings_in(_get_changed_files(warehouse, label), "file_id")
            batch_counts = load_pings(
                warehouse,
                pings,
                roster,
                label,
                limits,
                _get_withdrawn_trip_dates(warehouse, label),
            )
            counts |= {
                name: counts.get(name, 0) + count
                for name, count in batch_counts.items()
            }
    return counts


def load_pings(
    warehouse: Warehouse,
    pings: DataFrame,
    roster: DataFrame,
    label: str,
    limits: PingLimits = DEFAULT_LIMITS,
    withdrawn: DataFrame | None = None,
) -> Counts:
    """Validate and store pings, insert a placeholder for each new trip, then refresh the affected trips' facts."""
    counts = store_pings(warehouse, pings, roster, label, limits, withdrawn)
    valid_pings = warehouse.pings.read_batch(label).filter("reject_reason IS NULL")
    candidates = trips.build_placeholder_trips(valid_pings, ["file_path"])
    footprint = warehouse.pings.footprint(label)
    counts |= merge_trips(
        warehouse, candidates, label, False, (footprint.least, footprint.greatest)
    )
    counts |= refresh_facts(warehouse, label, withdrawn is not None)
    return report("pings loaded", counts)


def store_pings(
    warehouse: Warehouse,
    pings: DataFrame,
    roster: DataFrame,
    label: str,
    limits: PingLimits = DEFAULT_LIMITS,
    withdrawn: DataFrame | None = None,
) -> Counts:
    """Store pings with their validation results, replacing those of the ``withdrawn`` files, dates and trips."""
    rows = validation.validate_pings(
        _add_missing_columns(pings, *_SOURCE_FILE_COLUMNS), roster, limits
    )
    write = warehouse.pings.append
    if withdrawn is not None:
        tombstones = withdrawn.withColumn("reject_reason", F.lit(WITHDRAWN))
        rows = rows.unionByName(tombstones, allowMissingColumns=True)
        write = warehouse.pings.upsert
    valid_count = F.count_if(F.isnull("reject_reason"))
    rejected_count = F.count_if(F.col("reject_reason") != WITHDRAWN)
    return write(rows, label, pings_kept=valid_count, pings_removed=rejected_count)


def merge_trips(
    warehouse: Warehouse,
    candidates: DataFrame,
    label: str,
    upgrade_placeholders: bool = False,
    id_bounds: tuple[int, int] | None = None,
) -> Counts:
    """Merge candidate trips (one row per trip) into the trip table, writing only inserts and updates.

    When the table is loaded repeatedly, e.g. by a stream, it is filtered to the candidate IDs rather than joined in
    full. If the ID bounds are known and the merge is insert-only, it runs in a single pass.
    """
    insert_only = not upgrade_placeholders and "message_id" not in candidates.columns
    candidates = _add_missing_columns(candidates, *schemas.MESSAGE_KEY)
    metrics = [
        F.expr("count(*) AS trips_offered"),
        F.expr("count_if(change = 'inserted') AS trips_new"),
        F.expr("count_if(change <> 'inserted') AS trips_replaced"),
    ]
    with warehouse.trip.lock, ExitStack() as cache_stack:
        labels, existing_trips = warehouse.trip.labels(), warehouse.trip.read(
            before=label
        )
        if len(labels) > 1:
            candidates = (
                candidates
                if id_bounds
                else cache_stack.enter_context(cached(candidates))
            )
            existing_trips = filter_by_ids(
                existing_trips, candidates, "trip_id", id_bounds
            )
        classified = trips.classify_offers(
            candidates, existing_trips, upgrade_placeholders
        )
        if insert_only and label not in labels:
            observation = Observation()
            warehouse.trip.append(
                classified.observe(observation, *metrics).filter("change IS NOT NULL"),
                label,
            )
            return observation.get
        counts = (
            cache_stack.enter_context(cached(classified)).agg(*metrics).first().asDict()
        )
        write = (
            warehouse.trip.upsert if counts["trips_replaced"] else warehouse.trip.append
        )
        write(classified.filter("change IS NOT NULL").hint("rebalance"), label)
    return counts


def refresh_facts(
    warehouse: Warehouse, label: str, has_withdrawals: bool = False
) -> Counts:
    """Write facts for every trip that gains a valid ping in a stored batch or, with ``has_withdrawals``, loses any.

    A late-arriving ping changes the speeds of adjacent pings, so its trip is recomputed from all its pings and the new
    facts supersede the old ones. Other trips are not rewritten. Each batch's dates and trip buckets are recorded at
    write time, so batches that cannot contain the affected trips are pruned without scanning any data.
    """
    pings_table, footprint = warehouse.pings, warehouse.pings.footprint(label)
    footprint = footprint._replace(
        days=[day for day in footprint.days if day != NULL_DAY_PARTITION]
    )
    overlapping_batches = pings_table.near(footprint, label)
    max_rows = sum(
        pings_table.footprint(batch).rows for batch in (label, *overlapping_batches)
    )

    def build_facts(pings: DataFrame) -> DataFrame:
        return motion.facts(pings, at_most=max_rows).withColumn(
            "origin", F.lit(trips.FROM_PINGS)
        )

    batch_pings = motion.filter_in_service(pings_table.read_batch(label))
    valid_pings = batch_pings.filter("reject_reason IS NULL")
    if not overlapping_batches:
        return warehouse.breadcrumb.append(
            build_facts(valid_pings), label, rows_loaded=F.count("speed")
        )

    tombstones = batch_pings.filter(f"reject_reason = '{WITHDRAWN}'")
    trip_day_keys = ["event_no_trip", "service_date"]
    affected_trips = batch_pings.filter(
        f"coalesce(reject_reason = '{WITHDRAWN}', true)"
    ).selectExpr(*trip_day_keys)
    previous_pings = pings_table.read(
        footprint.days, label, overlapping_batches
    ).filter("reject_reason IS NULL")
    if has_withdrawals:
        previous_pings = lookup(
            previous_pings, tombstones.select("file_id"), ["file_id"], "left_anti"
        )
    is_large = max_rows > max_group_rows(warehouse.spark)
    pings = lookup(
        previous_pings,
        affected_trips.distinct() if is_large else affected_trips,
        trip_day_keys,
        "left_semi",
    ).union(valid_pings)
    with cached(pings) if is_large else nullcontext():
        facts = build_facts(pings)
        if has_withdrawals:
            # A trip may have no facts left. A tombstone row with a null timestamp then supersedes its old facts.
            fact_tombstones = tombstones.selectExpr(
                "event_no_trip AS trip_id",
                "service_date",
                f"'{trips.FROM_PINGS}' AS origin",
            )
            facts = facts.unionByName(
                fact_tombstones.filter("service_date IS NOT NULL"),
                allowMissingColumns=True,
            )
        return warehouse.breadcrumb.upsert(facts, label, rows_loaded=F.count("speed"))


def get_revised_facts(warehouse: Warehouse, label: str) -> tuple[DataFrame, DataFrame]:
    """Return the facts that a load superseded and the facts that it wrote."""
    new_facts = warehouse.breadcrumb.read_batch(label)
    join_keys = warehouse.breadcrumb.key
    previous_facts = warehouse.breadcrumb.rows_near(
        warehouse.breadcrumb.footprint(label), label
    )
    previous_facts = new_facts.limit(0) if previous_facts is None else previous_facts
    superseded_facts = lookup(
        previous_facts, new_facts.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    return superseded_facts.filter("tstamp IS NOT NULL"), new_facts.filter(
        "tstamp IS NOT NULL"
    )


def get_fact_changes(warehouse: Warehouse, label: str) -> DataFrame:
    """Return the facts that a load inserted, deleted or updated, with their old and new speeds."""
    join_keys = ["service_date", "trip_id", "tstamp"]
    reading = F.struct("speed", "longitude", "latitude")
    old_facts, new_facts = get_revised_facts(warehouse, label)
    joined = old_facts.select(*join_keys, reading.alias("old")).join(
        new_facts.select(*join_keys, reading.alias("new")), join_keys, "full"
    )
    return joined.filter("old IS DISTINCT FROM new").selectExpr(
        *join_keys,
        "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' ELSE 'updated' END AS change_type",
        "old.speed AS old_speed",
        "new.speed AS new_speed",
    )


def _get_changed_files(warehouse: Warehouse, label: str) -> DataFrame:
    """Return a batch's new or modified files, excluding those that were only moved."""
    return warehouse.ping_files.read_batch(label).filter("changed_in = seen_in")


def _get_withdrawn_trip_dates(warehouse: Warehouse, label: str) -> DataFrame | None:
    """Return the trips and service dates in previous versions of a batch's files, or None if no file was replaced."""
    files_table = warehouse.ping_files
    if files_table.labels()[0] == label:
        return None
    changed_file_ids = _get_changed_files(warehouse, label).select("file_id")
    replaced_files = lookup(
        files_table.read(before=label), changed_file_ids, ["file_id"], "left_semi"
    )
    if replaced_files.isEmpty():
        return None
    service_date = times.service_date(F.col("opd_date")).alias("service_date")
    return (
        ping_json.pings_in(replaced_files, "file_id")
        .select("file_id", "event_no_trip", service_date)
        .distinct()
    )


def _add_missing_columns(df: DataFrame, *optional_columns: str) -> DataFrame:
    """Add missing provenance columns as typed nulls, since only some sources provide them."""
    column_types = {
        **schemas.MESSAGE_SCHEMA,
        **dict.fromkeys(_SOURCE_FILE_COLUMNS, "string"),
    }
    return df.withColumns(
        {
            name: F.lit(None).cast(column_types[name])
            for name in optional_columns
            if name not in df.columns
        }
    )
