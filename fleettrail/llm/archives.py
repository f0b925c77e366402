"""Convert legacy ARC files to WARC, deduplicating payloads.

:func:`read_arc` parses the files, :func:`to_warc_records` derives the WARC fields that ARC lacks, :func:`write_warc`
writes the result and :func:`read_warc` reads it back. Input files are ``(path, content)`` rows, as produced by Spark's
``binaryFile`` source, so each task holds one whole file (typically 100 MB) in memory.
"""

import logging
import re
from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleettrail.llm.archive_formats import arc_records, encode_warc_record, warc_records
from fleettrail.operators.spreading import lookup
from fleettrail.session import change_suffix, checkpoint
from fleettrail.sources.folders import read_contents

MIN_REVISIT_BYTES = 100
TARGET_FILE_BYTES = 64 * 2**20

_BATCH_BYTES = 4 * 2**20
_END_OF_HTTP_HEADERS = re.compile(rb"\n\r?\n")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_BASE_RECORD_SCHEMA = "path string, offset bigint, problem string, http_headers binary, payload binary, payload_digest string"
_ARC_FIELDS = (
    "arc_version int, url string, ip_address string, archive_date string, content_type string, "
    "result_code string, checksum string, location string"
)


def read_archive_files(
    spark: SparkSession, folder: str, with_hidden: bool = True
) -> DataFrame:
    """Recursively read the files in a folder as ``(path, content)`` rows.

    Spark skips names starting with ``_`` or ``.``, so hidden archives are read through PyArrow. Set ``with_hidden``
    to False if there are none, or if only Spark can access the storage.
    """
    visible_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True).select(
        "path", "content"
    )
    if not with_hidden:
        return visible_df
    hidden_df = read_contents(
        spark, folder, F.col("file_path").rlike(r"(?is)(\A|/)[_.].*\.w?arc(\.gz)?\z")
    )
    return visible_df.union(
        hidden_df.select(F.concat_ws("/", "root", "file_path"), "content")
    )


def convert_arc_to_warc(
    files: DataFrame, folder: str, precedence: Column | None = None
) -> DataFrame:
    """Convert ARC files to WARC files in a new folder. See :func:`to_warc_records`.

    Corrupt records do not affect the others. They are logged and returned as ``(path, offset, problem)`` rows.
    All columns other than ``path`` and ``content`` are ignored. Empty input produces an empty folder.
    """
    records = read_arc(files)
    write_warc(to_warc_records(records, precedence), folder)
    errors = checkpoint(
        records.where("problem IS NOT NULL").select("path", "offset", "problem")
    )
    if error_count := errors.count():
        logging.getLogger("fleettrail").warning(
            "The archives are damaged in %d places.", error_count
        )
    return errors


def read_arc(files: DataFrame) -> DataFrame:
    """Parse plain or gzipped ARC files into one row per record, with its header fields, ``path`` and ``offset``.

    Each block is split into ``http_headers`` (empty for other protocols) and ``payload``, whose SHA-256 is
    ``payload_digest``. Corrupt data produces a row with ``problem`` set, which has a payload only if the record is
    truncated. Null and empty files produce no rows.
    """
    return _read_records(files, arc_records, _ARC_FIELDS)


def read_warc(files: DataFrame) -> DataFrame:
    """Parse WARC files into one row per record, like :func:`read_arc`, with ``headers`` keyed by lowercase name."""
    return _read_records(files, warc_records, "headers map<string, string>")


def build_payload_index(records: DataFrame, id_col: str = "record_id") -> DataFrame:
    """Return the ``payload_bytes`` and ``payload_digest`` of each WARC record's full stored payload.

    Revisits inherit both from the original record, whose ``id_col`` value is returned in ``refers_to``.
    ``digest_matches`` is true if the payload exists and matches the record's declared digest.
    """
    entries = records.selectExpr(
        *{id_col} - {"record_id"},
        "headers['warc-record-id'] AS record_id",
        "headers['warc-type'] AS record_type",
        "headers['warc-refers-to'] AS original_id",
        "headers['warc-payload-digest'] AS declared",
        "struct(bigint(length(payload)) AS payload_bytes, payload_digest) AS own",
    )
    entries = checkpoint(entries)
    non_revisits = entries.where("NOT record_type <=> 'revisit'")
    originals = non_revisits.where("record_id IS NOT NULL").dropDuplicates(
        ["record_id"]
    )
    originals = originals.selectExpr(
        "record_id AS original_id", f"{id_col} AS refers_to", "own"
    )
    revisits = lookup(
        entries.where("record_type = 'revisit'").drop("own"), originals, ["original_id"]
    )
    digest_matches_expr = (
        "(declared = 'sha256:' || own.payload_digest) IS TRUE AS digest_matches"
    )
    resolved_df = non_revisits.unionByName(revisits, allowMissingColumns=True)
    return resolved_df.selectExpr(
        id_col, "record_type", "own.*", "refers_to", digest_matches_expr
    )


def to_warc_records(
    arc_df: DataFrame,
    precedence: Column | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Build the WARC ``header`` and ``block`` for every ARC record that has a payload.

    The record ID is a name-based UUID of the file path and offset, so IDs are stable across runs and a duplicate input
    file produces duplicate records. ARC dates are UTC; invalid dates fall back to the Unix epoch. ``filedesc`` records
    map to ``warcinfo``, HTTP responses to ``response`` and everything else to ``resource``. Untruncated responses with
    identical payloads of at least ``min_revisit_bytes`` are deduplicated: the first by ``precedence`` (capture date by
    default, with ties broken by ID) keeps its payload, and the rest become ``revisit`` records that refer to it.

    Only digests are grouped, with map-side partial aggregation, so heavily duplicated payloads do not cause skew.
    """
    padded_date = F.rpad("archive_date", 14, "0")
    is_valid_time = padded_date.rlike(r"([01]\d|2[0-3])([0-5]\d){2}$")
    is_valid_date = (
        is_valid_time
        & F.try_to_date(F.left(padded_date, F.lit(8)), "yyyyMMdd").isNotNull()
    )
    iso_date = F.regexp_replace(
        padded_date, "(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z"
    )
    url = F.coalesce("url", F.lit("about:blank"))
    records = arc_df.where("payload IS NOT NULL").withColumns(
        {
            "record_id": _build_record_id(F.concat_ws("#", "path", "offset")),
            "date": F.when(is_valid_date, iso_date).otherwise("1970-01-01T00:00:00Z"),
            "uri": F.replace(
                F.replace(url, F.lit(" "), F.lit("%20")), F.lit("\r"), F.lit("%0D")
            ),
            "is_http": F.length("http_headers") > 0,
        }
    )
    eligible_df = records.where(
        F.col("is_http")
        & F.isnull("problem")
        & (F.length("payload") >= min_revisit_bytes)
    )
    revisits = _find_revisits(
        eligible_df, F.col("date") if precedence is None else precedence
    )

    is_revisit = F.col("original").isNotNull()
    is_capture = ~F.col("uri").startswith("filedesc://")
    record_type = (
        F.when(is_revisit, "revisit")
        .when(F.col("is_http"), "response")
        .when(is_capture, "resource")
    )
    block = F.when(is_revisit, F.col("http_headers")).otherwise(
        F.concat("http_headers", "payload")
    )
    fields = {
        "WARC-Type": record_type.otherwise("warcinfo"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.when(is_capture, F.col("uri")),
        "WARC-IP-Address": F.nullif(F.col("ip_address"), F.lit("0.0.0.0")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": F.col("original.uri"),
        "WARC-Refers-To-Date": F.col("original.date"),
        "WARC-Truncated": F.when(F.col("problem") == "truncated", "unspecified"),
        "WARC-Block-Digest": F.concat(F.lit("sha256:"), F.sha2("block", 256)),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "payload_digest"),
        "Content-Type": F.when(
            F.col("is_http"), "application/http; msgtype=response"
        ).otherwise(F.col("content_type")),
    }
    header = F.concat_ws(
        "\r\n", *(F.concat(F.lit(f"{name}: "), value) for name, value in fields.items())
    )
    joined_df = records.join(revisits, "record_id", "left").withColumn("block", block)
    return joined_df.select(header.alias("header"), "block")


def write_warc(
    records: DataFrame, folder: str, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Write ``(header, block)`` rows to a new folder as ``.warc.gz`` files, rolling over at about ``file_bytes``.

    Files are committed by Spark's own writer, so task retries do not produce duplicate output.
    """

    def to_record_batch(content: bytearray) -> pa.RecordBatch:
        # The text writer appends a NUL separator to each row, so strip the gzip member's own trailing NUL.
        # Members of 16 MB or more do not end in NUL; the separator is then padding, which gzip readers skip.
        return pa.record_batch(
            {"content": pa.array([content.removesuffix(b"\0")], pa.binary())}
        )

    def encode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content = bytearray()
        for batch in batches:
            for header, block in zip(batch["header"], batch["block"]):
                content += encode_warc_record(header.as_py(), block.as_py())
                if len(content) >= file_bytes:
                    yield to_record_batch(content)
                    content = bytearray()
        if content:
            yield to_record_batch(content)

    files = (
        records.select("header", "block")
        .mapInArrow(encode_files, "content binary")
        .selectExpr("string(content)")
    )
    files.write.options(lineSep="\0", maxRecordsPerFile=1, compression="none").text(
        folder
    )
    change_suffix(records.sparkSession, folder, ".txt", ".warc.gz")


def _read_records(
    files: DataFrame, parser: Callable[[bytes], Iterator[dict]], fields_ddl: str
) -> DataFrame:
    schema = StructType.fromDDL(f"{_BASE_RECORD_SCHEMA}, {fields_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path, content in (
            file for batch in batches for file in zip(batch["path"], batch["content"])
        ):
            for record in parser(content.as_py() or b""):
                block = record.pop("block", None)
                rows.append(
                    {
                        **record,
                        "path": path.as_py(),
                        **({} if block is None else _split_block(block)),
                    }
                )
                buffered_bytes += len(block or b"") + 256
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return files.select("path", "content").mapInArrow(parse_batches, schema)


def _split_block(block: bytes) -> dict:
    payload_start = 0
    if block.startswith(b"HTTP/"):
        payload_start = (
            separator.end()
            if (separator := _END_OF_HTTP_HEADERS.search(block))
            else len(block)
        )
    payload = block[payload_start:]
    return {
        "http_headers": block[:payload_start],
        "payload": payload,
        "payload_digest": sha256(payload).hexdigest(),
    }


def _find_revisits(records: DataFrame, precedence: Column) -> DataFrame:
    """Return the ID and ``original`` of each duplicate record, checkpointed so Spark knows the result's size."""
    sort_key = F.struct(precedence.alias("precedence"), "record_id", "uri", "date")
    digests = checkpoint(records.select("payload_digest", sort_key.alias("own")))
    originals = digests.groupBy("payload_digest").agg(
        F.min("own").alias("original"), F.count("*").alias("copies")
    )
    duplicates = lookup(
        digests, originals.where("copies > 1"), ["payload_digest"], "inner"
    )
    revisits = duplicates.where("own.record_id <> original.record_id")
    return checkpoint(revisits.select("own.record_id", "original").distinct())


def _build_record_id(name: Column) -> Column:
    """Build a version 5 UUID in the URL namespace, formatted as a WARC record ID."""
    digest = F.sha1(
        F.concat(
            F.unhex(F.lit("6ba7b8119dad11d180b400c04fd430c8")), name.cast("binary")
        )
    )
    variant = F.translate(digest.substr(17, 1), "0123456789abcdef", "89ab89ab89ab89ab")
    uuid_hex = F.overlay(F.overlay(digest, F.lit("5"), 13), variant, 17)
    return F.regexp_replace(
        uuid_hex, "(.{8})(.{4})(.{4})(.{4})(.{12}).*", "<urn:uuid:$1-$2-$3-$4-$5>"
    )
