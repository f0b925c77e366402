"""Read raw files from a directory tree."""

from collections.abc import Iterator
from functools import partial, reduce
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettrail.functions import times
from fleettrail.functions.numbers import trimmed
from fleettrail.session import checkpoint, glob

# Maps Hadoop URI schemes to their PyArrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}
_BATCH_BYTES = 16 * 2**20


def read_roster(spark: SparkSession, path: str) -> DataFrame:
    """Read distinct vehicle IDs from a text file with one ID per line, skipping lines without a valid ID."""
    ids = spark.read.text(path).select(
        trimmed(F.col("value")).try_cast("bigint").alias("vehicle_id")
    )
    return ids.dropna().distinct()


def read_files(spark: SparkSession, root: str, month: str | None = None) -> DataFrame:
    """Read all files under a folder into rows of relative ``file_path``, ``folder_date``, ``body`` and ``root``.

    The date is the first yyyy-MM-dd in the relative path, falling back to the first year/month/day folder sequence,
    then to null. If day folders are named only by day of month, pass ``month`` as yyyy-MM.
    """
    return read_contents(spark, root).select(
        "file_path",
        _extract_path_date(F.col("file_path"), month).alias("folder_date"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
        "root",
    )


def read_contents(
    spark: SparkSession, root: str, path_filter: Column | str = "true"
) -> DataFrame:
    """Read the binary ``content`` and ``root`` of files whose relative ``file_path`` matches ``path_filter``.

    Spark's built-in readers skip empty files and names starting with ``_`` or ``.``, and collect all paths on the
    driver. To avoid this, tasks list and read the tree with PyArrow, one directory level at a time.
    """
    matches = glob(spark, root)
    if len(matches) != 1:
        raise FileNotFoundError(f"{root} does not name one folder.")
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
    )

    levels = []
    folders = spark.range(0, 1, 1, 1).selectExpr("'' AS file_path")
    while not folders.isEmpty():
        levels.append(
            checkpoint(
                folders.mapInArrow(
                    partial(_list_entries, matches[0]),
                    "file_path string, is_folder boolean",
                )
            )
        )
        folders = (
            levels[-1].filter("is_folder").repartition(num_partitions, "file_path")
        )
    paths = (
        reduce(DataFrame.union, levels)
        .filter("NOT is_folder")
        .filter(path_filter)
        .repartition(num_partitions, "file_path")
    )
    contents = paths.mapInArrow(
        partial(_read_file_batches, matches[0]), "file_path string, content binary"
    )
    return contents.withColumn("root", F.lit(matches[0]))


def parent_folder(file_path: Column) -> Column:
    """Return the path before the last slash, or an empty string for a top-level file."""
    return F.regexp_extract(file_path, r"(?s)\A(.*)/", 1)


def resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    """Resolve an unescaped Hadoop folder URI to a PyArrow file system and a path with a trailing slash."""
    parts = urlsplit(root)
    filesystem, base_path = fs.FileSystem.from_uri(
        f"{_SCHEME_ALIASES.get(parts.scheme, parts.scheme)}://{parts.netloc}/"
    )
    path = root.removeprefix(f"{parts.scheme}:").removeprefix(f"//{parts.netloc}")
    return filesystem, f"{base_path.rstrip('/')}{path.rstrip('/')}/"


def _extract_path_date(file_path: Column, month: str | None) -> Column:
    if month:
        day = F.regexp_extract(file_path, r"\A([0-9]{1,2})/", 1)
        return times.extract_iso_date(F.concat(F.lit(f"{month}-"), F.lpad(day, 2, "0")))
    nested_date = F.regexp_extract(
        file_path, r"(?:\A|/)([1-9][0-9]{3}/[0-9]{1,2}/[0-9]{1,2})/", 1
    )
    return F.coalesce(
        times.extract_iso_date(file_path),
        F.translate(nested_date, "/", "-").try_cast("date"),
    )


def _list_entries(
    tree: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_filesystem(tree)
    for folder in (
        folder for batch in batches for folder in batch["file_path"].to_pylist()
    ):
        if entries := filesystem.get_file_info(fs.FileSelector(root + folder)):
            paths = [entry.path.removeprefix(root) for entry in entries]
            folder_flags = [entry.type == fs.FileType.Directory for entry in entries]
            yield pa.record_batch({"file_path": paths, "is_folder": folder_flags})


def _read_file_batches(
    tree: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches of file contents. Deleted or permission-denied files get null content and count as unreadable."""
    filesystem, root = resolve_filesystem(tree)
    for batch in batches:
        paths = batch["file_path"]
        contents = []
        buffered_bytes = 0
        for end, path in enumerate(paths.to_pylist(), 1):
            try:
                with filesystem.open_input_stream(
                    root + path, compression=None
                ) as file:
                    contents.append(file.read())
            except (FileNotFoundError, PermissionError):
                contents.append(None)
            buffered_bytes += len(contents[-1] or b"")
            if buffered_bytes >= _BATCH_BYTES or end == len(paths):
                buffered_paths = paths[end - len(contents) : end]
                yield pa.record_batch(
                    {
                        "file_path": buffered_paths,
                        "content": pa.array(contents, pa.binary()),
                    }
                )
                contents, buffered_bytes = [], 0
