"""Utilities for session configuration, scratch storage, file I/O, checkpointing, caching and concurrency."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from functools import cache
from urllib.parse import unquote
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaClass, JavaObject, JVMView
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One micro-batch of the ping subscriber generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs milliseconds per column in every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_FILE_SAMPLE_SIZE = 32

_checkpoint_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which are optional and only affect performance."""
    builder = SparkSession.builder.appName("fleettrail").config(
        map={**RECOMMENDED_SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(
    spark: SparkSession, values: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as the cluster names it in ``spark.checkpoint.dir``.

    Only a local session may leave the setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None and not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="fleettrail-"))
    return sc.getCheckpointDir()


def make_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder under the shared folder. It is deleted when the application exits."""
    folder = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    filesystem, path = _resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return folder


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder if needed and return its fully qualified URI, which resolves the same way on every node."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    return filesystem.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small file into a string."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    with closing(filesystem.open(path)) as file:
        return bytes(file.readAllBytes()).decode()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file."""
    filesystem, temp_path = _resolve_hadoop_path(
        spark, f"{location.rpartition('/')[0]}/.{uuid.uuid4().hex}.tmp"
    )
    with closing(filesystem.create(temp_path)) as file:
        file.write(bytearray(text.encode()))
    if not filesystem.rename(temp_path, _resolve_hadoop_path(spark, location)[1]):
        raise OSError(f"Could not write {location}.")


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern on any file system that Spark can read."""
    filesystem, path = _resolve_hadoop_path(spark, pattern)
    paths = _java_class(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        filesystem.globStatus(path)
    )
    if not paths:
        return []
    # Fetch the paths from the JVM as one string, since a Py4J call per path is slow for large listings.
    return sorted(
        _java_class(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\n")
        .split("\n")
    )


def change_suffix(
    spark: SparkSession, folder: str, old_suffix: str, new_suffix: str
) -> None:
    """Change the extension of newly written part files to match their format. Spark has no option for this."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    for file_path in (status.getPath() for status in filesystem.listStatus(path)):
        if (location := file_path.toString()).endswith(old_suffix):
            if not filesystem.rename(
                file_path,
                _resolve_hadoop_path(
                    spark, location.removesuffix(old_suffix) + new_suffix
                )[1],
            ):
                raise OSError(f"Could not give {location} the ending {new_suffix}.")


def input_file_count(rows: DataFrame) -> int:
    """Count a DataFrame's input files without fetching their names from the JVM."""
    return len(rows._jdf.inputFiles())


def estimate_input_bytes(rows: DataFrame) -> int:
    """Return the total size of a DataFrame's input files, extrapolating from a sample if there are many."""
    files = sorted(rows.inputFiles())
    sample = [
        _resolve_hadoop_path(rows.sparkSession, unquote(file))
        for file in files[:: len(files) // _FILE_SAMPLE_SIZE + 1]
    ]
    sizes = [filesystem.getFileStatus(path).getLen() for filesystem, path in sample]
    return sum(sizes) * len(files) // len(sizes) if sizes else 0


def checkpoint(rows: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared folder to truncate its lineage and survive executor loss.

    Unlike ``DataFrame.checkpoint``, this gives the planner accurate size statistics. Otherwise its estimates
    compound with every join in an iterative job, until planning takes longer than execution. Iterative jobs pass
    their previous checkpoint as ``replacing`` to delete its scratch folder.
    """
    spark = rows.sparkSession
    folder = make_scratch_folder(spark, "checkpoint")
    rows.write.parquet(f"{folder}/rows")
    checkpoint_df = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    _checkpoint_folders[checkpoint_df] = folder
    if replacing is not None:
        filesystem, path = _resolve_hadoop_path(
            spark, _checkpoint_folders.pop(replacing)
        )
        filesystem.delete(path, True)
    return checkpoint_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Lineage is preserved, so lost blocks are recomputed.

    AQE may coalesce the cached partitions. By default Spark keeps even empty ones, each costing a task per action.
    """
    with settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": True},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def in_background(spark: SparkSession, *steps: Callable[[], object]) -> Iterator[None]:
    """Run steps in background threads so that small jobs execute concurrently. Wait for all of them on exit."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        yield
    for future in futures:
        future.result()


@cache
def _java_class(jvm: JVMView, name: str) -> JavaClass:
    return getattr(jvm, name)


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = _java_class(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
