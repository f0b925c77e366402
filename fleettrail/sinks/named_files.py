"""Writers for files with custom names, which Spark's built-in writers do not support.

Tasks use PyArrow to write each file to a hidden temporary path and then rename it, so readers never see a partial
file and task retries are idempotent. Pre-existing files are never overwritten.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettrail.session import exists, glob, make_folder, make_scratch_folder
from fleettrail.sources.folders import resolve_filesystem

_UNSAFE_PATH_PATTERN = r"(\A|/)\.{0,2}(/|\z)"
_COPY_CHUNK_BYTES = 2**22


def write_files(files: DataFrame, folder: str) -> int:
    """Write each (relative path, text) row as a file in a new or empty folder and return the file count."""
    spark = files.sparkSession
    if glob(spark, f"{folder}/*"):
        raise FileExistsError(
            f"{folder} is not empty, and its files would be taken for new ones."
        )
    root_uri = make_folder(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_filesystem(root_uri)
        for batch in batches:
            for name, text in zip(*batch.columns):
                _write_atomically(
                    filesystem, base_path + name.as_py(), [text.as_buffer()]
                )
            yield pa.record_batch({"files": [len(batch)]})

    name, text = map(F.col, files.columns)
    path_error = F.raise_error(
        F.concat(F.lit("This is no name of a file inside the folder: "), name)
    )
    validated_df = files.select(
        F.when(name.rlike(_UNSAFE_PATH_PATTERN), path_error).otherwise(name), text
    ).toDF("name", "text")
    return (
        validated_df.mapInArrow(write_partition, "files bigint")
        .agg(F.sum("files"))
        .first()[0]
        or 0
    )


def write_list(items: DataFrame, path: str, header: str, footer: str) -> None:
    """Write a column of single-line strings to a new file as a comma-separated list, preserving order.

    Items are written to part files in parallel. A single task then concatenates the parts in chunks of a few
    megabytes, so the file size is not limited by memory.
    """
    spark, (folder, _, name) = items.sparkSession, path.rpartition("/")
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already.")
    root_uri = make_folder(spark, folder or ".")
    staging_folder = f"{make_scratch_folder(spark, 'items')}/parts"
    items.select(F.concat(F.lit(","), *items.columns)).write.text(
        staging_folder, compression="none"
    )

    def concatenate_parts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_filesystem(root_uri)
        chunks = _read_part_chunks(*resolve_filesystem(staging_folder))
        first_chunk = next(chunks, b"").removeprefix(b",")
        _write_atomically(
            filesystem,
            base_path + name,
            chain([header.encode(), first_chunk], chunks, [footer.encode()]),
        )
        yield from batches

    spark.range(0, 1, 1, 1).mapInArrow(concatenate_parts, "id bigint").collect()


def _read_part_chunks(filesystem: fs.FileSystem, folder: str) -> Iterator[bytes]:
    entries = filesystem.get_file_info(fs.FileSelector(folder))
    parts = (entry for entry in entries if entry.base_name.startswith("part-"))
    for part in sorted(
        parts, key=lambda entry: (int(entry.base_name.split("-")[1]), entry.path)
    ):
        with filesystem.open_input_stream(part.path, compression=None) as file:
            while chunk := file.read(_COPY_CHUNK_BYTES):
                yield chunk


def _write_atomically(
    filesystem: fs.FileSystem, path: str, chunks: Iterable[bytes]
) -> None:
    folder = path.rpartition("/")[0]
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(
        temp_path := f"{folder}/.{uuid.uuid4().hex}.tmp", compression=None
    ) as file:
        for chunk in chunks:
            file.write(chunk)
    filesystem.move(temp_path, path)
