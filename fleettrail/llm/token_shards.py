"""Store a corpus as a single stream of token ids in compressed shards that support random access.

A shard holds about a million ids of consecutive documents as a Re-Pair grammar (:mod:`fleettrail.llm.grammar`)::

    shards/   Parquet rows: part, start_in_part, n_tokens, doc_ids, doc_lengths, and the serialised grammar
    parts/    Parquet rows: part, part_start

A part is the output of one Spark partition. ``parts`` is written last, so its presence marks a complete write.
"""

from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettrail.llm.expressions import null_to_empty
from fleettrail.llm.grammar import Grammar
from fleettrail.llm.tokens import Vocabulary
from fleettrail.llm.word_encoder import TOKEN_IDS_TYPE, WordEncoder

TOKENS_PER_SHARD = 2**20
END_OF_DOCUMENT = 1

_SHARD_SCHEMA = "start_in_part bigint, n_tokens bigint, doc_ids array<bigint>, doc_lengths array<bigint>, grammar binary"
_PART_OFFSET_SCHEMA = "part int, part_start bigint"
_MAX_ENCODE_BYTES = 12 * 2**20
# Megabyte-sized rows need small row groups, or writers and readers would buffer hundreds of rows at a time.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def write(
    documents: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    eos_token_id: int = END_OF_DOCUMENT,
    shard_tokens: int = TOKENS_PER_SHARD,
) -> None:
    """Tokenise each full ``text``, append ``eos_token_id`` and write the shards to a new folder in ``doc_id`` order.

    A null or empty text produces only the EOS token. Null ids sort first, ties are broken by a hash of the text, and
    duplicate rows are preserved. Shards end on document boundaries, so a document is never split, however long it is.
    Empty input produces a folder with no shards. All other columns are ignored.

    The texts are shuffled once, and only one token total per partition is collected to the driver.
    """
    spark = documents.sparkSession
    # Each Python worker reuses its copy of a broadcast variable across tasks, preserving the encoder's word cache.
    worker_cache = spark.sparkContext.broadcast({})

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not worker_cache.value:
            worker_cache.value["encode"] = _batch_encoder(vocabulary)
        buffer = []
        offset = 0
        n_tokens = 0
        eos = np.array([eos_token_id], np.uint32)
        for doc_id, token_ids in _encode_documents(
            batches, worker_cache.value["encode"]
        ):
            buffer.append((doc_id, np.concatenate([token_ids, eos])))
            if (n_tokens := n_tokens + len(token_ids) + 1) >= shard_tokens:
                yield _build_shard(buffer, offset)
                buffer = []
                offset = offset + n_tokens
                n_tokens = 0
        if buffer:
            yield _build_shard(buffer, offset)

    sort_keys = ("doc_id", F.xxhash64("text"))
    texts = documents.select(
        F.col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )
    shards = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(build_shards, _SHARD_SCHEMA)
    )
    shards.withColumn("part", F.spark_partition_id()).write.options(
        **_LARGE_ROW_WRITE_OPTIONS
    ).parquet(f"{folder}/shards")

    part_totals = sorted(
        _read_stored_shards(spark, folder).groupBy("part").sum("n_tokens").collect()
    )
    part_offsets = zip(
        (part for part, _ in part_totals),
        accumulate((total for _, total in part_totals), initial=0),
    )
    spark.createDataFrame(list(part_offsets), _PART_OFFSET_SCHEMA).coalesce(
        1
    ).write.parquet(f"{folder}/parts")


def open_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shards with their stream offsets as ``shard_start``. Broadcasts one row per written partition."""
    joined = _read_stored_shards(spark, folder).join(
        F.broadcast(spark.read.schema(_PART_OFFSET_SCHEMA).parquet(f"{folder}/parts")),
        "part",
    )
    return joined.selectExpr(
        "part_start + start_in_part AS shard_start",
        "* EXCEPT (part, part_start, start_in_part)",
    )


def read_documents(shards: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and little-endian 32-bit ``ids``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_start, doc_ids, lengths, grammar in (
            shard for batch in batches for shard in zip(*batch.columns)
        ):
            offsets = np.concatenate([[0], lengths.values.to_numpy().cumsum()])
            token_ids = np.split(
                Grammar.from_bytes(grammar.as_py()).expand(), offsets[1:-1]
            )
            columns = {
                "doc_id": doc_ids.values,
                "start": shard_start.as_py() + offsets[:-1],
                "n_tokens": lengths.values,
            }
            yield pa.record_batch(
                {
                    **columns,
                    "ids": pa.array(
                        [doc_tokens.tobytes() for doc_tokens in token_ids], pa.binary()
                    ),
                }
            )

    compressed = shards.select("shard_start", "doc_ids", "doc_lengths", "grammar")
    return compressed.mapInArrow(
        decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def read_windows(shards: DataFrame, starts: DataFrame, length: int) -> DataFrame:
    """Read a training window of ``length`` token ``ids`` at each distinct ``start``, spanning documents and shards.

    Only the grammar rules that overlap a window are expanded. Windows are clipped to the stream, and those entirely
    outside it or with a null start are omitted. The number of starts collected per shard is bounded by the shard size
    plus the window length.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_start, grammar_bytes, window_starts in (
            shard for batch in batches for shard in zip(*batch.columns)
        ):
            grammar, shard_offset = (
                Grammar.from_bytes(grammar_bytes.as_py()),
                shard_start.as_py(),
            )
            for chunk in np.array_split(
                window_starts.values.to_numpy(),
                len(window_starts) * length // TOKENS_PER_SHARD + 1,
            ):
                token_ids = pa.array(
                    [
                        grammar.expand(offset, offset + length).tobytes()
                        for offset in chunk - shard_offset
                    ],
                    pa.binary(),
                )
                yield pa.record_batch(
                    {
                        "start": chunk,
                        "shard_start": np.full(len(chunk), shard_offset),
                        "ids": token_ids,
                    }
                )

    def explode_blocks(start_col: str, size: str | int) -> str:
        return f"explode(sequence({start_col} DIV {TOKENS_PER_SHARD}, ({start_col} + {size} - 1) DIV {TOKENS_PER_SHARD})) AS block"

    shard_ranges = shards.selectExpr(
        "shard_start", "n_tokens", explode_blocks("shard_start", "n_tokens")
    )
    candidates = (
        starts.selectExpr("bigint(start) AS start", explode_blocks("start", length))
        .distinct()
        .join(shard_ranges, "block")
    )
    overlapping = candidates.filter(
        f"start < shard_start + n_tokens AND shard_start < start + {length}"
    )
    starts_by_shard = overlapping.groupBy("shard_start").agg(F.collect_set("start"))
    matched_shards = shards.select("shard_start", "grammar").join(
        starts_by_shard, "shard_start"
    )
    fragments = matched_shards.mapInArrow(
        decode, "start bigint, shard_start bigint, ids binary"
    ).groupBy("start")
    sorted_fragments = F.sort_array(F.collect_list(F.struct("shard_start", "ids")))[
        "ids"
    ]
    return fragments.agg(
        F.aggregate(
            sorted_fragments, F.lit(b""), lambda acc, fragment: F.concat(acc, fragment)
        ).alias("ids")
    )


def _read_stored_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_SHARD_SCHEMA}, part int").parquet(f"{folder}/shards")


def _batch_encoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    if WordEncoder.suits(vocabulary.definition.value):
        return WordEncoder(vocabulary.definition.value)
    encode = vocabulary.encoder()
    return lambda texts: pa.array(
        [encode(text.as_py()) for text in texts], TOKEN_IDS_TYPE
    )


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encode: Callable[[pa.Array], pa.Array]
) -> Iterator[tuple]:
    """Yield ``(doc_id, token_ids)`` for each document, encoding each batch in chunks of bounded size."""
    for batch in batches:
        chunk_size = len(batch) // (batch.nbytes // _MAX_ENCODE_BYTES + 1) + 1
        for chunk in (
            batch[start : start + chunk_size]
            for start in range(0, len(batch), chunk_size)
        ):
            encoded = encode(chunk["text"])
            token_ids = np.split(
                encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:-1]
            )
            yield from zip(chunk["doc_id"].to_pylist(), token_ids)


def _build_shard(documents: list[tuple], start_in_part: int) -> pa.RecordBatch:
    doc_ids, token_ids = zip(*documents)
    stream = np.concatenate(token_ids)
    return pa.record_batch(
        {
            "start_in_part": [start_in_part],
            "n_tokens": [len(stream)],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "doc_lengths": [list(map(len, token_ids))],
            "grammar": [Grammar.compress(stream).to_bytes()],
        }
    )
