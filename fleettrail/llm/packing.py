"""Packing of tokenised documents into fixed-capacity training sequences, without splitting documents that fit.

:func:`split_into_pieces` tokenises, :func:`pack` assigns each piece a sequence and an offset, and
:func:`assemble_sequences` builds the sequences.
"""

from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleettrail.llm.expressions import typed_literal, unique_column_name
from fleettrail.llm.packing_plan import Layout, plan_layouts
from fleettrail.llm.tokens import Vocabulary
from fleettrail.operators.spreading import repartition_small_input
from fleettrail.session import checkpoint

SEQUENCE_CAPACITY = 1024
END_OF_DOCUMENT = 2

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PIECE_ARROW_TYPES = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
_PIECES_PER_BATCH = 1024
_RANK_BUCKETS = 32_768
_SLOT_SCHEMA = "length: bigint, first_rank: bigint, last_rank: bigint, each: bigint, first_sequence: bigint, offset: bigint"


def split_into_pieces(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_CAPACITY,
    eod_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenise each document, append ``eod_id``, and return rows of ``doc_id, piece, start, length, ids``.

    Only documents longer than the capacity are split: the first piece holds the remainder and the others are full.
    ``ids`` holds little-endian unsigned 32-bit integers, and ``start`` is the piece's token offset in the document.
    A null or empty text produces one piece containing only ``eod_id``. Duplicate rows produce duplicate pieces. Other
    columns are ignored regardless of their names, and empty input returns no rows.
    """

    def to_record_batch(pieces: list[tuple]) -> pa.RecordBatch:
        columns = [
            pa.array(values, arrow_type)
            for values, arrow_type in zip(zip(*pieces), _PIECE_ARROW_TYPES)
        ]
        return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])

    def tokenise_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = None
        pieces = []
        eod_suffix = np.array([eod_id], np.uint32)
        for batch in batches:
            encode = encode or vocabulary.encoder()
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.concatenate(
                    [encode(text.as_py() or ""), eod_suffix], dtype="<u4"
                )
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
                    pieces.append(
                        (
                            doc_id,
                            piece_index,
                            start,
                            end - start,
                            ids[start:end].tobytes(),
                        )
                    )
                    if len(pieces) == _PIECES_PER_BATCH:
                        yield to_record_batch(pieces)
                        pieces = []
        if pieces:
            yield to_record_batch(pieces)

    return repartition_small_input(
        documents.select(F.col("doc_id").cast("bigint"), "text")
    ).mapInArrow(tokenise_and_split, _PIECE_SCHEMA)


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    n_groups: int = 256,
    small_fraction: float = 1 / 8,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, aiming to minimise the number of sequences.

    Pieces need ``doc_id``, ``piece`` and a ``length`` from 1 to the capacity; any other length raises ValueError.
    Other columns are passed through. Sequences are numbered from 0 and have no gaps. Assignments do not depend on
    row order or partitioning, and duplicate rows each get their own position.

    The plan is computed from the length histogram and then broadcast; the capacity bounds the size of both.
    See :func:`fleettrail.llm.packing_plan.plan_layouts` for ``n_groups`` and ``small_fraction``.
    """
    pieces = checkpoint(pieces.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )

    rank_col = unique_column_name(pieces, "rank")
    slot_col = unique_column_name(pieces, "slot")
    slots = [
        (values,)
        for values in _iter_slots(
            plan_layouts(histogram, capacity, n_groups, small_fraction)
        )
    ]
    plan = pieces.sparkSession.createDataFrame(
        slots, f"{slot_col} struct<{_SLOT_SCHEMA}>"
    )
    ranked = _rank_within_length(pieces, histogram, rank_col)
    join_condition = F.expr(
        f"length = {slot_col}.length AND {rank_col} BETWEEN {slot_col}.first_rank AND {slot_col}.last_rank"
    )
    position_cols = {
        "sequence_id": F.expr(
            f"{slot_col}.first_sequence + ({rank_col} - {slot_col}.first_rank) DIV {slot_col}.each"
        ),
        "offset": F.expr(
            f"{slot_col}.offset + ({rank_col} - {slot_col}.first_rank) % {slot_col}.each * length"
        ),
    }
    return (
        ranked.join(F.broadcast(plan), join_condition)
        .withColumns(position_cols)
        .drop(rank_col, slot_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, ``ids``, and its pieces' ``doc_ids`` and ``offsets`` in order."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _rank_within_length(
    pieces: DataFrame, histogram: dict[int, int], rank_col: str
) -> DataFrame:
    """Add a 1-based row number within each piece length.

    Lengths are often skewed towards full pieces, so each length is hashed into buckets with similar token counts.
    There are at most ``_RANK_BUCKETS`` buckets plus one per length, which bounds the counts collected to the driver.
    """
    token_counts = [
        length * histogram.get(length, 0)
        for length in range(max(histogram, default=0) + 1)
    ]
    tokens_per_bucket = sum(token_counts) // _RANK_BUCKETS + 1
    bucket_counts = [n_tokens // tokens_per_bucket + 1 for n_tokens in token_counts]
    first_buckets = list(accumulate(bucket_counts, initial=0))
    first_bucket, n_buckets = (
        typed_literal(table, "array<int>")[F.col("length").cast("int")]
        for table in (first_buckets, bucket_counts)
    )
    bucket = first_bucket + F.pmod(F.hash("doc_id", "piece"), n_buckets)

    bucket_sizes = dict(pieces.groupBy(bucket.alias("share")).count().collect())
    rank_offsets = []
    for low, high in pairwise(first_buckets):
        rank_offsets += accumulate(
            (bucket_sizes.get(bucket_id, 0) for bucket_id in range(low, high - 1)),
            initial=0,
        )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(bucket).orderBy("doc_id", "piece")
    )
    return pieces.withColumn(
        rank_col, typed_literal(rank_offsets, "array<bigint>")[bucket] + rank_in_bucket
    )


def _iter_slots(layouts: list[Layout]) -> Iterator[tuple[int, ...]]:
    """Yield ``_SLOT_SCHEMA`` tuples that map rank ranges within each piece length to sequences and offsets."""
    assigned_counts, first_sequence = {}, 0
    for layout in layouts:
        offset = 0
        for length, per_sequence in layout.contents:
            previous_rank = assigned_counts.get(length, 0)
            assigned_counts[length] = previous_rank + per_sequence * layout.count
            yield length, previous_rank + 1, assigned_counts[
                length
            ], per_sequence, first_sequence, offset
            offset += per_sequence * length
        first_sequence += layout.count
