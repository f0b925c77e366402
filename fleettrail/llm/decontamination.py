"""Detect and remove benchmark contamination in a training corpus.

The benchmark's word n-grams are hashed into a broadcast index. Each document's n-grams are looked up in the index,
and every hash match is verified against the actual words. The corpus is not shuffled if the benchmark fits in one broadcast.
"""

import re
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrail.llm.expressions import unique_column_name
from fleettrail.llm.words import iter_utf8_texts, window_hashes, word_hashes
from fleettrail.operators.ordering import apply_ordered, sum_before
from fleettrail.operators.spreading import lookup, repartition_small_input
from fleettrail.session import checkpoint

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
MAX_BROADCAST_BYTES = 16 * 2**20

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = rb"[0-9A-Za-z\x80-\xff]+"
_NORMALISATION_TABLE = bytes(
    byte if re.match(_WORD_PATTERN, bytes([byte])) else 0x20 for byte in range(256)
).lower()
_BYTES_PER_ITEM = 32
_OVERLAP_SCHEMA = "n_words bigint, hit_spans array<struct<start: bigint, end: bigint>>, item_ids array<string>"
_OVERLAP_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "hit_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "item_ids": pa.list_(pa.string()),
    }
)


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    contaminated_percent: int = CONTAMINATED_PERCENT,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Annotate each document with the overlap between its ``text`` and the benchmark items ``(item_id, text)``.

    Matching is ASCII case-insensitive. A window is an n-gram of ``window_words`` words from an item, or the whole item
    if it is shorter. A document word is a hit if any matching window covers it. Adds or replaces the columns
    ``n_words``, ``n_hit``, ``hit_spans`` (zero-based word offsets, end exclusive), ``item_ids`` (distinct, sorted
    strings) and ``contaminated`` (at least one word, and at least ``contaminated_percent`` percent of words, are hits).

    Null texts have no words. Items with a null id still match but are omitted from ``item_ids``. Duplicate items count
    once; duplicate documents are preserved. A benchmark larger than ``max_broadcast_bytes`` is split into shards of that
    size, which costs one corpus scan per shard and gives the same result. Only the hits are retained between scans.

    Long texts are not truncated. Empty input gives empty output, and an empty benchmark produces no hits.
    """
    scanned_df, overlap_col = _scan(
        documents, benchmark, window_words, max_broadcast_bytes
    )
    overlap = F.col(overlap_col)
    columns = {
        "n_words": overlap.n_words,
        "n_hit": _count_hit_words(overlap),
        "hit_spans": overlap.hit_spans,
        "item_ids": overlap.item_ids,
        "contaminated": _is_contaminated(overlap, contaminated_percent),
    }
    return scanned_df.withColumns(columns).drop(overlap_col)


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    cut_spans: bool = False,
    window_words: int = WINDOW_WORDS,
    contaminated_percent: int = CONTAMINATED_PERCENT,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop the documents that :func:`find_overlaps` flags as contaminated, returning only the input columns.

    With ``cut_spans``, also remove the matched spans from the ``text`` of the remaining documents.
    """
    scanned_df, overlap_col = _scan(
        documents, benchmark, window_words, max_broadcast_bytes
    )
    clean_df = scanned_df.filter(
        ~_is_contaminated(F.col(overlap_col), contaminated_percent)
    )
    if cut_spans:
        spans = F.col(overlap_col).hit_spans
        text_if_hit = F.when(F.size(spans) > 0, F.col("text"))
        clean_df = clean_df.withColumn(
            "text",
            F.coalesce(
                F.arrow_udf(_remove_spans, "string")(text_if_hit, spans), "text"
            ),
        )
    return clean_df.drop(overlap_col)


class _WindowSet(NamedTuple):
    """Windows of one size, sorted by hash, with a bitmap prefilter that rejects most non-matching hashes in one lookup."""

    size: int
    occupied: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    """Start offset of each window in the concatenated words of all items."""
    items: np.ndarray


class _ShardIndex:
    """N-gram index for one benchmark shard."""

    def __init__(
        self, words: list[bytes], item_ids: list[str | None], window_sets: list[tuple]
    ):
        self.words, self.item_ids = words, item_ids
        self.window_sets = [_WindowSet(*parts) for parts in window_sets]

    @staticmethod
    def parts(items: pa.Table, window_words: int) -> tuple:
        """Build the constructor arguments for an index of ``items``, as plain data that any executor can unpickle."""
        words = []
        interned_words = {}
        windows_by_size = {}
        for item_idx, text in enumerate(iter_utf8_texts(items["text"])):
            if item_words := text.translate(_NORMALISATION_TABLE).split():
                size = min(window_words, len(item_words))
                hashes = window_hashes(word_hashes(item_words), size)
                starts = np.arange(len(words), len(words) + len(hashes), dtype=np.int32)
                windows_by_size.setdefault(size, []).append(
                    (hashes, starts, np.full_like(starts, item_idx))
                )
                words += (interned_words.setdefault(word, word) for word in item_words)

        window_sets = []
        for size, windows in windows_by_size.items():
            hashes, starts, item_indices = map(np.concatenate, zip(*windows))
            occupied = np.zeros(2 ** max(16, len(hashes).bit_length() + 3), bool)
            occupied[hashes & np.uint64(len(occupied) - 1)] = True
            order = hashes.argsort()
            window_sets.append(
                (size, occupied, hashes[order], starts[order], item_indices[order])
            )
        return words, items["item_id"].to_pylist(), window_sets

    def overlap(self, text: bytes, earlier: dict | None) -> dict:
        """Compute a text's overlap with this shard and merge it with the result from earlier shards."""
        words = text.translate(_NORMALISATION_TABLE).split()
        hashes = word_hashes(words)
        spans = (
            [(span["start"], span["end"]) for span in earlier["hit_spans"]]
            if earlier
            else []
        )
        item_ids = set(earlier["item_ids"] if earlier else ())
        for windows in self.window_sets:
            match_cache = {}
            for start, low, high in self._hash_hits(
                windows, window_hashes(hashes, windows.size)
            ):
                window = words[start : start + windows.size]
                if (key := tuple(window)) not in match_cache:
                    match_cache[key] = self._items_with(
                        window, windows.starts[low:high], windows.items[low:high]
                    )
                    item_ids |= match_cache[key]
                if match_cache[key]:
                    spans.append((start, start + windows.size))
        return {
            "n_words": len(words),
            "hit_spans": _merge_spans(spans),
            "item_ids": sorted(item_ids - {None}),
        }

    @staticmethod
    def _hash_hits(windows: _WindowSet, hashes: np.ndarray) -> list[list[int]]:
        """Return the position of each hash found in ``windows``, with the index range of the windows that match it."""
        positions = np.flatnonzero(
            windows.occupied[hashes.view(np.int64) & (len(windows.occupied) - 1)]
        )
        low, high = (
            windows.hashes.searchsorted(hashes[positions], side)
            for side in ("left", "right")
        )
        found = low < high
        return (
            np.column_stack([positions, low, high])[found].tolist()
            if found.any()
            else []
        )

    def _items_with(
        self, window: list[bytes], starts: np.ndarray, items: np.ndarray
    ) -> set[str | None]:
        candidates = zip(starts.tolist(), items.tolist())
        return {
            self.item_ids[item]
            for start, item in candidates
            if self.words[start : start + len(window)] == window
        }


def _scan(
    documents: DataFrame, benchmark: DataFrame, window_words: int, max_bytes: int
) -> tuple[DataFrame, str]:
    """Add an overlap struct column to the documents. Return the DataFrame and the new column's name."""
    col_name = unique_column_name(documents, "overlap")
    *earlier_shards, last_shard = _shard_benchmark(benchmark, max_bytes)
    df = _with_hits(
        repartition_small_input(documents), earlier_shards, window_words, col_name
    )
    return (
        df.withColumn(
            col_name,
            _compute_overlap(last_shard, window_words, F.col("text"), F.col(col_name)),
        ),
        col_name,
    )


def _with_hits(
    documents: DataFrame, shards: list[DataFrame], window_words: int, output_col: str
) -> DataFrame:
    """Add ``output_col`` with each document's unmerged hits from ``shards``, or null if it has none.

    The join key is a digest of the text, so documents need no id and duplicate texts produce at most one row per
    shard. Each scan is checkpointed before the next starts, so a task holds only one shard in memory.
    """
    null_overlap = F.lit(None).cast(f"struct<{_OVERLAP_SCHEMA}>")
    if not shards:
        return documents.withColumn(output_col, null_overlap)
    join_key = unique_column_name(documents, "digest")
    digest = F.unhex(F.sha2("text", 256))

    def find_shard_hits(items: DataFrame) -> DataFrame:
        df = documents.select(
            "text",
            _compute_overlap(items, window_words, F.col("text"), null_overlap).alias(
                "found"
            ),
        )
        return checkpoint(
            df.filter("size(found.hit_spans) > 0")
            .select(digest.alias(join_key), "found.*")
            .distinct()
        )

    array_aggs = (
        F.flatten(F.collect_list(field)).alias(field)
        for field in ("hit_spans", "item_ids")
    )
    overlap_agg = F.struct(F.max("n_words").alias("n_words"), *array_aggs).alias(
        output_col
    )
    hits_df = checkpoint(
        reduce(DataFrame.union, map(find_shard_hits, shards))
        .groupBy(join_key)
        .agg(overlap_agg)
    )
    return lookup(documents.withColumn(join_key, digest), hits_df, [join_key]).drop(
        join_key
    )


def _shard_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Split the benchmark into one or more shards. A shard exceeds ``max_bytes`` by at most the size of its last item."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").filter(
        "text IS NOT NULL"
    )
    size = F.octet_length("text").cast("bigint") + _BYTES_PER_ITEM
    if (items.agg(F.sum(size)).first()[0] or 0) <= max_bytes:
        return [items]
    keyed_df = items.distinct().withColumns(
        {"whole": F.lit(0), "place": F.xxhash64("item_id", "text")}
    )
    offsets_df = apply_ordered(
        keyed_df,
        ["whole"],
        ["place"],
        lambda df, order: order.annotate(df, before=sum_before(size)),
    )
    sharded_df = checkpoint(
        offsets_df.selectExpr("item_id", "text", f"before DIV {max_bytes} AS shard")
    )
    return [
        sharded_df.filter(F.col("shard") == shard)
        for (shard,) in sharded_df.select("shard").distinct().collect()
    ]


def _compute_overlap(
    items: DataFrame, window_words: int, text: Column, earlier: Column
) -> Column:
    broadcast_index = items.sparkSession.sparkContext.broadcast(
        _ShardIndex.parts(items.toArrow(), window_words)
    )

    def compute_batch_overlaps(texts: pa.Array, earlier_hits: pa.Array) -> pa.Array:
        index = _ShardIndex(*broadcast_index.value)
        return pa.array(
            list(map(index.overlap, iter_utf8_texts(texts), earlier_hits.to_pylist())),
            _OVERLAP_ARROW_TYPE,
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return F.arrow_udf(compute_batch_overlaps, _OVERLAP_SCHEMA).asNondeterministic()(
        text, earlier
    )


def _merge_spans(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], end)
        else:
            merged.append({"start": start, "end": end})
    return merged


def _remove_spans(texts: pa.Array, hit_spans: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, spans: list[dict[str, int]]) -> str:
        word_offsets = [match.span() for match in re.finditer(_WORD_PATTERN, text)]
        keep_starts = [0, *(word_offsets[span["end"] - 1][1] for span in spans)]
        keep_ends = [*(word_offsets[span["start"]][0] for span in spans), len(text)]
        return b"".join(
            text[start:end] for start, end in zip(keep_starts, keep_ends)
        ).decode(errors="replace")

    pairs = zip(iter_utf8_texts(texts), hit_spans.to_pylist())
    return pa.array(
        [remove_from_text(text, spans) if spans else None for text, spans in pairs],
        pa.string(),
    )


def _count_hit_words(overlap: Column) -> Column:
    return F.aggregate(
        overlap.hit_spans,
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.end - span.start,
    )


def _is_contaminated(overlap: Column, min_percent: int) -> Column:
    return (F.size(overlap.hit_spans) > 0) & (
        100 * _count_hit_words(overlap) >= min_percent * overlap.n_words
    )
