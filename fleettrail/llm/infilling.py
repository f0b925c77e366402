"""Build fill-in-the-middle (FIM) training examples, based on Bavarian et al. (2022), with round-trip checksums.

Each document is split into chunks with a bounded number of units, keyed by document and output position. A secondary
sort orders the chunks, which are then hashed incrementally. To verify that nothing is lost, the stream is parsed as a
consumer would, using only its form and sentinels, then re-keyed by original position, sorted and hashed again.
"""

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrail.llm.expressions import null_to_empty

PLAIN, PSM, SPM = "plain", "psm", "spm"

_PREFIX, _MIDDLE, _SUFFIX = range(3)
_SECTION_ORDER = {
    PLAIN: (),
    PSM: (_PREFIX, _SUFFIX, _MIDDLE),
    SPM: (_SUFFIX, _PREFIX, _MIDDLE),
}
# Document metadata is shuffled as a separate chunk that sorts before the content chunks.
_METADATA_SECTION = -1
_SORTED_BYTES_PER_TASK = 64 * 2**20
_KEY_BYTES_PER_DOCUMENT = 1500
_EXAMPLE_SCHEMA = (
    "doc_id bigint, n_units bigint, form string, prefix_chars bigint, middle_chars bigint, "
    "text binary, output_sha256 string, restored_sha256 string"
)

Chunk = tuple[tuple[int, int, int], bytes | tuple]
"""Content bytes or metadata, keyed by ``(document, section, position in section)``."""


@dataclass(frozen=True)
class InfillingConfig:
    """FIM sampling and formatting options. A *unit* is a run of ASCII letters or any other single character."""

    seed: int = 1
    rearranged_percent: int = 90
    suffix_first_percent: int = 20
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")
    """Tokens that mark the start of the prefix, middle and suffix."""
    piece_units: int = 4096

    def __post_init__(self) -> None:
        for sentinel in self.sentinels:
            if not sentinel or any(
                sentinel.endswith(sentinel[:size]) for size in range(1, len(sentinel))
            ):
                raise ValueError(
                    f"The sentinel {sentinel!r} could be found too early, where a text runs into it."
                )

    def choose(
        self, doc_id: int | None, text: bytes, n_units: int
    ) -> tuple[str, int, int]:
        """Return the form and the unit offsets where the prefix and middle end. Sampling depends only on seed and id."""
        digest = hashlib.sha256(
            f"{self.seed}:{'' if doc_id is None else doc_id}".encode()
        ).digest()
        split_a, split_b, fim_draw, spm_draw = (
            int.from_bytes(digest[start : start + 4]) for start in range(0, 16, 4)
        )
        contains_sentinel = any(
            sentinel.encode() in text for sentinel in self.sentinels
        )
        if not text or contains_sentinel or fim_draw % 100 >= self.rearranged_percent:
            return PLAIN, n_units, n_units
        form = SPM if spm_draw % 100 < self.suffix_first_percent else PSM
        return form, *sorted((split_a % (n_units + 1), split_b % (n_units + 1)))


def build_infilling_examples(
    documents: DataFrame,
    recipe: InfillingConfig = InfillingConfig(),
    with_text: bool = True,
) -> DataFrame:
    """Build one training example per ``(doc_id, text)`` row, including the rearranged ``text`` if ``with_text`` is set.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` or ``plain``. ``n_units`` is the document's length in units.
    ``prefix_chars`` and ``middle_chars`` are lengths in code points, and are null for plain examples. ``output_sha256``
    is the digest of the example, and ``restored_sha256`` is the digest of the document reconstructed from it.

    Null texts are treated as empty. Texts that are empty or contain a sentinel stay plain. A null id is hashed as an
    empty string. Duplicate rows and rows sharing an id each produce an example and are distributed across all tasks.
    Without ``with_text``, documents are never reassembled in memory, however long. Other columns are ignored regardless
    of name, and empty input gives empty output. The texts are shuffled once; the second sort is partition-local.
    """
    spark = documents.sparkSession
    texts = documents.select(
        F.col("doc_id").cast("bigint"),
        null_to_empty("text").cast("binary").alias("text"),
    )
    partitioning = max(
        _estimate_sort_partitions(texts), spark.sparkContext.defaultParallelism
    ), itemgetter(0)
    examples_rdd = (
        texts.rdd.mapPartitionsWithIndex(partial(_split_documents, recipe))
        .repartitionAndSortWithinPartitions(*partitioning)
        .mapPartitions(
            partial(_assemble_outputs, recipe, with_text), preservesPartitioning=True
        )
        .repartitionAndSortWithinPartitions(*partitioning)
        .mapPartitions(_hash_restored_documents)
    )
    examples_df = spark.createDataFrame(
        examples_rdd, _EXAMPLE_SCHEMA, verifySchema=False
    )
    return (
        examples_df.withColumn("text", F.col("text").cast("string"))
        if with_text
        else examples_df.drop("text")
    )


def restored(
    text: Column, form: Column, recipe: InfillingConfig = InfillingConfig()
) -> Column:
    """Reconstruct the document from a training example or a model completion in the same form."""

    def reconstruct(order: tuple[int, ...]) -> Column:
        first_sentinel, *other_sentinels = (
            recipe.sentinels[section] for section in order
        )
        remainder = F.substr(text, F.lit(len(first_sentinel) + 1))
        sections = []
        for sentinel in other_sentinels:
            sections.append(F.substring_index(remainder, sentinel, 1))
            remainder = F.substr(
                remainder, F.instr(remainder, sentinel) + len(sentinel)
            )
        text_by_section = dict(zip(order, [*sections, remainder]))
        return F.concat(*(text_by_section[section] for section in sorted(order)))

    return (
        F.when(form == PSM, reconstruct(_SECTION_ORDER[PSM]))
        .when(form == SPM, reconstruct(_SECTION_ORDER[SPM]))
        .otherwise(text)
    )


def _estimate_sort_partitions(texts: DataFrame) -> int:
    """Estimate the partition count for in-memory sorts. AQE cannot size this shuffle, and file sizes are unreliable."""
    total_bytes = texts.agg(
        F.sum(F.octet_length("text").cast("bigint") + _KEY_BYTES_PER_DOCUMENT)
    ).first()[0]
    return (total_bytes or 0) // _SORTED_BYTES_PER_TASK + 1


def _split_documents(
    recipe: InfillingConfig, split: int, rows: Iterable[tuple[int | None, bytes]]
) -> Iterator[Chunk]:
    """Yield each document's chunks in their original order, keyed by output position."""
    occurrences = Counter()
    for doc_id, text in rows:
        # Keys are deterministic across task retries, regardless of input row order.
        fingerprint = doc_id, xxhash.xxh3_128_intdigest(text)
        occurrences[fingerprint] += 1
        doc_key = xxhash.xxh3_128_intdigest(
            repr((fingerprint, split, occurrences[fingerprint])).encode()
        )

        offsets = _find_unit_boundaries(text)
        n_units = len(offsets) - 1
        form, prefix_end, middle_end = recipe.choose(doc_id, text, n_units)
        spans = list(pairwise((0, prefix_end, middle_end, n_units)))
        n_chars = [
            (
                None
                if form == PLAIN
                else _count_code_points(text[offsets[low] : offsets[high]])
            )
            for low, high in spans[:2]
        ]
        yield (doc_key, _METADATA_SECTION, 0), (doc_id, n_units, form, *n_chars)
        for section, (low, high) in enumerate(spans):
            output_idx = (
                section if form == PLAIN else _SECTION_ORDER[form].index(section)
            )
            if form != PLAIN:
                yield (doc_key, output_idx, -1), recipe.sentinels[section].encode()
            for unit in range(low, high, recipe.piece_units):
                yield (doc_key, output_idx, unit), text[
                    offsets[unit] : offsets[min(unit + recipe.piece_units, high)]
                ]


def _find_unit_boundaries(text: bytes) -> np.ndarray:
    """Return the starting byte offset of each unit in UTF-8 text, followed by the end offset."""
    codes = np.frombuffer(text, np.uint8)
    is_letter = (codes | 0x20) - ord("a") < 26
    is_continuation = codes >> 6 == 0b10
    is_continuation[1:] |= is_letter[1:] & is_letter[:-1]
    return np.append(np.flatnonzero(~is_continuation), len(codes))


def _count_code_points(text: bytes) -> int:
    return len(text.decode(errors="replace"))


def _group_by_document(
    pieces: Iterable[Chunk],
) -> Iterator[tuple[int, tuple, Iterator[bytes]]]:
    """Group sorted chunks by document, yielding its key, its metadata and a lazy iterator over its content."""
    for doc_key, chunks in groupby(pieces, lambda chunk: chunk[0][0]):
        contents = map(itemgetter(1), chunks)
        yield doc_key, next(contents), contents


def _assemble_outputs(
    recipe: InfillingConfig, with_text: bool, pieces: Iterable[Chunk]
) -> Iterator[Chunk]:
    """Hash each output and re-key its bytes by original position, as determined from the sentinels."""
    for doc_key, (doc_id, n_units, form, *n_chars), contents in _group_by_document(
        pieces
    ):
        digest, text, reader = (
            hashlib.sha256(),
            bytearray(),
            _SectionReader(form, recipe),
        )
        for position, content in enumerate(contents):
            digest.update(content)
            text += content if with_text else b""
            yield from (
                ((doc_key, section, position), data)
                for section, data in reader.read(content)
                if data
            )
        yield (doc_key, _METADATA_SECTION, 0), (
            doc_id,
            n_units,
            form,
            *n_chars,
            text,
            digest.hexdigest(),
        )


def _hash_restored_documents(pieces: Iterable[Chunk]) -> Iterator[tuple]:
    for _, metadata, contents in _group_by_document(pieces):
        digest = hashlib.sha256()
        for content in contents:
            digest.update(content)
        yield *metadata, digest.hexdigest()


class _SectionReader:
    """Streaming parser that assigns each output byte to its section, regardless of chunk boundaries."""

    def __init__(self, form: str, recipe: InfillingConfig):
        self._awaited = [
            (section, recipe.sentinels[section].encode())
            for section in _SECTION_ORDER[form]
        ]
        self._section, self._held = _PREFIX, b""

    def read(self, content: bytes) -> Iterator[tuple[int, bytes]]:
        """Yield ``(section, bytes)`` pairs for the next chunk, buffering trailing bytes that could start a sentinel."""
        self._held += content
        while self._awaited and self._awaited[0][1] in self._held:
            section, sentinel = self._awaited.pop(0)
            before, _, self._held = self._held.partition(sentinel)
            yield self._section, before
            self._section = section
        flush_size = max(
            len(self._held) - (len(self._awaited[0][1]) - 1 if self._awaited else 0), 0
        )
        yield self._section, self._held[:flush_size]
        self._held = self._held[flush_size:]
