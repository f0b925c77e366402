"""Text iteration and word and n-gram hashing helpers for the operators' Python kernels."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash

_WINDOW_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_utf8_texts(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text in a batch as UTF-8 bytes, treating null as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Combine word hashes into a 64-bit hash for each sliding window of ``size`` words."""
    num_windows = max(len(hashes) - size + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, size):
        combined *= _WINDOW_MULTIPLIER
        combined += hashes[offset : offset + num_windows]
    return combined
