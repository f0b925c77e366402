"""Shingle-based Jaccard similarity for near-duplicate detection."""

from dataclasses import dataclass

import numpy as np

from fleettrail.llm.words import window_hashes, word_hashes


@dataclass(frozen=True)
class JaccardSimilarity:
    """Treats two texts as near-duplicates if the Jaccard similarity of their shingle sets is at least ``percent``.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle. A text with no words has an empty shingle set and never matches.
    """

    shingle_words: int = 5
    percent: int = 80

    def hashed_set(self, text: bytes) -> np.ndarray:
        """Return the sorted, deduplicated 64-bit hashes of a text's shingles."""
        words = text.lower().split()
        hashes = np.sort(
            window_hashes(
                word_hashes(words), max(1, min(self.shingle_words, len(words)))
            )
        )
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def links(self, left_text: bytes, right_text: bytes) -> bool:
        """Return whether two texts are near-duplicates, comparing exact shingles rather than hashes."""
        left_shingles = self._shingles(left_text)
        right_shingles = self._shingles(right_text)
        n_shared = len(left_shingles & right_shingles)
        return n_shared > 0 and 100 * n_shared >= self.percent * (
            len(left_shingles) + len(right_shingles) - n_shared
        )

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )
