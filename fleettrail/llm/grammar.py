"""Re-Pair compression of one shard of token ids, based on Larsson and Moffat (2000).

Frequent pairs of adjacent symbols are repeatedly replaced with new symbols until no frequent pair remains. The result
is a short sequence and the rules that expand it. Each rule's expanded length is also stored, so any span can be
decoded without decoding the preceding ids.
"""

import io
import struct
from dataclasses import dataclass, fields

import numpy as np

MIN_PAIR_FREQUENCY = 4
"""Storing a rule costs three symbols, so it only saves space when used at least four times."""

_MAGIC = b"RPR1"
# Header of each serialised array: value count and bit width.
_ARRAY_HEADER_FORMAT = "<IB"
_HASH_MULTIPLIER = 0x9E3779B1


@dataclass
class Grammar:
    """A Re-Pair grammar. Terminals index ``alphabet``; symbol ``len(alphabet) + n`` expands to ``left[n], right[n]``."""

    alphabet: np.ndarray
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    """Number of token ids each rule expands to."""
    sequence: np.ndarray

    def __post_init__(self) -> None:
        self._symbol_lengths = np.concatenate(
            [np.ones(len(self.alphabet), np.int64), self.lengths]
        )
        self._starts = np.concatenate(
            [[0], self._symbol_lengths[self.sequence].cumsum()]
        )

    @classmethod
    def compress(cls, ids: np.ndarray, min_uses: int = MIN_PAIR_FREQUENCY) -> "Grammar":
        """Compress token ids into a grammar.

        Each pass replaces every occurrence of a pair that is more frequent than the two pairs overlapping it, as
        sequential Re-Pair would replace these first. A rare pair never becomes frequent, so each pass scans only the
        remaining candidate positions, whose number shrinks geometrically.
        """
        is_present = np.bincount(ids) > 0
        keep_mask = np.ones(len(ids), bool)
        alphabet = np.flatnonzero(is_present)
        symbols = (is_present.cumsum() - 1)[ids]
        lengths = np.ones(len(alphabet), np.int64)
        rules = [np.empty((2, 0), np.int64)]
        left_pos = np.arange(len(ids) - 1)
        right_pos = np.arange(1, len(ids))
        while len(left_pos):
            bits = len(lengths).bit_length()
            pairs, counts, pair_idx = _count_unique_keys(
                symbols[left_pos] << bits | symbols[right_pos], 2 * bits
            )
            frequent = np.flatnonzero((counts >= min_uses)[pair_idx])
            left_pos = left_pos[frequent]
            right_pos = right_pos[frequent]
            pair_idx = pair_idx[frequent]

            overlaps = right_pos[:-1] == left_pos[1:]
            # Break ties by hash so that repeated passages are paired the same way regardless of their offset.
            is_max = _find_local_maxima(
                ((counts << 16) + (pairs * _HASH_MULTIPLIER >> 12).astype(np.uint16))[
                    pair_idx
                ],
                overlaps,
            )
            maxima = np.flatnonzero(is_max)
            is_new_rule = (
                np.bincount(pair_idx[maxima], minlength=len(pairs)) >= min_uses
            )
            replaced = maxima[is_new_rule[pair_idx[maxima]]]
            symbols[left_pos[replaced]] = (len(lengths) - 1 + is_new_rule.cumsum())[
                pair_idx[replaced]
            ]
            keep_mask[right_pos[replaced]] = False
            rules.append(np.stack(np.divmod(pairs[is_new_rule], 1 << bits)))
            lengths = np.concatenate([lengths, lengths[rules[-1]].sum(axis=0)])

            overlapping_next = replaced[np.append(overlaps, False)[replaced]]
            left_pos[overlapping_next + 1] = left_pos[overlapping_next]
            remaining = np.flatnonzero(~is_max)
            left_pos = left_pos[remaining]
            right_pos = right_pos[remaining]
        return cls(
            alphabet,
            *np.concatenate(rules, axis=1),
            lengths[len(alphabet) :],
            symbols[keep_mask],
        )

    def __len__(self) -> int:
        return int(self._starts[-1])

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the ids in ``[start, stop)`` as little-endian 32-bit integers, visiting only the rules for that range."""
        start = max(start, 0)
        stop = len(self) if stop is None else min(stop, len(self))
        ids = np.empty(max(stop - start, 0), "<u4")
        symbol_range = slice(
            self._starts.searchsorted(start, "right") - 1,
            self._starts.searchsorted(stop),
        )
        symbols = self.sequence[symbol_range]
        offsets = self._starts[symbol_range] - start
        while len(symbols) and len(ids):
            is_terminal = symbols < len(self.alphabet)
            terminals = np.flatnonzero(is_terminal)
            nonterminals = np.flatnonzero(~is_terminal)
            ids[offsets[terminals]] = self.alphabet[symbols[terminals]]
            rules = symbols[nonterminals] - len(self.alphabet)
            offsets = offsets[nonterminals]
            left, right = self.left[rules], self.right[rules]
            right_offsets = offsets + self._symbol_lengths[left]
            needs_left = right_offsets > 0
            needs_right = right_offsets < len(ids)
            symbols = np.concatenate([left[needs_left], right[needs_right]])
            offsets = np.concatenate([offsets[needs_left], right_offsets[needs_right]])
        return ids

    def to_bytes(self) -> bytes:
        """Serialise as the magic bytes followed by the five arrays, each bit-packed at its minimum width."""
        return b"".join(
            [
                _MAGIC,
                *(
                    _pack_bit_planes(getattr(self, field.name))
                    for field in fields(self)
                ),
            ]
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "Grammar":
        """Deserialise the output of :meth:`to_bytes`. Raises ValueError for other formats or truncated input."""
        stream = io.BytesIO(data)
        if stream.read(len(_MAGIC)) != _MAGIC:
            raise ValueError("This is not a Re-Pair grammar.")
        return cls(*(_unpack_bit_planes(stream) for _ in fields(cls)))


def _count_unique_keys(
    keys: np.ndarray, key_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique keys, their counts, and the inverse indices mapping each position to its unique key."""
    index_bits = len(keys).bit_length()
    if key_bits + index_bits < 64:
        # Sorting keys with their index packed into the low bits is four times as fast as argsort.
        packed = keys << index_bits | np.arange(len(keys))
        packed.sort()
        keys = packed >> index_bits
        order = packed & (2**index_bits - 1)
    else:
        order = keys.argsort()
        keys = keys[order]
    run_starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    counts = np.diff(run_starts, append=len(keys))
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.arange(len(run_starts)).repeat(counts)
    return keys[run_starts], counts, inverse


def _find_local_maxima(ranks: np.ndarray, overlaps: np.ndarray) -> np.ndarray:
    """Flag positions that outrank their overlapping neighbours. In a run of one symbol, alternate positions are flagged."""
    ranks = 2 * ranks
    ranks[::2] += 1
    is_increasing = ranks[:-1] < ranks[1:]
    is_max = np.ones(len(ranks), bool)
    is_max[:-1] &= ~(overlaps & is_increasing)
    is_max[1:] &= ~overlaps | is_increasing
    return is_max


def _pack_bit_planes(values: np.ndarray) -> bytes:
    """Encode an array as a header followed by its bit planes, least significant first."""
    bit_width = int(values.max(initial=0)).bit_length()
    values_u32 = values.astype(np.uint32)
    planes = (
        np.packbits(values_u32 & (1 << bit) != 0).tobytes() for bit in range(bit_width)
    )
    return b"".join(
        [struct.pack(_ARRAY_HEADER_FORMAT, len(values), bit_width), *planes]
    )


def _unpack_bit_planes(stream: io.BytesIO) -> np.ndarray:
    def read_exact(size: int) -> bytes:
        if len(data := stream.read(size)) < size:
            raise ValueError("The grammar is cut short.")
        return data

    count, bit_width = struct.unpack(
        _ARRAY_HEADER_FORMAT, read_exact(struct.calcsize(_ARRAY_HEADER_FORMAT))
    )
    values = np.zeros(count, np.uint32)
    for bit in range(bit_width):
        plane = np.frombuffer(read_exact((count + 7) // 8), np.uint8)
        values |= np.unpackbits(plane, count=count).astype(np.uint32) << bit
    return values.astype(np.int64)
