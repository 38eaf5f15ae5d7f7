"""Vectorized word tokenization and hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from hearthmark.llm.workers import flatten_bytes

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def combine(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of unsigned 64-bit integers."""
    mixed = left * GOLDEN_GAMMA
    mixed ^= mixed >> 32
    mixed *= MIX_MULTIPLIER_1
    mixed += right
    mixed *= MIX_MULTIPLIER_2
    mixed ^= mixed >> 29
    return mixed


def rolling_reduce(values: np.ndarray, width: int, merge=combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` consecutive ``values`` with ``merge``, which hashes them by default.

    The window size doubles on each pass. The two windows merged in the final pass may overlap.
    """
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        values = merge(values[:-step], values[step:])
        window_size += step
    return values


class Words(NamedTuple):
    """Tokenized texts, stored as byte ranges of ``data``. Text ``i`` spans words ``firsts[i]:firsts[i + 1]``."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split non-null texts on ASCII whitespace."""
        data, offsets = flatten_bytes(texts)
        non_space = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        mid_word = np.zeros(len(data) + 1, bool)
        mid_word[1:-1] = non_space[:-1] & non_space[1:]
        mid_word[offsets] = False
        starts = np.flatnonzero(non_space & ~mid_word[:-1])
        ends = np.flatnonzero(non_space & ~mid_word[1:]) + 1
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Words of up to 16 bytes are fully covered by their first and last 8."""
        padded = self.data.tobytes() + bytes(8)
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)
        lengths = (self.ends - self.starts).view(np.uint64)
        unused_bits = 64 - 8 * np.minimum(lengths, 8)
        hashes = combine(
            uint64_view[self.starts] << unused_bits >> unused_bits, lengths
        )
        over_8_bytes = np.flatnonzero(lengths > 8)
        hashes[over_8_bytes] = combine(
            uint64_view[self.ends[over_8_bytes] - 8], hashes[over_8_bytes]
        )
        over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
        spans = zip(
            self.starts[over_16_bytes].tolist(), self.ends[over_16_bytes].tolist()
        )
        hashes[over_16_bytes] = np.array(
            [xxhash.xxh3_64_intdigest(padded[start:end]) for start, end in spans],
            np.uint64,
        )
        return hashes
