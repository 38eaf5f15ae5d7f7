"""Document fingerprints from closed syncmers (Edgar, 2021).

A k-mer (k consecutive code points) is a closed syncmer if its minimum-hash s-mer is its first or last. Selection depends
only on the k-mer, so a passage yields the same anchors at any position, and any k - s consecutive k-mers include an
anchor. A fingerprint is a binary value that encodes the hash and position of every anchor in a text.

All operations are row-wise column expressions with no shuffle, so null ids, duplicate rows, other columns and empty
tables pass through unchanged.
"""

from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column

from hearthmark.llm.words import combine, rolling_reduce
from hearthmark.llm.workers import apply_per_row

ANCHOR_DTYPE = np.dtype([("hash", "<u4"), ("position", "<u4")])


def decode_anchors(fingerprint: bytes | None) -> np.ndarray:
    """Decode a fingerprint into anchors ordered by position. A null fingerprint gives an empty array."""
    return np.frombuffer(fingerprint or b"", ANCHOR_DTYPE)


def _distinct_count(hashes: np.ndarray) -> int:
    sorted_hashes = np.sort(hashes)
    return len(sorted_hashes) - np.count_nonzero(
        sorted_hashes[1:] == sorted_hashes[:-1]
    )


def _jaccard_similarity(left: bytes | None, right: bytes | None) -> float:
    left_hashes = decode_anchors(left)["hash"]
    right_hashes = decode_anchors(right)["hash"]
    union_size = _distinct_count(np.concatenate([left_hashes, right_hashes]))
    return (
        (_distinct_count(left_hashes) + _distinct_count(right_hashes) - union_size)
        / union_size
        if union_size
        else 1.0
    )


def likeness(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two fingerprints' anchor hashes, or 1 if both are empty or null."""
    return apply_per_row(_jaccard_similarity, "double", left, right)


@dataclass(frozen=True)
class ClosedSyncmers:
    """Selects anchors of ``k`` code points by their substrings of length ``s``, at a density of about ``2 / (k - s + 1)``."""

    k: int = 32
    s: int = 4

    def __post_init__(self):
        if not 0 < self.s < self.k:
            raise ValueError(
                "The inner substrings must be shorter than the k-mers, and not empty."
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of a full text of any length. Equal texts have equal fingerprints.

        If several s-mers tie for the minimum, the k-mer is selected when its first or last s-mer is among them. A text
        too short to contain a syncmer is hashed whole as a single anchor. Null or empty text gives an empty fingerprint.
        """
        last_offset = self.k - self.s
        # The s-mers at these offsets cover a k-mer, so a weighted sum of their hashes is a hash of the k-mer.
        offsets = np.append(np.arange(0, last_offset, self.s), last_offset)
        weights = combine(offsets.astype(np.uint64), 1) | 1

        def compute_fingerprint(text: str | None) -> bytes:
            if not text:
                return b""
            smer_hashes = rolling_reduce(
                np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64), self.s
            )
            min_hashes = rolling_reduce(smer_hashes, last_offset + 1, np.minimum)
            positions = np.flatnonzero(
                (min_hashes == smer_hashes[:-last_offset])
                | (min_hashes == smer_hashes[last_offset:])
            )
            if not len(positions):
                return np.array(
                    [(xxhash.xxh32_intdigest(text.encode()), 0)], ANCHOR_DTYPE
                ).tobytes()
            anchors = np.empty(len(positions), ANCHOR_DTYPE)
            anchors["hash"], anchors["position"] = (
                smer_hashes[positions[:, None] + offsets] @ weights >> 32,
                positions,
            )
            return anchors.tobytes()

        return apply_per_row(compute_fingerprint, "binary", text)

    def _passages(
        self, left: bytes | None, right: bytes | None
    ) -> list[tuple[int, int, int]]:
        left_anchors = decode_anchors(left).tolist()
        right_anchors = decode_anchors(right).tolist()
        first_positions = dict(reversed(right_anchors))
        right_anchor_set = set(right_anchors)
        passages, shift, prev_position = [], None, 0
        for anchor_hash, position in left_anchors:
            if (
                shift is not None
                and position - prev_position <= self.k
                and (anchor_hash, position + shift) in right_anchor_set
            ):
                start = passages.pop()[0]
            elif anchor_hash in first_positions:
                start = position
                shift = first_positions[anchor_hash] - position
            else:
                shift = None
                continue
            passages.append((start, start + shift, position - start + self.k))
            prev_position = position
        return passages

    def shared_passages(self, left: Column | str, right: Column | str) -> Column:
        """Find matching passages from two fingerprints, as ``(left_start, right_start, length)`` sorted by left start.

        A passage is a run of anchors that also appear in the right text at a constant offset. It is aligned to the
        first occurrence of its first anchor in the right text, and falls short of the true match by less than ``k - s``
        on each side. Two equal texts with no syncmer are reported with length ``k``.
        """
        return apply_per_row(
            self._passages,
            "array<struct<left_start: long, right_start: long, length: long>>",
            left,
            right,
        )
