"""A compressed trie of ordered sets for batched Jaccard similarity search.

Sets with a common prefix share a path, so a probe's overlap with that prefix is computed only once. A subtree is pruned
for a probe as soon as its current overlap plus the maximum remaining overlap is below what the smallest set in the
subtree requires. Non-branching runs of tokens are compressed into one edge and matched 64 at a time using bitsets.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from typing import NamedTuple

import numpy as np


class OrderedSet(NamedTuple):
    """A set of ``size`` tokens. ``tokens`` is sorted in ascending order and may omit tokens unique to this set."""

    size: int
    tokens: np.ndarray


@dataclass
class _Node:
    """A trie node: its incoming ``edge``, the sets ending here, and its subtree's minimum set size and longest suffix."""

    edge: np.ndarray
    least_size: int
    longest_rest: int = 0
    members: list[int] = field(default_factory=list)
    children: dict[int, "_Node"] = field(default_factory=dict)

    def split(self, length: int) -> None:
        """Split the edge after ``length`` tokens, moving its suffix, members and children to a new child node."""
        child = _Node(
            self.edge[length:],
            self.least_size,
            self.longest_rest,
            self.members,
            self.children,
        )
        self.edge, self.members, self.children = (
            self.edge[:length],
            [],
            {child.edge[0]: child},
        )
        self.longest_rest += len(child.edge)


def _to_bitset(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert sorted ``positions`` to a sparse bitset, returned as 64-bit word indices and their bit masks."""
    word_indices = positions >> 6
    starts = np.flatnonzero(np.diff(word_indices, prepend=-1))
    return word_indices[starts], np.bitwise_or.reduceat(
        np.uint64(1) << (positions & 63).astype(np.uint64), starts
    )


class PrefixTree:
    """A similarity search index over ``sets``, each of which must have at least one token."""

    def __init__(self, sets: Sequence[OrderedSet]):
        self._sizes = [token_set.size for token_set in sets]
        self._vocabulary = np.unique(
            np.concatenate([token_set.tokens for token_set in sets]), return_counts=True
        )[0]
        self._root = _Node(np.empty(0, np.intp), 0)
        for set_index, token_set in enumerate(sets):
            self._insert(set_index, np.searchsorted(self._vocabulary, token_set.tokens))

    def _insert(self, set_index: int, path: np.ndarray) -> None:
        node, size = self._root, self._sizes[set_index]
        while len(path):
            node = node.children.setdefault(path[0], _Node(path, size))
            is_equal = node.edge[: len(path)] == path[: len(node.edge)]
            prefix_length = len(is_equal) if is_equal.all() else int(is_equal.argmin())
            if prefix_length < len(node.edge):
                node.split(prefix_length)
            path = path[prefix_length:]
            node.least_size, node.longest_rest = min(node.least_size, size), max(
                node.longest_rest, len(path)
            )
        node.members.append(set_index)

    def _bits(self, probes: Sequence[OrderedSet]) -> np.ndarray:
        """Encode each probe as a bitset over the vocabulary, with one column per probe."""
        bits = np.zeros((len(self._vocabulary) // 64 + 1, len(probes)), np.uint64)
        for column, probe in enumerate(probes):
            positions = np.searchsorted(self._vocabulary, probe.tokens)
            word_indices, masks = _to_bitset(
                positions[self._vocabulary.take(positions, mode="clip") == probe.tokens]
            )
            bits[word_indices, column] = masks
        return bits

    def search(
        self, probes: Sequence[OrderedSet], threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(set index, probe indices)`` for each stored set with probes at or above the Jaccard ``threshold``."""
        bits = self._bits(probes)
        sizes = np.array([probe.size for probe in probes], np.int64)
        prefix_counts = np.cumsum(np.bitwise_count(bits), axis=0, dtype=np.int32)
        suffix_counts = prefix_counts[-1] - prefix_counts

        def meets_threshold(
            overlap: np.ndarray, combined_size: np.ndarray
        ) -> np.ndarray:
            return (
                overlap * (threshold.denominator + threshold.numerator)
                >= combined_size * threshold.numerator
            )

        initial_state = np.arange(len(probes)), np.zeros(len(probes), np.int64)
        stack = [(child, *initial_state) for child in self._root.children.values()]
        while stack:
            node, candidates, overlap = stack.pop()
            word_indices, masks = _to_bitset(node.edge)
            probe_bits = bits[word_indices[:, None], candidates]
            overlap = overlap + np.bitwise_count(probe_bits & masks[:, None]).sum(
                axis=0, dtype=np.int64
            )
            remaining = suffix_counts[word_indices[-1], candidates] + np.bitwise_count(
                probe_bits[-1] >> int(node.edge[-1] & 63) >> 1
            )
            can_match = meets_threshold(
                overlap + np.minimum(remaining, node.longest_rest),
                sizes[candidates] + node.least_size,
            )
            candidates, overlap = candidates[can_match], overlap[can_match]
            if len(candidates):
                stack += [
                    (child, candidates, overlap) for child in node.children.values()
                ]
                for set_index in node.members:
                    if len(
                        matches := candidates[
                            meets_threshold(
                                overlap, sizes[candidates] + self._sizes[set_index]
                            )
                        ]
                    ):
                        yield set_index, matches
