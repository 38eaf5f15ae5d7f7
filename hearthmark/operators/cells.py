"""Partition a vector space into cells with roughly equal point counts, regardless of how the points cluster."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Number of sample rows per cell used to fit the tree.
SAMPLE_PER_CELL = 48

# Approximate limit on the (query, node) pairs processed at once during tree traversal.
MAX_FRONTIER = 1 << 18


def _find_best_split(x: np.ndarray) -> tuple[int, float] | None:
    """Return the axis and threshold that best separate ``x``, preferring balanced splits, or None if none exists."""
    sorted_x = np.sort(x, axis=0)
    left_count = np.arange(1, len(x))[:, None]
    separation = np.square(np.cumsum(sorted_x - sorted_x.mean(axis=0), axis=0)[:-1]) / (
        left_count * (len(x) - left_count)
    )
    is_valid = sorted_x[:-1] < sorted_x[1:]
    is_balanced = is_valid & (np.minimum(left_count, len(x) - left_count) >= len(x) / 3)
    if not is_valid.any():
        return None
    index, axis = np.unravel_index(
        np.where(
            is_balanced if is_balanced.any() else is_valid, separation, -1
        ).argmax(),
        is_balanced.shape,
    )
    return axis, max(
        sorted_x[index : index + 2, axis].mean(),
        np.nextafter(sorted_x[index, axis], np.inf),
    )


class CellTree(NamedTuple):
    """A k-d tree whose leaves are the cells. An inner node's children are ``left`` and ``left + 1``; a leaf has 0.

    ``low`` and ``high`` are the corners of each node's bounding box, and are None until set by :meth:`with_boxes`.
    """

    axis: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    low: np.ndarray | None = None
    high: np.ndarray | None = None

    @classmethod
    def fit(cls, sample: np.ndarray, rows_per_cell: float) -> "CellTree":
        """Split until each cell has at most ``rows_per_cell`` rows of ``sample``, or only identical rows."""
        nodes, queue = [], [sample]
        for node_id, x in enumerate(queue):
            split = _find_best_split(x) if len(x) > rows_per_cell else None
            nodes.append((*split, len(queue)) if split else (0, 0.0, 0))
            if split:
                is_left = x[:, split[0]] < split[1]
                queue += [x[is_left], x[~is_left]]
            queue[node_id] = None
        return cls(*map(np.array, zip(*nodes)))

    def cell_of(self, x: np.ndarray) -> np.ndarray:
        """Return the id of the cell that contains each vector."""
        node = np.zeros(len(x), np.intp)
        rows = np.arange(len(x))
        while (is_inner := self.left[node] > 0).any():
            node = np.where(
                is_inner,
                self.left[node] + (x[rows, self.axis[node]] >= self.threshold[node]),
                node,
            )
        return node

    def cells_in_order(self) -> np.ndarray:
        """Return the cell ids from left to right, so that consecutive cells are usually spatially adjacent."""
        cells, stack = [], [0]
        while stack:
            if left := self.left[node := stack.pop()]:
                stack += [left + 1, left]
            else:
                cells.append(node)
        return np.array(cells)

    def with_boxes(
        self, cells: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> "CellTree":
        """Return a copy with the given bounding boxes for ``cells``, propagated up to their ancestors."""
        lows, highs = (
            np.full((len(self.left), low.shape[1]), bound)
            for bound in (np.inf, -np.inf)
        )
        lows[cells], highs[cells] = low, high
        for node in reversed(np.flatnonzero(self.left)):
            children = slice(self.left[node], self.left[node] + 2)
            lows[node], highs[node] = lows[children].min(axis=0), highs[children].max(
                axis=0
            )
        return self._replace(low=lows, high=highs)

    def cells_within(
        self, x: np.ndarray, radius: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (row index in ``x``, cell id) arrays for all cells whose bounding box is within the row's ``radius``."""
        frontiers = [(np.arange(len(x)), np.zeros(len(x), np.intp))]
        while frontiers:
            row, node = frontiers.pop()
            if len(row) > MAX_FRONTIER:
                frontiers += zip(np.array_split(row, 2), np.array_split(node, 2))
                continue
            axis_distances = np.maximum(
                np.maximum(self.low[node] - x[row], x[row] - self.high[node]), 0
            )
            in_radius = np.sqrt(np.square(axis_distances).sum(axis=1)) <= radius[row]
            row, node, left = (
                row[in_radius],
                node[in_radius],
                self.left[node[in_radius]],
            )
            yield row[left == 0], node[left == 0]
            if left.any():
                frontiers.append(
                    (row[left > 0].repeat(2), (left[left > 0, None] + (0, 1)).ravel())
                )
