"""Per-task search for the k-nearest-neighbour join: match a batch of queries against one block of points."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from hearthmark.operators.cells import SAMPLE_PER_CELL, CellTree

# Target cell size. Each query is compared with all points of a cell in one vectorized operation.
POINTS_PER_CELL = 4096
DISTANCES_PER_STEP = 1 << 18

NEIGHBOUR_DTYPE = np.dtype([("distance", "f8"), ("id", "i8"), ("label", "f8")])


def run_offsets(group_ids: np.ndarray, num_groups: int) -> np.ndarray:
    """Return the start offset of each group in the sorted ``group_ids``, followed by the end offset of the last."""
    return np.searchsorted(group_ids, np.arange(num_groups + 1)).astype(np.int32)


class Points(NamedTuple):
    """Candidate neighbours, stored as parallel arrays."""

    vectors: np.ndarray
    ids: np.ndarray
    labels: np.ndarray


class Finds(NamedTuple):
    """Neighbours for a batch of queries, nearest first. Query ``i`` has ``found[offsets[i] : offsets[i + 1]]``."""

    found: np.ndarray
    offsets: np.ndarray

    @classmethod
    def nearest(
        cls, query_idx: np.ndarray, found: np.ndarray, num_queries: int, k: int
    ) -> "Finds":
        """Select the ``k`` nearest per query from the unsorted candidates in ``found``, breaking ties by lowest id."""
        order = np.argsort(found["distance"])
        order = order[
            np.argsort(
                query_idx[order].astype(np.min_scalar_type(num_queries)), kind="stable"
            )
        ]
        query_idx = query_idx[order]
        distance = found["distance"][order]
        # Sorting by all three keys is slow, and only the ties need it.
        is_tie = (query_idx[1:] == query_idx[:-1]) & (distance[1:] == distance[:-1])
        tied = np.flatnonzero(np.append(is_tie, False) | np.append(False, is_tie))
        order[tied] = order[tied][
            np.lexsort((found["id"][order[tied]], distance[tied], query_idx[tied]))
        ]
        in_top_k = (
            np.arange(len(query_idx)) - run_offsets(query_idx, num_queries)[query_idx]
            < k
        )
        return cls(
            found.take(order[in_top_k]), run_offsets(query_idx[in_top_k], num_queries)
        )

    def counts(self) -> np.ndarray:
        """Return the number of neighbours for each query."""
        return np.diff(self.offsets)

    def radius(self, k: int) -> np.ndarray:
        """Return an upper bound on each query's ``k``-th neighbour distance, or infinity if fewer were found."""
        radius = np.full(len(self.counts()), np.inf)
        is_full = self.counts() == k
        radius[is_full] = self.found["distance"][self.offsets[1:][is_full] - 1] * (
            1 + 1e-12
        )
        return radius


def _search_cell(x: np.ndarray, radius: np.ndarray, points: Points, k: int) -> Finds:
    """Run a brute-force search of one cell.

    A matrix product selects the candidates, with a tolerance for rounding error. Their distances are then recomputed
    from coordinate differences, so results are consistent across cells and identical vectors have exactly zero distance.
    """
    centroid = points.vectors.mean(axis=0)
    sq_norms = np.square(points.vectors - centroid).sum(axis=1)
    augmented = np.column_stack([-2 * (points.vectors - centroid), sq_norms]).T
    results = []
    batch_size = max(1, DISTANCES_PER_STEP // len(sq_norms))
    for start in range(0, len(x), batch_size):
        queries = x[start : start + batch_size]
        query_sq_norms = np.square(queries - centroid).sum(axis=1)
        scores = (
            np.column_stack([queries - centroid, np.ones(len(queries))]) @ augmented
        )
        tolerance = 1e-12 * (query_sq_norms + sq_norms.max())
        is_candidate = (
            scores
            <= (
                np.square(radius[start : start + batch_size])
                - query_sq_norms
                + tolerance
            )[:, None]
        )
        if (
            over_limit := np.flatnonzero(is_candidate.sum(axis=1, dtype=np.int32) > k)
        ).size:
            scores = scores[over_limit]
            is_candidate[over_limit] = (
                scores
                <= (np.partition(scores, k - 1)[:, k - 1] + tolerance[over_limit])[
                    :, None
                ]
            )
        query_idx, point_idx = np.divmod(np.flatnonzero(is_candidate), len(sq_norms))
        distances = np.sqrt(
            np.square(queries[query_idx] - points.vectors[point_idx]).sum(axis=1)
        )
        candidates = np.empty(len(point_idx), NEIGHBOUR_DTYPE)
        for name, values in zip(
            NEIGHBOUR_DTYPE.names,
            (distances, points.ids[point_idx], points.labels[point_idx]),
        ):
            candidates[name] = values
        results.append(Finds.nearest(query_idx, candidates, len(queries), k))
    counts = np.concatenate([[0], *(result.counts() for result in results)])
    return Finds(np.concatenate([result.found for result in results]), counts.cumsum())


def _positions_by_cell(cell_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(cell_ids, kind="stable")
    unique_ids, starts = np.unique(cell_ids[order], return_index=True)
    return zip(unique_ids.tolist(), np.split(order, starts[1:]))


def _partition_into_cells(points: Points) -> tuple[CellTree, dict[int, Points]]:
    stride = max(1, POINTS_PER_CELL // SAMPLE_PER_CELL)
    tree = CellTree.fit(points.vectors[::stride], POINTS_PER_CELL / stride)
    cells = {
        cell: Points(*(column[indices] for column in points))
        for cell, indices in _positions_by_cell(tree.cell_of(points.vectors))
    }
    low, high = (
        np.array([bound(cell.vectors, axis=0) for cell in cells.values()])
        for bound in (np.min, np.max)
    )
    return tree.with_boxes(np.array(list(cells)), low, high), cells


def search_block(x: np.ndarray, radius: np.ndarray, points: Points, k: int) -> Finds:
    """Find each query's ``k`` nearest ``points`` within its ``radius``.

    A large block is partitioned into smaller cells. Searching the query's own cell first tightens its radius, and
    only the cells whose bounding boxes intersect that radius are then searched.
    """
    if not len(points.ids):
        return Finds(np.zeros(0, NEIGHBOUR_DTYPE), np.zeros(len(x) + 1, np.intp))
    if len(points.ids) <= 2 * POINTS_PER_CELL:
        return _search_cell(x, radius, points, k)

    tree, cells = _partition_into_cells(points)
    search_radius = radius.copy()
    for cell, rows in _positions_by_cell(tree.cell_of(x)):
        search_radius[rows] = np.minimum(
            radius[rows], _search_cell(x[rows], radius[rows], cells[cell], k).radius(k)
        )

    query_idx, cell_ids = map(np.concatenate, zip(*tree.cells_within(x, search_radius)))
    return search_candidate_cells(
        x, search_radius, query_idx, cell_ids, cells, k, _search_cell
    )


def search_candidate_cells(
    x: np.ndarray,
    radius: np.ndarray,
    query_idx: np.ndarray,
    cell_ids: np.ndarray,
    cells: dict[int, Points],
    k: int,
    search_fn: Callable[[np.ndarray, np.ndarray, Points, int], Finds] = search_block,
) -> Finds:
    """Find each query's ``k`` nearest neighbours within its ``radius``, searching only its candidate ``cells``.

    ``query_idx`` and ``cell_ids`` list the candidate (query, cell) pairs. These are searched in batches of increasing
    size, nearest bounding box first. Each batch tightens the radius, which prunes many of the remaining pairs.
    """
    box_distance = np.full(len(query_idx), np.nan)
    for cell, pairs in _positions_by_cell(cell_ids):
        if cell in cells:
            queries = x[query_idx[pairs]]
            vectors = cells[cell].vectors
            box_distance[pairs] = np.sqrt(
                np.square(
                    queries - queries.clip(vectors.min(axis=0), vectors.max(axis=0))
                ).sum(axis=1)
            )
    order = np.lexsort((box_distance, query_idx))
    query_idx = query_idx[order]
    cell_ids = cell_ids[order]
    box_distance = box_distance[order]
    rank = np.arange(len(query_idx)) - run_offsets(query_idx, len(x))[query_idx]

    best_distances = np.full(
        (len(x), min(k, sum(len(points.ids) for points in cells.values()))), np.inf
    )
    found_query_idx = [np.zeros(0, np.intp)]
    found = [np.zeros(0, NEIGHBOUR_DTYPE)]
    radius = radius.copy()
    for _, batch in _positions_by_cell(np.ceil(np.log2(rank + 1) / 2)):
        batch = batch[box_distance[batch] <= radius[query_idx[batch]]]
        for cell, pairs in _positions_by_cell(cell_ids[batch]):
            rows = query_idx[batch[pairs]]
            result = search_fn(x[rows], radius[rows], cells[cell], k)
            found_query_idx.append(rows.repeat(counts := result.counts()))
            found.append(result.found)
            if best_distances.shape[1] == k and counts.any():
                rows = rows[counts > 0]
                counts = counts[counts > 0]
                new_distances = np.full((len(rows), counts.max()), np.inf)
                new_distances[np.arange(counts.max()) < counts[:, None]] = result.found[
                    "distance"
                ]
                best_distances[rows] = np.partition(
                    np.hstack([best_distances[rows], new_distances]), k - 1
                )[:, :k]
                radius[rows] = np.minimum(
                    radius[rows], best_distances[rows, -1] * (1 + 1e-12)
                )
    found_query_idx = np.concatenate(found_query_idx)
    found = np.concatenate(found)
    in_radius = np.flatnonzero(found["distance"] <= radius[found_query_idx])
    return Finds.nearest(found_query_idx[in_radius], found.take(in_radius), len(x), k)
