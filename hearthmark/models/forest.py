"""Flat-array representation of binary trees, used to store and evaluate saved, boosted and isolation trees."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

NODE_SCHEMA = pa.schema(
    {
        "tree": pa.int32(),
        "node": pa.int32(),
        "feature": pa.int32(),
        "threshold": pa.float64(),
        "left_node": pa.int32(),
        "right_node": pa.int32(),
        "leaf_value": pa.float64(),
    }
)

# Maximum number of tree nodes and state codes shipped to the prediction tasks at a time (300 MB).
MAX_MODEL_ENTRIES = 8_000_000

# Up to this many nodes, evaluating every split on whole columns is faster than traversing each row's path.
SMALL_TREE_NODES = 128


class Forest(NamedTuple):
    """Trees stored as contiguous node ranges, each with its root first. Both child pointers of a leaf point to itself.

    A row goes to the left child if its value of the node's feature is below the threshold, otherwise to the right.
    """

    roots: np.ndarray
    depths: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray

    @classmethod
    def empty(cls) -> "Forest":
        """Return a forest with no trees."""
        empty_ints = np.zeros(0, np.intp)
        return cls(
            empty_ints,
            empty_ints,
            empty_ints,
            np.zeros(0),
            empty_ints.reshape(0, 2),
            np.zeros(0),
        )

    @classmethod
    def leaf(cls) -> "Forest":
        """Return a forest whose only tree is a single leaf with value zero."""
        zero = np.zeros(1, np.intp)
        return cls(
            zero, zero, zero, np.zeros(1), np.zeros((1, 2), np.intp), np.zeros(1)
        )

    @classmethod
    def joined(cls, forests: Sequence["Forest"]) -> "Forest":
        """Concatenate ``forests``, preserving tree order."""
        offsets = np.cumsum([0, *(len(forest.value) for forest in forests)])
        shifted = [
            f._replace(roots=f.roots + n, children=f.children + n)
            for f, n in zip(forests, offsets[:-1])
        ]
        return cls(*map(np.concatenate, zip(cls.empty(), *shifted)))

    @classmethod
    def from_nodes(cls, nodes: pa.Table) -> "Forest":
        """Build a forest from ``NODE_SCHEMA`` rows in any order. Node 0 is the root; leaves have a null feature."""
        tree, node, feature, threshold, left, right, value = (
            nodes[n].fill_null(0).to_numpy() for n in NODE_SCHEMA.names
        )
        is_leaf = nodes["feature"].is_null().to_numpy()

        def pack_key(node_ids: np.ndarray) -> np.ndarray:
            return (tree.astype(np.int64) << 32) + node_ids.astype(np.uint32)

        order = np.argsort(pack_key(node))
        child_keys = np.column_stack(
            [pack_key(np.where(is_leaf, node, child)) for child in (left, right)]
        )
        children = np.searchsorted(pack_key(node)[order], child_keys[order])
        roots = np.flatnonzero(node[order] == 0)
        return cls(
            roots,
            None,
            feature[order].astype(np.intp),
            threshold[order],
            children,
            value[order],
        )._measured()

    def _measured(self) -> "Forest":
        depths = np.zeros(len(self.roots), np.intp)
        for level in self.splits_by_level():
            depths[np.searchsorted(self.roots, level, side="right") - 1] += 1
        return self._replace(depths=depths)

    def splits_by_level(self) -> list[np.ndarray]:
        """Return the internal nodes grouped by depth, starting at the roots."""
        levels, level = [], self.roots
        while len(level := level[self.children[level, 0] != level]):
            levels.append(level)
            level = np.unique(self.children[level])
        return levels

    def grafted(self, leaves: np.ndarray, subtrees: "Forest", depth: int) -> "Forest":
        """Return this single tree with each of ``leaves``, all at ``depth``, replaced by one of ``subtrees``."""
        new_index = np.full(len(subtrees.value), -1)
        new_index[subtrees.roots] = leaves
        is_appended = new_index < 0
        new_index[is_appended] = len(self.value) + np.arange(is_appended.sum())
        node_arrays = []
        for existing, new in zip(
            self[2:], subtrees._replace(children=new_index[subtrees.children])[2:]
        ):
            node_arrays.append(np.concatenate([existing, new[is_appended]]))
            node_arrays[-1][leaves] = new[subtrees.roots]
        return Forest(
            self.roots,
            np.maximum(self.depths, depth + subtrees.depths.max(initial=0)),
            *node_arrays,
        )

    def to_nodes(self) -> pa.Table:
        """Convert the forest to an Arrow table with ``NODE_SCHEMA``."""
        index = np.arange(len(self.value))
        tree = np.searchsorted(self.roots, index, side="right") - 1
        is_leaf = self.children[:, 0] == index
        offset = self.roots[tree]
        split_columns = (
            self.feature,
            self.threshold,
            self.children[:, 0] - offset,
            self.children[:, 1] - offset,
        )
        masked = [pa.array(column, mask=is_leaf) for column in split_columns]
        columns = [tree, index - offset, *masked, pa.array(self.value, mask=~is_leaf)]
        return pa.table(columns, names=NODE_SCHEMA.names).cast(NODE_SCHEMA)

    def first(self, num_trees: int) -> "Forest":
        """Return the first ``num_trees`` trees."""
        end = self.bounds()[min(num_trees, len(self.roots))]
        return Forest(
            self.roots[:num_trees],
            self.depths[:num_trees],
            *(node_array[:end] for node_array in self[2:]),
        )

    def bounds(self) -> np.ndarray:
        """Return the node offsets: tree ``t`` spans ``bounds[t]`` (inclusive) to ``bounds[t + 1]`` (exclusive)."""
        return np.append(self.roots, len(self.value))

    def leaves(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each tree, the leaf index of every row of ``x``. Column-major ``x`` avoids a copy."""
        columns = np.ascontiguousarray(x.T)
        forest = self._replace(threshold=self.threshold.astype(x.dtype))
        for root, end, depth in zip(
            self.roots.tolist(), self.bounds()[1:], self.depths
        ):
            if depth and end - root <= SMALL_TREE_NODES:
                yield np.add(
                    forest._test_every_split(columns, root, root), root, dtype=np.intp
                )
            else:
                yield forest._follow_paths(columns, root, depth)

    def _test_every_split(
        self, columns: np.ndarray, root: int, node: int
    ) -> np.ndarray:
        """Return each row's leaf in the subtree at ``node``, as an offset from ``root``."""
        left, right = self.children[node].tolist()
        if left == node:
            return np.uint8(node - root)
        if_left = self._test_every_split(columns, root, left)
        if_right = self._test_every_split(columns, root, right)
        goes_right = (columns[self.feature[node]] >= self.threshold[node]).view(
            np.uint8
        )
        # Branchless equivalent of np.where(goes_right, if_right, if_left).
        return if_left ^ (goes_right * (if_left ^ if_right))

    def _follow_paths(self, columns: np.ndarray, root: int, depth: int) -> np.ndarray:
        row_ids = np.arange(columns.shape[1])
        node = np.full(len(row_ids), root)
        for _ in range(depth):
            goes_right = columns.take(
                self.feature.take(node) * len(row_ids) + row_ids
            ) >= self.threshold.take(node)
            node = self.children.take(node + node + goes_right)
        return node

    def total(self, x: np.ndarray) -> np.ndarray:
        """Return each row's sum of leaf values across all trees."""
        return sum(
            (self.value.take(leaves) for leaves in self.leaves(x)), np.zeros(len(x))
        )
