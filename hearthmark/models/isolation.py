"""Isolation forest (Liu, Ting and Zhou, 2008): rows that are isolated by few random splits are outliers."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from hearthmark.functions.batches import to_matrix, map_matrix_batches
from hearthmark.models.forest import NODE_SCHEMA, Forest
from hearthmark.operators.ordered import top_n_per_group
from hearthmark.operators.sampling import uniform_hash, sample_approx
from hearthmark.schemas import SEED

NUM_TREES = 100
ROWS_PER_TREE = 256
OUTLIER_THRESHOLD = 0.5

# Round scores so that indistinguishable rows score exactly 0.5, not just above it due to floating-point error.
SCORE_DECIMALS = 12


def expected_path_length(num_rows: int) -> float:
    """Return the mean number of random splits needed to isolate one of ``num_rows`` rows."""
    if num_rows <= 2:
        return max(num_rows - 1.0, 0.0)
    return 2 * (math.log(num_rows - 1) + np.euler_gamma) - 2 * (num_rows - 1) / num_rows


def _grow_tree(x: np.ndarray, rng: np.random.Generator) -> list[dict]:
    """Build one tree's nodes. A leaf's value is its depth plus the expected remaining path length of its rows."""
    max_depth = math.ceil(math.log2(max(len(x), 2)))
    nodes, queue = [], [(x, 0)]
    for node_id, (rows, depth) in enumerate(queue):
        low, high = rows.min(axis=0), rows.max(axis=0)
        splittable = np.flatnonzero(low < high)
        if depth == max_depth or not len(splittable):
            nodes.append(
                {"node": node_id, "leaf_value": depth + expected_path_length(len(rows))}
            )
            continue
        feature = int(splittable[rng.integers(len(splittable))])
        threshold = max(
            rng.uniform(low[feature], high[feature]),
            math.nextafter(low[feature], math.inf),
        )
        children = {"left_node": len(queue), "right_node": len(queue) + 1}
        nodes.append(
            {"node": node_id, "feature": feature, "threshold": threshold, **children}
        )
        goes_left = rows[:, feature] < threshold
        queue += [(rows[goes_left], depth + 1), (rows[~goes_left], depth + 1)]
    return nodes


@dataclass(frozen=True)
class IsolationForest:
    """A fitted isolation forest, with a few hundred nodes per tree regardless of the dataset size."""

    features: tuple[str, ...]
    forest: Forest
    rows_per_tree: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        trees: int = NUM_TREES,
        rows_per_tree: int = ROWS_PER_TREE,
        seed: int = SEED,
    ) -> "IsolationForest":
        """Fit the trees in parallel, each on its own random subsample. ``features`` must have no nulls.

        A single scan samples a pool large enough for all trees; the per-tree subsamples are drawn from that pool.
        """
        row_count = df.count()
        pool_size = max(1, min(row_count, max(trees, 4) * rows_per_tree))
        candidates_df = (
            sample_approx(
                df.select("row_id", *features), pool_size, row_count, "row_id", seed
            )
            .withColumn("tree", explode(sequence(lit(0), lit(trees - 1))))
            .withColumn("draw", uniform_hash("isolation", "tree", "row_id", seed=seed))
            .where(col("draw") < (2 * rows_per_tree + 32) / pool_size)
        )

        def fit_tree(sample: pa.Table) -> pa.Table:
            tree_id = sample["tree"][0].as_py()
            x = to_matrix(sample.sort_by("place").select(list(features)).columns)
            nodes = _grow_tree(x, np.random.default_rng([seed, tree_id]))
            return pa.Table.from_pylist(
                [{"tree": tree_id, **node} for node in nodes], NODE_SCHEMA
            )

        samples_df = top_n_per_group(
            candidates_df, ["tree"], ["draw", "row_id"], rows_per_tree
        )
        nodes = (
            samples_df.groupBy("tree")
            .applyInArrow(fit_tree, from_arrow_schema(NODE_SCHEMA))
            .toArrow()
        )
        return cls(
            tuple(features), Forest.from_nodes(nodes), min(row_count, rows_per_tree)
        )

    def score(self) -> Column:
        """Return each row's anomaly score in (0, 1]. Rows scoring above ``OUTLIER_THRESHOLD`` are outliers."""
        forest = self.forest
        normaliser = expected_path_length(self.rows_per_tree) * len(self.forest.roots)
        if not normaliser:
            return lit(OUTLIER_THRESHOLD)
        return map_matrix_batches(
            lambda x: np.exp2(-forest.total(x) / normaliser).round(SCORE_DECIMALS),
            self.features,
        )
