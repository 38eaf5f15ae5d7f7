"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

In each round, every node is relabelled with the lowest-hash node it is connected to within any one batch of edges, and
the edges are relabelled to match. The graph loses a constant fraction of its nodes per round regardless of its shape,
so even a long chain converges in a logarithmic number of rounds. Each round is an aggregation with map-side combining
and two many-to-one joins, whose skewed keys are split by adaptive query execution. No task has to hold an entire
component or all the neighbours of a node.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from hearthmark.sources.workspace import materialize, materialize_as_parquet

# Reusing the hash order for a few rounds lets stars and cliques collapse at once, instead of halving each round.
ROUNDS_PER_ORDER = 3


def _simplify_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("left", "right").alias("left"), greatest("left", "right").alias(
        "right"
    )
    # Write to Parquet because a checkpoint would keep Spark's size estimate, which each round raises to a higher power.
    return materialize_as_parquet(
        edges.filter(col("left") != col("right")).select(*endpoints).distinct()
    )


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on each batch, mapping each ``node`` to the root (``choice``) with the lowest hash (``place``)."""
    for batch in batches:
        nodes, hashes = np.array(batch.columns).reshape(2, -1)
        hashes, first_idx, endpoints = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = nodes[first_idx]
        endpoints = endpoints.reshape(2, -1)
        parents = np.arange(len(hashes))
        while ((roots := parents[endpoints])[0] != roots[1]).any():
            np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
            while ((grandparents := parents[parents]) != parents).any():
                parents = grandparents
        yield pa.record_batch(
            {"node": nodes, "choice": nodes[parents], "place": hashes[parents]}
        )


def _new_names(edges: DataFrame, order: int) -> DataFrame:
    hashed_edges = edges.select(
        "*",
        *(
            xxhash64(lit(order), column).alias(f"{column}_place")
            for column in edges.columns
        ),
    )
    local_roots = hashed_edges.mapInArrow(
        _find_local_roots, "node LONG, choice LONG, place LONG"
    )
    return materialize(
        local_roots.groupBy("node").agg(min_by("choice", "place").alias("component"))
    )


def _relabel_nodes(rows: DataFrame, column: str, names: DataFrame) -> DataFrame:
    joined = rows.join(names.toDF(column, "_new"), column, "left")
    return joined.withColumn(column, coalesce("_new", column)).select(*rows.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in an undirected graph of integer ``(left, right)`` edges.

    A component is identified by one of its nodes. Self-loops and edges with a null endpoint are ignored, so a node
    with no other edges is omitted from the result.
    """
    edges = _simplify_edges(edges)
    mappings = [_new_names(edges, 0)]
    while not (
        edges := _simplify_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "left", mappings[-1]), "right", mappings[-1]
            )
        )
    ).isEmpty():
        mappings.append(_new_names(edges, len(mappings) // ROUNDS_PER_ORDER))
    components = mappings.pop()
    while mappings:
        components = _relabel_nodes(mappings.pop(), "component", components)
    return materialize_as_parquet(components)
