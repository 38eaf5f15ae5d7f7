"""Exact Jaccard similarity self-join of ordered sets, using a forest of prefix trees.

Each set is indexed in one tree of bounded size. By the prefix filter (Xiao et al., 2008), two sets can only be similar
if they share one of their first few tokens, so a header table of those tokens determines which trees a set must probe;
most sets probe only their own. In each pair, the larger set is the probe and the smaller is indexed. Tasks emit a
spanning forest and match counts instead of the pairs. To handle skew, large groups of similar sets are salted across
multiple trees, and their probes across multiple sub-partitions ("lanes").
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
)

from hearthmark.llm.prefix_tree import OrderedSet, PrefixTree
from hearthmark.sources.tables import shuffle_partition_count
from hearthmark.sources.workspace import materialize

# Each set counts as at least this many tokens when sizing trees and lanes, which bounds the candidate pairs per search.
MIN_SET_WEIGHT = 512


def _prefix_tokens(overlap_ratio: Fraction) -> Column:
    """Return a set's prefix. Any set sharing at least ``overlap_ratio`` of its tokens must contain a prefix token."""
    min_overlap = expr(
        f"(size * {overlap_ratio.numerator} + {overlap_ratio.denominator - 1}) DIV {overlap_ratio.denominator}"
    )
    return F.slice(
        "tokens", 1, greatest(size("tokens") - min_overlap + 1, lit(0)).cast("int")
    ).alias("prefix")


def _explode_prefixes(prefixes: DataFrame) -> DataFrame:
    """Explode prefixes to one row per ``token``, with ``rest`` counting the set's tokens from that position onwards."""
    exploded = prefixes.select("*", posexplode("prefix").alias("position", "token"))
    return exploded.withColumn("rest", col("length") - col("position")).drop(
        "prefix", "position"
    )


def _partition_count(tokens_per_tree: int) -> Column:
    return ceil(F.sum(greatest("length", lit(MIN_SET_WEIGHT))) / tokens_per_tree).alias(
        "parts"
    )


def _route_sets(
    sets: DataFrame, threshold: Fraction, tokens_per_tree: int
) -> DataFrame:
    """Assign each ``node`` to ``(tree, lane)`` partitions, with ``is_stored`` true for indexed sets, false for probes."""
    base_columns = "node", "size", size("tokens").alias("length")
    # An indexed set is only matched against sets at least as large, which needs more overlap and so a shorter prefix.
    indexed = sets.select(
        *base_columns, "home", _prefix_tokens(2 * threshold / (1 + threshold))
    ).filter(size("prefix") > 0)
    skewed_keys = materialize(
        indexed.groupBy("home")
        .agg(_partition_count(tokens_per_tree))
        .filter("parts > 1")
    )
    salt = pmod(xxhash64("node"), col("parts"))
    tree_id = xxhash64("home", salt).alias("tree")
    indexed = materialize(
        indexed.join(skewed_keys, "home", "left").select(*indexed.columns, tree_id)
    )

    sort_key = struct("size", "node")
    header = (
        _explode_prefixes(indexed)
        .groupBy("token", "tree")
        .agg(F.min(sort_key).alias("least"), F.max("rest").alias("longest"))
    )
    candidates = _explode_prefixes(
        sets.select(*base_columns, _prefix_tokens(threshold))
    ).join(materialize(header), "token")
    scaled_max_overlap = least("rest", "longest").cast("long") * (
        threshold.numerator + threshold.denominator
    )
    can_match = (sort_key > col("least")) & (
        scaled_max_overlap >= (col("size") + col("least.size")) * threshold.numerator
    )
    probes = materialize(
        candidates.filter(can_match).select("node", "length", "tree").distinct()
    )

    lane_counts = materialize(
        probes.groupBy("tree").agg(_partition_count(tokens_per_tree))
    )
    all_lanes = explode(sequence(lit(0), col("parts") - 1)).alias("lane")
    replicated = indexed.join(lane_counts, "tree").select(
        "node", "tree", all_lanes, lit(True).alias("is_stored")
    )
    return replicated.union(
        probes.join(lane_counts, "tree").select("node", "tree", salt, lit(False))
    )


def _to_ordered_sets(rows: pa.Table) -> Iterator[OrderedSet]:
    return map(
        OrderedSet,
        rows["size"].to_pylist(),
        (tokens.values.to_numpy() for tokens in rows["tokens"]),
    )


def _search_partition(rows: pa.Table, threshold: Fraction) -> pa.Table:
    rows = rows.sort_by(
        [("size", "ascending"), ("node", "ascending"), ("is_stored", "ascending")]
    )
    indexed, probes = (
        pc.indices_nonzero(mask).to_numpy()
        for mask in (rows["is_stored"], pc.invert(rows["is_stored"]))
    )
    sets = list(_to_ordered_sets(rows))
    nodes = rows["node"].to_numpy()
    copies = rows["copies"].to_numpy()
    roots = nodes.copy()
    links = np.zeros(len(rows), np.int64)
    for member, matches in PrefixTree([sets[i] for i in indexed]).search(
        [sets[i] for i in probes], threshold
    ):
        row_index = indexed[member]
        neighbours = probes[matches]
        if len(neighbours := neighbours[neighbours > row_index]):
            links[row_index] += copies[neighbours].sum()
            links[neighbours] += copies[row_index]
            merged_roots = np.append(roots[neighbours], roots[row_index])
            roots[np.isin(roots, merged_roots[merged_roots > merged_roots.min()])] = (
                merged_roots.min()
            )
    return pa.table({"node": nodes, "root": roots, "links": links}).filter(links > 0)


def find_similar_sets(
    sets: DataFrame, copies: DataFrame, threshold: Fraction, tokens_per_tree: int
) -> DataFrame:
    """Self-join rows ``(node, size, tokens, home)`` by Jaccard similarity; see :class:`OrderedSet`.

    Sets with the same ``home`` are co-located, which affects only performance. Returns rows ``(node, root, links)``.
    The ``(node, root)`` edges have the same connected components as the similarity graph, and summing ``links`` per
    node gives the total ``copies`` of its neighbours.
    """
    assignments = _route_sets(sets, threshold, tokens_per_tree).join(
        copies.select("node", "copies"), "node"
    )
    routed_sets = sets.select("node", "size", "tokens").join(assignments, "node")

    def search(rows: pa.Table) -> pa.Table:
        return _search_partition(rows, threshold)

    grouped = routed_sets.repartition(
        shuffle_partition_count(sets.sparkSession), "tree", "lane"
    ).groupBy("tree", "lane")
    return grouped.applyInArrow(search, "node LONG, root LONG, links LONG")
