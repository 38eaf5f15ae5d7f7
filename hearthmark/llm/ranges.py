"""Deterministic range partitioning of a table into ranges of roughly equal weight.

Spark's built-in range partitioning uses sampling, so its boundaries vary between runs. Here they are derived from exact
running totals over the sort keys. Only keys and weights are shuffled, and only each range's first key is collected.
"""

from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod, struct

from hearthmark.llm.workers import apply_per_row
from hearthmark.operators.ordered import sum_before, with_running
from hearthmark.sources.workspace import materialize

# Caps the number of boundaries collected and broadcast. Beyond this limit, ranges grow in size rather than in number.
MAX_RANGES = 1 << 20


@dataclass(frozen=True)
class KeyRanges:
    """Key ranges: ``firsts`` holds their lower bounds, and ``number`` is a column with each row's zero-based range index."""

    firsts: list[tuple]
    number: Column

    @property
    def count(self) -> int:
        """The number of ranges; an empty table has one."""
        return max(1, len(self.firsts))

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[Column],
        weight: Column,
        num_ranges_fn: Callable[[int], int],
    ) -> "KeyRanges":
        """Partition ``df``, ordered by a non-null ``key``, into about ``num_ranges_fn(total_weight)`` ranges."""
        weights_df = df.groupBy(struct(*key).alias("key")).agg(
            F.sum(greatest(weight, lit(1))).alias("weight")
        )
        weights_df = materialize(weights_df)
        total_weight = weights_df.agg(F.sum("weight")).first()[0] or 0
        range_weight = (
            total_weight // min(max(1, num_ranges_fn(total_weight)), MAX_RANGES) + 1
        )
        cumulative_df = with_running(
            weights_df, [], ["key"], before=sum_before(col("weight"))
        )
        boundaries_df = cumulative_df.filter(
            pmod(-col("before"), lit(range_weight)) < col("weight")
        )
        lower_bounds = sorted(
            tuple(row.key) for row in boundaries_df.select("key").collect()
        )
        broadcast_bounds = df.sparkSession.sparkContext.broadcast(lower_bounds[1:])
        return cls(
            lower_bounds,
            apply_per_row(
                lambda *values: bisect_right(broadcast_bounds.value, values),
                "int",
                *key
            ),
        )
