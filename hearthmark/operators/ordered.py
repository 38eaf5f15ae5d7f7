"""Skew-resistant row numbering, running aggregates and top-N per group.

A standard window sorts an entire group in one task. Here, rows are first range-partitioned by group key and sort order,
so a large group spans many evenly sized partitions. The window runs within each partition, and a small table of
per-partition aggregates carries results across partition boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from hearthmark.functions.numbers import null_to_zero
from hearthmark.sources.workspace import materialize, partition_count

Order = Sequence[Column | str]

GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` over a group's preceding rows (or all rows), with a function to merge partial results."""

    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    value: Column
    whole_group: bool = False

    def over(self, window: WindowSpec, value: Column) -> Column:
        """Aggregate ``value`` over the preceding rows of ``window``, or over all rows if ``whole_group`` is set."""
        frame_end = Window.unboundedFollowing if self.whole_group else -1
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    def result(self, partition_window: WindowSpec, carry: Column) -> Column:
        """Combine the partition-local aggregate with ``carry``, which is null if no other partition contributes."""
        local_agg = self.over(partition_window, self.value)
        return (
            coalesce(carry, local_agg)
            if self.whole_group
            else self.merge(carry, local_agg)
        )


def _null_safe_add(left: Column, right: Column) -> Column:
    return null_to_zero(left) + null_to_zero(right)


def sum_before(value: Column) -> RunningAggregate:
    """Return a running sum over the preceding rows, which is 0 if there are none."""
    return RunningAggregate(F.sum, _null_safe_add, value)


def max_before(value: Column) -> RunningAggregate:
    """Return a running maximum over the preceding rows, which is null if none has a value."""
    return RunningAggregate(F.max, greatest, value)


def min_before(value: Column) -> RunningAggregate:
    """Return a running minimum over the preceding rows, which is null if none has a value."""
    return RunningAggregate(F.min, least, value)


def group_sum(value: Column) -> RunningAggregate:
    """Return a sum over all rows in the group."""
    return RunningAggregate(F.sum, _null_safe_add, value, whole_group=True)


def _with_partition_carry(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add a ``_carried`` struct holding the contribution of the group's other partitions to each of ``columns``.

    Only the first and last group in a partition can span a boundary, so the broadcast tables have at most two rows per
    partition, regardless of the number of groups.
    """
    join_keys = ["_range", "_group"]
    partitioned_df = partitioned_df.withColumn(
        "_group", struct(lit(0).alias("_all"), *keys)
    )
    boundary_groups = partitioned_df.groupBy("_range").agg(
        explode(array(F.min("_group"), F.max("_group"))).alias("_group")
    )
    boundary_rows = (
        partitioned_df.join(broadcast(boundary_groups), join_keys, "left_semi")
        if keys
        else partitioned_df
    )
    partial_aggs = boundary_rows.groupBy(*join_keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in columns.items())
    )

    group_window = Window.partitionBy("_group").orderBy("_range")
    carry = struct(
        *(
            agg.over(group_window, col(name)).alias(name)
            for name, agg in columns.items()
        )
    )
    return partitioned_df.join(
        broadcast(partial_aggs.select(*join_keys, carry.alias("_carried"))),
        join_keys,
        "left",
    )


def _materialize_range_partitions(rows: DataFrame) -> DataFrame:
    return materialize(rows.withColumn("_range", spark_partition_id()))


def _aggregate_over_ranges(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    order: Order,
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    input_cols, carry = partitioned_df.drop("_range").columns, dict.fromkeys(
        columns, lit(None)
    )
    if (num_partitions := partition_count(partitioned_df)) > 1:
        # Repartition by id: the window's default hash partitioning would give some tasks several ranges and others none.
        partitioned_df = _with_partition_carry(
            partitioned_df, keys, columns
        ).repartitionById(num_partitions, "_range")
        carry = {name: col("_carried")[name] for name in columns}
    partition_window = Window.partitionBy("_range", *keys).orderBy(*order)
    result_cols = (
        agg.result(partition_window, carry[name]).alias(name)
        for name, agg in columns.items()
    )
    return partitioned_df.select(*input_cols, *result_cols)


def with_running(
    rows: DataFrame, keys: Sequence[str], order: Order, **columns: RunningAggregate
) -> DataFrame:
    """Add running aggregates grouped by ``keys``. ``order`` must uniquely identify each row within its group."""
    return _aggregate_over_ranges(
        _materialize_range_partitions(rows.repartitionByRange(*keys, *order)),
        keys,
        order,
        columns,
    )


def summary_with_running(
    summary: DataFrame, keys: Sequence[str], order: Order, **columns: RunningAggregate
) -> DataFrame:
    """Like :func:`with_running`, but materialize an aggregated input first to avoid computing it twice.

    Range partitioning is skipped if the input has only one partition.
    """
    materialized_df = _materialize_range_partitions(summary)
    if partition_count(materialized_df) > 1:
        return with_running(materialized_df.drop("_range"), keys, order, **columns)
    return _aggregate_over_ranges(materialized_df, keys, order, columns)


def with_position(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the ``group_size``."""
    return with_running(
        rows, keys, order, position=sum_before(lit(1)), group_size=group_sum(lit(1))
    )


def with_previous_row(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct of the preceding row's ``order`` and ``columns``, null for a group's first row."""
    return with_running(
        rows, keys, order, previous=max_before(struct(*order, *columns))
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Order, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their one-based row number as ``place``.

    Spark applies small limits map-side before the shuffle; larger limits fall back to range partitioning. Either way,
    no single task receives all rows of a hot key.
    """
    if n > int(rows.sparkSession.conf.get(GROUP_LIMIT_SETTING)):
        top_rows = with_running(rows, keys, order, place=sum_before(lit(1))).filter(
            col("place") < n
        )
        return top_rows.withColumn("place", (col("place") + 1).cast("int"))
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= n)


def first_row_per_group(
    rows: DataFrame, keys: Sequence[str], order: Order
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(rows, keys, order, 1).drop("place")
