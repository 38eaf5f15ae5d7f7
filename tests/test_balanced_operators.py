"""Tests that skew-aware joins, running aggregates and other operators match their naive equivalents."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, spark_partition_id

from hearthmark.operators import components, joins
from hearthmark.operators.ordered import (
    max_before,
    min_before,
    sum_before,
    summary_with_running,
    top_n_per_group,
    with_position,
    with_running,
)
from hearthmark.sources.tables import create_small_df
from tests.support import assert_same_rows, configured, get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows as a list and a DataFrame, with about a third each on one hot key and on the null key."""
    rng = random.Random(7)
    keys = [rng.choice(["hot", None, f"k{rng.randrange(400)}"]) for _ in range(3000)]
    rows = [
        (key, row_id, rng.choice([None, rng.randrange(-50, 50)]))
        for row_id, key in enumerate(keys)
    ]
    return rows, create_small_df(
        spark, rng.sample(rows, len(rows)), "key STRING, id BIGINT, value BIGINT"
    ).repartition(8)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "broadcast_bytes", [joins.BROADCAST_BYTES, -1], ids=["broadcast", "salted"]
)
def test_lookup_join_matches_standard_join(
    spark, skewed, monkeypatch, how, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    lookup_rows = [("hot", -1), (None, -2), *((f"k{n}", n) for n in range(200, 500))]
    lookup_df = create_small_df(spark, lookup_rows, "key STRING, found INT")
    assert_same_rows(
        joins.lookup_join(skewed[1], lookup_df, ["key"], how),
        skewed[1].join(lookup_df, "key", how),
    )


def test_lookup_table_is_materialized_and_sized_in_one_job(spark):
    spark.sparkContext.setJobGroup("measuring", "measuring")
    try:
        lookup_table = joins.LookupTable.of(
            spark.range(100, 200, numPartitions=4), ["id"]
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert lookup_table.size == 100 * len('{"id":100}')
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("measuring")) == 1


def test_empty_lookup_table_has_zero_size_and_matches_no_rows(skewed):
    rows, df = skewed
    for empty_df in (df.limit(0), df.filter("id < 0")):
        lookup_table = joins.LookupTable.of(empty_df.select("key").distinct(), ["key"])
        assert lookup_table.size == 0 and lookup_table.join_to(
            df, "left_anti"
        ).count() == len(rows)


def test_large_lookup_on_unique_keys_is_not_salted(skewed, nothing_is_small):
    rows, df = skewed
    joined_df = joins.lookup_join(
        df, df.filter("id < 50").select("id"), ["id"], "left_semi", skewed=False
    )
    assert "_salt" not in get_physical_plan(
        joined_df
    ) and "Broadcast" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df.select(*df.columns), rows[:50])


def test_salting_spreads_hot_and_null_keys_across_partitions(
    spark, skewed, many_partitions
):
    lookup_df = create_small_df(spark, [("hot", 1)], "key STRING, found INT")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        key_partitions = (
            joins.salted_join(skewed[1], lookup_df, ["key"])
            .select("key", spark_partition_id())
            .collect()
        )
    partitions_per_key = Counter(key for key, _ in set(key_partitions))
    assert partitions_per_key["hot"] > 3 and partitions_per_key[None] > 3


@pytest.mark.parametrize("add_running", [with_running, summary_with_running])
@pytest.mark.parametrize(
    "merge_ranges", ["false", "true"], ids=["many ranges", "one range"]
)
def test_running_aggregates_carry_across_range_partitions(
    spark, skewed, merge_ranges, add_running
):
    rows, df = skewed
    values_by_key, expected = defaultdict(list), []
    for key, row_id, value in rows:
        preceding = values_by_key[key]
        expected.append(
            (
                key,
                row_id,
                value,
                sum(preceding),
                min(preceding, default=None),
                max(preceding, default=None),
            )
        )
        values_by_key[key] += [] if value is None else [value]
    value = col("value")
    aggregates = {
        "total": sum_before(value),
        "low": min_before(value),
        "high": max_before(value),
    }
    with configured(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": merge_ranges}
    ):
        assert_same_rows(
            add_running(df.distinct(), ["key"], ["id"], **aggregates), expected
        )


@pytest.mark.parametrize("keys", [["key"], []])
def test_positions_are_exact_and_hot_group_spans_partitions(
    skewed, many_partitions, keys
):
    rows, df = skewed
    ids_by_group = defaultdict(list)
    for key, row_id, _ in reversed(rows):
        ids_by_group[key if keys else None].append(row_id)
    ranked_rows = (
        with_position(df, keys, [desc("id")])
        .withColumn("task", spark_partition_id())
        .collect()
    )
    expected = [
        (row_id, position, len(ids))
        for ids in ids_by_group.values()
        for position, row_id in enumerate(ids)
    ]
    assert_same_rows(
        [(row.id, row.position, row.group_size) for row in ranked_rows], expected
    )
    assert len({row.task for row in ranked_rows if row.key == "hot"}) > 1


def test_top_n_applies_limit_before_shuffle(skewed):
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_n_per_group(skewed[1], ["key"], ["id"], 3)
    )


def test_top_n_above_window_group_limit_threshold_returns_same_rows(
    spark, skewed, many_partitions
):
    expected = top_n_per_group(skewed[1], ["key"], [desc("id")], 50).collect()
    with configured(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "10"}):
        assert_same_rows(
            top_n_per_group(skewed[1], ["key"], [desc("id")], 50), expected
        )


def test_each_range_gets_its_own_partition(skewed, many_partitions):
    ranked_rows = (
        with_position(skewed[1], ["key"], ["id"])
        .withColumn("task", spark_partition_id())
        .collect()
    )
    partition_sizes = Counter(row.task for row in ranked_rows).values()
    assert (
        len(partition_sizes) == 8 and max(partition_sizes) < 1.5 * len(ranked_rows) / 8
    )


def test_connected_components_converge_quickly_on_chains_and_stars_with_single_edge_batches(
    spark, nothing_is_small, monkeypatch
):
    edges = [
        *((n, n + 1) for n in range(1000)),
        *((-1, -n) for n in range(2, 1000)),
        (5000, 5001),
        (7000, 7000),
        (1, None),
    ]
    iterations = []
    original_new_names = components._new_names
    monkeypatch.setattr(
        components,
        "_new_names",
        lambda *args: iterations.append(1) or original_new_names(*args),
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        components_df = components.connected_components(
            create_small_df(spark, edges * 2, "left LONG, right LONG")
        )
    summary_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), count("*"))
        .drop("component")
    )
    assert_same_rows(summary_df, [(0, 1000, 1001), (-999, -1, 999), (5000, 5001, 2)])
    assert len(iterations) < 25
