"""Tests for tree building, gradient boosting and the isolation forest."""

import math
import random

import numpy as np
import pytest
from pyspark import TaskContext

from hearthmark.models import boosting, shards
from hearthmark.models.boosting import BoostedTrees, run_boosting, find_early_stop
from hearthmark.models.isolation import IsolationForest, expected_path_length
from hearthmark.plans import preparation, regression
from hearthmark.schemas import FEATURES
from tests.samples import make_nonlinear_dataset
from tests.support import relative_absolute_error, get_published_version, to_sorted_rows

FEATURE_COLUMNS = ["a", "b", "c"]


@pytest.mark.parametrize("count", [2, 40])
def test_splitting_large_nodes_without_shuffle_yields_same_trees(
    spark, monkeypatch, count
):
    dataset = make_nonlinear_dataset(900)
    train_df = spark.createDataFrame(dataset)
    x = dataset[FEATURE_COLUMNS].to_numpy(np.float32)
    booster = BoostedTrees(
        depth=4, row_share=0.7, column_share=0.7, temperature=0.8, min_gain=1, rounds=2
    )
    expected = booster.fit(train_df, FEATURE_COLUMNS).forest.total(x)
    original_exchange = shards.Shards.exchange
    shuffle_calls = []
    monkeypatch.setattr(shards, "shard_count", lambda _: count)
    monkeypatch.setattr(boosting, "LEAST_ROWS_PER_COLLECTED_NODE", 1)
    monkeypatch.setattr(
        shards.Shards,
        "exchange",
        lambda *args: shuffle_calls.append(1) or original_exchange(*args),
    )
    assert (
        booster.fit(train_df, FEATURE_COLUMNS).forest.total(x).tolist()
        == expected.tolist()
        and len(shuffle_calls) == 1
    )


def test_fold_errors_are_unchanged_when_only_upper_levels_are_collected(
    spark, monkeypatch
):
    booster = BoostedTrees(depth=4, rounds=3)
    with shards.Shards(
        spark.createDataFrame(make_nonlinear_dataset(1000)), FEATURE_COLUMNS
    ) as sharded_data:
        (shuffled_run,) = run_boosting([booster], sharded_data)
        monkeypatch.setattr(boosting, "LEAST_ROWS_PER_COLLECTED_NODE", 300)
        (collected_run,) = run_boosting([booster], sharded_data)
    np.testing.assert_allclose(
        collected_run.squared_errors, shuffled_run.squared_errors, rtol=1e-12
    )


def test_boosting_finds_rare_segment_absent_from_most_shards(spark):
    dataset = make_nonlinear_dataset(60_000).assign(c=0.0, label=12.0)
    dataset.loc[:2, ["c", "label"]] = 1.0, 15.0
    train_df = spark.createDataFrame(dataset)
    model = BoostedTrees(
        depth=1, learning_rate=1, squared_penalty=0, min_leaf_weight=3, rounds=1
    ).fit(train_df, FEATURE_COLUMNS)
    assert model.predict(train_df).where("abs(label - prediction) > 1e-6").isEmpty()


def test_fit_raises_when_model_exceeds_size_limit(spark, monkeypatch):
    monkeypatch.setattr(boosting, "MAX_MODEL_ENTRIES", 20)
    with pytest.raises(ValueError, match="outgrown"):
        BoostedTrees(depth=3).fit(
            spark.createDataFrame(make_nonlinear_dataset(300)), FEATURE_COLUMNS
        )


def test_early_stopping_patience_counts_from_first_minimum():
    assert find_early_stop([3, 2, 2, 2, 1], patience=2) == (2, 4)
    assert find_early_stop([3, 2, 4, 1, 5], patience=2) == (4, 5)


def test_leaf_values_are_computed_from_all_rows(spark):
    dataset = make_nonlinear_dataset(3000)
    model = BoostedTrees(depth=3, learning_rate=1, squared_penalty=0, rounds=1).fit(
        spark.createDataFrame(dataset), FEATURE_COLUMNS
    )
    leaves = (
        model.predict(spark.createDataFrame(dataset))
        .groupBy("prediction")
        .avg("label")
        .collect()
    )
    assert len(leaves) == 8 and all(
        value == pytest.approx(mean) for value, mean in leaves
    )


def test_refit_reproduces_early_stopped_model_regardless_of_partitioning(spark):
    train_df, validation_df = (
        spark.createDataFrame(make_nonlinear_dataset(1500, seed, noise=0.3))
        for seed in (1, 2)
    )
    booster = BoostedTrees(depth=4, row_share=0.8, column_share=0.7, temperature=0.5)
    run = booster.stop_early_on(train_df, validation_df, FEATURE_COLUMNS)
    assert (
        len(run.squared_errors) == run.rounds + 10
        and run.squared_errors.argmin() == run.rounds - 1
    )

    refit_model = booster.with_rounds(run.rounds).fit(
        train_df.repartition(7), FEATURE_COLUMNS
    )
    mse = (
        refit_model.predict(validation_df)
        .selectExpr("avg(pow(label - prediction, 2))")
        .first()[0]
    )
    assert len(refit_model.forest.roots) == run.rounds and mse == pytest.approx(
        run.squared_errors.min(), rel=1e-9
    )
    assert mse < 1.35 * 0.3**2


def test_trials_sharing_shards_are_independent(spark):
    boosters = [BoostedTrees(depth, learning_rate=1, rounds=10) for depth in (2, 4)]
    with shards.Shards(
        spark.createDataFrame(make_nonlinear_dataset(600)), FEATURE_COLUMNS
    ) as sharded_data:
        sequential_runs = [
            run_boosting([booster], sharded_data)[0] for booster in boosters
        ]
        batched_runs = run_boosting(boosters, sharded_data, keep_models=False)
    assert [run.squared_errors.tolist() for run in batched_runs] == [
        run.squared_errors.tolist() for run in sequential_runs
    ]
    assert [len(run.models) for run in (*sequential_runs, *batched_runs)] == [
        5,
        5,
        0,
        0,
    ]


def test_boosting_recovers_from_lost_blocks_and_task_failures(spark, monkeypatch):
    train_df = spark.createDataFrame(make_nonlinear_dataset(600))
    booster = BoostedTrees(depth=3, learning_rate=1, rounds=20)
    baseline_model = booster.fit(train_df, FEATURE_COLUMNS)
    original_exchange = shards.Shards.exchange

    def exchange_with_faults(self, keys, map_fn, *args):
        def fail_first_attempt(shard):
            if (
                TaskContext.get().attemptNumber() == 0
                and shard.number == 0
                and TaskContext.get().stageId() % 3 == 0
            ):
                raise OSError("made-up failure")
            return map_fn(shard)

        results = original_exchange(self, keys, fail_first_attempt, *args)
        self._blocks.unpersist(blocking=True)
        return results

    monkeypatch.setattr(shards, "UPDATES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(shards.Shards, "exchange", exchange_with_faults)
    assert (
        booster.fit(train_df, FEATURE_COLUMNS).forest.to_nodes()
        == baseline_model.forest.to_nodes()
    )


def test_early_stopping_job_keeps_best_round(spark, data_dir, out_dir):
    predictions_df = regression.boosted_early_stopping(spark, data_dir, out_dir)
    version = get_published_version(spark, out_dir)
    errors_by_round = dict(version.read("errors").collect())
    best_round = min(errors_by_round, key=errors_by_round.get)
    assert (
        to_sorted_rows(predictions_df.select("rounds").distinct()) == [(best_round,)]
        and len(errors_by_round) == best_round + 10
    )
    assert version.read("nodes").select("tree").distinct().count() == best_round
    assert relative_absolute_error(predictions_df) < 0.42


def reference_path_lengths(
    sample: np.ndarray, x: np.ndarray, rng: random.Random, depth: int = 0
) -> np.ndarray:
    """Return the path length of each row of ``x`` in one isolation tree built on the fly from ``sample``."""
    splittable_features = [
        f
        for f in range(x.shape[1])
        if len(sample) and sample[:, f].min() < sample[:, f].max()
    ]
    if depth == 8 or not splittable_features:
        return np.full(len(x), depth + expected_path_length(len(sample)))
    feature = rng.choice(splittable_features)
    lengths = np.zeros(len(x))
    threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
    for compare in (np.less, np.greater_equal):
        mask = compare(x[:, feature], threshold)
        lengths[mask] = reference_path_lengths(
            sample[compare(sample[:, feature], threshold)], x[mask], rng, depth + 1
        )
    return lengths


def test_outlier_scores_match_reference_isolation_forest(
    spark, data_dir, scaled, out_dir
):
    train = scaled[scaled.split == "train"]
    rng = random.Random(9)
    x = train[list(FEATURES)].to_numpy()
    mean_lengths = np.mean(
        [
            reference_path_lengths(x[rng.sample(range(len(x)), 256)], x, rng)
            for _ in range(200)
        ],
        axis=0,
    )
    expected = 2 ** (-mean_lengths / 10.2448)

    result = (
        preparation.isolation_outlier_scores(spark, data_dir, out_dir)
        .toPandas()
        .sort_values("row_id")
    )
    assert (
        list(result.row_id) == list(train.row_id)
        and (result.is_outlier == (result.score > 0.5)).all()
    )
    assert (
        np.abs(result.score - expected).mean() < 0.015
        and np.corrcoef(result.score, expected)[0, 1] > 0.93
    )
    inliers = get_published_version(spark, out_dir).read("train").toPandas()
    assert (
        sorted(inliers.row_id) == list(result.row_id[~result.is_outlier])
        and inliers.label.notna().all()
    )


@pytest.mark.parametrize("count", [1, 2, 700])
def test_identical_rows_are_not_outliers(spark, count):
    df = spark.range(count).selectExpr("id AS row_id", "1.0D AS a")
    assert to_sorted_rows(
        df.select(IsolationForest.fit(df, ["a"]).score()).distinct()
    ) == [(0.5,)]


def test_injected_outliers_score_highest_when_input_exceeds_sample_pool(spark):
    dataset = make_nonlinear_dataset(5000)
    dataset.loc[:4, FEATURE_COLUMNS] += 9
    df = spark.createDataFrame(dataset)
    model = IsolationForest.fit(df, FEATURE_COLUMNS, trees=50, rows_per_tree=64)
    top_rows = (
        df.select("row_id", model.score().alias("score"))
        .orderBy("score", ascending=False)
        .take(10)
    )
    assert len(model.forest.roots) == 50 and {row.row_id for row in top_rows} >= set(
        dataset.row_id[:5]
    )
