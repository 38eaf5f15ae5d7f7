"""Tests common to all regressors: accuracy, label leakage, tiny inputs and save/load round trips."""

import tracemalloc

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, spark_partition_id, when

from hearthmark.models import network, shards
from hearthmark.models.boosting import BoostedTrees
from hearthmark.models.linear import LinearRegressor
from hearthmark.models.neighbours import NeighbourRegressor
from hearthmark.models.network import DenseNetwork, loss_gradient
from hearthmark.models.support_vector import SupportVectorRegressor
from hearthmark.models.trees import DecisionTree, RandomForest
from hearthmark.plans import regression
from hearthmark.sources.versions import VersionedFolder
from tests.samples import make_nonlinear_dataset
from tests.support import (
    assert_same_rows,
    relative_absolute_error,
    to_sorted_rows,
    read_input_table,
)

FEATURE_COLUMNS = ["a", "b", "c"]
REGRESSORS = {
    "linear": (LinearRegressor(), 0.85),
    "support_vector": (SupportVectorRegressor(), 0.85),
    "poly": (SupportVectorRegressor(kernel="poly", tolerance=1e-3), 0.95),
    "rbf": (SupportVectorRegressor(kernel="rbf", tolerance=1e-3), 0.25),
    "tree": (DecisionTree(), 0.35),
    "forest": (RandomForest(trees=10), 0.3),
    "boosted": (BoostedTrees(rounds=40), 0.25),
    "network": (DenseNetwork(max_epochs=100), 0.25),
    "neighbours": (NeighbourRegressor(5, "distance"), 0.3),
}


@pytest.mark.parametrize("name", REGRESSORS)
def test_model_meets_error_threshold_and_reloads(spark, out_dir, name):
    regressor, max_relative_error = REGRESSORS[name]
    train_df = spark.createDataFrame(make_nonlinear_dataset(2000))
    test_df = spark.createDataFrame(make_nonlinear_dataset(500, seed=2))
    model = regressor.fit(train_df, FEATURE_COLUMNS)
    with VersionedFolder(spark, out_dir).new_version() as version:
        model.save(version)
    assert relative_absolute_error(model.predict(test_df)) < max_relative_error
    assert to_sorted_rows(
        type(model).load(version).predict(test_df.repartition(3))
    ) == to_sorted_rows(model.predict(test_df))


@pytest.mark.parametrize("name", ["linear", "support_vector", "boosted", "network"])
def test_cross_predict_does_not_leak_held_out_labels(spark, name):
    df = spark.createDataFrame(make_nonlinear_dataset(300))
    corrupted_df = df.withColumn(
        "label", when(col("fold") == 2, 99.0).otherwise(col("label"))
    )
    results = (
        REGRESSORS[name][0].cross_predict(input_df, FEATURE_COLUMNS).filter("fold = 2")
        for input_df in (df, corrupted_df)
    )
    assert_same_rows(*(result.select("row_id", "prediction") for result in results))


@pytest.mark.parametrize(
    "name",
    ["linear", "support_vector", "tree", "forest", "boosted", "network", "neighbours"],
)
def test_regressor_handles_single_row_and_empty_input(spark, name):
    regressor = REGRESSORS[name][0]
    df = spark.createDataFrame(make_nonlinear_dataset(1))
    row = regressor.fit(df, FEATURE_COLUMNS).predict(df).first()
    assert row.prediction == pytest.approx(
        row.label, abs=0.101 if name == "support_vector" else 1e-9
    )
    assert regressor.fit(df.limit(0), FEATURE_COLUMNS).predict(df.limit(0)).count() == 0


def test_shard_weights_are_averaged_every_epoch_regardless_of_patience(spark):
    train_df = spark.createDataFrame(make_nonlinear_dataset(600))
    validation_df = spark.createDataFrame(make_nonlinear_dataset(100, seed=2))
    low_patience_run, high_patience_run = (
        DenseNetwork(max_epochs=4, patience=n).stop_early_on(
            train_df, validation_df, FEATURE_COLUMNS
        )
        for n in (1, 10)
    )
    assert len(low_patience_run.history) == 5
    np.testing.assert_allclose(
        high_patience_run.history, low_patience_run.history, rtol=1e-9
    )
    np.testing.assert_allclose(
        high_patience_run.model.weights, low_patience_run.model.weights, rtol=1e-9
    )


def test_shards_are_coalesced_to_one_task_per_core_and_keep_their_rows(
    spark, monkeypatch
):
    num_cores = spark.sparkContext.defaultParallelism
    df = spark.createDataFrame(make_nonlinear_dataset(60))
    monkeypatch.setattr(shards, "shard_count", lambda _: 4 * num_cores)
    with shards.Shards(df, FEATURE_COLUMNS) as sharded_data:
        actual = sharded_data.total(
            lambda shard: [
                [(shard.number, y) for y in shard.y],
                [TaskContext.get().partitionId()],
            ]
        )
    expected = (
        shards.repartition_by_id(df, 4 * num_cores)
        .select(spark_partition_id(), "label")
        .collect()
    )
    assert sorted(actual[0], key=lambda pair: pair[0]) == list(map(tuple, expected))
    assert sorted(actual[1]) == sorted([*range(num_cores)] * 4)


def test_chunked_forward_pass_uses_less_memory_than_full_activations():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(50_000, 3))
    layers = [rng.normal(size=shape) for shape in ((4, 100), (101, 1))]
    tracemalloc.start()
    output = network._forward_in_chunks(x, layers)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    hidden = np.maximum(x @ layers[0][:-1] + layers[0][-1], 0)
    np.testing.assert_allclose(
        output, hidden @ layers[1][:-1, 0] + layers[1][-1], atol=1e-10
    )
    assert peak_bytes < hidden.nbytes / 10


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(30, 3))
    y = rng.normal(size=30)
    dropout_mask = rng.integers(0, 2, (30, 5)) * 2.0
    layers = [rng.normal(size=shape) for shape in ((4, 4), (5, 5), (6, 1))]

    def compute_loss() -> float:
        hidden = x
        for layer in layers[:-1]:
            hidden = np.maximum(hidden @ layer[:-1] + layer[-1], 0)
        return (
            np.square(
                (hidden * dropout_mask) @ layers[-1][:-1, 0] + layers[-1][-1] - y
            ).mean()
            / 2
        )

    numerical_gradient, base_loss = [], compute_loss()
    for layer in layers:
        for index in np.ndindex(layer.shape):
            layer[index] += 1e-7
            numerical_gradient.append((compute_loss() - base_loss) / 1e-7)
            layer[index] -= 1e-7
    np.testing.assert_allclose(
        loss_gradient(x, y, layers, dropout_mask), numerical_gradient, atol=1e-4
    )


@pytest.mark.parametrize(
    "job",
    [
        regression.random_forest_regression,
        regression.perceptron_regression,
        regression.kernel_support_vector_regression,
    ],
)
def test_regression_jobs_outperform_mean_baseline(spark, data_dir, scaled, job):
    predictions_df = job(spark, data_dir)
    assert sorted(row.row_id for row in predictions_df.collect()) == list(
        scaled.row_id[scaled.split == "test"]
    )
    assert relative_absolute_error(predictions_df) < 0.55


def test_decision_tree_job_reports_leaves_and_ignores_test_prices(
    spark, data_dir, tables
):
    predictions_df = regression.decision_tree_regression(spark, data_dir)
    assert relative_absolute_error(predictions_df) < 0.55
    assert (
        predictions_df.select("leaf").distinct().count()
        == predictions_df.select("leaf", "prediction").distinct().count()
    )

    test_ids = {row.row_id for row in predictions_df.collect()}
    home_ids = {
        row.row_id for row in regression.load_split_homes(spark, data_dir).collect()
    }
    rows = [
        row
        for row in read_input_table(data_dir, "listings")
        if row["row_id"] in home_ids
    ]
    tables.add(
        "listings",
        [
            {**row, "price": 1.0} if row["row_id"] in test_ids else row
            for row in reversed(rows)
        ],
    )
    assert_same_rows(
        regression.decision_tree_regression(spark, tables.path).drop("label"),
        predictions_df.drop("label"),
    )
