"""Tests that random forest resource optimisations do not change the fitted trees."""

import threading

from hearthmark.models import trees
from hearthmark.models.trees import RandomForest
from tests.samples import make_nonlinear_dataset

FEATURE_COLUMNS = ["a", "b", "c"]


def collect_predictions(model, df) -> list[float]:
    return model.predict(df).orderBy("row_id").toPandas().prediction.tolist()


def test_node_id_caching_depends_on_memory_and_preserves_predictions(
    spark, monkeypatch
):
    train = spark.createDataFrame(make_nonlinear_dataset(600))
    forest = RandomForest(trees=8, depth=5)
    cached_model = forest.fit(train, FEATURE_COLUMNS)
    monkeypatch.setattr(trees, "CACHED_BYTES_PER_DRAW", 10**9)
    uncached_model = forest.fit(train, FEATURE_COLUMNS)
    assert [
        model.pipeline.stages[-1].getCacheNodeIds()
        for model in (cached_model, uncached_model)
    ] == [True, False]
    assert collect_predictions(cached_model, train) == collect_predictions(
        uncached_model, train
    )


def test_node_id_caching_stays_enabled_up_to_cache_overflow_limit(spark, monkeypatch):
    train = spark.createDataFrame(make_nonlinear_dataset(600))
    forest = RandomForest(trees=8, depth=5)
    models = []
    for overflow_factor in (6, 10):
        free_bytes = 600 * forest.trees * trees.CACHED_BYTES_PER_DRAW // overflow_factor
        monkeypatch.setattr(
            trees, "_free_cache_bytes", lambda _, free_bytes=free_bytes: free_bytes
        )
        models.append(forest.fit(train, FEATURE_COLUMNS))
    assert [model.pipeline.stages[-1].getCacheNodeIds() for model in models] == [
        True,
        False,
    ]
    assert collect_predictions(models[0], train) == collect_predictions(
        models[1], train
    )


def test_large_folds_are_fitted_sequentially_with_same_predictions(spark, monkeypatch):
    folds_df = spark.createDataFrame(make_nonlinear_dataset(300))
    forest = RandomForest(trees=3, depth=2)
    parallel_models = forest.fit_folds(folds_df, FEATURE_COLUMNS)
    fit_trees = trees._fit_trees
    thread_ids = set()
    monkeypatch.setattr(trees, "MOST_ROWS_SIDE_BY_SIDE", 299)
    monkeypatch.setattr(
        trees,
        "_fit_trees",
        lambda *args: thread_ids.add(threading.get_ident()) or fit_trees(*args),
    )
    sequential_models = forest.fit_folds(folds_df, FEATURE_COLUMNS)
    assert thread_ids == {threading.get_ident()}
    assert [collect_predictions(model, folds_df) for model in sequential_models] == [
        collect_predictions(model, folds_df) for model in parallel_models
    ]
