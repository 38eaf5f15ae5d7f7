"""Tests that per-pass overhead stays low for iterative models, which make thousands of passes over the data."""

import tracemalloc

import numpy as np
import pytest
from pyspark import cloudpickle

from hearthmark.models import boosting, network
from hearthmark.models.boosting import BoostedTrees
from hearthmark.models.network import DenseNetwork
from hearthmark.models.shards import Shards
from hearthmark.models.support_vector import SupportVectorRegressor
from tests.samples import make_nonlinear_dataset

FEATURE_COLUMNS = ["a", "b", "c"]


@pytest.fixture
def sent_bytes(monkeypatch) -> list[int]:
    """Record the serialized size, in bytes, of the closure that each pass sends to its tasks."""
    sizes = []

    def record_closure_size(method):
        def wrapper(self, *args):
            sizes.append(len(cloudpickle.dumps(next(filter(callable, args)))))
            return method(self, *args)

        return wrapper

    for name in ("total", "gather", "exchange"):
        monkeypatch.setattr(Shards, name, record_closure_size(getattr(Shards, name)))
    return sizes


@pytest.mark.parametrize("least_rows", [1, 10_000])
def test_boosting_step_closure_excludes_model_code(
    spark, monkeypatch, sent_bytes, least_rows
):
    monkeypatch.setattr(boosting, "LEAST_ROWS_PER_COLLECTED_NODE", least_rows)
    BoostedTrees(depth=2, rounds=2).fit(
        spark.createDataFrame(make_nonlinear_dataset(200)), FEATURE_COLUMNS
    )
    assert max(sent_bytes[1:]) < 4000


def test_shard_lineage_is_truncated_after_first_pass(spark):
    with Shards(
        spark.createDataFrame(make_nonlinear_dataset(50)), FEATURE_COLUMNS
    ) as shards:
        assert shards.total(lambda shard: [np.array(len(shard.y))]) == [50]
        assert b"Shuffled" not in shards._blocks.toDebugString()


def test_network_epoch_closure_excludes_model_code(spark, sent_bytes):
    DenseNetwork(hidden=(2,), max_epochs=2).fit(
        spark.createDataFrame(make_nonlinear_dataset(200)), FEATURE_COLUMNS
    )
    assert max(sent_bytes) < 4000


@pytest.mark.parametrize("rows", [0, 1, 40, 64])
def test_batched_activations_match_reference_exactly(rows):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(rows, 3))
    layer = rng.normal(size=(4, 5))
    np.testing.assert_array_equal(
        network._activations(x, [layer])[1],
        np.maximum(x.dot(layer[:-1]) + layer[-1], 0),
    )


@pytest.mark.parametrize("kernel", ["poly", "rbf"])
def test_kernel_feature_map_avoids_copies_and_is_batch_invariant(kernel):
    x = np.random.default_rng(0).normal(size=(4000, 10))
    feature_map = SupportVectorRegressor(1, kernel).feature_map(10)
    tracemalloc.start()
    features = feature_map(x)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 1.3 * features.nbytes
    np.testing.assert_array_equal(features[-300:], feature_map(x[-300:]))


def test_svr_pass_closure_excludes_model_code(spark, sent_bytes):
    SupportVectorRegressor(max_passes=2).fit(
        spark.createDataFrame(make_nonlinear_dataset(200)), FEATURE_COLUMNS
    )
    assert max(sent_bytes) < 4000
