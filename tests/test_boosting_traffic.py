"""Tests for how much data a boosting step collects and shuffles."""

import numpy as np

from hearthmark.models import boosting
from hearthmark.models.boosting import BoostedTrees, run_boosting
from hearthmark.models.shards import Shards
from tests.samples import make_nonlinear_dataset

FEATURE_COLUMNS = ["a", "b", "c"]


def test_collects_only_bins_used_by_features(spark, monkeypatch):
    train_pdf = make_nonlinear_dataset(600).round(dict.fromkeys(FEATURE_COLUMNS, 0))
    booster = BoostedTrees(depth=2, rounds=2)
    train_df = spark.createDataFrame(train_pdf)
    original_gather = Shards.gather
    collected_sizes = []
    expected = booster.fit(train_df, FEATURE_COLUMNS).forest

    def counting_gather(*args):
        sums = original_gather(*args)
        collected_sizes.append(sum(map(np.size, sums.values())))
        return sums

    monkeypatch.setattr(boosting, "LEAST_ROWS_PER_COLLECTED_NODE", 1)
    monkeypatch.setattr(Shards, "gather", counting_gather)
    assert (
        booster.fit(train_df, FEATURE_COLUMNS).forest.to_nodes() == expected.to_nodes()
    )
    assert max(collected_sizes) == 2 + 2 * train_pdf[FEATURE_COLUMNS].nunique().sum()


def record_shuffle_topic_counts(monkeypatch) -> list[int]:
    """Patch ``Shards.exchange`` to record each call's topic count. The first exchange of a run computes the bins."""
    original_exchange = Shards.exchange
    topic_counts = []
    monkeypatch.setattr(
        Shards,
        "exchange",
        lambda *args: topic_counts.append(args[1]) or original_exchange(*args),
    )
    return topic_counts


def test_deep_trial_does_not_force_shuffle_for_shallow_trials(spark, monkeypatch):
    train_pdf = make_nonlinear_dataset(900)
    boosters = [BoostedTrees(8, temperature=0.7, rounds=1), BoostedTrees(1, rounds=8)]
    features = train_pdf[FEATURE_COLUMNS].to_numpy(np.float32)
    original_step = boosting._step_by_exchange
    shuffled_fits = []
    with Shards.for_one_fit(
        spark.createDataFrame(train_pdf), FEATURE_COLUMNS
    ) as shards:
        expected = run_boosting(boosters, shards, stop_early=False)
        monkeypatch.setattr(boosting, "LEAST_ROWS_PER_COLLECTED_NODE", 300)
        monkeypatch.setattr(boosting, "ROWS_SHUFFLED_PER_JOB", 500)
        monkeypatch.setattr(
            boosting,
            "_step_by_exchange",
            lambda *args: shuffled_fits.extend(args[2]) or original_step(*args),
        )
        actual = run_boosting(boosters, shards, stop_early=False)
    assert {fit.trial for fit in shuffled_fits} == {0}
    for actual_trial, expected_trial in zip(actual, expected, strict=True):
        assert (
            actual_trial.models[0].forest.total(features).tolist()
            == expected_trial.models[0].forest.total(features).tolist()
        )


def test_skips_shuffle_when_only_last_tree_level_remains(spark, monkeypatch):
    train_df = spark.createDataFrame(make_nonlinear_dataset(900))
    booster = BoostedTrees(depth=3, rounds=2)
    expected = booster.fit(train_df, FEATURE_COLUMNS).forest
    topic_counts = record_shuffle_topic_counts(monkeypatch)
    monkeypatch.setattr(boosting, "LEAST_ROWS_PER_COLLECTED_NODE", 400)
    assert booster.fit(
        train_df, FEATURE_COLUMNS
    ).forest.to_nodes() == expected.to_nodes() and topic_counts == [
        len(FEATURE_COLUMNS)
    ]
