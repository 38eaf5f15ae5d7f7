"""Tests that the support vector solver does not build normal equations unnecessarily."""

import math
from types import SimpleNamespace

import numpy as np
import pytest

from hearthmark.models import support_vector
from hearthmark.models.shards import Shard
from hearthmark.models.support_vector import KERNELS, SupportVectorRegressor
from tests.samples import make_nonlinear_dataset

FEATURE_COLUMNS = ["a", "b", "c"]


@pytest.fixture
def one_shard() -> SimpleNamespace:
    """Return an in-process, single-shard stub of ``Shards`` with the first 100 rows held out."""
    dataset = make_nonlinear_dataset(500)
    shard = Shard(
        0,
        dataset[FEATURE_COLUMNS].to_numpy(np.float32),
        dataset.label.to_numpy(),
        np.arange(500) // 100,
        np.arange(500),
    )
    return SimpleNamespace(
        features=FEATURE_COLUMNS,
        fits=1,
        train_rows=[400],
        held_out_rows=[100],
        shipped=lambda function: function,
        exchange=lambda _, map_fn, merge_fn, finalize_fn: {
            key: finalize_fn(key, sums) for key, sums in map_fn(shard)
        },
    )


@pytest.fixture
def built(monkeypatch) -> list[int]:
    """Spy on ``_scaled_rows`` and return a list that gains an entry each time normal equations are built."""
    calls = []
    original_scaled_rows = support_vector._scaled_rows
    monkeypatch.setattr(
        support_vector,
        "_scaled_rows",
        lambda *args: calls.append(1) or original_scaled_rows(*args),
    )
    return calls


def test_fits_with_same_initial_coefficients_share_normal_equations(one_shard, built):
    regressor = SupportVectorRegressor(max_passes=1)
    c_values = [0.01, 1, 100]
    batched_solutions = regressor.solve(one_shard, c_values)
    assert len(built) == 1
    for c, solution in zip(c_values, batched_solutions, strict=True):
        assert (
            solution.coefficients.tolist()
            == regressor.solve(one_shard, [c])[0].coefficients.tolist()
        )


@pytest.mark.parametrize("kernel", KERNELS)
def test_final_pass_skips_normal_equations_without_changing_solutions(
    one_shard, built, monkeypatch, kernel
):
    def solve_and_count_builds() -> tuple[list[tuple], int]:
        built.clear()
        solutions = SupportVectorRegressor(kernel=kernel, frequencies=20).solve(
            one_shard, [1e-4, 0.1, 1, 1e5]
        )
        return [
            (solution.coefficients.tolist(), solution.cost, solution.held_out_error)
            for solution in solutions
        ], len(built)

    def next_coefficients_without_bound(*args) -> tuple:
        coefficients, _, *errors = original_next_coefficients(*args)
        return coefficients, math.inf, *errors

    (optimized_solutions, optimized_builds), original_next_coefficients = (
        solve_and_count_builds(),
        support_vector._next_coefficients,
    )
    monkeypatch.setattr(
        support_vector, "_next_coefficients", next_coefficients_without_bound
    )
    baseline_solutions, baseline_builds = solve_and_count_builds()
    assert (
        optimized_solutions == baseline_solutions and optimized_builds < baseline_builds
    )
