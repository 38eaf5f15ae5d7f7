"""Support-vector regression with epsilon-insensitive loss: zero for errors up to ``epsilon``, linear beyond it.

The primal cost is minimised by iteratively reweighted least squares (IRLS). Each pass replaces every row's loss with a
quadratic upper bound that is tight at the current fit, so the cost never increases. The shards' normal equations are
summed and solved on the executors, one task per fit, and only coefficients are collected. Kernels use explicit feature
maps, which avoids building the pairwise kernel matrix.
"""

import logging
import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations_with_replacement
from operator import imul
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from hearthmark.functions.batches import map_matrix_batches
from hearthmark.models.base import Model, Regressor
from hearthmark.models.linear import LinearModel
from hearthmark.models.shards import Shard, Shards
from hearthmark.schemas import SEED
from hearthmark.sources.tables import create_small_df
from hearthmark.sources.versions import Version

logger = logging.getLogger(__name__)

KERNELS = ("linear", "poly", "rbf")
POLYNOMIAL_DEGREE = 3

ROWS_PER_STEP = 8192

# Small enough for a block's features to stay in the CPU cache while they are computed.
CACHE_BLOCK_ROWS = 128

# Lower bound on a row's distance from the edge of the epsilon tube, which keeps its IRLS weight finite.
MIN_MARGIN = 1e-8


class FeatureMap(NamedTuple):
    """An explicit feature map whose dot product is a kernel, with gamma = 1 / num_inputs to suit standardised data.

    The 'poly' map, for (gamma * x.y + offset)^3, is exact. The 'rbf' map uses random Fourier features (Rahimi and
    Recht, 2007), with one column of ``frequencies`` per cosine/sine pair.
    """

    kernel: str
    offset: float
    input_limit: float
    frequencies: np.ndarray

    def __call__(self, x: np.ndarray) -> np.ndarray:
        features = np.empty((len(x), self.size(x.shape[1])))
        self.fill(features, x)
        return features

    def size(self, num_inputs: int) -> int:
        """Return the number of output features for ``num_inputs`` input columns."""
        if self.kernel == "poly":
            return math.comb(num_inputs + POLYNOMIAL_DEGREE, POLYNOMIAL_DEGREE)
        return 2 * self.frequencies.shape[1] if self.kernel == "rbf" else num_inputs

    def fill(self, features: np.ndarray, x: np.ndarray) -> None:
        """Write the mapped features of ``x`` into ``features`` in place."""
        x, num_inputs = x.astype(np.float64), x.shape[1]
        blocks = [
            slice(start, start + CACHE_BLOCK_ROWS)
            for start in range(0, len(x), CACHE_BLOCK_ROWS)
        ]
        if self.kernel == "poly":
            x = x.clip(-self.input_limit, self.input_limit) / math.sqrt(num_inputs)
            inputs = np.vstack([x.T, np.full(len(x), math.sqrt(self.offset))])
            terms = list(
                combinations_with_replacement(range(num_inputs + 1), POLYNOMIAL_DEGREE)
            )
            divisors = [
                math.prod(map(math.factorial, Counter(term).values())) for term in terms
            ]
            factors = np.array(terms).T
            scales = np.sqrt(math.factorial(POLYNOMIAL_DEGREE) / np.array(divisors))
            for block in blocks:
                products = reduce(
                    imul, (inputs[:, block].take(factor, axis=0) for factor in factors)
                )
                np.multiply(products.T, scales, out=features[block])
        elif self.kernel == "rbf":
            num_freqs = self.frequencies.shape[1]
            for block in blocks:
                angles = np.einsum("rf,fk->rk", x[block], self.frequencies)
                np.divide(
                    np.cos(angles),
                    math.sqrt(num_freqs),
                    out=features[block, :num_freqs],
                )
                np.divide(
                    np.sin(angles),
                    math.sqrt(num_freqs),
                    out=features[block, num_freqs:],
                )
        else:
            features[:] = x


@dataclass(frozen=True)
class KernelModel(Model):
    """A linear model over the output of ``feature_map``."""

    features: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float
    feature_map: FeatureMap

    SCHEMA = f"{LinearModel.SCHEMA}, kernel STRING, offset DOUBLE, input_limit DOUBLE, frequencies ARRAY<ARRAY<DOUBLE>>"

    def predict(self, rows: DataFrame) -> DataFrame:
        weights = np.array(self.weights)
        feature_map = self.feature_map
        score = map_matrix_batches(
            lambda x: (feature_map(x) * weights).sum(axis=1), self.features
        )
        return rows.withColumn("prediction", self.intercept + score)

    def save(self, version: Version) -> None:
        row = (
            self.features,
            self.weights,
            self.intercept,
            *self.feature_map[:-1],
            self.feature_map[-1].tolist(),
        )
        version.write(model=create_small_df(version.spark, [row], self.SCHEMA))

    @classmethod
    def load(cls, version: Version) -> "KernelModel":
        row = version.read("model", cls.SCHEMA).first()
        feature_map = FeatureMap(
            row.kernel, row.offset, row.input_limit, np.array(row.frequencies)
        )
        return cls(tuple(row.features), tuple(row.weights), row.intercept, feature_map)


@dataclass
class Solution:
    """Solver state for one fit and one ``c``: the coefficients (intercept last), their cost and held-out error.

    ``final`` marks coefficients as converged before they are evaluated, when the last step was negligibly small.
    """

    c: float
    fit: int
    coefficients: np.ndarray
    cost: float = math.inf
    held_out_error: float = math.nan
    final: bool = False


def _scaled_rows(
    terms: np.ndarray, rows: np.ndarray, scales: np.ndarray, room: np.ndarray
) -> np.ndarray:
    """Multiply the selected ``rows`` of ``terms`` by their scales, writing to the start of the buffer ``room``."""
    for start in range(0, len(rows), CACHE_BLOCK_ROWS):
        indices = rows[start : start + CACHE_BLOCK_ROWS]
        span = terms[indices[0] : indices[-1] + 1]
        selected = span if len(span) == len(indices) else terms.take(indices, axis=0)
        np.multiply(
            selected,
            scales.take(indices)[:, None],
            out=room[start : start + len(indices)],
        )
    return room[: len(rows)]


def _next_coefficients(current: Sequence[tuple], index: int, sums: np.ndarray) -> tuple:
    """Solve the aggregated normal equations, if any, for the (c, coefficients) pair at ``current[index]``.

    Returns the new coefficients, an upper bound on the cost decrease, and the old ones' loss and held-out error.
    """
    c, coefficients = current[index]
    if len(sums) == 2:
        return coefficients, 0.0, *sums
    size = len(coefficients)
    gram = np.zeros((size, size))
    upper = np.triu_indices(size)
    gram[upper] = gram.T[upper] = sums[size + 2 :]
    lhs = np.diag([*[1.0] * (size - 1), 1e-12]) / c + gram
    rhs = sums[2 : size + 2]
    updated = np.linalg.solve(lhs, rhs)
    # The cost is convex, so its first-order approximation bounds the decrease.
    return updated, c * (rhs - lhs @ coefficients) @ (updated - coefficients), *sums[:2]


@dataclass(frozen=True)
class SupportVectorRegressor(Regressor):
    """Minimises half the squared L2 norm of the weights plus ``c`` times the total epsilon-insensitive loss.

    The RBF kernel is approximated to within about 1 / sqrt(2 * ``frequencies``). The polynomial kernel has an
    ``offset`` and clips inputs to ``input_limit`` standard deviations, as cubing a typo would give an extreme price.
    Fitting stops when the relative cost decrease of a pass is below ``tolerance``, or with a warning at ``max_passes``.
    """

    c: float = 1.0
    kernel: str = "linear"
    epsilon: float = 0.1
    tolerance: float = 2e-5
    max_passes: int = 300
    frequencies: int = 160
    offset: float = 1.0
    input_limit: float = 3.0

    def __post_init__(self) -> None:
        if self.kernel not in KERNELS:
            raise ValueError(f"Unknown kernel {self.kernel!r}; choose from {KERNELS}.")

    def feature_map(self, num_inputs: int) -> FeatureMap:
        """Build this kernel's feature map for ``num_inputs`` input columns."""
        shape = (num_inputs, self.frequencies if self.kernel == "rbf" else 0)
        frequencies = np.random.default_rng(SEED).normal(
            0, math.sqrt(2 / num_inputs), shape
        )
        return FeatureMap(self.kernel, self.offset, self.input_limit, frequencies)

    def fit(self, train: DataFrame, features: Sequence[str]) -> Model:
        with Shards.for_one_fit(train, features) as shards:
            return self._models(shards)[0]

    def fit_folds(self, folded_df: DataFrame, features: Sequence[str]) -> list[Model]:
        with Shards(folded_df, features) as shards:
            return self._models(shards)

    def solve(
        self,
        shards: Shards,
        c_values: Sequence[float],
        warm_starts: Sequence[Solution] = (),
    ) -> list[Solution]:
        """Solve for every value in ``c_values`` and every fit of ``shards`` in the same passes.

        Each is initialised from the solution in ``warm_starts`` with the same fit and the nearest ``c``, if any.
        """
        feature_map = self.feature_map(len(shards.features))
        num_features = feature_map.size(len(shards.features))

        def init_solution(c: float, fit: int) -> Solution:
            nearest = min(
                (s for s in warm_starts if s.fit == fit),
                key=lambda s: abs(math.log(s.c / c)),
                default=None,
            )
            return Solution(
                c, fit, nearest.coefficients if nearest else np.zeros(num_features + 1)
            )

        solutions = active = [
            init_solution(c, fit) for c in c_values for fit in range(shards.fits)
        ]
        shard_sums, solve_step = map(
            shards.shipped, (partial(self._shard_sums, feature_map), _next_coefficients)
        )
        for _ in range(self.max_passes):
            mapper = partial(
                shard_sums, [(s.fit, s.coefficients.tobytes(), s.final) for s in active]
            )
            improving = []
            finalize = partial(solve_step, [(s.c, s.coefficients) for s in active])
            results = shards.exchange(len(active), mapper, np.add, finalize)
            for index, solution in enumerate(active):
                coefficients, max_decrease, loss, val_sse = results[index]
                cost = (
                    np.square(solution.coefficients[:-1]).sum() / 2 + solution.c * loss
                )
                if cost < solution.cost * (1 - self.tolerance):
                    slack = solution.c * MIN_MARGIN * shards.train_rows[solution.fit]
                    solution.coefficients = coefficients
                    solution.final = bool(max_decrease + slack < self.tolerance * cost)
                    improving.append(solution)
                solution.cost, solution.held_out_error = cost, val_sse / max(
                    shards.held_out_rows[solution.fit], 1
                )
            if not (active := improving):
                break
        else:
            logger.warning(
                "%d support-vector fits have not converged in %d passes.",
                len(active),
                self.max_passes,
            )
        return solutions

    def _shard_sums(
        self, feature_map: FeatureMap, current: Sequence[tuple], shard: Shard
    ) -> Iterator[tuple]:
        """Compute the loss, held-out squared error and normal equations (upper triangle) for each entry of ``current``.

        The equations dominate the runtime, so they are skipped for final coefficients and shared between entries with
        the same fit and serialized coefficients, regardless of ``c``.
        """
        size = feature_map.size(shard.x.shape[1]) + 1
        upper = np.triu(np.ones((size, size), bool))
        sums = {
            (*key, final): np.zeros(2 if final else 2 + size + upper.sum())
            for *key, final in current
        }
        terms_buf, weighted_buf = np.ones((2, min(len(shard.y), ROWS_PER_STEP), size))
        for start in range(0, len(shard.y), ROWS_PER_STEP):
            x, y, fold = (
                column[start : start + ROWS_PER_STEP]
                for column in (shard.x, shard.y, shard.fold)
            )
            terms = terms_buf[: len(y)]
            feature_map.fill(terms[:, :-1], x)
            for (fit, coefficients, final), acc in sums.items():
                residual = y - terms @ np.frombuffer(coefficients)
                is_train = fold != fit
                acc[:2] += (
                    np.maximum(np.abs(residual) - self.epsilon, 0) @ is_train,
                    np.square(residual) @ ~is_train,
                )
                if final:
                    continue
                w_upper = is_train / np.maximum(
                    np.abs(residual - self.epsilon), MIN_MARGIN
                )
                w_lower = is_train / np.maximum(
                    np.abs(residual + self.epsilon), MIN_MARGIN
                )
                weighted = _scaled_rows(
                    terms,
                    np.flatnonzero(is_train),
                    np.sqrt((w_upper + w_lower) / 2),
                    weighted_buf,
                )
                rhs = (
                    (w_upper * (y - self.epsilon) + w_lower * (y + self.epsilon))
                    @ terms
                    / 2
                )
                acc[2:] += np.concatenate([rhs, (weighted.T @ weighted)[upper]])
        return enumerate(map(sums.get, current))

    def _models(self, shards: Shards) -> list[Model]:
        feature_map = self.feature_map(len(shards.features))

        def build_model(coefficients: list[float]) -> Model:
            params = (shards.features, tuple(coefficients[:-1]), coefficients[-1])
            return (
                LinearModel(*params)
                if self.kernel == "linear"
                else KernelModel(*params, feature_map)
            )

        return [
            build_model(solution.coefficients.tolist())
            for solution in self.solve(shards, [self.c])
        ]
