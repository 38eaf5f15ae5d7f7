"""Least squares and elastic net regression, solved from cross-product sums collected in one aggregation.

These sufficient statistics are additive across folds and also give the held-out error of any linear model, so a full
cross-validated search over penalties needs only a single scan of the data.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from hearthmark.functions.numbers import sql_double
from hearthmark.models.base import Model, Regressor
from hearthmark.schemas import NUM_FOLDS
from hearthmark.sources.tables import create_small_df
from hearthmark.sources.versions import Version

logger = logging.getLogger(__name__)

# Directions in the standardised feature space with less variance than this are numerical noise and get zero weight.
MIN_VARIANCE = 1e-11
DESCENT_TOLERANCE = 1e-12
MAX_DESCENT_SWEEPS = 10_000


@dataclass(frozen=True)
class LinearModel(Model):
    """A fitted linear model with an intercept and one weight per feature."""

    features: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float

    SCHEMA = "features ARRAY<STRING>, weights ARRAY<DOUBLE>, intercept DOUBLE"

    def expression(self) -> Column:
        """Return the prediction as a column expression."""
        terms = (
            f"`{name}` * {sql_double(weight)}"
            for name, weight in zip(self.features, self.weights)
        )
        return expr(" + ".join([sql_double(self.intercept), *terms]))

    def terms(self) -> list[tuple[str, float]]:
        """Return a (name, weight) pair for each feature, followed by the intercept."""
        return [*zip(self.features, self.weights), ("intercept", self.intercept)]

    def predict(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("prediction", self.expression())

    def save(self, version: Version) -> None:
        version.write(
            model=create_small_df(
                version.spark,
                [(self.features, self.weights, self.intercept)],
                self.SCHEMA,
            )
        )

    @classmethod
    def load(cls, version: Version) -> "LinearModel":
        row = version.read("model", cls.SCHEMA).first()
        return cls(tuple(row.features), tuple(row.weights), row.intercept)


@dataclass(frozen=True)
class Moments:
    """Sums of the pairwise products of the features, the constant 1 and the label over a set of rows."""

    features: tuple[str, ...]
    sums: np.ndarray

    @classmethod
    def of_folds(cls, folded_df: DataFrame, features: Sequence[str]) -> list["Moments"]:
        """Compute each fold's moments in one scan. Features should be standardised to avoid loss of precision."""
        terms = [*(f"`{name}`" for name in features), "1.0D", "label"]
        upper_indices = np.triu_indices(len(terms))
        sum_exprs = ", ".join(
            f"sum({terms[i]} * {terms[j]})" for i, j in zip(*upper_indices)
        )
        sums = np.zeros((NUM_FOLDS, len(terms), len(terms)))
        for fold, values in (
            folded_df.groupBy("fold").agg(expr(f"array({sum_exprs})")).collect()
        ):
            sums[fold][upper_indices] = sums[fold].T[upper_indices] = values
        return [cls(tuple(features), fold_sums) for fold_sums in sums]

    @classmethod
    def of(cls, rows: DataFrame, features: Sequence[str]) -> "Moments":
        """Compute the moments over all rows."""
        return cls.of_folds(rows.withColumn("fold", lit(0)), features)[0]

    @property
    def count(self) -> int:
        """The number of rows."""
        return round(self.sums[-2, -2])

    def only(self, features: Sequence[str]) -> "Moments":
        """Return the moments for a subset of the features."""
        indices = [*map(self.features.index, features), -2, -1]
        return Moments(tuple(features), self.sums[np.ix_(indices, indices)])

    def means_and_covariances(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the means and the population covariance matrix of all terms."""
        mean_products = self.sums / max(self.count, 1)
        return mean_products[-2], mean_products - np.outer(
            mean_products[-2], mean_products[-2]
        )

    def mean_squared_error(self, model: LinearModel) -> float:
        """Return the mean squared error of ``model`` on the summarised rows."""
        residual_coefs = np.array([*model.weights, model.intercept, -1.0])
        means, covariances = self.means_and_covariances()
        return (
            max(float(residual_coefs @ covariances @ residual_coefs), 0.0)
            + float(residual_coefs @ means) ** 2
        )

    def label_variance(self) -> float:
        """Return the population variance of the label."""
        variance = float(self.means_and_covariances()[1][-1, -1])
        return variance if variance > MIN_VARIANCE else 0.0


def leave_one_fold_out_moments(folds: Sequence[Moments]) -> list[Moments]:
    """Return, for each fold, the combined moments of all other folds."""
    return [
        Moments(fold.features, sum(other.sums for other in folds if other is not fold))
        for fold in folds
    ]


def _min_norm_solution(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the least-squares solution with the smallest L2 norm."""
    eigvals, eigvecs = np.linalg.eigh(gram)
    above_cutoff = eigvals > MIN_VARIANCE * eigvals.max(initial=1.0)
    return eigvecs[:, above_cutoff] @ (
        eigvecs[:, above_cutoff].T @ target / eigvals[above_cutoff]
    )


def _coordinate_descent(
    gram: np.ndarray, target: np.ndarray, l1_penalty: float
) -> np.ndarray:
    """Solve for the weights by coordinate descent with covariance updates (Friedman, Hastie and Tibshirani, 2010)."""
    weights = np.zeros(len(target))
    for _ in range(MAX_DESCENT_SWEEPS):
        previous_weights = weights.copy()
        for j in np.flatnonzero(np.diag(gram) > MIN_VARIANCE):
            residual_cov = target[j] - gram[j] @ weights + gram[j, j] * weights[j]
            weights[j] = (
                residual_cov - min(max(residual_cov, -l1_penalty), l1_penalty)
            ) / gram[j, j]
        if np.abs(weights - previous_weights).max(initial=0.0) < DESCENT_TOLERANCE:
            break
    else:
        logger.warning(
            "The elastic net has not converged within %d sweeps.", MAX_DESCENT_SWEEPS
        )
    return weights


@dataclass(frozen=True)
class LinearRegressor(Regressor):
    """Minimises half the mean squared error plus ``alpha * (l1_ratio * |w| + (1 - l1_ratio) / 2 * w^2)``.

    The intercept is never penalised. With the defaults this is ordinary least squares.
    """

    alpha: float = 0.0
    l1_ratio: float = 0.0

    def solve(self, moments: Moments) -> LinearModel:
        """Fit a model from precomputed ``moments``."""
        means, covariances = moments.means_and_covariances()
        gram = covariances[:-2, :-2] + self.alpha * (1 - self.l1_ratio) * np.eye(
            len(moments.features)
        )
        target = covariances[:-2, -1]
        l1_penalty = self.alpha * self.l1_ratio
        if l1_penalty:
            weights = _coordinate_descent(gram, target, l1_penalty)
        else:
            weights = _min_norm_solution(gram, target)
        return LinearModel(
            moments.features,
            tuple(weights.tolist()),
            float(means[-1] - means[:-2] @ weights),
        )

    def held_out_errors(self, folds: Sequence[Moments]) -> list[float]:
        """Return each fold's mean squared error for the model fitted on the other folds, without reading any data."""
        return [
            fold.mean_squared_error(self.solve(train))
            for fold, train in zip(folds, leave_one_fold_out_moments(folds))
        ]

    def fit(self, train: DataFrame, features: Sequence[str]) -> LinearModel:
        return self.solve(Moments.of(train, features))

    def fit_folds(
        self, folded_df: DataFrame, features: Sequence[str]
    ) -> list[LinearModel]:
        return [
            self.solve(train)
            for train in leave_one_fold_out_moments(
                Moments.of_folds(folded_df, features)
            )
        ]

    def cross_predict(self, folded_df: DataFrame, features: Sequence[str]) -> DataFrame:
        models = enumerate(self.fit_folds(folded_df, features))
        fold_predictions = (
            when(col("fold") == fold, model.expression()) for fold, model in models
        )
        return folded_df.withColumn("prediction", coalesce(*fold_predictions))
