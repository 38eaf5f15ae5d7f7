"""Base classes for regressors. Input rows must have a unique ``row_id``, scaled features and a ``label``."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hearthmark.concurrency import run_concurrently
from hearthmark.schemas import NUM_FOLDS
from hearthmark.sources.versions import Version


class Model(ABC):
    """A fitted regressor."""

    @abstractmethod
    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""

    @abstractmethod
    def save(self, version: Version) -> None:
        """Write the model's tables."""

    @classmethod
    @abstractmethod
    def load(cls, version: Version) -> "Model":
        """Load a model written by :meth:`save`."""


class Regressor(ABC):
    """An estimator: a model family with a fixed set of hyperparameters."""

    @abstractmethod
    def fit(self, train: DataFrame, features: Sequence[str]) -> Model:
        """Fit a model on all training rows."""

    def fit_folds(self, folds_df: DataFrame, features: Sequence[str]) -> list[Model]:
        """Fit one model per ``fold``, holding that fold out. Subclasses override this if folds can share scans."""

        def fit_excluding_fold(fold: int) -> Model:
            return self.fit(folds_df.filter(col("fold") != fold), features)

        return run_concurrently(
            folds_df.sparkSession, fit_excluding_fold, range(NUM_FOLDS)
        )

    def cross_predict(self, folds_df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Return out-of-fold predictions: each row is scored by the model fitted without its fold."""
        return predict_by_fold(self.fit_folds(folds_df, features), folds_df)


def predict_by_fold(models: Sequence[Model], folds_df: DataFrame) -> DataFrame:
    """Score the rows of fold ``k`` with ``models[k]``."""

    def predict_fold(fold: int) -> DataFrame:
        return (
            models[fold]
            .predict(folds_df.filter(col("fold") == fold))
            .select(*folds_df.columns, "prediction")
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(folds_df.sparkSession, predict_fold, range(len(models))),
    )
