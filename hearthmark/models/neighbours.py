"""K-nearest-neighbour regression: predict a home's price from the most similar homes in the training set."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    size,
    transform,
    try_divide,
    when,
    zip_with,
)

from hearthmark.concurrency import run_concurrently
from hearthmark.functions.numbers import array_mean, array_sum
from hearthmark.models.base import Model, Regressor
from hearthmark.operators.neighbours import nearest_neighbours
from hearthmark.schemas import NUM_FOLDS
from hearthmark.sources.tables import create_small_df
from hearthmark.sources.versions import Version

UNIFORM, DISTANCE = "uniform", "distance"
WEIGHTINGS = (UNIFORM, DISTANCE)

# Above this row count a single fold saturates the cluster, so running folds concurrently would only use more disk.
MOST_ROWS_SIDE_BY_SIDE = 1_000_000


def find_similar_homes(
    df: DataFrame,
    train: DataFrame,
    features: Sequence[str],
    k: int,
    slack: float = 0.0,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return the :func:`nearest_neighbours` arrays for each ``row_id`` in ``df``, searching ``train``."""
    point_cols = [col("row_id").alias("id"), array(*features).alias("vector")]
    knn_df = nearest_neighbours(
        df.select(*point_cols, *carried),
        train.select(*point_cols, "label"),
        k,
        slack,
        carried,
    )
    return knn_df.withColumnRenamed("id", "row_id")


def neighbour_estimate(weighting: str) -> Column:
    """Return the neighbours' mean label, weighted uniformly or by inverse distance.

    With distance weighting, if any neighbours are at distance 0, only those are averaged.
    """
    if weighting == UNIFORM:
        return array_mean(col("labels"))
    num_exact = size(F.filter("distances", lambda distance: distance == 0))
    weighted_sum = array_sum(
        zip_with(
            "labels", "distances", lambda label, distance: try_divide(label, distance)
        )
    )
    total_weight = array_sum(
        transform("distances", lambda distance: try_divide(lit(1.0), distance))
    )
    return when(num_exact > 0, array_mean(F.slice("labels", 1, num_exact))).otherwise(
        weighted_sum / total_weight
    )


@dataclass(frozen=True)
class NeighbourModel(Model):
    """A fitted k-NN model, which keeps the training rows as a distributed DataFrame."""

    features: tuple[str, ...]
    k: int
    weighting: str
    train: DataFrame

    SCHEMA = "features ARRAY<STRING>, k INT, weighting STRING"

    def predict(self, rows: DataFrame) -> DataFrame:
        knn_df = find_similar_homes(rows, self.train, self.features, self.k)
        predictions_df = knn_df.select(
            "row_id", neighbour_estimate(self.weighting).alias("prediction")
        )
        return rows.join(predictions_df, "row_id", "left")

    def save(self, version: Version) -> None:
        params_df = create_small_df(
            version.spark, [(self.features, self.k, self.weighting)], self.SCHEMA
        )
        version.write(model=params_df, train=self.train)

    @classmethod
    def load(cls, version: Version) -> "NeighbourModel":
        row = version.read("model", cls.SCHEMA).first()
        return cls(tuple(row.features), row.k, row.weighting, version.read("train"))


@dataclass(frozen=True)
class NeighbourRegressor(Regressor):
    """Predicts from the ``k`` nearest training rows."""

    k: int = 5
    weighting: str = UNIFORM

    def __post_init__(self) -> None:
        if self.weighting not in WEIGHTINGS:
            raise ValueError(
                f"Unknown weighting {self.weighting!r}; choose from {WEIGHTINGS}."
            )

    def fit(self, train: DataFrame, features: Sequence[str]) -> NeighbourModel:
        return NeighbourModel(
            tuple(features),
            self.k,
            self.weighting,
            train.select("row_id", *features, "label"),
        )


def _estimates_for_all_k(labels: np.ndarray, distances: np.ndarray) -> np.ndarray:
    """Compute :func:`neighbour_estimate` for k = 1, 2, ..., indexed by weighting, row and k - 1."""
    inverse_distances = np.divide(
        1, distances, out=(distances == 0).astype(float), where=distances[:, :1] > 0
    )
    weightings = (np.ones_like(distances), inverse_distances)
    return np.array(
        [
            (labels * weights).cumsum(axis=1) / weights.cumsum(axis=1)
            for weights in weightings
        ]
    )


def held_out_errors(
    folded_df: DataFrame, features: Sequence[str], max_k: int
) -> np.ndarray:
    """Return the held-out mean squared errors for every k up to ``max_k``, indexed by fold, weighting and k - 1.

    One search for ``max_k`` neighbours covers every smaller k, as each uses a prefix of the same neighbour list.
    """

    def sum_squared_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = (
                batch[name].flatten().to_numpy().reshape(len(batch), -1)
                for name in ("labels", "distances")
            )
            residuals = (
                _estimates_for_all_k(*arrays) - batch["label"].to_numpy()[:, None]
            )
            sums = (
                np.square(residuals)
                .sum(axis=1)
                .take(np.arange(max_k), axis=1, mode="clip")
                .ravel()
            )
            yield pa.record_batch(
                {
                    "slot": np.arange(sums.size),
                    "sum": sums,
                    "rows": np.full(sums.size, len(batch)),
                }
            )

    def evaluate_fold(fold: int) -> np.ndarray:
        val_df = folded_df.filter(col("fold") == fold)
        knn_df = find_similar_homes(
            val_df,
            folded_df.filter(col("fold") != fold),
            features,
            max_k,
            carried=["label"],
        )
        labelled_df = knn_df.select("label", "labels", "distances")
        partial_sums_df = labelled_df.mapInArrow(
            sum_squared_errors, "slot BIGINT, sum DOUBLE, rows BIGINT"
        )
        errors = np.full(len(WEIGHTINGS) * max_k, np.nan)
        for slot, mse in (
            partial_sums_df.groupBy("slot").agg(F.sum("sum") / F.sum("rows")).collect()
        ):
            errors[slot] = mse
        return errors.reshape(len(WEIGHTINGS), max_k)

    if folded_df.count() > MOST_ROWS_SIDE_BY_SIDE:
        return np.array([evaluate_fold(fold) for fold in range(NUM_FOLDS)])
    return np.array(
        run_concurrently(folded_df.sparkSession, evaluate_fold, range(NUM_FOLDS))
    )
