"""Build model-ready train and test sets from homes, along with the fitted preprocessing to reuse at inference time."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from hearthmark.models.isolation import OUTLIER_THRESHOLD, IsolationForest
from hearthmark.operators.homes import encode_states, with_features
from hearthmark.operators.scaling import STATISTICS_SCHEMA, Scaler
from hearthmark.operators.splits import (
    OUTLIER,
    TEST,
    TRAIN,
    in_split,
    with_contiguous_folds,
    with_shuffled_folds,
)
from hearthmark.schemas import FEATURES, MODEL_INPUTS
from hearthmark.sources.versions import Version
from hearthmark.sources.workspace import materialize, materialize_as_parquet

STATES_SCHEMA = "state_code STRING, state_encoding INT"
SET_COLUMNS = {
    "row_id": "BIGINT",
    "split": "STRING",
    **dict.fromkeys(FEATURES, "DOUBLE"),
    "label": "DOUBLE",
}


@dataclass(frozen=True)
class Preparation:
    """Fitted preprocessing: the state encoding, imputer and scaler."""

    states: DataFrame
    scaler: Scaler

    def transform(self, homes_df: DataFrame) -> DataFrame:
        """Derive, impute and standardise the features. Requires ``state_code`` and the raw measure columns."""
        return self.scaler.transform(with_features(homes_df, self.states))

    def save(self, version: Version) -> None:
        """Write the ``states`` and ``scaler`` tables."""
        version.write(states=self.states, scaler=self.scaler.to_table(version.spark))

    @classmethod
    def load(cls, version: Version) -> "Preparation":
        """Load the preprocessing written by :meth:`save`."""
        return cls(
            version.read("states", STATES_SCHEMA),
            Scaler.from_table(version.read("scaler", STATISTICS_SCHEMA)),
        )


@dataclass(frozen=True)
class PreparedSets:
    """Rows with ``row_id``, ``split``, the scaled features and ``label``, plus the preprocessing that produced them."""

    rows: DataFrame
    preparation: Preparation

    @property
    def train(self) -> DataFrame:
        """The training set."""
        return self.rows.filter(in_split(TRAIN))

    @property
    def test(self) -> DataFrame:
        """The held-out test set."""
        return self.rows.filter(in_split(TEST))

    def folded_train(self, shuffled: bool = False) -> DataFrame:
        """Return the training set's model inputs and ``fold``, materialized because tuning scans them repeatedly."""
        train_df = self.train.select("row_id", "label", *MODEL_INPUTS)
        return materialize(
            with_shuffled_folds(train_df)
            if shuffled
            else with_contiguous_folds(train_df)
        )

    def save(self, version: Version) -> None:
        """Write the preprocessing and the ``sets/split=train`` and ``sets/split=test`` partitions, excluding outliers.

        Reading all partitions of ``sets`` gives the combined set, so no row is stored twice.
        """
        inliers_df = self.rows.filter(~in_split(OUTLIER)).select(*SET_COLUMNS)
        inliers_df.write.partitionBy("split").parquet(version.path_of("sets"))
        self.preparation.save(version)

    @classmethod
    def load(cls, version: Version) -> "PreparedSets":
        """Load the sets written by :meth:`save`, using an explicit schema."""
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in SET_COLUMNS.items()
        )
        return cls(
            version.read("sets", schema).select(*SET_COLUMNS), Preparation.load(version)
        )


def fit_preparation(
    homes_df: DataFrame, features: Sequence[str] = FEATURES
) -> tuple[DataFrame, Preparation]:
    """Return the already split ``homes_df`` with raw features, and preprocessing whose statistics use only train."""
    states_df = encode_states(homes_df)
    features_df = with_features(homes_df, states_df)
    return features_df, Preparation(
        states_df, Scaler.fit(features_df.filter(in_split(TRAIN)), features)
    )


def with_outlier_scores(
    train: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add ``score`` and ``is_outlier`` to imputed training rows, using an isolation forest fitted on those rows."""
    scored_df = train.withColumn("score", IsolationForest.fit(train, features).score())
    return scored_df.withColumn("is_outlier", col("score") > OUTLIER_THRESHOLD)


def prepare_sets(
    homes_df: DataFrame, features: Sequence[str] = FEATURES, drop_outliers: bool = False
) -> PreparedSets:
    """Engineer, impute and standardise the features of the already split ``homes_df``.

    With ``drop_outliers``, training outliers move to the 'outlier' split after the imputer is fitted and before the
    scaler is fitted. Test rows are never dropped and do not affect any statistic.
    """
    df, preparation = fit_preparation(homes_df, features)
    if drop_outliers:
        imputed_df = preparation.scaler.fill(df)
        is_outlier = (
            IsolationForest.fit(imputed_df.filter(in_split(TRAIN)), features).score()
            > OUTLIER_THRESHOLD
        )
        split_col = when(in_split(TRAIN) & is_outlier, OUTLIER).otherwise(col("split"))
        df = materialize_as_parquet(imputed_df.withColumn("split", split_col))
        preparation = Preparation(
            preparation.states,
            preparation.scaler.rescaled_on(df.filter(in_split(TRAIN))),
        )
    return PreparedSets(preparation.scaler.transform(df), preparation)
