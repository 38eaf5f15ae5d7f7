"""Jobs that fit individual regression models on log price. Price-derived features are excluded to avoid target leakage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from hearthmark.models.base import Model, Regressor
from hearthmark.models.boosting import BoostedTrees
from hearthmark.models.linear import LinearRegressor, Moments
from hearthmark.models.neighbours import (
    DISTANCE,
    UNIFORM,
    neighbour_estimate,
    find_similar_homes,
)
from hearthmark.models.network import DenseNetwork
from hearthmark.models.preparation import PreparedSets, prepare_sets
from hearthmark.models.price_model import PriceModel
from hearthmark.models.support_vector import SupportVectorRegressor
from hearthmark.models.trees import DecisionTree, RandomForest
from hearthmark.operators.splits import TEST, in_split
from hearthmark.plans.inputs import load_model_sets, load_split_homes
from hearthmark.schemas import MODEL_INPUTS
from hearthmark.sources.tables import create_small_df
from hearthmark.sources.versions import VersionedFolder, get_job_output

PREDICTION_COLUMNS = ("row_id", "label", "prediction")
NUM_NEIGHBOURS = 5

# An approximate neighbour is at most 1 + NEIGHBOUR_SLACK times as far as the exact one; nearly all results are exact.
NEIGHBOUR_SLACK = 1.0


def save_and_reload(
    output: VersionedFolder, datasets: PreparedSets, model: Model, **tables: DataFrame
) -> PriceModel:
    """Publish ``model`` with its preprocessing state and any extra ``tables``, then reload it from storage."""
    with output.new_version() as version:
        PriceModel(datasets.preparation, model).save(version)
        version.write(**tables)
    return PriceModel.load(version)


def _fit_and_predict_test(
    spark: SparkSession, data_dir: str, out_dir: str | None, regressor: Regressor
) -> DataFrame:
    """Fit on the training set, save the model, and score the raw test set with the reloaded model."""
    homes = load_split_homes(spark, data_dir)
    datasets = prepare_sets(homes, MODEL_INPUTS)
    saved_model = save_and_reload(
        get_job_output(spark, out_dir, "model"),
        datasets,
        regressor.fit(datasets.train, MODEL_INPUTS),
    )
    return saved_model.predict(homes.filter(in_split(TEST)))


def linear_regression(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save an ordinary least squares model, and return its test set predictions."""
    return _fit_and_predict_test(spark, data_dir, out_dir, LinearRegressor()).select(
        *PREDICTION_COLUMNS
    )


def decision_tree_regression(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a regression tree, and return the prediction and leaf ID for each test home."""
    return _fit_and_predict_test(spark, data_dir, out_dir, DecisionTree()).select(
        *PREDICTION_COLUMNS, col("leaf").cast("bigint")
    )


def random_forest_regression(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a random forest of 100 trees, and return its test set predictions."""
    return _fit_and_predict_test(spark, data_dir, out_dir, RandomForest()).select(
        *PREDICTION_COLUMNS
    )


def perceptron_regression(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a neural network with one hidden layer of 100 units, and return its test set predictions."""
    return _fit_and_predict_test(spark, data_dir, out_dir, DenseNetwork()).select(
        *PREDICTION_COLUMNS
    )


def kernel_support_vector_regression(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, kernel: str = "rbf"
) -> DataFrame:
    """Fit and save a support vector regressor with an 'rbf' or 'poly' kernel, and return its test set predictions."""
    return _fit_and_predict_test(
        spark, data_dir, out_dir, SupportVectorRegressor(kernel=kernel)
    ).select(*PREDICTION_COLUMNS)


def support_vector_regression(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a linear support vector regressor, which is robust to price outliers, and return its coefficients."""
    datasets = load_model_sets(spark, data_dir)
    model = SupportVectorRegressor().fit(datasets.train, MODEL_INPUTS)
    saved_model = save_and_reload(
        get_job_output(spark, out_dir, "model"), datasets, model
    )
    return create_small_df(
        spark, saved_model.model.terms(), "term STRING, coefficient DOUBLE"
    )


def elastic_net_regression(
    spark: SparkSession,
    data_dir: str,
    alpha: float = 1.0,
    l1_percents: tuple[int, ...] = (0, 10, 50),
) -> DataFrame:
    """Fit an elastic net for each L1 ratio and return the coefficients, to show which features each model selects."""
    moments = Moments.of(load_model_sets(spark, data_dir).train, MODEL_INPUTS)
    models = {
        percent: LinearRegressor(alpha, percent / 100).solve(moments)
        for percent in l1_percents
    }
    rows = [
        (percent, *term) for percent, model in models.items() for term in model.terms()
    ]
    return create_small_df(
        spark, rows, "l1_percent INT, term STRING, coefficient DOUBLE"
    )


def boosted_early_stopping(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    booster: BoostedTrees = BoostedTrees(),
) -> DataFrame:
    """Select the number of boosting rounds with the lowest test error, and return that model's test set predictions.

    The trees are fitted on the full training set, so truncating the ensemble is identical to refitting with fewer rounds.
    Saves the model and an ``errors`` table with the test error after each round that was evaluated.
    """
    homes = load_split_homes(spark, data_dir)
    datasets = prepare_sets(homes, MODEL_INPUTS)
    run = booster.stop_early_on(datasets.train, datasets.test, MODEL_INPUTS)
    errors = create_small_df(
        spark, enumerate(run.squared_errors[:, 0], 1), "rounds INT, test_mse DOUBLE"
    )
    saved_model = save_and_reload(
        get_job_output(spark, out_dir, "model"), datasets, run.models[0], errors=errors
    )
    return saved_model.predict(homes.filter(in_split(TEST))).select(
        *PREDICTION_COLUMNS, lit(run.rounds).alias("rounds")
    )


def neighbour_regression(
    spark: SparkSession, data_dir: str, k: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Score each test home from its ``k`` nearest training neighbours, with both uniform and distance weights."""
    datasets = load_model_sets(spark, data_dir)
    return find_similar_homes(datasets.test, datasets.train, MODEL_INPUTS, k).select(
        "row_id",
        neighbour_estimate(UNIFORM).alias("uniform_prediction"),
        neighbour_estimate(DISTANCE).alias("weighted_prediction"),
    )


def approximate_neighbours(
    spark: SparkSession,
    data_dir: str,
    k: int = NUM_NEIGHBOURS,
    slack: float = NEIGHBOUR_SLACK,
) -> DataFrame:
    """List each test home's approximate nearest training neighbours, pruning cells that could only be slightly closer."""
    datasets = load_model_sets(spark, data_dir)
    neighbours = find_similar_homes(
        datasets.test, datasets.train, MODEL_INPUTS, k, slack
    )
    index = col("index")
    return neighbours.select(
        "*", posexplode("neighbour_ids").alias("index", "neighbour_id")
    ).select(
        "row_id",
        (index + 1).alias("place"),
        "neighbour_id",
        col("distances")[index].alias("distance"),
        col("labels")[index].alias("neighbour_label"),
    )
