"""Model evaluation jobs: score cards, comparisons of saved models, and registry promotion history."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, inline, lit, struct

from hearthmark.functions.dates import DEFAULT_RUN_TIME
from hearthmark.models.diagnostics import permutation_importance
from hearthmark.models.linear import LinearRegressor, Moments
from hearthmark.models.preparation import prepare_sets
from hearthmark.models.saved import (
    SavedModel,
    load_model_batches,
    explode_predictions,
    with_all_predictions,
)
from hearthmark.models.score_card import append_score_card, fit_with_score_card
from hearthmark.operators.homes import select_usable_homes
from hearthmark.operators.metrics import METRICS, error, regression_scores
from hearthmark.operators.ordered import top_n_per_group
from hearthmark.operators.quantiles import sketched_quantiles
from hearthmark.operators.registry import select_champion
from hearthmark.operators.trials import TIE_DECIMALS
from hearthmark.plans.inputs import (
    load_current_model,
    load_model_sets,
    load_homes_with_predictions,
    load_split_homes,
)
from hearthmark.schemas import FEATURES, MODEL_INPUTS
from hearthmark.sources.model_registry import ModelRegistry
from hearthmark.sources.tables import read_table
from hearthmark.sources.versions import get_job_output
from hearthmark.sources.workspace import materialize


def publish_score_card(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Compute the full score card of the least-squares model and append it idempotently to the score table."""
    _, score_card = fit_with_score_card(
        LinearRegressor(), load_model_sets(spark, data_dir)
    )
    append_score_card(
        get_job_output(spark, out_dir, "scores"), score_card, "linear", run_time
    )
    return score_card


def leakage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure target leakage by comparing test error with and without the two price-derived features."""
    sets = prepare_sets(load_split_homes(spark, data_dir))
    moments = Moments.of(sets.train, FEATURES)

    def score_feature_set(name: str, features: tuple[str, ...]) -> Column:
        residual = (
            col("label") - LinearRegressor().solve(moments.only(features)).expression()
        )
        scores = avg(residual * residual).alias("test_mse"), avg(F.abs(residual)).alias(
            "test_mae"
        )
        return struct(lit(name).alias("feature_set"), *scores)

    entries = array(
        score_feature_set("all", FEATURES),
        score_feature_set("no_price_ratios", MODEL_INPUTS),
    )
    return sets.test.agg(entries.alias("entries")).select(inline("entries"))


def score_card_by_state(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Compute the current model's regression metrics per state over all usable sales."""
    predictions = load_homes_with_predictions(
        spark, data_dir, load_current_model(spark, data_dir, registry_dir)
    )
    return regression_scores(
        materialize(predictions.select("state_code", "label", "prediction")),
        ["state_code"],
    )


def largest_errors(
    spark: SparkSession, data_dir: str, count: int = 10, registry_dir: str | None = None
) -> DataFrame:
    """Return the ``count`` sales per state with the largest absolute residuals under the current model."""
    predictions = load_homes_with_predictions(
        spark, data_dir, load_current_model(spark, data_dir, registry_dir)
    )
    residuals = predictions.select(
        "state_code", "row_id", "price", error().alias("residual")
    )
    top_errors = top_n_per_group(
        residuals,
        ["state_code"],
        [F.round(F.abs("residual"), TIE_DECIMALS).desc(), "row_id"],
        count,
    )
    return top_errors.select("state_code", "place", "row_id", "price", "residual")


def feature_importance(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Compute the current model's permutation importance: the increase in error when each feature is shuffled."""
    homes = select_usable_homes(read_table(spark, data_dir, "listings"))
    return permutation_importance(
        homes, load_current_model(spark, data_dir, registry_dir)
    )


def rescore_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every saved model on the same current sales and flag those that outperform the champion."""
    versions = read_table(spark, data_dir, "model_versions")
    homes = select_usable_homes(read_table(spark, data_dir, "listings"))

    def score_batch(models: list[SavedModel]) -> DataFrame:
        predictions = materialize(with_all_predictions(homes, models))
        return materialize(
            regression_scores(explode_predictions(predictions, models), ["model_id"])
        )

    scores = reduce(DataFrame.union, map(score_batch, load_model_batches(versions)))
    champion_mse = (
        scores.join(select_champion(versions), "model_id", "left_semi")
        .agg(F.max("mse"))
        .first()[0]
    )
    beats_champion = coalesce(col("mse") < lit(champion_mse), lit(False))
    return scores.select(
        "model_id", beats_champion.alias("beats_champion"), "homes", *METRICS
    )


def approximate_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p95 absolute error of every saved model, scoring one batch of models per pass."""
    versions = read_table(spark, data_dir, "model_versions")
    homes = select_usable_homes(read_table(spark, data_dir, "listings"))
    batches = (
        explode_predictions(with_all_predictions(homes, models), models)
        for models in load_model_batches(versions)
    )
    quantiles = (
        materialize(
            sketched_quantiles(batch, ["model_id"], F.abs(error()), (50, 90, 95))
        )
        for batch in batches
    )
    return reduce(DataFrame.union, quantiles).withColumnRenamed("row_count", "homes")


def promotion_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the champion/challenger decisions over the saved models and publish the resulting registry."""
    return ModelRegistry(get_job_output(spark, out_dir, "registry")).rebuild(
        read_table(spark, data_dir, "model_versions")
    )
