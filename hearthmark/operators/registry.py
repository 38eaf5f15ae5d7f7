"""Champion/challenger model promotion. A challenger is promoted only if its test error is strictly lower."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, struct, when

from hearthmark.functions.dates import VERSION_TIME_FORMAT, format_utc
from hearthmark.functions.numbers import finite, is_finite
from hearthmark.operators.ordered import min_before, with_running

CURRENT = "current"
ARCHIVED = "archived"
REJECTED = "rejected"
TRAINING_ORDER = ("trained_at", "model_id")


def select_champion(versions: DataFrame) -> DataFrame:
    """Return the model with the lowest test MSE, preferring the oldest on ties. Empty if none has a finite score."""
    return (
        versions.filter(is_finite(col("test_mse")))
        .orderBy("test_mse", *TRAINING_ORDER)
        .limit(1)
    )


def version_name() -> Column:
    """Build a version name from the model family and training timestamp."""
    return concat_ws("_", "family", format_utc(col("trained_at"), VERSION_TIME_FORMAT))


def replay_promotions(versions: DataFrame) -> DataFrame:
    """Compare each model with the best one trained before it to derive its current ``status``."""
    score, champion = col("score"), col("holder")
    scored_df = versions.select(
        *TRAINING_ORDER,
        version_name().alias("version_name"),
        finite(col("test_mse")).alias("score")
    )
    comparisons = with_running(
        scored_df,
        [],
        TRAINING_ORDER,
        holder=min_before(when(score.isNotNull(), struct("score", *TRAINING_ORDER))),
    )
    is_promoted = score.isNotNull() & (champion.isNull() | (score < champion["score"]))
    archived_df = comparisons.filter(is_promoted).select(
        "holder.model_id", col("trained_at").alias("archived_at")
    )
    status = (
        when(~is_promoted, REJECTED)
        .when(col("archived_at").isNull(), CURRENT)
        .otherwise(ARCHIVED)
    )
    return comparisons.join(archived_df, "model_id", "left").select(
        "model_id",
        "version_name",
        status.alias("status"),
        champion["model_id"].alias("challenged_id"),
        "archived_at",
    )
