"""Feature importance and prediction intervals for a saved model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    grouping,
    lit,
    percentile_approx,
    sqrt,
    stddev,
    struct,
    when,
)

from hearthmark.models.saved import Champion, with_champion_prediction
from hearthmark.operators.joins import lookup_join
from hearthmark.operators.metrics import error, mean_squared_error
from hearthmark.operators.ordered import with_previous_row
from hearthmark.operators.quantiles import SKETCH_ACCURACY
from hearthmark.operators.sampling import uniform_hash
from hearthmark.schemas import MEASURES
from hearthmark.sources.workspace import materialize

RAW_INPUTS = (*MEASURES, "state_code")

# Minimum number of sales needed to estimate a state's error distribution reliably.
MIN_CALIBRATION_SALES = 100


def permutation_importance(homes: DataFrame, model: Champion | None) -> DataFrame:
    """Compute the increase in squared error when each raw input is permuted across ``homes`` (Breiman, 2001).

    Rows are randomly ordered once, then each input in turn is replaced with the previous row's value. The first row
    keeps its own values. Returns an empty DataFrame if there is no model.
    """
    predictions = with_champion_prediction(homes if model else homes.limit(0), model)
    sort_key = uniform_hash("importance", "row_id").alias("ticket")
    baseline_loss = F.pow(error(), 2).alias("own_loss")
    baseline_df = materialize(
        predictions.select(sort_key, "row_id", "label", baseline_loss, *RAW_INPUTS)
    )
    exploded_df = with_previous_row(
        baseline_df, [], ["ticket", "row_id"], RAW_INPUTS
    ).withColumn("feature", explode(lit(list(RAW_INPUTS))))
    to_permute = when(col("previous").isNotNull(), col("feature"))
    inputs = {
        name: when(to_permute == name, col("previous")[name]).otherwise(col(name))
        for name in RAW_INPUTS
    }
    loss_increase = F.pow(error(), 2) - col("own_loss")
    return (
        with_champion_prediction(exploded_df.withColumns(inputs), model)
        .groupBy("feature")
        .agg(
            count("*").alias("homes"),
            mean_squared_error().alias("shuffled_mse"),
            avg(loss_increase).alias("mse_increase"),
            (stddev(loss_increase) / sqrt(count("*"))).alias("standard_error"),
        )
    )


def with_price_range(
    predictions: DataFrame,
    sales: DataFrame,
    coverage: float,
    min_sales: int = MIN_CALIBRATION_SALES,
) -> DataFrame:
    """Add ``low`` and ``high``, the price bounds of a prediction interval with the given ``coverage``.

    Both DataFrames need ``state_code`` and ``prediction``; ``sales`` also needs ``label`` and must be held out from
    training. The bounds are the log-price prediction plus the residual quantiles of sales in the same state, converted
    back to prices. States with fewer than ``min_sales`` sales fall back to the quantiles across all states. ``basis``
    records which was used, 'state' or 'all_states', and ``basis_sales`` the number of calibration sales.
    """
    if not 0 < coverage < 1:
        raise ValueError("The coverage must lie between 0 and 1.")
    margins = percentile_approx(
        error(), [(1 - coverage) / 2, (1 + coverage) / 2], SKETCH_ACCURACY
    ).alias("margins")
    is_total = (grouping("state_code") == 1).alias("is_total")
    error_stats = materialize(
        sales.rollup("state_code").agg(is_total, count("*").alias("sales"), margins)
    )
    basis = struct(
        when(col("is_total"), "all_states").otherwise("state").alias("name"),
        "sales",
        "margins",
    )
    by_state = error_stats.filter(~col("is_total") & (col("sales") >= min_sales))
    by_state = by_state.select("state_code", basis.alias("basis"))
    overall = error_stats.filter("is_total").select(basis).scalar()

    joined_df = lookup_join(predictions, by_state, ["state_code"]).withColumn(
        "basis", coalesce("basis", overall)
    )
    bounds = {
        name: exp(col("prediction") + col("basis.margins")[i])
        for i, name in enumerate(("low", "high"))
    }
    return joined_df.withColumns(
        {**bounds, "basis_sales": col("basis.sales"), "basis": col("basis.name")}
    )
