"""Streaming jobs that update feature statistics, model error metrics and valuations as listings arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, trunc

from hearthmark.models.saved import Champion, with_champion_prediction
from hearthmark.operators.homes import (
    HOME_COLUMNS,
    content_hash,
    is_usable_sale,
    nullify_non_finite,
    with_label,
)
from hearthmark.operators.metrics import error, mean_absolute_error, mean_squared_error
from hearthmark.operators.offers import get_latest_offers, select_house_offers
from hearthmark.operators.scaling import STATISTICS_SCHEMA, compute_feature_statistics
from hearthmark.plans.inputs import load_current_model
from hearthmark.schemas import MEASURES
from hearthmark.sources.tables import stream_table
from hearthmark.sources.versions import VersionedFolder, get_job_output
from hearthmark.streaming.copies import deduplicate_stream
from hearthmark.streaming.sinks import (
    KeyedTable,
    process_available_batches,
    read_overwrite_table,
)

VALUATIONS_SCHEMA = "property_id BIGINT, offer_id BIGINT, collected_at TIMESTAMP, list_price DOUBLE, estimate DOUBLE"


def _stream_unique_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream usable sales, deduplicated by content hash. Only the hash is kept in the state store."""
    sales_df = nullify_non_finite(
        stream_table(spark, data_dir, "listings").filter(is_usable_sale())
    )
    homes_df = sales_df.select(
        *HOME_COLUMNS, "sold_on", content_hash(sales_df).alias("content")
    )
    return with_label(deduplicate_stream(homes_df, "content"))


def _get_model_folder(
    model: Champion | None, output: VersionedFolder
) -> VersionedFolder:
    return output / f"model-{model.model_id if model else 'none'}"


def stream_preparation_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the ``scaler`` table (imputation and scaling statistics) incrementally, without rereading old listings."""
    output = get_job_output(spark, out_dir, "scaler-stream")
    statistics_df = compute_feature_statistics(
        _stream_unique_sales(spark, data_dir), MEASURES
    )
    process_available_batches(
        statistics_df, output, lambda batch_df, _: {"scaler": batch_df}, "complete"
    )
    return read_overwrite_table(output, "scaler", STATISTICS_SCHEMA).drop("center")


def stream_model_error(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Maintain a ``scores`` table of the current model's error metrics by month of sale.

    Each model has its own output directory, so a new champion is evaluated from scratch and its metrics are never
    mixed with the previous model's.
    """
    model = load_current_model(spark, data_dir, registry_dir)
    predictions_df = with_champion_prediction(
        _stream_unique_sales(spark, data_dir).filter(col("sold_on").isNotNull()), model
    )
    scores_df = predictions_df.groupBy(
        trunc("sold_on", "month").alias("month_start")
    ).agg(
        count("*").alias("homes"),
        avg(error()).alias("bias"),
        mean_squared_error().alias("mse"),
        mean_absolute_error().alias("mae"),
        F.max(F.abs(error())).alias("max_error"),
    )
    output = _get_model_folder(model, get_job_output(spark, out_dir, "error-stream"))
    if model:
        process_available_batches(
            scores_df, output, lambda batch_df, _: {"scores": batch_df}, "complete"
        )
    return read_overwrite_table(output, "scores", scores_df.schema)


def stream_offer_valuations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Upsert each property's latest offer, with the current model's price estimate, into the ``valuations`` table.

    Only the latest offer per property is scored, and a late-arriving older offer does not replace it. Each model has
    its own output directory, so a new champion rescores all properties.
    """
    model = load_current_model(spark, data_dir, registry_dir)
    output = _get_model_folder(
        model, get_job_output(spark, out_dir, "valuation-stream")
    )
    house_offers_df = select_house_offers(stream_table(spark, data_dir, "offers"))
    latest_offers_df = get_latest_offers(
        house_offers_df, ["list_price", "state_code", *MEASURES]
    )

    def score_offers(offers_df: DataFrame) -> DataFrame:
        predictions_df = with_champion_prediction(offers_df, model)
        return predictions_df.select(
            "property_id", "offer_id", "collected_at", "list_price", "estimate"
        )

    table = KeyedTable(output, "valuations", ["property_id"], VALUATIONS_SCHEMA)
    process_available_batches(
        latest_offers_df,
        output,
        lambda updates_df, batch_id: table.layer(score_offers(updates_df), batch_id),
        "update",
    )
    return table.read()
