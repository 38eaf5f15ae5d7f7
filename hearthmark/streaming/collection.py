"""Streaming ingestion jobs for API responses and landed objects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from hearthmark.operators import pages
from hearthmark.operators.joins import lookup_join
from hearthmark.operators.records import LandedRecords
from hearthmark.operators.responses import (
    SOLD,
    filter_invalid_responses,
    classify_responses,
    extract_typed_listings,
)
from hearthmark.sources.objects import filter_by_folder
from hearthmark.sources.tables import stream_table
from hearthmark.sources.versions import get_job_output
from hearthmark.streaming.copies import deduplicate_stream
from hearthmark.streaming.sinks import (
    KeyedTable,
    process_available_batches,
    read_append_table,
)

PROGRESS_SCHEMA = """
    api STRING, state_code STRING, city STRING, responses BIGINT, total BIGINT,
    pages_planned BIGINT, pages_received BIGINT, is_complete BOOLEAN"""


def stream_response_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate, validate and flatten incoming responses, appending to ``listings`` and ``quarantine``."""
    output = get_job_output(spark, out_dir, "response-stream")
    classified_df = classify_responses(
        deduplicate_stream(
            stream_table(spark, data_dir, "api_responses"), "response_id"
        )
    )
    process_available_batches(
        classified_df,
        output,
        lambda batch_df, _: {
            "listings": extract_typed_listings(batch_df),
            "quarantine": filter_invalid_responses(batch_df),
        },
    )
    listings_df = read_append_table(
        output, "listings", extract_typed_listings(classified_df).schema
    )
    return listings_df.select(
        "response_id", "slot", "api", "property_id", "prop_type", "state_code", "price"
    )


def stream_city_progress(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a ``progress`` table that tracks which cities have received all their pages.

    State is keyed by page, so the size of a state entry does not grow with the city. A new first page can change which
    pages are planned, so every city affected by a micro-batch is re-aggregated from its pages.
    """
    output = get_job_output(spark, out_dir, "progress-stream")
    classified_df = classify_responses(
        stream_table(spark, data_dir, "api_responses")
    ).drop("body", "listings")
    outcomes_df = pages.summarize_page_outcomes(
        deduplicate_stream(classified_df, "response_id")
    )
    page_table = KeyedTable(output, "pages", pages.PAGE_KEYS, outcomes_df.schema)
    progress_table = KeyedTable(output, "progress", pages.CITY_KEYS, PROGRESS_SCHEMA)

    def build_batch_tables(
        updates_df: DataFrame, batch_id: int
    ) -> dict[str, DataFrame]:
        affected_df = lookup_join(
            page_table.merged(updates_df),
            updates_df.select(*pages.CITY_KEYS).distinct(),
            pages.CITY_KEYS,
            "left_semi",
        )
        progress_df = pages.summarize_city_progress(affected_df).select(
            *pages.CITY_KEYS,
            "responses",
            "total",
            "pages_planned",
            "pages_received",
            (col("pages_planned") == col("pages_received")).alias("is_complete"),
        )
        return page_table.layer(updates_df, batch_id) | progress_table.layer(
            progress_df, batch_id
        )

    process_available_batches(outcomes_df, output, build_batch_tables, "update")
    return progress_table.read()


def stream_landed_objects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append records from newly landed sold-listing objects to ``compiled``, deduplicating across all objects.

    Unreadable objects go to ``quarantine``. Return record and distinct property counts by state and property type.
    """
    output = get_job_output(spark, out_dir, "object-stream")
    landed_records = LandedRecords.of(
        filter_by_folder(stream_table(spark, data_dir, "landed_objects"), SOLD.api)
    )
    deduplicated_df = deduplicate_stream(landed_records.with_content(), "content").drop(
        "content"
    )

    def build_batch_tables(batch_df: DataFrame, _: int) -> dict[str, DataFrame]:
        return {
            "compiled": LandedRecords(batch_df).records(),
            "quarantine": LandedRecords(batch_df).unreadable(),
        }

    process_available_batches(deduplicated_df, output, build_batch_tables)
    cells = col("cells")
    return (
        read_append_table(
            output, "compiled", LandedRecords(deduplicated_df).records().schema
        )
        .groupBy(
            cells["address.state_code"].alias("state_code"),
            cells["prop_type"].alias("prop_type"),
        )
        .agg(
            count("*").alias("records"),
            count_distinct(cells["property_id"]).alias("properties"),
        )
    )
