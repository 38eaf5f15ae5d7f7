"""Streaming jobs over the searches that users make in the web app."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, struct, to_json

from hearthmark.functions.dates import DEFAULT_RUN_TIME, utc_day
from hearthmark.operators.accounts import INSERTED, validate_searches
from hearthmark.operators.activity import LOCATION_COLUMNS, normalize_locations
from hearthmark.schemas import TABLE_SCHEMAS
from hearthmark.sources.tables import read_table, stream_table
from hearthmark.sources.versions import get_job_output
from hearthmark.streaming.copies import deduplicate_stream
from hearthmark.streaming.sinks import (
    KeyedTable,
    process_available_batches,
    read_append_table,
)

SEARCH_OUTCOMES_SCHEMA = f"{TABLE_SCHEMAS['city_searches']}, outcome STRING"
CITY_DAY_KEY = ("searched_on", *LOCATION_COLUMNS)


def stream_insert_searches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Validate incoming searches against the app's rules and append the valid ones to ``searches``.

    Missing dates default to ``run_time``. Rejected rows are written to ``quarantine`` with the rejection reason.
    Returns the union of both tables.
    """
    output = get_job_output(spark, out_dir, "search-stream")
    users_df = read_table(spark, data_dir, "app_users")

    def split_batch(batch_df: DataFrame, _: int) -> dict[str, DataFrame]:
        validated_df = validate_searches(batch_df, users_df, lit(run_time))
        is_inserted = col("outcome") == INSERTED
        return {
            "searches": validated_df.filter(is_inserted),
            "quarantine": validated_df.filter(~is_inserted),
        }

    process_available_batches(
        stream_table(spark, data_dir, "city_searches"), output, split_batch
    )
    inserted_df, rejected_df = (
        read_append_table(output, name, SEARCH_OUTCOMES_SCHEMA)
        for name in ("searches", "quarantine")
    )
    return inserted_df.unionByName(rejected_df).select(
        "search_id", "outcome", "date_searched"
    )


def stream_search_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the ``counts`` table: the number of searches and exact distinct users per city and day.

    Structured Streaming does not support distinct aggregations. Instead, searches are deduplicated by user, city and
    day, unioned back into the stream as marker rows, and the markers are counted. This avoids storing a set of users
    under a single state key.
    """
    output = get_job_output(spark, out_dir, "count-stream")
    dated_df = normalize_locations(
        stream_table(spark, data_dir, "city_searches").filter(
            col("date_searched").isNotNull()
        )
    )
    searches_df = dated_df.select(
        utc_day(col("date_searched")).alias("searched_on"), *LOCATION_COLUMNS, "user_id"
    )
    visits_df = searches_df.filter(col("user_id").isNotNull()).withColumn(
        "visit", to_json(struct("*"))
    )
    distinct_visits_df = deduplicate_stream(visits_df, "visit").drop("visit")
    events_df = searches_df.withColumn("is_mark", lit(False)).unionByName(
        distinct_visits_df.withColumn("is_mark", lit(True))
    )
    counts_df = events_df.groupBy(*CITY_DAY_KEY).agg(
        count_if(~col("is_mark")).alias("searches"),
        count_if("is_mark").alias("searchers"),
    )
    table = KeyedTable(output, "counts", CITY_DAY_KEY, counts_df.schema)
    process_available_batches(counts_df, output, table.layer, "update")
    return table.read()
