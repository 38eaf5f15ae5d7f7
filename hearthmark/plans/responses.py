"""Jobs that process the logged responses of the listings API."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from hearthmark.operators import pages
from hearthmark.operators.joins import lookup_join
from hearthmark.operators.responses import (
    FEEDS,
    SOLD,
    Feed,
    deduplicate_responses,
    profile_fields,
    is_valid,
    classify_responses,
    filter_by_api,
    summarize_responses,
    stage_responses,
    extract_typed_listings,
)
from hearthmark.sources.tables import read_table
from hearthmark.sources.versions import VersionedFolder, get_job_output
from hearthmark.sources.workspace import materialize


def validate_responses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feeds: Sequence[Feed] = FEEDS,
) -> DataFrame:
    """Classify the responses as valid, refused or malformed, and extract their totals.

    Writes them with their bodies, in one pass, to ``responses/fate=valid`` and ``responses/fate=quarantine``. ``feeds``
    specifies where to find the total in each API's response body.
    """
    responses = deduplicate_responses(read_table(spark, data_dir, "api_responses"))
    partition_value = when(is_valid(), "valid").otherwise("quarantine")
    classified = (
        classify_responses(responses, feeds)
        .drop("listings")
        .withColumn("fate", partition_value)
    )
    with get_job_output(spark, out_dir, "responses").new_version() as version:
        classified.write.partitionBy("fate").parquet(version.path_of("responses"))
    return version.read("responses", classified.schema).select(
        "response_id", "api", "verdict", "total", "listing_count"
    )


def flatten_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the JSON pages of both feeds into a typed table with one row per listing."""
    return extract_typed_listings(
        classify_responses(
            deduplicate_responses(read_table(spark, data_dir, "api_responses"))
        )
    )


def response_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every leaf field of the listing JSON, counting how often it is present and how often it is non-null."""
    return profile_fields(
        classify_responses(
            deduplicate_responses(read_table(spark, data_dir, "api_responses"))
        )
    )


def plan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the remaining pages implied by each city's first page, and whether each has been received."""
    summaries = summarize_responses(read_table(spark, data_dir, "api_responses"))
    return pages.plan_remaining_pages(
        materialize(pages.summarize_page_outcomes(summaries))
    )


def append_missed_pages(log: VersionedFolder, outcomes: DataFrame) -> DataFrame:
    """Append planned pages that have no valid response and are not yet in ``log``, and return the appended rows."""
    missed_pages = pages.find_missed_pages(outcomes)
    if log.latest():
        logged_keys = log.read_all("pages").select(*pages.PAGE_LOG_KEYS).distinct()
        missed_pages = missed_pages.join(
            logged_keys, list(pages.PAGE_LOG_KEYS), "left_anti"
        )
    return log.publish(pages=missed_pages).read("pages", missed_pages.schema)


def log_missed_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append sold-feed pages that were planned but never received to a persisted copy of the missed-page log.

    Returns each logged page with its number of ``entries`` and whether this run added it. Reruns are idempotent.
    """
    log = get_job_output(spark, out_dir, "missed-pages")
    if log.latest() is None:
        initial_entries = read_table(spark, data_dir, "missed_log")
        log.publish(
            pages=initial_entries.withColumn(
                "page_offset", col("page_offset").cast("bigint")
            )
        )
    existing = log.read_all("pages")

    summaries = summarize_responses(
        filter_by_api(read_table(spark, data_dir, "api_responses"), SOLD.api)
    )
    appended = append_missed_pages(
        log, materialize(pages.summarize_page_outcomes(summaries))
    )
    entries = existing.withColumn("is_new", lit(False)).unionByName(
        appended.withColumn("is_new", lit(True))
    )
    return entries.groupBy(*pages.PAGE_LOG_KEYS).agg(
        count("*").alias("entries"), F.max("is_new").alias("is_new")
    )


def recover_missed_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Reconcile the missed-page log with the responses. Writes the ``recovered`` listings and ``still_missing`` pages.

    Reads the ``missed_log`` table, unless ``log_dir`` points to a log from a collection run or :func:`log_missed_pages`.
    """
    log = (
        VersionedFolder(spark, log_dir).read_all("pages")
        if log_dir
        else read_table(spark, data_dir, "missed_log")
    )
    missing_pages = pages.get_logged_missing_pages(log)
    responses = filter_by_api(read_table(spark, data_dir, "api_responses"), SOLD.api)
    classified = stage_responses(
        lookup_join(responses, missing_pages, pages.PAGE_LOG_KEYS, "left_semi")
    )
    reconciled = materialize(
        pages.reconcile_missed_pages(
            missing_pages, pages.summarize_page_outcomes(classified)
        )
    )
    recovered_responses = lookup_join(
        classified,
        reconciled.select("response_id").dropna(),
        ["response_id"],
        "left_semi",
        skewed=False,
    )
    get_job_output(spark, out_dir, "recovered-pages").publish(
        recovered=extract_typed_listings(recovered_responses),
        still_missing=reconciled.filter(~pages.is_received()).select(
            *pages.PAGE_LOG_KEYS, "attempts"
        ),
    )
    return reconciled


def collection_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report calls, failures, retries and the remaining API quota per feed and day."""
    return pages.summarize_daily_health(
        summarize_responses(read_table(spark, data_dir, "api_responses"))
    )
