"""Pagination. The API returns paginated listings per city, and the first page reports the total listing count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    sort_array,
    struct,
    upper,
    when,
)

from hearthmark.functions.dates import utc_day
from hearthmark.functions.numbers import null_to_zero
from hearthmark.operators.joins import lookup_join
from hearthmark.operators.ordered import with_position, with_previous_row
from hearthmark.operators.responses import is_valid

PAGE_SIZE = 200
CITY_KEYS = ("api", "state_code", "city")
PAGE_KEYS = (*CITY_KEYS, "page_offset")

# The missed-page log covers a single feed and marks pages that are still missing with this sentinel value.
PAGE_LOG_KEYS = ("state_code", "city", "page_offset")
NOT_COLLECTED = -1

# Generate a city's page offsets in chunks so that a large total cannot produce an oversized array or task.
PAGES_PER_CHUNK = 10_000


def page_count(total: Column) -> Column:
    """Return the page count for ``total`` listings. The first page is always requested, even if the total is null."""
    return call_function("div", greatest(total, lit(1)) - 1, lit(PAGE_SIZE)) + 1


def is_planned(offset: Column, total: Column) -> Column:
    """Return whether a collection run requests the page at ``offset``."""
    is_subsequent_page = (
        (offset > 0) & (offset % PAGE_SIZE == 0) & (offset < null_to_zero(total))
    )
    return (offset == 0) | is_subsequent_page


def summarize_page_outcomes(summaries: DataFrame) -> DataFrame:
    """Return each requested page's ``attempts`` and the id, total and listing count of its latest valid response, if any."""
    valid_response_id = when(is_valid(), col("response_id"))
    return summaries.groupBy(*PAGE_KEYS).agg(
        count("*").alias("attempts"),
        F.max(valid_response_id).alias("response_id"),
        max_by("total", valid_response_id).alias("total"),
        max_by("listing_count", valid_response_id).alias("listing_count"),
    )


def is_received() -> Column:
    """Return whether a row from :func:`summarize_page_outcomes` has a valid response."""
    return col("response_id").isNotNull()


def get_city_totals(outcomes: DataFrame) -> DataFrame:
    """Return the reported ``total`` for each city whose first page was received."""
    return outcomes.filter((col("page_offset") == 0) & is_received()).select(
        *CITY_KEYS, "total"
    )


def get_collected_pages(outcomes: DataFrame) -> DataFrame:
    """Return the planned pages that were received, for cities whose first page was received."""
    pages = lookup_join(
        outcomes.filter(is_received()).drop("total"),
        get_city_totals(outcomes),
        CITY_KEYS,
        "inner",
    )
    return pages.filter(is_planned(col("page_offset"), col("total")))


def plan_remaining_pages(outcomes: DataFrame) -> DataFrame:
    """Generate the pages after the first from each city's total, and flag whether each was ``received``."""
    last_page = page_count(col("total")) - 1
    chunk_start = col("start")
    chunk_starts = explode(
        sequence(lit(1).cast("bigint"), last_page, lit(PAGES_PER_CHUNK))
    )
    chunks = (
        get_city_totals(outcomes)
        .filter(last_page >= 1)
        .withColumn("start", chunk_starts)
        .repartition(*CITY_KEYS, "start")
    )
    chunk_end = least(chunk_start + PAGES_PER_CHUNK - 1, last_page)
    offsets = explode(
        sequence(chunk_start * PAGE_SIZE, chunk_end * PAGE_SIZE, lit(PAGE_SIZE))
    )
    planned_pages = chunks.select(*CITY_KEYS, offsets.alias("page_offset"), "total")
    joined_df = planned_pages.join(
        outcomes.select(*PAGE_KEYS, "response_id"), list(PAGE_KEYS), "left"
    )
    return joined_df.select(*PAGE_KEYS, "total", is_received().alias("received"))


def find_missed_pages(outcomes: DataFrame) -> DataFrame:
    """Return missed-page log rows for planned pages that failed or were never requested."""
    missed_pages = plan_remaining_pages(outcomes).filter(~col("received"))
    return missed_pages.select(*PAGE_LOG_KEYS, lit(NOT_COLLECTED).alias("collected"))


def get_logged_missing_pages(page_log: DataFrame) -> DataFrame:
    """Return the distinct pages marked as missing in the missed-page log."""
    return (
        page_log.filter(col("collected") == NOT_COLLECTED)
        .select(*PAGE_LOG_KEYS)
        .distinct()
    )


def reconcile_missed_pages(missing_pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Join each missing page to its attempt count and the response that has since backfilled it, if any."""
    joined_df = missing_pages.join(outcomes, list(PAGE_LOG_KEYS), "left")
    return joined_df.select(
        *PAGE_LOG_KEYS,
        null_to_zero("attempts").alias("attempts"),
        "response_id",
        "listing_count",
    )


def summarize_city_progress(outcomes: DataFrame) -> DataFrame:
    """Summarize each requested city's responses, reported total, planned and received pages, and received listings."""
    pages = lookup_join(outcomes.drop("total"), get_city_totals(outcomes), CITY_KEYS)
    is_first_page = col("page_offset") == 0
    is_collected = is_received() & is_planned(col("page_offset"), col("total"))
    return pages.groupBy(*CITY_KEYS).agg(
        F.sum("attempts").alias("responses"),
        F.max("total").alias("total"),
        page_count(F.max("total")).alias("pages_planned"),
        count_if(is_collected).alias("pages_received"),
        F.sum(when(is_collected, col("listing_count"))).alias("listing_count"),
        bool_or(is_first_page).alias("first_page_answered"),
        bool_or(is_first_page & is_received()).alias("first_page_received"),
    )


def summarize_daily_health(summaries: DataFrame) -> DataFrame:
    """Summarize calls, failures, retries and the minimum remaining request quota by feed and UTC day.

    A call counts as a retry if the previous call for the same page failed.
    """
    calls = summaries.select(
        *PAGE_KEYS,
        "response_id",
        "requests_remaining",
        utc_day(col("fetched_at")).alias("fetched_on"),
        is_valid().alias("valid"),
    )
    calls = with_previous_row(calls, PAGE_KEYS, ["response_id"], ["valid"])
    is_retry = ~col("previous.valid")
    return calls.groupBy("api", "fetched_on").agg(
        count("*").alias("calls"),
        count_if(~col("valid")).alias("failures"),
        count_if(is_retry).alias("retries"),
        count_if(is_retry & col("valid")).alias("rescued"),
        F.min("requests_remaining").alias("lowest_remaining"),
    )


def paginate(listings: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Split each city's listings into pages of row ids, most recent sale first, matching the API's pagination."""
    city_keys = ["state_code", "city"]
    normalized_df = listings.dropna(subset=city_keys).select(
        *(upper(name).alias(name) for name in city_keys), "sold_on", "row_id"
    )
    ranked_df = with_position(
        normalized_df, city_keys, [col("sold_on").desc_nulls_last(), "row_id"]
    )
    offset = col("position") - col("position") % page_size
    return ranked_df.groupBy(
        *city_keys, offset.alias("page_offset"), col("group_size").alias("total")
    ).agg(
        sort_array(collect_list(struct("position", "row_id")))["row_id"].alias(
            "row_ids"
        )
    )
