"""City worklist operations: find due lines, allocate the API call budget and record each line's outcome."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    lit,
    max_by,
    struct,
    upper,
    when,
)

from hearthmark.functions.dates import LOG_TIME_FORMAT, format_utc, parse_log_time
from hearthmark.functions.text import is_latin1_encodable, object_key
from hearthmark.operators.joins import lookup_join
from hearthmark.operators.ordered import sum_before, with_running
from hearthmark.operators.pages import page_count
from hearthmark.operators.responses import FEEDS

# The age at which a city is collected again, and the number of API calls that a run keeps in reserve.
STALE_AFTER = timedelta(days=365)
CALL_RESERVE = 50

# Placeholder timestamp for new lines. It must be a valid date, because a line without one is never due.
NEVER_COLLECTED = "2000-01-01"

REQUEST_KEYS = ("request_state", "request_city")
NOT_DUE = "not_due"
POSTPONED = "postponed"
UNANSWERED = "unanswered"
DELETED = "deleted"
COLLECTED = "collected"
REPORT_COLUMNS = ("outcome", "object_key", "listing_count", "missed_pages")


def timestamp_column_name(api: str) -> str:
    """Return the name of the worklist column that records when a city was last collected from ``api``."""
    return f"{api}_modified"


def last_collected_at(api: str) -> Column:
    """Return when a line was last collected from ``api``, or null if its timestamp cannot be parsed."""
    return parse_log_time(col(timestamp_column_name(api)))


def is_stale(collected_at: Column, run_time: datetime) -> Column:
    """Return whether ``collected_at`` is older than ``STALE_AFTER``. A line with a null timestamp is never due."""
    return collected_at < lit(run_time - STALE_AFTER)


def request_key_columns() -> list[Column]:
    """Return a line's state and city in upper case, as used in API requests."""
    return [
        upper("state_code").alias("request_state"),
        upper("city").alias("request_city"),
    ]


def with_request_keys(df: DataFrame) -> DataFrame:
    """Rename the state and city columns of API-derived rows to match the worklist join keys."""
    return df.withColumnsRenamed(
        {"state_code": "request_state", "city": "request_city"}
    )


def find_stale_lines(worklist: DataFrame, run_time: datetime) -> DataFrame:
    """Return one row per due line and feed, with its request and object keys. Skips lines missing a state or city."""
    feed_timestamps = array(
        *(
            struct(
                lit(feed.api).alias("api"),
                last_collected_at(feed.api).alias("last_collected"),
            )
            for feed in FEEDS
        )
    )
    key = object_key(col("state_code"), col("city")).alias("object_key")
    lines = worklist.dropna(subset=["state_code", "city"]).select(
        "line_no", inline(feed_timestamps), *request_key_columns(), key
    )
    return lines.filter(is_stale(col("last_collected"), run_time))


def find_due_lines(
    worklist: DataFrame, cities: DataFrame, api: str, run_time: datetime
) -> DataFrame:
    """Return the lines due for ``api``, left-joined to ``cities``, which has one row per state and city."""
    due_lines = worklist.filter(is_stale(last_collected_at(api), run_time)).select(
        "line_no", *request_key_columns()
    )
    return lookup_join(due_lines, with_request_keys(cities), REQUEST_KEYS)


def append_new_cities(
    worklist: DataFrame, cities: DataFrame, api: str, last_line_no: int
) -> DataFrame:
    """Append a line due for ``api`` for each upper-case ``state_code`` and ``city`` with no validly timestamped line.

    New lines are numbered in alphabetical order after ``last_line_no``. Names not encodable as Latin-1 are skipped.
    """
    existing = (
        worklist.filter(last_collected_at(api).isNotNull())
        .select(*request_key_columns())
        .toDF("state_code", "city")
    )
    new_cities = (
        cities.select(*existing.columns)
        .filter(is_latin1_encodable(concat(*existing.columns)))
        .distinct()
        .subtract(existing)
    )
    numbered = with_running(
        new_cities, [], existing.columns, earlier=sum_before(lit(1))
    )
    new_columns = {
        "line_no": col("earlier").cast("bigint") + last_line_no + 1,
        timestamp_column_name(api): lit(NEVER_COLLECTED),
    }
    return worklist.unionByName(
        numbered.withColumns(new_columns).drop("earlier"), allowMissingColumns=True
    )


def filter_due_responses(
    worklist: DataFrame, responses: DataFrame, api: str, run_time: datetime
) -> DataFrame:
    """Return the responses for cities that are due."""
    due_cities = (
        worklist.filter(is_stale(last_collected_at(api), run_time))
        .select(*request_key_columns())
        .toDF("state_code", "city")
    )
    return lookup_join(
        responses, due_cities.distinct(), due_cities.columns, "left_semi"
    ).select(*responses.columns)


def get_remaining_calls(responses: DataFrame) -> int:
    """Return the remaining API quota from the latest response that reports one, or 0 if none does."""
    responses_with_quota = responses.filter(col("requests_remaining").isNotNull())
    return (
        responses_with_quota.agg(max_by("requests_remaining", "response_id")).first()[0]
        or 0
    )


def allocate_call_budget(
    due_lines: DataFrame, budget: int, override: bool = False
) -> DataFrame:
    """Allocate ``budget`` to the due lines in line order, at one call per page of each line's ``total``.

    Adds ``calls``, ``budget_before`` and ``granted``. With ``override``, every line is granted.
    """
    lines_with_calls = due_lines.withColumn("calls", page_count(col("total")))
    running_totals = with_running(
        lines_with_calls, [], ["line_no"], spent=sum_before(col("calls"))
    )
    budget_before = budget - col("spent")
    has_budget = lit(budget > CALL_RESERVE) & (budget_before >= CALL_RESERVE)
    return running_totals.withColumns(
        {"budget_before": budget_before, "granted": has_budget | override}
    ).drop("spent")


def with_outcome(allocated_lines: DataFrame) -> DataFrame:
    """Add each due line's ``outcome``. A city whose first page always failed is treated as unknown to the service."""
    outcome = (
        when(~col("granted"), POSTPONED)
        .when(col("first_page_received"), COLLECTED)
        .when(col("first_page_answered"), DELETED)
        .otherwise(UNANSWERED)
    )
    return allocated_lines.withColumn("outcome", outcome)


def build_run_report(
    worklist: DataFrame, line_outcomes: DataFrame, api: str, run_time: datetime
) -> DataFrame:
    """Return every worklist line with its outcome. Collected lines get a new timestamp, an object key and counts."""
    lines = worklist.join(line_outcomes, "line_no", "left").fillna(NOT_DUE, ["outcome"])
    is_collected = col("outcome") == COLLECTED
    timestamp = when(
        is_collected, format_utc(lit(run_time), LOG_TIME_FORMAT)
    ).otherwise(col(timestamp_column_name(api)))
    return lines.withColumn(timestamp_column_name(api), timestamp).select(
        *worklist.columns,
        "outcome",
        when(is_collected, object_key(col("state_code"), col("city"))).alias(
            "object_key"
        ),
        when(is_collected, col("listing_count")).alias("listing_count"),
        when(is_collected, col("pages_planned") - col("pages_received")).alias(
            "missed_pages"
        ),
    )
