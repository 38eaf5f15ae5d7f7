"""Date and timestamp helpers. All parsing and formatting uses UTC, regardless of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    length,
    struct,
    timestamp_add,
    to_csv,
    trunc,
    unix_micros,
    when,
)

# Default run time. Jobs take the run time as an argument so that reruns are reproducible.
DEFAULT_RUN_TIME = datetime(2021, 3, 1, tzinfo=UTC)

# Timestamp formats for the worklist, model version names and lossless serialization, respectively.
LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
VERSION_TIME_FORMAT = "yyyy_MM_dd_HH_mm_ss"
EXACT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"

LOG_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)


def parse_log_time(text: Column) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DD' as a timestamp. Return null for other formats and invalid dates."""
    suffix = when(length(text) == len("YYYY-MM-DD"), " 00:00:00Z").otherwise("Z")
    return when(
        text.rlike(LOG_TIME_PATTERN), concat(text, suffix).try_cast("timestamp")
    )


def _to_utc_ntz(moment: Column) -> Column:
    return timestamp_add(
        "MICROSECOND", unix_micros(moment), expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def utc_day(moment: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_ntz(moment).cast("date")


def utc_month(moment: Column) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(moment), "month")


def format_utc(moment: Column, pattern: str) -> Column:
    """Format a timestamp in UTC. Uses ``to_csv`` because, unlike ``date_format``, it accepts a time zone."""
    return when(
        moment.isNotNull(),
        to_csv(struct(moment), {"timestampFormat": pattern, "timeZone": "UTC"}),
    )
