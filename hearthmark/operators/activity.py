"""Web app user activity: city searches and valuation requests."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from hearthmark.functions.numbers import null_to_zero
from hearthmark.functions.text import place_key
from hearthmark.operators.ordered import sum_before, with_running
from hearthmark.operators.responses import SOLD
from hearthmark.operators.worklist import last_collected_at

LOCATION_COLUMNS = ("state_code", "city")

# Number of valuations that each available plan allows within any rolling quota period.
PLAN_SIZES = (5, 10, 25)
QUOTA_PERIOD = timedelta(days=30)


def normalize_locations(df: DataFrame) -> DataFrame:
    """Normalize state and city for use as join keys, dropping rows where either key is null."""
    return df.withColumns(
        {name: place_key(col(name)) for name in LOCATION_COLUMNS}
    ).dropna(subset=list(LOCATION_COLUMNS))


def activity_per_user(
    users: DataFrame, searches: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return each user's activity counts and latest activity. Both tables are aggregated per user before the join."""
    search_stats = searches.groupBy("user_id").agg(
        count("*").alias("searches"),
        F.max(struct("date_searched", "search_id", *LOCATION_COLUMNS)).alias("search"),
    )
    request_stats = requests.groupBy("user_id").agg(
        count("*").alias("valuations"),
        F.max(struct("date_searched", "request_id", "address")).alias("request"),
    )
    return (
        users.join(search_stats, "user_id", "left")
        .join(request_stats, "user_id", "left")
        .select(
            "user_id",
            null_to_zero("searches").alias("searches"),
            null_to_zero("valuations").alias("valuations"),
            col("search.city").alias("last_city"),
            col("search.state_code").alias("last_state"),
            col("request.address").alias("last_address"),
            greatest("search.date_searched", "request.date_searched").alias(
                "last_active"
            ),
        )
    )


def demand_and_coverage(
    searches: DataFrame, worklist: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return the search demand, listing count and last collection time for each searched city."""
    demand = (
        normalize_locations(searches)
        .groupBy(*LOCATION_COLUMNS)
        .agg(count("*").alias("searches"), count_distinct("user_id").alias("searchers"))
    )
    raw_counts = listings.groupBy(*LOCATION_COLUMNS).count()
    listing_counts = (
        normalize_locations(raw_counts)
        .groupBy(*LOCATION_COLUMNS)
        .agg(F.sum("count").alias("listing_rows"))
    )
    worklist_stats = (
        normalize_locations(worklist)
        .groupBy(*LOCATION_COLUMNS)
        .agg(
            count("*").alias("lines"),
            F.max(last_collected_at(SOLD.api)).alias("last_collected"),
        )
    )
    return (
        demand.join(listing_counts, list(LOCATION_COLUMNS), "left")
        .join(worklist_stats, list(LOCATION_COLUMNS), "left")
        .select(
            *demand.columns,
            null_to_zero("listing_rows").alias("listing_rows"),
            col("lines").isNotNull().alias("in_worklist"),
            "last_collected",
        )
    )


def quota_peaks(requests: DataFrame, period: timedelta = QUOTA_PERIOD) -> DataFrame:
    """Return each user's peak request count in a rolling ``period``, when it was first reached, and the plan required.

    Each request emits a +1 delta at its timestamp and a -1 delta one period later. Usage at any time is then a
    running sum, which can be distributed across tasks, unlike a sliding window over a high-volume user.
    """
    requested_at = unix_micros("date_searched")
    start = struct(requested_at.alias("moment"), lit(1).alias("step"))
    end = struct(
        (requested_at + period // timedelta(microseconds=1)).alias("moment"),
        lit(-1).alias("step"),
    )
    deltas = requests.dropna(subset=["user_id", "date_searched"]).select(
        "user_id", inline(array(start, end))
    )
    net_deltas = deltas.groupBy("user_id", "moment").agg(
        F.sum("step").alias("step"), count_if(col("step") > 0).alias("requests")
    )
    running_totals = with_running(
        net_deltas, ["user_id"], ["moment"], earlier=sum_before(col("step"))
    )
    usage = col("earlier") + col("step")
    peaks = running_totals.groupBy("user_id").agg(
        F.sum("requests").alias("requests"),
        F.max(usage).alias("peak"),
        timestamp_micros(min_by("moment", struct(-usage, "moment"))).alias("peak_at"),
    )
    return peaks.withColumn(
        "plan_size", coalesce(*(when(col("peak") <= size, size) for size in PLAN_SIZES))
    )
