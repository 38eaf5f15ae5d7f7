"""Transformations for the nested for-sale listings returned by the API."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, try_divide, when

from hearthmark.functions.dates import utc_day
from hearthmark.operators.homes import is_house, nullify_non_finite
from hearthmark.operators.ordered import max_before, with_running
from hearthmark.operators.responses import MEASURE_PATHS


def select_house_offers(offers: DataFrame) -> DataFrame:
    """Select single-family offers, flatten their measures and null out non-finite values. Does not deduplicate."""
    flat_df = offers.filter(is_house()).select(
        "offer_id",
        "property_id",
        "collected_at",
        "list_price",
        "address.state_code",
        "address.city",
        *(col(path).alias(name) for name, path in MEASURE_PATHS.items()),
    )
    return nullify_non_finite(flat_df)


def deduplicate_offers(offers: DataFrame) -> DataFrame:
    """Drop duplicate deliveries, keeping one row per ``offer_id``."""
    return offers.dropDuplicates(["offer_id"])


def get_latest_offers(offers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the id, timestamp and ``columns`` of each property's latest offer. Supports streaming DataFrames."""
    latest_offer = F.max(struct("collected_at", "offer_id", *columns)).alias("offer")
    by_property = offers.filter(col("property_id").isNotNull()).groupBy("property_id")
    return by_property.agg(latest_offer).select("property_id", "offer.*")


def with_last_offer(sales: DataFrame, offers: DataFrame) -> DataFrame:
    """As-of join each sale to its property's latest offer before the UTC day ``sold_on``, dropping unmatched sales.

    Sales and offers are unioned into one timeline, with sales sorted before same-day offers, and each sale takes the
    running maximum of the preceding offers. A property with many sales and offers therefore costs the sum of their
    counts rather than the product, and is spread across tasks.
    """
    offer_order = ["collected_at", "offer_id"]
    offer = struct(
        *offer_order, *offers.drop("property_id", *offer_order).columns
    ).alias("offer")
    sale_events = sales.select(
        "property_id", col("sold_on").alias("day"), struct("*").alias("sale")
    )
    offer_events = offers.select(
        "property_id", utc_day(col("collected_at")).alias("day"), offer
    )
    timeline = sale_events.unionByName(offer_events, allowMissingColumns=True).dropna(
        subset=["property_id", "day"]
    )
    event_order = ["day", "offer.offer_id", "sale.row_id"]
    enriched_df = with_running(
        timeline, ["property_id"], event_order, last=max_before(col("offer"))
    )
    return enriched_df.dropna(subset=["sale", "last"]).select("sale.*", "last.*")


def asking_price_ratio() -> Column:
    """Return the ratio of asking price to ``estimate``, or null if the price is not positive."""
    return when(col("list_price") > 0, try_divide("list_price", "estimate"))
