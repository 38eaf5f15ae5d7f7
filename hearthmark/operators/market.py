"""Price trends from successive offers and repeat sales of the same property."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expm1, lag, ln, trunc

from hearthmark.functions.dates import utc_month
from hearthmark.operators.ordered import with_previous_row

INDEX_SCHEMA = "state_code STRING, month_start DATE, pairs BIGINT, price_index DOUBLE"
BASE_INDEX = 100.0


def monthly_price_changes(offers: DataFrame) -> DataFrame:
    """Aggregate offer counts and price changes since each property's previous offer, by state and month."""
    priced_offers = offers.where(
        col("property_id").isNotNull() & (col("list_price") > 0)
    )
    with_previous = with_previous_row(
        priced_offers, ["property_id"], ["collected_at", "offer_id"], ["list_price"]
    )
    price = col("list_price")
    previous_price = col("previous.list_price")
    return with_previous.groupBy(
        "state_code", utc_month(col("collected_at")).alias("month_start")
    ).agg(
        count("*").alias("offer_count"),
        count(previous_price).alias("repeats"),
        count_if(price < previous_price).alias("cuts"),
        count_if(price > previous_price).alias("raises"),
        expm1(avg(ln(price) - ln(previous_price))).alias("mean_change"),
    )


def aggregate_repeat_sale_pairs(
    homes: DataFrame, max_sales: int, max_price_ratio: float
) -> DataFrame:
    """Count repeat-sale ``pairs`` and sum their log price ``change`` by state, purchase month and resale month.

    A property's sales are averaged by month first, so its window has at most one row per calendar month. Ids with more
    than ``max_sales`` sales are excluded as placeholders shared by many houses. Pairs whose price rises or falls by a
    factor of more than ``max_price_ratio`` are excluded as data entry errors.
    """
    sales = homes.dropna(subset=["state_code", "property_id", "sold_on"])
    monthly_sales = sales.groupBy(
        "state_code", "property_id", trunc("sold_on", "month").alias("resold")
    ).agg(avg("label").alias("label"), count("*").alias("sales"))
    monthly_sales = monthly_sales.withColumn(
        "sales", F.sum("sales").over(Window.partitionBy("state_code", "property_id"))
    )
    property_window = Window.partitionBy("state_code", "property_id").orderBy("resold")
    pairs = monthly_sales.withColumns(
        {
            "bought": lag("resold").over(property_window),
            "change": col("label") - lag("label").over(property_window),
        }
    )
    return (
        pairs.where(
            (col("sales") <= max_sales) & (F.abs("change") <= math.log(max_price_ratio))
        )
        .groupBy("state_code", "bought", "resold")
        .agg(count("*").alias("pairs"), F.sum("change").alias("change"))
    )


def _largest_connected_component(weights: np.ndarray) -> np.ndarray:
    """Return the sorted month indices of the largest connected component. Ties go to the earliest component."""
    months = component_ids = np.arange(len(weights))
    while (
        (
            next_ids := np.where(
                weights > 0, component_ids, component_ids[:, None]
            ).min(axis=1)
        )
        < component_ids
    ).any():
        component_ids = next_ids
    return months[component_ids == np.bincount(component_ids).argmax()]


def _solve_price_index(links: pd.DataFrame) -> pd.DataFrame:
    """Compute one state's index by least-squares fitting monthly log price levels to its repeat-sale changes."""
    months, month_indices = np.unique(
        np.concatenate([links.bought, links.resold]), return_inverse=True
    )
    bought, resold = month_indices.reshape(2, -1)
    weights = np.zeros((len(months), len(months)))
    weights[bought, resold] = weights[resold, bought] = links.pairs
    pair_counts = weights.sum(axis=0)
    net_change = np.bincount(resold, links.change, len(months)) - np.bincount(
        bought, links.change, len(months)
    )

    (base, *connected), log_levels = _largest_connected_component(weights), np.full(
        len(months), np.nan
    )
    log_levels[base] = 0.0
    log_levels[connected] = np.linalg.solve(
        (np.diag(pair_counts) - weights)[np.ix_(connected, connected)],
        net_change[connected],
    )
    index = {
        "month_start": months,
        "pairs": pair_counts.astype(np.int64),
        "price_index": BASE_INDEX * np.exp(log_levels),
    }
    return pd.DataFrame({"state_code": links.state_code.iloc[0], **index})


def price_index(links: DataFrame) -> DataFrame:
    """Compute each state's monthly repeat-sales index (Bailey, Muth and Nourse, 1963).

    ``links`` is the output of :func:`aggregate_repeat_sale_pairs`. The index covers the largest set of months connected
    by repeat sales, with the first month set to 100. Other months, such as those of an old, isolated pair, have no
    index. The solver's input is aggregated by month pair, so its size is bounded by the date range rather than by the
    state's sales volume.
    """
    return links.groupBy("state_code").applyInPandas(_solve_price_index, INDEX_SCHEMA)
