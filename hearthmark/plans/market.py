"""Market reports: underpriced offers, and trends in asking and sale prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hearthmark.models.saved import with_champion_prediction
from hearthmark.operators.activity import LOCATION_COLUMNS, normalize_locations
from hearthmark.operators.homes import is_house, nullify_non_finite, with_label
from hearthmark.operators.joins import lookup_join
from hearthmark.operators.market import (
    monthly_price_changes,
    price_index,
    aggregate_repeat_sale_pairs,
)
from hearthmark.operators.offers import (
    asking_price_ratio,
    get_latest_offers,
    select_house_offers,
)
from hearthmark.operators.ordered import top_n_per_group
from hearthmark.operators.trials import TIE_DECIMALS
from hearthmark.plans.inputs import load_current_model, load_houses_on_sale
from hearthmark.schemas import MEASURES
from hearthmark.sources.tables import read_table
from hearthmark.sources.workspace import materialize


def bargains_in_searched_cities(
    spark: SparkSession,
    data_dir: str,
    count: int = 10,
    least_ratio: float = 0.5,
    registry_dir: str | None = None,
) -> DataFrame:
    """Return the ``count`` houses listed furthest below their estimated price in each city that users searched for.

    Only the latest offer per property is considered. Offers below ``least_ratio`` of the estimate are excluded as data
    entry errors.
    """
    searches = normalize_locations(read_table(spark, data_dir, "city_searches"))
    search_counts = searches.groupBy(*LOCATION_COLUMNS).agg(
        F.count("*").alias("searches")
    )
    latest_offers = get_latest_offers(
        select_house_offers(read_table(spark, data_dir, "offers")),
        ["list_price", *LOCATION_COLUMNS, *MEASURES],
    )
    matched_offers = lookup_join(
        normalize_locations(latest_offers), search_counts, LOCATION_COLUMNS, "inner"
    )

    predictions = with_champion_prediction(
        matched_offers, load_current_model(spark, data_dir, registry_dir)
    )
    output_columns = (
        "searches",
        "property_id",
        "offer_id",
        "list_price",
        "estimate",
        "ask_ratio",
    )
    # Materialize so that Spark does not run the model twice, once for the filter and again for the output.
    predictions = materialize(
        predictions.withColumn("ask_ratio", asking_price_ratio()).select(
            *LOCATION_COLUMNS, *output_columns
        )
    )
    bargains = predictions.filter(
        (col("ask_ratio") >= least_ratio) & (col("ask_ratio") < 1)
    )
    top_bargains = top_n_per_group(
        bargains,
        LOCATION_COLUMNS,
        [F.round("ask_ratio", TIE_DECIMALS), "offer_id"],
        count,
    )
    return top_bargains.select(*LOCATION_COLUMNS, "place", *output_columns)


def asking_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count price cuts and increases on relisted houses per state and month, and compute the mean change."""
    offers = load_houses_on_sale(
        spark, data_dir, ["property_id", "collected_at", "list_price", "state_code"]
    )
    return monthly_price_changes(offers)


def repeat_sales_index(
    spark: SparkSession, data_dir: str, most_sales: int = 15, most_factor: float = 4.0
) -> DataFrame:
    """Compute a monthly repeat-sales price index per state, which controls for the mix of homes sold.

    The price models have no time features, so drift in the index signals that they need retraining. Property IDs with
    more than ``most_sales`` sales are treated as placeholders, and price changes by a factor above ``most_factor`` as
    data entry errors.
    """
    sales = (
        nullify_non_finite(
            read_table(spark, data_dir, "sale_history").filter(is_house())
        )
        .filter("price > 0")
        .distinct()
    )
    return price_index(
        aggregate_repeat_sale_pairs(with_label(sales), most_sales, most_factor)
    )
