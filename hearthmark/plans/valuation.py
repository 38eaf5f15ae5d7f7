"""Jobs that estimate prices for homes on sale and for addresses requested by users.

The current model is the champion in the ``model_versions`` table, unless ``registry_dir`` points to a saved registry.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    concat,
    count,
    count_if,
    desc,
    exp,
    inline,
    lit,
    sort_array,
    stddev_pop,
    struct,
)

from hearthmark.functions.dates import utc_month
from hearthmark.functions.geo import chord_to_km, is_valid_coordinate, unit_vector
from hearthmark.functions.numbers import array_mean
from hearthmark.functions.text import address_key
from hearthmark.models.diagnostics import MIN_CALIBRATION_SALES, with_price_range
from hearthmark.models.linear import LinearRegressor
from hearthmark.models.price_model import PriceModel
from hearthmark.models.saved import (
    with_champion_prediction,
    with_estimate,
    with_prediction_as_of,
)
from hearthmark.operators.homes import (
    is_house,
    nullify_non_finite,
    select_usable_homes,
    with_label,
)
from hearthmark.operators.joins import lookup_join
from hearthmark.operators.neighbours import nearest_neighbours
from hearthmark.operators.offers import (
    asking_price_ratio,
    select_house_offers,
    with_last_offer,
)
from hearthmark.operators.ordered import first_row_per_group
from hearthmark.operators.responses import (
    SALE,
    SOLD,
    filter_invalid_responses,
    filter_by_api,
    stage_responses,
    extract_typed_listings,
)
from hearthmark.operators.scaling import Scaler
from hearthmark.plans.inputs import (
    load_current_model,
    load_houses_on_sale,
    load_homes_with_predictions,
)
from hearthmark.schemas import MEASURES, MODEL_INPUTS
from hearthmark.sources.tables import read_table, create_small_df
from hearthmark.sources.versions import VersionedFolder, get_job_output
from hearthmark.sources.workspace import materialize_as_parquet

NUM_COMPARABLES = 5

PREPARED_SCHEMA = f"offer_id BIGINT, model_id BIGINT, {' DOUBLE, '.join(MODEL_INPUTS)} DOUBLE, filled_inputs INT"
DRIFT_SCHEMA = """
    month_start DATE, feature STRING, offer_count BIGINT, missing BIGINT, mean_scaled DOUBLE, deviation_scaled DOUBLE"""


def prepare_offers(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Apply the current model's saved state encoding, imputer and scaler to the houses on sale, without refitting."""
    model = load_current_model(spark, data_dir, registry_dir)
    if model is None:
        return create_small_df(spark, [], PREPARED_SCHEMA)
    inputs = model.with_inputs(
        load_houses_on_sale(spark, data_dir, ["state_code", *MEASURES])
    )
    inputs = inputs.withColumn(
        "filled_inputs", sum(col(name).isNull().cast("int") for name in MODEL_INPUTS)
    )
    model_id = lit(model.model_id).cast("bigint").alias("model_id")
    return model.scaler.transform(inputs).select(
        "offer_id", model_id, *MODEL_INPUTS, "filled_inputs"
    )


def offer_feature_drift(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Report monthly feature drift of the offers relative to the data on which the current scaler was fitted."""
    model = load_current_model(spark, data_dir, registry_dir)
    if model is None:
        return create_small_df(spark, [], DRIFT_SCHEMA)
    inputs = model.with_inputs(
        load_houses_on_sale(spark, data_dir, ["collected_at", "state_code", *MEASURES])
    )
    feature_stats = (
        struct(
            lit(scale.feature).alias("feature"),
            count("*").alias("offer_count"),
            count_if(col(scale.feature).isNull()).alias("missing"),
            avg(scale.scaled()).alias("mean_scaled"),
            stddev_pop(scale.scaled()).alias("deviation_scaled"),
        )
        for scale in model.scaler.scales
    )
    month = utc_month(col("collected_at")).alias("month_start")
    return (
        inputs.groupBy(month)
        .agg(array(*feature_stats).alias("entries"))
        .select("month_start", inline("entries"))
    )


def predict_offers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    registry_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score every single-family house on sale with the current model, and publish the ``predictions``.

    ``model_dir`` overrides the current model with a saved model of any family, in which case ``model_id`` is null.
    """
    houses = load_houses_on_sale(
        spark, data_dir, ["list_price", "state_code", *MEASURES]
    )
    if model_dir:
        saved_model = PriceModel.load(VersionedFolder(spark, model_dir).current())
        scored = with_estimate(
            saved_model.predict(houses.withColumn("row_id", col("offer_id"))),
            model_id=None,
        )
    else:
        model = load_current_model(spark, data_dir, registry_dir)
        scored = with_champion_prediction(houses if model else houses.limit(0), model)
    scored = scored.select(
        "offer_id",
        "model_id",
        "prediction",
        "estimate",
        asking_price_ratio().alias("ask_ratio"),
    )
    version = get_job_output(spark, out_dir, "offer-predictions").publish(
        predictions=scored
    )
    return version.read("predictions", scored.schema)


def offer_price_ranges(
    spark: SparkSession,
    data_dir: str,
    coverage: float = 0.8,
    least_sales: int = MIN_CALIBRATION_SALES,
    registry_dir: str | None = None,
) -> DataFrame:
    """Compute a prediction interval for each house on sale, from the current model's residuals on sales in its state.

    States with fewer than ``least_sales`` sales fall back to the residuals of all states; ``basis`` records which was used.
    """
    model = load_current_model(spark, data_dir, registry_dir)
    houses = load_houses_on_sale(spark, data_dir, ["state_code", *MEASURES])
    scored = with_champion_prediction(houses if model else houses.limit(0), model)
    intervals = with_price_range(
        scored,
        load_homes_with_predictions(spark, data_dir, model),
        coverage,
        least_sales,
    )
    return intervals.select(
        "offer_id", "estimate", "low", "high", "basis", "basis_sales"
    )


def backtest_offer_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sale price with its last offer's asking price and the estimate of the champion as of that offer."""
    homes = select_usable_homes(
        read_table(spark, data_dir, "listings"), also=["property_id", "sold_on"]
    )
    offers = select_house_offers(read_table(spark, data_dir, "offers")).drop("city")
    matched = with_last_offer(
        homes.select("row_id", "property_id", "sold_on", "price"), offers
    )
    scored = with_prediction_as_of(
        matched, read_table(spark, data_dir, "model_versions"), col("collected_at")
    )
    return scored.selectExpr(
        "row_id",
        "offer_id",
        "model_id",
        "exp(prediction) AS estimate",
        "estimate / price AS estimate_to_price",
        "if(list_price > 0, list_price / price, NULL) AS ask_to_price",
    )


def offer_comparables(
    spark: SparkSession, data_dir: str, k: int = NUM_COMPARABLES
) -> DataFrame:
    """Estimate the price of each house on sale from the ``k`` geographically nearest sold homes, with no distance limit."""
    lon, lat = col("lon"), col("lat")
    position = unit_vector(lon, lat).alias("vector")
    offers = load_houses_on_sale(spark, data_dir, ["lon", "lat"]).filter(
        is_valid_coordinate(lon, lat)
    )
    homes = select_usable_homes(
        read_table(spark, data_dir, "listings").filter(is_valid_coordinate(lon, lat))
    )
    neighbours = nearest_neighbours(
        offers.select(col("offer_id").alias("id"), position),
        homes.select(col("row_id").alias("id"), position, "label"),
        k,
    )
    return neighbours.select(
        col("id").alias("offer_id"),
        sort_array("neighbour_ids").alias("row_ids"),
        exp(array_mean(col("labels"))).alias("estimate"),
        chord_to_km(array_max("distances")).alias("farthest_km"),
    )


def value_requested_addresses(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Match each requested address to its latest listing, and score that listing with the current model."""
    requests = read_table(spark, data_dir, "valuation_requests")
    requests = requests.select(
        "request_id", address_key(col("address")).alias("address")
    )
    address = concat("address_line", lit(", "), "city", lit(", "), "state_code")
    houses = nullify_non_finite(
        read_table(spark, data_dir, "listings").filter(is_house())
    )
    houses = houses.select(
        address_key(address).alias("address"), "row_id", "state_code", *MEASURES
    )

    # Semi-join first so that only requested houses are ranked and scored, once per address.
    requested_houses = lookup_join(
        houses, requests.select("address").distinct(), ["address"], "left_semi"
    )
    model = load_current_model(spark, data_dir, registry_dir)
    scored = with_champion_prediction(
        first_row_per_group(requested_houses, ["address"], [desc("row_id")]), model
    )
    valuations = lookup_join(
        requests, scored.select("address", "row_id", "estimate"), ["address"]
    )
    return valuations.select("request_id", "row_id", "estimate")


def price_sale_feed_from_sold(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run end to end from raw JSON: fit a least squares model on the sold feed and score the for-sale feed.

    Publishes the ``valuations`` and a ``quarantine`` table of invalid responses.
    """
    classified = stage_responses(read_table(spark, data_dir, "api_responses"))
    required_columns = (
        "api",
        "property_id",
        "response_id",
        "slot",
        "prop_type",
        "price",
        *MEASURES,
    )
    listings = extract_typed_listings(classified).select(*required_columns)
    latest = materialize_as_parquet(
        first_row_per_group(
            listings, ["api", "property_id"], [desc("response_id"), desc("slot")]
        )
    )
    houses = latest.filter(is_house() & col("property_id").isNotNull())

    sold = with_label(
        filter_by_api(houses, SOLD.api)
        .filter(col("price") > 0)
        .dropna(subset=["lon", "lat"])
    )
    scaler = Scaler.fit(sold, MEASURES)
    model = LinearRegressor().fit(scaler.transform(sold), MEASURES)
    on_sale = (
        filter_by_api(houses, SALE.api) if scaler.scales[0].homes else houses.limit(0)
    )
    valuations = model.predict(scaler.transform(on_sale))
    valuations = valuations.select(
        "property_id", col("price").alias("list_price"), "prediction"
    )
    output = get_job_output(spark, out_dir, "feed-valuations")
    return output.publish(
        valuations=valuations, quarantine=filter_invalid_responses(classified)
    ).read("valuations")
