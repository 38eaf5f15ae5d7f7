"""Clean raw sold listings into homes: deduplicated single-family sales with the fields a price model requires."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, ln, struct, when

from hearthmark.functions.numbers import finite, is_finite, null_to_zero, safe_divide
from hearthmark.functions.text import fingerprint
from hearthmark.operators.joins import lookup_join
from hearthmark.operators.ordered import sum_before, summary_with_running
from hearthmark.schemas import HOUSE_TYPE, MEASURES

HOME_COLUMNS = ("state_code", *MEASURES, "price")
REASON_KEPT = "kept"

# Sentinel for a price per square foot that cannot be computed.
UNDEFINED_RATIO = -1.0


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    return df.withColumns(
        {name: finite(col(name)) for name, dtype in df.dtypes if dtype == "double"}
    )


def is_house() -> Column:
    """Return whether a listing has the property type whose price is modelled."""
    return col("prop_type") == HOUSE_TYPE


def is_usable_sale() -> Column:
    """Return whether a listing is a house with a valid price and location. Written to mostly allow predicate pushdown."""
    price = col("price")
    lon = col("lon")
    lat = col("lat")
    has_location = is_finite(lon) & is_finite(lat) & col("state_code").isNotNull()
    return is_house() & (price > 0) & is_finite(price) & has_location


def rejection_reason() -> Column:
    """Return the first reason a listing is not a usable sale, or 'kept'. Numeric values must be finite or null."""
    return (
        when(~col("prop_type").eqNullSafe(HOUSE_TYPE), "other_type")
        .when(col("price").isNull(), "no_price")
        .when(col("lon").isNull() | col("lat").isNull(), "no_location")
        .when(col("state_code").isNull(), "no_state")
        .when(col("price") <= 0, "price_not_positive")
        .otherwise(REASON_KEPT)
    )


def deduplicate_listings(listings: DataFrame) -> DataFrame:
    """Deduplicate on all columns except ``row_id``, keeping the lowest id and adding the number of ``copies``."""
    content_columns = [name for name in listings.columns if name != "row_id"]
    deduplicated = listings.groupBy(*content_columns).agg(
        F.min("row_id").alias("row_id"), count("*").alias("copies")
    )
    return deduplicated.select(*listings.columns, "copies")


def content_hash(listings: DataFrame, exclude: Sequence[str] = ()) -> Column:
    """Hash all columns except ``row_id`` and those in ``exclude``, so that duplicate listings get the same value."""
    content_dtypes = [
        (name, dtype)
        for name, dtype in listings.dtypes
        if name != "row_id" and name not in exclude
    ]
    # Adding zero normalizes -0.0 to 0.0; the two compare equal but serialize differently.
    return fingerprint(
        struct(
            *(
                (col(n) + 0).alias(n) if dtype == "double" else n
                for n, dtype in content_dtypes
            )
        )
    )


def project_with_hash(listings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``row_id``, ``columns`` and a hash of the other columns (``rest``), to avoid shuffling long strings."""
    return nullify_non_finite(listings).select(
        "row_id", *columns, content_hash(listings, columns).alias("rest")
    )


def select_usable_homes(listings: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Return deduplicated usable sales with their id, state, measures, price, the columns in ``also`` and ``label``."""
    sales = project_with_hash(listings.filter(is_usable_sale()), [*HOME_COLUMNS, *also])
    return with_label(deduplicate_listings(sales).drop("rest", "copies"))


def with_label(homes: DataFrame) -> DataFrame:
    """Add the target variable ``label``: the natural logarithm of the price."""
    return homes.withColumn("label", ln("price"))


def with_rejection_reason(listings: DataFrame) -> DataFrame:
    """Add the ``reason`` each listing is dropped during preparation, or 'kept'. Repeats of a row are 'duplicate'."""
    first_occurrences = deduplicate_listings(project_with_hash(listings, [])).select(
        "row_id", "copies"
    )
    reason = when(col("copies").isNull(), "duplicate").otherwise(rejection_reason())
    return (
        nullify_non_finite(listings)
        .join(first_occurrences, "row_id", "left")
        .select(*listings.columns, reason.alias("reason"))
    )


def total_rooms() -> Column:
    """Sum bedrooms, full bathrooms and half bathrooms, treating nulls as zero."""
    return (
        null_to_zero("baths_full") + null_to_zero("baths_half") + null_to_zero("beds")
    )


def encode_states(homes: DataFrame) -> DataFrame:
    """Map each ``state_code`` to a zero-based ``state_encoding``, in order of first appearance."""
    states = homes.groupBy("state_code").agg(F.min("row_id").alias("first_row"))
    indexed = summary_with_running(
        states, [], ["first_row"], position=sum_before(lit(1))
    )
    return indexed.select(
        "state_code", col("position").cast("int").alias("state_encoding")
    )


def with_features(homes: DataFrame, states: DataFrame) -> DataFrame:
    """Add the derived features. Price ratios are added only if ``price`` exists; unknown states are encoded as null."""
    features = {"total_rooms": total_rooms()}
    if "price" in homes.columns:
        features["price_per_sqft"] = safe_divide(
            col("price"), col("building_size"), UNDEFINED_RATIO
        )
        features["price_per_lot"] = safe_divide(
            col("price"), col("lot_size"), UNDEFINED_RATIO
        )
    return lookup_join(homes, states, ["state_code"]).withColumns(features)
