"""Validate listing service API responses and extract their listings."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline_outer,
    is_variant_null,
    lit,
    posexplode_outer,
    try_variant_get,
    when,
)

from hearthmark.functions.json_values import (
    ALLOW_DUPLICATE_KEYS_CONF,
    fields_to_map,
    is_complete_json_object,
    flatten_fields,
    parse_with_sentinel,
    get_as_text,
    get_string,
    get_string_array,
    isolate_type_mismatches,
)
from hearthmark.functions.numbers import parse_number, parse_whole_number
from hearthmark.session import set_defaults
from hearthmark.sources.tables import repartition_if_small
from hearthmark.sources.workspace import materialize_as_parquet

VALID = "valid"
REFUSED = "refused"
MALFORMED = "malformed"
HTTP_OK = 200


@dataclass(frozen=True)
class Feed:
    """The JSON response layout of one listing service API, given as dotted paths.

    A feed defines either ``status_path`` or ``row_count_path``. A body is valid if the value at ``status_path`` is 200
    and a total is present, or if the value at ``row_count_path`` is greater than 0.
    """

    api: str
    total_path: str
    listings_path: str
    price_field: str
    status_path: str | None = None
    row_count_path: str | None = None


SALE = Feed("sale", "data.total", "data.results", "list_price", status_path="status")
SOLD = Feed(
    "sold", "meta.matching_rows", "properties", "price", row_count_path="returned_rows"
)
FEEDS = (SALE, SOLD)

# Maps each numeric column to its JSON path within a listing.
MEASURE_PATHS = {
    "year_built": "year_built",
    "baths_full": "baths_full",
    "baths_half": "baths_half",
    "lot_size": "lot_size.size",
    "building_size": "building_size.size",
    "beds": "beds",
    "lon": "address.lon",
    "lat": "address.lat",
}
TEXT_PATHS = ("prop_type", "address.state_code", "address.city")


def is_valid() -> Column:
    """Return whether a classified response is valid."""
    return col("verdict") == VALID


def filter_by_api(responses: DataFrame, api: str) -> DataFrame:
    """Return the responses from the given API."""
    return responses.filter(col("api") == api)


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Drop duplicate deliveries, keeping one row per ``response_id``."""
    return repartition_if_small(responses.dropDuplicates(["response_id"]), responses)


def _switch_on_feed(
    feeds: Sequence[Feed], build_column: Callable[[Feed], Column]
) -> Column:
    return coalesce(
        *(when(col("api") == feed.api, build_column(feed)) for feed in feeds)
    )


def _extract_body_value(path: str, data_type: str = "bigint") -> Column:
    return try_variant_get("sealed", f"$[0].{path}", data_type)


def _is_accepted(feed: Feed) -> Column:
    if feed.status_path:
        return (_extract_body_value(feed.status_path) == HTTP_OK) & _extract_body_value(
            feed.total_path
        ).isNotNull()
    return _extract_body_value(feed.row_count_path) > 0


def classify_responses(
    responses: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Add a ``verdict`` column and, for valid responses, ``total``, ``listing_count`` and ``listings``."""
    # The result is evaluated lazily and reads this config at execution time, so the config must remain set.
    set_defaults(responses.sparkSession, ALLOW_DUPLICATE_KEYS_CONF)
    # Using a generator (explode) makes Spark parse the body once instead of inlining the parse in every later filter.
    parsed = responses.withColumn(
        "sealed", explode(array(parse_with_sentinel(col("body"))))
    )
    verdict = (
        when(~is_complete_json_object(col("sealed"), col("body")), MALFORMED)
        .when(_switch_on_feed(feeds, _is_accepted), VALID)
        .otherwise(REFUSED)
    )
    total = _switch_on_feed(feeds, lambda feed: _extract_body_value(feed.total_path))
    listings = _switch_on_feed(
        feeds, lambda feed: _extract_body_value(feed.listings_path, "array<variant>")
    )
    return parsed.withColumn("verdict", verdict).select(
        *responses.columns,
        "verdict",
        when(is_valid(), total).alias("total"),
        when(is_valid(), coalesce(array_size(listings), lit(0))).alias("listing_count"),
        when(is_valid(), listings).alias("listings"),
    )


def summarize_responses(
    responses: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Return one classified row per response. Bodies are parsed map-side and dropped before the shuffle."""
    return (
        classify_responses(repartition_if_small(responses), feeds)
        .drop("body", "listings")
        .distinct()
    )


def stage_responses(responses: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Deduplicate, classify and materialize responses for reuse. Only invalid responses keep their ``body``."""
    classified = classify_responses(deduplicate_responses(responses), feeds)
    return materialize_as_parquet(
        classified.withColumn("body", when(~is_valid(), col("body")))
    )


def filter_invalid_responses(classified: DataFrame) -> DataFrame:
    """Return the refused and malformed responses, including their bodies, for quarantining."""
    return classified.filter(~is_valid()).drop("total", "listing_count", "listings")


def explode_listings(classified: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Explode valid responses into one row per listing, with ``keep_columns``, a 0-based ``slot`` and ``listing``."""
    # With an inner explode, Spark would evaluate the array a second time just to filter out empty arrays.
    listings = classified.select(
        *keep_columns, posexplode_outer("listings").alias("slot", "listing")
    )
    return listings.filter(col("slot").isNotNull())


def extract_typed_listings(
    classified: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Return the listings of both feeds as one flat, typed table. Numeric strings are parsed as numbers."""
    listing = col("listing")
    raw_listings = explode_listings(classified, ["response_id", "api"]).select(
        "response_id",
        "slot",
        "api",
        get_as_text(listing, "$.property_id").alias("property_id"),
        get_string(listing, "$.prop_type").alias("prop_type"),
        *(
            get_as_text(listing, f"$.{path}").alias(name)
            for name, path in MEASURE_PATHS.items()
        ),
        _switch_on_feed(
            feeds, lambda feed: get_as_text(listing, f"$.{feed.price_field}")
        ).alias("price"),
        get_string(listing, "$.address.state_code").alias("state_code"),
        get_string(listing, "$.address.city").alias("city"),
        get_string_array(listing, "$.tags").alias("tags"),
    )
    numeric_columns = {
        name: parse_number(col(name)) for name in (*MEASURE_PATHS, "price")
    }
    return raw_listings.withColumns(
        {"property_id": parse_whole_number(col("property_id")), **numeric_columns}
    )


def extract_listing_fields(
    classified: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    """Return one row per listing with ``keep_columns``, ``slot`` and ``fields``, an array of (dotted path, value)."""
    return explode_listings(classified, keep_columns).select(
        *keep_columns, "slot", flatten_fields(col("listing")).alias("fields")
    )


def extract_listing_cells(
    classified: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    """Return one row per listing with ``keep_columns``, ``slot`` and ``cells``, a map from dotted path to string."""
    listings = extract_listing_fields(classified, keep_columns).withColumn(
        "fields", isolate_type_mismatches(col("fields"), TEXT_PATHS)
    )
    return listings.select(
        *keep_columns, "slot", fields_to_map(col("fields")).alias("cells")
    )


def profile_fields(classified: DataFrame) -> DataFrame:
    """Count, per API and field path, the listings in which the field is ``present`` and non-null (``filled``)."""
    fields = (
        extract_listing_fields(classified, ["api"])
        .select("api", inline_outer("fields"))
        .filter(col("key").isNotNull())
    )
    has_value = col("value").isNotNull() & ~is_variant_null("value")
    return fields.groupBy("api", col("key").alias("field_path")).agg(
        count("*").alias("present"), count_if(has_value).alias("filled")
    )
