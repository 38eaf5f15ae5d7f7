"""Jobs that land listings as files and read the landed objects back into tables.

Objects are read from the ``landed_objects`` table, or directly from the bucket or directory given as ``objects_dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    lit,
    map_entries,
    regexp_replace,
    size,
    upper,
    when,
    xxhash64,
)

from hearthmark.functions.text import city_key
from hearthmark.operators import pages
from hearthmark.operators.flatten import (
    map_to_columns,
    flatten_structs,
    with_map_columns,
)
from hearthmark.operators.homes import nullify_non_finite
from hearthmark.operators.joins import lookup_join
from hearthmark.operators.offers import deduplicate_offers
from hearthmark.operators.records import (
    RECORD_KEYS,
    LandedRecords,
    infer_folder_types,
    explode_raw_records,
)
from hearthmark.operators.responses import (
    FEEDS,
    SOLD,
    extract_listing_cells,
    filter_by_api,
    stage_responses,
)
from hearthmark.plans.inputs import load_objects
from hearthmark.sources.city_store import CityStore, CsvCityStore
from hearthmark.sources.objects import (
    LEGACY_SUFFIX,
    RELANDED,
    filter_by_folder,
    read_chunks,
    reland_objects,
)
from hearthmark.sources.tables import read_table
from hearthmark.sources.versions import get_job_output
from hearthmark.sources.workspace import materialize, materialize_as_parquet

# Maps each source field path to its column name in the summary of the compiled table.
OUTPUT_FIELD_PATHS = {
    "property_id": "property_id",
    "prop_type": "prop_type",
    "price": "price",
    "year_built": "year_built",
    "beds": "beds",
    "lot_size.size": "lot_size",
    "address.city": "city",
    "address.state_code": "state_code",
    "remarks": "remarks",
}


def compile_raw_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    objects_dir: str | None = None,
) -> DataFrame:
    """Rebuild a cleaned, deduplicated string table from the landed sold objects, parsing each with its own header.

    Writes ``compiled``, with the union of all objects' columns, and a ``quarantine`` table of unreadable objects.
    Returns the main fields of every retained record.
    """
    landed = (
        LandedRecords.of(
            filter_by_folder(load_objects(spark, data_dir, objects_dir), SOLD.api)
        )
        .distinct()
        .staged()
    )
    records = landed.records().drop("copies")
    get_job_output(spark, out_dir, "raw-table").publish(
        compiled=map_to_columns(records, landed.united_names()),
        quarantine=landed.unreadable(),
    )
    summary = with_map_columns(records, OUTPUT_FIELD_PATHS)
    return summary.select(
        *RECORD_KEYS, *OUTPUT_FIELD_PATHS.values(), size("cells").alias("filled_cells")
    )


def read_objects_verbatim(
    spark: SparkSession, data_dir: str, objects_dir: str | None = None
) -> DataFrame:
    """Read the landed objects as raw records, without header parsing or cleaning, to inspect the stored data."""
    return explode_raw_records(read_chunks(load_objects(spark, data_dir, objects_dir)))


def infer_column_types(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    objects_dir: str | None = None,
) -> DataFrame:
    """Infer which landed columns contain only numeric values, per object and per folder.

    Writes one table per feed folder, with numeric columns as doubles and the rest as strings.
    """
    landed = LandedRecords.of(load_objects(spark, data_dir, objects_dir)).staged()
    profiles = materialize(landed.column_profiles())
    folder_types = materialize(infer_folder_types(profiles))
    with get_job_output(spark, out_dir, "typed-folders").new_version() as version:
        for feed in FEEDS:
            feed_records = LandedRecords(filter_by_folder(landed.entries, feed.api))
            column_names = feed_records.united_names()
            feed_types = folder_types.filter(
                (col("folder") == feed.api) & col("column_name").isin(column_names)
            )
            numeric_columns = [
                row.column_name
                for row in feed_types.filter("numeric_in_folder").collect()
            ]
            version.write(
                **{
                    feed.api: map_to_columns(
                        feed_records.records(), column_names, numeric_columns
                    )
                }
            )
    return lookup_join(profiles, folder_types, ["folder", "column_name"]).select(
        "object_path",
        "column_name",
        "filled",
        "non_numbers",
        "numeric_in_object",
        "numeric_in_folder",
        "lowest",
        "highest",
    )


def reland_legacy_objects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    objects_dir: str | None = None,
) -> DataFrame:
    """Copy gzip objects misnamed ``.tgz`` to ``objects/`` with the correct suffix and return a manifest.

    Invalid objects are written to ``quarantine`` with their raw bytes. A restart skips objects already fully copied.
    """
    objects = load_objects(spark, data_dir, objects_dir)
    output = get_job_output(spark, out_dir, "relanded")
    with output.new_version() as version:
        version.write(manifest=reland_objects(objects, f"{output.path}/objects"))
        manifest = version.read("manifest")
        failed = manifest.filter(col("status") != RELANDED).select(
            "object_path", "status"
        )
        version.write(
            quarantine=lookup_join(
                objects, failed, ["object_path"], "inner", skewed=False
            )
        )
    return manifest


def land_offers_by_city(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the offers, write them as gzip CSV partitioned by state and city, and return the data as read back.

    Offers missing a state or city are quarantined. A rerun overwrites each city's partition instead of appending.
    """
    offers = materialize_as_parquet(
        nullify_non_finite(
            flatten_structs(deduplicate_offers(read_table(spark, data_dir, "offers")))
        )
    )
    state_col = "address_state_code"
    city_col = "address_city"
    has_location = coalesce((col(state_col) != "") & (col(city_col) != ""), lit(False))
    output = get_job_output(spark, out_dir, "landed-offers")
    (output / "quarantine").publish(offers=offers.filter(~has_location))
    store = CsvCityStore(output / "offers", (state_col, city_col))
    store.replace(offers.filter(has_location))
    return store.read()


def replace_recollected_cities(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    objects_dir: str | None = None,
) -> DataFrame:
    """Load the landed sold objects into a store, then fully overwrite the cities re-collected in the API responses.

    Later runs are incremental and load only the cities whose objects are new or have changed.
    Returns each city's row count before and after, with the latter read from the written store.
    """
    landed = LandedRecords.of(
        filter_by_folder(load_objects(spark, data_dir, objects_dir), SOLD.api)
    ).staged()
    path_city_key = upper(
        regexp_replace("object_path", rf"\A{SOLD.api}/|\Q{LEGACY_SUFFIX}\E\z", "")
    ).alias("city_key")
    store = CityStore(get_job_output(spark, out_dir, "sold-cities"), ("city_key",))
    readable = landed.entries.filter(col("problem").isNull())
    content_hash = bit_xor(xxhash64(*RECORD_KEYS, map_entries("cells"))).alias(
        "content"
    )
    stats_before = readable.groupBy(path_city_key).agg(
        count_if(col("record_no") > 0).alias("rows_before"), content_hash
    )
    stats_before = materialize(stats_before)
    load_state = store.folder / "loaded"
    changed_cities = (
        stats_before.subtract(load_state.current().read("cities"))
        if load_state.latest()
        else stats_before
    )
    store.replace(
        lookup_join(
            landed.records().select(path_city_key, "cells"),
            changed_cities,
            ["city_key"],
            "left_semi",
        ),
        changed_cities,
    )

    responses = stage_responses(
        filter_by_api(read_table(spark, data_dir, "api_responses"), SOLD.api)
    )
    response_city_key = city_key(col("state_code"), col("city")).alias("city_key")
    collected_pages = materialize(
        pages.get_collected_pages(pages.summarize_page_outcomes(responses)).select(
            "response_id", response_city_key
        )
    )
    collected_cities = collected_pages.select(
        "city_key", lit(True).alias("is_fresh")
    ).distinct()
    collected_responses = lookup_join(
        responses, collected_pages, ["response_id"], "inner", skewed=False
    )
    store.replace(
        extract_listing_cells(collected_responses, ["city_key"]).drop("slot"),
        collected_cities,
    )
    load_state.publish(cities=stats_before)

    stats_after = store.read().groupBy("city_key").agg(count("*").alias("rows_after"))
    outcome = (
        when(col("is_fresh").isNull(), "kept")
        .when(col("rows_before").isNull(), "added")
        .otherwise("replaced")
    )
    cities = stats_before.join(collected_cities, "city_key", "full").join(
        stats_after, "city_key", "left"
    )
    return cities.select(
        "city_key", outcome.alias("outcome"), "rows_before", "rows_after"
    ).fillna(0)
