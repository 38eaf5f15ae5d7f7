"""Tests that city stores avoid unnecessary reads and recomputation when writing and counting listings."""

import pytest
from pyspark.sql.functions import col, lit, udf, when

from hearthmark.sources.city_store import CityStore, CsvCityStore
from hearthmark.sources.versions import VersionedFolder
from tests.support import assert_same_rows

CITY_KEY = ("state_code", "city")


@pytest.mark.parametrize("kind", [CityStore, CsvCityStore])
def test_listing_counts_prune_non_key_columns(spark, out_dir, kind):
    store = kind(VersionedFolder(spark, out_dir), CITY_KEY)
    for cities in (["ELM", "ELM", "OAK", "OAK", ""], ["OAK"]):
        listings_df = spark.createDataFrame(
            [(city, "AA") for city in cities], "city STRING, state_code STRING"
        )
        store.replace(listings_df.select(lit('two\n"lines"').alias("remarks"), "*"))
    counts_df = store.listing_counts()
    assert_same_rows(counts_df, [("AA", "ELM", 2), ("AA", "OAK", 1), ("AA", "", 1)])
    assert "remarks" not in counts_df._jdf.queryExecution().executedPlan().toString()


def test_replace_computes_each_listing_once_and_splits_only_large_cities(
    spark, out_dir, tmp_path
):
    udf_calls = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda row_id: udf_calls.add(1) or str(row_id))
    city_col = when(col("id") < 990, "ELM").otherwise("OAK").alias("city")
    listings_df = spark.range(1000).select(
        lit("AA").alias("state_code"), city_col, counting_udf("id").alias("remarks")
    )
    store = CsvCityStore(VersionedFolder(spark, out_dir), CITY_KEY)
    store.replace(listings_df)
    assert udf_calls.value == 1000
    assert_same_rows(
        store.read(),
        [
            ("AA", "ELM" if row_id < 990 else "OAK", str(row_id))
            for row_id in range(1000)
        ],
    )
    partition_dirs = [file.parent for file in tmp_path.rglob("part-*.csv.gz")]
    small_city_file_count, large_city_file_count = sorted(
        map(partition_dirs.count, set(partition_dirs))
    )
    assert small_city_file_count == 1 and large_city_file_count >= 8
