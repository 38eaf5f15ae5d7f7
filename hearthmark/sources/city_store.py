"""Listing stores that overwrite one city's data in full while leaving all other cities unchanged."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    create_map,
    lit,
    pmod,
    try_element_at,
    xxhash64,
)

from hearthmark.functions.text import safe_folder_name
from hearthmark.operators.joins import lookup_join
from hearthmark.sources.csv_files import read_csv, write_csv
from hearthmark.sources.csv_folders import (
    arrow_reaches,
    read_csv_folders,
    write_csv_folders,
)
from hearthmark.sources.tables import shuffle_partition_count
from hearthmark.sources.versions import Version, VersionedFolder, read_versions
from hearthmark.sources.workspace import materialize


@dataclass(frozen=True)
class CityStore:
    """Versioned Parquet store of listings. A city is identified by the ``keys`` columns, which must be non-null.

    Each version contains only the cities written by that run. Reads take each city from the latest version that has it.
    """

    folder: VersionedFolder
    keys: tuple[str, ...]

    def replace(self, listings: DataFrame, cities: DataFrame | None = None) -> None:
        """Overwrite the data for ``cities`` with ``listings``. Defaults to the cities present in ``listings``."""
        cities = (listings if cities is None else cities).select(*self.keys).distinct()
        with self.folder.new_version() as version:
            self._write(version, listings)
            version.write(cities=cities.withColumn("_version", lit(version.number)))

    def read(self) -> DataFrame:
        """Return the current listings of all cities. Columns missing from a version are null for its cities."""
        return self._current(())

    def listing_counts(self) -> DataFrame:
        """Return the ``count`` of current listings for each non-empty city, computed from the stored files."""
        return self._current(self.keys).groupBy(*self.keys).count()

    def _current(self, columns: Sequence[str]) -> DataFrame:
        latest = self.folder.current()
        versions = self.folder.versions()
        if len(versions) == 1:
            return self._read(latest, columns)
        cities = read_versions(versions, "cities")
        latest_by_city = materialize(
            cities.groupBy(*self.keys).agg(F.max("_version").alias("_version"))
        )
        active_numbers = {
            latest.number,
            *latest_by_city.agg(collect_set("_version")).first()[0],
        }
        active_versions = [
            version for version in versions if version.number in active_numbers
        ]
        dfs = [
            self._read(version, columns).withColumn("_version", lit(version.number))
            for version in active_versions
        ]
        combined = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
        )
        current = lookup_join(
            combined, latest_by_city, [*self.keys, "_version"], "left_semi"
        )
        return current.select(*combined.drop("_version").columns)

    def _write(self, version: Version, listings: DataFrame) -> None:
        version.write(listings=listings)

    def _read(self, version: Version, columns: Sequence[str]) -> DataFrame:
        return version.read("listings").select(*(columns or ["*"]))


class CsvCityStore(CityStore):
    """Store of listings as gzip CSV with headers, partitioned by state and city. The ``keys`` are those two columns.

    Each version has a ``files`` manifest, which avoids directory listing. On file systems that only Hadoop can access,
    the store falls back to Spark's CSV writer and reader, which are much slower per city.
    """

    def _dealt(self, listings: DataFrame) -> DataFrame:
        """Repartition so that most cities get one task and file, salting large cities in proportion to their size.

        Row counts are computed from the keys alone. Range partitioning would compute every column twice, once for sampling.
        """
        num_partitions = shuffle_partition_count(listings.sparkSession)
        city_hash = xxhash64(*self.keys)
        counts = materialize(listings.groupBy(city_hash.alias("place")).count())
        target_rows = (counts.agg(F.sum("count")).first()[0] or 0) // num_partitions + 1
        large_cities = (
            counts.select("place", ceil(col("count") / target_rows))
            .filter(col("count") > target_rows)
            .collect()
        )
        num_salts_by_city = create_map(
            *(lit(value).cast("bigint") for row in large_cities for value in row)
        )
        salt = (
            pmod(
                xxhash64(*listings.columns),
                try_element_at(num_salts_by_city, city_hash),
            )
            if large_cities
            else lit(0)
        )
        partition_id = pmod(city_hash, lit(num_partitions)) + coalesce(salt, lit(0))
        return listings.repartitionById(
            num_partitions, (partition_id % num_partitions).cast("int")
        )

    def _write(self, version: Version, listings: DataFrame) -> None:
        state, city = self.keys
        repartitioned = self._dealt(listings)
        partition_columns = {
            "by-state": safe_folder_name(col(state)),
            "by-city": safe_folder_name(col(city)),
        }
        if arrow_reaches(version.spark, path := version.path_of("listings")):
            version.write(
                files=write_csv_folders(repartitioned, path, partition_columns)
            )
        else:
            write_csv(repartitioned, path, partition_columns, compression="gzip")
        version.write(schema=listings.limit(0))

    def _read(self, version: Version, columns: Sequence[str]) -> DataFrame:
        path = version.path_of("listings")
        schema = version.read("schema").schema
        if version.has("files"):
            listings = read_csv_folders(
                version.read("files", "file STRING"), path, schema, columns
            )
        else:
            listings = read_csv(version.spark, path, schema).select(*(columns or ["*"]))
        return listings.fillna("", self.keys)
