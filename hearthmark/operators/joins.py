"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
)

from hearthmark.sources.workspace import materialize

BROADCAST_BYTES = 32 << 20

# A key is hot if it holds more than 1 / MAX_HOT_KEYS of the rows, so there are always fewer than MAX_HOT_KEYS of them.
MAX_HOT_KEYS = 4096


@dataclass(frozen=True)
class LookupTable:
    """A table with at most one row per join key, materialized and measured once for reuse across joins."""

    table: DataFrame
    keys: Sequence[str]
    size: int

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> "LookupTable":
        """Materialize ``table`` and measure its size in bytes, since Spark's estimate is unreliable after a filter."""
        observation = Observation()
        size = F.sum(octet_length(to_json(struct("*")))).alias("size")
        table = materialize(table.observe(observation, size))
        return cls(table, keys, observation.get["size"] or 0)

    def join_to(
        self, rows: DataFrame, how: str = "left", skewed: bool = True
    ) -> DataFrame:
        """Broadcast the table if it is small; otherwise shuffle both sides, with hot keys salted if ``skewed``."""
        if self.size <= BROADCAST_BYTES:
            return rows.join(broadcast(self.table), list(self.keys), how)
        return (
            salted_join(rows, self.table, self.keys, how)
            if skewed
            else rows.join(self.table, list(self.keys), how)
        )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    skewed: bool = True,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has at most one row per join key. Null keys never match.

    ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'. Pass ``skewed=False`` if the keys are unique in ``rows``,
    so that a large join can skip the scan that counts rows per key.
    """
    return LookupTable.of(table, keys).join_to(rows, how, skewed)


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a shuffle join that salts each hot key, spreading its rows across tasks in proportion to its row count.

    Only the rows of ``table`` with hot keys are replicated, once per salt value.
    """
    key_counts = materialize(rows.groupBy(*keys).agg(count("*").alias("_rows")))
    rows_per_salt = (key_counts.agg(F.sum("_rows")).first()[0] or 0) // MAX_HOT_KEYS + 1
    hot_keys = key_counts.filter(col("_rows") > rows_per_salt).select(
        struct(*keys).alias("_hot_key"),
        ceil(col("_rows") / rows_per_salt).cast("int").alias("_salts"),
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        # Struct comparison treats null fields as equal, so rows with null keys are salted too.
        return (
            df.withColumn("_hot_key", struct(*keys))
            .join(broadcast(hot_keys), "_hot_key", "left")
            .drop("_hot_key")
        )

    num_salts = coalesce("_salts", lit(1))
    salted_rows = (
        with_salt_count(rows)
        .withColumn("_salt", spark_partition_id() % num_salts)
        .drop("_salts")
    )
    replicated_table = (
        with_salt_count(table)
        .withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
        .drop("_salts")
    )
    return salted_rows.join(replicated_table, [*keys, "_salt"], how).drop("_salt")
