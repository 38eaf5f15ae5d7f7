"""Exactly-once streaming sinks: each micro-batch commits all its tables as one version, numbered by batch ID."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from hearthmark.operators.ordered import first_row_per_group
from hearthmark.session import unless_set
from hearthmark.sources.tables import create_small_df
from hearthmark.sources.versions import VersionedFolder, read_versions
from hearthmark.sources.workspace import materialize

# Keyed tables write a full snapshot at this interval, which bounds the number of versions a reader has to merge.
BATCHES_PER_SNAPSHOT = 32

# Duplicates are detected no matter how late they arrive, so the state must be able to grow beyond the heap.
ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Maps a micro-batch and its batch ID to the tables to write, keyed by table name.
BatchTablesFn = Callable[[DataFrame, int], Mapping[str, DataFrame]]


def process_available_batches(
    stream_df: DataFrame,
    output: VersionedFolder,
    tables_fn: BatchTablesFn,
    mode: str = "append",
) -> None:
    """Process all data that has arrived in ``stream_df`` since the last checkpoint and write it to ``output``.

    Spark replays the unfinished batch after a restart. Writes are idempotent: a committed batch is not written again.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize even an already committed batch, because computing it is what updates the streaming state.
        materialized_df = materialize(batch_df)
        latest_version = output.latest()
        if latest_version is None or latest_version.number < batch_id:
            with output.new_version(batch_id) as version:
                version.write(**tables_fn(materialized_df, batch_id))

    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{output.path}/checkpoint"
    )
    with unless_set(stream_df.sparkSession, ROCKSDB_STATE_STORE_CONFIG):
        query = writer.foreachBatch(write_batch).trigger(availableNow=True).start()
    query.awaitTermination()


def read_append_table(
    output: VersionedFolder, table: str, schema: str | StructType
) -> DataFrame:
    """Read an append-only table as the union of all its versions."""
    versions = output.versions()
    return (
        read_versions(versions, table)
        if versions
        else create_small_df(output.spark, [], schema)
    )


def read_overwrite_table(
    output: VersionedFolder, table: str, schema: str | StructType
) -> DataFrame:
    """Read the latest version of a small table that every batch overwrites."""
    latest_version = output.latest()
    return (
        latest_version.read(table, schema)
        if latest_version
        else create_small_df(output.spark, [], schema)
    )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key. Between snapshots, batches write only the changed rows."""

    output: VersionedFolder
    name: str
    keys: Sequence[str]
    schema: str | StructType

    def read(self) -> DataFrame:
        """Return the latest committed row for each key."""
        versions = self.output.versions()
        if not versions:
            return create_small_df(self.output.spark, [], self.schema)
        snapshot_batch_id = (
            versions[-1].number - versions[-1].number % BATCHES_PER_SNAPSHOT
        )
        active_versions = [
            version for version in versions if version.number >= snapshot_batch_id
        ]
        df = read_versions(active_versions, self.name)
        return (
            first_row_per_group(df, self.keys, [desc("_batch")])
            if len(active_versions) > 1
            else df
        ).drop("_batch")

    def merged(self, changes_df: DataFrame) -> DataFrame:
        """Return the current table with ``changes_df`` upserted, without writing it."""
        return changes_df.unionByName(
            self.read().join(changes_df, list(self.keys), "left_anti")
        )

    def layer(self, changes_df: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        """Return the snapshot or delta that batch ``batch_id`` must write to upsert ``changes_df``."""
        df = (
            self.merged(changes_df)
            if batch_id % BATCHES_PER_SNAPSHOT == 0
            else changes_df
        )
        return {self.name: df.withColumn("_batch", lit(batch_id))}
