"""Read input tables with their declared schemas. Each is a Parquet file or directory named ``<table>.parquet``."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthmark.schemas import TABLE_SCHEMAS
from hearthmark.sources.workspace import partition_count

# Limit each micro-batch to about one full input split per core, regardless of backlog size.
STREAM_BYTES_PER_CORE = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a streaming DataFrame that picks up new files."""
    max_batch_bytes = STREAM_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    # The braces turn the path into a glob, which lets the file source accept a single file as well as a directory.
    path_glob = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(path_glob)
    )


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the partition count for shuffles of small, expensive-to-process rows that AQE must not coalesce."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_if_small(df: DataFrame, scan_df: DataFrame | None = None) -> DataFrame:
    """Repartition a batch ``df`` across all cores if ``scan_df`` (default: ``df``) has fewer partitions than cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.isStreaming
        or partition_count(df if scan_df is None else scan_df) >= num_cores
    ):
        return df
    return df.repartition(num_cores)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows of statistics or settings. Scans need no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)
