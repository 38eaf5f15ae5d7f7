"""Manage the shared directory used for checkpoints (to truncate lineage) and default job output."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A cluster must name that folder, as every executor has to reach it. Only a session on a single machine may leave
    the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="hearthmark-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, out_dir: str | None, job_name: str) -> str:
    """Return ``out_dir`` if given, else a unique path for the job under the shared directory."""
    return out_dir or f"{get_shared_dir(spark)}/{job_name}-{uuid.uuid4().hex}"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified, PyArrow-compatible URI that resolves identically on every node."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        filesystem.makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )


def partition_count(df: DataFrame) -> int:
    """Return the number of partitions in ``df``, which should be a scan or a materialized table."""
    return df.rdd.getNumPartitions()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so it is computed once and survives executor loss."""
    get_shared_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    # If AQE coalesced a small result into one partition, making that explicit avoids downstream shuffles.
    return (
        checkpointed_df.coalesce(1)
        if partition_count(checkpointed_df) == 1
        else checkpointed_df
    )


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet. Use for large data that downstream steps read only in part."""
    spark = df.sparkSession
    path = resolve_output_dir(spark, None, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
