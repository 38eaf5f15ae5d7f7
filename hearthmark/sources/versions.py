"""Atomic, versioned job output.

Spark's overwrite mode deletes the old table before writing the new one, and cannot update multiple tables atomically.
Each job therefore writes all its tables to a new version directory and commits by creating an empty marker file.
Readers only see committed versions, so a failure at any point leaves the previous output intact. Nothing is deleted or
renamed, which also suits object stores. Each output directory assumes a single writer at a time.
"""

import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearthmark.concurrency import run_concurrently
from hearthmark.sources.workspace import resolve_hadoop_path, resolve_output_dir

logger = logging.getLogger(__name__)

MARKER_DIR = "_published"


@dataclass(frozen=True)
class Version:
    """A single output version: a numbered directory of named tables."""

    spark: SparkSession
    number: int
    path: str

    def path_of(self, table: str) -> str:
        """Return the path of ``table``."""
        return f"{self.path}/{table}"

    def has(self, table: str) -> bool:
        """Return whether ``table`` exists in this version."""
        filesystem, table_path = resolve_hadoop_path(self.spark, self.path_of(table))
        return filesystem.exists(table_path)

    def write(self, **tables: DataFrame) -> None:
        """Write the tables as Parquet concurrently."""
        run_concurrently(
            self.spark,
            lambda name: tables[name].write.parquet(self.path_of(name)),
            tables,
        )

    def read(self, table: str, schema: str | StructType | None = None) -> DataFrame:
        """Read a Parquet table from this version."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path_of(table))


@dataclass(frozen=True)
class VersionedFolder:
    """A directory containing the output versions of one job."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "VersionedFolder":
        """Return an independently versioned subdirectory."""
        return VersionedFolder(self.spark, f"{self.path}/{name}")

    def versions(self) -> list[Version]:
        """List the published versions, oldest first."""
        filesystem, marker_dir = resolve_hadoop_path(
            self.spark, f"{self.path}/{MARKER_DIR}"
        )
        names = (
            [status.getPath().getName() for status in filesystem.listStatus(marker_dir)]
            if filesystem.exists(marker_dir)
            else []
        )
        published = [
            Version(self.spark, int(name.partition("-")[0]), f"{self.path}/{name}")
            for name in names
        ]
        return sorted(published, key=lambda version: (version.number, version.path))

    def latest(self) -> Version | None:
        """Return the latest published version, or None if there is none."""
        return next(reversed(self.versions()), None)

    def _required_versions(self) -> list[Version]:
        if not (versions := self.versions()):
            raise FileNotFoundError(f"Nothing has been published in {self.path}.")
        return versions

    def current(self) -> Version:
        """Return the latest published version, or raise ``FileNotFoundError`` if there is none."""
        return self._required_versions()[-1]

    def read_all(self, table: str) -> DataFrame:
        """Read the union of ``table`` across all published versions. Use this for append-only logs."""
        return read_versions(self._required_versions(), table)

    @contextmanager
    def new_version(self, number: int | None = None) -> Iterator[Version]:
        """Yield a new version to write to, and publish it if the block exits without an exception."""
        if number is None:
            latest = self.latest()
            number = latest.number + 1 if latest else 0
        # The random suffix avoids collisions with partial output from an interrupted attempt.
        name = f"{number:08d}-{uuid.uuid4().hex[:12]}"
        yield Version(self.spark, number, f"{self.path}/{name}")
        filesystem, marker_path = resolve_hadoop_path(
            self.spark, f"{self.path}/{MARKER_DIR}/{name}"
        )
        filesystem.create(marker_path, False).close()
        logger.info("Published %s/%s", self.path, name)

    def publish(self, **tables: DataFrame) -> Version:
        """Write the tables as Parquet and publish them as the next version."""
        with self.new_version() as version:
            version.write(**tables)
        return version


def get_job_output(
    spark: SparkSession, out_dir: str | None, job_name: str
) -> VersionedFolder:
    """Return the job's versioned output folder: ``out_dir`` if given, else a new one under the shared directory."""
    return VersionedFolder(spark, resolve_output_dir(spark, out_dir, job_name))


def read_versions(versions: Sequence[Version], table: str) -> DataFrame:
    """Read the union of ``table`` across one or more ``versions``."""
    return versions[0].spark.read.parquet(
        *(version.path_of(table) for version in versions)
    )
