"""Read and write heavily partitioned gzip CSV, at a cost that scales with data size rather than file count.

Spark's file writer commits partition directories on a single thread, and its reader lists them all up front. Here,
tasks write files directly to their final paths and record them in a manifest, which is distributed across the read
tasks. The file format matches :mod:`hearthmark.sources.csv_files` and is compatible with any CSV reader.
"""

import csv
import gzip
import io
import sys
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    from_json,
    lit,
    struct,
    to_csv,
    to_json,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from hearthmark.sources.csv_files import CSV_OPTIONS, RECORDS_PER_FILE, is_nested
from hearthmark.sources.tables import shuffle_partition_count
from hearthmark.sources.workspace import qualified_uri

MANIFEST_SCHEMA = pa.schema({"file": pa.string()})
FILES_PER_BATCH = 4096
CHARACTERS_PER_BATCH = 1 << 20


def arrow_reaches(spark: SparkSession, path: str) -> bool:
    """Return whether tasks can access ``path`` through a PyArrow file system, without Hadoop."""
    try:
        filesystem, root = fs.FileSystem.from_uri(qualified_uri(spark, path))
        filesystem.get_file_info(root)
    except (pa.ArrowException, OSError, ValueError):
        return False
    return True


def _write_file_atomically(
    files: fs.FileSystem, path: str, lines: Iterable[bytes]
) -> None:
    """Gzip ``lines`` to a temporary file, then rename it to ``path``, overwriting any earlier attempt's output."""
    parent_dir = path.rpartition("/")[0]
    compressor = zlib.compressobj(wbits=zlib.MAX_WBITS | 16)
    temp_path = f"{parent_dir}/_writing-{uuid.uuid4().hex}"
    files.create_dir(parent_dir)
    with files.open_output_stream(temp_path, compression=None) as stream:
        stream.writelines(filter(None, map(compressor.compress, lines)))
        stream.write(compressor.flush())
    files.move(temp_path, path)


def write_csv_folders(
    rows: DataFrame, path: str, partition_columns: Mapping[str, Column]
) -> DataFrame:
    """Write ``rows`` as CSV partitioned by ``partition_columns``, and return a manifest of the files.

    Partition values must be safe to use as directory names. The files are written as a side effect of computing the
    manifest, so materialize it once. Task retries are safe.
    """
    uri = qualified_uri(rows.sparkSession, path)
    max_records = RECORDS_PER_FILE
    header = (
        ",".join('"{}"'.format(name.replace('"', '""')) for name in rows.columns) + "\n"
    ).encode()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
        (filesystem, root), partition_id = (
            fs.FileSystem.from_uri(uri),
            TaskContext.get().partitionId(),
        )
        pairs = (pair for batch in batches for pair in zip(*batch.to_pydict().values()))
        for partition_dir, group in groupby(pairs, itemgetter(0)):
            lines = map(itemgetter(1), group)
            for file_index, first_line in enumerate(lines):
                file = (
                    f"{partition_dir}/part-{partition_id:05d}-{file_index:03d}.csv.gz"
                )
                _write_file_atomically(
                    filesystem,
                    f"{root}/{file}",
                    chain([header, first_line], islice(lines, max_records - 1)),
                )
                yield file

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_paths = write_files(batches)
        while path_batch := list(islice(file_paths, FILES_PER_BATCH)):
            yield pa.record_batch([path_batch], schema=MANIFEST_SCHEMA)

    csv_columns = (
        to_json(f.name).alias(f.name) if is_nested(f.dataType) else f.name
        for f in rows.schema
    )
    record = to_csv(struct(*csv_columns), {**CSV_OPTIONS, "quoteAll": True})
    partition_path = concat_ws(
        "/",
        *(concat(lit(f"{name}="), value) for name, value in partition_columns.items()),
    )
    lines_df = rows.select(
        partition_path.alias("folder"),
        concat(record, lit("\n")).cast("binary").alias("line"),
    )
    return lines_df.sortWithinPartitions("folder").mapInArrow(
        write_partition, from_arrow_schema(MANIFEST_SCHEMA)
    )


def _read_records(
    files: fs.FileSystem, path: str, column_count: int
) -> Iterator[list[str]]:
    with files.open_input_stream(path, compression=None) as stream:
        lines = io.TextIOWrapper(
            gzip.GzipFile(fileobj=stream, mode="rb"), encoding="utf-8", newline="\n"
        )
        for record in islice(csv.reader(lines, strict=True), 1, None):
            if len(record) != column_count:
                raise csv.Error(
                    f"A record of {path} has {len(record)} cells instead of {column_count}."
                )
            yield record


def _to_record_batch(records: list[list[str]], names: list[str]) -> pa.RecordBatch:
    columns = (pa.array(values, pa.string()) for values in zip(*records))
    return pa.record_batch(
        [pc.if_else(pc.equal(column, ""), None, column) for column in columns],
        names=names,
    )


def read_csv_folders(
    manifest: DataFrame, path: str, schema: StructType, columns: Sequence[str] = ()
) -> DataFrame:
    """Read the output of :func:`write_csv_folders` using ``schema``. A missing or corrupt file fails the read.

    Spark cannot prune columns from this scan, so pass ``columns`` to select a subset. Records are still parsed in full.
    """
    uri = qualified_uri(manifest.sparkSession, path)
    names = list(columns or schema.names)
    column_count = len(schema)
    column_indices = [schema.names.index(name) for name in columns]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(sys.maxsize)
        (filesystem, root), records, buffered_chars = fs.FileSystem.from_uri(uri), [], 0
        for file in (file for batch in batches for file in batch["file"].to_pylist()):
            for record in _read_records(filesystem, f"{root}/{file}", column_count):
                records.append(
                    [record[index] for index in column_indices]
                    if column_indices
                    else record
                )
                buffered_chars += len(",".join(records[-1])) + 1
                if buffered_chars >= CHARACTERS_PER_BATCH:
                    yield _to_record_batch(records, names)
                    records, buffered_chars = [], 0
        if records:
            yield _to_record_batch(records, names)

    def cast_column(field: StructField) -> Column:
        column = col(field.name)
        data_type = field.dataType
        return (
            from_json(column, data_type)
            if is_nested(data_type)
            else column.cast(data_type)
        ).alias(field.name)

    repartitioned_df = manifest.repartition(
        shuffle_partition_count(manifest.sparkSession), "file"
    )
    raw_df = repartitioned_df.mapInArrow(
        read_partition, StructType([StructField(name, StringType()) for name in names])
    )
    return raw_df.select(*(cast_column(schema[name]) for name in names))
