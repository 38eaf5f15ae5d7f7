"""CSV reader and writer that round-trip data losslessly, except that empty strings are read back as null."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, to_json
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from hearthmark.functions.dates import EXACT_TIME_FORMAT

# RFC 4180: escape quotes by doubling instead of with backslashes, allow quoted line breaks, and preserve whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": EXACT_TIME_FORMAT,
    "timeZone": "UTC",
}

# Gzip and multiline CSV files are not splittable, so the writer caps the number of records per file.
RECORDS_PER_FILE = 1_000_000


def is_nested(data_type: DataType) -> bool:
    """Return whether ``data_type`` is an array, map or struct, all of which are serialised as JSON."""
    return isinstance(data_type, ArrayType | MapType | StructType)


def write_csv(
    df: DataFrame,
    path: str,
    partition_columns: Mapping[str, Column] | None = None,
    **options,
) -> None:
    """Write ``df`` as CSV with headers, partitioned by ``partition_columns``. Nested values are serialised as JSON."""
    partition_columns = dict(partition_columns or {})
    json_columns = {
        field.name: to_json(field.name)
        for field in df.schema
        if is_nested(field.dataType)
    }
    writer = df.withColumns({**json_columns, **partition_columns}).write.partitionBy(
        *partition_columns
    )
    writer.options(
        **CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=RECORDS_PER_FILE, **options
    ).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, **options
) -> DataFrame:
    """Read files written by :func:`write_csv` using ``schema``. Fails on any record that does not match the schema."""
    csv_schema = StructType(
        [
            StructField(f.name, StringType() if is_nested(f.dataType) else f.dataType)
            for f in schema
        ]
    )
    reader = spark.read.schema(csv_schema).options(
        **CSV_OPTIONS, multiLine=True, mode="FAILFAST", maxColumns=2 * len(schema)
    )
    df = reader.options(**options).csv(path)
    return df.select(
        *(
            (
                from_json(f.name, f.dataType).alias(f.name)
                if is_nested(f.dataType)
                else f.name
            )
            for f in schema
        )
    )
