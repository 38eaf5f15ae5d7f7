"""Flatten structs and maps into top-level columns."""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, transform
from pyspark.sql.types import StructType


def flatten_structs(rows: DataFrame) -> DataFrame:
    """Recursively replace each struct column with ``<struct>_<field>`` columns. Arrays are left unchanged."""

    def flatten_column(column: Column, name: str, data_type) -> Iterator[Column]:
        if isinstance(data_type, StructType):
            for field in data_type:
                yield from flatten_column(
                    column[field.name], f"{name}_{field.name}", field.dataType
                )
        else:
            yield column.alias(name)

    return rows.select(
        *(
            leaf
            for f in rows.schema
            for leaf in flatten_column(col(f"`{f.name}`"), f.name, f.dataType)
        )
    )


def collect_distinct_names(names: DataFrame) -> list[str]:
    """Collect the sorted, distinct values of a single-column DataFrame of names, for building an output schema."""
    return sorted(name for (name,) in names.distinct().collect())


def column_names(names: Sequence[str], reserved: Iterable[str] = ()) -> dict[str, str]:
    """Map each of ``names`` to a unique column name that needs no quoting.

    Spark column names are case-insensitive. On a collision, the plain lowercase name takes precedence and the others
    get a '_' suffix.
    """
    used_names = {name.lower() for name in reserved}
    mapping = {}
    for name in sorted(names, key=lambda name: not re.fullmatch(r"[a-z0-9_.]+", name)):
        candidate = re.sub(r"\W", "_", name) or "unnamed"
        while candidate.lower() in used_names:
            candidate += "_"
        used_names.add(candidate.lower())
        mapping[name] = candidate
    return {name: mapping[name] for name in names}


def flat_cell(rows: DataFrame, name: str) -> Column:
    """Return the string column that :func:`map_to_columns` created for a dotted ``name``, or null if it is missing."""
    column = column_names([name])[name]
    return col(column) if column in rows.columns else lit(None).cast("string")


def with_map_columns(rows: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Add a string column for each entry of ``names``, which maps keys of the ``cells`` map to column names."""
    # Extract all values at once; with separate lookups, each column would decode the map keys from the Parquet scan again.
    values = transform(
        lit(list(names)).cast("array<string>"), lambda name: col("cells")[name]
    )
    columns = {
        column: expr(f"_picked[{index}]") for index, column in enumerate(names.values())
    }
    return rows.withColumn("_picked", values).withColumns(columns).drop("_picked")


def map_to_columns(
    rows: DataFrame, names: Sequence[str], numeric_names: Iterable[str] = ()
) -> DataFrame:
    """Replace the ``cells`` map with a column for each of ``names``: double for ``numeric_names``, otherwise string."""
    columns = column_names(names, [*rows.columns, "_picked"])
    flat_df = with_map_columns(rows, columns).withColumns(
        {columns[n]: col(columns[n]).cast("double") for n in numeric_names}
    )
    return flat_df.drop("cells")
