"""Test helpers for building input tables and comparing results."""

import io
import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthmark.schemas import TABLE_SCHEMAS
from hearthmark.sources.versions import Version, VersionedFolder


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


class Tables:
    """A directory of input tables. Each call to :meth:`add` appends one Parquet file to the named table."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.path = str(folder)

    def add(self, name: str, rows: Iterable[Mapping]) -> "Tables":
        table_dir = self.folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema),
            table_dir / f"part-{len(os.listdir(table_dir))}.parquet",
        )
        return self


def read_input_table(data_dir: str, name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def get_published_version(spark: SparkSession, path: str) -> Version:
    """Return the currently published version of a job's output."""
    return VersionedFolder(spark, path).current()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def _normalize_value(value):
    if isinstance(value, datetime):
        return (
            value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
        )
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(row: tuple) -> tuple:
    """Sort by exactly comparable values first, so floating-point rounding does not change the row order."""
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float | tuple)
    ]
    return exact_values, repr(row)


def to_sorted_rows(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Convert a result to sorted tuples, normalizing lists to tuples and timestamps to UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return sorted(
        map(
            _normalize_value,
            result.to_pylist() if isinstance(result, pa.Table) else result,
        ),
        key=_sort_key,
    )


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both results contain the same rows, ignoring order and comparing floats within ``tolerance``."""
    actual, expected = to_sorted_rows(actual), to_sorted_rows(expected)
    mismatches = [
        pair for pair in zip(actual, expected) if not _is_close(*pair, tolerance)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first (actual, expected): {mismatches[0]}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> list[tuple]:
    """Assert that ``df`` has the same columns and rows as the result of ``sql``, and return its sorted rows."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
    return to_sorted_rows(actual)


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan of ``df`` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def assert_near_quantile(estimate: float, values, quantile: float) -> None:
    """Assert that the relative rank of ``estimate`` in the array ``values`` is within 0.01 of ``quantile``."""
    assert (values < estimate - 1e-9).mean() <= quantile + 0.01 and (
        values <= estimate + 1e-9
    ).mean() >= quantile - 0.01


def relative_absolute_error(predictions_df: DataFrame) -> float:
    """Return the mean absolute error of the predictions divided by that of a baseline predicting the mean label."""
    pdf = predictions_df.select("label", "prediction").toPandas()
    return (pdf.label - pdf.prediction).abs().mean(skipna=False) / (
        pdf.label - pdf.label.mean()
    ).abs().mean()
