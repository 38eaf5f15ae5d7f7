"""Records parsed from landed objects. Schemas vary by object, so each record is a map from column name to value."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_sort,
    bool_and,
    col,
    count,
    element_at,
    explode,
    map_from_entries,
    map_keys,
    min_by,
    posexplode,
    posexplode_outer,
    struct,
    substring_index,
    transform,
    when,
)

from hearthmark.functions.numbers import parse_number
from hearthmark.functions.text import clean_cell, fingerprint
from hearthmark.operators.flatten import (
    map_to_columns,
    collect_distinct_names,
    flat_cell,
)
from hearthmark.operators.joins import lookup_join
from hearthmark.operators.ordered import sum_before, summary_with_running
from hearthmark.operators.responses import MEASURE_PATHS
from hearthmark.sources.objects import read_chunks
from hearthmark.sources.workspace import materialize_as_parquet

RECORD_KEYS = ("object_path", "record_no")

# Columns required for data preparation, mapped to their source field paths.
SALE_TEXT_PATHS = {"prop_type": "prop_type", "state_code": "address.state_code"}
SALE_NUMERIC_PATHS = {**MEASURE_PATHS, "price": "price"}
SALE_FIELD_PATHS = (*SALE_TEXT_PATHS.values(), *SALE_NUMERIC_PATHS.values())


def _record_no() -> Column:
    return (col("first_record_no") + col("index")).alias("record_no")


def explode_raw_records(chunks: DataFrame) -> DataFrame:
    """Explode chunks into raw records with ``cells`` in source order. Empty cells become null; the header is record 0."""
    records = chunks.select(
        "object_path", "first_record_no", posexplode("records").alias("index", "record")
    )
    cells = transform("record", lambda cell: when(cell != "", cell))
    return records.select("object_path", _record_no(), cells.alias("cells"))


def explode_cleaned_records(chunks: DataFrame) -> DataFrame:
    """Return ``object_path``, ``problem``, ``record_no`` and ``cells`` for each record and each unreadable object.

    ``cells`` maps cleaned column names to cleaned, non-empty values. It is sorted by name, so equal records have equal
    maps regardless of their source schema. The header, record 0, has an entry for every column.
    """
    column_names = col("names")
    column_positions = transform(
        array_sort(array_distinct(column_names)),
        lambda name: struct(
            name.alias("name"),
            array_position(column_names, name).cast("int").alias("place"),
        ),
    )
    records = (
        chunks.withColumn("names", transform("header", clean_cell))
        .withColumn("layout", column_positions)
        .select("*", posexplode_outer("records").alias("index", "record"))
        .select("object_path", "problem", _record_no(), "layout", "record")
    )
    map_entries = transform(
        "layout",
        lambda field: struct(
            field["name"],
            clean_cell(element_at("record", field["place"])).alias("cell"),
        ),
    )
    non_empty_entries = F.filter(
        map_entries, lambda entry: (entry["cell"] != "") | (col("record_no") == 0)
    )
    return records.select(
        "object_path",
        "problem",
        "record_no",
        map_from_entries(non_empty_entries).alias("cells"),
    )


def _deduplicate_by_content(entries: DataFrame) -> DataFrame:
    first_record = min_by(
        struct(*entries.drop("content").columns), struct(*RECORD_KEYS)
    ).alias("first")
    return (
        entries.groupBy("content")
        .agg(first_record, count("*").alias("copies"))
        .select("first.*", "copies")
    )


@dataclass(frozen=True)
class LandedRecords:
    """Views over the output of :func:`explode_cleaned_records`.

    Headers and read errors share a DataFrame with the records, so a single scan serves every view.
    """

    entries: DataFrame

    @classmethod
    def of(cls, objects: DataFrame) -> "LandedRecords":
        """Parse the records in ``objects``, which may be a streaming DataFrame."""
        return cls(explode_cleaned_records(read_chunks(objects)))

    def staged(self) -> "LandedRecords":
        """Materialize the entries as Parquet so that multiple views do not recompute them."""
        return LandedRecords(materialize_as_parquet(self.entries))

    def with_content(self) -> DataFrame:
        """Add a ``content`` hash that matches only for records with the same column names and values."""
        metadata_object_path = when(col("record_no") > 0, None).otherwise(
            col("object_path")
        )
        return self.entries.withColumn(
            "content",
            fingerprint(struct("cells", metadata_object_path.alias("object"))),
        )

    def distinct(self) -> "LandedRecords":
        """Deduplicate records, keeping the first by object path and record number and counting its ``copies``."""
        return LandedRecords(_deduplicate_by_content(self.with_content()))

    def distinct_sales(self) -> "LandedRecords":
        """Like :meth:`distinct`, but replace ``cells`` with :func:`typed_sale_columns` so no other cells are shuffled."""
        flat_df = map_to_columns(self.with_content(), SALE_FIELD_PATHS)
        return LandedRecords(
            _deduplicate_by_content(
                flat_df.select(
                    *RECORD_KEYS, "problem", "content", *typed_sale_columns(flat_df)
                )
            )
        )

    def records(self) -> DataFrame:
        """Return ``object_path``, the one-based ``record_no`` and ``cells`` for each record in the readable objects."""
        return self.entries.filter(col("record_no") > 0).drop("problem")

    def unreadable(self) -> DataFrame:
        """Return ``object_path`` and ``problem`` for each skipped object."""
        return self.entries.filter(col("problem").isNotNull()).select(
            "object_path", "problem"
        )

    def headers(self) -> DataFrame:
        """Return one row per readable object, with its column ``names``."""
        return self.entries.filter(col("record_no") == 0).select(
            "object_path", map_keys("cells").alias("names")
        )

    def united_names(self) -> list[str]:
        """Return the union of column names across all objects."""
        return collect_distinct_names(self.headers().select(explode("names")))

    def column_profiles(self) -> DataFrame:
        """Profile each object's columns: non-empty and non-numeric counts, plus min and max for numeric columns."""
        cells = self.entries.select(
            *RECORD_KEYS, explode("cells").alias("column_name", "cell")
        )
        cells = cells.withColumn("cell", when(col("record_no") > 0, col("cell")))
        profiles = (
            cells.withColumn("number", parse_number(col("cell")))
            .groupBy("object_path", "column_name")
            .agg(
                count("cell").alias("filled"),
                (count("cell") - count("number")).alias("non_numbers"),
                F.min("number").alias("lowest"),
                F.max("number").alias("highest"),
            )
        )
        is_numeric = col("non_numbers") == 0
        min_max_cols = {
            name: when(is_numeric, col(name)) for name in ("lowest", "highest")
        }
        return profiles.withColumns(
            {"numeric_in_object": is_numeric, "folder": object_folder(), **min_max_cols}
        )


def object_folder() -> Column:
    """Return the prefix of ``object_path`` before the first '/'."""
    return substring_index("object_path", "/", 1)


def infer_folder_types(profiles: DataFrame) -> DataFrame:
    """Flag a column as ``numeric_in_folder`` if none of the folder's objects has a non-numeric value in it."""
    return profiles.groupBy("folder", "column_name").agg(
        bool_and("numeric_in_object").alias("numeric_in_folder")
    )


def typed_sale_columns(flat_df: DataFrame) -> list[Column]:
    """Build the typed columns for data preparation from flattened string columns. Unparseable numbers become null."""
    text_cols = (
        flat_cell(flat_df, path).alias(name) for name, path in SALE_TEXT_PATHS.items()
    )
    numeric_cols = (
        parse_number(flat_cell(flat_df, path)).alias(name)
        for name, path in SALE_NUMERIC_PATHS.items()
    )
    return [*text_cols, *numeric_cols]


def with_row_ids(records: DataFrame, source_df: DataFrame) -> DataFrame:
    """Add a unique ``row_id`` that increases with object path and record number, sorting only the objects.

    Per-object offsets are computed from ``source_df``, the stored table that ``records`` derives from, to avoid
    recomputing downstream transformations.
    """
    objects = source_df.groupBy("object_path").agg(F.max("record_no").alias("last"))
    offsets = summary_with_running(
        objects, [], ["object_path"], offset=sum_before(col("last"))
    ).drop("last")
    row_id = (col("offset") + col("record_no")).alias("row_id")
    return lookup_join(records, offsets, ["object_path"]).select(
        row_id, *records.columns
    )
