"""Corpus table schemas and column helpers shared by all document operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

TABLE_SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from the Parquet file or directory ``<name>.parquet``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def null_to_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if that column exists."""
    docs = docs.withColumn("text", text)
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
