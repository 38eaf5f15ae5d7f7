"""A five-stage pipeline that turns raw documents into packed training sequences.

Every stage is a function of ``(spark, docs, sf_dir)``. All but the last return documents. Each stage's output is
materialized as Parquet in the shared directory and read back by the next stage, so losing an executor never requires
recomputing more than one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from hearthmark.llm.jobs import (
    END_OF_DOCUMENT_ID,
    PACKING_TOKENIZER_FILE,
    SECRET_SCAN_RANKS_FILE,
)
from hearthmark.llm.near_duplicates import drop_near_duplicates
from hearthmark.llm.packing import tokenize_and_chunk, assign_sequences
from hearthmark.llm.quality import drop_low_quality
from hearthmark.llm.repeats import drop_repeats
from hearthmark.llm.secret_scan import TokenEfficiencyTest, redact_secrets
from hearthmark.llm.tables import read_corpus
from hearthmark.llm.vocabularies import vocabulary_path
from hearthmark.sources.tables import repartition_if_small
from hearthmark.sources.workspace import materialize_as_parquet


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive, or outliers within their language and source."""
    return drop_low_quality(repartition_if_small(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each cluster whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return drop_near_duplicates(repartition_if_small(docs))


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and duplicate passages of over 50 words, then drop documents that end up empty."""
    return drop_repeats(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and random-looking strings."""
    return redact_secrets(
        repartition_if_small(docs),
        TokenEfficiencyTest(vocabulary_path(SECRET_SCAN_RANKS_FILE)),
    )


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, returning each chunk's token ids and position in a 4,096-token sequence."""
    return assign_sequences(
        tokenize_and_chunk(
            repartition_if_small(docs),
            vocabulary_path(PACKING_TOKENIZER_FILE),
            END_OF_DOCUMENT_ID,
        )
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("substring_dedup", substring_dedup),
    ("secret_scan", secret_scan),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
