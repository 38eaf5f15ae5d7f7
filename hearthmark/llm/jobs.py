"""Jobs that run the corpus operators on full tables and summarize their output as counts and digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from hearthmark.llm.bpe import BytePairCodec
from hearthmark.llm.language import LanguageModel, identify_languages
from hearthmark.llm.near_duplicates import SimilaritySettings, cluster_documents
from hearthmark.llm.packing import (
    DEFAULT_SEQUENCE_LENGTH,
    tokenize_and_chunk,
    assign_sequences,
)
from hearthmark.llm.quality import evaluate_quality
from hearthmark.llm.repeats import find_repeats
from hearthmark.llm.secret_scan import (
    RANDOM_KIND,
    SECRET_PATTERNS,
    TokenEfficiencyTest,
    find_secrets,
)
from hearthmark.llm.tables import read_corpus
from hearthmark.llm.vocabularies import token_count, vocabulary_path
from hearthmark.llm.warc import read_warc, write_warc
from hearthmark.sources.tables import repartition_if_small
from hearthmark.sources.workspace import resolve_output_dir

SECRET_SCAN_RANKS_FILE = "byte_bpe_50k.tiktoken"
ENCODING_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_corpus(spark, data_dir))


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC files, with revisit records for duplicate payloads, and read back the record metadata."""
    archive_dir = resolve_output_dir(spark, out_dir, "archive")
    write_warc(
        read_corpus(spark, data_dir, "pages").withColumnRenamed("html", "payload"),
        archive_dir,
    )
    return read_warc(spark, archive_dir).drop("payload")


def scan_secrets(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's secrets by kind, hash the pattern-matched spans, and list all spans as kind:start:end.

    A span covers the full match, so the span of an assignment starts at the variable name.
    """
    efficiency_test = TokenEfficiencyTest(
        vocabulary_path(SECRET_SCAN_RANKS_FILE, tokenizer_dir)
    )
    secrets_df = find_secrets(
        _read_documents(spark, data_dir), efficiency_test, with_lead=True
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    counts = {
        kind: size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in (*SECRET_PATTERNS, RANDOM_KIND)
    }
    digest = sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias(
        "base_sha256"
    )
    return secrets_df.select(
        "doc_id",
        *map(counts.get, SECRET_PATTERNS),
        digest,
        format_spans("secrets").alias("spans"),
        counts[RANDOM_KIND],
    )


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics, and keep those that are not outliers for their language and source."""
    return evaluate_quality(_read_documents(spark, data_dir))


def remove_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and long passages that already appeared earlier in the corpus, and report their positions."""
    return find_repeats(read_corpus(spark, data_dir))


def predict_languages(
    spark: SparkSession, data_dir: str, folds: int = 4, held_out_fold: int = 2
) -> DataFrame:
    """Train a language identifier on all but the held-out fold, and predict the language mixture of every document."""
    is_held_out = crc32(col("doc_id").cast("string")) % folds == held_out_fold
    docs_df = _read_documents(spark, data_dir).withColumn("held_out", is_held_out)
    model = LanguageModel.fit(docs_df.filter("NOT held_out"))
    return identify_languages(docs_df, model).select("doc_id", "held_out", "language.*")


def group_near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Cluster documents by shingle similarity, and label each connected component with its minimum document id."""
    return cluster_documents(
        _read_documents(spark, data_dir), SimilaritySettings(shingle_words, threshold)
    )


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Bin-pack all documents into training sequences, and return each chunk's position and token id checksum."""
    tokenizer_path = vocabulary_path(PACKING_TOKENIZER_FILE, tokenizer_dir)
    chunks_df = tokenize_and_chunk(
        _read_documents(spark, data_dir), tokenizer_path, END_OF_DOCUMENT_ID, capacity
    )
    return assign_sequences(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def encode_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip every document through BPE, and return its token count and digests of the ids and decoded bytes."""
    codec = BytePairCodec(spark, vocabulary_path(ENCODING_RANKS_FILE, tokenizer_dir))
    encoded_df = _read_documents(spark, data_dir).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    return encoded_df.select(
        "doc_id",
        token_count("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )
