"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hearthmark.sources.tables import create_small_df

SYLLABLES = "ka lo mi ren tu sha vel or an is po da wen ti ru".split()

# Null, empty and blank texts, every kind of whitespace, one- to four-byte UTF-8 characters, and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "Ünï\xa0cödé 語 🙂 İstanbul ΟΔΟΣ\x1c\x85é\x00 it's 12345",
    "a\tb\x0bc\x0cd\re\nf g\r\n\r\nh",
    "ab" * 40_000,
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "identity",
    "block",
    "rank",
    "size",
    "group",
    "result",
    "stays",
    "row_id",
    "_salt",
    "a.b",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_text(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate one line of random words, about 10% of which are capitalized and followed by a period."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(
        word.capitalize() + "." if rng.random() < 0.1 else word for word in words
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return create_small_df(spark, rows, "doc_id LONG, text STRING").repartition(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each of ``CONFLICTING_COLUMN_NAMES``, with the column name as its value."""
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})
