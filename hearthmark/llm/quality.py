"""Quality filtering with built-in Spark SQL functions: two fixed rules, then robust multivariate outlier detection.

Each document that passes the fixed rules is mapped to a feature vector of transformed statistics. It is rejected if its
Mahalanobis distance from the minimum covariance determinant estimate for its language and source is too large. Texts
are scanned once; later passes read only a few numeric columns per document.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    first,
    from_json,
    get,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from hearthmark.llm.robust import RobustCovariance, chi_square_quantile
from hearthmark.llm.tables import null_to_empty
from hearthmark.operators.joins import lookup_join
from hearthmark.sources.workspace import materialize

WHITESPACE_CHARS = r"\x20\x09-\x0D"
SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 5
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Feature expressions and the baseline spread tolerated even in a zero-variance group. The arcsine square root transform
# stabilises the variance of a proportion, and the pseudocounts keep short texts from becoming outliers by chance.
FEATURES = {
    "ln((word_chars + 50) / (n_words + 10))": 0.06,
    "asin(sqrt(n_symbols / (word_chars + 50)))": 0.04,
    "asin(sqrt(n_capitals / (word_chars + 50)))": 0.06,
    "asin(sqrt(n_non_letters / (word_chars + 50)))": 0.07,
    "asin(sqrt(n_dup_lines / (n_lines + 2)))": 0.16,
    "asin(sqrt(n_repeat_words / (n_words + 10)))": 0.16,
}
GLOBAL_GROUP = "corpus"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    ``confidence`` is the fraction of a normally distributed group that falls within the distance cutoff. A group with
    fewer than ``least_group_size`` distinct vectors is too small for outlier detection and uses the corpus-wide estimate.
    """

    least_words: int = 10
    most_repeated_percent: int = 20
    groups: Sequence[str] = ("lang", "source")
    least_group_size: int = 30
    confidence: float = 0.9999
    estimator: RobustCovariance = RobustCovariance(tuple(FEATURES.values()))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluated once. Spark would otherwise recompute it for each element in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by windows that occur more than once in the text, comparing windows by 64-bit hash."""

    def find_repeat_starts(sorted_windows: Column) -> Column:
        def is_repeated(entry: Column, i: Column) -> Column:
            return (entry.window == get(sorted_windows, i - 1).window) | (
                entry.window == get(sorted_windows, i + 1).window
            )

        return sort_array(F.filter(sorted_windows, is_repeated)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(lit(WINDOW_WORDS), start - get(starts, i - 1)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_from_windows(windows: Column) -> Column:
        indexed_windows = transform(
            windows, lambda window, i: struct(window.alias("window"), i.alias("start"))
        )
        num_repeated = _let(
            _let(sort_array(indexed_windows), find_repeat_starts), count_covered_words
        )
        return when(
            size(array_distinct(windows)) < size(windows), num_repeated
        ).otherwise(0)

    starts = sequence(lit(0), size(words) - WINDOW_WORDS)
    windows = transform(
        starts, lambda start: xxhash64(F.slice(words, start + 1, WINDOW_WORDS))
    )
    return when(
        size(words) > WINDOW_WORDS, _let(windows, count_from_windows)
    ).otherwise(0)


def _group_key(rules: QualityRules) -> Column:
    return to_json(struct(lit(0).alias("_all"), *rules.groups)).alias("group")


def _document_key(rules: QualityRules) -> Column:
    """Build a join key that distinguishes rows whose results may differ. The struct is non-null even if a field is null."""
    return struct(
        "doc_id", xxhash64(null_to_empty(), _group_key(rules)).alias("hash")
    ).alias("identity")


def _compute_text_stats(docs: DataFrame, rules: QualityRules) -> DataFrame:
    tokenized_df = docs.select(
        _document_key(rules),
        _group_key(rules),
        null_to_empty().alias("text"),
        array_remove(split(null_to_empty(), f"[{WHITESPACE_CHARS}]"), "").alias(
            "words"
        ),
        F.filter(
            split(null_to_empty(), "\n"),
            lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]"),
        ).alias("lines"),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _let(col("words"), _count_repeated_words),
        "n_lines": size("lines"),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_non_letters": regexp_count(
            "text", lit(rf"[^\p{{L}}{WHITESPACE_CHARS}\p{{M}}]")
        ),
    }
    return tokenized_df.select(
        "identity",
        "group",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def _compute_quality_results(docs: DataFrame, rules: QualityRules) -> DataFrame:
    feature_cols = [f"x{i}" for i in range(len(FEATURES))]
    is_repetitive = f"100 * n_repeat_words > {rules.most_repeated_percent} * n_words"
    features_df = materialize(_compute_text_stats(docs, rules)).selectExpr(
        "*",
        f"n_words < {rules.least_words} OR {is_repetitive} AS base_failed",
        *(
            f"{feature} AS {col_name}"
            for feature, col_name in zip(FEATURES, feature_cols)
        ),
    )
    # Deduplicate the vectors so that many copies of one text cannot dominate the estimate for its group.
    groups = explode(array("group", lit(GLOBAL_GROUP))).alias("group")
    estimates_df = rules.estimator.fit(
        features_df.filter("NOT base_failed").select(groups, *feature_cols).distinct()
    )

    estimate = struct(*estimates_df.drop("group").columns)
    group_estimates_df = estimates_df.filter(
        col("size") >= rules.least_group_size
    ).select("group", estimate.alias("own"))
    # If there are no documents to fit, the global row is missing and the aggregate returns a null estimate.
    global_estimate = (
        estimates_df.filter(col("group") == GLOBAL_GROUP)
        .agg(to_json(first(estimate)))
        .first()[0]
    )
    global_estimate = from_json(
        lit(global_estimate).cast("string"), group_estimates_df.schema["own"].dataType
    )
    basis = when(col("own").isNull(), GLOBAL_GROUP).otherwise("group")
    joined_df = lookup_join(features_df, group_estimates_df, ["group"]).withColumns(
        {"basis": basis, "estimate": coalesce("own", global_estimate)}
    )
    scored_df = rules.estimator.with_distance(joined_df.select("*", "estimate.*"))
    is_kept = ~col("base_failed") & (
        col("distance2") <= chi_square_quantile(rules.confidence, len(feature_cols))
    )
    distance = sqrt("distance2").alias("distance")
    results_df = scored_df.select(
        "identity",
        *COUNT_COLUMNS,
        "base_failed",
        is_kept.alias("kept"),
        distance,
        "basis",
        "converged",
    )
    # Materialize so that a filter on the result is not pushed down with the entire distance expression inlined.
    return materialize(results_df)


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate each document's full text against the quality rules, returning one result per input row.

    Returns ``doc_id``; ``n_words``; ``word_chars``; ``n_symbols``; ``n_dup_lines``, non-blank lines that duplicate an
    earlier line; ``n_repeat_words``, words in repeated five-word windows; ``base_failed``, whether a fixed rule failed;
    ``kept``; the Mahalanobis ``distance``, null if no document passes the fixed rules; ``basis``, the estimate used,
    'group' or 'corpus'; and whether that estimate ``converged``.

    A null or empty text has no words and fails. A null language or source is grouped like any other value. Rows with
    null or duplicate ids each get a result, and identical rows get the same one. Other columns are ignored, and empty
    input returns an empty DataFrame.
    """
    return (
        _compute_quality_results(docs, rules)
        .select("identity.doc_id", "*")
        .drop("identity")
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving all input columns regardless of their names."""
    rejected_df = (
        _compute_quality_results(docs, rules)
        .filter("NOT kept")
        .select("identity")
        .distinct()
    )
    keyed_df = docs.select(_document_key(rules), struct("*").alias("row"))
    return lookup_join(keyed_df, rejected_df, ["identity"], "left_anti").select("row.*")
