"""Deterministic train/test splits and cross-validation folds with exact sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    expr,
    greatest,
    least,
    lit,
    md5,
    row_number,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from hearthmark.operators.joins import lookup_join
from hearthmark.operators.ordered import with_position
from hearthmark.schemas import NUM_FOLDS, SEED

TRAIN, TEST, OUTLIER = "train", "test", "outlier"
TEST_FRACTION = 0.2

# The leading hex digits of the row hash distribute each stratum evenly across 4,096 buckets.
BUCKET_DIGITS = 3


def in_split(name: str) -> Column:
    """Return whether a row belongs to the split ``name``."""
    return col("split") == name


def split_by_stratum(
    df: DataFrame,
    stratum: str = "state_code",
    identity: Sequence[str] = ("row_id",),
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` and ``stratum_size``, assigning exactly round(n * test_fraction) of a stratum's n rows to 'test'.

    Each row's sort key is the MD5 hash of the seed and its ``identity`` columns, and the lowest keys form the test set.
    This avoids sorting whole strata or shuffling the full rows: counts per hash bucket locate the bucket that contains
    the cutoff, and only that bucket is ranked. ``df`` is scanned three times; ``stratum`` must not contain nulls.
    """
    digest = md5(
        concat_ws("|", lit(str(seed)), *(col(name).cast("string") for name in identity))
    )
    sort_key = struct(digest.alias("digest"), *identity)
    bucketed_keys = df.select(
        stratum,
        sort_key.alias("ticket"),
        substring(digest, 1, BUCKET_DIGITS).alias("bucket"),
    )

    stratum_window = Window.partitionBy(stratum)
    bucket_counts = (
        bucketed_keys.groupBy(stratum, "bucket")
        .count()
        .withColumn("stratum_size", F.sum("count").over(stratum_window))
    )
    test_size = F.round(col("stratum_size") * test_fraction).cast("bigint")
    preceding_count = F.sum("count").over(stratum_window.orderBy("bucket")) - col(
        "count"
    )
    cutoff_buckets = bucket_counts.withColumn(
        "wanted", greatest(test_size, lit(1)) - preceding_count
    )
    cutoff_buckets = cutoff_buckets.filter(col("wanted").between(1, col("count")))

    cutoffs = (
        lookup_join(bucketed_keys, cutoff_buckets, [stratum, "bucket"], "inner")
        .withColumn(
            "place",
            row_number().over(Window.partitionBy(stratum, "bucket").orderBy("ticket")),
        )
        .filter(col("place") == col("wanted"))
        .select(
            stratum,
            "stratum_size",
            when(test_size > 0, col("ticket")).alias("last_ticket"),
        )
    )
    split = when(sort_key <= col("last_ticket"), TEST).otherwise(TRAIN)
    return lookup_join(df, cutoffs, [stratum]).select(
        *df.columns, split.alias("split"), "stratum_size"
    )


def with_contiguous_folds(
    df: DataFrame, keys: Sequence[str] = (), order: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Add ``fold``, splitting each group into contiguous folds by ``order``. Leading folds get any extra row.

    Only the ``keys`` and ``order`` columns, which must not be null, are sorted to find the fold boundaries. The full
    rows are compared with those boundaries without being shuffled.
    """
    if not keys:
        return with_contiguous_folds(
            df.withColumn("_all", lit(True)), ["_all"], order
        ).drop("_all")

    base_size = expr(f"group_size DIV {NUM_FOLDS}")
    remainder = col("group_size") % NUM_FOLDS
    is_fold_start = col("position").isin(
        [fold * base_size + least(lit(fold), remainder) for fold in range(NUM_FOLDS)]
    )
    start_rows = with_position(df.select(*keys, *order), keys, order).filter(
        is_fold_start
    )
    fold_starts = start_rows.groupBy(*keys).agg(
        collect_list(struct(*order)).alias("_starts")
    )
    fold = size(F.filter("_starts", lambda start: start <= struct(*order))) - 1
    return lookup_join(df, fold_starts, keys).select(*df.columns, fold.alias("fold"))


def with_shuffled_folds(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``fold``, randomly assigning rows to folds whose sizes differ by at most one."""
    hashed = df.withColumn("_draw", xxhash64(lit("fold"), lit(seed), "row_id"))
    return with_contiguous_folds(hashed, order=["_draw", "row_id"]).drop("_draw")
