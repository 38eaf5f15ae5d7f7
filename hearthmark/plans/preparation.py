"""Preprocessing jobs: feature engineering, train/test split, imputation, outlier removal, scaling and folds."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, struct, to_json

from hearthmark.functions.dates import DEFAULT_RUN_TIME
from hearthmark.functions.numbers import null_to_zero
from hearthmark.models.preparation import (
    Preparation,
    PreparedSets,
    fit_preparation,
    prepare_sets,
    with_outlier_scores,
)
from hearthmark.operators.homes import (
    REASON_KEPT,
    encode_states,
    rejection_reason,
    with_features,
    with_label,
)
from hearthmark.operators.pages import PAGE_LOG_KEYS
from hearthmark.operators.quantiles import sketched_quantiles
from hearthmark.operators.records import (
    RECORD_KEYS,
    LandedRecords,
    typed_sale_columns,
    with_row_ids,
)
from hearthmark.operators.responses import SOLD
from hearthmark.operators.splits import (
    TEST,
    TRAIN,
    in_split,
    split_by_stratum,
    with_contiguous_folds,
)
from hearthmark.plans.collection import collect
from hearthmark.plans.inputs import (
    load_homes,
    load_objects,
    load_split_homes,
    load_published_sets,
)
from hearthmark.schemas import FEATURES
from hearthmark.sources.csv_files import read_csv, write_csv
from hearthmark.sources.objects import filter_by_folder
from hearthmark.sources.versions import VersionedFolder, get_job_output
from hearthmark.sources.workspace import materialize_as_parquet

# Minimum number of homes a state needs to be split.
MIN_STRATUM_SIZE = 2


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the usable single-family sales and derive the twelve features and the log-price label."""
    homes = load_homes(spark, data_dir)
    return with_features(homes, encode_states(homes)).select(
        "row_id", "state_code", *FEATURES, "label"
    )


def stratified_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Split the homes 80/20 deterministically, stratified by state with exact counts.

    Writes ``homes``, partitioned into ``split=train`` and ``split=test``, and ``small_states``, the states too small to
    split. Those states are assigned entirely to train, or raise ``ValueError`` if ``strict`` is set.
    """
    homes = load_split_homes(spark, data_dir).withColumn(
        "too_small", col("stratum_size") < MIN_STRATUM_SIZE
    )
    small_states = homes.filter("too_small").select("state_code", "stratum_size")
    if strict and (state := small_states.first()):
        raise ValueError(f"State {state.state_code!r} has too few homes to be split.")
    with get_job_output(spark, out_dir, "split").new_version() as version:
        homes.drop("stratum_size").write.partitionBy("split").parquet(
            version.path_of("homes")
        )
        version.write(small_states=small_states)
    return homes.select("row_id", "state_code", "split", "too_small")


def contiguous_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide the train and test sets into five unshuffled folds each, with exact sizes and ordered by row ID."""
    return with_contiguous_folds(
        load_split_homes(spark, data_dir).select("row_id", "split"), ["split"]
    )


def approximate_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per state and split to check that the train/test split is balanced."""
    homes = load_split_homes(spark, data_dir)
    quantiles = sketched_quantiles(
        homes, ["state_code", "split"], col("price"), (10, 50, 90)
    )
    return quantiles.withColumnRenamed("row_count", "homes")


def fit_preparation_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the imputer and scaler on train, save them with the state encoding, and return the reloaded parameters."""
    _, preparation = fit_preparation(load_split_homes(spark, data_dir))
    with get_job_output(spark, out_dir, "preparation").new_version() as version:
        preparation.save(version)
    return (
        Preparation.load(version)
        .scaler.to_table(spark)
        .select("feature", "missing", "fill_value", "scale")
    )


def scale_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Derive, impute and standardize the features, write the sets by split, and return the reloaded rows."""
    with get_job_output(spark, out_dir, "scaled-sets").new_version() as version:
        prepare_sets(load_split_homes(spark, data_dir)).save(version)
    return PreparedSets.load(version).rows


def isolation_outlier_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the training set with an isolation forest, and write the inliers' features and labels as ``train``."""
    homes, preparation = fit_preparation(load_split_homes(spark, data_dir))
    train = preparation.scaler.fill(homes.filter(in_split(TRAIN))).select(
        "row_id", *FEATURES, "label"
    )
    scored = materialize_as_parquet(with_outlier_scores(train))
    get_job_output(spark, out_dir, "inliers").publish(
        train=scored.filter(~col("is_outlier")).select(*train.columns)
    )
    return scored.select("row_id", "score", "is_outlier")


def publish_sets(
    sales: DataFrame, output: VersionedFolder, **extra_tables: DataFrame
) -> PreparedSets:
    """Run the full preprocessing pipeline on deduplicated landed records: split, impute, remove outliers and scale.

    ``sales`` is a materialized table with each record's key, ``copies`` count and :func:`typed_sale_columns`. The sets,
    the fitted preparation and a ``funnel`` of record counts by outcome are published atomically, so an interrupted run
    leaves no partial output.
    """
    classified = sales.withColumn("reason", rejection_reason())
    is_valid = col("reason") == REASON_KEPT
    valid_sales = classified.filter(is_valid)
    homes = materialize_as_parquet(
        with_label(
            with_row_ids(
                split_by_stratum(valid_sales, identity=RECORD_KEYS), valid_sales
            )
        )
    )
    sets = prepare_sets(homes, drop_outliers=True)

    duplicate_count = classified.agg(
        lit("duplicate"), null_to_zero(F.sum(col("copies") - 1))
    )
    outcome_counts = (
        classified.filter(~is_valid)
        .select("reason")
        .union(sets.rows.select("split"))
        .groupBy("reason")
        .count()
    )
    with output.new_version() as version:
        sets.save(version)
        version.write(
            funnel=outcome_counts.union(duplicate_count).toDF("fate", "records"),
            **extra_tables,
        )
    return sets


def create_train_test_sets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    objects_dir: str | None = None,
) -> DataFrame:
    """Build the train and test sets from the landed sold objects, and return every home with its split and features.

    See :func:`publish_sets` for the outputs. Unreadable objects are written to a ``quarantine`` table alongside them.
    """
    objects = filter_by_folder(load_objects(spark, data_dir, objects_dir), SOLD.api)
    sales = LandedRecords.of(objects).distinct_sales().staged()
    sets = publish_sets(
        sales.records(),
        get_job_output(spark, out_dir, "train-test-sets"),
        quarantine=sales.unreadable(),
    )
    return sets.rows.select(
        *RECORD_KEYS, "state_code", "split", "label", array(*FEATURES).alias("features")
    )


def prepare_collected_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    override_budget: bool = True,
) -> DataFrame:
    """Refresh the collection of sold homes, then build the train and test ``sets`` from all landed listings.

    Listings repeated across overlapping pages are deduplicated. Returns every home with its source page and slot.
    """
    output = get_job_output(spark, out_dir, "collection")
    landed = collect(
        spark, data_dir, output.path, SOLD.api, run_time, override_budget
    ).store.read()
    page_key = to_json(struct(*PAGE_LOG_KEYS)).alias("object_path")
    first_occurrence = F.min(
        struct(page_key, (col("slot") + 1).cast("bigint").alias("record_no"))
    )
    dedup_columns = landed.drop(*PAGE_LOG_KEYS, "slot").columns
    listings = (
        landed.groupBy(*dedup_columns)
        .agg(first_occurrence.alias("first"), count("*").alias("copies"))
        .filter("copies > 0")
    )
    sales = materialize_as_parquet(
        listings.select("first.*", "copies", *typed_sale_columns(landed))
    )
    return publish_sets(sales, output / "sets").rows.select(
        col("object_path").alias("page"),
        (col("record_no") - 1).cast("int").alias("slot"),
        "state_code",
        "split",
        "label",
        array(*FEATURES).alias("features"),
    )


def export_sets_as_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sets_dir: str | None = None,
) -> DataFrame:
    """Export the ``train``, ``test`` and ``combined`` sets as gzip CSV for other tools, and read ``combined`` back."""
    output = get_job_output(spark, out_dir, "csv-sets")
    sets = load_published_sets(spark, data_dir, sets_dir, output / "sets")
    with (output / "csv").new_version() as version:
        for name, df in {
            TRAIN: sets.train,
            TEST: sets.test,
            "combined": sets.rows,
        }.items():
            write_csv(df, version.path_of(name), compression="gzip")
    return read_csv(spark, version.path_of("combined"), sets.rows.schema)
