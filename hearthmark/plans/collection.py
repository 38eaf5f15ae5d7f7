"""Listing collection and worklist jobs. Logged API responses are replayed in place of the live listing service."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, map_keys, when

from hearthmark.functions.dates import DEFAULT_RUN_TIME
from hearthmark.functions.numbers import null_to_zero, parse_number, parse_whole_number
from hearthmark.operators import pages, worklist
from hearthmark.operators.flatten import (
    map_to_columns,
    collect_distinct_names,
    flat_cell,
)
from hearthmark.operators.joins import lookup_join
from hearthmark.operators.responses import (
    FEEDS,
    SALE,
    SOLD,
    filter_invalid_responses,
    extract_listing_cells,
    filter_by_api,
    summarize_responses,
    stage_responses,
)
from hearthmark.plans.responses import append_missed_pages
from hearthmark.schemas import TABLE_SCHEMAS
from hearthmark.sources.city_store import CsvCityStore
from hearthmark.sources.tables import read_table
from hearthmark.sources.versions import VersionedFolder, get_job_output
from hearthmark.sources.worklist_file import read_worklist, write_worklist
from hearthmark.sources.workspace import materialize, materialize_as_parquet

LOCATION_KEYS = ("state_code", "city")


@dataclass(frozen=True)
class CollectionRun:
    """The result of a collection run: the outcome of each worklist line and the store holding the listings."""

    report: DataFrame
    store: CsvCityStore

    @property
    def remaining_lines(self) -> DataFrame:
        """The updated worklist, excluding deleted lines."""
        return self.report.filter(col("outcome") != worklist.DELETED).drop(
            *worklist.REPORT_COLUMNS
        )


def _overwrite_cities(
    store: CsvCityStore,
    cities: DataFrame,
    page_outcomes: DataFrame,
    classified: DataFrame,
) -> None:
    """Overwrite ``cities`` in the store with the listings from their collected pages, one column per field."""
    collected_ids = pages.get_collected_pages(page_outcomes).select("response_id")
    collected_responses = lookup_join(
        classified, collected_ids, ["response_id"], "left_semi", skewed=False
    )
    listings = materialize_as_parquet(
        extract_listing_cells(collected_responses, pages.PAGE_LOG_KEYS)
    )
    field_names = collect_distinct_names(listings.select(explode(map_keys("cells"))))
    store.replace(map_to_columns(listings, field_names), cities)


def run_collection(
    lines: DataFrame,
    responses: DataFrame,
    output: VersionedFolder,
    api: str,
    run_time: datetime,
    override_budget: bool = False,
) -> CollectionRun:
    """Collect the stale worklist ``lines`` for one feed, within the API call budget unless ``override_budget`` is set.

    A run writes the listings, then logs the missed pages, and only then publishes the worklist with updated timestamps.
    The first two steps are idempotent, so an interrupted run can safely be restarted.
    """
    if api not in {feed.api for feed in FEEDS}:
        raise ValueError(f"Unknown api {api!r}.")
    responses = filter_by_api(responses, api)
    classified = stage_responses(
        worklist.filter_due_responses(lines, responses, api, run_time)
    )
    page_outcomes = materialize(pages.summarize_page_outcomes(classified))
    due_lines = worklist.find_due_lines(
        lines, pages.summarize_city_progress(page_outcomes), api, run_time
    )
    if override_budget:
        allocated_lines = due_lines.withColumn("granted", lit(True))
    else:
        allocated_lines = worklist.allocate_call_budget(
            due_lines, worklist.get_remaining_calls(responses)
        )
    line_outcomes = materialize(worklist.with_outcome(allocated_lines))

    collected_lines = line_outcomes.filter(col("outcome") == worklist.COLLECTED)
    cities = (
        collected_lines.select(*worklist.REQUEST_KEYS).toDF(*LOCATION_KEYS).distinct()
    )
    page_outcomes = lookup_join(page_outcomes, cities, LOCATION_KEYS, "left_semi")
    store = CsvCityStore(output / f"{api}-listings", LOCATION_KEYS)
    _overwrite_cities(store, cities, page_outcomes, classified)
    append_missed_pages(output / f"{api}-missed-pages", page_outcomes)

    run = CollectionRun(
        materialize(worklist.build_run_report(lines, line_outcomes, api, run_time)),
        store,
    )
    (output / "worklist").publish(
        city_log=run.remaining_lines,
        report=run.report,
        quarantine=filter_invalid_responses(classified),
    )
    return run


def _load_worklist(
    spark: SparkSession, data_dir: str, collection_dir: str | None
) -> DataFrame:
    """Load the latest worklist published in ``collection_dir``, plus source lines that no run there has processed."""
    city_log = read_table(spark, data_dir, "city_log")
    worklist_versions = VersionedFolder(spark, f"{collection_dir}/worklist")
    if not collection_dir or worklist_versions.latest() is None:
        return city_log
    new_lines = city_log.join(
        worklist_versions.read_all("report"), "line_no", "left_anti"
    )
    return materialize(
        worklist_versions.current()
        .read("city_log", TABLE_SCHEMAS["city_log"])
        .unionByName(new_lines)
    )


def collect(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    api: str = SOLD.api,
    run_time: datetime = DEFAULT_RUN_TIME,
    override_budget: bool = False,
) -> CollectionRun:
    """Call :func:`run_collection` on the stored responses, using the last run's worklist plus any new source lines."""
    output = get_job_output(spark, out_dir, "collection")
    responses = read_table(spark, data_dir, "api_responses")
    lines = _load_worklist(spark, data_dir, output.path)
    return run_collection(lines, responses, output, api, run_time, override_budget)


def run_collection_from_file(
    file: VersionedFolder,
    responses: DataFrame,
    output: VersionedFolder,
    api: str,
    run_time: datetime,
    override_budget: bool = False,
) -> CollectionRun:
    """Call :func:`run_collection` on the manually edited Latin-1 worklist ``file``, then write the updated file."""
    run = run_collection(
        materialize(read_worklist(file)),
        responses,
        output,
        api,
        run_time,
        override_budget,
    )
    write_worklist(run.remaining_lines, file)
    return run


def summarize_lines(run: CollectionRun, api: str) -> DataFrame:
    """Return each line of a run with its ``outcome``, timestamp (null if deleted) and city's ``stored_listings``."""
    counts = worklist.with_request_keys(run.store.listing_counts())
    lines = run.report.select("*", *worklist.request_key_columns())
    timestamp_column = worklist.timestamp_column_name(api)
    timestamp = when(col("outcome") != worklist.DELETED, col(timestamp_column)).alias(
        timestamp_column
    )
    stored_count = null_to_zero("count").alias("stored_listings")
    return lookup_join(lines, counts, worklist.REQUEST_KEYS).select(
        "line_no", *LOCATION_KEYS, "outcome", timestamp, stored_count
    )


def collect_from_worklist_file(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    worklist_dir: str | None = None,
    api: str = SOLD.api,
    run_time: datetime = DEFAULT_RUN_TIME,
    override_budget: bool = False,
) -> DataFrame:
    """Collect from a Latin-1 CSV worklist that is edited manually between runs, and write it back with new timestamps.

    The file is read from the latest version of ``worklist_dir``, which defaults to ``worklist-csv`` in ``out_dir``. The
    first run initialises it from the source worklist table.
    """
    output = get_job_output(spark, out_dir, "collection")
    responses = read_table(spark, data_dir, "api_responses")
    file = (
        VersionedFolder(spark, worklist_dir)
        if worklist_dir
        else output / "worklist-csv"
    )
    if file.latest() is None:
        write_worklist(read_table(spark, data_dir, "city_log"), file)
    return summarize_lines(
        run_collection_from_file(
            file, responses, output, api, run_time, override_budget
        ),
        api,
    )


def collect_sold_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    override_budget: bool = True,
) -> DataFrame:
    """Collect sold listings and return the outcome of every worklist line."""
    report = collect(
        spark, data_dir, out_dir, SOLD.api, run_time, override_budget
    ).report
    return report.select(
        "line_no",
        "outcome",
        "object_key",
        "listing_count",
        "missed_pages",
        "sold_modified",
    )


def collect_sale_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    override_budget: bool = True,
) -> DataFrame:
    """Collect for-sale listings and return their main fields, read back from the written files."""
    stored_listings = collect(
        spark, data_dir, out_dir, SALE.api, run_time, override_budget
    ).store.read()
    get_field = partial(flat_cell, stored_listings)
    return stored_listings.select(
        *pages.PAGE_LOG_KEYS,
        "slot",
        parse_whole_number(get_field("property_id")).alias("property_id"),
        get_field("prop_type").alias("prop_type"),
        parse_number(get_field("list_price")).alias("list_price"),
        parse_number(get_field("beds")).alias("beds"),
        parse_number(get_field("building_size.size")).alias("building_size"),
        parse_number(get_field("address.lat")).alias("lat"),
    )


def stale_cities(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    collection_dir: str | None = None,
) -> DataFrame:
    """List the worklist lines whose data is over a year old, for both feeds, with their request and object keys."""
    return worklist.find_stale_lines(
        _load_worklist(spark, data_dir, collection_dir), run_time
    )


def budgeted_worklist(
    spark: SparkSession,
    data_dir: str,
    api: str = SOLD.api,
    run_time: datetime = DEFAULT_RUN_TIME,
    override_budget: bool = False,
    collection_dir: str | None = None,
) -> DataFrame:
    """Allocate the remaining API calls to the stale worklist lines in order; ``override_budget`` grants every line."""
    responses = filter_by_api(read_table(spark, data_dir, "api_responses"), api)
    totals = pages.get_city_totals(
        pages.summarize_page_outcomes(
            summarize_responses(responses.filter(col("page_offset") == 0))
        )
    )
    due_lines = worklist.find_due_lines(
        _load_worklist(spark, data_dir, collection_dir), totals, api, run_time
    )
    allocated_lines = worklist.allocate_call_budget(
        due_lines.select("line_no", "total"),
        worklist.get_remaining_calls(responses),
        override_budget,
    )
    return allocated_lines.select("line_no", "calls", "budget_before", "granted")


def city_log_latin1_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the worklist as Latin-1 CSV, read it back and parse its timestamps."""
    folder = get_job_output(spark, out_dir, "worklist-csv")
    write_worklist(read_table(spark, data_dir, "city_log"), folder)
    timestamps = (
        worklist.last_collected_at(feed.api).alias(f"{feed.api}_collected")
        for feed in FEEDS
    )
    return read_worklist(folder).select("line_no", "city", "state_code", *timestamps)
