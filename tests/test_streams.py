"""Tests that streaming jobs, restarted after each input batch, produce the same tables despite late or duplicate rows."""

import math
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from hearthmark.sources.tables import stream_table
from hearthmark.sources.versions import VersionedFolder
from hearthmark.streaming import collection, final_tables_sql, pricing, searches, sinks
from tests.samples import make_landed_object, make_listing, make_offer, make_saved_model
from tests.support import assert_matches_sql, to_sorted_rows, read_input_table

STREAM_CASES = [
    (
        collection.stream_response_ingest,
        "api_responses",
        final_tables_sql.INGESTED_LISTINGS,
    ),
    (collection.stream_city_progress, "api_responses", final_tables_sql.CITY_PROGRESS),
    (pricing.stream_offer_valuations, "offers", final_tables_sql.LATEST_VALUATIONS),
    (pricing.stream_preparation_state, "listings", final_tables_sql.MEASURE_STATISTICS),
    (pricing.stream_model_error, "listings", final_tables_sql.MONTHLY_ERRORS),
    (
        searches.stream_insert_searches,
        "city_searches",
        final_tables_sql.SEARCH_OUTCOMES,
    ),
    (
        searches.stream_search_counts,
        "city_searches",
        final_tables_sql.DAILY_SEARCH_COUNTS,
    ),
]
ID_COLUMN_BY_TABLE = {"listings": "row_id", "city_searches": "search_id"}


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    STREAM_CASES,
    ids=[job.__name__ for job, *_ in STREAM_CASES],
)
def test_output_matches_sql_regardless_of_order_batching_and_duplicates(
    spark, small_data_dir, tables, out_dir, job, table, sql
):
    for static_table in ("model_versions", "app_users"):
        tables.add(static_table, read_input_table(small_data_dir, static_table))
    rows, id_column = read_input_table(small_data_dir, table), ID_COLUMN_BY_TABLE.get(
        table
    )
    rows += [
        {**row, id_column: -row[id_column]} if id_column else row for row in rows[::2]
    ]
    random.Random(4).shuffle(rows)
    for batch in (rows[::2], rows[1::2]):
        assert_matches_sql(
            job(spark, tables.add(table, batch).path, out_dir), tables.path, sql
        )


def test_records_are_deduplicated_across_landed_objects(spark, tables, out_dir):
    # The second object is deliberately not valid gzip.
    tables.add(
        "landed_objects",
        [
            make_landed_object("sold/a.tgz", "property_id,prop_type\n1,land\n"),
            make_landed_object("sold/b.tgz", b"x"),
        ],
    )
    assert to_sorted_rows(
        collection.stream_landed_objects(spark, tables.path, out_dir)
    ) == [(None, "land", 1, 1)]

    later_csv = "prop_type,beds,property_id\nland?,,1\nland,2,1\n"
    tables.add(
        "landed_objects",
        [
            make_landed_object("sold/c.tgz", later_csv),
            make_landed_object("sold/d.tgz", b"x"),
            make_landed_object("sale/e.tgz", later_csv),
        ],
    )
    assert to_sorted_rows(
        collection.stream_landed_objects(spark, tables.path, out_dir)
    ) == [(None, "land", 2, 1)]
    quarantine_df = VersionedFolder(spark, out_dir).read_all("quarantine")
    assert to_sorted_rows(quarantine_df) == [
        ("sold/b.tgz", "bad_gzip"),
        ("sold/d.tgz", "bad_gzip"),
    ]


def test_sink_is_exactly_once_after_failures_before_and_after_publish(
    spark, tables, out_dir
):
    tables.add("city_searches", [{"search_id": search_id} for search_id in range(4)])
    output = VersionedFolder(spark, out_dir)
    stream_df = (
        stream_table(spark, tables.path, "city_searches")
        .select("search_id")
        .dropDuplicates()
    )
    with pytest.raises(StreamingQueryException):
        sinks.process_available_batches(
            stream_df,
            output,
            lambda batch_df, _: {
                "ids": batch_df,
                "more": batch_df.filter("raise_error('stop') IS NULL"),
            },
        )
    assert output.latest() is None

    sinks.process_available_batches(
        stream_df, output, lambda batch_df, _: {"ids": batch_df}
    )
    # Without its commit log entry, Spark treats the published batch as incomplete and replays it.
    for commit_file in Path(out_dir, "checkpoint/commits").iterdir():
        commit_file.unlink()
    tables.add("city_searches", [{"search_id": search_id} for search_id in (3, 4)])
    sinks.process_available_batches(
        stream_df, output, lambda batch_df, _: {"ids": batch_df}
    )
    assert to_sorted_rows(sinks.read_append_table(output, "ids", stream_df.schema)) == [
        (search_id,) for search_id in range(5)
    ]


def test_keyed_table_skips_versions_before_latest_snapshot(spark, out_dir, monkeypatch):
    monkeypatch.setattr(sinks, "BATCHES_PER_SNAPSHOT", 2)
    table = sinks.KeyedTable(
        VersionedFolder(spark, out_dir), "rows", ["id"], "id BIGINT, batch INT"
    )
    for batch_id in range(4):
        changes_df = spark.range(batch_id, batch_id + 2).selectExpr(
            "id", f"{batch_id} AS batch"
        )
        table.output.publish(**table.layer(changes_df, batch_id))
    assert to_sorted_rows(table.read()) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)]
    assert not any("/00000001-" in file for file in table.read().inputFiles())


def test_missing_champion_model_yields_null_estimates_and_no_error_metrics(
    spark, tables
):
    tables.add("model_versions", [make_saved_model(1, None)]).add(
        "offers", [make_offer(1)]
    ).add("listings", [make_listing(1)])
    assert [
        row.estimate
        for row in pricing.stream_offer_valuations(spark, tables.path).collect()
    ] == [None]
    assert to_sorted_rows(pricing.stream_model_error(spark, tables.path)) == []


def test_stream_uses_rocksdb_state_store_and_restores_session_config(
    spark, tables, out_dir
):
    pricing.stream_preparation_state(
        spark, tables.add("listings", [make_listing(1)]).path, out_dir
    )
    assert (
        "RocksDBStateStoreProvider" in Path(out_dir, "checkpoint/offsets/0").read_text()
    )
    assert {spark.conf.get(key, None) for key in sinks.ROCKSDB_STATE_STORE_CONFIG} == {
        None
    }


def test_all_valuations_use_new_champion_model_after_promotion(spark, tables, out_dir):
    tables.add("model_versions", [make_saved_model(1, 0.5)]).add(
        "offers", [make_offer(1)]
    )
    old_estimate = (
        pricing.stream_offer_valuations(spark, tables.path, out_dir).first().estimate
    )
    tables.add("model_versions", [make_saved_model(2, 0.4, intercept=13.0)]).add(
        "offers", [make_offer(2)]
    )
    new_estimates = [
        row.estimate
        for row in pricing.stream_offer_valuations(
            spark, tables.path, out_dir
        ).collect()
    ]
    assert new_estimates == pytest.approx([old_estimate * math.e] * 2)
