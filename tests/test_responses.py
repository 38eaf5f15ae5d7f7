"""Tests for validating, flattening and paginating API responses. The malformed bodies are synthetic."""

from dataclasses import replace

from hearthmark.operators.pages import PAGE_SIZE, PAGES_PER_CHUNK
from hearthmark.operators.responses import (
    SALE,
    SOLD,
    classify_responses,
    extract_listing_cells,
)
from hearthmark.plans import responses, responses_sql
from hearthmark.sources.tables import read_table
from tests.samples import make_response, make_for_sale_body, make_sold_body
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_published_version,
    to_sorted_rows,
)


def test_responses_are_classified_and_invalid_ones_quarantined(spark, tables, out_dir):
    valid_body = make_sold_body(7, {}, {})
    cases = [
        ("sold", f" \n{valid_body} ", "valid", 7, 2),
        ("sold", '{"returned_rows": 1}', "valid", None, 0),
        ("sold", '{"returned_rows": 1, "properties": "none"}', "valid", None, 0),
        ("sale", make_for_sale_body(0), "valid", 0, 0),
        ("sale", make_for_sale_body(None), "refused", None, None),
        ("sale", make_for_sale_body(3, status=500), "refused", None, None),
        ("sale", valid_body, "refused", None, None),
        ("Sold", valid_body, "refused", None, None),
        ("sold", '{"returned_rows": 0}', "refused", None, None),
        ("sold", '{"Returned_Rows": 3}', "refused", None, None),
        ("sold", "{}", "refused", None, None),
    ]
    malformed_bodies = [
        None,
        "",
        "null",
        "7",
        f"[{valid_body}]",
        valid_body[:-1],
        f"{valid_body} x",
        f"{valid_body},1",
        f"{valid_body}]",
        valid_body * 2,
        "<html>",
    ]
    cases += [
        ("sold", body, "malformed", None, None)
        for body in [*malformed_bodies, "{'returned_rows': 1}"]
    ]
    rows = [make_response(i, body, api=api) for i, (api, body, *_) in enumerate(cases)]
    result = responses.validate_responses(
        spark, tables.add("api_responses", rows * 2).path, out_dir
    )

    assert_same_rows(
        result, [(i, api, *expected) for i, (api, _, *expected) in enumerate(cases)]
    )
    quarantine_df = (
        get_published_version(spark, out_dir)
        .read("responses/fate=quarantine")
        .select("body")
    )
    assert_same_rows(
        quarantine_df, [(body,) for _, body, status, *_ in cases if status != "valid"]
    )
    assert (
        get_published_version(spark, out_dir).read("responses/fate=valid").count() == 4
    )


def test_total_path_is_configurable(spark, tables):
    tables.add(
        "api_responses",
        [make_response(1, '{"returned_rows": 1, "paging": {"all": 950}}')],
    )
    feeds = (SALE, replace(SOLD, total_path="paging.all"))
    assert (
        responses.validate_responses(spark, tables.path, feeds=feeds).first().total
        == 950
    )


def test_uncastable_values_become_null_without_dropping_listing_or_page(spark, tables):
    listings = [
        {
            "property_id": "12",
            "beds": "3",
            "price": 1.5e5,
            "list_price": 1,
            "tags": [],
            "prop_type": 'é"\n🏡',
        },
        {
            "property_id": 1.5,
            "beds": "3d",
            "price": True,
            "lot_size": 7,
            "address": "unknown",
            "tags": "pool",
        },
        None,
        {
            "beds": {"min": 2},
            "prop_type": 5,
            "lot_size": {"size": "1e3"},
            "address": {"city": ""},
            "tags": ["b", "a"],
        },
    ]
    tables.add("api_responses", [make_response(1, make_sold_body(4, *listings))] * 2)
    columns = [
        "slot",
        "property_id",
        "prop_type",
        "beds",
        "price",
        "lot_size",
        "city",
        "tags",
    ]
    expected = [
        (0, 12, 'é"\n🏡', 3.0, 150000.0, None, None, ()),
        (1, None, None, None, None, None, None, None),
        (2, None, None, None, None, None, None, None),
        (3, None, None, None, None, 1000.0, "", ("b", "a")),
    ]
    assert_same_rows(
        responses.flatten_responses(spark, tables.path).select(columns), expected
    )


def test_field_profiling_traverses_deeply_nested_objects(spark, tables):
    nested = 1
    for _ in range(12):
        nested = {"d": nested}
    listings = [
        nested,
        {"a": {"b": None, "B": [{"c": 1}], "none": {}}},
        {"a": None, "text": '{"looks": "nested"}'},
        {},
    ]
    tables.add("api_responses", [make_response(1, make_sold_body(4, *listings))])
    expected_counts = [
        (".".join("d" * 12), 1, 1),
        ("a.b", 1, 0),
        ("a.B", 1, 1),
        ("a", 1, 0),
        ("text", 1, 1),
    ]
    assert_same_rows(
        responses.response_field_census(spark, tables.path),
        [("sold", *path_counts) for path_counts in expected_counts],
    )


def test_extract_listing_cells_drops_nulls_and_deduplicates_paths(spark, tables):
    listings = [{"a.b": 1, "a": {"b": 2, "c": None}, "list": [{"x": "{"}]}, {}, "{{"]
    tables.add("api_responses", [make_response(1, make_sold_body(3, *listings))])
    cells_df = extract_listing_cells(
        classify_responses(read_table(spark, tables.path, "api_responses")), []
    )
    assert dict(cells_df.collect()) == {
        0: {"a.b": "1", "list": '[{"x":"{"}]'},
        1: {},
        2: {},
    }


def test_plan_pages_uses_total_from_latest_valid_first_page(spark, tables):
    totals = {"NONE": None, "LESS": -5, "FULL": 200, "OVER": 201, "TWO": 400}
    rows = [
        make_response(i, make_sold_body(total), city)
        for i, (city, total) in enumerate(totals.items())
    ]
    rows += [
        make_response(10, make_sold_body(999)),
        make_response(11, make_sold_body(401)),
        make_response(12, None),
    ]
    rows += [
        make_response(9, make_sold_body(999), offset=400),
        make_response(13, "{}", offset=200),
    ]
    pages_df = responses.plan_pages(spark, tables.add("api_responses", rows).path)
    expected = [
        ("OVER", 200, False),
        ("TWO", 200, False),
        ("ELM", 200, False),
        ("ELM", 400, True),
    ]
    assert_same_rows(pages_df.select("city", "page_offset", "received"), expected)


def test_plan_pages_covers_city_spanning_multiple_chunks(spark, tables):
    total = PAGE_SIZE * (2 * PAGES_PER_CHUNK + 1) + 1
    pages_df = responses.plan_pages(
        spark,
        tables.add("api_responses", [make_response(1, make_sold_body(total))]).path,
    )
    assert sorted(pages_df.toArrow()["page_offset"].to_pylist()) == list(
        range(PAGE_SIZE, total, PAGE_SIZE)
    )


def test_log_missed_pages_adds_no_duplicates_on_rerun(spark, tables, out_dir):
    tables.add(
        "api_responses",
        [
            make_response(1, make_sold_body(700)),
            make_response(2, make_sold_body(700), offset=600),
        ],
    )
    tables.add(
        "missed_log",
        [{"state_code": "AA", "city": "ELM", "page_offset": 200, "collected": -1}] * 2,
    )
    first_run, second_run = (
        to_sorted_rows(responses.log_missed_pages(spark, tables.path, out_dir))
        for _ in range(2)
    )
    assert first_run == [("AA", "ELM", 200, 2, False), ("AA", "ELM", 400, 1, True)]
    assert second_run == [("AA", "ELM", 200, 2, False), ("AA", "ELM", 400, 1, False)]


def test_recovery_writes_listings_from_latest_valid_response(spark, tables, out_dir):
    bodies = [
        make_sold_body(900, {"property_id": 1}),
        make_sold_body(900, {"property_id": 2}),
        None,
    ]
    tables.add(
        "api_responses",
        [make_response(i, body, offset=200) for i, body in enumerate(bodies)],
    )
    log_entries = [(200, -1), (200, -1), (400, -1), (600, 1)]
    tables.add(
        "missed_log",
        [
            {
                "state_code": "AA",
                "city": "ELM",
                "page_offset": offset,
                "collected": collected,
            }
            for offset, collected in log_entries
        ],
    )
    result = responses.recover_missed_pages(spark, tables.path, out_dir)

    assert to_sorted_rows(result) == [
        ("AA", "ELM", 200, 3, 1, 1),
        ("AA", "ELM", 400, 0, None, None),
    ]
    assert to_sorted_rows(
        get_published_version(spark, out_dir).read("recovered").select("property_id")
    ) == [(2,)]
    assert to_sorted_rows(
        get_published_version(spark, out_dir).read("still_missing")
    ) == [("AA", "ELM", 400, 0)]


def test_collection_health_matches_sql_for_heavily_retried_page(
    spark, tables, many_partitions
):
    tables.add(
        "api_responses",
        [
            make_response(n, make_sold_body(1) if n * n % 7 < 2 else None)
            for n in range(300)
        ],
    )
    assert_matches_sql(
        responses.collection_health(spark, tables.path),
        tables.path,
        responses_sql.DAILY_HEALTH,
    )
