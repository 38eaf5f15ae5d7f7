"""Tests for bargain detection, asking price changes and the repeat-sales index."""

import math
from collections import defaultdict
from datetime import date, timedelta
from itertools import pairwise

import numpy as np
import pytest

from hearthmark.plans import market, market_sql
from tests.samples import START_TIME, make_listing, make_offer, make_saved_model
from tests.support import assert_matches_sql, assert_same_rows, run_sql


def test_bargains_use_latest_plausible_offers_in_searched_cities(spark, tables):
    estimate = math.exp(12.3)
    price_ratios = {1: 0.9, 2: 0.7, 3: 0.7, 4: 1.1, 5: 0.01, 6: math.nan, 7: 0.6}
    offers = [
        make_offer(offer_id, list_price=ratio * estimate)
        for offer_id, ratio in price_ratios.items()
    ]
    offers += [
        make_offer(
            8,
            property_id=7,
            list_price=0.95 * estimate,
            collected_at=START_TIME + timedelta(days=1),
        ),
        make_offer(9, city="Ash", list_price=0.6 * estimate),
        make_offer(10, property_id=None, list_price=0.6 * estimate),
        make_offer(11, address=None, list_price=0.6 * estimate),
    ]
    searches = [
        {"search_id": search_id, "state_code": "aa", "city": city}
        for search_id, city in enumerate([" ELM", "elm"])
    ]
    tables.add("offers", offers * 2).add("city_searches", searches).add(
        "model_versions", [make_saved_model(1, 0.1)]
    )

    result = market.bargains_in_searched_cities(spark, tables.path)
    assert_matches_sql(result, tables.path, market_sql.CITY_BARGAINS)
    assert_same_rows(
        result.select("place", "offer_id", "searches"),
        [(1, 2, 2), (2, 3, 2), (3, 1, 2), (4, 8, 2)],
    )


def test_price_changes_for_hot_key_are_tracked_across_partitions(
    spark, tables, many_partitions
):
    prices = [100.0, 80.0, None, 80.0, 0.0, 120.0, math.inf]
    offers = [
        make_offer(
            offer_id,
            property_id=1,
            list_price=prices[offer_id % 7],
            collected_at=START_TIME + timedelta(days=offer_id // 3),
        )
        for offer_id in range(350)
    ]
    tables.add("offers", [*offers, *offers[:50], make_offer(900, None, list_price=5.0)])
    rows = assert_matches_sql(
        market.asking_price_changes(spark, tables.path),
        tables.path,
        market_sql.PRICE_CHANGES,
    )
    assert np.sum([row[2:6] for row in rows], axis=0).tolist() == [201, 199, 99, 50]


def test_repeat_sales_index_is_unaffected_by_property_mix(spark, tables):
    sales = [
        (1, 1, 100.0),
        (1, 2, 110.0),
        (2, 2, 5500.0),
        (2, 4, 3000.0),
        (2, 4, 12000.0),
        (3, 3, 777.0),
        (4, 6, 100.0),
        (4, 7, 200.0),
        (None, 1, 1.0),
        (None, 2, 9.0),
        (5, 1, 100.0),
        (5, 2, 1100.0),
        *((6, 1 + n % 2, 100.0 + 200 * (n % 2)) for n in range(16)),
    ]
    rows = [
        make_listing(
            0,
            sale_id=sale_id,
            property_id=property_id,
            sold_on=date(2020, month, 9),
            price=price,
        )
        for sale_id, (property_id, month, price) in enumerate(sales)
    ]
    unlinked_sales = [
        make_listing(0, sale_id=-month, property_id=7, sold_on=date(2001, month, 1))
        for month in (3, 8)
    ]
    tables.add(
        "sale_history",
        [
            *rows,
            rows[3],
            *unlinked_sales,
            make_listing(0, sale_id=99, property_id=1, sold_on=None),
        ],
    )
    expected = [(1, 1, 100.0), (2, 2, 110.0), (4, 1, 120.0), (6, 1, None), (7, 1, None)]
    index = market.repeat_sales_index(spark, tables.path)
    expected_unlinked = [("AA", sale["sold_on"], 1, None) for sale in unlinked_sales]
    assert_same_rows(
        index,
        [
            *expected_unlinked,
            *(("AA", date(2020, month, 1), *values) for month, *values in expected),
        ],
    )


def test_repeat_sales_index_matches_least_squares_fit_of_sale_pairs(spark, data_dir):
    sql = """WITH sales AS (
            SELECT * FROM (SELECT DISTINCT * FROM sale_history) WHERE prop_type = 'single_family' AND price > 0
                AND isfinite(price) AND state_code IS NOT NULL AND property_id IS NOT NULL AND sold_on IS NOT NULL
            QUALIFY count(*) OVER (PARTITION BY state_code, property_id) <= 15)
        SELECT state_code, property_id, date_trunc('month', sold_on)::DATE AS sold, avg(ln(price)) AS level
        FROM sales GROUP BY ALL ORDER BY ALL"""
    pairs_by_state = defaultdict(list)
    for first, second in pairwise(run_sql(data_dir, sql).to_pandas().itertuples()):
        if first[1:3] == second[1:3] and abs(second.level - first.level) <= math.log(4):
            pairs_by_state[first.state_code].append(
                (first.sold, second.sold, second.level - first.level)
            )

    index = (
        market.repeat_sales_index(spark, data_dir).toPandas().sort_values("month_start")
    )
    assert (
        set(index.state_code) == set(pairs_by_state)
        and index.price_index.notna().mean() > 0.7
    )
    for state, rows in index.groupby("state_code"):
        design_matrix = [
            [(month == end) - (month == start) for month in rows.month_start]
            for start, end, _ in pairs_by_state[state]
        ]
        log_levels = np.linalg.lstsq(
            design_matrix, [change for *_, change in pairs_by_state[state]]
        )[0]
        has_index = rows.price_index.notna()
        assert list(rows.price_index[has_index]) == pytest.approx(
            100 * np.exp(log_levels[has_index] - log_levels[has_index][0])
        )
