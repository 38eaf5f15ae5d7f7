"""Tests for building train and test sets from listings and landed objects."""

import hashlib
import math
import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from hearthmark.models.preparation import PreparedSets
from hearthmark.operators.homes import select_usable_homes
from hearthmark.operators.responses import MEASURE_PATHS
from hearthmark.operators.scaling import Scaler
from hearthmark.operators.splits import (
    split_by_stratum,
    with_contiguous_folds,
    with_shuffled_folds,
)
from hearthmark.plans import preparation
from hearthmark.plans.common_sql import SPLIT_HOMES
from hearthmark.schemas import FEATURES, MEASURES
from hearthmark.sources.csv_files import read_csv
from hearthmark.sources.tables import read_table, create_small_df
from tests.plain_objects import reference_compiled_records, number, read_valid_objects
from tests.samples import (
    START_TIME,
    make_listing,
    make_response,
    make_sold_body,
    make_worklist_line,
)
from tests.support import (
    assert_near_quantile,
    assert_same_rows,
    get_physical_plan,
    get_published_version,
    to_sorted_rows,
    run_sql,
)


@pytest.fixture
def odd_dir(tables) -> str:
    shared_fields = {"property_id": 1, "remarks": "x" * 20_000}
    rows = [
        make_listing(1, **shared_fields, beds=None),
        make_listing(2, **shared_fields, beds=math.nan),
        make_listing(3, **shared_fields, beds=math.inf),
        make_listing(4, **shared_fields, beds=0.0),
        make_listing(5, **shared_fields, beds=-0.0),
        make_listing(6, **shared_fields, beds=None, tags=[]),
        make_listing(7, **shared_fields, beds=None, tags=[None]),
        make_listing(
            8,
            **shared_fields,
            beds=None,
            last_update=START_TIME + timedelta(microseconds=1),
        ),
        make_listing(9, property_id=1, remarks="x" * 20_000 + " ", beds=None),
        make_listing(10, prop_type="Single_Family"),
        make_listing(11, prop_type=None, price=None),
        make_listing(12, price=math.nan),
        make_listing(13, price=0.0),
        make_listing(14, lat=math.nan, state_code=None),
        make_listing(15, state_code=None, price=-1.0),
        make_listing(
            16,
            state_code="aa",
            building_size=0.0,
            lot_size=None,
            beds=None,
            baths_full=None,
            baths_half=None,
        ),
    ]
    return tables.add("listings", reversed(rows)).path


def test_usable_homes_filter_is_pushed_down(spark, data_dir):
    plan = get_physical_plan(
        select_usable_homes(read_table(spark, data_dir, "listings")), "formatted"
    )
    assert (
        "EqualTo(prop_type,single_family)" in plan and "GreaterThan(price,0.0)" in plan
    )


def test_stratified_split_is_exact_for_any_stratum_size(spark):
    sizes = {"one": 1, "two": 2, "three": 3, "seven": 7, "eight": 8, "hot": 30_001}
    ids = iter(random.Random(1).sample(range(-(10**12), 10**12), sum(sizes.values())))
    strata = {name: [next(ids) for _ in range(size)] for name, size in sizes.items()}
    df = create_small_df(
        spark,
        [(i, name) for name in strata for i in strata[name]],
        "row_id BIGINT, state_code STRING",
    )
    expected = set()
    for stratum_ids in strata.values():
        stratum_ids.sort(
            key=lambda row_id: hashlib.md5(f"42|{row_id}".encode()).hexdigest()
        )
        expected.update(stratum_ids[: round(len(stratum_ids) / 5)])
    split_rows = split_by_stratum(df.repartition(5)).collect()
    assert (
        len(split_rows) == sum(sizes.values())
        and {row.row_id for row in split_rows if row.split == "test"} == expected
    )


def test_stratified_split_writes_prices_and_reports_small_states(
    spark, odd_dir, out_dir
):
    preparation.stratified_split(spark, odd_dir, out_dir)
    version = get_published_version(spark, out_dir)
    assert [
        version.read(name).count()
        for name in ("homes/split=train", "homes/split=test", "homes")
    ] == [6, 1, 7]
    assert version.read("homes").first().price == 200_000
    assert to_sorted_rows(version.read("small_states")) == [("aa", 1)]
    with pytest.raises(ValueError, match="'aa' has too few homes"):
        preparation.stratified_split(spark, odd_dir, strict=True)


def test_folds_have_exact_sizes(spark, many_partitions):
    groups = {size: [n * n for n in range(size)] for size in (1, 4, 5, 13, 1002)}
    df = create_small_df(
        spark,
        [(size, i) for size, ids in groups.items() for i in ids],
        "size INT, row_id BIGINT",
    )
    folds = [
        (size, fold, fold_ids)
        for size, ids in groups.items()
        for fold, fold_ids in enumerate(np.array_split(ids, 5))
    ]
    expected = {
        (size, row_id, fold) for size, fold, fold_ids in folds for row_id in fold_ids
    }
    assert set(to_sorted_rows(with_contiguous_folds(df, ["size"]))) == expected

    shuffled_folds = [
        row.fold
        for row in with_shuffled_folds(df.where("size = 1002"))
        .orderBy("row_id")
        .collect()
    ]
    assert (
        sorted(Counter(shuffled_folds).values()) == [200, 200, 200, 201, 201]
        and len(set(shuffled_folds[:40])) == 5
    )


def test_scaler_handles_constant_and_all_null_features(spark):
    df = create_small_df(
        spark,
        [(1.0, 0.1, None), (3.0, 0.1, None), (None, 0.1, None)],
        "a DOUBLE, b DOUBLE, c DOUBLE",
    )
    scaler = Scaler.fit(df, ["a", "b", "c"])
    assert [scale[2:] for scale in scaler.scales] == [
        (1, 2, 2, math.sqrt(2 / 3)),
        (0, 0.1, 0.1, 1),
        (3, 0, 0, 1),
    ]
    assert {(row.b, row.c) for row in scaler.transform(df).collect()} == {(0.0, 0.0)}


def test_reloaded_preprocessor_reproduces_features_and_handles_unseen_states(
    spark, small_data_dir, out_dir
):
    scaled_df = preparation.scale_features(spark, small_data_dir, out_dir)
    preprocessor = PreparedSets.load(get_published_version(spark, out_dir)).preparation
    homes_df = select_usable_homes(read_table(spark, small_data_dir, "listings"))
    assert to_sorted_rows(
        preprocessor.transform(homes_df).select("row_id", *FEATURES)
    ) == to_sorted_rows(scaled_df.select("row_id", *FEATURES))

    unseen_state_df = preprocessor.transform(
        homes_df.selectExpr(*MEASURES, "'unknown' AS state_code")
    )
    assert (
        unseen_state_df.first().state_encoding == 0
        and "price_per_sqft" not in unseen_state_df.columns
    )


def test_train_test_sets_from_landed_objects_match_pandas_reference(
    spark, data_dir, out_dir
):
    field_paths = {**MEASURE_PATHS, "price": "price"}
    records = [
        {"place": record_key, "state": cells.get("address.state_code")}
        | {name: number(cells.get(path)) for name, path in field_paths.items()}
        for record_key, cells in reference_compiled_records(data_dir).items()
        if cells.get("prop_type") == "single_family"
    ]
    homes = (
        pd.DataFrame(records)
        .dropna(subset=["lon", "lat", "state"])
        .query("price > 0")
        .reset_index()
    )
    homes["price_per_sqft"] = (
        homes.price / homes.building_size.replace(0, np.nan)
    ).fillna(-1)
    homes["price_per_lot"] = (homes.price / homes.lot_size.replace(0, np.nan)).fillna(
        -1
    )
    homes["total_rooms"] = homes[["beds", "baths_full", "baths_half"]].sum(axis=1)
    homes["state_encoding"] = pd.factorize(homes.state)[0]

    result = preparation.create_train_test_sets(spark, data_dir, out_dir).toPandas()
    result = result.sort_values(["object_path", "record_no"], ignore_index=True)
    assert list(zip(result.object_path, result.record_no)) == list(homes.place)
    assert all(
        (splits == "test").sum() == round(len(splits) / 5)
        for _, splits in result.split.groupby(result.state_code)
    )
    assert 0.02 < (result.split == "outlier").mean() < 0.25

    imputed = homes[list(FEATURES)].fillna(
        homes.loc[result.split != "test", list(FEATURES)].mean()
    )
    train = imputed[result.split == "train"]
    np.testing.assert_allclose(
        np.stack(result.features),
        (imputed - train.mean()) / train.std(ddof=0),
        atol=1e-9,
    )
    np.testing.assert_allclose(result.label, np.log(homes.price))

    version = get_published_version(spark, out_dir)
    split_counts = result.split.value_counts()
    assert to_sorted_rows(
        PreparedSets.load(version).rows.groupBy("split").count()
    ) == sorted(split_counts.drop("outlier").items())
    funnel = dict(version.read("funnel").collect())
    assert funnel["outlier"] == split_counts["outlier"]
    assert sum(funnel.values()) == sum(
        len(rows) - 1 for rows in read_valid_objects(data_dir, "sold/").values()
    )


def test_preparing_collected_listings_deduplicates_and_is_idempotent(
    spark, tables, out_dir
):
    def make_sale(index: int) -> dict:
        address = {"state_code": "AA", "lon": -90 + index / 100, "lat": 40}
        return {
            "prop_type": "single_family",
            "price": 1000 * index or "on request",
            "address": address,
        }

    pages = [
        make_sold_body(300, *map(make_sale, range(30))),
        make_sold_body(300, *map(make_sale, range(25, 51))),
    ]
    tables.add(
        "api_responses",
        [make_response(i, body, offset=200 * i) for i, body in enumerate(pages)],
    )
    tables.add("city_log", [make_worklist_line(1, "Elm")])
    first_run, second_run = (
        to_sorted_rows(
            preparation.prepare_collected_listings(spark, tables.path, out_dir)
        )
        for _ in range(2)
    )

    assert_same_rows(second_run, first_run)
    assert sorted(round(math.exp(row[4])) for row in first_run) == list(
        range(1000, 51_000, 1000)
    )
    funnel = dict(
        get_published_version(spark, f"{out_dir}/sets").read("funnel").collect()
    )
    assert (
        funnel["duplicate"],
        funnel["no_price"],
        funnel["test"],
        sum(funnel.values()),
    ) == (5, 1, 10, 56)


def test_train_test_sets_round_trip_through_csv(spark, small_data_dir, out_dir):
    scaled_df = preparation.scale_features(spark, small_data_dir, out_dir)
    assert to_sorted_rows(
        preparation.export_sets_as_csv(spark, small_data_dir, out_dir, out_dir)
    ) == to_sorted_rows(scaled_df)
    for split in ("train", "test"):
        exported_df = read_csv(
            spark,
            get_published_version(spark, f"{out_dir}/csv").path_of(split),
            scaled_df.schema,
        )
        assert to_sorted_rows(exported_df) == to_sorted_rows(
            scaled_df.where(f"split = '{split}'")
        )


def test_price_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    homes = run_sql(
        data_dir, f"WITH {SPLIT_HOMES} SELECT state_code, split, price FROM split_homes"
    ).to_pandas()
    prices_by_group = dict(list(homes.groupby(["state_code", "split"]).price))
    for row in preparation.approximate_price_quantiles(spark, data_dir).collect():
        prices = prices_by_group.pop((row.state_code, row.split))
        assert row.homes == len(prices)
        for percentile in (10, 50, 90):
            assert_near_quantile(row[f"p{percentile}"], prices, percentile / 100)
    assert not prices_by_group
