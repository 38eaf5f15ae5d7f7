"""Tests for feature importance and price prediction intervals."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import ln, xxhash64

from hearthmark.models.diagnostics import RAW_INPUTS, with_price_range
from hearthmark.plans import evaluation, valuation
from hearthmark.plans.inputs import load_current_model, load_homes_with_predictions
from tests.samples import make_listing, make_offer, make_saved_model
from tests.support import assert_same_rows, to_sorted_rows


def test_feature_importance_is_twice_the_explained_variance(
    spark, tables, many_partitions
):
    beds = np.random.default_rng(0).integers(1, 7, 3000).astype(float)
    rows = [
        make_listing(n, beds=count, lat=n / 100, price=np.exp(12 + count / 10))
        for n, count in enumerate(beds)
    ]
    rows += [make_listing(-1, price=None), {**rows[0], "row_id": 5000}]
    tables.add("listings", rows).add("model_versions", [make_saved_model(1, 0.1)])

    result = {
        row.feature: row
        for row in evaluation.feature_importance(spark, tables.path).collect()
    }
    assert set(result) == set(RAW_INPUTS) and {
        row.homes for row in result.values()
    } == {3000}
    beds_row = result.pop("beds")
    assert (
        beds_row.mse_increase == pytest.approx(2 * np.var(beds / 10), rel=0.1)
        and 0 < beds_row.standard_error < 0.003
    )
    assert {row.mse_increase for row in result.values()} == {0.0}


def test_margins_are_per_state_with_global_fallback_for_small_samples(spark):
    residuals_by_state = {
        "AA": np.linspace(-0.1, 0.1, 500),
        "BB": np.linspace(-1, 1, 500),
        "CC": np.zeros(3),
    }
    sales = pd.DataFrame(
        [
            (state, 12 + residual, 12.0)
            for state, residuals in residuals_by_state.items()
            for residual in residuals
        ]
    )
    sales = spark.createDataFrame(
        sales, "state_code STRING, label DOUBLE, prediction DOUBLE"
    )
    homes = spark.createDataFrame(
        [(state, 5.0) for state in [*residuals_by_state, None]],
        "state_code STRING, prediction DOUBLE",
    )
    margins = with_price_range(homes, sales, 0.8).select(
        "state_code", ln("low") - 5, ln("high") - 5
    )
    expected = [
        ("AA", -0.08, 0.08),
        ("BB", -0.8, 0.8),
        ("CC", -0.6, 0.6),
        (None, -0.6, 0.6),
    ]
    assert_same_rows(margins, expected, tolerance=0.015)
    for min_sales, basis in ((4, ("all_states", 1003)), (3, ("state", 3))):
        small_state = with_price_range(homes, sales, 0.8, min_sales).where(
            "state_code = 'CC'"
        )
        assert to_sorted_rows(small_state.select("basis", "basis_sales")) == [basis]
    with pytest.raises(ValueError, match="coverage"):
        with_price_range(homes, sales, 80)


def test_price_ranges_reach_target_coverage_on_holdout_sales(spark, data_dir):
    sales = load_homes_with_predictions(
        spark, data_dir, load_current_model(spark, data_dir)
    )
    is_held_out = xxhash64("row_id") > 0
    ranges = with_price_range(
        sales.where(is_held_out), sales.where(~is_held_out), 0.8
    ).toPandas()
    assert ranges.price.between(ranges.low, ranges.high).mean() == pytest.approx(
        0.8, abs=0.035
    )


def test_every_offer_gets_a_range_unless_there_is_no_model(
    spark, small_data_dir, tables
):
    ranges = valuation.offer_price_ranges(spark, small_data_dir)
    predicted = valuation.predict_offers(spark, small_data_dir).select(
        "offer_id", "estimate"
    )
    assert_same_rows(
        ranges.where("low < high").select("offer_id", "estimate"), predicted
    )

    tables.add("model_versions", [make_saved_model(1, None)]).add(
        "offers", [make_offer(1)]
    ).add("listings", [make_listing(1)])
    assert to_sorted_rows(valuation.offer_price_ranges(spark, tables.path)) == []
    assert to_sorted_rows(evaluation.feature_importance(spark, tables.path)) == []
