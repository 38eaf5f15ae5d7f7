"""Test least squares, elastic net and support vector regression (SVR) against in-memory reference solvers."""

import numpy as np
import pandas as pd
import pytest

from hearthmark.models import linear
from hearthmark.models.linear import LinearRegressor
from hearthmark.models.support_vector import SupportVectorRegressor
from hearthmark.plans import evaluation, regression, valuation
from hearthmark.plans.common_sql import FLAT_LISTINGS, CLASSIFIED_RESPONSES
from hearthmark.schemas import FEATURES, MEASURES, MODEL_INPUTS
from tests.samples import (
    make_nonlinear_dataset,
    make_listing,
    make_response,
    make_for_sale_body,
)
from tests.support import (
    assert_same_rows,
    parse_utc,
    relative_absolute_error,
    to_sorted_rows,
    run_sql,
)

FEATURE_COLUMNS = list(MODEL_INPUTS)


def reference_least_squares_predictions(
    train: pd.DataFrame, test: pd.DataFrame, features=FEATURE_COLUMNS
) -> pd.Series:
    """Return predictions for ``test`` from the minimum-norm least-squares fit to ``train``."""
    feature_means = train[features].mean()
    weights = np.linalg.lstsq(
        train[features] - feature_means, train.label - train.label.mean(), rcond=1e-9
    )[0]
    return (test[features] - feature_means) @ weights + train.label.mean()


def fit_reference_elastic_net(
    train: pd.DataFrame, alpha: float, l1_ratio: float
) -> tuple[np.ndarray, float]:
    """Fit an elastic net by proximal gradient descent and return its weights and intercept."""
    x = (train[FEATURE_COLUMNS] - train[FEATURE_COLUMNS].mean()).to_numpy()
    y = (train.label - train.label.mean()).to_numpy()
    weights = np.zeros(len(FEATURE_COLUMNS))
    step_size = 1 / 6
    for _ in range(1500):
        updated_weights = weights + step_size * x.T @ (y - x @ weights) / len(y)
        weights = np.sign(updated_weights) * np.maximum(
            abs(updated_weights) - step_size * alpha * l1_ratio, 0
        )
        weights /= 1 + step_size * alpha * (1 - l1_ratio)
    return weights, train.label.mean() - train[FEATURE_COLUMNS].mean() @ weights


def support_vector_cost(
    x: np.ndarray, y: np.ndarray, coefficients: np.ndarray
) -> float:
    abs_residuals = abs(y - x @ coefficients[:-1] - coefficients[-1])
    return (
        coefficients[:-1] @ coefficients[:-1] / 2
        + np.maximum(abs_residuals - 0.1, 0).sum()
    )


def fit_reference_svr(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Fit a linear SVR with ADMM and return the weights followed by the intercept."""
    design_matrix = np.column_stack([x, np.ones(len(y))])
    ridge_operator = np.linalg.solve(
        np.diag([0.2] * x.shape[1] + [0]) + design_matrix.T @ design_matrix,
        design_matrix.T,
    )
    residuals = np.zeros(len(y))
    dual = np.zeros(len(y))
    for _ in range(5000):
        coefficients = ridge_operator @ (y - residuals + dual)
        prox_input = y - design_matrix @ coefficients + dual
        dual = np.sign(prox_input) * np.clip(abs(prox_input) - 0.1, 0, 0.2)
        residuals = prox_input - dual
    return coefficients


def min_support_vector_cost(x: np.ndarray, y: np.ndarray) -> float:
    return support_vector_cost(x, y, fit_reference_svr(x, y))


def test_least_squares_matches_reference(spark, data_dir, scaled):
    train = scaled[scaled.split == "train"]
    test = scaled[scaled.split == "test"]
    expected = zip(
        test.row_id, test.label, reference_least_squares_predictions(train, test)
    )
    assert_same_rows(regression.linear_regression(spark, data_dir), expected)


@pytest.mark.parametrize("count", [1, 2, 200])
def test_rank_deficient_fit_uses_minimum_norm_solution(spark, count):
    train = make_nonlinear_dataset(count).eval("twin = a").assign(flat=3.0)
    test = make_nonlinear_dataset(20, 2).assign(twin=1.0, flat=0.0)
    features = ["a", "twin", "b", "flat"]
    model = LinearRegressor().fit(spark.createDataFrame(train), features)
    predicted = model.predict(spark.createDataFrame(test)).select(
        "row_id", "prediction"
    )
    assert_same_rows(
        predicted,
        zip(test.row_id, reference_least_squares_predictions(train, test, features)),
    )


def test_elastic_net_matches_reference(spark, data_dir, scaled):
    expected = []
    for l1_percent in (0, 10, 50):
        weights, intercept = fit_reference_elastic_net(
            scaled[scaled.split == "train"], 1, l1_percent / 100
        )
        expected += [
            (l1_percent, *term)
            for term in zip([*FEATURE_COLUMNS, "intercept"], [*weights, intercept])
        ]
    assert_same_rows(regression.elastic_net_regression(spark, data_dir), expected)


def test_target_leakage_lowers_test_error(spark, data_dir, scaled):
    train = scaled[scaled.split == "train"]
    test = scaled[scaled.split == "test"]
    residuals = [
        test.label - reference_least_squares_predictions(train, test, features)
        for features in (list(FEATURES), FEATURE_COLUMNS)
    ]
    expected = [
        (name, (r**2).mean(), r.abs().mean())
        for name, r in zip(["all", "no_price_ratios"], residuals)
    ]
    assert_same_rows(evaluation.leakage_comparison(spark, data_dir), expected)
    assert expected[0][1] < expected[1][1]


@pytest.mark.parametrize("count", [0, 4])
def test_scores_are_null_with_insufficient_rows(spark, tables, count):
    tables.add(
        "listings", [make_listing(n, price=1000.0 * (n + 1)) for n in range(count)]
    )
    score_card = evaluation.publish_score_card(spark, tables.path).collect()
    non_null_metrics = (
        {"mse", "mae", "median_abs_error", "max_error"} if count else set()
    )
    assert (
        len(score_card) == 20
        and {row.metric for row in score_card if row.score is not None}
        == non_null_metrics
    )


def test_sale_feed_is_priced_by_model_trained_on_sold_feed(spark, data_dir):
    houses = run_sql(
        data_dir,
        f"""WITH {CLASSIFIED_RESPONSES}, {FLAT_LISTINGS} SELECT * FROM flat_listings WHERE property_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY api, property_id ORDER BY response_id DESC, slot DESC) = 1
            AND prop_type = 'single_family'""",
    ).to_pandas()
    measures, is_train = list(MEASURES), houses.eval(
        "api == 'sold' and price > 0 and lon == lon and lat == lat"
    )
    houses[measures] = houses[measures].fillna(houses.loc[is_train, measures].mean())
    sold = houses[is_train].assign(label=lambda df: np.log(df.price))
    for_sale = houses[houses.api == "sale"]
    asking_prices = [None if np.isnan(price) else price for price in for_sale.price]
    expected = zip(
        for_sale.property_id,
        asking_prices,
        reference_least_squares_predictions(sold, for_sale, measures),
    )
    assert_same_rows(valuation.price_sale_feed_from_sold(spark, data_dir), expected)


def test_sale_feed_pricing_is_empty_without_sold_homes(spark, tables):
    body = make_for_sale_body(1, {"property_id": 1, "prop_type": "single_family"})
    tables.add("api_responses", [make_response(1, body, api="sale")])
    assert to_sorted_rows(valuation.price_sale_feed_from_sold(spark, tables.path)) == []


def test_svr_converges_to_minimum_cost(spark, data_dir, scaled):
    train = scaled[scaled.split == "train"]
    x = train[FEATURE_COLUMNS].to_numpy()
    y = train.label.to_numpy()
    coefficients = dict(regression.support_vector_regression(spark, data_dir).collect())
    cost = support_vector_cost(
        x, y, np.array([coefficients[term] for term in (*FEATURE_COLUMNS, "intercept")])
    )
    assert cost == pytest.approx(min_support_vector_cost(x, y), rel=0.001)


@pytest.mark.parametrize("count", [3, 12, 300])
def test_svr_is_robust_to_outliers_at_any_dataset_size(spark, count):
    train = make_nonlinear_dataset(count)
    train.loc[5::10, "label"] += 50
    model = SupportVectorRegressor().fit(spark.createDataFrame(train), ["a", "b", "c"])
    x = train[["a", "b", "c"]].to_numpy()
    y = train.label.to_numpy()
    cost = support_vector_cost(x, y, np.array([*model.weights, model.intercept]))
    assert (
        cost == pytest.approx(min_support_vector_cost(x, y), rel=0.005)
        and model.intercept < 13.5
    )


def test_feature_maps_reproduce_kernel_matrices():
    x = np.random.default_rng(0).normal(size=(60, 10))
    for offset in (0, 1):
        poly = SupportVectorRegressor(
            kernel="poly", offset=offset, input_limit=np.inf
        ).feature_map(10)(x)
        np.testing.assert_allclose(
            poly @ poly.T, (x @ x.T / 10 + offset) ** 3, atol=1e-12
        )
    rbf = SupportVectorRegressor(kernel="rbf").feature_map(10)(x)
    assert (
        np.abs(rbf @ rbf.T - np.exp(-np.square(x[:, None] - x).sum(axis=2) / 10)).mean()
        < 0.06
    )
    with pytest.raises(ValueError, match="Unknown kernel"):
        SupportVectorRegressor(kernel="sigmoid")


def test_rbf_approximation_approaches_exact_kernel_fit_with_more_frequencies(spark):
    dataset = make_nonlinear_dataset(300)
    x = dataset[["a", "b", "c"]].to_numpy()
    train = spark.createDataFrame(dataset)
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.exp(-np.square(x[:, None] - x).sum(axis=2) / 3)
    )
    exact_features = eigenvectors * np.sqrt(eigenvalues.clip(0))
    *weights, intercept = fit_reference_svr(exact_features, dataset.label.to_numpy())
    errors = []
    for num_frequencies in (10, 160):
        model = SupportVectorRegressor(kernel="rbf", frequencies=num_frequencies).fit(
            train, ["a", "b", "c"]
        )
        predicted = model.predict(train).orderBy("row_id").toPandas().prediction
        errors.append((predicted - exact_features @ weights - intercept).abs().mean())
    assert errors[1] < errors[0] / 2 and errors[1] < 0.04 * dataset.label.std()


def test_polynomial_kernel_predicts_plausible_prices(spark, data_dir, scaled):
    predicted = regression.kernel_support_vector_regression(
        spark, data_dir, kernel="poly"
    )
    assert (
        relative_absolute_error(predicted) < 0.6
        and predicted.toPandas().prediction.between(8, scaled.label.max()).all()
    )


def test_solvers_log_non_convergence(spark, monkeypatch, caplog):
    train = spark.createDataFrame(make_nonlinear_dataset(100))
    monkeypatch.setattr(linear, "MAX_DESCENT_SWEEPS", 1)
    for regressor in (LinearRegressor(0.01, 0.5), SupportVectorRegressor(max_passes=2)):
        regressor.fit(train, ["a", "b"])
    assert caplog.text.count("not converged") == 2
