"""Test the k-nearest-neighbour (kNN) join against brute-force search."""

from pathlib import Path

import numpy as np
import pytest

from hearthmark.operators import block_search, cells, neighbours
from hearthmark.plans import regression, regression_sql, valuation, valuation_sql
from hearthmark.schemas import MODEL_INPUTS
from hearthmark.sources.tables import create_small_df
from hearthmark.sources.workspace import get_shared_dir
from tests.samples import make_listing, make_offer
from tests.support import assert_matches_sql, assert_same_rows, to_sorted_rows

FEATURE_COLUMNS = list(MODEL_INPUTS)


def brute_force_neighbours(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's ``k`` nearest points, breaking ties by lowest index."""
    distances = np.array(
        [np.sqrt(np.square(points - query).sum(axis=1)) for query in queries]
    )
    nearest = np.argsort(distances, axis=1, kind="stable")[:, :k]
    return nearest, np.take_along_axis(distances, nearest, axis=1)


def make_vectors_df(spark, vectors: np.ndarray):
    rows = [(index, vector, index / 2) for index, vector in enumerate(vectors.tolist())]
    return create_small_df(
        spark, rows, "id BIGINT, vector ARRAY<DOUBLE>, label DOUBLE"
    ).repartition(3)


def assert_matches_brute_force(
    spark, queries: np.ndarray, points: np.ndarray, k: int
) -> None:
    nearest, distances = brute_force_neighbours(queries, points, k)
    expected = zip(
        range(len(queries)),
        nearest.tolist(),
        distances.tolist(),
        (nearest / 2).tolist(),
    )
    assert_same_rows(
        neighbours.nearest_neighbours(
            make_vectors_df(spark, queries), make_vectors_df(spark, points), k
        ),
        expected,
    )


@pytest.mark.parametrize(
    "shape", ["clusters", "grid of ties", "one hot point", "all equal", "fewer than k"]
)
def test_knn_join_matches_brute_force(spark, shape):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(2400, 3)) * 10.0 ** rng.integers(-6, 3, (2400, 1))
    vectors += rng.integers(0, 2, (2400, 1)) * 1e4
    if shape == "grid of ties":
        vectors = rng.integers(0, 9, (2400, 3)).astype(float)
    elif shape == "one hot point":
        vectors[::2] = vectors[0]
    elif shape == "all equal":
        vectors[:] = 1.5
    assert_matches_brute_force(
        spark,
        vectors[:400],
        vectors[400:403] if shape == "fewer than k" else vectors[400:],
        7,
    )


def test_knn_join_is_exact_when_cells_are_split_across_partitions(spark, monkeypatch):
    for name, value in {
        "MOST_CELLS": 4,
        "POINTS_PER_SLICE": 100,
        "VISITS_PER_LANE": 40,
    }.items():
        monkeypatch.setattr(neighbours, name, value)
    monkeypatch.setattr(cells, "MAX_FRONTIER", 16)
    vectors = np.random.default_rng(4).normal(size=(1800, 4))
    assert_matches_brute_force(spark, vectors[:300], vectors[300:], 5)


@pytest.mark.parametrize("reach", [np.inf, 1.5, 0.0])
def test_large_block_search_is_exact_with_local_cell_index(monkeypatch, reach):
    monkeypatch.setattr(block_search, "POINTS_PER_CELL", 100)
    rng = np.random.default_rng(6)
    queries = rng.integers(0, 40, (300, 3)) + 0.5
    vectors = rng.integers(0, 40, (20_000, 3)).astype(float)
    points = block_search.Points(
        vectors, np.arange(len(vectors)), np.zeros(len(vectors))
    )
    result = block_search.search_block(queries, np.full(len(queries), reach), points, 7)

    nearest, distances = brute_force_neighbours(queries, vectors, 7)
    assert result.counts().tolist() == (distances <= reach).sum(axis=1).tolist()
    assert result.found["id"].tolist() == nearest[distances <= reach].tolist()


def test_knn_join_is_exact_with_nested_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MOST_CELLS", 3)
    monkeypatch.setattr(block_search, "POINTS_PER_CELL", 50)
    vectors = np.random.default_rng(7).normal(size=(2800, 4))
    assert_matches_brute_force(spark, vectors[:300], vectors[300:], 5)


def test_large_neighbour_lists_are_not_written_to_disk(spark):
    def list_stored_files() -> set[Path]:
        return {
            file
            for file in Path(get_shared_dir(spark).removeprefix("file:")).rglob("*")
            if file.is_file()
        }

    vectors = np.random.default_rng(8).normal(size=(7000, 2))
    files_before = list_stored_files()
    result = neighbours.nearest_neighbours(
        make_vectors_df(spark, vectors[:2000]),
        make_vectors_df(spark, vectors[2000:]),
        100,
    )
    nearest, _ = brute_force_neighbours(vectors[:2000], vectors[2000:], 100)
    assert dict(result.select("id", "neighbour_ids").collect()) == dict(
        enumerate(nearest.tolist())
    )
    stored_bytes = sum(
        file.stat().st_size for file in list_stored_files() - files_before
    )
    assert stored_bytes < nearest.size * block_search.NEIGHBOUR_DTYPE.itemsize / 4


def test_empty_points_or_queries_return_no_rows(spark):
    non_empty_df = make_vectors_df(spark, np.ones((3, 2)))
    empty_df = make_vectors_df(spark, np.ones((0, 2)))
    assert (
        to_sorted_rows(neighbours.nearest_neighbours(non_empty_df, empty_df, 5)) == []
    )
    assert (
        to_sorted_rows(neighbours.nearest_neighbours(empty_df, non_empty_df, 5)) == []
    )


def test_cell_tree_is_balanced_and_prunes_most_cells():
    points = np.random.default_rng(5).lognormal(size=(20_000, 2))
    tree = cells.CellTree.fit(points, 200)
    cell_ids = tree.cell_of(points)
    occupied_cells, sizes = np.unique(cell_ids, return_counts=True)
    assert 60 <= sizes.min() and sizes.max() <= 200

    low, high = (
        np.array([agg(points[cell_ids == c], axis=0) for c in occupied_cells])
        for agg in (np.min, np.max)
    )
    radius = brute_force_neighbours(points[:500], points, 5)[1][:, -1]
    visits = sum(
        len(rows)
        for rows, _ in tree.with_boxes(occupied_cells, low, high).cells_within(
            points[:500], radius
        )
    )
    assert 500 <= visits < 1000


def test_zero_distance_neighbours_take_precedence(spark, tables):
    rows = [
        make_listing(n, beds=float(n % 20), price=1000.0 * (n + 1)) for n in range(60)
    ]
    tables.add("listings", rows)
    predicted = regression.neighbour_regression(spark, tables.path)
    assert_matches_sql(predicted, tables.path, regression_sql.NEIGHBOUR_PREDICTIONS)


def test_comparables_cross_date_line_and_skip_invalid_coordinates(spark, tables):
    listing_coords = [
        (179.9, 10.0),
        (-179.8, 10.0),
        (170.0, 11.0),
        (0.0, 89.0),
        (20.0, -50.0),
        (-30.0, 5.0),
        (181.0, 10.0),
    ]
    tables.add(
        "listings",
        [
            make_listing(n, lon=lon, lat=lat)
            for n, (lon, lat) in enumerate(listing_coords)
        ],
    )
    offer_coords = [(-180.0, 10.0), (100.0, 90.0), (0.0, 91.0), (None, 0.0)]
    tables.add(
        "offers",
        [
            make_offer(n, address={"lon": lon, "lat": lat})
            for n, (lon, lat) in enumerate(offer_coords)
        ]
        * 2,
    )
    result = valuation.offer_comparables(spark, tables.path)
    assert (
        len(assert_matches_sql(result, tables.path, valuation_sql.OFFER_COMPARABLES))
        == 2
    )


def test_approximate_neighbours_have_high_recall(spark, data_dir, scaled):
    homes = scaled.set_index("row_id")
    train = homes[homes.split == "train"]
    test = homes[homes.split == "test"]
    result = (
        regression.approximate_neighbours(spark, data_dir)
        .toPandas()
        .sort_values(["row_id", "place"])
    )
    assert (
        list(result.row_id) == list(test.index.repeat(5))
        and not result.duplicated(["row_id", "neighbour_id"]).any()
    )

    feature_diffs = (
        test.loc[result.row_id, FEATURE_COLUMNS].to_numpy()
        - train.loc[result.neighbour_id, FEATURE_COLUMNS].to_numpy()
    )
    np.testing.assert_allclose(
        result.distance, np.linalg.norm(feature_diffs, axis=1), atol=1e-9
    )
    np.testing.assert_allclose(result.neighbour_label, train.label[result.neighbour_id])
    kth_distances = brute_force_neighbours(
        test[FEATURE_COLUMNS].to_numpy(), train[FEATURE_COLUMNS].to_numpy(), 5
    )[1][:, -1]
    assert (result.distance <= kth_distances.repeat(5) + 1e-9).mean() > 0.95
