"""Test nearest-neighbour search and radius counts against brute force, with one or many tiles."""

from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creditloom.operators.spatial import estimates, neighbours, search, tiles
from creditloom.operators.spatial.counts import add_distance_rank, count_within_radii
from creditloom.operators.spatial.neighbours import estimate_from_neighbours, knn_join
from creditloom.sources.tables import create_local_table
from tests.support import rows

LATTICE = st.lists(
    st.tuples(st.integers(-6, 6), st.integers(-6, 6)), min_size=1, max_size=60
)


@pytest.fixture(params=[100_000, 40], ids=["one tile", "many tiles"])
def any_tiling(request, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_POINTS", request.param)


def make_skewed_points(seed: int, size: int) -> np.ndarray:
    """Generate points: a third at one location, a dense cluster, a grid with ties, and outliers."""
    rng = np.random.default_rng(seed)
    components = [
        np.full((size // 3, 2), 10.0),
        rng.normal(10, 0.02, (size // 3, 2)),
        rng.integers(0, 8, (size // 4, 2)) / 4 + 12,
        rng.uniform(-40, 60, (size // 12, 2)),
    ]
    return rng.permutation(np.concatenate(components))


def squared_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    return ((queries[:, None] - points[None]) ** 2).sum(axis=2)


def make_locations_df(spark, coords: np.ndarray, id_col: str):
    records = [(i, *point) for i, point in enumerate(coords.tolist())]
    return create_local_table(
        spark, records, f"{id_col} bigint, lat double, lon double"
    )


@settings(deadline=None, database=None)
@given(LATTICE, LATTICE, st.integers(1, 70))
def test_block_search_breaks_ties_by_point_order(queries, points, k):
    queries = np.array(queries) / 10
    points = np.array(points) / 10
    expected = np.sort(
        np.argsort(squared_distances(queries, points), kind="stable")[:, :k]
    )
    actual = np.full_like(expected, -1)
    with mock.patch.object(search, "MATRIX_CELLS", 8):
        for block, neighbour_indices, _ in search.nearest(queries.T, points.T, k):
            actual[block] = neighbour_indices
    assert (actual == expected).all()


@settings(deadline=None, database=None)
@given(LATTICE, LATTICE, st.integers(0, 50))
def test_block_count_separates_interior_and_boundary_points(queries, points, radius):
    queries = np.array(queries, float)
    points = np.array(points, float)
    distances = squared_distances(queries, points)
    coords = points.T
    radii = (radius + np.arange(len(queries)) % 3.0)[None]
    with mock.patch.object(search, "MATRIX_CELLS", 8):
        interior, *boundary = search.sum_box_weights(
            queries.T, radii, coords, coords, np.ones(len(points))
        )
    assert (interior[0] == (distances < radii.T).sum(axis=1)).all()
    assert sorted(zip(*boundary)) == sorted(zip(*np.nonzero(distances == radii.T)))


@pytest.mark.parametrize("k", [3, 60])
def test_knn_join_matches_brute_force(spark, any_tiling, k):
    queries = make_skewed_points(1, 240)
    points = make_skewed_points(2, 900)
    actual = knn_join(
        make_locations_df(spark, queries, "q"),
        make_locations_df(spark, points, "p"),
        k,
        "p",
    )
    nearest = np.argsort(squared_distances(queries, points), kind="stable")[:, :k]
    expected = [(q, rank + 1, p) for (q, rank), p in np.ndenumerate(nearest)]
    assert rows(actual, "q", "rank", "neighbour_p") == expected


def test_neighbour_search_is_isolated_per_run(spark, any_tiling, monkeypatch):
    monkeypatch.setattr(tiles, "MIN_SHARD_ROWS", 10)
    queries = make_skewed_points(3, 240)
    points = make_skewed_points(4, 900)
    k_by_run = [5, 1000, 7]
    actual = estimate_from_neighbours(
        make_locations_df(spark, queries, "q").withColumn(
            "run", (F.col("q") % 3).cast("int")
        ),
        make_locations_df(spark, points, "p").withColumn(
            "run", (F.col("p") % 2).cast("int")
        ),
        k_by_run,
        ["p"],
        estimates.sum_count_estimator("p"),
    )
    order = np.argsort(squared_distances(queries, points), kind="stable")
    run_neighbours = [
        ranking[ranking % 2 == q % 3][: k_by_run[q % 3]]
        for q, ranking in enumerate(order)
    ]
    assert rows(actual, "q", "total") == [
        (q, p.sum() if len(p) else None) for q, p in enumerate(run_neighbours)
    ]


def test_tile_and_shard_sizes_are_bounded_under_skew(spark, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_POINTS", 500)
    monkeypatch.setattr(tiles, "MAX_SHARD_ROWS", 200)
    locations_df = make_locations_df(
        spark, make_skewed_points(5, 12_000), "id"
    ).withColumn("run", F.lit(0))
    tiling = tiles.partition_into_tiles(
        locations_df.dropDuplicates(["lat", "lon"]), 1, F.lit(1)
    )
    shards = tiles.partition_into_shards(
        locations_df.withColumn("tile", tiling.home), tiling
    )
    assert shards.queries.count() == locations_df.count()
    assert max(rows(shards.queries.groupBy("shard").count(), "count")) < (300,)
    assert max(rows(shards.points.groupBy("shard").count(), "count")) < (800,)


def test_approximate_neighbour_distances_are_within_slack(spark, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_POINTS", 100)
    queries = make_skewed_points(6, 600)
    points = make_skewed_points(7, 2400)
    actual = estimate_from_neighbours(
        make_locations_df(spark, queries, "q"),
        make_locations_df(spark, points, "p"),
        9,
        ["p"],
        estimates.neighbour_list_estimator({}),
        slack=0.5,
    )
    distances = np.array([degrees for _, degrees in rows(actual, "q", "degrees")])
    exact_distances = np.sqrt(np.sort(squared_distances(queries, points))[:, :9])
    assert (distances > exact_distances).any() and (
        distances <= 1.5 * exact_distances
    ).all()


def test_knn_join_with_k_above_window_group_limit_threshold(spark):
    queries = make_skewed_points(8, 12)
    points = make_skewed_points(9, 4500)
    actual = knn_join(
        make_locations_df(spark, queries, "q"),
        make_locations_df(spark, points, "p"),
        1100,
        "p",
    )
    nearest = np.argsort(squared_distances(queries, points), kind="stable")[:, :1100]
    assert [
        p for *_, p in rows(actual, "q", "rank", "neighbour_p")
    ] == nearest.ravel().tolist()


def test_weighted_means_match_hand_computed_values(spark):
    points_df = create_local_table(
        spark,
        [(1, 0.0, 1.0, 1), (2, 0.0, 2.0, 0), (3, 0.0, 4.0, 1)],
        "p int, lat double, lon double, label int",
    )
    weight_functions = {
        "plain": estimates.uniform,
        "inverse": estimates.inverse_distance,
        "bell": estimates.gaussian_kernel(0.01),
    }
    queries_df = make_locations_df(spark, np.array([[0.0, 0.0], [0.0, 2.0]]), "q")
    actual = estimate_from_neighbours(
        queries_df,
        points_df,
        3,
        ["p"],
        estimates.weighted_mean_estimator("label", weight_functions),
    )
    assert rows(actual, "q", *weight_functions, "radius") == [
        (0, pytest.approx(2 / 3), pytest.approx(5 / 7), None, 4),
        (1, pytest.approx(2 / 3), 0, 0, 2),
    ]


def test_radius_counts_match_brute_force(spark, any_tiling):
    queries = make_skewed_points(7, 240)
    points = make_skewed_points(8, 900)
    radii = {"street": 0.01, "lattice": 0.25, "region": 5}
    actual = count_within_radii(
        make_locations_df(spark, queries, "q"),
        make_locations_df(spark, points, "p"),
        radii,
    )
    counts = [
        (squared_distances(queries, points) < radius**2).sum(axis=1)
        for radius in radii.values()
    ]
    assert rows(actual, "q", *radii) == list(zip(range(len(queries)), *counts))


def test_distance_rank_matches_brute_force(spark, any_tiling):
    queries = make_skewed_points(9, 480)
    points = make_skewed_points(10, 900)
    pairs_df = make_locations_df(spark, queries, "q").withColumn("p", F.col("q") * 2)
    actual = add_distance_rank(
        pairs_df, make_locations_df(spark, points, "p"), "q", "p"
    )
    ranks = (
        np.argsort(np.argsort(squared_distances(queries, points), kind="stable")) + 1
    )
    assert rows(actual, "q", "rank") == [
        (q, ranks[q, 2 * q]) for q in range(len(points) // 2)
    ]


def test_handles_empty_inputs(spark):
    nonempty_df = make_locations_df(spark, np.zeros((1, 2)), "q")
    empty_df = make_locations_df(spark, np.zeros((0, 2)), "p")
    assert rows(count_within_radii(nonempty_df, empty_df, {"near": 1}), "near") == [
        (0,)
    ]
    assert knn_join(nonempty_df, empty_df, 3, "p").isEmpty()
    assert knn_join(empty_df, nonempty_df, 3, "q").isEmpty()


@settings(deadline=None, database=None)
@given(LATTICE, LATTICE, st.sampled_from([0, 80.3]))
def test_strip_count_separates_interior_and_boundary_points(queries, points, offset):
    queries = np.array(queries) / 10 + offset
    points = np.array(points) / 10 + offset
    distances = squared_distances(queries, points)
    weights = np.arange(len(points)) + 1
    radii = np.stack(
        [distances[:, 0], *np.full((len(queries), 3), [0, 0.25, np.inf]).T]
    )
    with mock.patch.object(search, "CIRCLES_AT_ONCE", 7):
        interior, *boundary = search.sum_point_weights(
            queries.T, radii, points.T, weights
        )
    assert (interior == (distances < radii[:, :, None]) @ weights).all()
    assert sorted(zip(*boundary)) == sorted(
        zip(*np.nonzero(distances == distances[:, :1]))
    )


def test_large_radius_count_skips_most_distance_computations():
    points = np.random.default_rng(1).random((2, 40_000))
    with mock.patch.object(
        search, "_paired_squares", wraps=search._paired_squares
    ) as spy:
        interior, _, _ = search.sum_point_weights(
            points[:, :50], np.full((1, 50), 0.16), points, np.ones(40_000, int)
        )
    assert sum(len(call.args[1]) for call in spy.call_args_list) < interior.sum() / 20


@settings(deadline=None, database=None)
@given(LATTICE, LATTICE, st.integers(1, 20))
def test_radius_bound_covers_k_nearest_points(queries, points, k):
    queries, points, k = (
        np.array(queries) / 10,
        np.array(points) / 10,
        min(k, len(points)),
    )
    kth_sq_distances = np.sort(squared_distances(queries, points))[:, k - 1]
    assert (
        search.compute_radius_bounds(queries.T, points.T, k) >= kth_sq_distances
    ).all()


@pytest.mark.parametrize("gap", [0, 5], ids=["adjoining tile", "distant tile"])
def test_exact_search_radius_is_computed_only_near_tile_boundary(gap):
    points = np.random.default_rng(4).random((2000, 2))
    k = 5
    low = np.array([[1.0 + gap], [0.0]])
    high = np.array([[2.0 + gap], [1.0]])
    other_tile = {"low": low, "high": high, "weight": np.array([k])}
    with mock.patch.object(neighbours, "nearest", wraps=search.nearest) as spy:
        boundary_queries, sq_radii, _ = neighbours._find_boundary_queries(
            points.T, points.T, other_tile, k, 0.0
        )
    kth_sq_distances = np.sort(squared_distances(points, points))[:, k - 1]
    overlaps_tile = (low[0, 0] - points[:, 0]) ** 2 <= kth_sq_distances
    assert sorted(zip(*boundary_queries, sq_radii)) == sorted(
        zip(*points[overlaps_tile].T, kth_sq_distances[overlaps_tile])
    )
    assert sum(call.args[0].shape[1] for call in spy.call_args_list) < len(points) / 10
