"""Exact k-nearest-neighbour (kNN) search.

A query's search radius within its home tile is an upper bound on its true radius. Where that
circle overlaps other tiles, their nearest points are added to the shard to make the search exact.
"""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.operators.relational import top_n_per_key
from creditloom.operators.spatial import estimates
from creditloom.operators.spatial.search import (
    find_candidate_boxes,
    distinct,
    nearest,
    compute_radius_bounds,
)
from creditloom.operators.spatial.tiles import (
    Shards,
    Tiling,
    partition_into_shards,
    partition_into_tiles,
    extract_coordinates,
)
from creditloom.sources.scratch import checkpoint


def estimate_from_neighbours(
    queries: DataFrame,
    points: DataFrame,
    k: int | Sequence[int],
    tie_break_cols: Sequence[str],
    estimator: estimates.NeighbourEstimator,
    slack: float = 0.0,
) -> DataFrame:
    """Add an estimate from the k nearest points to each query row, or null if there are no points.

    Both tables need finite `lat` and `lon`. `tie_break_cols` uniquely identify a point and break
    ties in distance. If `k` is a list, it has one entry per value of the tables' `run` column, and
    queries are matched only to points in the same run.

    With `slack`, a query's n-th neighbour is at most 1 + slack times as far away as the true one,
    and fewer queries need points from other tiles.
    """
    estimate_schema = StructType.fromDDL(estimator.schema)
    output_cols = [*queries.columns, *estimate_schema.names]
    if isinstance(k, int):
        k, queries, points = [k], *(
            df.withColumn("run", F.lit(0)) for df in (queries, points)
        )
    if min(k, default=1) < 1:
        raise ValueError("The number of neighbours must be positive")
    if slack < 0:
        raise ValueError("The slack cannot be negative")

    # Among points with identical coordinates, only the first k can be selected as neighbours.
    points = points.select(
        *dict.fromkeys(["run", "lat", "lon", *tie_break_cols, *estimator.values])
    )
    points = top_n_per_key(
        points, ["run", "lat", "lon"], tie_break_cols, max(k, default=1)
    ).drop("place")

    tiling = partition_into_tiles(points, len(k), F.lit(1))
    shards = partition_into_shards(queries.withColumn("tile", tiling.home), tiling)
    if tiling.index:
        remote_points = _fetch_remote_points(
            _build_tile_requests(shards, tiling, k, slack), tiling, k, tie_break_cols
        )
        shards = replace(shards, points=shards.points.unionByName(remote_points))

    fields = to_arrow_schema(estimate_schema)

    def search_shard(query_table: pa.Table, point_table: pa.Table) -> pa.Table:
        if point_table.num_rows:
            results = _compute_estimates(
                query_table,
                _sort_points(point_table, tie_break_cols),
                _get_run_k(query_table, k),
                estimator,
            )
        else:
            results = [pa.nulls(query_table.num_rows) for _ in fields]
        for field, result in zip(fields, results, strict=True):
            query_table = query_table.append_column(field, result.cast(field.type))
        return query_table

    return shards.apply(
        search_shard, StructType([*shards.queries.schema, *estimate_schema])
    ).select(*output_cols)


def knn_join(
    queries: DataFrame, points: DataFrame, k: int, point_key: str
) -> DataFrame:
    """Return one row per query and neighbour, with its 1-based `rank` and distance in `degrees`.

    The neighbour's key and coordinates are named `neighbour_<column>`. Ties go to the lower key.
    """
    dtypes = {name: dict(points.dtypes)[name] for name in (point_key, "lat", "lon")}
    array_cols = ["degrees", *[f"neighbour_{name}" for name in dtypes]]
    neighbours = estimate_from_neighbours(
        queries, points, k, [point_key], estimates.neighbour_list_estimator(dtypes)
    )
    exploded = neighbours.select(
        *queries.columns, F.posexplode(F.arrays_zip(*array_cols)).alias("_at", "_found")
    )
    return exploded.select(
        *queries.columns, (F.col("_at") + 1).alias("rank"), "_found.*"
    )


def _build_tile_requests(
    shards: Shards, tiling: Tiling, k: Sequence[int], slack: float
) -> DataFrame:
    """Return one row per query location and remote tile within its squared radius, `reach`."""
    index = tiling.index

    def build_shard_requests(query_table: pa.Table, point_table: pa.Table) -> pa.Table:
        run_k, (coords, _) = _get_run_k(query_table, k), distinct(
            extract_coordinates(query_table)
        )
        run, home_tile, shard = (
            query_table[name][0].as_py() for name in ("run", "tile", "shard")
        )
        is_remote = (index.value["run"] == run) & (index.value["tile"] != home_tile)
        tiles = {name: column[..., is_remote] for name, column in index.value.items()}
        coords, reach, box_idx = _find_boundary_queries(
            coords, extract_coordinates(point_table), tiles, run_k, slack
        )
        return pa.table(
            {
                "shard": np.full(len(box_idx), shard, np.int32),
                "tile": tiles["tile"][box_idx],
                "lat": coords[0],
                "lon": coords[1],
                "reach": reach,
            }
        )

    schema = "shard int, tile int, lat double, lon double, reach double"
    return checkpoint(shards.apply(build_shard_requests, schema))


def _find_boundary_queries(
    coords: np.ndarray, points: np.ndarray, tiles: dict, k: int, slack: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the coordinates, squared radius and tile index of each candidate query-tile pair."""
    boxes = tiles["low"], tiles["high"], tiles["weight"] >= k
    reach = np.full(coords.shape[1], np.inf)
    if points.shape[1] >= k:
        # Most queries are far from the tile boundary; a loose bound prunes them without a search.
        rows, box_idx = find_candidate_boxes(
            coords, compute_radius_bounds(coords, points, k), *boxes
        )
        boundary_rows = np.unique(rows)
        coords = coords[:, boundary_rows]
        reach = reach[boundary_rows]
        if not len(boundary_rows):
            return coords, reach, box_idx
        for rows, _, sq_dist in nearest(coords, points, k):
            reach[rows] = sq_dist.max(axis=1) / (1 + slack) ** 2
    rows, box_idx = find_candidate_boxes(coords, reach, *boxes)
    return coords[:, rows], reach[rows], box_idx


def _fetch_remote_points(
    requests: DataFrame, tiling: Tiling, k: Sequence[int], tie_break_cols: Sequence[str]
) -> DataFrame:
    """Fetch the points each shard needs from other tiles: at most k per request, usually shared."""
    # Shuffle only the points within range of the requests' bounding box.
    extents = requests.groupBy("tile", "shard").agg(
        *[F.min(axis).alias(f"min_{axis}") for axis in ("lat", "lon")],
        *[F.max(axis).alias(f"max_{axis}") for axis in ("lat", "lon")],
        F.max("reach").alias("max_reach"),
    )
    dlat, dlon = (
        F.greatest(
            F.col(f"min_{axis}") - F.col(axis),
            F.col(axis) - F.col(f"max_{axis}"),
            F.lit(0),
        )
        for axis in ("lat", "lon")
    )
    candidates = tiling.points.join(extents, "tile")
    candidates = candidates.where(dlat * dlat + dlon * dlon <= F.col("max_reach"))
    candidates = candidates.select(
        *tiling.points.columns, F.col("shard").alias("borrower")
    )

    def select_requested_points(
        request_table: pa.Table, point_table: pa.Table
    ) -> pa.Table:
        if not point_table.num_rows:
            return point_table
        point_table = _sort_points(point_table, tie_break_cols)
        reach = request_table["reach"].to_numpy()
        is_needed = np.zeros(point_table.num_rows, bool)
        for rows, neighbour_idx, sq_dist in nearest(
            extract_coordinates(request_table),
            extract_coordinates(point_table),
            _get_run_k(point_table, k),
        ):
            is_needed[neighbour_idx[sq_dist <= reach[rows, None]]] = True
        return point_table.filter(is_needed)

    cogrouped = requests.groupBy("tile", "shard").cogroup(
        candidates.groupBy("tile", "borrower")
    )
    return cogrouped.applyInArrow(
        select_requested_points, candidates.schema
    ).withColumnRenamed("borrower", "shard")


def _compute_estimates(
    query_table: pa.Table,
    point_table: pa.Table,
    k: int,
    estimator: estimates.NeighbourEstimator,
) -> list[pa.Array]:
    coords, inverse_idx = distinct(extract_coordinates(query_table))
    values = [point_table[name].to_numpy() for name in estimator.values]
    row_blocks, results = [], []
    for rows, neighbour_idx, sq_dist in nearest(
        coords, extract_coordinates(point_table), k
    ):
        if estimator.nearest_first:
            order = np.argsort(sq_dist, axis=1, kind="stable")
            neighbour_idx, sq_dist = (
                np.take_along_axis(arr, order, 1) for arr in (neighbour_idx, sq_dist)
            )
        row_blocks.append(rows)
        results.append(
            estimator.compute(np.sqrt(sq_dist), *[arr[neighbour_idx] for arr in values])
        )
    result_idx = np.argsort(np.concatenate(row_blocks))[inverse_idx]
    return [_to_arrow(np.concatenate(blocks)[result_idx]) for blocks in zip(*results)]


def _to_arrow(result: np.ndarray) -> pa.Array:
    """Convert to an Arrow array with one value or list per query, mapping NaN to null."""
    flat = pa.array(result.ravel(), from_pandas=True)
    return (
        flat
        if result.ndim == 1
        else pa.FixedSizeListArray.from_arrays(flat, result.shape[1])
    )


def _sort_points(points: pa.Table, tie_break_cols: Sequence[str]) -> pa.Table:
    return points.sort_by([(name, "ascending") for name in tie_break_cols])


def _get_run_k(table: pa.Table, k: Sequence[int]) -> int:
    return k[table["run"][0].as_py()]
