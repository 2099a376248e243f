"""Exact counts of points within a radius, without materialising query-point pairs.

Points with identical coordinates are aggregated into one weighted point. Tiles fully contained in
a query's circle are counted from the tile index, so only tiles on its boundary are scanned.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditloom.operators.lookup import LookupTable
from creditloom.operators.ranking import with_row_number, with_running_totals
from creditloom.operators.spatial.search import (
    distinct,
    sum_box_weights,
    sum_point_weights,
)
from creditloom.operators.spatial.tiles import (
    Tiling,
    partition_into_shards,
    partition_into_tiles,
    extract_coordinates,
)
from creditloom.sources.scratch import checkpoint

_NO_TILE = -1


def count_within_radii(
    queries: DataFrame, points: DataFrame, radii: Mapping[str, float]
) -> DataFrame:
    """Add a column per named radius with the number of points strictly within it."""
    squared_radii = {
        f"_{name}": F.lit(float(radius) * radius) for name, radius in radii.items()
    }
    with_counts = _add_radius_counts(
        queries.withColumns(squared_radii), points, list(radii), fixed=True
    )
    return with_counts.select(*queries.columns, *radii)


def add_distance_rank(
    queries: DataFrame, points: DataFrame, query_key: str, point_key: str
) -> DataFrame:
    """Add the 1-based distance `rank` of the target point each query references in `point_key`.

    Ties are broken by ascending key. The target's coordinates are added as `point_lat` and
    `point_lon`. Queries with no matching point are dropped.
    """
    points = points.select(point_key, "lat", "lon")
    targets = with_row_number(points, [point_key], ["lat", "lon"]).select(
        point_key,
        F.col("lat").alias("point_lat"),
        F.col("lon").alias("point_lon"),
        "place",
    )
    dlat = F.col("lat") - F.col("point_lat")
    dlon = F.col("lon") - F.col("point_lon")
    circles = LookupTable(targets, [point_key]).join_to(queries)
    circles = circles.withColumn("_closer", dlat * dlat + dlon * dlon)
    with_counts = checkpoint(
        _add_radius_counts(circles, points, ["closer"], fixed=False)
    )

    target_location = F.struct(
        F.col("point_lat").alias("lat"), F.col("point_lon").alias("lon")
    )
    ties = with_counts.select(
        query_key, point_key, F.inline(F.array_remove("rim", target_location))
    )
    rank = F.col("closer") + F.col("place")
    if not ties.isEmpty():
        with_counts = with_counts.join(
            _count_preceding_ties(ties, points, query_key, point_key), query_key, "left"
        )
        rank += F.coalesce("ties_lost", F.lit(0))
    return with_counts.select(
        *queries.columns, "point_lat", "point_lon", rank.alias("rank")
    )


def snap_to_grid(df: DataFrame, step: float) -> DataFrame:
    """Round coordinates to the nearest grid node. Distances change by at most sqrt(2) * `step`."""
    return df.withColumns(
        {axis: F.rint(F.col(axis) / step) * step for axis in ("lat", "lon")}
    )


def _count_preceding_ties(
    ties: DataFrame, points: DataFrame, query_key: str, point_key: str
) -> DataFrame:
    """Count, per query, lower-keyed points at the target's distance but at other locations."""
    join_keys = ["lat", "lon", point_key]
    probes = ties.select(*join_keys).distinct().withColumn("lower", F.lit(0))
    combined = probes.unionByName(points.withColumn("lower", F.lit(1)))
    preceding_counts = with_running_totals(
        combined, [point_key], ["lower"], ["lat", "lon"]
    ).where("lower = 0")
    tie_counts = LookupTable(preceding_counts, join_keys).join_to(ties)
    return tie_counts.groupBy(query_key).agg(F.sum("lower_upto").alias("ties_lost"))


def _add_radius_counts(
    queries: DataFrame, points: DataFrame, count_cols: Sequence[str], fixed: bool
) -> DataFrame:
    """Add a count column `<name>` for each squared radius column `_<name>`.

    `fixed` means that all queries share the same radii. Otherwise, also add `rim`, the locations
    on the boundary of the first circle.
    """
    locations = points.groupBy("lat", "lon").agg(F.count("*").alias("weight"))
    tiling = partition_into_tiles(
        locations.withColumn("run", F.lit(0)), 1, F.col("weight")
    )
    if not tiling.index:
        return _count_in_tiles(
            queries.withColumn("tile", F.lit(0)), tiling, count_cols, not fixed
        )

    # Checkpoint the queries: they are read up to three times and may come from another search.
    queries = checkpoint(queries)
    geometry_cols = ["lat", "lon", *[f"_{name}" for name in count_cols]]
    routed = checkpoint(
        _route_to_tiles(queries.select(*geometry_cols).distinct(), tiling, count_cols)
    )
    is_index_count = F.col("tile") == _NO_TILE
    partial_counts = _count_in_tiles(
        routed.where(~is_index_count).drop(*count_cols), tiling, count_cols, not fixed
    )
    keys, boundary_aggs = (
        (["lat", "lon"], [])
        if fixed
        else (geometry_cols, [_collect_boundary_points().alias("rim")])
    )
    counts = (
        partial_counts.unionByName(
            routed.where(is_index_count).drop("tile"), allowMissingColumns=True
        )
        .groupBy(*keys)
        .agg(*[F.sum(name).alias(name) for name in count_cols], *boundary_aggs)
    )
    return LookupTable(counts, keys).join_to(queries)


def _collect_boundary_points() -> Column:
    return F.flatten(F.collect_list(F.when(F.size("rim") > 0, F.col("rim"))))


def _route_to_tiles(
    circles: DataFrame, tiling: Tiling, count_cols: Sequence[str]
) -> DataFrame:
    """For each query, emit a row per `tile` to scan and a row of counts for fully covered tiles."""
    index = tiling.index

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = index.value
        for batch in filter(len, batches):
            squared_radii = np.stack([batch[f"_{name}"] for name in count_cols])
            covered_counts, query_idx, tile_idx = sum_box_weights(
                extract_coordinates(batch),
                squared_radii,
                tiles["low"],
                tiles["high"],
                tiles["weight"],
            )
            needs_no_scan = np.bincount(query_idx, minlength=len(batch)) == 0
            counted_idx = np.flatnonzero(covered_counts.any(axis=0) | needs_no_scan)
            tile_ids = np.r_[
                np.full(len(counted_idx), _NO_TILE), tiles["tile"][tile_idx]
            ]
            result = batch.take(np.r_[counted_idx, query_idx])
            result = result.append_column("tile", pa.array(tile_ids, pa.int32()))
            for name, counts in zip(
                count_cols,
                np.pad(covered_counts[:, counted_idx], ((0, 0), (0, len(query_idx)))),
            ):
                result = result.append_column(name, pa.array(counts))
            yield result

    return circles.mapInArrow(
        route_batches,
        _extend_schema(circles, ["tile int", *_count_field_ddl(count_cols)]),
    )


def _count_in_tiles(
    queries: DataFrame,
    tiling: Tiling,
    count_cols: Sequence[str],
    collect_boundary: bool,
) -> DataFrame:
    def count_points(shard: pa.Table, tile_points: pa.Table) -> pa.Table:
        squared_radii = [shard[f"_{name}"].to_numpy() for name in count_cols]
        circles, inverse_idx = distinct(
            np.vstack([extract_coordinates(shard), *squared_radii])
        )
        coords = extract_coordinates(tile_points)
        weights = tile_points["weight"].to_numpy()
        radius_counts, circle_idx, boundary_idx = sum_point_weights(
            circles[:2], circles[2:], coords, weights
        )
        for name, counts in zip(count_cols, radius_counts):
            shard = shard.append_column(name, pa.array(counts[inverse_idx]))
        if not collect_boundary:
            return shard

        order = np.argsort(circle_idx)
        offsets = np.searchsorted(circle_idx[order], np.arange(circles.shape[1] + 1))
        boundary_points = pa.StructArray.from_arrays(
            list(coords[:, boundary_idx[order]]), ["lat", "lon"]
        )
        return shard.append_column(
            "rim", pa.ListArray.from_arrays(offsets, boundary_points).take(inverse_idx)
        )

    shards = partition_into_shards(queries, tiling)
    extra_fields = (
        _count_field_ddl(count_cols)
        + ["rim array<struct<lat: double, lon: double>>"] * collect_boundary
    )
    return shards.apply(
        count_points, _extend_schema(shards.queries, extra_fields)
    ).drop("tile", "shard")


def _count_field_ddl(count_cols: Sequence[str]) -> list[str]:
    return [f"{name} bigint" for name in count_cols]


def _extend_schema(df: DataFrame, fields: Sequence[str]) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(", ".join(fields))])
