"""Spatial partitioning of points into tiles and queries into shards.

Several independent searches, such as one per month and score, share a job. Each is identified by
the zero-based integer column `run`.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditloom.sources.scratch import checkpoint
from creditloom.sources.tables import create_local_table

TILE_POINTS = 100_000
SAMPLE_PER_TILE = 64
# Beyond this many tiles, the tile size increases instead, which bounds the sample and the index.
TILE_BUDGET = 65_536
SHARDS_PER_CORE = 3
MIN_SHARD_ROWS = 4_000
MAX_SHARD_ROWS = 100_000


@dataclass(frozen=True)
class Tiling:
    """Points labelled by `tile`, their row count, and the expression for a location's home tile.

    `index` holds each tile's ID, run, bounding box and weight. It is None when every run fits in
    a single tile, so no cross-tile lookups are needed.
    """

    points: DataFrame
    size: int
    home: Column
    index: Broadcast | None


@dataclass(frozen=True)
class Shards:
    """Queries and the points of their tile, both labelled with a `shard` of bounded size."""

    queries: DataFrame
    points: DataFrame
    tasks: int

    def apply(
        self,
        search_fn: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply `search_fn` to the cogrouped queries and points of each shard."""
        # Shards are small in bytes but compute-intensive, so set the partition count explicitly.
        queries, points = (
            df.repartitionById(self.tasks, "shard").groupBy("shard")
            for df in (self.queries, self.points)
        )
        return queries.cogroup(points).applyInArrow(search_fn, schema)


def partition_into_tiles(points: DataFrame, num_runs: int, weight: Column) -> Tiling:
    """Partition each run's points into tiles, splitting at sample medians until small enough."""
    points = checkpoint(points)
    run_sizes = [row["count"] for row in points.groupBy("run").count().collect()]
    if max(run_sizes, default=0) <= TILE_POINTS:
        return Tiling(
            points.withColumn("tile", F.col("run")), sum(run_sizes), F.col("run"), None
        )

    sc = points.sparkSession.sparkContext
    points_per_tile = max(TILE_POINTS, sum(run_sizes) // TILE_BUDGET)
    stride = max(points_per_tile // SAMPLE_PER_TILE, 1)
    sample = points.where(F.xxhash64(*points.columns) % stride == 0).select(
        "run", "lat", "lon"
    )
    kd_tree = sc.broadcast(
        _build_kd_tree(sample.toArrow(), num_runs, points_per_tile // stride)
    )

    @F.arrow_udf("int")
    def assign_tile(run: pa.Array, lat: pa.Array, lon: pa.Array) -> pa.Array:
        return pa.array(
            _find_leaf_nodes(*kd_tree.value, np.array(run), np.stack([lat, lon])),
            pa.int32(),
        )

    home_tile = assign_tile("run", "lat", "lon")
    tiled_points = checkpoint(points.withColumn("tile", home_tile))
    return Tiling(
        tiled_points,
        sum(run_sizes),
        home_tile,
        sc.broadcast(_build_tile_index(tiled_points, weight)),
    )


def partition_into_shards(queries: DataFrame, tiling: Tiling) -> Shards:
    """Salt the queries of each `tile` based on row count, and replicate its points to each shard."""
    spark = queries.sparkSession
    queries = checkpoint(queries)
    # TILE_BUDGET bounds the size of this list and of the shard ranges broadcast below.
    query_counts = sorted(queries.groupBy("tile").count().collect())
    total_rows = sum(num_rows for _, num_rows in query_counts)
    target_shards = SHARDS_PER_CORE * spark.sparkContext.defaultParallelism
    rows_per_shard = min(
        max(math.ceil(total_rows / target_shards), MIN_SHARD_ROWS), MAX_SHARD_ROWS
    )

    shard_ranges, total_shards = [], 0
    for tile, num_rows in query_counts:
        num_shards = math.ceil(num_rows / rows_per_shard)
        shard_ranges.append((tile, total_shards, num_shards))
        total_shards += num_shards

    def with_shard(df: DataFrame, shard: Column) -> DataFrame:
        ranges_df = create_local_table(
            spark, shard_ranges, "tile int, _first int, _count int"
        )
        sharded_df = df.join(F.broadcast(ranges_df), "tile").withColumn("shard", shard)
        # Aliasing avoids ambiguous column references when both sides derive from the same table.
        return sharded_df.select(
            *[F.col(name).alias(name) for name in df.columns], "shard"
        )

    first_shard = F.col("_first")
    num_shards = F.col("_count")
    return Shards(
        with_shard(queries, first_shard + F.pmod(F.hash(*queries.columns), num_shards)),
        with_shard(
            tiling.points,
            F.explode(F.sequence(first_shard, first_shard + num_shards - 1)),
        ),
        tasks=max(
            math.ceil(total_rows / rows_per_shard),
            min(total_shards, tiling.size // TILE_POINTS),
            1,
        ),
    )


def extract_coordinates(
    table: pa.Table, lat: str = "lat", lon: str = "lon"
) -> np.ndarray:
    """Return the coordinates of an Arrow table as an array of shape (2, rows)."""
    return np.stack([table[lat].to_numpy(), table[lon].to_numpy()])


def _build_kd_tree(
    sample: pa.Table, num_runs: int, leaf_size: int
) -> tuple[np.ndarray, ...]:
    """Return each node's split axis, split value and left child. Node n is the root of run n."""
    coords = extract_coordinates(sample)
    run_ids = sample["run"].to_numpy()
    node_points = [coords[:, run_ids == run_id] for run_id in range(num_runs)]
    nodes = []
    while len(nodes) < len(node_points):
        block, node_points[len(nodes)] = node_points[len(nodes)], None
        if block.shape[1] <= leaf_size or not np.ptp(block, axis=1).any():
            nodes.append((0, 0.0, -1))
            continue
        axis = np.argmax(np.ptp(block, axis=1))
        values = np.sort(block[axis])
        split_value = max(values[len(values) // 2], values[values > values[0]][0])
        nodes.append((axis, split_value, len(node_points)))
        node_points += [
            block[:, block[axis] < split_value],
            block[:, block[axis] >= split_value],
        ]
    return tuple(np.array(column) for column in zip(*nodes))


def _find_leaf_nodes(
    axis, split_value, left_child, node: np.ndarray, coords: np.ndarray
) -> np.ndarray:
    while (rows := np.flatnonzero(left_child[node] >= 0)).size:
        current = node[rows]
        node[rows] = left_child[current] + (
            coords[axis[current], rows] >= split_value[current]
        )
    return node


def _build_tile_index(tiled_points: DataFrame, weight: Column) -> dict[str, np.ndarray]:
    tiles = tiled_points.groupBy("run", "tile").agg(
        F.min("lat").alias("south"),
        F.min("lon").alias("west"),
        F.max("lat").alias("north"),
        F.max("lon").alias("east"),
        F.sum(weight).alias("weight"),
    )
    table = tiles.toArrow()
    return {
        **{name: table[name].to_numpy() for name in ("run", "tile", "weight")},
        "low": extract_coordinates(table, "south", "west"),
        "high": extract_coordinates(table, "north", "east"),
    }
