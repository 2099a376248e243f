"""Connected components of a graph that is too large for one machine."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import coalesce_batches
from creditloom.operators.lookup import LookupTable
from creditloom.sources.scratch import checkpoint

EDGES_PER_TASK = 1_000_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    Edges point from a `node` to a `smaller` one or to itself. Two steps alternate until the graph
    is a star forest: each task contracts its local edges, then a shuffle links components across
    partitions. The edge count never grows, and no task has to collect all of a node's neighbours.
    """
    edges = edges.select("node", "smaller").where(F.col("smaller") < F.col("node"))
    num_partitions = max(math.ceil(edges.count() / EDGES_PER_TASK), 1)
    while True:
        edges = checkpoint(
            edges.coalesce(num_partitions).mapInArrow(
                _contract_edges, "node long, smaller long"
            )
        )
        if _is_star_forest(edges):
            return edges.withColumnRenamed("smaller", "root")
        edges = _hook_and_jump(edges)


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each bounded batch of edges into a star forest with the same connectivity."""
    for batch in coalesce_batches(batches, EDGES_PER_TASK):
        nodes, endpoints = np.unique(np.concatenate(batch.columns), return_inverse=True)
        endpoints = endpoints.reshape(2, -1)
        roots = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(roots[roots], roots):
                roots = roots[roots]
            endpoints = roots[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        is_leaf = nodes[roots] < nodes
        yield pa.record_batch(
            {"node": nodes[is_leaf], "smaller": nodes[roots[is_leaf]]}
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edge."""
    endpoints = F.stack(F.lit(2), "node", F.lit(True), "smaller", F.lit(False))
    by_node = edges.select(endpoints.alias("node", "leaves")).groupBy("node")
    node_flags = by_node.agg((F.bool_or("leaves") & (F.count("*") > 1)).alias("inner"))
    return node_flags.where("inner").count() == 0


def _hook_and_jump(edges: DataFrame) -> DataFrame:
    """Link each node to its grandparent, and its other smaller neighbours to its parent.

    A node's parent is its smallest neighbour. A node with no grandparent keeps its parent.
    """
    parents = LookupTable(
        edges.groupBy("node").agg(F.min("smaller").alias("parent")), ["node"]
    )
    hooked_edges = parents.join_to(edges).where(F.col("smaller") != F.col("parent"))
    children = parents.table.select(
        F.col("node").alias("child"), F.col("parent").alias("node")
    )
    shortcut_edges = parents.join_to(children, "left").select(
        F.col("child").alias("node"), F.coalesce("parent", "node").alias("smaller")
    )
    return shortcut_edges.union(hooked_edges.select("smaller", "parent"))
