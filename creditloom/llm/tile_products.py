"""Tiled multiplication of the incidence matrix, keeping only edge counts and a spanning forest."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.sources.scratch import checkpoint

PANEL_COLUMNS = 4096


def collect_stripe() -> Column:
    """Aggregate a bounded group of matrix rows into one stripe (a row block)."""
    return F.collect_list(
        F.struct("node", "copies", "size", "passages", "weights", "anchors")
    )


def multiply_tiles(tiles: DataFrame, percent: int) -> DataFrame:
    """Multiply each tile to link nodes with a Jaccard similarity of at least `percent` percent.

    Each output row has a linked `node`, a reachable node with an equal or lower id (`smaller`) and
    a partial edge count (`links`). Each tile has an `anchor` and `stripes`; a single stripe is
    multiplied with itself.
    """
    products = tiles.select("anchor", "stripes").mapInArrow(
        partial(_multiply_tiles, percent), "node long, smaller long, links long"
    )
    return checkpoint(
        products.groupBy("node", "smaller").agg(F.sum("links").alias("links"))
    )


class _Sparse(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def dense(self, columns: np.ndarray) -> np.ndarray:
        """Return the given columns as a dense panel. `columns` must be sorted."""
        positions = np.searchsorted(columns, self.columns).clip(max=len(columns) - 1)
        is_selected = columns[positions] == self.columns
        panel = np.zeros((self.height, len(columns)))
        panel[self.rows[is_selected], positions[is_selected]] = self.values[is_selected]
        return panel

    def overlaps(self, other: "_Sparse") -> np.ndarray:
        """Return the weighted intersection size of each row with each row of `other`."""
        total = np.zeros((self.height, other.height))
        common_columns = np.intersect1d(self.columns, other.columns)
        for start in range(0, len(common_columns), PANEL_COLUMNS):
            panel_columns = common_columns[start : start + PANEL_COLUMNS]
            total += self.dense(panel_columns) @ np.sign(other.dense(panel_columns)).T
        return total


class _Stripe(NamedTuple):
    nodes: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    passages: _Sparse
    earlier_anchors: _Sparse


def _read_stripe(rows: pa.StructArray, anchor: int) -> _Stripe:
    nodes, copies, sizes, passages, weights, anchors = rows.flatten()

    def to_coordinates(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return (
            np.repeat(np.arange(len(rows)), np.diff(lists.offsets)),
            lists.flatten().to_numpy(),
        )

    row_indices, anchors = to_coordinates(anchors)
    is_earlier = anchors < anchor
    return _Stripe(
        nodes.to_numpy(),
        copies.to_numpy(),
        sizes.to_numpy(),
        _Sparse(len(rows), *to_coordinates(passages), weights.flatten().to_numpy()),
        _Sparse(
            len(rows),
            row_indices[is_earlier],
            anchors[is_earlier],
            np.ones(is_earlier.sum()),
        ),
    )


def _multiply_tiles(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = [np.empty((3, 0), np.int64)]
        for anchor, tile in zip(
            batch["anchor"].to_pylist(), batch["stripes"], strict=True
        ):
            stripes = [_read_stripe(stripe.values, anchor) for stripe in tile.values]
            results.append(_find_tile_links(stripes[0], stripes[-1], percent))
        yield pa.record_batch(list(np.hstack(results)), ["node", "smaller", "links"])


def _find_tile_links(left: _Stripe, right: _Stripe, percent: int) -> np.ndarray:
    """Return a 3 x N array of this tile's linked nodes, minimum reachable nodes and edge counts."""
    overlaps = left.passages.overlaps(right.passages)
    adjacency = (100 + percent) * overlaps >= percent * np.add.outer(
        left.sizes, right.sizes
    )
    # Count each pair only at its first shared anchor to avoid double counting.
    adjacency &= left.earlier_anchors.overlaps(right.earlier_anchors) == 0
    self_loops = np.equal.outer(left.nodes, right.nodes)
    left_roots, right_roots = _propagate_min_labels(
        adjacency | self_loops, left.nodes, right.nodes
    )

    adjacency &= ~self_loops
    result = np.array([left.nodes, left_roots, adjacency @ right.copies])
    if right is not left:
        result = np.hstack(
            [result, [right.nodes, right_roots, left.copies @ adjacency]]
        )
    return result[:, result[2] > 0]


def _propagate_min_labels(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each node of a bipartite graph the minimum label in its connected component."""
    while True:
        new_left = np.minimum(
            left, np.where(adjacency, right, left[:, None]).min(axis=1)
        )
        new_right = np.minimum(
            right, np.where(adjacency, new_left[:, None], right).min(axis=0)
        )
        if np.array_equal(new_right, right):
            return new_left, new_right
        left, right = new_left, new_right
