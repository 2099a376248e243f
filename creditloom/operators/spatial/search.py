"""In-memory spatial searches that one task runs on a shard of queries and a tile of points.

Coordinates are arrays of shape (2, n). Each search repeatedly bisects the queries and prunes the
candidates for each bounding box, until the rest can be resolved with a small distance matrix.
Bounds use the same arithmetic as distances, so pruning is exact in floating point.
"""

from collections.abc import Callable, Iterator

import numpy as np

MATRIX_CELLS = 40_000
CIRCLES_AT_ONCE = 4096
# Relative margin, far above rounding error. Points this close to a boundary get a distance check.
BOUNDARY_TOLERANCE = 1e-12


def distinct(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct columns of a matrix and the inverse index that reconstructs it."""
    order = np.lexsort(columns)
    sorted_columns = columns[:, order]
    is_new = np.r_[True, (sorted_columns[:, 1:] != sorted_columns[:, :-1]).any(axis=0)]
    inverse_idx = np.empty_like(order)
    inverse_idx[order] = np.cumsum(is_new) - 1
    return sorted_columns[:, is_new], inverse_idx


def nearest(
    queries: np.ndarray, points: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of query indexes with their k nearest points and the squared distances.

    Ties go to the lower point index, and each query's neighbours are ordered by point index.
    """
    k = min(k, points.shape[1])

    def prune(rows, kept, box):
        coords = points.take(kept, axis=1)
        near, far = _box_distance_bounds(coords, coords, *box)
        return kept[near <= np.partition(far, k - 1)[k - 1]]

    for rows, candidates in _split_query_blocks(queries, points.shape[1], prune):
        sq_dist = _squared_distances(queries[:, rows], points[:, candidates])
        kth_sq_dist = np.partition(sq_dist, k - 1, axis=1)[:, k - 1 : k]
        selected = sq_dist <= kth_sq_dist
        excess = selected.sum(axis=1) - k
        tied_rows = np.flatnonzero(excess)
        is_tied = sq_dist[tied_rows] == kth_sq_dist[tied_rows]
        reverse_rank = np.cumsum(is_tied[:, ::-1], axis=1)[:, ::-1]
        selected[tied_rows] ^= is_tied & (reverse_rank <= excess[tied_rows, None])
        flat_idx = np.flatnonzero(selected).reshape(-1, k)
        row_offsets = np.arange(len(rows))[:, None] * len(candidates)
        yield rows, candidates.take(flat_idx - row_offsets), sq_dist.take(flat_idx)


def compute_radius_bounds(
    queries: np.ndarray, points: np.ndarray, k: int
) -> np.ndarray:
    """Return an upper bound on each query's squared kNN radius without running a search.

    Requires at least k points. The bound is the squared distance to the farthest corner of a box
    around k consecutive points in a latitude strip.
    """
    strips = np.array_split(np.argsort(points[0]), int((points.shape[1] / k) ** 0.5))
    query_strips = np.searchsorted(
        [points[0, point_idx[0]] for point_idx in strips[1:]], queries[0]
    )
    bounds = np.empty(queries.shape[1])
    for strip_idx, point_idx in enumerate(strips):
        rows = np.flatnonzero(query_strips == strip_idx)
        lons = np.sort(points[1, point_idx])
        coords = queries[:, rows]
        start = (np.searchsorted(lons, coords[1]) - k // 2).clip(0, len(lons) - k)
        low = np.stack([np.full(len(rows), points[0, point_idx[0]]), lons[start]])
        high = np.stack(
            [np.full(len(rows), points[0, point_idx[-1]]), lons[start + k - 1]]
        )
        bounds[rows] = _box_distance_bounds(low, high, coords, coords)[1]
    return bounds


def find_candidate_boxes(
    queries: np.ndarray,
    reach: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    has_k_points: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query-box index pairs where the box may contain one of the query's neighbours.

    `reach` bounds each query's squared search radius. A box flagged in `has_k_points` contains at
    least k points, so the distance to its farthest corner is also an upper bound.
    """

    def is_within_radius(near, far, kept, sq_radius):
        corner_bound = np.where(has_k_points[kept], far, np.inf).min(
            axis=-1, keepdims=True, initial=np.inf
        )
        return near <= np.minimum(sq_radius, corner_bound)

    def prune(rows, kept, box):
        return kept[
            is_within_radius(
                *_box_distance_bounds(low[:, kept], high[:, kept], *box),
                kept,
                reach[rows].max(),
            )
        ]

    pairs = []
    for rows, candidates in _split_query_blocks(queries, len(has_k_points), prune):
        near, far = _pairwise_distance_bounds(
            queries[:, rows], low[:, candidates], high[:, candidates]
        )
        pairs.append(
            _mask_to_index_pairs(
                is_within_radius(near, far, candidates, reach[rows, None]),
                rows,
                candidates,
            )
        )
    return tuple(np.hstack(pairs))


def sum_box_weights(
    centres: np.ndarray,
    sq_radii: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum the weights of boxes strictly inside circles, and find the boxes on their boundaries.

    `sq_radii` has one row of squared radii per concentric circle and one column per centre.
    Returns the sums in that shape, then the centre and box indexes of the pairs where a box
    intersects any of the centre's boundaries. Such a box is excluded from all of that centre's sums.
    """
    weight_sums = np.zeros(sq_radii.shape)
    weights = weights.astype(float)

    def accumulate_and_prune(rows, kept, box):
        near, far = _box_distance_bounds(
            low.take(kept, axis=1), high.take(kept, axis=1), *box
        )
        contained = far < sq_radii[:, rows].min(axis=1, keepdims=True)
        resolved = (
            contained | (near > sq_radii[:, rows].max(axis=1, keepdims=True))
        ).all(axis=0)
        weight_sums[:, rows] += ((contained & resolved) @ weights[kept])[:, None]
        return kept[~resolved]

    pairs = []
    for rows, candidates in _split_query_blocks(
        np.vstack([centres, np.sqrt(sq_radii)]), len(weights), accumulate_and_prune
    ):
        near, far = _pairwise_distance_bounds(
            centres[:, rows], low[:, candidates], high[:, candidates]
        )
        contained = far < sq_radii[:, rows, None]
        on_boundary = ((near <= sq_radii[:, rows, None]) ^ contained).any(axis=0)
        weight_sums[:, rows] += (contained & ~on_boundary) @ weights[candidates]
        pairs.append(_mask_to_index_pairs(on_boundary, rows, candidates))
    return weight_sums.astype(np.int64), *np.hstack(pairs)


def sum_point_weights(
    centres: np.ndarray, sq_radii: np.ndarray, points: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum the weights of points strictly inside circles, and find the points on their boundaries.

    Arguments and results are laid out as in `sum_box_weights`, but boundary points are reported
    only for each centre's first circle. Points are split into latitude strips sorted by longitude.
    A circle covers a contiguous range of a strip, whose weight is a difference of prefix sums, so
    distances are computed only for the few points at the ends of that range.
    """
    weight_sums = np.zeros(sq_radii.shape, np.int64)
    pairs = [np.empty((2, 0), int)]
    num_strips = int(len(weights) ** 0.5) // 2 + 1
    for point_idx in filter(len, np.array_split(np.argsort(points[0]), num_strips)):
        point_idx = point_idx[np.argsort(points[1, point_idx])]
        strip = points.take(point_idx, axis=1)
        prefix_sums = np.r_[0, weights[point_idx].cumsum()]
        below = strip[0].min() - centres[0]
        above = centres[0] - strip[0].max()
        near = np.maximum(np.maximum(below, above), 0) ** 2
        far = np.minimum(below, above) ** 2
        for circle_idx, (circle_sq_radii, circle_sums) in enumerate(
            zip(sq_radii, weight_sums)
        ):
            overlapping_rows = np.flatnonzero(near <= circle_sq_radii)
            for start in range(0, len(overlapping_rows), CIRCLES_AT_ONCE):
                rows = overlapping_rows[start : start + CIRCLES_AT_ONCE]
                coords = centres.take(rows, axis=1)
                batch_sq_radii = circle_sq_radii[rows]
                bounds = _find_strip_bounds(
                    strip[1], coords[1], batch_sq_radii, near[rows], far[rows]
                )
                circle_sums[rows] += prefix_sums[bounds[2]] - prefix_sums[bounds[1]]
                for first, last in (bounds[:2], bounds[2:]):
                    range_idx, positions = _expand_ranges(first, last)
                    sq_dist = _paired_squares(coords, range_idx, strip, positions)
                    pair_sq_radii = batch_sq_radii[range_idx]
                    inside_weights = (sq_dist < pair_sq_radii) * weights[point_idx][
                        positions
                    ]
                    circle_sums[rows] += np.bincount(
                        range_idx, inside_weights, len(rows)
                    ).astype(np.int64)
                    if (
                        not circle_idx
                        and (on_boundary := sq_dist == pair_sq_radii).any()
                    ):
                        pairs.append(
                            np.stack(
                                [
                                    rows[range_idx[on_boundary]],
                                    point_idx[positions[on_boundary]],
                                ]
                            )
                        )
    return weight_sums, *np.hstack(pairs)


def _find_strip_bounds(lons, centre_lons, sq_radii, near, far) -> list[np.ndarray]:
    """Return each circle's outer start, inner start, inner end and outer end indexes in a strip.

    Points in the inner range are inside the circle; points beyond the outer range are outside.
    """
    tolerance = BOUNDARY_TOLERANCE * np.abs(centre_lons) + np.finfo(float).tiny ** 0.5
    with np.errstate(invalid="ignore"):
        outer = np.fmin(
            np.sqrt(sq_radii * (1 + BOUNDARY_TOLERANCE) - near) + tolerance, np.inf
        )
        inner = np.fmax(
            np.sqrt(sq_radii - sq_radii * BOUNDARY_TOLERANCE - far) - tolerance, 0
        )
    return [
        np.searchsorted(lons, centre_lons + offset)
        for offset in (-outer, -inner, inner, outer)
    ]


def _expand_ranges(
    first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the half-open ranges [first, last) into arrays of range indexes and positions."""
    sizes = last - first
    range_idx = np.arange(len(sizes)).repeat(sizes)
    return range_idx, np.arange(len(range_idx)) + (last - sizes.cumsum())[range_idx]


def _paired_squares(queries, rows, points, places) -> np.ndarray:
    dlat, dlon = (queries[axis][rows] - points[axis][places] for axis in (0, 1))
    return dlat * dlat + dlon * dlon


def _split_query_blocks(
    queries: np.ndarray, num_candidates: int, prune: Callable
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bisect the queries along their widest axis until each block has few query-candidate pairs."""
    # On any other memory layout, every `take` would first copy the whole array.
    queries = np.ascontiguousarray(queries)
    stack = [(np.arange(queries.shape[1]), np.arange(num_candidates))]
    while stack:
        rows, candidates = stack.pop()
        block = queries.take(rows, axis=1)
        low, high = block.min(axis=1), block.max(axis=1)
        candidates = prune(rows, candidates, (low[:2, None], high[:2, None]))
        axis = np.argmax(np.where(high > low, high - low, 0))
        if len(rows) * len(candidates) <= MATRIX_CELLS or low[axis] == high[axis]:
            yield rows, candidates
        else:
            is_upper = (block[axis] >= low[axis] / 2 + high[axis] / 2) & (
                block[axis] > low[axis]
            )
            stack += [(rows[is_upper], candidates), (rows[~is_upper], candidates)]


def _squared_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    dlat, dlon = (np.subtract.outer(queries[axis], points[axis]) for axis in (0, 1))
    dlat *= dlat
    dlon *= dlon
    dlat += dlon
    return dlat


def _box_distance_bounds(
    low, high, other_low, other_high
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum squared distance between boxes."""
    near = np.maximum(np.maximum(low - other_high, other_low - high), 0)
    far = np.maximum(high - other_low, other_high - low)
    return near[0] ** 2 + near[1] ** 2, far[0] ** 2 + far[1] ** 2


def _pairwise_distance_bounds(queries, low, high) -> tuple[np.ndarray, np.ndarray]:
    return _box_distance_bounds(
        low[:, None], high[:, None], queries[:, :, None], queries[:, :, None]
    )


def _mask_to_index_pairs(
    mask: np.ndarray, rows: np.ndarray, kept: np.ndarray
) -> np.ndarray:
    row_idx, col_idx = np.unravel_index(np.flatnonzero(mask), mask.shape)
    return np.stack([rows[row_idx], kept[col_idx]])
