"""Estimators that aggregate each query's nearest neighbours.

Neighbours are aggregated in the task that finds them, to avoid shuffling k rows per query.
Input arrays have one row per query and one column per neighbour.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

Weighting = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class NeighbourEstimator:
    """An aggregation over each query's nearest neighbours.

    `compute(distances, *values)` returns one array per column of `schema`, and `values` lists
    the point columns it requires. If `nearest_first` is set, neighbours are sorted by distance.
    """

    values: Sequence[str]
    schema: str
    compute: Callable[..., Sequence[np.ndarray]]
    nearest_first: bool = False


def uniform(distances: np.ndarray) -> np.ndarray:
    """Weight all neighbours equally."""
    return np.ones_like(distances)


def inverse_distance(distances: np.ndarray) -> np.ndarray:
    """Weight by 1 / distance. Neighbours at zero distance, if any, share all the weight."""
    is_zero = distances == 0
    return np.where(
        is_zero.any(axis=1, keepdims=True), is_zero, 1 / (distances + is_zero)
    )


def gaussian_kernel(bandwidth: float) -> Weighting:
    """Return a Gaussian weighting with standard deviation `bandwidth`, in degrees."""
    return lambda distances: np.exp(-((distances / bandwidth) ** 2) / 2)


def sum_count_estimator(value_col: str) -> NeighbourEstimator:
    """Build an estimator of the sum (`total`) and count (`neighbours`), for re-aggregating means."""

    def compute(_, values):
        return values.sum(axis=1, dtype=float), np.full(len(values), values.shape[1])

    return NeighbourEstimator([value_col], "total double, neighbours bigint", compute)


def mean(value_col: str, output_col: str) -> NeighbourEstimator:
    """Build an estimator of the unweighted mean of `value_col`."""
    return NeighbourEstimator(
        [value_col], f"{output_col} double", lambda _, values: [values.mean(axis=1)]
    )


def weighted_mean_estimator(
    value_col: str, weightings: Mapping[str, Weighting]
) -> NeighbourEstimator:
    """Build an estimator of one mean per named weighting, plus the search `radius`.

    A mean is null when all of its weights are zero.
    """

    def compute(distances, values):
        weights = [weight_func(distances) for weight_func in weightings.values()]
        means = [_safe_divide((w * values).sum(axis=1), w.sum(axis=1)) for w in weights]
        return *means, distances.max(axis=1)

    schema = ", ".join(f"{name} double" for name in [*weightings, "radius"])
    return NeighbourEstimator([value_col], schema, compute)


def running_mean_estimator(
    value_col: str, weightings: Mapping[str, Weighting], k_values: Sequence[int]
) -> NeighbourEstimator:
    """Build an estimator of the k-nearest-neighbour mean for each weighting and each k.

    This allows both hyperparameters to be tuned with a single search.
    """

    def compute(distances, values):
        last_idx = np.minimum(k_values, values.shape[1]) - 1
        weights = [weight_func(distances) for weight_func in weightings.values()]
        return [
            _safe_divide(
                (w * values).cumsum(axis=1)[:, last_idx], w.cumsum(axis=1)[:, last_idx]
            )
            for w in weights
        ]

    schema = ", ".join(f"{name} array<double>" for name in weightings)
    return NeighbourEstimator([value_col], schema, compute, nearest_first=True)


def neighbour_list_estimator(column_types: Mapping[str, str]) -> NeighbourEstimator:
    """Build an estimator that returns `degrees` and `neighbour_<column>` arrays, nearest first."""
    array_fields = [
        f"neighbour_{name} array<{dtype}>" for name, dtype in column_types.items()
    ]
    schema = ", ".join(["degrees array<double>", *array_fields])
    return NeighbourEstimator(
        list(column_types), schema, lambda *arrays: arrays, nearest_first=True
    )


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.where(denominator > 0, denominator, np.nan)
