"""Fit many small logistic regression models using shared table scans.

Feature selection compares hundreds of models that differ only in their features, penalty or
held-out fold. Fitted separately, each would scan the table dozens of times. Instead, one Spark
aggregation sums the loss, gradient and Hessian for all models, and each then takes a Newton step
(Friedman, Hastie and Tibshirani, 2010). Fitting all models takes about six scans.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.models.scorecard import Scorecard

MAX_SCANS = 100
MAX_SWEEPS = 1000
# Newton's method converges quadratically, so the error is about the square of the last step.
STEP_TOLERANCE = 1e-4
GAIN_TOLERANCE = 1e-9
NO_FOLD = 0


@dataclass(frozen=True)
class ModelSpec:
    """A model's features, held-out fold and L1 `penalty` on the summed log loss."""

    features: Sequence[str]
    penalty: float = 0.0
    held_out_fold: int = NO_FOLD


def fit_models(
    df: DataFrame,
    label: str,
    specs: Sequence[ModelSpec],
    warm_start: Scorecard | None = None,
) -> list[Scorecard]:
    """Fit all models, optionally initializing their weights from `warm_start`.

    `df` must contain finite features, a 0/1 label and a `fold` column. Raises `ArithmeticError`
    if any model has not converged after `MAX_SCANS` scans.
    """
    features = list(dict.fromkeys(name for spec in specs for name in spec.features))
    train_df = df.select(
        *[F.col(name).cast("double") for name in ("fold", label, *features)]
    )
    held_out_folds = np.array([spec.held_out_fold for spec in specs])
    # The intercept is not penalized. An infinite penalty keeps unused features at weight 0.
    penalties = np.array(
        [
            [
                0,
                *[
                    spec.penalty if name in spec.features else np.inf
                    for name in features
                ],
            ]
            for spec in specs
        ]
    )
    active_mask = np.isfinite(penalties)
    initial_weights = warm_start.terms() if warm_start else {}
    best_weights = weights = active_mask * [
        initial_weights.get(term, 0.0) for term in ("intercept", *features)
    ]
    best_cost = np.full(len(specs), np.inf)

    for _ in range(MAX_SCANS):
        loss, gradient, hessian = _compute_loss_and_derivatives(
            train_df, weights, held_out_folds
        )
        cost = loss + (np.where(active_mask, penalties, 0) * np.abs(weights)).sum(
            axis=1
        )
        improved = (cost <= best_cost * (1 + 1e-12))[:, None]
        best_weights = np.where(improved, weights, best_weights)
        best_cost = np.minimum(cost, best_cost)
        next_weights = _newton_step(weights, gradient, hessian, penalties)
        weights = np.where(improved, next_weights, (best_weights + weights) / 2)
        # If a feature perfectly separates the classes, the weights diverge but the loss plateaus.
        has_plateaued = improved[:, 0] & (
            np.abs(gradient * (weights - best_weights)).sum(axis=1) < GAIN_TOLERANCE
        )
        if (
            has_plateaued
            | (np.abs(weights - best_weights).max(axis=1) < STEP_TOLERANCE)
        ).all():
            break
    else:
        raise ArithmeticError(
            f"The logistic fits did not converge within {MAX_SCANS} scans"
        )

    fitted_terms = [
        dict(zip(("intercept", *features), (row + 0.0).tolist())) for row in weights
    ]
    return [
        Scorecard(terms["intercept"], {name: terms[name] for name in spec.features})
        for spec, terms in zip(specs, fitted_terms)
    ]


def _compute_loss_and_derivatives(
    df: DataFrame, weights: np.ndarray, held_out_folds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each model's log loss, gradient and Hessian, summed over its training rows."""
    num_models, num_terms = weights.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_models, 1 + num_terms + num_terms * num_terms))
        for batch in filter(len, batches):
            fold, label, *features = (column.to_numpy() for column in batch.columns)
            design_matrix = np.column_stack([np.ones(len(batch)), *features])
            outer_products = (
                design_matrix[:, :, None] * design_matrix[:, None, :]
            ).reshape(len(batch), -1)
            train_mask = fold != held_out_folds[:, None]
            margin = weights @ design_matrix.T
            softplus = np.maximum(margin, 0) + np.log1p(np.exp(-np.abs(margin)))
            probability = np.exp(margin - softplus)
            sums[:, 0] += (train_mask * (softplus - label * margin)).sum(axis=1)
            sums[:, 1 : 1 + num_terms] += (
                train_mask * (probability - label)
            ) @ design_matrix
            sums[:, 1 + num_terms :] += (
                train_mask * probability * (1 - probability)
            ) @ outer_products
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    grouped_cells = df.mapInArrow(
        compute_partial_sums, "cell long, value double"
    ).groupBy("cell")
    cell_totals = grouped_cells.agg(F.sum("value").alias("value")).toArrow()
    sums = np.zeros((num_models, 1 + num_terms + num_terms * num_terms))
    sums.flat[cell_totals["cell"].to_numpy()] = cell_totals["value"].to_numpy()
    return (
        sums[:, 0],
        sums[:, 1 : 1 + num_terms],
        sums[:, 1 + num_terms :].reshape(num_models, num_terms, num_terms),
    )


def _newton_step(weights, gradient, hessian, penalties) -> np.ndarray:
    """Minimize each model's L1-penalized quadratic approximation by coordinate descent."""
    weights = weights.copy()
    current_gradient = gradient.copy()
    for _ in range(MAX_SWEEPS):
        previous_weights = weights.copy()
        for term in range(weights.shape[1]):
            hessian_diag = np.maximum(hessian[:, term, term], 1e-12)
            unpenalized = weights[:, term] - current_gradient[:, term] / hessian_diag
            thresholded = np.sign(unpenalized) * np.maximum(
                np.abs(unpenalized) - penalties[:, term] / hessian_diag, 0
            )
            current_gradient += (
                hessian[:, term] * (thresholded - weights[:, term])[:, None]
            )
            weights[:, term] = thresholded
        if np.abs(weights - previous_weights).max() < STEP_TOLERANCE**2 / 100:
            break
    return weights
