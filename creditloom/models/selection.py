"""Scorecard feature selection: stepwise search, L1 regularization and correlation clustering."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import combinations
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.models.scorecard import Scorecard
from creditloom.models.shared_fits import ModelSpec, fit_models
from creditloom.operators.discrimination import compute_bad_rates, gini
from creditloom.operators.profiling import compute_correlations
from creditloom.operators.summaries import deviation
from creditloom.sources.tables import create_local_table


class SelectionStep(NamedTuple):
    """One step of stepwise selection, with the resulting predictive power in Gini points."""

    action: str
    feature: str
    power: float


def standardize(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Scale features to mean 0 and sample standard deviation 1. Constant features become 0."""
    means, stddevs = df.agg(
        *[F.array(*map(agg_fn, features)) for agg_fn in (F.avg, deviation)]
    ).first()
    return df.withColumns(
        {
            name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in zip(features, means, stddevs)
        }
    )


def folds_have_both_classes(df: DataFrame, label: str, num_folds: int) -> bool:
    """Return whether every fold contains both classes, as required to compute its Gini."""
    return (
        compute_bad_rates(df, label, ["fold"])
        .where("0 < bads AND bads < cases")
        .count()
        == num_folds
    )


def compute_scorecard_ginis(
    df: DataFrame,
    label: str,
    scorecards: Sequence[Scorecard],
    eval_folds: Sequence[Sequence[int]],
) -> list[float | None]:
    """Compute the Gini of each scorecard on its evaluation folds in a single scan."""
    features = sorted({name for scorecard in scorecards for name in scorecard.weights})
    weights_df = create_local_table(
        df.sparkSession,
        [
            (model_id, fold, [scorecard.weights.get(name, 0.0) for name in features])
            for model_id, scorecard in enumerate(scorecards)
            for fold in eval_folds[model_id]
        ],
        "model int, fold int, weights array<double>",
    )
    margin = sum(
        (F.col(name) * F.col("weights")[i] for i, name in enumerate(features)),
        F.lit(0.0),
    )
    scored_df = df.join(F.broadcast(weights_df), "fold").select(
        "model", label, margin.alias("margin")
    )
    gini_by_model = dict(
        gini(scored_df, label, "margin", ["model"]).select("model", "gini").collect()
    )
    return [gini_by_model.get(model_id) for model_id in range(len(scorecards))]


def cross_validate(
    df: DataFrame,
    label: str,
    specs: Sequence[ModelSpec],
    num_folds: int,
    warm_start: Scorecard | None = None,
) -> list[tuple[float, Scorecard]]:
    """Return each model's mean held-out Gini and one of its fitted scorecards.

    Folds with an undefined Gini are skipped. If all folds are skipped, the mean Gini is 0.
    """
    fold_specs = [
        replace(spec, held_out_fold=fold)
        for spec in specs
        for fold in range(1, num_folds + 1)
    ]
    scorecards = fit_models(df, label, fold_specs, warm_start)
    ginis = compute_scorecard_ginis(
        df, label, scorecards, [[spec.held_out_fold] for spec in fold_specs]
    )
    return [
        (
            fmean(
                [value for value in ginis[i : i + num_folds] if value is not None]
                or [0]
            ),
            scorecards[i],
        )
        for i in range(0, len(fold_specs), num_folds)
    ]


def tune_l1_strength(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    grid: Sequence[float],
    num_folds: int,
) -> float:
    """Return the inverse L1 penalty `c` with the best cross-validated Gini, the first on ties."""
    results = cross_validate(
        df, label, [ModelSpec(features, 1 / c) for c in grid], num_folds
    )
    return max(zip(grid, results), key=lambda pair: pair[1][0])[0]


def select_stepwise(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    num_folds: int,
    min_gain: float,
    max_loss: float,
    max_correlation: float | None = None,
) -> tuple[list[SelectionStep], list[str]]:
    """Run stepwise selection on cross-validated Gini and return the steps and selected features.

    The best candidate is added as long as it gains at least `min_gain` Gini points. After each
    addition, the least useful feature is removed if that loses less than `max_loss`. Ties are
    broken alphabetically. Features whose absolute correlation with a selected feature exceeds
    `max_correlation` are excluded from the candidates.
    """
    if max_loss > min_gain or min_gain <= 0:
        raise ValueError(
            "min_gain must be positive and at least max_loss, or the search can cycle"
        )
    if not folds_have_both_classes(df, label, num_folds):
        return [], []
    correlations = (
        {} if max_correlation is None else compute_abs_correlations(df, features)
    )
    gini_points, scorecards = {frozenset(): 0.0}, {}
    selected, steps = frozenset(), []

    def get_candidates() -> list[str]:
        correlated = {
            a
            for (a, b), value in correlations.items()
            if b in selected and value > max_correlation
        }
        return [name for name in features if name not in selected | correlated]

    def find_best_step(names: Sequence[str]) -> tuple[str, float]:
        # Removals are rare, so evaluate the next additions in the same scans.
        subsets = [selected ^ {name} for name in (*sorted(selected), *get_candidates())]
        if uncached := [subset for subset in subsets if subset not in gini_points]:
            specs = [ModelSpec(sorted(subset)) for subset in uncached]
            results = cross_validate(
                df, label, specs, num_folds, scorecards.get(selected)
            )
            for subset, (mean_gini, scorecard) in zip(uncached, results):
                gini_points[subset], scorecards[subset] = 100 * mean_gini, scorecard
        name = max(
            sorted(names), key=lambda name: round(gini_points[selected ^ {name}], 10)
        )
        return name, gini_points[selected ^ {name}]

    while get_candidates():
        name, power = find_best_step(get_candidates())
        if power - gini_points[selected] < min_gain:
            break
        selected |= {name}
        steps.append(SelectionStep("add", name, power))
        name, power = find_best_step(selected)
        if gini_points[selected] - power < max_loss:
            selected -= {name}
            steps.append(SelectionStep("remove", name, power))
    return steps, sorted(selected)


def compute_abs_correlations(
    df: DataFrame, features: Sequence[str]
) -> dict[tuple[str, str], float]:
    """Return the absolute correlation of every feature pair, or 0 where it is undefined."""
    pairs = compute_correlations(df, features).collect()
    return {
        (pair.column_a, pair.column_b): abs(pair.correlation or 0.0) for pair in pairs
    }


def cluster_features(
    correlations: Mapping[tuple[str, str], float], threshold: float
) -> dict[str, str]:
    """Cluster features by average linkage and map each to the first name in its sorted cluster."""
    clusters = sorted({(name,) for name, _ in correlations})

    def compute_linkage(pair) -> float:
        return round(fmean(correlations[a, b] for a in pair[0] for b in pair[1]), 12)

    while len(clusters) > 1:
        closest_pair = max(combinations(clusters, 2), key=compute_linkage)
        if compute_linkage(closest_pair) <= threshold:
            break
        merged = tuple(sorted(closest_pair[0] + closest_pair[1]))
        clusters = sorted(
            [merged, *[cluster for cluster in clusters if cluster not in closest_pair]]
        )
    return {name: cluster[0] for cluster in clusters for name in cluster}
