"""Discrimination, stability and error metrics, checked by hand computation and brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditloom.operators import discrimination, stability
from creditloom.operators.errors import evaluate_regression
from creditloom.operators.information import compute_predictive_power
from creditloom.sources.tables import create_local_table
from tests.support import pairwise_gini, rows


@pytest.fixture
def scored(spark):
    def build_scored_df(scores, labels):
        records = [
            (key, *pair) for key, pair in enumerate(zip(scores, labels, strict=True))
        ]
        return create_local_table(spark, records, "id int, score double, label int")

    return build_scored_df


@pytest.mark.parametrize(
    "scores, labels, expected",
    [
        ([0.1, 0.4, 0.35, 0.8], [0, 0, 1, 1], 0.5),
        ([0.1, 0.4, 0.35, 0.8, math.nan, 0.9, 0.9], [0, 0, 1, 1, 0, None, 2], 0.5),
        ([0.3, 0.3, 0.3], [0, 1, 0], 0.0),
        ([0.1, 0.2], [1, 1], None),
        ([], [], None),
    ],
)
def test_gini_matches_hand_computed_values(scored, scores, labels, expected):
    assert (
        discrimination.gini(scored(scores, labels), "label", "score").first().gini
        == expected
    )


def test_gini_matches_pairwise_reference_and_ignores_monotonic_rescaling(
    scored, any_slicing
):
    rng = np.random.default_rng(2)
    scores = rng.integers(0, 90, 900) / 100
    labels = (rng.random(900) < scores).astype(int)
    df = scored(scores.tolist(), labels.tolist()).withColumn("steeper", F.exp("score"))
    actual = rows(
        discrimination.gini_by_score(df, "label", ["score", "steeper"]), "gini"
    )
    assert actual == [(pytest.approx(pairwise_gini(labels, scores)),)] * 2


def test_gini_cube_falls_back_to_exact_when_buckets_are_too_coarse(scored):
    labels = [0, 0, 1, 0, 1, 1]
    near_equal_scores = [0.3 + step * 1e-9 for step in range(6)]
    df = scored(near_equal_scores, labels).withColumn("segment", F.lit("a"))
    cube_df = discrimination.gini_cube(df, "label", "score", ["segment"], 0.01)
    exact = pytest.approx(pairwise_gini(labels, near_equal_scores))
    assert rows(cube_df, "segment", "gini") == [("(all)", exact), ("a", exact)]


def test_tied_cutoffs_resolve_to_higher_threshold(scored):
    df = scored([0.1, 0.4, 0.35, 0.8], [0, 0, 1, 1])
    summary = discrimination.cutoff_summary(df, "label", "score").first()
    assert summary == pytest.approx((0.8, 0.5, 0.4, 0.75, 5 / 6, 19 / 24))
    single_class_df = discrimination.cutoff_summary(
        df.where("label = 1"), "label", "score"
    )
    assert rows(single_class_df) == [(None,) * 6]


def test_lift_breaks_score_ties_by_key(scored, any_slicing):
    lift_df = discrimination.lift_table(
        scored([0.5] * 4, [1, 0, 1, 0]), "label", "score", "id", 4
    )
    actual = rows(lift_df, "decile", "lift", "cum_good_share", "ks", "is_ks_peak")
    assert actual == [
        (1, 2.0, 0.0, 50.0, True),
        (2, 0.0, 0.5, 0.0, False),
        (3, 2.0, 0.5, 50.0, False),
        (4, 0.0, 1.0, 0.0, False),
    ]


def test_lift_has_no_ks_peak_without_bads(scored):
    lift_df = discrimination.lift_table(
        scored([0.1, 0.2], [0, 0]), "label", "score", "id"
    )
    assert rows(lift_df, "decile", "ks", "is_ks_peak") == [
        (1, None, False),
        (6, None, False),
    ]


def test_constant_score_falls_in_single_bin(scored):
    df = scored([0.2] * 3, [0, 1, 0])
    capture_df = discrimination.quantile_capture(df, "label", "score")
    assert rows(capture_df, "bin", "cases", "captured") == [(1, 3, 1.0)]
    assert rows(
        stability.compute_histogram(df, "label", "score", 2), "bin", "cases"
    ) == [(1, 3), (2, 0)]
    assert stability.estimate_kernel_density(df, "score", ["label"]).isEmpty()


def test_log_loss_clips_extreme_probabilities(scored):
    actual = discrimination.confusion_matrix(
        scored([0.0, 0.5], [1, 0]), "label", ["score"]
    ).first()
    assert actual[2:6] == (0, 1, 1, 0)
    assert actual.log_loss == pytest.approx(-(math.log(1e-15) + math.log(0.5)) / 2)


def test_psi_matches_hand_computed_value(scored):
    baseline_df = scored([0.0, 1.0], [0, 0])
    new_df = scored([0.1, 0.5, 0.7, 1.0], [0] * 4)
    psi = rows(stability.compute_psi(baseline_df, new_df, "score", 2), "psi")
    assert psi == [(pytest.approx(0.274653, abs=1e-6),)] * 2
    assert stability.compute_psi(baseline_df.limit(0), new_df, "score").isEmpty()
    assert stability.compute_psi(baseline_df, new_df.limit(0), "score").isEmpty()


def test_psi_denominator_includes_out_of_range_scores(scored):
    psi_df = stability.compute_psi(
        scored([0.0, 1.0], [0, 0]), scored([0.2, 7.0], [0, 0]), "score", 2
    )
    assert rows(psi_df, "bin", "new_share", "out_of_range") == [
        (1, 0.5, 1),
        (2, 0.001, 1),
    ]


def test_woe_gini_detects_non_monotonic_risk(scored):
    df = scored([1.0, 2.0, 3.0, 4.0, 5.0, 6.0], [1, 1, 0, 0, 1, 1])
    power = compute_predictive_power(df, ["score"], "label", bins=3).first()
    assert (power.bins, power.gini, power.woe_gini) == (3, 0.0, 1.0)
    assert power.iv == pytest.approx(2 * 0.375 * math.log(2.5) + 1.125 * math.log(10))


def test_regression_metrics_skip_rows_with_nulls(spark):
    df = create_local_table(
        spark, [(1.0, 4.0), (3.0, 2.0), (9.0, None)], "actual double, guess double"
    )
    metrics = evaluate_regression(df, "actual", "guess").first()
    assert metrics == pytest.approx((2, 2, 3, math.sqrt(5), 2, -4))
