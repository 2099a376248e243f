"""Test score blending, calibration, binning and feature selection against NumPy references."""

import hashlib

import numpy as np
import pytest
from creditloom.plans.scorecards import blends, predictors
from creditloom.plans.sql import MATURED
from tests.support import to_pandas, pairwise_gini, rows

PREDICTORS = list(predictors.PREDICTORS)


def logit(probability):
    clipped = np.clip(probability, 1e-10, 1 - 1e-10)
    return np.log(clipped / (1 - clipped))


def with_intercept(features):
    return np.column_stack([np.ones(len(features)), features])


def predict_probability(features, weights):
    return 1 / (1 + np.exp(-with_intercept(features) @ weights))


def fit_logistic_newton(features, labels, l2_penalty=0.0):
    design_matrix = with_intercept(features)
    weights = np.zeros(design_matrix.shape[1])
    penalty = np.diag([0, *[l2_penalty] * features.shape[1]])
    for _ in range(25):
        predictions = predict_probability(features, weights)
        hessian = (
            design_matrix.T * predictions * (1 - predictions)
        ) @ design_matrix + penalty
        weights -= np.linalg.solve(
            hessian, design_matrix.T @ (predictions - labels) + penalty @ weights
        )
    return weights


def count_bads_and_goods(df, group_key):
    return (
        df.groupby([group_key, 1 - df["label"]]).size().unstack(fill_value=0).to_numpy()
    )


def information_value(bin_counts, total_bads, total_goods):
    contributions = []
    for bads, goods in bin_counts:
        smoothing = 0 if bads and goods else 0.5
        bad_share = (bads + smoothing) / total_bads
        good_share = (goods + smoothing) / total_goods
        contributions.append((bad_share - good_share) * np.log(bad_share / good_share))
    return sum(contributions)


def best_single_split_iv(ordered_counts, totals):
    """Return the highest IV from splitting ordered bad/good counts into two bins of at least 5%."""
    cumulative = np.cumsum(ordered_counts, axis=0)
    candidates = [
        left for left in cumulative if 0.05 <= left.sum() / cumulative[-1].sum() <= 0.95
    ]
    return max(
        (
            information_value([left, cumulative[-1] - left], *totals)
            for left in candidates
        ),
        default=0,
    )


@pytest.fixture(scope="module")
def matured(odd_db):
    return odd_db.sql(MATURED).to_arrow_table().to_pandas(date_as_object=False)


@pytest.fixture(scope="module")
def complete(matured):
    df = matured[np.isfinite(matured[PREDICTORS]).all(axis=1)].copy()
    df[PREDICTORS] = (df[PREDICTORS] - df[PREDICTORS].mean()) / df[PREDICTORS].std()
    df["digest"] = [
        hashlib.md5(str(case_id).encode()).hexdigest() for case_id in df["case_id"]
    ]
    df["fold"] = df.sort_values("digest").groupby("label").cumcount() % 3
    return df


def test_logistic_blend_matches_l2_regularised_fit(spark, odd_dir, matured):
    actual = to_pandas(blends.logistic_score_blend(spark, odd_dir)).merge(matured)
    assert len(actual) == np.isfinite(matured[list(blends.SCORES)]).all(axis=1).sum()
    logits = logit(actual[list(blends.SCORES)].to_numpy())
    is_train = actual["decision_date"] < "2019-08"
    weights = fit_logistic_newton(
        logits[is_train], actual["label"][is_train].to_numpy(), 1 / 11
    )
    assert (is_train == (actual["split"] == "train")).all()
    assert actual["blended_score"].to_numpy() == pytest.approx(
        predict_probability(logits, weights), abs=1e-7
    )


def test_mean_calibrated_score_matches_bad_rate(spark, odd_dir, matured):
    actual = to_pandas(blends.score_calibration(spark, odd_dir)).merge(matured)
    for _, segment in actual[actual["decision_date"] < "2019-05"].groupby("ntc_flag"):
        residuals = segment["calibrated_score"] - segment["label"]
        assert residuals.mean() == pytest.approx(0, abs=1e-7)
        assert residuals @ logit(segment["risk_score"]) == pytest.approx(-1, abs=1e-3)


def test_stepwise_selection_matches_reference_search(
    spark, odd_dir, complete, tmp_path
):
    def compute_cv_gini(names):
        ginis = []
        for fold, test in complete.groupby("fold"):
            train = complete[complete["fold"] != fold]
            weights = fit_logistic_newton(
                train[sorted(names)].to_numpy(), train["label"].to_numpy()
            )
            ginis.append(
                pairwise_gini(
                    test["label"], predict_probability(test[sorted(names)], weights)
                )
            )
        return 100 * np.mean(ginis)

    selected = set()
    for _, action, feature, step_gini in rows(
        predictors.stepwise_selection(spark, odd_dir, tmp_path)
    ):
        candidates = set(PREDICTORS) - selected if action == "add" else selected
        assert feature == max(
            sorted(candidates), key=lambda name: compute_cv_gini(selected ^ {name})
        )
        selected ^= {feature}
        assert step_gini == pytest.approx(compute_cv_gini(selected), abs=1e-6)
    assert all(
        compute_cv_gini(selected | {name}) < compute_cv_gini(selected) + 0.05
        for name in PREDICTORS
    )
    assert {
        name for (name,) in rows(spark.read.parquet(f"{tmp_path}/selected_predictors"))
    } == selected


def test_l1_penalty_path_satisfies_kkt_conditions(spark, odd_dir, complete):
    steps = to_pandas(predictors.l1_penalty_path(spark, odd_dir)).groupby(
        ["step", "c", "gini"]
    )
    assert steps.ngroups == 20
    for (_, c, gini), step in steps:
        weights = step.set_index("term")["coefficient"][
            ["intercept", *PREDICTORS]
        ].to_numpy()
        predictions = predict_probability(complete[PREDICTORS], weights)
        gradient = (complete["label"].to_numpy() - predictions) @ with_intercept(
            complete[PREDICTORS]
        )
        is_active = np.r_[True, weights[1:] != 0]
        assert gradient[is_active] == pytest.approx(
            np.r_[0, np.sign(weights[1:]) / c][is_active], abs=1e-4
        )
        assert (np.abs(gradient[~is_active]) <= 1 / c).all()
        assert gini == pytest.approx(pairwise_gini(complete["label"], predictions))


def test_selects_strongest_predictor_per_cluster(spark, odd_dir, complete):
    actual = to_pandas(predictors.predictor_clusters(spark, odd_dir)).set_index(
        "feature"
    )
    abs_correlations = complete[PREDICTORS].corr().abs()
    for name in PREDICTORS:
        assert actual["gini"][name] == pytest.approx(
            pairwise_gini(complete["label"], complete[name])
        )
    for cluster, members in actual.groupby("cluster"):
        assert cluster == min(members.index)
        assert list(members.index[members["selected"]]) == [
            members["gini"].abs().idxmax()
        ]
        for _, other_members in actual.drop(members.index).groupby("cluster"):
            assert (
                abs_correlations.loc[members.index, other_members.index]
                .to_numpy()
                .mean()
                <= 0.25
            )


def test_early_warning_rules_partition_borrowers(spark, large_dir, large_db):
    finite_predicate = " AND ".join(
        f"isfinite({name})" for name in predictors.WARNING_PREDICTORS
    )
    eligible = large_db.sql(
        f"FROM loan_cases WHERE year(decision_date) = 2018 AND dpd120 IN (0, 1) AND {finite_predicate}"
    )
    leaves = to_pandas(predictors.early_warning_segments(spark, large_dir))
    for leaf in leaves.itertuples():
        counts = (
            eligible.filter(leaf.rule).aggregate("count(*), sum(dpd120)").fetchall()
        )
        assert counts == [(leaf.cases, leaf.bads)]
    eligible_df = eligible.df()
    assert len(leaves) <= 16 and leaves["cases"].sum() == len(eligible_df)
    assert (
        leaves["sample_goods"].sum()
        == leaves["sample_bads"].sum()
        == leaves["bads"].sum()
    )
    labels = np.concatenate(
        [np.arange(leaf.cases) < leaf.bads for leaf in leaves.itertuples()]
    )
    bad_rates = np.repeat(leaves["bads"] / leaves["cases"], leaves["cases"])
    baseline_gini = pairwise_gini(eligible_df["dpd120"], eligible_df["risk_score"])
    assert pairwise_gini(labels, bad_rates) >= baseline_gini - 0.05


def test_numeric_woe_binning_is_no_worse_than_best_single_split(
    spark, odd_dir, matured
):
    totals = matured["label"].sum(), (1 - matured["label"]).sum()
    for feature, bins in to_pandas(
        predictors.numeric_woe_binning(spark, odd_dir)
    ).groupby("feature"):
        finite_df = matured[np.isfinite(matured[feature])]
        intervals = bins[bins["group_id"] > 0].sort_values("group_id")
        bin_indices = np.searchsorted(
            intervals["upper_edge"].dropna(), finite_df[feature]
        )
        bin_counts = count_bads_and_goods(finite_df, bin_indices)
        assert (
            bin_counts.cumsum(axis=1).tolist()
            == intervals[["bads", "cases"]].values.tolist()
        )
        assert len(intervals) <= 5 and intervals["cases"].min() >= 0.05 * len(finite_df)
        assert bins["cases"].sum() == len(matured)
        value_counts = count_bads_and_goods(finite_df, feature)
        assert (
            information_value(bin_counts, *totals)
            >= best_single_split_iv(value_counts, totals) - 0.002
        )
