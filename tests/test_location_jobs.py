"""Tests for publishing, restarts and point-in-time correctness in the location jobs."""

import numpy as np
import pytest

from creditloom.plans.geo import reviews, risk, studies
from creditloom.plans.geo import sql as geo_sql
from creditloom.plans.geo.runs import Period, training_period
from creditloom.plans.sql import MATURED, NTC_FLAG
from creditloom.sources.versions import VersionedTable
from tests.support import (
    copy_with_overrides,
    day,
    to_pandas,
    get_modification_times,
    pairwise_gini,
    read_export,
    rows,
)

MARCH = day("2020-03-01")
FEBRUARY = day("2020-02-01")


def test_training_periods():
    assert training_period(MARCH, 365, 120, "fpd30") == Period(
        day("2018-11-02"), day("2019-11-02")
    )
    assert training_period(MARCH, 85, 1, "newly_late") == Period(
        day("2019-12-01"), MARCH
    )


def test_publishing_same_or_older_month_preserves_current_risk(
    spark, tiny_dir, tmp_path
):
    current = rows(risk.cell_risk_publish(spark, tiny_dir, tmp_path))
    stage_mtimes = get_modification_times(tmp_path / "stages")
    assert rows(risk.cell_risk_publish(spark, tiny_dir, tmp_path)) == current
    assert get_modification_times(tmp_path / "stages") == stage_mtimes
    assert (
        rows(risk.cell_risk_publish(spark, tiny_dir, tmp_path, month=FEBRUARY))
        == current
    )

    exported = read_export(tmp_path / "cell_risk_2020_03_csv")
    assert list(exported.columns) == ["grid_id", "month", "score_existing", "score_ntc"]
    history_df = VersionedTable(spark, tmp_path / "cell_risk_history").read()
    assert rows(history_df.groupBy("month").count()) == [
        (FEBRUARY, len(exported)),
        (MARCH, len(exported)),
    ]


def test_backfill_resumes_and_ignores_later_outcomes(spark, tiny_dir, tmp_path):
    june, july = day("2019-06-01"), day("2019-07-01")
    months = {"first_month": june, "last_month": july}
    scores = rows(risk.case_geo_score_backfill(spark, tiny_dir, **months))
    only_july = months | {"first_month": july}
    july_files = risk.case_geo_score_backfill(
        spark, tiny_dir, tmp_path, **only_july
    ).inputFiles()

    all_bad_expr = f"if(decision_date >= '{june}', 1, fpd10) AS fpd10"
    rewritten_dir = copy_with_overrides(
        tiny_dir,
        tmp_path / "rewritten",
        loan_cases=f"SELECT * REPLACE ({all_bad_expr}) FROM loan_cases",
        balances=f"SELECT * REPLACE (if(balance_date >= '{june}', 99, dpd) AS dpd) FROM balances",
    )
    resumed_df = risk.case_geo_score_backfill(spark, rewritten_dir, tmp_path, **months)
    assert rows(resumed_df) == scores and set(july_files) < set(resumed_df.inputFiles())


def test_config_change_recomputes_backfill_month(spark, tiny_dir, tmp_path):
    def backfill(data_dir, **options):
        june = dict.fromkeys(["first_month", "last_month"], day("2019-06-01"))
        return risk.case_geo_score_backfill(
            spark, data_dir, tmp_path, **june, **options
        )

    first_df = backfill(tiny_dir)
    nearest_only_sql = "SELECT * REPLACE (1 AS k) FROM score_config"
    changed_dir = copy_with_overrides(
        tiny_dir, tmp_path / "changed", score_config=nearest_only_sql
    )
    second_df = backfill(changed_dir)
    assert rows(second_df) != rows(first_df)
    assert backfill(changed_dir).inputFiles() == second_df.inputFiles()
    assert (
        backfill(changed_dir, run_date=day("2020-02-15")).inputFiles()
        != second_df.inputFiles()
    )


def test_monitoring_reads_stored_scores_and_keeps_ties_in_one_bin(
    spark, tiny_dir, tmp_path
):
    cases_df = spark.read.parquet(f"{tiny_dir}/loan_cases.parquet")
    constant_exprs = [
        f"0.5D AS {name}" for name in (*risk.SCORECARD_INPUTS, "risk_score")
    ]
    perfect_expr = "fstqpd30 / 2 AS geo_score"
    inverted_expr = "case_id % 97 / 99 - fstqpd30 AS combined_score"
    scores_df = cases_df.selectExpr(
        "case_id", "'NTC' AS ntc_flag", perfect_expr, inverted_expr, *constant_exprs
    )
    scores_df.where("fstqpd30 = 1 OR case_id % 8 = 0").write.parquet(
        f"{tmp_path}/{risk.CASE_SCORES}"
    )
    report_df = reviews.monitor_location_scores(
        spark, str(tmp_path), tiny_dir, tmp_path / "out"
    )
    metrics = {
        row.score_name: row for row in report_df.where("period = 'all'").collect()
    }
    assert metrics["fpd10"][5:] == (0, 0, pytest.approx(1))
    assert metrics["combined_score"][5:] == (-1, 0, 0)
    # Two distinct values produce two bin edges, and therefore a single bin.
    assert metrics["geo_score"][5:] == (1, 0, pytest.approx(1))
    assert (
        len(read_export(tmp_path / "out/score_report_csv/segment=NTC"))
        == report_df.count() / 2
    )


def test_uplift_blend_preserves_gini_of_existing_score(spark, large_dir, large_db):
    study = to_pandas(
        studies.cell_score_uplift_study(spark, large_dir).where("split = 'test'")
    )
    test_set = study.merge(
        large_db.sql("SELECT case_id, fstqpd30, risk_score FROM loan_cases").df()
    )
    blended_gini, baseline_gini = (
        pairwise_gini(test_set.fstqpd30, test_set[name])
        for name in ("blended_score", "risk_score")
    )
    assert blended_gini >= baseline_gini - 0.03


def test_holdout_labels_do_not_leak_into_uplift_scores(spark, odd_dir, tmp_path):
    flip_expr = "if(decision_date >= '2019-09-01', 1 - fstqpd30, fstqpd30) AS fstqpd30"
    flipped_dir = copy_with_overrides(
        odd_dir, tmp_path, loan_cases=f"SELECT * REPLACE ({flip_expr}) FROM loan_cases"
    )
    before, after = (
        to_pandas(studies.cell_score_uplift_study(spark, data_dir))
        .sort_values("case_id")
        .blended_score
        for data_dir in (odd_dir, flipped_dir)
    )
    assert before.notna().any() and np.allclose(
        before, after, rtol=1e-9, equal_nan=True
    )


def test_uplift_study_uses_scores_published_for_decision_month(
    spark, odd_dir, odd_db, tmp_path
):
    study = to_pandas(studies.cell_score_uplift_study(spark, odd_dir, tmp_path))
    loans = odd_db.sql(
        "SELECT case_id, grid_id, risk_score, month(decision_date) AS month FROM loan_cases "
        "WHERE upper(product) = 'ACL' AND lower(decision) = 'approved' "
        "AND year(decision_date) = 2019"
    ).df()
    assert sorted(study["case_id"]) == sorted(loans["case_id"])
    study = study.merge(loans)
    assert study.groupby("split")["month"].agg(set).to_dict() == {
        "train": {6, 7, 8},
        "test": {9, 10},
    }
    assert study.loc[~study["month"].between(6, 10), "score_ntc"].isna().all()

    published = to_pandas(
        risk.cell_risk_publish(spark, odd_dir, month=day("2019-09-01")).where(
            "NOT defaulted"
        )
    )
    september = study[study["month"] == 9]
    expected = september["grid_id"].map(published.set_index("grid_id")["score_ntc"])
    assert september["score_ntc"].tolist() == pytest.approx(
        expected.tolist(), nan_ok=True
    )

    weights = dict(
        rows(spark.read.parquet(f"{tmp_path}/coefficients"), "term", "coefficient")
    )
    model_rows = study.dropna(subset="split")
    intercept = weights.pop("intercept")
    log_odds = (
        model_rows[list(weights)]
        .clip(1e-10, 1 - 1e-10)
        .apply(lambda p: np.log(p / (1 - p)))
    )
    blended = 1 / (1 + np.exp(-intercept - log_odds @ list(weights.values())))
    assert study["blended_score"].dropna().tolist() == pytest.approx(blended.tolist())


def test_refitted_scorecards_are_the_penalised_optimum(spark, odd_dir, odd_db):
    refit = to_pandas(
        studies.location_scorecard_refit(spark, odd_dir, last_month=day("2019-04-01"))
    )
    scores = odd_db.sql(
        f"""SELECT case_id, label, {NTC_FLAG} AS ntc_flag, score_name, cell_score
        FROM ({geo_sql.CASE_GEO_SCORES}) JOIN ({MATURED}) USING (case_id)
        WHERE month IN ('2019-03-01', '2019-04-01')"""
    ).df()
    for segment, segment_scores in scores.groupby("ntc_flag"):
        wide = segment_scores.pivot(
            index=["case_id", "label"], columns="score_name", values="cell_score"
        )
        features = np.log(wide / (1 - wide)).assign(intercept=1)
        weights = refit[refit["ntc_flag"] == segment].set_index("term")["refitted"]
        residuals = wide.index.get_level_values("label") - 1 / (
            1 + np.exp(-features @ weights)
        )
        gradient = residuals.to_numpy() @ features
        assert (
            gradient["intercept"] == pytest.approx(0, abs=1e-3)
            and gradient.abs().max() < 1 + 1e-3
        )
