"""Blending and calibration of the existing default risk scores."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.numbers import is_finite
from creditloom.models.scorecard import (
    blend,
    blend_by_segment,
    coefficient_table,
    fit_blend,
    fit_least_squares,
)
from creditloom.operators.cleaning import drop_invalid
from creditloom.operators.discrimination import gini_gain, gini_by_score
from creditloom.operators.sampling import split_by_time
from creditloom.plans.cases import (
    OUT_OF_TIME_START,
    filter_matured,
    ntc_flag,
    read_cases,
)
from creditloom.session import run_in_parallel
from creditloom.sources.workspace import Workspace

SCORES = ("risk_score", "challenger_score")
SEGMENTS = ("NTC", "Others")


def logistic_score_blend(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    test_from: dt.date = OUT_OF_TIME_START,
    c: float = 11.0,
) -> DataFrame:
    """Blend both scores by ridge logistic regression on their logits and evaluate out of time.

    `c` is the inverse regularisation strength: larger values mean a weaker penalty.
    """
    workspace = Workspace(spark, out_dir)
    split = split_by_time("decision_date", "train", test=test_from)
    cases = _read_cases_with_both_scores(spark, data_dir).withColumn("split", split)
    scorecard = fit_blend(
        cases.where(F.col("decision_date") < test_from), SCORES, "label", c=c
    )
    blended = cases.withColumn("blended_score", blend(scorecard))
    workspace.report(coefficient_table(spark, {"blend": scorecard}), "coefficients")
    candidate_scores = ["challenger_score", "blended_score"]
    workspace.report(
        gini_gain(blended, "label", "risk_score", candidate_scores, ["split"]), "gini"
    )
    return blended.select("case_id", "split", "blended_score")


def linear_score_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend both scores by least squares for a quick estimate of the challenger's uplift."""
    cases = _read_cases_with_both_scores(spark, data_dir)
    scorecard = fit_least_squares(cases, SCORES, "label")
    coefficients = scorecard.terms() if scorecard else {}
    blended = cases.withColumn(
        "blend", scorecard.margin() if scorecard else F.lit(None)
    )

    def get_gini(score: str):
        return F.max(F.when(F.col("score_name") == score, F.col("gini")))

    aliases = {
        "intercept": "intercept",
        **{name: name.replace("score", "weight") for name in SCORES},
    }
    return gini_by_score(blended, "label", ["risk_score", "blend"]).agg(
        F.coalesce(F.max("cases"), F.lit(0)).alias("cases"),
        *[
            F.lit(coefficients.get(term)).cast("double").alias(name)
            for term, name in aliases.items()
        ],
        get_gini("risk_score").alias("risk_gini"),
        get_gini("blend").alias("blend_gini"),
    )


def score_calibration(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    fit_before: dt.date = dt.date(2019, 5, 1),
) -> DataFrame:
    """Calibrate the risk score to the default rate of each credit-history segment."""
    scored = read_cases(spark, data_dir).where(is_finite("risk_score"))
    cases = scored.withColumn("ntc_flag", ntc_flag())
    train = filter_matured(cases).where(F.col("decision_date") < fit_before)

    def calibrate_segment(segment: str):
        segment_train = train.where(F.col("ntc_flag") == segment)
        return fit_blend(segment_train, ["risk_score"], "label", penalty="l1")

    scorecards = dict(
        zip(SEGMENTS, run_in_parallel(spark, calibrate_segment, SEGMENTS))
    )
    Workspace(spark, out_dir).report(
        coefficient_table(spark, scorecards), "coefficients"
    )
    calibrated_score = blend_by_segment("ntc_flag", scorecards).alias(
        "calibrated_score"
    )
    return cases.select("case_id", "ntc_flag", calibrated_score)


def _read_cases_with_both_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_invalid(filter_matured(read_cases(spark, data_dir)), SCORES)
