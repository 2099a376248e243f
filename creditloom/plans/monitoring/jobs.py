"""Jobs that build the monitoring chart tables, using only matured loans unless stated otherwise."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.dates import format_month, truncate_to_month
from creditloom.operators import discrimination, profiling, stability
from creditloom.operators.relational import explode_segments
from creditloom.operators.sampling import split_by_time
from creditloom.plans.cases import (
    RECENT_PERIOD_START,
    is_approved,
    filter_matured,
    ntc_flag,
    read_cases,
)
from creditloom.sources.workspace import Workspace

SCORES = ("risk_score", "challenger_score")
REPORT_DATE = dt.date(2020, 4, 15)
# Days from the decision date until each default label matures.
LABEL_MATURITY_DAYS = {"fpd30": 60, "fspd30": 90, "fstpd30": 120, "fstqpd30": 150}
CORRELATED_LABELS = ("fpd10", "fpd30", "fspd30", "fstpd30", "fstqpd30", "fstqpd60")
ID_COLUMNS = ("case_id", "client_id", "grid_id", "store_id")


def monthly_gini(
    spark: SparkSession, data_dir: str, *, score: str = "risk_score"
) -> DataFrame:
    """Report the default rate and the score's Gini for each decision month."""
    cases = _read_matured_cases(spark, data_dir).withColumn(
        "month", truncate_to_month("decision_date")
    )
    return discrimination.gini(cases, "label", score, ["month"]).drop("auc")


def mature_gini_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    report_date: dt.date = REPORT_DATE,
) -> DataFrame:
    """Report Gini points per segment, month, default label and score, for all approved loans.

    A whole month is treated as mature once the label has matured for its earliest loan. Until
    then its Gini is null.
    """
    approved = read_cases(spark, data_dir).where(is_approved())
    segments = [F.lit("all"), F.nullif(ntc_flag(), F.lit("Others"))]
    cases = explode_segments(
        approved.withColumn("month", truncate_to_month("decision_date")), segments
    )
    target_score_pairs = [
        (target, score) for target in LABEL_MATURITY_DAYS for score in SCORES
    ]
    keys = ["segment", "month", "target", "score_name"]

    def explode_pairs(df: DataFrame, build_fields) -> DataFrame:
        structs = [
            F.struct(
                F.lit(target).alias("target"),
                F.lit(score).alias("score_name"),
                *build_fields(target, score),
            )
            for target, score in target_score_pairs
        ]
        return df.select("segment", "month", F.inline(F.array(*structs)))

    def build_gini_fields(target: str, score: str):
        return [F.col(target).alias("label"), F.col(score).alias("score")]

    def build_maturity_fields(target: str, _):
        elapsed_days = F.datediff(F.lit(report_date), "first_decision")
        return [(elapsed_days >= LABEL_MATURITY_DAYS[target]).alias("mature")]

    months = cases.groupBy("segment", "month").agg(
        F.min("decision_date").alias("first_decision")
    )
    metrics = discrimination.gini(
        explode_pairs(cases, build_gini_fields), "label", "score", keys
    )
    gini_points = F.when(F.col("mature"), 100 * F.col("gini")).alias("gini_points")
    report = (
        explode_pairs(months, build_maturity_fields)
        .join(metrics, keys, "left")
        .fillna(0, ["cases", "bads"])
    )
    report = report.select(*keys, "mature", "cases", "bads", gini_points)
    return Workspace(spark, out_dir).deliver(report, "gini_report", by=["segment"])


def approx_segment_gini(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.01
) -> DataFrame:
    """Approximate the Gini per product and month, with totals and a guaranteed error bound."""
    cases = _read_matured_cases(spark, data_dir).withColumns(
        {
            "product": F.coalesce(F.upper("product"), F.lit("(missing)")),
            "month": format_month("decision_date"),
        }
    )
    group_keys = ["product", "month"]
    cube = discrimination.gini_cube(cases, "label", "risk_score", group_keys, tolerance)
    return cube.select(*group_keys, "cases", "bads", "gini")


def roc_pr_curve(
    spark: SparkSession, data_dir: str, *, score: str = "risk_score"
) -> DataFrame:
    """Return every point on the score's ROC and precision-recall curves."""
    return discrimination.roc_curve(
        _read_matured_cases(spark, data_dir), "label", score
    )


def score_cutoff_summary(
    spark: SparkSession, data_dir: str, *, score: str = "risk_score"
) -> DataFrame:
    """Return two candidate cut-offs and the areas under the ROC and precision-recall curves."""
    return discrimination.cutoff_summary(
        _read_matured_cases(spark, data_dir), "label", score
    )


def lift_ks_table(
    spark: SparkSession, data_dir: str, *, score: str = "risk_score"
) -> DataFrame:
    """Report the default count, lift and KS statistic per score decile, highest risk first."""
    return discrimination.lift_table(
        _read_matured_cases(spark, data_dir), "label", score, "case_id"
    )


def decile_capture(
    spark: SparkSession, data_dir: str, *, score: str = "risk_score"
) -> DataFrame:
    """Check calibration by comparing the mean score and observed default rate per quantile bin."""
    return discrimination.quantile_capture(
        _read_matured_cases(spark, data_dir), "label", score
    )


def confusion_log_loss(
    spark: SparkSession, data_dir: str, *, quantile: float = 0.95
) -> DataFrame:
    """Compute each score's log loss and its confusion matrix at the `quantile` cut-off."""
    return discrimination.confusion_matrix(
        _read_matured_cases(spark, data_dir), "label", SCORES, quantile
    )


def score_histogram(
    spark: SparkSession, data_dir: str, *, score: str = "risk_score", bins: int = 20
) -> DataFrame:
    """Count loans and defaults in equal-width score bins."""
    return stability.compute_histogram(
        _read_matured_cases(spark, data_dir), "label", score, bins
    )


def score_stability_psi(
    spark: SparkSession,
    data_dir: str,
    *,
    score: str = "risk_score",
    recent_from: dt.date = RECENT_PERIOD_START,
) -> DataFrame:
    """Compute the population stability index (PSI) between all earlier and recent applications."""
    cases = read_cases(spark, data_dir)
    is_recent = F.col("decision_date") >= recent_from
    return stability.compute_psi(cases.where(~is_recent), cases.where(is_recent), score)


def score_density(
    spark: SparkSession,
    data_dir: str,
    *,
    score: str = "risk_score",
    recent_from: dt.date = RECENT_PERIOD_START,
) -> DataFrame:
    """Estimate kernel densities of all earlier and recent application scores for overlay plots."""
    population = split_by_time("decision_date", "baseline", new=recent_from)
    cases = read_cases(spark, data_dir).withColumn("population", population)
    curves = stability.estimate_kernel_density(cases, score, ["population"])
    return curves.select("population", "grid_point", "score", "bandwidth", "density")


def case_column_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile the numeric and text columns of all applications, excluding ID columns."""
    profile = profiling.profile_columns(read_cases(spark, data_dir).drop(*ID_COLUMNS))
    return Workspace(spark, out_dir).deliver(profile, "case_column_profile")


def label_correlations(
    spark: SparkSession, data_dir: str, *, decided_by: dt.date = dt.date(2019, 7, 1)
) -> DataFrame:
    """Correlate labels and scores to find early proxies for labels that mature later."""
    cases = read_cases(spark, data_dir).where(F.col("decision_date") <= decided_by)
    return profiling.compute_correlations(cases, [*CORRELATED_LABELS, *SCORES])


def _read_matured_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_matured(read_cases(spark, data_dir))
