"""Evaluate location scores by credit segment: production monitoring and per-label backtests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.dates import format_month
from creditloom.functions.numbers import finite_or_null, round_half_even
from creditloom.models.scorecard import (
    Scorecard,
    blend_by_segment,
    coefficient_table,
    fit_blend,
)
from creditloom.operators.discrimination import (
    gini,
    gini_gain,
    gini_from_counts,
    quantile_gains,
    count_by_score,
    unpivot_scores,
)
from creditloom.operators.relational import explode_segments, union_all
from creditloom.operators.sampling import Shuffle, assign_holdout_split
from creditloom.operators.spatial import estimates
from creditloom.plans.cases import (
    SEED,
    filter_geocoded_borrowers,
    filter_labelled,
    ntc_flag,
    read_cases,
)
from creditloom.plans.geo.risk import (
    CASE_SCORES,
    SCORECARD_INPUTS,
    case_combined_score_export,
)
from creditloom.plans.geo.runs import (
    Period,
    Run,
    draw_training_samples,
    score_locations,
)
from creditloom.session import run_in_parallel
from creditloom.sources.scratch import checkpoint
from creditloom.sources.tables import create_local_table
from creditloom.sources.workspace import Workspace

MAIN_SCORES = ("geo_score", "combined_score", "risk_score")
# Round scores so that values differing only by floating-point summation order count as ties.
SCORE_DIGITS = 10

BACKTEST_PERIOD = Period.inclusive("2019-06-01", "2019-08-31")
# Labels that mature sooner allow a more recent training window.
TRAINING_YEARS = {
    "fpd10": Period.inclusive("2018-04-22", "2019-04-21"),
    "fpd30": Period.inclusive("2018-04-01", "2019-04-01"),
    "fspd30": Period.inclusive("2018-03-01", "2019-03-01"),
    "fstpd30": Period.inclusive("2018-02-01", "2019-02-01"),
    "fstqpd30": Period.inclusive("2018-01-01", "2019-01-01"),
}
# Number of nearest neighbours (k) per segment and label, in `TRAINING_YEARS` order.
NEIGHBOURS = {"NTC": (211, 146, 201, 291, 351), "Others": (161, 66, 136, 166, 266)}
BLEND_TEST_SHARE = 0.3


def monitor_location_scores(
    spark: SparkSession, scores_dir: str, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare stored location, combined and existing risk scores by month and segment.

    `scores_dir` is the output directory of an earlier `case_combined_score_export` run. All its
    scores are evaluated on the same cases, against the current default labels.
    """
    workspace = Workspace(spark, out_dir)
    group_cols = ["segment", "period", "score_name"]
    outcomes = filter_labelled(read_cases(spark, data_dir)).select(
        "case_id", "decision_date", "label"
    )
    cases = Workspace(spark, scores_dir).load(CASE_SCORES).join(outcomes, "case_id")
    cases = explode_segments(
        cases, [F.lit("all"), F.when(F.col("ntc_flag") == "NTC", "NTC")]
    )
    cases = explode_segments(
        cases, [F.lit("all"), format_month("decision_date")], "period"
    )
    long_scores = unpivot_scores(
        cases, [*MAIN_SCORES, *SCORECARD_INPUTS], ["segment", "period", "label"]
    )
    rounded_scores = long_scores.withColumn(
        "score", round_half_even("score", SCORE_DIGITS)
    )
    score_counts = checkpoint(
        count_by_score(rounded_scores, "label", "score", group_cols)
    )

    gains = checkpoint(quantile_gains(score_counts, group_cols))
    overall_gains = gains.where(
        (F.col("period") == "all") & F.col("score_name").isin(*MAIN_SCORES)
    )
    workspace.save(overall_gains.drop("period"), "lift_and_ks")
    ks_and_lift = gains.groupBy(*group_cols).agg(
        F.max("ks").alias("ks"), F.min_by("lift", "place").alias("lift")
    )
    top_lift = F.when(F.col("gini").isNotNull(), F.col("lift")).alias("top_lift")
    report = gini_from_counts(score_counts, group_cols).join(ks_and_lift, group_cols)
    report = report.select(*group_cols, "cases", "bads", "gini", "ks", top_lift)
    return workspace.deliver(report, "score_report", by=["segment"])


def location_score_monitoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score applications for the default scoring period, then build the monitoring report."""
    workspace = Workspace(spark, out_dir)
    case_combined_score_export(spark, data_dir, workspace.path("scoring"))
    return monitor_location_scores(
        spark, workspace.path("scoring"), data_dir, workspace.folder
    )


def segment_location_backtest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backtest location scores trained on five default labels, separately per credit segment.

    `gini` evaluates a score against `fstqpd30`, and `target_gini` against its training label.
    The report shows the Gini gain from blending all five with the existing risk score.
    """
    workspace = Workspace(spark, out_dir)
    group_cols = ["segment", "target"]
    borrowers = filter_geocoded_borrowers(read_cases(spark, data_dir))
    segment_results = run_in_parallel(
        spark, lambda segment: _run_segment_backtest(borrowers, segment), NEIGHBOURS
    )
    training_samples, scored_cases = (
        union_all(tables) for tables in zip(*segment_results)
    )
    _report_blends(scored_cases, workspace)

    run_configs = [
        (segment, target, k)
        for segment, k_values in NEIGHBOURS.items()
        for target, k in zip(TRAINING_YEARS, k_values, strict=True)
    ]
    report = create_local_table(
        spark, run_configs, "segment string, target string, k int"
    )
    for metrics in (
        training_samples.groupBy(*group_cols).agg(F.count("*").alias("sampled")),
        scored_cases.groupBy(*group_cols).agg(F.count("*").alias("tested")),
        gini(scored_cases, "label", "score", group_cols).select(*group_cols, "gini"),
        gini(scored_cases, "target_label", "score", group_cols).select(
            *group_cols, F.expr("gini AS target_gini")
        ),
    ):
        report = report.join(metrics, group_cols, "left")
    return workspace.report(report.fillna(0, ["sampled", "tested"]), "backtest")


def _run_segment_backtest(
    borrowers: DataFrame, segment: str
) -> tuple[DataFrame, DataFrame]:
    """Return a segment's training samples and scored test cases for each `target`."""
    segment_cases = borrowers.where(ntc_flag() == segment)
    runs = [
        Run(*target_and_period, k)
        for target_and_period, k in zip(TRAINING_YEARS.items(), NEIGHBOURS[segment])
    ]
    training_samples = draw_training_samples(runs, segment_cases)
    test_cases = filter_labelled(
        segment_cases.where(BACKTEST_PERIOD.holds("decision_date"))
    ).select(
        "case_id",
        "lat",
        "lon",
        "label",
        finite_or_null("risk_score").alias("risk_score"),
        F.posexplode(F.array(*TRAINING_YEARS)).alias("run", "target_label"),
    )
    scored_cases = score_locations(
        test_cases, training_samples, runs, estimates.mean("label", "score")
    )
    key_columns = {
        "segment": F.lit(segment),
        "target": F.lit(list(TRAINING_YEARS))[F.col("run")],
    }
    return training_samples.withColumns(key_columns), checkpoint(
        scored_cases.withColumns(key_columns)
    )


def _report_blends(scored_cases: DataFrame, workspace: Workspace) -> None:
    grouped_by_case = scored_cases.groupBy("segment", "case_id", "label", "risk_score")
    wide_scores = checkpoint(
        grouped_by_case.pivot("target", list(TRAINING_YEARS)).agg(F.first("score"))
    )
    workspace.export(
        wide_scores.drop("label", "risk_score"), "case_scores", by=["segment"]
    )
    random_order = Shuffle.seeded(["case_id"], SEED)
    split_cases = checkpoint(
        assign_holdout_split(
            wide_scores.dropna(), BLEND_TEST_SHARE, random_order, ["segment"]
        )
    )

    def fit_segment_blend(segment: str) -> Scorecard | None:
        training_cases = split_cases.where(
            (F.col("segment") == segment) & (F.col("split") == "train")
        )
        return fit_blend(training_cases, [*TRAINING_YEARS, "risk_score"], "label")

    blend_models = dict(
        zip(NEIGHBOURS, run_in_parallel(workspace.spark, fit_segment_blend, NEIGHBOURS))
    )
    workspace.report(coefficient_table(workspace.spark, blend_models), "coefficients")
    blended_scores = split_cases.withColumn(
        "blended_score", blend_by_segment("segment", blend_models)
    )
    gini_gains = gini_gain(
        blended_scores, "label", "risk_score", ["blended_score"], ["segment", "split"]
    )
    workspace.report(gini_gains, "blend_gini")
