"""Default risk by location: cell scores, their monthly publication, and scores per application."""

import datetime as dt
import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.dates import month_range
from creditloom.functions.numbers import is_finite, safe_divide
from creditloom.models.scorecard import Scorecard, blend, blend_by_segment
from creditloom.operators.discrimination import gini
from creditloom.operators.lookup import LookupTable
from creditloom.operators.relational import get_latest_snapshot, union_all
from creditloom.operators.spatial import estimates
from creditloom.plans.cases import filter_geocoded_borrowers, ntc_flag, read_cases
from creditloom.plans.geo.extracts import (
    RUN_DATE,
    SCORED_MONTH,
    compute_cell_centres,
    build_delinquency_panel,
    get_distinct_cells,
)
from creditloom.plans.geo.runs import (
    PANEL_LABELS,
    Period,
    Run,
    build_cell_query_points,
    load_configured_runs,
    draw_training_samples,
    explode_periods,
    pooled_neighbour_mean,
    score_locations,
    with_run_settings,
)
from creditloom.sources.files import read_csv
from creditloom.sources.scratch import checkpoint
from creditloom.sources.tables import CASE_LABELS, get_tables_fingerprint
from creditloom.sources.workspace import Workspace

# Production scorecards: weights on the logits of the scores, per credit-history segment.
LOCATION_SCORECARDS = {
    "Others": Scorecard(
        -2.7974444,
        {
            "fpd10": 0.163698,
            "fpd10_recent": 0.189856,
            "fpd30": 0.133694,
            "fstqpd30": 0.253384,
            "newly_late_1": 0.138207,
            "no_payment_2": 0.298317,
        },
    ),
    "NTC": Scorecard(
        -2.37891549,
        {
            "fpd10_recent": 0.123364,
            "fstqpd30": 0.495134,
            "newly_late_1": 0.128352,
            "no_payment_1": 0.246826,
        },
    ),
}
SCORECARD_INPUTS = sorted(
    {name for scorecard in LOCATION_SCORECARDS.values() for name in scorecard.weights}
)
COMBINED_SCORECARDS = {
    "Others": Scorecard(2.69028934, {"risk_score": 0.943849, "geo_score": 0.791181}),
    "NTC": Scorecard(0.69204446, {"risk_score": 0.617087, "geo_score": 0.828352}),
}
SCALING_SCORECARDS = {
    "Others": Scorecard(0.45331401, {"risk_score": 0.951458}),
    "NTC": Scorecard(-1.23188016, {"risk_score": 0.655804}),
}
# Fallback probabilities of default, published for cells that have no scores.
FALLBACK_CELL_SCORES = {
    "score_existing": 0.05909955379812824,
    "score_ntc": 0.08894919166065231,
}
CASE_SCORES = "case_scores"


def compute_cell_neighbour_totals(
    runs: Sequence[Run],
    borrowers: DataFrame,
    panel: DataFrame | None,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Compute neighbour label totals at the sampled points and at the centres of unsampled cells.

    If `wanted` is given, only the cells in its `grid_id` column are evaluated.
    """
    sample = draw_training_samples(runs, borrowers, panel)
    centres = compute_cell_centres(borrowers)
    if wanted is not None:
        centres = centres.join(wanted.select("grid_id").distinct(), "grid_id")
    points = sample.select("run", "grid_id", "lat", "lon", "label")
    points_without_cell = points.where(F.col("grid_id").isNull())
    query_points = union_all(
        [build_cell_query_points(points, centres, len(runs)), points_without_cell]
    )
    return score_locations(
        query_points, sample, runs, estimates.sum_count_estimator("label")
    )


def aggregate_cell_scores(
    neighbour_totals: DataFrame, runs: Sequence[Run]
) -> DataFrame:
    """Return the `sampled` point count and the `score` for each score name, month and cell."""
    cell_scores = (
        neighbour_totals.where(F.col("grid_id").isNotNull())
        .groupBy("run", "grid_id")
        .agg(F.count("label").alias("sampled"), pooled_neighbour_mean().alias("score"))
    )
    score = F.coalesce("score", "fallback_score").alias("score")
    return with_run_settings(cell_scores, runs).select(
        "score_name", "grid_id", "month", "sampled", score
    )


def predict_cell_probabilities(cell_scores: DataFrame) -> DataFrame:
    """Predict both segments' default probabilities per month for cells that have every score."""
    return _pivot_scores(cell_scores, ["grid_id", "month"], "score").select(
        "grid_id",
        "month",
        blend(LOCATION_SCORECARDS["Others"]).alias("score_existing"),
        blend(LOCATION_SCORECARDS["NTC"]).alias("score_ntc"),
    )


def compute_case_scores(
    runs: Sequence[Run], borrowers: DataFrame, panel: DataFrame
) -> DataFrame:
    """Compute the home location score and the cell score for each case in a run's month."""
    sample = draw_training_samples(runs, borrowers, panel)
    homes = _filter_to_run_months(
        borrowers.select("case_id", "decision_date", "grid_id", "lat", "lon"), runs
    )
    query_points = union_all([homes, _select_sample_locations(sample)])
    scored = checkpoint(
        score_locations(
            query_points, sample, runs, estimates.sum_count_estimator("label")
        )
    )
    is_home = F.col("case_id").isNotNull()
    return _with_cell_score(scored.where(is_home), scored.where(~is_home), runs).select(
        "case_id",
        "score_name",
        "month",
        safe_divide("total", "neighbours").alias("point_score"),
        "cell_score",
        "used_fallback",
    )


def join_cell_scores_to_cases(
    runs: Sequence[Run],
    borrowers: DataFrame,
    panel: DataFrame,
    cases: DataFrame,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Return `keep_cols` and a column per scorecard input, dropping cases with missing inputs."""
    sample = draw_training_samples(runs, borrowers, panel)
    neighbour_totals = score_locations(
        _select_sample_locations(sample),
        sample,
        runs,
        estimates.sum_count_estimator("label"),
    )
    homes = _filter_to_run_months(
        cases.select(*keep_cols, "decision_date", "grid_id"), runs
    )
    return _pivot_scores(
        _with_cell_score(homes, neighbour_totals, runs), keep_cols, "cell_score"
    )


def cell_default_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    month: dt.date = SCORED_MONTH,
) -> DataFrame:
    """Score each populated cell by how often its nearest past borrowers defaulted.

    There is one score per default label in `score_config`. Each score's Gini on its own
    training sample is reported as a sanity check.
    """
    workspace = Workspace(spark, out_dir)
    runs = load_configured_runs(spark, data_dir, [month.replace(day=1)], CASE_LABELS)
    neighbour_totals = checkpoint(
        compute_cell_neighbour_totals(
            runs, filter_geocoded_borrowers(read_cases(spark, data_dir)), None
        )
    )
    fitted = with_run_settings(
        neighbour_totals.withColumn("score", safe_divide("total", "neighbours")), runs
    )
    workspace.report(gini(fitted, "label", "score", ["score_name"]), "training_gini")
    return workspace.save(
        aggregate_cell_scores(neighbour_totals, runs), "cell_default_scores"
    )


def cell_payment_trend_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    month: dt.date = SCORED_MONTH,
) -> DataFrame:
    """Score each populated cell by how often nearby active loans became delinquent or went unpaid.

    These scores react months sooner than the default scores, which require matured labels.
    """
    runs = load_configured_runs(spark, data_dir, [month.replace(day=1)], PANEL_LABELS)
    panel = build_delinquency_panel(spark, data_dir, _get_run_date(month))
    neighbour_totals = compute_cell_neighbour_totals(
        runs, filter_geocoded_borrowers(read_cases(spark, data_dir)), panel
    )
    return Workspace(spark, out_dir).save(
        aggregate_cell_scores(neighbour_totals, runs), "cell_payment_trend_scores"
    )


def cell_risk_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    month: dt.date = SCORED_MONTH,
) -> DataFrame:
    """Run a month end to end: extract, score the cells, and publish their default probabilities.

    The month is overwritten in the history table, and the returned current table is rebuilt from
    the latest snapshot. A restart reuses completed stages as long as the inputs are unchanged.
    """
    workspace, month = Workspace(spark, out_dir), month.replace(day=1)
    cases = read_cases(spark, data_dir)
    input_fingerprint = get_tables_fingerprint(
        spark, data_dir, "loan_cases", "balances", "score_config"
    )

    def run_stage(name: str, build) -> DataFrame:
        return workspace.stage(f"stages/{month}/{name}", build, input_fingerprint)

    columns = ["case_id", "decision_date", "lat", "lon", "grid_id", *CASE_LABELS]
    borrowers = run_stage(
        "borrowers", lambda: filter_geocoded_borrowers(cases).select(*columns)
    )
    panel = run_stage(
        "panel", lambda: build_delinquency_panel(spark, data_dir, _get_run_date(month))
    )
    runs = load_configured_runs(spark, data_dir, [month])
    scores = run_stage(
        "cell_scores",
        lambda: aggregate_cell_scores(
            compute_cell_neighbour_totals(runs, borrowers, panel), runs
        ),
    )
    probabilities = run_stage(
        "probabilities", lambda: predict_cell_probabilities(scores)
    )

    workspace.export(probabilities, f"cell_risk_{month:%Y_%m}")
    history = workspace.publish_months(probabilities, "cell_risk_history", [month])
    current = get_latest_snapshot(
        get_distinct_cells(cases), history, FALLBACK_CELL_SCORES
    )
    return workspace.publish(current, "cell_risk_current")


def case_geo_score_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_month: dt.date = dt.date(2019, 1, 1),
    last_month: dt.date = dt.date(2020, 1, 1),
    run_date: dt.date = RUN_DATE,
    months_per_pass: int = 13,
) -> DataFrame:
    """Backfill point-in-time location scores for past applications, as of their decision month.

    Each month trains only on its own earlier period. Months in the same batch share scans and
    are published together. A restart skips the months that were written with the same `run_date`
    and `score_config`.
    """
    workspace = Workspace(spark, out_dir)
    table_name = "case_geo_scores"
    months = month_range(first_month, last_month)
    if not months:
        raise ValueError("The last month lies before the first")
    settings = repr([run_date, load_configured_runs(spark, data_dir, [SCORED_MONTH])])
    fingerprint = hashlib.sha256(settings.encode()).hexdigest()
    stored_fingerprints = workspace.table(table_name).marks()
    if pending_months := [
        month for month in months if stored_fingerprints.get(str(month)) != fingerprint
    ]:
        borrowers = filter_geocoded_borrowers(read_cases(spark, data_dir))
        panel = build_delinquency_panel(spark, data_dir, run_date)
        for start in range(0, len(pending_months), months_per_pass):
            batch = pending_months[start : start + months_per_pass]
            runs = load_configured_runs(spark, data_dir, batch)
            workspace.publish_months(
                compute_case_scores(runs, borrowers, panel),
                table_name,
                batch,
                fingerprint,
            )
    return workspace.table(table_name).read(map(str, months))


def case_combined_score_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_month: dt.date = dt.date(2019, 3, 1),
    last_month: dt.date = dt.date(2019, 9, 1),
    second_batch_from: dt.date = dt.date(2019, 6, 1),
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Export each application's location score, alone and blended with the existing risk score.

    `scaled_score` is the existing score on the blend's scale, for comparison. The CSV export
    is partitioned by batch, and the result is read back from it. The `case_scores` table stores
    these scores together with their inputs, for monitoring.
    """
    workspace = Workspace(spark, out_dir)
    runs = load_configured_runs(spark, data_dir, month_range(first_month, last_month))
    borrowers = filter_geocoded_borrowers(read_cases(spark, data_dir))
    panel = build_delinquency_panel(spark, data_dir, run_date)
    batch = F.when(F.col("decision_date") < second_batch_from, 1).otherwise(2)
    derived_cols = {"ntc_flag": ntc_flag(), "batch": batch}
    cases = borrowers.where(is_finite("risk_score")).withColumns(derived_cols)
    scores = (
        join_cell_scores_to_cases(
            runs, borrowers, panel, cases, ["case_id", "risk_score", *derived_cols]
        )
        .withColumn("geo_score", blend_by_segment("ntc_flag", LOCATION_SCORECARDS))
        .withColumn("combined_score", blend_by_segment("ntc_flag", COMBINED_SCORECARDS))
        .withColumn("scaled_score", blend_by_segment("ntc_flag", SCALING_SCORECARDS))
    )
    export_df = workspace.save(scores, CASE_SCORES).select(
        "case_id", "ntc_flag", "geo_score", "combined_score", "scaled_score", "batch"
    )
    export_dir = workspace.export(export_df, "combined_scores", by=["batch"])
    return read_csv(spark, export_dir, export_df.schema, multiline=False)


def _get_run_date(month: dt.date) -> dt.date:
    return month.replace(day=RUN_DATE.day)


def _filter_to_run_months(cases: DataFrame, runs: Sequence[Run]) -> DataFrame:
    months = [Period.month(run.month) for run in runs]
    return explode_periods(cases, "decision_date", months).drop("decision_date")


def _select_sample_locations(sample: DataFrame) -> DataFrame:
    return sample.where(F.col("grid_id").isNotNull()).select(
        "run", "grid_id", "lat", "lon"
    )


def _with_cell_score(
    homes: DataFrame, neighbour_totals: DataFrame, runs: Sequence[Run]
) -> DataFrame:
    """Add the mean score of the sampled points in each home's cell, or the fallback if missing."""
    cell_scores = neighbour_totals.groupBy("run", "grid_id").agg(
        pooled_neighbour_mean().alias("cell_score")
    )
    joined = LookupTable(cell_scores, ["run", "grid_id"]).join_to(homes, "left")
    return with_run_settings(joined, runs).withColumns(
        {
            "cell_score": F.coalesce("cell_score", "fallback_score"),
            "used_fallback": F.col("cell_score").isNull(),
        }
    )


def _pivot_scores(scores: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Pivot to one column per location scorecard input, dropping keys with missing inputs."""
    pivoted = (
        scores.groupBy(*keys)
        .pivot("score_name", SCORECARD_INPUTS)
        .agg(F.first(value_col))
    )
    return pivoted.dropna(subset=SCORECARD_INPUTS)
