"""Streaming population stability index (PSI) of the risk score over incoming applications."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.dates import truncate_to_month
from creditloom.operators.stability import (
    Baseline,
    EqualBins,
    count_by_bin,
    compute_psi_from_counts,
)
from creditloom.plans.cases import read_cases
from creditloom.sources.tables import create_local_table
from creditloom.sources.workspace import Workspace
from creditloom.streaming.batches import (
    FILES_PER_BATCH,
    View,
    maintain_views,
    read_landing_stream,
)


def track_score_drift(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    out_dir: str | None = None,
    *,
    baseline_year: int = 2018,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Compute the risk score PSI against a baseline year for each subsequent month.

    The baseline bins are computed from `data_dir` once and persisted, so they stay the same
    across restarts. The streaming state holds one count per month and bin.
    """
    workspace = Workspace(spark, out_dir)
    year_start = dt.date(baseline_year, 1, 1)
    year_end = dt.date(baseline_year, 12, 31)

    def compute_baseline_bins() -> DataFrame:
        in_baseline_year = F.col("decision_date").between(year_start, year_end)
        histogram = Baseline.of(
            read_cases(spark, data_dir).where(in_baseline_year), "risk_score"
        )
        row = (histogram.bins.low, histogram.bins.high, histogram.cases)
        return create_local_table(
            spark, [row], "low double, high double, cases array<bigint>"
        )

    low, high, case_counts = workspace.stage(
        "baseline_bins", compute_baseline_bins, str(baseline_year)
    ).first()
    baseline = Baseline(EqualBins(low, high, len(case_counts)), case_counts)

    def compute_monthly_psi(counts_df: DataFrame) -> DataFrame:
        psi_df = compute_psi_from_counts(counts_df, baseline, ["month"])
        return psi_df.where(F.col("bin") == 1).select(
            "month", "cases", "out_of_range", "psi"
        )

    cases_df = read_landing_stream(spark, landing_dir, "loan_cases", files_per_batch)
    post_baseline_df = cases_df.where(F.col("decision_date") > year_end)
    monthly_df = post_baseline_df.withColumn(
        "month", truncate_to_month("decision_date")
    )
    counts_df = count_by_bin(monthly_df, "risk_score", baseline.bins, ["month"])
    if not any(baseline.cases):
        return spark.createDataFrame([], compute_monthly_psi(counts_df).schema)
    views = [View("score_drift", compute_monthly_psi, ["month"])]
    return maintain_views(counts_df, workspace, views, "complete", poll_seconds)[0]
