"""Input extracts for location scores: recent borrowers, the delinquency panel and grid cells."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.numbers import finite_or_null, sum_or_zero
from creditloom.operators.delinquency import flag_balances
from creditloom.plans.cases import (
    DEFAULT_LABEL,
    filter_geocoded_borrowers,
    is_geocoded,
    ntc_flag,
    read_cases,
)
from creditloom.sources.tables import read_table
from creditloom.sources.workspace import Workspace

RUN_DATE = dt.date(2020, 3, 15)
SCORED_MONTH = RUN_DATE.replace(day=1)
CASE_LOOKBACK = dt.timedelta(days=500)
BALANCE_LOOKBACK = dt.timedelta(days=730)


def build_delinquency_panel(
    spark: SparkSession, data_dir: str, run_date: dt.date
) -> DataFrame:
    """Join two years of flagged month-end balances to borrower coordinates and grid cells."""
    balances = read_table(spark, data_dir, "balances")
    flagged_balances = flag_balances(
        balances.where(F.col("balance_date") >= run_date - BALANCE_LOOKBACK)
    )
    geocoded_cases = read_cases(spark, data_dir).where(
        is_geocoded() & F.col("grid_id").isNotNull()
    )
    return flagged_balances.join(
        geocoded_cases.select("case_id", "lat", "lon", "grid_id"), "case_id"
    )


def compute_cell_centres(borrowers: DataFrame, *aggregates) -> DataFrame:
    """Compute the centroid of borrower locations and any extra `aggregates` per grid cell."""
    grouped_by_cell = borrowers.where(F.col("grid_id").isNotNull()).groupBy("grid_id")
    return grouped_by_cell.agg(
        F.avg("lat").alias("lat"), F.avg("lon").alias("lon"), *aggregates
    )


def get_distinct_cells(cases: DataFrame) -> DataFrame:
    """Return the distinct non-null grid IDs across applications."""
    return cases.select("grid_id").dropna().distinct()


def geo_base_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Stage approved, geocoded applications decided at most 500 days before the run date."""
    borrowers = filter_geocoded_borrowers(read_cases(spark, data_dir))
    extract = borrowers.where(
        F.col("decision_date") >= run_date - CASE_LOOKBACK
    ).select(
        "case_id",
        "decision_date",
        "lat",
        "lon",
        "grid_id",
        "fpd10",
        "fpd30",
        "fstqpd30",
        finite_or_null("income").alias("income"),
        "product",
        ntc_flag().alias("ntc_flag"),
    )
    return Workspace(spark, out_dir).save(extract, "geo_base")


def delinquency_panel_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Stage delinquency and non-payment flags per loan and month end, with borrower location."""
    panel = build_delinquency_panel(spark, data_dir, run_date)
    return Workspace(spark, out_dir).save(panel, "delinquency_panel")


def cell_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each populated grid cell's centroid, case count and default rate for heat maps."""
    outcome = F.col(DEFAULT_LABEL)
    label = F.when((F.col("mature_120") == 1) & outcome.isin(0, 1), outcome)
    cells = compute_cell_centres(
        filter_geocoded_borrowers(read_cases(spark, data_dir)),
        F.count("*").alias("cases"),
        F.count(label).alias("labelled"),
        sum_or_zero(label).alias("bads"),
        F.avg(label).alias("bad_rate"),
    )
    return Workspace(spark, out_dir).deliver(cells, "cells")
