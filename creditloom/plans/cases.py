"""Population filters for loan applications (cases), shared across jobs."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.numbers import is_finite
from creditloom.sources.tables import read_table

# 30 days past due within the first four payments: the definition of default in most models.
DEFAULT_LABEL = "fstqpd30"
NTC_SCORE_THRESHOLD = 300
OUT_OF_TIME_START = dt.date(2019, 8, 1)
RECENT_PERIOD_START = dt.date(2020, 1, 1)
SEED = 1


def read_cases(
    spark: SparkSession, data_dir: str, cutoff_date: dt.date | None = None
) -> DataFrame:
    """Read all applications, or only those decided before `cutoff_date` if given."""
    cases = read_table(spark, data_dir, "loan_cases")
    return cases.where(F.col("decision_date") < cutoff_date) if cutoff_date else cases


def is_approved() -> Column:
    return F.lower("decision") == "approved"


def is_located() -> Column:
    return is_finite("lat") & is_finite("lon")


def is_geocoded() -> Column:
    return (F.col("geo_result") == "FOUND") & is_located()


def ntc_flag() -> Column:
    """Return 'NTC' for new-to-credit applicants, else 'Others' (including null bureau scores)."""
    return F.when(F.col("bureau_score") < NTC_SCORE_THRESHOLD, "NTC").otherwise(
        "Others"
    )


def filter_geocoded_borrowers(cases: DataFrame) -> DataFrame:
    """Return approved, geocoded cases, the base population for all location scores."""
    return cases.where(is_approved() & is_geocoded())


def filter_labelled(cases: DataFrame, target_col: str = DEFAULT_LABEL) -> DataFrame:
    """Return cases with a known good (0) or bad (1) outcome, copied to `label`."""
    return cases.where(F.col(target_col).isin(0, 1)).withColumn(
        "label", F.col(target_col)
    )


def filter_matured(cases: DataFrame) -> DataFrame:
    """Return labelled cases whose default label is final."""
    return filter_labelled(cases.where(F.col("mature_120") == 1))


def filter_matured_with_score(cases: DataFrame) -> DataFrame:
    """Return matured cases that have a finite existing risk score."""
    return filter_matured(cases).where(is_finite("risk_score"))
