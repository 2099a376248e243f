"""Early delinquency indicators derived from a loan's month-end days past due (DPD)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A DPD increase above this between consecutive balances indicates a month without payment.
UNPAID_MONTH_DAYS = 27


def build_delinquency_flags(dpd: Column, previous_dpd: Column) -> dict[str, Column]:
    """Build `newly_late` and `no_payment` from consecutive DPD values; 0 if either is null."""
    return {
        "newly_late": F.when((dpd > 0) & (previous_dpd <= 0), 1).otherwise(0),
        "no_payment": F.when(
            dpd.cast("long") - previous_dpd > UNPAID_MONTH_DAYS, 1
        ).otherwise(0),
    }


def flag_balances(balances_df: DataFrame) -> DataFrame:
    """Return delinquency flags per case and balance date, relative to the previous balance.

    Rows are deduplicated first, leaving at most one row per case and calendar day.
    """
    previous_dpd = F.lag("dpd").over(
        Window.partitionBy("case_id").orderBy("balance_date")
    )
    deduplicated_df = balances_df.select("case_id", "balance_date", "dpd").distinct()
    flags = build_delinquency_flags(F.col("dpd"), F.col("previous_dpd"))
    return deduplicated_df.withColumn("previous_dpd", previous_dpd).withColumns(flags)
