"""Clean the loan terms of bureau accounts and estimate each term from the others.

Lenders often omit the instalment (emi), the annual rate or the tenure in months. The
annuity formula relates them to the principal, the balance and the number of instalments paid.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.dates import (
    DAY_MONTH_SHORT_YEAR,
    rounded_months_between,
    parse_date,
)
from creditloom.functions.numbers import clamp, finite_or_null, safe_divide
from creditloom.operators.cleaning import drop_invalid
from creditloom.operators.lookup import LookupTable
from creditloom.operators.quantiles import quantiles_from_counts, value_counts
from creditloom.operators.relational import pivot_to_wide
from creditloom.sources.scratch import checkpoint

ACCOUNT_KEY = ("case_id", "account_id")
TERMS = ("emi", "rate", "tenure")
PERCENTILES = {"p1": 0.01, "median": 0.5, "p95": 0.95}
ESTIMATES = (
    "emi_from_balance",
    "emi_annuity",
    "rate_from_balance",
    "rate_flat",
    "tenure_from_estimate",
    "tenure_from_emi",
    "tenure_from_rate",
)
MAX_EMI_TO_PRINCIPAL = 1.5
# Converts an annual percentage to a monthly decimal rate.
ANNUAL_PERCENT_TO_MONTHLY_DIVISOR = 1200


def unpivot_reported_terms(accounts: DataFrame) -> DataFrame:
    """Unpivot distinct accounts with a loan type and all terms into `measure`/`value` rows."""
    valid_accounts = drop_invalid(accounts, ["loan_type", *TERMS]).select(
        *ACCOUNT_KEY, "loan_type", *TERMS
    )
    normalized = valid_accounts.distinct().withColumn("rate", _rate_in_percent())
    return normalized.unpivot("loan_type", list(TERMS), "measure", "value")


def compute_loan_type_percentiles(accounts: DataFrame) -> DataFrame:
    """Compute the mean and exact percentiles of each term per loan type."""
    group_cols = ["loan_type", "measure"]
    counts = checkpoint(
        value_counts(unpivot_reported_terms(accounts), "value", group_cols)
    )
    means = counts.groupBy(*group_cols).agg(
        F.sum("rows").alias("accounts"),
        (F.sum(F.col("value") * F.col("rows")) / F.sum("rows")).alias("mean"),
    )
    return means.join(
        quantiles_from_counts(counts, "value", PERCENTILES, group_cols), group_cols
    )


def clean_accounts(accounts: DataFrame) -> DataFrame:
    """Return distinct valid accounts, reconciling tenure and paid count with their dates."""

    def parse_account_date(col_name: str) -> Column:
        return parse_date(col_name, DAY_MONTH_SHORT_YEAR)

    has_plausible_emi = F.col("emi") <= MAX_EMI_TO_PRINCIPAL * F.col("principal")
    valid_accounts = drop_invalid(accounts, ["principal", *TERMS]).where(
        has_plausible_emi
    )
    with_durations = valid_accounts.withColumns(
        {
            "is_open": parse_account_date("closed_on").isNull(),
            "history_months": rounded_months_between(
                parse_account_date("history_start"), parse_account_date("history_end")
            ),
            "lifetime_months": rounded_months_between(
                parse_account_date("opened_on"), parse_account_date("closed_on")
            ),
        }
    )
    lifetime_months = F.when(F.col("is_open"), 0).otherwise(F.col("lifetime_months"))
    tenure = F.greatest("tenure", "history_months", lifetime_months)
    is_paid_off = ~F.col("is_open") | (F.col("balance") == 0)
    paid_count = F.when(is_paid_off, tenure).otherwise(
        F.greatest("paid_count", "history_months")
    )
    return with_durations.select(
        *ACCOUNT_KEY,
        "loan_type",
        "is_open",
        "principal",
        finite_or_null("balance").alias("balance"),
        "emi",
        _rate_in_percent().alias("rate"),
        tenure.alias("tenure"),
        paid_count.alias("paid_count"),
    ).distinct()


def estimate_terms(accounts: DataFrame) -> DataFrame:
    """Return the cleaned accounts that have a loan type, with the seven `ESTIMATES` columns.

    Estimates derived from an open account's balance are unstable, so they are clamped between
    the 1st and 95th percentiles of the loan type, and default to the 95th when null.
    """
    measure_conditions = {term: F.col("measure") == term for term in TERMS}
    bounds = pivot_to_wide(
        compute_loan_type_percentiles(accounts),
        ["loan_type"],
        measure_conditions,
        ["p1", "p95"],
    )
    cleaned = clean_accounts(accounts)
    principal, balance, emi, paid_count, tenure = map(
        F.col, ("principal", "balance", "emi", "paid_count", "tenure")
    )
    monthly_rate = F.col("rate") / ANNUAL_PERCENT_TO_MONTHLY_DIVISOR

    def clamp_estimate(estimate: Column, term: str) -> Column:
        clamped = clamp(estimate, f"p1_{term}", f"p95_{term}")
        return F.when(F.col("is_open"), clamped).otherwise(estimate)

    def months_to_repay(instalment: Column, periodic_rate: Column) -> Column:
        growth_factor = F.try_divide(instalment, instalment - principal * periodic_rate)
        return safe_divide(F.log(growth_factor), F.log(1 + periodic_rate))

    growth_to_date = F.pow(1 + monthly_rate, paid_count)
    growth_to_maturity = F.pow(1 + monthly_rate, tenure)
    direct_estimates = {
        "emi_from_balance": clamp_estimate(
            safe_divide(
                (principal * growth_to_date - balance) * monthly_rate,
                growth_to_date - 1,
            ),
            "emi",
        ),
        "emi_annuity": safe_divide(
            principal * monthly_rate * growth_to_maturity, growth_to_maturity - 1
        ),
        "rate_from_balance": clamp_estimate(
            safe_divide(
                ANNUAL_PERCENT_TO_MONTHLY_DIVISOR
                * (balance + emi * paid_count - principal),
                principal * paid_count,
            ),
            "rate",
        ),
        "rate_flat": safe_divide(
            ANNUAL_PERCENT_TO_MONTHLY_DIVISOR * (emi * tenure - principal),
            principal * tenure,
        ),
        "tenure_from_emi": months_to_repay(emi, monthly_rate),
    }
    derived_estimates = {
        "tenure_from_estimate": months_to_repay(
            F.col("emi_from_balance"), monthly_rate
        ),
        "tenure_from_rate": months_to_repay(
            emi, F.col("rate_from_balance") / ANNUAL_PERCENT_TO_MONTHLY_DIVISOR
        ),
    }
    return (
        LookupTable(bounds, ["loan_type"])
        .join_to(cleaned)
        .withColumns(direct_estimates)
        .withColumns(
            {
                name: clamp_estimate(months, "tenure")
                for name, months in derived_estimates.items()
            }
        )
        .select(*cleaned.columns, *ESTIMATES)
    )


def _rate_in_percent() -> Column:
    """Normalize the rate to a percentage, since some lenders report it in basis points."""
    rate = F.col("rate")
    return F.when(rate > 100, rate / 100).otherwise(rate)
