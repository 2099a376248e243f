"""Jobs that process applicants' credit bureau accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.dates import format_month
from creditloom.functions.numbers import finite_or_null, safe_divide
from creditloom.operators.errors import regression_metrics
from creditloom.operators.information import compute_predictive_power
from creditloom.operators.profiling import compute_fill_rates, compute_frequencies
from creditloom.operators.relational import explode_segments
from creditloom.plans.accounts import terms
from creditloom.plans.cases import DEFAULT_LABEL, filter_matured, ntc_flag
from creditloom.plans.geo.income import predict_incomes
from creditloom.sources.tables import read_table
from creditloom.sources.workspace import Workspace

# Personal, consumer, gold, card and two-wheeler loans.
MAIN_LOAN_TYPES = (5, 6, 7, 10, 13)
OWN_LENDER = "OWN"
# The relative rank error of `percentile_approx` is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
LIVING_ALLOWANCE = 1500
INCOMES = {"reported": "income", "predicted": "pred_income", "min": "min_income"}
DEBTS = {"dti": "debt", "est_dti": "est_debt"}
SEGMENT_PRODUCTS = ("CD", "CL", "ACL")


def account_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fill rates of account fields by status, loan type, lender and balance."""
    accounts = _read_accounts(spark, data_dir).distinct()
    loan_type = F.col("loan_type")
    exceeds_principal = finite_or_null("balance") > finite_or_null("principal")
    segments = [
        F.lit("all"),
        F.when(F.col("closed_on").isNull(), "open").otherwise("closed"),
        F.when(
            loan_type.isin(*MAIN_LOAN_TYPES), F.concat(F.lit("type_"), loan_type)
        ).otherwise("type_other"),
        F.when(F.col("lender") == OWN_LENDER, "lender_own").otherwise("lender_other"),
        F.when(exceeds_principal, "balance_above").when(
            ~exceeds_principal, "balance_within"
        ),
    ]
    columns = accounts.drop(*terms.ACCOUNT_KEY, "loan_type", "lender").columns
    fill_rates = compute_fill_rates(
        explode_segments(accounts, segments), columns, ["segment"]
    )
    return fill_rates.withColumnRenamed("rows", "accounts")


def account_value_frequencies(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """List the most common loan types, lenders and payment frequencies with their shares."""
    columns = ["loan_type", "lender", "pay_frequency"]
    accounts = (
        _read_accounts(spark, data_dir).select(*terms.ACCOUNT_KEY, *columns).distinct()
    )
    return compute_frequencies(accounts, columns, top).withColumnRenamed(
        "rows", "accounts"
    )


def account_type_percentiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute instalment, rate and tenure percentiles, giving each loan type's plausible range."""
    percentiles = terms.compute_loan_type_percentiles(_read_accounts(spark, data_dir))
    return Workspace(spark, out_dir).deliver(percentiles, "account_type_percentiles")


def approx_account_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate `account_type_percentiles` without sorting, with at most 0.05% rank error."""
    percentiles = F.percentile_approx(
        "value", list(terms.PERCENTILES.values()), QUANTILE_ACCURACY
    )
    return (
        terms.unpivot_reported_terms(_read_accounts(spark, data_dir))
        .groupBy("loan_type", "measure")
        .agg(
            F.count("*").alias("accounts"),
            *[percentiles[i].alias(name) for i, name in enumerate(terms.PERCENTILES)],
        )
    )


def account_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the rate, tenure and paid count of complete accounts, dropping instalment outliers."""
    return terms.clean_accounts(_read_accounts(spark, data_dir))


def account_term_estimates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate each account's instalment, rate and tenure from its other terms.

    The export includes both the estimates and the lender-reported values.
    """
    estimates = terms.estimate_terms(_read_accounts(spark, data_dir))
    saved_df = Workspace(spark, out_dir).deliver(estimates, "account_estimates")
    return saved_df.select(*terms.ACCOUNT_KEY, *terms.ESTIMATES)


def account_estimate_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate estimates against reported terms, where total repayments are below 3x principal."""
    estimates = terms.estimate_terms(_read_accounts(spark, data_dir))
    valid_df = estimates.where(F.col("emi") * F.col("tenure") < 3 * F.col("principal"))
    metric_structs = [
        F.struct(
            F.lit(name).alias("estimate"), *regression_metrics(name.split("_")[0], name)
        )
        for name in terms.ESTIMATES
    ]
    metrics = valid_df.agg(F.array(*metric_structs).alias("verdicts")).select(
        F.inline("verdicts")
    )
    return metrics.withColumnRenamed("cases", "accounts").drop("r2")


def affordability_ratios(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each borrower's debt-to-income (DTI) ratios from reported and estimated values.

    Monthly obligations include existing instalments, this loan's, and a fixed living allowance.
    """
    ratios = _build_affordability_features(spark, data_dir).select(
        "case_id",
        "min_income",
        "mean_income",
        "income_ratio",
        "est_debt",
        *[
            f"{debt_name}_{income_name}"
            for debt_name in DEBTS
            for income_name in INCOMES
        ],
    )
    return Workspace(spark, out_dir).save(ratios, "affordability_ratios")


def affordability_feature_power(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Measure how well estimated debt predicts default: overall, per month and per segment.

    Monthly segments use the overall quantiles as bin edges, so that months are comparable.
    """
    extra_cols = ("mature_120", DEFAULT_LABEL, "product", "bureau_score")
    cohort = filter_matured(_build_affordability_features(spark, data_dir, extra_cols))
    product_segment = F.when(
        F.col("product").isin(*SEGMENT_PRODUCTS),
        F.concat_ws(":", "product", ntc_flag()),
    )
    segmented = explode_segments(
        cohort, [F.lit("all"), format_month("month"), product_segment]
    )
    binning_segment = F.when(
        F.col("segment").contains(":"), F.col("segment")
    ).otherwise("all")
    feature_cols = ["est_debt", *[f"est_dti_{income_name}" for income_name in INCOMES]]
    predictive_power = compute_predictive_power(
        segmented, feature_cols, "label", "segment", binning_segment
    )
    saved_df = Workspace(spark, out_dir).deliver_ranking(
        predictive_power, "affordability_feature_power", "gini"
    )
    return saved_df.drop("bins", "woe_gini")


def _read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bureau_accounts")


def _build_affordability_features(
    spark: SparkSession, data_dir: str, extra_cols: tuple[str, ...] = ()
) -> DataFrame:
    open_accounts = terms.estimate_terms(_read_accounts(spark, data_dir)).where(
        "is_open"
    )
    debts = open_accounts.groupBy("case_id").agg(
        F.sum("emi_from_balance").alias("est_debt")
    )
    dti_ratios = {
        f"{debt_name}_{income_name}": safe_divide(
            finite_or_null(debt_col) + finite_or_null("emi") + LIVING_ALLOWANCE,
            income_col,
        )
        for debt_name, debt_col in DEBTS.items()
        for income_name, income_col in INCOMES.items()
    }
    return (
        predict_incomes(spark, data_dir, keep=("debt", "emi", *extra_cols))
        .withColumn("min_income", F.least("income", "pred_income"))
        .where(F.col("min_income") != 0)
        .join(debts, "case_id", "left")
        .withColumns(
            {
                "mean_income": (F.col("income") + F.col("pred_income")) / 2,
                "income_ratio": safe_divide("pred_income", "income"),
                **dti_ratios,
            }
        )
    )
