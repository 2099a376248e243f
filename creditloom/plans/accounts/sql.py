"""SQL implementations of the bureau account jobs."""

from creditloom.plans.geo.sql import CASE_INCOMES
from creditloom.plans.sql import (
    MATURED,
    NTC_FLAG,
    decile_edges,
    finite,
    gini,
    information_value_query,
    ratio,
)

_ACCOUNTS = "SELECT DISTINCT * FROM bureau_accounts"
_RATE = "if(rate > 100, rate / 100, rate)"
_AMOUNTS = (
    "principal",
    "balance",
    "overdue",
    "emi",
    "rate",
    "credit_limit",
    "cash_limit",
)

FILL_RATES = f"""
SELECT segment, column_name, count(*) AS accounts, count(x) AS filled,
       filled / accounts AS fill_rate
FROM (
    SELECT COLUMNS(* EXCLUDE (case_id, account_id, loan_type, lender))::TEXT, unnest([
        'all',
        if(closed_on IS NULL, 'open', 'closed'),
        if(loan_type IN (5, 6, 7, 10, 13), 'type_' || loan_type, 'type_other'),
        if(lender = 'OWN', 'lender_own', 'lender_other'),
        CASE WHEN balance > principal THEN 'balance_above'
             WHEN balance <= principal THEN 'balance_within' END
    ]) AS segment
    FROM (
        SELECT * REPLACE ({", ".join(f"{finite(name)} AS {name}" for name in _AMOUNTS)})
        FROM ({_ACCOUNTS})
    )
) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE segment)))
WHERE segment IS NOT NULL GROUP BY segment, column_name
"""

VALUE_FREQUENCIES = f"""
SELECT column_name,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, level)::INT AS place,
       level, count(*) AS accounts, count(*) / (SELECT count(*) FROM ({_ACCOUNTS})) AS share
FROM (SELECT loan_type::TEXT AS loan_type, lender, pay_frequency FROM ({_ACCOUNTS}))
UNPIVOT (level FOR column_name IN (loan_type, lender, pay_frequency))
GROUP BY column_name, level QUALIFY place <= 10
"""

REPORTED_TERMS = f"""
FROM (
    SELECT loan_type, emi, {_RATE} AS rate, tenure::DOUBLE AS tenure FROM ({_ACCOUNTS})
    WHERE loan_type IS NOT NULL AND tenure IS NOT NULL AND isfinite(emi) AND isfinite(rate)
) UNPIVOT (x FOR measure IN (emi, rate, tenure))
"""

TYPE_PERCENTILES = f"""
SELECT loan_type, measure, count(*) AS accounts, avg(x) AS mean, quantile_cont(x, 0.01) AS p1,
       median(x) AS median, quantile_cont(x, 0.95) AS p95
FROM ({REPORTED_TERMS}) GROUP BY ALL
"""


def _parse_date(column: str) -> str:
    return f"try_strptime({column}, '%d-%m-%y')::DATE"


def _months_between(start_col: str, end_col: str) -> str:
    return f"round(abs({_parse_date(start_col)} - {_parse_date(end_col)}) / 30.5)::INT"


REPAIRED_ACCOUNTS = f"""
SELECT case_id, account_id, loan_type, is_open, principal, {finite("balance")} AS balance, emi,
       {_RATE} AS rate, term AS tenure,
       if(NOT is_open OR balance = 0, term, greatest(paid_count, history)) AS paid_count
FROM (
    SELECT *, {_parse_date("closed_on")} IS NULL AS is_open,
           {_months_between("history_start", "history_end")} AS history,
           greatest(tenure, history, if(is_open, 0, {_months_between("opened_on", "closed_on")})) AS term
    FROM ({_ACCOUNTS})
    WHERE tenure IS NOT NULL AND isfinite(emi) AND isfinite(rate) AND isfinite(principal)
      AND emi <= 1.5 * principal
)
"""


def _clamp_estimate(estimate: str, measure: str) -> str:
    return f"if(is_open, greatest(least({estimate}, {measure}s.p95), {measure}s.p1), {estimate})"


def _months_to_repay(instalment: str, monthly_rate: str) -> str:
    growth_factor = (
        f"{instalment} / nullif({instalment} - principal * ({monthly_rate}), 0)"
    )
    return ratio(
        f"ln(if({growth_factor} > 0, {growth_factor}, NULL))",
        f"ln(nullif(greatest(1 + {monthly_rate}, 0), 0))",
    )


_EMI_FROM_BALANCE = ratio(
    "(principal * pow(1 + r, n) - balance) * r", "pow(1 + r, n) - 1"
)
_IMPLIED_RATE = ratio("1200 * (balance + emi * n - principal)", "principal * n")

TERM_ESTIMATES = f"""
WITH ranges AS ({TYPE_PERCENTILES}), direct AS (
    SELECT *, {_clamp_estimate(_EMI_FROM_BALANCE, "emi")} AS emi_from_balance,
           {_clamp_estimate(_IMPLIED_RATE, "rate")} AS rate_from_balance
    FROM (SELECT *, rate / 1200 AS r, paid_count AS n FROM ({REPAIRED_ACCOUNTS}))
    JOIN (FROM ranges WHERE measure = 'emi') emis USING (loan_type)
    JOIN (FROM ranges WHERE measure = 'rate') rates USING (loan_type)
)
SELECT case_id, account_id, emi_from_balance,
       {ratio("principal * r * pow(1 + r, tenure)", "pow(1 + r, tenure) - 1")} AS emi_annuity,
       rate_from_balance,
       {ratio("1200 * (emi * tenure - principal)", "principal * tenure")} AS rate_flat,
       {_clamp_estimate(_months_to_repay("emi_from_balance", "r"), "tenure")} AS tenure_from_estimate,
       {_months_to_repay("emi", "r")} AS tenure_from_emi,
       {_clamp_estimate(_months_to_repay("emi", "rate_from_balance / 1200"), "tenure")} AS tenure_from_rate
FROM direct JOIN (FROM ranges WHERE measure = 'tenure') tenures USING (loan_type)
"""

_ESTIMATES = (
    "emi_from_balance emi_annuity rate_from_balance rate_flat "
    "tenure_from_estimate tenure_from_emi tenure_from_rate"
).split()


def _error_metrics_query(estimate: str) -> str:
    actual = estimate.split("_")[0]
    return f"""
    SELECT '{estimate}' AS estimate, count(*) AS accounts, avg({actual}) AS mean_actual,
           avg({estimate}) AS mean_estimate, sqrt(avg(({estimate} - {actual}) ** 2)) AS rmse,
           avg(abs({estimate} - {actual})) AS mae
    FROM credible WHERE {estimate} IS NOT NULL
    """


ESTIMATE_ERRORS = f"""
WITH credible AS MATERIALIZED (
    FROM ({TERM_ESTIMATES}) JOIN ({REPAIRED_ACCOUNTS}) USING (case_id, account_id)
    WHERE emi * tenure < 3 * principal
)
{" UNION ALL ".join(map(_error_metrics_query, _ESTIMATES))}
"""

_DTI_RATIOS = [
    f"{ratio(f'{debt} + emi + 1500', income)} AS {prefix}_{suffix}"
    for prefix, debt in (("dti", "debt"), ("est_dti", "est_debt"))
    for suffix, income in (
        ("reported", "income"),
        ("predicted", "pred_income"),
        ("min", "min_income"),
    )
]

AFFORDABILITY_RATIOS = f"""
SELECT case_id, least(income, pred_income) AS min_income, (income + pred_income) / 2 AS mean_income,
       {ratio("pred_income", "income")} AS income_ratio, est_debt, {", ".join(_DTI_RATIOS)}
FROM ({CASE_INCOMES}) JOIN (SELECT case_id, debt, emi FROM loan_cases) USING (case_id)
LEFT JOIN (
    SELECT case_id, sum(emi_from_balance) AS est_debt
    FROM ({TERM_ESTIMATES}) JOIN ({REPAIRED_ACCOUNTS}) USING (case_id, account_id)
    WHERE is_open GROUP BY case_id
) USING (case_id)
WHERE min_income <> 0
"""

AFFORDABILITY_POWER = f"""
WITH long AS MATERIALIZED (
    FROM (
        SELECT label, COLUMNS('^est_'), unnest([
            'all',
            strftime(decision_date, '%Y-%m'),
            if(product IN ('CD', 'CL', 'ACL'), product || ':' || {NTC_FLAG}, NULL)
        ]) AS segment
        FROM ({AFFORDABILITY_RATIOS}) JOIN ({MATURED}) USING (case_id)
    ) UNPIVOT (score FOR feature IN (COLUMNS('^est_'))) WHERE segment IS NOT NULL
), cuts AS (
    SELECT feature, segment AS source, {decile_edges("score")} AS edges FROM long GROUP BY 1, 2
), binned AS (
    SELECT feature, segment, label, len([edge FOR edge IN edges IF edge < score]) AS bin
    FROM long JOIN cuts USING (feature) WHERE source = if(segment LIKE '%:%', segment, 'all')
)
SELECT feature, segment, cases, iv, gini
FROM ({gini("FROM long", "feature, segment")})
JOIN ({information_value_query("FROM binned", "feature, segment")}) USING (feature, segment)
"""
