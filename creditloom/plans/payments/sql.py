"""The payment features in SQL."""

from itertools import product

from creditloom.plans.sql import finite, ratio

_METRIC_COMBINATIONS = list(
    product(("total", "web", "night", "weekend"), ("amt", "cnt"), ("sale", "refund"))
)


def _null_if_invalid(column: str) -> str:
    return finite(f"nullif({column}, -9999)")


def _clean_columns(*columns: str) -> str:
    return ", ".join(f"{_null_if_invalid(name)} AS {name}" for name in columns)


def _tenure_column(event: str) -> str:
    date = f"try_strptime(nullif(upper({event}_date), '01-JAN-01'), '%d-%b-%y')::DATE"
    return f"(decision_date - {date})::INT AS {event}_tenure"


PREPARED_PROFILES = f"""
SELECT case_id, decision_date, fstpd30,
       {_clean_columns("risk_score", "affluence", "engagement", "digital_risk", "active_months_365")},
       {_tenure_column("first_sale")}, {_tenure_column("last_sale")}, {_tenure_column("last_refund")},
       {_clean_columns(*["_".join([*metric, days]) for metric in _METRIC_COMBINATIONS for days in ("90", "180", "365")])}
FROM payment_profiles JOIN loan_cases USING (case_id) WHERE mature_90 = 1
"""


def _channel_shares_query(channel: str, unit: str, flow: str) -> str:
    def metric_expr(days: int) -> str:
        return _null_if_invalid(f"{channel}_{unit}_{flow}_{days}")

    def share_expr(days: int) -> str:
        return ratio(metric_expr(days), _null_if_invalid(f"total_{unit}_{flow}_{days}"))

    def refund_rate_expr(days: int) -> str:
        rate = ratio(metric_expr(days), _null_if_invalid(f"total_{unit}_sale_{days}"))
        return f"if(channel = 'total' AND flow = 'refund', {rate}, NULL) AS refund_rate_{days}"

    return f"""
    SELECT case_id, '{channel}' AS channel, '{unit}' AS unit, '{flow}' AS flow,
           if(channel = 'total', NULL, {share_expr(90)}) AS share_90,
           if(channel = 'total', NULL, {share_expr(180)}) AS share_180,
           if(channel = 'total', NULL, {share_expr(365)}) AS share_365,
           {ratio(metric_expr(90), metric_expr(365))} AS ratio_90_to_365,
           {ratio(metric_expr(180), metric_expr(365))} AS ratio_180_to_365,
           share_90 / nullif(share_365, 0) AS share_90_to_365,
           share_180 / nullif(share_365, 0) AS share_180_to_365,
           {refund_rate_expr(90)}, {refund_rate_expr(180)}, {refund_rate_expr(365)}
    FROM payment_profiles
    """


CHANNEL_SHARES = " UNION ALL ".join(
    _channel_shares_query(*metric) for metric in _METRIC_COMBINATIONS
)


def _band_index(column: str, edges: list[int]) -> str:
    value = f"coalesce({_null_if_invalid(column)}, 0)"
    return (
        f"if({value} >= 0, len([edge FOR edge IN {edges} IF edge < {value}]) + 1, NULL)"
    )


BANDS_AND_INTERACTIONS = f"""
SELECT case_id, ['0', '1-3', '4-6', '7-9', '>9'][m] AS months_band,
       ['0', '1-1000', '1001-5000', '5001-10000', '>10000'][a] AS amount_band,
       ['0', '1-3', '4-6', '7-10', '>10'][c] AS count_band,
       [0, 2, 5, 8, 11][m]::DOUBLE AS months_value,
       [0, 500, 3000, 7500, 35000][a]::DOUBLE AS amount_value,
       [0, 2, 5, 8.5, 20][c]::DOUBLE AS count_value,
       amount_value / nullif(count_value, 0) AS avg_ticket,
       amount_value / nullif(months_value, 0) AS monthly_amount,
       count_value / nullif(months_value, 0) AS monthly_count,
       af / nullif(en, 0) AS af_div_en, af / nullif(dr, 0) AS af_div_dr,
       en / nullif(af, 0) AS en_div_af, en / nullif(dr, 0) AS en_div_dr,
       dr / nullif(af, 0) AS dr_div_af, dr / nullif(en, 0) AS dr_div_en,
       af * en AS af_mul_en, en * dr AS en_mul_dr, dr * af AS dr_mul_af
FROM (
    SELECT case_id, {_null_if_invalid("affluence")} AS af, {_null_if_invalid("engagement")} AS en,
           {_null_if_invalid("digital_risk")} AS dr, {_band_index("active_months_365", [0, 3, 6, 9])} AS m,
           {_band_index("total_amt_sale_365", [0, 1000, 5000, 10000])} AS a,
           {_band_index("total_cnt_sale_365", [0, 3, 6, 10])} AS c
    FROM payment_profiles
)
"""
