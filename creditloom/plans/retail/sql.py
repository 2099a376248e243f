"""The retail features in SQL."""

from creditloom.plans.sql import PHONE_KEY, finite, month, ratio

LINES = f"""
SELECT DISTINCT {PHONE_KEY} AS phone, bill_id, store_code, item_code,
       {finite("quantity")} AS quantity, {finite("amount")} AS amount, bill_date
FROM retail_lines
"""

LINE_HISTORY = f"""
SELECT case_id, lines.*,
       floor((epoch(decision_date) - epoch(bill_date)) / 86400)::INT AS age_days
FROM ({LINES}) lines JOIN (
    FROM (SELECT {PHONE_KEY} AS phone, case_id, decision_date FROM loan_cases)
    QUALIFY row_number() OVER (PARTITION BY phone ORDER BY decision_date DESC, case_id DESC) = 1
) USING (phone)
WHERE bill_date <= decision_date::TIMESTAMP
"""

BILLS = f"""
SELECT *, {ratio("amount", "quantity")} AS unit_price, {month("bill_date")} AS month,
       week(bill_date)::INT AS iso_week, (isodow(bill_date) - 1)::INT AS weekday,
       (isodow(bill_date) > 5)::INT AS weekend,
       least((day(bill_date) - 1) // 10 + 1, 3)::INT AS month_third
FROM (
    SELECT case_id, bill_id, store_code, coalesce(sum(amount), 0) AS amount,
           coalesce(sum(quantity), 0) AS quantity, count(DISTINCT item_code) AS items,
           max(bill_date) AS bill_date, arg_max(age_days, bill_date) AS age_days,
           (count(*) FILTER (amount = 0) > 0)::INT AS free_item
    FROM ({LINE_HISTORY}) WHERE bill_id IS NOT NULL AND store_code IS NOT NULL
    GROUP BY case_id, bill_id, store_code
)
"""

RECENCY = f"""
SELECT * FROM (
    SELECT case_id, count(DISTINCT bill_id) AS bills, count(DISTINCT bill_date::DATE) AS visit_days,
           coalesce(sum(amount), 0) AS spend, max(age_days) AS days_since_first,
           min(age_days) AS days_since_last, (max(age_days) = min(age_days))::INT AS one_day_only
    FROM ({LINE_HISTORY}) GROUP BY case_id
) LEFT JOIN (
    SELECT case_id, sum(amount) FILTER (age_days > 365) AS old_spend,
           nullif(count(DISTINCT bill_id) FILTER (age_days > 365), 0) AS old_bills,
           sum(free_item)::BIGINT AS free_item_bills
    FROM ({BILLS}) GROUP BY case_id
) USING (case_id)
"""

_WINDOWED_BILLS = f"""
FROM ({BILLS}) JOIN (VALUES (30), (60), (90), (180), (365)) windows(window_days)
ON age_days < window_days
"""

LOOKBACK_STATS = f"""
SELECT case_id, window_days, measure, if(measure = 'unit_price', NULL, sum(x)) AS total,
       if(measure = 'unit_price', {ratio("sum(amount)", "sum(quantity)")}, avg(x)) AS mean,
       median(x) AS median, min(x) AS minimum, max(x) AS maximum, stddev_samp(x) AS deviation,
       {ratio("deviation", "mean")} AS spread
FROM (
    SELECT *, unnest(['amount', 'items', 'quantity', 'unit_price']) AS measure,
           unnest([amount, items, quantity, unit_price]) AS x
    {_WINDOWED_BILLS}
)
GROUP BY case_id, window_days, measure
"""

_TIME_FILTERS = {
    "early": "month_third = 1",
    "middle": "month_third = 2",
    "late": "month_third = 3",
    "weekend": "weekend = 1",
    "weekday": "weekend = 0",
}
_SPEND_AGGREGATES = [
    f"sum(amount) FILTER ({predicate}) AS spend_{period}"
    for period, predicate in _TIME_FILTERS.items()
]
_VISIT_AGGREGATES = [
    f"nullif(count(*) FILTER ({predicate}), 0) AS visits_{period}"
    for period, predicate in _TIME_FILTERS.items()
]

VISIT_PATTERNS = f"""
SELECT case_id, window_days, count(*) AS visits, {", ".join(_SPEND_AGGREGATES + _VISIT_AGGREGATES)},
       {ratio("spend_early", "sum(amount)")} AS early_spend_share,
       {ratio("spend_weekend", "sum(amount)")} AS weekend_spend_share,
       visits_early / visits AS early_visit_share, visits_weekend / visits AS weekend_visit_share,
       count(DISTINCT month) AS active_months, count(DISTINCT store_code) AS stores,
       stores / active_months AS stores_per_month, visits / active_months AS visits_per_month
{_WINDOWED_BILLS} GROUP BY case_id, window_days
"""


def _window_statistic(statistic: str, measure: str, days: int) -> str:
    return f"max({statistic}) FILTER (measure = '{measure}' AND window_days = {days})"


def _trend_ratios(prefix: str, statistic: str, measure: str) -> str:
    return ", ".join(
        f"{ratio(_window_statistic(statistic, measure, short_days), _window_statistic(statistic, measure, long_days))} AS {prefix}_{short_days}_to_{long_days}"
        for short_days, long_days in ((90, 180), (180, 365))
    )


_TRENDS = [
    *[
        f"{ratio(_window_statistic('total', 'amount', days), 'max(spend)')} AS amount_{days}_to_total"
        for days in (90, 180, 365)
    ],
    _trend_ratios("amount", "total", "amount"),
    *[
        _trend_ratios(f"{statistic}_{measure}", statistic, measure)
        for measure in ("items", "quantity", "unit_price")
        for statistic in ("mean", "median")
    ],
]

SHOPPING_TRENDS = f"""
SELECT trends.*, product, mature_120, fstqpd30, {finite("risk_score")} AS risk_score
FROM (
    SELECT case_id, {", ".join(_TRENDS)}
    FROM ({RECENCY}) LEFT JOIN ({LOOKBACK_STATS}) USING (case_id) GROUP BY case_id
) trends JOIN loan_cases USING (case_id)
"""
