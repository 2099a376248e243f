"""The loyalty features in SQL."""

from creditloom.plans.sql import MATURED, PHONE_KEY, finite, gini, month, ratio

_HISTORY = f"""
SELECT case_id, activities.*, decision_date - day AS age
FROM (
    SELECT DISTINCT activity_id, {PHONE_KEY} AS phone, member_id, activity_type, category, partner,
           partner_type, try_strptime(activity_date, '%d%b%Y')::DATE AS day,
           {finite("activity_value")} AS value, {finite("points")} AS points,
           {finite("partner_score")} AS partner_score
    FROM loyalty_activity
) activities
JOIN (SELECT {PHONE_KEY} AS phone, case_id, decision_date FROM loan_cases) USING (phone)
WHERE day < decision_date
"""
_WINDOWED = f"""
FROM ({_HISTORY}) JOIN (VALUES (90), (180), (365), (1000)) windows(window_days)
ON age <= window_days
"""
_FUNCTIONS = {
    "min": "min",
    "max": "max",
    "mean": "avg",
    "median": "median",
    "deviation": "stddev_samp",
}


def _aggregate_expressions(column: str) -> str:
    return ", ".join(
        f"{func}({column}) AS {column}_{name}" for name, func in _FUNCTIONS.items()
    )


PROFILE = f"""
SELECT case_id, count(*) AS activities, count(DISTINCT member_id) AS members,
       count(DISTINCT category) AS categories, count(DISTINCT partner) AS partners,
       count(DISTINCT partner_type) AS partner_types,
       {_aggregate_expressions("value")}, {_aggregate_expressions("points")},
       max(age)::INT AS days_since_first, min(age)::INT AS days_since_last,
       coalesce(max({finite("partner_score_fix")}), max(partner_score)) AS partner_score
FROM ({_HISTORY}) JOIN (SELECT case_id, partner_score_fix FROM loan_cases) USING (case_id)
GROUP BY case_id
"""

ACTIVITY_MATRIX = f"""
SELECT case_id, activity_type, category, window_days,
       {_aggregate_expressions("value")}, coalesce(sum(value), 0) AS value_sum,
       {_aggregate_expressions("points")}, coalesce(sum(points), 0) AS points_sum, count(*) AS activities,
       count(DISTINCT {month("day")}) AS active_months, count(DISTINCT day) AS active_days
{_WINDOWED} WHERE activity_type IN ('Earn', 'Burn') AND category IS NOT NULL GROUP BY ALL
"""

_MEASURES = [
    *[
        f"{column}_{name}"
        for column in ("value", "points")
        for name in (*_FUNCTIONS, "sum")
    ],
    "activities",
    "active_months",
    "active_days",
]

WINDOW_RATIOS = f"""
WITH matrix AS ({ACTIVITY_MATRIX})
SELECT case_id, activity_type, category, a.window_days,
       {", ".join(f"{ratio(f'a.{name}', f'b.{name}')} AS {name}" for name in _MEASURES)}
FROM matrix a JOIN matrix b USING (case_id, activity_type, category)
WHERE a.window_days < 1000 AND b.window_days = 1000
"""

EARN_BURN = f"""
SELECT case_id, if(grouping(category) = 1, '(all)', category) AS category, window_days,
       sum(coalesce(points, 0)) FILTER (activity_type = 'Earn') AS earn_points,
       sum(coalesce(points, 0)) FILTER (activity_type = 'Burn') AS burn_points,
       sum(coalesce(value, 0)) FILTER (activity_type = 'Earn') AS earn_value,
       sum(coalesce(value, 0)) FILTER (activity_type = 'Burn') AS burn_value,
       {ratio("earn_points", "burn_points")} AS points_ratio,
       {ratio("earn_value", "burn_value")} AS value_ratio,
       nullif(count(*) FILTER (isodow(day) > 5), 0) AS weekend_activities
{_WINDOWED} GROUP BY case_id, window_days, ROLLUP (category)
HAVING grouping(category) = 1 OR count(category) > 0
"""

_LAGS = [
    f"(list(points ORDER BY day DESC, activity_id DESC) FILTER (activity_type = '{activity_type}'))"
    f"[{lag + 1}] AS {activity_type.lower()}_lag{lag}"
    for activity_type in ("Earn", "Burn")
    for lag in range(4)
]

LAST_POINTS = f"SELECT case_id, {', '.join(_LAGS)} FROM ({_HISTORY}) GROUP BY case_id"


def _fill_counts_query(block: str, query: str, *dimensions: str) -> str:
    keys = ", ".join(["case_id", *dimensions])
    return f"""
    SELECT 'loyalty_{block}' AS block, {", ".join(["measure", *dimensions])}, count(x) AS filled
    FROM ({query}) UNPIVOT INCLUDE NULLS (x FOR measure IN (COLUMNS(* EXCLUDE ({keys}))))
    GROUP BY ALL
    """


_FILL_COUNTS = [
    _fill_counts_query("profile", PROFILE),
    _fill_counts_query("last_points", LAST_POINTS),
    _fill_counts_query(
        "activity_matrix", ACTIVITY_MATRIX, "activity_type", "category", "window_days"
    ),
    _fill_counts_query(
        "window_ratios", WINDOW_RATIOS, "activity_type", "category", "window_days"
    ),
    _fill_counts_query("earn_burn", EARN_BURN, "category", "window_days"),
]

FEATURE_CATALOGUE = f"""
SELECT block, measure, coalesce(activity_type, '') AS activity_type,
       coalesce(category, '') AS category, coalesce(window_days, 0) AS window_days, filled,
       (cases - filled) / cases AS missing_share, 20 * filled >= cases AS kept
FROM ({" UNION ALL BY NAME ".join(_FILL_COUNTS)}), (SELECT count(*) AS cases FROM ({PROFILE}))
"""

_BANDED = f"""
SELECT product, label, -partner_score AS score, unnest(['gap', 'year']) AS dimension,
       unnest([days_since_last // 360, year(decision_date)])::INT AS band
FROM ({PROFILE}) JOIN ({MATURED}) USING (case_id) WHERE product IN ('CD', 'CL')
"""

GINI_BY_GAP = f"""
SELECT product, dimension, band, cases, bads, bads / cases AS bad_rate, gini
FROM ({gini(_BANDED, "product, dimension, band")})
"""
