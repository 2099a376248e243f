"""Shared SQL fragments for the jobs' reference queries.

Each package defines its jobs' expected results as brute-force DuckDB SQL over the raw tables.
These queries are independent of the Spark code, and the tests compare the two outputs.
"""

BORROWERS = """
SELECT * FROM loan_cases
WHERE lower(decision) = 'approved' AND geo_result = 'FOUND' AND isfinite(lat) AND isfinite(lon)
"""

MATURED = "SELECT *, fstqpd30 AS label FROM loan_cases WHERE mature_120 = 1 AND fstqpd30 IN (0, 1)"

NTC_FLAG = "CASE WHEN bureau_score < 300 THEN 'NTC' ELSE 'Others' END"

PHONE_KEY = "nullif(nullif(right(trim(phone, ' '), 10), ''), '9999999999')"


def finite(expr: str) -> str:
    """Build an expression that replaces non-finite values with null."""
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def ratio(numerator: str, denominator: str) -> str:
    """Build a safe division expression that is null unless the result is finite."""
    return finite(f"({numerator}) / nullif({denominator}, 0)")


def month(date: str) -> str:
    """Build an expression that truncates a date to the first day of its month."""
    return f"date_trunc('month', {date})::DATE"


def quantile(sorted_list: str, percent: str) -> str:
    """Build a linearly interpolated percentile of a sorted list, using integer index arithmetic."""
    scaled_index = f"((len({sorted_list}) - 1) * {percent})"
    low = f"{sorted_list}[{scaled_index} // 100 + 1]"
    high = f"{sorted_list}[({scaled_index} + 99) // 100 + 1]"
    return f"({low} + ({high} - {low}) * ({scaled_index} % 100 / 100))"


def decile_edges(expr: str) -> str:
    """Build an aggregate expression for the distinct inner decile edges above the minimum."""
    sorted_list = f"list({expr}::DOUBLE ORDER BY {expr})"
    edges = ", ".join(
        quantile(sorted_list, str(percent)) for percent in range(10, 100, 10)
    )
    return f"[edge FOR edge IN list_distinct([{edges}]) IF edge > min({expr})]"


def gini(scored_query: str, keys: str) -> str:
    """Build a query for `cases`, `bads` and mid-rank `gini` per group from `label` and `score`."""
    return f"""
    SELECT {keys}, count(*) AS cases, sum(label)::BIGINT AS bads,
           2 * (sum(label * mid_rank) - sum(label) * (sum(label) + 1) / 2)
             / nullif(sum(label) * sum(1 - label), 0) - 1 AS gini
    FROM (
        SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY score)
                  + (count(*) OVER (PARTITION BY {keys}, score) - 1) / 2 AS mid_rank
        FROM ({scored_query}) WHERE label IN (0, 1) AND isfinite(score)
    )
    GROUP BY {keys}
    """


def information_value_query(binned_query: str, keys: str) -> str:
    """Build a query for `bins` and information value (`iv`) per group from `label` and `bin`."""
    return f"""
    SELECT {keys}, count(*)::INT AS bins, sum((b - g) * ln(b / g)) AS iv
    FROM (
        SELECT {keys}, CASE WHEN min(label) = max(label) THEN 0.5 ELSE 0 END AS extra,
               (sum(label) + extra) / nullif(sum(sum(label)) OVER whole, 0) AS b,
               (sum(1 - label) + extra) / nullif(sum(sum(1 - label)) OVER whole, 0) AS g
        FROM ({binned_query}) GROUP BY {keys}, bin WINDOW whole AS (PARTITION BY {keys})
    )
    GROUP BY {keys}
    """
