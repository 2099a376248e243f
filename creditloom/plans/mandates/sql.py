"""The mandate features in SQL."""

from creditloom.plans.sql import finite


def _attempt_columns(i: int) -> str:
    def isin_flag(column: str, *values: str) -> str:
        return f"coalesce({column}_{i} IN {list(values)}, false)::INT"

    return f"""
    (decision_date - try_strptime(date_{i}, '%d-%m-%y')::DATE)::INT AS tenure_{i},
    {isin_flag("code", "Debited")} AS debited_{i},
    {isin_flag("code", "Posted")} AS posted_{i},
    {isin_flag("code", "Undebited")} AS undebited_{i},
    {isin_flag("reason", "Funds too low", "Overdraft refused", "Balance on hold")} AS wilful_{i},
    {isin_flag("reason", "Mandate unknown", "Mandate lapsed", "Bank link down")} AS process_{i},
    {isin_flag("reason", "0", "XNA")} AS paid_{i},
    1 - wilful_{i} - process_{i} - paid_{i} AS other_{i}
    """


ATTEMPT_FEATURES = f"""
SELECT case_id, {finite("amount")} AS amount, {", ".join(map(_attempt_columns, range(1, 7)))} FROM mandates
"""
