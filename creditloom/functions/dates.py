"""Date parsing, calendar fields and date arithmetic."""

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditloom.functions.numbers import ColumnOrName, as_column

# Date formats used in partner and bureau data. Month names are case-insensitive.
DAY_MONTH_SHORT_YEAR = "d-M-yy"
DAY_MONTH_NAME_SHORT_YEAR = "d-MMM-yy"
COMPACT_DAY_MONTH_NAME_YEAR = "ddMMMyyyy"

DAYS_PER_MONTH = 30.5
LAST_SHORT_YEAR = 2068


def parse_date(text: ColumnOrName, pattern: str) -> Column:
    """Parse a date, returning null for invalid input. Two-digit years 69 to 99 map to 19xx."""
    parsed = F.try_to_date(text, pattern)
    if not re.search("(?<!y)yy(?!y)", pattern):
        return parsed
    return F.add_months(
        parsed, F.when(F.year(parsed) > LAST_SHORT_YEAR, -1200).otherwise(0)
    )


def truncate_to_month(date: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(as_column(date).cast("date"), "month")


def format_month(date: ColumnOrName) -> Column:
    """Format a date as 'yyyy-MM'."""
    return F.date_format(date, "yyyy-MM")


def is_weekend(date: ColumnOrName) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return F.weekday(date) >= 5


def extract_calendar_fields(date: ColumnOrName) -> dict[str, Column]:
    """Extract month, ISO week, weekday (Monday = 0), weekend flag and third of the month (1-3)."""
    day = F.dayofmonth(date)
    return {
        "month": truncate_to_month(date),
        "iso_week": F.weekofyear(date),
        "weekday": F.weekday(date),
        "weekend": is_weekend(date).cast("int"),
        "month_third": F.when(day <= 10, 1).when(day <= 20, 2).when(day > 20, 3),
    }


def full_days_between(start_ts: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Count full 24-hour periods from a timezone-naive timestamp to the start of `end_date`."""
    return F.timestamp_diff(
        "DAY", start_ts, as_column(end_date).cast("timestamp_ntz")
    ).cast("int")


def rounded_months_between(date1: ColumnOrName, date2: ColumnOrName) -> Column:
    """Return the absolute date difference in average-length months, rounded to an integer."""
    return F.rint(F.abs(F.datediff(date1, date2)) / DAYS_PER_MONTH).cast("int")


def add_months(date: dt.date, num_months: int) -> dt.date:
    """Add `num_months` to a date and return the first day of the resulting month."""
    year, month_index = divmod(date.year * 12 + date.month - 1 + num_months, 12)
    return dt.date(year, month_index + 1, 1)


def month_range(start: dt.date, end: dt.date) -> list[dt.date]:
    """Return the first day of each month from `start` to `end`, including both months."""
    num_months = (end.year - start.year) * 12 + end.month - start.month + 1
    return [add_months(start, offset) for offset in range(num_months)]
