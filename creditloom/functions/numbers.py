"""Numeric column expressions that consistently represent missing values as null."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

LOGIT_MARGIN = 1e-10
MISSING_SENTINEL = 9999999.0


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is finite. Spark sorts NaN above infinity, so two comparisons suffice."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: ColumnOrName, sentinels: Sequence[float] = ()) -> Column:
    """Replace NaN, infinities and the given missing-value sentinels with null."""
    value = as_column(value)
    is_valid = is_finite(value)
    if sentinels:
        is_valid &= ~value.isin(list(sentinels))
    return F.when(is_valid, value)


def fill_missing(
    value: ColumnOrName, low: float = -MISSING_SENTINEL, high: float = MISSING_SENTINEL
) -> Column:
    """Replace null, NaN and negative infinity with `low`, and positive infinity with `high`.

    This lets tree models split missing values into a separate branch.
    """
    value = as_column(value).cast("double")
    return F.when(is_finite(value), value).when(value == math.inf, high).otherwise(low)


def round_half_even(value: ColumnOrName, digits: int = 0) -> Column:
    """Round half to even on the binary floating-point value, matching NumPy."""
    scale = 10.0**digits
    return F.rint(as_column(value) * scale) / scale


def safe_divide(
    numerator: ColumnOrName, denominator: ColumnOrName, digits: int | None = None
) -> Column:
    """Divide two columns, returning null if either operand is null or the result is not finite."""
    quotient = finite_or_null(F.try_divide(numerator, denominator))
    return quotient if digits is None else round_half_even(quotient, digits)


def clamp(value: ColumnOrName, low: ColumnOrName, high: ColumnOrName) -> Column:
    """Clamp a value to `[low, high]`. Null bounds are ignored; a null value becomes `high`."""
    return F.greatest(F.least(value, high), low)


def clip_probability(probability: ColumnOrName, eps: float) -> Column:
    """Clip a probability to `[eps, 1 - eps]`, preserving nulls."""
    probability = as_column(probability)
    return F.when(
        probability.isNotNull(), clamp(probability, F.lit(eps), F.lit(1 - eps))
    )


def logit(probability: ColumnOrName, eps: float = LOGIT_MARGIN) -> Column:
    """Compute log odds, clipping the probability so that 0 and 1 give finite results."""
    clipped = clip_probability(probability, eps)
    return F.log(clipped / (1 - clipped))


def sigmoid(log_odds: ColumnOrName) -> Column:
    """Convert log odds to a probability (the inverse of `logit`)."""
    return 1 / (1 + F.exp(-as_column(log_odds)))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def count_or_null(condition: Column) -> Column:
    """Count the rows in a group that match `condition`, returning null if there are none."""
    return F.sum(F.when(condition, 1))
