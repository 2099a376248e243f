"""Regression error metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numbers import safe_divide


def regression_metrics(actual: str, estimate: str) -> list[Column]:
    """Return count, mean, RMSE, MAE and R-squared aggregates over rows that have both values."""
    error = F.col(estimate) - F.col(actual)
    observed = F.when(error.isNotNull(), F.col(actual))
    mse = F.avg(error * error)
    return [
        F.count(error).alias("cases"),
        F.avg(observed).alias("mean_actual"),
        F.avg(F.when(error.isNotNull(), F.col(estimate))).alias("mean_estimate"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        (1 - safe_divide(mse, F.var_pop(observed))).alias("r2"),
    ]


def evaluate_regression(
    df: DataFrame, actual: str, estimate: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `regression_metrics` per group."""
    return df.groupBy(*by).agg(*regression_metrics(actual, estimate))
