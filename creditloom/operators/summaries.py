"""Exact per-customer statistics with handling for data skew.

Sums and moments support partial aggregation, but medians and distinct counts need all of a
group's values. Nearly all groups are tiny, so collecting their values in one aggregation is
fastest. Groups with skewed customer keys use a separate path that distributes each over the cluster.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.operators.lookup import broadcast_if_small
from creditloom.operators.quantiles import exact_quantiles
from creditloom.operators.relational import join_null_safe

HEAVY_ROWS = 100_000


def summarize(
    df: DataFrame,
    group_cols: Sequence[str],
    aggregates: Mapping[str, Column],
    median_cols: Mapping[str, str],
    distinct_cols: Mapping[str, str],
) -> DataFrame:
    """Return one row per group with mergeable `aggregates`, exact medians and distinct counts.

    `median_cols` and `distinct_cols` map output names to input columns, whose missing values must
    be null. The first group column is the customer key, treated as skewed above HEAVY_ROWS rows.
    The input is read more than once, so it should be cheap to scan.
    """
    customer_col = group_cols[0]
    skewed_keys = (
        df.groupBy(customer_col)
        .count()
        .where(F.col("count") > HEAVY_ROWS)
        .select(customer_col)
    )
    if skewed_keys.isEmpty():
        return summarize_small_groups(
            df, group_cols, aggregates, median_cols, distinct_cols
        )

    skewed_keys = broadcast_if_small(skewed_keys)
    non_skewed_df = join_null_safe(df, skewed_keys, [customer_col], "left_anti")
    skewed_df = join_null_safe(df, skewed_keys, [customer_col], "left_semi")
    return summarize_small_groups(
        non_skewed_df, group_cols, aggregates, median_cols, distinct_cols
    ).unionByName(
        _summarize_large_groups(
            skewed_df, group_cols, aggregates, median_cols, distinct_cols
        )
    )


def summarize_small_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    aggregates: Mapping[str, Column],
    median_cols: Mapping[str, str],
    distinct_cols: Mapping[str, str],
) -> DataFrame:
    """Compute the result of `summarize` in one aggregation, for groups known to fit in memory."""
    agg_exprs = {
        **aggregates,
        **{
            name: F.sort_array(F.collect_list(column))
            for name, column in median_cols.items()
        },
        **{
            name: F.size(F.collect_set(column)).cast("long")
            for name, column in distinct_cols.items()
        },
    }
    # Partial aggregation does not shrink lists, so it is cheaper to shuffle the raw rows.
    grouped = (
        df.repartition(*group_cols).groupBy(*group_cols).agg(*_alias_columns(agg_exprs))
    )
    return grouped.withColumns({name: _median_of_sorted(name) for name in median_cols})


def deviation(value: str) -> Column:
    """Return a sample standard deviation aggregate that is exactly 0 when all values are equal."""
    is_constant = (F.count(value) > 1) & (F.min(value) == F.max(value))
    return F.when(is_constant, 0.0).otherwise(F.stddev_samp(value))


def _summarize_large_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    aggregates: Mapping[str, Column],
    median_cols: Mapping[str, str],
    distinct_cols: Mapping[str, str],
) -> DataFrame:
    distinct_counts = {
        name: F.count_distinct(column) for name, column in distinct_cols.items()
    }
    grouped = df.groupBy(*group_cols).agg(
        *_alias_columns({**aggregates, **distinct_counts})
    )
    if not median_cols:
        return grouped
    value_cols = [
        F.col(column).cast("double").alias(name) for name, column in median_cols.items()
    ]
    long_df = df.select(*group_cols, *value_cols).unpivot(
        list(group_cols), list(median_cols), "_name", "_value"
    )
    medians = exact_quantiles(
        long_df, "_value", {"_median": 0.5}, [*group_cols, "_name"]
    )
    wide_df = (
        medians.groupBy(*group_cols)
        .pivot("_name", list(median_cols))
        .agg(F.first("_median"))
    )
    return join_null_safe(grouped, wide_df, group_cols, "left")


def _median_of_sorted(array_col: str) -> Column:
    size = F.size(array_col)
    lower = F.get(array_col, F.shiftright(size - 1, 1))
    upper = F.get(array_col, F.shiftright(size, 1))
    return (lower + upper) / 2


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
