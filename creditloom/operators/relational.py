"""Multi-step DataFrame helpers for joins, unions and reshaping."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.dates import truncate_to_month
from creditloom.operators.lookup import LookupTable, broadcast_if_small
from creditloom.sources.scratch import checkpoint


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with a logical AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Inputs with more partitions than cores are returned as is, so large inputs are never shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() > parallelism else df.repartition(parallelism)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, so that null keys match each other."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def with_group_aggregates(
    df: DataFrame, aggregates: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join aggregates computed over `by` back onto the rows of each group."""
    if by:
        return join_null_safe(df, broadcast_if_small(aggregates), by)
    scalar_subquery = checkpoint(aggregates).select(F.struct("*")).scalar()
    return df.withColumn("_group", scalar_subquery).select(*df.columns, "_group.*")


def join_features(
    base: DataFrame, feature_dfs: Iterable[DataFrame], key: str
) -> DataFrame:
    """Left join each feature DataFrame onto `base`."""
    return reduce(
        lambda acc, features: acc.join(features, key, "left"), feature_dfs, base
    )


def apply_corrections(
    base: DataFrame, corrections: DataFrame, key: str, column: str
) -> DataFrame:
    """Overwrite `column` with non-null values from `corrections`, which must be unique by key."""
    updates = corrections.select(key, F.col(column).alias("_corrected")).dropna()
    corrected = base.join(updates, key, "left").withColumn(
        column, F.coalesce("_corrected", column)
    )
    return corrected.select(*base.columns)


def require_unique(df: DataFrame, key: str) -> None:
    """Raise ValueError if `key` has duplicate values."""
    duplicate = df.groupBy(key).count().where(F.col("count") > 1).first()
    if duplicate:
        raise ValueError(
            f"{key} {duplicate[key]} has {duplicate['count']} rows, expected one"
        )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], last: bool = False
) -> DataFrame:
    """Keep the first or last row per key. Partial aggregation reduces hot keys before the shuffle."""
    agg_func = F.max_by if last else F.min_by
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key, with a 1-based row number in `place`.

    Hot keys are limited before they reach a single task. Up to its window group limit threshold,
    Spark applies the limit on both sides of the shuffle. For larger `n`, each input partition is
    reduced to its own top rows first.
    """

    def take_top_n(input_df: DataFrame, *extra_keys: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*keys, *extra_keys).orderBy(*order_by)
        )
        return input_df.withColumn("place", row_number).where(F.col("place") <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_n(
            df.withColumn("_origin", F.spark_partition_id()), "_origin"
        ).drop("_origin")
    return take_top_n(df)


def explode_segments(
    df: DataFrame, segments: Sequence[Column], output_col: str = "segment"
) -> DataFrame:
    """Explode each row into one row per segment it belongs to. Null labels mean non-membership."""
    return df.withColumn(output_col, F.explode(F.array(*segments))).where(
        F.col(output_col).isNotNull()
    )


def pivot_to_wide(
    df: DataFrame,
    keys: Sequence[str],
    conditions: Mapping[str, Column],
    value_cols: Sequence[str],
) -> DataFrame:
    """Pivot to one row per key, with a `<value>_<label>` column per value column and condition.

    Each labelled condition must match at most one row per key. The caller supplies the labels,
    so the output schema does not depend on the data.
    """
    matched_label = F.coalesce(
        *[F.when(condition, label) for label, condition in conditions.items()]
    )
    entry = F.when(
        matched_label.isNotNull(), F.struct(matched_label, F.struct(*value_cols))
    )
    aggregated = df.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(entry)).alias("_slices")
    )
    return aggregated.selectExpr(
        *keys,
        *[
            f"_slices['{label}'].{name} AS {name}_{label}"
            for label in conditions
            for name in value_cols
        ],
    )


def join_prior_events(
    cases: LookupTable, events: DataFrame, time_col: str, inclusive: bool
) -> DataFrame:
    """Point-in-time join each case to its events, up to midnight at the start of `decision_date`."""
    cutoff = F.col("decision_date").cast(events.schema[time_col].dataType)
    is_prior = F.col(time_col) <= cutoff if inclusive else F.col(time_col) < cutoff
    return cases.join_to(events).where(is_prior)


def join_monthly_score(cases: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Left join the history row for each case's decision month, with no fallback to other months."""
    cases_with_month = cases.withColumn("month", truncate_to_month("decision_date"))
    return LookupTable(history, [key, "month"]).join_to(cases_with_month, "left")


def get_latest_snapshot(
    keys_df: DataFrame, history: DataFrame, defaults: Mapping[str, float]
) -> DataFrame:
    """Return each key's values for the latest month in `history`, or `defaults` if it has no row."""
    latest_month = history.agg(F.max("month")).first()[0]
    snapshot = history.where(F.col("month") == F.lit(latest_month))
    is_unmatched = F.col("month").isNull()
    return keys_df.join(snapshot, keys_df.columns, "left").select(
        *keys_df.columns,
        *[
            F.when(is_unmatched, default).otherwise(F.col(name)).alias(name)
            for name, default in defaults.items()
        ],
        is_unmatched.alias("defaulted"),
    )
