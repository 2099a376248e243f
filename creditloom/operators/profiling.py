"""Data profiling: column statistics, value frequencies, fill rates and correlations."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from creditloom.functions.numbers import (
    count_or_null,
    finite_or_null,
    safe_divide,
    sum_or_zero,
)
from creditloom.operators.cleaning import find_columns, nullify_invalid
from creditloom.operators.quantiles import (
    compressed_value_counts,
    quantiles_from_counts,
)
from creditloom.operators.relational import join_null_safe, top_n_per_key, union_all
from creditloom.operators.summaries import deviation
from creditloom.sources.scratch import checkpoint
from creditloom.sources.tables import create_local_table

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
_PROFILE_TYPES = {
    **dict.fromkeys(["mean", "deviation", "minimum", *QUARTILES, "maximum"], "double"),
    "distinct_values": "bigint",
    "top_value": "string",
    "top_count": "bigint",
}


def profile_columns(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row of summary statistics per group and numeric or string column.

    Numeric columns get moments and exact quartiles. String columns get a distinct count and mode.
    """
    numeric_cols = [
        name for name in find_columns(df, of_type=NumericType) if name not in by
    ]
    string_cols = [
        name for name in find_columns(df, of_type=StringType) if name not in by
    ]
    if not numeric_cols and not string_cols:
        raise ValueError("The table has no numeric or text column to profile")
    profilers = [
        (_profile_numeric_columns, numeric_cols),
        (_profile_string_columns, string_cols),
    ]
    profiles = union_all(
        profiler(df, columns, by) for profiler, columns in profilers if columns
    )
    statistics = [
        name if name in profiles.columns else F.lit(None).cast(dtype).alias(name)
        for name, dtype in _PROFILE_TYPES.items()
    ]
    return profiles.select(*by, "column_name", "kind", "filled", "missing", *statistics)


def compute_frequencies(df: DataFrame, columns: Sequence[str], top_n: int) -> DataFrame:
    """Return the `top_n` most frequent non-null values per column and their `share` of all rows."""
    long_df = df.select(*[F.col(name).cast("string") for name in columns]).unpivot(
        [], list(columns), "column_name", "level"
    )
    counts = checkpoint(
        long_df.groupBy("column_name", "level").agg(F.count("*").alias("rows"))
    )
    totals = counts.groupBy("column_name").agg(F.sum("rows").alias("all_rows"))
    top_values = top_n_per_key(
        counts.where(F.col("level").isNotNull()),
        ["column_name"],
        [F.desc("rows"), "level"],
        top_n,
    )
    return top_values.join(totals, "column_name").select(
        "column_name",
        "place",
        "level",
        "rows",
        safe_divide("rows", "all_rows").alias("share"),
    )


def compute_fill_rates(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the row count, valid value count (`filled`) and fill rate per group and column."""
    grouped = nullify_invalid(df.select(*by, *columns)).groupBy(*by)
    wide_df = grouped.agg(
        F.count("*").alias("_rows"), *[F.count(name).alias(name) for name in columns]
    )
    return wide_df.unpivot(
        [*by, "_rows"], list(columns), "column_name", "filled"
    ).select(
        *by,
        "column_name",
        F.col("_rows").alias("rows"),
        "filled",
        safe_divide("filled", "_rows").alias("fill_rate"),
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson correlation per ordered column pair, using rows where both are finite."""
    # Stacking to one row per pair keeps the aggregation narrow enough for code generation.
    pairs = list(combinations_with_replacement(columns, 2))
    stack_args = ", ".join(
        f"{pair_id}, `{a}`, `{b}`" for pair_id, (a, b) in enumerate(pairs)
    )
    values = df.select(
        *[finite_or_null(name).cast("double").alias(name) for name in columns]
    )
    long_df = values.selectExpr(
        f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)"
    ).dropna()
    stddev_product = F.sqrt(F.var_pop("a") * F.var_pop("b"))
    correlations = long_df.groupBy("pair").agg(
        F.count("*").alias("cases"),
        F.try_divide(F.covar_pop("a", "b"), stddev_product).alias("correlation"),
    )
    ordered_pairs = {
        (i, *order) for i, pair in enumerate(pairs) for order in (pair, pair[::-1])
    }
    pair_names = create_local_table(
        df.sparkSession,
        sorted(ordered_pairs),
        "pair int, column_a string, column_b string",
    )
    return pair_names.join(correlations, "pair", "left").fillna(0, "cases").drop("pair")


def _profile_numeric_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    keys = [*by, "column_name"]
    values = df.select(
        *by, *[finite_or_null(name).cast("double").alias(name) for name in columns]
    )
    long_df = values.unpivot(list(by), list(columns), "column_name", "_value")
    moments = long_df.groupBy(*keys).agg(
        F.lit("number").alias("kind"),
        F.count("_value").alias("filled"),
        F.count_if(F.isnull("_value")).alias("missing"),
        F.avg("_value").alias("mean"),
        deviation("_value").alias("deviation"),
        F.min("_value").alias("minimum"),
        F.max("_value").alias("maximum"),
    )
    counts = compressed_value_counts(long_df, "_value", QUARTILES, keys)
    quartiles = quantiles_from_counts(counts, "_value", QUARTILES, keys)
    return join_null_safe(moments, quartiles, keys, "left")


def _profile_string_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    keys = [*by, "column_name"]
    long_df = df.unpivot(list(by), list(columns), "column_name", "_value")
    is_not_null = F.col("_value").isNotNull()
    count = F.col("count")
    return (
        long_df.groupBy(*keys, "_value")
        .count()
        .groupBy(*keys)
        .agg(
            F.lit("text").alias("kind"),
            sum_or_zero(F.when(is_not_null, count)).alias("filled"),
            sum_or_zero(F.when(~is_not_null, count)).alias("missing"),
            count_or_null(is_not_null).alias("distinct_values"),
            F.min(F.when(is_not_null, F.struct(-count, "_value")))["_value"].alias(
                "top_value"
            ),
            F.max(F.when(is_not_null, count)).alias("top_count"),
        )
    )
