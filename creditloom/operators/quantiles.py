"""Exact, linearly interpolated quantiles, computed without collecting a group into one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.numbers import ColumnOrName, as_column, is_finite
from creditloom.operators.lookup import broadcast_if_small
from creditloom.operators.ranking import with_running_totals
from creditloom.operators.relational import join_null_safe
from creditloom.sources.scratch import checkpoint

BUCKETS_PER_DOUBLING = 16
# Offset that keeps log2 magnitudes positive: no nonzero double has a magnitude below 2**-HALVINGS.
HALVINGS = 1100


def value_counts(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Count the `rows` per group and distinct finite value."""
    return (
        df.where(is_finite(value_col))
        .groupBy(*by, value_col)
        .agg(F.count("*").alias("rows"))
    )


def compressed_value_counts(
    df: DataFrame, value_col: str, probabilities: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    """Return compressed `value_counts` that preserve the requested quantiles.

    Values are first counted in narrow log-scale buckets. A bucket that contains no quantile only
    contributes its row count, so it is collapsed to its minimum value and its rows are never
    shuffled or sorted. Use this for inputs that are cheap to scan twice.
    """
    value, keys = F.col(value_col), [*by, "_range"]
    log_bucket = F.floor((F.log2(F.abs(value)) + HALVINGS) * BUCKETS_PER_DOUBLING)
    bucketed = df.where(is_finite(value_col))
    bucketed = bucketed.withColumn(
        "_range", F.coalesce(F.signum(value) * log_bucket, F.lit(0)).cast("int")
    )
    buckets = bucketed.groupBy(*keys).agg(
        F.count("*"), F.min(value), F.min(value) < F.max(value)
    )

    window = Window.partitionBy(*by)
    running_count = F.sum("rows").over(window.orderBy("_range"))
    total = F.sum("rows").over(window)
    positions = [(total - 1) * float(p) for p in probabilities.values()]
    near_quantile = [
        pos.between(running_count - F.col("rows") - 2, running_count + 1)
        for pos in positions
    ]
    needs_exact = F.col("_mixed") & F.greatest(F.lit(False), *near_quantile)
    buckets = checkpoint(
        buckets.toDF(*keys, "rows", value_col, "_mixed").withColumn(
            "_opened", needs_exact
        )
    )
    exact_buckets = broadcast_if_small(buckets.where("_opened").select(*keys))
    exact_counts = value_counts(
        join_null_safe(bucketed, exact_buckets, keys, "left_semi"), value_col, by
    )
    return exact_counts.union(
        buckets.where("NOT _opened").select(*exact_counts.columns)
    )


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group with a column per named quantile, ignoring non-finite values."""
    return quantiles_from_counts(
        value_counts(df, value_col, by), value_col, probabilities, by
    )


def quantiles_from_counts(
    counts: DataFrame,
    value_col: str,
    probabilities: Mapping[str, float | Fraction],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute `exact_quantiles` from pre-aggregated `rows` counts per group and distinct value."""
    running_counts = with_running_totals(counts, [value_col], ["rows"], by)
    return running_counts.groupBy(*by).agg(
        *[_interpolate(value_col, p).alias(name) for name, p in probabilities.items()]
    )


def quantile(df: DataFrame, value_col: str, probability: float) -> float | None:
    """Return a single quantile of a column, or None if it has no finite values."""
    return exact_quantiles(df, value_col, {"quantile": probability}).first()[0]


def trim_upper_tail(
    df: DataFrame,
    value_col: str,
    probability: float,
    reference: DataFrame | None = None,
) -> DataFrame:
    """Keep the rows whose value is finite and strictly below a quantile of `reference` (or `df`)."""
    threshold = quantile(df if reference is None else reference, value_col, probability)
    return df.where(is_finite(value_col) & (F.col(value_col) < F.lit(threshold)))


def compute_bin_edges(
    counts: DataFrame, value_col: str, num_bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the `edges` between right-closed quantile bins for each group.

    Duplicate edges and any edge at the minimum are dropped, so the first bin includes both ends.
    """
    probabilities = {f"_edge_{i}": Fraction(i, num_bins) for i in range(num_bins)}
    distinct_edges = F.array_distinct(F.array(*probabilities))
    return quantiles_from_counts(counts, value_col, probabilities, by).select(
        *by, F.slice(distinct_edges, 2, num_bins).alias("edges")
    )


def assign_bin(value: ColumnOrName, edges: ColumnOrName) -> Column:
    """Return the 1-based index of the right-closed bin that contains a value."""
    value = as_column(value)
    return F.size(F.filter(edges, lambda edge: edge < value)) + 1


def _interpolate(value_col: str, probability: float | Fraction) -> Column:
    # Compute positions with integer arithmetic. Floating-point rounding can miss an integer
    # position, which would shift a bin edge off the value that it should equal.
    probability = Fraction(str(probability))
    scaled_position = (F.col("rows_total") - 1) * probability.numerator
    value = F.col(value_col).cast("double")
    scaled_count = F.col("rows_upto") * probability.denominator
    lower = F.min(F.when(scaled_count > scaled_position, value))
    upper = F.min(
        F.when(scaled_count - probability.denominator >= scaled_position, value)
    )
    return lower + (upper - lower) * (
        F.max(scaled_position % probability.denominator) / probability.denominator
    )
