"""Score distributions and drift: histograms, kernel density and population stability index."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numbers import (
    finite_or_null,
    is_finite,
    safe_divide,
    sum_or_zero,
)
from creditloom.operators.discrimination import filter_evaluable_rows
from creditloom.operators.lookup import broadcast_if_small
from creditloom.operators.quantiles import value_counts
from creditloom.operators.relational import join_null_safe

EMPTY_BIN_SHARE = 0.001


@dataclass(frozen=True)
class EqualBins:
    """Left-closed bins of equal width; the last one includes `high`."""

    low: float
    high: float
    count: int

    @classmethod
    def spanning(cls, df: DataFrame, score_col: str, num_bins: int) -> "EqualBins":
        """Build bins over the range of a column's finite values, or [0, 0] if it has none."""
        low, high = df.agg(
            F.min(finite_or_null(score_col)), F.max(finite_or_null(score_col))
        ).first()
        return cls(low or 0.0, high or 0.0, num_bins)

    @property
    def numbers(self) -> range:
        return range(1, self.count + 1)

    def edge(self, bin_number: int) -> float:
        """Return the upper edge of a bin, which is also the lower edge of the next."""
        return self.low + (self.high - self.low) * bin_number / self.count

    def number(self, score_col: str) -> Column:
        """Return the 1-based bin number of a score, or null if it is out of range."""
        value = F.col(score_col)
        position = (value - self.low) / ((self.high - self.low) or 1.0) * self.count
        bin_number = F.least(F.floor(position) + 1, F.lit(self.count)).cast("int")
        return F.when(value.between(self.low, self.high), bin_number)


@dataclass(frozen=True)
class Baseline:
    """Bins and per-bin case counts of the reference population used to measure drift."""

    bins: EqualBins
    cases: Sequence[int]

    @classmethod
    def of(cls, df: DataFrame, score_col: str, num_bins: int = 10) -> "Baseline":
        bins = EqualBins.spanning(df, score_col, num_bins)
        counts = dict(count_by_bin(df, score_col, bins).collect())
        return cls(bins, [counts.get(bin_number, 0) for bin_number in bins.numbers])


def count_by_bin(
    df: DataFrame, score_col: str, bins: EqualBins, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count `cases` with a finite score per group and `bin`. Supports streaming DataFrames."""
    binned = df.where(is_finite(score_col)).groupBy(
        *group_cols, bins.number(score_col).alias("bin")
    )
    return binned.agg(F.count("*").alias("cases"))


def compute_psi_from_counts(
    counts: DataFrame, baseline: Baseline, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's population stability index (PSI) from `count_by_bin` output.

    Returns one row per group and bin, or no rows if either population is empty. Scores outside
    the baseline's range stay in the denominator and are reported as `out_of_range`.
    """
    bins, cases = baseline.bins, F.col("cases")
    base_total = sum(baseline.cases)
    group_counts = counts.groupBy(*group_cols).agg(
        F.sum(cases).alias("cases"),
        sum_or_zero(F.when(F.col("bin").isNull(), cases)).alias("out_of_range"),
        *[
            sum_or_zero(F.when(F.col("bin") == n, cases)).alias(f"_bin_{n}")
            for n in bins.numbers
        ],
    )

    def compare_bin(bin_number: int, base_cases: int) -> Column:
        new_cases = F.col(f"_bin_{bin_number}")
        base_share = base_cases / base_total if base_cases else EMPTY_BIN_SHARE
        new_share = F.when(new_cases > 0, new_cases / cases).otherwise(EMPTY_BIN_SHARE)
        return F.struct(
            F.lit(bin_number).alias("bin"),
            F.lit(bins.edge(bin_number)).alias("upper_edge"),
            F.lit(base_cases).cast("long").alias("base_cases"),
            new_cases.alias("new_cases"),
            F.lit(base_share).alias("base_share"),
            new_share.alias("new_share"),
            ((new_share - base_share) * F.log(new_share / base_share)).alias(
                "contribution"
            ),
        )

    comparisons = group_counts.where((cases > 0) & F.lit(base_total > 0)).withColumn(
        "_bins", F.array(*map(compare_bin, bins.numbers, baseline.cases))
    )
    psi = F.aggregate("_bins.contribution", F.lit(0.0), lambda acc, x: acc + x)
    return comparisons.select(
        *group_cols, F.inline("_bins"), psi.alias("psi"), "out_of_range", "cases"
    )


def compute_psi(
    base_df: DataFrame, new_df: DataFrame, score_col: str, num_bins: int = 10
) -> DataFrame:
    """Compute the PSI of a new population against a baseline. See `compute_psi_from_counts`."""
    baseline = Baseline.of(base_df, score_col, num_bins)
    return compute_psi_from_counts(
        count_by_bin(new_df, score_col, baseline.bins), baseline
    ).drop("cases")


def compute_histogram(
    df: DataFrame, label_col: str, score_col: str, num_bins: int
) -> DataFrame:
    """Compute the case count and bad rate per equal-width score bin, including empty bins."""
    valid_df = filter_evaluable_rows(df, label_col, score_col)
    bins = EqualBins.spanning(valid_df, score_col, num_bins)
    counts = valid_df.groupBy(bins.number(score_col).alias("bin")).agg(
        F.count("*").alias("cases"), F.sum(label_col).alias("bads")
    )
    bin_structs = [
        F.struct(
            F.lit(bin_number).alias("bin"),
            F.lit(bins.edge(bin_number - 1)).alias("lower_edge"),
            F.lit(bins.edge(bin_number)).alias("upper_edge"),
            *[
                sum_or_zero(F.when(F.col("bin") == bin_number, F.col(name))).alias(name)
                for name in ("cases", "bads")
            ],
        )
        for bin_number in bins.numbers
    ]
    histogram = counts.agg(
        F.when(F.count("*") > 0, F.array(*bin_structs)).alias("bins")
    )
    return histogram.select(F.inline("bins")).withColumn(
        "bad_rate", safe_divide("bads", "cases")
    )


def estimate_kernel_density(
    df: DataFrame, score_col: str, group_cols: Sequence[str], grid_size: int = 100
) -> DataFrame:
    """Estimate each group's Gaussian kernel density on a common grid, using Scott's bandwidth.

    Groups with fewer than two distinct scores are omitted.
    """
    valid_df = df.where(is_finite(score_col))
    grid = EqualBins.spanning(valid_df, score_col, grid_size - 1)
    group_stats = valid_df.groupBy(*group_cols).agg(
        F.count("*").alias("cases"),
        (F.stddev_samp(score_col) * F.pow(F.count("*"), -0.2)).alias("bandwidth"),
        (F.min(score_col) < F.max(score_col)).alias("varies"),
    )
    centres = join_null_safe(
        value_counts(valid_df, score_col, group_cols).withColumnRenamed(
            score_col, "centre"
        ),
        broadcast_if_small(group_stats.where("varies")),
        group_cols,
    )
    grid_points = F.lit([grid.edge(i) for i in range(grid_size)])
    kernels = centres.select(
        "*", F.posexplode(grid_points).alias("grid_point", "score")
    )
    scaled_distance = (F.col("score") - F.col("centre")) / F.col("bandwidth")
    kernel_sum = F.sum(
        F.col("rows") / F.col("cases") * F.exp(-scaled_distance * scaled_distance / 2)
    )
    return kernels.groupBy(*group_cols, "grid_point", "score", "bandwidth").agg(
        (kernel_sum / (F.col("bandwidth") * math.sqrt(2 * math.pi))).alias("density")
    )
