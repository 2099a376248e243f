"""Supervised feature binning and weight of evidence (WoE) encoding.

Spark aggregates each feature into a few hundred ordered fine bins, which are then merged on the
driver to maximize information value (IV). Categories are ordered by bad rate and binned like
numeric values. Missing values go in bin 0. A higher WoE means higher risk.
"""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.categories import map_intervals
from creditloom.functions.numbers import finite_or_null
from creditloom.operators.information import MISSING_CLASS_COUNT
from creditloom.operators.lookup import broadcast_if_small
from creditloom.operators.ranking import with_running_totals
from creditloom.sources.scratch import checkpoint
from creditloom.sources.tables import create_local_table

FINE_BINS = 400
# Minimum IV gain required for an additional bin, so that bins stay distinct in risk.
MIN_GAIN = 0.001
MISSING_GROUP = 0
MISSING_LEVEL = "(missing)"
NEUTRAL_WOE = 0.0
GROUPING_SCHEMA = (
    "feature string, group_id int, lower_edge double, upper_edge double, "
    "cases bigint, bads bigint, woe double"
)


def bin_numeric_features(
    df: DataFrame, features: Sequence[str], label: str, max_bins: int, min_share: float
) -> DataFrame:
    """Return one row per feature and bin (lower_edge, upper_edge], with null outer edges.

    Each interval contains at least `min_share` of the feature's finite values.
    """
    values_df = df.select(
        label, *[finite_or_null(name).cast("double").alias(name) for name in features]
    )
    return _fit_groups(_count_levels(values_df, features, label), max_bins, min_share)


def bin_categorical_features(
    df: DataFrame, features: Sequence[str], label: str, max_bins: int, min_share: float
) -> DataFrame:
    """Return one row per feature and string `level`, with bins numbered by ascending bad rate."""
    counts_df = _count_levels(df.fillna(MISSING_LEVEL, list(features)), features, label)
    bad_rate = F.when(F.col("level") != MISSING_LEVEL, F.col("bads") / F.col("cases"))
    bad_rates_df = checkpoint(counts_df.withColumn("bad_rate", bad_rate))
    rate_counts_df = bad_rates_df.groupBy(
        "feature", F.col("bad_rate").alias("level")
    ).agg(F.sum("cases").alias("cases"), F.sum("bads").alias("bads"))
    bins_df = _fit_groups(rate_counts_df, max_bins, min_share).drop("cases", "bads")

    rate = F.col("bad_rate")
    lower = F.coalesce("lower_edge", F.lit(-1))
    upper = F.coalesce("upper_edge", F.lit(1))
    in_range = (lower < rate) & (rate <= upper)
    matches_bin = F.when(F.col("group_id") == MISSING_GROUP, rate.isNull()).otherwise(
        in_range
    )
    return (
        bad_rates_df.join(F.broadcast(bins_df), "feature")
        .where(matches_bin)
        .select("feature", "level", "cases", "bads", "group_id", "woe")
    )


def with_numeric_woe(
    df: DataFrame, bins_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add `<feature>_woe` from `bin_numeric_features`. Values without a bin get `NEUTRAL_WOE`."""
    bins = sorted(bins_df.collect(), key=lambda row: row.group_id)
    woe_columns = {}
    for name in features:
        feature_bins = [row for row in bins if row.feature == name]
        intervals = [row for row in feature_bins if row.group_id != MISSING_GROUP]
        missing_woe = [
            row.woe for row in feature_bins if row.group_id == MISSING_GROUP
        ] or [NEUTRAL_WOE]
        edges = [row.upper_edge for row in intervals[:-1]]
        interval_woe = map_intervals(
            name, edges, [row.woe for row in intervals] or [NEUTRAL_WOE]
        )
        woe = F.when(finite_or_null(name).isNull(), missing_woe[0]).otherwise(
            interval_woe
        )
        woe_columns[f"{name}_woe"] = woe.cast("double")
    return df.withColumns(woe_columns)


def with_categorical_woe(
    df: DataFrame, bins_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add `<feature>_woe` from `bin_categorical_features`. Unseen levels get `NEUTRAL_WOE`."""
    lookup_df = broadcast_if_small(bins_df.select("feature", "level", "woe"))
    for name in features:
        woe_df = lookup_df.toDF("_feature", "_level", f"{name}_woe")
        level = F.coalesce(name, F.lit(MISSING_LEVEL))
        join_condition = (F.col("_feature") == name) & (F.col("_level") == level)
        df = df.join(woe_df, join_condition, "left").drop("_feature", "_level")
    return df.fillna(NEUTRAL_WOE, [f"{name}_woe" for name in features])


def _count_levels(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    unpivoted_df = df.where(F.col(label).isin(0, 1)).unpivot(
        [label], list(features), "feature", "level"
    )
    return unpivoted_df.groupBy("feature", "level").agg(
        F.count("*").alias("cases"), F.sum(label).alias("bads")
    )


def _fit_groups(counts_df: DataFrame, max_bins: int, min_share: float) -> DataFrame:
    fine_bins_by_feature = defaultdict(list)
    for fine_bin in _build_fine_bins(counts_df).collect():
        fine_bins_by_feature[fine_bin.feature].append(fine_bin)

    rows = []
    for name, fine_bins in fine_bins_by_feature.items():
        totals = sum(row.cases for row in fine_bins), sum(row.bads for row in fine_bins)
        sorted_bins = sorted(
            (row.top, row.cases, row.bads) for row in fine_bins if row.top is not None
        )
        coarse_bins = [
            (MISSING_GROUP, None, None, row.cases, row.bads)
            for row in fine_bins
            if row.top is None
        ]
        if sorted_bins:
            upper_edges, *counts = zip(*sorted_bins)
            cum_cases, cum_bads = (np.cumsum([0, *column]) for column in counts)
            splits = _find_optimal_splits(
                cum_cases, cum_bads, totals, max_bins, min_share
            )
            edges = [None, *upper_edges[:-1], None]
            coarse_bins += [
                (
                    group_id,
                    edges[a],
                    edges[b],
                    int(cum_cases[b] - cum_cases[a]),
                    int(cum_bads[b] - cum_bads[a]),
                )
                for group_id, (a, b) in enumerate(zip(splits, splits[1:]), 1)
            ]
        for coarse_bin in coarse_bins:
            woe, _ = _compute_woe_and_iv(*coarse_bin[-2:], *totals)
            rows.append((name, *coarse_bin, float(woe) if np.isfinite(woe) else None))
    return create_local_table(counts_df.sparkSession, rows, GROUPING_SCHEMA)


def _build_fine_bins(counts_df: DataFrame) -> DataFrame:
    """Build at most 2 * FINE_BINS + 2 bins per feature.

    A value that spans a quantile boundary gets its own bin.
    """
    non_null_cases = F.when(F.col("level").isNotNull(), F.col("cases")).otherwise(0)
    cumulative_df = with_running_totals(
        counts_df.withColumn("known", non_null_cases), ["level"], ["known"], ["feature"]
    )
    start_bin, end_bin = (
        F.floor(F.try_divide(position * FINE_BINS, F.col("known_total")))
        for position in (F.col("known_upto") - F.col("known"), F.col("known_upto"))
    )
    return cumulative_df.groupBy("feature", F.isnull("level"), start_bin, end_bin).agg(
        F.max("level").alias("top"),
        F.sum("cases").alias("cases"),
        F.sum("bads").alias("bads"),
    )


def _compute_woe_and_iv(
    cases, bads, total_cases: int, total_bads: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bin's WoE and IV contribution. Both are non-finite if a class total is 0."""
    smoothing = MISSING_CLASS_COUNT * np.logical_or(bads == 0, bads == cases)
    with np.errstate(divide="ignore", invalid="ignore"):
        bad_share = (bads + smoothing) / total_bads
        good_share = (cases - bads + smoothing) / (total_cases - total_bads)
        woe = np.log(bad_share / good_share)
        return woe, (bad_share - good_share) * woe


def _find_optimal_splits(
    cum_cases: np.ndarray,
    cum_bads: np.ndarray,
    totals: tuple[int, int],
    max_bins: int,
    min_share: float,
) -> list[int]:
    """Return the IV-maximizing split indices of the cumulative counts, including both endpoints."""
    bin_sizes = cum_cases - cum_cases[:, None]
    _, bin_iv = _compute_woe_and_iv(bin_sizes, cum_bads - cum_bads[:, None], *totals)
    is_valid = (
        (bin_sizes > 0) & (bin_sizes / cum_cases[-1] >= min_share) & np.isfinite(bin_iv)
    )
    bin_iv = np.where(is_valid, bin_iv, -np.inf)

    # prefix_iv[end] is the maximum IV of the fine bins before `end` for the current bin count.
    prefix_iv, paths = bin_iv[0], [[0, end] for end in range(len(cum_cases))]
    best_iv, best_splits = prefix_iv[-1], paths[-1]
    for num_bins in range(2, max_bins + 1):
        candidate_iv = prefix_iv[:, None] + bin_iv
        prefix_iv = candidate_iv.max(axis=0)
        paths = [
            [*paths[start], end]
            for end, start in enumerate(candidate_iv.argmax(axis=0))
        ]
        if prefix_iv[-1] > best_iv + (MIN_GAIN if num_bins > 2 else 0):
            best_iv, best_splits = prefix_iv[-1], paths[-1]
    return best_splits
