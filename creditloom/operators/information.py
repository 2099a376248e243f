"""Weight of evidence (WoE) and information value (Siddiqi, Credit Risk Scorecards, 2006)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.operators.discrimination import (
    gini_from_counts,
    count_by_score,
    unpivot_scores,
)
from creditloom.operators.lookup import broadcast_if_small
from creditloom.operators.quantiles import compute_bin_edges, assign_bin
from creditloom.operators.relational import join_null_safe
from creditloom.sources.scratch import checkpoint

# Smoothing term added to both counts of a bin that lacks a class, to keep its WoE finite.
MISSING_CLASS_COUNT = 0.5


def compute_predictive_power(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    segment: str | None = None,
    reference_segment: Column | None = None,
    bins: int = 10,
) -> DataFrame:
    """Compute `cases`, non-empty quantile `bins`, `iv` and `gini` per `feature` and segment.

    `gini` ranks by the raw value and is signed. `woe_gini` ranks by each bin's WoE, so it also
    captures non-monotonic relationships with risk.

    Each segment is binned on its own quantiles, unless `reference_segment`, an expression over
    the segment column, names another segment whose bin edges should be used.
    """
    segment_columns = [segment] if segment else []
    by = ["feature", *segment_columns]
    unpivoted_df = unpivot_scores(
        df, features, [*segment_columns, label]
    ).withColumnRenamed("score_name", "feature")
    counts_df = checkpoint(count_by_score(unpivoted_df, label, "score", by))

    row_segment = F.col(segment) if segment else F.lit("all")
    keyed_df = counts_df.withColumn(
        "_source", row_segment if reference_segment is None else reference_segment
    )
    edge_keys = ["feature", "_source"]
    edges_df = compute_bin_edges(
        keyed_df.where(row_segment.eqNullSafe(F.col("_source"))),
        "score",
        bins,
        edge_keys,
    )
    binned_df = (
        join_null_safe(keyed_df, broadcast_if_small(edges_df), edge_keys)
        .groupBy(*by, assign_bin("score", "edges").alias("bin"))
        .agg(
            F.sum("bads").alias("bads"),
            F.sum(F.col("rows") - F.col("bads")).alias("goods"),
        )
    )
    return join_null_safe(
        gini_from_counts(counts_df, by), information_value(binned_df, by), by
    ).select(*by, "cases", "bins", "iv", "gini", "woe_gini")


def information_value(binned_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's number of `bins`, `iv` and `woe_gini` from per-bin `bads` and `goods`."""
    bads = F.col("bads")
    goods = F.col("goods")
    window = Window.partitionBy(*by)
    smoothing = F.when((bads == 0) | (goods == 0), MISSING_CLASS_COUNT).otherwise(0)
    bad_share, good_share = (
        F.try_divide(n + smoothing, F.sum(n).over(window)) for n in (bads, goods)
    )
    woe_df = binned_df.withColumns(
        {"woe": F.log(bad_share / good_share), "gap": bad_share - good_share}
    )
    # Goods in bins with equal WoE appear in both running sums, so ties cancel out.
    goods_below, goods_above = (
        F.sum(goods).over(window.orderBy(order("woe"))) for order in (F.asc, F.desc)
    )
    num_pairs = F.sum(bads).cast("double") * F.sum(goods)
    return (
        woe_df.withColumn("lead", (goods_below - goods_above).cast("double"))
        .groupBy(*by)
        .agg(
            F.count("*").cast("int").alias("bins"),
            F.sum(F.col("gap") * F.col("woe")).alias("iv"),
            F.try_divide(F.sum(bads * F.col("lead")), num_pairs).alias("woe_gini"),
        )
    )
