"""Discrimination metrics: how well a score separates bad (label 1) from good (label 0) loans.

A higher score means higher risk. Rows without a 0/1 label or a finite score are ignored. Most
metrics start from counts per distinct score, so ties are pre-aggregated before any shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.numbers import (
    ColumnOrName,
    as_column,
    clip_probability,
    is_finite,
    safe_divide,
    sum_or_zero,
)
from creditloom.operators.lookup import broadcast_if_small
from creditloom.operators.quantiles import (
    compute_bin_edges,
    assign_bin,
    quantiles_from_counts,
)
from creditloom.operators.ranking import with_row_number, with_running_totals
from creditloom.operators.relational import (
    explode_segments,
    join_null_safe,
    with_group_aggregates,
)
from creditloom.sources.scratch import checkpoint

LOG_LOSS_MARGIN = 1e-15
BUCKETS_PER_DOUBLING = 256
ALL_LEVEL = "(all)"


def filter_evaluable_rows(df: DataFrame, label: str, score: str) -> DataFrame:
    """Keep rows that have both a 0/1 label and a finite score."""
    return df.where(F.col(label).isin(0, 1) & is_finite(score))


def compute_bad_rates(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute `cases`, `bads` and `bad_rate` per group over the labelled rows."""
    labelled_df = df.where(F.col(label).isin(0, 1))
    return labelled_df.groupBy(*by).agg(
        F.count("*").alias("cases"),
        sum_or_zero(label).alias("bads"),
        F.avg(label).alias("bad_rate"),
    )


def has_both_classes(df: DataFrame, label: str) -> bool:
    """Return whether both classes are present, as required for training and evaluation."""
    cases, bads, _ = compute_bad_rates(df, label).first()
    return 0 < bads < cases


def unpivot_scores(
    df: DataFrame, scores: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    """Unpivot score columns into `score_name` and `score` so they can be evaluated in one pass."""
    score_structs = [
        F.struct(
            F.lit(name).alias("score_name"), F.col(name).cast("double").alias("score")
        )
        for name in scores
    ]
    return df.select(*id_columns, F.inline(F.array(*score_structs)))


def count_by_score(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count `rows` and `bads` per group and distinct `score`."""
    return (
        filter_evaluable_rows(df, label, score)
        .groupBy(*by, F.col(score).alias("score"))
        .agg(F.count("*").alias("rows"), F.sum(label).alias("bads"))
    )


def gini(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute `cases`, `bads`, `bad_rate`, exact `auc` and `gini` (2 * auc - 1) per group.

    Tied pairs count as 0.5. `auc` and `gini` are null unless both classes are present.
    """
    return gini_from_counts(count_by_score(df, label, score, by), by)


def gini_by_score(
    df: DataFrame, label: str, scores: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute `gini` per group and `score_name`."""
    return gini(
        unpivot_scores(df, scores, [*by, label]), label, "score", [*by, "score_name"]
    )


def gini_gain(
    df: DataFrame, label: str, baseline: str, scores: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute `gini_by_score` for `baseline` and `scores`, adding the `gain` over the baseline."""
    baseline_gini = F.max(F.when(F.col("score_name") == baseline, F.col("gini")))
    gain = F.col("gini") - baseline_gini.over(Window.partitionBy(*by))
    return gini_by_score(df, label, [baseline, *scores], by).withColumn("gain", gain)


def gini_cube(
    df: DataFrame, label: str, score: str, by: Sequence[str], tolerance: float
) -> DataFrame:
    """Approximate `gini` over a cube of the string columns in `by`, with '(all)' for totals.

    Scores are counted in narrow buckets, which roll up to the totals and stay few regardless of
    row count. Only bad-good pairs in a bucket with multiple distinct scores can be misranked.
    Groups whose resulting error could exceed `tolerance` are computed exactly instead.
    """

    def with_totals(cube_df: DataFrame) -> DataFrame:
        for name in by:
            cube_df = explode_segments(cube_df, [F.col(name), F.lit(ALL_LEVEL)], name)
        return cube_df

    value = F.col(score)
    exponent = (
        F.floor(F.log2(F.abs(value)) * BUCKETS_PER_DOUBLING) / BUCKETS_PER_DOUBLING
    )
    bucket = F.coalesce(F.signum(value) * F.pow(2, exponent), F.lit(0.0)).alias("score")
    base_buckets_df = (
        filter_evaluable_rows(df, label, score)
        .groupBy(*by, bucket)
        .agg(F.count("*"), F.sum(label), F.min(value), F.max(value))
        .toDF(*by, "score", "rows", "bads", "low", "high")
    )
    buckets_df = checkpoint(
        with_totals(base_buckets_df)
        .groupBy(*by, "score")
        .agg(F.sum("rows"), F.sum("bads"), F.min("low") < F.max("high"))
        .toDF(*by, "score", "rows", "bads", "mixed")
    )

    bads = F.col("bads").cast("double")
    goods = F.col("rows") - F.col("bads")
    error_bound = safe_divide(
        F.sum(F.when(F.col("mixed"), bads * goods)), F.sum(bads) * F.sum(goods)
    )
    fallback_groups_df = (
        buckets_df.groupBy(*by)
        .agg(error_bound.alias("doubt"))
        .where(F.col("doubt") > tolerance)
    )
    fallback_groups_df = broadcast_if_small(fallback_groups_df.select(*by))
    counts_df = buckets_df.drop("mixed")
    if not fallback_groups_df.isEmpty():
        fallback_rows_df = join_null_safe(
            with_totals(df), fallback_groups_df, by, "left_semi"
        )
        within_tolerance_df = join_null_safe(
            counts_df, fallback_groups_df, by, "left_anti"
        )
        counts_df = within_tolerance_df.unionByName(
            count_by_score(fallback_rows_df, label, score, by)
        )
    return gini_from_counts(counts_df, by)


def gini_from_counts(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `gini` from the output of `count_by_score`."""
    totals_df = (
        _accumulate_by_threshold(counts_df, by)
        .groupBy(*by)
        .agg(
            sum_or_zero("rows").alias("cases"),
            sum_or_zero("bads").alias("bads"),
            _auc().alias("auc"),
        )
    )
    return totals_df.select(
        *by,
        "cases",
        "bads",
        safe_divide("bads", "cases").alias("bad_rate"),
        "auc",
        (2 * F.col("auc") - 1).alias("gini"),
    )


def roc_curve(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ROC and precision-recall curves, with each distinct score an inclusive threshold."""
    return _accumulate_by_threshold(count_by_score(df, label, score, by), by).select(
        *by,
        F.col("score").alias("threshold"),
        "true_positives",
        "false_positives",
        safe_divide("true_positives", "bads_total").alias("tpr"),
        safe_divide("false_positives", "goods_total").alias("fpr"),
        safe_divide("true_positives", "rows_upto").alias("precision"),
    )


def cutoff_summary(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the optimal cutoffs and the areas under the ROC and precision-recall curves.

    `best_cutoff` maximizes tpr - fpr and `balanced_cutoff` brings tpr closest to 1 - fpr. Ties
    go to the higher threshold. `average_precision` is a step-wise sum, while `pr_area` uses the
    trapezoidal rule. All metrics are null unless both classes are present.
    """
    threshold = F.col("score")
    true_positives = F.col("true_positives")
    bads = F.col("bads")
    # Scale the rates by their common denominator so that ties compare exactly.
    num_pairs = _multiply_exact("bads_total", "goods_total")
    scaled_tpr = _multiply_exact("true_positives", "goods_total")
    scaled_fpr = _multiply_exact("false_positives", "bads_total")
    imbalance = F.abs(scaled_tpr + scaled_fpr - num_pairs)

    recall_step = safe_divide(bads, "bads_total")
    precision = true_positives / F.col("rows_upto")
    previous_precision = F.coalesce(
        safe_divide(true_positives - bads, F.col("rows_upto") - F.col("rows")), F.lit(1)
    )
    metrics = {
        "best_cutoff": F.max_by(
            threshold, F.struct(scaled_tpr - scaled_fpr, threshold)
        ),
        "best_gap": F.max(
            safe_divide(true_positives, "bads_total")
            - safe_divide("false_positives", "goods_total")
        ),
        "balanced_cutoff": F.max_by(threshold, F.struct(-imbalance, threshold)),
        "roc_auc": _auc(),
        "average_precision": _average_precision(),
        "pr_area": F.sum(recall_step * (precision + previous_precision) / 2),
    }
    both_classes = F.max(num_pairs) > 0
    return (
        _accumulate_by_threshold(count_by_score(df, label, score, by), by)
        .groupBy(*by)
        .agg(
            *[
                F.when(both_classes, metric).alias(name)
                for name, metric in metrics.items()
            ]
        )
    )


def lift_table(
    df: DataFrame, label: str, score: str, key: str, bins: int = 10
) -> DataFrame:
    """Compute gains, lift and Kolmogorov-Smirnov (KS) per equal-size bin, highest risk first.

    Ties are broken by the unique `key`, so equal scores can fall into different bins.
    """
    valid_df = filter_evaluable_rows(df, label, score).select(key, label, score)
    decile = F.expr(f"({bins} * (place - 1)) div group_rows + 1").cast("int")
    deciles_df = (
        with_row_number(valid_df, [F.desc(score), key])
        .groupBy(decile.alias("decile"))
        .agg(
            F.min(score).alias("min_score"),
            F.max(score).alias("max_score"),
            F.count("*").alias("cases"),
            F.sum(label).alias("bads"),
            F.sum(1 - F.col(label)).alias("goods"),
        )
    )

    # There is only one row per decile from here on, so unpartitioned windows are safe.
    total_window = Window.partitionBy()
    cum_window = Window.orderBy("decile")
    count_columns = ("cases", "bads", "goods")
    share = {
        name: safe_divide(name, F.sum(name).over(total_window))
        for name in count_columns
    }
    cum_share = {
        name: safe_divide(F.sum(name).over(cum_window), F.sum(name).over(total_window))
        for name in count_columns
    }
    scaled_ks = _multiply_exact(
        F.sum("bads").over(cum_window), F.sum("goods").over(total_window)
    )
    scaled_ks -= _multiply_exact(
        F.sum("goods").over(cum_window), F.sum("bads").over(total_window)
    )
    lift_df = deciles_df.withColumns(
        {
            "cum_case_share": cum_share["cases"],
            "cum_bad_share": cum_share["bads"],
            "cum_good_share": cum_share["goods"],
            "lift": share["bads"] / share["cases"],
            "cum_lift": cum_share["bads"] / cum_share["cases"],
            "ks": 100 * (cum_share["bads"] - cum_share["goods"]),
            "_gap": scaled_ks,
        }
    )
    is_peak = F.row_number().over(Window.orderBy(F.desc("_gap"), "decile")) == 1
    return lift_df.withColumn("is_ks_peak", is_peak & F.col("ks").isNotNull()).drop(
        "_gap"
    )


def quantile_capture(
    df: DataFrame, label: str, score: str, bins: int = 10
) -> DataFrame:
    """Compute the mean score, bad rate and share of all bads `captured` per score quantile bin.

    Equal scores share a bin. Non-empty bins are numbered in ascending score order.
    """
    counts_df = checkpoint(count_by_score(df, label, score))
    edges = F.lit(compute_bin_edges(counts_df, "score", bins).first()["edges"]).cast(
        "array<double>"
    )
    binned_df = counts_df.groupBy(assign_bin("score", edges).alias("bin")).agg(
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        (F.sum(F.col("score") * F.col("rows")) / F.sum("rows")).alias("mean_score"),
        F.sum("rows").alias("cases"),
        F.sum("bads").alias("bads"),
    )
    return binned_df.withColumns(
        {
            "bin": F.row_number().over(Window.orderBy("bin")),
            "bad_rate": safe_divide("bads", "cases"),
            "captured": safe_divide("bads", F.sum("bads").over(Window.partitionBy())),
        }
    )


def quantile_gains(
    counts_df: DataFrame, by: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute lift and KS per group and quantile bin from the output of `count_by_score`.

    Equal scores share a bin. `place` ranks the non-empty bins from 1, highest risk first.
    """
    with_edges_df = with_group_aggregates(
        counts_df, compute_bin_edges(counts_df, "score", bins, by), by
    )
    binned_df = with_edges_df.groupBy(
        *by, assign_bin("score", "edges").alias("bin")
    ).agg(
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.sum("rows").alias("cases"),
        F.sum("bads").alias("bads"),
        F.sum(F.col("rows") - F.col("bads")).alias("goods"),
    )
    total_window = Window.partitionBy(*by)
    cum_window = total_window.orderBy(F.desc("bin"))
    total = {
        name: F.sum(name).over(total_window) for name in ("cases", "bads", "goods")
    }
    cum_share = {
        name: safe_divide(F.sum(name).over(cum_window), total[name])
        for name in ("bads", "goods")
    }
    return binned_df.withColumns(
        {
            "place": F.row_number().over(cum_window),
            "lift": safe_divide(
                F.col("bads") / F.col("cases"), total["bads"] / total["cases"]
            ),
            "ks": 100 * (cum_share["bads"] - cum_share["goods"]),
        }
    ).drop("bin")


def confusion_matrix(
    df: DataFrame, label: str, scores: Sequence[str], quantile: float = 0.95
) -> DataFrame:
    """Compute each score's confusion matrix and log loss, predicting bad above its `quantile`."""
    by = ["score_name"]
    counts_df = checkpoint(
        count_by_score(unpivot_scores(df, scores, [label]), label, "score", by)
    )
    # Safe to broadcast: there is only one cutoff per score column.
    cutoffs_df = F.broadcast(
        quantiles_from_counts(counts_df, "score", {"cutoff": quantile}, by)
    )
    predicted_bad = F.col("score") > F.col("cutoff")
    bads = F.col("bads")
    goods = F.col("rows") - F.col("bads")
    return (
        join_null_safe(counts_df, cutoffs_df, by)
        .groupBy("score_name", "cutoff")
        .agg(
            sum_or_zero(F.when(predicted_bad, bads)).alias("true_positives"),
            sum_or_zero(F.when(predicted_bad, goods)).alias("false_positives"),
            sum_or_zero(F.when(~predicted_bad, bads)).alias("false_negatives"),
            sum_or_zero(F.when(~predicted_bad, goods)).alias("true_negatives"),
            _log_loss().alias("log_loss"),
        )
    )


def classification_metrics(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute `auc`, `log_loss`, `average_precision` and `macro_f1` per group.

    Expects the output of `count_by_score`. `macro_f1` is the mean F1 of both classes, with scores
    above 0.5 predicted bad.
    """
    predicted_bad = F.col("score") > 0.5
    bads = F.col("bads")
    goods = F.col("rows") - bads
    misclassified = F.sum(F.when(predicted_bad, goods).otherwise(bads))
    f1_numerators = [
        2 * sum_or_zero(F.when(predicted_bad, bads)),
        2 * sum_or_zero(F.when(~predicted_bad, goods)),
    ]
    bad_f1, good_f1 = (
        F.coalesce(safe_divide(n, n + misclassified), F.lit(0)) for n in f1_numerators
    )
    return (
        _accumulate_by_threshold(counts_df, by)
        .groupBy(*by)
        .agg(
            _auc().alias("auc"),
            _log_loss().alias("log_loss"),
            _average_precision().alias("average_precision"),
            ((bad_f1 + good_f1) / 2).alias("macro_f1"),
        )
    )


def _log_loss() -> Column:
    """Aggregate `count_by_score` rows into the mean binary cross-entropy."""
    probability = clip_probability("score", LOG_LOSS_MARGIN)
    bads = F.col("bads")
    goods = F.col("rows") - F.col("bads")
    return -F.sum(bads * F.log(probability) + goods * F.log(1 - probability)) / F.sum(
        "rows"
    )


def _accumulate_by_threshold(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add cumulative counts of the bads and goods at or above each score."""
    return with_running_totals(
        counts_df, [F.desc("score")], ["rows", "bads"], by
    ).withColumns(
        {
            "true_positives": F.col("bads_upto"),
            "false_positives": F.col("rows_upto") - F.col("bads_upto"),
            "goods_total": F.col("rows_total") - F.col("bads_total"),
        }
    )


def _auc() -> Column:
    """Aggregate `_accumulate_by_threshold` rows into the share of concordant bad-good pairs."""
    goods = F.col("rows") - F.col("bads")
    bads_ranked_higher = F.col("true_positives") - F.col("bads") / 2
    return F.try_divide(
        F.sum(goods * bads_ranked_higher), F.sum("bads").cast("double") * F.sum(goods)
    )


def _average_precision() -> Column:
    """Aggregate `_accumulate_by_threshold` rows into the mean precision, weighted by bads."""
    precision = F.col("true_positives") / F.col("rows_upto")
    return F.try_divide(F.sum(F.col("bads") * precision), F.sum("bads"))


def _multiply_exact(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Multiply two counts as decimals to avoid 64-bit overflow."""
    return as_column(left).cast("decimal(18,0)") * as_column(right).cast(
        "decimal(18,0)"
    )
