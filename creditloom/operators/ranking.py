"""Exact running totals and ranks over groups of any size.

A plain window sorts each group in one task. These operators range-partition the rows instead,
run a window within each partition, and add the totals of the preceding partitions as an offset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.operators.relational import join_null_safe
from creditloom.sources.scratch import checkpoint

PARTITION_COLUMN = "_slice"


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    weights: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive running total `<weight>_upto` and the group total `<weight>_total`.

    `order_by` must be unique within each group. Range partitioning keeps the partitions similar
    in size even when the groups or values are skewed.
    """
    partitioned = df.repartitionByRange(*by, *order_by).withColumn(
        PARTITION_COLUMN, F.spark_partition_id()
    )
    # Range boundaries are sampled, so checkpoint to fix them before anything depends on them.
    checkpointed = checkpoint(partitioned)
    num_partitions = checkpointed.rdd.getNumPartitions()
    if num_partitions <= 1:
        return _with_windowed_totals(
            checkpointed, order_by, weights, [PARTITION_COLUMN, *by]
        ).drop(PARTITION_COLUMN)

    local_totals = _with_windowed_totals(
        checkpointed.repartitionById(num_partitions, PARTITION_COLUMN),
        order_by,
        weights,
        [PARTITION_COLUMN, *by],
    )
    # Only groups that span partitions need offsets, and each partition has at most two of them.
    partitions_per_group = F.count("*").over(Window.partitionBy(*by)).alias("_slices")
    offsets = compute_partition_offsets(checkpointed, weights, by)
    offset_struct = F.struct(
        *offsets.drop(PARTITION_COLUMN, *by, *weights).columns
    ).alias("_offset")
    spanning_offsets = (
        offsets.select(PARTITION_COLUMN, *by, offset_struct, partitions_per_group)
        .where("_slices > 1")
        .drop("_slices")
    )
    result = join_null_safe(
        local_totals, F.broadcast(spanning_offsets), [PARTITION_COLUMN, *by], "left"
    )
    for name in weights:
        offset = F.coalesce(f"_offset.{name}_before", F.lit(0))
        total = F.coalesce(f"_offset.{name}_total", f"{name}_total")
        running_total = offset + F.col(f"{name}_upto")
        result = result.withColumns(
            {f"{name}_upto": running_total, f"{name}_total": total}
        )
    return result.drop(PARTITION_COLUMN, "_offset")


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add the 1-based row number within each group (`place`) and the group size (`group_rows`)."""
    numbered = with_running_totals(
        df.withColumn("_rows", F.lit(1)), order_by, ["_rows"], by
    )
    return numbered.drop("_rows").withColumnsRenamed(
        {"_rows_upto": "place", "_rows_total": "group_rows"}
    )


def compute_partition_offsets(
    partitioned: DataFrame, weights: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Sum the weights per group and partition, and add their offsets.

    `<weight>_before` is the sum over the preceding partitions and `<weight>_total` the group total.
    """
    totals = partitioned.groupBy(PARTITION_COLUMN, *by).agg(
        *[F.sum(name).alias(name) for name in weights]
    )
    return _with_windowed_totals(totals, [PARTITION_COLUMN], weights, by).select(
        PARTITION_COLUMN,
        *by,
        *weights,
        *[
            (F.col(f"{name}_upto") - F.col(name)).alias(f"{name}_before")
            for name in weights
        ],
        *[f"{name}_total" for name in weights],
    )


def _with_windowed_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    weights: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Compute `with_running_totals` using plain windows, for groups that are known to be small."""
    window = Window.partitionBy(*by).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        *[F.sum(name).over(running_window).alias(f"{name}_upto") for name in weights],
        *[F.sum(name).over(full_window).alias(f"{name}_total") for name in weights],
    )
