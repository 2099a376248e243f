"""Deterministic samples, splits and folds of exact size.

Rows are ordered by a hash of their key, so a sample depends only on the seed and the keys, never
on row order, partitioning or task retries. The leading bits of the hash divide that order into
equal hash ranges (slices), so a stratum of any size can be ranked in parallel.
"""

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.categories import map_intervals
from creditloom.operators.lookup import broadcast_if_small
from creditloom.operators.ranking import PARTITION_COLUMN, compute_partition_offsets
from creditloom.operators.relational import join_null_safe, with_group_aggregates
from creditloom.session import get_shuffle_partitions

LEADING_BITS = 24
SLICES_PER_PARTITION = 16


@dataclass(frozen=True)
class Shuffle:
    """A pseudo-random row ordering and the leading bits of its underlying hash."""

    order: Sequence[Column | str]
    leading_bits: Column

    @classmethod
    def seeded(cls, keys: Sequence[str], seed: int | str) -> "Shuffle":
        """Order by a seeded hash of columns that uniquely identify a row."""
        key_hash = F.xxhash64(F.lit(str(seed)), *keys)
        return cls([key_hash, *keys], F.shiftright(key_hash, 64 - LEADING_BITS))

    @classmethod
    def by_digest(cls, digest: Column) -> "Shuffle":
        """Order by a hexadecimal digest of the key, which any database can reproduce."""
        return cls(
            [digest],
            F.conv(F.substring(digest, 1, LEADING_BITS // 4), 16, 10).cast("long"),
        )

    def sliced(self, df: DataFrame) -> DataFrame:
        """Assign rows to enough slices for full parallelism. The count does not affect samples."""
        num_slices = get_shuffle_partitions(df.sparkSession) * SLICES_PER_PARTITION
        num_bits = min((num_slices - 1).bit_length(), LEADING_BITS)
        return df.withColumn(
            PARTITION_COLUMN, F.shiftright(self.leading_bits, LEADING_BITS - num_bits)
        )


def add_shuffled_rank(
    df: DataFrame, shuffle: Shuffle, by: Sequence[str] = ()
) -> DataFrame:
    """Add the 1-based random rank per stratum (`place`) and the stratum size (`group_rows`)."""
    sliced = shuffle.sliced(df)
    numbered = sliced.withColumn("place", _row_number_in_slice(shuffle, by))
    with_offsets = join_null_safe(
        numbered,
        broadcast_if_small(_compute_slice_offsets(sliced, by)),
        [PARTITION_COLUMN, *by],
    )
    rank = (F.col("_before") + F.col("place")).alias("place")
    return with_offsets.select(*df.columns, rank, "group_rows")


def sample_rows(
    df: DataFrame, size: int, shuffle: Shuffle, by: Sequence[str] = ()
) -> DataFrame:
    """Sample `size` rows per stratum, or all if it has fewer. Only about that many are shuffled."""
    sliced = shuffle.sliced(df)
    return _sample_by_quota(
        sliced,
        _compute_slice_offsets(sliced, by).withColumn("_quota", F.lit(size)),
        shuffle,
        by,
    )


def flag_samples(
    df: DataFrame,
    sizes: Mapping[str, int | Column],
    shuffle: Shuffle,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the stratum size `group_rows` and a membership flag for each named sample.

    Sizes apply per stratum and may be expressions over `group_rows`. Only the slice in which a
    sample ends is sorted, to find its cutoff row. All other rows are compared with that cutoff
    without being sorted.
    """
    sliced = shuffle.sliced(df)
    cutoff_ranks = {
        name: F.least(F.lit(size), "group_rows") for name, size in sizes.items()
    }
    offset = F.col("_before")
    contains_cutoff = [
        (offset < rank) & (rank <= offset + F.col("_rows"))
        for rank in cutoff_ranks.values()
    ]
    # Always read the first slice, so that a stratum with an empty sample is not dropped.
    cutoff_slices = _compute_slice_offsets(sliced, by).where(
        F.greatest(offset == 0, *contains_cutoff)
    )
    ranked = join_null_safe(
        sliced, broadcast_if_small(cutoff_slices), [PARTITION_COLUMN, *by]
    ).withColumn("_place", offset + _row_number_in_slice(shuffle, by))
    sort_key = F.struct(*shuffle.order)
    cutoffs = ranked.groupBy(*by).agg(
        F.max("group_rows").alias("group_rows"),
        *[
            F.max(F.when(F.col("_place") == rank, sort_key)).alias(name)
            for name, rank in cutoff_ranks.items()
        ],
    )
    flags = {name: F.coalesce(sort_key <= F.col(name), F.lit(False)) for name in sizes}
    return with_group_aggregates(df, cutoffs, by).withColumns(flags)


def balance_classes(
    df: DataFrame,
    label_col: str,
    shuffle: Shuffle,
    max_per_class: Column | int | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Undersample labels 0 and 1 to the size of the minority class in each group.

    `max_per_class` limits the rows per class and may depend on the `by` columns.
    """
    strata = [*by, label_col]
    sliced = shuffle.sliced(df.where(F.col(label_col).isin(0, 1)))
    class_sizes = [
        F.max(F.when(F.col(label_col) == label, F.col("group_rows")).otherwise(0)).over(
            Window.partitionBy(*by)
        )
        for label in (0, 1)
    ]
    quotas = _compute_slice_offsets(sliced, strata).withColumn(
        "_quota", F.least(*class_sizes, F.lit(max_per_class))
    )
    return _sample_by_quota(sliced, quotas, shuffle, strata)


def split_by_time(date_col: str, first_split: str, **start_dates: dt.date) -> Column:
    """Label each date with its split: `first_split`, then each keyword from its start date on."""
    later_splits = sorted(start_dates, key=start_dates.get)
    end_dates = [start_dates[name] - dt.timedelta(days=1) for name in later_splits]
    return map_intervals(date_col, end_dates, [first_split, *later_splits])


def assign_holdout_split(
    df: DataFrame,
    fraction: float,
    shuffle: Shuffle,
    by: Sequence[str] = (),
    name: str = "test",
) -> DataFrame:
    """Set `split` to `name` for exactly floor(fraction * n) rows per stratum, else to 'train'."""
    ratio = Fraction(str(fraction))
    size = F.expr(f"group_rows * {ratio.numerator} div {ratio.denominator}")
    split = F.when(F.col("_held"), name).otherwise("train").alias("split")
    return flag_samples(df, {"_held": size}, shuffle, by).select(*df.columns, split)


def assign_validation_split(
    df: DataFrame, fraction: float, shuffle: Shuffle, by: Sequence[str] = ()
) -> DataFrame:
    """Reassign floor(fraction * n) of each stratum's n 'train' rows to the 'valid' split."""
    is_train = F.col("split") == "train"
    train_valid = assign_holdout_split(
        df.where(is_train).drop("split"), fraction, shuffle, by, "valid"
    )
    return df.where(~is_train).unionByName(train_valid)


def assign_folds(
    df: DataFrame, num_folds: int, shuffle: Shuffle, by: Sequence[str]
) -> DataFrame:
    """Add a 1-based `fold` such that fold sizes within each stratum differ by at most one."""
    fold = ((F.col("place") - 1) % num_folds + 1).cast("int")
    return (
        add_shuffled_rank(df, shuffle, by)
        .withColumn("fold", fold)
        .drop("place", "group_rows")
    )


def _compute_slice_offsets(sliced: DataFrame, by: Sequence[str]) -> DataFrame:
    offsets = compute_partition_offsets(
        sliced.withColumn("_rows", F.lit(1)), ["_rows"], by
    )
    return offsets.withColumnsRenamed(
        {"_rows_before": "_before", "_rows_total": "group_rows"}
    )


def _row_number_in_slice(shuffle: Shuffle, by: Sequence[str]) -> Column:
    return F.row_number().over(
        Window.partitionBy(PARTITION_COLUMN, *by).orderBy(*shuffle.order)
    )


def _sample_by_quota(
    sliced: DataFrame, quotas: DataFrame, shuffle: Shuffle, by: Sequence[str]
) -> DataFrame:
    """Return the first `_quota` rows per stratum, pruning later slices before the shuffle."""
    remaining_quotas = quotas.select(
        PARTITION_COLUMN, *by, (F.col("_quota") - F.col("_before")).alias("_room")
    )
    candidates = join_null_safe(
        sliced,
        broadcast_if_small(remaining_quotas.where("_room > 0")),
        [PARTITION_COLUMN, *by],
    )
    numbered = candidates.withColumn("_place", _row_number_in_slice(shuffle, by))
    return numbered.where("_place <= _room").drop(PARTITION_COLUMN, "_room", "_place")
