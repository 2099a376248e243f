"""Lookup joins for large tables with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from creditloom.session import get_shuffle_partitions
from creditloom.sources.scratch import checkpoint

BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 100_000_000
MIN_HOT_KEY_FRACTION = 0.0005


class LookupTable:
    """A narrow lookup table with few rows per join key, checkpointed and sized once.

    The table is broadcast if it is within the row and byte limits. Otherwise both sides are
    shuffled and hot keys are salted across all partitions. Spark's skew join handling is not
    enough: it does not apply when a side is already grouped by the key, as a lookup usually is.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.table = checkpoint(table)
        self.keys = list(keys)
        row_bytes = sum(map(_estimate_bytes, table.schema), F.lit(0).cast("long"))
        self.rows, total_bytes = self.table.agg(F.count("*"), F.sum(row_bytes)).first()
        self.is_small = (
            self.rows <= BROADCAST_ROWS and (total_bytes or 0) <= BROADCAST_BYTES
        )

    def join_to(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Run an inner, left, semi or anti join with `df` on the left. Key types must match."""
        if self.is_small:
            return df.join(F.broadcast(self.table), self.keys, how)

        num_salts = get_shuffle_partitions(df.sparkSession)
        key_hash = F.xxhash64(*self.keys)
        min_support = max(0.5 / num_salts, MIN_HOT_KEY_FRACTION)
        is_hot_key = key_hash.isin(
            df.select(key_hash.alias("key")).freqItems(["key"], min_support).first()[0]
        )
        # Include the input partition ID so that exact duplicates can get different salts.
        salt = F.pmod(F.hash(F.spark_partition_id(), *df.columns), F.lit(num_salts))
        salt_values = F.sequence(
            F.lit(0), F.when(is_hot_key, num_salts - 1).otherwise(0)
        )
        salted_df = df.withColumn("_salt", F.when(is_hot_key, salt).otherwise(0))
        replicated_df = self.table.withColumn("_salt", F.explode(salt_values))
        return salted_df.join(replicated_df, [*self.keys, "_salt"], how).drop("_salt")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame and add a broadcast hint if it is within the size limits."""
    lookup = LookupTable(df, [])
    return F.broadcast(lookup.table) if lookup.is_small else lookup.table


def _estimate_bytes(field: StructField) -> Column:
    if isinstance(
        field.dataType, ArrayType | BinaryType | MapType | StringType | StructType
    ):
        return F.coalesce(F.octet_length(F.col(field.name).cast("string")), F.lit(0))
    return F.lit(8)
