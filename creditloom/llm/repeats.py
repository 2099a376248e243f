"""Corpus-wide duplicate detection, with salting to handle heavily skewed keys."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.session import get_shuffle_partitions
from creditloom.sources.scratch import checkpoint

SPANS_TYPE = "array<struct<start: int, end: int>>"

# Hot digests are detected from a sample. Sampling affects only partitioning, never the results.
SAMPLE_SHARE = 0.01
HOT_ROWS = 400
MAX_HOT_DIGESTS = 50_000


def sample_for_planning(docs: DataFrame) -> DataFrame:
    """Sample the documents to estimate skew and plan partitioning."""
    return docs.sample(SAMPLE_SHARE, seed=0)


def find_hot_digests(sampled: DataFrame, min_rows: int) -> DataFrame:
    """Return `digest`, estimated `rows` and minimum sampled `doc_id` for the most frequent digests.

    The result is capped at `MAX_HOT_DIGESTS`, so a digest dropped by the cap accounts for at most
    about `1 / MAX_HOT_DIGESTS` of all rows.
    """
    estimated_rows = (F.count("*") / SAMPLE_SHARE).cast("long").alias("rows")
    counts = sampled.groupBy("digest").agg(
        estimated_rows, F.min("doc_id").alias("doc_id")
    )
    hot_digests = counts.where(F.col("rows") >= min_rows).orderBy(
        F.desc("rows"), "digest"
    )
    return hot_digests.limit(MAX_HOT_DIGESTS)


class Salter:
    """Salts the hot digests found in a sample to spread their rows over all shuffle partitions."""

    def __init__(self, sampled: DataFrame):
        self.hot = checkpoint(find_hot_digests(sampled, HOT_ROWS).select("digest"))
        self.has_hot = not self.hot.isEmpty()

    def salted(self, df: DataFrame) -> DataFrame:
        """Add a `salt` column, which is null unless the row's `digest` is hot."""
        hot = self.hot.withColumn(
            "salts", F.lit(get_shuffle_partitions(df.sparkSession))
        )
        salt = F.pmod(F.hash("doc_id", F.spark_partition_id()), "salts")
        return (
            df.join(F.broadcast(hot), "digest", "left")
            .withColumn("salt", salt)
            .drop("salts")
        )


def find_duplicate_occurrences(
    segments: DataFrame, salter: Salter, *extra_cols: str
) -> DataFrame:
    """Return every segment except the first occurrence of each (`digest`, `check`) key.

    The output has `doc_id`, `start`, `end` and any `extra_cols`. Hot digests are ranked in two
    stages: within each salt, then across the per-salt first rows to find the global first.
    """

    def is_first(salt):
        window = Window.partitionBy("digest", "check", salt).orderBy("doc_id", "start")
        return F.row_number().over(window) == 1

    flagged = salter.salted(segments).withColumn("first", is_first("salt"))
    if salter.has_hot:
        candidates = flagged.where(~F.col("first") | F.col("salt").isNotNull())
        second_stage_salt = F.when(~F.col("first"), F.col("salt"))
        flagged = candidates.withColumn(
            "first", F.col("first") & is_first(second_stage_salt)
        )
    return flagged.where(~F.col("first")).select("doc_id", "start", "end", *extra_cols)


def merge_spans(
    segments: DataFrame, min_length: int = 1, exempt: Column | None = None
) -> DataFrame:
    """Merge overlapping or adjacent segments into a sorted `spans` array per `doc_id`.

    Spans are end-exclusive. Those shorter than `min_length` are dropped unless one of their
    segments is `exempt`.
    """
    window = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = segments.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    with_span_id = flagged.withColumn("span", F.count_if("opens").over(window))
    spans = with_span_id.groupBy("doc_id", "span").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        (F.lit(False) if exempt is None else F.bool_or(exempt)).alias("exempt"),
    )
    return (
        spans.where(F.col("exempt") | (F.col("end") - F.col("start") >= min_length))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )
