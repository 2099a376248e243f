"""Sort-based exact deduplication using only built-in Spark functions.

Normalised texts are range-partitioned, Spark's external sort makes equal texts adjacent, and each
text is compared in full with the previous one. The range key holds a short prefix and a hash of the
full text, so the sample used to pick partition boundaries stays small regardless of text length.
The hash is only used for partitioning, never to decide that two texts are equal.

Hot texts are salted across many partitions, and the one row kept per salt is deduplicated again in
a second sort.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.llm.repeats import Salter, sample_for_planning
from creditloom.operators.lookup import broadcast_if_small
from creditloom.sources.scratch import checkpoint

Normaliser = Callable[[Column], Column]

RANGE_PREFIX_BYTES = 24
_RANGE_KEY = ("head", "digest", "salt")
_KEEP_ORDERINGS = {"smallest": F.asc_nulls_last, "largest": F.desc_nulls_last}


def unchanged(text: Column) -> Column:
    """Return the text unchanged, for byte-for-byte comparison."""
    return text


def fold_case_and_spacing(text: Column) -> Column:
    """Lowercase the text, collapse each run of whitespace to a single space, and trim it."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def mark_duplicates(
    docs: DataFrame, normalise: Normaliser = unchanged, keep: str = "smallest"
) -> DataFrame:
    """Group rows by normalised text and mark the one to keep in each group.

    Returns `doc_id`, `keep_id`, `group_size`, `kept` and the normalised `text_sha256` for each row.
    `keep` selects the row with the "smallest" or "largest" id, with null ids ordered last.

    Null texts are treated as empty, and texts of any length are compared in full. Identical rows
    each count towards `group_size`, and exactly one row per group is kept. Empty input returns no
    rows; other columns are ignored.
    """
    order, text = _get_keep_order(keep), F.col("text")
    df = docs.select("doc_id", _normalise_text(text, normalise).alias("text"))
    salter = Salter(_add_range_key(sample_for_planning(df), text))
    marked_df = _mark_first_occurrences(
        salter.salted(_add_range_key(df, text)), text, order
    )
    runs_df = _summarise_runs(
        marked_df.withColumns(
            {
                "text_sha256": F.sha2("text", 256),
                "group_size": F.lit(1),
                "text": F.when(F.col("kept") & F.col("salt").isNotNull(), text),
            }
        )
    )
    if salter.has_hot:
        runs_df = _merge_salted_runs(checkpoint(runs_df), order)
    return runs_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = unchanged, keep: str = "smallest"
) -> DataFrame:
    """Return the rows that `mark_duplicates` would keep, with all input columns unchanged."""
    order = _get_keep_order(keep)
    content = _normalise_text(F.col("row.text"), normalise)
    df = docs.select("doc_id", F.struct("*").alias("row"))
    salter = Salter(_add_range_key(sample_for_planning(df), content))
    marked_df = _mark_first_occurrences(
        salter.salted(_add_range_key(df, content)), content, order
    )
    if not salter.has_hot:
        return marked_df.where("kept").select("row.*")

    # A predicate on `kept` cannot be pushed below the sort, so both branches reuse one shuffle.
    needs_recheck = F.when(F.col("kept"), F.col("salt").isNotNull())
    candidates_df = marked_df.where(needs_recheck).withColumn("salt", F.lit(0))
    deduped_df = _mark_first_occurrences(candidates_df, content, order).where("kept")
    return (
        marked_df.where(~needs_recheck)
        .select("row")
        .union(deduped_df.select("row"))
        .select("row.*")
    )


def _get_keep_order(keep: str) -> Column:
    if keep not in _KEEP_ORDERINGS:
        raise ValueError(f"keep must be one of {sorted(_KEEP_ORDERINGS)}, not {keep!r}")
    return _KEEP_ORDERINGS[keep]("doc_id")


def _normalise_text(text: Column, normalise: Normaliser) -> Column:
    return normalise(F.coalesce(text, F.lit("")))


def _add_range_key(df: DataFrame, content: Column) -> DataFrame:
    prefix = F.substring(content.cast("binary"), 1, RANGE_PREFIX_BYTES)
    return df.withColumns({"head": prefix, "digest": F.xxhash64(content)})


def _mark_first_occurrences(df: DataFrame, content: Column, order: Column) -> DataFrame:
    """Sort within each range key, add row number `place`, and mark each text's first row `kept`."""
    ordered_window = Window.partitionBy(*_RANGE_KEY).orderBy("content", order)
    is_first = ~F.col("content").eqNullSafe(F.lag("content").over(ordered_window))
    return (
        df.repartitionByRange(*_RANGE_KEY)
        .withColumn("content", content)
        .withColumns({"kept": is_first, "place": F.row_number().over(ordered_window)})
        .drop("content")
    )


def _summarise_runs(marked_df: DataFrame) -> DataFrame:
    """Number each `run` of equal texts and add its `keep_id` and `group_size` to every row."""
    ordered_window = Window.partitionBy(*_RANGE_KEY).orderBy("place")
    run_window = Window.partitionBy(*_RANGE_KEY, "run")
    return marked_df.withColumn(
        "run", F.count_if("kept").over(ordered_window)
    ).withColumns(
        {
            "keep_id": F.max(F.when(F.col("kept"), F.col("doc_id"))).over(run_window),
            "group_size": F.sum("group_size").over(run_window),
        }
    )


def _merge_salted_runs(runs_df: DataFrame, order: Column) -> DataFrame:
    """Deduplicate the kept rows across salts and join the results back to their original runs."""
    runs_df = runs_df.withColumn("origin", F.struct("digest", "salt", "run"))
    candidates_df = runs_df.where(F.col("text").isNotNull()).withColumn(
        "salt", F.lit(0)
    )
    merged_df = _summarise_runs(
        _mark_first_occurrences(candidates_df, F.col("text"), order)
    )
    results_df = merged_df.select(
        "origin", F.struct("keep_id", "group_size", "kept").alias("final")
    )
    return runs_df.join(broadcast_if_small(results_df), "origin", "left").withColumns(
        {
            "keep_id": F.coalesce("final.keep_id", "keep_id"),
            "group_size": F.coalesce("final.group_size", "group_size"),
            "kept": F.col("kept") & F.coalesce("final.kept", F.lit(True)),
        }
    )
