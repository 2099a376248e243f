"""Deduplication of line windows using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.documents import left_join_by_id, deduplicate_by_id
from creditloom.llm.repeats import (
    SPANS_TYPE,
    Salter,
    find_duplicate_occurrences,
    merge_spans,
    sample_for_planning,
)

WINDOW_LINES = 3
_TRIM_CHARS = " \t\r"


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Deduplicate sliding windows of lines across the corpus, keeping the first occurrence.

    Returns one row per document: `doc_id`, the remaining `text`, the original `n_lines`,
    `n_removed_lines` and `removed_spans` (zero-based line numbers, end-exclusive). Occurrences are
    ordered by id and then line number, so duplicates within a document are also removed. Lines are
    trimmed before comparison. Windows skip blank lines, which are dropped only when they fall
    inside a removed window.

    Null text is treated as empty, with zero lines. Texts shorter than a window are unchanged, and
    long texts are processed in full. Duplicate ids keep the lexicographically greatest text, and
    rows with a null id pass through. Empty input returns no rows; other columns are ignored.
    """
    if window_lines < 1:
        raise ValueError("A window needs at least one line")
    unique_docs = deduplicate_by_id(docs)
    docs_with_id = unique_docs.where(F.col("doc_id").isNotNull())
    salter = Salter(_hash_line_windows(sample_for_planning(docs_with_id), window_lines))
    removals = merge_spans(
        find_duplicate_occurrences(
            _hash_line_windows(docs_with_id, window_lines), salter
        )
    )

    text = F.col("text")
    spans = F.coalesce("spans", F.array().cast(SPANS_TYPE))
    n_removed = F.aggregate(
        spans, F.lit(0), lambda acc, span: acc + span.end - span.start
    )
    return left_join_by_id(unique_docs, removals).select(
        "doc_id",
        F.when(F.isnull("spans"), text)
        .otherwise(_remove_line_spans(text, spans))
        .alias("text"),
        F.when(text == "", 0)
        .otherwise(F.size(_split_lines(text)))
        .cast("long")
        .alias("n_lines"),
        n_removed.cast("long").alias("n_removed_lines"),
        spans.alias("removed_spans"),
    )


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _hash_line_windows(docs: DataFrame, width: int) -> DataFrame:
    """Return one row per window, keyed by two independent 64-bit hashes of its lines."""
    indexed_lines = F.transform(
        _split_lines(F.col("text")),
        lambda line, i: F.struct(
            i.alias("at"), F.btrim(line, F.lit(_TRIM_CHARS)).alias("line")
        ),
    )
    non_blank = docs.select(
        "doc_id", F.filter(indexed_lines, lambda x: x.line != "").alias("lines")
    )
    n_windows = F.greatest(F.size("lines") - width + 1, F.lit(0))
    shifted = [
        F.slice("lines", shift + 1, n_windows).alias(f"line{shift}")
        for shift in range(width)
    ]
    content = F.concat_ws("\n", *[f"line{shift}.line" for shift in range(width)])
    return non_blank.select("doc_id", F.inline(F.arrays_zip(*shifted))).select(
        F.xxhash64(content).alias("digest"),
        F.xxhash64(F.lit(1), content).alias("check"),
        "doc_id",
        F.col("line0.at").alias("start"),
        (F.col(f"line{width - 1}.at") + 1).alias("end"),
    )


def _remove_line_spans(text: Column, spans: Column) -> Column:
    def slice_outside_spans(lines: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.size(lines))
        return F.flatten(
            F.zip_with(starts, ends, lambda a, b: F.slice(lines, a + 1, b - a))
        )

    # Bind the lines to a lambda argument so the text is split once instead of once per span.
    return F.array_join(
        F.transform(F.array(_split_lines(text)), slice_outside_spans)[0], "\n"
    )
