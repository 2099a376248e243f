"""Shared helpers for document tables: null handling, deduplication and filtering by id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.operators.lookup import LookupTable, broadcast_if_small


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and the sanitized `text`."""
    return docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Apply `select_texts` and keep one row per id, with the lexicographically greatest text.

    Rows with a null id are all kept. Only the id column is shuffled to find duplicates.
    """
    df = select_texts(docs)
    id_counts = df.groupBy("doc_id").agg(F.count("doc_id").alias("rows"))
    duplicate_ids = LookupTable(
        id_counts.where(F.col("rows") > 1).select("doc_id"), ["doc_id"]
    )
    if not duplicate_ids.rows:
        return df
    deduped_df = (
        duplicate_ids.join_to(df, "semi")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    return duplicate_ids.join_to(df, "anti").unionByName(deduped_df)


def left_join_by_id(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Left-join on `doc_id`, salting null ids so they are not all sent to one task."""
    salt = F.when(F.col("doc_id").isNull(), F.spark_partition_id()).otherwise(-1)
    salted_df = left_df.withColumn("lane", salt)
    return salted_df.join(
        right_df.withColumn("lane", salt), ["doc_id", "lane"], "left"
    ).drop("lane")


def exclude_ids(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop rows of `docs` whose `doc_id` is in `excluded_df`, preserving all input columns."""
    ids = broadcast_if_small(excluded_df.select("doc_id"))
    return docs.alias("docs").join(
        ids.alias("ids"), F.expr("docs.doc_id = ids.doc_id"), "anti"
    )
