"""Streaming reads from a landing folder, and exactly-once micro-batch sinks."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditloom.session import get_shuffle_partitions
from creditloom.sources.files import exists, list_subfolders
from creditloom.sources.tables import SCHEMAS
from creditloom.sources.workspace import Workspace

FILES_PER_BATCH = 1000


@dataclass(frozen=True)
class View:
    """A materialized view with a per-batch `rows` transform and optional non-null upsert `key`."""

    name: str
    rows: Callable[[DataFrame], DataFrame] = lambda batch: batch
    key: Sequence[str] = ()


class BatchTable:
    """An append-only Parquet table with one folder per micro-batch.

    Only completed batches are read. Writes are idempotent: a completed batch that Spark replays
    after a failure is not written again.
    """

    def __init__(self, out: Workspace, name: str, schema: StructType):
        self.out = out
        self.name = name
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        name = f"{self.name}/batch={batch_id}"
        if self.out.finished(name):
            # Stateful operators must still process the batch in order to commit their state.
            df.write.format("noop").mode("append").save()
        else:
            self.out.save(df, name)

    def read(self) -> DataFrame:
        spark = self.out.spark
        folder = self.out.path(self.name)
        batch_paths = [f"{folder}/{name}" for name in list_subfolders(spark, folder)]
        completed_paths = [
            path for path in batch_paths if exists(spark, f"{path}/_SUCCESS")
        ]
        return spark.read.schema(self.schema).parquet(*completed_paths)


class UpsertTable:
    """A versioned table, hash-bucketed by key, into which each micro-batch is upserted.

    Upserts are idempotent and rewrite only the buckets that contain the batch's keys. The bucket
    count is fixed to the number of shuffle partitions at the first write.
    """

    def __init__(
        self, out: Workspace, name: str, schema: StructType, key: Sequence[str]
    ):
        self.table = out.table(name)
        self.schema = schema
        self.key = key

    def write(self, df: DataFrame, batch_id: int) -> None:
        marks = self.table.marks()
        num_buckets = int(
            next(iter(marks.values()), get_shuffle_partitions(df.sparkSession))
        )
        bucket_col = F.pmod(F.hash(*self.key), F.lit(num_buckets))
        # Hash partitioning matches the bucketing, so the join needs no additional shuffle.
        merged = updates = df.repartition(num_buckets, *self.key).persist()
        try:
            affected_buckets = [
                str(bucket)
                for (bucket,) in updates.select(bucket_col).distinct().collect()
            ]
            if not affected_buckets:
                return
            if marks:
                existing = self.table.read(affected_buckets).repartition(
                    num_buckets, *self.key
                )
                merged = updates.unionByName(
                    existing.join(updates, list(self.key), "anti")
                )
            self.table.replace_parts(
                merged, bucket_col, affected_buckets, str(num_buckets)
            )
        finally:
            updates.unpersist()

    def read(self) -> DataFrame:
        if not self.table.marks():
            return self.table.spark.createDataFrame([], self.schema)
        return self.table.read()


def read_landing_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files in a folder using a raw table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder, recursiveFileLookup=True)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate rows by key over the lifetime of the stream.

    Spark shuffles all duplicates of a key to one task, so deduplicate locally first to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch).append_column("_row", [np.arange(len(batch))])
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )


def maintain_views(
    stream: DataFrame,
    out: Workspace,
    views: Sequence[View],
    output_mode: str,
    poll_seconds: int | None,
) -> list[DataFrame]:
    """Write each micro-batch to the views in order and return their tables when the query ends.

    By default, the query ends once all available files are processed. With `poll_seconds`, it
    polls for new files at that interval until stopped.
    """

    def create_table(view: View) -> BatchTable | UpsertTable:
        table_args = (out, view.name, view.rows(stream).schema)
        return (
            UpsertTable(*table_args, view.key) if view.key else BatchTable(*table_args)
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Spark fails to cache a batch that retains the stream's sort order; coalesce drops it.
        batch = batch.coalesce(batch.rdd.getNumPartitions() or 1).persist()
        try:
            for table, view in zip(tables, views):
                table.write(view.rows(batch), batch_id)
        finally:
            batch.unpersist()

    tables = [create_table(view) for view in views]
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(write_batch)
    if poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
    writer.start(
        checkpointLocation=out.path(f"progress/{views[0].name}")
    ).awaitTermination()
    return [table.read() for table in tables]
