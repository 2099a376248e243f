"""A job's output folder: Parquet staging tables, CSV exports, reports and published tables."""

import datetime as dt
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creditloom.sources.files import (
    claim_versioned_path,
    list_path_versions,
    exists,
    touch,
    write_csv,
)
from creditloom.sources.scratch import new_scratch_path
from creditloom.sources.versions import VersionedTable

LOG = logging.getLogger(__name__)
MAX_LOGGED_ROWS = 50


class Workspace:
    """Named job outputs under one folder. Rewriting a name in a run overwrites only that output.

    Outputs from earlier runs are never deleted: later runs write to versioned paths (`<name>.2`,
    `<name>.3`, etc.). If no folder is given, outputs go to a new one under
    `spark.checkpoint.dir`.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_scratch_path(spark, "job")
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def target(self, name: str) -> str:
        """Claim and return this run's output path for `name`."""
        return claim_versioned_path(self.spark, self.path(name))

    def newest(self, name: str) -> str:
        """Return the path of the latest completed version, falling back to the base path."""
        versions = reversed(list_path_versions(self.spark, self.path(name)))
        return next(
            (path for path in versions if exists(self.spark, f"{path}/_SUCCESS")),
            self.path(name),
        )

    def finished(self, name: str) -> bool:
        """Return whether any version of the table has a `_SUCCESS` marker."""
        return exists(self.spark, f"{self.newest(name)}/_SUCCESS")

    def load(self, name: str, schema: str | StructType | None = None) -> DataFrame:
        """Read the latest completed version of a Parquet table."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.newest(name))

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write a DataFrame as Parquet and return the saved table."""
        path = self.target(name)
        df.write.mode("overwrite").parquet(path)
        # The cluster may have disabled Spark's own _SUCCESS marker.
        touch(self.spark, f"{path}/_SUCCESS")
        LOG.info("Wrote %s", path)
        return self.spark.read.schema(df.schema).parquet(path)

    def stage(
        self, name: str, build: Callable[[], DataFrame], fingerprint: str
    ) -> DataFrame:
        """Build and save a table, or reuse the latest completed one if its inputs are unchanged.

        `fingerprint` identifies the inputs and usually comes from `compute_fingerprint`.
        """
        marker = f"_BUILT_FROM_{fingerprint}"
        if self.finished(name) and exists(self.spark, f"{self.newest(name)}/{marker}"):
            LOG.info("Reusing %s", self.newest(name))
            return self.load(name)
        saved = self.save(build(), name)
        touch(self.spark, f"{self.target(name)}/{marker}")
        return saved

    def export(self, df: DataFrame, name: str, by: Sequence[str] = ()) -> str:
        """Write CSV files with headers to `<name>_csv` and return the output path."""
        path = self.target(f"{name}_csv")
        write_csv(df, path, by)
        LOG.info("Wrote %s", path)
        return path

    def deliver(self, df: DataFrame, name: str, by: Sequence[str] = ()) -> DataFrame:
        """Write a DataFrame as both Parquet and CSV, computing it only once."""
        saved = self.save(df, name)
        self.export(saved, name, by)
        return saved

    def deliver_ranking(self, df: DataFrame, name: str, sort_col: str) -> DataFrame:
        """Write a small table as Parquet and as one CSV file sorted by `sort_col` descending."""
        saved = self.save(df, name)
        self.export(
            saved.coalesce(1).sortWithinPartitions(saved[sort_col].desc()), name
        )
        return saved

    def report(self, df: DataFrame, name: str) -> DataFrame:
        """Save a small summary table and log up to `MAX_LOGGED_ROWS` rows."""
        saved = self.save(df, name)
        if LOG.isEnabledFor(logging.INFO):
            for row in saved.take(MAX_LOGGED_ROWS):
                LOG.info("%s: %s", name, row.asDict())
        return saved

    def table(self, name: str) -> VersionedTable:
        """Return the named versioned table, which stays readable during writes."""
        return VersionedTable(self.spark, self.path(name))

    def publish(self, df: DataFrame, name: str) -> DataFrame:
        """Atomically overwrite a versioned table and return the new snapshot."""
        published = self.table(name).replace(df)
        LOG.info("Published %s", self.path(name))
        return published

    def publish_months(
        self, df: DataFrame, name: str, months: Sequence[dt.date], mark: str = ""
    ) -> DataFrame:
        """Atomically overwrite the given month partitions and return the full history table."""
        history = self.table(name)
        history.replace_parts(df, df["month"], map(str, months), mark)
        LOG.info("Published %d months of %s", len(months), self.path(name))
        return history.read()
