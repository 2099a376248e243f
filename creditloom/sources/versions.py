"""Versioned tables with atomic commits, so readers never see a partial write."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditloom.sources import files

DEFAULT_PARTITION = "all"
_MANIFEST = "_MANIFEST"


class VersionedTable:
    """A single-writer Parquet table with named partitions, such as months or key buckets.

    Each commit writes the replacement partitions to a new version folder, then a manifest with
    the path of every current partition. Readers use the latest manifest, so a failed commit leaves
    the table unchanged. A writer deletes its own superseded partitions one commit later, to let
    in-flight reads finish, and never deletes partitions written by earlier runs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._written: set[str] = set()
        self._superseded: set[str] = set()

    def marks(self) -> dict[str, str]:
        """Map each current partition to its mark, the metadata tag supplied when it was written."""
        return {
            name: partition["mark"]
            for name, partition in self._manifest()["parts"].items()
        }

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to the given partitions."""
        manifest = self._manifest()
        if "schema" not in manifest:
            raise FileNotFoundError(f"Nothing has been published in {self.folder}")
        schema = StructType.fromJson(manifest["schema"])
        entries = manifest["parts"]
        selected = (
            entries.keys() if partitions is None else entries.keys() & set(partitions)
        )
        paths = sorted(filter(None, (entries[name]["path"] for name in selected)))
        return self.spark.read.schema(schema).parquet(
            *[f"{self.folder}/{path}" for path in paths]
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite a single-partition table and return the new snapshot."""
        self.replace_parts(df, F.lit(DEFAULT_PARTITION), [DEFAULT_PARTITION])
        return self.read()

    def replace_parts(
        self,
        df: DataFrame,
        partition_col: Column,
        partitions: Iterable[str],
        mark: str = "",
    ) -> None:
        """Overwrite the given partitions, emptying any with no matching `partition_col` value."""
        entries = self._manifest()["parts"]
        version = f"version={max(self._versions(), default=0) + 1}"
        writer = df.withColumn("_part", partition_col.cast("string")).write.partitionBy(
            "_part"
        )
        writer.parquet(f"{self.folder}/{version}")

        superseded = set()
        for name in partitions:
            path = f"{version}/_part={name}"
            has_rows = files.exists(self.spark, f"{self.folder}/{path}")
            superseded.add(entries.get(name, {}).get("path"))
            entries[name] = {"path": path if has_rows else None, "mark": mark}
            self._written.add(path)
        manifest = json.dumps({"schema": df.schema.jsonValue(), "parts": entries})
        files.write_bytes(
            self.spark, f"{self.folder}/{version}/{_MANIFEST}", manifest.encode()
        )

        for path in self._superseded:
            files.remove_folder(self.spark, f"{self.folder}/{path}")
        self._superseded = superseded & self._written
        self._written -= superseded

    def _versions(self) -> list[int]:
        split_names = [
            name.partition("=")
            for name in files.list_subfolders(self.spark, self.folder)
        ]
        return sorted(
            int(number) for prefix, _, number in split_names if prefix == "version"
        )

    def _manifest(self) -> dict:
        for version in reversed(self._versions()):
            path = f"{self.folder}/version={version}/{_MANIFEST}"
            if files.exists(self.spark, path):
                return json.loads(files.read_bytes(self.spark, path))
        return {"parts": {}}
