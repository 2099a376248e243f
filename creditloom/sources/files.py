"""CSV and XML file I/O, and Hadoop file system helpers."""

from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"

# Use headers, doubled quotes and untrimmed values for spreadsheet and database compatibility.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Output folders created by this process. Only these may be overwritten.
_CLAIMED: set[str] = set()


def write_csv(
    df: DataFrame, path: str, by: Sequence[str] = (), encoding: str = UTF_8, **options
) -> None:
    """Write a DataFrame as CSV files, partitioned by the `by` columns.

    The output folder must be new, empty, or created by this run.
    """
    is_empty = _is_empty_folder(df.sparkSession, path)
    writer = df.write.mode("append" if is_empty else "overwrite").partitionBy(*by)
    writer.options(
        **_CSV_DIALECT,
        **options,
        encoding=encoding,
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        partitionOverwriteMode="static",
    ).csv(path if is_empty else claim_output_path(df.sparkSession, path))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    encoding: str = UTF_8,
    multiline: bool = True,
    keep_empty_text: bool = False,
    line_end: str = "\n",
) -> DataFrame:
    """Read all `*.csv` files in a folder, failing on rows that do not match the schema.

    Without `multiline`, values cannot contain line breaks but large files can be split across
    tasks. With `keep_empty_text`, a quoted empty value is read as an empty string instead of null.
    """
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    # Read doubles as strings: cast accepts more NaN and infinity spellings than the CSV reader.
    double_cols = [field.name for field in fields if field.dataType == DoubleType()]
    read_fields = [
        StructField(f.name, StringType()) if f.name in double_cols else f
        for f in fields
    ]
    reader = spark.read.schema(StructType(read_fields)).options(
        **_CSV_DIALECT,
        encoding=encoding,
        multiLine=multiline,
        lineSep=line_end,
        pathGlobFilter="*.csv",
        mode="FAILFAST",
    )
    if keep_empty_text:
        reader = reader.option("nullValue", "\0")
    return reader.csv(path).withColumns(
        {name: F.col(name).cast("double") for name in double_cols}
    )


def read_documents(spark: SparkSession, path: str, pattern: str = "*.xml") -> DataFrame:
    """Read each matching file as a row of `file_name` and `xml_text`, including empty files.

    As usual in Spark, files whose names start with a dot or an underscore are ignored.
    """
    files = spark.read.load(path, "binaryFile", pathGlobFilter=pattern)
    documents = files.select(
        "_metadata.file_name", F.col("content").cast("string").alias("xml_text")
    )

    # Spark lists empty files but returns no rows for them, so recover them from its file listing.
    jvm = spark._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    file_names = DataFrame(uri_dataset.toDF(), spark).select(
        F.substring_index("value", "/", -1).alias("file_name")
    )
    empty_files = file_names.subtract(documents.select("file_name"))

    # File names are URI-encoded. Escape plus signs so they are not decoded as spaces.
    decoded_name = F.url_decode(F.replace("file_name", F.lit("+"), F.lit("%2B")))
    return documents.unionByName(
        empty_files.withColumn("xml_text", F.lit(""))
    ).withColumn("file_name", decoded_name)


def compute_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a hash that changes when a file under `paths` is added, removed or rewritten."""
    files = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    metadata_hash = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return files.agg(F.coalesce(F.hex(metadata_hash), F.lit("0"))).first()[0]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a path exists. Supports any file system that Spark can read."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def claim_output_path(spark: SparkSession, path: str) -> str:
    """Claim and return an output path, raising if it exists and this run has not claimed it."""
    if path not in _CLAIMED and exists(spark, path):
        raise FileExistsError(
            f"{path} was not written by this run; choose another folder"
        )
    _CLAIMED.add(path)
    return path


def list_path_versions(spark: SparkSession, path: str) -> list[str]:
    """List the versions `path`, `path.2`, `path.3`, etc., stopping at the first missing one."""
    versions = []
    while exists(
        spark, version_path := f"{path}.{len(versions) + 1}" if versions else path
    ):
        versions.append(version_path)
    return versions


def claim_versioned_path(spark: SparkSession, path: str) -> str:
    """Return the latest version of `path` if this run claimed it; otherwise claim the next one."""
    versions = list_path_versions(spark, path)
    if versions and versions[-1] in _CLAIMED:
        return versions[-1]
    return claim_output_path(spark, f"{path}.{len(versions) + 1}" if versions else path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a new file atomically via a temporary file and return its fully qualified URI."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(".unfinished")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(content)
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise OSError(f"Could not create {path}")
    return file_system.makeQualified(hadoop_path).toUri().toString()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder recursively. Use only on folders that the caller wrote in this run."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of non-hidden subfolders, or an empty list if `path` is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    entries = file_system.listStatus(hadoop_path)
    names = [entry.getPath().getName() for entry in entries if entry.isDirectory()]
    return sorted(name for name in names if not name.startswith(("_", ".")))


def _is_empty_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path) and not len(
        file_system.listStatus(hadoop_path)
    )


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
