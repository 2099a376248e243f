"""Spark session setup and concurrent job submission."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

PARALLEL_JOBS = 8
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative jobs reuse the same few hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Defaults applied only when the cluster does not set these keys.
FALLBACK_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state is never evicted, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_or_create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Its settings do not affect results; jobs accept any session."""
    builder = SparkSession.builder.appName("creditloom")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key in FALLBACK_SETTINGS.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, FALLBACK_SETTINGS[key])
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_in_parallel(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Run independent Spark jobs concurrently and return their results in input order."""
    with ThreadPoolExecutor(PARALLEL_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
