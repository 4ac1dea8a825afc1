"""Spark session setup and helpers for concurrent actions and partitioned writes."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

Result = TypeVar("Result")

# Performance and storage tuning only. Job results do not depend on these settings.
SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.ui.enabled": "false",
}

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 32
_active_writes: Counter[SparkSession] = Counter()
_writes_lock = Lock()


def start_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("humpyard").config(
        map={**SETTINGS, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so small ones do not leave the cluster idle.

    Results are returned in input order. Exceptions are raised only after all actions finish.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def compressed_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer with the session's codec, defaulting to Zstandard, which suits long names."""
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    return df.write.option("compression", codec)


def write_partitioned(df: DataFrame, partition_col: str, path: str) -> None:
    """Write Parquet partitioned by ``partition_col`` without sorting by that column first.

    Each task keeps one writer open per partition value and falls back to sorting if there are too
    many. Spark only exposes this as a session setting, so it is set temporarily while these writes
    run, unless the user has already configured it.
    """
    spark = df.sparkSession
    with _writes_lock:
        if (
            owns_conf := spark in _active_writes
            or spark.conf.get(_OPEN_FILES_SETTING, None) is None
        ):
            spark.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)
            _active_writes[spark] += 1
    try:
        compressed_writer(df).partitionBy(partition_col).parquet(path)
    finally:
        if owns_conf:
            with _writes_lock:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.unset(_OPEN_FILES_SETTING)
