"""Spark session configuration and helpers for running independent jobs concurrently."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# The JVM does not JIT-compile methods above this size, so Spark should split a wide stage rather than generate one.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}
# Performance tuning only: job results do not depend on these settings.
TUNING_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **CODEGEN_SETTINGS,
    # A single refresh generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_JOBS = 8
# Exceptions raised by a failed Spark call. PySpark converts only some JVM exceptions to its own types.
SPARK_ERRORS = (PySparkException, Py4JJavaError)

_SETTINGS_LOCK = Lock()
_MIN_BYTES_PER_TASK = 1 << 19
_SMALL_TABLE_BYTES = 24 << 20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session. Under ``spark-submit``, the submitted master and memory settings apply."""
    # When launched directly from Python, the driver defaults to 1 GB shared across all cores.
    memory_settings = (
        {}
        if "PYSPARK_GATEWAY_PORT" in os.environ
        else {"spark.driver.memory": f"{os.cpu_count()}g"}
    )
    builder = SparkSession.builder.appName("tillstar").config(
        map={**TUNING_SETTINGS, **memory_settings, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame. For a stored table, this is based on file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast join threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def get_large_table_codec(spark: SparkSession) -> str:
    """Return the Parquet codec for tables that grow with sales volume: the session's codec if set, otherwise zstd."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table small enough that it is likely a single row group, and so read by a single task."""
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _MIN_BYTES_PER_TASK,
    )
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes <= _SMALL_TABLE_BYTES
        else df
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set on the session. Holds a lock, so keep the block short."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session with its own temp views that inherits the config of ``spark``, overridden by ``settings``."""
    session = spark.newSession()
    changed_conf = spark.conf.getAll.items() - session.conf.getAll.items()
    # Keys without the ``spark.`` prefix are file system options.
    inherited_conf = {
        key: value
        for key, value in changed_conf
        if spark.conf.isModifiable(key) or not key.startswith("spark.")
    }
    for key, value in {**inherited_conf, **settings}.items():
        session.conf.set(key, value)
    return session


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, so that small Spark jobs overlap instead of leaving cores idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
