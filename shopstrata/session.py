"""SparkSession creation, default configuration and concurrent job submission."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Guest accounts, best-selling products and large sellers skew the join keys. Adaptive query
# execution splits partitions that exceed the skew threshold, even if that adds a shuffle before
# the next stage.
SKEW_HANDLING_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Stored tables are mostly IDs, which Zstandard compresses by half and Snappy does not compress.
COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}

# A run consists of many short Spark jobs with similar plans, so cache their generated code and
# disable the call-site capture that PySpark otherwise performs for every column expression.
_LOW_OVERHEAD_CONF = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "shopstrata", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resources come from ``conf`` or ``spark-submit``."""
    builder = SparkSession.builder.appName(name).config(
        map={**_LOW_OVERHEAD_CONF, **(conf or {})}
    )
    spark = builder.getOrCreate()
    set_defaults(spark, SKEW_HANDLING_CONF)
    return spark


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply each default config value unless its key is already set on the session."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so independent Spark jobs can use idle cores."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
