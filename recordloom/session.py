"""SparkSession configuration and helpers that the jobs rely on."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Controls when adaptive query execution splits a skewed join partition. By default, it won't if that adds a shuffle.
# Rows with the same key compress well, so a skewed partition looks smaller than it is and the factor must be low.
SKEW_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}
DEFAULT_SETTINGS = {
    **SKEW_SETTINGS,
    "spark.ui.enabled": "false",
    # Even with the UI disabled, Spark would retain the plans and metrics of the last 1,000 queries on the heap.
    "spark.sql.ui.retainedExecutions": "20",
    "spark.ui.retainedJobs": "100",
    "spark.ui.retainedStages": "100",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every column expression more than doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming and iterative jobs reuse a few hundred generated classes, so cache enough to compile each only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Building the ICU case tables costs each JVM several seconds on its first ``lower`` call, even for ASCII text.
    "spark.sql.icu.caseMappings.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. If ``master`` is omitted, spark-submit provides it."""
    builder = SparkSession.builder.appName("recordloom").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def local_settings(cores: int, memory: str = "4g") -> dict[str, str]:
    """Return additional settings for local mode, since Spark's defaults are sized for much larger datasets."""
    return {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": memory,
        "spark.buffer.pageSize": "2m",
        # By default, these pools start a thread per stage, even while others are idle, up to 1,024 threads each.
        "spark.sql.shuffleExchange.maxThreadThreshold": "64",
        "spark.sql.resultQueryStage.maxThreadThreshold": "64",
    }


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks that the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def heap_bytes(spark: SparkSession) -> int:
    """Return the maximum heap size of the driver JVM, where every broadcast table is built."""
    return spark._jvm.java.lang.Runtime.getRuntime().maxMemory()


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the number of partitions to use for a large shuffle."""
    return max(
        core_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    )
