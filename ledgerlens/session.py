"""Spark session setup for the CLI, and helpers for partition sizing and concurrent Spark jobs."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Results do not depend on these settings or on the session time zone.
SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
CONCURRENT_JOBS = 8
_ROWS_PER_SPLIT = 1_000_000


def build_session(app_name: str = "ledgerlens") -> SparkSession:
    """Get or create the Spark session. Master and memory settings come from ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partitions_for(spark: SparkSession, row_count: int, rows_per_task: int) -> int:
    """Return the shuffle partition count, raised if needed so each task gets at most about ``rows_per_task`` rows."""
    return max(shuffle_partitions(spark), -(-row_count // rows_per_task))


def repartition_if_small(
    df: DataFrame, row_count: int, rows_per_task: int
) -> DataFrame:
    """Repartition a small DataFrame across the available cores. Large ones already have enough input splits."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if row_count > parallelism * _ROWS_PER_SPLIT:
        return df
    return df.repartition(max(1, min(parallelism, row_count // rows_per_task)))


def run_in_parallel(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = CONCURRENT_JOBS,
) -> list[T]:
    """Run independent Spark actions concurrently in the caller's job group and return their results."""
    inherit_properties = inheritable_thread_target(spark)
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
