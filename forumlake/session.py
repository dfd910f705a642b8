"""Spark session setup and a helper for running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect results. Set the master, memory and executor sizes through spark-submit.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Lets Spark read history files with Parquet nanosecond timestamps. All such columns are then read as integers.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}
CONCURRENT_JOBS = 8

T = TypeVar("T")
R = TypeVar("R")


def build_session(
    app_name: str = "forumlake", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SETTINGS | (settings or {}))
        .getOrCreate()
    )


@contextmanager
def configured(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override one session setting, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def map_concurrently(
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply `func` to every item in a thread pool, submitting Spark jobs concurrently to keep the cluster utilized."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
