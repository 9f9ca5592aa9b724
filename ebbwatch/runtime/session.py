"""Spark session setup, tuning defaults and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

PARALLEL_JOBS_CONF = "spark.ebbwatch.parallelJobs"

# Performance tuning only; these settings do not affect results.
TUNING = {
    "spark.ui.enabled": "false",
    # Lets each task drop clients outside the top N before the shuffle.
    "spark.sql.optimizer.windowGroupLimitThreshold": "100000",
    # Splits skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Folds and micro-batches reuse plans whose generated code exceeds the default cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("ebbwatch").config(
        map={**TUNING, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in submission order.

    A model fit runs many short, sequential stages, so a single fit leaves most of the cluster idle.
    """
    with ThreadPoolExecutor(int(spark.conf.get(PARALLEL_JOBS_CONF, "8"))) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
