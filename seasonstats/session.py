"""SparkSession setup for the CLI, and helpers for sharing a session."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SETTINGS = {
    # Adaptive query execution coalesces partitions, picks broadcast joins from runtime statistics
    # and splits skewed join partitions. It doesn't affect results, only run time on skewed data.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Capturing each column's call site costs about a dozen JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Scheduled jobs shouldn't open a web UI port unless explicitly configured to.
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession.

    Master, memory and parallelism come from ``spark-submit`` or ``overrides``.
    """
    conf = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` to config keys that aren't already set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def started_together(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> Iterator[list[Future[T]]]:
    """Submit independent Spark actions concurrently to improve cluster utilization.

    Yields their futures. Exiting the context blocks until all actions have finished.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        yield [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run ``actions`` concurrently and return their results in input order."""
    with started_together(spark, actions) as futures:
        return [future.result() for future in futures]
