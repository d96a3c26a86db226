"""SparkSession setup for the CLI, and helpers for running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Maps (session, config key) to the original value and the active overrides from running jobs.
_overrides: dict[tuple[SparkSession, str], tuple[str | None, list[str]]] = {}
_overrides_lock = Lock()


def get_session(name: str = "widesift") -> SparkSession:
    """Get or create a session; master, memory and checkpoint directory come from the cluster."""
    return (
        SparkSession.builder.appName(name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value for all threads that share the session.

    The original value is restored when the last active override exits.
    """
    with _overrides_lock:
        original, active_values = _overrides.get((spark, name)) or (
            spark.conf.get(name, None),
            [],
        )
        spark.conf.set(name, value)
        active_values.append(value)
        _overrides[spark, name] = original, active_values
    try:
        yield
    finally:
        with _overrides_lock:
            active_values.remove(value)
            if not active_values:
                del _overrides[spark, name]
            if (restored := active_values[-1] if active_values else original) is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, restored)


@contextmanager
def wide_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce Parquet and Arrow batch sizes so that wide rows fit in the CPU cache."""
    with (
        setting(spark, "spark.sql.parquet.columnarReaderBatchSize", "128"),
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "500"),
    ):
        yield


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]], max_workers: int = 5
) -> list[Result]:
    """Run independent steps in a thread pool and return their results in input order.

    A model fit is a long sequence of short stages, each of which waits for its slowest task.
    Running several fits concurrently uses the idle cores. Threads inherit job groups and tags.
    """
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [pool.submit(make_inheritable(step)) for step in steps]
        return [future.result() for future in futures]
