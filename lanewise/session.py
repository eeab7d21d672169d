"""Spark session setup and concurrent execution of independent Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import CancelledError, Future, ThreadPoolExecutor, wait
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings are for performance only and do not affect results.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A load compiles several hundred generated classes, which the next load can reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

MAX_CONCURRENT_JOBS = 24


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("lanewise").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def concurrently(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield ``submit(action, *args, after=futures)``, which runs an action in a thread pool.

    This lets writes to different tables share the cluster instead of waiting on each other's straggler
    tasks. On exit, the block waits for all actions. After a failure no new action starts, and the first
    exception is re-raised. Actions inherit the caller's job group, so cancelling it cancels them too.
    """
    failures: list[BaseException] = []

    def run_action(action: Callable, args: tuple, dependencies: list[Future]) -> object:
        wait(dependencies)
        if failures:
            raise CancelledError
        try:
            return action(*args)
        except BaseException as exc:
            failures.append(exc)
            raise

    def submit(action: Callable, *args: object, after: Iterable[Future] = ()) -> Future:
        return pool.submit(
            inheritable_thread_target(spark)(run_action), action, args, list(after)
        )

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        yield submit
    if failures:
        raise failures[0]
