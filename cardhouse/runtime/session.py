"""Spark session setup and helpers for jobs that run multiple Spark actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import CancelledError, Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from threading import Event

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128m",
    # Every batch date and micro-batch reuses the same plans, whose generated code exceeds the default cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_cancel_event: ContextVar[Event | None] = ContextVar("called_off", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session unchanged, or create one with the recommended settings.

    If `master` is omitted, it is taken from spark-submit.
    """
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName("cardhouse")
    builder = builder.config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def meanwhile(
    spark: SparkSession, at_once: int
) -> Iterator[Callable[[Callable[[], object]], Future]]:
    """Yield a function that submits actions to a background thread pool. Wait for all of them on exit."""
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        yield lambda action: pool.submit(
            copy_context().run, inheritable_thread_target(spark)(action)
        )


@contextmanager
def in_advance(
    spark: SparkSession, at_once: int
) -> Iterator[Callable[[Callable[[], object]], Future]]:
    """Like `meanwhile`, but for speculative work, which is cancelled at its next `run_concurrently` call after exit."""
    cancel_event = Event()

    def run_cancellable(action: Callable[[], object]) -> object:
        _cancel_event.set(cancel_event)
        return action()

    with meanwhile(spark, at_once) as submit:
        try:
            yield lambda action: submit(partial(run_cancellable, action))
        finally:
            cancel_event.set()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently and wait for all; return their results or raise the first failure."""
    if (cancel_event := _cancel_event.get()) and cancel_event.is_set():
        raise CancelledError
    with meanwhile(spark, max(len(actions), 1)) as submit:
        futures = [submit(action) for action in actions]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context. Partitions lost with an executor are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
