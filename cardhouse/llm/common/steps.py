"""Pipeline steps that materialize their result to shared storage and clean up their intermediate files."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from cardhouse.runtime.scratch import materialize_result

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shuffle_cleanup_lock = threading.Lock()


def stored_step(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to run eagerly and materialize its result.

    Intermediate tables are deleted, and shuffle files are released without waiting for garbage
    collection. Once the result is written, neither is needed to recover from executor loss.
    """

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        with _shuffle_cleanup_enabled(df.sparkSession):
            return materialize_result(
                df.sparkSession, lambda: step(df, *args, **kwargs)
            )

    return wrapper


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle cleanup. With nested or concurrent steps, only the one that enabled it disables it."""
    with _shuffle_cleanup_lock:
        was_enabled = spark.conf.get(SHUFFLE_CLEANUP_CONF) == "true"
        spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if not was_enabled:
            with _shuffle_cleanup_lock:
                spark.conf.set(SHUFFLE_CLEANUP_CONF, "false")
