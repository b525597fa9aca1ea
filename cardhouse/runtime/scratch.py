"""Working space that outlives any one executor: the shared folder named by `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cardhouse.runtime.files import FileSystemClient
from cardhouse.runtime.sizes import joins_large_tables

_materialized_paths: ContextVar[list[str]] = ContextVar("materialized")


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only a local session may fall back to a temporary one."""
    context = spark.sparkContext
    if (
        folder := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="cardhouse-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch Parquet and read them back, truncating lineage and giving Spark accurate size statistics."""
    return _store(rows, new_temp_path(rows.sparkSession))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute`, then delete any intermediate data it materialized."""
    folder = new_temp_path(spark)
    with tidied_up(spark):
        return _store(compute(), folder)


class IterationCheckpoint:
    """Checkpoint for an iterative computation that retains only the latest state."""

    def __init__(self):
        self._folder = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next state, then delete the previous checkpoint."""
        previous_folder, self._folder = self._folder, new_temp_path(rows.sparkSession)
        materialized = _store(rows, self._folder)
        if previous_folder:
            FileSystemClient(rows.sparkSession).delete(previous_folder)
        return materialized


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique path, registered for cleanup by the enclosing `tidied_up` block if there is one."""
    folder = new_scratch_path(spark, "rows")
    _materialized_paths.get([]).append(folder)
    return folder


def _store(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_if_expensive(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame that will be scanned several times, if that avoids recomputing a shuffle join."""
    return materialize(rows) if joins_large_tables(rows) else rows


@contextmanager
def tidied_up(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the temporary folders created inside the block.

    A job's result may read from these folders, so wrap both the job and the write of its result.
    """
    temp_paths: list[str] = []
    token = _materialized_paths.set(temp_paths)
    try:
        yield
    finally:
        _materialized_paths.reset(token)
        fs = FileSystemClient(spark)
        for folder in temp_paths:
            fs.delete(folder)
