"""Parquet folders bucketed and sorted by a key, so that joins on that key avoid a shuffle.

Spark only reads bucketing metadata from its catalog, so each folder is temporarily registered as an
external table while the read or write is planned. Dropping an external table does not delete its files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cardhouse.runtime.files import FileSystemClient


def write_buckets(df: DataFrame, folder: str, key: str, num_buckets: int) -> None:
    writer = (
        df.repartition(num_buckets, key)
        .write.format("parquet")
        .bucketBy(num_buckets, key)
        .sortBy(key)
    )
    with _temporary_table(df.sparkSession) as name:
        writer.saveAsTable(name, path=folder)


def read_buckets(
    spark: SparkSession, folder: str, schema: str, key: str, num_buckets: int
) -> DataFrame:
    bucket_spec = f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS"
    location = folder.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        return spark.table(name)


@contextmanager
def published(spark: SparkSession, folder: str, name: str) -> Iterator[str]:
    """Yield a staging path and rename it to `folder/name` only if the block succeeds."""
    staging_path = f"{folder}/draft-{uuid.uuid4().hex}"
    yield staging_path
    FileSystemClient(spark).move(staging_path, f"{folder}/{name}")


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    name = f"buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
