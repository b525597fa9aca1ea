"""Helpers for running Python on executors over Arrow batches, split into cache-sized chunks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import cardhouse
from cardhouse.runtime.files import FileSystemClient
from cardhouse.runtime.scratch import get_scratch_root

TEXT_BATCH_BYTES = 1 << 17

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors so they can import it without having it installed."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(cardhouse.__file__).parent
    buffer = io.BytesIO()
    fs = FileSystemClient(spark)
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = fs.absolute(f"{get_scratch_root(spark)}/library-{uuid.uuid4().hex}.zip")
    fs.create(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)


def iter_batch_slices(
    texts: pa.Array | pa.ChunkedArray, target_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[slice]:
    """Return contiguous slices of about `target_bytes` each. Individual texts are never split."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def arrow_type(schema: str) -> pa.DataType:
    return to_arrow_type(DataType.fromDDL(schema))


def make_text_udf(
    spark: SparkSession, return_type: str, batch_fn: Callable[..., Iterable]
) -> Callable[..., Column]:
    """Create an Arrow UDF that takes a text column followed by any additional columns.

    `batch_fn` is called for each chunk with one list of values per column, and must return one result per row.
    """
    distribute_package(spark)
    arrow_return_type = arrow_type(return_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = (
            batch_fn(*(column[chunk].to_pylist() for column in columns))
            for chunk in iter_batch_slices(columns[0])
        )
        return pa.concat_arrays(
            [pa.array(list(values), arrow_return_type) for values in results]
        )

    return F.arrow_udf(process_batch, return_type)


def map_batches(
    df: DataFrame,
    schema: str,
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
) -> DataFrame:
    distribute_package(df.sparkSession)
    return df.mapInArrow(map_fn, schema)
