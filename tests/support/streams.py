"""Helpers for feeding batches to a streaming query, stopping the query after each batch."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import zip_longest
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardhouse.streaming.runner import read_table_stream
from cardhouse.tables import Table
from tests.support.rows import Record, to_arrow_table


def split_into_thirds(rows: Sequence[Record]) -> list[Sequence[Record]]:
    return [rows[start::3] for start in range(3)]


def stream_steps(
    spark: SparkSession,
    folder: Path,
    batches: Mapping[Table, Sequence],
    start: Callable[..., StreamingQuery],
) -> Iterator[int]:
    """Write each table's next batch, run the query from `start` to completion, and yield the batch index."""
    inboxes = {table: folder / f"inbox {table.name}" for table in batches}
    for batch_index, table_batches in enumerate(
        zip_longest(*batches.values(), fillvalue=())
    ):
        for (table, inbox), records in zip(inboxes.items(), table_batches):
            inbox.mkdir(exist_ok=True)
            pq.write_table(
                to_arrow_table(table, records), inbox / f"{batch_index}.parquet"
            )
        start(
            *(
                read_table_stream(spark, str(inbox), table)
                for table, inbox in inboxes.items()
            )
        ).awaitTermination()
        yield batch_index
