"""Stream readers and a sink that applies each micro-batch to a warehouse exactly once."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardhouse.sources.drop_folder import TEXT_FILE, DropFolder
from cardhouse.sources.feed_files import REVEALING_MARK, source_file_name, visible_name
from cardhouse.sources.warehouse import Draft, Warehouse
from cardhouse.tables import CORRUPT_RECORD_COLUMN, TRANSACTIONS_FILE, Table


def read_table_stream(
    spark: SparkSession, folder: str, table: Table, **options: str
) -> DataFrame:
    """Stream Parquet files from `folder`. Use `options` such as maxBytesPerTrigger to control the batch size."""
    return spark.readStream.schema(table.schema).options(**options).parquet(str(folder))


def read_transaction_file_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines of the transaction files in `folder`. An unexpected header fails the stream.

    Hidden files, which Spark skips, are renamed first. Call `unhide_files` for any that arrive while the stream runs.
    """
    unhide_files(spark, folder)
    reader = spark.readStream.schema(TRANSACTIONS_FILE.schema)
    reader = reader.option("pathGlobFilter", f"*{TEXT_FILE}{{,{REVEALING_MARK}}}")
    reader = reader.option("columnNameOfCorruptRecord", CORRUPT_RECORD_COLUMN)
    lines_df = reader.csv(
        str(folder), header=True, enforceSchema=False, sep=";", escape='"'
    )
    return lines_df.select(*TRANSACTIONS_FILE.columns, source_file_name())


def unhide_files(spark: SparkSession, folder: str) -> None:
    """Rename hidden text files in `folder` so that a stream reads them. Their rows keep the original file name."""
    drop_folder = DropFolder(spark, folder)
    for file in drop_folder.files():
        if file.is_hidden and file.name.endswith(TEXT_FILE):
            drop_folder.receive(file, visible_name(file))


class CheckpointMismatchError(RuntimeError):
    """The checkpoint is missing or belongs to a different streaming query than the one that wrote the table."""


@dataclass(frozen=True)
class Sink:
    """A warehouse sink for one stream. Without a trigger interval (`every`), it processes available data and stops.

    A partition is compacted once micro-batches have split it across more than `max_pieces` folders.
    """

    warehouse: Warehouse
    every: str | None = None
    max_pieces: int = 32

    def start(
        self,
        table: Table,
        stream_df: DataFrame,
        process_batch: Callable[[Draft, DataFrame], None],
    ) -> StreamingQuery:
        """Maintain `table` by running `process_batch` on each micro-batch and committing its writes with the batch ID.

        Spark replays the last batch after a failure, and the stored ID shows whether it was already committed.
        Batch IDs are scoped to a checkpoint, so the query ID is committed too and must match on restart.
        """
        name = table.name
        checkpoint = f"{self.warehouse.root}/_streams/{table.name}"
        self.warehouse.create(table)
        stored_query_id = self.warehouse.snapshot().progress.get(f"query of {name}")
        if stored_query_id and stored_query_id != self._query_id(checkpoint):
            raise CheckpointMismatchError(
                f"{name} was written by query {stored_query_id}; restore its checkpoint {checkpoint}"
            )

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id > self.warehouse.snapshot().progress.get(name, -1):
                with self.warehouse.draft() as draft:
                    process_batch(draft, batch_df)
                    for written_table in list(draft.written):
                        draft.compact(written_table, self.max_pieces)
                    draft.progress.update(
                        {name: batch_id, f"query of {name}": self._query_id(checkpoint)}
                    )

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(commit_batch).trigger(**trigger)
        return writer.option("checkpointLocation", checkpoint).start()

    def _query_id(self, checkpoint: str) -> str | None:
        storage = self.warehouse.files
        metadata_path = f"{checkpoint}/metadata"
        return (
            json.loads(storage.read(metadata_path))["id"]
            if storage.exists(metadata_path)
            else None
        )
