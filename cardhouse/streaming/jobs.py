"""Registry of streaming jobs by name, each connected to its input folder."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardhouse import tables as T
from cardhouse.sources.dataset import TableSource
from cardhouse.streaming import activity, alerts, blacklist, loads
from cardhouse.streaming.runner import (
    Sink,
    unhide_files,
    read_table_stream,
    read_transaction_file_stream,
)


@dataclass(frozen=True)
class Inbox:
    """A streaming input folder with one Parquet subfolder per table and a `transactions` subfolder of text files."""

    spark: SparkSession
    folder: str

    def rows(self, table: T.Table = T.FACT_TRANSACTIONS) -> DataFrame:
        return read_table_stream(self.spark, f"{self.folder}/{table.name}", table)

    def lines(self) -> DataFrame:
        return read_transaction_file_stream(
            self.spark, f"{self.folder}/{T.TRANSACTIONS_FILE.name}"
        )

    def attend(self, query: StreamingQuery, poll_seconds: int = 10) -> None:
        """Wait for the query to terminate, periodically unhiding incoming text files so Spark can read them."""
        while not query.awaitTermination(poll_seconds):
            unhide_files(self.spark, f"{self.folder}/{T.TRANSACTIONS_FILE.name}")


def _start_cards_stream(
    inbox: Inbox, tables: TableSource, sink: Sink
) -> StreamingQuery:
    loads.seed_live_cards(sink.warehouse, tables.read(T.DIM_CARDS))
    return loads.upsert_cards(inbox.rows(T.SRC_CARDS), sink)


def _start_blacklist_stream(
    inbox: Inbox, tables: TableSource, sink: Sink
) -> StreamingQuery:
    return blacklist.match_blacklist(
        inbox.rows(), inbox.rows(T.BLACKLIST_FEED), tables, sink
    )


STREAMS: dict[str, Callable[[Inbox, TableSource, Sink], StreamingQuery]] = {
    "transactions": lambda inbox, _, sink: loads.load_transaction_files(
        inbox.lines(), sink
    ),
    "terminals": lambda inbox, _, sink: loads.version_terminals(
        inbox.rows(T.TERMINAL_FEED), sink
    ),
    "cards": _start_cards_stream,
    "documents": lambda inbox, tables, sink: alerts.watch_documents(
        inbox.rows(), tables, sink
    ),
    "cities": lambda inbox, tables, sink: alerts.watch_cities(
        inbox.rows(), tables, sink
    ),
    "probing": lambda inbox, _, sink: alerts.start_probe_alert_stream(
        inbox.rows(), sink
    ),
    "report": lambda inbox, tables, sink: alerts.keep_report(
        inbox.rows(), tables, sink
    ),
    "blacklist": _start_blacklist_stream,
    "sessions": lambda inbox, _, sink: activity.keep_sessions(inbox.rows(), sink),
    "rejects": lambda inbox, _, sink: activity.watch_reject_bursts(inbox.rows(), sink),
}
