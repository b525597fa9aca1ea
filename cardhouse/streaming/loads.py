"""Streaming loads that update facts and dimensions as input arrives, instead of in a nightly batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardhouse import tables as T
from cardhouse.plans.loading.dimension_loads import DimensionLoad
from cardhouse.plans.loading.dimensions import TERMINALS, changed_at
from cardhouse.plans.loading.transactions import load_transactions
from cardhouse.sources.feed_tables import with_batch_date
from cardhouse.sources.warehouse import Draft, Warehouse
from cardhouse.streaming.runner import Sink


def _latest(cards: DataFrame) -> DataFrame:
    sort_key = F.struct(
        "changed_at", F.expr("NOT from_stream AS is_seeded"), "account_num"
    )
    latest_df = cards.groupBy("card_num").agg(F.max(sort_key).alias("won"))
    return latest_df.selectExpr(
        "card_num",
        "won.account_num",
        "won.changed_at",
        "NOT won.is_seeded AS from_stream",
    )


# The card dimension with each row's last change timestamp, used to select the latest record per card.
LIVE_CARDS = T.Table(
    "dim_cards_live",
    {
        "card_num": T.TEXT,
        "account_num": T.TEXT,
        "changed_at": T.TIME,
        "from_stream": T.FLAG,
    },
    fold=_latest,
)


def load_transaction_files(lines_df: DataFrame, sink: Sink) -> StreamingQuery:
    """Append incoming transactions to the fact table, deduplicated by ID, and quarantine rejected rows.

    Card and terminal references are not validated because their dimensions may lag behind the stream.
    Conflicts are detected within a micro-batch, so all files for a date should arrive together.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        draft.replace(T.LANDED_LINES, batch_df)
        load_transactions(draft, add_to_quarantine=True)

    return sink.start(T.FACT_TRANSACTIONS, with_batch_date(lines_df), process_batch)


def version_terminals(lists: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain the SCD2 terminal history from daily snapshots, quarantining any that arrive after a newer one."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        draft.replace(T.STG_TERMINALS, batch_df)
        DimensionLoad(draft, TERMINALS, only=T.DIM_TERMINALS_HIST).write(
            add_to_quarantine=True
        )

    return sink.start(T.DIM_TERMINALS_HIST, with_batch_date(lists), process_batch)


def seed_live_cards(warehouse: Warehouse, cards: DataFrame) -> None:
    """Initialize `LIVE_CARDS` from the stored dimension if the table does not exist yet."""
    if not warehouse.has(LIVE_CARDS):
        with warehouse.draft() as draft:
            draft.replace(LIVE_CARDS, _to_live_cards(cards, from_stream=False))


def upsert_cards(changes: DataFrame, sink: Sink) -> StreamingQuery:
    """Upsert source changes into `LIVE_CARDS`, tolerating duplicate and out-of-order records.

    The latest change takes precedence. Ties go to the seeded row, then to the highest account number.
    Each micro-batch only appends its own latest record per card and never reads the dimension.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        draft.append(LIVE_CARDS, _latest(batch_df))

    updates_df = _to_live_cards(
        changes.withColumnRenamed("account", "account_num"), from_stream=True
    )
    return sink.start(
        LIVE_CARDS, updates_df.dropna(subset=["card_num", "changed_at"]), process_batch
    )


def _to_live_cards(cards: DataFrame, from_stream: bool) -> DataFrame:
    timestamped_df = cards.withColumns(
        {"changed_at": changed_at(), "from_stream": F.lit(from_stream)}
    )
    return timestamped_df.select(*LIVE_CARDS.columns)
