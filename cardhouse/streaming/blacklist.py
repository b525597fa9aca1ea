"""Join a stream of transactions with a stream of blacklist entries, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardhouse.functions.comparisons import is_any_of
from cardhouse.operators.joins import join_dimension, union_all
from cardhouse.plans.fraud.holders import card_documents, join_cards
from cardhouse.runtime.scratch import materialize
from cardhouse.sources.dataset import TableSource
from cardhouse.sources.warehouse import Draft, get_partition_values
from cardhouse.streaming.lookups import with_cached_card_documents
from cardhouse.streaming.runner import Sink
from cardhouse.tables import DATE, TEXT, TIME, Table, partition_by_hash

# Maximum number of passports to push down as a filter, so that file statistics can skip data within their buckets.
MAX_LOOKUPS = 500


def _earliest(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*entries.drop("entry_dt").columns).agg(
        F.min("entry_dt").alias("entry_dt")
    )


_PASSPORT_USE_SCHEMA = {
    "trans_id": TEXT,
    "event_dt": TIME,
    "client": TEXT,
    "passport": TEXT,
}
_PASSPORT_PARTITIONING = partition_by_hash("passport", buckets=32)
PASSPORT_USES = Table("passport_uses", _PASSPORT_USE_SCHEMA, _PASSPORT_PARTITIONING)
# An entry and its alerts are appended only if it is the first for its passport or predates all previous ones.
EARLIEST_ENTRIES = Table(
    "earliest_entries",
    {"passport": TEXT, "entry_dt": DATE},
    _PASSPORT_PARTITIONING,
    fold=_earliest,
)
BLACKLIST_ALERTS = Table(
    "blacklist_alerts", _PASSPORT_USE_SCHEMA | {"entry_dt": DATE}, fold=_earliest
)


def match_blacklist(
    transactions: DataFrame, entries: DataFrame, tables: TableSource, sink: Sink
) -> StreamingQuery:
    """Maintain `BLACKLIST_ALERTS`: each transaction on a blacklisted passport, with the earliest known entry date.

    `entries` must have `passport` and `entry_date` columns. Both streams run in one query and share its progress.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        _process_blacklist_entries(
            draft,
            batch_df.where("passport IS NOT NULL").select(*EARLIEST_ENTRIES.columns),
        )
        cardholders = card_documents(with_cached_card_documents(draft, tables)).where(
            "passport IS NOT NULL"
        )
        _process_passport_uses(
            draft,
            join_cards(
                batch_df.where("trans_id IS NOT NULL").drop("passport"),
                cardholders,
                "inner",
            ),
        )

    valid_transactions = transactions.selectExpr(
        "trans_id", "trans_date AS event_dt", "card_num"
    ).dropna()
    valid_entries = entries.selectExpr("passport", "entry_date AS entry_dt").dropna()
    return sink.start(
        BLACKLIST_ALERTS, union_all([valid_transactions, valid_entries]), process_batch
    )


def _process_blacklist_entries(draft: Draft, entries: DataFrame) -> None:
    """Store new or backdated blacklist entries and alert on the matching passport uses in their buckets."""
    incoming = materialize(_earliest(entries))
    existing = draft.read(
        EARLIEST_ENTRIES, get_partition_values(EARLIEST_ENTRIES, incoming)
    ).toDF("passport", "known_dt")
    updates = incoming.join(existing, "passport", "left").where(
        "known_dt IS NULL OR entry_dt < known_dt"
    )
    new_entries, buckets = _append_and_read_back(draft, EARLIEST_ENTRIES, updates)
    if buckets:
        passport_uses = draft.read(PASSPORT_USES, buckets)
        if len(lookup_entries := new_entries.head(MAX_LOOKUPS + 1)) <= MAX_LOOKUPS:
            passport_uses = passport_uses.where(
                is_any_of("passport", [entry.passport for entry in lookup_entries])
            )
        draft.append(
            BLACKLIST_ALERTS, _match_blacklisted_uses(passport_uses, new_entries)
        )


def _process_passport_uses(draft: Draft, passport_uses: DataFrame) -> None:
    new_uses, buckets = _append_and_read_back(draft, PASSPORT_USES, passport_uses)
    if buckets:
        draft.append(
            BLACKLIST_ALERTS,
            _match_blacklisted_uses(new_uses, draft.read(EARLIEST_ENTRIES, buckets)),
        )


def _append_and_read_back(
    draft: Draft, table: Table, df: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Append `df` to a table and return the appended rows, read back from storage, along with their buckets."""
    new_folders = draft.append(table, df.select(*table.columns))
    return draft.scan(table, new_folders), [folder.partition for folder in new_folders]


def _match_blacklisted_uses(passport_uses: DataFrame, entries: DataFrame) -> DataFrame:
    return join_dimension(
        passport_uses, entries, "passport", "inner", spread_by="trans_id"
    ).where("event_dt >= entry_dt")
