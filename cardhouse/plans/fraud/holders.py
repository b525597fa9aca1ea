"""Enrich transactions with cardholder details and terminal cities.

The card, account, client and blacklist tables are joined to each other first, so the much larger
transactions table needs only one join to the result.
"""

import hashlib
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardhouse import tables as T
from cardhouse.operators.joins import (
    join_dimension,
    probe_bitmap_filter,
    join_summary,
    build_bitmap_filter,
)
from cardhouse.operators.skew import SaltingStrategy
from cardhouse.operators.timeline import Timeline
from cardhouse.runtime.scratch import materialize
from cardhouse.runtime.sizes import is_broadcastable, joins_large_tables
from cardhouse.sources.dataset import OverlaySource, TableSource, open_tables
from cardhouse.sources.feed_tables import read_all_blacklist_entries
from cardhouse.sources.warehouse import Draft

# Cardholder columns included in alerts.
CONTACT_COLUMNS = ("passport", "fio", "phone")
# Denormalized card, account, client and blacklist data, materialized by jobs that join to it repeatedly.
CARD_DOCUMENTS = T.Table(
    "card_documents",
    dict.fromkeys(("card_num", "account_num", "client", *CONTACT_COLUMNS), T.TEXT)
    | dict.fromkeys(("valid_to", "passport_valid_to", "blocked_from"), T.DATE),
)
# The same data without the blacklist, and its warehouse cache. Only `with_cached_holders` checks cache freshness.
CARD_HOLDERS = T.Table(
    "card_holders",
    {
        name: dtype
        for name, dtype in CARD_DOCUMENTS.columns.items()
        if name != "blocked_from"
    },
)
CACHED_HOLDERS = T.Table("stored_holders", CARD_HOLDERS.columns)


def get_card_owners(tables: TableSource) -> DataFrame:
    """Return each card with its `account_num`, the account's `client` and the contract's `valid_to`."""
    accounts = tables.read(T.DIM_ACCOUNTS).select("account_num", "client", "valid_to")
    return join_dimension(
        tables.read(T.DIM_CARDS).select("card_num", "account_num"),
        accounts,
        "account_num",
    )


def get_card_clients(tables: TableSource) -> DataFrame:
    cards = (
        tables.read(CARD_DOCUMENTS)
        if tables.has(CARD_DOCUMENTS)
        else get_card_owners(tables)
    )
    return cards.select("card_num", "client")


def client_detail_columns() -> list[Column | str]:
    """Return the client columns aliased to match the alert schema; `fio` is the full name."""
    return [
        F.col("client_id").alias("client"),
        F.col("passport_num").alias("passport"),
        "passport_valid_to",
        F.concat_ws(" ", "last_name", "first_name", "patrinymic").alias("fio"),
        "phone",
    ]


def card_holders(tables: TableSource) -> DataFrame:
    if tables.has(CARD_HOLDERS):
        return tables.read(CARD_HOLDERS)
    return join_dimension(
        get_card_owners(tables),
        tables.read(T.DIM_CLIENTS).select(*client_detail_columns()),
        "client",
    )


def with_cached_holders(draft: Draft) -> TableSource:
    """Return the draft's tables, caching the card, account and client join when its inputs are large.

    The cache is rebuilt only when one of the three dimensions changes.
    """
    holders = card_holders(draft)
    if not joins_large_tables(holders):
        return draft
    folders = [
        draft.folders(table) for table in (T.DIM_CARDS, T.DIM_ACCOUNTS, T.DIM_CLIENTS)
    ]
    version = hashlib.sha256(repr(folders).encode()).hexdigest()
    if draft.progress.get(CACHED_HOLDERS.name) != version:
        draft.replace(CACHED_HOLDERS, holders)
        draft.progress[CACHED_HOLDERS.name] = version
    return OverlaySource(draft, {CARD_HOLDERS: draft.read(CACHED_HOLDERS)})


def get_blacklisted_passports(tables: TableSource) -> DataFrame:
    """Return the earliest `blocked_from` per `passport` from the blacklist table, falling back to all feed batches."""
    entries = (
        tables.read(T.FACT_BLACKLIST)
        if tables.has(T.FACT_BLACKLIST)
        else read_all_blacklist_entries(tables)
    )
    return entries.groupBy(F.col("passport_num").alias("passport")).agg(
        F.min("entry_dt").alias("blocked_from")
    )


def card_documents(tables: TableSource) -> DataFrame:
    """Return each card with its cardholder and the three dates used by the document rule."""
    if tables.has(CARD_DOCUMENTS):
        return tables.read(CARD_DOCUMENTS)
    return join_summary(
        card_holders(tables), get_blacklisted_passports(tables), "passport"
    )


def prefilter_cards(transactions: DataFrame, tables: TableSource) -> TableSource:
    """Prune most cards not referenced by `transactions` with a bitmap filter, without shuffling the cards.

    The returned tables are only valid for evaluating these transactions.
    """
    cards = card_documents(tables)
    card_hash = F.xxhash64("card_num")
    if is_broadcastable(cards):
        return tables
    flagged = probe_bitmap_filter(
        cards,
        materialize(build_bitmap_filter(transactions, card_hash)),
        card_hash,
        "_used",
    )
    return OverlaySource(tables, {CARD_DOCUMENTS: flagged.where("_used").drop("_used")})


def get_terminal_cities(tables: TableSource) -> DataFrame:
    return tables.read(T.DIM_TERMINALS).selectExpr(
        "terminal_id AS terminal", "terminal_city AS city"
    )


def with_holder(
    df: DataFrame, tables: TableSource, spread: SaltingStrategy
) -> DataFrame:
    """Add the cardholder's `CONTACT_COLUMNS` to each row; `fio` is empty when no cardholder matches."""
    contacts = card_holders(tables).select("card_num", *CONTACT_COLUMNS)
    return join_dimension(df, contacts, "card_num", spread_by=spread).fillna(
        {"fio": ""}
    )


def join_cards(
    transactions: DataFrame, cards: DataFrame, how: str = "left"
) -> DataFrame:
    return join_dimension(transactions, cards, "card_num", how, spread_by="trans_id")


def with_city(transactions: DataFrame, tables: TableSource) -> DataFrame:
    return join_dimension(
        transactions, get_terminal_cities(tables), "terminal", spread_by="trans_id"
    )


def detect_skewed_keys(transactions: DataFrame) -> SaltingStrategy:
    """Return a salting strategy for skewed card and terminal keys, measured once before any joins."""
    return SaltingStrategy(transactions, "trans_id", ["card_num"], ["terminal"])


def with_cards_and_city(
    transactions: DataFrame,
    cards: DataFrame,
    tables: TableSource,
    how: str = "left",
    spread: SaltingStrategy | None = None,
) -> DataFrame:
    spread = spread or detect_skewed_keys(transactions)
    enriched = join_dimension(
        transactions, get_terminal_cities(tables), "terminal", spread_by=spread
    )
    return join_dimension(enriched, cards, "card_num", how, spread_by=spread)


def sightings(
    transactions: DataFrame, tables: TableSource, *extra_columns: str
) -> DataFrame:
    """Return client location events with `trans_id`, `client`, `trans_date`, `city` and any `extra_columns`."""
    events = with_cards_and_city(transactions, get_card_clients(tables), tables)
    events = events.where("client IS NOT NULL AND trans_date IS NOT NULL")
    return events.select("trans_id", "client", "trans_date", "city", *extra_columns)


def build_timeline(
    transactions: DataFrame, *keys: str, reach: timedelta | None = None
) -> Timeline:
    """Build a timeline partitioned by `keys` and ordered by transaction time, with `trans_id` as the tiebreaker."""
    return Timeline.of(transactions, keys, "trans_date", "trans_id", reach)


def holder_enrichment(spark: SparkSession, location: str) -> DataFrame:
    """Enrich every transaction with its account, cardholder and city; columns from unmatched joins are null."""
    tables = open_tables(spark, location)
    enriched = with_cards_and_city(
        tables.read(T.FACT_TRANSACTIONS), card_holders(tables), tables
    )
    fact_columns = ["trans_id", "trans_date", "card_num", "amt"]
    holder_columns = ["account_num", "client", "valid_to", *CONTACT_COLUMNS]
    return enriched.fillna({"fio": ""}).select(
        *fact_columns, *holder_columns, F.col("city").alias("terminal_city")
    )
