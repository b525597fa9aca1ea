"""Cache the card-to-blacklist joins so they run once per source table version instead of once per micro-batch."""

import hashlib

from cardhouse import tables as T
from cardhouse.plans.fraud.holders import CARD_DOCUMENTS, card_documents
from cardhouse.sources.dataset import OverlaySource, TableSource
from cardhouse.sources.warehouse import Draft, Warehouse

CARD_LOOKUP_TABLES = (T.DIM_CARDS, T.DIM_ACCOUNTS, T.DIM_CLIENTS, T.FACT_BLACKLIST)


def with_cached_card_documents(draft: Draft, tables: TableSource) -> TableSource:
    """Return the current tables, with `CARD_DOCUMENTS` cached in the stream's own warehouse.

    For a `Warehouse`, the cache is refreshed when a load changes the lookup tables. Other sources are assumed static.
    """
    folders = []
    if isinstance(tables, Warehouse):
        tables = tables.snapshot()
        folders = [
            tables.folders(table) for table in CARD_LOOKUP_TABLES if tables.has(table)
        ]
    version = hashlib.sha256(repr(folders).encode()).hexdigest()
    if draft.progress.get(CARD_DOCUMENTS.name) != version:
        draft.replace(CARD_DOCUMENTS, card_documents(tables))
        draft.progress[CARD_DOCUMENTS.name] = version
    return OverlaySource(tables, {CARD_DOCUMENTS: draft.read(CARD_DOCUMENTS)})
