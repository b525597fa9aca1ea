"""Definitions of the four dimensions, and incremental extraction from the operational system."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardhouse import tables as T
from cardhouse.functions.times import moment
from cardhouse.operators.scd import as_current_versions
from cardhouse.operators.screening import known_keys
from cardhouse.sources.dataset import TableSource
from cardhouse.sources.feed_tables import read_terminal_feed
from cardhouse.sources.warehouse import Draft

# Default watermark for a dimension that has no updated rows.
INITIAL_WATERMARK = datetime(1000, 1, 1)


@dataclass(frozen=True)
class Dimension:
    """Table configuration for a dimension. Its `source`, if set, is extracted using the watermark of `watermark_of`."""

    name: str
    table: T.Table
    history: T.Table
    staging: T.Table
    quarantine: T.Table
    source: T.Table | None = None
    watermark_of: T.Table | None = None
    parent: "Dimension | None" = None
    parent_column: str | None = None

    @property
    def record(self) -> str:
        """The singular form of the dimension name."""
        return self.name.removesuffix("s")

    @property
    def key(self) -> str:
        return self.table.key

    @property
    def tracked(self) -> list[str]:
        """The columns compared for change detection."""
        return [
            name
            for name in self.table.columns
            if name not in (self.key, "create_dt", "update_dt")
        ]

    def read_source(self, source: TableSource) -> DataFrame:
        """Read the operational table and rename its columns to match the warehouse schema."""
        return source.read(self.source).toDF(*self.table.columns)


CLIENTS = Dimension(
    "clients",
    T.DIM_CLIENTS,
    T.DIM_CLIENTS_HIST,
    T.STG_CLIENTS,
    T.REJ_CLIENTS,
    source=T.SRC_CLIENTS,
    watermark_of=T.DIM_CLIENTS,
)
# Accounts are extracted using the cards watermark to keep the two dimensions in sync.
ACCOUNTS = Dimension(
    "accounts",
    T.DIM_ACCOUNTS,
    T.DIM_ACCOUNTS_HIST,
    T.STG_ACCOUNTS,
    T.REJ_ACCOUNTS,
    source=T.SRC_ACCOUNTS,
    watermark_of=T.DIM_CARDS,
    parent=CLIENTS,
    parent_column="client",
)
CARDS = Dimension(
    "cards",
    T.DIM_CARDS,
    T.DIM_CARDS_HIST,
    T.STG_CARDS,
    T.REJ_CARDS,
    source=T.SRC_CARDS,
    watermark_of=T.DIM_CARDS,
    parent=ACCOUNTS,
    parent_column="account_num",
)
TERMINALS = Dimension(
    "terminals", T.DIM_TERMINALS, T.DIM_TERMINALS_HIST, T.STG_TERMINALS, T.REJ_TERMINALS
)

# Parents come before their children.
EXTRACTED_DIMENSIONS = (CLIENTS, ACCOUNTS, CARDS)
ALL_DIMENSIONS = (*EXTRACTED_DIMENSIONS, TERMINALS)


def changed_at() -> Column:
    return F.coalesce("update_dt", "create_dt")


def watermark(tables: TableSource, dimension: Dimension) -> datetime:
    return (
        tables.read(dimension.watermark_of).agg(F.max("update_dt")).first()[0]
        or INITIAL_WATERMARK
    )


def changed_after(watermark_ts: datetime) -> Column:
    """Return `changed_at() > watermark_ts` in a form that supports Parquet and JDBC predicate pushdown."""
    cutoff = moment(watermark_ts)
    return (F.col("update_dt") > cutoff) | (
        F.isnull("update_dt") & (F.col("create_dt") > cutoff)
    )


def extract(
    source: TableSource, dimension: Dimension, watermark_ts: datetime, batch_date: date
) -> DataFrame:
    """Return the source rows changed after `watermark_ts`, tagged with the batch date for staging."""
    return (
        dimension.read_source(source)
        .where(changed_after(watermark_ts))
        .withColumn("batch_date", F.lit(batch_date))
    )


def stage_extract(
    draft: Draft, source: TableSource, dimension: Dimension, batch_date: date
) -> datetime:
    """Overwrite the staging table with source rows changed after the watermark, and return that watermark."""
    watermark_ts = watermark(draft, dimension)
    draft.replace(
        dimension.staging, extract(source, dimension, watermark_ts, batch_date)
    )
    return watermark_ts


def get_expected_keys(dimension: Dimension, tables: TableSource) -> DataFrame:
    """Return the `known_keys` from a dimension's existing rows and pending input, without loading it."""
    pending_df = (
        tables.read(dimension.source)
        if dimension.source
        else read_terminal_feed(tables)
    )
    return known_keys(tables.read(dimension.table), pending_df)


def get_initial_history(dimension: Dimension, tables: TableSource) -> DataFrame:
    """Return the history table if it exists, otherwise one current version per dimension row."""
    if tables.has(dimension.history):
        return tables.read(dimension.history)
    return as_current_versions(tables.read(dimension.table)).select(
        *dimension.history.columns
    )
