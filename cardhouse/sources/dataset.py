"""Read-only table sources: a folder of Parquet tables, a published warehouse or a database."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from cardhouse.runtime.files import FileSystemClient
from cardhouse.sources.warehouse import Warehouse
from cardhouse.tables import SRC_ACCOUNTS, SRC_CARDS, SRC_CLIENTS, Table


class TableSource(Protocol):
    """Interface for reading tables with their declared schemas, optionally filtered to the given `partitions`."""

    def has(self, table: Table) -> bool: ...

    def read(self, table: Table, partitions: Collection | None = None) -> DataFrame: ...


@dataclass(frozen=True)
class Dataset:
    """A folder that stores each table as `<name>.parquet`, either a single file or a folder of files."""

    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def has(self, table: Table) -> bool:
        return FileSystemClient(self.spark).exists(self.path(table))

    def read(self, table: Table, partitions: Collection | None = None) -> DataFrame:
        return table.restrict(
            self.spark.read.schema(table.schema).parquet(self.path(table)), partitions
        )


@dataclass(frozen=True)
class JdbcSource:
    """JDBC source for the operational database, mapping `src_cards` to `<schema>.cards`, and so on.

    `options` apply to every read (url, user, password). `table_options` apply per table, such as
    partitionColumn, bounds and numPartitions for a parallel read. Filters on the result, such as
    the extract watermark, are pushed down to the database.
    """

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    schema: str = "info"
    table_options: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    def options_for(self, table: Table) -> dict[str, str]:
        return {
            "dbtable": f"{self.schema}.{table.name.removeprefix('src_')}",
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **self.options,
            **self.table_options.get(table.name, {}),
        }

    def has(self, table: Table) -> bool:
        return table in (SRC_CLIENTS, SRC_ACCOUNTS, SRC_CARDS)

    def read(self, table: Table, partitions: Collection | None = None) -> DataFrame:
        df = self.spark.read.format("jdbc").options(**self.options_for(table)).load()
        return table.restrict(table.conform(df.select(*table.columns)), partitions)


@dataclass(frozen=True)
class OverlaySource:
    """A source that adds or overrides tables of a base source with the given DataFrames."""

    base: TableSource
    tables: Mapping[Table, DataFrame]

    def has(self, table: Table) -> bool:
        return table in self.tables or self.base.has(table)

    def read(self, table: Table, partitions: Collection | None = None) -> DataFrame:
        if table in self.tables:
            return table.restrict(self.tables[table], partitions)
        return self.base.read(table, partitions)


def open_tables(spark: SparkSession, location: str) -> TableSource:
    """Return the latest warehouse snapshot at `location`, or a `Dataset` if none has been published."""
    snapshot = Warehouse(spark, location).snapshot()
    return snapshot if snapshot.version else Dataset(spark, location)
