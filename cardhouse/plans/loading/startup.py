"""Bootstrap a warehouse with an initial load or by importing existing tables."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardhouse import tables as T
from cardhouse.plans.loading import dimensions
from cardhouse.plans.loading.blacklist import load_blacklist
from cardhouse.plans.loading.dimension_loads import prepare_dimension_loads
from cardhouse.runtime.session import run_concurrently
from cardhouse.sources.dataset import Dataset, TableSource
from cardhouse.sources.drop_folder import ARCHIVED
from cardhouse.sources.feed_tables import read_blacklist_feed
from cardhouse.sources.warehouse import Draft, Warehouse


def run_initial_load(
    warehouse: Warehouse, source: TableSource, terminals: DataFrame, batch_date: date
) -> None:
    """Create all tables and load the dimension and history tables from the source and a staged terminal snapshot."""
    with warehouse.draft() as draft:
        if draft.version:
            raise ValueError(f"{warehouse.root} has been started already")
        draft.create(*T.WAREHOUSE_TABLES)
        run_concurrently(
            draft.spark,
            partial(draft.replace, T.STG_TERMINALS, terminals),
            *(
                partial(dimensions.stage_extract, draft, source, dimension, batch_date)
                for dimension in dimensions.EXTRACTED_DIMENSIONS
            ),
        )
        run_concurrently(
            draft.spark,
            *(
                load.write
                for load in prepare_dimension_loads(
                    draft, dimensions.EXTRACTED_DIMENSIONS
                ).values()
            ),
        )


def import_existing_tables(
    warehouse: Warehouse, stored: Dataset, tables: Collection[T.Table] = T.CORE_TABLES
) -> None:
    """Import the existing Parquet `tables` that are missing from the warehouse.

    Dimensions and facts are attached in place. History tables and the report are copied into the
    warehouse layout. A missing history table is seeded from its dimension, and a missing blacklist
    is rebuilt from the archived feed files.
    """
    with warehouse.draft() as draft:
        missing_tables = {table for table in tables if not draft.has(table)}
        draft.create(*missing_tables)
        run_concurrently(
            draft.spark,
            *(partial(_import_table, draft, stored, table) for table in missing_tables),
        )


def _import_table(draft: Draft, stored: Dataset, table: T.Table) -> None:
    dimensions_by_history = {
        dimension.history: dimension for dimension in dimensions.ALL_DIMENSIONS
    }
    if table in dimensions_by_history:
        draft.replace(
            table, dimensions.get_initial_history(dimensions_by_history[table], stored)
        )
    elif table in (*T.DIMENSION_TABLES, T.FACT_TRANSACTIONS):
        draft.attach(table, stored.path(table))
    elif stored.has(table):
        draft.replace(table, stored.read(table))
    elif table is T.FACT_BLACKLIST and stored.has(T.BLACKLIST_FEED):
        draft.replace(
            T.STG_BLACKLIST,
            read_blacklist_feed(stored).where(F.col("file_name").endswith(ARCHIVED)),
        )
        load_blacklist(draft)
