"""Standalone entry points for each nightly load, including its staging, quarantine and publish steps.

Each load reads the Parquet tables at `location` without modifying them and writes to the warehouse
at `output`, by default a new one in the shared folder. Tables missing from the warehouse are first
imported from `location`. Parent dimensions are not loaded first, so a foreign key is valid if it
exists in either the stored dimension or its pending input.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardhouse import tables as T
from cardhouse.functions.times import moment
from cardhouse.operators.joins import union_all
from cardhouse.operators.screening import refused
from cardhouse.plans.defaults import BATCH_DATE
from cardhouse.plans.loading import dimensions
from cardhouse.plans.loading.blacklist import load_blacklist
from cardhouse.plans.loading.dimension_loads import DimensionLoad
from cardhouse.plans.loading.dimensions import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    TERMINALS,
    Dimension,
    get_expected_keys,
)
from cardhouse.plans.loading.startup import import_existing_tables, run_initial_load
from cardhouse.plans.loading.transactions import (
    load_transactions,
    get_file_loaded_facts,
    validate_transactions,
)
from cardhouse.sources.dataset import Dataset
from cardhouse.sources.feed_tables import (
    read_blacklist_feed,
    read_terminal_feed,
    read_transaction_feed,
)
from cardhouse.sources.warehouse import Warehouse


def warehouse_first_load(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Initialize an empty warehouse from the source and earliest terminal snapshot; return a row per loaded record."""
    inputs = Dataset(spark, location)
    warehouse = Warehouse.at_or_scratch(spark, output)
    terminals_df = read_terminal_feed(inputs)
    first_date = terminals_df.agg(F.min("batch_date")).first()[0] or BATCH_DATE
    run_initial_load(
        warehouse,
        inputs,
        terminals_df.where(F.col("batch_date") == first_date),
        first_date,
    )
    return union_all(
        warehouse.read(dimension.table).selectExpr(
            f"'{dimension.name}' AS dimension",
            f"{dimension.key} AS business_key",
            f"CAST({dimension.parent_column or 'NULL'} AS STRING) AS parent_key",
            "create_dt",
            "update_dt",
        )
        for dimension in dimensions.ALL_DIMENSIONS
    )


def source_extract(
    spark: SparkSession,
    location: str,
    day: date = BATCH_DATE,
    output: str | None = None,
) -> DataFrame:
    """Stage the source rows changed after their watermarks and return one row per staged record."""
    inputs, warehouse = _init_load(spark, location, output, T.DIM_CLIENTS, T.DIM_CARDS)
    with warehouse.draft() as draft:
        watermarks = {
            dimension: dimensions.stage_extract(draft, inputs, dimension, day)
            for dimension in dimensions.EXTRACTED_DIMENSIONS
        }
    return union_all(
        warehouse.read(dimension.staging).select(
            F.lit(dimension.source.name).alias("source"),
            F.col(dimension.key).alias("business_key"),
            dimensions.changed_at().alias("changed_at"),
            moment(watermark_ts).alias("watermark"),
        )
        for dimension, watermark_ts in watermarks.items()
    )


def clients_dim_load(
    spark: SparkSession,
    location: str,
    day: date = BATCH_DATE,
    output: str | None = None,
) -> DataFrame:
    """Upsert changed clients and return the client dimension."""
    return _load_extracted_dimension(
        spark, location, output, CLIENTS, T.DIM_CLIENTS, day
    )


def clients_history_load(
    spark: SparkSession,
    location: str,
    day: date = BATCH_DATE,
    output: str | None = None,
) -> DataFrame:
    """Close the current versions of changed clients, insert new versions, and return the client history."""
    return _load_extracted_dimension(
        spark, location, output, CLIENTS, T.DIM_CLIENTS_HIST, day
    )


def accounts_dim_load(
    spark: SparkSession,
    location: str,
    day: date = BATCH_DATE,
    output: str | None = None,
) -> DataFrame:
    """Upsert changed accounts that reference a known client and return the account dimension."""
    return _load_extracted_dimension(
        spark, location, output, ACCOUNTS, T.DIM_ACCOUNTS, day
    )


def accounts_history_load(
    spark: SparkSession,
    location: str,
    day: date = BATCH_DATE,
    output: str | None = None,
) -> DataFrame:
    """Add a version for each account whose contract end date or owner changed, and return the account history."""
    return _load_extracted_dimension(
        spark, location, output, ACCOUNTS, T.DIM_ACCOUNTS_HIST, day
    )


def cards_dim_load(
    spark: SparkSession,
    location: str,
    day: date = BATCH_DATE,
    output: str | None = None,
) -> DataFrame:
    """Upsert changed cards that reference a known account and return the card dimension."""
    return _load_extracted_dimension(spark, location, output, CARDS, T.DIM_CARDS, day)


def cards_history_load(
    spark: SparkSession,
    location: str,
    day: date = BATCH_DATE,
    output: str | None = None,
) -> DataFrame:
    """Add versions for new, reassigned and reactivated cards, and return the card history."""
    return _load_extracted_dimension(
        spark, location, output, CARDS, T.DIM_CARDS_HIST, day
    )


def terminals_dim_load(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Apply all pending daily snapshots and return the terminal dimension."""
    return _load_terminals(spark, location, output, T.DIM_TERMINALS)


def terminals_history_load(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Apply all pending daily snapshots and return the terminal history."""
    return _load_terminals(spark, location, output, T.DIM_TERMINALS_HIST)


def blacklist_load(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Rebuild the blacklist from all archived and pending batches and return it."""
    warehouse = Warehouse.at_or_scratch(spark, output)
    with warehouse.draft() as draft:
        draft.clear(T.FACT_BLACKLIST)
        draft.replace(T.STG_BLACKLIST, read_blacklist_feed(Dataset(spark, location)))
        load_blacklist(draft)
    return warehouse.read(T.FACT_BLACKLIST)


def transactions_load(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Load the pending transaction files and return the fact rows that were loaded from files."""
    inputs, warehouse = _init_load(spark, location, output, T.FACT_TRANSACTIONS)
    with warehouse.draft() as draft:
        draft.replace(T.LANDED_LINES, read_transaction_feed(inputs))
        load_transactions(
            draft,
            get_expected_keys(CARDS, inputs),
            get_expected_keys(TERMINALS, inputs),
        )
    return get_file_loaded_facts(warehouse.read(T.FACT_TRANSACTIONS))


def transactions_quarantine(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Quarantine and return rejected raw transactions, each with its first rejection reason and occurrence count."""
    inputs, warehouse = _init_load(spark, location, output, T.FACT_TRANSACTIONS)
    with warehouse.draft() as draft:
        draft.replace(T.LANDED_LINES, read_transaction_feed(inputs))
        validated_df = validate_transactions(
            draft,
            get_expected_keys(CARDS, inputs),
            get_expected_keys(TERMINALS, inputs),
        )
        draft.replace_partitions(
            T.REJ_TRANSACTIONS, refused(validated_df), draft.partitions(T.LANDED_LINES)
        )
    quarantined_df = warehouse.read(T.REJ_TRANSACTIONS)
    return quarantined_df.select(
        F.col("batch_date").alias("file_date"),
        *T.RAW_TRANSACTION_COLUMNS,
        "reason",
        "copies",
    )


def _init_load(
    spark: SparkSession, location: str, output: str | None, *tables: T.Table
) -> tuple[Dataset, Warehouse]:
    inputs = Dataset(spark, location)
    warehouse = Warehouse.at_or_scratch(spark, output)
    import_existing_tables(warehouse, inputs, tables)
    return inputs, warehouse


def _load_extracted_dimension(
    spark: SparkSession,
    location: str,
    output: str | None,
    dimension: Dimension,
    target: T.Table,
    day: date,
) -> DataFrame:
    inputs, warehouse = _init_load(
        spark, location, output, dimension.watermark_of, target
    )
    parent_keys_df = (
        get_expected_keys(dimension.parent, inputs) if dimension.parent else None
    )
    with warehouse.draft() as draft:
        dimensions.stage_extract(draft, inputs, dimension, day)
        DimensionLoad(draft, dimension, parent_keys_df, only=target).write()
    return warehouse.read(target)


def _load_terminals(
    spark: SparkSession, location: str, output: str | None, target: T.Table
) -> DataFrame:
    inputs, warehouse = _init_load(spark, location, output, target)
    with warehouse.draft() as draft:
        draft.replace(T.STG_TERMINALS, read_terminal_feed(inputs))
        DimensionLoad(draft, TERMINALS, only=target).write()
    return warehouse.read(target)
