"""Compact daily fact partitions fragmented by nightly appends and late-arriving rows."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cardhouse import tables as T
from cardhouse.functions.operations import sum_amounts
from cardhouse.operators.screening import get_valid_records
from cardhouse.plans.loading.dimensions import CARDS, TERMINALS, get_expected_keys
from cardhouse.plans.loading.startup import import_existing_tables
from cardhouse.plans.loading.stored_ids import append_facts
from cardhouse.plans.loading.transactions import (
    validate_transactions,
    parse_transactions,
)
from cardhouse.runtime.scratch import materialize
from cardhouse.sources.dataset import Dataset
from cardhouse.sources.feed_tables import read_transaction_feed
from cardhouse.sources.warehouse import Warehouse


class RewriteMismatchError(RuntimeError):
    """Raised when rewritten rows do not match the originals. Nothing is published."""


def compact_tables(warehouse: Warehouse, *tables: T.Table) -> None:
    """Compact each partition into one directory, rewriting only fragmented partitions and imported rows.

    The new directories are read back and must match the originals in row count and checksum before being published.
    """
    with warehouse.draft() as draft:
        before = warehouse.snapshot(draft.version)
        for table in tables:
            draft.move_in(table)
            draft.compact(table)
        for table in draft.written:
            if _compute_checksum(before.apart_from(draft, table)) != _compute_checksum(
                draft.apart_from(before, table)
            ):
                raise RewriteMismatchError(table.name)


def compute_daily_totals(facts_df: DataFrame) -> DataFrame:
    """Compute control totals per transaction date, with a separate group for null timestamps."""
    return facts_df.groupBy(F.col("trans_date").cast("date").alias("trans_day")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("card_num").alias("card_count"),
        F.count("fraud_label").alias("reviewed_rows"),
        F.min("trans_id").alias("first_id"),
        F.max("trans_id").alias("last_id"),
        sum_amounts("amt").alias("amount_sum"),
    )


def facts_compaction(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Append each pending date's transactions to the fact table in `output`, compact it, and return daily totals."""
    inputs = Dataset(spark, location)
    warehouse = Warehouse.at_or_scratch(spark, output)
    import_existing_tables(warehouse, inputs, [T.FACT_TRANSACTIONS])
    with warehouse.draft() as draft:
        draft.replace(T.LANDED_LINES, read_transaction_feed(inputs))
        validated_df = validate_transactions(
            draft,
            get_expected_keys(CARDS, inputs),
            get_expected_keys(TERMINALS, inputs),
        )
        new_facts_df = materialize(parse_transactions(get_valid_records(validated_df)))
        for day in draft.partitions(T.LANDED_LINES):
            append_facts(draft, new_facts_df.where(f"file_date = DATE '{day}'"))
    compact_tables(warehouse, T.FACT_TRANSACTIONS)
    return compute_daily_totals(warehouse.read(T.FACT_TRANSACTIONS))


def _compute_checksum(df: DataFrame) -> Row:
    """Return the row count and sum of row hashes. Spark's hash skips nulls, so null flags are hashed too."""
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    return df.agg(F.count("*"), F.sum(row_hash.cast("decimal(38,0)"))).first()
