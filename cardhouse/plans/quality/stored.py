"""Integrity checks on warehouse tables. Run them on external tables before importing those into the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardhouse import tables as T
from cardhouse.functions.operations import is_success
from cardhouse.operators.joins import union_all
from cardhouse.sources.dataset import open_tables

PRIMARY_KEY_TABLES = (*T.DIMENSION_TABLES, T.FACT_TRANSACTIONS)
# (child table, foreign key column, referenced dimension)
FOREIGN_KEYS = (
    (T.DIM_ACCOUNTS, "client", T.DIM_CLIENTS),
    (T.DIM_CARDS, "account_num", T.DIM_ACCOUNTS),
    (T.FACT_TRANSACTIONS, "card_num", T.DIM_CARDS),
    (T.FACT_TRANSACTIONS, "terminal", T.DIM_TERMINALS),
)


def warehouse_integrity_check(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per primary or foreign key that the jobs rely on, with counts of violating values and rows."""
    tables = open_tables(spark, location)

    def count_by_value(table: T.Table, column: str) -> DataFrame:
        return (
            tables.read(table)
            .groupBy(F.col(column).alias("value"))
            .agg(F.count("*").alias("uses"))
        )

    def summarize_violations(
        table: T.Table,
        column: str,
        kind: str,
        value_counts: DataFrame,
        is_violation: str,
    ) -> DataFrame:
        return value_counts.selectExpr(
            f"'{table.name}' AS table_name",
            f"'{column}' AS column_name",
            f"'{kind}' AS kind",
            "coalesce(sum(uses), 0) AS row_count",
            f"count_if({is_violation}) AS broken_values",
            f"coalesce(sum(uses) FILTER (WHERE {is_violation}), 0) AS broken_rows",
            f"min(value) FILTER (WHERE {is_violation}) AS example",
        )

    def check_primary_key(table: T.Table) -> DataFrame:
        return summarize_violations(
            table,
            table.key,
            "primary_key",
            count_by_value(table, table.key),
            "uses > 1 OR value IS NULL",
        )

    def check_foreign_key(table: T.Table, column: str, parent: T.Table) -> DataFrame:
        parent_keys = (
            tables.read(parent)
            .selectExpr(f"{parent.key} AS value", "true AS is_known")
            .distinct()
        )
        joined = count_by_value(table, column).join(parent_keys, "value", "left")
        return summarize_violations(
            table,
            column,
            "foreign_key",
            joined,
            "value IS NOT NULL AND is_known IS NULL",
        )

    return union_all(
        [
            *map(check_primary_key, PRIMARY_KEY_TABLES),
            *(check_foreign_key(*foreign_key) for foreign_key in FOREIGN_KEYS),
        ]
    )


def double_swipes(spark: SparkSession, location: str) -> DataFrame:
    """Find successful transactions duplicated under different IDs, with the excess amount booked.

    These duplicates pass every key check because they match on card, time, terminal, type and amount but not on ID.
    """
    match_columns = ["card_num", "trans_date", "terminal", "oper_type", "amt"]
    transactions = (
        open_tables(spark, location)
        .read(T.FACT_TRANSACTIONS)
        .where(is_success())
        .dropna(subset=match_columns)
    )
    return (
        transactions.groupBy(match_columns)
        .agg(
            F.count("*").alias("copies"),
            F.min("trans_id").alias("first_id"),
            F.max("trans_id").alias("last_id"),
        )
        .where("copies > 1")
        .withColumn("excess_amount", F.expr("amt * (copies - 1)").cast(T.TOTAL))
    )
