"""Reconcile full source tables against their dimensions to find what an incremental extract cannot detect."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardhouse.functions.comparisons import is_distinct_from, first_matching_label
from cardhouse.operators.joins import allow_skew_split, union_all
from cardhouse.operators.screening import deduplicate_with_conflict_flag, refused
from cardhouse.plans.defaults import BATCH_DATE
from cardhouse.plans.fraud.holders import get_blacklisted_passports
from cardhouse.plans.loading.dimension_loads import validate_records
from cardhouse.plans.loading.dimensions import (
    CLIENTS,
    EXTRACTED_DIMENSIONS,
    TERMINALS,
    Dimension,
    changed_after,
    get_expected_keys,
    extract,
    watermark,
)
from cardhouse.sources.dataset import TableSource, open_tables
from cardhouse.sources.feed_tables import read_terminal_feed
from cardhouse.tables import DIM_CLIENTS


def reconcile(
    dimension: Dimension, target: TableSource, source: TableSource
) -> DataFrame:
    """Return keys that differ between source and dimension, with the source row, `is_new` and a `status`.

    deleted: the key is missing from the source.
    ambiguous: the source has conflicting rows for the key.
    pending: the next extract will pick up the change.
    missed: the change timestamp is null or not after the watermark, so it will never be extracted.
    """
    key = dimension.key
    values = F.struct(*dimension.tracked)
    source_df = deduplicate_with_conflict_flag(
        dimension.read_source(source),
        [key],
        [*dimension.tracked, "create_dt", "update_dt"],
    )
    target_df = target.read(dimension.table).select(key, values.alias("held"))
    status = first_matching_label(
        {
            "deleted": F.isnull("is_disputed"),
            "ambiguous": F.col("is_disputed"),
            "pending": is_distinct_from(values, "held")
            & changed_after(watermark(target, dimension)),
            "missed": is_distinct_from(values, "held"),
        }
    )
    compared = source_df.join(target_df, key, "full").withColumns(
        {"status": status, "is_new": F.isnull("held")}
    )
    return compared.where("status IS NOT NULL").drop("held", "is_disputed")


def source_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Report deleted, ambiguous, pending and missed clients, accounts and cards; see `reconcile`."""
    tables = open_tables(spark, location)
    return union_all(
        reconcile(dimension, tables, tables).selectExpr(
            f"'{dimension.name}' AS dimension",
            f"{dimension.key} AS business_key",
            "status",
            "is_new",
        )
        for dimension in EXTRACTED_DIMENSIONS
    )


def refused_records(
    spark: SparkSession, location: str, day: date = BATCH_DATE
) -> DataFrame:
    """Find the clients, accounts, cards and terminals that the next loads will reject, so they can be fixed first."""
    tables = open_tables(spark, location)

    def summarize_rejections(dimension: Dimension, staged: DataFrame) -> DataFrame:
        parent_keys = (
            get_expected_keys(dimension.parent, tables) if dimension.parent else None
        )
        return (
            allow_skew_split(refused(validate_records(dimension, staged, parent_keys)))
            .groupBy("batch_date", F.col(dimension.key).alias("business_key"), "reason")
            .agg(
                F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows")
            )
            .select(F.lit(dimension.name).alias("dimension"), "*")
        )

    pending = {
        dim: extract(tables, dim, watermark(tables, dim), day)
        for dim in EXTRACTED_DIMENSIONS
    }
    pending[TERMINALS] = read_terminal_feed(tables)
    return union_all(
        summarize_rejections(dimension, staged) for dimension, staged in pending.items()
    )


def client_field_changes(spark: SparkSession, location: str) -> DataFrame:
    """Return the distinct column-level differences between source and dimension clients, with values as strings."""
    tables = open_tables(spark, location)
    joined = (
        CLIENTS.read_source(tables)
        .alias("new")
        .join(tables.read(DIM_CLIENTS).alias("old"), "client_id")
    )
    fields = ", ".join(
        f"'{name}', string(old.{name}), string(new.{name})" for name in CLIENTS.tracked
    )
    stack_expr = f"stack({len(CLIENTS.tracked)}, {fields}) AS (column_name, old_value, new_value)"
    return allow_skew_split(
        joined.selectExpr("client_id", stack_expr).where(
            is_distinct_from("old_value", "new_value")
        )
    ).distinct()


def shared_passports(spark: SparkSession, location: str) -> DataFrame:
    """Find passports shared by multiple clients, where a single blacklist entry blocks all of them.

    `identities` counts distinct name and birth date combinations; 1 suggests duplicate records of one person.
    """
    tables = open_tables(spark, location)
    blacklist = get_blacklisted_passports(tables).toDF("passport_num", "listed_from")
    clients = tables.read(DIM_CLIENTS).where("passport_num != ''")
    return (
        clients.join(
            clients.groupBy("passport_num").count().where("count > 1"),
            "passport_num",
            "semi",
        )
        .groupBy("passport_num")
        .agg(
            F.count("*").alias("client_count"),
            F.sort_array(F.collect_list("client_id")).alias("client_ids"),
            F.count_distinct(
                F.struct("last_name", "first_name", "patrinymic", "date_of_birth")
            ).alias("identities"),
        )
        .join(blacklist, "passport_num", "left")
    )
