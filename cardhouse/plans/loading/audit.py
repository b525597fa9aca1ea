"""Audit the six loads for a batch date: the outcome of each staged key and the resulting table changes."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardhouse import tables as T
from cardhouse.operators.joins import join_summary, union_all
from cardhouse.plans.loading import dimensions
from cardhouse.runtime.scratch import materialize
from cardhouse.runtime.sizes import is_broadcastable
from cardhouse.sources.warehouse import Snapshot

INVALID_ROWS = T.Table(
    "faulty_rows",
    {
        "business_key": T.TEXT,
        "load_name": T.TEXT,
        "reason": T.TEXT,
        "record": T.TEXT,
        "batch_date": T.DATE,
    },
)


class Load(NamedTuple):
    name: str
    staging: T.Table
    quarantine: T.Table
    target: T.Table


LOAD_SPECS = (
    *(
        Load(dim.name, dim.staging, dim.quarantine, dim.table)
        for dim in dimensions.ALL_DIMENSIONS
    ),
    Load("blacklist", T.STG_BLACKLIST, T.REJ_BLACKLIST, T.FACT_BLACKLIST),
    Load("transactions", T.LANDED_LINES, T.REJ_TRANSACTIONS, T.FACT_TRANSACTIONS),
)


def summarize_staged_keys(
    snapshot: Snapshot, spec: Load, batch_date: date
) -> DataFrame:
    """Return the row count and rejection `reason`, if any, for each staged `business_key`, including null."""
    staged = snapshot.read(spec.staging, [batch_date]).selectExpr(
        f"{spec.staging.key} AS business_key", "1L AS rows"
    )
    rejected = snapshot.read(spec.quarantine, [batch_date]).selectExpr(
        f"{spec.quarantine.key} AS business_key", "reason"
    )
    by_key = union_all([staged, rejected]).groupBy("business_key")
    return by_key.agg(F.sum("rows").alias("rows"), F.min("reason").alias("reason"))


def faulty_rows(snapshot: Snapshot, batch_date: date) -> DataFrame:
    """Return staged rows that would violate database constraints: rejected rows and all rows with a duplicate key."""

    def get_invalid_rows(spec: Load) -> DataFrame:
        join_key = F.struct("business_key").alias("key")
        invalid_keys = (
            summarize_staged_keys(snapshot, spec, batch_date)
            .where("rows > 1 OR reason IS NOT NULL")
            .select(join_key, "reason")
        )
        # Invalid keys are rare. Materializing gives Spark their actual size, so it can avoid shuffling the staged rows.
        invalid_keys = (
            invalid_keys
            if is_broadcastable(invalid_keys)
            else materialize(invalid_keys)
        )
        staged = snapshot.read(spec.staging, [batch_date])
        records = staged.selectExpr(
            f"{spec.staging.key} AS business_key",
            "to_json(struct(*)) AS record",
            "batch_date",
        )
        return join_summary(
            records.select("*", join_key), invalid_keys, "key", "inner"
        ).withColumn("load_name", F.lit(spec.name))

    return (
        union_all(map(get_invalid_rows, LOAD_SPECS))
        .fillna({"reason": "repeated"})
        .select(*INVALID_ROWS.columns)
    )


def diff_table_versions(before: Snapshot, after: Snapshot, table: T.Table) -> DataFrame:
    """Return `removed` and `added` row counts for each `business_key` that differs between two table versions.

    Only directories that are not shared by both versions are read.
    """
    old_rows = before.apart_from(after, table)
    new_rows = after.apart_from(before, table)
    signed_rows = old_rows.withColumn("net", F.lit(-1)).union(
        new_rows.withColumn("net", F.lit(1))
    )
    net_changes = (
        signed_rows.groupBy(*table.columns)
        .agg(F.sum("net").alias("net"))
        .where("net != 0")
    )
    return net_changes.groupBy(F.col(table.key).alias("business_key")).agg(
        F.expr("sum(greatest(-net, 0)) AS removed"),
        F.expr("sum(greatest(net, 0)) AS added"),
    )
