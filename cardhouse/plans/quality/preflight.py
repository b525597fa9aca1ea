"""Validate a real drop folder and the operational source before the nightly load, without modifying either.

Pending input is landed in a separate location, alongside a snapshot of the warehouse. Any job that
reads pending input can then be run against that location.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardhouse import tables as T
from cardhouse.operators.joins import union_all
from cardhouse.plans.loading.audit import (
    LOAD_SPECS,
    Load,
    diff_table_versions,
    summarize_staged_keys,
)
from cardhouse.plans.loading.load_log import get_last_published_date
from cardhouse.plans.loading.nightly import load_date
from cardhouse.plans.quality import constraints, deliveries
from cardhouse.runtime.session import run_concurrently
from cardhouse.sources.dataset import TableSource
from cardhouse.sources.drop_folder import DropFolder, DroppedFile, get_batch_dates
from cardhouse.sources.feed_files import read_files
from cardhouse.sources.warehouse import Draft, Snapshot, Warehouse

CHECKS = (
    deliveries.transactions_batch_gate,
    deliveries.feed_control_totals,
    constraints.duplicate_keys_check,
    constraints.orphan_references_check,
    constraints.missing_values_check,
)
_ACCEPTED_CONDITION = "business_key IS NOT NULL AND rows > 0 AND reason IS NULL"
COUNT_EXPRESSIONS = {
    "staged_rows": "sum(rows)",
    "null_keys": "sum(rows) FILTER (WHERE business_key IS NULL)",
    "surplus_rows": "sum(rows - 1) FILTER (WHERE business_key IS NOT NULL)",
    "refused_keys": "count_if(business_key IS NOT NULL AND reason IS NOT NULL)",
    "new_keys": f"count_if({_ACCEPTED_CONDITION} AND removed = 0)",
    "changed_keys": f"count_if({_ACCEPTED_CONDITION} AND removed > 0)",
    "unchanged_keys": f"count_if({_ACCEPTED_CONDITION} AND removed IS NULL)",
    "deleted_keys": "count_if(added = 0)",
}
LOAD_FORECAST = T.Table(
    "load_forecast",
    {
        "batch_date": T.DATE,
        "load_name": T.TEXT,
        **dict.fromkeys(COUNT_EXPRESSIONS, T.COUNT),
        "clean": T.FLAG,
    },
)


def preflight(
    spark: SparkSession,
    drop_folder: str,
    location: str,
    source: TableSource,
    output: str | None = None,
) -> DataFrame:
    """Dry-run the loads for each unpublished date and report what each would reject and change.

    Two warehouses are written under `output`. `input` has the landed input and a table for each of the `CHECKS`.
    `rehearsal` has the tables as the nightly load would leave them, with rejected rows in the quarantine tables.
    """
    root = Warehouse.at_or_scratch(spark, output).root
    landed = Warehouse(spark, f"{root}/input")
    rehearsal = Warehouse(spark, f"{root}/rehearsal")
    published = Warehouse(spark, location).snapshot()
    feed_files = (file for file in DropFolder(spark, drop_folder).files() if file.feed)
    files = [
        file
        for file in feed_files
        if file.file_date > get_last_published_date(published)
    ]
    _land_inputs(landed, published, files, source)
    run_concurrently(
        spark,
        partial(_store_checks, landed),
        partial(_rehearse, rehearsal, landed.snapshot(), files),
    )
    return rehearsal.read(LOAD_FORECAST)


def _land_inputs(
    landed: Warehouse,
    published: Snapshot,
    files: list[DroppedFile],
    source: TableSource,
) -> None:
    def read_feed(feed: T.Table) -> DataFrame:
        return read_files(
            landed.spark, [file for file in files if file.feed is feed], feed.columns
        )

    with landed.draft() as draft:
        draft.reset_to(published)
        draft.create(*T.WAREHOUSE_TABLES)
        # Put a corrupt record's raw text in the timestamp column so that the checks count it as unreadable.
        raw_timestamp = F.coalesce(T.CORRUPT_RECORD_COLUMN, "transaction_date")
        inputs = {
            T.TXN_FEED: read_feed(T.TRANSACTIONS_FILE)
            .withColumn("transaction_date", raw_timestamp)
            .drop(T.CORRUPT_RECORD_COLUMN),
            T.TERMINAL_FEED: read_feed(T.TERMINALS_FILE),
            T.BLACKLIST_FEED: read_feed(T.BLACKLIST_FILE).withColumnRenamed(
                "date", "entry_date"
            ),
            **{table: source.read(table) for table in constraints.SOURCES},
        }
        run_concurrently(
            draft.spark,
            *(partial(draft.replace, table, df) for table, df in inputs.items()),
        )


def _store_checks(landed: Warehouse) -> None:
    with landed.draft() as draft:
        for check in CHECKS:
            results = check(landed.spark, landed.root)
            draft.replace(T.Table(check.__name__, dict(results.dtypes)), results)


def _rehearse(rehearsal: Warehouse, landed: Snapshot, files: list[DroppedFile]) -> None:
    with rehearsal.draft() as draft:
        draft.reset_to(landed)
        draft.create(LOAD_FORECAST)
    for day in get_batch_dates(files):
        before = rehearsal.snapshot()
        with rehearsal.draft() as draft:
            load_date(
                draft, landed, [file for file in files if file.file_date == day], day
            )
            draft.append(
                LOAD_FORECAST,
                union_all(
                    _compute_load_counts(before, draft, load, day)
                    for load in LOAD_SPECS
                ),
            )


def _compute_load_counts(
    before: Snapshot, after: Draft, load: Load, day: date
) -> DataFrame:
    keys = summarize_staged_keys(after, load, day).join(
        diff_table_versions(before, after, load.target), "business_key", "full"
    )
    counts = keys.selectExpr(
        *(f"coalesce({expr}, 0) AS {name}" for name, expr in COUNT_EXPRESSIONS.items())
    )
    is_clean = F.expr("null_keys + surplus_rows + refused_keys = 0")
    return counts.withColumns(
        {"batch_date": F.lit(day), "load_name": F.lit(load.name), "clean": is_clean}
    )
