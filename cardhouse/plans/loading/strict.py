"""Strict nightly load: each batch is all-or-nothing, as if primary and foreign key constraints were enforced."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardhouse import tables as T
from cardhouse.operators.joins import union_all
from cardhouse.plans.loading.audit import INVALID_ROWS, LOAD_SPECS, faulty_rows
from cardhouse.plans.loading.load_log import get_last_published_date
from cardhouse.plans.loading.nightly import BatchRefused, run_nightly
from cardhouse.sources.dataset import TableSource
from cardhouse.sources.drop_folder import DropFolder, get_batch_dates
from cardhouse.sources.warehouse import Snapshot, Warehouse

log = logging.getLogger(__name__)

ROW_COUNT_TABLES = {
    "dimension_rows": T.DIMENSION_TABLES,
    "history_rows": T.HISTORY_TABLES,
    "blacklist_rows": (T.FACT_BLACKLIST,),
    "fact_rows": (T.FACT_TRANSACTIONS,),
    "report_rows": (T.REP_FRAUD,),
}
DATE_OUTCOMES = T.Table(
    "date_outcomes",
    {
        "batch_date": T.DATE,
        "status": T.TEXT,
        "failed_load": T.TEXT,
        **dict.fromkeys(["faulty_rows", *ROW_COUNT_TABLES], T.COUNT),
    },
)


class InvalidBatchError(BatchRefused):
    """Raised when a batch has invalid rows. `load` is the first failing load and `rows` its invalid row count."""

    def __init__(self, day: date, counts: dict[tuple[str, str], int]):
        messages = (
            f"{load} has {count} {reason}"
            for (load, reason), count in sorted(counts.items())
        )
        super().__init__(f"{day}: {'; '.join(messages)}")
        self.day = day
        self.load = next(
            load.name
            for load in LOAD_SPECS
            if any(name == load.name for name, _ in counts)
        )
        self.rows = sum(
            count for (name, _), count in counts.items() if name == self.load
        )


class StrictAudit:
    """Audit that rejects a batch with any invalid rows and writes them all to the `reports` warehouse."""

    def __init__(self, reports: Warehouse):
        self.reports = reports

    def __call__(self, snapshot: Snapshot, day: date) -> None:
        with self.reports.draft() as draft:
            draft.replace(INVALID_ROWS, faulty_rows(snapshot, day))
        if (
            invalid_counts := self.reports.read(INVALID_ROWS)
            .groupBy("load_name", "reason")
            .count()
            .collect()
        ):
            raise InvalidBatchError(
                day, {(load, reason): count for load, reason, count in invalid_counts}
            )


def run_strict(
    spark: SparkSession,
    drop_folder: str,
    location: str,
    source: TableSource,
    reports: str | None = None,
) -> DataFrame:
    """Publish pending batches, stopping at the first invalid one and leaving its files to be replaced.

    Returns each pending date's status (published, refused or waiting) and the warehouse row counts after it.
    Invalid rows are written to `reports`, since a rejected batch leaves the warehouse unchanged.
    """
    warehouse = Warehouse(spark, location)
    audit = StrictAudit(Warehouse.at_or_scratch(spark, reports))
    initial_snapshot = warehouse.snapshot()
    rejections = {}
    pending_dates = [
        day
        for day in get_batch_dates(DropFolder(spark, drop_folder).files())
        if day > get_last_published_date(initial_snapshot)
    ]
    try:
        run_nightly(
            spark, drop_folder, location, source, load_audit=audit, accept_late=False
        )
    except InvalidBatchError as error:
        log.error("refused %s; the rows are in %s", error, audit.reports.root)
        rejections[error.day] = {
            "status": "refused",
            "failed_load": error.load,
            "faulty_rows": error.rows,
        }
    new_versions = range(initial_snapshot.version + 1, warehouse.latest_version() + 1)
    row_counts = [
        _get_row_counts(warehouse.snapshot(version))
        for version in new_versions or [initial_snapshot.version]
    ]
    outcomes = [
        {
            "batch_date": day,
            "status": "published" if index < len(new_versions) else "waiting",
        }
        | rejections.get(day, {})
        | row_counts[min(index, len(row_counts) - 1)]
        for index, day in enumerate(pending_dates)
    ]
    return DATE_OUTCOMES.frame(spark, outcomes)


def _get_row_counts(snapshot: Snapshot) -> dict[str, int]:
    metric_tables = [
        (metric, table)
        for metric, tables in ROW_COUNT_TABLES.items()
        for table in tables
        if snapshot.has(table)
    ]
    tagged_dfs = [
        snapshot.read(table).select(F.lit(metric).alias("size"))
        for metric, table in metric_tables
    ]
    return dict.fromkeys(ROW_COUNT_TABLES, 0) | dict(
        union_all(tagged_dfs).groupBy("size").count().collect() if tagged_dfs else ()
    )
