"""The nightly job: load each pending batch in date order and append its fraud cases to the report.

Each batch date is published atomically as one warehouse version. On failure, readers still see the
previous date and the files stay in the drop folder. To recover, rerun the job.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardhouse import tables as T
from cardhouse.operators.joins import union_all
from cardhouse.plans.fraud.holders import with_cached_holders
from cardhouse.plans.fraud.report import append_report
from cardhouse.plans.fraud.rules import DEFAULT_RULES, FraudRules
from cardhouse.plans.loading.blacklist import load_blacklist
from cardhouse.plans.loading.dimension_loads import prepare_dimension_loads
from cardhouse.plans.loading.dimensions import (
    EXTRACTED_DIMENSIONS,
    Dimension,
    stage_extract,
)
from cardhouse.plans.loading.intake import STAGING_OF, report_undated, stage_files
from cardhouse.plans.loading.late_files import load_late_files
from cardhouse.plans.loading.load_log import (
    get_last_published_date,
    log_files,
    get_logged_files,
)
from cardhouse.plans.loading.transactions import load_transactions, stage_transactions
from cardhouse.runtime.scratch import tidied_up
from cardhouse.runtime.session import in_advance, run_concurrently
from cardhouse.sources.dataset import TableSource
from cardhouse.sources.drop_folder import DropFolder, DroppedFile, get_batch_dates
from cardhouse.sources.feed_files import checksums
from cardhouse.sources.warehouse import Draft, Snapshot, Warehouse

log = logging.getLogger(__name__)

Audit = Callable[[Snapshot, date], None]


class BatchRefused(RuntimeError):
    """Raised when an audit blocks a batch from being published."""


@dataclass
class RunResult:
    """Summary of a run, including files left in the drop folder for manual review."""

    published: list[date] = field(default_factory=list)
    loaded_late: list[str] = field(default_factory=list)
    too_late: list[str] = field(default_factory=list)
    changed: list[str] = field(default_factory=list)
    undated: list[str] = field(default_factory=list)

    @property
    def left_behind(self) -> list[str]:
        return [*self.too_late, *self.changed, *self.undated]


def run_nightly(
    spark: SparkSession,
    drop_folder: str,
    location: str,
    source: TableSource,
    *,
    archive_folder: str | None = None,
    audit: Audit | None = None,
    load_audit: Audit | None = None,
    accept_late: bool = True,
    rules: FraudRules = DEFAULT_RULES,
    extracted: Sequence[Dimension] = EXTRACTED_DIMENSIONS,
) -> RunResult:
    """Load the files in `drop_folder` and the changes in `source` into the warehouse at `location`.

    `audit` checks each new batch before it is published and aborts the run by raising. `load_audit` does
    the same, but before the batch's report and the next batch's loads, so a rejection skips that work.

    A file dated on or before the last published date is archived without reloading if it was already loaded, or
    reported as `changed` if its content differs. A new transaction file is loaded under its original date if
    `accept_late` is set. Any other late file is reported as `too_late`, as it would apply history out of order.
    """
    warehouse = Warehouse(spark, location)
    landing_zone = DropFolder(spark, drop_folder, archive_folder)
    all_files = landing_zone.files()
    pending_files = [file for file in all_files if file.archive_name]
    result = RunResult(undated=report_undated(all_files))
    with tidied_up(spark):
        file_checksums = checksums(spark, pending_files)
    batch_dates = get_batch_dates(pending_files)
    files_by_date = {
        day: [file for file in pending_files if file.file_date == day]
        for day in batch_dates
    }
    with in_advance(spark, at_once=3) as submit:
        pipeline = _BatchPipeline(
            files_by_date, file_checksums, source, extracted, submit
        )
        for batch_date, files in files_by_date.items():
            snapshot = warehouse.snapshot()
            if batch_date > get_last_published_date(snapshot):
                with warehouse.draft() as draft:
                    draft.create(*T.WAREHOUSE_TABLES)
                    pipeline.load(draft, batch_date)
                    if load_audit:
                        load_audit(draft, batch_date)
                    pipeline.begin_next(draft, batch_date)
                    append_report(
                        draft, with_cached_holders(draft), [batch_date], rules
                    )
                    if audit:
                        audit(draft, batch_date)
                log.info("published %s from %d files", batch_date, len(files))
                result.published.append(batch_date)
            elif late_files := _select_late_files(
                snapshot, files, file_checksums, accept_late, result
            ):
                with warehouse.draft() as draft:
                    load_late_files(draft, snapshot, late_files, rules)
                    log_files(draft, late_files, file_checksums)
                result.loaded_late += [file.name for file in late_files]
            landing_zone.archive(
                file for file in files if file.name not in result.left_behind
            )
    landing_zone.archive(
        file for file in pending_files if file.file_date not in batch_dates
    )
    return result


def load_date(
    draft: Draft,
    source: TableSource,
    files: Sequence[DroppedFile],
    day: date,
    extracted: Sequence[Dimension] = EXTRACTED_DIMENSIONS,
    staged: Draft | None = None,
) -> None:
    """Run a batch's six loads, staging all inputs first so every watermark is read before any dimension is updated.

    Files already staged in the `staged` fork are not read again.
    """
    for table in (T.LANDED_LINES, *T.STAGING_TABLES):
        draft.clear(table)
    run_concurrently(
        draft.spark,
        *(
            partial(stage_extract, draft, source, dimension, day)
            for dimension in extracted
        ),
        partial(draft.take, staged) if staged else partial(_stage_feeds, draft, files),
    )
    loads = prepare_dimension_loads(draft, extracted)
    run_concurrently(
        draft.spark,
        partial(
            load_transactions,
            draft,
            loads[T.DIM_CARDS].keys(),
            loads[T.DIM_TERMINALS].keys(),
        ),
        partial(stage_transactions, draft),
        partial(load_blacklist, draft),
        *(load.write for load in loads.values()),
    )


def get_table_counts(tables: TableSource) -> DataFrame:
    """Count rows, distinct business keys and current versions in each dimension, history, fact and report table."""

    def compute_counts(table: T.Table) -> DataFrame:
        current_count = (
            F.count_if("is_current")
            if table in T.HISTORY_TABLES
            else F.lit(None).cast(T.COUNT)
        )
        return tables.read(table).select(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(table.key).alias("key_count"),
            current_count.alias("current_count"),
        )

    return union_all(map(compute_counts, T.CORE_TABLES))


@dataclass
class _BatchPipeline:
    """Pipeline pending batches: while one is reported and published, load the next and stage the one after.

    No load reads the report, so the result matches sequential processing. Background work runs in forks
    that are invisible to readers, and its errors are raised only when its batch is reached. That work
    is discarded if the run aborts.
    """

    files: Mapping[date, Sequence[DroppedFile]]
    sums: Mapping[str, str]
    source: TableSource
    extracted: Sequence[Dimension]
    start: Callable[[Callable[[], Draft]], Future]
    staging: dict[date, Future] = field(default_factory=dict)
    loading: dict[tuple[date, int], Future] = field(default_factory=dict)

    def load(self, draft: Draft, day: date) -> None:
        """Load a batch into `draft`, reusing its background load only if no other writer has published since."""
        self._stage_early(draft, self._after(day)[:1])
        if load_future := self.loading.pop((day, draft.version), None):
            draft.take(load_future.result())
        else:
            self._load(draft, day)

    def begin_next(self, draft: Draft, day: date) -> None:
        """Start background loading and staging for the batches after `day`, which `draft` has already loaded."""
        if next_dates := self._after(day):
            fork = draft.fork()
            self.loading[next_dates[0], fork.version] = self.start(
                partial(self._load, fork, next_dates[0])
            )
            self._stage_early(draft, next_dates[:2])

    def _after(self, day: date) -> list[date]:
        return sorted(batch_date for batch_date in self.files if batch_date > day)

    def _stage_early(self, draft: Draft, days: Sequence[date]) -> None:
        for day in (day for day in days if day not in self.staging):
            self.staging[day] = self.start(
                partial(_stage_feeds, draft.fork(empty=True), self.files[day])
            )

    def _load(self, draft: Draft, day: date) -> Draft:
        staged = self.staging[day].result() if day in self.staging else None
        load_task = partial(
            load_date, draft, self.source, self.files[day], day, self.extracted, staged
        )
        with tidied_up(draft.spark):
            run_concurrently(
                draft.spark,
                load_task,
                partial(log_files, draft, self.files[day], self.sums),
            )
        return draft


def _stage_feeds(draft: Draft, files: Sequence[DroppedFile]) -> Draft:
    with tidied_up(draft.spark):
        run_concurrently(
            draft.spark,
            *(partial(stage_files, draft, feed, files) for feed in STAGING_OF),
        )
    return draft


def _select_late_files(
    snapshot: Snapshot,
    files: Sequence[DroppedFile],
    sums: Mapping[str, str],
    accept_late: bool,
    result: RunResult,
) -> list[DroppedFile]:
    """Return the loadable files for a past date, and record changed or too-late files in `result`."""
    logged_files = get_logged_files(snapshot, get_batch_dates(files))
    loadable_files = []
    for file in (file for file in files if file.feed):
        if entry := logged_files.get(file.name):
            if (entry.file_size, entry.checksum) != (file.size, sums[file.name]):
                log.warning(
                    "%s differs from the file of that name that was loaded", file.name
                )
                result.changed.append(file.name)
        elif accept_late and file.feed is T.TRANSACTIONS_FILE:
            loadable_files.append(file)
        else:
            log.warning(
                "%s came after its date was published; roll that date back to load it",
                file.name,
            )
            result.too_late.append(file.name)
    return loadable_files
