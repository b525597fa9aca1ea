"""Roll back published batches so that the nightly job reloads them."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cardhouse import tables as T
from cardhouse.operators.joins import union_all
from cardhouse.plans.loading.audit import diff_table_versions
from cardhouse.plans.loading.load_log import get_logged_files, get_published_dates
from cardhouse.sources.drop_folder import DropFolder, DroppedFile
from cardhouse.sources.feed_files import checksums
from cardhouse.sources.warehouse import Warehouse


def roll_back(
    warehouse: Warehouse, drop_folder: DropFolder, first_date: date
) -> DataFrame:
    """Republish the last version from before `first_date` was loaded, and return the reverted changes by key.

    The rollback is atomic across tables and copies no rows. Everything else published since is also reverted:
    late files for earlier dates are requeued too, and restatements must be rerun. Files are restored first,
    and nothing changes if any is missing from the archive. Rerun the rollback after a failure.
    """
    current = warehouse.snapshot()
    snapshots = map(warehouse.snapshot, range(current.version, -1, -1))
    target = next(
        snapshot
        for snapshot in snapshots
        if all(day < first_date for day in get_published_dates(snapshot))
    )
    if target.version < current.version:
        with warehouse.draft() as draft:
            retained_files = get_logged_files(target)
            _restore_archived_files(
                drop_folder,
                [
                    entry
                    for name, entry in get_logged_files(current).items()
                    if name not in retained_files
                ],
            )
            draft.reset_to(target)
            draft.create(*T.CORE_TABLES)
    diff_dfs = (
        diff_table_versions(current, target, table).withColumn(
            "table_name", F.lit(table.name)
        )
        for table in T.CORE_TABLES
    )
    return union_all(diff_dfs).selectExpr(
        "table_name",
        "business_key",
        "removed AS rows_removed",
        "added AS rows_restored",
    )


def _restore_archived_files(drop_folder: DropFolder, entries: Collection[Row]) -> None:
    """Restore logged files to the drop folder, matching by checksum since several may share an archive name."""
    pending_names = {file.name for file in drop_folder.files()}
    logged_checksums = {
        DroppedFile(
            drop_folder.folder, entry.file_name, entry.file_size
        ): entry.checksum
        for entry in entries
    }
    files_to_restore = [
        file for file in logged_checksums if file.name not in pending_names
    ]
    archive_names = tuple(file.archive_name for file in files_to_restore)
    candidates = [
        archived
        for archived in drop_folder.archived()
        if archived.name.startswith(archive_names)
    ]
    archive_checksums = checksums(drop_folder.spark, candidates)
    moves = {}
    for file in files_to_restore:
        matches = (
            archived
            for archived in candidates
            if archived.name.startswith(file.archive_name)
            and archive_checksums[archived.name] == logged_checksums[file]
        )
        if not (
            archived := next(
                (archived for archived in matches if archived not in moves), None
            )
        ):
            raise FileNotFoundError(
                f"{drop_folder.archive_folder} no longer holds {file.name} as it was loaded"
            )
        moves[archived] = file.name
    for archived, name in moves.items():
        drop_folder.receive(archived, name)
