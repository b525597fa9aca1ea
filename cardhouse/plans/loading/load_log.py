"""Track the source files loaded for each published batch date."""

from collections.abc import Collection, Iterable, Mapping
from datetime import date

from pyspark.sql import Row

from cardhouse.sources.drop_folder import DroppedFile
from cardhouse.sources.warehouse import Draft, Snapshot
from cardhouse.tables import LOAD_LOG


def get_published_dates(snapshot: Snapshot) -> list[date]:
    partitions = snapshot.partitions(LOAD_LOG) if snapshot.has(LOAD_LOG) else []
    return [date.fromisoformat(day) for day in partitions]


def get_last_published_date(snapshot: Snapshot) -> date:
    return max(get_published_dates(snapshot), default=date.min)


def log_files(
    draft: Draft, files: Iterable[DroppedFile], checksums: Mapping[str, str]
) -> None:
    entries = [
        (file.name, file.size, checksums[file.name], file.file_date) for file in files
    ]
    draft.append(
        LOAD_LOG,
        LOAD_LOG.frame(
            draft.spark, [dict(zip(LOAD_LOG.columns, entry)) for entry in entries]
        ),
    )


def get_logged_files(
    snapshot: Snapshot, dates: Collection[date] | None = None
) -> dict[str, Row]:
    """Return load log entries keyed by file name, optionally filtered to `dates`."""
    entries = snapshot.read(LOAD_LOG, dates).collect() if snapshot.has(LOAD_LOG) else []
    return {entry.file_name: entry for entry in entries}
