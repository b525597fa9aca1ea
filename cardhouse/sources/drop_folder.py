"""The landing folder for daily feed files. Files are routed and archived based on their names only."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from itertools import count

from pyspark.sql import SparkSession

from cardhouse.functions.feed_text import FILE_DATE_PATTERN
from cardhouse.runtime.files import FileSystemClient
from cardhouse.tables import BLACKLIST_FILE, TERMINALS_FILE, TRANSACTIONS_FILE, Table

SHEET = ".xlsx"
TEXT_FILE = ".txt"
ARCHIVED = ".backup"
# A file is routed to the first feed whose name appears in the file name and whose extension matches.
ROUTES = (
    (TERMINALS_FILE, SHEET),
    (BLACKLIST_FILE, SHEET),
    (TRANSACTIONS_FILE, TEXT_FILE),
)


@dataclass(frozen=True)
class DroppedFile:
    folder: str
    name: str
    size: int

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.name}"

    @property
    def is_hidden(self) -> bool:
        """Whether Spark's readers silently skip this file, even when given its exact path."""
        return self.name.startswith((".", "_")) or self.name.endswith("._COPYING_")

    @property
    def file_date(self) -> date | None:
        """The first eight consecutive digits of the name parsed as ddMMyyyy, or None if missing or invalid."""
        date_match = re.search(FILE_DATE_PATTERN, self.name)
        try:
            return (
                date(*map(int, reversed(date_match.groups()))) if date_match else None
            )
        except ValueError:
            return None

    @property
    def feed(self) -> Table | None:
        matches = (
            feed
            for feed, extension in ROUTES
            if feed.name in self.name and self.name.endswith(extension)
        )
        return next(matches, None) if self.file_date else None

    @property
    def archive_name(self) -> str | None:
        """The archive name of any dated spreadsheet or text file, even if it matches no feed; otherwise None."""
        if self.file_date and self.name.endswith((SHEET, TEXT_FILE)):
            return self.name.rpartition(".")[0] + ARCHIVED
        return None


def get_batch_dates(files: Iterable[DroppedFile]) -> list[date]:
    """Return the distinct dates that have at least one feed file, in ascending order."""
    return sorted({file.file_date for file in files if file.feed})


class DropFolder:
    """A landing folder and its archive, which defaults to a sibling folder named `archive`."""

    def __init__(self, spark: SparkSession, folder: str, archive: str | None = None):
        self.spark = spark
        self._storage = FileSystemClient(spark)
        self.folder = self._storage.absolute(str(folder))
        self.archive_folder = str(
            archive or f"{self.folder.rpartition('/')[0]}/archive"
        )

    def files(self) -> list[DroppedFile]:
        """List all pending files, sorted by name."""
        return self._files_in(self.folder)

    def archived(self) -> list[DroppedFile]:
        return self._files_in(self.archive_folder)

    def archive(self, files: Iterable[DroppedFile]) -> None:
        """Archive the files that have an archive name. Redelivered files get a numeric suffix to avoid overwrites."""
        for file in files:
            if file.archive_name:
                self._storage.move(
                    file.path,
                    self._free_path(f"{self.archive_folder}/{file.archive_name}"),
                )

    def receive(self, file: DroppedFile, name: str) -> None:
        """Move a file into the landing folder as `name`, which must not already exist."""
        self._storage.move(file.path, f"{self.folder}/{name}")

    def _files_in(self, folder: str) -> list[DroppedFile]:
        entries = self._storage.entries(folder)
        return [
            DroppedFile(folder, entry.name, entry.size)
            for entry in entries
            if not entry.is_folder
        ]

    def _free_path(self, base_path: str) -> str:
        candidates = (
            f"{base_path}.{suffix}" if suffix else base_path for suffix in count()
        )
        return next(path for path in candidates if not self._storage.exists(path))
