"""Versioned Parquet tables with atomic multi-table commits.

Every write goes to a new folder. A versioned manifest lists the folders that make up each table,
and readers use the latest one, so a commit is a single file rename regardless of how many tables changed.
A job that fails before committing leaves only orphaned folders. A single writer is assumed.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from copy import deepcopy
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cardhouse.runtime.files import FileSystemClient
from cardhouse.runtime.scratch import new_scratch_path, tidied_up
from cardhouse.runtime.sizes import is_broadcastable
from cardhouse.tables import Partitioning, Table

_PARTITION_COLUMN = "part"
_CODEC = "zstd"


class DataFolder(NamedTuple):
    """A folder of a table's data files. If `partition` is None, it may contain rows from any partition."""

    path: str
    partition: str | None = None
    attached: bool = False


class ConcurrentPublishError(RuntimeError):
    """Another writer published after this draft was opened, so none of the draft's changes were committed."""


def get_partition_values(table: Table, df: DataFrame) -> list[str]:
    """Return the distinct partition values in `df`. These are days, months or states, so are safe to collect."""
    values_df = df.selectExpr(f"{table.partitioning.expression} AS value").distinct()
    return sorted(
        name for (name,) in values_df.select(Partitioning("value").name()).collect()
    )


class Snapshot:
    """A view of all tables at one published version, with the `progress` recorded by their writers."""

    def __init__(self, warehouse: "Warehouse", version: int, manifest: dict):
        self.spark = warehouse.spark
        self.version = version
        self.progress: dict[str, int | str] = manifest.get("progress", {})
        self._warehouse = warehouse
        self._folders = {
            name: [DataFolder(*folder) for folder in folders]
            for name, folders in manifest.get("folders", {}).items()
        }
        self._schemas: dict[str, str] = manifest.get("schemas", {})
        self._attached_partitions: dict[str, list[str]] = manifest.get(
            "attached_partitions", {}
        )

    def has(self, table: Table) -> bool:
        return table.name in self._schemas

    def folders(self, table: Table) -> list[DataFolder]:
        if not self.has(table):
            raise LookupError(f"{self._warehouse.root} has no table {table.name}")
        return list(self._folders[table.name])

    def partitions(self, table: Table) -> list[str]:
        """Return the sorted partitions that contain written rows."""
        return sorted({folder.partition for folder in self.folders(table)} - {None})

    def read(self, table: Table, partitions: Collection | None = None) -> DataFrame:
        """Read a table or the given partitions. Other partitions are pruned without listing their files."""
        folders = self.folders(table)
        if partitions is not None:
            requested_partitions = set(map(str, partitions))
            folders = [
                folder
                for folder in folders
                if self._may_hold(folder, requested_partitions)
            ]
        df = self.scan(table, folders)
        if any(folder.partition is None for folder in folders):
            df = table.restrict(df, partitions)
        return (
            df.drop(*(name for name in table.columns if name.startswith("_")))
            if table.fold
            else df
        )

    def scan(self, table: Table, folders: list[DataFolder]) -> DataFrame:
        if not folders:
            return table.frame(self.spark)
        df = self.spark.read.schema(table.schema).parquet(*map(self._path, folders))
        is_fragmented = len({folder.partition for folder in folders}) < len(folders)
        return table.fold(df) if table.fold and is_fragmented else df

    def apart_from(self, other: "Snapshot", table: Table) -> DataFrame:
        """Read the table's folders that are not in `other`, another snapshot of the same warehouse."""
        other_folders = set(other._folders.get(table.name, ()))
        return self.scan(
            table,
            [
                folder
                for folder in self._folders.get(table.name, ())
                if folder not in other_folders
            ],
        )

    def _may_hold(self, folder: DataFolder, partitions: set[str]) -> bool:
        if folder.partition is not None:
            return folder.partition in partitions
        return not partitions.isdisjoint(
            self._attached_partitions.get(folder.path, partitions)
        )

    def _path(self, folder: DataFolder) -> str:
        return (
            folder.path if folder.attached else f"{self._warehouse.root}/{folder.path}"
        )


class Draft(Snapshot):
    """An open transaction for the next version. Its writes are visible only to itself until published.

    Different tables may be written from different threads.
    """

    def __init__(self, warehouse: "Warehouse", version: int, manifest: dict):
        super().__init__(warehouse, version, manifest)
        self.written: set[Table] = set()
        self._opened_as = Snapshot(warehouse, version, deepcopy(manifest))

    def folders(self, table: Table) -> list[DataFolder]:
        """Return the table's data folders, treating a table that does not exist yet as empty."""
        return super().folders(table) if self.has(table) else []

    def create(self, *tables: Table) -> None:
        """Create empty tables if they do not already exist."""
        for table in tables:
            self._set(table, self.folders(table))

    def attach(self, table: Table, path: str) -> None:
        """Register external Parquet data as part of a table. The data is not copied and must never change.

        Its partition values are recorded so that reads of other partitions can skip it.
        """
        folder = DataFolder(self._warehouse.files.absolute(path), attached=True)
        if table.partitioning:
            self._attached_partitions[folder.path] = get_partition_values(
                table, self.scan(table, [folder])
            )
        self._set(table, [*self.folders(table), folder])

    def append(self, table: Table, df: DataFrame) -> list[DataFolder]:
        """Append rows and return the new folders, which callers can read back with `scan`."""
        new_folders = self._write(table, df)
        self._set(table, self.folders(table) + new_folders)
        return new_folders

    def replace(self, table: Table, df: DataFrame) -> None:
        self._set(table, self._write(table, df))

    def replace_partitions(
        self, table: Table, df: DataFrame, partitions: Collection
    ) -> None:
        """Truncate the given partitions, then append `df`, whose rows may belong to any partition."""
        self.clear(table, partitions)
        self.append(table, df)

    def clear(self, table: Table, partitions: Collection | None = None) -> None:
        """Truncate a table or the given partitions. Earlier versions keep their files."""
        if partitions is None:
            self._set(table, [])
            return
        folders = self.folders(table)
        if any(folder.partition is None for folder in folders):
            raise ValueError(
                f"{table.name} has unpartitioned rows and can only be replaced whole"
            )
        partitions_to_clear = {str(partition) for partition in partitions}
        self._set(
            table,
            [
                folder
                for folder in folders
                if folder.partition not in partitions_to_clear
            ],
        )

    def move_in(self, table: Table) -> None:
        """Copy a table's attached data into the warehouse's managed layout so it can be read by partition."""
        self._rewrite(
            table, [folder for folder in self.folders(table) if folder.attached]
        )

    def compact(self, table: Table, max_folders: int = 1) -> None:
        """Compact each partition that has more than `max_folders` folders.

        Up to half that many of the oldest folders are skipped if each is larger than all later ones
        combined, so that small appends do not repeatedly trigger a rewrite of a large table.
        """
        folders_by_partition = defaultdict(list)
        folders_to_merge = []
        for folder in (folder for folder in self.folders(table) if not folder.attached):
            folders_by_partition[folder.partition].append(folder)
        for folders in (
            folders
            for folders in folders_by_partition.values()
            if len(folders) > max_folders
        ):
            sizes = [
                self._warehouse.files.size(self._path(folder)) for folder in folders
            ]
            num_skipped = 0
            while num_skipped < (max_folders - 1) // 2 and sizes[num_skipped] > sum(
                sizes[num_skipped + 1 :]
            ):
                num_skipped += 1
            folders_to_merge += folders[num_skipped:]
        self._rewrite(table, folders_to_merge)

    def reset_to(self, snapshot: Snapshot) -> None:
        """Reset all tables to a snapshot of this or another warehouse, without copying data."""

        def resolve_folder(folder: DataFolder) -> DataFolder:
            if snapshot._warehouse.root == self._warehouse.root:
                return folder
            return DataFolder(
                self._warehouse.files.absolute(snapshot._path(folder)),
                folder.partition,
                attached=True,
            )

        self._folders = {
            name: list(map(resolve_folder, folders))
            for name, folders in snapshot._folders.items()
        }
        self._schemas, self.progress = dict(snapshot._schemas), dict(snapshot.progress)
        self._attached_partitions = dict(snapshot._attached_partitions)

    def fork(self, empty: bool = False) -> "Draft":
        """Return a fork for starting the next version early. It is never published, but a later draft can `take` it."""
        return Draft(
            self._warehouse,
            self.version + 1,
            {} if empty else deepcopy(self.manifest()),
        )

    def take(self, fork: "Draft") -> None:
        """Apply a fork's changed tables and progress to this draft, without copying data."""
        for name, folders in fork._folders.items():
            if folders != fork._opened_as._folders.get(name):
                self._schemas[name], self._folders[name] = fork._schemas[name], folders
        self.progress.update(fork.progress.items() - fork._opened_as.progress.items())
        self.written.update(fork.written)

    def manifest(self) -> dict:
        return {
            "schemas": self._schemas,
            "folders": self._folders,
            "attached_partitions": self._attached_partitions,
            "progress": self.progress,
        }

    def _set(self, table: Table, folders: list[DataFolder]) -> None:
        self._schemas[table.name] = table.schema
        self._folders[table.name] = folders

    def _rewrite(self, table: Table, folders: list[DataFolder]) -> None:
        if folders:
            unchanged_folders = [
                folder for folder in self.folders(table) if folder not in folders
            ]
            self._set(
                table, unchanged_folders + self._write(table, self.scan(table, folders))
            )

    def _write(self, table: Table, df: DataFrame) -> list[DataFolder]:
        self.written.add(table)
        folder = f"{table.name}/{self.version + 1:06d}-{uuid.uuid4().hex[:12]}"
        output_path = f"{self._warehouse.root}/{folder}"
        df = table.conform(df)
        if table.partitioning is None:
            df.write.parquet(output_path, compression=_CODEC)
            return [DataFolder(folder)]
        df = df.withColumn(_PARTITION_COLUMN, table.partitioning.name())
        df = (
            _repartition_for_write(df, table.partitioning)
            if table.partitioning.is_wide
            else df
        )
        if table.partitioning.sorted_by:
            df = df.sortWithinPartitions(
                _PARTITION_COLUMN, table.partitioning.sorted_by
            )
        df.write.partitionBy(_PARTITION_COLUMN).parquet(output_path, compression=_CODEC)
        names = [
            name
            for name in self._warehouse.files.names(output_path)
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
        return [
            DataFolder(f"{folder}/{name}", name.partition("=")[2]) for name in names
        ]


def _repartition_for_write(df: DataFrame, partitioning: Partitioning) -> DataFrame:
    """Repartition so that small partitions are written as one file and large ones are split across tasks."""
    if is_broadcastable(df):
        # Rebalancing a small input would leave a single task writing all the files sequentially.
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, _PARTITION_COLUMN
        )
    return (
        df if partitioning.written_in_place else df.hint("rebalance", _PARTITION_COLUMN)
    )


class Warehouse:
    """Versioned tables under one root folder. As a table source, it reads the latest published version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.files = FileSystemClient(spark)
        self._manifests = f"{self.root}/_published"

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    @classmethod
    def at_or_scratch(cls, spark: SparkSession, root: str | None) -> "Warehouse":
        return cls(spark, root) if root else cls.scratch(spark)

    def latest_version(self) -> int:
        """Return the latest version number, starting from 1, or 0 if nothing has been published."""
        return int(
            (self.files.last_name(self._manifests, "*.json") or "0").removesuffix(
                ".json"
            )
        )

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of `version`, which defaults to the latest published version."""
        version = self.latest_version() if version is None else version
        return Snapshot(self, version, self._manifest(version))

    def has(self, table: Table) -> bool:
        return self.snapshot().has(table)

    def read(self, table: Table, partitions: Collection | None = None) -> DataFrame:
        return self.snapshot().read(table, partitions)

    def create(self, table: Table) -> None:
        """Publish an empty table if it does not already exist."""
        if not self.has(table):
            with self.draft() as draft:
                draft.create(table)

    @contextmanager
    def draft(self) -> Iterator[Draft]:
        """Open a draft and publish it atomically on exit. Nothing is published if the block raises.

        DataFrames materialized in the block are valid only until it exits.
        """
        version = self.latest_version()
        draft = Draft(self, version, self._manifest(version))
        with tidied_up(self.spark):
            yield draft
        pending_path = f"{self._manifests}/{uuid.uuid4().hex}.pending"
        self.files.create(pending_path, json.dumps(draft.manifest()).encode())
        try:
            self.files.move(pending_path, self._manifest_path(version + 1))
        except FileExistsError:
            raise ConcurrentPublishError(
                f"version {version + 1} of {self.root} already exists"
            ) from None

    def retired_folders(self, keep: int) -> list[str]:
        """List managed folders no longer referenced by the last `keep` versions. Deletion is left to the caller."""
        versions = range(1, self.latest_version() + 1)
        num_expired = max(len(versions) - max(keep, 1), 0)
        expired_paths = self._written_in(versions[:num_expired]) - self._written_in(
            versions[num_expired:]
        )
        return sorted(f"{self.root}/{path}" for path in expired_paths)

    def _written_in(self, versions: range) -> set[str]:
        table_folders = (
            folders
            for version in versions
            for folders in self._manifest(version)["folders"].values()
        )
        return {
            path
            for folders in table_folders
            for path, _, attached in folders
            if not attached
        }

    def _manifest_path(self, version: int) -> str:
        return f"{self._manifests}/{version:010d}.json"

    def _manifest(self, version: int) -> dict:
        return (
            json.loads(self.files.read(self._manifest_path(version))) if version else {}
        )
