"""File operations through Spark's Hadoop client, so that they work on any file system Spark can read."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    name: str
    size: int
    is_folder: bool


class FileSystemClient:
    """Hadoop FileSystem wrapper for listing, renaming, copying and small reads and writes. Does not parse rows."""

    def __init__(self, spark: SparkSession):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._settings = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def absolute(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def _statuses(self, folder: str) -> list:
        fs, hadoop_path = self._locate(folder)
        return list(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else []

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        return sorted(status.getPath().getName() for status in self._statuses(folder))

    def last_name(self, folder: str, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, without fetching the others from the JVM."""
        fs, hadoop_path = self._locate(f"{folder}/{pattern}")
        matches = fs.globStatus(hadoop_path)
        return matches[-1].getPath().getName() if matches else None

    def entries(self, folder: str) -> list[FileEntry]:
        file_entries = [
            FileEntry(s.getPath().getName(), s.getLen(), s.isDirectory())
            for s in self._statuses(folder)
        ]
        return sorted(file_entries, key=lambda entry: entry.name)

    def read(self, path: str, size: int | None = None) -> bytes:
        """Read a small file in full, or the first `size` bytes of any file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(
                stream.readAllBytes() if size is None else stream.readNBytes(size)
            )
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> None:
        """Write a new file; an existing one is never overwritten."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def copy(self, source: str, target: str) -> None:
        self._hadoop.FileUtil.copy(
            *self._locate(source), *self._locate(target), False, False, self._settings
        )

    def delete(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)

    def move(self, source: str, target: str) -> None:
        """Rename a file within its file system; an existing target is never overwritten."""
        fs, hadoop_path = self._locate(target)
        if fs.exists(hadoop_path):
            raise FileExistsError(target)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"could not move {source} to {target}")
