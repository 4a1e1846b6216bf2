"""Directory utilities for any Hadoop-compatible file system available to the Spark session."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory path with a thin wrapper around the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def parent(self) -> Folder:
        return Folder(self.spark, self.path.rpartition("/")[0])

    def qualified(self) -> Folder:
        """Return the folder with a fully qualified URI, so the catalog and readers agree on it."""
        fs, path = self._resolve()
        return Folder(self.spark, fs.makeQualified(path).toString())

    def create(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def create_temporary(self) -> Callable[[], None]:
        """Create the folder, which must not already exist, and return a callback that deletes it.

        If the callback is never called, the folder is deleted when the application exits.
        """
        fs, path = self._resolve()
        if fs.exists(path):
            raise FileExistsError(self.path)
        fs.mkdirs(path)
        fs.deleteOnExit(path)

        def cleanup() -> None:
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)

        return cleanup

    def write(self, name: str, content: bytes) -> None:
        """Atomically write a small new file to the folder."""
        fs, temp_path = (self / f".{name}.partial")._resolve()
        with closing(fs.create(temp_path)) as stream:
            stream.write(content)
        if not fs.rename(temp_path, (self / name)._resolve()[1]):
            raise OSError(f"Cannot write {name} in {self.path}")

    def read(self, name: str) -> bytes:
        fs, path = (self / name)._resolve()
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes())

    def file_sizes(self) -> list[int]:
        """Return the size in bytes of each Parquet file in the folder."""
        fs, path = self._resolve()
        entries = fs.listStatus(path)
        return [
            entry.getLen()
            for entry in entries
            if entry.getPath().getName().endswith(".parquet")
        ]

    def has(self, name: str) -> bool:
        fs, path = (self / name)._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        fs, path = self._resolve()
        entries = fs.listStatus(path) if fs.exists(path) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def numbered(self, label: str) -> dict[int, Folder]:
        """Return the subfolders named ``label=<number>``, keyed by number in ascending order."""
        prefix = f"{label}="
        numbers = (
            int(name[len(prefix) :]) for name in self.names() if name.startswith(prefix)
        )
        return {number: self / f"{prefix}{number}" for number in sorted(numbers)}

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
