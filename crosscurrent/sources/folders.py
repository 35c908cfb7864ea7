"""Folder metadata operations using the Hadoop FileSystem API."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A fully qualified path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._spark = spark
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._system.makeQualified(hadoop_path)
        self.path: str = self._location.toString()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        return self._location.toUri().toASCIIString()

    @property
    def depth(self) -> int:
        """The number of path components below the file system root."""
        return self._location.depth()

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def size(self) -> int:
        """Return the total size in bytes of all files in this folder and its subfolders."""
        return self._system.getContentSummary(self._location).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of direct children; intended for folders with few entries."""
        entries = self._system.listStatus(self._location) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def create_marker(self, name: str) -> None:
        """Create an empty marker file in this folder, failing if it already exists."""
        self._system.create((self / name)._location, False).close()

    def create_temporary(self, name: str) -> Folder:
        """Create a new subfolder that is deleted when the application exits."""
        child = self / name
        if child.exists():
            raise FileExistsError(child.path)
        self._system.mkdirs(child._location)
        self._system.deleteOnExit(child._location)
        return child
