"""Marker files and directory listings on any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or the local disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._file_system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._file_system.makeQualified(self._hadoop_path(self.path)).toString()

    def names(self) -> set[str]:
        """Return the names of the files and subdirectories in this directory (non-recursive)."""
        return {status.getPath().getName() for status in self._listing()}

    def sizes(self) -> list[int]:
        """Return the size in bytes of each file in this directory (non-recursive)."""
        return [status.getLen() for status in self._listing() if status.isFile()]

    def touch(self, name: str) -> None:
        """Create an empty marker file."""
        self._file_system.create(self._hadoop_path(f"{self.path}/{name}"), True).close()

    def new_child(self) -> "OwnFolder":
        """Return a new, randomly named subdirectory."""
        return OwnFolder(self)

    @contextmanager
    def scratch_child(self) -> Iterator["Folder"]:
        """Yield a randomly named temporary subdirectory that is deleted on success and kept on failure."""
        temp_dir = self.new_child()
        yield temp_dir
        temp_dir.remove()

    def _listing(self) -> list:
        path = self._hadoop_path(self.path)
        return (
            list(self._file_system.listStatus(path))
            if self._file_system.exists(path)
            else []
        )


class OwnFolder(Folder):
    """A uniquely named directory owned by this run. A run may only delete directories it owns."""

    def __init__(self, parent: Folder):
        super().__init__(parent.spark, f"{parent.path}/{uuid4().hex}")

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path(self.path), True)
