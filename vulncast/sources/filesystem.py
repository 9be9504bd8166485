"""File operations not covered by Spark's readers and writers, for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from vulncast.session import new_run_folder


class Folder:
    """A directory on the cluster's shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @classmethod
    @contextmanager
    def scratch(cls, spark: SparkSession, prefix: str) -> Iterator[Folder]:
        """Create a temporary directory on shared storage for intermediate tables and delete it on context exit."""
        folder = cls(spark, new_run_folder(spark, prefix))
        folder.create()
        try:
            yield folder
        finally:
            folder._files.delete(folder._to_path(folder.path), True)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def find(self, pattern: str) -> list[str]:
        """Return the full paths that match a glob pattern in this directory."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._to_path(self / pattern)) or ()
        ]

    def names(self) -> list[str]:
        """Return the names of direct children from a single listing, or an empty list if the directory is missing."""
        dir_path = self._to_path(self.path)
        apache = self.spark._jvm.org.apache
        if not self._files.exists(dir_path):
            return []
        paths = apache.hadoop.fs.FileUtil.stat2Paths(self._files.listStatus(dir_path))
        # Fetch all paths as one "{a,b}" string to avoid several Py4J round trips per path.
        listing = apache.commons.lang3.ArrayUtils.toString(paths)
        return (
            f",{listing[1:-1]}".split(f",{paths[0].getParent()}/")[1:]
            if len(paths)
            else []
        )

    def contains(self, name: str) -> bool:
        """Return whether a file or subdirectory exists."""
        return self._files.exists(self._to_path(self / name))

    def modified_at(self, name: str) -> datetime:
        """Return a file's last modification time in UTC."""
        mtime_ms = self._files.getFileStatus(
            self._to_path(self / name)
        ).getModificationTime()
        return datetime.fromtimestamp(mtime_ms / 1000, timezone.utc)

    def size_of(self, name: str) -> int:
        """Return the total size of a file or subdirectory in bytes."""
        return self._files.getContentSummary(self._to_path(self / name)).getLength()

    def touch(self, name: str) -> None:
        """Create an empty file."""
        self._files.createNewFile(self._to_path(self / name))

    def write(self, name: str, content: bytes) -> None:
        """Write ``content`` to a new file, failing if the file already exists."""
        stream = self._files.create(self._to_path(self / name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def store(self, name: str, df: DataFrame, **options: str | int | bool) -> DataFrame:
        """Write ``df`` as a new Parquet table with the given writer ``options`` and read it back."""
        df.write.options(**options).parquet(self / name)
        return df.sparkSession.read.schema(df.schema).parquet(self / name)

    def create(self) -> None:
        """Create this directory and any missing parents."""
        self._files.mkdirs(self._to_path(self.path))

    def move_in(self, source_path: str, name: str) -> None:
        """Move a file or directory into this directory as ``name``. Both must be on the same file system."""
        if not self._files.rename(
            self._to_path(source_path), self._to_path(self / name)
        ):
            raise OSError(f"Could not move {source_path} to {self / name}.")
