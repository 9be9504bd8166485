"""Versioned tables stored as numbered directories of plain Parquet files.

Each write goes to a new directory that becomes visible only once its commit marker exists. A job that fails midway
therefore leaves the table unchanged, and readers never see a partial write. Each table has a single writer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulncast.sources.filesystem import Folder

_MARKER = "_COMMITTED"

# Maximum number of changed key hashes to broadcast: 16 MB, excluding Spark's overhead.
MAX_BROADCAST_KEYS = 2_000_000


class TableVersions:
    """The numbered versions of a table. The latest committed version is the current one."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def numbers(self, after: int = -1) -> list[int]:
        """Return the committed version numbers greater than ``after``, in ascending order."""
        return sorted(self._newest_first(after))

    def latest(self) -> int:
        """Return the current version number, or -1 if nothing has been committed."""
        return next(self._newest_first(-1), -1)

    def path(self, number: int) -> str:
        """Return the directory path of a version, whether or not it exists yet."""
        return self.folder / str(number)

    def size(self, number: int) -> int:
        """Return the size of a version in bytes."""
        return self.folder.size_of(str(number))

    def committed_at(self, number: int) -> datetime:
        """Return the commit timestamp of a version."""
        return self.folder.modified_at(f"{number}/{_MARKER}")

    def commit(self, number: int) -> None:
        """Make the files at ``path(number)`` visible to readers."""
        self.folder.touch(f"{number}/{_MARKER}")

    def write(self, df: DataFrame, number: int) -> None:
        """Write ``df`` as version ``number``, unless that version or a later one is already committed."""
        if number > self.latest():
            df.write.parquet(self.path(number), mode="overwrite")
            self.commit(number)

    def read(self) -> DataFrame:
        """Read the current version."""
        latest = self.latest()
        if latest < 0:
            raise FileNotFoundError(
                f"Nothing has been stored in {self.folder.path} yet."
            )
        return self.folder.spark.read.parquet(self.path(latest))

    def superseded(self) -> list[str]:
        """Return the paths of all versions except the current one, for a retention job to expire."""
        return [self.path(number) for number in self.numbers()[:-1]]

    def _newest_first(self, after: int) -> Iterator[int]:
        """Iterate over committed version numbers, newest first, with one directory listing and lazy marker checks."""
        numbers = sorted(
            (int(name) for name in self.folder.names() if name.isdigit()), reverse=True
        )
        return (
            number
            for number in numbers
            if number > after and self.folder.contains(f"{number}/{_MARKER}")
        )


class KeyedTable:
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    ``combine`` reduces rows with the table's schema to one per key. It must merge only rows with equal ``keys`` and
    must not depend on row order or batching. Changes are stored as deltas alongside the latest full snapshot. Every
    ``max_pending`` deltas are merged into one, and a new snapshot is written only once their size exceeds the old one's.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        max_pending: int = 100,
    ):
        self._spark = spark
        self._keys = keys
        self._combine = combine
        self._max_pending = max_pending
        self._full = TableVersions(spark, f"{path}/full")
        self._folded = TableVersions(spark, f"{path}/folded")
        self._changes = TableVersions(spark, f"{path}/changes")

    def latest(self) -> int:
        """Return the version number of the last write, or -1 for a new table."""
        return max(self._full.latest(), self._folded.latest(), self._changes.latest())

    def write(self, df: DataFrame, number: int) -> None:
        """Upsert ``df``, which must have one row per key, as version ``number``. Repeating a version is a no-op."""
        latest = self.latest()
        if number <= latest:
            return
        (self._full if latest < 0 else self._changes).write(df, number)
        snapshot_version, pending = self._current()
        if sum(
            versions.size(version) for versions, version in pending
        ) > self._full.size(snapshot_version):
            self.compact()
        elif len(pending) >= self._max_pending:
            self._folded.write(self._combine(self._rows_of(pending)), number)

    def read(self) -> DataFrame:
        """Return the current row per key, avoiding a full shuffle when the changed keys can be broadcast."""
        snapshot_version, pending = self._current()
        if not pending:
            return self._full.read()
        snapshot_df = self._rows_of([(self._full, snapshot_version)])
        changes_df = self._rows_of(pending)
        if changes_df.count() > MAX_BROADCAST_KEYS:
            return self._combine(snapshot_df.unionByName(changes_df))
        # Hash collisions are harmless: a falsely matched row is the only one for its key, so ``combine`` preserves it.
        key_hash = F.xxhash64(F.lit(0), *self._keys)
        changed_hashes_df = F.broadcast(changes_df.select(key_hash.alias("_changed")))
        matched_df, unmatched_df = (
            snapshot_df.join(changed_hashes_df, key_hash == F.col("_changed"), how)
            for how in ("semi", "anti")
        )
        return unmatched_df.unionByName(
            self._combine(matched_df.unionByName(changes_df))
        )

    def compact(self) -> None:
        """Compact the pending deltas into a new full snapshot that any Parquet reader can read directly."""
        _, pending = self._current()
        if pending:
            self._full.write(self.read(), pending[-1][1])

    def superseded(self) -> list[str]:
        """Return the paths that new readers no longer need, for a retention job to expire."""
        snapshot_version = self._full.latest()
        merged_version = max(snapshot_version, self._folded.latest())
        old_merged_paths = [
            self._folded.path(number)
            for number in self._folded.numbers()
            if number < max(merged_version, snapshot_version + 1)
        ]
        old_delta_paths = [
            self._changes.path(number)
            for number in self._changes.numbers()
            if number <= merged_version
        ]
        return self._full.superseded() + old_merged_paths + old_delta_paths

    def _current(self) -> tuple[int, list[tuple[TableVersions, int]]]:
        """Return the snapshot version and its pending deltas: the merged delta, if any, followed by later ones."""
        snapshot_version = self._full.latest()
        merged_version = self._folded.latest()
        deltas = [
            (self._changes, number)
            for number in self._changes.numbers(
                after=max(snapshot_version, merged_version)
            )
        ]
        return snapshot_version, (
            [(self._folded, merged_version), *deltas]
            if merged_version > snapshot_version
            else deltas
        )

    def _rows_of(self, parts: Sequence[tuple[TableVersions, int]]) -> DataFrame:
        return self._spark.read.parquet(
            *[versions.path(number) for versions, number in parts]
        )
