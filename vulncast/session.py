"""Helpers for managing the Spark session and the shared directory for intermediate data."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, none of which affect query results."""
    builder = SparkSession.builder.appName("vulncast").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The `qualified` folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a local session may do without the setting; it gets a temporary folder, which goes when Python ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="vulncast-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return qualify_path(spark, checkpoint_dir)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so Hadoop and other readers resolve it to the same location."""
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        fs_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(fs_path)
        .toString()
        .rstrip("/")
    )


def new_run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique per-run path under the shared directory."""
    return f"{get_shared_folder(spark)}/vulncast/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def with_isolated_session(
    rows: DataFrame, settings: Mapping[str, str | int]
) -> DataFrame:
    """Bind ``rows`` to a copy of its session with ``settings`` applied, leaving other queries unaffected."""
    isolated_session = rows.sparkSession.newSession()
    for key, value in {**rows.sparkSession.conf.getAll, **settings}.items():
        if isolated_session.conf.isModifiable(key):
            isolated_session.conf.set(key, value)
    return bind_to_session(rows, isolated_session)


def bind_to_session(rows: DataFrame, session: SparkSession) -> DataFrame:
    """Bind a batch or streaming DataFrame to another session in the same application."""
    view_name = f"handed_over_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context. Lost partitions are recomputed from lineage."""
    rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, items: Iterable, action: Callable, max_workers: int = 16
) -> list:
    """Run independent Spark jobs in a thread pool to improve cluster utilization for short jobs."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the default parallelism, whichever is larger."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
