"""Building blocks for streaming jobs that maintain an output table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from vulncast.session import with_isolated_session
from vulncast.sources.store import KeyedTable, TableVersions

Transform = Callable[[DataFrame], DataFrame]

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_SMALL_STATE_PARTITIONS = 32


def read_parquet_stream(
    spark: SparkSession,
    input_path: str,
    schema: str | StructType,
    max_batch_bytes: int = 2**40,
) -> DataFrame:
    """Stream Parquet files recursively from ``input_path``. Any backlog is processed in size-limited batches."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_batch_bytes
    )
    # By default Spark ignores files over a week older than the newest one, but late files must always be processed.
    return reader.option("maxFileAge", "36500d").parquet(input_path)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that stores its checkpoint and table in ``folder`` and resumes if recreated with that folder.

    Spark keeps one state store per shuffle partition and fixes their number on the first run, so size
    ``spark.sql.shuffle.partitions`` for the production load even if the job begins with a small backfill.
    """

    writer: DataStreamWriter
    folder: str
    read: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start the query with any ``DataStreamWriter`` trigger, such as ``processingTime="1 minute"``."""
        return (
            self.writer.option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()


def create_upsert_job(
    stream_df: DataFrame, folder: str, keys: Sequence[str], combine: Transform
) -> StreamJob:
    """Create a job that upserts each micro-batch of a stateless stream into a `KeyedTable`, its only state.

    Writes are versioned by batch ID, so they are idempotent when Spark retries a batch after a failure.
    """
    table = KeyedTable(stream_df.sparkSession, f"{folder}/table", keys, combine)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(combine(batch_df), batch_id)

    return StreamJob(
        stream_df.writeStream.foreachBatch(write_batch), folder, table.read
    )


def create_overwrite_job(
    aggregate_df: DataFrame, folder: str, transform: Transform = lambda df: df
) -> StreamJob:
    """Create a job that rewrites an aggregate after each micro-batch. Its size should not grow with the row count."""
    table = TableVersions(aggregate_df.sparkSession, f"{folder}/table")

    def write_batch(batch_df: DataFrame, _: int) -> None:
        table.write(transform(batch_df), table.latest() + 1)

    num_partitions = min(
        int(aggregate_df.sparkSession.conf.get(_SHUFFLE_PARTITIONS_KEY)),
        _SMALL_STATE_PARTITIONS,
    )
    writer = (
        with_isolated_session(aggregate_df, {_SHUFFLE_PARTITIONS_KEY: num_partitions})
        .writeStream.outputMode("complete")
        .foreachBatch(write_batch)
    )
    return StreamJob(writer, folder, table.read)
