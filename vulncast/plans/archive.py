"""Record archive storage: JSON snapshots and a store for upserting newly collected records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulncast.functions.scores import source_priority
from vulncast.functions.text import empty_if_null
from vulncast.operators.dedup import has_id, find_upserts
from vulncast.operators.relational import keep_first
from vulncast.sources import schemas
from vulncast.sources.feeds import RECORD_FIELDS
from vulncast.sources.store import KeyedTable
from vulncast.sources.tables import read_json_snapshot, write_json_snapshot


def save_snapshot(records: DataFrame, path: str) -> None:
    """Write the archive as JSON partitioned by source. There is no shuffle, so large sources stay distributed."""
    write_json_snapshot(records, path, partition_by=["source"])


def load_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Load the archive exactly as it was saved. Filters on ``source`` benefit from partition pruning."""
    # Partition paths do not distinguish empty strings from nulls, and sources are never null.
    return read_json_snapshot(spark, path, schemas.VULN_RECORDS).withColumn(
        "source", empty_if_null(F.col("source"))
    )


class RecordStore:
    """Store of the highest-priority record per ID, with the ``action`` that wrote it: kept, inserted or replaced.

    Merges write only changed rows. They are idempotent and safe to retry after a crash.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, ["vuln_id"], self._most_trusted)

    def start(self, records: DataFrame) -> None:
        """Initialize the store from records with one row per ID. An existing store is left unchanged."""
        self._table.write(
            self._identified(records).withColumn("action", F.lit("kept")), 0
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert ``updates`` (one row per ID), inserting new IDs and replacing rows from lower-priority sources."""
        self._table.write(
            find_upserts(self.read(), self._identified(updates)),
            self._table.latest() + 1,
        )

    def read(self) -> DataFrame:
        """Return the current record for each ID."""
        return self._table.read()

    @staticmethod
    def _identified(records: DataFrame) -> DataFrame:
        return records.filter(has_id()).select("source", *RECORD_FIELDS)

    @staticmethod
    def _most_trusted(records: DataFrame) -> DataFrame:
        return keep_first(records, ["vuln_id"], [source_priority(F.col("source"))])
