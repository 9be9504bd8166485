"""Reading and writing tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vulncast.rules.rankings import PUBLISHED_EDITIONS
from vulncast.sources import schemas

# Spark's default JSON timestamp format would truncate timestamps to milliseconds.
_JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the input table ``<folder>/<name>.parquet`` with its declared schema. Raises if the path is missing."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{folder}/{name}.parquet")


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few partitions, so that expensive text processing uses every core.

    Larger tables already have enough partitions and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def overwrite_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table ``name`` in ``folder`` with ``df`` and read it back."""
    _create_overwrite_writer(df, partition_by).parquet(f"{folder}/{name}")
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(f"{folder}/{name}")
        .select(*df.columns)
    )


def write_json_snapshot(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Write ``df`` losslessly to ``folder`` as JSON Lines, overwriting any existing snapshot."""
    _create_overwrite_writer(df, partition_by).options(
        timestampFormat=_JSON_TIMESTAMP_FORMAT, timeZone="UTC"
    ).json(f"{folder}/snapshot")


def read_json_snapshot(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the snapshot in ``folder`` with ``schema``, failing on malformed records instead of returning nulls."""
    df = spark.read.schema(schema).option("mode", "FAILFAST").json(f"{folder}/snapshot")
    return df.select(*StructType.fromDDL(schema).names)


def _create_overwrite_writer(
    df: DataFrame, partition_by: Sequence[str]
) -> DataFrameWriter:
    # Force static mode, since a session using dynamic partition overwrite would leave stale partitions behind.
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
    )


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from Python values. It is embedded in the query plan, so Spark knows its exact size."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def load_published_editions(spark: SparkSession, segment_id: int = 0) -> DataFrame:
    """Load the built-in editions as one segment's ranking history, for teams without their own rankings."""
    rows = [
        (segment_id, year, rank, name)
        for year, names in PUBLISHED_EDITIONS.items()
        for rank, name in enumerate(names, start=1)
    ]
    return create_literal_table(spark, rows, schemas.RANKING_EDITIONS)
