"""Backfill a streaming job by replaying static tables as a series of file deliveries."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulncast.sources.filesystem import Folder
from vulncast.streaming.job import StreamJob, read_parquet_stream

NUM_DELIVERIES = 3


def replay(
    tables: Mapping[str, DataFrame],
    folder: str,
    build_job: Callable[[Mapping[str, DataFrame], str], StreamJob],
    num_deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Replay every row of ``tables`` through a streaming job and return its output table.

    ``build_job`` receives one stream per table and a job folder. Each delivery is moved into the input directories
    under ``folder``, which must be new. The job then resumes from its checkpoint, processes the available data and
    stops. Afterwards the same job can continue with live files in those directories.
    """
    spark = next(iter(tables.values())).sparkSession
    input_dirs = {name: Folder(spark, f"{folder}/inbox/{name}") for name in tables}
    staging_dir = Folder(spark, f"{folder}/staged")
    for name, df in tables.items():
        delivery_col = F.pmod(F.monotonically_increasing_id(), F.lit(num_deliveries))
        df.withColumn("delivery", delivery_col).write.partitionBy("delivery").parquet(
            staging_dir / name
        )
        if not staging_dir.contains(f"{name}/delivery=0"):
            df.limit(0).write.parquet(staging_dir / f"{name}/delivery=0")
        input_dirs[name].create()

    streams = {
        name: read_parquet_stream(spark, input_dirs[name].path, df.schema)
        for name, df in tables.items()
    }
    job = build_job(streams, f"{folder}/job")
    for delivery in range(num_deliveries):
        for name, input_dir in input_dirs.items():
            for partition_path in staging_dir.find(f"{name}/delivery={delivery}"):
                input_dir.move_in(partition_path, f"delivery-{delivery}")
        job.catch_up()
    return job.read()
