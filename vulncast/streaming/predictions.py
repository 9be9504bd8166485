"""Streaming jobs that keep forecasts and classifications up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulncast.models.forest import ForestClassifier
from vulncast.operators import class_scores
from vulncast.operators.forecast import Forecaster
from vulncast.operators.rankings import latest_edition
from vulncast.operators.relational import keep_first
from vulncast.session import materialize
from vulncast.sources.store import KeyedTable
from vulncast.streaming.job import StreamJob


def refresh_forecasts(
    scores: DataFrame, history: DataFrame, forecaster: Forecaster, folder: str
) -> StreamJob:
    """Recompute forecasts for the segments that received scores in each micro-batch.

    The state holds each segment's running means and every ``score_id``, so duplicates are dropped however late
    they arrive. A segment's rankings are stored as a single row, which its next forecast replaces entirely.
    """
    spark = scores.sparkSession
    keys = list(forecaster.keys)
    classes_df = materialize(latest_edition(history, keys))
    table = KeyedTable(
        spark,
        f"{folder}/table",
        keys,
        lambda df: keep_first(df, keys, [-F.col("scores")]),
    )

    def write_batch(means_df: DataFrame, batch_id: int) -> None:
        # Spark commits a batch's state only if the batch is fully consumed, so materialize it even on a retry.
        forecast_df = forecaster.top_ten(
            class_scores.base_distribution(materialize(means_df), classes_df, keys)
        )
        entry = F.struct("target_year", "forecast_rank", "vulnerability", "confidence")
        table.write(
            forecast_df.groupBy(*keys, "scores").agg(
                F.collect_list(entry).alias("entries")
            ),
            batch_id,
        )

    writer = (
        class_scores.segment_means(scores, keys)
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
    )
    return StreamJob(
        writer,
        folder,
        lambda: table.read().select(*keys, F.inline("entries"), "scores"),
    )


def classify_stream(
    records: DataFrame, model: ForestClassifier, folder: str
) -> StreamJob:
    """Append each record's predicted class to a table. The file sink's metadata log ensures exactly-once output."""
    predictions_df = model.classify(records).select(
        "record_id", "predicted_idx", "probability", "band"
    )
    spark = records.sparkSession
    table_path = f"{folder}/table"
    writer = predictions_df.writeStream.format("parquet").option("path", table_path)
    return StreamJob(
        writer,
        folder,
        lambda: spark.read.schema(predictions_df.schema).parquet(table_path),
    )
