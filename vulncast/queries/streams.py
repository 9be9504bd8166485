"""Streaming queries, each backfilled by replaying a stored table in batches with restarts in between."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vulncast.models.forest import ForestClassifier, forest_records
from vulncast.plans.collect import read_history
from vulncast.queries import sql_fragments as sql
from vulncast.queries.forecasts import (
    FORECAST_TOP_TEN_SQL,
    FORECASTER,
    MEAN_CLASS_PROBABILITY_SQL,
)
from vulncast.queries.ingest import BEST_PAGE_ENTRIES_SQL
from vulncast.queries.models import train_forest
from vulncast.session import new_run_folder
from vulncast.sources.feeds import JSON_FEEDS
from vulncast.sources.tables import read_table, ensure_min_partitions
from vulncast.streaming import predictions, records
from vulncast.streaming.job import StreamJob
from vulncast.streaming.replay import replay


def _replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job: Callable[[DataFrame, str], StreamJob],
) -> DataFrame:
    df = ensure_min_partitions(read_table(spark, data_dir, table))
    return replay(
        {table: df},
        new_run_folder(spark, "stream"),
        lambda streams, folder: job(streams[table], folder),
    )


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the records table, processing only newly landed feed pages."""
    pages_by_table = {
        feed.table: read_table(spark, data_dir, feed.table) for feed in JSON_FEEDS
    }
    return replay(pages_by_table, new_run_folder(spark, "stream"), records.ingest_pages)


INCREMENTAL_INGEST_SQL = BEST_PAGE_ENTRIES_SQL


def stream_best_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the highest-priority record per vulnerability ID from the record stream."""
    return _replay(spark, data_dir, "vuln_records", records.best_records)


STREAM_BEST_RECORDS_SQL = f"""
    SELECT vuln_id, record_id, source, published_date, description, severity, count(*) OVER same_id AS reports,
           min(collected_at) OVER same_id AS first_collected, max(collected_at) OVER same_id AS last_collected
    FROM vuln_records WHERE vuln_id <> ''
    WINDOW same_id AS (PARTITION BY vuln_id)
    QUALIFY row_number() OVER (PARTITION BY vuln_id ORDER BY {sql.SOURCE_PRIORITY}, record_id) = 1"""


def stream_category_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily counts and severity per category from the record stream."""
    return _replay(spark, data_dir, "vuln_records", records.category_series)


STREAM_CATEGORY_SERIES_SQL = f"""
    SELECT {sql.PUBLISHED_DAY} AS published_day, {sql.CATEGORY} AS category, count(*) AS records,
           avg({sql.KNOWN_SEVERITY}) AS mean_severity, {sql.HIGH_COUNT} AS high_count
    FROM vuln_records WHERE published_date IS NOT NULL GROUP BY ALL"""


def stream_trailing_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 30-day count and mean severity per source and day from the record stream."""
    return _replay(spark, data_dir, "vuln_records", records.trailing_severity)


STREAM_TRAILING_SEVERITY_SQL = f"""
    SELECT source, {sql.PUBLISHED_DAY} + CAST(later AS INTEGER) AS last_day, count(vuln_id) AS vuln_freq_30d,
           avg({sql.IMPUTED_SEVERITY}) AS severity_30d_avg
    FROM (SELECT *, unnest(range(30)) AS later FROM vuln_records WHERE published_date IS NOT NULL) GROUP BY ALL"""


def stream_current_advisories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest record per advisory and package from the update stream."""
    return _replay(spark, data_dir, "package_advisories", records.current_advisories)


STREAM_CURRENT_ADVISORIES_SQL = """
    SELECT advisory_id, ecosystem, package_name, node_id, severity_label, summary, updated_at,
           count(*) OVER (PARTITION BY advisory_id, ecosystem, package_name) AS deliveries
    FROM (SELECT * REPLACE (coalesce(ecosystem, 'UNKNOWN') AS ecosystem,
                            coalesce(package_name, 'UNKNOWN') AS package_name)
          FROM package_advisories WHERE advisory_id <> '')
    QUALIFY row_number() OVER (PARTITION BY advisory_id, ecosystem, package_name
                               ORDER BY updated_at DESC NULLS LAST, node_id) = 1"""


def stream_forecast_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each segment's forecast from the stream of per-record scores."""
    history = read_history(spark, data_dir)

    def build_job(scores_df: DataFrame, folder: str) -> StreamJob:
        return predictions.refresh_forecasts(scores_df, history, FORECASTER, folder)

    return _replay(spark, data_dir, "class_scores", build_job)


STREAM_FORECAST_REFRESH_SQL = f"""
    SELECT segment_id, target_year, forecast_rank, vulnerability, confidence, scores
    FROM ({FORECAST_TOP_TEN_SQL})
    JOIN (SELECT DISTINCT segment_id, scores FROM ({MEAN_CLASS_PROBABILITY_SQL})) USING (segment_id)"""


def stream_classify_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a forest model, then load it to classify the record stream."""
    model_dir = new_run_folder(spark, "forest")
    train_forest(forest_records(read_table(spark, data_dir, "vuln_records"))).save(
        spark, model_dir
    )

    def build_job(records_df: DataFrame, folder: str) -> StreamJob:
        return predictions.classify_stream(
            records_df, ForestClassifier.load(spark, model_dir), folder
        )

    return _replay(spark, data_dir, "vuln_records", build_job)
