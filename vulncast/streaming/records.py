"""Streaming jobs over feed pages, records and advisories.

Feeds correct and backfill entries months later, so no job uses a watermark: late data is never dropped,
and the results do not depend on arrival order, batch sizes or restarts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulncast.functions.tagging import Keywords, unknown_if_null
from vulncast.functions.time import utc_day
from vulncast.operators import rolling
from vulncast.operators.dedup import has_id, source_priority_order, deduplicate_records
from vulncast.operators.relational import keep_first, union_by_name
from vulncast.operators.summaries import keyword_category, severity_statistics
from vulncast.rules.categories import CATEGORY_KEYWORDS
from vulncast.session import cached
from vulncast.sources import feeds
from vulncast.sources.store import KeyedTable
from vulncast.streaming.job import StreamJob, create_upsert_job, create_overwrite_job


def ingest_pages(
    pages: Mapping[str, DataFrame], folder: str, keywords: Keywords = CATEGORY_KEYWORDS
) -> StreamJob:
    """Ingest streams of feed pages, keyed by table name, and deduplicate records by ID. See also `skipped_pages`."""
    parsed_df = union_by_name(
        feeds.read_feed(pages[feed.table], feed, keywords)
        for feed in feeds.JSON_FEEDS
        if feed.table in pages
    )
    records_table = KeyedTable(
        parsed_df.sparkSession, f"{folder}/table", ["vuln_id"], _deduplicate_entries
    )
    skipped_table = skipped_pages(parsed_df.sparkSession, folder)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            entries = feeds.filter_accepted_entries(batch_df).select(
                *feeds.ENTRY_KEY, "source", *feeds.RECORD_FIELDS
            )
            records_table.write(_deduplicate_entries(entries), batch_id)
            skipped_table.write(feeds.rejected_pages(batch_df), batch_id)

    return StreamJob(
        parsed_df.writeStream.foreachBatch(write_batch), folder, records_table.read
    )


def skipped_pages(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of pages rejected by the `ingest_pages` job in ``folder``, with the rejection reasons."""
    return KeyedTable(
        spark,
        f"{folder}/skipped_pages",
        ["source", "page_id"],
        lambda df: df.distinct(),
    )


def _deduplicate_entries(entries: DataFrame) -> DataFrame:
    return deduplicate_records(entries, feeds.ENTRY_KEY)


def best_records(records: DataFrame, folder: str) -> StreamJob:
    """Maintain the highest-priority record per ID, with its report count and first and last collection times."""

    def combine(df: DataFrame) -> DataFrame:
        return keep_first(
            df,
            ["vuln_id"],
            source_priority_order(),
            reports=F.sum("reports"),
            first_collected=F.min("first_collected"),
            last_collected=F.max("last_collected"),
        )

    reports_df = records.filter(has_id()).select(
        "vuln_id",
        "record_id",
        "source",
        "published_date",
        "description",
        "severity",
        F.lit(1).cast("long").alias("reports"),
        F.col("collected_at").alias("first_collected"),
        F.col("collected_at").alias("last_collected"),
    )
    return create_upsert_job(reports_df, folder, ["vuln_id"], combine)


def current_advisories(advisories: DataFrame, folder: str) -> StreamJob:
    """Maintain the most recently updated version per advisory and package, with its delivery count."""
    keys = ["advisory_id", "ecosystem", "package_name"]

    def combine(df: DataFrame) -> DataFrame:
        newest_first = [
            F.col("updated_at").isNull(),
            -F.unix_micros("updated_at"),
            "node_id",
        ]
        return keep_first(df, keys, newest_first, deliveries=F.sum("deliveries"))

    versions_df = advisories.filter(has_id("advisory_id")).select(
        "advisory_id",
        unknown_if_null(F.col("ecosystem")).alias("ecosystem"),
        unknown_if_null(F.col("package_name")).alias("package_name"),
        "node_id",
        "severity_label",
        "summary",
        "updated_at",
        F.lit(1).cast("long").alias("deliveries"),
    )
    return create_upsert_job(versions_df, folder, keys, combine)


def category_series(
    records: DataFrame, folder: str, keywords: Keywords = CATEGORY_KEYWORDS
) -> StreamJob:
    """Maintain counts and severity statistics by publication day and category, with one state row per group."""
    daily_df = (
        records.filter(F.isnotnull("published_date"))
        .groupBy(
            utc_day(F.col("published_date")).alias("published_day"),
            keyword_category(keywords),
        )
        .agg(*severity_statistics())
    )
    return create_overwrite_job(daily_df, folder)


def trailing_severity(records: DataFrame, folder: str) -> StreamJob:
    """Maintain the rolling 30-day record count and mean severity per source and day.

    The state holds daily totals, and these are expanded into their 30 windows instead of the individual records.
    """
    return create_overwrite_job(
        rolling.daily_source_totals(records), folder, rolling.daily_periods
    )
