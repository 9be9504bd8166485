"""Ingest landed feeds and ranking editions into tables. Reruns overwrite the previous output."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta, timezone

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulncast.functions.tagging import Keywords
from vulncast.functions.time import as_utc
from vulncast.operators.dedup import deduplicate_records
from vulncast.operators.rankings import ranking_history
from vulncast.operators.relational import union_by_name
from vulncast.rules.categories import CATEGORY_KEYWORDS
from vulncast.session import cached
from vulncast.sources import bulk_lists, feeds, schemas
from vulncast.sources.store import TableVersions
from vulncast.sources.tables import (
    read_json_snapshot,
    read_table,
    overwrite_table,
    write_json_snapshot,
)

log = logging.getLogger(__name__)

ORIGIN_COLUMNS = ("origin_id", "entry_no")
BULK_CACHE_LIFETIME = timedelta(hours=24)


def read_all_feeds(
    spark: SparkSession, input_dir: str, keywords: Keywords = CATEGORY_KEYWORDS
) -> DataFrame:
    """Read entries and rejected pages from all four feeds, including duplicates.

    ``origin_id`` identifies the source page or file. Empty feeds are allowed, but a missing feed raises an error.
    """
    feed_dfs = [
        feeds.read_feed(read_table(spark, input_dir, feed.table), feed, keywords)
        for feed in feeds.JSON_FEEDS
    ]
    json_dfs = [df.withColumn("origin_id", F.col("page_id")) for df in feed_dfs]
    bulk_df = bulk_lists.parse_lines(read_table(spark, input_dir, "bulk_lines"))
    return union_by_name(
        [
            *json_dfs,
            bulk_df.withColumnsRenamed({"file_id": "origin_id", "line_no": "entry_no"}),
        ]
    )


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate `read_all_feeds` output to one whole record per ID. The same shuffle removes duplicate pages."""
    return deduplicate_records(
        feeds.filter_accepted_entries(entries).select(
            "source", *ORIGIN_COLUMNS, *feeds.RECORD_FIELDS
        ),
        ORIGIN_COLUMNS,
    )


def collect_records(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    keywords: Keywords = CATEGORY_KEYWORDS,
) -> DataFrame:
    """Write ``records`` (one per ID, partitioned by source), ``rejected_pages`` and ``records_per_feed``."""
    with cached(
        read_all_feeds(spark, input_dir, keywords).drop("date_text")
    ) as entries:
        records = overwrite_table(
            deduplicate_entries(entries), output_dir, "records", partition_by=["source"]
        )
        _report_rejected(entries, output_dir, "rejected_pages")
        input_counts = (
            feeds.filter_accepted_entries(entries)
            .groupBy("source")
            .agg(F.count_distinct(*ORIGIN_COLUMNS).alias("delivered"))
        )
        output_counts = records.groupBy("source").agg(F.count("*").alias("kept"))
        totals = overwrite_table(
            input_counts.join(output_counts, "source", "left").fillna(0),
            output_dir,
            "records_per_feed",
        )
    per_feed = totals.collect()
    for feed in per_feed:
        log.info(
            "%s delivered %d records, of which %d were kept",
            feed.source,
            feed.delivered,
            feed.kept,
        )
    log.info("%d unique records in all", sum(feed.kept for feed in per_feed))
    return records


def collect_advisories(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Write ``advisories``, one row per advisory and package, and ``rejected_advisory_pages``."""
    pages = read_table(spark, input_dir, feeds.ADVISORIES.table)
    with cached(feeds.read_package_advisories(pages)) as entries:
        advisories = overwrite_table(
            feeds.distinct_entries(entries).drop("source"), output_dir, "advisories"
        )
        _report_rejected(entries, output_dir, "rejected_advisory_pages")
    return advisories


def read_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all ranking editions, normalizing risk names across years."""
    return ranking_history(read_table(spark, input_dir, "ranking_editions"))


def collect_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    editions: DataFrame | None = None,
) -> DataFrame:
    """Write ``history`` from ``editions`` if provided, otherwise from the ranking editions in ``input_dir``."""
    history = (
        read_history(spark, input_dir)
        if editions is None
        else ranking_history(editions)
    )
    return overwrite_table(history, output_dir, "history")


def collect_bulk_list(
    spark: SparkSession,
    lists_dir: str,
    cache_dir: str,
    now: datetime | None = None,
    ttl: timedelta = BULK_CACHE_LIFETIME,
) -> DataFrame:
    """Load records from the gzip lists in ``lists_dir``, using lenient parsing and a JSON cache.

    A cache younger than ``ttl`` is returned without reading the lists. A stale cache is the fallback if the lists
    are unreadable or contain no records, so a bad download never overwrites good data.
    """
    cache = TableVersions(spark, cache_dir)
    latest_version = cache.latest()

    def read_version(version: int) -> DataFrame:
        return read_json_snapshot(spark, cache.path(version), schemas.BULK_RECORDS)

    if (
        latest_version >= 0
        and as_utc(now or datetime.now(timezone.utc))
        - cache.committed_at(latest_version)
        < ttl
    ):
        return read_version(latest_version)
    try:
        parsed = bulk_lists.parse_lines(
            bulk_lists.read_gzip_lists(spark, lists_dir), lenient=True
        )
        write_json_snapshot(parsed.drop("date_text"), cache.path(latest_version + 1))
    except (PySparkException, Py4JJavaError):
        if latest_version < 0:
            raise
        log.warning(
            "The lists in %s are unreadable; using the cache", lists_dir, exc_info=True
        )
        return read_version(latest_version)
    refreshed = read_version(latest_version + 1)
    if refreshed.isEmpty():
        log.warning("The lists in %s hold no record; the cache is unchanged", lists_dir)
        return refreshed if latest_version < 0 else read_version(latest_version)
    cache.commit(latest_version + 1)
    return refreshed


def _report_rejected(entries: DataFrame, output_dir: str, table_name: str) -> None:
    rejected = overwrite_table(feeds.rejected_pages(entries), output_dir, table_name)
    for source, outcome, page_count in (
        rejected.groupBy("source", "outcome").count().collect()
    ):
        log.info(
            "Skipped %d %s pages as %s; they are listed in %s",
            page_count,
            source,
            outcome,
            table_name,
        )
