"""Queries over the archive of vulnerability records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vulncast.operators import (
    dedup,
    keyword_rules,
    rolling,
    sketches,
    summaries,
    topics,
)
from vulncast.operators.advisories import with_severity
from vulncast.plans import archive
from vulncast.queries import sql_fragments as sql
from vulncast.queries.settings import AS_OF, TIMELINE_GRAINS
from vulncast.rules.categories import TOPIC_PATTERNS
from vulncast.session import new_run_folder
from vulncast.sources.tables import read_table, ensure_min_partitions


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vuln_records")


def record_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive as JSON partitioned by source, then read it back."""
    snapshot_dir = new_run_folder(spark, "snapshot")
    archive.save_snapshot(_read_records(spark, data_dir), snapshot_dir)
    return archive.load_snapshot(spark, snapshot_dir)


RECORD_SNAPSHOT_SQL = "SELECT * FROM vuln_records"


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union records and package advisories into one wide table."""
    advisories = read_table(spark, data_dir, "package_advisories")
    return dedup.union_records_and_advisories(
        _read_records(spark, data_dir), advisories
    )


UNION_FEEDS_SQL = f"""
    SELECT 'record' AS origin, record_id AS row_id, source, vuln_id, published_date, description, severity,
           attack_vector, attack_complexity, impact_type
    FROM vuln_records
    UNION ALL BY NAME
    SELECT 'advisory' AS origin, node_id AS row_id, advisory_id AS vuln_id, published_date, description,
           {sql.label_severity()} AS severity, ecosystem, package_name, summary
    FROM package_advisories"""


def dedup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records by vulnerability ID, keeping the full row from the highest-priority source."""
    return dedup.deduplicate_records(_read_records(spark, data_dir))


DEDUP_RECORDS_SQL = f"""
    SELECT * FROM vuln_records
    QUALIFY coalesce(vuln_id, '') = ''
         OR row_number() OVER (PARTITION BY vuln_id ORDER BY {sql.SOURCE_PRIORITY}, record_id) = 1"""


def recent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records published in the 30 days up to the as-of timestamp."""
    recent = summaries.recent(_read_records(spark, data_dir), AS_OF)
    return recent.select(
        "record_id", "vuln_id", "source", "published_date", "description", "severity"
    )


RECENT_RECORDS_SQL = """
    SELECT record_id, vuln_id, source, published_date, description, severity FROM vuln_records
    WHERE published_date BETWEEN TIMESTAMPTZ '2025-01-30 00:00:00Z' AND TIMESTAMPTZ '2025-03-01 00:00:00Z'"""


def categorize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record a risk category using the default keywords."""
    return ensure_min_partitions(_read_records(spark, data_dir)).select(
        "record_id", "vuln_id", summaries.keyword_category()
    )


CATEGORIZE_RECORDS_SQL = (
    f"SELECT record_id, vuln_id, {sql.CATEGORY} AS category FROM vuln_records"
)


def categorize_with_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record a category using the user-defined keyword rules table."""
    rules = read_table(spark, data_dir, "keyword_rules")
    return keyword_rules.categorize_with_rules(
        ensure_min_partitions(_read_records(spark, data_dir)), rules
    )


CATEGORIZE_WITH_RULES_SQL = """
    SELECT record_id, coalesce(first(category ORDER BY priority, rule_id), 'Other') AS category,
           first(rule_id ORDER BY priority, rule_id) AS rule_id,
           CAST(count(DISTINCT category) AS INTEGER) AS matched_categories
    FROM (SELECT record_id, lower(description) AS text FROM vuln_records)
    LEFT JOIN keyword_rules ON keyword <> '' AND contains(text, lower(keyword))
    GROUP BY record_id"""


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten risk categories by deduplicated record count, with severity statistics."""
    return summaries.top_categories(
        ensure_min_partitions(_read_records(spark, data_dir))
    )


TOP_CATEGORIES_SQL = f"""
    SELECT category, CAST(row_number() OVER (ORDER BY count(*) DESC, category) AS INTEGER) AS place,
           count(*) AS records, avg({sql.KNOWN_SEVERITY}) AS mean_severity, {sql.HIGH_COUNT} AS high_count
    FROM (SELECT *, {sql.CATEGORY} AS category FROM ({DEDUP_RECORDS_SQL}))
    WHERE category <> 'Other' GROUP BY category"""


def severity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute record count, mean severity and high-severity percentage, per segment and overall."""
    return summaries.severity_summary(_read_records(spark, data_dir))


SEVERITY_SUMMARY_SQL = f"""
    SELECT CASE WHEN grouping(segment_id) = 1 THEN 'all' ELSE 'segment' END AS scope, segment_id,
           count(*) AS records, avg({sql.KNOWN_SEVERITY}) AS mean_severity, {sql.HIGH_COUNT} AS high_count,
           CAST(100 * high_count / nullif(records, 0) AS DOUBLE) AS high_percent
    FROM vuln_records GROUP BY ROLLUP (segment_id)"""


def feed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per source before and after deduplication, plus advisory rows."""
    return summaries.feed_counts(
        _read_records(spark, data_dir),
        read_table(spark, data_dir, "package_advisories"),
    )


FEED_COUNTS_SQL = f"""
    SELECT CASE WHEN grouping(source) = 1 THEN 'records' ELSE 'source' END AS scope, source, count(*) AS row_count,
           count(DISTINCT nullif(vuln_id, '')) AS distinct_ids, count(survivor) AS kept
    FROM vuln_records LEFT JOIN (SELECT record_id AS survivor FROM ({DEDUP_RECORDS_SQL})) ON record_id = survivor
    GROUP BY ROLLUP (source)
    UNION ALL
    SELECT 'advisories', NULL, count(*), count(DISTINCT nullif(advisory_id, '')), NULL FROM package_advisories"""


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shared ID count and mean absolute severity difference for each pair of sources."""
    return summaries.feed_overlap(_read_records(spark, data_dir))


FEED_OVERLAP_SQL = f"""
    WITH firsts AS (
        SELECT source, vuln_id, {sql.KNOWN_SEVERITY} AS severity FROM vuln_records WHERE vuln_id <> ''
        QUALIFY row_number() OVER (PARTITION BY source, vuln_id ORDER BY record_id) = 1
    ), sized AS (SELECT *, count(*) OVER (PARTITION BY source) AS ids FROM firsts)
    SELECT a.source AS source_a, b.source AS source_b, count(*) AS shared_ids, min(a.ids) - count(*) AS only_a,
           min(b.ids) - count(*) AS only_b, avg(abs(a.severity - b.severity)) AS mean_severity_gap
    FROM sized a JOIN sized b ON a.vuln_id = b.vuln_id AND a.source < b.source GROUP BY ALL"""


def severity_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily count and mean severity of deduplicated records."""
    deduplicated = dedup.select_deduplicated_values(
        _read_records(spark, data_dir), "published_date", "severity"
    )
    return summaries.severity_series(deduplicated)


SEVERITY_SERIES_SQL = f"""
    SELECT {sql.PUBLISHED_DAY} AS published_day, count(*) AS records, count({sql.KNOWN_SEVERITY}) AS scored,
           avg({sql.KNOWN_SEVERITY}) AS mean_severity
    FROM ({DEDUP_RECORDS_SQL}) WHERE published_date IS NOT NULL GROUP BY ALL"""


def feed_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count and mean severity of advisories and deduplicated records by publish timestamp, week and month."""
    deduplicated = dedup.select_deduplicated_values(
        _read_records(spark, data_dir), "published_date", "severity"
    )
    return summaries.timeline(
        deduplicated,
        with_severity(read_table(spark, data_dir, "package_advisories")),
        TIMELINE_GRAINS,
    )


FEED_TIMELINE_SQL = f"""
    SELECT feed, grain,
           CASE WHEN grain = 'instant' THEN published_date
                ELSE timezone('UTC', date_trunc(grain, timezone('UTC', published_date))) END AS period_start,
           count(*) AS row_count, count(severity) AS scored, avg(severity) AS mean_severity,
           CAST(sum(named) AS BIGINT) AS with_ecosystem
    FROM (SELECT *, unnest(['instant', 'week', 'month']) AS grain
          FROM (SELECT 'records', published_date, {sql.KNOWN_SEVERITY}, NULL FROM ({DEDUP_RECORDS_SQL})
                UNION ALL
                SELECT 'advisories', published_date, {sql.label_severity()}, CAST(ecosystem IS NOT NULL AS INTEGER)
                FROM package_advisories) AS both_feeds(feed, published_date, severity, named))
    WHERE published_date IS NOT NULL GROUP BY ALL"""


def feed_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked counts and shares by category, severity, attack vector, ecosystem and package."""
    advisories = read_table(spark, data_dir, "package_advisories")
    return summaries.feed_breakdowns(
        ensure_min_partitions(_read_records(spark, data_dir)), advisories
    )


FEED_BREAKDOWNS_SQL = f"""
    WITH members(dimension, value) AS (
        SELECT 'category', {sql.CATEGORY} FROM vuln_records
        UNION ALL
        SELECT 'severity', CASE WHEN s >= 9 THEN 'critical' WHEN s >= 7 THEN 'high' WHEN s >= 5 THEN 'moderate'
                                WHEN s >= 3 THEN 'low' WHEN s < 3 THEN 'minimal' END
        FROM (SELECT {sql.KNOWN_SEVERITY} AS s FROM vuln_records)
        UNION ALL SELECT 'attack_vector', lower(attack_vector) FROM vuln_records
        UNION ALL SELECT 'ecosystem', ecosystem FROM package_advisories
        UNION ALL SELECT 'package', package_name FROM package_advisories
    ), counts AS (
        SELECT dimension, coalesce(nullif(value, ''), '(missing)') AS member, count(*) AS row_count
        FROM members GROUP BY ALL
    )
    SELECT *, CAST(row_count / sum(row_count) OVER (PARTITION BY dimension) AS DOUBLE) AS share,
           CAST(row_number() OVER (PARTITION BY dimension ORDER BY row_count DESC, member) AS INTEGER) AS place
    FROM counts"""


def category_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's record count and share month over month."""
    return summaries.category_trends(
        ensure_min_partitions(_read_records(spark, data_dir))
    )


CATEGORY_TRENDS_SQL = f"""
    WITH counts AS (
        SELECT CAST(date_trunc('month', {sql.PUBLISHED_DAY}) AS DATE) AS published_month, {sql.CATEGORY} AS category,
               count(*) AS records, {sql.HIGH_COUNT} AS high_count
        FROM ({DEDUP_RECORDS_SQL}) WHERE published_date IS NOT NULL GROUP BY ALL
    ), shares AS (
        SELECT *, CAST(records / sum(records) OVER (PARTITION BY published_month) AS DOUBLE) AS share FROM counts
    )
    SELECT m.published_month, m.category, m.records, m.share, m.high_count,
           coalesce(p.records, 0) AS previous_records, coalesce(p.share, 0) AS previous_share
    FROM shares m
    LEFT JOIN shares p ON p.category = m.category AND p.published_month + INTERVAL 1 MONTH = m.published_month"""


def technology_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute record-level co-occurrence and monthly correlation between technology topics and risk categories."""
    return topics.topics_by_category(
        ensure_min_partitions(_read_records(spark, data_dir))
    )


TECHNOLOGY_CORRELATION_SQL = f"""
    WITH tagged AS (
        SELECT date_trunc('month', {sql.PUBLISHED_DAY}) AS month, {sql.CATEGORY} AS own_category, topic,
               regexp_matches(coalesce(description, ''), pattern, 'i') AS on_topic
        FROM ({DEDUP_RECORDS_SQL}),
             {sql.values((name, "|".join(patterns)) for name, patterns in TOPIC_PATTERNS.items())} AS t(topic, pattern)
        WHERE published_date IS NOT NULL
    ), monthly AS (
        SELECT topic, category, count(*) AS n, count_if(on_topic) AS t, count_if(own_category = category) AS c,
               count_if(on_topic AND own_category = category) AS together
        FROM tagged, (SELECT DISTINCT own_category AS category FROM tagged) GROUP BY topic, category, month
    ), centred AS (
        SELECT *, t / n - sum(t) OVER pair / sum(n) OVER pair AS x, c / n - sum(c) OVER pair / sum(n) OVER pair AS y
        FROM monthly WINDOW pair AS (PARTITION BY topic, category)
    )
    SELECT topic, category, CAST(sum(together) AS BIGINT) AS records, CAST(sum(t) AS BIGINT) AS topic_records,
           CAST(sum(c) AS BIGINT) AS category_records, sum(together) * sum(n) / (sum(t) * sum(c)) AS lift,
           CASE WHEN min(t / n) < max(t / n) AND min(c / n) < max(c / n)
                THEN round(sum(n * x * y) / sqrt(sum(n * x * x) * sum(n * y * y)), 9) END AS correlation
    FROM centred GROUP BY topic, category HAVING sum(t) > 0"""


def rolling_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record with its source's trailing 30-day mean severity and record count."""
    trends = rolling.source_trends(_read_records(spark, data_dir))
    return trends.select(
        "record_id", "source", "severity_30d_avg", "vuln_freq_30d", "filled"
    )


def _trailing_sql(key: str, severity: str) -> str:
    """Build SQL for dated records' trailing statistics, summing two window frames: earlier and equal timestamps."""
    window_micros = 720 * 3600 * 10**6
    return f"""
        SELECT *,
               (coalesce(sum(s) OVER earlier, 0) + coalesce(sum(s) OVER tied, 0))
                   / nullif(count(s) OVER earlier + count(s) OVER tied, 0) AS severity_30d_avg,
               count(vuln_id) OVER earlier + count(vuln_id) OVER tied AS vuln_freq_30d,
               count(vuln_id) OVER expired AS previous_30d
        FROM (SELECT record_id, vuln_id, {key}, published_date, epoch_us(published_date) AS t, {severity} AS s
              FROM vuln_records WHERE published_date IS NOT NULL AND {key} IS NOT NULL)
        WINDOW earlier AS (PARTITION BY {key} ORDER BY t RANGE BETWEEN {window_micros - 1} PRECEDING AND 1 PRECEDING),
               tied AS (PARTITION BY {key}, t ORDER BY record_id),
               expired AS (PARTITION BY {key} ORDER BY t
                           RANGE BETWEEN {2 * window_micros - 1} PRECEDING AND {window_micros} PRECEDING)"""


_SOURCE_TRENDS = f"""
    SELECT record_id, source, s, severity_30d_avg, CAST(vuln_freq_30d AS DOUBLE) AS vuln_freq_30d, previous_30d,
           false AS filled
    FROM ({_trailing_sql("source", sql.IMPUTED_SEVERITY)})
    UNION ALL
    SELECT record_id, source, s, avg(s) OVER (), avg(ids) OVER (), NULL, true
    FROM (SELECT *, {sql.IMPUTED_SEVERITY} AS s, count(vuln_id) OVER (PARTITION BY source) AS ids FROM vuln_records)
    QUALIFY published_date IS NULL"""

ROLLING_TRENDS_SQL = f"SELECT record_id, source, severity_30d_avg, vuln_freq_30d, filled FROM ({_SOURCE_TRENDS})"


def segment_rolling_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dated record with its segment's trailing 30-day mean severity and record count."""
    return rolling.segment_trends(_read_records(spark, data_dir))


SEGMENT_ROLLING_SEVERITY_SQL = f"""
    SELECT record_id, segment_id, published_date, severity_30d_avg, vuln_freq_30d
    FROM ({_trailing_sql("segment_id", f"CASE WHEN NOT isnan(severity) THEN {sql.IMPUTED_SEVERITY} END")})"""


def trend_annotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each record with its source's volume trend, recent severity and reliability."""
    return rolling.trend_annotation(_read_records(spark, data_dir))


TREND_ANNOTATION_SQL = f"""
    SELECT record_id, s AS current_severity, severity_30d_avg, vuln_freq_30d, previous_30d,
           CASE WHEN filled THEN NULL WHEN vuln_freq_30d > 0.8 * previous_30d THEN 'increasing'
                ELSE 'stable' END AS trend,
           CASE WHEN source = 'nvd' THEN 'Very High' WHEN source IN ('github', 'mitre') THEN 'High'
                WHEN source = 'osv' THEN 'Moderate' ELSE 'Unknown' END AS source_reliability
    FROM ({_SOURCE_TRENDS})"""


def approx_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ID counts per source and month, per source and overall."""
    return sketches.approx_distinct_ids(_read_records(spark, data_dir))


def approx_severity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of severity per source and category."""
    return sketches.approx_severity_quantiles(
        ensure_min_partitions(_read_records(spark, data_dir))
    )
