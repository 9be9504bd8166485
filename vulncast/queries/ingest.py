"""Queries over the raw feeds."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulncast.functions.text import PADDING, strip
from vulncast.operators.dedup import deduplicate_records
from vulncast.operators.relational import union_by_name, filter_without_pushdown
from vulncast.plans import archive, collect
from vulncast.queries import sql_fragments as sql
from vulncast.queries.records import DEDUP_RECORDS_SQL
from vulncast.session import new_run_folder
from vulncast.sources import bulk_lists, feeds
from vulncast.sources.tables import read_table, ensure_min_partitions

_CVE = "vulnerabilities[*].cve"
_METRICS = [f"{_CVE}.metrics.cvssMetricV{version}[*]" for version in (31, 30, 2)]
_NODE = "data.securityVulnerabilities.nodes[*]"

# Documented leaf fields of each table's JSON responses. All are strings except the scores and affected packages.
_LEAVES = {
    "nvd_pages": [
        *(
            f"{_CVE}.{leaf}"
            for leaf in "id published descriptions[*].lang descriptions[*].value".split()
        ),
        *(
            f"{metric}.{leaf}"
            for metric in _METRICS
            for leaf in "baseScore cvssData.baseScore".split()
        ),
        *(
            f"{metric}.cvssData.{leaf}"
            for metric in _METRICS
            for leaf in "attackVector attackComplexity".split()
        ),
    ],
    "advisory_pages": [
        "errors[*].message",
        *(
            f"{_NODE}.{leaf}"
            for leaf in "severity vulnerableVersionRange updatedAt".split()
        ),
        *(f"{_NODE}.package.{leaf}" for leaf in "name ecosystem".split()),
        *(
            f"{_NODE}.advisory.{leaf}"
            for leaf in "ghsaId description summary severity publishedAt".split()
        ),
        *(
            f"{_NODE}.advisory.{leaf}"
            for leaf in "identifiers[*].type identifiers[*].value references[*].url".split()
        ),
    ],
    "osv_pages": [
        f"vulns[*].{leaf}" for leaf in "id published details affected[*]".split()
    ],
}


def _schema_mismatch_sql(table: str) -> str:
    allowed_types = {}
    for leaf in _LEAVES[table]:
        for separator in re.finditer(r"[.\[]", leaf):
            allowed_types[leaf[: separator.start()]] = [
                "OBJECT" if separator[0] == "." else "ARRAY"
            ]
        is_score = leaf.endswith("Score")
        is_object = leaf.endswith("]")
        allowed_types[leaf] = (
            ["DOUBLE", "BIGINT", "UBIGINT"]
            if is_score
            else ["OBJECT" if is_object else "VARCHAR"]
        )
    actual_types = {
        path: ("{}" if "*" in path else "[{}]").format(f"json_type(doc, '$.{path}')")
        for path in allowed_types
    }
    return " OR ".join(
        f"NOT list_has_all({['NULL', *types]}, {actual_types[path]})"
        for path, types in allowed_types.items()
    )


def _pages_sql(table: str, entries: str) -> str:
    has_errors = (
        "json_type(doc, '$.errors') <> 'NULL'" if table == "advisory_pages" else "false"
    )
    return f"""
        SELECT *, json_extract(doc, '$.{entries}[*]') AS entries,
               CASE WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
                    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' OR {_schema_mismatch_sql(table)} THEN 'malformed'
                    WHEN {has_errors} THEN 'errors'
                    WHEN len(entries) > 0 THEN 'ok' ELSE 'empty' END AS outcome
        FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM {table})"""


def _entries_sql(pages_sql: str) -> str:
    return f"""
        SELECT page_id, CAST(generate_subscripts(entries, 1) - 1 AS INTEGER) AS entry_no, unnest(entries) AS entry
        FROM (SELECT DISTINCT page_id, entries FROM ({pages_sql}) WHERE outcome = 'ok')"""


_NVD_PAGES = _pages_sql("nvd_pages", "vulnerabilities")
_ADVISORY_PAGES = _pages_sql("advisory_pages", "data.securityVulnerabilities.nodes")
_OSV_PAGES = _pages_sql("osv_pages", "vulns")

_NVD_ENTRIES = f"""
    SELECT *,
           CASE WHEN json_array_length(entry, '$.cve.metrics.cvssMetricV31') > 0 THEN 'cvssMetricV31'
                WHEN json_array_length(entry, '$.cve.metrics.cvssMetricV30') > 0 THEN 'cvssMetricV30'
                WHEN json_array_length(entry, '$.cve.metrics.cvssMetricV2') > 0 THEN 'cvssMetricV2' END AS scheme,
           json_extract(entry, '$.cve.metrics.' || scheme || '[0]') AS metric,
           CAST(coalesce(metric ->> 'baseScore', metric ->> '$.cvssData.baseScore', '0') AS DOUBLE) AS severity
    FROM ({_entries_sql(_NVD_PAGES)})
    WHERE coalesce(entry ->> '$.cve.id', entry ->> '$.cve.published', entry ->> '$.cve.descriptions',
                   entry ->> '$.cve.metrics') IS NOT NULL"""


def ingest_nvd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the NVD feed into the common record schema, using the English description and latest CVSS version."""
    return feeds.extract_feed_records(
        ensure_min_partitions(read_table(spark, data_dir, "nvd_pages")), feeds.NVD
    )


INGEST_NVD_SQL = f"""
    SELECT page_id, entry_no, 'nvd' AS source, coalesce(entry ->> '$.cve.id', '') AS vuln_id,
           {sql.instant("entry ->> '$.cve.published'")} AS published_date,
           coalesce([d ->> 'value' FOR d IN json_extract(entry, '$.cve.descriptions[*]') IF (d ->> 'lang') = 'en'][1],
                    '') AS description,
           severity,
           lower(coalesce(metric ->> '$.cvssData.attackVector', '')) AS attack_vector,
           lower(coalesce(metric ->> '$.cvssData.attackComplexity', '')) AS attack_complexity,
           {sql.CATEGORY} AS impact_type
    FROM ({_NVD_ENTRIES})"""


def cvss_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each NVD entry's severity and the CVSS version it was taken from."""
    return feeds.extract_cvss_scores(read_table(spark, data_dir, "nvd_pages"))


CVSS_PICK_SQL = f"""
    SELECT page_id, entry_no, coalesce(entry ->> '$.cve.id', '') AS vuln_id, scheme, severity FROM ({_NVD_ENTRIES})"""


def ingest_advisory_cves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the advisory feed into the common record schema, with stable IDs and attack fields inferred from text."""
    return feeds.extract_feed_records(
        ensure_min_partitions(read_table(spark, data_dir, "advisory_pages")),
        feeds.ADVISORIES,
    )


INGEST_ADVISORY_CVES_SQL = f"""
    SELECT page_id, entry_no, 'github' AS source,
           coalesce(nullif([i ->> 'value' FOR i IN identifiers IF (i ->> 'type') = 'CVE'][1], ''),
                    nullif(entry ->> '$.advisory.ghsaId', ''),
                    'GHSA-' || md5(coalesce(date_text, '') || description)) AS vuln_id,
           {sql.instant("date_text")} AS published_date, description,
           {sql.label_severity("entry ->> 'severity'")} AS severity,
           CASE WHEN description ILIKE '%remote%' THEN 'network' ELSE 'local' END AS attack_vector,
           CASE WHEN description ILIKE '%complex%' THEN 'high' ELSE 'low' END AS attack_complexity,
           {sql.CATEGORY} AS impact_type
    FROM (SELECT *, coalesce(entry ->> '$.advisory.description', '') AS description,
                 entry ->> '$.advisory.publishedAt' AS date_text,
                 json_extract(entry, '$.advisory.identifiers[*]') AS identifiers
          FROM ({_entries_sql(_ADVISORY_PAGES)}) WHERE json_type(entry) <> 'NULL')"""


def ingest_osv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the OSV feed into the common record schema, deriving severity from the affected package count."""
    return feeds.extract_feed_records(
        ensure_min_partitions(read_table(spark, data_dir, "osv_pages")), feeds.OSV
    )


INGEST_OSV_SQL = f"""
    SELECT page_id, entry_no, 'osv' AS source, coalesce(entry ->> 'id', '') AS vuln_id,
           {sql.instant("entry ->> 'published'")} AS published_date,
           coalesce(entry ->> 'details', '') AS description,
           CAST(least(2 * coalesce(json_array_length(entry, '$.affected'), 0), 10) AS DOUBLE) AS severity,
           'unknown' AS attack_vector, 'unknown' AS attack_complexity, {sql.CATEGORY} AS impact_type
    FROM ({_entries_sql(_OSV_PAGES)}) WHERE json_type(entry) <> 'NULL'"""


def ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the bulk CSV lists strictly: each line must have exactly three fields with valid quoting."""
    return bulk_lists.parse_lines(read_table(spark, data_dir, "bulk_lines")).drop(
        "date_text"
    )


_CSV_FIELD = r'("(?:[^"\\]|\\.)*"|[^",]*),'
_CSV_LINES = rf"""
    SELECT file_id, line_no, 'mitre' AS source,
           [CASE WHEN f LIKE '"%' THEN regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g') ELSE f END
            FOR f IN regexp_extract_all(raw_line || ',', '{_CSV_FIELD}', 1)] AS fields
    FROM bulk_lines WHERE line_no <> 1 AND regexp_full_match(raw_line || ',', '(?:{_CSV_FIELD})+')"""

INGEST_CSV_SQL = f"""
    SELECT file_id, line_no, source, fields[1] AS vuln_id, {sql.instant("fields[2]")} AS published_date,
           fields[3] AS description
    FROM ({_CSV_LINES}) WHERE len(fields) = 3"""


def collect_bulk_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bulk lists as gzip files, parse them leniently and return the records from the JSON cache."""
    run_dir = new_run_folder(spark, "bulk-list")
    bulk_lists.write_gzip_lists(
        read_table(spark, data_dir, "bulk_lines"), f"{run_dir}/lists"
    )
    return collect.collect_bulk_list(spark, f"{run_dir}/lists", f"{run_dir}/cache")


COLLECT_BULK_LIST_SQL = f"""
    SELECT file_id, line_no, source, trim(fields[1], {sql.PADDING}) AS vuln_id,
           {sql.instant("fields[2]")} AS published_date, trim(fields[3], {sql.PADDING}) AS description
    FROM ({_CSV_LINES}) WHERE len(fields) >= 3"""


def clean_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed date string and parsed timestamp for every feed entry with a valid date."""
    entries = feeds.filter_accepted_entries(collect.read_all_feeds(spark, data_dir))
    dated_entries = filter_without_pushdown(
        entries, F.col("published_date").isNotNull()
    )
    date_text = strip(F.col("date_text"), PADDING).alias("date_text")
    return dated_entries.select(
        "source", *collect.ORIGIN_COLUMNS, date_text, "published_date"
    ).distinct()


CLEAN_TIMESTAMPS_SQL = f"""
    SELECT source, origin_id, entry_no, trim(raw, {sql.PADDING}) AS date_text, {sql.instant("raw")} AS published_date
    FROM (SELECT 'nvd', page_id, entry_no, entry ->> '$.cve.published' FROM ({_entries_sql(_NVD_PAGES)})
          UNION ALL
          SELECT 'github', page_id, entry_no, entry ->> '$.advisory.publishedAt' FROM ({_entries_sql(_ADVISORY_PAGES)})
          UNION ALL
          SELECT 'osv', page_id, entry_no, entry ->> 'published' FROM ({_entries_sql(_OSV_PAGES)})
          UNION ALL
          SELECT source, file_id, line_no, fields[2] FROM ({_CSV_LINES}) WHERE len(fields) = 3
         ) AS entries(source, origin_id, entry_no, raw)
    WHERE published_date IS NOT NULL"""


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, failed, malformed, empty and duplicate raw pages per feed and day."""
    parsed_pages = (
        feeds.parse_pages(read_table(spark, data_dir, feed.table), feed)
        for feed in feeds.JSON_FEEDS
    )
    return feeds.feed_health(union_by_name(parsed_pages))


FEED_HEALTH_SQL = f"""
    SELECT source, CAST(timezone('UTC', fetched_at) AS DATE) AS fetched_day, outcome,
           count(*) FILTER (copy = 1) AS pages, count(*) FILTER (copy > 1) AS repeats,
           CAST(coalesce(sum(len(entries)) FILTER (copy = 1 AND outcome = 'ok'), 0) AS BIGINT) AS entries
    FROM (SELECT *, row_number() OVER (PARTITION BY source, page_id) AS copy
          FROM (SELECT 'nvd' AS source, * FROM ({_NVD_PAGES})
                UNION ALL SELECT 'github', * FROM ({_ADVISORY_PAGES})
                UNION ALL SELECT 'osv', * FROM ({_OSV_PAGES})))
    GROUP BY ALL"""


def collect_vulnerability_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate all four feeds by ID using source priority, write the records and read the table back."""
    return collect.collect_records(spark, data_dir, new_run_folder(spark, "records"))


_JSON_FEED_RECORDS = f"({INGEST_NVD_SQL}) UNION ALL ({INGEST_ADVISORY_CVES_SQL}) UNION ALL ({INGEST_OSV_SQL})"

BEST_PAGE_ENTRIES_SQL = f"""
    SELECT * FROM ({_JSON_FEED_RECORDS})
    QUALIFY vuln_id = '' OR row_number() OVER (PARTITION BY vuln_id ORDER BY {sql.SOURCE_PRIORITY}, page_id, entry_no) = 1"""

COLLECT_VULNERABILITY_RECORDS_SQL = f"""
    SELECT source, * EXCLUDE (source)
    FROM (SELECT * RENAME (page_id AS origin_id) FROM ({_JSON_FEED_RECORDS})
          UNION ALL BY NAME
          SELECT * RENAME (file_id AS origin_id, line_no AS entry_no) FROM ({INGEST_CSV_SQL}))
    QUALIFY vuln_id = '' OR row_number() OVER (PARTITION BY vuln_id ORDER BY {sql.SOURCE_PRIORITY}, origin_id, entry_no) = 1"""


def collect_package_advisories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per advisory and package from the advisory feed, and read the table back."""
    return collect.collect_advisories(
        spark, data_dir, new_run_folder(spark, "advisories")
    )


COLLECT_PACKAGE_ADVISORIES_SQL = f"""
    SELECT page_id, entry_no, coalesce(entry ->> '$.advisory.ghsaId', '') AS advisory_id,
           {sql.label_severity("entry ->> 'severity'")} AS severity,
           coalesce(entry ->> '$.package.ecosystem', 'UNKNOWN') AS ecosystem,
           coalesce(entry ->> '$.package.name', 'UNKNOWN') AS package_name,
           coalesce(entry ->> '$.advisory.description', '') AS description,
           coalesce(entry ->> '$.advisory.summary', '') AS summary,
           {sql.instant("entry ->> '$.advisory.publishedAt'")} AS published_date
    FROM ({_entries_sql(_ADVISORY_PAGES)}) WHERE json_type(entry) <> 'NULL'"""


def upsert_collected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise a record store from the archive, upsert newly collected feed records and read it back."""
    store = archive.RecordStore(spark, new_run_folder(spark, "record-store"))
    archived_records = read_table(spark, data_dir, "vuln_records").select(
        "record_id", "source", *feeds.RECORD_FIELDS
    )
    store.start(deduplicate_records(archived_records))
    store.merge(collect.deduplicate_entries(collect.read_all_feeds(spark, data_dir)))
    return store.read()


UPSERT_COLLECTED_RECORDS_SQL = f"""
    SELECT source, {", ".join(feeds.RECORD_FIELDS)},
           CASE WHEN NOT fresh THEN 'kept' WHEN count(*) OVER (PARTITION BY vuln_id) = 2 THEN 'replaced'
                ELSE 'inserted' END AS action
    FROM (SELECT *, false AS fresh FROM ({DEDUP_RECORDS_SQL})
          UNION ALL BY NAME SELECT *, true AS fresh FROM ({COLLECT_VULNERABILITY_RECORDS_SQL}))
    WHERE vuln_id <> ''
    QUALIFY row_number() OVER (PARTITION BY vuln_id ORDER BY {sql.SOURCE_PRIORITY}, fresh) = 1"""
