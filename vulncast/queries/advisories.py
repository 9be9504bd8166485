"""Queries over stored package advisories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vulncast.operators import advisories, aliases
from vulncast.queries import sql_fragments as sql
from vulncast.queries.records import DEDUP_RECORDS_SQL
from vulncast.sources.tables import read_table


def _read_advisories(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "package_advisories")


def advisory_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily advisory count and mean severity."""
    return advisories.advisory_series(
        advisories.with_severity(_read_advisories(spark, data_dir))
    )


ADVISORY_SERIES_SQL = f"""
    SELECT {sql.PUBLISHED_DAY} AS published_day, count(*) AS advisories, avg({sql.label_severity()}) AS mean_severity,
           count(ecosystem) AS with_ecosystem
    FROM package_advisories WHERE published_date IS NOT NULL GROUP BY ALL"""


def latest_advisories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recently updated advisory rows."""
    return advisories.latest_advisories(_read_advisories(spark, data_dir)).select(
        "place",
        "node_id",
        "advisory_id",
        "ecosystem",
        "package_name",
        "severity_label",
        "summary",
        "updated_at",
    )


LATEST_ADVISORIES_SQL = """
    SELECT CAST(row_number() OVER (ORDER BY updated_at DESC NULLS LAST, node_id) AS INTEGER) AS place,
           node_id, advisory_id, ecosystem, package_name, severity_label, summary, updated_at
    FROM package_advisories QUALIFY place <= 100"""


def ecosystem_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise advisory counts, severity and the most common vulnerability category per ecosystem."""
    return advisories.ecosystem_profile(_read_advisories(spark, data_dir))


ECOSYSTEM_PROFILE_SQL = f"""
    WITH filled AS (
        SELECT coalesce(ecosystem, 'UNKNOWN') AS ecosystem, coalesce(package_name, 'UNKNOWN') AS package_name,
               advisory_id, {sql.label_severity()} AS severity, {sql.CATEGORY} AS category
        FROM package_advisories
    ), counted AS (SELECT *, count(*) OVER (PARTITION BY ecosystem, category) AS alike FROM filled)
    SELECT ecosystem, count(*) AS row_count, count(DISTINCT nullif(advisory_id, '')) AS advisories,
           count(DISTINCT package_name) AS packages, avg(severity) AS mean_severity,
           avg(CAST(severity >= 7 AS INTEGER)) AS high_share,
           first(category ORDER BY alike DESC, category) FILTER (category <> 'Other') AS top_category
    FROM counted GROUP BY ecosystem"""


def most_affected_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten packages per ecosystem by distinct advisory count."""
    return advisories.most_affected_packages(_read_advisories(spark, data_dir))


MOST_AFFECTED_PACKAGES_SQL = f"""
    SELECT ecosystem,
           CAST(row_number() OVER (PARTITION BY ecosystem ORDER BY advisories DESC, package_name) AS INTEGER) AS place,
           package_name, advisories, high_advisories, last_published
    FROM (SELECT coalesce(ecosystem, 'UNKNOWN') AS ecosystem, package_name, count(DISTINCT advisory_id) AS advisories,
                 count(DISTINCT advisory_id) FILTER ({sql.label_severity()} >= 7) AS high_advisories,
                 max(published_date) AS last_published
          FROM package_advisories WHERE advisory_id <> '' AND package_name <> 'UNKNOWN' GROUP BY 1, 2)
    QUALIFY place <= 10"""


def enrich_advisories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each advisory row to the highest-priority stored record for the same vulnerability."""
    return advisories.enrich_advisories(
        _read_advisories(spark, data_dir), read_table(spark, data_dir, "vuln_records")
    )


ENRICH_ADVISORIES_SQL = f"""
    SELECT a.*, r.record_id, r.source AS record_source, r.severity AS record_severity
    FROM (SELECT node_id, ecosystem, package_name,
                 coalesce(nullif([i.value FOR i IN identifiers IF i.type = 'CVE'][1], ''),
                          nullif(advisory_id, '')) AS vuln_id,
                 {sql.label_severity()} AS advisory_severity
          FROM package_advisories) a
    LEFT JOIN ({DEDUP_RECORDS_SQL}) r ON r.vuln_id = a.vuln_id"""


def identifier_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vulnerability IDs that advisories link as aliases, directly or transitively."""
    return aliases.identifier_clusters(_read_advisories(spark, data_dir))


IDENTIFIER_CLUSTERS_SQL = """
    WITH RECURSIVE mentions AS (
        SELECT * FROM (SELECT node_id, advisory_id AS id FROM package_advisories
                       UNION SELECT node_id, unnest([i.value FOR i IN identifiers]) FROM package_advisories)
        WHERE id <> ''
    ), links AS (
        SELECT DISTINCT a.id AS here, b.id AS there FROM mentions a JOIN mentions b USING (node_id)
    ), reach(vuln_id, reached) AS (
        SELECT here, there FROM links
        UNION SELECT vuln_id, there FROM reach JOIN links ON here = reached
    )
    SELECT vuln_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY vuln_id"""


def dedup_across_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one record per vulnerability, even when feeds report it under different IDs."""
    records = read_table(spark, data_dir, "vuln_records")
    return aliases.best_record_per_cluster(
        records, identifier_clusters(spark, data_dir)
    )


DEDUP_ACROSS_ALIASES_SQL = f"""
    SELECT cluster_id, record_id, vuln_id, source, count(*) OVER (PARTITION BY cluster_id) AS records,
           count(DISTINCT vuln_id) OVER (PARTITION BY cluster_id) AS distinct_ids
    FROM (SELECT coalesce(cluster_id, vuln_id) AS cluster_id, record_id, vuln_id, source
          FROM vuln_records LEFT JOIN ({IDENTIFIER_CLUSTERS_SQL}) USING (vuln_id) WHERE vuln_id <> '')
    QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY {sql.SOURCE_PRIORITY}, record_id) = 1"""
