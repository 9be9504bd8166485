"""Explicit schemas for the stored tables and feed responses. Schema inference is never used."""

PAGES = "page_id BIGINT, fetched_at TIMESTAMP, http_status INT, body STRING"

BULK_LINES = "file_id BIGINT, line_no INT, fetched_at TIMESTAMP, raw_line STRING"

VULN_RECORDS = """
    record_id BIGINT, vuln_id STRING, source STRING, segment_id BIGINT, published_date TIMESTAMP,
    collected_at TIMESTAMP, description STRING, severity DOUBLE, impact_score DOUBLE,
    exploitability_score DOUBLE, attack_vector STRING, attack_complexity STRING, impact_type STRING
"""

PACKAGE_ADVISORIES = """
    node_id BIGINT, advisory_id STRING, ecosystem STRING, package_name STRING, severity_label STRING,
    summary STRING, description STRING, advisory STRUCT<description: STRING, summary: STRING>,
    identifiers ARRAY<STRUCT<type: STRING, value: STRING>>, published_date TIMESTAMP, updated_at TIMESTAMP
"""

RANKING_EDITIONS = (
    "segment_id BIGINT, edition_year INT, list_rank INT, original_name STRING"
)

CLASS_SCORES = "score_id BIGINT, segment_id BIGINT, scored_at TIMESTAMP, probabilities ARRAY<DOUBLE>"

FORECAST_CANDIDATES = """
    candidate_id BIGINT, segment_id BIGINT, target_year INT, vulnerability STRING, confidence DOUBLE,
    prediction_date TIMESTAMP, factors ARRAY<STRING>
"""

TABLES = {
    "nvd_pages": PAGES,
    "advisory_pages": PAGES,
    "osv_pages": PAGES,
    "bulk_lines": BULK_LINES,
    "vuln_records": VULN_RECORDS,
    "package_advisories": PACKAGE_ADVISORIES,
    "ranking_editions": RANKING_EDITIONS,
    "class_scores": CLASS_SCORES,
    "forecast_candidates": FORECAST_CANDIDATES,
    "keyword_rules": "rule_id BIGINT, priority INT, category STRING, keyword STRING",
    "stop_words": "word STRING",
}

_CVSS_METRICS = """ARRAY<STRUCT<
    baseScore: DOUBLE, cvssData: STRUCT<baseScore: DOUBLE, attackVector: STRING, attackComplexity: STRING>
>>"""

NVD_RESPONSE = f"""STRUCT<vulnerabilities: ARRAY<STRUCT<cve: STRUCT<
    id: STRING,
    published: STRING,
    descriptions: ARRAY<STRUCT<lang: STRING, value: STRING>>,
    metrics: STRUCT<cvssMetricV31: {_CVSS_METRICS}, cvssMetricV30: {_CVSS_METRICS}, cvssMetricV2: {_CVSS_METRICS}>
>>>>"""

ADVISORY_RESPONSE = """STRUCT<
    errors: ARRAY<STRUCT<message: STRING>>,
    data: STRUCT<securityVulnerabilities: STRUCT<nodes: ARRAY<STRUCT<
        severity: STRING, vulnerableVersionRange: STRING, updatedAt: STRING,
        package: STRUCT<name: STRING, ecosystem: STRING>,
        advisory: STRUCT<
            ghsaId: STRING, description: STRING, summary: STRING, severity: STRING, publishedAt: STRING,
            identifiers: ARRAY<STRUCT<type: STRING, value: STRING>>, references: ARRAY<STRUCT<url: STRING>>
        >
    >>>>
>"""

# ``affected`` may contain arbitrary objects; only the array size is used.
OSV_RESPONSE = "STRUCT<vulns: ARRAY<STRUCT<id: STRING, published: STRING, details: STRING, affected: ARRAY<STRUCT<>>>>>"

# Bulk CSV fields, in column order.
BULK_FIELDS = ("vuln_id", "date_text", "description")

BULK_RECORDS = """
    file_id BIGINT, line_no INT, source STRING, vuln_id STRING, published_date TIMESTAMP, description STRING
"""
