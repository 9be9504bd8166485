"""Parse raw responses from the three JSON feeds into vulnerability records and package advisories.

Parsing requires no shuffle. Pages are deduplicated after parsing so that only the extracted fields are
shuffled. Deduplication is skipped where a downstream step already keeps one row per ID.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulncast.functions import tagging
from vulncast.functions.basic import any_of, case_when, find_first
from vulncast.functions.scores import severity_from_breadth, severity_from_label
from vulncast.functions.text import empty_if_null
from vulncast.functions.time import parse_instant, utc_day
from vulncast.rules.categories import CATEGORY_KEYWORDS
from vulncast.sources import schemas
from vulncast.sources.strict_json import with_parsed_json

ENTRY_KEY = ("page_id", "entry_no")
RECORD_FIELDS = (
    "vuln_id",
    "published_date",
    "description",
    "severity",
    "attack_vector",
    "attack_complexity",
    "impact_type",
)
REJECTED_OUTCOMES = ("failed", "malformed", "errors")

# CVSS versions, newest first.
CVSS_SCHEMES = ("cvssMetricV31", "cvssMetricV30", "cvssMetricV2")


def get_latest_cvss_scheme(metrics: Column) -> Column:
    """Return the field name of the latest CVSS version that has a metric, or null if there is none."""
    return case_when(
        ((F.array_size(metrics[scheme]) > 0, scheme) for scheme in CVSS_SCHEMES), None
    )


def get_latest_cvss_metric(metrics: Column) -> Column:
    """Return the first metric of the latest available CVSS version. Score and attack fields must all come from it."""
    return case_when(
        (
            (F.array_size(metrics[scheme]) > 0, F.get(metrics[scheme], 0))
            for scheme in CVSS_SCHEMES
        ),
        None,
    )


def _has_cve(entry: Column) -> Column:
    return any_of(
        entry["cve"][name].isNotNull()
        for name in ("id", "published", "descriptions", "metrics")
    )


def _is_present(entry: Column) -> Column:
    return entry.isNotNull()


def _extract_nvd_fields(entry: Column) -> dict[str, Column]:
    cve = entry["cve"]
    metric = get_latest_cvss_metric(cve["metrics"])
    return {
        "vuln_id": empty_if_null(cve["id"]),
        "date_text": cve["published"],
        "description": empty_if_null(
            find_first(cve["descriptions"], lambda item: item["lang"] == "en")["value"]
        ),
        "severity": F.coalesce(
            metric["baseScore"], metric["cvssData"]["baseScore"], F.lit(0.0)
        ),
        "attack_vector": empty_if_null(F.lower(metric["cvssData"]["attackVector"])),
        "attack_complexity": empty_if_null(
            F.lower(metric["cvssData"]["attackComplexity"])
        ),
    }


def _extract_advisory_fields(node: Column) -> dict[str, Column]:
    advisory = node["advisory"]
    description = empty_if_null(advisory["description"])
    # Fall back to a content hash for advisories with no ID, so the generated ID is deterministic across runs.
    fallback_id = F.concat(
        F.lit("GHSA-"),
        F.md5(F.concat(empty_if_null(advisory["publishedAt"]), description)),
    )
    return {
        "vuln_id": F.coalesce(
            tagging.preferred_id(advisory["identifiers"], advisory["ghsaId"]),
            fallback_id,
        ),
        "date_text": advisory["publishedAt"],
        "description": description,
        "severity": severity_from_label(node["severity"]),
        "attack_vector": tagging.infer_attack_vector(description),
        "attack_complexity": tagging.infer_attack_complexity(description),
    }


def _extract_osv_fields(entry: Column) -> dict[str, Column]:
    return {
        "vuln_id": empty_if_null(entry["id"]),
        "date_text": entry["published"],
        "description": empty_if_null(entry["details"]),
        "severity": severity_from_breadth(entry["affected"]),
        "attack_vector": F.lit("unknown"),
        "attack_complexity": F.lit("unknown"),
    }


@dataclass(frozen=True)
class Feed:
    """Definition of a JSON feed: its landing table, response schema and entry-to-record field mapping."""

    source: str
    table: str
    response_schema: str
    entries_field: str
    record_fields: Callable[[Column], dict[str, Column]]
    is_usable: Callable[[Column], Column] = _is_present
    errors_field: str | None = None


NVD = Feed(
    "nvd",
    "nvd_pages",
    schemas.NVD_RESPONSE,
    "vulnerabilities",
    _extract_nvd_fields,
    is_usable=_has_cve,
)
ADVISORIES = Feed(
    "github",
    "advisory_pages",
    schemas.ADVISORY_RESPONSE,
    "data.securityVulnerabilities.nodes",
    _extract_advisory_fields,
    errors_field="errors",
)
OSV = Feed("osv", "osv_pages", schemas.OSV_RESPONSE, "vulns", _extract_osv_fields)
JSON_FEEDS = (NVD, ADVISORIES, OSV)


def parse_pages(pages_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse each page into an ``outcome`` (failed, malformed, errors, empty or ok) and, if ok, its ``entries``."""
    http_ok = F.col("http_status").eqNullSafe(200)
    parsed_df = with_parsed_json(
        pages_df, F.when(http_ok, F.col("body")), feed.response_schema, "response"
    )

    entries = F.col(f"response.{feed.entries_field}")
    is_malformed = F.col("response").isNull()
    has_errors = (
        F.col(f"response.{feed.errors_field}").isNotNull()
        if feed.errors_field
        else F.lit(False)
    )
    outcome = case_when(
        [
            (~http_ok, "failed"),
            (is_malformed, "malformed"),
            (has_errors, "errors"),
            (F.array_size(entries) > 0, "ok"),
        ],
        "empty",
    )
    return parsed_df.withColumn("outcome", outcome).select(
        F.lit(feed.source).alias("source"),
        "page_id",
        "fetched_at",
        "outcome",
        F.when(F.col("outcome") == "ok", entries).alias("entries"),
    )


def explode_page_entries(pages_df: DataFrame, feed: Feed) -> DataFrame:
    """Explode pages into one row per valid ``entry``, plus one row per rejected page.

    Use `filter_accepted_entries` and `rejected_pages` to separate the two.
    """
    exploded_df = parse_pages(pages_df, feed).select(
        "source",
        "page_id",
        "outcome",
        F.posexplode_outer("entries").alias("entry_no", "entry"),
    )
    return exploded_df.filter(
        feed.is_usable(F.col("entry")) | F.col("outcome").isin(*REJECTED_OUTCOMES)
    )


def read_feed(
    pages_df: DataFrame, feed: Feed, keywords: tagging.Keywords = CATEGORY_KEYWORDS
) -> DataFrame:
    """Map the output of `explode_page_entries` to the common record schema.

    Rejected pages are retained, so a single parse produces both records and rejects.
    """
    return (
        explode_page_entries(pages_df, feed)
        .withColumns(feed.record_fields(F.col("entry")))
        .withColumn("published_date", parse_instant(F.col("date_text")))
        .withColumn("impact_type", tagging.category(F.col("description"), keywords))
        .drop("entry")
    )


def read_package_advisories(pages_df: DataFrame) -> DataFrame:
    """Flatten each advisory feed entry into an advisory-package row, retaining rows for rejected pages."""
    advisory = F.col("entry.advisory")
    package = F.col("entry.package")
    return explode_page_entries(pages_df, ADVISORIES).select(
        "source",
        "outcome",
        *ENTRY_KEY,
        empty_if_null(advisory["ghsaId"]).alias("advisory_id"),
        severity_from_label(F.col("entry.severity")).alias("severity"),
        tagging.unknown_if_null(package["ecosystem"]).alias("ecosystem"),
        tagging.unknown_if_null(package["name"]).alias("package_name"),
        empty_if_null(advisory["description"]).alias("description"),
        empty_if_null(advisory["summary"]).alias("summary"),
        parse_instant(advisory["publishedAt"]).alias("published_date"),
    )


def filter_accepted_entries(df: DataFrame) -> DataFrame:
    """Return the entry rows, filtering out rejected pages."""
    return df.filter(F.col("entry_no").isNotNull()).drop("outcome")


def distinct_entries(df: DataFrame) -> DataFrame:
    """Return a single feed's accepted entries, deduplicating pages that were ingested more than once."""
    return filter_accepted_entries(df).dropDuplicates(ENTRY_KEY)


def rejected_pages(df: DataFrame) -> DataFrame:
    """Return the distinct rejected pages with their rejection reason."""
    return (
        df.filter(F.col("entry_no").isNull())
        .select("source", "page_id", "outcome")
        .distinct()
    )


def extract_feed_records(
    pages_df: DataFrame, feed: Feed, keywords: tagging.Keywords = CATEGORY_KEYWORDS
) -> DataFrame:
    """Return one record in the common schema per valid feed entry, without deduplicating on ``vuln_id``."""
    return distinct_entries(read_feed(pages_df, feed, keywords)).select(
        *ENTRY_KEY, "source", *RECORD_FIELDS
    )


def extract_cvss_scores(pages_df: DataFrame) -> DataFrame:
    """Return each NVD entry's severity with its CVSS version (``scheme``), since scores differ across versions."""
    df = filter_accepted_entries(explode_page_entries(pages_df, NVD)).withColumns(
        NVD.record_fields(F.col("entry"))
    )
    scheme = get_latest_cvss_scheme(F.col("entry.cve.metrics")).alias("scheme")
    return df.select(*ENTRY_KEY, "vuln_id", scheme, "severity").distinct()


def feed_health(parsed_pages_df: DataFrame) -> DataFrame:
    """Count distinct pages, duplicate pages and entries by source, fetch date and outcome."""
    group_keys = ("source", "fetched_day", "outcome")
    page_stats_df = (
        parsed_pages_df.withColumn("fetched_day", utc_day(F.col("fetched_at")))
        .groupBy(*group_keys, "page_id")
        .agg(
            F.count("*").alias("copies"),
            F.max(F.array_size("entries")).alias("entries"),
        )
    )
    return page_stats_df.groupBy(*group_keys).agg(
        F.count("*").alias("pages"),
        F.sum(F.col("copies") - 1).alias("repeats"),
        F.coalesce(F.sum("entries"), F.lit(0)).alias("entries"),
    )
