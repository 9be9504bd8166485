"""Check queries against hand-calculated results on a small synthetic dataset."""

from datetime import date

import pytest

from tests.support import assert_rows, record_rows, utc, write_tables
from vulncast.operators import advisories, summaries
from vulncast.queries.catalog import QUERIES
from vulncast.sources.tables import read_table

NAN = float("nan")
INJECTION = "Injection"
CRYPTO = "Cryptographic Failures"
JANUARY = utc(2025, 1, 5, 23)
FEBRUARY = utc(2025, 2, 3)
APRIL = utc(2025, 4, 1)


def rows_to_dicts(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def cve(*values):
    return [{"type": "CVE", "value": value} for value in values]


# Deduplication keeps records 2, 4, 6, 7 and 8.
RECORDS = rows_to_dicts(
    "vuln_id source segment_id published_date description severity attack_vector impact_type",
    ("A", "osv", 1, JANUARY, "weak cipher", 4.0, "network", CRYPTO),
    ("A", "nvd", 1, JANUARY, "sql bug", 9.0, "NETWORK", INJECTION),
    ("A", "nvd", 1, JANUARY, "sql bug", 1.0, "local", INJECTION),
    ("B", "osv", 2, FEBRUARY, "the sql worm", 7.0, "", INJECTION),
    ("B", "mitre", 2, FEBRUARY, None, None, None, None),
    ("C", "osv", None, FEBRUARY, "worm bug worm", NAN, "network", INJECTION),
    ("", "nvd", 2, APRIL, "sql", 3.0, "local", "Other"),
    (None, "mitre", 2, None, "weak cipher", None, None, None),
)
ADVISORIES = rows_to_dicts(
    "node_id advisory_id ecosystem package_name severity_label description identifiers published_date",
    (1, "G1", "npm", "left", "high", "sql", cve("A"), JANUARY),
    (2, "G1", "npm", "left", "LOW", "cipher", cve("A"), FEBRUARY),
    (3, "G2", "npm", "left", "MODERATE", "nothing", cve("C", "G1"), None),
    (4, "B", "npm", "pad", "CRITICAL", None, None, None),
    (5, "", None, None, "MEDIUM", "nothing", [], FEBRUARY),
)
EDITIONS = rows_to_dicts(
    "segment_id edition_year list_rank original_name",
    *[
        (1, 2015, 1, "R1-Leak"),
        (1, 2015, 2, "SQL injection"),
        (1, 2015, 3, "Injection"),
    ],
    *[(1, 2018, 1, "Injection"), (1, 2018, 2, "Race")],
    *[(1, 2024, 1, "Leak"), (1, 2024, 2, "Injection")],
    (2, 2020, 4, "Race"),
)
PROPOSALS = rows_to_dicts(
    "candidate_id segment_id target_year vulnerability confidence",
    (1, 1, 2025, "Leak", 0.5),
    (2, 1, 2025, "Race", 0.9),
)

EXPECTED = {
    "feed_counts": [
        ("source", "nvd", 3, 1, 2),
        ("source", "osv", 3, 3, 2),
        ("source", "mitre", 2, 1, 1),
        ("records", None, 8, 3, 5),
        ("advisories", None, 5, 3, None),
    ],
    "feed_overlap": [("nvd", "osv", 1, 0, 2, 5.0), ("mitre", "osv", 1, 0, 2, None)],
    "feed_breakdowns": [
        *[
            ("category", INJECTION, 4, 0.5, 1),
            ("category", CRYPTO, 2, 0.25, 2),
            ("category", "Other", 2, 0.25, 3),
        ],
        ("severity", "(missing)", 3, 0.375, 1),
        *[("severity", "low", 2, 0.25, 2), ("severity", "critical", 1, 0.125, 3)],
        *[("severity", "high", 1, 0.125, 4), ("severity", "minimal", 1, 0.125, 5)],
        *[
            ("attack_vector", "(missing)", 3, 0.375, 1),
            ("attack_vector", "network", 3, 0.375, 2),
        ],
        ("attack_vector", "local", 2, 0.25, 3),
        *[("ecosystem", "npm", 4, 0.8, 1), ("ecosystem", "(missing)", 1, 0.2, 2)],
        *[
            ("package", "left", 3, 0.6, 1),
            ("package", "(missing)", 1, 0.2, 2),
            ("package", "pad", 1, 0.2, 3),
        ],
    ],
    "category_trends": [
        (date(2025, 1, 1), INJECTION, 1, 1.0, 1, 0, 0.0),
        (date(2025, 2, 1), INJECTION, 1, 0.5, 1, 1, 1.0),
        (date(2025, 2, 1), "Other", 1, 0.5, 0, 0, 0.0),
        (date(2025, 4, 1), INJECTION, 1, 1.0, 0, 0, 0.0),
    ],
    "severity_summary": [
        ("segment", 1, 3, 14 / 3, 1, 100 / 3),
        ("segment", 2, 4, 5.0, 1, 25.0),
        ("segment", None, 1, None, 0, 0.0),
        ("all", None, 8, 4.8, 2, 25.0),
    ],
    "ecosystem_profile": [
        ("npm", 4, 3, 2, 6.0, 0.5, CRYPTO),
        ("UNKNOWN", 1, 0, 1, 0.0, 0.0, None),
    ],
    "most_affected_packages": [
        ("npm", 1, "left", 2, 1, FEBRUARY),
        ("npm", 2, "pad", 1, 1, None),
    ],
    "enrich_advisories": [
        (1, "npm", "left", "A", 7.0, 2, "nvd", 9.0),
        (2, "npm", "left", "A", 3.0, 2, "nvd", 9.0),
        (3, "npm", "left", "C", 5.0, 6, "osv", NAN),
        (4, "npm", "pad", "B", 9.0, 4, "osv", 7.0),
        (5, None, None, None, 0.0, None, None, None),
    ],
    "dedup_across_aliases": [("A", 2, "A", "nvd", 4, 2), ("B", 4, "B", "osv", 2, 1)],
    "keyword_label_agreement": [
        (INJECTION, INJECTION, 2, 2 / 3, 2 / 3, True),
        (INJECTION, "Other", 1, 1 / 3, 1.0, False),
        ("Other", INJECTION, 1, 1.0, 1 / 3, False),
    ],
    "persistence": [
        (1, INJECTION, 3, 2015, 2024, 1),
        (1, "Leak", 2, 2015, 2024, 2),
        (1, "Race", 1, 2018, 2018, 3),
        (2, "Race", 1, 2020, 2020, 1),
    ],
    "rank_pivot": [
        (1, 2015, [INJECTION, "Leak", "Race"], [2, 1, None]),
        (1, 2018, [INJECTION, "Leak", "Race"], [1, None, 2]),
        (1, 2024, [INJECTION, "Leak", "Race"], [2, 1, None]),
        (2, 2020, ["Race"], [4]),
    ],
    "entries_exits": [
        (1, 2018, INJECTION, 2015, "stayed", 2, 1),
        (1, 2018, "Leak", 2015, "left", 1, None),
        (1, 2018, "Race", 2015, "entered", None, 2),
        (1, 2024, INJECTION, 2018, "stayed", 1, 2),
        (1, 2024, "Leak", 2018, "entered", None, 1),
        (1, 2024, "Race", 2018, "left", 2, None),
    ],
    "carry_forward_weights": [
        (1, 2025, 1, "Race", 0.72),
        (1, 2025, 2, "Leak", 0.36),
        (1, 2025, 3, INJECTION, 0.256),
        (1, 2025, 4, "Broken Authentication", 0.336),
        (1, 2025, 5, "Sensitive Data Exposure", 0.288),
        (1, 2025, 6, "XML External Entities", 0.24),
        (1, 2025, 7, "Broken Access Control", 0.192),
        (1, 2025, 8, "Security Misconfiguration", 0.144),
        (1, 2025, 9, "Cross-Site Scripting", 0.096),
        (1, 2025, 10, "Insecure Deserialization", 0.048),
    ],
    # "sql" and "bug" are excluded: they occur in the only earlier record (100%) but in just 50% of recent records.
    "emerging_terms": [
        ("worm", 2, 0, 1.0, 0.0, 1, FEBRUARY),
        ("sql worm", 1, 0, 0.5, 0.0, 0, FEBRUARY),
        ("worm bug", 1, 0, 0.5, 0.0, 1, FEBRUARY),
        ("bug worm", 1, 0, 0.5, 0.0, 1, FEBRUARY),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    tables = {
        "vuln_records": record_rows(*RECORDS),
        "package_advisories": ADVISORIES,
        "ranking_editions": EDITIONS,
        "forecast_candidates": PROPOSALS,
        "stop_words": [{"word": "the"}],
    }
    return write_tables(tmp_path_factory.mktemp("worked"), tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_worked_example(spark, folder, name):
    assert_rows(QUERIES[name](spark, folder), EXPECTED[name])


@pytest.mark.parametrize(
    "grain, starts",
    [
        ("instant", [JANUARY, FEBRUARY, APRIL]),
        ("day", [date(2025, 1, 5), date(2025, 2, 3), date(2025, 4, 1)]),
        ("week", [date(2024, 12, 30), date(2025, 2, 3), date(2025, 3, 31)]),
        ("month", [date(2025, 1, 1), date(2025, 2, 1), date(2025, 4, 1)]),
    ],
)
def test_series_at_each_grain(spark, folder, grain, starts):
    series_df = summaries.severity_series(
        read_table(spark, folder, "vuln_records"), grain
    )
    assert_rows(series_df, zip(starts, [3, 3, 1]), f"published_{grain}", "records")
    scored_df = advisories.with_severity(
        read_table(spark, folder, "package_advisories")
    )
    assert_rows(
        advisories.advisory_series(scored_df, grain),
        [(starts[0], 1, 7.0, 1), (starts[1], 2, 1.5, 1)],
    )


def test_unknown_grain_raises_value_error(spark, folder):
    with pytest.raises(ValueError, match="grain"):
        summaries.severity_series(
            read_table(spark, folder, "vuln_records"), "fortnight"
        )


def test_summaries_accept_custom_keywords(spark, folder):
    records = read_table(spark, folder, "vuln_records")
    custom_keywords = {"Worms": ["WORM"], "Void": ["nothing"]}
    assert_rows(
        summaries.top_categories(records, custom_keywords), [("Worms", 1, 2, 7.0, 1)]
    )
    profile = advisories.ecosystem_profile(
        read_table(spark, folder, "package_advisories"), custom_keywords
    )
    assert_rows(profile, [("Void",)] * 2, "top_category")
