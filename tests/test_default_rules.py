"""Tests for the default rules. Expected values are hardcoded rather than imported from the rule tables."""

import math

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, collect_sorted_rows, table, utc
from vulncast.functions import scores, tagging
from vulncast.operators import lists
from vulncast.operators.forecast import Forecaster
from vulncast.rules import categories
from vulncast.sources.tables import create_literal_table

ACCESS = "Broken Access Control"
EXPOSURE = "Sensitive Data Exposure"
INJECTION = "Injection"
DESIGN = "Insecure Design"
CONFIG = "Security Misconfiguration"
SCRIPTING = "Cross-Site Scripting"
AUTHENTICATION = "Authentication Failures"
INTEGRITY = "Software Integrity Failures"
LOGGING = "Logging Failures"
KNOWN_COMPONENTS = "Using Components with Known Vulnerabilities"
MONITORING = "Insufficient Logging & Monitoring"
FORECASTER = Forecaster(utc(2025, 3, 1), [2025])


def apply_column_function(spark, function, values, data_type="STRING"):
    df = create_literal_table(spark, enumerate(values), f"n INT, x {data_type}")
    return [
        value
        for _, value in collect_sorted_rows(
            df.select("n", function(F.col("x")).alias("y"))
        )
    ]


def risks(spark, names, year):
    rows = [(0, year, name, 0.1, 0.0) for name in names]
    return create_literal_table(
        spark,
        rows,
        "segment_id INT, target_year INT, vulnerability STRING, p DOUBLE, trend DOUBLE",
    )


def test_category_keywords_and_precedence(spark):
    keywords = {
        ACCESS: "access control, authorization, permission, privilege",
        "Cryptographic Failures": "crypto, encrypt, tls, ssl, cipher",
        INJECTION: "sql, command injection, xpath, nosql, ldap injection",
        DESIGN: "design flaw, architectural, business logic",
        CONFIG: "config, default setting, hardcoded, setup",
        "Vulnerable Components": "dependency, outdated, component, library",
        AUTHENTICATION: "auth, login, password, credential",
        INTEGRITY: "integrity, supply chain, update mechanism",
        LOGGING: "log, monitor, audit, track",
        "Server-Side Request Forgery": "ssrf, request forgery, server side request",
    }
    assert {
        name: ", ".join(words) for name, words in categories.CATEGORY_KEYWORDS.items()
    } == keywords
    texts = list(keywords.values())
    multi_category_texts = [
        " ".join(reversed(texts[start:])) for start in range(len(texts))
    ]
    assert apply_column_function(spark, tagging.category, multi_category_texts) == list(
        keywords
    )


def test_topic_patterns(spark):
    keywords = {
        "has_cwe": "cwe-",
        "has_package": "npm pip gem maven nuget composer",
        "has_framework": "django flask spring rails angular react vue",
        "has_cloud": "aws azure gcp cloud",
        "has_auth": "auth login password credential session",
        "has_database": "sql nosql database mongodb mysql postgresql",
        "has_api": "api endpoint rest graphql grpc",
        "has_crypto": "encrypt decrypt cipher crypto tls ssl",
        "has_file_ops": "file directory path upload download",
    }
    assert {
        flag: " ".join(categories.TOPIC_PATTERNS[flag]) for flag in keywords
    } == keywords
    versions = ["v10.2", "version 3", "v10", "v.2", "v1x2", "version x"]
    assert apply_column_function(
        spark, lambda text: tagging.topic_flags(text)["has_version"], versions
    ) == [1, 1, 0, 0, 0, 0]


def test_aliases_map_to_canonical_names(spark):
    aliases = {
        "A07:2021-Identification and Authentication Failures": "Broken Authentication",
        "Cryptographic Failures": EXPOSURE,
        "XXE": "XML External Entities",
        "XSS": SCRIPTING,
        "A08:2021-Software and Data Integrity Failures": "Insecure Deserialization",
        "A06:2021-Vulnerable and Outdated Components": KNOWN_COMPONENTS,
        "A09:2021-Security Logging and Monitoring Failures": MONITORING,
    }
    assert apply_column_function(spark, tagging.canonical_name, aliases) == list(
        aliases.values()
    )
    truncated_aliases = [part for alias in aliases for part in (alias[1:], alias[:-1])]
    assert not set(
        apply_column_function(spark, tagging.canonical_name, truncated_aliases)
    ) & set(aliases.values())


def test_source_and_severity_mappings(spark):
    sources = ["nvd", "github", "osv", "mitre", "NVD"]
    assert apply_column_function(spark, scores.source_priority, sources) == [
        0,
        1,
        2,
        3,
        4,
    ]
    assert apply_column_function(spark, scores.source_reliability, sources) == [
        "Very High",
        "High",
        "Moderate",
        "High",
        "Unknown",
    ]
    assert apply_column_function(
        spark, scores.severity_from_label, ["CRITICAL", "HIGH", "MODERATE", "LOW"]
    ) == [9, 7, 5, 3]
    bands = apply_column_function(
        spark,
        scores.severity_band,
        [9.0, 8.99, 7.0, 6.99, 5.0, 4.99, 3.0, 2.99],
        "DOUBLE",
    )
    assert bands == "critical high high moderate moderate low low minimal".split()


def test_growth_multipliers(spark):
    # Each value is (impact, annual growth rate, long-term impact).
    growth = {
        ACCESS: (0.5 * 4 / 3, 0.15, 0),
        EXPOSURE: (0.6, 0.2, 0),
        INJECTION: (-0.3, -0.1, -0.25),
        DESIGN: (0.7, 0.25, 0.4),
        CONFIG: (0.4, 0.12, 0),
        AUTHENTICATION: (0.2, -0.05, -0.2),
        INTEGRITY: (0.5, 0.18, 0.3),
        LOGGING: (0.6, 0.22, 0.35),
        "Server-Side Request Forgery": (0.3, 0.08, 0),
        SCRIPTING: (0, 0, 0),
    }
    for year, periods in (2025, 0), (2028, 2), (2031, 4):
        expected = [
            (
                name,
                (1 + impact * (1 + rate) ** periods)
                * (1 + long_term_impact / 2 * (periods == 4)),
            )
            for name, (impact, rate, long_term_impact) in growth.items()
        ]
        assert_rows(
            FORECASTER.growth_adjust(risks(spark, growth, year)),
            expected,
            "vulnerability",
            "multiplier",
        )


def test_threat_multipliers(spark):
    impacts = {
        ACCESS: [0.4],
        EXPOSURE: [0.3],
        INJECTION: [0.3],
        DESIGN: [0.4],
        CONFIG: [0.2, 0.4],
        KNOWN_COMPONENTS: [0.5],
        "Broken Authentication": [0.3, 0.3],
        MONITORING: [0.2, 0.3],
        "Cryptographic Failures": [0.5],
        "Software and Data Integrity Failures": [0.4],
        SCRIPTING: [],
    }
    expected = [
        (name, math.prod(1 + 2 * impact for impact in risk_impacts))
        for name, risk_impacts in impacts.items()
    ]
    assert_rows(
        FORECASTER.threat_adjust(risks(spark, impacts, 2029)),
        expected,
        "vulnerability",
        "multiplier",
    )


@pytest.mark.parametrize(
    "year, certainty, column", [(2025, 1, 0), (2029, 0.4, 1), (2031, 0.2, 2)]
)
def test_year_specific_confidence_multipliers(spark, year, certainty, column):
    multipliers = {
        ACCESS: (1.3, 1, 1),
        DESIGN: (1.25, 1.4, 1),
        CONFIG: (1.2, 1.35, 1),
        INJECTION: (0.8, 0.7, 1),
        SCRIPTING: (0.85, 0.75, 1),
        INTEGRITY: (1, 1.3, 1),
        LOGGING: (1, 1.25, 1),
        AUTHENTICATION: (1, 0.85, 1),
    }
    expected = [
        (name, 0.1 * certainty * by_year[column])
        for name, by_year in multipliers.items()
    ]
    assert_rows(
        FORECASTER.with_confidence(risks(spark, multipliers, year)),
        expected,
        "vulnerability",
        "confidence",
    )


def test_contributing_factors(spark):
    factors_by_risk = {
        ACCESS: "Zero Trust adoption; Microservices complexity",
        INJECTION: "AI-powered attack tools; Improved framework security",
        DESIGN: "Complex cloud architectures; AI system vulnerabilities; "
        "AI/ML system vulnerabilities becoming critical",
        CONFIG: "Cloud complexity; Infrastructure as Code adoption; Increased cloud infrastructure complexity",
        "Vulnerable Components": "Supply chain attacks; Improved dependency scanning",
        AUTHENTICATION: "Passwordless authentication; Biometric adoption",
        INTEGRITY: "Supply chain complexity; CI/CD security; Advanced supply chain attacks",
        LOGGING: "Cloud observability; AI-powered monitoring; AI-powered attack detection requirements",
        "Cryptographic Failures": "",
        "Server-Side Request Forgery": "",
    }
    for year, expected in (2029, factors_by_risk), (
        2028,
        dict.fromkeys(factors_by_risk, ""),
    ):
        actual = collect_sorted_rows(
            FORECASTER.with_factors(risks(spark, factors_by_risk, year)),
            "vulnerability",
            "factors",
        )
        assert {name: "; ".join(factors) for name, factors in actual} == expected


def test_pinned_ranks(spark):
    ranges = {
        DESIGN: (2, 3),
        CONFIG: (2, 3),
        INTEGRITY: (4, 5),
        LOGGING: (5, 6),
        INJECTION: (7, 8),
        SCRIPTING: (8, 9),
    }
    cases = [(name, initial_rank) for name in ranges for initial_rank in range(1, 11)]
    rows = [
        (segment, 2029, name if rank == initial_rank else f"other {rank}", rank)
        for segment, (name, initial_rank) in enumerate(cases)
        for rank in range(1, 11)
    ]
    ranked_df = create_literal_table(
        spark,
        rows,
        "segment_id INT, target_year INT, vulnerability STRING, forecast_rank INT",
    )
    pinned_df = FORECASTER.pin(ranked_df).filter(F.col("vulnerability").isin(*ranges))
    expected = [
        initial_rank if initial_rank in ranges[name] else ranges[name][0]
        for name, initial_rank in cases
    ]
    assert_rows(pinned_df, enumerate(expected), "segment_id", "forecast_rank")


def test_reserved_ranks_discounts_and_fallback_risks(spark):
    def build_top_ten(*names):
        common_fields = {"segment_id": 0, "target_year": 2029, "confidence": 1.0}
        rows = [
            {**common_fields, "candidate_id": n, "vulnerability": name}
            for n, name in enumerate(names)
        ]
        return lists.unique_top_ten(table(spark, "forecast_candidates", rows))

    emerging = ["Emerging technology threat", "Increasing attack surface"]
    persistent = ["Historical persistence"]
    expected = [
        (1, "AI/ML Security Vulnerabilities", 0.95, emerging),
        (2, "Quantum Computing Threats", 0.9, emerging),
        (3, "Supply Chain Integrity", 0.85, emerging),
        (4, "Cloud Configuration Failures", 0.8, emerging),
        (5, "Zero Trust Failures", 0.75, emerging),
        (6, INJECTION, 0.5, None),
        (7, SCRIPTING, 0.4, None),
        (8, "XML External Entities", 0.3, None),
        (9, "Broken Authentication", 0.2, persistent),
        (10, EXPOSURE, 0.2, persistent),
    ]
    long_term_df = lists.reserved_top_ten(
        build_top_ten(INJECTION, SCRIPTING, "XML External Entities")
    )
    assert_rows(
        long_term_df,
        expected,
        "forecast_rank",
        "vulnerability",
        "confidence",
        "factors",
    )

    fallback_risks = [
        "Broken Authentication",
        EXPOSURE,
        "XML External Entities",
        ACCESS,
        CONFIG,
        SCRIPTING,
    ]
    fallback_risks += ["Insecure Deserialization", KNOWN_COMPONENTS, MONITORING]
    expected_padded = [
        (1, INJECTION, 1.0),
        *((rank, name, 0.4) for rank, name in enumerate(fallback_risks, start=2)),
    ]
    assert_rows(
        build_top_ten(INJECTION),
        expected_padded,
        "forecast_rank",
        "vulnerability",
        "confidence",
    )
