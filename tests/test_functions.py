import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows, utc
from vulncast.functions import scores, tagging, text, time
from vulncast.sources.tables import create_literal_table

NAN = float("nan")


@pytest.fixture
def check(spark):
    def assert_cases(function, data_type, cases):
        input_df = create_literal_table(
            spark, enumerate(value for value, _ in cases), f"n INT, x {data_type}"
        )
        actual = [
            value
            for _, value in collect_sorted_rows(
                input_df.select("n", function(F.col("x")).alias("y"))
            )
        ]
        assert actual == [expected for _, expected in cases]

    return assert_cases


def test_category_uses_first_rule_with_substring_match(check):
    cases = [
        ("SQL privilege bug", "Broken Access Control"),
        ("the author", "Authentication Failures"),
        ("catalog", "Logging Failures"),
        ("command  injection", "Other"),
        ("x" * 60_000 + "SSRF", "Server-Side Request Forgery"),
        ("", "Other"),
        (None, "Other"),
    ]
    check(tagging.category, "STRING", cases)


def test_category_supports_custom_rules(check):
    check(
        lambda x: tagging.category(x, {"Memory": ["Heap"]}),
        "STRING",
        [("heap bug", "Memory"), ("sql", "Other")],
    )


def test_canonical_names(check):
    cases = [
        ("A02:2021-Cryptographic Failures", "Sensitive Data Exposure"),
        ("XSS and markup injection", "Injection"),
        ("A8-Cross-Site Request Forgery", "Site Request Forgery"),
        ("\tno prefix\n", "no prefix"),
        ("R1-", ""),
        (None, None),
    ]
    check(tagging.canonical_name, "STRING", cases)


def test_topic_flags_match_on_raw_text(check):
    def get_active_flags(description):
        flags = tagging.topic_flags(description)
        return F.array_compact(
            F.array(*[F.when(flag == 1, name) for name, flag in flags.items()])
        )

    cases = [
        ("CWE-79 in V10.2", ["has_cwe", "has_version"]),
        ("version  2, v2, v.2", []),
        ("interesting Profile", ["has_api", "has_file_ops"]),
        (None, []),
    ]
    check(get_active_flags, "STRING", cases)


def test_severity_functions(check):
    check(
        scores.severity_from_label,
        "STRING",
        [("high", 7), ("CRITICAL", 9), ("MEDIUM", 0), (" HIGH", 0), (None, 0)],
    )
    check(
        scores.severity_from_breadth,
        "ARRAY<INT>",
        [(None, 0), ([], 0), ([1, None, 1], 6), ([1] * 6, 10)],
    )
    check(
        scores.imputed_severity,
        "DOUBLE",
        [(None, 0), (NAN, 0), (-1.0, 0), (4.5, 4.5), (12.0, 10)],
    )
    check(scores.is_high, "DOUBLE", [(7.0, True), (6.99, False), (NAN, None)])


def test_confidence_band_lower_bounds_are_inclusive(check):
    cases = [
        (0.8, "Very High"),
        (0.6, "High"),
        (0.4, "Moderate"),
        (0.2, "Low"),
        (0.19, "Very Low"),
    ]
    check(scores.confidence_band, "DOUBLE", cases)


def test_ties_are_broken_by_lowest_class_index(check):
    check(scores.most_probable, "ARRAY<DOUBLE>", [([0.2, 0.4, 0.4], 1)])
    check(
        lambda x: scores.top_k_classes(x, 3),
        "ARRAY<DOUBLE>",
        [([0.1, 0.4, 0.1, 0.4], [1, 3, 0]), ([1.0], [0])],
    )


def test_clean_text(check):
    check(
        text.clean_text,
        "STRING",
        [
            ("CVE-2024: XSS in v1.2!", "cve xss in v"),
            ("dé\nfaut", "d faut"),
            (None, ""),
        ],
    )


def test_bigrams_are_built_after_stop_word_removal(check):
    cases = [
        ("The heap of a X9 parser", ["heap", "parser", "heap parser"]),
        ("heap", ["heap"]),
        (None, []),
    ]
    check(
        lambda x: text.append_bigrams(text.ascii_words(x, ["the", "of"])),
        "STRING",
        cases,
    )


def test_timestamps_are_parsed_strictly_in_utc(check):
    cases = [
        ("2024-02-29", utc(2024, 2, 29)),
        (" 2024-09-29 02:30:00\t", utc(2024, 9, 29, 2, 30)),
        ("2024-03-01T00:00:00.000001+05:30", utc(2024, 2, 29, 18, 30, 0, 1)),
        ("2024-03-01T10:00:00.5Z", utc(2024, 3, 1, 10, 0, 0, 500_000)),
    ]
    invalid_values = [
        "2023-02-29",
        "0000-01-01",
        "2024-3-1",
        "2024",
        "2024-03-01T23:59:60",
        "2024-03-01\n",
        "today",
        None,
    ]
    check(
        time.parse_instant,
        "STRING",
        cases + [(value, None) for value in invalid_values],
    )


def test_calendar_features_use_utc_and_monday_week_start(check):
    cases = [
        (utc(2024, 1, 1), [2024, 1, 0]),
        (utc(2023, 12, 31, 23, 59), [2023, 12, 6]),
        (utc(1969, 12, 31, 23, 59), [1969, 12, 2]),
        (None, [0, 0, 0]),
    ]
    check(lambda x: F.array(*time.calendar_features(x).values()), "TIMESTAMP", cases)
