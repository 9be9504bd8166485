"""All credentials in this module are synthetic test data."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    edge_case_rows,
    sample_rows,
    with_extra_columns,
)
from tests.support import assert_rows, get_executed_plan
from vulncast.llm import queries
from vulncast.llm.secret_scan import (
    CHARACTER_CLASSES,
    find_secrets,
    peak_entropy,
    redacted_text,
)

HEX = "3fa9c1d07be25846f0a1b7c3d9e4825c"
BASE64 = "q7ZkP2+xVn9RbT4mWc1Yh8LdJ3sGf6Ae"
ACCESS_KEY = "AKIA" + "TESTONLY00000000"
ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def brute_force_peak_entropy(text, width):
    windows = (
        Counter(text[start : start + width]) for start in range(len(text) - width + 1)
    )
    return max(
        sum(count / width * math.log2(width / count) for count in window.values())
        for window in windows
    )


def reference_pattern_spans(text, whole_matches=False):
    return [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]


def reference_entropy_spans(text):
    return [
        (char_class.kind, *match.span())
        for char_class in CHARACTER_CLASSES
        for match in re.finditer(f"[{re.escape(char_class.alphabet)}]+", text)
        if len(match[0]) >= char_class.window
        and brute_force_peak_entropy(match[0], char_class.window) >= char_class.min_bits
    ]


def format_sorted_spans(spans):
    return [
        ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
    ]


def collect_secret_spans(spark, texts, **options):
    rows = (
        find_secrets(documents(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [[":".join(map(str, span)) for span in row["secrets"]] for row in rows]


def test_secret_spans_on_known_examples(spark):
    texts = [
        f'😀 Token = "{HEX}"',
        f"{ACCESS_KEY} {ACCESS_KEY[:17]}",
        "password=too_short",
        f"é {BASE64}.",
        "1" * 16,
        None,
    ]
    assert collect_secret_spans(spark, texts) == [
        ["assign:11:43", "hex:11:43", "entropy_hex:11:43"],
        ["access:0:20"],
        [],
        ["entropy_base64:2:34"],
        ["hex:0:16"],
        [],
    ]


@pytest.mark.parametrize("kind", CHARACTER_CLASSES)
def test_incremental_entropy_matches_brute_force(spark, kind):
    rng = random.Random(1)
    sizes = [
        (rng.randint(1, len(kind.alphabet)), kind.window + rng.randint(0, 60))
        for _ in range(150)
    ]
    texts = [
        "".join(rng.choices(kind.alphabet[-alphabet_size:], k=length))
        for alphabet_size, length in sizes
    ]
    rows = (
        documents(spark, enumerate(texts))
        .select("text", peak_entropy(F.col("text"), kind))
        .collect()
    )
    for text, entropy in rows:
        assert entropy == pytest.approx(
            brute_force_peak_entropy(text, kind.window), abs=1e-5
        )


def test_spans_in_mixed_texts_match_brute_force(spark):
    rng = random.Random(2)
    parts = ["token", "API_KEY", "paſſwd", "secret=", *"=:\"' \né😀", " = "]
    parts += ["AKIA", ACCESS_KEY, HEX, HEX[:9], BASE64, "a" * 40]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(300)]
    assert collect_secret_spans(spark, texts, allow_list=()) == [
        format_sorted_spans(
            reference_pattern_spans(text) + reference_entropy_spans(text)
        )
        for text in texts
    ]


def test_allow_list_suppresses_only_entropy_findings(spark):
    false_positives = [
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "docs/2024/quick-brown_fox/jumps-over-lazy",
        f"EXAMPLE{BASE64}",
    ]
    assert all(collect_secret_spans(spark, false_positives, allow_list=()))
    assert collect_secret_spans(spark, [*false_positives, "secret=example_value"]) == [
        [],
        [],
        [],
        ["assign:7:20"],
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(
    spark, assert_no_python
):
    secret_rows = [
        (200, f'😀 token = "{HEX}" é {ACCESS_KEY}'),
        (201, f"{BASE64} end"),
        (202, f"secret=xx.{HEX}.{HEX}.yy, z"),
    ]
    redacted_rows = [
        (200, '😀 token = "[SECRET]" é [SECRET]'),
        (201, "[SECRET] end"),
        (202, "secret=[SECRET], z"),
    ]
    scanned_df = find_secrets(
        with_extra_columns(
            documents(spark, edge_case_rows() + secret_rows).repartition(3),
            "secrets",
            "start",
        )
    )
    assert_rows(
        scanned_df.withColumn("text", redacted_text()),
        edge_case_rows() + redacted_rows,
        "doc_id",
        "text",
    )
    assert_extra_columns_preserved(scanned_df, "start")
    assert_no_python(scanned_df)


def test_redacts_long_text_with_many_secrets(spark):
    scanned_df = find_secrets(
        documents(spark, [(1, f"é {HEX[:16]} " * 30_000 + BASE64 * 3000)]).repartition(
            2
        )
    )
    result = scanned_df.select(
        F.size("secrets").alias("count"), redacted_text().alias("text")
    )
    assert_rows(result, [(30_001, "é [SECRET] " * 30_000 + "[SECRET]")])


def test_empty_table(spark):
    assert collect_secret_spans(spark, []) == []


def test_query_assignment_spans_start_at_key_name(spark, tmp_path):
    texts = [
        f'😀 Token = "{HEX[:16]}"',
        f"apikey:{ACCESS_KEY}",
        "password = 'eleven_long'",
        "my_secret=twelve_chars",
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    base_spans = ["assign:2:27,hex:11:27", "assign:0:27,access:7:27", "", "assign:3:22"]
    expected = [
        (doc_id, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, spans in enumerate(base_spans)
    ]
    assert_rows(
        queries.secret_spans(spark, str(tmp_path)), expected, "doc_id", "base_sha256"
    )


def test_query_on_sample_documents(spark, larger_dir):
    result = queries.secret_spans(spark, larger_dir)
    texts = dict(sample_rows(larger_dir))
    assert (
        "Exchange" not in get_executed_plan(result)
        and get_executed_plan(result).count("regexp_extract_all") == 5
    )
    rows = result.collect()
    assert len(rows) == len(texts) and any(row["spans"] for row in rows)
    for doc_id, *counts, digest, spans in rows:
        base_spans = reference_pattern_spans(texts[doc_id], whole_matches=True)
        assert counts == [
            sum(span[0] == pattern_spec[0] for span in base_spans)
            for pattern_spec in SECRET_PATTERNS
        ]
        assert (
            digest
            == hashlib.sha256(
                ",".join(format_sorted_spans(base_spans)).encode()
            ).hexdigest()
        )
        assert (
            set(format_sorted_spans(base_spans)) <= set(spans.split(","))
            if base_spans
            else spans == ""
        )
