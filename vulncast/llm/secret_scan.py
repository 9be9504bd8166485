"""Detect and redact credentials using regex patterns and sliding-window entropy.

All logic is built from per-document column expressions, so there is no shuffle and no Python runs on executors.
"""

from __future__ import annotations

import math
import operator
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulncast.functions.basic import any_of
from vulncast.llm.corpus import text_or_empty
from vulncast.llm.expressions import constant_array, let, index_range, exclusive_scan

PLACEHOLDER = "[SECRET]"
_SPANS_TYPE = "array<struct<start:int,rank:int,end:int,kind:string>>"
# Fixed-point scale for entropy sums. Integer arithmetic avoids accumulating rounding error as the window slides.
_ENTROPY_SCALE = 1 << 30


@dataclass(frozen=True)
class SecretPattern:
    """A regex detection rule. Capture group ``group`` holds the secret and must end where the match ends."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule that flags a run of ASCII ``alphabet`` characters if any ``window`` reaches ``min_bits``."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = (
    SecretPattern("assign", _ASSIGNMENT_PATTERN, group=2, min_length=12),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)

# Random hexadecimal windows average 3.6 bits, and decimal digits cannot exceed 3.33. Random Base64 averages 4.25 bits.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 32, 3.35),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
)

# High-entropy false positives: UUIDs, word-based identifiers and paths, sequential characters, and placeholders.
ALLOW_LIST = (
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z])|(?<![A-Za-z])[0-9]++(?![A-Za-z])|[_/-])++$",
    r"(?i)abcdefgh|01234567",
    r"(?i)example|placeholder|changeme",
)


def find_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of every secret in the text.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Spans are sorted by start, then by rule
    order; spans of the same kind never overlap. ``allow_list`` suppresses entropy findings only, never pattern matches.
    Null or empty text has no secrets, and long text is not truncated. Duplicate rows are scanned independently, and
    empty input produces empty output.

    By default a span covers only the secret, as required for redaction. With ``whole_matches`` it covers the full
    regex match, so the span of an assignment includes the key name.
    """
    span_arrays = [
        _find_pattern_spans(rule, rank, whole_matches)
        for rank, rule in enumerate(patterns)
    ]
    span_arrays += [
        _find_entropy_spans(rule, rank, allow_list)
        for rank, rule in enumerate(classes, len(patterns))
    ]
    sorted_spans = F.sort_array(F.concat(F.array().cast(_SPANS_TYPE), *span_arrays))
    fields = ("kind", "start", "end")
    return docs.withColumn(
        "secrets",
        F.transform(
            sorted_spans,
            lambda span: F.struct(*[span[name].alias(name) for name in fields]),
        ),
    )


def redacted_text(placeholder: str = PLACEHOLDER) -> Column:
    """Return ``text`` with each group of overlapping ``secrets`` replaced by one ``placeholder``.

    Null text and text without secrets are returned unchanged.
    """
    secrets = F.col("secrets")

    def redact(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(
                F.transform(
                    index_range(end - start), lambda offset: characters[start + offset]
                ),
                "",
            )

        def redact_span(span: Column, prev_end: Column) -> Column:
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), F.lit(placeholder)),
            )

        parts = F.zip_with(
            secrets, exclusive_scan(secrets["end"], F.greatest), redact_span
        )
        return F.concat(
            F.array_join(parts, ""),
            slice_text(F.array_max(secrets["end"]), F.size(characters)),
        )

    return F.when(
        F.size(secrets) > 0, let(F.split(F.make_valid_utf8("text"), ""), redact)
    ).otherwise(F.col("text"))


def peak_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum Shannon entropy over all full windows of ``candidate``, in bits per character.

    A window of w characters with counts c has entropy log2(w) - sum(c * log2(c)) / w. Each step removes one character
    and adds another, so only those two terms of the sum are updated.
    """
    width = char_class.window
    terms = [
        round(count * math.log2(max(count, 1)) * _ENTROPY_SCALE)
        for count in range(width + 1)
    ]
    term_deltas = constant_array(
        [next_term - term for term, next_term in zip(terms, terms[1:])], "bigint"
    )
    symbol_lookup = constant_array(
        [char_class.alphabet.find(chr(code)) + 1 for code in range(128)], "int"
    )

    def build_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def find_min_total(symbols: Column) -> Column:
        def advance_window(acc: Column, position: Column) -> Column:
            counts = acc["counts"]
            outgoing = symbols[position]
            incoming = symbols[position + width]
            incoming_count = counts[incoming] - (outgoing == incoming).cast("int")
            total = (
                acc["total"]
                - term_deltas[counts[outgoing] - 1]
                + term_deltas[incoming_count]
            )
            new_counts = F.transform(
                counts,
                lambda n, i: n
                + (i == incoming).cast("int")
                - (i == outgoing).cast("int"),
            )
            return build_state(
                new_counts,
                total,
                F.least(acc["least"], F.when(position >= width - 1, total)),
            )

        # Initialize the window with padding symbol 0, which is evicted as the first characters enter.
        initial_total = F.lit(terms[width]).cast("long")
        initial_state = build_state(
            constant_array([width] + [0] * len(char_class.alphabet), "int"),
            initial_total,
            initial_total,
        )
        return F.aggregate(
            index_range(F.size(symbols) - width), initial_state, advance_window
        )["least"]

    symbols = F.transform(
        F.split(candidate, ""), lambda character: symbol_lookup[F.ascii(character)]
    )
    min_total = let(F.concat(F.array_repeat(F.lit(0), width), symbols), find_min_total)
    return F.round(math.log2(width) - min_total / (width * _ENTROPY_SCALE), 6)


def _find_pattern_spans(rule: SecretPattern, rank: int, whole_matches: bool) -> Column:
    def get_secret_length(match: Column) -> Column:
        length = F.length(
            F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        return F.when(
            length >= rule.min_length, F.length(match) if whole_matches else length
        )

    return _find_spans(rule.pattern, rule.kind, rank, get_secret_length)


def _find_entropy_spans(
    rule: CharacterClass, rank: int, allow_list: Sequence[str]
) -> Column:
    def get_secret_length(candidate: Column) -> Column:
        is_allowed = any_of(candidate.rlike(pattern) for pattern in allow_list)
        return F.when(
            ~is_allowed & (peak_entropy(candidate, rule) >= rule.min_bits),
            F.length(candidate),
        )

    return _find_spans(
        f"[{re.escape(rule.alphabet)}]{{{rule.window},}}",
        rule.kind,
        rank,
        get_secret_length,
    )


def _find_spans(
    pattern: str, kind: str, rank: int, get_secret_length: Callable[[Column], Column]
) -> Column:
    """Return the span of the secret at the end of each ``pattern`` match.

    ``get_secret_length`` returns null for matches without a secret. Spark does not return match offsets, so they are
    derived from the cumulative lengths of the matches and the gaps between them.
    """

    def build_span(match: Column, end: Column) -> Column:
        return F.struct(end - get_secret_length(match), F.lit(rank), end, F.lit(kind))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text_or_empty(), pattern), 1, F.size(matches))
        strides = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = let(
            strides,
            lambda values: F.zip_with(
                exclusive_scan(values, operator.add), values, lambda a, b: a + b
            ),
        )
        spans = F.filter(
            F.zip_with(matches, ends, build_span).cast(_SPANS_TYPE),
            lambda span: span["start"].isNotNull(),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array().cast(_SPANS_TYPE))

    return let(F.regexp_extract_all(text_or_empty(), F.lit(pattern), 0), locate_matches)
