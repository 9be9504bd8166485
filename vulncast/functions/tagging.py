"""Column expressions for categories, topic flags, canonical risk names and identifiers."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from vulncast.functions.basic import any_of, case_when, find_first
from vulncast.functions.text import non_empty, empty_if_null, strip
from vulncast.rules.categories import CATEGORY_KEYWORDS, OTHER, TOPIC_PATTERNS
from vulncast.rules.feeds import UNKNOWN_PACKAGE
from vulncast.rules.rankings import RISK_ALIASES

Keywords = Mapping[str, Sequence[str]]

_PLAIN_WORD = re.compile(r"[\w -]+")


def _first_keyword_match(
    text: Column, keywords: Keywords, default: Column | str
) -> Column:
    lowered = F.lower(text)
    cases = [
        (any_of(lowered.contains(word.lower()) for word in words), name)
        for name, words in keywords.items()
    ]
    return case_when(cases, default)


def category(description: Column, keywords: Keywords = CATEGORY_KEYWORDS) -> Column:
    """Return the first category with a keyword that is a substring of the description, or ``Other``."""
    return _first_keyword_match(description, keywords, OTHER)


def strip_prefix(printed_name: Column) -> Column:
    """Return the trimmed text after the last hyphen in ``printed_name``."""
    return strip(F.substring_index(printed_name, "-", -1))


def canonical_name(printed_name: Column, aliases: Keywords = RISK_ALIASES) -> Column:
    """Return the canonical name used to match a ranked risk across editions.

    If no alias matches, everything up to the last hyphen is removed. That strips rank prefixes but also
    truncates ``Server-Side Request Forgery``; add an entry to ``aliases`` to preserve such a name.
    """
    spellings = {name: (name, *variants) for name, variants in aliases.items()}
    return _first_keyword_match(printed_name, spellings, strip_prefix(printed_name))


def topic_flags(
    description: Column, patterns: Keywords = TOPIC_PATTERNS
) -> dict[str, Column]:
    """Return a 0/1 flag per technology topic, matched case-insensitively against the raw description."""
    lowered = F.lower(empty_if_null(description))

    def matches(pattern: str) -> Column:
        return (
            lowered.contains(pattern)
            if _PLAIN_WORD.fullmatch(pattern)
            else lowered.rlike(pattern)
        )

    return {
        flag: any_of(map(matches, flag_patterns)).cast("int")
        for flag, flag_patterns in patterns.items()
    }


def infer_attack_vector(description: Column) -> Column:
    """Infer the attack vector for feeds that lack it: ``network`` if "remote" appears, otherwise ``local``."""
    return _first_keyword_match(description, {"network": ("remote",)}, "local")


def infer_attack_complexity(description: Column) -> Column:
    """Infer the attack complexity for feeds that lack it: ``high`` if "complex" appears, otherwise ``low``."""
    return _first_keyword_match(description, {"high": ("complex",)}, "low")


def preferred_id(identifiers: Column, advisory_id: Column) -> Column:
    """Return the first CVE id, which is shared across feeds, falling back to the advisory id and then null."""
    cve = find_first(identifiers, lambda identifier: identifier["type"] == "CVE")[
        "value"
    ]
    return F.coalesce(non_empty(cve), non_empty(advisory_id))


def unknown_if_null(package_field: Column) -> Column:
    """Replace a null ecosystem or package name with ``UNKNOWN``."""
    return F.coalesce(package_field, F.lit(UNKNOWN_PACKAGE))
