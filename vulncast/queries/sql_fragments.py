"""DuckDB SQL expressions shared across queries."""

from collections.abc import Iterable

from vulncast.rules.categories import CATEGORY_KEYWORDS

WHITESPACE = "' ' || chr(9) || chr(10) || chr(13)"
PADDING = "' ' || chr(9)"

SOURCE_PRIORITY = "CASE source WHEN 'nvd' THEN 0 WHEN 'github' THEN 1 WHEN 'osv' THEN 2 WHEN 'mitre' THEN 3 ELSE 4 END"

KNOWN_SEVERITY = "(CASE WHEN NOT isnan(severity) THEN severity END)"
IMPUTED_SEVERITY = f"least(greatest(coalesce({KNOWN_SEVERITY}, 0), 0), 10)"
HIGH_COUNT = f"count(*) FILTER ({KNOWN_SEVERITY} >= 7)"

PUBLISHED_DAY = "CAST(timezone('UTC', published_date) AS DATE)"

CATEGORY = "CASE {} ELSE 'Other' END".format(
    " ".join(
        f"WHEN regexp_matches(lower(description), '{'|'.join(keywords)}') THEN '{category}'"
        for category, keywords in CATEGORY_KEYWORDS.items()
    )
)


def label_severity(label_expr: str = "severity_label") -> str:
    """Build a SQL expression that maps an advisory's severity label to a numeric score."""
    when_clauses = "WHEN 'CRITICAL' THEN 9 WHEN 'HIGH' THEN 7 WHEN 'MODERATE' THEN 5 WHEN 'LOW' THEN 3 ELSE 0"
    return f"CAST(CASE upper({label_expr}) {when_clauses} END AS DOUBLE)"


def instant(date_expr: str) -> str:
    """Build a SQL expression that parses a feed's date string to a timestamp, or null if it is invalid."""
    trimmed = f"trim({date_expr}, {PADDING})"
    pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?"
    normalized = rf"""
        CASE WHEN length({trimmed}) = 10 THEN {trimmed} || ' 00:00:00Z'
             WHEN regexp_matches({trimmed}, '(Z|[+-]\d\d:\d\d)$') THEN {trimmed}
             ELSE {trimmed} || 'Z' END"""
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN TRY_CAST({normalized} AS TIMESTAMPTZ) END"


def values(rows: Iterable[Iterable]) -> str:
    """Build a SQL VALUES clause from rows of numbers, plain strings and lists of either."""
    rows_sql = ", ".join("({})".format(", ".join(map(repr, row))) for row in rows)
    # Undo repr()'s backslash escaping, since DuckDB string literals do not escape backslashes.
    return f"(VALUES {rows_sql})".replace("\\\\", "\\")
