"""Date and timestamp helpers. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from vulncast.functions.text import PADDING, strip

MICROS_PER_DAY = 86_400_000_000
GRAINS = ("instant", "day", "week", "month", "quarter", "year")

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
_TIMEZONE_PATTERN = "(?:Z|[+-][0-9]{2}:[0-9]{2})"


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def parse_instant(text: Column) -> Column:
    """Parse ``YYYY-MM-DD`` with an optional time, fractional seconds and offset. Return null for anything else.

    The format is detected per value. The time defaults to midnight and the zone to UTC. The patterns reject
    looser formats that Spark's cast would accept, such as ``2024`` or ``2024-1-5``.
    """
    trimmed = strip(text, PADDING)
    default_suffix = (
        F.when(trimmed.rlike(rf"\A{_DATE_PATTERN}\z"), "T00:00:00Z")
        .when(trimmed.rlike(rf"\A{_DATE_PATTERN}[T ]{_TIME_PATTERN}\z"), "Z")
        .when(
            trimmed.rlike(
                rf"\A{_DATE_PATTERN}[T ]{_TIME_PATTERN}{_TIMEZONE_PATTERN}\z"
            ),
            "",
        )
    )
    return F.concat(trimmed, default_suffix).try_cast("timestamp")


def utc_day(ts: Column) -> Column:
    """Return the UTC date of a timestamp."""
    micros = F.unix_micros(ts)
    midnight_micros = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date(
        F.call_function("div", midnight_micros, F.lit(MICROS_PER_DAY)).cast("int")
    )


def utc_month(ts: Column) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return F.trunc(utc_day(ts), "month")


def period_start(ts: Column, grain: str) -> Column:
    """Return the UTC start date of the timestamp's day, week (from Monday), month, quarter or year.

    The ``instant`` grain returns the timestamp unchanged.
    """
    if grain not in GRAINS:
        raise ValueError(f"A grain is one of {', '.join(GRAINS)}.")
    return (
        ts
        if grain == "instant"
        else utc_day(ts) if grain == "day" else F.trunc(utc_day(ts), grain)
    )


def utc_midnight(day: Column) -> Column:
    """Convert a date to its timestamp at midnight UTC."""
    return F.timestamp_micros(F.unix_date(day) * F.lit(MICROS_PER_DAY))


def calendar_features(ts: Column) -> dict[str, Column]:
    """Return year, month and day of week (Monday is 0), keyed by name. All are 0 for a null timestamp."""
    day = utc_day(ts)
    parts = {"year": F.year(day), "month": F.month(day), "day_of_week": F.weekday(day)}
    return {name: F.coalesce(part, F.lit(0)) for name, part in parts.items()}
