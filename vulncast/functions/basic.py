"""Helpers for building column expressions from rule tables."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR. Return false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def case_when(cases: Iterable[tuple[Column, Any]], default: Any) -> Column:
    """Build a CASE WHEN expression that returns the value of the first matching case, or ``default``."""
    expr = None
    for condition, value in cases:
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    return F.lit(default) if expr is None else expr.otherwise(default)


def lookup(key: Column, mapping: Mapping[Any, Any], default: Any = None) -> Column:
    """Look up ``key`` in a small constant mapping, falling back to ``default``."""
    return case_when(
        ((key == map_key, value) for map_key, value in mapping.items()), default
    )


def band(
    value: Column, lower_bounds: Sequence[tuple[float, str]], lowest_band: str
) -> Column:
    """Return the name of the first band whose lower bound is at most ``value``, or ``lowest_band``."""
    return case_when(
        ((value >= bound, name) for bound, name in lower_bounds), lowest_band
    )


def clip(value: Column, low: float, high: float) -> Column:
    """Clip ``value`` to [low, high], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def find_first(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the first array element that satisfies ``predicate``, or null."""
    return F.get(F.filter(items, predicate), 0)


def string_array(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal that keeps its type when empty."""
    return F.lit(list(values)).cast("array<string>")
