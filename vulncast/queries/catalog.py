"""Registry for looking up built-in queries and their reference SQL by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vulncast.queries import (
    advisories,
    features,
    forecasts,
    ingest,
    models,
    rankings,
    records,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        ingest,
        records,
        advisories,
        rankings,
        forecasts,
        reports,
        features,
        models,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def get_reference_sql(name: str) -> str | None:
    """Return the equivalent DuckDB SQL for the named query, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
