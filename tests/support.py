"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vulncast.sources import schemas
from vulncast.sources.tables import create_literal_table


def get_dir_from_env(env_var: str) -> str:
    if env_var not in os.environ:
        raise RuntimeError(
            f"These tests need the environment variable {env_var}; see the README."
        )
    return os.environ[env_var]


def sample_data_dir(scale: str) -> str:
    return os.path.join(get_dir_from_env("TEST_DATA_DIR"), scale)


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame from dictionaries using the named table's schema. Missing columns default to null."""
    schema = StructType.fromDDL(schemas.TABLES[name])
    return create_literal_table(
        spark, [[row.get(column) for column in schema.names] for row in rows], schema
    )


def record_rows(*rows: Mapping) -> list[dict]:
    """Build archive rows with record IDs starting at 1 and defaults for the non-nullable columns."""
    defaults = {"source": "nvd", "collected_at": utc(2024, 1, 1)}
    return [
        {"record_id": record_id, **defaults, **row}
        for record_id, row in enumerate(rows, start=1)
    ]


def records(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return table(spark, "vuln_records", record_rows(*rows))


def write_tables(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write every input table as Parquet and return the directory. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, ddl in schemas.TABLES.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(StructType.fromDDL(ddl))
        )
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as deterministically sorted tuples, with timestamps normalized to UTC."""
    arrow_table = result if isinstance(result, pa.Table) else result.toArrow()
    column_values = [
        [_normalize_value(value) for value in arrow_table[name].to_pylist()]
        for name in columns or arrow_table.column_names
    ]
    return sorted(
        zip(*column_values), key=lambda row: [_sort_key(value) for value in row]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and allowing a float tolerance of 1e-9."""
    actual, expected = (
        result if isinstance(result, pa.Table) else result.toArrow()
        for result in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    sort_columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    actual_rows = collect_sorted_rows(actual, *sort_columns)
    expected_rows = collect_sorted_rows(expected, *sort_columns)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"{sort_columns}\nfound  {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_rows(actual: DataFrame, expected: Iterable[tuple], *columns: str) -> None:
    """Assert that the given columns (all by default) match the expected tuples, ignoring row order."""
    actual_rows = collect_sorted_rows(actual, *columns)
    expected_rows = sorted(
        expected, key=lambda row: [_sort_key(value) for value in row]
    )
    assert _is_close(
        actual_rows, expected_rows
    ), f"\nfound  {actual_rows}\nwanted {expected_rows}"


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _normalize_value(value):
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 8))
    return (
        (1, [_sort_key(item) for item in value])
        if isinstance(value, list)
        else (1, value)
    )


def _is_close(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
