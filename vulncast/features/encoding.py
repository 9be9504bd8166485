"""Label encoding and one-hot encoding for categorical columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulncast.functions.basic import string_array
from vulncast.operators.skew import (
    SMALL_TABLE_ROWS,
    collect_if_small,
    number_rows,
    adaptive_left_join,
)
from vulncast.session import materialize
from vulncast.sources.tables import create_literal_table

CATEGORICAL_COLUMNS = ("source", "attack_vector", "attack_complexity")
NAME_INDEX_SCHEMA = "position INT, name STRING"


def indicator_names(columns: Sequence[str] = CATEGORICAL_COLUMNS) -> Column:
    """Build an array with one indicator name per column, such as ``source_nvd``. Null values give null elements."""
    return F.array(*[F.concat(F.lit(f"{name}_"), name) for name in columns])


def explode_indicators(
    records: DataFrame, columns: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Return one row per record and active indicator, with its ``feature`` name and source ``column`` index."""
    exploded_df = records.select(
        *passthrough_cols,
        F.posexplode(indicator_names(columns)).alias("column", "feature"),
    )
    return exploded_df.filter(F.col("feature").isNotNull())


def _fit_names(df: DataFrame) -> list[str]:
    rows = collect_if_small(df.distinct())
    if rows is None:
        raise ValueError(
            f"A model cannot take more than {SMALL_TABLE_ROWS} labels or levels."
        )
    return [row[-1] for row in sorted(rows)]


def fit_indicators(
    records: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS
) -> list[str]:
    """Collect the distinct indicator names for a model, sorted by column position and then by value."""
    return _fit_names(explode_indicators(records, columns))


def fit_labels(records: DataFrame, label_col: str = "impact_type") -> list[str]:
    """Collect the distinct non-null labels for a model, sorted by code point."""
    return _fit_names(records.select(label_col).dropna())


def label_index(labels: Sequence[str], label_col: str = "impact_type") -> Column:
    """Return the label's zero-based index in the fitted ``labels``, -1 if it is unseen, or null if it is null."""
    return (F.array_position(string_array(labels), F.col(label_col)) - 1).cast("int")


def one_hot(
    records: DataFrame,
    columns: Sequence[str] = CATEGORICAL_COLUMNS,
    max_broadcast: int = SMALL_TABLE_ROWS,
) -> DataFrame:
    """Return one row per record and active indicator, indexed by column position and then by value."""
    indicators_df = explode_indicators(records, columns, "record_id")
    indexed_df = _with_index(indicators_df, ["column", "feature"], max_broadcast)
    return indexed_df.select(
        "record_id", "feature", F.col("_index").alias("feature_idx")
    )


def with_label_index(
    records: DataFrame,
    label_col: str = "impact_type",
    max_broadcast: int = SMALL_TABLE_ROWS,
) -> DataFrame:
    """Add ``label_idx`` (the label's index in code point order) and ``label_name`` (the decoded label)."""
    indexed_df = _with_index(records, [label_col], max_broadcast)
    return indexed_df.withColumnsRenamed({"_index": "label_idx", "_name": "label_name"})


def index_distinct_values(
    df: DataFrame, sort_cols: Sequence[str], collect_limit: int = SMALL_TABLE_ROWS
) -> DataFrame:
    """Map distinct values (``name``) of the last sort column to a zero-based ``position``, at any cardinality."""
    distinct_df = df.select(*sort_cols).dropna().distinct()
    rows = collect_if_small(distinct_df, collect_limit)
    if rows is not None:
        return create_literal_table(
            df.sparkSession,
            enumerate(row[-1] for row in sorted(rows)),
            NAME_INDEX_SCHEMA,
        )
    indexed_df = number_rows(distinct_df, [], sort_cols, "_number")
    return materialize(
        indexed_df.select((F.col("_number") - 1).cast("int"), sort_cols[-1]).toDF(
            "position", "name"
        )
    )


def _with_index(
    df: DataFrame, sort_cols: Sequence[str], max_broadcast: int
) -> DataFrame:
    """Join the `index_distinct_values` lookup on the last sort column, adding ``_index`` and the value as ``_name``."""
    lookup_df = index_distinct_values(df, sort_cols, max_broadcast).select(
        "name", "name", "position"
    )
    return adaptive_left_join(
        df,
        lookup_df.toDF(sort_cols[-1], "_name", "_index"),
        sort_cols[-1],
        "record_id",
        max_broadcast,
    )
