"""Generic DataFrame operations shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys``, or into a single partition if ``keys`` is empty."""
    return df.repartition(*keys) if keys else df.repartition(1)


def join_group_values(
    df: DataFrame, group_values_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join ``df`` to ``group_values_df`` on ``keys``. Without keys, the latter must have at most one row."""
    if keys:
        return df.join(group_values_df, list(keys))
    enriched_df = df.withColumn(
        "_group", group_values_df.select(F.struct("*")).scalar()
    )
    return enriched_df.filter(F.col("_group").isNotNull()).select(
        *df.columns, "_group.*"
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], **aggs: Column
) -> DataFrame:
    """Return the first row per key, sorted ascending by ``order_by``, with any additional aggregates.

    Partial aggregation means each task shuffles at most one row per key, regardless of the number of duplicates.
    """
    value_cols = [name for name in df.columns if name not in keys and name not in aggs]
    first_row = F.min_by(F.struct(*value_cols), F.struct(*order_by)).alias("_first")
    grouped_df = df.groupBy(*keys).agg(
        first_row, *[expr.alias(name) for name, expr in aggs.items()]
    )
    return grouped_df.select(*keys, "_first.*", *aggs).select(
        *dict.fromkeys([*df.columns, *aggs])
    )


def drop_duplicates_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame by ``key``, assuming rows with the same key are identical."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    # Streaming dropDuplicates would shuffle every duplicate, so deduplicate within each Arrow batch first.
    return (
        df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    ).dropDuplicates([key])


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``limit`` rows per key, ranked from 1. Spark also applies the limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= limit)


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on an expensive derived column without predicate pushdown, which would evaluate it twice."""
    return df.withColumn("_kept", F.explode(F.when(condition, F.lit([True])))).drop(
        "_kept"
    )
