"""Skew-resistant joins and running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from vulncast.session import materialize, get_shuffle_partitions
from vulncast.sources.tables import create_literal_table

SMALL_TABLE_ROWS = 100_000
SMALL_TABLE_CHARACTERS = 4_000_000
MAX_SALTS = 1000

# A key is hot once it would fill this many average partitions. Spark's freqItems has a minimum support of 1e-4.
HOT_KEY_PARTITIONS = 2
MIN_HOT_SHARE, MAX_HOT_SHARE = 0.0001, 0.005


def collect_if_small(
    df: DataFrame, max_rows: int = SMALL_TABLE_ROWS
) -> list[Row] | None:
    """Collect all rows if they fit the row and character limits for broadcasting; otherwise return None."""
    rows = df.take(max_rows + 1)
    char_count = sum(len(str(value)) for row in rows for value in row)
    return (
        rows if len(rows) <= max_rows and char_count <= SMALL_TABLE_CHARACTERS else None
    )


def get_hot_key_threshold(spark: SparkSession) -> float:
    """Return the fraction of rows at which a key is salted. More shuffle partitions lower the threshold."""
    return min(
        MAX_HOT_SHARE,
        max(MIN_HOT_SHARE, HOT_KEY_PARTITIONS / get_shuffle_partitions(spark)),
    )


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Find all values of ``key`` whose frequency exceeds `get_hot_key_threshold`, without a shuffle.

    Returns at most 1 / threshold values and may include false positives.
    """
    return (
        df.filter(F.col(key).isNotNull())
        .freqItems([key], get_hot_key_threshold(df.sparkSession))
        .first()[0]
    )


def salted_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    hot_keys: list | None = None,
) -> DataFrame:
    """Left-join ``lookup_df`` to ``df`` with salting, for when both are large and ``df`` is skewed on ``key``.

    Rows with a hot key are salted by a hash of ``spread_by``, and only the lookup rows for those keys are
    replicated. Null keys never match but are also salted to avoid skew.
    """
    num_salts = min(get_shuffle_partitions(df.sparkSession), MAX_SALTS)
    is_hot_key = F.col(key).isin(
        find_hot_keys(df, key) if hot_keys is None else hot_keys
    )
    salt = F.when(
        is_hot_key | F.col(key).isNull(), F.pmod(F.hash(spread_by), F.lit(num_salts))
    ).otherwise(0)
    lookup_salt = F.explode(
        F.sequence(F.lit(0), F.when(is_hot_key, num_salts - 1).otherwise(0))
    )
    joined = df.withColumn("_salt", salt).join(
        lookup_df.withColumn("_salt", lookup_salt), [key, "_salt"], "left"
    )
    return joined.drop("_salt")


def adaptive_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    max_broadcast: int = SMALL_TABLE_ROWS,
) -> DataFrame:
    """Left-join ``lookup_df`` to ``df``, broadcasting a small lookup and otherwise using `salted_left_join`."""
    lookup_rows = collect_if_small(lookup_df, max_broadcast)
    if lookup_rows is None:
        return salted_left_join(df, lookup_df, key, spread_by)
    return df.join(
        F.broadcast(
            create_literal_table(df.sparkSession, lookup_rows, lookup_df.schema)
        ),
        key,
        "left",
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Replace each of the non-null ``value_cols`` with its running total per key, ordered by ``order_by``.

    A plain window would sort all rows for a key in one task. Range partitioning instead splits a hot key across
    partitions of roughly equal size, even if its rows share one timestamp. Running totals are computed within
    each partition, then offset by the key's total from earlier partitions. Only a partition's first key can
    have an offset, so the offset table has at most one row per partition and is broadcast.
    """
    # Range boundaries are randomly sampled. Materialize so both downstream branches see the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    group_cols = [*keys, "_slice"]
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = partitioned.withColumns(
        {name: F.sum(name).over(running_window) for name in value_cols}
    )

    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = {name: f"_carried_{name}" for name in value_cols}
    offsets = (
        partitioned.groupBy(*group_cols)
        .agg(*[F.sum(name).alias(name) for name in value_cols])
        .select(
            F.struct(*group_cols).alias("_group"),
            *[
                F.sum(name).over(offset_window).alias(offset_cols[name])
                for name in value_cols
            ],
        )
        .dropna(subset=list(offset_cols.values()))
    )
    return (
        local_totals.withColumn("_group", F.struct(*group_cols))
        .join(F.broadcast(offsets), "_group", "left")
        .withColumns(
            {
                name: F.col(name) + F.coalesce(offset_cols[name], F.lit(0))
                for name in value_cols
            }
        )
        .select(*df.columns)
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a skew-resistant ``row_number`` per key, ordered by ``order_by``, as column ``name``."""
    return running_totals(df.withColumn(name, F.lit(1)), keys, order_by, [name])
