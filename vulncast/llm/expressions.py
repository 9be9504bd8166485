"""Array expressions that process long documents in near-linear time."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. A higher-order function would recompute it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without converting to floating point."""
    return F.call_function("div", dividend.cast("long"), F.lit(divisor))


def constant_array(values: Sequence[int], element_type: str) -> Column:
    """Build a large array literal from one JSON string, since ``lit`` would make a JVM call per element."""
    return F.from_json(
        F.lit(json.dumps(values, separators=(",", ":"))), f"array<{element_type}>"
    )


def dense_array(
    entries_df: DataFrame, size: int, agg_func: Callable[[str], Column]
) -> DataFrame:
    """Return one row with an array of length ``size``, aggregating 0 and the ``value`` rows at each index ``place``."""
    zeros_df = entries_df.sparkSession.range(size).select(
        F.col("id").cast("int").alias("place"), F.lit(0).alias("value")
    )
    totals_df = (
        entries_df.unionByName(zeros_df)
        .groupBy("place")
        .agg(agg_func("value").alias("value"))
    )
    return totals_df.agg(
        F.sort_array(F.collect_list(F.struct("place", "value")))["value"].alias(
            "values"
        )
    )


def index_range(count: Column) -> Column:
    """Return the array of indices from 0 to ``count`` (exclusive), which is empty if ``count`` is zero."""
    return F.slice(F.sequence(F.lit(0), count), 1, count)


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return the exclusive prefix scan of the integer ``values`` under the associative ``combine``, starting from 0.

    Appending to an array copies it, so a plain fold would be quadratic. This scan works in blocks of sqrt(n) values.
    """

    def scan(items: Column, initial: Column) -> Column:
        def append_next(acc: Column, item: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), item)))

        return F.slice(
            F.aggregate(items, F.array(initial).cast("array<int>"), append_next),
            1,
            F.size(items),
        )

    def split_into_blocks(items: Column) -> Column:
        block_size = F.sqrt(F.size(items)).cast("int") + 1
        return F.transform(
            index_range(block_size),
            lambda index: F.slice(items, index * block_size + 1, block_size),
        )

    def scan_blocks(blocks: Column) -> Column:
        block_totals = F.transform(
            blocks,
            lambda block: F.aggregate(block, F.lit(0), lambda acc, x: combine(acc, x)),
        )
        return F.flatten(
            F.zip_with(
                blocks, let(block_totals, lambda totals: scan(totals, F.lit(0))), scan
            )
        )

    return let(let(values, split_into_blocks), scan_blocks)
