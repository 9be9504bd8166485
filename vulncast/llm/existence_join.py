"""A skew-aware existence join that checks whether a row has a match without producing the matching pairs.

A semi join compares each *probe* row with the *build* rows for its key and stops at the first match. The build rows of
a hot key are split into blocks, which are spread across tasks. A probe row searches one block first and, only while
unmatched, exponentially more of the others. When rows are similar, nearly all match in the first block, so the work is
linear rather than quadratic in the group size. A probe row with no match eventually searches every block. A block
with very many probe rows is replicated across several salt values (``lanes``).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulncast.operators.skew import adaptive_left_join
from vulncast.session import materialize, get_shuffle_partitions

BLOCK_ROWS = 512
# A block id packs the key into this many low bits, followed by a multi-block flag and the block's index within the key.
KEY_BITS = 40
_GROWTH = 16
_ASKERS_PER_RESIDENT = 32
# A key gets one block per this many sampled build rows. Sampling only affects load balancing; all rows are joined.
_SAMPLED_PER_BLOCK = 16


class Turn(NamedTuple):
    """One join pass: ``share`` selects its keys, and ``fits`` is their join condition, written with fewer columns."""

    share: Column
    fits: Column


def blocked_semi_join(
    rows: DataFrame,
    fits: Column,
    answer: Sequence[str],
    block_rows: int = BLOCK_ROWS,
    passes: Sequence[Turn] = (),
) -> DataFrame:
    """Return the ``answer`` columns of each probe row ``x`` that matches a build row ``y`` on ``key`` and ``fits``.

    The ``asks`` column flags probe rows and ``resides`` flags build rows. The output may contain duplicates, but once
    a multi-block key has produced an ``answer`` value, no further blocks are searched for that value. ``rows`` must be
    cheap to recompute. Keys have ``KEY_BITS`` bits, and ``id`` is unique within a key. If ``passes`` partition the
    keys, only one pass's rows are shuffled at a time.
    """
    skewed_keys_df = materialize(_find_skewed_keys(rows, block_rows))
    max_blocks = skewed_keys_df.agg(F.max("blocks")).first()[0]
    if max_blocks:
        rows = adaptive_left_join(rows, skewed_keys_df, "key", spread_by="id").fillna(
            1, ["blocks", "lanes"]
        )
    else:
        rows = rows.withColumns({"blocks": F.lit(1), "lanes": F.lit(1)})

    pass_inputs = [
        (rows.filter(join_pass.share), join_pass.fits) for join_pass in passes
    ] or [(rows, fits)]
    matched_df = reduce(
        DataFrame.union,
        [
            _answers(_probe_side(df, 0), df, condition, answer)
            for df, condition in pass_inputs
        ],
    )
    if max_blocks and max_blocks > 1:
        multi_block_df = materialize(rows.filter(F.col("blocks") > 1))
        blocks_probed = 1
        while blocks_probed < max_blocks:
            multi_block_df = multi_block_df.filter(F.col("blocks") > blocks_probed)
            unmatched_df = multi_block_df.filter("asks").join(
                matched_df.filter("in_long_list"), list(answer), "left_anti"
            )
            next_steps = F.sequence(
                F.lit(blocks_probed),
                F.least("blocks", F.lit(blocks_probed * _GROWTH)) - 1,
            )
            probe_df = _probe_side(
                unmatched_df.withColumn("step", F.explode(next_steps)), F.col("step")
            )
            matched_df = matched_df.union(
                _answers(probe_df, multi_block_df, fits, answer)
            )
            blocks_probed *= _GROWTH
    return matched_df.select(*answer).coalesce(
        get_shuffle_partitions(matched_df.sparkSession)
    )


def in_long_list() -> Column:
    """Return a join predicate that is true if the probe row's key has other blocks to search when this one misses."""
    return F.getbit("x.block", F.lit(KEY_BITS)) == 1


def hash_join_key(*values: Column | str) -> Column:
    """Hash ``values`` into a join key of ``KEY_BITS`` bits."""
    return F.shiftrightunsigned(F.xxhash64(*values), 64 - KEY_BITS)


def _find_skewed_keys(rows: DataFrame, block_rows: int) -> DataFrame:
    """Return the keys that need multiple ``blocks`` or salt values (``lanes``), estimated from a sample."""
    stride = max(1, block_rows // _SAMPLED_PER_BLOCK)
    num_blocks = F.greatest(
        F.ceil(F.count_if("resides") * stride / block_rows), F.lit(1)
    )
    num_salts = (
        F.floor(
            F.count_if("asks")
            * stride
            / (num_blocks * block_rows * _ASKERS_PER_RESIDENT)
        )
        + 1
    )
    sizes_df = (
        rows.filter(F.xxhash64("id") % stride == 0)
        .groupBy("key")
        .agg(num_blocks.alias("blocks"), num_salts.alias("lanes"))
    )
    return sizes_df.filter(F.col("blocks") * F.col("lanes") > 1)


def _probe_side(rows: DataFrame, step: Column | int) -> DataFrame:
    return _assign_block(
        rows.filter("asks").withColumn("lane", F.pmod(F.hash("id"), "lanes")), step
    )


def _build_side(rows: DataFrame) -> DataFrame:
    salts = F.when(
        F.col("lanes") > 1, F.sequence(F.lit(0), F.col("lanes") - 1)
    ).otherwise(F.lit([0]))
    return _assign_block(rows.filter("resides").withColumn("lane", F.explode(salts)), 0)


def _assign_block(rows: DataFrame, step: Column | int) -> DataFrame:
    """Add the ``block`` id for each row's key and salt, offset by ``step`` blocks from the one the row hashes to."""
    block_index = F.pmod(F.hash("key", "id").cast("long") + step, "blocks") * F.col(
        "lanes"
    ) + F.col("lane")
    high_bits = F.shiftleft(
        2 * block_index + (F.col("blocks") > 1).cast("int"), KEY_BITS
    )
    return rows.withColumn(
        "block",
        F.col("key")
        + F.when(F.greatest("blocks", "lanes") > 1, high_bits).otherwise(0),
    )


def _answers(
    askers: DataFrame, rows: DataFrame, fits: Column, answer: Sequence[str]
) -> DataFrame:
    join_condition = (F.col("x.block") == F.col("y.block")) & fits
    matched_df = askers.alias("x").join(
        _build_side(rows).alias("y").hint("merge"), join_condition, "left_semi"
    )
    key = F.col("block").bitwiseAND((1 << KEY_BITS) - 1)
    output_cols = [*answer, "in_long_list"]
    matched_df = matched_df.withColumns({"key": key, "in_long_list": in_long_list()})
    # Alias the columns before materializing, or they keep constraints on ``x`` that Spark fails to propagate in a union.
    return materialize(
        matched_df.select(*[F.col(name).alias(f"found_{name}") for name in output_cols])
    ).toDF(*output_cols)
