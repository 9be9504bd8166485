"""Exact Jaccard similarity self-join over token sets, finding every line that is a near duplicate of an earlier one.

When all sets are sorted by ascending global token frequency, any two similar sets share a token in their prefixes.
Candidate pairs come from joining on prefix tokens and must pass length, positional and bitmap filters before their
tokens are compared (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008; Sandes et al.,
"Bitmap filter", 2020). Only DataFrame functions are used.

Pairs are never materialized, since only the existence of a match matters. A first semi join on narrow rows finds
candidate lines that pass the filters against some other line. Only those candidates are joined back to their tokens
for a second semi join, which stops at the first verified match with an earlier line.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import methodcaller
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, ByteType, IntegerType

from vulncast.functions.basic import case_when
from vulncast.llm.bloom import BloomFilter, bloom_prefilter, without
from vulncast.llm.existence_join import (
    BLOCK_ROWS,
    Turn,
    in_long_list,
    hash_join_key,
    blocked_semi_join,
)
from vulncast.llm.expressions import constant_array, dense_array, int_div
from vulncast.operators.skew import salted_left_join
from vulncast.session import (
    cached,
    with_isolated_session,
    materialize,
    get_shuffle_partitions,
)
from vulncast.sources.filesystem import Folder

# Token frequencies are counted in hash buckets to keep the frequency table a fixed size. Collisions only overestimate
# frequencies, and any token order gives the same result.
FREQUENCY_BUCKETS = 1 << 18
BITMAP_WORDS = 8
_BITMAP_COLUMNS = [f"word_{index}" for index in range(BITMAP_WORDS)]
# A token's low byte selects its bitmap word. These are the four words' lower bounds; folding merges adjacent ranges.
_WORD_BOUNDARY_BYTES = (0, -128, 64, -64)
_TOKEN_BITS = 32
# Each task shuffles a count for nearly every bucket regardless of input size, so coalesce this many partitions per task.
_COUNT_GROUP_SIZE = 8
_JOIN_CONF = {
    # Delete each step's shuffle files as soon as its result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Collect short lists without falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": 1 << 17,
    # The filters multiply sizes by small numbers in 64 bits, so ANSI overflow checks only add overhead.
    "spark.sql.ansi.enabled": "false",
    # Small batches of texts and cached sets improve CPU cache locality.
    "spark.sql.parquet.columnarReaderBatchSize": 256,
    "spark.sql.inMemoryColumnarStorage.batchSize": 1000,
}
# Size Spark's fast aggregation hash map to hold every bucket. Each task initializes a map of that size per aggregate
# regardless of row count, so these settings apply only to token counting.
_TOKEN_COUNT_CONF = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": FREQUENCY_BUCKETS.bit_length()
    - 1,
    "spark.sql.codegen.aggregate.map.vectorized.enable": "true",
}
# Intermediate tables use small pages. Their values rarely repeat and only sizes are filtered on, so dictionary encoding
# and other statistics would be wasted work.
_PARQUET_OPTIONS = {
    "compression": "snappy",
    "parquet.page.row.count.limit": 2000,
    "parquet.enable.dictionary": False,
    "parquet.size.statistics.enabled": False,
    "parquet.column.statistics.enabled#words": False,
    "parquet.column.statistics.enabled#prefix.list.element": False,
}


class SizeTier(NamedTuple):
    """A tier of pairs whose smaller set has up to ``most`` tokens, filtered with bitmaps ``words`` words wide."""

    most: int
    words: int

    def tokens_of_word(self, word_index: int) -> Column:
        """Return the elements of ``tokens``, or of the `_sort_token_bytes` output, that map to a bitmap word."""
        tokens = F.col("tokens")
        sorted_bytes = F.col("sorted_bytes")
        ninth_bit, range_index = divmod(word_index, len(_WORD_BOUNDARY_BYTES))
        lower_bound = _WORD_BOUNDARY_BYTES[range_index]
        if word_index >= self.words:
            return F.lit(None)
        if self.words == 1:
            return tokens
        if self.words > len(_WORD_BOUNDARY_BYTES):
            return F.filter(
                tokens,
                lambda token: token.bitwiseAND(0b111 << 6)
                == 256 * ninth_bit + lower_bound % 256,
            )
        start = F.array_position(sorted_bytes, lower_bound)
        upper_bound = lower_bound + 256 // self.words
        end = (
            F.array_position(sorted_bytes, upper_bound)
            if upper_bound in _WORD_BOUNDARY_BYTES
            else F.size(sorted_bytes) + 1
        )
        return F.slice(
            sorted_bytes, (start + 1).cast("int"), (end - start - 1).cast("int")
        )

    def folded_word(self, word_index: int) -> Column:
        """Return one word of a bitmap from this or a higher tier after XOR-folding it to this tier's width."""
        return (
            reduce(
                Column.bitwiseXOR, map(F.col, _BITMAP_COLUMNS[word_index :: self.words])
            )
            if word_index < self.words
            else F.lit(0)
        )


SIZE_TIERS = (
    SizeTier(64, 1),
    SizeTier(160, 2),
    SizeTier(384, 4),
    SizeTier(1 << 31, BITMAP_WORDS),
)


@dataclass(frozen=True)
class JaccardBounds:
    """Bounds implied by a Jaccard ``threshold``, using integer arithmetic so that rounding never drops a pair."""

    threshold: Fraction

    def is_enough(self, overlap: Column, size: Column, other_size: Column) -> Column:
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            overlap.cast("long") * (numerator + denominator)
            >= (size.cast("long") + other_size) * numerator
        )

    def allows(self, diff_size: Column, size: Column, other_size: Column) -> Column:
        """Return whether two sets can meet the threshold with a symmetric difference of ``diff_size`` tokens."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return diff_size.cast("long") * (numerator + denominator) <= (
            size.cast("long") + other_size
        ) * (denominator - numerator)

    def prefix(self, size: Column) -> Column:
        """Return the prefix length that guarantees a shared token with any similar set."""
        return (size - self.smallest_partner(size) + 1).cast("int")

    def is_early(self, position: Column, size: Column) -> Column:
        """Return whether ``position`` is in the indexing prefix.

        This shorter prefix guarantees a shared token with any similar set of equal or greater size.
        """
        return self.is_enough(size - position, size, size)

    def smallest_partner(self, size: Column) -> Column:
        """Return the minimum size of a similar set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return int_div(size.cast("long") * numerator + (denominator - 1), denominator)


@contextmanager
def first_of_their_kind(
    lines: DataFrame, threshold: float, block_rows: int = BLOCK_ROWS
) -> Iterator[DataFrame]:
    """Yield the ``place`` of each line whose Jaccard similarity to every earlier line is below ``threshold``.

    ``lines`` must have an ordering column ``place`` and a ``words`` column of one or more space-separated tokens. The
    resulting DataFrame belongs to an isolated session and is only valid inside the ``with`` block.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    jaccard = JaccardBounds(Fraction(threshold).limit_denominator(1 << 20))
    with Folder.scratch(lines.sparkSession, "similarity-join") as scratch:
        lines = scratch.store(
            "lines",
            _drop_exact_duplicates(with_isolated_session(lines, _JOIN_CONF)),
            **_PARQUET_OPTIONS,
        )
        with cached(_build_token_sets(lines), StorageLevel.DISK_ONLY) as token_sets:
            # Sort by size so that each tier reads only its own Parquet pages.
            sketches = scratch.store(
                "sketches",
                _build_sketches(token_sets, jaccard).sortWithinPartitions("size"),
                **_PARQUET_OPTIONS,
            )
        candidates = _group_candidates(_find_candidates(sketches, jaccard, block_rows))
        duplicate_ids = _verify_near_duplicates(
            _enrich_candidates(candidates, sketches, lines), jaccard, block_rows
        )
        yield without(lines.select("id", "place"), duplicate_ids).select("place")


def _select_by_tier(
    size: Column, get_value: Callable[[SizeTier], Column | int]
) -> Column:
    """Return ``get_value(tier)`` for the tier that contains ``size``."""
    return case_when(
        [(size <= tier.most, get_value(tier)) for tier in SIZE_TIERS[:-1]],
        get_value(SIZE_TIERS[-1]),
    )


def _passes_candidate_filters(
    jaccard: JaccardBounds, num_words: int = BITMAP_WORDS
) -> Column:
    """Apply the bitmap and length filters to ``x`` and ``y``. Each differing bit implies a token in only one set."""
    sizes = F.col("x.size"), F.col("y.size")
    hamming_distance = sum(
        F.bit_count(F.col(f"x.{word}").bitwiseXOR(F.col(f"y.{word}")))
        for word in _BITMAP_COLUMNS[:num_words]
    )
    return jaccard.allows(hamming_distance, *sizes) & jaccard.is_enough(
        F.least(*sizes), *sizes
    )


def _drop_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Keep each line's first occurrence and assign an ``id``. Grouping by hash first avoids string comparisons."""
    deduplicated = lines.groupBy(F.xxhash64("words"), "words").agg(
        F.min("place").alias("place")
    )
    return deduplicated.select(
        "place", "words", F.monotonically_increasing_id().alias("id")
    )


def _build_token_sets(lines: DataFrame) -> DataFrame:
    """Return each line's ``id`` and the 32-bit hashes of its distinct ``tokens``.

    Hashes are truncated after deduplication, so tokens that collide on truncation still count separately. This can
    cause false positives in the filters, but never false negatives.
    """
    hashes = F.transform(F.split("words", " "), lambda token: F.xxhash64(token))
    distinct_hashes = F.array_except(hashes, F.array(F.xxhash64(F.lit(""))))
    return lines.select(
        "id",
        distinct_hashes.cast(ArrayType(IntegerType(), containsNull=False)).alias(
            "tokens"
        ),
    )


def _build_frequency_ranker(token_sets: DataFrame) -> Callable[[Column], Column]:
    """Return a function mapping a token to its sort key: its frequency level in ``token_sets``, then its hash."""

    def get_bucket(token: Column) -> Column:
        return token.bitwiseAND(FREQUENCY_BUCKETS - 1)

    spark = token_sets.sparkSession
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        get_shuffle_partitions(spark) // _COUNT_GROUP_SIZE,
    )
    tokens = with_isolated_session(
        token_sets.coalesce(num_tasks).select(F.explode("tokens").alias("token")),
        _TOKEN_COUNT_CONF,
    )
    counts = tokens.groupBy(get_bucket(F.col("token")).alias("place")).agg(
        F.count("*").alias("value")
    )
    log_frequencies = dense_array(
        counts,
        FREQUENCY_BUCKETS,
        lambda count: (2 * F.log2(F.sum(count) + 1)).cast("int"),
    )
    frequency_lookup = constant_array(log_frequencies.first()[0], "bigint")

    def rank_token(token: Column) -> Column:
        # Spark only sorts an array without boxing if its elements are non-nullable.
        return F.coalesce(
            F.shiftleft(frequency_lookup[get_bucket(token)], _TOKEN_BITS) + token,
            F.lit(0),
        )

    return rank_token


def _sort_token_bytes(tokens: Column) -> Column:
    """Sort the tokens' low bytes, adding a `_WORD_BOUNDARY_BYTES` sentinel at the start of each bitmap word's range."""
    # Non-nullable bytes use counting sort, which is far cheaper than a single array function pass over them.
    byte_array_type = ArrayType(ByteType(), containsNull=False)
    sentinels = _select_by_tier(
        F.size(tokens), lambda tier: F.lit(list(_WORD_BOUNDARY_BYTES[: tier.words]))
    )
    return F.sort_array(F.concat(tokens, sentinels).cast(byte_array_type)).cast(
        "array<int>"
    )


def _build_bitmap_word(tokens: Column) -> Column:
    """Build a bitmap word by XORing one bit per token, so shared tokens cancel out when bitmaps are compared."""
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    word = F.aggregate(
        tokens,
        zero,
        lambda acc, token: acc.bitwiseXOR(F.call_function("shiftleft", one, token)),
    )
    # Reference the column twice, or Spark would inline it into the higher-order function and run it without codegen.
    return F.when(F.size(tokens) > 0, word).otherwise(zero)


def _with_bitmap(token_sets: DataFrame) -> DataFrame:
    """Add each set's bitmap columns. Tokens are split by word first to avoid scanning all of them for every word."""
    size = F.size("tokens")
    with_sorted_bytes = token_sets.withColumn(
        "sorted_bytes",
        F.when(size > SIZE_TIERS[0].most, _sort_token_bytes(F.col("tokens"))),
    )
    tokens_by_word = {
        name: _select_by_tier(size, methodcaller("tokens_of_word", index))
        for index, name in enumerate(_BITMAP_COLUMNS)
    }
    return with_sorted_bytes.withColumns(tokens_by_word).withColumns(
        {name: _build_bitmap_word(F.col(name)) for name in _BITMAP_COLUMNS}
    )


def _build_sketches(token_sets: DataFrame, jaccard: JaccardBounds) -> DataFrame:
    """Return each line's ``id``, token set ``size``, ``prefix`` of rarest tokens, and bitmap."""
    tokens, size = F.col("tokens"), F.size("tokens")
    prefix_ranks = F.slice(
        F.sort_array(F.transform(tokens, _build_frequency_ranker(token_sets))),
        1,
        jaccard.prefix(size),
    )
    return _with_bitmap(token_sets).select(
        "id",
        size.alias("size"),
        prefix_ranks.cast("array<int>").alias("prefix"),
        *_BITMAP_COLUMNS,
    )


def _folded(sketches: DataFrame) -> DataFrame:
    """XOR-fold each sketch's bitmap to the width of its ``tier``."""

    def fold_word(word_index: int) -> Column:
        cases = [
            (F.col("tier") == tier_index, tier.folded_word(word_index))
            for tier_index, tier in enumerate(SIZE_TIERS)
        ]
        return case_when(cases, 0)

    return sketches.withColumns(
        {name: fold_word(word_index) for word_index, name in enumerate(_BITMAP_COLUMNS)}
    )


def _build_postings(sketches: DataFrame, jaccard: JaccardBounds) -> DataFrame:
    """Explode prefixes into postings with a join ``key`` of token and tier, the token position ``at``, and a bitmap.

    A pair is compared in the tier of its smaller set, so each set is replicated to every tier that could contain a
    similar set of equal or smaller size.
    """
    size = F.col("size")
    tiers = F.sequence(
        _select_by_tier(jaccard.smallest_partner(size), SIZE_TIERS.index),
        _select_by_tier(size, SIZE_TIERS.index),
    )
    tiered_sketches = _folded(sketches.withColumn("tier", F.explode(tiers)))
    postings = tiered_sketches.select(
        "id",
        "tier",
        size,
        *_BITMAP_COLUMNS,
        F.posexplode("prefix").alias("at", "token"),
    )
    join_key = F.col("token").bitwiseAND((1 << _TOKEN_BITS) - 1) * len(
        SIZE_TIERS
    ) + F.col("tier")
    return postings.withColumn("key", join_key).drop("token")


def _find_candidates(
    sketches: DataFrame, jaccard: JaccardBounds, block_rows: int
) -> DataFrame:
    """Return the ``key``, ``id`` and ``tier`` of postings that pass all filters against another with the same key.

    A posting is ``early`` if it can represent the smaller set of a pair, meaning it is in that set's own tier and
    indexing prefix. All other postings are late, and two late postings never need to be compared.
    """
    sizes = (F.col("x.size"), F.col("y.size"))
    size = F.col("size")
    tier = F.col("key") % len(SIZE_TIERS)
    positional_filter = jaccard.is_enough(
        F.least(sizes[0] - F.col("x.at"), sizes[1] - F.col("y.at")), *sizes
    )

    def build_condition(num_words: int = BITMAP_WORDS) -> Column:
        # Skip the positional filter for long posting lists, where a false positive is cheaper than scanning all blocks.
        return (
            _passes_candidate_filters(jaccard, num_words)
            & (positional_filter | in_long_list())
            & (F.col("x.id") != F.col("y.id"))
        )

    def is_early(tier_index: Column) -> Column:
        return (
            tier_index == _select_by_tier(size, SIZE_TIERS.index)
        ) & jaccard.is_early(F.col("at"), size)

    def build_tier_pass(tier_index: int) -> Turn:
        min_size = SIZE_TIERS[tier_index - 1].most + 1 if tier_index else 1
        max_size = int(SIZE_TIERS[tier_index].most / jaccard.threshold)
        return Turn(
            (F.col("tier") == tier_index) & size.between(min_size, max_size),
            build_condition(SIZE_TIERS[tier_index].words),
        )

    postings = _build_postings(sketches, jaccard)
    output_columns = ["key", "id", "size", "at"]
    forward_input = postings.withColumns(
        {"asks": F.lit(True), "resides": is_early(F.col("tier"))}
    )
    candidates = blocked_semi_join(
        forward_input,
        build_condition(),
        output_columns,
        block_rows,
        list(map(build_tier_pass, range(len(SIZE_TIERS)))),
    )

    # Join in the reverse direction to find early postings that only match late ones.
    late_matches = materialize(
        candidates.filter(~is_early(tier))
        .select("key", "id", F.lit(True).alias("resides"))
        .distinct()
    )
    prefiltered = bloom_prefilter(postings, late_matches.select("key")).join(
        late_matches, ["key", "id"], "left"
    )
    reverse_input = materialize(
        prefiltered.withColumn("asks", is_early(tier)).filter("asks OR resides")
    )
    candidates = candidates.union(
        blocked_semi_join(reverse_input, build_condition(), output_columns, block_rows)
    )
    return candidates.select(
        "key", "id", tier.alias("tier"), is_early(tier).alias("early")
    )


def _group_candidates(candidates: DataFrame) -> DataFrame:
    """Return one row per candidate ``id`` and verification group (``family``).

    A token's group is identified by its tier and the smallest candidate id containing it. Near duplicates share many
    tokens, but those map to very few groups, which limits fan-out even for long lines. A line is ``early`` in a group
    if any of its postings there is early, and ``met_before`` lists the preceding groups in which it is early.
    ``meets_late`` is true if any of its early tokens is late in another line.
    """
    group_id = F.xxhash64(F.min("id"), F.min("tier")).alias("family")
    has_late = (~F.bool_and("early")).alias("has_late")
    with_groups = salted_left_join(
        candidates,
        candidates.groupBy("key").agg(group_id, has_late),
        "key",
        spread_by="id",
    )
    flag_aggs = F.bool_or("early").alias("early"), F.bool_or(
        F.col("early") & F.col("has_late")
    ).alias("meets_late")
    memberships = (
        with_groups.repartition("id").groupBy("id", "family", "tier").agg(*flag_aggs)
    )
    preceding_window = (
        Window.partitionBy("id")
        .orderBy("family")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_groups = F.collect_list(F.when(F.col("early"), F.col("family"))).over(
        preceding_window
    )
    return materialize(memberships.withColumn("met_before", previous_groups))


def _enrich_candidates(
    candidates: DataFrame, sketches: DataFrame, lines: DataFrame
) -> DataFrame:
    """Join candidates back to their ``place``, bitmap and ``words``."""
    candidate_filter = BloomFilter.of(candidates.select("id")).might_contain("id")
    line_details = (
        sketches.drop("prefix")
        .filter(candidate_filter)
        .join(lines.filter(candidate_filter), "id")
    )
    return materialize(_folded(line_details.join(candidates, "id")))


def _verify_near_duplicates(
    candidates: DataFrame, jaccard: JaccardBounds, block_rows: int
) -> DataFrame:
    """Return the ``id`` of candidates similar to an earlier line in their group, using exact token overlap."""
    shared_tokens = F.array_remove(
        F.array_intersect(F.split("x.words", " "), F.split("y.words", " ")), ""
    )
    is_duplicate = (
        _passes_candidate_filters(jaccard)
        & (F.col("y.place") < F.col("x.place"))
        & ~F.arrays_overlap("x.met_before", "y.met_before")
        & jaccard.is_enough(F.size(shared_tokens), F.col("x.size"), F.col("y.size"))
    )
    # Each group has two build-side lists: early members, probed by all, and late members, probed by `meets_late` rows.
    exploded = candidates.withColumn("of_early", F.explode(F.lit([True, False])))
    is_early_list = F.col("of_early")
    join_roles = {
        "asks": is_early_list | F.col("meets_late"),
        "resides": is_early_list == F.col("early"),
    }
    return blocked_semi_join(
        exploded.withColumns(
            {"key": hash_join_key("family", is_early_list), **join_roles}
        ),
        is_duplicate,
        ["id"],
        block_rows,
    )
