"""Analyze the history of published top-risk lists.

Every operator handles all segments in one plan; ``keys`` names the columns that identify a segment, and is empty
for a single list. Rows are first aggregated to one per edition and risk, which combines duplicates before the
shuffle. This reduces a segment to its published lists, so steps that order its risks share one partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulncast.functions.basic import clip
from vulncast.functions.tagging import Keywords, canonical_name, strip_prefix
from vulncast.functions.text import (
    inverse_document_frequency,
    numbered_list,
    unicode_words,
)
from vulncast.operators.relational import repartition_by_keys, keep_first
from vulncast.rules.rankings import RISK_ALIASES
from vulncast.session import materialize, get_shuffle_partitions

SEGMENT = ("segment_id",)

# The mean rank change at which the trend reaches its maximum magnitude.
_FULL_TREND_PLACES = 5

# A segment's names are salted across tasks so that each handles at most about this many (name, class) pairs.
_PAIRS_PER_TASK = 50_000


def ranking_history(editions: DataFrame, aliases: Keywords = RISK_ALIASES) -> DataFrame:
    """Add a canonical ``vulnerability`` name that is comparable across years, and drop rows without a name."""
    raw_name = F.col("original_name")
    normalized_df = editions.select(
        *editions.drop("original_name").columns,
        canonical_name(raw_name, aliases).alias("vulnerability"),
        raw_name,
    )
    # The first condition short-circuits for nearly every row, avoiding a second alias lookup.
    return normalized_df.filter(
        (strip_prefix(raw_name) != "") | (F.col("vulnerability") != "")
    )


def spellings(history_df: DataFrame) -> DataFrame:
    """Return each original name with its canonical name, mention count, and first and last year."""
    return history_df.groupBy("original_name", "vulnerability").agg(
        F.count("*").alias("mentions"),
        F.min("edition_year").alias("first_year"),
        F.max("edition_year").alias("last_year"),
    )


def dedup_history(history_df: DataFrame, keys: Sequence[str] = SEGMENT) -> DataFrame:
    """Deduplicate to the best-ranked row per edition and risk, counting the merged rows in ``mentions``."""
    dedup_keys = [*keys, "edition_year", "vulnerability"]
    return keep_first(
        history_df, dedup_keys, ["list_rank", "original_name"], mentions=F.count("*")
    )


def _get_best_ranks(history_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return history_df.groupBy(*keys, "edition_year", "vulnerability").agg(
        F.min("list_rank").alias("list_rank")
    )


def _aggregate_rank_trends(best_ranks_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    listings = F.sort_array(F.collect_list(F.struct("edition_year", "list_rank")))
    first = F.element_at("listings", 1)
    last = F.element_at("listings", -1)
    return (
        best_ranks_df.groupBy(*keys, "vulnerability")
        .agg(listings.alias("listings"))
        .withColumns(
            {
                "editions": F.size("listings").cast("long"),
                "first_year": first["edition_year"],
                "last_year": last["edition_year"],
                "first_rank": first["list_rank"],
                "last_rank": last["list_rank"],
                "trend": _compute_trend(F.col("listings.list_rank")),
            }
        )
    )


def compute_rank_trends(
    history_df: DataFrame, keys: Sequence[str] = SEGMENT
) -> DataFrame:
    """Return the ``listings`` sorted by year, first and last year and rank, and ``trend`` per segment and risk.

    The trend is the recency-weighted mean rank change, scaled and clipped to [-1, 1]. A positive trend means
    the risk is moving down the ranking.
    """
    return _aggregate_rank_trends(_get_best_ranks(history_df, keys), keys)


def _compute_segment_rank_trends(
    history_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute rank trends partitioned by segment, with a zero-based ``class_idx`` for the latest edition's risks."""
    recency_window = Window.partitionBy(*keys).orderBy(
        F.desc("last_year"), "last_rank", "vulnerability"
    )
    is_current = F.col("last_year") == F.max("last_year").over(recency_window)
    # With many groups, collect_list falls back to sort-based aggregation, which is slow on unsorted input.
    sorted_df = repartition_by_keys(
        _get_best_ranks(history_df, keys), keys
    ).sortWithinPartitions(*keys, "vulnerability")
    trends_df = _aggregate_rank_trends(sorted_df, keys)
    return trends_df.withColumn(
        "class_idx", F.when(is_current, F.row_number().over(recency_window) - 1)
    )


def _compute_trend(ranks: Column) -> Column:
    n_deltas = F.size(ranks) - 1

    def weight_delta(next_rank: Column, index: Column) -> Column:
        return (next_rank.cast("double") - ranks[index]) * (
            0.5 + 0.5 * index / F.greatest(n_deltas - 1, F.lit(1))
        )

    total = F.aggregate(
        F.transform(F.slice(ranks, 2, n_deltas), weight_delta),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    return F.round(
        clip(total / F.greatest(n_deltas, F.lit(1)) / _FULL_TREND_PLACES, -1.0, 1.0), 12
    )


def latest_edition(history_df: DataFrame, keys: Sequence[str] = SEGMENT) -> DataFrame:
    """Return the risks in each segment's latest edition (the classes to forecast) with their ``trend``."""
    return (
        _compute_segment_rank_trends(history_df, keys)
        .dropna(subset="class_idx")
        .withColumnsRenamed({"last_year": "edition_year", "last_rank": "list_rank"})
        .select(
            *keys, "class_idx", "vulnerability", "edition_year", "list_rank", "trend"
        )
    )


def persistence(history_df: DataFrame, keys: Sequence[str] = SEGMENT) -> DataFrame:
    """Count the editions that list each risk; ``place`` ranks a segment's risks by descending count."""
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("editions"), "vulnerability")
    )
    return _compute_segment_rank_trends(history_df, keys).select(
        *keys,
        "vulnerability",
        "editions",
        "first_year",
        "last_year",
        rank.alias("place"),
    )


def _build_rank_grid(history_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each risk's ``list_rank`` in every edition of its segment, or null where it is not listed."""
    years = F.collect_set("edition_year").over(Window.partitionBy(*keys))
    return (
        repartition_by_keys(_get_best_ranks(history_df, keys), keys)
        .withColumn("years", F.sort_array(years))
        .groupBy(*keys, "vulnerability", "years")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("edition_year", "list_rank"))
            ).alias("ranks")
        )
        .withColumn("edition_year", F.explode("years"))
        .select(
            *keys,
            "edition_year",
            "vulnerability",
            F.col("ranks")[F.col("edition_year")].alias("list_rank"),
        )
    )


def rank_pivot(history_df: DataFrame, keys: Sequence[str] = SEGMENT) -> DataFrame:
    """Pivot to a year-by-risk matrix per segment, with the header in ``names`` and each edition's row in ``ranks``."""
    cells = F.sort_array(F.collect_list(F.struct("vulnerability", "list_rank")))
    return (
        _build_rank_grid(history_df, keys)
        .groupBy(*keys, "edition_year")
        .agg(cells["vulnerability"].alias("names"), cells["list_rank"].alias("ranks"))
    )


def entries_exits(history_df: DataFrame, keys: Sequence[str] = SEGMENT) -> DataFrame:
    """Label risks as ``entered``, ``left`` or ``stayed`` between consecutive editions."""
    window = Window.partitionBy(*keys, "vulnerability").orderBy("edition_year")
    old_rank = F.lag("list_rank").over(window)
    new_rank = F.col("list_rank")
    transitions_df = _build_rank_grid(history_df, keys).select(
        *keys,
        "edition_year",
        "vulnerability",
        F.lag("edition_year").over(window).alias("previous_year"),
        F.when(old_rank.isNull(), "entered")
        .when(new_rank.isNull(), "left")
        .otherwise("stayed")
        .alias("status"),
        old_rank.alias("old_rank"),
        new_rank.alias("new_rank"),
    )
    return transitions_df.dropna(subset="previous_year").dropna(
        how="all", subset=["old_rank", "new_rank"]
    )


def ranked_lists(history_df: DataFrame, keys: Sequence[str] = SEGMENT) -> DataFrame:
    """Format each edition as a numbered list in a single string."""
    return (
        _get_best_ranks(history_df, keys)
        .groupBy(*keys, "edition_year")
        .agg(
            F.count("*").cast("int").alias("entries"),
            numbered_list(F.col("list_rank"), F.col("vulnerability")).alias(
                "list_text"
            ),
        )
    )


def nearest_category(history_df: DataFrame, keys: Sequence[str] = SEGMENT) -> DataFrame:
    """Map each risk that a segment ever listed to the most similar class of its current list.

    Uses cosine similarity of TF-IDF weights fitted on the segment's class names. Names are joined to classes only on
    shared terms. A name that shares none gets class 0 with similarity 0, so callers can filter it out.
    The join is salted for large segments: names are spread across tasks and class terms are replicated to each.
    """
    num_partitions = get_shuffle_partitions(history_df.sparkSession)
    is_class = F.col("class_idx").isNotNull()
    num_salts = F.least(
        F.lit(num_partitions),
        F.ceil(F.col("names") * F.col("classes") / _PAIRS_PER_TASK),
    )
    weights_df = materialize(_compute_term_weights(history_df, keys))

    def repartition_by_join_key(df: DataFrame, *columns: Column | str) -> DataFrame:
        join_key = F.struct(
            *keys, F.pmod("share", num_salts).alias("share"), "term"
        ).alias("meeting")
        # An explicit partition count stops AQE from coalescing these small partitions, whose join output can be large.
        return df.select(join_key, *columns).repartition(num_partitions, "meeting")

    own_class = F.struct("class_idx", F.col("vulnerability").alias("class_name"))
    first_class = F.struct(
        F.lit(0).alias("class_idx"), F.col("first_class").alias("class_name")
    )
    salted_df = weights_df.withColumns(
        {"share": F.xxhash64("vulnerability"), "term": F.when(~is_class, F.col("term"))}
    )
    class_terms_df = weights_df.filter(is_class & F.isnotnull("weight"))
    replicated_df = class_terms_df.withColumn(
        "share", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    fallback = F.when(is_class, own_class).otherwise(first_class).alias("fallback")
    names_df = repartition_by_join_key(
        salted_df,
        *keys,
        "vulnerability",
        "weight",
        is_class.alias("is_class"),
        fallback,
    )
    postings_df = repartition_by_join_key(
        replicated_df, own_class.alias("match"), F.col("weight").alias("class_weight")
    )

    cosine = F.sum(F.col("weight") * F.col("class_weight"))
    similarities_df = (
        names_df.join(postings_df.hint("shuffle_hash"), "meeting", "left")
        .groupBy(
            *keys,
            "vulnerability",
            "is_class",
            F.coalesce("match", "fallback").alias("match"),
        )
        .agg(F.coalesce(cosine, F.col("is_class").cast("double")).alias("similarity"))
        .select(*keys, "vulnerability", "match.*", "similarity")
    )
    return keep_first(
        similarities_df,
        [*keys, "vulnerability"],
        [-F.round("similarity", 9), "class_idx"],
    )


def _compute_term_weights(history_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the L2-normalized TF-IDF ``weight`` per name and ``term``; null if no class in the segment has it."""
    segment_window = Window.partitionBy(*keys)
    term_counts_df = (
        _compute_segment_rank_trends(history_df, keys)
        .withColumns(
            {
                "names": F.count("*").over(segment_window),
                "classes": F.count("class_idx").over(segment_window),
            }
        )
        .withColumn(
            "first_class", F.min_by("vulnerability", "class_idx").over(segment_window)
        )
        .withColumn("term", F.explode_outer(unicode_words(F.col("vulnerability"))))
        .groupBy(
            *keys,
            "vulnerability",
            "class_idx",
            "first_class",
            "names",
            "classes",
            "term",
        )
        .count()
    )

    is_class = F.col("class_idx").isNotNull()
    term_window = Window.partitionBy(*keys, "term")
    name_window = Window.partitionBy(*keys, "vulnerability")
    doc_freq = F.count(F.when(is_class, F.col("term"))).over(term_window)
    weight = F.when(
        doc_freq > 0,
        F.col("count") * inverse_document_frequency(F.col("classes"), doc_freq),
    )
    l2_norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(name_window))
    return term_counts_df.withColumn("weight", weight).withColumn(
        "weight", F.col("weight") / l2_norm
    )
