"""Transformations of per-record class probabilities produced by an external scorer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulncast.functions.scores import confidence_band, top_k_classes
from vulncast.operators.rankings import SEGMENT
from vulncast.operators.relational import drop_duplicates_by_key, join_group_values
from vulncast.operators.skew import find_hot_keys, salted_left_join

CLASS_COUNT = 10


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep scores with exactly ten probabilities in [0, 1] and deduplicate them. Supports streaming input."""
    is_valid = (F.size("probabilities") == CLASS_COUNT) & F.forall(
        "probabilities", lambda p: p.between(0, 1)
    )
    # Unpack the array into scalar columns so Spark can deduplicate with a hash aggregate instead of a sort.
    prob_cols = {
        f"_share_{class_idx}": F.get("probabilities", class_idx)
        for class_idx in range(CLASS_COUNT)
    }
    deduped = drop_duplicates_by_key(
        scores.filter(is_valid).withColumns(prob_cols).drop("probabilities"), "score_id"
    )
    return deduped.withColumn("probabilities", F.array(*prob_cols)).drop(*prob_cols)


def mean_probabilities() -> Column:
    """Aggregate ``probabilities`` into their element-wise mean."""
    means = [
        F.avg(F.col("probabilities")[class_idx]) for class_idx in range(CLASS_COUNT)
    ]
    return F.array(*means).alias("probabilities")


def segment_means(scores: DataFrame, keys: Sequence[str] = SEGMENT) -> DataFrame:
    """Count valid ``scores`` and average their ``probabilities`` per segment. Supports streaming input."""
    return (
        filter_valid_scores(scores)
        .groupBy(*keys)
        .agg(F.count("*").alias("scores"), mean_probabilities())
    )


def base_distribution(
    means: DataFrame, classes: DataFrame, keys: Sequence[str] = SEGMENT
) -> DataFrame:
    """Add the mean probability ``p`` to each class of a scored segment, using 0 for classes beyond the tenth."""
    probability = F.coalesce(F.get("probabilities", "class_idx"), F.lit(0.0))
    scored = join_group_values(classes, means.filter(F.col("scores") > 0), keys)
    return scored.withColumn("p", probability).drop("probabilities")


def top_classes(
    scores: DataFrame, classes: DataFrame, k: int = 3, keys: Sequence[str] = SEGMENT
) -> DataFrame:
    """Return the top ``k`` classes per valid score, with names from the segment's current ranking where available."""
    # The salted join requires a single scalar join key.
    segment_key = (
        F.col(keys[0]) if len(keys) == 1 else F.to_json(F.struct(*keys))
    ).alias("_segment")
    names = (
        classes.filter(F.col("class_idx") < CLASS_COUNT)
        .groupBy(segment_key)
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("class_idx", "vulnerability"))
            ).alias("names")
        )
    )
    hot_keys = find_hot_keys(scores.select(segment_key), "_segment")
    joined = salted_left_join(
        filter_valid_scores(scores).select("*", segment_key),
        names,
        "_segment",
        "score_id",
        hot_keys,
    )
    top_k = joined.select(
        "*",
        F.posexplode(top_k_classes(F.col("probabilities"), k)).alias(
            "row", "class_idx"
        ),
    )
    probability = F.get("probabilities", "class_idx")
    return top_k.select(
        "score_id",
        (F.col("row") + 1).alias("place"),
        "class_idx",
        F.col("names")[F.col("class_idx")].alias("vulnerability"),
        probability.alias("probability"),
        confidence_band(probability).alias("band"),
    )
