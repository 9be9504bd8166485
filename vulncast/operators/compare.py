"""Comparison of a forecast ranking with the ranking history or with another forecast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulncast.functions.basic import case_when
from vulncast.operators.rankings import SEGMENT, compute_rank_trends
from vulncast.operators.relational import repartition_by_keys, union_by_name

BIG_MOVE_PLACES = 3
BIG_MOVE_WITHIN_TOP = 5
CONFIDENCE_SHIFT = 0.1
REPORTED_SHIFTS = 5


def _join_ranked_lists(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two rankings on risk name, keeping only segments present in both. Uses a single shuffle."""
    join_keys = [*keys, "vulnerability"]
    combined = union_by_name(
        [left.withColumn("_left", F.lit(True)), right.withColumn("_right", F.lit(True))]
    )
    agg_exprs = [
        F.max(name).alias(name) for name in combined.columns if name not in join_keys
    ]
    segment_window = Window.partitionBy(*keys)
    return (
        repartition_by_keys(combined, keys)
        .groupBy(*join_keys)
        .agg(*agg_exprs)
        .withColumn(
            "_comparable",
            F.max("_left").over(segment_window) & F.max("_right").over(segment_window),
        )
        .filter("_comparable")
        .drop("_left", "_right", "_comparable")
    )


def key_changes(
    forecast: DataFrame, classes: DataFrame, keys: Sequence[str] = SEGMENT
) -> DataFrame:
    """How one year's forecast differs from the current list: one row per risk and ``kind`` of change."""
    current = F.col("current_rank")
    predicted = F.col("forecast_rank")
    conditions = {
        "new_number_one": (predicted == 1) & ~F.col("class_idx").eqNullSafe(0),
        "new_entry": current.isNull(),
        "big_move": (predicted <= BIG_MOVE_WITHIN_TOP)
        & (F.abs(current.cast("long") - predicted) >= BIG_MOVE_PLACES),
        "dropped": predicted.isNull(),
    }
    joined = _join_ranked_lists(
        forecast.select(*keys, "vulnerability", "forecast_rank"),
        classes.select(
            *keys,
            "vulnerability",
            "class_idx",
            F.col("list_rank").alias("current_rank"),
        ),
        keys,
    )
    kind = F.explode(
        F.array_compact(
            F.array(
                *[F.when(condition, name) for name, condition in conditions.items()]
            )
        )
    )
    return joined.select(*keys, "vulnerability", kind.alias("kind"), current, predicted)


def with_movement(
    forecast: DataFrame, history: DataFrame, keys: Sequence[str] = SEGMENT
) -> DataFrame:
    """Add each forecast risk's historical ranks and its ``movement`` from the latest one; null if it has no history."""
    trends = compute_rank_trends(history, keys).select(
        *keys, "vulnerability", "editions", "first_rank", "last_rank"
    )
    forecast_rank = F.col("forecast_rank")
    last_rank = F.col("last_rank")
    cases = [
        (F.col("editions") == 1, "new entry"),
        (forecast_rank < last_rank, "increasing"),
        (forecast_rank > last_rank, "decreasing"),
        (forecast_rank == last_rank, "stable"),
    ]
    with_history = forecast.join(trends, [*keys, "vulnerability"], "left")
    return with_history.withColumn("movement", case_when(cases, None))


def rank_movement(
    forecast: DataFrame, history: DataFrame, keys: Sequence[str] = SEGMENT
) -> DataFrame:
    """Return the forecast risks that have a history, labelled increasing, decreasing, stable or new entry."""
    columns = ("target_year", "vulnerability", "forecast_rank", "confidence")
    movements = with_movement(forecast.select(*keys, *columns), history, keys).filter(
        F.col("editions").isNotNull()
    )
    return movements.select(
        *keys, *columns, "editions", "first_rank", "last_rank", "movement"
    )


def forecast_diff(
    old: DataFrame, new: DataFrame, keys: Sequence[str] = SEGMENT
) -> DataFrame:
    """Diff two forecasts, returning each segment's ``emerging`` and ``removed`` risks and top five ``shift`` rows."""

    def prefix_columns(forecast: DataFrame, prefix: str) -> DataFrame:
        renames = {
            "forecast_rank": f"{prefix}_rank",
            "confidence": f"{prefix}_confidence",
        }
        return forecast.select(*keys, "vulnerability", *renames).withColumnsRenamed(
            renames
        )

    old_rank = F.col("old_rank")
    new_rank = F.col("new_rank")
    rank_change = F.abs(new_rank - old_rank)
    confidence_change = F.round(
        F.abs(F.col("new_confidence") - F.col("old_confidence")), 9
    )
    is_shift = (rank_change > 0) | (confidence_change > CONFIDENCE_SHIFT)
    # Risks present in only one forecast, or with too small a change, sort after all shifts.
    shift_window = Window.partitionBy(*keys).orderBy(
        rank_change.desc(), confidence_change.desc(), old_rank
    )
    direction = (
        F.when(new_rank < old_rank, "up")
        .when(new_rank > old_rank, "down")
        .otherwise("same")
    )
    changes = _join_ranked_lists(
        prefix_columns(old, "old"), prefix_columns(new, "new"), keys
    ).select(
        *keys,
        "vulnerability",
        F.when(old_rank.isNull(), "emerging")
        .when(new_rank.isNull(), "removed")
        .otherwise("shift")
        .alias("kind"),
        F.when(is_shift, F.row_number().over(shift_window)).alias("shift_place"),
        F.when(is_shift, direction).alias("direction"),
        old_rank,
        new_rank,
        "old_confidence",
        "new_confidence",
    )
    return changes.filter(
        (F.col("kind") != "shift") | (F.col("shift_place") <= REPORTED_SHIFTS)
    )
