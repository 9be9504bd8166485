"""Build published lists of exactly ten risks from forecast candidates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulncast.functions.basic import lookup, string_array
from vulncast.operators.rankings import SEGMENT
from vulncast.operators.relational import keep_first, top_per_group
from vulncast.rules.forecast import DEFAULT_LIST_RULES, LIST_SIZE, ListRules

_ENTRIES_SCHEMA = "array<struct<vulnerability: string, confidence: double, factors: array<string>, origin: string>>"


def unique_top_ten(
    df: DataFrame,
    tiebreak_col: str = "candidate_id",
    rules: ListRules = DEFAULT_LIST_RULES,
    keys: Sequence[str] = SEGMENT,
) -> DataFrame:
    """Return the top ten distinct risks by confidence per segment and target year, padding short lists.

    Both deduplication and the top-ten limit are partially applied before their shuffle, so a list can have
    any number of candidates.
    """
    group_keys = [*keys, "target_year"]
    valid_df = df.filter(
        F.isnotnull("vulnerability")
        & F.isnotnull("confidence")
        & ~F.isnan("confidence")
    ).select(
        *group_keys,
        "vulnerability",
        "confidence",
        "factors",
        F.col(tiebreak_col).alias("_tiebreak"),
    )
    order_by = [-F.col("confidence"), "_tiebreak"]
    deduped_df = keep_first(valid_df, [*group_keys, "vulnerability"], order_by)
    top_df = top_per_group(deduped_df, group_keys, order_by, LIST_SIZE, "forecast_rank")
    lists_df = top_df.groupBy(*group_keys).agg(
        _collect_candidates(F.col("confidence"), F.lit(True)).alias("entries")
    )
    return _pad_lists(lists_df, group_keys, rules, rules.filler_confidence)


def reserved_top_ten(
    lists_df: DataFrame,
    rules: ListRules = DEFAULT_LIST_RULES,
    keys: Sequence[str] = SEGMENT,
) -> DataFrame:
    """Rebuild `unique_top_ten` lists for long-range forecasts, ranking reserved threats ahead of candidates.

    Declining risks have their confidence reduced but keep their relative order.
    """
    group_keys = [*keys, "target_year"]
    name = F.col("vulnerability")
    reserved = _build_fixed_entries(
        rules.reserved.items(), rules.reserved_factors, "reserved"
    )
    candidates = _collect_candidates(
        F.col("confidence") * lookup(name, rules.declining, 1.0),
        (F.col("origin") == "candidate") & ~name.isin(list(rules.reserved)),
    )
    rebuilt_df = lists_df.groupBy(*group_keys).agg(
        F.concat(reserved, candidates).alias("entries")
    )
    return _pad_lists(rebuilt_df, group_keys, rules, rules.long_range_filler_confidence)


def carry_forward_weights(lists_df: DataFrame) -> DataFrame:
    """Add each row's carry-forward ``weight`` for a later year, discounting the top three and boosting the rest."""
    rank = F.col("forecast_rank")
    momentum = F.when(rank <= 3, 0.8).otherwise(1.2)
    return lists_df.withColumn(
        "weight", (LIST_SIZE + 1 - rank) / LIST_SIZE * F.col("confidence") * momentum
    )


def _collect_candidates(confidence: Column, condition: Column) -> Column:
    """Collect a list's rows (at most ten) that satisfy ``condition`` into an array sorted by rank."""
    entry = F.struct("vulnerability", confidence, "factors", F.lit("candidate")).alias(
        "entry"
    )
    return F.sort_array(
        F.collect_list(F.when(condition, F.struct("forecast_rank", entry)))
    )["entry"].cast(_ENTRIES_SCHEMA)


def _build_fixed_entries(
    risks: Sequence[tuple[str, float]], factors: Sequence[str], origin: str
) -> Column:
    shared = string_array(factors), F.lit(origin)
    return F.array(
        *[
            F.struct(F.lit(name), F.lit(confidence), *shared)
            for name, confidence in risks
        ]
    ).cast(_ENTRIES_SCHEMA)


def _pad_lists(
    lists_df: DataFrame, group_keys: Sequence[str], rules: ListRules, confidence: float
) -> DataFrame:
    """Append the fillers missing from each list's ``entries`` and explode the first ten entries into rows."""
    fillers = _build_fixed_entries(
        [(name, confidence) for name in rules.fillers], rules.filler_factors, "filler"
    )
    missing = F.filter(
        fillers,
        lambda filler: ~F.array_contains(
            "entries.vulnerability", filler["vulnerability"]
        ),
    )
    exploded_df = lists_df.select(
        *group_keys, F.posexplode(F.slice(F.concat("entries", missing), 1, LIST_SIZE))
    )
    return exploded_df.select(
        *group_keys, (F.col("pos") + 1).alias("forecast_rank"), "col.*"
    )
