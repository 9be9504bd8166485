"""Categorize records using a user-supplied table of prioritized keyword rules."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from vulncast.operators.relational import keep_first
from vulncast.operators.skew import collect_if_small, adaptive_left_join
from vulncast.rules.categories import OTHER
from vulncast.session import materialize

# Above this many rules, joining on character n-grams is cheaper than scanning each text once per rule.
MAX_SCANNED_RULES = 1000

_ANCHOR_LENGTH = 6
_RULES_SCHEMA = (
    "array<struct<priority: int, rule_id: bigint, category: string, keyword: string>>"
)


def categorize_with_rules(
    df: DataFrame, rules_df: DataFrame, max_broadcast: int = MAX_SCANNED_RULES
) -> DataFrame:
    """Return each record's highest-precedence matching rule and its number of matching categories.

    A rule matches if its keyword is a case-insensitive literal substring of the description. Precedence goes to the
    lowest ``priority``, then the lowest ``rule_id``. Up to ``max_broadcast`` rules are applied without a shuffle;
    larger rule sets use a join.
    """
    valid_rules_df = rules_df.filter(F.col("keyword") != "").select(
        "priority", "rule_id", "category", F.lower("keyword").alias("keyword")
    )
    texts_df = df.select("record_id", F.lower("description").alias("text"))
    rules = collect_if_small(valid_rules_df, max_broadcast)
    matched_df = (
        _match_by_join(texts_df, valid_rules_df)
        if rules is None
        else _match_by_scan(texts_df, sorted(rules))
    )
    result_df = matched_df.select(
        "record_id", "winner.category", "winner.rule_id", "matched_categories"
    )
    return result_df.fillna({"category": OTHER, "matched_categories": 0})


def _match_by_scan(texts_df: DataFrame, rules: list[Row]) -> DataFrame:
    """Match each text against every rule. ``rules`` must be sorted by precedence."""
    rule_array = F.from_json(
        F.lit(json.dumps([rule.asDict() for rule in rules])), _RULES_SCHEMA
    )
    # Bind the text to a lambda variable so that Spark does not lowercase it again for every rule.
    hits = F.transform(
        F.array("text"),
        lambda text: F.filter(rule_array, lambda rule: text.contains(rule["keyword"])),
    )
    return texts_df.withColumn("hits", hits[0]).withColumns(
        {
            "winner": F.get("hits", 0),
            "matched_categories": F.array_size(F.array_distinct("hits.category")),
        }
    )


def _match_by_join(texts_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Join each text's distinct character n-grams to keyword prefixes, then verify the candidate rules."""
    deduped_df = keep_first(rules_df, ["keyword", "category"], ["priority", "rule_id"])
    prefix_df = materialize(
        deduped_df.withColumn("anchor", F.substring("keyword", 1, _ANCHOR_LENGTH))
    )
    lengths = prefix_df.agg(F.collect_set(F.length("anchor"))).first()[0] or [1]
    ngrams = F.concat(
        *[
            F.regexp_extract_all("text", F.lit(f"(?s)(?=(.{{{length}}}))."), 1)
            for length in lengths
        ]
    )
    ngram_df = texts_df.select(
        F.col("record_id").alias("holder"),
        F.explode(F.array_distinct(ngrams)).alias("anchor"),
    )
    joined_df = adaptive_left_join(
        ngram_df, prefix_df, "anchor", spread_by="holder"
    ).filter(F.col("keyword").isNotNull())
    join_condition = (F.col("record_id") == F.col("holder")) & F.col("text").contains(
        F.col("keyword")
    )
    rule = F.when(
        F.col("keyword").isNotNull(), F.struct("priority", "rule_id", "category")
    )
    return (
        texts_df.join(joined_df, join_condition, "left")
        .groupBy("record_id")
        .agg(
            F.min(rule).alias("winner"),
            F.size(F.collect_set("category")).alias("matched_categories"),
        )
    )
