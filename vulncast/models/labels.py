"""Training labels: keyword-derived weak labels and analyst labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulncast.features.encoding import label_index
from vulncast.functions.basic import string_array
from vulncast.functions.tagging import Keywords
from vulncast.operators.dedup import select_deduplicated_values
from vulncast.operators.relational import filter_without_pushdown
from vulncast.operators.summaries import keyword_category
from vulncast.rules.categories import CATEGORIES, CATEGORY_KEYWORDS, CLASS_NAMES


def assign_weak_labels(categorized_df: DataFrame) -> DataFrame:
    """Keep rows whose ``category`` is one of the ten forecast categories, and add ``class_idx`` and ``class_name``.

    Accuracy on keyword-derived labels measures how well a model reproduces the rules, not how
    well it would agree with an analyst.
    """
    return (
        filter_without_pushdown(categorized_df, F.col("category").isin(*CATEGORIES))
        .withColumn("class_idx", label_index(CATEGORIES, "category"))
        .withColumn("class_name", F.get(string_array(CLASS_NAMES), "class_idx"))
    )


def keyword_label_agreement(
    records: DataFrame, keywords: Keywords = CATEGORY_KEYWORDS
) -> DataFrame:
    """Return the confusion matrix of analyst labels against keyword categories over the deduplicated records."""
    pair_counts_df = (
        select_deduplicated_values(records, "impact_type", keyword_category(keywords))
        .dropna(subset="impact_type")
        .groupBy("impact_type", "category")
        .agg(F.count("*").alias("records"))
    )
    return pair_counts_df.withColumns(
        {
            "label_share": F.col("records")
            / F.sum("records").over(Window.partitionBy("impact_type")),
            "category_share": F.col("records")
            / F.sum("records").over(Window.partitionBy("category")),
            "agrees": F.col("impact_type") == F.col("category"),
        }
    )
