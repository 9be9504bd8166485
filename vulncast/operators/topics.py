"""Co-occurrence, lift and correlation between technology topics and risk categories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vulncast.functions.basic import string_array
from vulncast.functions.tagging import Keywords, topic_flags
from vulncast.functions.time import utc_month
from vulncast.operators.dedup import select_deduplicated_values
from vulncast.operators.summaries import keyword_category
from vulncast.rules.categories import CATEGORY_KEYWORDS, OTHER

_PAIR_KEYS = ("topic", "category")


def topics_by_category(
    records: DataFrame, keywords: Keywords = CATEGORY_KEYWORDS
) -> DataFrame:
    """Compute association metrics per topic and category over deduplicated records with a publication date.

    Every observed topic is paired with every observed category, even if they never co-occur. The ``records``
    column is the co-occurrence count, and ``lift`` is its ratio to the count expected under independence.
    ``correlation`` is the Pearson correlation of their monthly shares, weighted by monthly record count;
    it is null if either share is constant.
    """
    total, topic_count, category_count, pair_count = map(
        F.col, ("total", "topic_records", "category_records", "records")
    )
    shares = {"x": topic_count / total, "y": category_count / total}
    centred = {
        name: _subtract_weighted_mean(share, total, Window.partitionBy(*_PAIR_KEYS))
        for name, share in shares.items()
    }
    x, y = map(F.col, centred)
    x_varies, y_varies = (F.min(share) < F.max(share) for share in shares.values())
    correlation = F.try_divide(
        F.sum(total * x * y), F.sqrt(F.sum(total * x * x) * F.sum(total * y * y))
    )
    return (
        _monthly_counts(records, keywords)
        .withColumns(centred)
        .groupBy(*_PAIR_KEYS)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("records", "topic_records", "category_records")
            ],
            (
                F.try_divide(F.sum(pair_count), F.sum(topic_count))
                * F.try_divide(F.sum(total), F.sum(category_count))
            ).alias("lift"),
            F.when(x_varies & y_varies, F.round(correlation, 9)).alias("correlation"),
        )
        .filter((topic_count > 0) & (category_count > 0))
    )


def _subtract_weighted_mean(
    value: Column, weight: Column, window: WindowSpec
) -> Column:
    return value - F.sum(weight * value).over(window) / F.sum(weight).over(window)


def _monthly_counts(records: DataFrame, keywords: Keywords) -> DataFrame:
    """Count records for every topic-category pair in each month with data, including zero counts.

    Records are pre-aggregated by month and category, so only the totals are exploded into pairs.
    """
    flags = topic_flags(F.col("description"))
    month = utc_month(F.col("published_date")).alias("month")
    flag_array = F.array(*flags.values()).alias("flags")
    tagged = select_deduplicated_values(
        records, month, keyword_category(keywords), flag_array
    ).dropna(subset="month")

    def sum_by_topic(name: str) -> Column:
        return F.array(*[F.sum(F.col(name)[i]) for i in range(len(flags))]).alias(
            "by_topic"
        )

    category_totals = tagged.groupBy("month", "category").agg(
        F.count("*").alias("total"), sum_by_topic("flags")
    )
    category_map = F.map_from_entries(
        F.collect_list(F.struct("category", F.struct("total", "by_topic")))
    )
    monthly_totals = category_totals.groupBy("month").agg(
        F.sum("total").alias("total"),
        sum_by_topic("by_topic"),
        category_map.alias("cells"),
    )
    month_categories = monthly_totals.withColumn(
        "category", F.explode(string_array(dict.fromkeys([*keywords, OTHER])))
    )
    category_entry = F.try_element_at("cells", "category")
    topic_idx = F.col("place")
    return month_categories.select(
        "*", F.posexplode(string_array(flags)).alias("place", "topic")
    ).select(
        *_PAIR_KEYS,
        "total",
        F.col("by_topic")[topic_idx].alias("topic_records"),
        F.coalesce(category_entry["total"], F.lit(0)).alias("category_records"),
        F.coalesce(category_entry["by_topic"][topic_idx], F.lit(0)).alias("records"),
    )
