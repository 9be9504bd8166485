"""Counts, shares and severity statistics of vulnerability records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulncast.functions.scores import is_high, nan_to_null, severity_band
from vulncast.functions.tagging import Keywords, category
from vulncast.functions.text import non_empty
from vulncast.functions.time import as_utc, period_start, utc_midnight, utc_month
from vulncast.operators.dedup import (
    has_id,
    source_priority_order,
    select_deduplicated_values,
)
from vulncast.operators.relational import union_by_name
from vulncast.operators.skew import number_rows
from vulncast.rules.categories import CATEGORY_KEYWORDS, OTHER
from vulncast.session import materialize

MISSING_MEMBER = "(missing)"
RECENT_PERIOD = timedelta(days=30)


def keyword_category(keywords: Keywords = CATEGORY_KEYWORDS) -> Column:
    """Derive the ``category`` column by matching keywords against the description."""
    return category(F.col("description"), keywords).alias("category")


def severity_statistics() -> list[Column]:
    """Return the ``records``, ``mean_severity`` and ``high_count`` aggregates, treating null and NaN as missing."""
    severity = F.col("severity")
    return [
        F.count("*").alias("records"),
        F.avg(nan_to_null(severity)).alias("mean_severity"),
        F.count_if(is_high(severity)).alias("high_count"),
    ]


def recent(
    records: DataFrame, as_of: datetime, period: timedelta = RECENT_PERIOD
) -> DataFrame:
    """Filter to records published between ``as_of - period`` and ``as_of``, inclusive."""
    end = as_utc(as_of)
    return records.filter(F.col("published_date").between(end - period, end))


def top_categories(
    records: DataFrame, keywords: Keywords = CATEGORY_KEYWORDS
) -> DataFrame:
    """Rank risk categories by deduplicated record count, descending, with severity statistics."""
    per_category = (
        select_deduplicated_values(records, keyword_category(keywords), "severity")
        .filter(F.col("category") != OTHER)
        .groupBy("category")
        .agg(*severity_statistics())
    )
    rank = F.row_number().over(Window.orderBy(F.desc("records"), "category"))
    return per_category.select(
        "category", rank.alias("place"), "records", "mean_severity", "high_count"
    )


def severity_summary(records: DataFrame) -> DataFrame:
    """Summarize severity per segment and overall. The ``high_percent`` denominator includes unscored rows."""
    severity = nan_to_null(F.col("severity"))
    aggregates = {
        "records": F.count("*"),
        "scored": F.count(severity),
        "total": F.sum(severity),
        "high_count": F.count_if(is_high(severity)),
    }
    per_segment = records.groupBy("segment_id").agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    overall = per_segment.agg(*[_sum_or_zero(name) for name in aggregates])
    return union_by_name(
        [_with_scope(per_segment, "segment"), _with_scope(overall, "all")]
    ).select(
        "scope",
        "segment_id",
        "records",
        F.try_divide("total", "scored").alias("mean_severity"),
        "high_count",
        F.try_divide(100.0 * F.col("high_count"), "records").alias("high_percent"),
    )


def severity_series(records: DataFrame, grain: str = "day") -> DataFrame:
    """Compute row count, scored count and mean severity per period. ``published_<grain>`` is the period start."""
    severity = nan_to_null(F.col("severity"))
    return (
        records.filter(F.isnotnull("published_date"))
        .groupBy(
            period_start(F.col("published_date"), grain).alias(f"published_{grain}")
        )
        .agg(
            F.count("*").alias("records"),
            F.count(severity).alias("scored"),
            F.avg(severity).alias("mean_severity"),
        )
    )


def timeline(
    records: DataFrame, advisories: DataFrame, grains: Sequence[str]
) -> DataFrame:
    """Compute counts and mean ``severity`` of both tables per publication period, at all grains in one shuffle."""
    published = F.col("published_date")
    severity = nan_to_null(F.col("severity"))

    def build_period_struct(grain: str) -> Column:
        start = (
            published
            if grain == "instant"
            else utc_midnight(period_start(published, grain))
        )
        return F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))

    combined = union_by_name(
        [
            records.select(F.lit("records").alias("feed"), published, "severity"),
            advisories.select(
                F.lit("advisories").alias("feed"), published, "severity", "ecosystem"
            ),
        ]
    )
    return (
        combined.filter(published.isNotNull())
        .select(
            "*", F.inline(F.array(*map(build_period_struct, dict.fromkeys(grains))))
        )
        .groupBy("feed", "grain", "period_start")
        .agg(
            F.count("*").alias("row_count"),
            F.count(severity).alias("scored"),
            F.avg(severity).alias("mean_severity"),
            F.when(F.col("feed") == "advisories", F.count("ecosystem")).alias(
                "with_ecosystem"
            ),
        )
    )


def category_trends(
    records: DataFrame, keywords: Keywords = CATEGORY_KEYWORDS
) -> DataFrame:
    """Compute each category's monthly count and share of deduplicated records, with the previous month's values."""
    month = utc_month(F.col("published_date")).alias("published_month")
    monthly = (
        select_deduplicated_values(
            records, month, keyword_category(keywords), "severity"
        )
        .dropna(subset="published_month")
        .groupBy("published_month", "category")
        .agg(*severity_statistics())
        .withColumn(
            "share",
            F.col("records")
            / F.sum("records").over(Window.partitionBy("published_month")),
        )
    )
    category_window = Window.partitionBy("category").orderBy("published_month")
    has_previous_month = F.lag("published_month").over(category_window) == F.add_months(
        "published_month", -1
    )
    previous_cols = [
        F.when(has_previous_month, F.lag(name).over(category_window))
        .otherwise(0)
        .alias(f"previous_{name}")
        for name in ("records", "share")
    ]
    return monthly.select(
        "published_month", "category", "records", "share", "high_count", *previous_cols
    )


def feed_counts(records: DataFrame, advisories: DataFrame) -> DataFrame:
    """Count rows, distinct IDs and deduplicated rows per source and overall, and append advisory counts."""
    reports = records.groupBy("source", "vuln_id").agg(
        F.count("*").alias("copies"), F.min("record_id").alias("record_id")
    )
    # Each ID now has one row per source, so window partitions stay small.
    is_preferred = (
        F.row_number().over(
            Window.partitionBy("vuln_id").orderBy(*source_priority_order())
        )
        == 1
    )
    per_source = (
        reports.withColumn("wins", is_preferred & has_id())
        .groupBy("source")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count_if(has_id()).alias("distinct_ids"),
            F.sum(
                F.when(has_id(), F.col("wins").cast("long")).otherwise(F.col("copies"))
            ).alias("kept"),
            F.count_if("wins").alias("ids_won"),
        )
    )
    per_source = materialize(per_source)
    overall = per_source.agg(
        _sum_or_zero("row_count"),
        _sum_or_zero("ids_won").alias("distinct_ids"),
        _sum_or_zero("kept"),
    )
    advisory_counts = advisories.agg(
        F.count("*").alias("row_count"),
        F.count_distinct(non_empty(F.col("advisory_id"))).alias("distinct_ids"),
    )
    scoped_counts = [
        _with_scope(per_source, "source"),
        _with_scope(overall, "records"),
        _with_scope(advisory_counts, "advisories"),
    ]
    return union_by_name(scoped_counts).drop("ids_won")


def feed_overlap(records: DataFrame) -> DataFrame:
    """Compute shared and exclusive ID counts and the mean absolute severity difference for each source pair."""
    report = F.struct("source", "severity")
    per_id = (
        records.filter(has_id())
        .groupBy("source", "vuln_id")
        .agg(F.min_by(nan_to_null(F.col("severity")), "record_id").alias("severity"))
        .groupBy("vuln_id")
        .agg(F.sort_array(F.collect_list(report)).alias("reports"))
    )
    # Each ID has one report per source. Including self-pairs gives each source's ID count in the same pass.
    pairs = per_id.select(
        "reports", F.posexplode("reports").alias("position", "a")
    ).select(
        "a",
        F.explode(F.slice("reports", F.col("position") + 1, F.size("reports"))).alias(
            "b"
        ),
    )
    pair_stats = pairs.groupBy(
        F.col("a.source").alias("source_a"), F.col("b.source").alias("source_b")
    ).agg(
        F.count("*").alias("shared_ids"),
        F.avg(F.abs(F.col("a.severity") - F.col("b.severity"))).alias(
            "mean_severity_gap"
        ),
    )
    source_id_count = F.max(
        F.when(F.col("source_a") == F.col("source_b"), F.col("shared_ids"))
    )
    exclusive_counts = [
        (
            source_id_count.over(Window.partitionBy(f"source_{side}"))
            - F.col("shared_ids")
        ).alias(f"only_{side}")
        for side in "ab"
    ]
    overlap = pair_stats.select(
        "source_a", "source_b", "shared_ids", *exclusive_counts, "mean_severity_gap"
    )
    return overlap.filter(F.col("source_a") != F.col("source_b"))


def feed_breakdowns(
    records: DataFrame, advisories: DataFrame, keywords: Keywords = CATEGORY_KEYWORDS
) -> DataFrame:
    """Compute ranked counts and shares by category, severity band, attack vector, ecosystem and package."""
    record_dimensions = {
        "category": keyword_category(keywords),
        "severity": severity_band(F.col("severity")),
        "attack_vector": F.lower("attack_vector"),
    }
    advisory_dimensions = {
        "ecosystem": F.col("ecosystem"),
        "package": F.col("package_name"),
    }
    counts = union_by_name(
        [
            _compute_dimension_shares(records, record_dimensions),
            _compute_dimension_shares(advisories, advisory_dimensions),
        ]
    )
    # Package cardinality is unbounded, so avoid ranking a whole dimension in a single task.
    ranked = number_rows(
        counts, ["dimension"], [F.desc("row_count"), "member"], "place"
    )
    return ranked.select(
        "dimension", "member", "row_count", "share", F.col("place").cast("int")
    )


def _compute_dimension_shares(
    df: DataFrame, dimensions: Mapping[str, Column]
) -> DataFrame:
    members = df.select(*[expr.alias(name) for name, expr in dimensions.items()])
    return (
        members.unpivot([], list(dimensions), "dimension", "member")
        .groupBy(
            "dimension",
            F.coalesce(non_empty(F.col("member")), F.lit(MISSING_MEMBER)).alias(
                "member"
            ),
        )
        .agg(F.count("*").alias("row_count"))
        .withColumn("share", F.col("row_count") / df.agg(F.count("*")).scalar())
    )


def _with_scope(df: DataFrame, scope: str) -> DataFrame:
    return df.select(F.lit(scope).alias("scope"), "*")


def _sum_or_zero(name: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0)).alias(name)
