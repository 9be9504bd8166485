"""Package advisory statistics and enrichment with vulnerability records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulncast.functions.basic import string_array
from vulncast.functions.scores import is_high, most_probable, severity_from_label
from vulncast.functions.tagging import Keywords, category, unknown_if_null, preferred_id
from vulncast.functions.text import non_empty
from vulncast.functions.time import period_start
from vulncast.operators.dedup import has_id, select_deduplicated_values
from vulncast.operators.relational import top_per_group
from vulncast.operators.skew import salted_left_join
from vulncast.rules.categories import CATEGORY_KEYWORDS
from vulncast.rules.feeds import UNKNOWN_PACKAGE


def _severity() -> Column:
    return severity_from_label(F.col("severity_label"))


def with_severity(advisories: DataFrame) -> DataFrame:
    """Add a numeric ``severity`` column derived from the severity label."""
    return advisories.withColumn("severity", _severity())


def advisory_series(advisories: DataFrame, grain: str = "day") -> DataFrame:
    """Aggregate row count, mean ``severity`` and non-null ecosystem count by period start (``published_<grain>``)."""
    return (
        advisories.filter(F.isnotnull("published_date"))
        .groupBy(
            period_start(F.col("published_date"), grain).alias(f"published_{grain}")
        )
        .agg(
            F.count("*").alias("advisories"),
            F.avg("severity").alias("mean_severity"),
            F.count("ecosystem").alias("with_ecosystem"),
        )
    )


def latest_advisories(advisories: DataFrame, limit: int = 100) -> DataFrame:
    """Return the ``limit`` most recently updated rows, with their 1-based rank in ``place``."""
    order = [F.desc_nulls_last("updated_at"), F.col("node_id")]
    return (
        advisories.orderBy(*order)
        .limit(limit)
        .withColumn("place", F.row_number().over(Window.orderBy(*order)))
    )


def ecosystem_profile(
    advisories: DataFrame, keywords: Keywords = CATEGORY_KEYWORDS
) -> DataFrame:
    """Summarize volume, severity and the most frequent risk category for each package ecosystem."""
    categories = sorted(keywords)
    categorized = advisories.select(
        unknown_if_null(F.col("ecosystem")).alias("ecosystem"),
        unknown_if_null(F.col("package_name")).alias("package_name"),
        non_empty(F.col("advisory_id")).alias("advisory_id"),
        _severity().alias("severity"),
        category(F.col("description"), keywords).alias("category"),
    )
    profile = categorized.groupBy("ecosystem").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("advisory_id").alias("advisories"),
        F.count_distinct("package_name").alias("packages"),
        F.avg("severity").alias("mean_severity"),
        F.avg(is_high(F.col("severity")).cast("int")).alias("high_share"),
        F.array(*[F.count_if(F.col("category") == name) for name in categories]).alias(
            "_counts"
        ),
    )
    top_category = F.when(
        F.array_max("_counts") > 0,
        F.get(string_array(categories), most_probable(F.col("_counts"))),
    )
    return profile.withColumn("top_category", top_category).drop("_counts")


def most_affected_packages(advisories: DataFrame, limit: int = 10) -> DataFrame:
    """Return the ``limit`` packages with the most distinct advisories in each ecosystem."""
    package_stats = (
        advisories.filter(
            has_id("advisory_id") & (F.col("package_name") != UNKNOWN_PACKAGE)
        )
        .groupBy(
            unknown_if_null(F.col("ecosystem")).alias("ecosystem"),
            "package_name",
            "advisory_id",
        )
        .agg(
            F.max(_severity()).alias("severity"),
            F.max("published_date").alias("published_date"),
        )
        .groupBy("ecosystem", "package_name")
        .agg(
            F.count("*").alias("advisories"),
            F.count_if(is_high(F.col("severity"))).alias("high_advisories"),
            F.max("published_date").alias("last_published"),
        )
    )
    top_packages = top_per_group(
        package_stats, ["ecosystem"], [F.desc("advisories"), "package_name"], limit
    )
    return top_packages.select(
        "ecosystem",
        "place",
        "package_name",
        "advisories",
        "high_advisories",
        "last_published",
    )


def enrich_advisories(advisories: DataFrame, records: DataFrame) -> DataFrame:
    """Left join each advisory row to the highest-priority record for the same vulnerability."""
    keyed = advisories.select(
        "node_id",
        "ecosystem",
        "package_name",
        preferred_id(F.col("identifiers"), F.col("advisory_id")).alias("vuln_id"),
        _severity().alias("advisory_severity"),
    )
    best_records = select_deduplicated_values(records.filter(has_id()), "severity")
    return salted_left_join(keyed, best_records, "vuln_id", spread_by="node_id").select(
        *keyed.columns,
        "record_id",
        F.col("source").alias("record_source"),
        F.col("severity").alias("record_severity"),
    )
