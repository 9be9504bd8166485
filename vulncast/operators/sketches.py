"""Approximate aggregations that shuffle only sketches, where exact results would shuffle every id or term."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulncast.functions.scores import nan_to_null
from vulncast.functions.tagging import Keywords, category
from vulncast.functions.time import utc_month
from vulncast.operators.dedup import has_id
from vulncast.operators.relational import union_by_name
from vulncast.rules.categories import CATEGORY_KEYWORDS
from vulncast.session import materialize, get_shuffle_partitions
from vulncast.sources.tables import create_literal_table

# 2 ** 14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_ACCURACY = 1000

# With this many counters, the error in a count is below 1/70,000 of all occurrences.
TRACKED_TERMS = 100_000


def approx_distinct_ids(df: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct id counts per source and month, per source and overall."""
    monthly_df = materialize(
        df.filter(has_id())
        .groupBy("source", utc_month(F.col("published_date")).alias("published_month"))
        .agg(
            F.count("*").alias("records"),
            F.hll_sketch_agg("vuln_id", _HLL_PRECISION).alias("ids"),
        )
    )
    grouping_sets = {
        "month": ("source", "published_month"),
        "source": ("source",),
        "all": (),
    }
    rollup_df = union_by_name(
        monthly_df.groupBy(*keys).agg(
            F.lit(scope).alias("scope"),
            F.coalesce(F.sum("records"), F.lit(0)).alias("records"),
            F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("distinct_ids"),
        )
        for scope, keys in grouping_sets.items()
    )
    return rollup_df.select(
        "scope", "source", "published_month", "records", "distinct_ids"
    )


def approx_severity_quantiles(
    df: DataFrame, keywords: Keywords = CATEGORY_KEYWORDS
) -> DataFrame:
    """Estimate p50, p90 and p99 severity per source and category, with a relative rank error of 0.1%."""
    quantiles = F.percentile_approx(
        "severity", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        df.filter(nan_to_null(F.col("severity")).isNotNull())
        .groupBy("source", category(F.col("description"), keywords).alias("category"))
        .agg(
            F.count("*").alias("scored"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )


def approx_frequent_terms(
    documents_df: DataFrame, k: int, tracked: int = TRACKED_TERMS
) -> DataFrame:
    """Return the ``k`` most frequent ``terms`` in the documents, with estimated counts.

    Sketches are merged in two stages, so no task receives one from every partition. A sketch reports only terms
    whose counts exceed its error bound. The rest are indistinguishable within that bound, so any remaining slots
    are filled from a hash-based sample of terms that is counted exactly. No step groups by all terms.
    """
    spark = documents_df.sparkSession
    terms_df = documents_df.select(F.explode_outer("terms").alias("term")).dropna()
    sketches_df = (
        terms_df.withColumn(
            "merger",
            F.pmod(
                F.spark_partition_id(), F.lit(math.isqrt(get_shuffle_partitions(spark)))
            ),
        )
        .groupBy("merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(term, {tracked})").alias("top"),
            F.hll_sketch_agg("term").alias("all"),
        )
    )
    top_k = F.expr(f"approx_top_k_estimate(approx_top_k_combine(top, {tracked}), {k})")
    # Spark cannot combine zero sketches. With a constant key, an empty partition has no group to combine.
    merged_rows = (
        sketches_df.groupBy(F.lit("one"))
        .agg(top_k, F.hll_sketch_estimate(F.hll_union_agg("all")))
        .collect()
    )
    estimates, distinct_count = (
        (dict(merged_rows[0][1]), merged_rows[0][2]) if merged_rows else ({}, 0)
    )
    # A sketch that never reached capacity has already reported every term.
    if len(estimates) < k and distinct_count > tracked / 2:
        sampled_df = terms_df.filter(
            F.pmod(F.xxhash64("term"), F.lit(max(1, distinct_count // (4 * k + 100))))
            == 0
        )
        for term, occurrences in (
            sampled_df.groupBy("term").count().orderBy(F.desc("count"), "term").take(k)
        ):
            if len(estimates) < k:
                estimates.setdefault(term, occurrences)
    return create_literal_table(
        spark, estimates.items(), "term STRING, occurrences BIGINT"
    )
