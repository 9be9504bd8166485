"""Detection of emerging vulnerability types from terms whose frequency has recently increased."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulncast.features.tfidf import StopWords, with_unigrams_and_bigrams
from vulncast.functions.tagging import Keywords
from vulncast.functions.time import as_utc
from vulncast.operators.dedup import select_deduplicated_values
from vulncast.operators.summaries import RECENT_PERIOD, keyword_category
from vulncast.rules.categories import CATEGORY_KEYWORDS, OTHER


def emerging_terms(
    records: DataFrame,
    stop_words: StopWords,
    as_of: datetime,
    period: timedelta = RECENT_PERIOD,
    keywords: Keywords = CATEGORY_KEYWORDS,
) -> DataFrame:
    """Return unigrams and bigrams found in a larger share of unique records in the last ``period`` than before it.

    ``uncategorized`` counts a term's recent records that match no keyword, which indicates missing rules.
    """
    published = F.col("published_date")
    end = as_utc(as_of)
    is_recent = published >= end - period
    count_exprs = [
        F.count_if(is_recent).alias("recent"),
        F.count_if(~is_recent).alias("earlier"),
    ]
    totals = (
        select_deduplicated_values(records, published)
        .filter(published <= end)
        .agg(*count_exprs)
        .first()
    )
    recent_total, earlier_total = (max(total, 1) for total in totals)

    descriptions = select_deduplicated_values(records, published, "description").filter(
        published <= end
    )
    flagged = descriptions.withColumn(
        "missed", is_recent & (keyword_category(keywords) == OTHER)
    )
    term_stats = (
        with_unigrams_and_bigrams(flagged, stop_words)
        .select(
            published,
            "missed",
            F.explode_outer(F.array_distinct("terms")).alias("term"),
        )
        .dropna(subset="term")
        .groupBy("term")
        .agg(
            *count_exprs,
            F.count_if("missed").alias("uncategorized"),
            F.min(published).alias("first_published"),
        )
    )
    # Compare shares by cross-multiplying exact counts, so rounding cannot turn a tie into an increase.
    recent, earlier = (
        F.col(name).cast("decimal(18, 0)") for name in ("recent", "earlier")
    )
    return term_stats.filter(recent * earlier_total > earlier * recent_total).select(
        "term",
        "recent",
        "earlier",
        (F.col("recent") / recent_total).alias("recent_share"),
        (F.col("earlier") / earlier_total).alias("earlier_share"),
        "uncategorized",
        "first_published",
    )
