"""Queries over the history of published top-risk lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vulncast.operators import rankings
from vulncast.plans import collect
from vulncast.queries import sql_fragments as sql
from vulncast.rules.rankings import RISK_ALIASES
from vulncast.session import new_run_folder


def collect_ranking_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all editions with risk names normalized across years, then read the table back."""
    return collect.collect_history(spark, data_dir, new_run_folder(spark, "history"))


_SPELLINGS = " ".join(
    f"WHEN original_name ILIKE '%{variant}%' THEN '{canonical_name}'"
    for canonical_name, aliases in RISK_ALIASES.items()
    for variant in (canonical_name, *aliases)
)

COLLECT_RANKING_HISTORY_SQL = f"""
    SELECT segment_id, edition_year, list_rank,
           CASE {_SPELLINGS} ELSE trim(string_split(original_name, '-')[-1], {sql.WHITESPACE}) END AS vulnerability,
           original_name
    FROM ranking_editions WHERE vulnerability <> ''"""


def canonical_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each original risk name to its canonical name, for reviewing and extending the aliases."""
    return rankings.spellings(collect.read_history(spark, data_dir))


CANONICAL_NAMES_SQL = f"""
    SELECT original_name, vulnerability, count(*) AS mentions, min(edition_year) AS first_year,
           max(edition_year) AS last_year
    FROM ({COLLECT_RANKING_HISTORY_SQL}) GROUP BY ALL"""


def dedup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate risks within each edition, keeping the best rank."""
    return rankings.dedup_history(collect.read_history(spark, data_dir)).select(
        "segment_id",
        "edition_year",
        "vulnerability",
        "list_rank",
        "original_name",
        "mentions",
    )


DEDUP_HISTORY_SQL = f"""
    SELECT segment_id, edition_year, vulnerability, min(list_rank) AS list_rank,
           first(original_name ORDER BY list_rank, original_name) AS original_name, count(*) AS mentions
    FROM ({COLLECT_RANKING_HISTORY_SQL}) GROUP BY ALL"""


def latest_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's latest edition with a forecast class index for each risk."""
    return rankings.latest_edition(collect.read_history(spark, data_dir)).drop("trend")


LATEST_EDITION_SQL = f"""
    SELECT segment_id,
           CAST(row_number() OVER (PARTITION BY segment_id, edition_year ORDER BY list_rank, vulnerability) - 1
                AS INTEGER) AS class_idx,
           vulnerability, edition_year, list_rank
    FROM ({DEDUP_HISTORY_SQL}) QUALIFY edition_year = max(edition_year) OVER (PARTITION BY segment_id)"""


def nearest_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each risk in a segment's history to the most similar class in its latest edition."""
    return rankings.nearest_category(collect.read_history(spark, data_dir))


NEAREST_CATEGORY_SQL = rf"""
    WITH classes AS ({LATEST_EDITION_SQL}),
    risks AS (SELECT DISTINCT segment_id, vulnerability FROM ({COLLECT_RANKING_HISTORY_SQL})),
    terms AS (
        SELECT segment_id, vulnerability, term, count(*) AS n
        FROM (SELECT *, unnest(regexp_extract_all(lower(vulnerability), '[\pL\pN_]{{2,}}')) AS term FROM risks)
        GROUP BY ALL
    ), idf AS (
        SELECT segment_id, term, ln((1 + min(size)) / (1 + count(*))) + 1 AS idf
        FROM (SELECT *, count(*) OVER (PARTITION BY segment_id) AS size FROM classes)
        JOIN terms USING (segment_id, vulnerability) GROUP BY ALL
    ), weights AS (
        SELECT segment_id, vulnerability, term,
               n * idf / sqrt(sum(pow(n * idf, 2)) OVER (PARTITION BY segment_id, vulnerability)) AS weight
        FROM terms JOIN idf USING (segment_id, term)
    ), cosines AS (
        SELECT segment_id, a.vulnerability, b.vulnerability AS class_name, sum(a.weight * b.weight) AS cosine
        FROM weights a JOIN weights b USING (segment_id, term) GROUP BY ALL
    )
    SELECT segment_id, vulnerability, class_idx, class_name,
           CASE WHEN vulnerability = class_name THEN 1 ELSE coalesce(cosine, 0) END AS similarity
    FROM risks JOIN (SELECT segment_id, class_idx, vulnerability AS class_name FROM classes) USING (segment_id)
    LEFT JOIN cosines USING (segment_id, vulnerability, class_name)
    QUALIFY row_number() OVER (PARTITION BY segment_id, vulnerability
                               ORDER BY vulnerability = class_name DESC, round(similarity, 9) DESC, class_idx) = 1"""


def persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the editions in which each risk appears, per segment."""
    return rankings.persistence(collect.read_history(spark, data_dir))


PERSISTENCE_SQL = f"""
    SELECT segment_id, vulnerability, count(*) AS editions, min(edition_year) AS first_year,
           max(edition_year) AS last_year,
           CAST(row_number() OVER (PARTITION BY segment_id ORDER BY count(*) DESC, vulnerability) AS INTEGER) AS place
    FROM ({DEDUP_HISTORY_SQL}) GROUP BY segment_id, vulnerability"""


def rank_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each segment's history into a year-by-risk matrix of ranks."""
    return rankings.rank_pivot(collect.read_history(spark, data_dir))


RANK_PIVOT_SQL = f"""
    WITH best AS ({DEDUP_HISTORY_SQL})
    SELECT segment_id, edition_year, list(vulnerability ORDER BY vulnerability) AS names,
           list(list_rank ORDER BY vulnerability) AS ranks
    FROM (SELECT DISTINCT segment_id, edition_year FROM best)
    JOIN (SELECT DISTINCT segment_id, vulnerability FROM best) USING (segment_id)
    LEFT JOIN best USING (segment_id, edition_year, vulnerability)
    GROUP BY ALL"""


def ranked_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each past edition as a numbered list in a single string."""
    return rankings.ranked_lists(collect.read_history(spark, data_dir))


RANKED_LISTS_SQL = f"""
    SELECT segment_id, edition_year, CAST(count(*) AS INTEGER) AS entries,
           string_agg(list_rank || '. ' || vulnerability, chr(10) ORDER BY list_rank, vulnerability) AS list_text
    FROM ({DEDUP_HISTORY_SQL}) GROUP BY ALL"""


def trend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each risk's recency-weighted rank trend across a segment's editions."""
    trends = rankings.compute_rank_trends(collect.read_history(spark, data_dir))
    return trends.select("segment_id", "vulnerability", "editions", "trend")


TREND_WEIGHTS_SQL = f"""
    SELECT segment_id, vulnerability, count(*) AS editions,
           round(least(greatest(coalesce(avg(change * weight), 0) / 5, -1), 1), 12) + 0 AS trend
    FROM (SELECT segment_id, vulnerability, list_rank - lag(list_rank) OVER track AS change,
                 count(*) OVER (PARTITION BY segment_id, vulnerability) - 1 AS m, row_number() OVER track - 2 AS j,
                 CASE WHEN m > 1 THEN 0.5 + 0.5 * j / (m - 1) ELSE 0.5 END AS weight
          FROM ({DEDUP_HISTORY_SQL})
          WINDOW track AS (PARTITION BY segment_id, vulnerability ORDER BY edition_year))
    GROUP BY ALL"""


def entries_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify which risks entered, left or stayed between consecutive editions."""
    return rankings.entries_exits(collect.read_history(spark, data_dir))


ENTRIES_EXITS_SQL = f"""
    WITH best AS ({DEDUP_HISTORY_SQL}),
    steps AS (
        SELECT *, lag(edition_year) OVER (PARTITION BY segment_id ORDER BY edition_year) AS previous_year
        FROM (SELECT DISTINCT segment_id, edition_year FROM best) QUALIFY previous_year IS NOT NULL
    ), later AS (
        SELECT steps.*, vulnerability, list_rank AS new_rank FROM steps JOIN best USING (segment_id, edition_year)
    ), earlier AS (
        SELECT steps.*, vulnerability, list_rank AS old_rank
        FROM steps JOIN best ON best.segment_id = steps.segment_id AND best.edition_year = previous_year
    )
    SELECT segment_id, edition_year, vulnerability, previous_year,
           CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left' ELSE 'stayed' END AS status,
           old_rank, new_rank
    FROM later FULL JOIN earlier USING (segment_id, edition_year, previous_year, vulnerability)"""
