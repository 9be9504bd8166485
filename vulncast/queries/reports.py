"""Queries that build and compare forecast lists and publish the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulncast.operators import compare, lists, rankings
from vulncast.operators.advisories import with_severity
from vulncast.operators.dedup import select_deduplicated_values
from vulncast.plans import report
from vulncast.plans.collect import read_history
from vulncast.queries import sql_fragments as sql
from vulncast.queries.rankings import DEDUP_HISTORY_SQL, LATEST_EDITION_SQL
from vulncast.queries.records import DEDUP_RECORDS_SQL
from vulncast.queries.settings import AS_OF, FAR_YEAR, NEAR_YEAR
from vulncast.rules.forecast import DEFAULT_LIST_RULES, RESERVED_RISKS
from vulncast.session import materialize, new_run_folder
from vulncast.sources.tables import read_table


def unique_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lists of exactly ten distinct risks from the forecast candidates."""
    return lists.unique_top_ten(read_table(spark, data_dir, "forecast_candidates"))


def _fixed_rows_sql(
    tier: int, confidence_by_risk: dict[str, float], factors: list[str], origin: str
) -> str:
    return f"""
        SELECT segment_id, target_year, {tier}, unnest(range({len(confidence_by_risk)})), unnest({list(confidence_by_risk)}),
               unnest(CAST({list(confidence_by_risk.values())} AS DOUBLE[])), {factors}, '{origin}'
        FROM (SELECT DISTINCT segment_id, target_year FROM proposals)"""


def _top_ten_sql(tiers_sql: str, filler_confidence: float) -> str:
    fillers = dict.fromkeys(DEFAULT_LIST_RULES.fillers, filler_confidence)
    return f"""
        SELECT segment_id, target_year,
               CAST(row_number() OVER (PARTITION BY segment_id, target_year ORDER BY tier, seat) AS INTEGER)
                   AS forecast_rank,
               vulnerability, confidence, factors, origin
        FROM (SELECT *
              FROM ({tiers_sql} UNION ALL {_fixed_rows_sql(2, fillers, ["Historical persistence"], "filler")})
                  AS tiers(segment_id, target_year, tier, seat, vulnerability, confidence, factors, origin)
              QUALIFY row_number() OVER (PARTITION BY segment_id, target_year, vulnerability ORDER BY tier, seat) = 1)
        QUALIFY forecast_rank <= 10"""


_SUBMITTED = """
    SELECT segment_id, target_year, 1, row_number() OVER (ORDER BY confidence DESC, candidate_id),
           vulnerability, confidence, factors, 'candidate'
    FROM proposals"""

UNIQUE_TOP_TEN_SQL = f"""
    WITH proposals AS (SELECT * FROM forecast_candidates WHERE vulnerability IS NOT NULL AND NOT isnan(confidence))
    {_top_ten_sql(_SUBMITTED, 0.4)}"""


def reserved_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build long-term forecast lists with the top five ranks reserved for emerging threats."""
    return lists.reserved_top_ten(
        unique_top_ten(spark, data_dir).filter(F.col("target_year") >= FAR_YEAR)
    )


_RESERVED_THEN_SUBMITTED = f"""
    {_fixed_rows_sql(0, RESERVED_RISKS, ["Emerging technology threat", "Increasing attack surface"], "reserved")}
    UNION ALL
    SELECT segment_id, target_year, 1, forecast_rank, vulnerability,
           confidence * CASE vulnerability WHEN 'Injection' THEN 0.5 WHEN 'Cross-Site Scripting' THEN 0.4
                                           WHEN 'XML External Entities' THEN 0.3 ELSE 1 END,
           factors, origin
    FROM proposals WHERE origin = 'candidate'"""

RESERVED_TOP_TEN_SQL = f"""
    WITH proposals AS (SELECT * FROM ({UNIQUE_TOP_TEN_SQL}) WHERE target_year >= 2029)
    {_top_ten_sql(_RESERVED_THEN_SUBMITTED, 0.2)}"""

_NEAR_LIST = f"SELECT * FROM ({UNIQUE_TOP_TEN_SQL}) WHERE target_year = 2025"
_FAR_LIST = f"SELECT * FROM ({RESERVED_TOP_TEN_SQL}) WHERE target_year = 2029"


def _get_near_year_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_top_ten(spark, data_dir).filter(F.col("target_year") == NEAR_YEAR)


def carry_forward_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listed risk's carry-forward weight for a later forecast year."""
    weighted = lists.carry_forward_weights(unique_top_ten(spark, data_dir))
    return weighted.select(
        "segment_id", "target_year", "forecast_rank", "vulnerability", "weight"
    )


CARRY_FORWARD_WEIGHTS_SQL = f"""
    SELECT segment_id, target_year, forecast_rank, vulnerability,
           (11 - forecast_rank) / 10 * confidence * CASE WHEN forecast_rank <= 3 THEN 0.8 ELSE 1.2 END AS weight
    FROM ({UNIQUE_TOP_TEN_SQL})"""


def key_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key changes between each segment's latest edition and its near-term forecast."""
    return compare.key_changes(
        _get_near_year_list(spark, data_dir),
        rankings.latest_edition(read_history(spark, data_dir)),
    )


KEY_CHANGES_SQL = f"""
    WITH near AS ({_NEAR_LIST}), classes AS ({LATEST_EDITION_SQL})
    SELECT * FROM (
        SELECT segment_id, vulnerability,
               unnest([CASE WHEN forecast_rank = 1 AND class_idx IS DISTINCT FROM 0 THEN 'new_number_one' END,
                       CASE WHEN list_rank IS NULL THEN 'new_entry' END,
                       CASE WHEN forecast_rank <= 5 AND abs(forecast_rank - list_rank) >= 3 THEN 'big_move' END,
                       CASE WHEN forecast_rank IS NULL THEN 'dropped' END]) AS kind,
               list_rank AS current_rank, forecast_rank
        FROM near FULL JOIN classes USING (segment_id, vulnerability))
    WHERE kind IS NOT NULL AND segment_id IN (SELECT segment_id FROM near INTERSECT SELECT segment_id FROM classes)"""


def rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each listed risk as increasing, decreasing, stable or new relative to its ranking history."""
    return compare.rank_movement(
        unique_top_ten(spark, data_dir), read_history(spark, data_dir)
    )


RANK_MOVEMENT_SQL = f"""
    SELECT segment_id, target_year, vulnerability, forecast_rank, confidence, editions, first_rank, last_rank,
           CASE WHEN editions = 1 THEN 'new entry' WHEN forecast_rank < last_rank THEN 'increasing'
                WHEN forecast_rank > last_rank THEN 'decreasing' ELSE 'stable' END AS movement
    FROM ({UNIQUE_TOP_TEN_SQL})
    JOIN (SELECT segment_id, vulnerability, count(*) AS editions, arg_min(list_rank, edition_year) AS first_rank,
                 arg_max(list_rank, edition_year) AS last_rank
          FROM ({DEDUP_HISTORY_SQL}) GROUP BY ALL) USING (segment_id, vulnerability)"""


def forecast_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest shifts and the added or removed risks between the near- and long-term forecasts."""
    far_year_list = reserved_top_ten(spark, data_dir).filter(
        F.col("target_year") == FAR_YEAR
    )
    return compare.forecast_diff(_get_near_year_list(spark, data_dir), far_year_list)


FORECAST_DIFF_SQL = f"""
    WITH near AS ({_NEAR_LIST}), far AS ({_FAR_LIST}),
    compared AS (
        SELECT segment_id, vulnerability, near.forecast_rank AS old_rank, far.forecast_rank AS new_rank,
               near.confidence AS old_confidence, far.confidence AS new_confidence,
               round(abs(far.confidence - near.confidence), 9) AS gap
        FROM near FULL JOIN far USING (segment_id, vulnerability)
        WHERE segment_id IN (SELECT segment_id FROM near INTERSECT SELECT segment_id FROM far)
    )
    SELECT segment_id, vulnerability, 'shift' AS kind,
           CAST(row_number() OVER (PARTITION BY segment_id ORDER BY abs(new_rank - old_rank) DESC, gap DESC, old_rank)
                AS INTEGER) AS shift_place,
           CASE WHEN new_rank < old_rank THEN 'up' WHEN new_rank > old_rank THEN 'down' ELSE 'same' END AS direction,
           old_rank, new_rank, old_confidence, new_confidence
    FROM compared WHERE old_rank <> new_rank OR gap > 0.1 QUALIFY shift_place <= 5
    UNION ALL
    SELECT segment_id, vulnerability, CASE WHEN old_rank IS NULL THEN 'emerging' ELSE 'removed' END, NULL, NULL,
           old_rank, new_rank, old_confidence, new_confidence
    FROM compared WHERE gap IS NULL"""


def _publish(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    candidates = read_table(spark, data_dir, "forecast_candidates")
    history = read_history(spark, data_dir)
    advisories = with_severity(read_table(spark, data_dir, "package_advisories"))
    records = read_table(spark, data_dir, "vuln_records")
    deduplicated = materialize(
        select_deduplicated_values(records, "segment_id", "published_date", "severity")
    )
    return report.publish_report(
        candidates, history, deduplicated, advisories, folder, NEAR_YEAR, FAR_YEAR
    )


def publish_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report tables from forecast candidates and stored records, and return the per-segment summary."""
    return _publish(spark, data_dir, new_run_folder(spark, "report"))


_LIST_TEXT = (
    "string_agg(forecast_rank || '. ' || vulnerability, chr(10) ORDER BY forecast_rank)"
)

PUBLISH_REPORT_SQL = f"""
    SELECT segment_id, list_2025, list_2029, coalesce(new_entries, 0) AS new_entries, coalesce(shifts, 0) AS shifts,
           coalesce(records, 0) AS records, mean_severity, coalesce(high_count, 0) AS high_count,
           (SELECT count(*) FROM package_advisories) AS advisories
    FROM (SELECT segment_id, {_LIST_TEXT} AS list_2025 FROM ({_NEAR_LIST}) GROUP BY ALL)
    JOIN (SELECT segment_id, {_LIST_TEXT} AS list_2029 FROM ({_FAR_LIST}) GROUP BY ALL) USING (segment_id)
    LEFT JOIN (SELECT segment_id, count(*) AS new_entries FROM ({KEY_CHANGES_SQL}) WHERE kind = 'new_entry'
               GROUP BY ALL) USING (segment_id)
    LEFT JOIN (SELECT segment_id, count(*) AS shifts FROM ({FORECAST_DIFF_SQL}) WHERE kind = 'shift'
               GROUP BY ALL) USING (segment_id)
    LEFT JOIN (SELECT segment_id, count(*) AS records, avg({sql.KNOWN_SEVERITY}) AS mean_severity,
                      {sql.HIGH_COUNT} AS high_count
               FROM ({DEDUP_RECORDS_SQL}) GROUP BY ALL) USING (segment_id)"""


def report_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report and render one Markdown document per segment."""
    report_dir = new_run_folder(spark, "report")
    _publish(spark, data_dir, report_dir)
    return report.write_documents(spark, report_dir, NEAR_YEAR, FAR_YEAR)


def report_from_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline: ingest feeds, train, forecast both target years and publish the final lists."""
    return report.report_from_feeds(
        spark, data_dir, new_run_folder(spark, "report"), AS_OF, NEAR_YEAR, FAR_YEAR
    )
