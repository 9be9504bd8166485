"""Queries for each stage of the forecast pipeline, from input class probabilities to final ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vulncast.operators import class_scores, rankings, uncertainty
from vulncast.operators.forecast import Forecaster
from vulncast.plans.collect import read_history
from vulncast.plans.forecast import forecast_from_scores
from vulncast.queries import sql_fragments as sql
from vulncast.queries.rankings import LATEST_EDITION_SQL, TREND_WEIGHTS_SQL
from vulncast.queries.settings import AS_OF, TARGET_YEARS
from vulncast.rules import forecast as rules
from vulncast.sources.tables import read_table

FORECASTER = Forecaster(AS_OF, TARGET_YEARS)

_CLASS = ("segment_id", "target_year", "class_idx", "vulnerability")
_CLASS_SQL = ", ".join(_CLASS)


def _load_base_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    means = class_scores.segment_means(read_table(spark, data_dir, "class_scores"))
    return class_scores.base_distribution(
        means, rankings.latest_edition(read_history(spark, data_dir))
    )


def _normalized_sql(weight: str, floor: float) -> str:
    clipped = f"least(greatest({weight}, {floor}), 1)"
    return f"{clipped} / sum({clipped}) OVER (PARTITION BY segment_id, target_year)"


_USABLE_SCORES = """
    SELECT DISTINCT score_id, segment_id, CAST(generate_subscripts(probabilities, 1) - 1 AS INTEGER) AS class_idx,
           unnest(probabilities) AS probability
    FROM class_scores WHERE len(probabilities) = 10 AND len([p FOR p IN probabilities IF p BETWEEN 0 AND 1]) = 10"""


def top_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most probable classes per scored record, with names and confidence bands."""
    classes = rankings.latest_edition(read_history(spark, data_dir))
    return class_scores.top_classes(
        read_table(spark, data_dir, "class_scores"), classes
    )


TOP_CLASSES_SQL = f"""
    SELECT score_id,
           CAST(row_number() OVER (PARTITION BY score_id ORDER BY probability DESC, class_idx) AS INTEGER) AS place,
           class_idx, vulnerability, probability,
           CASE WHEN probability >= 0.8 THEN 'Very High' WHEN probability >= 0.6 THEN 'High'
                WHEN probability >= 0.4 THEN 'Moderate' WHEN probability >= 0.2 THEN 'Low' ELSE 'Very Low' END AS band
    FROM ({_USABLE_SCORES}) LEFT JOIN ({LATEST_EDITION_SQL}) USING (segment_id, class_idx)
    QUALIFY place <= 3"""


def mean_class_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's base distribution by averaging its records' class probabilities."""
    return _load_base_distribution(spark, data_dir).select(
        "segment_id", "class_idx", "vulnerability", "scores", "p"
    )


MEAN_CLASS_PROBABILITY_SQL = f"""
    WITH usable AS ({_USABLE_SCORES})
    SELECT segment_id, class_idx, vulnerability, scores, coalesce(p, 0) AS p
    FROM ({LATEST_EDITION_SQL})
    JOIN (SELECT segment_id, count(DISTINCT score_id) AS scores FROM usable GROUP BY ALL) USING (segment_id)
    LEFT JOIN (SELECT segment_id, class_idx, avg(probability) AS p FROM usable GROUP BY ALL)
    USING (segment_id, class_idx)"""


def trend_adjust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the base distribution by each risk's historical trend for each target year."""
    return FORECASTER.trend_adjust(_load_base_distribution(spark, data_dir)).select(
        *_CLASS, "trend", "p"
    )


TREND_ADJUST_SQL = f"""
    SELECT {_CLASS_SQL}, trend,
           {_normalized_sql("p * (1 + trend * least((target_year - 2025) / 2, 3) / 5)", 0.001)} AS p
    FROM (SELECT *, unnest([2025, 2029, 2031]) AS target_year FROM ({MEAN_CLASS_PROBABILITY_SQL}))
    JOIN ({TREND_WEIGHTS_SQL}) USING (segment_id, vulnerability)"""


def growth_adjust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply compound technology growth to the trend-adjusted probabilities."""
    return FORECASTER.growth_adjust(trend_adjust(spark, data_dir)).select(
        *_CLASS, "multiplier", "p"
    )


GROWTH_ADJUST_SQL = f"""
    SELECT {_CLASS_SQL}, multiplier, {_normalized_sql("p * multiplier", 0.001)} AS p
    FROM (SELECT *, least((target_year - 2025) / 1.5, 4) AS b,
                 coalesce((1 + impact * pow(1 + growth, b) * n / 3) * CASE WHEN b = 4 THEN 1 + late / 2 ELSE 1 END, 1)
                     AS multiplier
          FROM ({TREND_ADJUST_SQL})
          LEFT JOIN {sql.values((risk, *rule) for risk, rule in rules.TECHNOLOGY_GROWTH.items())}
              AS growth_rules(vulnerability, impact, growth, n, late) USING (vulnerability))"""


def threat_adjust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply emerging-threat multipliers to the growth-adjusted probabilities."""
    return FORECASTER.adjust(_load_base_distribution(spark, data_dir)).select(
        *_CLASS, "multiplier", "p"
    )


THREAT_ADJUST_SQL = f"""
    SELECT {_CLASS_SQL}, threat AS multiplier, {_normalized_sql("p * threat", 0)} AS p
    FROM (SELECT *, coalesce(list_product([1 + i * (target_year - 2025) / 2 FOR i IN impacts]), 1) AS threat
          FROM ({GROWTH_ADJUST_SQL})
          LEFT JOIN {sql.values((risk, [*impacts.values()]) for risk, impacts in rules.THREAT_IMPACTS.items())}
              AS threats(vulnerability, impacts) USING (vulnerability))"""


def perturb_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perturb the adjusted probabilities with deterministic noise that grows with the forecast horizon."""
    return FORECASTER.perturb(
        FORECASTER.adjust(_load_base_distribution(spark, data_dir))
    ).select(*_CLASS, "p_before", "z", "p")


def forecast_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the adjusted probabilities to confidence scores based on trend strength, horizon and target year."""
    return FORECASTER.with_confidence(
        FORECASTER.adjust(_load_base_distribution(spark, data_dir))
    ).select(*_CLASS, "confidence")


FORECAST_CONFIDENCE_SQL = f"""
    SELECT {_CLASS_SQL},
           least(1, p * (1 + abs(trend) * least((target_year - 2025) / 2, 3))
                      * greatest(0.2, 1 - 0.15 * (target_year - 2025)) * coalesce(y, 1)) AS confidence
    FROM ({THREAT_ADJUST_SQL}) JOIN ({TREND_WEIGHTS_SQL}) USING (segment_id, vulnerability)
    LEFT JOIN {sql.values((year, *rule) for year, multipliers in rules.YEAR_MULTIPLIERS.items() for rule in multipliers.items())}
        AS expectations(target_year, vulnerability, y) USING (target_year, vulnerability)"""


def forecast_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered contributing factors for each forecast row."""
    return FORECASTER.with_factors(trend_adjust(spark, data_dir)).select(
        *_CLASS, "factors"
    )


FORECAST_FACTORS_SQL = f"""
    SELECT {_CLASS_SQL},
           CASE WHEN trend > 0.1 THEN ['Historical trend: increasing']
                WHEN trend < -0.1 THEN ['Historical trend: decreasing'] ELSE [] END
           || CASE WHEN target_year >= 2029 THEN coalesce(technology, []) || coalesce(late, []) ELSE [] END AS factors
    FROM ({TREND_ADJUST_SQL})
    LEFT JOIN {sql.values((risk, [*factors]) for risk, factors in rules.TECHNOLOGY_FACTORS.items())}
        AS first_reasons(vulnerability, technology) USING (vulnerability)
    LEFT JOIN {sql.values((risk, [*factors]) for risk, factors in rules.LONG_RANGE_FACTORS.items())}
        AS further_reasons(vulnerability, late) USING (vulnerability)"""


def forecast_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the top ten risks per segment and target year from the input class probabilities."""
    scores = read_table(spark, data_dir, "class_scores")
    return forecast_from_scores(
        scores, read_history(spark, data_dir), FORECASTER
    ).select(
        "segment_id",
        "target_year",
        "forecast_rank",
        "vulnerability",
        "confidence",
        "prediction_date",
        "factors",
    )


def _pinned_sql(ranked_sql: str) -> str:
    for risk, (min_rank, max_rank) in rules.PINNED_RANKS.items():
        ranked_sql = f"""
            SELECT * EXCLUDE (held, size) REPLACE (
                CASE WHEN target_year < 2029 OR held IS NULL OR size < {min_rank} OR held BETWEEN {min_rank} AND {max_rank}
                         THEN forecast_rank
                     WHEN forecast_rank = held THEN {min_rank} WHEN forecast_rank = {min_rank} THEN held
                     ELSE forecast_rank END AS forecast_rank)
            FROM (SELECT *, max(forecast_rank) FILTER (vulnerability = '{risk}') OVER list AS held,
                         count(*) OVER list AS size
                  FROM ({ranked_sql}) WINDOW list AS (PARTITION BY segment_id, target_year))"""
    return ranked_sql


_RANKED = f"""
    SELECT {_CLASS_SQL},
           CAST(row_number() OVER (PARTITION BY segment_id, target_year
                                   ORDER BY round(c.confidence, 9) DESC, class_idx) AS INTEGER) AS model_rank,
           model_rank AS forecast_rank, c.confidence * (1 - 0.08 * (model_rank - 1)) AS confidence
    FROM ({FORECAST_CONFIDENCE_SQL}) c"""

FORECAST_TOP_TEN_SQL = f"""
    SELECT segment_id, target_year, forecast_rank, vulnerability, confidence,
           TIMESTAMPTZ '2025-03-01 00:00:00Z' AS prediction_date, factors
    FROM ({_pinned_sql(_RANKED)}) JOIN ({FORECAST_FACTORS_SQL}) USING ({_CLASS_SQL})
    WHERE forecast_rank <= 10"""


def pin_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's confidence-based rank and final rank to show the effect of pinned rank overrides."""
    ranked = FORECASTER.rank(forecast_confidence(spark, data_dir))
    pinned = FORECASTER.pin(ranked.withColumn("model_rank", ranked["forecast_rank"]))
    return pinned.select(*_CLASS, "model_rank", "forecast_rank", "confidence")


PIN_POSITIONS_SQL = _pinned_sql(_RANKED)


def forecast_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rank uncertainty as each risk's probability of each rank under the forecast's noise model."""
    return uncertainty.rank_chances(
        _load_base_distribution(spark, data_dir), FORECASTER
    )
