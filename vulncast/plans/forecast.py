"""Forecast each segment's top ten from external scores, the segment's own records or the raw feeds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulncast.features.text_scores import Scorer, with_sentiment
from vulncast.functions.basic import any_of
from vulncast.functions.tagging import Keywords
from vulncast.models.forest import ForestClassifier, class_probability
from vulncast.operators import class_scores
from vulncast.operators.forecast import Forecaster
from vulncast.operators.rankings import latest_edition
from vulncast.operators.relational import join_group_values
from vulncast.operators.summaries import keyword_category
from vulncast.plans.collect import collect_history, collect_records
from vulncast.rules.categories import CATEGORY_KEYWORDS
from vulncast.rules.forecast import DEFAULT_FORECAST_RULES, ForecastRules


def forecast_from_scores(
    scores: DataFrame, history: DataFrame, forecaster: Forecaster
) -> DataFrame:
    """Forecast from per-record probabilities produced by an external scorer."""
    keys = forecaster.keys
    means = class_scores.segment_means(scores, keys)
    return forecaster.top_ten(
        class_scores.base_distribution(means, latest_edition(history, keys), keys)
    )


def compute_segment_base_probabilities(
    model: ForestClassifier, records: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute ``base_p`` per segment and class: the mean predicted probability over the segment's ``records``."""
    means = (
        model.score(records.filter(~any_of(F.col(key).isNull() for key in keys)))
        .groupBy(*keys)
        .agg(F.count("*").alias("records"), class_scores.mean_probabilities())
    )
    return _with_base_probability(
        join_group_values(
            latest_edition(history, keys), means.filter(F.col("records") > 0), keys
        )
    )


def forecast_per_segment(
    model: ForestClassifier,
    records: DataFrame,
    history: DataFrame,
    forecaster: Forecaster,
) -> DataFrame:
    """Forecast each segment from its own records using `compute_segment_base_probabilities`."""
    return forecaster.top_ten(
        compute_segment_base_probabilities(model, records, history, forecaster.keys)
    )


def forecast_overall(
    records: DataFrame,
    history: DataFrame,
    forecaster: Forecaster,
    scorer: Scorer | None = None,
    keywords: Keywords = CATEGORY_KEYWORDS,
) -> DataFrame:
    """Train on the records, then forecast every segment from the global mean probabilities.

    One model is shared by all segments and target years; segments differ by their lists and trends.
    """
    if scorer is not None:
        records = with_sentiment(records, scorer)
    model = ForestClassifier().fit(records, keyword_category(keywords))
    means = model.score(records).agg(class_scores.mean_probabilities()).first()[0]
    classes = latest_edition(history, forecaster.keys).withColumn(
        "probabilities", F.lit(means)
    )
    return forecaster.top_ten(_with_base_probability(classes))


def forecast_from_feeds(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: datetime,
    target_years: Sequence[int],
    editions: DataFrame | None = None,
    scorer: Scorer | None = None,
    noise: bool = False,
    keywords: Keywords = CATEGORY_KEYWORDS,
    rules: ForecastRules = DEFAULT_FORECAST_RULES,
) -> DataFrame:
    """Ingest the raw inputs into ``output_dir``, train a classifier and forecast the target years.

    ``editions`` overrides the ranking editions in ``input_dir``, and ``scorer`` supplies the sentiment feature.
    """
    forecaster = Forecaster(as_of, target_years, noise, rules)
    history = collect_history(spark, input_dir, output_dir, editions)
    records = collect_records(spark, input_dir, output_dir, keywords)
    return forecast_overall(records, history, forecaster, scorer, keywords)


def _with_base_probability(classes: DataFrame) -> DataFrame:
    base_probability = class_probability(F.col("probabilities"), F.col("vulnerability"))
    return classes.withColumns(
        {"base_p": base_probability, "p": base_probability}
    ).drop("probabilities")
