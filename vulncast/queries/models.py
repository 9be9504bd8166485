"""Queries that train a classifier and apply it. Each trains its own model, so they can run independently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulncast.features.tfidf import collect_stop_words
from vulncast.models import evaluation, labels
from vulncast.models.boosted import BoostedClassifier, FeatureSelection
from vulncast.models.forest import ForestClassifier, forest_records
from vulncast.operators.dedup import select_deduplicated_values, deduplicate_records
from vulncast.operators.forecast import Forecaster
from vulncast.operators.summaries import keyword_category
from vulncast.plans import backtest, classify, forecast
from vulncast.plans.collect import read_history
from vulncast.queries import settings
from vulncast.queries import sql_fragments as sql
from vulncast.queries.records import DEDUP_RECORDS_SQL
from vulncast.rules.categories import CATEGORIES, CLASS_NAMES
from vulncast.session import materialize, new_run_folder, get_shuffle_partitions
from vulncast.sources.tables import (
    create_literal_table,
    load_published_editions,
    read_table,
    ensure_min_partitions,
)

_FORECAST_YEARS = (settings.NEAR_YEAR, settings.FAR_YEAR)
_LIST_ENTRY = ("segment_id", "target_year", "forecast_rank", "vulnerability")


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vuln_records")


def _is_held_out() -> Column:
    return F.col("collected_at") >= settings.TRAINING_CUTOFF


def train_forest(unique: DataFrame) -> ForestClassifier:
    """Train a random forest on the `forest_records` rows collected before the training cutoff."""
    return ForestClassifier().fit(unique.filter(~_is_held_out()))


def _train_boosted(
    spark: SparkSession, data_dir: str, unique: DataFrame, model_dir: str
) -> BoostedClassifier:
    stop_words = read_table(spark, data_dir, "stop_words")
    return classify.train_classifier(
        unique.filter(~_is_held_out()), stop_words, model_dir
    )


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated records whose keywords match a forecast class, with that class as a weak label."""
    labelled = labels.assign_weak_labels(
        select_deduplicated_values(
            ensure_min_partitions(_read_records(spark, data_dir)), keyword_category()
        )
    )
    return labelled.select("record_id", "category", "class_idx", "class_name")


TRAINING_SET_SQL = f"""
    SELECT record_id, category, class_idx, class_name
    FROM (SELECT record_id, {sql.CATEGORY} AS category FROM ({DEDUP_RECORDS_SQL}))
    JOIN {sql.values(zip(CATEGORIES, range(10), CLASS_NAMES))} AS classes(category, class_idx, class_name)
    USING (category)"""


def keyword_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare keyword categories with analyst labels to show where the default rules misclassify records."""
    return labels.keyword_label_agreement(
        ensure_min_partitions(_read_records(spark, data_dir))
    )


KEYWORD_LABEL_AGREEMENT_SQL = f"""
    SELECT *, CAST(records / sum(records) OVER (PARTITION BY impact_type) AS DOUBLE) AS label_share,
           CAST(records / sum(records) OVER (PARTITION BY category) AS DOUBLE) AS category_share,
           impact_type = category AS agrees
    FROM (SELECT impact_type, {sql.CATEGORY} AS category, count(*) AS records
          FROM ({DEDUP_RECORDS_SQL}) WHERE impact_type IS NOT NULL GROUP BY ALL)"""


def forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return random forest class probabilities for all weakly labelled records, including the holdout set."""
    deduplicated = materialize(forest_records(_read_records(spark, data_dir)))
    return (
        train_forest(deduplicated)
        .classify(
            labels.assign_weak_labels(
                deduplicated.withColumn("category", keyword_category())
            )
        )
        .select(
            "record_id",
            "class_idx",
            _is_held_out().alias("held_out"),
            "predicted_idx",
            "probabilities",
        )
    )


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's top 20 features by importance."""
    top_importances = train_forest(
        forest_records(_read_records(spark, data_dir))
    ).importances()[: classify.REPORTED_FEATURES]
    rows = [(rank, *feature) for rank, feature in enumerate(top_importances, start=1)]
    return create_literal_table(
        spark, rows, "place INT, feature STRING, importance DOUBLE"
    )


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score holdout records with a random forest before and after a save/load round trip."""
    records = _read_records(spark, data_dir)
    model_dir = new_run_folder(spark, "forest")
    original_model = train_forest(forest_records(records))
    original_model.save(spark, model_dir)
    # Repartition to avoid skew: the archive is written in collection order, so holdout rows are in the last few splits.
    holdout = records.filter(_is_held_out()).repartition(
        get_shuffle_partitions(spark), "record_id"
    )
    scored = ForestClassifier.load(spark, model_dir).classify(
        original_model.score(holdout, "original_probabilities")
    )
    return scored.select(
        "record_id", "predicted_idx", "probabilities", "original_probabilities"
    )


def segment_forecast_from_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each segment's top ten from its own stored records, using one shared random forest."""
    deduplicated = materialize(forest_records(_read_records(spark, data_dir)))
    forecaster = Forecaster(settings.AS_OF, _FORECAST_YEARS)
    result = forecast.forecast_per_segment(
        train_forest(deduplicated),
        deduplicated,
        read_history(spark, data_dir),
        forecaster,
    )
    return result.select(*_LIST_ENTRY, "records", "base_p", "confidence")


def backtest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a forecast as of a past date against the edition current at that date and later editions."""
    records = _read_records(spark, data_dir)
    history = read_history(spark, data_dir)
    return backtest.backtest_forecast(
        records, history, settings.BACKTEST_AS_OF, new_run_folder(spark, "backtest")
    )


def forecast_from_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each segment's next top ten from the raw feeds and the ranking history."""
    run_dir = new_run_folder(spark, "forecast")
    result = forecast.forecast_from_feeds(
        spark, data_dir, run_dir, settings.AS_OF, _FORECAST_YEARS
    )
    return result.select(
        *_LIST_ENTRY, "base_p", "confidence", "prediction_date", "factors"
    )


def overall_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one overall top ten per year from the raw feeds and the built-in public editions."""
    run_dir = new_run_folder(spark, "forecast")
    editions = load_published_editions(spark)
    result = forecast.forecast_from_feeds(
        spark, data_dir, run_dir, settings.AS_OF, _FORECAST_YEARS, editions
    )
    return result.select(
        "target_year",
        "forecast_rank",
        "vulnerability",
        "confidence",
        "prediction_date",
        "factors",
    )


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each engineered feature's importance, marking those at or above the mean as selected."""
    training = deduplicate_records(_read_records(spark, data_dir)).filter(
        ~_is_held_out()
    )
    selection = FeatureSelection.fit(
        training, collect_stop_words(read_table(spark, data_dir, "stop_words"))
    )
    selected_indices = set(selection.selected)
    rows = [
        (name, selection.importances[idx], idx in selected_indices)
        for idx, name in enumerate(selection.features.names)
    ]
    return create_literal_table(
        spark, rows, "feature STRING, importance DOUBLE, selected BOOLEAN"
    )


def train_boosted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the boosted classifier, then score all labelled, deduplicated records."""
    labelled = materialize(
        deduplicate_records(_read_records(spark, data_dir)).dropna(subset="impact_type")
    )
    model = _train_boosted(
        spark, data_dir, labelled, new_run_folder(spark, "classifier")
    )
    scored = model.score(labelled)
    return scored.select(
        "record_id",
        "impact_type",
        _is_held_out().alias("held_out"),
        "predicted",
        "probabilities",
    )


def evaluate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the boosted classifier's per-label precision, recall and log loss on the holdout set."""
    labelled = materialize(
        deduplicate_records(_read_records(spark, data_dir)).dropna(subset="impact_type")
    )
    model = _train_boosted(
        spark, data_dir, labelled, new_run_folder(spark, "classifier")
    )
    return evaluation.evaluate(
        model, labelled.filter(~_is_held_out()), labelled.filter(_is_held_out())
    )


def classify_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each record with the saved model, adding alternative labels, the source trend and top features."""
    records = _read_records(spark, data_dir)
    model_dir = new_run_folder(spark, "classifier")
    _train_boosted(spark, data_dir, deduplicate_records(records), model_dir)
    return classify.classify_records(records, model_dir)
