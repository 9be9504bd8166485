"""Train the per-record classifier and run batch inference with a saved model."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulncast.features.encoding import index_distinct_values
from vulncast.features.long_matrix import LongMatrix
from vulncast.features.tfidf import collect_stop_words
from vulncast.models.boosted import BoostedClassifier, BoostingSettings
from vulncast.operators.relational import union_by_name
from vulncast.operators.rolling import trend_annotation
from vulncast.operators.skew import adaptive_left_join
from vulncast.sources.tables import (
    create_literal_table,
    overwrite_table,
    ensure_min_partitions,
)

log = logging.getLogger(__name__)

REPORTED_FEATURES = 20


def labelled_matrix(
    records: DataFrame, stop_words: DataFrame, output_dir: str
) -> DataFrame:
    """Build the long-format feature matrix with ``label_idx`` and write feature and label names to ``legend``."""
    partitioned = ensure_min_partitions(records)
    matrix = LongMatrix.fit(partitioned, stop_words)
    labels = index_distinct_values(records, ["impact_type"])
    names_by_kind = {"feature": matrix.names(), "label": labels}
    legend = union_by_name(
        df.select(F.lit(kind).alias("kind"), "*") for kind, df in names_by_kind.items()
    )
    overwrite_table(legend, output_dir, "legend")

    labelled = adaptive_left_join(
        partitioned,
        labels.toDF("label_idx", "impact_type"),
        "impact_type",
        spread_by="record_id",
    )
    return matrix.encode(labelled, ["record_id", "label_idx"]).select(
        "record_id", "feature", "value", "label_idx"
    )


def train_classifier(
    records: DataFrame,
    stop_words: DataFrame,
    model_dir: str,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedClassifier:
    """Train on the labelled records, save the model, and report its log-loss and top feature importances."""
    spark = records.sparkSession
    model = BoostedClassifier(settings).fit(records, collect_stop_words(stop_words))
    model.save(spark, model_dir)

    top_features = model.importances()[:REPORTED_FEATURES]
    overwrite_table(
        create_literal_table(spark, top_features, "feature STRING, importance DOUBLE"),
        model_dir,
        "top_features",
    )
    log.info(
        "Training log-loss %.4f after %d iterations",
        model.training_log_loss,
        model.iterations,
    )
    log.info(
        "Leading features: %s",
        ", ".join(f"{name} {importance:.4f}" for name, importance in top_features),
    )
    return model


def classify_records(records: DataFrame, model_dir: str) -> DataFrame:
    """Predict each record's category and alternatives with the saved model, and join its source's recent trend."""
    model = BoostedClassifier.load(records.sparkSession, model_dir)
    return (
        model.explain(ensure_min_partitions(records))
        .join(trend_annotation(records), "record_id")
        .select(
            "record_id",
            "vuln_id",
            "primary_category",
            "probability",
            "confidence",
            "alternatives",
            "alternative_probabilities",
            "vuln_freq_30d",
            "trend",
            "severity_30d_avg",
            "source_reliability",
            "top_features",
            "top_values",
        )
    )
