"""Test that classifiers beat the majority-class baseline on holdout data and score identically after save and load."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows,
    assert_same_rows,
    records,
    collect_sorted_rows,
    utc,
)
from vulncast.features.state import NotFittedError
from vulncast.models.boosted import BoostedClassifier, BoostingSettings
from vulncast.models.boosting import Booster
from vulncast.models.forest import ForestClassifier
from vulncast.models.labels import assign_weak_labels
from vulncast.operators import rankings
from vulncast.operators.dedup import deduplicate_records
from vulncast.operators.forecast import Forecaster
from vulncast.operators.rolling import trend_annotation
from vulncast.operators.summaries import keyword_category
from vulncast.plans import classify, forecast
from vulncast.plans.collect import read_history
from vulncast.queries.settings import TRAINING_CUTOFF
from vulncast.rules.categories import CATEGORY_KEYWORDS, CLASS_NAMES
from vulncast.session import materialize
from vulncast.sources.tables import read_table
from vulncast.streaming.predictions import classify_stream
from vulncast.streaming.replay import replay


@pytest.fixture(scope="module")
def split(spark, larger_dir):
    deduped_df = materialize(
        deduplicate_records(read_table(spark, larger_dir, "vuln_records"))
    )
    return deduped_df.filter(
        F.col("collected_at") < TRAINING_CUTOFF
    ), deduped_df.filter(F.col("collected_at") >= TRAINING_CUTOFF)


@pytest.fixture(scope="module")
def forest(split):
    return ForestClassifier().fit(split[0])


@pytest.fixture(scope="module")
def boosted_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("boosted"))


@pytest.fixture(scope="module")
def boosted(spark, larger_dir, split, boosted_dir):
    stop_words_df = read_table(spark, larger_dir, "stop_words")
    return classify.train_classifier(split[0], stop_words_df, boosted_dir)


@pytest.fixture
def odd_records(spark, odd_dir):
    return read_table(spark, odd_dir, "vuln_records")


def accuracy_gain_over_majority(training_labels, labels_and_predictions):
    majority_class = Counter(training_labels).most_common(1)[0][0][0]
    net_correct = sum(
        (label == predicted) - (label == majority_class)
        for label, predicted in labels_and_predictions
    )
    return net_correct / len(labels_and_predictions)


def test_forest_learns_category_keywords(forest, split):
    train_df, holdout_df = (
        assign_weak_labels(df.withColumn("category", keyword_category()))
        for df in split
    )
    labels_and_predictions = collect_sorted_rows(
        forest.classify(holdout_df), "class_idx", "predicted_idx"
    )
    assert (
        accuracy_gain_over_majority(
            collect_sorted_rows(train_df, "class_idx"), labels_and_predictions
        )
        > 0.5
    )

    words = {
        word
        for keywords in CATEGORY_KEYWORDS.values()
        for keyword in keywords
        for word in keyword.split()
    }
    importances = forest.importances()
    assert sum(name.removeprefix("text_") in words for name, _ in importances[:20]) >= 3
    assert sum(importance for _, importance in importances) == pytest.approx(1)
    assert dict(importances)["sentiment"] == 0


def test_reloaded_forest_scores_edge_cases_identically_in_batch_and_streaming(
    spark, forest, odd_records, tmp_path
):
    forest.save(spark, str(tmp_path / "model"))
    loaded_model = ForestClassifier.load(spark, str(tmp_path / "model"))
    assert_same_rows(
        loaded_model.classify(odd_records.repartition(3)), forest.classify(odd_records)
    )

    scores = collect_sorted_rows(loaded_model.score(odd_records), "probabilities")
    assert len(scores) == 200
    assert all(
        len(probabilities) == 10 and sum(probabilities) == pytest.approx(1)
        for (probabilities,) in scores
    )

    def streaming_job(streams, output_dir):
        return classify_stream(streams["records"], loaded_model, output_dir)

    streamed_df = replay({"records": odd_records}, str(tmp_path), streaming_job)
    assert_same_rows(
        streamed_df, forest.classify(odd_records).select(*streamed_df.columns)
    )


def test_base_probability_is_averaged_per_segment(spark, forest, odd_records, odd_dir):
    history = read_history(spark, odd_dir)
    forecaster = Forecaster(utc(2025, 1, 1), [2025])
    scores = collect_sorted_rows(
        forest.score(odd_records), "segment_id", "probabilities"
    )
    result = forecast.forecast_per_segment(forest, odd_records, history, forecaster)
    actual = collect_sorted_rows(
        result, "segment_id", "vulnerability", "records", "base_p"
    )

    edition_sizes = Counter(
        segment
        for (segment,) in collect_sorted_rows(
            rankings.latest_edition(history), "segment_id"
        )
    )
    assert Counter(row[0] for row in actual) == {
        segment: min(10, edition_sizes[segment]) for segment in (1, 2, 3)
    }
    for segment, name, count, base_p in actual:
        segment_scores = [
            dict(zip(CLASS_NAMES, probabilities)).get(name, 0)
            for row_segment, probabilities in scores
            if row_segment == segment
        ]
        assert (count, base_p) == (
            len(segment_scores),
            pytest.approx(sum(segment_scores) / len(segment_scores)),
        )


def test_saved_classifier_explains_every_prediction(
    spark, boosted, boosted_dir, odd_records
):
    result = materialize(classify.classify_records(odd_records, boosted_dir))
    trend_columns = (
        "record_id",
        "vuln_freq_30d",
        "trend",
        "severity_30d_avg",
        "source_reliability",
    )
    assert_same_rows(
        result.select(*trend_columns),
        trend_annotation(odd_records).select(*trend_columns),
    )

    top_features = [name for name, _ in boosted.importances()[:10]]
    values = {
        (record_id, name): value
        for record_id, name, value in collect_sorted_rows(
            boosted.features.long_form(odd_records)
        )
    }
    expected = []
    for record_id, probabilities in collect_sorted_rows(
        boosted.score(odd_records), "record_id", "probabilities"
    ):
        top_labels, top_scores = zip(
            *sorted(zip(boosted.labels, probabilities), key=lambda pair: -pair[1])[:3]
        )
        top_values = [values.get((record_id, name), 0.0) for name in top_features]
        expected.append(
            (
                record_id,
                top_labels[0],
                top_scores[0],
                list(top_labels[1:]),
                list(top_scores[1:]),
                top_features,
                top_values,
            )
        )
    columns = (
        "primary_category",
        "probability",
        "alternatives",
        "alternative_probabilities",
    )
    assert_rows(result, expected, "record_id", *columns, "top_features", "top_values")
    assert_rows(
        spark.read.parquet(f"{boosted_dir}/top_features"), boosted.importances()[:20]
    )


def test_single_class_model_always_predicts_that_class(spark):
    df = records(
        spark,
        {"impact_type": "Only"},
        {"impact_type": "Only", "description": "some text"},
    )
    model = BoostedClassifier(
        BoostingSettings(Booster(max_iterations=2), Booster(max_iterations=2))
    ).fit(df, [])
    assert (
        collect_sorted_rows(model.score(df), "predicted", "probabilities")
        == [("Only", [1.0])] * 2
    )


def test_boosting_stops_early_on_constant_features(spark, tmp_path):
    df = records(
        spark,
        *({"impact_type": label, "description": "same text"} for label in "AB" * 10),
    )
    settings = BoostingSettings(
        Booster(patience=2, row_sampling=1.0), Booster(max_iterations=2)
    )
    BoostedClassifier(settings).fit(df, []).save(spark, str(tmp_path))
    model = BoostedClassifier.load(spark, str(tmp_path))
    assert (model.iterations, len(model.training_losses)) == (1, 3)
    assert model.training_log_loss == pytest.approx(math.log(2))
    assert collect_sorted_rows(model.score(df), "probabilities") == [([0.5, 0.5],)] * 20


@pytest.mark.parametrize("model", [ForestClassifier, BoostedClassifier])
def test_untrained_model_raises_not_fitted_error(spark, model, odd_records, tmp_path):
    with pytest.raises(NotFittedError):
        model().save(spark, str(tmp_path))
    with pytest.raises(NotFittedError):
        model().score(odd_records)
    with pytest.raises(NotFittedError):
        model.load(spark, str(tmp_path))
