import math

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tests.support import (
    assert_rows,
    assert_same_rows,
    records,
    collect_sorted_rows,
    run_sql,
    table,
    utc,
)
from vulncast.features import encoding, text_scores
from vulncast.features.long_matrix import LongMatrix
from vulncast.features.matrices import ForecastFeatures, RecordFeatures
from vulncast.features.tfidf import Vocabulary, with_words
from vulncast.plans.classify import labelled_matrix
from vulncast.queries import features
from vulncast.queries.settings import SENTIMENT_MODEL_SETTING
from vulncast.rules.categories import TOPIC_PATTERNS
from vulncast.sources.tables import read_table


def records_with_descriptions(spark, *descriptions):
    return records(spark, *({"description": text} for text in descriptions))


def test_tfidf_matches_manual_calculation(spark):
    documents_df = with_words(
        records_with_descriptions(spark, "bb aa BB", "bb cc", "dd")
    )
    vocabulary = Vocabulary.fit(documents_df, size=2)
    aa = math.log(4 / 2) + 1
    bb = 2 * (math.log(4 / 3) + 1)
    assert vocabulary.terms == ["aa", "bb"]
    expected = [
        (1, "aa", aa / math.hypot(aa, bb)),
        (1, "bb", bb / math.hypot(aa, bb)),
        (2, "bb", 1.0),
    ]
    assert_rows(vocabulary.term_weights(documents_df), expected)


def test_scaling_uses_population_stddev_with_empty_vocabulary(spark):
    df = records(
        spark,
        *(
            {"description": "?", "severity": value, "impact_score": 0.1}
            for value in (1.0, 2.0, 3.0)
        ),
    )
    vectors_df = (
        ForecastFeatures.fit(df).transform(df).select(vector_to_array("features"))
    )
    assert_rows(
        vectors_df,
        [([z, 0.0, 0.0, 0.0],) for z in (-math.sqrt(1.5), 0.0, math.sqrt(1.5))],
    )


def test_feature_vectors_match_long_format(spark, odd_dir):
    records_df = read_table(spark, odd_dir, "vuln_records")
    featurizer = ForecastFeatures.fit(records_df)
    vectors = collect_sorted_rows(
        featurizer.transform(records_df).select(
            "record_id", vector_to_array("features")
        )
    )
    entries = [
        (record_id, *entry)
        for record_id, vector in vectors
        for entry in zip(featurizer.names, vector, strict=True)
    ]
    expected = [entry for entry in entries if entry[2] != 0]
    assert_rows(featurizer.long_form(records_df).filter("value != 0"), expected)


def test_feature_and_label_names_keep_matrix_order_after_save_and_load(spark, tmp_path):
    df = records(
        spark,
        {
            "description": "the heap bug",
            "source": "osv",
            "attack_vector": "",
            "impact_type": "b",
        },
        {
            "published_date": utc(2024, 5, 1),
            "attack_complexity": "low",
            "impact_type": "C",
        },
    )
    featurizer = RecordFeatures.fit(df, ["the"])
    assert featurizer.names == [
        *(
            "text_bug",
            "text_heap",
            "text_heap bug",
            "year",
            "month",
            "day_of_week",
            "severity",
        ),
        *(
            "source_nvd",
            "source_osv",
            "attack_vector_",
            "attack_complexity_low",
            *TOPIC_PATTERNS,
        ),
    ]
    assert encoding.fit_labels(df) == ["C", "b"]
    featurizer.save(spark, str(tmp_path))
    assert RecordFeatures.load(spark, str(tmp_path)) == featurizer

    labelled_matrix(df, table(spark, "stop_words", [{"word": "the"}]), str(tmp_path))
    assert [
        name
        for _, _, name in collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "legend"))
        )
    ] == [*featurizer.names, "C", "b"]


def test_long_matrix_supports_cardinality_above_model_limit(spark, tmp_path):
    count = 100_500
    padded_id = F.format_string("%06d", "record_id")
    base_df = records(spark, {}).withColumn(
        "record_id", F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    )
    df = base_df.repartition(8).withColumns(
        {"attack_vector": padded_id, "impact_type": padded_id}
    )
    stop_words_df = table(spark, "stop_words", [])

    matrix_df = labelled_matrix(df, stop_words_df, str(tmp_path))
    is_expected_feature = F.col("feature").isin(
        F.lit("source_nvd"), F.concat(F.lit("attack_vector_"), padded_id)
    )
    is_valid = (
        is_expected_feature
        & (F.col("label_idx") == F.col("record_id"))
        & (F.col("value") == 1)
    )
    assert_rows(matrix_df.groupBy(is_valid).count(), [(True, 2 * count)])
    legend_df = spark.read.parquet(str(tmp_path / "legend")).filter(
        "name IN ('attack_vector_100499', 'has_cwe', '100499')"
    )
    expected = [
        ("feature", count + 4, "attack_vector_100499"),
        ("feature", count + 5, "has_cwe"),
    ]
    assert_rows(legend_df, [*expected, ("label", count - 1, "100499")])

    LongMatrix.fit(df, stop_words_df).save(spark, str(tmp_path))
    new_df = records(
        spark, {"attack_vector": "100499", "source": "new"}, {"attack_vector": "new"}
    )
    encoded_df = LongMatrix.load(spark, str(tmp_path)).encode(new_df)
    assert_rows(encoded_df, [(1, "attack_vector_100499", 1.0), (2, "source_nvd", 1.0)])


def test_long_matrix_supports_stop_word_count_above_model_limit(
    spark, odd_dir, tmp_path
):
    unused_word = F.concat(
        F.lit("zz"), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    )
    stop_words_df = read_table(spark, odd_dir, "stop_words").union(
        spark.range(100_500).select(unused_word)
    )
    matrix_df = labelled_matrix(
        read_table(spark, odd_dir, "vuln_records"), stop_words_df, str(tmp_path)
    )
    assert_same_rows(matrix_df, run_sql(features.ENGINEERED_FEATURES_SQL, odd_dir))


@pytest.mark.parametrize(
    "scorer",
    [
        lambda texts: [1 / float(text) for text in texts],
        text_scores.make_batch_scorer(lambda text: 1 / float(text)),
    ],
)
def test_scoring_failure_does_not_affect_rest_of_batch(spark, scorer):
    scored_df = text_scores.score_texts(
        records_with_descriptions(spark, "4", "0", None, "nan", " 10\n").coalesce(1),
        scorer,
    )
    expected = [
        (1, 0.25, False),
        (2, 0.5, True),
        (3, 0.5, True),
        (4, 0.5, True),
        (5, 0.1, False),
    ]
    assert_rows(scored_df, expected, "record_id", "score", "failed")


def test_score_defaults_to_neutral_without_scorer(spark):
    df = records_with_descriptions(spark, "🔥" * 600)
    assert_rows(
        text_scores.score_texts(df),
        [(512, 0.5, False)],
        "scored_length",
        "score",
        "failed",
    )
    assert_rows(
        text_scores.score_texts(df, input_length=None), [(600,)], "scored_length"
    )


def test_failing_scorer_is_logged_and_retries_are_bounded(spark, caplog):
    call_count = spark.sparkContext.accumulator(0)

    def failing_scorer(texts):
        call_count.add(1)
        raise RuntimeError("the model is gone")

    scored_df = text_scores.with_sentiment(
        records_with_descriptions(spark, *["text"] * 400).coalesce(1), failing_scorer
    )
    assert collect_sorted_rows(scored_df, "sentiment") == [(0.5,)] * 400
    assert (
        "failed on 400 of 400 texts" in caplog.text
        and "RuntimeError: the model is gone" in caplog.text
    )
    assert call_count.value == 1 + 20 + 400


def test_sentiment_score_requires_configured_model(spark, odd_dir):
    with pytest.raises(ValueError, match=SENTIMENT_MODEL_SETTING):
        features.sentiment_score(spark, odd_dir)


def write_token_counting_model(model_dir):
    """Write a tokenizer and a stub ONNX model whose logits are [-token_count, token_count]."""
    tokenizers = pytest.importorskip("tokenizers")
    pytest.importorskip("onnxruntime")

    def encode_varint(number):
        return (
            bytes([number])
            if number < 128
            else bytes([number % 128 + 128]) + encode_varint(number // 128)
        )

    def encode_message(*fields):
        encoded = b""
        for field_number, value in fields:
            if isinstance(value, int):
                encoded += encode_varint(field_number * 8) + encode_varint(value)
            else:
                encoded += (
                    encode_varint(field_number * 8 + 2)
                    + encode_varint(len(value))
                    + value
                )
        return encoded

    def make_node(op_type, inputs, output, *attributes):
        input_fields = [(1, name) for name in inputs]
        attribute_fields = [(5, attribute) for attribute in attributes]
        return 1, encode_message(
            *input_fields, (2, output), (4, op_type), *attribute_fields
        )

    def encode_tensor_info(name, element_type):
        return encode_message(
            (1, name), (2, encode_message((1, encode_message((1, element_type)))))
        )

    graph = encode_message(
        make_node(
            b"Cast",
            [b"attention_mask"],
            b"mask",
            encode_message((1, b"to"), (3, 1), (20, 2)),
        ),
        make_node(
            b"ReduceSum",
            [b"mask"],
            b"count",
            encode_message((1, b"axes"), (8, 1), (20, 7)),
        ),
        make_node(b"Neg", [b"count"], b"minus"),
        make_node(
            b"Concat",
            [b"minus", b"count"],
            b"logits",
            encode_message((1, b"axis"), (3, 1), (20, 2)),
        ),
        (2, b"token counter"),
        (11, encode_tensor_info(b"attention_mask", 7)),
        (12, encode_tensor_info(b"logits", 1)),
    )
    (model_dir / "model.onnx").write_bytes(
        encode_message((1, 7), (7, graph), (8, encode_message((2, 11))))
    )
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0}, unk_token="?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(model_dir / "tokenizer.json"))


def test_sentiment_score_returns_configured_model_confidence(
    spark, configure, odd_dir, tmp_path
):
    with pytest.raises(FileNotFoundError):
        text_scores.OnnxSentiment(str(tmp_path))
    write_token_counting_model(tmp_path)
    configure(SENTIMENT_MODEL_SETTING, str(tmp_path))

    texts = collect_sorted_rows(
        read_table(spark, odd_dir, "vuln_records"), "record_id", "description"
    )
    token_counts = np.array(
        [
            len(((text or "").strip() or "three placeholder words")[:512].split())
            for _, text in texts
        ]
    )
    scored_df = features.sentiment_score(spark, odd_dir)
    # Truncate the model file: executors cannot access this driver-local directory, so must not depend on it.
    (tmp_path / "model.onnx").write_bytes(b"")
    _, scores, failed, _ = zip(*collect_sorted_rows(scored_df))
    assert not any(failed)
    assert scores == pytest.approx(1 / (1 + np.exp(-2 * token_counts)), abs=1e-6)
