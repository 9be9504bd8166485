import json
import operator
import os
import subprocess
import sys
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import vulncast
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, tokenizer_path
from tests.support import assert_rows, get_executed_plan
from vulncast.llm import bloom
from vulncast.llm.batches import TokenIdLists, slices, with_batch_columns
from vulncast.llm.expressions import exclusive_scan
from vulncast.llm.vocabularies import JsonTokenizer, DistributedTokenizerFile, WordCache
from vulncast.sources.tables import create_literal_table

FRAGMENTS = [
    *"  \n\t.,'sİßé\u0301\u00a0\u2003\u30001日",
    " the",
    " Word",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_tokenizers(request):
    return DistributedTokenizerFile.read(
        request.param, JsonTokenizer
    ).get(), Tokenizer.from_file(tokenizer_path(request.param))


def assert_same_ids(tokenizer, reference_tokenizer, texts):
    actual = [ids.tolist() for ids in tokenizer.encode(pa.array(texts, pa.string()))]
    assert actual == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20).map(
            "".join
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(both_tokenizers, texts):
    assert_same_ids(*both_tokenizers, texts)


def test_encoding_matches_reference_tokenizer_on_edge_cases(both_tokenizers):
    assert_same_ids(*both_tokenizers, [*EDGE_CASE_TEXTS[1:], generate_text(1, 20_000)])


def test_falls_back_to_full_text_encoding_when_normalizer_spans_words():
    config = json.loads(
        Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")).to_str()
    )
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "c",
    }
    config_json = json.dumps(config)
    assert_same_ids(
        JsonTokenizer(config_json.encode()),
        Tokenizer.from_str(config_json),
        ["a b a b"],
    )


def test_cache_eviction_does_not_change_token_ids():
    cache_misses = []

    def encode_words(words):
        cache_misses.extend(words)
        return TokenIdLists.of([list(word.encode()) for word in words])

    cache = WordCache(encode_words, marks_apart=True, max_bytes=500)
    text = generate_text(1, 300)
    for _ in range(3):
        assert bytes(cache.encode(pa.array([text])).ids.tolist()).decode() == text
    assert len(set(cache_misses)) < len(cache_misses) < 3 * len(set(cache_misses))


def test_slices_are_size_limited_without_splitting_long_values():
    values = pa.array(
        ["skipped", "ab", "", "cd", "e", "0123456789", "f"], pa.large_string()
    )[1:]
    assert [batch.to_pylist() for batch in slices(values, 4)] == [
        ["ab", "", "cd"],
        ["e"],
        ["0123456789"],
        ["f"],
    ]


def test_filter_on_batch_columns_evaluates_udf_once(spark):
    df = spark.range(12).select(F.col("id").cast("string").alias("text"))
    lengths_df = with_batch_columns(
        df,
        F.col("text"),
        "n BIGINT",
        lambda texts: [[len(text) for text in texts.to_pylist()]],
    )
    assert get_executed_plan(lengths_df.filter("n > 1")).count("ArrowEvalPython") == 1
    assert_rows(lengths_df.filter("n > 1"), [("10", 2), ("11", 2)])


def test_workers_do_not_require_installed_package(tmp_path):
    script = f"""if True:
        import sys
        sys.path.insert(0, {str(Path(vulncast.__file__).parents[1])!r})
        from vulncast.llm.simhash import with_fingerprints
        from vulncast.session import build_session
        assert with_fingerprints(build_session("local[1]").sql("SELECT '' AS text")).first().fingerprint == 0
    """
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        env={**os.environ, "PYTHONPATH": ""},
        check=True,
    )


@pytest.mark.parametrize(
    "on_columns, on_numbers", [(operator.add, operator.add), (F.greatest, max)]
)
def test_exclusive_scan_matches_accumulate(spark, on_columns, on_numbers):
    arrays = [
        [(7 * index) % 11 for index in range(size)]
        for size in (*range(11), 99, 100, 101)
    ]
    df = create_literal_table(
        spark, [[values] for values in arrays], "numbers ARRAY<INT>"
    )
    expected = [
        (list(accumulate(values, on_numbers, initial=0))[:-1],) for values in arrays
    ]
    assert_rows(
        df.select(exclusive_scan(F.col("numbers"), on_columns).alias("before")),
        expected,
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    matched_df = spark.range(50_000).filter(
        bloom.BloomFilter.of(spark.range(5000)).might_contain("id")
    )
    assert matched_df.filter("id < 5000").count() == 5000
    assert 0 < matched_df.filter("id >= 5000").count() < 900


@pytest.mark.parametrize("max_bits", [bloom.MAX_BITS, 1024, 64])
def test_anti_join_is_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, max_bits
):
    monkeypatch.setattr(bloom, "MAX_BITS", max_bits)
    assert_rows(
        bloom.without(spark.range(1000), spark.range(0, 1000, 2)),
        [(odd_id,) for odd_id in range(1, 1000, 2)],
    )
