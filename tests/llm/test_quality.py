"""All texts in this module, including the corrupted ones, are synthetic test data."""

import base64
import functools
import math
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    long_run_rows,
    edge_case_rows,
    sample_rows,
    tokenizer_path,
    with_extra_columns,
)
from tests.support import assert_rows, get_executed_plan
from vulncast.llm import queries
from vulncast.llm.quality import (
    THRESHOLDS_BY_SCRIPT,
    SCRIPT_BLOCKS,
    VOCABULARIES,
    QualityThresholds,
    evaluate_quality,
    word_statistics,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
TEXT_BY_SCRIPT = {
    "Latin": "The river rose overnight, and by morning the lower fields lay under a hand's breadth of brown water.",
    "Cyrillic": "За ночь река поднялась, и к утру нижние поля оказались под слоем мутной воды, принесённой с гор.",
    "Greek": "Το ποτάμι φούσκωσε μέσα στη νύχτα και το πρωί τα χαμηλά χωράφια ήταν σκεπασμένα με θολό νερό.",
    "Arabic": "ارتفع النهر خلال الليل وفي الصباح كانت الحقول المنخفضة مغطاة بطبقة من الماء العكر القادم من الجبال.",
    "Indic": "रात भर में नदी का पानी बढ़ गया और सुबह तक निचले खेत मटमैले पानी में डूब चुके थे।",
    "CJK": "밤사이 강물이 불어나서 아침에는 낮은 곳에 있는 밭이 모두 흙탕물에 잠겨 있는 것을 볼 수 있었다.",
}


def brute_force_base_stats(doc_id, text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = (text or "").split("\n")
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_dup_lines = sum(
        bool(re.search(word_pattern, line)) and line in lines[:index]
        for index, line in enumerate(lines)
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def compute_fertility_metrics(text, ids, is_fallback):
    entropy = sum(
        count / len(ids) * math.log2(len(ids) / count)
        for count in Counter(ids).values()
    )
    fallback_ratio = sum(map(is_fallback, ids)) / len(ids)
    return (
        len(ids),
        len(text) / len(ids),
        fallback_ratio,
        entropy / math.log2(max(2, min(len(ids), 256))),
    )


@functools.cache
def libraries():
    with open(tokenizer_path(VOCABULARIES[1]), "rb") as file:
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)
        }
    invalid_utf8_ids = {
        rank
        for token, rank in ranks.items()
        if token.decode(errors="replace").encode() != token
    }
    bpe_encoding = tiktoken.Encoding(
        "test", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
    )
    return (
        SentencePieceProcessor(model_file=tokenizer_path(VOCABULARIES[0])),
        bpe_encoding,
        invalid_utf8_ids,
    )


def reference_fertility(text):
    """Compute fertility metrics with SentencePiece and tiktoken.

    The rank file's pre-tokenization pattern is applied with the ``regex`` module, which handles runs of any length.
    """
    sp_processor, bpe_encoding, invalid_utf8_ids = libraries()
    split_pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    bpe_ids = [
        token
        for word in regex.findall(split_pattern, text)
        for token in bpe_encoding.encode_ordinary(word)
    ]
    sp_metrics = compute_fertility_metrics(
        text, sp_processor.encode(text), lambda token: 131 <= token <= 258
    )
    return [
        sp_metrics,
        compute_fertility_metrics(
            text, bpe_ids, lambda token: token in invalid_utf8_ids
        ),
    ]


def brute_force_passes_quality(text):
    def count_script_chars(script):
        return sum(
            first <= ord(character) <= last
            for first, last in SCRIPT_BLOCKS[script]
            for character in text
        )

    if brute_force_base_stats(None, text)[-1]:
        return False
    min_token_length, max_token_length, max_fallback, min_entropy = (
        THRESHOLDS_BY_SCRIPT[max(SCRIPT_BLOCKS, key=count_script_chars)]
    )
    eligible_metrics = [
        metrics for metrics in reference_fertility(text) if metrics[2] <= max_fallback
    ]
    checks = [
        min_token_length <= token_length <= max_token_length and entropy >= min_entropy
        for _, token_length, _, entropy in eligible_metrics
    ]
    return bool(checks) and all(checks)


def test_word_statistics_on_known_examples():
    assert word_statistics(
        "é b c d e #f\n \n \né b c d e #f\né b c d e #f\r".encode()
    ) == (18, 21, 3, 1, 18)
    assert word_statistics(b"a a a a a a b").n_repeat_words == 6
    assert word_statistics(b"a b c d a b c d").n_repeat_words == 0


def test_base_rules_at_threshold_boundaries(spark):
    def make_text(n_words, repeated=""):
        return (
            f"{repeated} {' '.join(f'w{index}' for index in range(n_words))} {repeated}"
        )

    texts = [
        make_text(9),
        make_text(10),
        make_text(39, "a b c d e"),
        make_text(40, "a b c d e"),
    ]
    expected = [
        (0, True, "few_words"),
        (1, False, None),
        (2, True, "repetition"),
        (3, False, None),
    ]
    assert_rows(
        evaluate_quality(documents(spark, enumerate(texts)), {}),
        expected,
        "doc_id",
        "base_failed",
        "reason",
    )


def test_keeps_prose_in_each_script_and_rejects_low_quality_text(spark):
    rng = random.Random(1)
    rejected_text_by_reason = {
        "byte_fallback": " ".join(
            chr(rng.randrange(0x1D000, 0x1D0F0)) * 3 for _ in range(60)
        ),
        "short_tokens": " ".join(str(rng.randrange(10**6)) for _ in range(99)),
        "long_tokens": " ".join("=" * 16 * length for length in range(1, 30)),
        "low_entropy": " ".join(
            rng.choices("the of and to in is it that for was on are".split(), k=120)
        ),
    }
    result = evaluate_quality(
        documents(
            spark,
            enumerate([*TEXT_BY_SCRIPT.values(), *rejected_text_by_reason.values()]),
        ).drop("lang")
    )
    assert_rows(
        result.filter("kept"),
        [(text, script) for script, text in TEXT_BY_SCRIPT.items()],
        "text",
        "script",
    )
    assert_rows(
        result.filter("NOT kept"),
        [(text, reason) for reason, text in rejected_text_by_reason.items()],
        "text",
        "reason",
    )


def test_language_thresholds_override_script_thresholds(spark):
    docs = documents(spark, [(1, TEXT_BY_SCRIPT["Latin"])], "en").union(
        documents(spark, [(2, TEXT_BY_SCRIPT["Latin"])], "de")
    )
    result = evaluate_quality(
        docs, {**THRESHOLDS_BY_SCRIPT, "en": QualityThresholds(6, 8, 0.1, 0.5)}
    )
    assert_rows(result, [(1, "short_tokens"), (2, None)], "doc_id", "reason")


def test_edge_cases_match_brute_force_and_reference_tokenizers(spark):
    result = evaluate_quality(
        with_extra_columns(
            documents(spark, edge_case_rows()), "kept", "n_words", "script", "band"
        )
    )
    assert_rows(
        result,
        [brute_force_base_stats(*row) for row in edge_case_rows()],
        *BASE_COLUMNS,
    )
    assert_extra_columns_preserved(result, "band")
    for row in result.filter("text != ''").collect():
        assert row["fertility"] == list(
            map(pytest.approx, reference_fertility(row["text"]))
        )


def test_long_runs_and_mixed_whitespace_are_fully_tokenized(spark):
    rng = random.Random(2)
    characters = "a1.'s  \n\t\x1c\x85\xa0 ​　"
    rows = long_run_rows() + [
        (n, "".join(rng.choices(characters, k=30))) for n in range(10, 500)
    ]
    fertility_by_doc = dict(
        evaluate_quality(documents(spark, rows)).select("doc_id", "fertility").collect()
    )
    for doc_id, text in rows:
        assert fertility_by_doc[doc_id] == list(
            map(pytest.approx, reference_fertility(text))
        )


def test_quality_verdict_matches_brute_force(spark, sample_dir):
    rows = [
        *sample_rows(sample_dir),
        *edge_case_rows(),
        *enumerate(TEXT_BY_SCRIPT.values()),
    ]
    expected = [(doc_id, brute_force_passes_quality(text)) for doc_id, text in rows]
    assert_rows(evaluate_quality(documents(spark, rows)), expected, "doc_id", "kept")


def test_empty_table(spark):
    assert_rows(evaluate_quality(documents(spark, [])), [])


def test_query_keeps_samples_labelled_high_quality(spark, larger_dir):
    result = queries.quality_verdicts(spark, larger_dir)
    assert "Exchange" not in get_executed_plan(result)
    assert_rows(
        result,
        [brute_force_base_stats(*row) for row in sample_rows(larger_dir)],
        *BASE_COLUMNS,
    )
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{larger_dir}/labels.parquet").to_pylist()
    }
    rejected = Counter(
        labels.get(row["doc_id"])
        for row in result.filter("NOT kept AND NOT base_failed").collect()
    )
    assert rejected[1] == 0 < rejected[0]
