"""Quality filters based on word statistics and tokenizer fertility with public vocabularies.

A vocabulary trained on prose encodes prose with a predictable number of tokens. Encoded data and corrupted characters
produce short tokens or fallback bytes, runs of one character merge into long tokens, and menus or tables have few
distinct tokens. Each language or script has thresholds for these metrics, and texts outside them are rejected.
"""

from __future__ import annotations

import base64
import math
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from vulncast.functions.basic import case_when
from vulncast.llm.batches import TokenIdLists, with_batch_columns
from vulncast.llm.corpus import WHITE_SPACE, valid_utf8_text
from vulncast.llm.vocabularies import (
    DistributedTokenizerFile,
    WordCache,
    add_prefix_space,
)

VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"
# Token entropy is normalised by the maximum for this many tokens, or for the text's token count if that is smaller.
ENTROPY_HORIZON = 256


class QualityThresholds(NamedTuple):
    """Acceptable limits for a text's tokenisation metrics."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_fallback_share: float
    min_entropy: float


# Scripts that are tokenised per character or per byte have shorter tokens and fewer distinct ones.
THRESHOLDS_BY_SCRIPT = {
    "Latin": QualityThresholds(1.2, 8.0, 0.20, 0.72),
    "Cyrillic": QualityThresholds(1.1, 6.0, 0.20, 0.65),
    "Greek": QualityThresholds(0.7, 5.0, 0.40, 0.50),
    "Hebrew": QualityThresholds(0.7, 5.0, 0.40, 0.50),
    "Arabic": QualityThresholds(0.7, 5.0, 0.40, 0.50),
    "Indic": QualityThresholds(0.3, 4.0, 1.00, 0.35),
    "Thai": QualityThresholds(0.3, 4.0, 1.00, 0.35),
    "CJK": QualityThresholds(0.5, 3.5, 0.70, 0.65),
    "Other": QualityThresholds(0.3, 8.0, 1.00, 0.35),
    "vi": QualityThresholds(1.0, 8.0, 0.35, 0.65),
}

# The Unicode blocks containing each script's letters, as inclusive code point ranges.
SCRIPT_BLOCKS = {
    "Latin": [(0x41, 0x5A), (0x61, 0x7A), (0xC0, 0x24F), (0x1E00, 0x1EFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "Indic": [(0x900, 0xDFF)],
    "Thai": [(0xE00, 0xEFF)],
    "CJK": [(0x1100, 0x11FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xAC00, 0xD7AF)],
    "Other": [
        (0x530, 0x58F),
        (0x700, 0x74F),
        (0x780, 0x8FF),
        (0xF00, 0x10FF),
        (0x1200, 0x1CFF),
    ],
}

# A worker holds the word caches of all vocabularies at once, so each is smaller than a standalone tokenizer's.
_CACHE_BYTES = 20 << 20
# Pre-tokenisation for rank files attaches the last character of a whitespace run to the following text. A lookahead
# in tiktoken's regex would overflow its stack on long runs, so texts are split at those positions beforehand.
_RANK_FILE_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
)
_UNICODE_SPACE = "\t-\r \x85\xa0  -     　"
_BEFORE_LAST_SPACE = re.compile(
    f"(?<=[{_UNICODE_SPACE}])(?=[{_UNICODE_SPACE}][^{_UNICODE_SPACE}])"
)
_NOT_WORD_CHARACTERS = WHITE_SPACE.encode() + bytes(range(0x80, 0xC0))
_FERTILITY_TYPE = "STRUCT<n_tokens: BIGINT, chars_per_token: DOUBLE, fallback_share: DOUBLE, entropy: DOUBLE>"


class WordStatistics(NamedTuple):
    """Word-level counts for a text, with words delimited by ASCII whitespace."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


def evaluate_quality(
    docs: DataFrame,
    thresholds: Mapping[str, QualityThresholds] = THRESHOLDS_BY_SCRIPT,
    vocabularies: Sequence[str] = VOCABULARIES,
) -> DataFrame:
    """Add the ``WordStatistics`` columns, the main ``script``, each vocabulary's ``fertility``, and the filter result.

    ``base_failed`` flags texts with fewer than ten words, or with over 20% of their words in duplicate 5-grams. Any
    other text is ``kept`` if its metrics are within the thresholds for every vocabulary that covers it. Vocabularies
    that exceed the byte fallback limit are ignored, and the text is rejected if all of them do. ``reason`` holds the
    rejection reason.

    Thresholds are looked up by ``lang``, then by script; if neither matches, the threshold checks pass. ``lang`` may be
    null or missing. A null or empty text has no words and fails. Long texts are never truncated, even with long runs of
    one character. Rows are evaluated independently without a shuffle, so duplicate rows get the same result and empty
    input produces empty output. ``vocabularies`` are SentencePiece models or ``.tiktoken`` rank files.
    """
    files = [
        DistributedTokenizerFile.read(
            path,
            (
                _ByteLevelVocabulary
                if path.endswith(".tiktoken")
                else _SentencePieceVocabulary
            ),
        )
        for path in vocabularies
    ]

    def compute_metrics(texts: pa.Array) -> list:
        text_bytes = texts.cast(pa.binary()).to_pylist()
        fertility = zip(*[_compute_fertility(file.get(), texts) for file in files])
        return [
            *zip(*map(word_statistics, text_bytes)),
            list(map(main_script, text_bytes)),
            list(map(list, fertility)),
        ]

    stats_schema = ", ".join(f"{name} BIGINT" for name in WordStatistics._fields)
    with_metrics = with_batch_columns(
        docs,
        valid_utf8_text(),
        f"{stats_schema}, script STRING, fertility ARRAY<{_FERTILITY_TYPE}>",
        compute_metrics,
    )

    is_too_short = F.col("n_words") < MIN_WORDS
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    row_thresholds = _resolve_thresholds(
        ["lang", "script"] if "lang" in docs.columns else ["script"], thresholds
    )
    eligible_metrics = F.filter(
        "fertility",
        lambda metrics: metrics["fallback_share"]
        <= F.nvl(row_thresholds.max_fallback_share, F.lit(1)),
    )
    first_violation = F.get(
        F.array_compact(
            F.transform(
                eligible_metrics,
                lambda metrics: _rejection_reason(metrics, row_thresholds),
            )
        ),
        0,
    )
    cases = [
        (is_too_short, "few_words"),
        (is_repetitive, "repetition"),
        (F.size(eligible_metrics) == 0, "byte_fallback"),
    ]
    reason = case_when(cases, first_violation)
    evaluated = with_metrics.withColumns(
        {"base_failed": is_too_short | is_repetitive, "reason": reason}
    )
    return evaluated.withColumn("kept", F.col("reason").isNull())


def word_statistics(text: bytes) -> WordStatistics:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return WordStatistics(
        n_words=len(words),
        word_chars=len(text.translate(None, _NOT_WORD_CHARACTERS)),
        n_symbols=len(text) - len(text.translate(None, SYMBOLS)),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*[words[shift:] for shift in range(REPEAT_WINDOW)]))
    if len(set(ngrams)) == len(ngrams):
        return 0
    counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return REPEAT_WINDOW + sum(
        min(REPEAT_WINDOW, next_start - start)
        for start, next_start in zip(starts, starts[1:])
    )


def _build_script_lookup() -> np.ndarray:
    script_ids = np.full(0x10000, len(SCRIPT_BLOCKS), np.uint8)
    for script_id, blocks in enumerate(SCRIPT_BLOCKS.values()):
        for first, last in blocks:
            script_ids[first : last + 1] = script_id
    return script_ids


_SCRIPT_LOOKUP = _build_script_lookup()
_SCRIPTS = list(SCRIPT_BLOCKS)


def main_script(text: bytes) -> str:
    """Return the script with the most letters in ``text``, or Latin if it has none. Ties go to the first listed."""
    if text.isascii():
        return _SCRIPTS[0]
    script_ids = _SCRIPT_LOOKUP.take(
        np.frombuffer(text.decode().encode("utf-16-le"), "<u2")
    )
    return _SCRIPTS[np.bincount(script_ids)[: len(_SCRIPTS)].argmax()]


class _SentencePieceVocabulary:
    """A SentencePiece vocabulary. Fallback tokens are the bytes of out-of-vocabulary non-ASCII characters."""

    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)
        self._cache = WordCache(
            self._encode_words, marks_apart=False, max_bytes=_CACHE_BYTES
        )
        self.is_fallback = np.zeros(self._model.get_piece_size(), bool)
        self.is_fallback[
            [self._model.piece_to_id(f"<0x{byte:02X}>") for byte in range(0x80, 0x100)]
        ] = True

    def encode(self, texts: pa.Array) -> TokenIdLists:
        return self._cache.encode(add_prefix_space(texts))

    def _encode_words(self, words: list[str]) -> TokenIdLists:
        # SentencePiece adds each word's prefix space itself, unless the rest of the word is empty.
        space_ids = [self._model.piece_to_id("▁")]
        encoded = self._model.encode([word[1:] for word in words], num_threads=1)
        return TokenIdLists.of([ids or space_ids for ids in encoded])


class _ByteLevelVocabulary:
    """A byte-level vocabulary. Fallback tokens are those containing an incomplete UTF-8 character."""

    def __init__(self, content: bytes):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, content.splitlines())
        }
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=_RANK_FILE_SPLIT, mergeable_ranks=ranks, special_tokens={}
        )
        self._cache = WordCache(
            self._encode_words, marks_apart=True, max_bytes=_CACHE_BYTES
        )
        self.is_fallback = np.zeros(self._encoding.n_vocab, bool)
        for token, rank in ranks.items():
            self.is_fallback[rank] = token.decode(errors="ignore").encode() != token

    def encode(self, texts: pa.Array) -> TokenIdLists:
        return self._cache.encode(texts)

    def _encode_words(self, words: list[str]) -> TokenIdLists:
        return TokenIdLists.of(list(map(self._encode_word, words)))

    def _encode_word(self, word: str) -> list[int]:
        if word[1:].isalnum():
            return self._encoding.encode_ordinary(word)
        return list(
            chain.from_iterable(
                map(self._encoding.encode_ordinary, _BEFORE_LAST_SPACE.split(word))
            )
        )


def _compute_fertility(
    vocabulary: _SentencePieceVocabulary | _ByteLevelVocabulary, texts: pa.Array
) -> list[tuple]:
    metrics, encoded = [], vocabulary.encode(texts)
    pa.default_memory_pool().release_unused()
    for ids, n_chars in zip(encoded, pc.utf8_length(texts).to_pylist()):
        if not len(ids):
            metrics.append((0, None, None, None))
            continue
        tokens, counts = np.unique(ids, return_counts=True)
        entropy = math.log2(len(ids)) - float(counts @ np.log2(counts)) / len(ids)
        n_fallback = int(counts[vocabulary.is_fallback[tokens]].sum())
        max_entropy = math.log2(max(2, min(len(ids), ENTROPY_HORIZON)))
        metrics.append(
            (len(ids), n_chars / len(ids), n_fallback / len(ids), entropy / max_entropy)
        )
    return metrics


def _resolve_thresholds(
    columns: Sequence[str], thresholds: Mapping[str, QualityThresholds]
) -> QualityThresholds:
    """Return per-row thresholds as columns, using the first of ``columns`` whose value is a key in ``thresholds``."""
    cases = [
        (F.col(column) == key, F.array(*map(F.lit, values)))
        for column in columns
        for key, values in thresholds.items()
    ]
    limits = case_when(cases, None).cast("array<double>")
    return QualityThresholds(
        *[limits[i] for i in range(len(QualityThresholds._fields))]
    )


def _rejection_reason(metrics: Column, thresholds: QualityThresholds) -> Column:
    return (
        F.when(
            metrics["chars_per_token"] < thresholds.min_chars_per_token, "short_tokens"
        )
        .when(
            metrics["chars_per_token"] > thresholds.max_chars_per_token, "long_tokens"
        )
        .when(metrics["entropy"] < thresholds.min_entropy, "low_entropy")
    )
