"""Load public tokenizer files and encode texts with a cache, so that a worker tokenises each distinct word once."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from vulncast.llm.batches import (
    TokenIdLists,
    to_binary_array,
    to_byte_buffer,
    lookup_indices,
    slices,
)

CACHE_BYTES = 48 << 20
_NEW_WORD_BYTES = 64 << 10
_BYTE_SPACE = "Ġ"

# Split pattern for word-level vocabularies: matches contractions, letters, single digits and symbols, not whitespace.
_WORD_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


@dataclass(frozen=True)
class DistributedTokenizerFile[T]:
    """A tokenizer file that is serialised with the job, so executors do not need a local copy."""

    content: bytes
    build: Callable[[bytes], T]

    @classmethod
    def read(
        cls, path: str, build: Callable[[bytes], T]
    ) -> DistributedTokenizerFile[T]:
        """A bare file name is looked up in the folder that the environment variable ``TOKENIZER_DIR`` names."""
        folder = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
        return cls(Path(folder, path).read_bytes(), build)

    def get(self) -> T:
        """Return the tokenizer. Each worker caches its two most recently used tokenizers across tasks."""
        return _load_tokenizer(self)


@lru_cache(maxsize=2)
def _load_tokenizer(file: DistributedTokenizerFile):
    return file.build(file.content)


class WordCache:
    """Per-word encoding cache for tokenizers whose tokens never span a word and the following space.

    Texts are split at those boundaries and, if ``marks_apart`` is set, between a letter and a full stop or comma. Only
    cache misses are passed to ``encode_words``. When the cache exceeds ``max_bytes``, it evicts the newer half, since
    the older half holds the common words. Cache contents never affect the result.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], TokenIdLists],
        marks_apart: bool,
        max_bytes: int = CACHE_BYTES,
    ):
        self._encode_words = encode_words
        self._marks_apart = marks_apart
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> TokenIdLists:
        data, text_offsets = to_byte_buffer(texts)
        boundaries = _find_word_boundaries(data, text_offsets, self._marks_apart)
        words = to_binary_array(data, boundaries).dictionary_encode()
        word_tokens = TokenIdLists.unpack(
            self._look_up(words.dictionary).take(words.indices)
        )
        return TokenIdLists(
            word_tokens.ids,
            word_tokens.offsets[np.searchsorted(boundaries, text_offsets)],
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        while self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        indices = lookup_indices(self._words, distinct_words)
        new_words = distinct_words.filter(indices < 0)
        if len(new_words):
            indices[indices < 0] = len(self._words) + np.arange(len(new_words))
            chunks = slices(new_words.view(pa.string()), _NEW_WORD_BYTES)
            self._ids = pa.concat_arrays(
                [
                    self._ids,
                    *(self._encode_words(chunk.to_pylist()).pack() for chunk in chunks),
                ]
            )
            self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(indices)


def _find_word_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, marks_apart: bool
) -> np.ndarray:
    """Return the byte offsets of text boundaries and of spaces that follow a known non-whitespace character."""
    spaces = np.flatnonzero(data == 0x20)
    last, second_last, third_last = (
        data.take(spaces - lag, mode="clip") for lag in (1, 2, 3)
    )
    # Non-ASCII whitespace and SentencePiece's space marker all have the UTF-8 lead bytes C2 or E1 to E3.
    may_follow_whitespace = (
        (last <= 0x20)
        | (second_last == 0xC2)
        | ((third_last >= 0xE1) & (third_last <= 0xE3))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[~may_follow_whitespace]] = True
    is_boundary[text_offsets] = True
    if marks_apart:
        punctuation_offsets = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        prev_bytes = data.take(punctuation_offsets - 1, mode="clip")
        is_boundary[
            punctuation_offsets[(prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))]
        ] = True
    return np.flatnonzero(is_boundary)


def separates_punctuation(tokens: Iterable[str]) -> bool:
    """Return True if no token contains a lowercase ASCII letter followed by a full stop or comma."""
    return not any(re.search("[a-z][.,]", token) for token in tokens)


def add_prefix_space(texts: pa.Array) -> pa.Array:
    """Prepend a space to each non-empty text, as SentencePiece does to treat the first word like the rest."""
    return pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
    )


class JsonTokenizer:
    """Tokenizer loaded from a ``tokenizers`` JSON file that encodes full texts without adding special tokens."""

    def __init__(self, content: bytes):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(content)
        vocabulary = self._tokenizer.get_vocab()
        self.size = max(vocabulary.values()) + 1
        self._word_end = config["model"].get("end_of_word_suffix")
        self._marks_word = np.zeros(self.size, bool)
        for token, token_id in vocabulary.items():
            self._marks_word[token_id] = (
                token.endswith(self._word_end)
                if self._word_end
                else token[:1] == _BYTE_SPACE
            )
        split_punctuation = separates_punctuation(
            token["content"] for token in config["added_tokens"]
        )
        self._cache = (
            WordCache(self._encode_words, split_punctuation)
            if _splits_at_spaces(config)
            else None
        )

    def encode(self, texts: pa.Array) -> TokenIdLists:
        return (
            self._cache.encode(texts)
            if self._cache
            else self._encode_each(texts.to_pylist())
        )

    def _encode_each(self, texts: Sequence[str]) -> TokenIdLists:
        return TokenIdLists.of(
            [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
        )

    def _encode_words(self, words: list[str]) -> TokenIdLists:
        is_alpha = np.array([word[0] == " " and word[1:].isalpha() for word in words])
        alpha_tokens = self._encode_plain(list(compress(words, is_alpha)))
        other_tokens = self._encode_each(list(compress(words, ~is_alpha)))
        inverse_order = np.argsort(np.argsort(~is_alpha, kind="stable"))
        return TokenIdLists.unpack(
            pa.concat_arrays([alpha_tokens.pack(), other_tokens.pack()]).take(
                inverse_order
            )
        )

    def _encode_plain(self, words: list[str]) -> TokenIdLists:
        """Encode alphabetic words in concatenated batches to halve the cost, then split at word-boundary tokens."""
        ids = self._encode_each(["".join(batch) for batch in batched(words, 32)]).ids
        boundaries = np.flatnonzero(self._marks_word[ids])
        if len(boundaries) != len(words):
            return self._encode_each(words)
        return TokenIdLists(
            ids,
            (
                np.append(0, boundaries + 1)
                if self._word_end
                else np.append(boundaries, len(ids))
            ),
        )


def _splits_at_spaces(config: dict) -> bool:
    """Return whether every tokenizer step is known to treat a word the same in isolation and within a text."""

    def get_steps(section: str, list_key: str) -> list[dict]:
        return (
            config[section].get(list_key, [config[section]])
            if config.get(section)
            else []
        )

    def splits_words(step: dict) -> bool:
        is_word_split = (
            step.get("pattern") == {"Regex": _WORD_LEVEL_SPLIT}
            and step["behavior"] == "Removed"
        )
        return (
            is_word_split
            and step["invert"]
            or is_unprefixed_byte_level(step)
            and step.get("use_regex", True)
        )

    def is_unprefixed_byte_level(step: dict) -> bool:
        return step["type"] == "ByteLevel" and not step["add_prefix_space"]

    def is_context_independent(step: dict) -> bool:
        collapses_whitespace = (
            step.get("pattern") == {"Regex": r"\s+"} and step.get("content") == " "
        )
        return collapses_whitespace or step["type"] in ("NFC", "Lowercase")

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        bool(pre_tokenizers)
        and splits_words(pre_tokenizers[0])
        and all(map(is_unprefixed_byte_level, pre_tokenizers[1:]))
        and all(map(is_context_independent, get_steps("normalizer", "normalizers")))
        and not any(
            token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )
