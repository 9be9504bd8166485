"""Document scoring by masked pseudo-likelihood: the sum of each word's log-probability given its two-sided context.

The network operates on symbols. The most frequent words have dedicated symbols, and all other words map to a word
shape symbol based on how they start and end. A word's probability is its symbol's probability times the word's
relative corpus frequency within that symbol, so there are no out-of-vocabulary words (based on Salazar et al.,
"Masked language model scoring", 2020).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulncast.llm.averaged_training import Training
from vulncast.llm.batches import (
    to_byte_buffer,
    map_batches,
    lookup_indices,
    slices,
    with_batch_columns,
)
from vulncast.llm.corpus import valid_utf8_text
from vulncast.llm.window_network import SYMBOL_TYPE, WindowNetwork, Windows
from vulncast.session import materialize

# Limits on the number and byte length of words in each task's lexicon. Counts for all other words come from a join.
LEXICON_WORDS = 1 << 18
LEXICON_WORD_BYTES = 40
UNSEEN_COUNT = 0.5
SHAPES = 256
CHUNK_WORDS = 1 << 12
_SCORING_BATCH_SIZE = 2048
# Skew threshold: ids with more rows than this are salted per row to spread them across workers. The same value caps
# the number of salted ids, most frequent first.
_MASS_ROWS = 4096
_SCORE_COLUMNS = ("n_words", "log_likelihood", "perplexity")


@dataclass(frozen=True)
class WordBatch:
    """Dictionary-encoded words for a batch: text ``i`` has words ``distinct[indices[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    indices: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        parts = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(parts.values).to_numpy() > 0
        words = parts.values.filter(is_word).dictionary_encode()
        offsets = parts.offsets.to_numpy()
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            offsets - np.flatnonzero(~is_word).searchsorted(offsets),
        )

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


@dataclass(frozen=True)
class Lexicon:
    """The most frequent ``words`` with their ``counts``, and the corpus frequency of each symbol."""

    words: pa.Array
    counts: np.ndarray
    symbol_counts: np.ndarray

    @classmethod
    def of(cls, word_counts: DataFrame, n_symbols: int, max_words: int) -> Lexicon:
        short_words = word_counts.filter(F.octet_length("word") <= LEXICON_WORD_BYTES)
        frequent_words = short_words.filter(
            F.col("count") >= _top_k_count_threshold(short_words, max_words)
        )
        top_words = (
            frequent_words.orderBy(F.desc("count"), "word").limit(max_words).toArrow()
        )
        counts = top_words["count"].to_numpy()
        shapes = top_words["shape"].to_numpy()
        symbol_counts = np.zeros(n_symbols, np.int64)
        for shape, count in word_counts.groupBy("shape").sum("count").collect():
            symbol_counts[shape] = count
        n_word_symbols = min(len(counts), _first_shape_id(n_symbols) - 1)
        np.subtract.at(symbol_counts, shapes[:n_word_symbols], counts[:n_word_symbols])
        symbol_counts[1 : n_word_symbols + 1] = counts[:n_word_symbols]
        return cls(top_words["word"].combine_chunks(), counts, symbol_counts)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol and count of each distinct word. Words outside the lexicon have a count of 0."""
        ranks = lookup_indices(self.words, words) + 1
        has_own_symbol = (ranks > 0) & (
            ranks < _first_shape_id(len(self.symbol_counts))
        )
        symbols = np.where(
            has_own_symbol, ranks, _shapes(words, len(self.symbol_counts))
        )
        return symbols.astype(SYMBOL_TYPE), np.append(0, self.counts)[ranks]


@dataclass(frozen=True)
class MaskedModel:
    """A trained network, with a materialized table of the ``count`` of every ``word`` in its training corpus."""

    network: WindowNetwork
    weights: np.ndarray
    lexicon: Lexicon
    word_counts: DataFrame

    def score(self, docs: DataFrame, leave_out: Sequence[str] = ("text",)) -> DataFrame:
        """Add ``n_words``, the total ``log_likelihood`` (natural log), and the per-word ``perplexity``.

        A null, empty or blank text has no words, a log-likelihood of 0 and a null perplexity. Rows are scored
        independently and without truncation, regardless of ``doc_id``, and empty input produces empty output. Words
        unseen in training get a pseudocount of 0.5. Columns in ``leave_out`` are dropped.
        """
        network = self.network
        weights = self.weights
        lexicon = self.lexicon
        rows = docs.select(
            F.struct(docs.drop(*leave_out, *_SCORE_COLUMNS)["*"]).alias("row"),
            valid_utf8_text().alias("text"),
        )
        schema = "n_words BIGINT, partial DOUBLE, rare ARRAY<STRING>"
        partial_scores = with_batch_columns(
            rows,
            F.col("text"),
            schema,
            lambda texts: _score(network, weights, lexicon, texts),
        )
        keyed_scores = materialize(
            partial_scores.drop("text").withColumn(
                "tag", F.monotonically_increasing_id()
            )
        )

        # Words outside the lexicon are all rarer than those in it, so none of them is a hot key.
        rare_words = keyed_scores.select("tag", F.explode("rare").alias("word"))
        rare_counts = rare_words.join(
            self.word_counts.hint("shuffle_hash"), "word", "left"
        )
        rare_log_counts = rare_counts.groupBy("tag").agg(
            F.sum(F.log(F.coalesce("count", F.lit(UNSEEN_COUNT)))).alias("rest")
        )
        log_likelihood = F.col("partial") + F.coalesce("rest", F.lit(0.0))
        scores = (
            F.col("n_words"),
            log_likelihood,
            F.exp(F.try_divide(-log_likelihood, "n_words")),
        )
        return keyed_scores.join(rare_log_counts, "tag", "left").select(
            "row.*", *[x.alias(name) for name, x in zip(_SCORE_COLUMNS, scores)]
        )


def fit(
    docs: DataFrame,
    network: WindowNetwork = WindowNetwork(),
    training: Training = Training(),
    lexicon_words: int = LEXICON_WORDS,
) -> MaskedModel:
    """Count the words in ``docs`` and train on every word once per epoch, without truncating long documents.

    Texts are read twice and never shuffled. The model is independent of partitioning, unless thousands of rows have
    the same or a null ``doc_id``. Duplicate rows are each counted. Input with no words produces an untrained model.
    """
    word_counts = materialize(
        _count_words(docs.select(valid_utf8_text().alias("text")), network.symbols)
    )
    lexicon = Lexicon.of(word_counts, network.symbols, lexicon_words)
    weights = network.initial_weights(lexicon.symbol_counts, training.seed)
    weights = training.run(
        _chunks(docs, lexicon, network.reach),
        lexicon.symbol_counts.sum(),
        network,
        weights,
    )
    return MaskedModel(network, weights, lexicon, word_counts)


def _chunks(docs: DataFrame, lexicon: Lexicon, context_radius: int) -> DataFrame:
    """Encode texts as bounded-length chunks of ``symbols``, each with a ``lot`` hash that differs even for copies."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = iter(batch["key"].to_pylist())
            for words in map(WordBatch.of, slices(batch["text"])):
                windows = Windows.from_texts(
                    lexicon.look_up(words.distinct)[0][words.indices],
                    words.offsets,
                    context_radius,
                )
                chunks = [
                    {
                        "key": key,
                        "start": chunk_start - start,
                        "symbols": windows.chunk(
                            chunk_start, min(end, chunk_start + CHUNK_WORDS)
                        ),
                    }
                    for (start, end), key in zip(pairwise(words.offsets.tolist()), keys)
                    for chunk_start in range(start, end, CHUNK_WORDS)
                ]
                if chunks:
                    yield pa.RecordBatch.from_pylist(chunks)

    id_hash = F.xxhash64("doc_id")
    hot_keys = (
        docs.groupBy(id_hash)
        .count()
        .filter(F.col("count") > _MASS_ROWS)
        .orderBy(F.desc("count"))
        .take(_MASS_ROWS)
    )
    salt = F.when(
        id_hash.isin([hot_key for hot_key, _ in hot_keys]),
        F.monotonically_increasing_id(),
    )
    texts = docs.select(
        F.xxhash64(id_hash, "text", salt).alias("key"), valid_utf8_text().alias("text")
    )
    encoded = map_batches(
        texts, encode_batches, "key BIGINT, start BIGINT, symbols BINARY"
    )
    return encoded.select(F.xxhash64("key", "start").alias("lot"), "symbols")


def _iter_word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[WordBatch]:
    return (WordBatch.of(texts) for batch in batches for texts in slices(batch["text"]))


def _count_words(texts: DataFrame, n_symbols: int) -> DataFrame:
    def count_per_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _iter_word_batches(batches):
            shapes = _shapes(words.distinct, n_symbols)
            counts = np.bincount(words.indices)
            yield pa.record_batch(
                {"word": words.distinct, "shape": shapes, "count": counts}
            )

    partial_counts = map_batches(
        texts, count_per_slice, "word STRING, shape BIGINT, count BIGINT"
    )
    return partial_counts.groupBy("word", "shape").agg(F.sum("count").alias("count"))


def _top_k_count_threshold(word_counts: DataFrame, k: int) -> int:
    """Return a lower bound on the top ``k`` word counts, so tasks can avoid sorting and sending their own top ``k``."""
    log2_histogram = word_counts.groupBy(F.length(F.bin("count")) - 1).count().collect()
    for exponent, n_words in sorted(log2_histogram, reverse=True):
        k -= n_words
        if k <= 0:
            return 1 << exponent
    return 1


def _score(
    network: WindowNetwork, weights: np.ndarray, lexicon: Lexicon, texts: pa.Array
) -> tuple:
    """Return each text's word count, partial log-likelihood (excluding rare-word log counts), and rare words."""
    words = WordBatch.of(texts)
    symbols, counts = lexicon.look_up(words.distinct)
    log_relative_freqs = np.log(
        np.maximum(counts, 1) / np.maximum(lexicon.symbol_counts[symbols], 1)
    )
    batches = Windows.from_texts(
        symbols[words.indices], words.offsets, network.reach
    ).batches(_SCORING_BATCH_SIZE)
    symbol_log_probs = np.concatenate(
        [[], *(network.log_probabilities(weights, *batch) for batch in batches)]
    )
    partial_scores = np.bincount(
        words.owners(), symbol_log_probs + log_relative_freqs[words.indices], len(texts)
    )
    rare_positions = np.flatnonzero((counts == 0)[words.indices])
    rare_words = pa.ListArray.from_arrays(
        rare_positions.searchsorted(words.offsets),
        words.distinct.take(words.indices[rare_positions]),
    )
    return np.diff(words.offsets), partial_scores, rare_words


def _first_shape_id(n_symbols: int) -> int:
    """Return the first shape symbol id. Ids are ordered: ``BOUNDARY_SYMBOL``, word symbols, then shape symbols."""
    return n_symbols - min(SHAPES, n_symbols // 2)


def _shapes(words: pa.Array, n_symbols: int) -> np.ndarray:
    """Map each word to a shape symbol based on its initial capitalisation and a hash of its last two bytes."""
    data, offsets = to_byte_buffer(words)
    first_byte = data[offsets[:-1]]
    last_byte = data[offsets[1:] - 1].astype(np.int64)
    # Trailing punctuation is more informative than the letter before it, so that letter is ignored.
    penultimate_byte = data[np.maximum(offsets[1:] - 2, offsets[:-1])] * (
        last_byte >= ord("A")
    )
    suffix_hash = (last_byte * 256 + penultimate_byte) * 2654435761 >> 16
    is_capitalised = (first_byte >= ord("A")) & (first_byte <= ord("Z"))
    return _first_shape_id(n_symbols) + (2 * suffix_hash + is_capitalised) % (
        n_symbols - _first_shape_id(n_symbols)
    )
