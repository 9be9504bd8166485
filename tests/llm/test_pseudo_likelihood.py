import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    invented_word,
    edge_case_rows,
    sample_rows,
    with_extra_columns,
)
from tests.support import assert_rows, collect_sorted_rows
from vulncast.llm import pseudo_likelihood, queries
from vulncast.llm.averaged_training import Training
from vulncast.llm.batches import to_byte_buffer
from vulncast.llm.corpus import read_documents
from vulncast.llm.window_network import Trainer, WindowNetwork, Windows
from vulncast.sources.tables import create_literal_table

SMALL_NETWORK = WindowNetwork(reach=2, embedding=3, hidden=5, groups=3, members=4)


def split_words(text):
    return [word.decode() for word in (text or "").encode().split()]


def random_weights(network):
    return np.random.default_rng(1).normal(
        size=len(network.initial_weights(np.zeros(network.symbols), 0))
    )


def generate_word_pair_text(seed):
    """Generate text from fixed word pairs, so each word is predictable from only its left or its right context."""
    pair_ids = random.Random(seed).choices(range(20), k=250)
    return " ".join(
        f"{invented_word(pair_id)} {invented_word(100 + pair_id)}"
        for pair_id in pair_ids
    )


def reference_log_likelihood(model, counts, text):
    """Compute the log-likelihood using full softmaxes and raw word counts."""
    layers = model.network.layers(model.weights.astype(float))
    words = split_words(text)
    vocabulary = sorted({*counts, *words})
    symbol_by_word = dict(
        zip(vocabulary, model.lexicon.look_up(pa.array(vocabulary))[0].tolist())
    )
    symbol_counts = Counter()
    for word, count in counts.items():
        symbol_counts[symbol_by_word[word]] += count
    padded = [0, 0, *map(symbol_by_word.get, words), 0, 0]
    result = 0.0
    for position, word in enumerate(words):
        context = padded[position : position + 2] + padded[position + 3 : position + 5]
        activations = np.maximum(layers.hidden @ layers.embeddings[context].ravel(), 0)
        activations[0] = 1
        group, member = divmod(symbol_by_word[word], model.network.members)
        for exp_logits, target in (np.exp(layers.groups @ activations), group), (
            np.exp(layers.members[group] @ activations),
            member,
        ):
            result += math.log(exp_logits[target] / exp_logits.sum())
        result += math.log(
            counts.get(word, 0.5) / max(symbol_counts[symbol_by_word[word]], 1)
        )
    return result


def test_symbol_probabilities_sum_to_one():
    contexts = np.tile([3, 0, 7, 11], (SMALL_NETWORK.symbols, 1))
    log_probs = SMALL_NETWORK.log_probabilities(
        random_weights(SMALL_NETWORK), contexts, np.arange(SMALL_NETWORK.symbols)
    )
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    weights = random_weights(SMALL_NETWORK)
    batch = rng.integers(SMALL_NETWORK.symbols, size=(30, 4)), rng.integers(
        SMALL_NETWORK.symbols, size=30
    )
    gradient = np.zeros_like(weights)
    loss = -SMALL_NETWORK.log_probabilities(weights, *batch, gradient).mean()
    perturbed_losses = [
        -SMALL_NETWORK.log_probabilities(weights + 1e-7 * step, *batch).mean()
        for step in np.eye(len(weights))
    ]
    assert gradient == pytest.approx(
        (np.array(perturbed_losses) - loss) / 1e-7, abs=1e-4
    )


def test_predicts_held_out_words_from_bidirectional_context(spark):
    model = pseudo_likelihood.fit(
        documents(spark, [(n, generate_word_pair_text(n)) for n in range(2400)])
    )
    shuffled = " ".join(
        random.Random(1).sample(generate_word_pair_text(5000).split(), 500)
    )
    scored = model.score(
        documents(spark, enumerate([generate_word_pair_text(5000), shuffled]))
    )
    (_, ordered_perplexity), (_, shuffled_perplexity) = collect_sorted_rows(
        scored, "doc_id", "perplexity"
    )
    # A unigram model has a perplexity of 40, and one-sided context achieves sqrt(20) at best.
    assert ordered_perplexity < 1.5 and shuffled_perplexity > 40


def test_chunks_contain_each_window_exactly_once():
    windows = Windows.from_texts(np.arange(1, 12), np.array([0, 1, 1, 11]), reach=2)
    chunks = pa.array(
        [windows.chunk(start, end) for start, end in [(0, 1), (1, 5), (5, 6), (6, 11)]]
    )
    [actual], [expected] = Windows.from_chunks(
        *to_byte_buffer(chunks), reach=2
    ).batches(99), windows.batches(99)
    assert all(map(np.array_equal, actual, expected)) and expected[0][1].tolist() == [
        0,
        0,
        3,
        4,
    ]


@pytest.mark.parametrize("words", [0, 10**8, 10**14])
def test_words_per_worker_and_stage_count_are_bounded(words):
    worker_counts = Training().workers_by_stage(words)
    assert (
        words / sum(worker_counts) <= Training().worker_words
        and min(worker_counts) > 1
        and len(worker_counts) < 30
    )


def test_distributed_training_matches_sequential_parameter_averaging(spark):
    rng = np.random.default_rng(3)
    initial_weights = SMALL_NETWORK.initial_weights(np.ones(SMALL_NETWORK.symbols), 0)
    chunks = [
        rng.integers(SMALL_NETWORK.symbols, size=4 + 1024 * (1 + chunk_id % 3)).astype(
            "<u2"
        )
        for chunk_id in range(8)
    ]
    expected = initial_weights
    for stage in range(4):
        worker_weights, sample_counts = [], []
        for symbols in chunks[2 * stage : 2 * stage + 2]:
            trainer = Trainer(SMALL_NETWORK, expected, 0.02 * (1 - stage / 4))
            positions = np.random.default_rng([0, stage]).permutation(
                np.arange(2, len(symbols) - 2)
            )
            for batch in np.split(positions, 4):
                trainer.step(symbols[batch[:, None] + [-2, -1, 1, 2]], symbols[batch])
            worker_weights.append(trainer.weights)
            sample_counts.append(len(positions))
        expected = np.average(worker_weights, axis=0, weights=sample_counts)
    chunks_df = create_literal_table(
        spark, enumerate(map(bytes, chunks)), "lot BIGINT, symbols BINARY"
    )
    assert Training(least_steps=4).run(
        chunks_df, 15 * 1024, SMALL_NETWORK, initial_weights
    ) == pytest.approx(expected, abs=1e-3)


def test_model_is_independent_of_partitioning(spark, larger_dir):
    docs = read_documents(spark, larger_dir)
    first, *others = (
        pseudo_likelihood.fit(docs.repartition(num_partitions)).weights
        for num_partitions in (1, 4, 64)
    )
    assert all(np.array_equal(first, weights) for weights in others)


def test_duplicate_rows_are_distributed_across_workers(spark):
    lexicon = pseudo_likelihood.Lexicon(
        pa.array(["same"]), np.ones(1), np.ones(SMALL_NETWORK.symbols)
    )
    chunks_df = pseudo_likelihood._chunks(
        documents(spark, [(1, "the same")] * 5000), lexicon, SMALL_NETWORK.reach
    )
    assert chunks_df.select("lot").distinct().count() == 5000


def test_edge_cases_and_rare_words_match_reference_scores(spark, as_on_a_cluster):
    model = pseudo_likelihood.fit(documents(spark, edge_case_rows()), lexicon_words=300)
    counts = Counter(word for _, text in edge_case_rows() for word in split_words(text))
    assert_rows(model.word_counts, counts.items(), "word", "count")

    rows = [*edge_case_rows(), (200, "words that it has never met")]
    extra_columns = ("row", "tag", "rare", "rest", "partial", "word", "count")
    result = model.score(
        with_extra_columns(documents(spark, rows), "n_words", *extra_columns),
        leave_out=(),
    )
    assert_rows(
        result,
        [(*row, len(split_words(row[1]))) for row in rows],
        "doc_id",
        "text",
        "n_words",
    )
    assert_extra_columns_preserved(result, *extra_columns)
    for text, n_words, log_likelihood, perplexity in collect_sorted_rows(
        result, "text", "n_words", "log_likelihood", "perplexity"
    ):
        assert log_likelihood == pytest.approx(
            reference_log_likelihood(model, counts, text), rel=1e-5
        )
        assert perplexity == (
            pytest.approx(math.exp(-log_likelihood / n_words)) if n_words else None
        )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_table_without_words(spark, rows):
    docs = documents(spark, rows).select("doc_id", "text")
    assert_rows(
        pseudo_likelihood.fit(docs).score(docs),
        [(doc_id, 0, 0.0, None) for doc_id, _ in rows],
    )


def test_query_outperforms_unigram_baseline_on_sample_documents(spark, larger_dir):
    rows = sample_rows(larger_dir)
    counts = Counter(word for _, text in rows for word in split_words(text))
    total = counts.total()
    unigram_log_likelihood = sum(
        count * math.log(count / total) for count in counts.values()
    )
    result = queries.pseudo_likelihoods(spark, larger_dir).toArrow()
    assert_rows(
        result,
        [(doc_id, len(split_words(text))) for doc_id, text in rows],
        "doc_id",
        "n_words",
    )
    assert (
        sum(result["log_likelihood"].to_pylist()) - unigram_log_likelihood
    ) / total > 0.5
