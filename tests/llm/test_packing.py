import zlib
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    edge_case_rows,
    packed,
    make_pieces_df,
    sample_rows,
    sequence_lengths,
    tokenizer_path,
    with_extra_columns,
    write_table,
)
from tests.support import assert_rows, assert_same_rows, collect_sorted_rows
from vulncast.llm import packing, queries
from vulncast.llm.pieces import assemble_sequences, tokenize_into_pieces

deterministic_settings = settings(deadline=None, database=None, derandomize=True)


def reference_token_ids(rows):
    tokenizer = Tokenizer.from_file(tokenizer_path(packing.DEFAULT_TOKENIZER))
    return [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]


def checked_sequence_lengths(placements):
    """Return the length of each sequence, asserting that sequence ids are consecutive from 0."""
    lengths = sequence_lengths(placements)
    assert list(lengths) == list(range(len(lengths)))
    return list(lengths.values())


def assert_each_id_is_in_one_piece(placements, ids_by_document):
    token_counts = Counter()
    for doc_id, start, length, checksum in collect_sorted_rows(
        placements, "doc_id", "start", "length", "ids_crc32"
    ):
        assert (start, checksum) == (
            token_counts[doc_id],
            zlib.crc32(packed(ids_by_document[doc_id][start:][:length])),
        )
        token_counts[doc_id] += length
    assert token_counts == {doc_id: len(ids) for doc_id, ids in ids_by_document.items()}


@deterministic_settings
@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 6), max_size=4),
    st.integers(0, 70),
)
def test_find_best_fill_matches_brute_force(histogram, capacity):
    candidates = product(
        *[range(0, length * count + 1, length) for length, count in histogram.items()]
    )
    best_fill = packing.find_best_fill(histogram.items(), capacity)
    assert best_fill <= Counter(histogram)
    assert sum(best_fill.elements()) == max(
        total for total in map(sum, candidates) if total <= capacity
    )


@deterministic_settings
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 10**12)))
def test_plan_covers_histogram_with_bounded_pattern_count(histogram):
    patterns = list(packing.plan_patterns(histogram, 50, max_slack=50))
    planned_counts = Counter()
    for length_counts, repeats, split in patterns:
        assert (
            sum(length * count for length, count in length_counts.items()) <= 50
            and not split
        )
        planned_counts.update(
            {length: count * repeats for length, count in length_counts.items()}
        )
    assert planned_counts == Counter(histogram) and len(patterns) <= 64 * len(histogram)


@deterministic_settings
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 10**12)), st.integers(0, 3))
def test_splitting_fills_all_but_last_sequence_with_bounded_pattern_count(
    histogram, max_slack
):
    patterns = list(packing.plan_patterns(histogram, 50, max_slack))
    pattern_fills = [
        (50 if split else sum(length_counts.elements()), repeats)
        for length_counts, repeats, split in patterns
    ]
    assert sum(fill * repeats for fill, repeats in pattern_fills) == sum(
        length * n for length, n in histogram.items()
    )
    assert (
        sum(repeats for fill, repeats in pattern_fills if fill < 50 - max_slack) <= 1
        and len(patterns) <= 64 * 50
    )


def test_packs_tighter_than_first_fit_decreasing_without_splitting(spark):
    placements = packing.place_pieces(
        make_pieces_df(spark, [5, 4, 4, 3, 2, 2]), capacity=10
    ).toArrow()
    assert (checked_sequence_lengths(placements), len(placements)) == ([10, 10], 6)


def test_placement_of_skewed_lengths_is_independent_of_partitioning(
    spark, as_on_a_cluster
):
    lengths = [37 if n % 2 else 1 + n % 60 for n in range(3000)]
    placements = packing.place_pieces(
        make_pieces_df(spark, lengths), capacity=64
    ).toArrow()
    assert set(checked_sequence_lengths(placements)[:-1]) == {64}
    assert_each_id_is_in_one_piece(
        placements, {doc_id: [doc_id] * length for doc_id, length in enumerate(lengths)}
    )
    assert all(
        zlib.crc32(ids) == checksum
        for ids, checksum in collect_sorted_rows(placements, "ids", "ids_crc32")
    )
    assert_same_rows(
        packing.place_pieces(
            make_pieces_df(spark, lengths).repartition(5), capacity=64
        ),
        placements,
    )


@pytest.mark.parametrize("tokens", [1400, 2100])
def test_splits_uniform_length_documents_to_fill_sequences(spark, tmp_path, tokens):
    words = "the of and to in is it that for was on".split()
    rows = [
        (n, " ".join(words[(n + index * index) % 11] for index in range(tokens - 1)))
        for n in range(200)
    ]
    result = queries.packed_sequences(
        spark, write_table(tmp_path, "documents", documents(spark, rows))
    ).toArrow()
    assert_each_id_is_in_one_piece(result, dict(reference_token_ids(rows)))
    assert (
        sum(checked_sequence_lengths(result))
        == 200 * tokens
        > 0.98 * 4096 * len(checked_sequence_lengths(result))
    )


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    for lengths, expected in ([8, 4, 8], [[0] * 8, [2] * 8, [1] * 4]), (
        [2, 3],
        [[1, 1, 1, 0, 0, 9, 9, 9]],
    ):
        placements = packing.place_pieces(make_pieces_df(spark, lengths), 8)
        assert_rows(
            assemble_sequences(placements, 9, 8),
            enumerate(map(packed, expected)),
            "sequence_id",
            "ids",
        )
    partly_null_df = placements.withColumn(
        "ids", F.when(F.col("length") == 3, F.col("ids"))
    )
    assert_rows(
        assemble_sequences(partly_null_df, 9, 8), [(None, 5)], "ids", "n_tokens"
    )


def test_packs_edge_case_rows(spark):
    docs = with_extra_columns(documents(spark, edge_case_rows()), "start", "length")
    extra_columns = ("rank", "tag", "piece", "copies", "skip", "taken")
    pieces_df = with_extra_columns(
        tokenize_into_pieces(docs, 2, packing.DEFAULT_TOKENIZER, 128),
        "offset",
        *extra_columns
    )
    placements = packing.place_pieces(pieces_df, capacity=128, max_padding=1)
    expected = [
        (
            doc_id,
            start,
            len(ids[start : start + 128]),
            len(ids),
            packed(ids[start : start + 128]),
        )
        for doc_id, ids in reference_token_ids(edge_case_rows())
        for start in range(0, len(ids), 128)
    ]
    assert_rows(placements, expected, "doc_id", "start", "length", "doc_tokens", "ids")
    assert max(checked_sequence_lengths(placements)) == 128
    assert_extra_columns_preserved(placements, *extra_columns)


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    placements = packing.pack_documents(documents(spark, []), 2)
    assert_rows(placements, [])
    assert_rows(assemble_sequences(placements, 0, 8), [])
    with pytest.raises(ValueError, match="3 pieces"):
        packing.place_pieces(make_pieces_df(spark, [0, 3, 9, None]), capacity=8)


def test_query_packs_sample_documents(spark, larger_dir):
    result = queries.packed_sequences(spark, larger_dir).toArrow()
    expected = reference_token_ids(sample_rows(larger_dir))
    assert_each_id_is_in_one_piece(result, dict(expected))
    assert set(collect_sorted_rows(result, "doc_id", "doc_tokens")) == {
        (doc_id, len(ids)) for doc_id, ids in expected
    }
    assert max(checked_sequence_lengths(result)) == 4096 and sum(
        checked_sequence_lengths(result)
    ) > 0.99 * 4096 * len(checked_sequence_lengths(result))
