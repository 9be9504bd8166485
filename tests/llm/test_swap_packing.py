import random
import zlib
from itertools import chain, combinations, permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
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
from tests.support import assert_rows, assert_same_rows
from vulncast.llm import queries
from vulncast.llm.swap_packing import (
    DEFAULT_TOKENIZER,
    best_fit_decreasing,
    improve_by_swaps,
    pack_pieces,
)

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


def reference_pieces(rows):
    tokenizer = Tokenizer.from_file(tokenizer_path(DEFAULT_TOKENIZER))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, end in enumerate(sorted(range(len(ids), 0, -2048))):
            start = max(0, end - 2048)
            yield doc_id, piece_index, start, end - start, zlib.crc32(
                packed(ids[start:end])
            )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 40), max_size=30), st.booleans())
def test_swaps_reach_local_optimum_of_squared_fill(lengths, from_best_fit):
    initial_bins = (
        best_fit_decreasing(lengths, 60) if from_best_fit else list(zip(lengths))
    )
    bins = improve_by_swaps(initial_bins, 60)
    assert (
        sorted(chain(*bins)) == sorted(lengths)
        and all(sum(target_bin) <= 60 for target_bin in bins)
        and len(bins) <= len(initial_bins)
    )
    for target_bin, source_bin in permutations(bins, 2):
        for n_removed, n_added in ((0, 1), (1, 1), (1, 2), (2, 1)):
            gains = [
                sum(b) - sum(a)
                for a in combinations(target_bin, n_removed)
                for b in combinations(source_bin, n_added)
            ]
            assert not any(
                max(sum(target_bin), sum(source_bin)) < sum(target_bin) + gain <= 60
                for gain in gains
            )


def test_swaps_use_fewer_bins_than_best_fit():
    assert best_fit_decreasing([5, 4, 4, 3, 2, 2], 10) == [[5, 4], [4, 3, 2], [2]]
    assert list(map(sum, improve_by_swaps([[5, 4], [4, 3, 2], [2]], 10))) == [10, 10]
    rng = random.Random(0)
    initial_bins = best_fit_decreasing(
        [rng.randint(300, 900) for _ in range(3000)], 2048
    )
    lower_bound = sum(chain(*initial_bins)) / 2048
    assert (
        len(improve_by_swaps(initial_bins, 2048)) - lower_bound
        < (len(initial_bins) - lower_bound) / 2
    )


def test_sharding_adds_under_one_bin_per_shard_and_is_independent_of_partitioning(
    spark, as_on_a_cluster
):
    lengths = [7 if n % 3 == 0 else 1 + n * n % 61 for n in range(3000)]
    packed_df = pack_pieces(
        make_pieces_df(spark, lengths), capacity=64, shard_pieces=200
    )
    bin_loads = sequence_lengths(packed_df).values()
    assert max(bin_loads) == 64 and sum(bin_loads) == sum(lengths)
    assert (
        len(bin_loads) - len(improve_by_swaps(best_fit_decreasing(lengths, 64), 64))
        < 3000 / 200
    )
    assert_same_rows(
        pack_pieces(
            make_pieces_df(spark, lengths).repartition(5), capacity=64, shard_pieces=200
        ),
        packed_df,
    )


def test_least_filled_bins_are_repacked_across_shards(spark):
    packed_df = pack_pieces(make_pieces_df(spark, [1] * 90), capacity=8, shard_pieces=9)
    assert sorted(sequence_lengths(packed_df).values()) == [5, 5, *[8] * 10]


def test_edge_cases_and_extra_columns(spark, tmp_path):
    data_dir = write_table(
        tmp_path,
        "documents",
        with_extra_columns(documents(spark, edge_case_rows()), "piece", "length"),
    )
    result = queries.best_fit_sequences(spark, data_dir).toArrow()
    assert_rows(result, reference_pieces(edge_case_rows()), *PIECE_COLUMNS)
    assert max(sequence_lengths(result).values()) == 2048
    extra_columns = ("row", "tag", "rank", "order", "shard", "loose")
    assert_extra_columns_preserved(
        pack_pieces(
            with_extra_columns(
                make_pieces_df(spark, [3, 3, 4]), "offset", *extra_columns
            ),
            8,
        ),
        *extra_columns
    )


def test_empty_table_and_invalid_lengths(spark, tmp_path):
    assert_rows(
        queries.best_fit_sequences(
            spark, write_table(tmp_path, "documents", documents(spark, []))
        ),
        [],
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(make_pieces_df(spark, [0, 3, 9, None]), capacity=8)


def test_query_on_sample_documents(spark, larger_dir):
    result = queries.best_fit_sequences(spark, larger_dir).toArrow()
    assert_rows(result, reference_pieces(sample_rows(larger_dir)), *PIECE_COLUMNS)
    bin_loads = sequence_lengths(result).values()
    assert (
        max(bin_loads) == 2048 and len(bin_loads) <= 1.002 * sum(bin_loads) / 2048 + 1
    )
