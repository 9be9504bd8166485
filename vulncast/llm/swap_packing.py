"""Pack pieces into as few sequences as possible without splitting them, using best fit and swap-based local search.

Pieces are sorted by length and assigned round-robin to fixed-size shards, so each shard has the length distribution of
the full corpus and packs as tightly. Within a shard, best-fit decreasing builds an initial packing. Underfull bins then
swap pieces while that increases the sum of squared loads, which concentrates free space in a few bins until they are
empty (Falkenauer, 1996; Levine and Ducatelle, 2004). The shards' least-filled bins are then repacked together.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from heapq import heappop, heappush
from itertools import chain, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulncast.llm.batches import lengths_to_offsets
from vulncast.operators.skew import number_rows
from vulncast.session import materialize
from vulncast.shipping import ship_library

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
CAPACITY = 2048
SHARD_PIECES = 1 << 15
# Maps the number of pieces a bin gives up to the numbers of pieces it may receive in return.
_SWAP_SIZES = {0: (1,), 1: (1, 2), 2: (1,)}
_PLACEMENT_SCHEMA = "tag BIGINT, length BIGINT, rank BIGINT, sequence_id BIGINT, offset BIGINT, loose BOOLEAN"

Bundle = tuple[int, ...]


def pack_pieces(
    pieces_df: DataFrame, capacity: int = CAPACITY, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Add each piece's ``sequence_id`` (not necessarily consecutive) and its ``offset`` (contiguous from 0).

    Requires ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``; a null or out-of-range length raises
    ValueError. Equal-length pieces are ordered by ``doc_id`` and ``start``, so the result is independent of input
    partitioning. Duplicates and pieces with a null id are all placed, and empty input returns an empty DataFrame.
    Other columns are shuffled once, and each task holds at most ``shard_pieces`` piece lengths.
    """
    row_struct = F.struct(pieces_df.drop("sequence_id", "offset")["*"]).alias("row")
    tagged_df = materialize(
        pieces_df.select(row_struct, F.monotonically_increasing_id().alias("tag"))
    )
    sort_key = F.struct(
        "row.doc_id", "row.start", F.xxhash64(F.col("row").cast("string")), "tag"
    ).alias("order")
    lengths_df = materialize(
        tagged_df.select(
            "tag", F.col("row.length").cast("long").alias("length"), sort_key
        )
    )
    num_pieces, num_valid = lengths_df.agg(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if num_valid < num_pieces:
        raise ValueError(
            f"{num_pieces - num_valid} pieces have no length from 1 to {capacity}."
        )
    placements_df = _compute_placements(
        lengths_df, num_pieces, capacity, shard_pieces
    ).select("tag", "sequence_id", "offset")
    return tagged_df.join(placements_df.hint("shuffle_hash"), "tag").select(
        "row.*", "sequence_id", "offset"
    )


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[list[int]]:
    """Place each piece, longest first, in the bin where it leaves the least free space."""
    bins = []
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    for length in sorted(lengths, reverse=True):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            best_bin = bins_by_free_space[free_space].pop()
            free_space_mask ^= (not bins_by_free_space[free_space]) << free_space
        else:
            free_space, best_bin = capacity, []
            bins.append(best_bin)
        best_bin.append(length)
        bins_by_free_space[free_space - length].append(best_bin)
        free_space_mask |= 1 << free_space - length
    return bins


def improve_by_swaps(bins: Iterable[Sequence[int]], capacity: int) -> list[list[int]]:
    """Move and swap pieces until no move, one-for-one or two-for-one swap increases the sum of squared bin loads."""
    bins = list(map(list, bins))
    swap_index = _SwapIndex(bins, capacity)
    swapped = True
    while swapped:
        underfull = [
            bin_id for bin_id, pieces in enumerate(bins) if 0 < sum(pieces) < capacity
        ]
        swapped = sum(
            map(
                swap_index.fill,
                sorted(underfull, key=lambda bin_id: -sum(bins[bin_id])),
            )
        )
    return [pieces for pieces in bins if pieces]


class _SwapIndex:
    """Index of swap candidates (bundles of one or two pieces from underfull bins) by piece count and total length.

    A bin's residual load is its load without the swapped bundle. Swapping a smaller bundle for a larger one increases
    the sum of squared loads if and only if the bin receiving the larger bundle has the higher residual load. For each
    bundle size, only the candidate with the lowest residual load therefore needs to be checked.
    """

    def __init__(self, bins: list[list[int]], capacity: int):
        self._bins, self._capacity = bins, capacity
        self._versions = [0] * len(bins)
        self._offers = defaultdict(list)
        self._least_kept = np.full((3, capacity + 1), capacity)
        for bin_id in range(len(bins)):
            self._post(bin_id)

    def fill(self, bin_id: int) -> int:
        """Repeatedly apply the swap that increases the bin's load the most, and return the number of swaps."""
        pieces, num_swaps = self._bins[bin_id], 0
        self._versions[bin_id] += 1
        while pieces and (swap := self._best_trade(pieces)):
            outgoing, partner_id, incoming = swap
            for bin_pieces, removed, added in (
                (pieces, outgoing, incoming),
                (self._bins[partner_id], incoming, outgoing),
            ):
                for length in removed:
                    bin_pieces.remove(length)
                bin_pieces.extend(added)
            self._post(partner_id)
            num_swaps += 1
        self._post(bin_id)
        return num_swaps

    def _post(self, bin_id: int) -> None:
        """Reindex a bin's swap candidates. Stale entries from earlier versions are removed lazily on lookup."""
        self._versions[bin_id] += 1
        load = sum(self._bins[bin_id])
        for bundle in (
            _enumerate_bundles(self._bins[bin_id]) if load < self._capacity else ()
        ):
            key = (len(bundle), sum(bundle))
            residual_load = load - sum(bundle)
            heappush(
                self._offers[key],
                (residual_load, bin_id, self._versions[bin_id], bundle),
            )
            self._least_kept[key] = self._offers[key][0][0]

    def _best_trade(self, pieces: list[int]) -> tuple[Bundle, int, Bundle] | None:
        load, best_swap, gain = sum(pieces), None, 0
        for outgoing in [(), *_enumerate_bundles(pieces)]:
            residual_load = load - sum(outgoing)
            for num_pieces in (
                _SWAP_SIZES[len(outgoing)] if load + gain < self._capacity else ()
            ):
                if candidate := self._largest_offer(
                    num_pieces, sum(outgoing) + gain + 1, residual_load
                ):
                    best_swap = (outgoing, *candidate)
                    gain = sum(candidate[1]) - sum(outgoing)
        return best_swap

    def _largest_offer(
        self, num_pieces: int, min_size: int, residual_load: int
    ) -> tuple[int, Bundle] | None:
        """Find the largest bundle of at least ``min_size`` that fits, from a bin with a lower residual load."""
        sizes = min_size + np.flatnonzero(
            self._least_kept[num_pieces, min_size : self._capacity - residual_load + 1]
            < residual_load
        )
        for size in sizes[::-1].tolist():
            heap = self._offers[num_pieces, size]
            while heap and heap[0][2] != self._versions[heap[0][1]]:
                heappop(heap)
            self._least_kept[num_pieces, size] = heap[0][0] if heap else self._capacity
            if heap and heap[0][0] < residual_load:
                return heap[0][1], heap[0][3]
        return None


def _enumerate_bundles(pieces: list[int]) -> list[Bundle]:
    """Return a single-piece bundle for each distinct length and a two-piece bundle for each distinct sum."""
    lengths = sorted(set(pieces))
    pairs = {
        a + b: (a, b)
        for a, b in combinations_with_replacement(lengths, 2)
        if a != b or pieces.count(a) > 1
    }
    return [*zip(lengths), *pairs.values()]


def _compute_placements(
    lengths_df: DataFrame,
    num_pieces: int,
    capacity: int,
    shard_pieces: int,
    first_shard: int = 0,
) -> DataFrame:
    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("rank")
        bins = improve_by_swaps(
            best_fit_decreasing(shard["length"].to_pylist(), capacity), capacity
        )
        bins.sort(key=sum, reverse=True)
        lengths = np.fromiter(chain.from_iterable(bins), np.int64)
        piece_counts = list(map(len, bins))
        bin_ids = np.repeat(np.arange(len(bins)), piece_counts)
        prefix_sums = lengths_to_offsets(lengths)
        offsets = (
            prefix_sums[:-1] - prefix_sums[lengths_to_offsets(piece_counts)[bin_ids]]
        )
        length_order = np.argsort(lengths, kind="stable")
        # Repack the last bin only if it is at most half full, so that repacking cannot increase the bin count.
        needs_repack = (bin_ids == len(bins) - 1) & (2 * sum(bins[-1]) <= capacity)
        placement_cols = {
            "sequence_id": shard["shard"][0].as_py() * shard_pieces + bin_ids,
            "offset": offsets,
            "loose": needs_repack,
        }
        input_cols = {name: shard[name] for name in ("tag", "length", "rank")}
        return pa.table(
            {
                **input_cols,
                **{
                    name: values[length_order]
                    for name, values in placement_cols.items()
                },
            }
        )

    ship_library(lengths_df.sparkSession)
    num_shards = max(1, -(-num_pieces // shard_pieces))
    ranked_df = number_rows(lengths_df, [], ["length", "order"], "rank")
    sharded_df = ranked_df.select(
        "tag",
        "length",
        "rank",
        (first_shard + F.col("rank") % num_shards).alias("shard"),
    )
    placements_df = materialize(
        sharded_df.groupBy("shard").applyInArrow(pack_shard, _PLACEMENT_SCHEMA)
    )
    repack_df = placements_df.filter("loose").select(
        "tag", "length", F.col("rank").alias("order")
    )
    if (
        num_shards == 1
        or not 0 < 2 * (num_to_repack := repack_df.count()) <= num_pieces
    ):
        return placements_df
    return placements_df.filter(~F.col("loose")).union(
        _compute_placements(
            repack_df, num_to_repack, capacity, shard_pieces, first_shard + num_shards
        )
    )
