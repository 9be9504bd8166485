"""Bin packing of tokenised documents into training sequences, using the minimum bin slack heuristic.

Pieces of equal length are interchangeable, so packing is planned on the length histogram, which has at most
``capacity`` entries regardless of corpus size. The plan is a list of patterns, each a multiset of lengths with a
repeat count. Spark ranks the pieces within each length and joins them to the plan to get their placements (based on
Gupta and Ho, 1999, and Fleszar and Hindi, 2002). An extra piece is split to fill a sequence only when even the best
multiset leaves too much slack.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulncast.llm.batches import ID_TYPE
from vulncast.llm.expressions import int_div
from vulncast.llm.pieces import tokenize_into_pieces
from vulncast.operators.skew import number_rows
from vulncast.session import materialize
from vulncast.sources.tables import create_literal_table

DEFAULT_TOKENIZER = "word_bpe_49k.json"
CAPACITY = 4096
MAX_PADDING = 0.005


class PackingPattern(NamedTuple):
    """A layout shared by ``repeats`` sequences, each holding ``copies[length]`` pieces of every length.

    If ``cut`` is non-zero, each sequence is filled with the prefix of one more piece of that length.
    """

    copies: Mapping[int, int]
    repeats: int
    cut: int = 0


class _PiecePool(NamedTuple):
    """An inclusive rank range of input pieces of length ``source``, excluding the first ``skip`` tokens of each."""

    source: int
    first_rank: int
    last_rank: int
    skip: int


class _SlotGroup(NamedTuple):
    """Slots of ``taken`` tokens, ``copies`` per sequence from offset ``lead``, of which ``filled`` are assigned."""

    taken: int
    copies: int
    first_sequence: int
    lead: int
    filled: int = 0


def pack_documents(
    docs: DataFrame,
    end_id: int,
    tokenizer: str = DEFAULT_TOKENIZER,
    capacity: int = CAPACITY,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenise and pack documents. See ``tokenize_into_pieces`` and ``place_pieces`` for edge cases."""
    return place_pieces(
        tokenize_into_pieces(docs, end_id, tokenizer, capacity).drop("piece"),
        capacity,
        keep_ids=keep_ids,
    )


def place_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    max_padding: float = MAX_PADDING,
    keep_ids: bool = True,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, both zero-based and contiguous, and add its ``ids_crc32``.

    Requires ``doc_id``, ``start``, ``ids`` and a ``length`` between 1 and ``capacity``. Pieces are split as needed to
    keep the padding fraction of every sequence but the last within ``max_padding``; a value of 1 disables splitting.
    Each fragment gets a row with its own ``start``, ``length`` and ``ids``. Other columns are shuffled once. If
    ``keep_ids`` is false, token ids are shuffled only for lengths that get split.

    Pieces of equal length are assigned in ``doc_id``, ``start`` order, so the result is independent of partitioning.
    Duplicate pieces are each placed, null ids have a null checksum, and empty input produces empty output. Skewed
    lengths are ranked across multiple tasks.
    """
    with_checksum = pieces.withColumn("ids_crc32", F.crc32("ids")).drop(
        "sequence_id", "offset"
    )
    keyed_pieces = materialize(
        with_checksum.select(
            F.struct("*").alias("piece"), F.monotonically_increasing_id().alias("tag")
        )
    )
    metadata = materialize(
        keyed_pieces.select(
            "tag", "piece.length", "piece.doc_id", "piece.start", "piece.ids_crc32"
        )
    )
    histogram = dict(
        metadata.groupBy(F.when(F.col("length").between(1, capacity), F.col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )
    patterns = list(plan_patterns(histogram, capacity, int(max_padding * capacity)))

    piece = F.col("piece")
    if not keep_ids:
        may_be_split = piece["length"].isin([*{pattern.cut for pattern in patterns}])
        keyed_pieces = keyed_pieces.withColumn(
            "piece", piece.withField("ids", F.when(may_be_split, piece["ids"]))
        )
    placed = keyed_pieces.join(
        _compute_placements(
            metadata, _assign_slots(histogram, patterns, capacity)
        ).hint("shuffle_hash"),
        "tag",
    )
    byte_offset, byte_length = (
        (F.col(name) * ID_TYPE.itemsize).cast("int") for name in ("skip", "taken")
    )
    ids = F.substring(piece["ids"], byte_offset + 1, byte_length)
    fragment = piece.withField("start", piece["start"] + F.col("skip")).withField(
        "length", F.col("taken")
    )
    fragment = fragment.withField("ids", ids).withField("ids_crc32", F.crc32(ids))
    result = placed.withColumn(
        "piece", F.when(F.col("taken") < piece["length"], fragment).otherwise(piece)
    )
    return result.select("piece.*", "sequence_id", "offset").drop(
        *([] if keep_ids else ["ids"])
    )


def plan_patterns(
    histogram: Mapping[int, int], capacity: int, max_slack: int
) -> Iterator[PackingPattern]:
    """Yield patterns that cover all pieces in the length ``histogram``, greedily minimising each sequence's slack.

    Each pattern starts with the longest remaining piece, which is the hardest to place, and repeats while enough
    pieces remain. This at least halves the count of one length, so there are at most 64 patterns per length.

    Slack above ``max_slack`` is filled by splitting the longest other piece. The remainders are planned the same way
    in a later pass, which has at most half as many pieces.
    """
    remaining = Counter(histogram)
    while remaining:
        lengths, split_remainders = sorted(remaining), Counter()
        while lengths:
            longest = lengths[-1]
            free_space = capacity - longest
            candidates = reversed(lengths[: bisect_right(lengths, free_space)])
            copies = Counter([longest]) + find_best_fill(
                ((n, remaining[n] - (n == longest)) for n in candidates), free_space
            )
            slack = capacity - sum(length * count for length, count in copies.items())
            split_length = 0
            if slack > max_slack:
                split_length = next(
                    (
                        length
                        for length in reversed(lengths)
                        if remaining[length] > copies[length]
                    ),
                    0,
                )
                if split_remainders and not split_length:
                    break
            used = copies + Counter([split_length] if split_length else [])
            repeats = min(remaining[length] // count for length, count in used.items())
            for length, count in used.items():
                remaining[length] -= count * repeats
                if not remaining[length]:
                    lengths.remove(length)
            if split_length:
                split_remainders[split_length - slack] += repeats
            yield PackingPattern(copies, repeats, split_length)
        remaining += split_remainders


def find_best_fill(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> Counter[int]:
    """Return the piece counts by length that best fill ``capacity``, preferring earlier ``(length, count)`` pairs.

    Solves bounded subset sum with a bitset: bit ``s`` of ``reachable_sums`` is set if some of the pieces seen so far
    sum to ``s``. Each count is decomposed into groups of 1, 2, 4 and so on, which can combine to any smaller count.
    """
    reachable_sums = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in length_counts:
        count = min(count, capacity // length)
        group_size = 1
        while count:
            group_size = min(group_size, count)
            steps.append((length, group_size, reachable_sums))
            reachable_sums |= reachable_sums << length * group_size & capacity_mask
            count = count - group_size
            group_size = 2 * group_size
        if reachable_sums >> capacity:
            break
    total = reachable_sums.bit_length() - 1
    selected = Counter()
    for length, group_size, previous_sums in reversed(steps):
        if not previous_sums >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def _compute_placements(
    metadata: DataFrame, slots: Iterable[tuple[int, ...]]
) -> DataFrame:
    """Return each fragment's piece ``tag``, token range (``skip``, ``taken``), ``sequence_id`` and ``offset``."""
    schema = ", ".join(
        f"{name} BIGINT" for name in (*_PiecePool._fields, *_SlotGroup._fields)
    )
    # Safe to broadcast: the plan's size is bounded by the capacity, regardless of corpus size. See ``plan_patterns``.
    plan = F.broadcast(create_literal_table(metadata.sparkSession, slots, schema))
    ranked = number_rows(
        metadata, ["length"], ["doc_id", "start", "ids_crc32", "tag"], "rank"
    )
    join_condition = (F.col("length") == F.col("source")) & F.col("rank").between(
        F.col("first_rank"), F.col("last_rank")
    )
    slot_index = F.col("filled") + F.col("rank") - F.col("first_rank")
    return ranked.join(plan, join_condition).select(
        "tag",
        "skip",
        "taken",
        (F.col("first_sequence") + int_div(slot_index, F.col("copies"))).alias(
            "sequence_id"
        ),
        (F.col("lead") + slot_index % F.col("copies") * F.col("taken")).alias("offset"),
    )


def _assign_slots(
    histogram: Mapping[int, int], patterns: Iterable[PackingPattern], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield plan rows that map rank ranges of input pieces to the slots of each pattern."""
    pools = defaultdict(
        deque,
        {
            length: deque([_PiecePool(length, 1, count, 0)])
            for length, count in histogram.items()
        },
    )

    def fill_slots(
        slots: _SlotGroup, length: int, count: int
    ) -> Iterator[tuple[int, ...]]:
        while slots.filled < count:
            pool = pools[length].popleft()
            assigned = pool._replace(
                last_rank=min(
                    pool.last_rank, pool.first_rank + count - slots.filled - 1
                )
            )
            if assigned != pool:
                pools[length].appendleft(
                    pool._replace(first_rank=assigned.last_rank + 1)
                )
            if slots.taken < length:
                pools[length - slots.taken].append(
                    assigned._replace(skip=assigned.skip + slots.taken)
                )
            yield *assigned, *slots
            slots = slots._replace(
                filled=slots.filled + assigned.last_rank - assigned.first_rank + 1
            )

    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, copies in sorted(pattern.copies.items(), reverse=True):
            yield from fill_slots(
                _SlotGroup(length, copies, sequence_id, offset),
                length,
                copies * pattern.repeats,
            )
            offset += copies * length
        if pattern.cut:
            yield from fill_slots(
                _SlotGroup(capacity - offset, 1, sequence_id, offset),
                pattern.cut,
                pattern.repeats,
            )
        sequence_id += pattern.repeats
