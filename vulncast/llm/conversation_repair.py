"""Repair chat transcripts so that user and assistant turns strictly alternate after an optional system turn.

Conversations are split into parts of a few turns, so none has to fit in a single task. Most have one part. For longer
ones, each part's transition cost is first computed for every pair of states. These costs are merged hierarchically to
find the entry and exit state of each part in the optimal repair. The search itself never reads the text.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from itertools import accumulate, batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from vulncast.functions.basic import case_when
from vulncast.llm import edit_search
from vulncast.llm.batches import map_batches, with_batch_columns
from vulncast.llm.corpus import WHITE_SPACE, text_or_empty
from vulncast.llm.edit_search import (
    BLANK,
    CLOSED,
    DUPLICATE,
    ROLES,
    SOUND,
    START,
    TRUNCATED,
    Transition,
)
from vulncast.llm.expressions import int_div
from vulncast.operators.skew import number_rows, adaptive_left_join
from vulncast.session import materialize

PART_TURNS = 64
MAX_PART_TURNS = 256
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_PART_KEY_COLUMNS = ["conversation", "part"]
_TRANSITIONS_TYPE = "ARRAY<STRUCT<entry: INT, exit: INT, cost: BIGINT>>"
_REPAIR_SCHEMA = (
    "cost BIGINT, audit STRING, steps ARRAY<STRUCT<source: INT, role: STRING>>"
)


def repair_conversations(
    turns_df: DataFrame, part_turns: int = PART_TURNS
) -> DataFrame:
    """Return the minimum-cost repair of each ``conv_id``, one row per ``part`` of up to ``part_turns`` input turns.

    Turns are ordered by ``turn`` (nulls first), ``role`` and ``text``. Only a turn's first matching fault is counted:
    ``blank``, ``duplicate`` (same role and text as an earlier turn) or ``truncated`` (does not end in one of ``.!?``).
    ``gaps`` counts missing turn numbers, and ``illegal`` counts adjacent pairs of role initials other than su, ua, au.

    Keeping a turn is free, changing its role costs 1, deleting it 2 and inserting an empty turn 5. Blank and duplicate
    turns are always deleted, and retaining a truncated one costs 5 more. ``audit`` has one letter per edit; cost ties
    are broken by its ASCII order. ``turns`` holds the repaired turns, and ``whole`` flags single-part conversations.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Repeated rows are
    duplicates. Texts may have any length, other columns are ignored, and empty input returns no rows. ``part_turns``
    only affects where the result is split.
    """
    if not 2 <= part_turns <= MAX_PART_TURNS:
        raise ValueError(f"A part has 2 to {MAX_PART_TURNS} turns.")
    role = F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role")
    row = F.struct(
        F.col("turn").cast("long").alias("turn"), role, text_or_empty().alias("text")
    ).alias("row")
    keyed_df = turns_df.select(
        F.struct("conv_id").alias("conversation"),
        row,
        F.xxhash64("conv_id").alias("hash"),
    )

    # A hash collision may classify a short conversation as long, which only sends it through the slower path.
    sizes_df = materialize(
        keyed_df.groupBy("hash").count().where(F.col("count") > part_turns)
    )
    max_turns = sizes_df.agg(F.max("count")).first()[0]
    if max_turns is None:
        return _repair_parts(_build_single_parts(keyed_df))
    joined_df = adaptive_left_join(
        keyed_df.withColumn("origin", F.spark_partition_id()),
        sizes_df,
        "hash",
        spread_by="origin",
    )
    multipart_df = _split_long_conversations(
        joined_df.where(F.col("count").isNotNull()), part_turns, max_turns
    )
    return _repair_parts(
        _build_single_parts(joined_df.where(F.col("count").isNull())).unionByName(
            multipart_df
        )
    )


def repaired_turns(parts_df: DataFrame) -> DataFrame:
    """Return one row per repaired turn, with sort keys ``part`` and ``place``. Inserted turns have a null ``turn``."""
    return parts_df.select(
        "conv_id", "part", F.posexplode("turns").alias("place", "row")
    ).select("conv_id", "part", "place", "row.*")


def repair_report(parts_df: DataFrame) -> DataFrame:
    """Return the ``COUNTS``, ``audit`` and SHA-256 of the repaired ``role:text`` lines for each ``conv_id``.

    Partial SHA-256 digests cannot be merged, so a long conversation's parts are streamed through one task in order.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])
    )
    transcript = F.array_join(lines, "\n").cast("binary")
    digest = F.when(F.col("whole"), F.sha2(transcript, 256)).alias("repaired_sha256")
    unhashed_transcript = F.when(~F.col("whole"), transcript).alias("rest")
    partials_df = parts_df.select(
        "conv_id", *COUNTS, "audit", digest, "part", unhashed_transcript
    )
    schema = partials_df.drop("part", "rest").schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sorted_parts = chain.from_iterable(batch.to_pylist() for batch in batches)
        for summaries in batched(
            (
                _summarize_parts(parts)
                for _, parts in groupby(sorted_parts, itemgetter("conv_id"))
            ),
            4096,
        ):
            yield pa.RecordBatch.from_pylist(list(summaries), arrow_schema)

    return map_batches(
        partials_df.repartition("conv_id").sortWithinPartitions("conv_id", "part"),
        summarize_partition,
        schema,
    )


def _summarize_parts(parts: Iterator[dict]) -> dict:
    counts, audits, hasher, separator = (
        dict.fromkeys(COUNTS, 0),
        [],
        hashlib.sha256(),
        b"",
    )
    for part in parts:
        counts = {name: count + part[name] for name, count in counts.items()}
        audits.append(part["audit"])
        if part["rest"]:
            hasher.update(separator + part["rest"])
            separator = b"\n"
    digest = part["repaired_sha256"] or hasher.hexdigest()
    return {
        "conv_id": part["conv_id"],
        **counts,
        "audit": "".join(audits),
        "repaired_sha256": digest,
    }


def _build_single_parts(turns_df: DataFrame) -> DataFrame:
    """Aggregate each short conversation into a single part."""
    parts_df = turns_df.groupBy("conversation").agg(
        F.sort_array(F.collect_list("row")).alias("rows")
    )
    parts_df = parts_df.withColumn("said", F.arrays_zip("rows.role", "rows.text"))
    is_first = F.transform(
        "said", lambda message, index: F.array_position("said", message) == index + 1
    )
    boundary_cols = {
        "part": F.lit(0).cast("long"),
        "entry": F.lit(START),
        "exit": F.lit(CLOSED),
    }
    previous_turn_cols = {
        "turn_before": F.lit(None).cast("long"),
        "initial_before": F.lit(None).cast("string"),
    }
    return (
        _with_initials_and_faults(parts_df, is_first)
        .drop("said")
        .withColumns({**boundary_cols, **previous_turn_cols})
    )


def _split_long_conversations(
    turns_df: DataFrame, part_turns: int, max_turns: int
) -> DataFrame:
    """Split long conversations into parts, adding boundary states and the preceding turn's number and role initial."""
    numbered_df = number_rows(
        turns_df.select("conversation", "row", "origin"),
        ["conversation"],
        ["row", "origin"],
        "number",
    )
    turn_index = F.col("number") - 1
    part = int_div(turn_index, part_turns).alias("part")
    by_content = numbered_df.groupBy(
        "conversation", "row.role", F.sha2("row.text", 256)
    )
    first_occurrences_df = by_content.agg(F.min("number").alias("number"))
    first_indices_df = first_occurrences_df.groupBy("conversation", part).agg(
        F.collect_list(turn_index % part_turns).alias("firsts")
    )
    grouped_df = numbered_df.groupBy("conversation", part).agg(
        F.sort_array(F.collect_list("row")).alias("rows")
    )
    is_first = F.transform(
        "rows", lambda _, index: F.array_contains("firsts", index).eqNullSafe(True)
    )
    parts_df = materialize(
        _with_initials_and_faults(
            grouped_df.join(first_indices_df, _PART_KEY_COLUMNS, "left"), is_first
        ).drop("firsts")
    )

    def compute_transitions(runs: pa.Array) -> list:
        return [
            [edit_search.passages_through(*run.split()) for run in runs.to_pylist()]
        ]

    transitions_df = with_batch_columns(
        parts_df,
        F.concat_ws(" ", "initials", "faults"),
        f"passages {_TRANSITIONS_TYPE}",
        compute_transitions,
    )
    boundaries_df = _resolve_boundary_states(
        transitions_df, -(-max_turns // part_turns), part_turns
    )
    last_turn_cols = [
        F.element_at("rows.turn", -1).alias("turn_before"),
        F.substring("initials", -1, 1).alias("initial_before"),
    ]
    previous_turn_df = parts_df.select(
        "conversation", (F.col("part") + 1).alias("part"), *last_turn_cols
    )
    return parts_df.join(boundaries_df, _PART_KEY_COLUMNS).join(
        previous_turn_df, _PART_KEY_COLUMNS, "left"
    )


def _resolve_boundary_states(runs: DataFrame, max_runs: int, fan_in: int) -> DataFrame:
    """Return the ``entry`` and ``exit`` state of each run of turns, given at most ``max_runs`` per conversation.

    Runs are merged by tree aggregation, so no row holds more than ``fan_in`` of them.
    """

    def parse_transitions(group: dict) -> list[list[Transition]]:
        return [
            [Transition(**transition) for transition in member]
            for member in group["members"]
        ]

    def merge_transitions(groups: pa.Array) -> list:
        return [
            [
                edit_search.compose_transitions(parse_transitions(group))
                for group in map(json.loads, groups.to_pylist())
            ]
        ]

    def find_paths(groups: pa.Array) -> list:
        parsed = map(json.loads, groups.to_pylist())
        return [
            [
                edit_search.find_min_cost_path(
                    parse_transitions(group), group["entry"], group["exit"]
                )
                for group in parsed
            ]
        ]

    members = F.sort_array(F.collect_list(F.struct("part", "passages")))[
        "passages"
    ].alias("members")
    groups_df = runs.groupBy(
        "conversation", int_div(F.col("part"), fan_in).alias("group")
    ).agg(members)
    groups_df = groups_df.withColumnRenamed("group", "part")
    if max_runs <= fan_in:
        boundaries_df = groups_df.withColumns(
            {"entry": F.lit(START), "exit": F.lit(CLOSED)}
        )
    else:
        groups_df = materialize(
            with_batch_columns(
                groups_df,
                F.to_json(F.struct("members")),
                f"passages {_TRANSITIONS_TYPE}",
                merge_transitions,
            )
        )
        boundaries_df = groups_df.join(
            _resolve_boundary_states(groups_df, -(-max_runs // fan_in), fan_in),
            _PART_KEY_COLUMNS,
        )
    paths_df = with_batch_columns(
        boundaries_df,
        F.to_json(F.struct("members", "entry", "exit")),
        f"route {_TRANSITIONS_TYPE}",
        find_paths,
    )
    return paths_df.select(
        *_PART_KEY_COLUMNS, F.posexplode("route").alias("seat", "passage")
    ).select(
        "conversation",
        (F.col("part") * fan_in + F.col("seat")).alias("part"),
        "passage.entry",
        "passage.exit",
    )


def _with_initials_and_faults(parts_df: DataFrame, is_first: Column) -> DataFrame:
    """Add ``initials`` and ``faults``. ``is_first`` flags the first occurrence of each role and text in ``rows``."""

    def get_role_initial(row: Column) -> Column:
        letter = F.substring(row["role"], 1, 1)
        return F.when(letter.isin(*"sua"), letter).otherwise("?")

    def classify_fault(row: Column, is_first_occurrence: Column) -> Column:
        last_char = F.substring(F.rtrim(row["text"], F.lit(WHITE_SPACE)), -1, 1)
        return case_when(
            [
                (last_char == "", BLANK),
                (~is_first_occurrence, DUPLICATE),
                (last_char.isin(*".!?"), SOUND),
            ],
            TRUNCATED,
        )

    code_arrays = {
        "initials": F.transform("rows", get_role_initial),
        "faults": F.zip_with("rows", is_first, classify_fault),
    }
    return parts_df.withColumns(
        {name: F.array_join(codes, "") for name, codes in code_arrays.items()}
    )


def _repair_parts(parts_df: DataFrame) -> DataFrame:
    def build_repaired_turn(step: Column) -> Column:
        source_turn = F.get("rows", step["source"])
        role = F.coalesce(step["role"], source_turn["role"])
        text = F.coalesce(source_turn["text"], F.lit(""))
        return F.struct(
            source_turn["turn"].alias("turn"), role.alias("role"), text.alias("text")
        )

    turn_numbers = F.array_distinct(
        F.array_compact(F.concat(F.array("turn_before"), "rows.turn"))
    )
    counts = {
        "gaps": F.coalesce(
            F.array_max(turn_numbers)
            - F.array_min(turn_numbers)
            - (F.size(turn_numbers) - 1),
            F.lit(0),
        ),
        "blank": F.regexp_count("faults", F.lit(BLANK)),
        "duplicate": F.regexp_count("faults", F.lit(DUPLICATE)),
        "truncated": F.regexp_count("faults", F.lit(TRUNCATED)),
        "illegal": F.regexp_count(
            F.concat_ws("", "initial_before", "initials"), F.lit("(?!su|ua|au).(?=.)")
        ),
    }
    return with_batch_columns(
        parts_df,
        F.concat_ws(" ", "initials", "faults", "entry", "exit"),
        _REPAIR_SCHEMA,
        _search_repairs,
    ).select(
        "conversation.conv_id",
        "part",
        ((F.col("part") == 0) & (F.col("exit") == CLOSED)).alias("whole"),
        *[count.cast("long").alias(name) for name, count in counts.items()],
        "cost",
        "audit",
        F.transform("steps", build_repaired_turn).alias("turns"),
    )


def _search_repairs(runs: pa.Array) -> list[list]:
    """Return each run's repair cost, audit string and steps (the source index and any new role of each output turn)."""

    def edits_to_steps(
        path: list[edit_search.Edit],
    ) -> list[tuple[int | None, str | None]]:
        return [
            (
                consumed - 1 if edit.turns else None,
                None if edit.letter == "K" else ROLES[edit.state],
            )
            for edit, consumed in zip(path, accumulate(edit.turns for edit in path))
            if edit.letter != "D"
        ]

    parsed_runs = (run.split() for run in runs.to_pylist())
    paths = [
        edit_search.cheapest_edits(initials, faults, *map(int, states))
        for initials, faults, *states in parsed_runs
    ]
    return [
        [sum(edit.cost for edit in path) for path in paths],
        ["".join(edit.letter for edit in path) for path in paths],
        list(map(edits_to_steps, paths)),
    ]
