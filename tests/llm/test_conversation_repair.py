"""Tests for conversation repair. All chat turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest

from tests.llm.support import with_extra_columns
from tests.support import assert_rows, collect_sorted_rows
from vulncast.llm import edit_search
from vulncast.llm.conversation_repair import (
    repair_conversations,
    repair_report,
    repaired_turns,
)
from vulncast.llm.corpus import CONVERSATIONS_SCHEMA, WHITE_SPACE, read_conversations
from vulncast.sources.tables import create_literal_table


def turn_repair_options(role, text, fault):
    """Yield (cost, edit code, resulting turns) for each edit allowed on a turn."""
    yield 2, "D", ()
    if fault not in ("blank", "duplicate"):
        penalty = 5 * (fault == "truncated")
        yield penalty, "K", ((role, text),)
        yield from (
            (penalty + 1, "R", ((new_role, text),))
            for new_role in ("user", "assistant")
        )


INSERTIONS = [
    (5 * count, "I" * count, tuple((role, "") for role in roles))
    for count in range(3)
    for roles in product(("user", "assistant"), repeat=count)
]


def role_initials(turns):
    return "".join(role[:1] or "?" for role, _ in turns)


def best_repair(turns, faults):
    """Find the minimum-cost repair by trying every edit at each position, keeping the best prefix per end state."""
    prefixes = [(0, "", ())]
    steps = [
        options
        for turn, fault in zip(turns, faults)
        for options in (INSERTIONS, [*turn_repair_options(*turn, fault)])
    ]
    for options in [*steps, INSERTIONS]:
        candidates = sorted(
            (
                (c + cost, a + audit, t + new_turns)
                for c, a, t in prefixes
                for cost, audit, new_turns in options
            )
        )
        best_by_state = {}
        for cost, audit, result in candidates:
            if re.fullmatch("s?(ua)*u?", role_initials(result)):
                best_by_state.setdefault(
                    (role_initials(result[-1:]), len(audit) - len(audit.rstrip("I"))),
                    (cost, audit, result),
                )
        prefixes = list(best_by_state.values())
    return min(
        repair
        for repair in prefixes
        if re.fullmatch("(s?(ua)+)?", role_initials(repair[2]))
    )


def brute_force_repairs(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, conv_rows in conversations.items():
        turns, turn_numbers = [row[2:] for row in sorted(conv_rows)], {
            row[1] for row in conv_rows if row[0]
        }
        faults = []
        for index, (role, text) in enumerate(turns):
            last_char = text.rstrip(WHITE_SPACE)[-1:]
            checks = {
                "blank": not last_char,
                "duplicate": (role, text) in turns[:index],
                "truncated": last_char not in ".!?",
            }
            faults.append(
                next((name for name, detected in checks.items() if detected), None)
            )
        cost, audit, result = best_repair(turns, faults)
        yield (
            conv_id,
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(
                a + b not in ("su", "ua", "au")
                for a, b in pairwise(role_initials(turns))
            ),
            cost,
            audit,
            hashlib.sha256(
                "\n".join(f"{role}:{text}" for role, text in result).encode()
            ).hexdigest(),
        )


def random_rows(seed, conversation_sizes):
    rng = random.Random(seed)
    for conv_id, n_turns in conversation_sizes:
        for turn in range(n_turns):
            expected_role = ("user", "assistant")[turn % 2]
            role = rng.choice(
                [expected_role] * 12
                + ["user", "assistant", "system", "system", "agent", "tool", "", None]
            )
            text = rng.choice(
                [f"Turn {turn}."] * 8
                + [f"Cut {turn}", "Again! \n", "Again! \n", " \t", "", None]
            )
            yield conv_id, rng.choice(
                [turn] * 12 + [turn - 1, 3 * turn, None]
            ), role, text


def table(spark, rows):
    return create_literal_table(spark, rows, CONVERSATIONS_SCHEMA)


def test_repairs_example_conversations(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Why?"),
        (1, 4, "user", "Because."),
        (2, 0, "user", "Hello!"),
        (2, 0, "user", "Hello!"),
        (2, 1, "assistant", "Good mor"),
    ]
    parts_df = repair_conversations(
        with_extra_columns(table(spark, rows), "row", "part", "count", "hash", "audit")
    )
    repaired_hash, empty_hash = (
        hashlib.sha256(text).hexdigest()
        for text in (b"system:Be brief.\nuser:Why?\nassistant:Because.", b"")
    )
    assert_rows(
        repair_report(parts_df),
        [
            (1, 2, 0, 0, 0, 1, 1, "KKR", repaired_hash),
            (2, 0, 0, 1, 1, 1, 6, "DDD", empty_hash),
        ],
    )
    expected = [
        (1, 0, 0, *rows[0][1:]),
        (1, 0, 1, *rows[1][1:]),
        (1, 0, 2, 4, "assistant", "Because."),
    ]
    assert_rows(repaired_turns(parts_df), expected)


def test_edit_search_matches_brute_force_on_all_short_conversations():
    fault_names = {"b": "blank", "t": "truncated", "-": None}
    for n_turns in range(4):
        for initials, faults in product(
            product("sua?", repeat=n_turns), product(fault_names, repeat=n_turns)
        ):
            edits = edit_search.cheapest_edits("".join(initials), "".join(faults))
            actual = sum(edit.cost for edit in edits), "".join(
                edit.letter for edit in edits
            )
            assert (
                actual
                == best_repair(
                    [(role, "") for role in initials],
                    [fault_names[fault] for fault in faults],
                )[:2]
            )


@pytest.mark.parametrize("part_turns", [4, 64])
def test_matches_brute_force_on_varied_lengths_and_edge_cases(
    spark, as_on_a_cluster, part_turns
):
    rows = [
        *random_rows(
            part_turns, [(None, 9), (-1, 300), *((n, 1 + n % 11) for n in range(80))]
        )
    ]
    rows += [(100, None, None, None)] * 70 + [
        (101, 0, "user", "x" * 2_000_000 + "."),
        (101, 1, "agent", "Yes."),
    ]
    parts_df = repair_conversations(table(spark, rows).repartition(5), part_turns)
    assert_rows(repair_report(parts_df), brute_force_repairs(rows))
    assert (
        max(
            len(audit.replace("I", ""))
            for (audit,) in collect_sorted_rows(parts_df, "audit")
        )
        == part_turns
    )


def test_handles_empty_input_and_rejects_invalid_part_turns(spark):
    assert_rows(repair_report(repair_conversations(table(spark, []))), [])
    with pytest.raises(ValueError):
        repair_conversations(table(spark, []), part_turns=1)


def test_matches_brute_force_on_sample_conversations(spark, larger_dir):
    turns_df = read_conversations(spark, larger_dir)
    assert_rows(
        repair_report(repair_conversations(turns_df)),
        brute_force_repairs(collect_sorted_rows(turns_df)),
    )
