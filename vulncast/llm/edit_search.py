"""Find the minimum-cost edits that make a short run of turns alternate, using iterative-deepening A* (Korf, 1985).

Role initials must match ``(s?(ua)+)?``, which a four-state automaton accepts. A run of turns is encoded as two strings
with one character per turn: ``initials`` for the roles and ``faults`` for the fault codes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, lru_cache
from itertools import accumulate
from math import inf
from typing import NamedTuple

# States are named after the role of the last turn. The goal CLOSED stands for any accepting state.
START, SYSTEM, USER, ASSISTANT, CLOSED = range(5)
STATES = (START, SYSTEM, USER, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"
REROLE_COST = 1
DELETE_COST = 2
INSERT_COST = 5
TRUNCATION_COST = 5

_NEXT_STATE = {
    (START, "s"): SYSTEM,
    (START, "u"): USER,
    (SYSTEM, "u"): USER,
    (USER, "a"): ASSISTANT,
    (ASSISTANT, "u"): USER,
}


class Edit(NamedTuple):
    """A Delete, Insert, Keep or Rerole edit, coded by ``letter``, with the ``turns`` consumed and the next ``state``."""

    letter: str
    cost: int
    turns: int
    state: int


class Transition(NamedTuple):
    """The minimum ``cost`` of moving from state ``entry`` to state ``exit`` over a run of turns."""

    entry: int
    exit: int
    cost: int


class EditSearch:
    """IDA* search for one ``goal``. The transposition table is shared across all cost bounds and entry states."""

    def __init__(self, initials: str, faults: str, goal: int):
        self._turns = [*zip(initials, faults), None]
        self._goal = goal
        # Lower bounds on the remaining cost from each position and state. The heuristic is admissible because deletion
        # is the cheapest edit for a faulty turn. A failed search raises the bound.
        estimates = list(
            accumulate(
                (DELETE_COST * (fault != SOUND) for fault in faults[::-1]), initial=0
            )
        )[::-1]
        self._least = [
            [inf if goal < min(state, USER) else estimate for state in STATES]
            for estimate in estimates
        ]

    def cheapest(self, entry: int) -> list[Edit] | None:
        """Return the minimum-cost edits from ``entry``, breaking ties by edit letters, or None if no path exists."""
        while (bound := self._least[0][entry]) < inf:
            if (path := self._descend(0, entry, bound)) is not None:
                return path
        return None

    def _descend(self, position: int, state: int, budget: float) -> list[Edit] | None:
        turn = self._turns[position]
        closing = self._goal == CLOSED
        if turn is None and state in ((START, ASSISTANT) if closing else (self._goal,)):
            return []
        next_bound = inf
        for edit in _candidate_edits(state, turn, closing):
            _, cost, consumed, next_state = edit
            lower_bounds = self._least[position + consumed]
            remaining = budget - cost
            if (
                lower_bounds[next_state] <= remaining
                and (
                    suffix := self._descend(position + consumed, next_state, remaining)
                )
                is not None
            ):
                return [edit, *suffix]
            next_bound = min(next_bound, cost + lower_bounds[next_state])
        self._least[position][state] = next_bound
        return None


@cache
def _candidate_edits(
    state: int, turn: tuple[str, str] | None, closing: bool
) -> list[Edit]:
    """Return valid edits sorted by letter. An insertion belongs to the next turn, unless it ends the conversation."""
    reply_state = ASSISTANT if state == USER else USER
    insertion = Edit("I", INSERT_COST, 0, reply_state)
    if turn is None:
        return [insertion] if closing else []
    (initial, fault), edits = turn, [Edit("D", DELETE_COST, 1, state), insertion]
    if fault not in (BLANK, DUPLICATE):
        penalty = TRUNCATION_COST * (fault == TRUNCATED)
        if (state, initial) in _NEXT_STATE:
            edits.append(Edit("K", penalty, 1, _NEXT_STATE[state, initial]))
        edits.append(Edit("R", REROLE_COST + penalty, 1, reply_state))
    return edits


@lru_cache(maxsize=1 << 12)
def cheapest_edits(
    initials: str, faults: str, entry: int = START, goal: int = CLOSED
) -> list[Edit] | None:
    """Return the minimum-cost edits. Cached because most conversations share their encoding with many others."""
    return EditSearch(initials, faults, goal).cheapest(entry)


@lru_cache(maxsize=1 << 8)
def passages_through(initials: str, faults: str) -> list[Transition]:
    """Return every feasible transition over a run of turns, sorted by edit letters."""
    results = []
    for goal in (*STATES, CLOSED):
        search = EditSearch(initials, faults, goal)
        for entry in STATES:
            if (path := search.cheapest(entry)) is not None:
                results.append(
                    (
                        [edit.letter for edit in path],
                        Transition(entry, goal, sum(edit.cost for edit in path)),
                    )
                )
    return [transition for _, transition in sorted(results)]


def find_min_cost_path(
    runs: Sequence[Sequence[Transition]], entry: int, goal: int
) -> list[Transition] | None:
    """Select one transition per run, giving the same edits as a single search over the concatenated ``runs``."""
    cost_to_go = [{goal: 0}]
    for transitions in reversed(runs):
        totals = [
            (cost + cost_to_go[0][target], source)
            for source, target, cost in transitions
            if target in cost_to_go[0]
        ]
        cost_to_go.insert(
            0, {state: total for total, state in sorted(totals, reverse=True)}
        )
    if entry not in cost_to_go[0]:
        return None
    path = []
    for transitions, next_costs in zip(runs, cost_to_go[1:]):
        outgoing = (
            transition for transition in transitions if transition.entry == entry
        )
        path.append(
            min(
                outgoing,
                key=lambda transition: transition.cost
                + next_costs.get(transition.exit, inf),
            )
        )
        entry = path[-1].exit
    return path


def compose_transitions(runs: Sequence[Sequence[Transition]]) -> list[Transition]:
    """Compose the transitions of consecutive runs. Equivalent to ``passages_through`` on their concatenation."""
    results = []
    for goal in (*STATES, CLOSED):
        for entry in STATES:
            if (path := find_min_cost_path(runs, entry, goal)) is not None:
                sort_key = [
                    transitions.index(transition)
                    for transitions, transition in zip(runs, path)
                ]
                results.append(
                    (
                        sort_key,
                        Transition(
                            entry, goal, sum(transition.cost for transition in path)
                        ),
                    )
                )
    return [transition for _, transition in sorted(results)]
