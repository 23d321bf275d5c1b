"""Find the minimum-cost edits that turn a sequence of roles into a valid conversation.

A valid conversation has an optional system message followed by alternating user and assistant messages, starting with
the user and ending with the assistant. The automaton's state is the role of the current message.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

START, SYSTEM, USER, ASSISTANT = STATES = ("", "system", "user", "assistant")
ROLES = STATES[1:]
_ALLOWED_TRANSITIONS = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}
# Roles of the empty messages needed to complete a valid conversation from each state.
CLOSING_ROLES = {
    START: (USER, ASSISTANT),
    SYSTEM: (USER, ASSISTANT),
    USER: (ASSISTANT,),
    ASSISTANT: (),
}


@dataclass(frozen=True)
class RepairCosts:
    """Costs of merging a turn into the current message, inserting an empty message, and relabelling a turn's role."""

    merge: int = 2
    insert: int = 3
    relabel: int = 3


class Transition(NamedTuple):
    """One way to consume a turn.

    After the `inserted` empty messages, the turn is assigned `role` and is either merged into the current message or
    starts a new one.
    """

    cost: int
    role: str
    inserted: tuple[str, ...]
    merged: bool


@lru_cache(maxsize=256)
def moves(
    state: str, given_role: str | None, costs: RepairCosts
) -> tuple[Transition, ...]:
    """Return all transitions from `state` for a turn with the given role."""
    transitions = []
    for role in ROLES:
        relabel_cost = costs.relabel * (role != given_role)
        if role == state:
            transitions.append(Transition(relabel_cost + costs.merge, role, (), True))
        if role in _ALLOWED_TRANSITIONS[state]:
            transitions.append(Transition(relabel_cost, role, (), False))
        else:
            filler_roles = [
                filler
                for filler in _ALLOWED_TRANSITIONS[state]
                if role in _ALLOWED_TRANSITIONS[filler]
            ]
            transitions += [
                Transition(relabel_cost + costs.insert, role, (filler,), False)
                for filler in filler_roles
            ]
    return tuple(transitions)


def find_min_cost_paths(
    roles: Sequence[str | None], start_state: str, costs: RepairCosts
) -> dict[str, tuple[int, list[Transition]]]:
    """Return the minimum cost and its transitions from `start_state` to each reachable end state.

    Ties are broken by fewest relabelled turns, then by the order of `STATES`.
    """
    best_costs, backpointers = {start_state: (0, 0)}, []
    for given_role in roles:
        next_costs, predecessors = {}, {}
        for state in (state for state in STATES if state in best_costs):
            for transition in moves(state, given_role, costs):
                total = best_costs[state][0] + transition.cost, best_costs[state][1] + (
                    transition.role != given_role
                )
                if total < next_costs.get(transition.role, (math.inf, 0)):
                    next_costs[transition.role], predecessors[transition.role] = (
                        total,
                        (state, transition),
                    )
        best_costs = next_costs
        backpointers.append(predecessors)

    def reconstruct_path(state: str) -> list[Transition]:
        path = []
        for predecessors in reversed(backpointers):
            state, transition = predecessors[state]
            path.append(transition)
        return path[::-1]

    return {
        state: (cost, reconstruct_path(state))
        for state, (cost, _) in best_costs.items()
    }


def select_final_state(path_costs: Mapping[str, float], costs: RepairCosts) -> str:
    """Return the end state with the lowest cost including closing messages. Ties go to the one needing more of them."""
    reachable = [state for state in STATES if state in path_costs]
    return min(
        reachable,
        key=lambda state: path_costs[state] + costs.insert * len(CLOSING_ROLES[state]),
    )
