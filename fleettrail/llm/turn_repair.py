"""Minimum-cost repair of conversation role sequences, using dynamic programming over a finite-state automaton."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

START = "start"

# Valid next roles for each state.
_DEFAULT_TRANSITIONS = {
    START: ("user", "system"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant",),
}


class RepairStep(NamedTuple):
    """The edits for one turn: empty turns ``inserted`` before it, its output ``role``, and whether it is ``merged``."""

    cost: float
    inserted: tuple[str, ...]
    role: str
    merged: bool


@dataclass
class TurnAutomaton:
    """Valid role transitions and the cost of each edit type. A state is the role of the most recent turn."""

    follows: Mapping[str, Sequence[str]] = field(
        default_factory=_DEFAULT_TRANSITIONS.copy
    )
    final: Sequence[str] = ("assistant",)
    assignable: Sequence[str] = ("user", "assistant")
    """Roles that a turn may be relabelled as. A repair should never escalate text to system or tool privileges."""
    merge_cost: int = 3
    insert_cost: int = 4
    relabel_cost: int = 5
    unknown_role_cost: int = 1

    def __post_init__(self) -> None:
        self._routes = self._shortest_routes()
        self._steps = self._possible_steps()

    def costs(self, roles: Sequence[str | None]) -> list[list[float]]:
        """Return the minimum repair cost of ``roles`` as an entry-by-exit state matrix, ordered as in ``follows``."""
        costs_by_entry = [
            self._forward(roles, entry_state)[0] for entry_state in self.follows
        ]
        return [
            [totals.get(state, math.inf) for state in self.follows]
            for totals in costs_by_entry
        ]

    def borders(self, costs: Sequence[Sequence[Sequence[float]]]) -> list[str]:
        """Return the optimal exit state of each consecutive conversation chunk, given the chunks' :meth:`costs`."""
        states = list(self.follows)
        totals, backpointers = [
            0 if state == START else math.inf for state in states
        ], []
        for matrix in costs:
            incoming_costs = (
                [total + cost for total, cost in zip(totals, column)]
                for column in zip(*matrix)
            )
            totals, predecessors = zip(
                *(
                    (min(options), options.index(min(options)))
                    for options in incoming_costs
                )
            )
            backpointers.append(predecessors)
        path = [
            min(
                range(len(states)),
                key=lambda idx: totals[idx] + self._ending_cost(states[idx]),
            )
        ]
        for predecessors in reversed(backpointers[1:]):
            path.append(predecessors[path[-1]])
        return [states[idx] for idx in reversed(path)]

    def repair(
        self,
        roles: Sequence[str | None],
        entry_state: str = START,
        exit_state: str | None = None,
    ) -> list[RepairStep]:
        """Return the minimum-cost steps between two states. ``exit_state`` defaults to the cheapest one to end in."""
        totals, backpointers = self._forward(roles, entry_state)
        state = exit_state or min(
            totals,
            key=lambda last_state: totals[last_state] + self._ending_cost(last_state),
        )
        steps = []
        for choices in reversed(backpointers):
            state, step = choices[state]
            steps.append(step)
        return steps[::-1]

    def ending(self, state: str) -> tuple[str, ...]:
        """Return the shortest sequence of empty turns needed to reach a final state."""
        paths = self._routes[state]
        return (
            ()
            if state in self.final
            else min((paths[role] for role in self.final if role in paths), key=len)
        )

    def _ending_cost(self, state: str) -> int:
        return self.insert_cost * len(self.ending(state))

    def _forward(
        self, roles: Sequence[str | None], entry_state: str
    ) -> tuple[dict[str, float], list[dict]]:
        totals, backpointers = {entry_state: 0}, []
        for role in roles:
            next_totals, choices = {}, {}
            for state, total in totals.items():
                for step in self._steps[state].get(role) or self._steps[state][None]:
                    if total + step.cost < next_totals.get(step.role, math.inf):
                        next_totals[step.role], choices[step.role] = (
                            total + step.cost,
                            (state, step),
                        )
            totals = next_totals
            backpointers.append(choices)
        return totals, backpointers

    def _shortest_routes(self) -> dict[str, dict[str, tuple[str, ...]]]:
        """Find the shortest non-empty path from each state to each reachable role by breadth-first search."""
        paths = {}
        for state in self.follows:
            paths[state], queue = {}, [(role,) for role in self.follows[state]]
            for path in queue:
                if paths[state].setdefault(path[-1], path) is path:
                    queue += [(*path, role) for role in self.follows[path[-1]]]
        return paths

    def _possible_steps(self) -> dict[str, dict[str | None, list[RepairStep]]]:
        """Build the candidate repair steps for each state and input role. An unknown role is keyed as None."""

        def build_candidates(state: str, input_role: str | None) -> list[RepairStep]:
            role_costs = dict.fromkeys(
                self.assignable,
                self.relabel_cost if input_role else self.unknown_role_cost,
            )
            role_costs |= {input_role: 0} if input_role else {}
            insertions = {
                role: path[:-1]
                for role, path in self._routes[state].items()
                if role in role_costs
            }
            steps = [
                RepairStep(
                    role_costs[role] + self.insert_cost * len(turns), turns, role, False
                )
                for role, turns in insertions.items()
            ]
            return steps + (
                [RepairStep(role_costs[state] + self.merge_cost, (), state, True)]
                if state in role_costs
                else []
            )

        input_roles = [None, *(role for role in self.follows if role != START)]
        return {
            state: {role: build_candidates(state, role) for role in input_roles}
            for state in self.follows
        }
