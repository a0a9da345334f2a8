"""Edit-distance alignment of conversation turns to the role grammar ``(s?(ua)+)?``.

Turns are aligned to the valid role sequences of every feasible length with the Wagner-Fischer algorithm (1974).
Candidates are tried in order of their lower-bound cost. The best repair so far prunes those that must cost more, and
restricts the remaining DP tables to the diagonal band reachable within that cost (Ukkonen, 1985).

Each turn is encoded as one character: its role initial (``s``, ``u``, ``a``, or ``x`` for any other role), uppercased
if its text is truncated, or ``UNUSABLE``. The conversation state is the initial of the last role, or ``START``.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

DELETE, INSERT, KEEP, REROLE = "DIKR"
START, END = "^$"
UNUSABLE = "-"
_STATES = START + "sua"


@dataclass(frozen=True)
class EditCosts:
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    # Penalty added for each truncated turn that is retained.
    truncated: int = 5

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "Every edit must cost at least 1, and a truncated turn at least 0"
            )

    def of_growth(self, length_delta: int) -> int:
        """Return the minimum cost of changing the turn count by ``length_delta``, which may be negative."""
        return (
            length_delta * self.insert
            if length_delta > 0
            else -length_delta * self.delete
        )


class Repair(NamedTuple):
    """An alignment's cost, edit script (``audit``) and resulting roles. Better repairs sort first."""

    cost: int
    audit: str
    roles: str

    def sources(self) -> list[int | None]:
        """Return the original index of each repaired turn, or None for inserted turns."""
        indices = iter(range(len(self.audit)))
        indexed_edits = [
            (edit, None if edit == INSERT else next(indices)) for edit in self.audit
        ]
        return [index for edit, index in indexed_edits if edit != DELETE]


class StatePath(NamedTuple):
    """A path through consecutive segments of turns. ``stands`` holds the state before each and after the last."""

    stands: str
    cost: int


@lru_cache(maxsize=1 << 16)
def cheapest_repair(
    costs: EditCosts, turns: str, before: str = START, after: str = END
) -> Repair | None:
    """Return the minimum-cost repair from state ``before`` to state ``after``, or None if there is none.

    An inserted turn is attached to the next turn, so only a repair that reaches ``END`` may end with an insertion.
    """
    unusable_count = turns.count(UNUSABLE)

    def lower_bound(target: str) -> int:
        return unusable_count * costs.delete + costs.of_growth(
            len(target) - len(turns) + unusable_count
        )

    best = None
    for target in sorted(
        _target_sequences(before, after, 2 * len(turns) + 3), key=lower_bound
    ):
        max_cost = (
            best.cost
            if best
            else len(turns) * costs.delete + len(target) * costs.insert
        )
        if lower_bound(target) > max_cost:
            break
        if candidate := _align(turns, target, costs, max_cost, after == END):
            best = min(best or candidate, candidate)
    return best


def _target_sequences(before: str, after: str, max_length: int) -> Iterator[str]:
    """Yield the valid role sequences from state ``before`` to state ``after``, up to ``max_length`` turns."""
    exchanges = "ua" * max_length
    for template in {START: (exchanges, "s" + exchanges), "u": (exchanges[1:],)}.get(
        before, (exchanges,)
    ):
        for length, state in enumerate(before + template[:max_length]):
            if state == after or (after == END and state in (START, "a")):
                yield template[:length]


def _align(
    turns: str, target: str, costs: EditCosts, max_cost: int, allow_append: bool
) -> Repair | None:
    """Return the minimum-cost repair that produces ``target``, or None if it exceeds ``max_cost``.

    The DP table is filled backwards. Each cell holds the cost of the remaining suffix and its first edit, with ties
    broken in ASCII order, so the traceback from the first cell gives the lexicographically smallest edit script.
    """
    height, width = len(turns), len(target)
    slack = (max_cost - costs.of_growth(width - height)) // (
        costs.insert + costs.delete
    )
    min_diagonal = min(0, width - height) - slack
    max_diagonal = max(0, width - height) + slack
    # A system turn cannot be created by an insertion or a role change.
    insert_costs = [math.inf if role == "s" else costs.insert for role in target]
    rerole_costs = [math.inf if role == "s" else costs.rerole for role in target]
    table = [[(math.inf, "")] * (width + 1) for _ in range(height + 1)]
    for column in range(0 if allow_append else width, width + 1):
        table[height][column] = sum(insert_costs[column:]), INSERT
    for row in reversed(range(height)):
        turn = turns[row]
        current_row = table[row]
        next_row = table[row + 1]
        role, keep_penalty = turn.lower(), (
            math.inf if turn == UNUSABLE else costs.truncated * turn.isupper()
        )
        for column in reversed(
            range(max(0, row + min_diagonal), min(width, row + max_diagonal) + 1)
        ):
            cell = next_row[column][0] + costs.delete, DELETE
            if column < width:
                keep_cost = next_row[column + 1][0] + keep_penalty
                diagonal = (
                    (keep_cost, KEEP)
                    if role == target[column]
                    else (keep_cost + rerole_costs[column], REROLE)
                )
                cell = min(
                    cell,
                    (current_row[column + 1][0] + insert_costs[column], INSERT),
                    diagonal,
                )
            current_row[column] = cell
    if table[0][0][0] > max_cost:
        return None

    edit_script, row, column = "", 0, 0
    while (row, column) != (height, width):
        edit = table[row][column][1]
        edit_script = edit_script + edit
        row = row + (edit != INSERT)
        column = column + (edit != DELETE)
    return Repair(table[0][0][0], edit_script, target)


def routes_through(
    costs: EditCosts, turns: str, is_first: bool, is_last: bool
) -> list[StatePath]:
    """Return a segment's best path for each feasible pair of start and end states, sorted by edit script."""
    pairs = [
        before + after
        for before in (START if is_first else _STATES)
        for after in (END if is_last else _STATES)
    ]
    repairs = {
        pair: repair
        for pair in pairs
        if (repair := cheapest_repair(costs, turns, *pair))
    }
    return [
        StatePath(pair, repairs[pair].cost)
        for pair in sorted(repairs, key=lambda pair: repairs[pair].audit)
    ]


def compose_paths(segments: Sequence[Sequence[StatePath]]) -> list[StatePath]:
    """Combine the paths of consecutive segments into the best path for each state pair, sorted by edit script.

    Edit scripts compare segment by segment, so their per-segment ranks can be compared instead.
    """
    best = {(state, state): (0, (), state) for state in _STATES}
    for paths in segments:
        extended = {}
        for (start_state, state), (cost, ranks, states) in best.items():
            for rank, path in enumerate(paths):
                if path.stands[0] == state:
                    end_state = path.stands[-1]
                    candidate = cost + path.cost, (*ranks, rank), states + end_state
                    extended[start_state, end_state] = min(
                        extended.get((start_state, end_state), candidate), candidate
                    )
        best = extended
    return [
        StatePath(states, cost)
        for cost, _, states in sorted(best.values(), key=lambda candidate: candidate[1])
    ]
