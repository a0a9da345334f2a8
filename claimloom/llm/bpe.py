"""Count the byte-pair encoding (BPE) tokens of every prefix of a text piece using dynamic programming.

Prefix counts cannot be derived from the full encoding, since a partial word often has more tokens than the whole word.
However, a token sequence is a valid encoding if and only if each adjacent pair encodes to itself in isolation. A prefix
therefore ends in the unique token compatible with the last token of the preceding prefix, and its count is one higher.

The recurrence looks back at most one token length, and the context within that window forms its state. States recur
frequently, so each transition is computed once and memoized in a transition table.
"""

from collections.abc import Sequence
from math import inf

import numpy as np

# Byte-level vocabularies map printable bytes to themselves and all other bytes to characters starting at U+0100.
_UNPRINTABLE = [*range(33), *range(127, 161), 173]
_SYMBOLS = [
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
]
# The transition table is reset once it exceeds this many states (about 0.5 KB each).
_MAX_STATES = 250_000
# With this many pieces or fewer, vectorization is not worth the overhead, so they are processed sequentially.
_FEW_PIECES = 32

# Candidate start of a partial token: the preceding token, the symbols consumed since, and the
# token count at that position relative to the count of the whole prefix.
MatchPosition = tuple[str, str, int]
State = tuple[MatchPosition, ...]


class PrefixRecurrence:
    """Lazily built state machine for prefix token counts. Takes the ``model`` section of a ``tokenizers`` file."""

    def __init__(self, model: dict):
        self._word_end = model["end_of_word_suffix"]
        merges = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in model["merges"]
        ]
        self._merge_ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._origins = dict.fromkeys(
            ["", *_SYMBOLS, *(symbol + self._word_end for symbol in _SYMBOLS)],
            (-1, "", ""),
        )
        for rank, (left, right) in enumerate(merges):
            if left in self._origins and self._stay_apart(left, right, rank):
                self._origins[left + right] = rank, left, right
        token_texts = (token.removesuffix(self._word_end) for token in self._origins)
        self._unfinished = {
            text[:end] for text in token_texts for end in range(1, len(text))
        }
        # The transition table has one row per state and one column per distinct byte seen so far.
        self._symbols: list[str] = []
        self._columns = np.full(256, -1, np.int16)
        self._forget()

    def steps(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the token count delta for each byte of the pieces ``data[start:end]``. Deltas may be negative."""
        for byte in np.unique(data[self._columns.take(data) < 0]).tolist():
            self._columns[byte] = len(self._symbols)
            self._symbols.append(_SYMBOLS[byte])
        if (missing_columns := len(self._symbols) - self._moves.shape[1]) > 0:
            self._moves = np.pad(self._moves, ((0, 0), (0, missing_columns)))

        columns = self._columns.take(data)
        deltas, state_ids = np.zeros(len(data), np.int8), np.zeros(
            len(starts), np.int32
        )
        while len(starts) > _FEW_PIECES:
            cells = self._with_room(state_ids) * len(self._symbols) + columns[starts]
            transitions = self._moves.take(cells)
            if not transitions.all():
                for cell in np.unique(cells[transitions == 0]).tolist():
                    self._learn(*divmod(cell, len(self._symbols)))
                transitions = self._moves.take(cells)
            deltas[starts] = transitions.astype(np.int8)
            active = np.flatnonzero(starts + 1 < ends)
            starts, ends, state_ids = (
                starts[active] + 1,
                ends[active],
                transitions[active] >> 8,
            )
        for start, end, state in zip(
            starts, ends, [self._states[state_id] for state_id in state_ids]
        ):
            deltas[start:end] = self._walk(
                self._number(state), columns[start:end].tolist()
            )
        return deltas

    def _walk(self, state: int, columns: list[int]) -> np.ndarray:
        deltas = bytearray()
        for column in columns:
            transition = self._moves.item(state, column) or self._learn(
                self._with_room([state])[0], column
            )
            deltas.append(transition & 0xFF)
            state = transition >> 8
        return np.frombuffer(deltas, np.int8)

    def _learn(self, state: int, column: int) -> int:
        """Compute and cache one transition, packed as the next state ID with the count delta in the low byte.

        The prefix is encoded twice: with the end-of-word suffix to get its count, and as the start of a longer piece.
        """
        extended = [
            (left, token + self._symbols[column], count)
            for left, token, count in self._states[state]
        ]
        delta = next(
            count + 1
            for left, token, count in extended
            if self._stay_apart(left, token + self._word_end)
        )
        boundary = next(
            (token, "", count + 1)
            for left, token, count in extended
            if self._stay_apart(left, token)
        )
        positions = [
            *(position for position in extended if position[1] in self._unfinished),
            boundary,
        ]
        transition = (
            self._number(
                tuple((left, token, count - delta) for left, token, count in positions)
            )
            << 8
            | delta & 0xFF
        )
        self._moves[state, column] = transition
        return transition

    def _stay_apart(self, left: str, right: str, rank_limit: float = inf) -> bool:
        """Check that a token pair is compatible: undo its merges, latest first, looking for a cross-boundary merge."""
        if right not in self._origins:
            return False
        while self._merge_ranks.get((left, right), inf) >= rank_limit:
            (left_rank, _, left_tail), (right_rank, right_head, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_tail
            elif right_rank >= 0:
                # When the same merge applies at two positions, the leftmost is applied first.
                rank_limit, right = right_rank + 1, right_head
            else:
                return True
        return False

    def _number(self, state: State) -> int:
        state_id = self._numbers.get(state)
        if state_id is None:
            # Intern match positions, since most are shared by many states.
            state = tuple(map(self._places.setdefault, state, state))
            state_id = self._numbers[state] = len(self._states)
            self._states.append(state)
            if state_id == len(self._moves):
                self._moves.resize(
                    (state_id + 8192, len(self._symbols)), refcheck=False
                )
        return state_id

    def _with_room(self, state_ids: Sequence[int]) -> Sequence[int]:
        """Reset the transition table if it is full, and return the current IDs of the given states."""
        if len(self._states) <= _MAX_STATES:
            return state_ids
        states = [self._states[state_id] for state_id in state_ids]
        self._forget()
        return np.array([self._number(state) for state in states])

    def _forget(self) -> None:
        self._states: list[State] = []
        self._numbers: dict[State, int] = {}
        self._places: dict[MatchPosition, MatchPosition] = {}
        self._moves = np.zeros((0, 0), np.int32)
        self._number((("", "", 0),))
