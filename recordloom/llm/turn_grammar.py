"""Find the minimum-cost edits that make a conversation's roles alternate, using grammar compression.

Each turn is encoded as one of nine symbols: its role combined with a truncation flag, or unusable (must be deleted).
Valid conversations are the paths of a four-state automaton, so a run of turns acts as a min-plus transition matrix
from start state to end state. Re-Pair finds the runs that repeat within and across conversations, and each resulting
rule's matrix is computed once, as the product of the matrices of its two symbols.

Each matrix cell stores its edit script as a rope (a tree of shared substrings), along with the script's rank within
the matrix row. No edit script for a run is a prefix of another, so ranks can break ties without traversing any rope.
"""

from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass
from functools import reduce

import numpy as np

SYSTEM, USER, ASSISTANT, OTHER_ROLE = range(4)
# A truncated turn is encoded as role + TRUNCATED. END follows a conversation's last turn and resets the state to EMPTY.
TRUNCATED, UNUSABLE, END = 4, 8, 9
EMPTY, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

Rope = str | tuple["Rope", "Rope"]
# Maps each reachable state to the (cost, rank, edits) of the best path to it.
MatrixRow = dict[int, tuple[int, int, Rope]]
Matrix = Sequence[MatrixRow]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, plus the penalty for a truncated turn that is not deleted. Keeping a turn costs zero."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError(
                f"{self} needs costs that are not negative, and a price for inserting"
            )


class TurnGrammar:
    """The Re-Pair grammar and transition matrices for a set of symbol sequences.

    Edits are encoded as K, R, D and I, for keep, rerole, delete and insert. An R or I that produces an assistant turn
    is lowercase. Case is ignored when breaking ties.
    """

    def __init__(self, sequences: Iterable[bytes], costs: EditCosts):
        distinct = sorted(set(sequences))
        self.rules, compressed = re_pair(distinct)
        self._compressed = dict(zip(distinct, compressed))
        self._matrices = [
            [_terminal_row(state, symbol, costs) for state in STATES]
            for symbol in range(END + 1)
        ]
        for left, right in self.rules:
            self._matrices.append(
                [advance(row, self._matrices[right]) for row in self._matrices[left]]
            )

    def row(self, sequence: bytes, state: int) -> MatrixRow:
        """Return the best path from ``state`` to each reachable state for one of the grammar's sequences."""
        return reduce(
            advance,
            (self._matrices[symbol] for symbol in self._compressed[sequence]),
            {state: (0, 0, "")},
        )


def re_pair(
    sequences: Sequence[bytes],
) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Replace the most frequent symbol pair with a new symbol until no pair repeats. Rule ``n`` is ``END + 1 + n``.

    To reduce the number of passes, each pass also replaces similarly frequent pairs that cannot overlap.
    """
    separator = END + 1
    text = np.frombuffer(
        b"".join(sequence + bytes([separator]) for sequence in sequences), np.uint8
    ).astype(np.int64)
    text[text == separator] = -1
    rules: list[tuple[int, int]] = []
    while True:
        left = text[:-1]
        right = text[1:]
        index = np.arange(max(len(text) - 1, 0))
        run_start = np.maximum.accumulate(np.where(left != np.roll(left, 1), index, 0))
        starts = index[
            (left >= 0)
            & (right >= 0)
            & ((left != right) | ((index - run_start) % 2 == 0))
        ]
        pairs, inverse, counts = np.unique(
            left[starts] << 32 | right[starts], return_inverse=True, return_counts=True
        )
        frequent = np.flatnonzero(counts >= max(2, counts.max(initial=0) // 2))
        if not len(frequent):
            return rules, [
                part[:-1].tolist()
                for part in np.split(text, np.flatnonzero(text < 0) + 1)[:-1]
            ]

        new_symbols = np.zeros(len(pairs), np.int64)
        used_left = set()
        used_right = set()
        for pair_index in frequent[np.argsort(-counts[frequent], kind="stable")]:
            first, second = divmod(int(pairs[pair_index]), 1 << 32)
            if first not in used_right and second not in used_left:
                used_left.add(first)
                used_right.add(second)
                rules.append((first, second))
                new_symbols[pair_index] = END + len(rules)
        is_replaced = new_symbols[inverse] > 0
        text[starts[is_replaced]] = new_symbols[inverse[is_replaced]]
        text = np.delete(text, starts[is_replaced] + 1)


def advance(row: MatrixRow, matrix: Matrix) -> MatrixRow:
    """Return the min-plus product of a row vector and a matrix."""
    return _best_per_state(
        (target, cost + next_cost, (rank, next_rank), (rope, next_rope))
        for state, (cost, rank, rope) in row.items()
        for target, (next_cost, next_rank, next_rope) in matrix[state].items()
    )


def rope_to_string(rope: Rope) -> str:
    """Flatten a rope into a string."""
    leaves, stack = [], [rope]
    while stack:
        if isinstance(node := stack.pop(), str):
            leaves.append(node)
        else:
            stack += reversed(node)
    return "".join(leaves)


def _best_per_state(candidates: Iterable[tuple]) -> MatrixRow:
    """Keep the cheapest (state, cost, sort key, rope) per state, breaking ties by key, and rank the results by key."""
    best = {}
    for state, cost, key, rope in candidates:
        if state not in best or (cost, key) < best[state][:2]:
            best[state] = cost, key, rope
    ranked = sorted(best, key=lambda state: best[state][1])
    return {
        state: (best[state][0], rank, best[state][2])
        for rank, state in enumerate(ranked)
    }


def _terminal_row(state: int, symbol: int, costs: EditCosts) -> MatrixRow:
    """Build a terminal symbol's matrix row: up to two insertions (a third would cycle), then the turn's own edit."""
    role = symbol % TRUNCATED
    penalty = costs.truncated * (symbol >= TRUNCATED)
    candidates, inserted = [], ""
    for _ in range(3):
        cost, is_reply = costs.insert * len(inserted), state == AFTER_USER
        expected_role, next_state, to_case = (
            (ASSISTANT, AFTER_ASSISTANT, str.lower)
            if is_reply
            else (USER, AFTER_USER, str.upper)
        )
        if symbol != END:
            candidates.append((state, cost + costs.delete, inserted + "D"))
        elif state in (EMPTY, AFTER_ASSISTANT):
            candidates.append((EMPTY, cost, inserted))
        if symbol < UNUSABLE:
            edit_cost, edit = (
                (0, "K") if role == expected_role else (costs.rerole, to_case("R"))
            )
            candidates.append((next_state, cost + penalty + edit_cost, inserted + edit))
            if role == SYSTEM and state == EMPTY:
                candidates.append((AFTER_SYSTEM, cost + penalty, "K"))
        state = next_state
        inserted = inserted + to_case("I")
    return _best_per_state(
        (target, cost, edits.upper(), edits) for target, cost, edits in candidates
    )
