"""Pure-Python reference implementations of conversation repair: brute-force search and dynamic programming."""

import hashlib
import re
from collections import defaultdict
from itertools import pairwise, product

_VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")
_NEXT_ROLES = {"": "su", "s": "u", "u": "a", "a": "u"}
_INSERTIONS = [("I", 5, (role, "")) for role in ("user", "assistant")]


def expected_summaries(messages, solver):
    """Yield summary rows for (conv_id, turn, role, text) messages, using ``solver`` to find the minimum-cost edits."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in messages:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, rows in conversations.items():
        turn_ids, turns = {turn for has_turn_id, turn, *_ in rows if has_turn_id}, [
            row[2:] for row in sorted(rows)
        ]
        faults = [_fault(row, turns[:position]) for position, row in enumerate(turns)]
        cost, edit_ops, repaired = solver(
            [_candidate_edits(row, fault) for row, fault in zip(turns, faults)]
        )
        yield (
            conv_id,
            max(turn_ids) - min(turn_ids) + 1 - len(turn_ids) if turn_ids else 0,
            *map(faults.count, ["blank", "duplicate", "truncated"]),
            sum(
                role[:1] + next_role[:1] not in ("su", "ua", "au")
                for (role, _), (next_role, _) in pairwise(turns)
            ),
            cost,
            edit_ops,
            hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
        )


def by_trying_all(choices):
    insert_options = [
        [],
        *([edit] for edit in _INSERTIONS),
        *map(list, product(_INSERTIONS, repeat=2)),
    ]
    slots = [
        insert_options,
        *(
            slot
            for edits in choices
            for slot in ([[edit] for edit in edits], insert_options)
        ),
    ]
    results = (_evaluate_edit_script(sum(script, [])) for script in product(*slots))
    return min(
        result
        for result in results
        if _VALID_ROLE_SEQUENCE.fullmatch(
            "".join(role[:1] or "?" for role, _ in result[2])
        )
    )


def row_by_row(choices):
    def apply_edits(best, edits, is_optional):
        candidates = list(best.items()) if is_optional else []
        for (last_role, (cost, edit_ops, turns)), (op, edit_cost, turn) in product(
            best.items(), edits
        ):
            if turn is None:
                candidates.append((last_role, (cost + edit_cost, edit_ops + op, turns)))
            elif (turn[0][:1] or "?") in _NEXT_ROLES[last_role]:
                candidates.append(
                    (turn[0][0], (cost + edit_cost, edit_ops + op, [*turns, turn]))
                )
        return dict(
            sorted(candidates, key=lambda candidate: candidate[1], reverse=True)
        )

    best = {"": (0, "", [])}
    for edits in [*choices, [("", 0, None)]]:
        best = apply_edits(
            apply_edits(apply_edits(best, _INSERTIONS, True), _INSERTIONS, True),
            edits,
            False,
        )
    return min(best[last_role] for last_role in ("", "a"))


def _fault(row, previous_rows):
    text = row[1].strip(" \t\n\v\f\r")
    return (
        "blank"
        if not text
        else (
            "duplicate"
            if row in previous_rows
            else "truncated" if text[-1] not in ".!?" else None
        )
    )


def _candidate_edits(row, fault):
    if fault in ("blank", "duplicate"):
        return [("D", 2, None)]
    penalty = 5 * (fault == "truncated")
    role_changes = [
        ("R", 1 + penalty, (role, row[1])) for role in ("user", "assistant")
    ]
    return [("D", 2, None), ("K", penalty, row), *role_changes]


def _evaluate_edit_script(script):
    ops, costs, turns = zip(*script)
    return sum(costs), "".join(ops), [turn for turn in turns if turn]
