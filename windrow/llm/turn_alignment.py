"""Find the minimum-cost edits that make turns alternate, by aligning their roles with the grammar `(s?(ua)+)?`.

The grammar has one string per length. Turns are aligned with each length that could still improve on the best repair
(Wagner and Fischer, 1974), within the diagonal band that its cost allows (Ukkonen, 1985). The `audit` is an edit script
with one initial per edit. Ties on cost are broken by the lexicographically smallest edit script.

Each turn is encoded in `marks` as two characters: its role initial (s, u, a, or x for any other) and its defect code.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import lru_cache
from itertools import product
from string import ascii_lowercase
from typing import NamedTuple

SOUND = "-"
BLANK = "B"
DUPLICATE = "D"
TRUNCATED = "T"

# The cost of each edit, and the penalty for a truncated turn that is not deleted.
DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
EDIT_COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATION_COST = 1

# Lower bound on the cost of an off-diagonal step, net of truncation penalties.
_MIN_OFF_DIAGONAL_COST = min(EDIT_COSTS[INSERT], EDIT_COSTS[DELETE] - TRUNCATION_COST)

# The state is the last role initial of the repaired prefix (initially empty). Later turns depend on nothing else.
_STATES = ("", "s", "u", "a")
_FINAL_STATES = ("", "a")

# Order-preserving codes for a chunk's edit scripts. At most one letter is needed per pair of states.
TRANSITION_CODES = ascii_lowercase[: len(_STATES) ** 2]


class RepairOption(NamedTuple):
    """The minimum-cost repair of a sequence of turns from state `before` to state `after`."""

    cost: int
    audit: str
    before: str
    after: str


@lru_cache(maxsize=1 << 14)
def options(marks: str, is_first: bool, is_last: bool) -> list[RepairOption]:
    """Return a conversation chunk's best repair for each possible state transition. A full conversation has only one."""
    turns = [
        (role, defect == TRUNCATED)
        for role, defect in zip(marks[::2], marks[1::2])
        if defect in (SOUND, TRUNCATED)
    ]
    end_state_groups = [_FINAL_STATES] if is_last else [(state,) for state in _STATES]
    repairs = []
    for start_state, end_states in product(
        _STATES[:1] if is_first else _STATES, end_state_groups
    ):
        if targets := [
            target
            for target in _valid_continuations(start_state, turns)
            if (start_state + target)[-1:] in end_states
        ]:
            cost, edit_script, target = _find_best_alignment(turns, targets)
            cost += EDIT_COSTS[DELETE] * (len(marks) // 2 - len(turns))
            repairs.append(
                RepairOption(
                    cost,
                    _with_required_deletions(edit_script, marks[1::2]),
                    start_state,
                    (start_state + target)[-1:],
                )
            )
    return repairs


def chain(pieces: Sequence[list[RepairOption]]) -> list[RepairOption]:
    """Combine the repair options of consecutive chunks. For a full conversation, the minimum option is its repair.

    The result is exact, including tie-breaks: no edit script for a chunk is a prefix of another with the same cost.
    """
    if len(pieces) == 1:
        return pieces[0]
    best: dict[tuple[str, str], RepairOption] = {}
    for left, right in product(
        chain(pieces[: len(pieces) // 2]), chain(pieces[len(pieces) // 2 :])
    ):
        if left.after == right.before:
            combined = RepairOption(
                left.cost + right.cost,
                left.audit + right.audit,
                *(transition := (left.before, right.after)),
            )
            best[transition] = min(combined, best.get(transition, combined))
    return list(best.values())


def abbreviated_options(
    marks: str, is_first: bool, is_last: bool
) -> tuple[list[str], list[RepairOption]]:
    """Return a chunk's sorted edit scripts, and its `options` with each script replaced by one of `TRANSITION_CODES`.

    Insertions after the chunk's last turn are deferred to the next chunk. No script is then a prefix of another, so
    concatenated codes sort in the same order as the concatenated scripts.
    """
    candidates = [
        option
        for option in options(marks, is_first, is_last)
        if is_last or not option.audit.endswith(INSERT)
    ]
    edit_scripts = sorted({option.audit for option in candidates})
    return edit_scripts, [
        option._replace(audit=TRANSITION_CODES[edit_scripts.index(option.audit)])
        for option in candidates
    ]


def _valid_continuations(state: str, turns: Sequence[tuple[str, bool]]) -> set[str]:
    """Return role sequences that can follow `state`. Optimal repairs insert at most once per turn and at each end."""
    longest = [("au" if state == "u" else "ua") * (len(turns) + 1)]
    if not state and any(role == "s" for role, _ in turns):
        longest.append("s" + longest[0])
    return {target[:length] for target in longest for length in range(len(target) + 1)}


def _find_best_alignment(
    turns: Sequence[tuple[str, bool]], targets: list[str]
) -> tuple[int, str, str]:
    """Return the best (cost, edit script, target), starting from the closest-length target with no system turn."""

    def length_difference(target: str) -> int:
        return abs(len(target) - len(turns))

    base_cost = TRUNCATION_COST * sum(truncated for _, truncated in turns)
    best = _align_banded(
        turns,
        min(
            targets,
            key=lambda target: (target.startswith("s"), length_difference(target)),
        ),
        margin=0,
    )
    for target in sorted(targets, key=length_difference):
        off_diagonal_budget = (
            best[0] - base_cost
        ) // _MIN_OFF_DIAGONAL_COST - length_difference(target)
        if off_diagonal_budget < 0:
            break
        best = min(best, _align_banded(turns, target, off_diagonal_budget // 2))
    return best


def _align_banded(
    turns: Sequence[tuple[str, bool]], target: str, margin: int
) -> tuple[int, str, str]:
    """Return the best alignment in the band between the start and end diagonals, widened by `margin` on each side.

    The DP table is filled backwards, so the traceback runs forwards and can pick the smallest edit code at each step.
    """
    n = len(turns)
    m = len(target)
    unreachable = (math.inf, "")
    min_diagonal = min(m - n, 0) - margin
    max_diagonal = max(m - n, 0) + margin
    table = [[unreachable] * (m + 2) for _ in range(n + 2)]
    table[n][m] = (0, "")
    for i in range(n, -1, -1):
        row, next_row = table[i], table[i + 1]
        for j in range(min(i + max_diagonal, m), max(i + min_diagonal, 0) - 1, -1):
            best = min(
                row[j],
                (next_row[j][0] + EDIT_COSTS[DELETE], DELETE),
                (row[j + 1][0] + EDIT_COSTS[INSERT], INSERT),
            )
            if i < n and j < m and (target[j] != "s" or turns[i][0] == "s"):
                edit = KEEP if turns[i][0] == target[j] else REROLE
                best = min(
                    best,
                    (
                        next_row[j + 1][0]
                        + EDIT_COSTS[edit]
                        + TRUNCATION_COST * turns[i][1],
                        edit,
                    ),
                )
            row[j] = best
    edit_script, i, j = "", 0, 0
    while edit := table[i][j][1]:
        edit_script = edit_script + edit
        i = i + (edit != INSERT)
        j = j + (edit != DELETE)
    return table[0][0][0], edit_script, target


def _with_required_deletions(edit_script: str, defects: str) -> str:
    """Add deletions for blank and duplicate turns, each before any adjacent insertion since that order sorts first."""
    edits, merged = iter(edit_script), ""
    for defect in defects:
        if defect in (BLANK, DUPLICATE):
            merged += DELETE
            continue
        while (edit := next(edits)) == INSERT:
            merged += edit
        merged += edit
    return merged + "".join(edits)
