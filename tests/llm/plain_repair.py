"""Pure-Python reference for conversation repair. Searches edit sequences, independently of the alignment algorithm."""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from hashlib import sha256
from itertools import pairwise

_ALLOWED_NEXT_ROLES = {"": "su", "s": "u", "u": "a", "a": "u"}


def reference_repair(rows: list[tuple]) -> dict:
    """Repair (conv_id, turn, role, text) rows. Return the report values and repaired (role, text) pairs by conv_id."""
    conversations = defaultdict(list)
    for conv_id, *turn in rows:
        conversations[conv_id].append(turn)
    return {
        conv_id: _repair_conversation(sorted(turns, key=_nulls_first_key))
        for conv_id, turns in conversations.items()
    }


def hash_transcript(repaired: list[tuple]) -> str:
    return sha256(
        "\n".join(f"{role}:{text}" for role, text in repaired).encode()
    ).hexdigest()


def _nulls_first_key(values: list) -> list:
    return [(value is not None, value) for value in values]


def _repair_conversation(turns: list) -> tuple[tuple, list]:
    messages = [(role, text) for _, role, text in turns]
    faults = [
        _classify_fault(role, text, messages[:index])
        for index, (role, text) in enumerate(messages)
    ]
    turn_numbers = {turn_number for turn_number, _, _ in turns} - {None}
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_illegal_transitions = sum(
        a + b not in ("su", "ua", "au")
        for a, b in pairwise((role or "")[:1] for role, _ in messages)
    )
    cost, audit, repaired = _find_min_cost_repair(messages, faults)
    assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in repaired))
    return (
        n_gaps,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        n_illegal_transitions,
        cost,
        audit,
    ), repaired


def _classify_fault(
    role: str | None, text: str | None, previous_messages: list
) -> str | None:
    non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text or "")
    if not non_whitespace:
        return "blank"
    return (
        "duplicate"
        if (role, text) in previous_messages
        else None if non_whitespace[-1] in ".!?" else "truncated"
    )


def _find_min_cost_repair(messages: list, faults: list) -> tuple[int, str, list]:
    """Find the minimum-cost repair with a best-first search, breaking ties by audit string."""
    queue, visited = [(0, "", 0, [])], set()
    while True:
        cost, audit, index, repaired = heapq.heappop(queue)
        last_role = repaired[-1][0][0] if repaired else ""
        if index == len(messages) and last_role in ("", "a"):
            return cost, audit, repaired
        if (index, last_role) in visited:
            continue
        visited.add((index, last_role))
        expected_role = "assistant" if last_role == "u" else "user"
        heapq.heappush(
            queue, (cost + 2, audit + "I", index, [*repaired, (expected_role, "")])
        )
        if index < len(messages):
            heapq.heappush(queue, (cost + 3, audit + "D", index + 1, repaired))
            if faults[index] in (None, "truncated"):
                (role, text), cost = messages[index], cost + (
                    faults[index] == "truncated"
                )
                heapq.heappush(
                    queue,
                    (
                        cost + 2,
                        audit + "R",
                        index + 1,
                        [*repaired, (expected_role, text)],
                    ),
                )
                if role and role[0] in _ALLOWED_NEXT_ROLES[last_role]:
                    heapq.heappush(
                        queue, (cost, audit + "K", index + 1, [*repaired, (role, text)])
                    )
