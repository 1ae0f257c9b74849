"""Synthetic chat turns and an exhaustive-search reference for conversation repair."""

import random
import re
from functools import cache
from itertools import pairwise

from tablewright.llm.turn_edits import EditCosts

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"

_ROLES = (
    ["user"] * 4
    + ["assistant"] * 4
    + ["system", "system", "tool", "admin", "User", "", None]
)
_EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\x0b\x0c\r\n",
    "Again.",
    "Again.",
    "cut of",
    "Why? \n",
    "好。",
    "\xa0",
]


def random_turns(conv_id, n_turns, seed):
    rng, rows = random.Random(seed), []
    for n in range(n_turns):
        turn = rng.choice([n, n, n, n + 3, n // 2, None])
        text = rng.choice(_EDGE_CASE_TEXTS) if rng.random() < 0.3 else f"Line {n}!"
        rows += [(conv_id, turn, rng.choice(_ROLES), text)] * rng.choice([1] * 9 + [2])
    return rows


def reference_repair(rows, costs=EditCosts()):
    """Return one conversation's summary (counts, cost, audit) and repaired (role, text) turns."""
    filled = [(turn, role or "", text or "") for _, turn, role, text in rows]
    messages = [
        row[1:]
        for row in sorted(filled, key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
    ]
    defects = []
    for pos, (role, text) in enumerate(messages):
        visible_chars = re.findall(r"[^ \t-\r]", text)
        if not visible_chars or (role, text) in messages[:pos]:
            defects.append("duplicate" if visible_chars else "blank")
        else:
            defects.append(None if visible_chars[-1] in ".!?" else "truncated")

    @cache
    def find_best_repair(pos, prev_role, n_inserted):
        """Return the minimum (cost, audit, turns) from ``pos``, given the previous role's initial."""
        candidates = (
            [(0, "", ())] if pos == len(messages) and prev_role in ("", "a") else []
        )

        def add_candidate(edit, cost, role, text, *next_state):
            if prev_role + role[:1] in ("s", "u", "su", "ua", "au") and role:
                suffix = find_best_repair(next_state[0], role[0], next_state[1])
                if suffix:
                    candidates.append(
                        (cost + suffix[0], edit + suffix[1], ((role, text), *suffix[2]))
                    )

        for role in ("user", "assistant") if n_inserted < 3 else ():
            add_candidate("I", costs.insert, role, "", pos, n_inserted + 1)
        if pos < len(messages):
            cost, audit, turns = find_best_repair(pos + 1, prev_role, 0)
            candidates.append((cost + costs.delete, "D" + audit, turns))
            if defects[pos] in (None, "truncated"):
                penalty = costs.truncated if defects[pos] else 0
                add_candidate("K", penalty, *messages[pos], pos + 1, 0)
                for role in ("user", "assistant"):
                    add_candidate(
                        "R", penalty + costs.rerole, role, messages[pos][1], pos + 1, 0
                    )
        return min(candidates, default=None)

    for pos in reversed(range(len(messages))):
        for prev_role in ("", "s", "u", "a"):
            find_best_repair(pos, prev_role, 0)
    cost, audit, turns = find_best_repair(0, "", 0)
    turn_numbers = {turn for turn, _, _ in filled} - {None}
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_invalid_transitions = sum(
        a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in pairwise(messages)
    )
    defect_counts = map(defects.count, ("blank", "duplicate", "truncated"))
    return (n_gaps, *defect_counts, n_invalid_transitions, cost, audit), list(turns)
