"""Find the minimum-cost edits that make a conversation's roles match ``(system? (user assistant)+)?``.

Runs the Viterbi algorithm over the grammar's four states, one turn at a time. Only a frontier of at most four
costs is carried between turns, and each turn produces two bytes of backpointers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)

# Indexed by state: the expected role, the next state, and the number of missing turns if the conversation ends.
EXPECTED_ROLE = ("user", "user", "assistant", "user")
NEXT_STATE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
MISSING_TURN_COUNTS = (0, 2, 1, 0)

EDITS = DELETE, KEEP, REROLE = "DKR"
INSERT = "I"
FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

# Unpruned states and their costs relative to the minimum, sorted lexicographically by edit script.
Frontier = tuple[tuple[int, int], ...]
INITIAL_FRONTIER: Frontier = ((START, 0),)


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. Keeping a turn is free; ``truncated`` penalizes each truncated turn retained."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(f"every change must cost something, got {self}")

    def of(self, edit: str, fault: str | None) -> int:
        if edit == DELETE:
            return self.delete
        return self.rerole * (edit == REROLE) + self.truncated * (fault == TRUNCATED)

    @property
    def hopeless(self) -> int:
        """Pruning threshold on relative cost. Any state can match another's continuation for at most this much."""
        return 2 * self.insert + max(self.insert, self.delete)


def advance(
    costs: EditCosts, frontier: Frontier, initial: str, fault: str | None
) -> tuple[Frontier, int]:
    """Process one turn and return the new frontier and backpointers (four bits per state: edit and previous state).

    Per-turn edit codes are prefix-free, so scripts can be ordered by predecessor rank, then by this turn's codes.
    Consecutive insertions are never chosen, nor is an insertion before a deletion, which could equally follow it.
    """
    best: dict[int, tuple[int, int, str, int]] = {}
    for rank, (state, cost) in enumerate(frontier):
        transitions = [(DELETE, state)]
        if fault not in (BLANK, DUPLICATE):
            for prefix, from_state in (("", state), (INSERT, NEXT_STATE[state])):
                transitions.append(
                    (
                        prefix
                        + (KEEP if initial == EXPECTED_ROLE[from_state][0] else REROLE),
                        NEXT_STATE[from_state],
                    )
                )
            if state == START and initial == "s":
                transitions.append((KEEP, AFTER_SYSTEM))
        for edit_codes, next_state in transitions:
            total_cost = (
                cost
                + costs.insert * edit_codes.count(INSERT)
                + costs.of(edit_codes[-1], fault)
            )
            path = (
                total_cost,
                rank,
                edit_codes,
                EDITS.index(edit_codes[-1]) << 2 | state,
            )
            best[next_state] = min(best.get(next_state, path), path)
    min_cost = min(path[0] for path in best.values())
    ranked = (
        (state, best[state][0] - min_cost)
        for state in sorted(best, key=lambda state: best[state][1:3])
    )
    backpointers = sum(path[3] << 4 * state for state, path in best.items())
    return tuple(entry for entry in ranked if entry[1] <= costs.hopeless), backpointers


def find_best_final_state(costs: EditCosts, frontier: Frontier) -> int:
    """Return the final state of the minimum-cost edit script, before any missing turns are appended."""
    return min(
        frontier,
        key=lambda entry: entry[1] + costs.insert * MISSING_TURN_COUNTS[entry[0]],
    )[0]


def trace_back(
    backpointers: Sequence[int], state: int
) -> tuple[int, list[tuple[int, str, int]]]:
    """Backtrack from ``state`` and return the start state and each turn's (previous state, edit, next state)."""
    steps = []
    for packed in reversed(backpointers):
        edit, prev_state = divmod(packed >> 4 * state & 15, 4)
        steps.append((prev_state, EDITS[edit], state))
        state = prev_state
    return state, steps[::-1]
