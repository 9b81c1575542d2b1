"""Pure Python reference implementation that shares no code with the library.

A sequence is a list of ``Event`` in eid order, and a pattern is a tuple of sorted item tuples.
``test_model`` validates the optimizations here against brute-force enumeration of possible worlds.
"""

from __future__ import annotations

import itertools
import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

TIE_TOLERANCE = 5e-10


class Event(NamedTuple):
    eid: int
    items: frozenset
    prob: float


def parse(text: str | None) -> tuple | None:
    """Parse ``text`` into a pattern, or return None if it is malformed."""
    elements = [element.split(",") for element in (text or "").split("|")]
    return (
        None
        if any("" in element for element in elements)
        else tuple(tuple(sorted(set(e))) for e in elements)
    )


def spell(pattern: tuple) -> str:
    return "|".join(",".join(element) for element in pattern)


def length(pattern: tuple) -> int:
    return sum(map(len, pattern))


def remove_item(pattern: tuple, element_index: int, item_index: int) -> tuple:
    elements = [list(element) for element in pattern]
    del elements[element_index][item_index]
    return tuple(tuple(element) for element in elements if element)


def has_repeat(pattern: tuple) -> bool:
    return any(a[-1] == b[0] for a, b in itertools.pairwise(pattern))


def is_valid_item(item: str | None) -> bool:
    return bool(item) and "," not in item and "|" not in item


def is_usable(row: dict) -> bool:
    return (
        None not in (row["sid"], row["eid"], row["prob"])
        and 0 < row["prob"] <= 1
        and is_valid_item(row["item"])
    )


def group(rows: Iterable[tuple]) -> dict:
    """Group ``(key, eid, item, prob)`` rows into one sequence per key."""
    events_by_key = defaultdict(lambda: defaultdict(list))
    for key, eid, item, prob in rows:
        events_by_key[key][eid].append((item, prob))
    return {
        key: [
            Event(
                eid, frozenset(i for i, _ in item_probs), max(p for _, p in item_probs)
            )
            for eid, item_probs in sorted(events.items())
        ]
        for key, events in events_by_key.items()
    }


def parse_eid(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch("[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
        else None
    )


def read_triple(line: str | None) -> tuple | None:
    sid, eid, item, *_ = (line or "").split(" ") + ["", ""]
    is_complete = sid and item and parse_eid(eid) is not None
    is_valid = (
        is_complete and not set(item) & set(",|:;") and not set(line) & set("\r\n")
    )
    return (sid, parse_eid(eid), item) if is_valid else None


def parse_sequence_line(line: str | None) -> tuple[str, list]:
    """Return the parse status of a sequence line and its ``(eid, item)`` pairs (empty if rejected)."""
    if not (line or "").strip(" "):
        return "blank", []
    if set(line) & set("|\r\n"):
        return "bad_character", []
    fields = [(event + ":").split(":") for event in line.rstrip(";").split(";")]
    eids = [parse_eid(f[0]) for f in fields]
    item_lists = [f[1].rstrip(",").split(",") for f in fields]
    if None in eids:
        return "bad_eid", []
    if any("" in items for items in item_lists):
        return "bad_item", []
    is_normalized = eids == sorted(set(eids)) and all(
        len(items) == len(set(items)) for items in item_lists
    )
    return "ok" if is_normalized else "repairable", [
        (eid, item) for eid, items in zip(eids, item_lists) for item in items
    ]


def enumerate_possible_worlds(
    sequence: list[Event],
) -> Iterator[tuple[list[Event], float]]:
    """Yield every possible world (subset of events) with its probability."""
    for mask in itertools.product((False, True), repeat=len(sequence)):
        weight = math.prod(
            event.prob if is_present else 1 - event.prob
            for event, is_present in zip(sequence, mask)
        )
        yield list(itertools.compress(sequence, mask)), weight


def matches(
    events: list[Event], pattern: tuple, max_gap: float = math.inf
) -> list[tuple[Event, ...]]:
    """Return all occurrences of the pattern that satisfy ``max_gap``, each with one event per element."""
    return [
        candidate
        for candidate in itertools.combinations(events, len(pattern))
        if all(
            event.items.issuperset(element)
            for event, element in zip(candidate, pattern)
        )
        and all(b.eid - a.eid <= max_gap for a, b in itertools.pairwise(candidate))
    ]


def run(sequence: list[Event], initial_state, transition: Callable) -> Iterator[dict]:
    """Yield an automaton's state distribution before the first event and after each event."""
    states = {initial_state: 1.0}
    yield states
    for event in sequence:
        next_states = defaultdict(float)
        for state, weight in states.items():
            target = transition(state, event)
            next_states[state] += weight * (1 - event.prob * (target != state))
            next_states[target] += weight * event.prob * (target != state)
        states = {state: weight for state, weight in next_states.items() if weight > 0}
        yield states


def advance(pattern: tuple) -> Callable:
    """Return a transition function that greedily matches each element to the first event containing it."""
    return lambda n_matched, event: n_matched + (
        n_matched < len(pattern) and event.items.issuperset(pattern[n_matched])
    )


def history(sequence: list[Event], pattern: tuple) -> list[float]:
    """Return the pattern's probability before the first event and after each event."""
    return [
        states.get(len(pattern), 0.0) for states in run(sequence, 0, advance(pattern))
    ]


def probability(sequence: list[Event], pattern: tuple) -> float:
    state_probs = [1.0] + [0.0] * len(pattern)
    for _, items, prob in sequence:
        for i in reversed(range(len(pattern))):
            if state_probs[i] and items.issuperset(pattern[i]):
                state_probs[i + 1] += state_probs[i] * prob
                state_probs[i] *= 1 - prob
    return state_probs[-1]


def event_influences(
    sequence: list[Event], pattern: tuple
) -> Iterator[tuple[Event, float]]:
    """Yield each event with its influence: P(pattern | event present) - P(pattern | event absent)."""
    for index, event in enumerate(sequence):
        before = sequence[:index]
        after = sequence[index + 1 :]
        prob_if_present = probability(
            [*before, event._replace(prob=1.0), *after], pattern
        )
        yield event, prob_if_present - probability(before + after, pattern)


def joint_probability(sequence: list[Event], left: tuple, right: tuple) -> float:
    transitions = advance(left), advance(right)
    *_, states = run(
        sequence,
        (0, 0),
        lambda state, event: (
            transitions[0](state[0], event),
            transitions[1](state[1], event),
        ),
    )
    return states.get((len(left), len(right)), 0.0)


def gap_constrained_probability(
    sequence: list[Event], pattern: tuple, max_gap: int
) -> float:
    def transition(prefix_ends, event):
        if prefix_ends == "done":
            return prefix_ends
        prefix_ends = [
            end if end is not None and event.eid - end <= max_gap else None
            for end in prefix_ends
        ]
        matched = [
            end is not None and event.items.issuperset(element)
            for end, element in zip([0, *prefix_ends], pattern)
        ]
        return (
            "done"
            if matched[-1]
            else tuple(
                event.eid if is_match else end
                for is_match, end in zip(matched, prefix_ends)
            )
        )

    relevant_events = [
        event for event in sequence if any(map(event.items.issuperset, pattern))
    ]
    *_, states = run(relevant_events, (None,) * (len(pattern) - 1), transition)
    return states.get("done", 0.0)


def repeats(sequence: list[Event], pattern: tuple) -> float:
    states = run(
        sequence,
        0,
        lambda n_matched, event: advance(pattern)(n_matched, event) % len(pattern),
    )
    return sum(
        prev_states.get(len(pattern) - 1, 0) * event.prob
        for prev_states, event in zip(states, sequence)
        if event.items.issuperset(pattern[-1])
    )


def best_match(sequence: list[Event], pattern: tuple) -> float:
    max_probs = [1.0] + [0.0] * len(pattern)
    for event in sequence:
        for i in reversed(range(len(pattern))):
            if event.items.issuperset(pattern[i]):
                max_probs[i + 1] = max(max_probs[i + 1], max_probs[i] * event.prob)
    return max_probs[-1]


def scores(sequences: dict, pattern: tuple) -> dict:
    return {
        key: prob
        for key, sequence in sequences.items()
        if (prob := probability(sequence, pattern)) > 0
    }


def support(sequences: dict, pattern: tuple) -> float:
    return math.fsum(scores(sequences, pattern).values())


def mine(
    sequences: dict,
    min_support: float,
    max_length: int = 20,
    allow_repeats: bool = False,
) -> dict:
    """Return the support of each frequent pattern, growing patterns item by item in the sequences containing them."""
    events_by_item = {key: defaultdict(set) for key in sequences}
    for key, sequence in sequences.items():
        for event in sequence:
            for item in event.items:
                events_by_item[key][item].add(event)

    supports, level = {}, {(): list(sequences)}
    for _ in range(max_length):
        candidates = defaultdict(dict)
        for pattern, keys in level.items():
            children = {}
            for key in keys:
                for item in events_by_item[key]:
                    if item not in children:
                        children[item] = [
                            child
                            for child in _extend_pattern(pattern, item)
                            if (allow_repeats or not has_repeat(child))
                            and remove_item(child, 0, 0) in level
                        ]
                    for child in children[item]:
                        relevant_events = sorted(
                            set().union(
                                *(events_by_item[key][element[0]] for element in child)
                            )
                        )
                        if (prob := probability(relevant_events, child)) > 0:
                            candidates[child][key] = prob
        level = {
            child: probs
            for child, probs in candidates.items()
            if math.fsum(probs.values()) >= min_support - TIE_TOLERANCE
        }
        supports |= {child: math.fsum(probs.values()) for child, probs in level.items()}
    return supports


def _extend_pattern(pattern: tuple, item: str) -> Iterator[tuple]:
    yield (*pattern, (item,))
    if pattern and item > pattern[-1][-1]:
        yield (*pattern[:-1], (*pattern[-1], item))
