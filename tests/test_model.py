"""Tests that the reference model agrees with brute-force enumeration of all possible worlds."""

import itertools
import math

import pytest

from tests import model, samples

SEQUENCES = samples.random_sequences(seed=1, n=8, most_events=7)
PATTERNS = [
    model.parse(text) for text in ("a", "a,b", "a|a", "a|b", "a,b|c", "b|a,c", "a|b|a")
]


def expected_value(sequence, value_fn) -> float:
    return sum(
        weight * value_fn(world)
        for world, weight in model.enumerate_possible_worlds(sequence)
    )


def count_max_repeats(events, pattern) -> int:
    suffixes = (
        [event for event in events if event.eid > match[-1].eid]
        for match in model.matches(events, pattern)
    )
    return max(
        (1 + count_max_repeats(suffix, pattern) for suffix in suffixes), default=0
    )


@pytest.mark.parametrize("pattern", PATTERNS, ids=model.spell)
def test_reference_model_matches_possible_world_enumeration(pattern):
    other_pattern = model.parse("c|a")
    for sequence in SEQUENCES.values():
        cases = [
            (
                model.probability(sequence, pattern),
                lambda world: bool(model.matches(world, pattern)),
            ),
            (
                model.history(sequence, pattern)[-1],
                lambda world: bool(model.matches(world, pattern)),
            ),
            (
                model.gap_constrained_probability(sequence, pattern, 3),
                lambda world: bool(model.matches(world, pattern, 3)),
            ),
            (
                model.repeats(sequence, pattern),
                lambda world: count_max_repeats(world, pattern),
            ),
            (
                model.joint_probability(sequence, pattern, other_pattern),
                lambda world: bool(
                    model.matches(world, pattern)
                    and model.matches(world, other_pattern)
                ),
            ),
        ]
        for actual, value_fn in cases:
            assert actual == pytest.approx(expected_value(sequence, value_fn))
        match_probs = [
            math.prod(event.prob for event in match)
            for match in model.matches(sequence, pattern)
        ]
        assert model.best_match(sequence, pattern) == pytest.approx(
            max(match_probs, default=0)
        )


@pytest.mark.parametrize("allow_repeats", [False, True])
def test_mining_matches_exhaustive_search(allow_repeats):
    pattern_strings = (
        "".join(parts)[1:]
        for n in range(1, 5)
        for parts in itertools.product(",|", "abc", repeat=n)
    )
    patterns = {
        p
        for p in map(model.parse, pattern_strings)
        if allow_repeats or not model.has_repeat(p)
    }
    supports = {pattern: model.support(SEQUENCES, pattern) for pattern in patterns}
    frequent_patterns = {
        pattern: support for pattern, support in supports.items() if support >= 0.77
    }
    assert model.mine(SEQUENCES, 0.77, 4, allow_repeats) == pytest.approx(
        frequent_patterns
    )
