"""Tests for pattern scoring operators across all layouts of the same sequences."""

import itertools
import math

import pytest

from fogtrail.analysis import occurrences
from fogtrail.analysis.gaps import score_gap_constrained_patterns
from fogtrail.analysis.influence import (
    compute_event_sensitivities,
    prioritize_events_for_review,
)
from fogtrail.analysis.overlap import compute_joint_support
from fogtrail.analysis.successions import (
    direct_successions,
    compute_last_item_probabilities,
)
from fogtrail.operators.support import containment, score_items
from tests import model, samples
from tests.comparing import assert_rows_equal

SEQUENCES = samples.random_sequences(seed=5)
PATTERNS = {
    text: model.parse(text)
    for text in ("a", "a,b", "a|a", "b|c", "a,c|b", "c|a,b", "a|b|a", "b|b|b|c", "a|x")
}


def expected_sequence_scores(score_fn) -> list[tuple]:
    """Return ``(sid, pattern, score)`` for each sequence and pattern, omitting zero or empty scores."""
    rows = (
        (sid, text, score_fn(sequence, pattern))
        for sid, sequence in SEQUENCES.items()
        for text, pattern in PATTERNS.items()
    )
    return [row for row in rows if row[2]]


@pytest.fixture
def given(spark, layout):
    return samples.database(spark, SEQUENCES).stored(), samples.create_patterns_df(
        spark, [*PATTERNS, "a|a"]
    )


def test_containment_matches_worked_example(spark):
    sequence = [
        model.Event(1, frozenset("ABC"), 0.4),
        model.Event(2, frozenset("AC"), 0.8),
        model.Event(3, frozenset("BD"), 0.5),
    ]
    expected = {
        "D": 0.5,
        "C|D": 0.44,
        "B,C": 0.4,
        "A|C|D": 0.16,
        "A,B|C": 0.32,
        "A,C": 0.88,
        "A|B": 0.44,
    }
    scores_df = containment(
        samples.database(spark, {1: sequence}),
        samples.create_patterns_df(spark, [*expected, "E|A"]),
    )
    assert_rows_equal(scores_df.drop("sid"), expected.items())


def test_containment(given):
    assert_rows_equal(containment(*given), expected_sequence_scores(model.probability))


def test_containment_joins_patterns_above_broadcast_limit(spark, limits):
    with limits(whole_rows=8, block_events=3, broadcast_bytes=200):
        scores_df = containment(
            samples.database(spark, SEQUENCES),
            samples.create_patterns_df(spark, PATTERNS),
        )
        assert_rows_equal(scores_df, expected_sequence_scores(model.probability))


def test_containment_is_empty_without_patterns(spark, given):
    assert containment(given[0], samples.create_patterns_df(spark, [])).count() == 0


def test_tiny_probabilities_retain_precision(spark):
    database = samples.database(
        spark, samples.parse_sequences("1:a;2:a;3:b", prob=1e-30)
    )
    assert score_items(database.events()).where(
        "pattern = 'a'"
    ).first().prob == pytest.approx(2e-30, rel=1e-12, abs=0)
    scores_df = containment(database, samples.create_patterns_df(spark, ["a|b"]))
    assert scores_df.first().prob == pytest.approx(2e-60, rel=1e-12, abs=0)


def test_most_probable_matches_reference_existing_events(given):
    actual = occurrences.find_most_probable_matches(*given).collect()
    assert_rows_equal(
        [row[:3] for row in actual], expected_sequence_scores(model.best_match)
    )
    for row in actual:
        matched_events = [
            event for event in SEQUENCES[row.sid] if event.eid in row.eids
        ]
        assert row.eids == [
            event.eid
            for event in model.matches(matched_events, PATTERNS[row.pattern])[0]
        ]
        assert math.prod(event.prob for event in matched_events) == pytest.approx(
            row.match_prob
        )


def test_expected_repeats(given):
    assert_rows_equal(
        occurrences.compute_expected_repeats(*given),
        expected_sequence_scores(model.repeats),
    )


def test_completion_times(given):
    def mean_completion_time(pattern):
        weighted_times = (
            weight * (min(match[-1].eid for match in matches) - sequence[0].eid)
            for sequence in SEQUENCES.values()
            for world, weight in model.enumerate_possible_worlds(sequence)
            if (matches := model.matches(world, pattern))
        )
        return sum(weighted_times) / model.support(SEQUENCES, pattern)

    expected = [
        (text, model.support(SEQUENCES, p), mean_completion_time(p))
        for text, p in PATTERNS.items()
        if model.support(SEQUENCES, p)
    ]
    assert_rows_equal(occurrences.compute_completion_times(*given), expected)


def test_first_alerts(given):
    def find_first_alert(sequence, pattern):
        return [
            (e.eid, prob)
            for e, prob in zip(sequence, model.history(sequence, pattern)[1:])
            if prob >= 0.5
        ][:1]

    assert_rows_equal(
        occurrences.find_first_alerts(*given, 0.5),
        [
            (sid, text, *alerts[0])
            for sid, text, alerts in expected_sequence_scores(find_first_alert)
        ],
    )


def test_gap_constrained_containment(given):
    expected = [
        (sid, text, gap, prob)
        for gap in (1, 3, 50)
        for sid, text, prob in expected_sequence_scores(
            lambda sequence, pattern: model.gap_constrained_probability(
                sequence, pattern, gap
            )
        )
    ]
    assert_rows_equal(score_gap_constrained_patterns(*given, [1, 3, 50]), expected)


def test_gap_constrained_matches_are_tracked_across_many_segments(spark, limits):
    sequences = model.group(
        (1, eid, "abc"[eid * eid % 7 % 3], 0.1) for eid in range(-70, 90)
    )
    with limits(whole_rows=10, block_events=4, fan_in=4):
        actual_df = score_gap_constrained_patterns(
            samples.database(spark, sequences),
            samples.create_patterns_df(spark, ["a|b", "b|c|b"]),
            [2],
        )
        assert_rows_equal(
            actual_df,
            [
                (
                    1,
                    p,
                    2,
                    model.gap_constrained_probability(sequences[1], model.parse(p), 2),
                )
                for p in ("a|b", "b|c|b")
            ],
        )


def test_gap_separated_segments_are_independent_regardless_of_split_points(
    spark, limits
):
    eids = [eid for eid in range(-150, 150) if eid % 23 < 15]
    sequences = model.group((1, eid, "abc"[eid * eid % 11 % 3], 0.07) for eid in eids)
    patterns = ("a", "a|b", "b|b", "b|c|a")
    gaps = (1, 4, 10**6)
    with limits(whole_rows=10, block_events=5):
        actual_df = score_gap_constrained_patterns(
            samples.database(spark, sequences),
            samples.create_patterns_df(spark, patterns),
            gaps,
        )
        expected = [
            (
                1,
                p,
                g,
                model.gap_constrained_probability(sequences[1], model.parse(p), g),
            )
            for p in patterns
            for g in (1, 4)
        ]
        expected += [
            (1, p, gaps[2], model.probability(sequences[1], model.parse(p)))
            for p in patterns
        ]
        assert_rows_equal(actual_df, [row for row in expected if row[-1]])


def test_joint_support(given):
    expected = []
    for left, right in itertools.combinations_with_replacement(sorted(PATTERNS), 2):
        pair = PATTERNS[left], PATTERNS[right]
        joint = sum(
            model.joint_probability(sequence, *pair) for sequence in SEQUENCES.values()
        )
        if joint >= 1.2:
            expected.append(
                (
                    left,
                    right,
                    joint,
                    joint / (sum(model.support(SEQUENCES, p) for p in pair) - joint),
                )
            )
    assert_rows_equal(compute_joint_support(*given), expected)


def test_directly_follows_graph_and_last_items_match_possible_worlds(given):
    counts, last_item_probs = {}, {}
    for sid, sequence in SEQUENCES.items():
        for world, weight in model.enumerate_possible_worlds(sequence):
            for prev_event, next_event in itertools.pairwise(world):
                for pair in itertools.product(prev_event.items, next_event.items):
                    counts[pair] = counts.get(pair, 0) + weight
            for item in world[-1].items if world and weight else ():
                last_item_probs[sid, item] = (
                    last_item_probs.get((sid, item), 0) + weight
                )
    assert_rows_equal(
        direct_successions(given[0], 0).drop("rate"),
        [(*pair, count) for pair, count in counts.items()],
    )
    assert_rows_equal(
        compute_last_item_probabilities(given[0].blocks),
        [(*key, weight) for key, weight in last_item_probs.items()],
    )


def test_sensitivities_match_forcing_each_event_present_and_absent(given):
    expected = [
        (sid, text, event.eid, event.prob, sensitivity)
        for sid, sequence in SEQUENCES.items()
        for text, pattern in PATTERNS.items()
        for event, sensitivity in model.event_influences(sequence, pattern)
        if sensitivity > 1e-11
    ]
    assert_rows_equal(
        compute_event_sensitivities(*given).where("swing > 1e-11"), expected
    )


def test_review_priorities_count_duplicate_patterns_and_skip_certain_events(spark):
    sequence = [
        model.Event(eid, frozenset(item), p)
        for eid, item, p in [(1, "a", 0.5), (2, "a", 0.8), (3, "b", 1.0)]
    ]
    database = samples.database(spark, {1: sequence})
    patterns_df = samples.create_patterns_df(spark, ["a|b", "a|b"])
    first_row = (1, 1, 0.5, 0.4, 0.02)
    second_row = (1, 2, 0.8, 1.0, 0.08)
    assert_rows_equal(
        prioritize_events_for_review(database, patterns_df), [first_row, second_row]
    )
    assert_rows_equal(
        prioritize_events_for_review(database, patterns_df, min_drop=0.08), [second_row]
    )
