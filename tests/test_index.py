"""Tests for the occurrence index, built directly and by joining parent patterns."""

import pytest

from fogtrail.operators.index import OccurrenceIndex
from tests import model, samples
from tests.comparing import assert_rows_equal

SEQUENCES = samples.random_sequences(seed=6)
MINED_PATTERNS = model.mine(SEQUENCES, 1.0, 3, allow_repeats=True)


def get_patterns_by_length(*lengths: int) -> list[str]:
    return [
        model.spell(pattern)
        for pattern in MINED_PATTERNS
        if model.length(pattern) in lengths
    ]


def starts(patterns: list[str]) -> list[tuple]:
    return [
        (
            sid,
            pattern_text,
            event.eid,
            event.prob,
            tail_prob,
            model.probability(sequence[i:], pattern),
        )
        for pattern_text, pattern in zip(patterns, map(model.parse, patterns))
        for sid, sequence in SEQUENCES.items()
        for i, event in enumerate(sequence)
        if event.items.issuperset(pattern[0])
        and (tail_prob := model.probability(sequence[i + 1 :], pattern[1:]))
    ]


@pytest.fixture
def blocks(spark, layout):
    return samples.database(spark, SEQUENCES).stored().blocks


def test_worked_example(spark):
    sequence = [
        model.Event(1, frozenset("ABC"), 0.4),
        model.Event(2, frozenset("AC"), 0.8),
        model.Event(3, frozenset("BD"), 0.5),
    ]
    item_index = OccurrenceIndex.of_items(samples.database(spark, {1: sequence}).blocks)
    starts_df = (
        item_index.starts()
        .where("pattern < 'C'")
        .union(
            item_index.advance(
                samples.create_patterns_df(spark, ["A|B", "A,C"])
            ).starts()
        )
    )
    expected_probs = {
        "A": {1: 0.88, 2: 0.8},
        "B": {1: 0.7, 3: 0.5},
        "A|B": {1: 0.44, 2: 0.4},
        "A,C": {1: 0.88, 2: 0.8},
    }
    assert_rows_equal(
        starts_df.select("pattern", "eid", "suffix_prob"),
        [(p, *start) for p in expected_probs for start in expected_probs[p].items()],
    )


def test_advance_builds_each_level_from_previous_level(spark, blocks):
    index = OccurrenceIndex.of_items(blocks).materialized()
    assert_rows_equal(index.starts(), starts(get_patterns_by_length(1)))
    for length in (2, 3):
        index = index.advance(
            samples.create_patterns_df(spark, get_patterns_by_length(length))
        ).materialized()
        assert_rows_equal(index.starts(), starts(get_patterns_by_length(length)))


def test_saved_mixed_length_index_is_self_contained(spark, blocks, tmp_path):
    OccurrenceIndex.of_patterns(
        blocks, samples.create_patterns_df(spark, get_patterns_by_length(1, 2))
    ).save(str(tmp_path / "index"))
    index = OccurrenceIndex.load(spark, str(tmp_path / "index"))
    assert_rows_equal(index.starts(), starts(get_patterns_by_length(1, 2)))
    assert_rows_equal(
        index.advance(
            samples.create_patterns_df(spark, get_patterns_by_length(2, 3))
        ).starts(),
        starts(get_patterns_by_length(2, 3)),
    )

    def compute_expected_scores(first_eid):
        suffixes = {
            sid: [event for event in sequence if event.eid >= first_eid]
            for sid, sequence in SEQUENCES.items()
        }
        return [
            (sid, p, prob)
            for p in get_patterns_by_length(1, 2)
            for sid, prob in model.scores(suffixes, model.parse(p)).items()
        ]

    assert_rows_equal(
        index.summary().select("sid", "pattern", "prob"), compute_expected_scores(-99)
    )
    assert_rows_equal(
        index.scores_from([3]).drop("from_eid"), compute_expected_scores(3)
    )
