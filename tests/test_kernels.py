"""Property-based tests for the executor-side kernels, using small batches and minimal memory budgets."""

import itertools
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fogtrail.kernels import gaps, index, occurrences, scans
from fogtrail.kernels.lattice import PatternCuts, build_lattice
from fogtrail.kernels.segments import SparseProbabilities
from tests import model
from tests.comparing import assert_rows_equal
from tests.expected import to_pattern_rows
from tests.samples import EVENT_STRUCT

ITEMSETS = st.frozensets(st.sampled_from("abcd"), min_size=1, max_size=3)
EVENTS = st.dictionaries(
    st.integers(-9, 9),
    st.tuples(ITEMSETS, st.sampled_from([1.0, 0.9, 0.5, 0.01])),
    min_size=1,
)
SEQUENCES = st.lists(EVENTS, min_size=1, max_size=5).map(
    lambda event_maps: {
        sid: [model.Event(eid, *events[eid]) for eid in sorted(events)]
        for sid, events in enumerate(event_maps)
    }
)
PATTERNS = st.lists(
    st.lists(ITEMSETS.map(sorted), min_size=1, max_size=3).map(model.spell),
    min_size=1,
    unique=True,
)

hypothesis_settings = settings(
    max_examples=60, deadline=None, derandomize=True, database=None
)


@pytest.fixture(autouse=True, scope="module")
def tiny_budgets():
    with (
        mock.patch.object(occurrences, "SLICE_STARTS", 20),
        mock.patch.multiple(scans, LEVEL_STARTS=100, SUMMED_TERMS=30),
        mock.patch.object(index, "GATHERED_LISTS", 7),
    ):
        yield


def make_sliced_batches(sequences: dict, with_sid: bool = True) -> list[pa.RecordBatch]:
    """Return a single batch whose arrays have a nonzero offset, as slices of real batches do."""
    event_lists = [
        [(0, ["x"], 1.0)],
        *([(e.eid, sorted(e.items), e.prob) for e in s] for s in sequences.values()),
    ]
    batch = pa.record_batch(
        {
            "sid": [-1, *sequences],
            "events": pa.array(event_lists, pa.list_(EVENT_STRUCT)),
        }
    )[1:]
    return [batch if with_sid else batch.select(["events"])]


def rows(batches) -> list[tuple]:
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


def sum_supports(batches):
    return sum(
        (Counter({pattern: support}) for pattern, support in rows(batches)), Counter()
    ).items()


def prepare(patterns: list[str]):
    lattice, pattern_ids = build_lattice(patterns)
    return lattice, pa.array(
        [name if name in patterns else None for name in pattern_ids], pa.string()
    )


@hypothesis_settings
@given(SEQUENCES, PATTERNS)
def test_scores_match_reference_model(sequences, patterns):
    expected_rows = [
        (sid, p, prob)
        for p in patterns
        for sid, prob in model.scores(sequences, model.parse(p)).items()
    ]
    assert_rows_equal(
        rows(scans.scores(make_sliced_batches(sequences), *prepare(patterns))),
        expected_rows,
    )


@hypothesis_settings
@given(SEQUENCES, PATTERNS)
def test_merged_block_scores_match_concatenated_sequence(sequences, patterns):
    lattice, pattern_ids = build_lattice(patterns)
    score_batches = scans.score_vectors(make_sliced_batches(sequences), lattice)
    vectors = [
        vector
        for batch in score_batches
        for vector in SparseProbabilities.each_of(batch["scores"])
    ]
    *_, merged = itertools.accumulate(vectors, PatternCuts.of(pattern_ids).concatenate)
    assert all((vector.prob > 0).all() for vector in (*vectors, merged))
    merged = merged.at(np.arange(len(pattern_ids)))
    concatenated_events = list(itertools.chain(*sequences.values()))
    assert merged == pytest.approx(
        [
            model.probability(concatenated_events, model.parse(pattern))
            for pattern in pattern_ids
        ]
    )


@hypothesis_settings
@given(SEQUENCES, PATTERNS, st.integers(0, 4))
def test_concatenate_rows_merges_entire_batch_in_one_call(
    sequences, patterns, prefix_length
):
    lattice, pattern_ids = build_lattice(patterns)

    def score_slice(event_slice: slice) -> pa.ListArray:
        batches = make_sliced_batches(
            {sid: events[event_slice] for sid, events in sequences.items()}
        )
        return pa.concat_arrays(
            [batch["scores"] for batch in scans.score_vectors(batches, lattice)]
        )

    input_batch = pa.record_batch(
        {
            "earlier": score_slice(slice(prefix_length)),
            "later": score_slice(slice(prefix_length, None)),
        }
    )
    with mock.patch.object(
        PatternCuts, "concatenate", autospec=True, side_effect=PatternCuts.concatenate
    ) as concatenate_spy:
        (merged_batch,) = PatternCuts.of(pattern_ids).concatenate_rows([input_batch])
    assert concatenate_spy.call_count == 1
    for events, vector in zip(
        sequences.values(),
        SparseProbabilities.each_of(merged_batch["held"]),
        strict=True,
    ):
        expected_probs = [
            model.probability(events, model.parse(pattern)) for pattern in pattern_ids
        ]
        assert vector.at(np.arange(len(pattern_ids))) == pytest.approx(expected_probs)


@hypothesis_settings
@given(SEQUENCES, st.booleans())
def test_scan_and_index_extension_supports_match_reference_model(
    sequences, allow_repeats
):
    mined = model.mine(sequences, 0, 4, allow_repeats)

    def get_rows_by_length(*lengths):
        return to_pattern_rows(
            {
                pattern: support
                for pattern, support in mined.items()
                if model.length(pattern) in lengths
            }
        )

    for length, last_length in ((1, 2), (2, 4)):
        lattice, names = prepare([pattern for pattern, _ in get_rows_by_length(length)])
        support_batches = scans.extension_supports(
            make_sliced_batches(sequences, with_sid=False),
            lattice,
            allow_repeats,
            last_length,
        )
        assert_rows_equal(
            sum_supports(support_batches), get_rows_by_length(length + 1, last_length)
        )
        index_batches = (
            batch[i : i + 3]
            for batch in scans.starts(make_sliced_batches(sequences), lattice, names)
            for i in range(0, len(batch), 3)
        )
        assert_rows_equal(
            sum_supports(
                index.extension_supports(index_batches, ["sid"], [], allow_repeats)
            ),
            get_rows_by_length(length + 1),
        )


@hypothesis_settings
@given(SEQUENCES, PATTERNS, st.integers(1, 6))
def test_gap_constrained_probabilities_match_reference_model(
    sequences, patterns, max_gap
):
    elements = [element for pattern in patterns for element in pattern.split("|")]
    lattice, element_ids = build_lattice(elements)
    sizes = np.array([pattern.count("|") + 1 for pattern in patterns])
    pattern_elements = scans.PatternElements(
        pa.array(patterns),
        sizes,
        np.array([element_ids[element] for element in elements]),
    )
    actual_rows = rows(
        gaps.run_probabilities(
            scans.steps(
                make_sliced_batches(sequences),
                lattice,
                pattern_elements,
                needs_all=False,
            ),
            [max_gap],
        )
    )
    expected_rows = [
        (
            sid,
            pattern,
            max_gap,
            model.gap_constrained_probability(sequence, model.parse(pattern), max_gap),
        )
        for (sid, sequence), pattern in itertools.product(sequences.items(), patterns)
    ]
    assert_rows_equal(
        [row for row in actual_rows if row[-1]],
        [row for row in expected_rows if row[-1]],
    )


def test_descendants_are_counted_without_enumeration():
    lattice, _ = build_lattice(["a|b", "b|c", "b,d", "c|e"])
    assert list(itertools.islice(lattice.descendant_counts(), 3)) == [3, 1, 0]


def test_build_lattice_returns_none_when_over_memory_budget():
    assert build_lattice(["|".join(map(str, range(300)))], max_bytes=100_000) is None


@hypothesis_settings
@given(SEQUENCES, st.sampled_from([0.3, 0.95, 1.7]), st.booleans())
def test_outer_pair_pruning_preserves_frequent_triples(
    sequences, min_support, allow_repeats
):
    mined = model.mine(sequences, min_support, 3, allow_repeats)
    if pairs := [
        model.spell(pattern) for pattern in mined if model.length(pattern) == 2
    ]:
        lattice = build_lattice(pairs)[0]._replace(has_all_pairs=True)
        supports = dict(
            sum_supports(
                scans.extension_supports(
                    make_sliced_batches(sequences, with_sid=False),
                    lattice,
                    allow_repeats,
                    3,
                )
            )
        )
        triples = {
            model.spell(pattern): support
            for pattern, support in mined.items()
            if model.length(pattern) == 3
        }
        assert {pattern: supports[pattern] for pattern in triples} == pytest.approx(
            triples
        )
