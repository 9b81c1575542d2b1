"""Test the pruning bounds and exact results of gap-constrained mining."""

import math
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fogtrail.analysis.gaps import mine_gap_constrained_patterns
from fogtrail.kernels import scans
from fogtrail.kernels.lattice import build_lattice
from fogtrail.kernels.occurrences import find_gap_window_ends
from fogtrail.operators.mining import Miner
from tests import model, samples
from tests.comparing import assert_rows_equal
from tests.expected import to_pattern_rows
from tests.test_kernels import SEQUENCES, make_sliced_batches, hypothesis_settings, rows

# In the long sequence, "a|b|c|d" satisfies the gap constraint only across block boundaries.
LONG_SEQUENCE_LINE = ";".join(
    f"{eid}:{item}"
    for eid, item in zip([1, 3, 5, 6, 9, 14, 15, 17, 18, 22, 23, 25], "abcd" * 3)
)
SHORT_SEQUENCE_LINES = [
    "1:a;3:b;5:c;6:d",
    "1:a,b;2:b;4:c;5:d;20:a",
    "1:a;2:a;4:b;6:c;8:d",
    "1:a;9:b;10:c;30:d",
]


def mine_with_max_gap(
    sequences: dict, min_support: float, max_gap: int, **options
) -> dict:
    supports = {
        pattern: math.fsum(
            model.gap_constrained_probability(sequence, pattern, max_gap)
            for sequence in sequences.values()
        )
        for pattern in model.mine(sequences, min_support, **options)
    }
    return {
        pattern: support
        for pattern, support in supports.items()
        if support >= min_support and support > 0
    }


@hypothesis_settings
@given(SEQUENCES, st.integers(1, 6))
def test_bounds_lie_between_constrained_and_unconstrained_support_and_require_match_within_gap(
    sequences, max_gap
):
    lattice = build_lattice("abcd")[0]._replace(max_gap=max_gap)
    bounds = Counter()
    for pattern, support in rows(
        scans.extension_supports(
            make_sliced_batches(sequences, with_sid=False), lattice, True, 3
        )
    ):
        bounds[model.parse(pattern)] += support
    constrained_supports = mine_with_max_gap(
        sequences, 0, max_gap, max_length=3, allow_repeats=True
    )
    assert set(bounds) == {
        pattern for pattern in constrained_supports if model.length(pattern) > 1
    }
    for pattern, bound in bounds.items():
        assert (
            constrained_supports[pattern] - 1e-12
            <= bound
            <= model.support(sequences, pattern) + 1e-12
        )


def test_gap_windows_respect_sequence_boundaries_and_do_not_overflow():
    eids_by_sid = {0: [-(2**63), -(2**63) + 3, 0, 4], 1: [5, 2**63 - 3, 2**63 - 1]}
    (batch,) = make_sliced_batches(
        {
            sid: [model.Event(eid, frozenset("a"), 0.5) for eid in eids]
            for sid, eids in eids_by_sid.items()
        }
    )
    assert find_gap_window_ends(batch["events"], 3).tolist() == [1, 1, 2, 3, 4, 6, 6]


def test_candidates_exclude_item_pairs_beyond_max_gap(spark):
    database = samples.database(
        spark, samples.parse_sequences(*["1:a;3:b;5:c;50:d"] * 4, prob=0.9)
    )
    candidates = Miner(database, 2, max_gap=2).hopefuls()
    assert {row.pattern for row in candidates.rows.collect()} == {
        *"abcd",
        "a|b",
        "b|c",
        "a|b|c",
    }


def test_drops_candidate_when_only_upper_bound_meets_min_support(spark):
    sequences = samples.parse_sequences("1:a;2:b;10:a;11:b", prob=0.5)
    database = samples.database(spark, sequences).stored()
    assert "a|b" in {
        row.pattern
        for row in Miner(database, 0.45, max_gap=1).hopefuls().rows.collect()
    }
    assert_rows_equal(
        mine_gap_constrained_patterns(database, 0.45, max_gap=1),
        [("a", 0.75), ("b", 0.75)],
    )


def test_index_method_extends_verified_patterns(spark):
    sequence_line = ";".join(f"{2 * i}:{item}" for i, item in enumerate("aabcdef"))
    sequences = samples.parse_sequences(
        *[sequence_line] * 3, *SHORT_SEQUENCE_LINES, prob=0.95
    )
    result_df = mine_gap_constrained_patterns(
        samples.database(spark, sequences), 2, 2, method="index", allow_repeats=True
    )
    expected = mine_with_max_gap(sequences, 2, 2, allow_repeats=True)
    assert max(map(model.length, expected)) == 7
    assert_rows_equal(result_df, to_pattern_rows(expected))


@pytest.mark.parametrize(
    ("min_support", "max_length", "broadcast_bytes"),
    [(6.2, 4, 1 << 20), (3.1, 2, 1 << 20), (6.2, 2, 0)],
    ids=["set aside", "followed", "joined"],
)
def test_support_is_exact_when_long_sequence_is_split(
    spark, limits, min_support, max_length, broadcast_bytes
):
    sequences = samples.parse_sequences(
        *SHORT_SEQUENCE_LINES * 3, LONG_SEQUENCE_LINE, prob=0.9
    )
    with limits(whole_rows=8, block_events=4, broadcast_bytes=broadcast_bytes):
        database = samples.database(spark, sequences)
        assert database.n_split == 1
        result_df = mine_gap_constrained_patterns(database, min_support, 2, max_length)
        assert_rows_equal(
            result_df,
            to_pattern_rows(
                mine_with_max_gap(sequences, min_support, 2, max_length=max_length)
            ),
        )


def test_rejects_max_gap_below_one(spark):
    with pytest.raises(ValueError, match="gap limit"):
        mine_gap_constrained_patterns(
            samples.database(spark, samples.parse_sequences(*SHORT_SEQUENCE_LINES)),
            1,
            max_gap=0,
        )
