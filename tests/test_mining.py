"""Tests for the scan and index mining methods and the candidate generation joins."""

import itertools

import pytest
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import functions as F

from fogtrail.analysis.top_k import mine_top_k
from fogtrail.functions.probability import Threshold
from fogtrail.operators import candidates
from fogtrail.operators.index_mining import mine_index_levels
from fogtrail.operators.long_sequences import SplitCounter
from fogtrail.operators.mining import METHODS, Miner, mine
from fogtrail.operators.sequences import SequenceDatabase
from tests import model, samples
from tests.comparing import assert_rows_equal
from tests.expected import to_pattern_rows

EXAMPLE_SEQUENCES = samples.parse_sequences("1:A,B;2:C,A;3:D", "1:A,B;2:C;3:D")
SEQUENCES = samples.random_sequences(seed=8, n=30)


def rows(patterns: dict) -> list[tuple]:
    return [
        (model.spell(pattern), model.length(pattern), support)
        for pattern, support in patterns.items()
    ]


@pytest.mark.parametrize("method", METHODS)
def test_worked_example(spark, method):
    supports = {
        row.pattern: row.support
        for row in mine(
            samples.database(spark, EXAMPLE_SEQUENCES), 0, method=method
        ).collect()
    }
    assert len(supports) == 25
    assert [supports[p] for p in ("A", "B", "A,B", "A|D", "A,B|A", "A,B|A,C|D")] == [
        1.25,
        1,
        1,
        0.625,
        0.25,
        0.125,
    ]


def test_allow_repeats_adds_patterns_with_repeats(spark):
    patterns = {
        row.pattern
        for row in mine(
            samples.database(spark, EXAMPLE_SEQUENCES), 0, allow_repeats=True
        ).collect()
    }
    assert patterns - set(map(model.spell, model.mine(EXAMPLE_SEQUENCES, 0))) == {
        "A|A",
        "A|A,C",
        "A|A|D",
        "A|A,C|D",
    }


def test_threshold_is_inclusive_despite_floating_point_error(spark):
    assert [
        row.pattern
        for row in mine(samples.database(spark, EXAMPLE_SEQUENCES), 1)
        .where("length > 1")
        .collect()
    ] == ["A,B"]
    assert (
        mine(
            samples.database(spark, samples.parse_sequences(*["1:a"] * 3, prob=0.3)),
            0.9,
        ).count()
        == 1
    )


@pytest.mark.parametrize(
    ("method", "allow_repeats"), [("scan", False), ("index", True)]
)
def test_patterns_are_independent_of_layout(spark, layout, method, allow_repeats):
    patterns_df = mine(
        samples.database(spark, SEQUENCES),
        5,
        4,
        method=method,
        allow_repeats=allow_repeats,
    )
    assert_rows_equal(patterns_df, rows(model.mine(SEQUENCES, 5, 4, allow_repeats)))


def test_finds_patterns_occurring_only_in_long_sequences(spark, limits):
    sequences = samples.parse_sequences(
        "1:x;2:y;3:x;4:y,z", "5:x;6:y;7:y,z;8:x", "1:a", prob=0.9
    )
    with limits(whole_rows=2, block_events=1):
        assert_rows_equal(
            mine(samples.database(spark, sequences), 1.5),
            rows(model.mine(sequences, 1.5)),
        )


@pytest.mark.parametrize("whole_rows", [4, 10])
def test_splitting_many_sequences_preserves_results(spark, limits, whole_rows):
    with limits(whole_rows=whole_rows, block_events=2):
        assert_rows_equal(
            mine(samples.database(spark, SEQUENCES), 9, 3),
            rows(model.mine(SEQUENCES, 9, 3)),
        )


@pytest.mark.parametrize(("n_long", "n_candidates"), [(1, 1), (2, 4)])
def test_long_high_cardinality_sequences_stay_split_and_add_only_occurring_candidates(
    spark, limits, monkeypatch, n_long, n_candidates
):
    item_lists = [[f"{prefix}{i}" for i in range(300)] for prefix in "pq"[:n_long]]
    lines = [
        ";".join(f"{eid}:{item}" for eid, item in enumerate(["x", *items, "y", "z"]))
        for items in item_lists
    ]
    lines += [*(f"1:{item}" for items in item_lists for item in items), "1:p3;2:p250"]
    sequences = samples.parse_sequences(*lines, prob=0.8)
    candidate_counts = []
    original_candidates = SplitCounter.candidates

    def record_candidate_count(*args):
        candidate_counts.append((candidates_df := original_candidates(*args)).count())
        return candidates_df

    monkeypatch.setattr(SplitCounter, "candidates", record_candidate_count)
    with limits(whole_rows=50, block_events=10):
        miner = Miner(samples.database(spark, sequences))
        supports = {row.pattern: row.support for row in miner.run().collect()}
        partition_sizes = (
            miner.database.blocks.split.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    shared_patterns = ["x", "y", "z", "x|y", "x|z", "y|z"] * (n_long - 1)
    expected_patterns = [
        *(item for items in item_lists for item in items),
        "p3|p250",
        *shared_patterns,
    ]
    assert supports == pytest.approx(
        {
            pattern: model.support(sequences, model.parse(pattern))
            for pattern in expected_patterns
        }
    )
    assert candidate_counts[0] == n_candidates
    assert miner.database.n_split == n_long and max(
        n for _, n in partition_sizes
    ) < 0.7 * sum(n for _, n in partition_sizes)


@pytest.mark.parametrize("min_support", [2, 9])
def test_index_levels_include_patterns_and_occurrence_lists(spark, limits, min_support):
    expected_supports = model.mine(SEQUENCES, min_support, 3)
    with limits(whole_rows=8, block_events=3):
        levels = list(
            itertools.islice(
                mine_index_levels(samples.database(spark, SEQUENCES), min_support), 3
            )
        )
        assert_rows_equal(
            [row for level in levels for row in level.patterns.collect()],
            to_pattern_rows(expected_supports),
        )
        scores = [
            row
            for level in levels
            for row in level.index.summary().select("sid", "pattern", "prob").collect()
        ]
    assert_rows_equal(
        scores,
        [
            (sid, model.spell(p), prob)
            for p in expected_supports
            for sid, prob in model.scores(SEQUENCES, p).items()
        ],
    )


def test_mining_can_be_restricted_to_item_subset(spark):
    items_df = samples.create_patterns_df(spark, "ac").toDF("item")
    expected_rows = [
        row for row in rows(model.mine(SEQUENCES, 5, 3)) if "b" not in row[0]
    ]
    assert_rows_equal(
        mine(samples.database(spark, SEQUENCES), 5, 3, items=items_df), expected_rows
    )


def test_support_slack_does_not_cause_candidate_explosion(spark, limits):
    duplicate_line = ";".join(f"{eid}:i{eid}" for eid in range(40))
    sequences = samples.parse_sequences(
        duplicate_line,
        duplicate_line,
        ";".join(f"{eid}:i0" for eid in range(60)),
        prob=1.0,
    )
    with limits(whole_rows=50, block_events=20):
        assert_rows_equal(
            mine(samples.database(spark, sequences), 2.5), [("i0", 1, 3.0)]
        )


@pytest.mark.parametrize("whole_rows", [11, 5])
def test_grouped_mining_uses_per_group_thresholds(spark, limits, whole_rows):
    groups = [
        {sid: s for sid, s in SEQUENCES.items() if (sid % 3 == 0) == flag}
        for flag in (False, True)
    ]
    expected_rows = [
        (bool(flag), *row)
        for flag, group in enumerate(groups)
        for row in rows(model.mine(group, 1 + len(group) / 4, 3))
    ]
    with limits(whole_rows=whole_rows, block_events=4):
        items_df = samples.create_items_df(spark, SEQUENCES).withColumn(
            "flag", F.expr("sid % 3 = 0")
        )
        assert_rows_equal(
            mine(
                SequenceDatabase.from_rows(items_df, ["flag", "sid"]),
                Threshold(1, 4),
                3,
                by=["flag"],
            ),
            expected_rows,
        )


def test_supports_match_prefixspan_when_events_are_certain(spark):
    certain_sequences = {
        sid: [event._replace(prob=1.0) for event in sequence]
        for sid, sequence in SEQUENCES.items()
    }
    database = samples.database(spark, certain_sequences)
    prefixspan_df = PrefixSpan(minSupport=0.5).findFrequentSequentialPatterns(
        database.blocks.whole.selectExpr("events.items AS sequence")
    )
    expected_rows = [
        (model.spell(map(sorted, row.sequence)), float(row.freq))
        for row in prefixspan_df.collect()
    ]
    assert_rows_equal(
        mine(database, 15, allow_repeats=True).drop("length"), expected_rows
    )


@pytest.mark.parametrize(
    "options",
    [{"max_length": 0}, {"max_length": 2.5}, {"method": "guess"}, {"min_support": -1}],
)
def test_invalid_options_raise_value_error(spark, options):
    with pytest.raises(ValueError):
        mine(samples.database(spark, EXAMPLE_SEQUENCES), **options)


@pytest.mark.parametrize("k", [6, 500])
def test_top_k_breaks_ties_lexicographically_and_returns_at_most_k(spark, k):
    sequences = samples.parse_sequences("1:b;2:a,c;3:b;4:d", prob=1.0)
    eligible_patterns = sorted(
        model.spell(pattern)
        for pattern in model.mine(sequences, 0)
        if model.length(pattern) >= 3
    )
    assert_rows_equal(
        mine_top_k(samples.database(spark, sequences), k),
        [(p, rank, 1.0) for rank, p in enumerate(eligible_patterns[:k], 1)],
    )


def test_candidate_generation(spark, layout):
    def collect_patterns(df):
        return sorted(row.pattern for row in df.collect())

    assert collect_patterns(
        candidates.generate_pair_candidates(samples.create_patterns_df(spark, "ab"))
    ) == ["a,b", "a|b", "b|a"]
    assert (
        len(
            set(
                collect_patterns(
                    candidates.generate_pair_candidates(
                        samples.create_patterns_df(spark, "abcdefg"), allow_repeats=True
                    )
                )
            )
        )
        == 70
    )
    assert collect_patterns(
        candidates.extend(samples.create_patterns_df(spark, ["b|c", "a|b", "a,b"]))
    ) == ["a,b|c", "a|b|c"]
    hot_key_patterns = [f"{item}|m" for item in "abcde"] + [
        f"m,{item}" for item in "vwxyz"
    ]
    assert collect_patterns(
        candidates.extend(samples.create_patterns_df(spark, hot_key_patterns))
    ) == [f"{a}|m,{z}" for a in "abcde" for z in "vwxyz"]


@pytest.mark.parametrize("min_support, whole_rows", [(7, 2048), (7, 8), (14, 19)])
def test_counting_encoded_candidates_preserves_results(
    spark, limits, monkeypatch, min_support, whole_rows
):
    monkeypatch.setattr("fogtrail.operators.mining.SPELLED_CANDIDATES", 0)
    monkeypatch.setattr("fogtrail.operators.mining.LOOK_AHEAD_CANDIDATES", 0)
    sequences = SEQUENCES | {
        1000: [model.Event(eid, frozenset("abc"), 0.5) for eid in range(12)]
    }
    expected_rows = rows(model.mine(sequences, min_support, 3))
    assert any(length > 1 for _, length, _ in expected_rows)
    with limits(whole_rows=whole_rows):
        assert_rows_equal(
            mine(samples.database(spark, sequences), min_support, 3), expected_rows
        )


@pytest.mark.parametrize(
    "broadcast_bytes, min_support, whole_rows, allow_repeats",
    [(40, 4, 2048, True), (64, 4, 2048, False), (64, 4, 30, False)],
)
def test_patterns_exceeding_broadcast_limit_are_filtered_without_index(
    spark, limits, monkeypatch, broadcast_bytes, min_support, whole_rows, allow_repeats
):
    monkeypatch.setattr("fogtrail.operators.mining.OccurrenceIndex", None)
    sequences = samples.random_sequences(seed=4, n=40, items="abcdé")
    sequences |= {1000: [model.Event(eid, frozenset("abc"), 0.5) for eid in range(12)]}
    expected_rows = rows(model.mine(sequences, min_support, 4, allow_repeats))
    assert any(length > 2 for _, length, _ in expected_rows)
    with limits(broadcast_bytes=broadcast_bytes, whole_rows=whole_rows):
        assert_rows_equal(
            mine(
                samples.database(spark, sequences),
                min_support,
                4,
                allow_repeats=allow_repeats,
            ),
            expected_rows,
        )
