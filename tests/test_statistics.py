"""Tests that estimates and significance tests stay within their error bounds."""

import itertools
import math
import random

import numpy as np
import pytest

from fogtrail.analysis import planning, significance
from fogtrail.analysis.condensing import maximal_patterns
from fogtrail.analysis.frequentness import compute_tail_probabilities
from fogtrail.plans import mining, results, scoring
from fogtrail.plans.inputs import read_observed_rows
from fogtrail.scaling.distribution import create_local_df
from tests import model, samples
from tests.comparing import assert_rows_equal
from tests.expected import Expected, to_pattern_rows


def tail_probability(probs, min_count: int) -> float:
    pmf = np.ones(1)
    for prob in probs:
        pmf = np.convolve(pmf, [1 - prob, prob])
    return pmf[min_count:].sum()


def exact_volume(sequences: dict) -> dict:
    itemset_pairs, sequence_pairs = set(), set()
    for sequence in sequences.values():
        seen = set()
        for event in sequence:
            itemset_pairs.update(itertools.combinations(sorted(event.items), 2))
            sequence_pairs.update((a, b) for a in seen for b in event.items if a != b)
            seen |= event.items
    items = {
        item
        for sequence in sequences.values()
        for event in sequence
        for item in event.items
    }
    return {
        "item": len(items),
        "itemset": len(itemset_pairs),
        "sequence": len(sequence_pairs),
    }


@pytest.mark.parametrize("needed", [1, 3, 40, 1000])
def test_tail_probabilities_match_exact_distribution(spark, needed):
    rng = random.Random(12)
    cases = {
        "certain": [1.0] * needed,
        "one short": [1.0] * (needed - 1) + [0.5],
        "nearly certain": [0.999] * needed,
        "rare": [needed / (needed + 3000)] * 3000,
        **{
            f"mixed {extra}": [rng.random() for _ in range(2 * needed + extra)]
            for extra in (0, 9, 60)
        },
    }
    scores_df = create_local_df(
        spark,
        [(name, p) for name, probs in cases.items() for p in probs],
        "pattern string, prob double",
    )
    actual = {
        row.pattern: row.frequentness
        for row in compute_tail_probabilities(scores_df, needed).collect()
    }
    assert actual == pytest.approx(
        {name: tail_probability(probs, needed) for name, probs in cases.items()},
        abs=1e-6,
    )


def test_probabilistic_frequent_patterns(spark, odd_dir, expected, split_gateway):
    min_count = math.ceil(5 + len(expected.sequences) / 200)
    tail_probs = {
        model.spell(p): tail_probability(expected.scores(p).values(), min_count)
        for p in model.mine(expected.sequences, 3)
    }
    actual = {
        row.pattern: row.frequentness
        for row in mining.mine_probably_frequent(spark, odd_dir).collect()
    }
    assert actual == pytest.approx(
        {pattern: prob for pattern, prob in tail_probs.items() if prob >= 0.9}, abs=1e-6
    )


def test_small_table_is_fully_sampled(spark, odd_dir, expected):
    assert_rows_equal(
        mining.mine_from_sample(spark, odd_dir), to_pattern_rows(expected.mined)
    )


def test_sample_estimates_are_within_error_bounds(spark):
    sequences = samples.random_sequences(seed=13, n=1500, most_events=3)
    estimates = dict(
        planning.mine_sample(
            samples.create_items_df(spark, sequences), 20, rate=0.3, max_length=2
        ).collect()
    )
    for pattern, support in to_pattern_rows(model.mine(sequences, 100, 2)):
        assert (
            0 < abs(estimates[pattern] - support) < 4 * math.sqrt(support * 0.7 / 0.3)
        )


def test_pair_counts_are_exact_for_small_input(spark, odd_dir, expected):
    assert dict(results.estimate_pair_volume(spark, odd_dir).collect()) == exact_volume(
        expected.sequences
    )


def test_sampled_pair_counts_are_within_tolerance(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    estimates = dict(
        planning.estimate_pair_counts(read_observed_rows(spark, data_dir)).collect()
    )
    assert estimates == pytest.approx(
        exact_volume(Expected(data_dir).sequences), rel=0.04
    )


def test_quantiles_are_within_rank_tolerance(spark, odd_dir, expected):
    probs = {
        i: sorted(expected.scores(pattern).values()) for i, pattern in expected.watched
    }
    actual = scoring.containment_quantiles(spark, odd_dir).collect()
    assert {row.pattern_id: row.n_sids for row in actual} == {
        i: len(values) for i, values in probs.items() if values
    }
    for row in actual:
        for quantile, value in zip((0.1, 0.5, 0.9), row[2:]):
            candidates = [
                p
                for rank, p in enumerate(probs[row.pattern_id], 1)
                if abs(rank - quantile * row.n_sids) <= 1
            ]
            assert pytest.approx(value) in candidates


def test_only_injected_pattern_is_significant(spark, limits):
    rng = random.Random(14)
    lines = [
        ";".join(f"{eid}:{item}" for eid, item in enumerate(rng.sample("abcdef", 4)))
        for _ in range(200)
    ]
    lines += ["1:x;2:y"] * 100
    lines.append(";".join(f"{eid}:{rng.choice('abxy')}" for eid in range(40)))
    with limits(whole_rows=20, block_events=8):
        database = samples.database(spark, samples.parse_sequences(*lines, prob=0.9))
        actual = significance.significant_patterns(database, 36, max_length=2).collect()
    assert [row.pattern for row in actual] == ["x|y"]
    assert actual[0].chance_support == pytest.approx(actual[0].support / 2, rel=0.15)


def test_fdr_filter_steps_up_to_last_passing_rank(spark):
    p_values_df = create_local_df(
        spark, [(p,) for p in (0.9, 0.011, 0.01, 0.04)], "p_value double"
    )
    assert_rows_equal(
        significance.filter_by_fdr(p_values_df, 0.05), [(0.01,), (0.011,)]
    )


def test_log_normal_tail_is_accurate_for_extreme_z_scores(spark):
    z_scores_df = create_local_df(
        spark, [(z,) for z in (-6.0, -1.0, 0.0, 0.5, 2.0, 8.0, 30.0)], "z double"
    )
    for z, log_prob in z_scores_df.selectExpr(
        "z", significance.log_normal_tail("z")
    ).collect():
        assert log_prob == pytest.approx(
            math.log(math.erfc(z / math.sqrt(2)) / 2), abs=0.004
        )


def test_maximal_filter_detects_subpatterns_without_intermediate_patterns(spark):
    patterns_df = samples.create_patterns_df(spark, ["a,b|a|b|a,c", "a,b|a,c"])
    assert_rows_equal(maximal_patterns(patterns_df), [("a,b|a|b|a,c",)])
