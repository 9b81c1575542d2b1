"""Tests that per-task memory usage stays bounded regardless of input size or density."""

import itertools
import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from fogtrail.kernels import scans, tallies
from fogtrail.kernels.lattice import PatternCuts, build_lattice
from tests.samples import EVENT_STRUCT

MAX_PEAK_MEMORY_MB = 160


def collect_with_peak_memory(batches) -> tuple[pa.Table, float]:
    """Collect a task's output batches into a table and return it with the peak traced memory in MB."""
    tracemalloc.start()
    try:
        return (
            pa.Table.from_batches(batches),
            tracemalloc.get_traced_memory()[1] / 2**20,
        )
    finally:
        tracemalloc.stop()


def make_dense_blocks(
    n_blocks: int, n_events: int, n_items: int
) -> tuple[list[pa.RecordBatch], list[str], float]:
    """Return blocks with every item in every event, all ordered item pairs, and the expected probability per pair."""
    items = [f"i{item_id:03}" for item_id in range(n_items)]
    events = pa.array(
        [[(eid, items, 0.01) for eid in range(n_events)]] * n_blocks,
        pa.list_(EVENT_STRUCT),
    )
    pair_prob = 1 - 0.99**n_events - n_events * 0.01 * 0.99 ** (n_events - 1)
    return (
        [pa.record_batch({"events": events})],
        list(map("|".join, itertools.permutations(items, 2))),
        pair_prob,
    )


def test_dense_blocks_are_scored_in_small_batches():
    batches, pairs, expected_prob = make_dense_blocks(
        n_blocks=24, n_events=512, n_items=20
    )
    scored, peak_mb = collect_with_peak_memory(
        scans.score_vectors(batches, build_lattice(pairs)[0])
    )
    assert len(scored) == 24 and peak_mb < MAX_PEAK_MEMORY_MB
    for vector in scored["scores"].to_pylist():
        assert [entry["prob"] for entry in vector[20:]] == pytest.approx(
            [expected_prob] * len(pairs)
        )


def test_block_is_scored_in_chunks_for_large_pattern_sets():
    batches, pairs, expected_prob = make_dense_blocks(
        n_blocks=2, n_events=512, n_items=90
    )
    lattice, pattern_ids = build_lattice(pairs)
    scored, peak_mb = collect_with_peak_memory(
        scans.long_score_vectors(
            batches, lattice, PatternCuts.of(pattern_ids).concatenate
        )
    )
    assert len(scored) == 2 and peak_mb < MAX_PEAK_MEMORY_MB
    for vector in scored["scores"].to_pylist():
        assert [entry["prob"] for entry in vector[90:]] == pytest.approx(
            [expected_prob] * len(pairs)
        )


def test_mining_pass_extends_dense_projection_in_small_batches():
    batches, pairs, expected_prob = make_dense_blocks(
        n_blocks=120, n_events=100, n_items=20
    )
    lattice, _ = build_lattice(pairs)
    projection = list(scans.project(batches, lattice._replace(codes=lattice.codes[:1])))
    extended = scans.read_projection(projection, lattice, 1, np.arange(20))
    result, peak_mb = collect_with_peak_memory(
        pa.record_batch({"prob": id_lists.probabilities()}) for _, id_lists in extended
    )
    assert len(result) == 120 * len(pairs) and np.allclose(
        result["prob"], expected_prob
    )
    assert peak_mb < MAX_PEAK_MEMORY_MB


def test_multi_length_pass_processes_sequences_in_small_batches():
    batches, pairs, _ = make_dense_blocks(n_blocks=80, n_events=100, n_items=3)
    partial_sums, peak_mb = collect_with_peak_memory(
        scans.extension_supports(batches, build_lattice(pairs)[0], False, last_length=9)
    )
    supports = (
        partial_sums.group_by("pattern").aggregate([("support", "sum")]).to_pylist()
    )
    assert (
        len(supports) == sum(3 * 2 ** (length - 1) for length in range(3, 10))
        and peak_mb < MAX_PEAK_MEMORY_MB
    )
    for row in supports:
        matching_event_counts = range(row["pattern"].count("|") + 1, 101)
        expected_prob = sum(
            math.comb(100, n) * 0.01**n * 0.99 ** (100 - n)
            for n in matching_event_counts
        )
        assert row["support_sum"] == pytest.approx(80 * expected_prob)


def test_dense_whole_sequences_are_scored_in_small_batches():
    batches, pairs, expected_prob = make_dense_blocks(
        n_blocks=120, n_events=100, n_items=20
    )
    lattice, pattern_ids = build_lattice(pairs)
    pattern_names = pa.array([name if "|" in name else None for name in pattern_ids])
    scored, peak_mb = collect_with_peak_memory(
        scans.scores(
            [batches[0].append_column("sid", pa.array(range(120)))],
            lattice,
            pattern_names,
        )
    )
    assert len(scored) == 120 * len(pairs) and np.allclose(
        scored["prob"], expected_prob
    )
    assert peak_mb < MAX_PEAK_MEMORY_MB


def test_large_alphabet_pairs_are_aggregated_in_bounded_batches():
    sequences = [[f"{sid}-{eid}" for eid in range(200)] for sid in [*range(150), 0]]
    events = pa.array(
        [
            [(eid, [item], 0.8) for eid, item in enumerate(sequence)]
            for sequence in sequences
        ],
        pa.list_(EVENT_STRUCT),
    )
    lattice, _ = build_lattice(itertools.chain(*sequences))
    partial_sums = list(
        scans.coded_child_supports(
            [pa.record_batch({"events": events})], lattice, False, n_buckets=16
        )
    )
    assert max(len(batch["codes"].flatten()) for batch in partial_sums) < 700_000
    sorted_batches = (
        pa.Table.from_batches(partial_sums).sort_by("bucket").to_batches(1000)
    )
    result, peak_mb = collect_with_peak_memory(
        scans.spell_children(tallies.merge_partial_sums(sorted_batches, 1.2), lattice)
    )
    assert sorted(result["pattern"].to_pylist()) == sorted(
        map("|".join, itertools.combinations(sequences[0], 2))
    )
    assert np.allclose(result["support"], 1.28) and peak_mb < MAX_PEAK_MEMORY_MB / 4


def test_long_dense_sequence_is_scored_with_low_peak_memory():
    batches, pairs, expected_prob = make_dense_blocks(
        n_blocks=6, n_events=512, n_items=40
    )
    lattice, pattern_ids = build_lattice(pairs)
    scored, peak_mb = collect_with_peak_memory(
        scans.long_score_vectors(
            batches, lattice, PatternCuts.of(pattern_ids).concatenate
        )
    )
    assert len(scored) == 6 and peak_mb < MAX_PEAK_MEMORY_MB / 4
    for vector in scored["scores"].to_pylist():
        assert [entry["prob"] for entry in vector[40:]] == pytest.approx(
            [expected_prob] * len(pairs)
        )


def test_repeated_pairs_are_aggregated_as_running_sums():
    items = [f"i{item_id:03}" for item_id in range(120)]
    events = pa.array(
        [[(eid, [item], 0.5) for eid, item in enumerate(items)]] * 400,
        pa.list_(EVENT_STRUCT),
    )
    lattice, _ = build_lattice(items)
    supports, peak_mb = collect_with_peak_memory(
        scans.extension_supports(
            [pa.record_batch({"events": events})], lattice, False, last_length=2
        )
    )
    assert peak_mb < MAX_PEAK_MEMORY_MB / 4
    assert sorted(supports["pattern"].to_pylist()) == list(
        map("|".join, itertools.combinations(items, 2))
    )
    assert np.allclose(supports["support"], 400 * 0.25)


def test_full_batch_with_large_alphabet_is_aggregated_in_chunks():
    sequences = [[f"{sid}-{eid}" for eid in range(40)] for sid in range(100)]
    events = pa.array(
        [
            [(eid, [item], 0.5) for eid, item in enumerate(sequence)]
            for sequence in sequences
        ],
        pa.list_(EVENT_STRUCT),
    )
    batches = [pa.record_batch({"events": events.take(np.arange(10_000) // 100)})]
    item_partial_sums, item_peak_mb = collect_with_peak_memory(
        scans.item_supports(batches)
    )
    supports = item_partial_sums.group_by("pattern").aggregate([("support", "sum")])[
        "support_sum"
    ]
    assert len(supports) == 4000 and np.allclose(supports, 50)
    lattice, _ = build_lattice(itertools.chain(*sequences))
    pair_partial_sums, pair_peak_mb = collect_with_peak_memory(
        scans.coded_child_supports(batches, lattice, False, n_buckets=16)
    )
    pairs = pa.Table.from_batches(
        tallies.merge_partial_sums(
            pair_partial_sums.sort_by("bucket").to_batches(), 1.2
        )
    )
    assert len(pairs) == 100 * math.comb(40, 2) and np.allclose(pairs["support"], 25)
    assert (
        item_peak_mb < MAX_PEAK_MEMORY_MB / 8 and pair_peak_mb < MAX_PEAK_MEMORY_MB / 2
    )
