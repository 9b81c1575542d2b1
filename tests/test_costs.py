"""Tests for the miner's scan, materialization and shuffle costs."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fogtrail.jobs.tables import ingest
from fogtrail.operators import index, mining
from fogtrail.operators.index import OccurrenceIndex
from fogtrail.operators.index_mining import mine_next_level
from fogtrail.operators.mining import mine
from fogtrail.operators.observations import IS_USABLE_SQL
from fogtrail.operators.projection import Projection
from fogtrail.operators.scan import PatternScan
from fogtrail.operators.sequences import SequenceDatabase
from fogtrail.scaling.distribution import create_local_df
from fogtrail.sources.tables import read_table
from tests import model, samples
from tests.comparing import assert_rows_equal
from tests.expected import to_pattern_rows
from tests.test_mining import SEQUENCES, rows
from tests.test_sequences import EIDS, make_numbered_event_rows


@pytest.fixture
def projections(monkeypatch):
    """Capture stored projections, with look-ahead disabled so each pass counts one pattern length."""
    captured, original_onto = [], Projection.onto
    monkeypatch.setattr(
        Projection,
        "onto",
        lambda *args: captured.append(original_onto(*args)) or captured[-1],
    )
    monkeypatch.setattr(mining, "LOOK_AHEAD_CANDIDATES", 0)
    return captured


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator counting the rows read across all jobs."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def test_scan_prunes_infrequent_items_and_exhausted_sequences_once(spark, projections):
    lines = [f"1:a,rare{i};2:other{i};3:b;4:c,a;5:d" for i in range(4)] + [
        "1:a;2:lone",
        "1:x;2:y",
    ]
    sequences = samples.parse_sequences(*lines, prob=0.9)
    assert_rows_equal(
        mine(samples.database(spark, sequences), 2), rows(model.mine(sequences, 2))
    )
    (projection,) = projections
    assert projection.patterns == list("abcd")
    assert_rows_equal(
        projection.rows.select("member", "n_starts", F.size("prob")),
        [([0, 1, 2, 3], [2, 1, 1, 1], 5)] * 4,
    )


def test_final_pass_stores_no_projection(spark, projections):
    assert_rows_equal(
        mine(samples.database(spark, SEQUENCES), 5, 2),
        rows(model.mine(SEQUENCES, 5, 2)),
    )
    assert not projections


def test_index_method_stores_smaller_projection_every_other_length(spark, projections):
    lines = [
        ";".join(f"{eid}:{item}" for eid, item in enumerate(items))
        for items in ["abcdefg"] * 3 + ["abcd", "ba"]
    ]
    sequences = samples.parse_sequences(*lines, prob=0.95)
    assert_rows_equal(
        mine(samples.database(spark, sequences), 2, method="index"),
        rows(model.mine(sequences, 2)),
    )
    assert [
        (projection.length, projection.rows.count()) for projection in projections
    ] == [(1, 5), (3, 4), (5, 3)]


def test_loaded_index_level_is_shuffled_and_read_once(spark, tmp_path, monkeypatch):
    mined = model.mine(SEQUENCES, 5, 3)
    shuffles = []
    original_spread = index.spread
    pairs, triples = (
        {p: support for p, support in mined.items() if model.length(p) == n}
        for n in (2, 3)
    )
    blocks = samples.database(spark, SEQUENCES).blocks
    OccurrenceIndex.of_patterns(
        blocks, samples.create_patterns_df(spark, map(model.spell, pairs))
    ).save(f"{tmp_path}/pairs")
    loaded_blocks = OccurrenceIndex.load(spark, f"{tmp_path}/pairs").blocks
    occurrences_df, rows_read = with_read_counter(loaded_blocks.whole)
    monkeypatch.setattr(
        index, "spread", lambda *args: shuffles.append(1) or original_spread(*args)
    )
    level = mine_next_level(
        OccurrenceIndex(loaded_blocks.map(lambda _: occurrences_df)), 5
    )
    assert_rows_equal(
        level.index.summary().groupBy("pattern").sum("prob"), to_pattern_rows(triples)
    )
    assert len(shuffles) == 1 and rows_read.value == loaded_blocks.whole.count()


@pytest.mark.parametrize("task_rows", [1_000_000, 150], ids=["direct", "merged apart"])
def test_ingest_scans_table_twice(
    spark, odd_dir, expected, limits, tmp_path, task_rows
):
    observations_df, rows_read = with_read_counter(
        read_table(spark, odd_dir, "observations")
    )
    with limits(whole_rows=150, block_events=16, task_rows=task_rows):
        database = ingest(observations_df, str(tmp_path))
        database.save(f"{tmp_path}/database")
        assert_rows_equal(
            database.numbered_events(), make_numbered_event_rows(expected.sequences)
        )
    n_rows = len(expected.table("observations"))
    assert database.n_split == 1 and rows_read.value == 2 * n_rows
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == n_rows - len(
        expected.rows
    )


def test_storing_database_scans_rows_twice_and_preserves_added_keys(spark, limits):
    sequences = samples.parse_sequences(
        ";".join(f"{eid}:a,b" for eid in range(12)), "1:a;2:b", "4:c"
    )
    items_df, rows_read = with_read_counter(samples.create_items_df(spark, sequences))
    with limits(whole_rows=10, block_events=4):
        database = SequenceDatabase.from_rows(items_df)
        assert_rows_equal(
            database.stored().numbered_events(), make_numbered_event_rows(sequences)
        )
        assert database.n_split == 1 and rows_read.value == 2 * 27
        keyed_database = database.with_key(
            "is_first", "sid = 0", database.sizes.select("sid")
        ).stored()
        assert_rows_equal(
            keyed_database.events().groupBy("is_first").count(),
            [(True, 12), (False, 3)],
        )


@pytest.mark.parametrize("eids", EIDS.values(), ids=EIDS)
def test_sift_limits_block_size_and_returns_rejected_rows_unchanged(
    spark, limits, eids
):
    valid_rows = [
        (1, eid, item, prob) for eid in eids for item, prob in (("a", 0.5), ("b", 0.25))
    ] + [(2, 1, "b", 0.25)]
    invalid_rows = [
        (None, None, None, None),
        (1, 5, "a|b", 0.5),
        (3, 1, "a", 0.0),
        (3, 1, "a", math.nan),
    ] * 2
    df = create_local_df(
        spark,
        (valid_rows + invalid_rows) * 2,
        "sid bigint, eid bigint, item string, prob double",
    ).repartition(3)
    with limits(whole_rows=10, block_events=4):
        database, rejected_df = SequenceDatabase.sift(
            df.selectExpr("*", "'mine' AS rejected"), IS_USABLE_SQL
        )
    assert (database.n_sequences, database.n_split) == (2, 1)
    blocks = sorted(database.blocks.rows().collect())
    assert max(len(block.events) for block in blocks) <= 4
    expected_rows = [
        (sid, *event)
        for sid, _, *event in make_numbered_event_rows(model.group(valid_rows))
    ]
    assert [
        (block.sid, *event) for block in blocks for event in block.events
    ] == expected_rows
    assert Counter(repr(tuple(row)) for row in rejected_df.collect()) == Counter(
        repr((*row, "mine")) for row in invalid_rows * 2
    )


def test_block_emits_scores_only_for_patterns_it_contains(spark, limits):
    sequences = samples.parse_sequences(";".join(f"{eid}:i{eid}" for eid in range(400)))
    patterns = [f"i{i}|i{(i + 7) % 400}" for i in range(400)]
    with limits(whole_rows=10, block_events=4, fan_in=16):
        blocks = samples.database(spark, sequences).blocks
        scan = PatternScan.of(samples.create_patterns_df(spark, patterns))
        assert (
            scan._block_scores(blocks).split.agg(F.max(F.size("scores"))).first()[0]
            == 4
        )
        assert_rows_equal(
            scan.scores(blocks), [(0, pattern, 0.25) for pattern in patterns[:393]]
        )


@pytest.mark.parametrize("whole_rows", [2048, 100])
def test_storing_sequences_avoids_object_hash_aggregate(
    spark, limits, monkeypatch, whole_rows
):
    sequences = SEQUENCES | {
        1000: [model.Event(eid, frozenset("abc"), 0.5) for eid in range(40)]
    }
    items_df = samples.create_items_df(spark, sequences)
    plans = []
    original_checkpoint = type(items_df).checkpoint
    monkeypatch.setattr(
        type(items_df),
        "checkpoint",
        lambda df: plans.append(df._jdf.queryExecution().toString())
        or original_checkpoint(df),
    )
    with limits(whole_rows=whole_rows, block_events=16):
        database = SequenceDatabase.from_rows(
            items_df.union(items_df.withColumn("prob", F.col("prob") / 2))
        ).stored()
    assert plans and not any("ObjectHashAggregate" in plan for plan in plans)
    assert_rows_equal(database.numbered_events(), make_numbered_event_rows(sequences))
