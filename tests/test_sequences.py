"""Tests for building the sequence database and bounding its row size regardless of sequence length."""

import random

import pytest
from pyspark.sql import functions as F

from fogtrail.operators.observations import fill_probabilities, with_probability
from fogtrail.operators.records import (
    ENTRY_LIST_TYPE,
    find_record_errors,
    clean_records,
)
from fogtrail.operators.sequences import SequenceDatabase
from fogtrail.operators.sessions import sessionize
from fogtrail.scaling.distribution import create_local_df
from fogtrail.sources.text import format_sequences
from tests import model, samples
from tests.comparing import assert_rows_equal

EIDS = {
    "dense": list(range(-40, 50)),
    "bursts": [burst * 10**12 + i for burst in range(3) for i in range(30)],
    "extreme": [-(2**63), *(2**i for i in range(62)), 2**63 - 1],
}


def make_numbered_event_rows(sequences):
    return [
        (sid, n, e.eid, sorted(e.items), e.prob)
        for sid, s in sequences.items()
        for n, e in enumerate(s, 1)
    ]


@pytest.mark.parametrize("eids", EIDS.values(), ids=EIDS)
def test_splits_long_sequence_into_bounded_ordered_blocks(spark, limits, eids):
    sequences = model.group([*((1, eid, "a", 0.5) for eid in eids), (2, 1, "b", 0.25)])
    with limits(whole_rows=10, block_events=4, fan_in=6):
        database = samples.database(spark, sequences)
        assert (database.n_sequences, database.n_split) == (2, 1)
        assert database.blocks.rows().agg(F.max(F.size("events"))).first()[0] <= 4
        assert_rows_equal(
            database.numbered_events(), make_numbered_event_rows(sequences)
        )


def test_deduplicates_rows_into_single_event(spark, limits):
    duplicates_df = spark.range(500).selectExpr(
        "1L AS sid", "7 AS eid", "'a' AS item", "IF(id = 9, 0.75, 0.5) AS prob"
    )
    with limits(whole_rows=10):
        assert_rows_equal(
            SequenceDatabase.from_rows(duplicates_df).events(), [(1, 7, ["a"], 0.75)]
        )


@pytest.mark.parametrize(
    "change",
    ["sid = NULL", "eid = NULL", "item = 'a|b'", "prob = 1.5", "prob = double('nan')"],
)
def test_rejects_invalid_rows(spark, change):
    col_name, value = change.split(" = ")
    items_df = samples.create_items_df(spark, samples.parse_sequences("1:a;2:b"))
    with pytest.raises(ValueError, match="1 rows break the input rules"):
        SequenceDatabase.from_rows(
            items_df.withColumn(col_name, F.expr(f"IF(eid = 2, {value}, {col_name})"))
        )


def test_rejects_out_of_range_probabilities(spark):
    items_df = samples.create_items_df(spark, samples.parse_sequences("1:a"))
    for assign_probability in (with_probability, fill_probabilities):
        with pytest.raises(ValueError, match="must lie in"):
            assign_probability(items_df, -0.1)
    with pytest.raises(Exception, match="must lie in"):
        with_probability(items_df, F.col("eid") + 1).collect()


def test_database_save_load_round_trip(spark, layout, tmp_path):
    sequences = samples.random_sequences(seed=2)
    samples.database(spark, sequences).save(str(tmp_path / "database"))
    loaded = SequenceDatabase.load(spark, str(tmp_path / "database"))
    assert (loaded.keys, loaded.n_sequences) == (("sid",), len(sequences))
    assert_rows_equal(loaded.numbered_events(), make_numbered_event_rows(sequences))
    for row in format_sequences(loaded).collect():
        assert model.parse_sequence_line(row.line) == (
            "ok",
            [(e.eid, item) for e in sequences[row.sid] for item in sorted(e.items)],
        )


def test_nested_records_produce_same_database_as_flat_rows(spark, layout):
    sequences = samples.random_sequences(seed=3)
    entries = [
        (sid, [(e.eid, [item], e.prob) for e in s[::-1] for item in e.items])
        for sid, s in sequences.items()
    ]
    records_df = clean_records(
        create_local_df(spark, entries, f"sid bigint, event_list {ENTRY_LIST_TYPE}")
    )
    assert_rows_equal(
        SequenceDatabase.from_sequences(records_df).numbered_events(),
        make_numbered_event_rows(sequences),
    )


def test_reports_record_validation_errors(spark):
    entries = [
        None,
        (None, ["a"], 0.5),
        (1, ["a"], 0.0),
        (1, [""], 0.5),
        (1, ["a", None], 0.5),
        (2, ["b"], 1.0),
    ]
    records_df = create_local_df(
        spark,
        [(1, entries), (2, None)],
        f"record_id bigint, event_list {ENTRY_LIST_TYPE}",
    )
    entry_errors = [
        (0, None, "no_entry"),
        (1, None, "no_eid"),
        (2, None, "bad_prob"),
        (3, None, "no_items"),
    ]
    assert_rows_equal(
        find_record_errors(records_df).select("entry_no", "item_no", "status"),
        [*entry_errors, (3, 0, "bad_item"), (4, 1, "bad_item")],
    )


def test_rejects_records_with_mismatched_schema(spark):
    records_df = spark.sql(
        "SELECT array(struct('1' AS eid, array('a') AS items)) AS event_list"
    )
    with pytest.raises(
        ValueError,
        match="event_list.eid is string, not bigint; event_list.prob is missing",
    ):
        clean_records(records_df)


@pytest.mark.parametrize(("max_pause", "max_events"), [(2, 3), (0, 1), (9, 7)])
def test_sessions_span_block_boundaries(spark, limits, max_pause, max_events):
    eids = sorted(random.Random(4).sample(range(150), 70))
    expected = []
    session_no = 0
    size = 0
    for prev_eid, eid in zip([-99, *eids], eids):
        session_no, size = (
            (session_no + 1, 1)
            if eid - prev_eid > max_pause or size == max_events
            else (session_no, size + 1)
        )
        expected.append((eid, session_no))
    with limits(whole_rows=10, block_events=5, fan_in=6):
        database = samples.database(
            spark, model.group((1, eid, "a", 0.5) for eid in eids)
        )
        assert_rows_equal(
            sessionize(database, max_pause, max_events).select("eid", "session_no"),
            expected,
        )
