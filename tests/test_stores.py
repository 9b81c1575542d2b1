"""Tests for persisted state: versioning, idempotent replays, and recovery from interrupted writes."""

import pytest

from fogtrail.functions.probability import Threshold
from fogtrail.jobs import maintenance
from fogtrail.jobs.appending import IncrementalDatabase
from fogtrail.jobs.event_stores import EventStore, ReviewedEvents
from fogtrail.jobs.maintenance import RunningSupport
from fogtrail.jobs.resumable import mine_with_checkpoints
from fogtrail.jobs.tables import mine_table, validate
from fogtrail.operators.mining import mine
from fogtrail.operators.support import score_items
from fogtrail.scaling.distribution import create_local_df
from fogtrail.sources.tables import read_table
from fogtrail.sources.versioned import VersionedTable
from tests import model, samples
from tests.comparing import assert_rows_equal
from tests.expected import to_pattern_rows
from tests.stopping import Stopped, stop_before_commit

SCHEMA = "name string, value int"


def list_paths(directory) -> set:
    return set(directory.rglob("*"))


@pytest.mark.parametrize("max_deltas", [1, 9])
def test_upserts_insert_update_and_delete(spark, tmp_path, max_deltas):
    def open_table():
        return VersionedTable(spark, str(tmp_path), SCHEMA, ["name"], max_deltas)

    snapshots = [{}]
    upserts = [
        ({"a": 1, "b": 2}, ""),
        ({"b": 3, "c": 4}, "ab"),
        ({"a": 5}, "c"),
        ({"b": 6}, ""),
        ({}, "a"),
    ]
    for version, (rows, replaced_keys) in enumerate(upserts):
        replaced_keys_df = create_local_df(
            spark, [(name,) for name in replaced_keys], "name string"
        )
        open_table().upsert(
            version,
            create_local_df(spark, list(rows.items()), SCHEMA),
            replaced_keys_df,
        )
        snapshots.append(
            {
                name: value
                for name, value in snapshots[-1].items()
                if name not in replaced_keys
            }
            | rows
        )
    for version, snapshot in enumerate(snapshots):
        assert_rows_equal(open_table().read(before=version), snapshot.items())
    assert_rows_equal(
        open_table().read(
            before=3, only=create_local_df(spark, [("b",)], "name string")
        ),
        [("b", 3)],
    )


def test_batch_reads_and_rewrites_only_affected_partitions(spark, limits, tmp_path):
    def make_batch(n_sids, n_days, prob):
        df = spark.range(n_sids).selectExpr(
            "id AS sid", "1L AS eid", "'a' AS item", f"{prob}D AS prob"
        )
        return df.selectExpr(
            "*", f"explode(sequence(DATE'2025-03-01', DATE'2025-03-0{n_days}')) AS day"
        )

    def get_partitions(files):
        return {str(path).split("/")[-2] for path in files}

    with limits(store_buckets=4):
        EventStore(spark, f"{tmp_path}/events", "day").merge(0, make_batch(40, 3, 0.25))
    store = EventStore(spark, f"{tmp_path}/events", "day")
    supports = RunningSupport(spark, f"{tmp_path}/sums", "day")
    store.table.max_deltas = 2
    for version in range(4):
        batch_df = (
            make_batch(1, 1, (version + 1) / 4) if version else make_batch(40, 3, 0.25)
        )
        store.merge(version, batch_df)
        old_df, new_df = (
            store.events(before, batch_df.select("day", "sid"))
            for before in (version, version + 1)
        )
        supports.update(
            version, score_items(old_df, store.keys), score_items(new_df, store.keys)
        )
        if version:
            assert len(get_partitions(new_df.inputFiles())) == 1
            assert (
                len(get_partitions(tmp_path.glob(f"*/*{version}-*/*/*.parquet"))) == 2
            )
    assert len(get_partitions(store.events().inputFiles())) == 12
    # The third update compacted only the affected partition.
    assert len(new_df.inputFiles()) == 1
    assert_rows_equal(
        supports.table.read().select("support", "n_sids"),
        [(10.75, 40), (10.0, 40), (10.0, 40)],
    )


def test_rejects_out_of_order_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    df = create_local_df(spark, [("a", 1)], SCHEMA)
    table.replace(5, df)
    with pytest.raises(ValueError, match="too late"):
        table.replace(4, df)


def test_incremental_merges_match_full_load(spark, tmp_path):
    def merge_batch(version, *lines, prob=0.5):
        EventStore(spark, str(tmp_path)).merge(
            version,
            samples.create_items_df(spark, samples.parse_sequences(*lines, prob=prob)),
        )

    merge_batch(1, "1:a", "1:a", "1:a", "1:a,b")
    with stop_before_commit(), pytest.raises(Stopped):
        merge_batch(2, "9:z")
    assert EventStore(spark, str(tmp_path)).events().count() == 4
    merge_batch(2, "2:a", "1:b", "1:a", "1:b", prob=0.25)
    merge_batch(3, "", "", "1:a", prob=0.75)
    paths_before_replay = list_paths(tmp_path)
    merge_batch(3, "", "", "1:a", prob=0.75)
    assert list_paths(tmp_path) == paths_before_replay
    merge_batch(4, "", "", "1:a", prob=0.75)
    expected = [
        (0, 2, 2, 0.75, 2),
        (1, 1, 2, 0.5, 2),
        (2, 1, 1, 0.75, 3),
        (3, 1, 2, 0.5, 1),
    ]
    assert_rows_equal(EventStore(spark, str(tmp_path)).summary(), expected)


def test_applying_reviews_is_idempotent(spark, odd_dir, expected, tmp_path):
    store = ReviewedEvents(spark, str(tmp_path))
    reviews_df = read_table(spark, odd_dir, "event_reviews")
    store.create(samples.create_items_df(spark, expected.sequences))
    store.apply(1, reviews_df)
    store.apply(2, reviews_df)
    assert_rows_equal(store.events(), store.events(before=2))
    quarantined = store.set_aside.written_at(1).collect()
    unknown_keys = expected.latest_reviews().keys() - {
        (sid, event.eid) for sid, event in expected.events
    }
    assert (
        {(row.sid, row.eid) for row in quarantined if row.status == "unknown_event"}
        == unknown_keys
        != set()
    )
    assert {row.verdict for row in quarantined if row.status == "invalid"} == {
        None,
        "CONFIRM",
        "unsure",
        "rescore",
    }


def test_small_batches_update_patterns_without_remining(spark, tmp_path, monkeypatch):
    sequences = samples.random_sequences(seed=9, n=40)
    mine_calls = []
    monkeypatch.setattr(
        maintenance,
        "mine",
        lambda *args, mine=maintenance.mine: mine_calls.append(1) or mine(*args),
    )
    batches = [
        {sid: sequence[sid == 7 :] for sid, sequence in sequences.items() if sid < 29},
        {7: sequences[7][:1], 29: sequences[29]},
        {sid: sequences[sid] for sid in range(30, 40)},
    ]
    for version, (batch, n_sequences, n_runs) in enumerate(
        zip(batches, (None, 30, 40), (1, 1, 2))
    ):
        database = IncrementalDatabase(
            spark, str(tmp_path), Threshold(2, one_in=4), max_length=3, margin=0.3
        )
        for _ in range(2):
            database.append(version, samples.create_items_df(spark, batch))
        assert len(mine_calls) == n_runs
        if n_sequences:
            ingested = {sid: sequences[sid] for sid in range(n_sequences)}
            assert_rows_equal(
                database.patterns.frequent(),
                to_pattern_rows(model.mine(ingested, 2 + n_sequences / 4, 3)),
            )
    with pytest.raises(ValueError, match="other parameters"):
        IncrementalDatabase(spark, str(tmp_path), 3.0)


def test_ten_percent_append_adds_and_drops_patterns_without_remining_history(
    spark, tmp_path, monkeypatch
):
    history = ["1:old"] * 42 + ["1:new;2:too"] * 28 + ["1:kept"] * 130
    sequences = samples.parse_sequences(*history, *["1:new;2:too"] * 20, prob=1.0)
    mined_sizes = []
    monkeypatch.setattr(
        maintenance,
        "mine",
        lambda *args: mined_sizes.append(args[0].n_sequences) or mine(*args),
    )
    database = IncrementalDatabase(spark, str(tmp_path), Threshold(0, one_in=5))
    items_df = samples.create_items_df(spark, sequences)
    database.append(0, items_df.where("sid < 200"))
    changes = (
        database.append(1, items_df.where("sid >= 200"))
        .select("pattern", "status")
        .collect()
    )
    assert dict(changes) == {
        "old": "dropped",
        "kept": "kept",
        "new": "added",
        "too": "added",
        "new|too": "added",
    }
    assert_rows_equal(
        database.patterns.frequent(), to_pattern_rows(model.mine(sequences, 44))
    )
    assert mined_sizes == [200, 20]


def test_interrupted_mining_resumes_after_last_completed_length(spark, tmp_path):
    sequences = samples.random_sequences(seed=10, n=20)
    database = samples.database(spark, sequences).stored()
    state_dir = str(tmp_path)
    mine_with_checkpoints(database, state_dir, 5, stop_after=1)
    with stop_before_commit(), pytest.raises(Stopped):
        mine_with_checkpoints(database, state_dir, 5)
    actual_df = mine_with_checkpoints(database, state_dir, 5, method="index")
    assert_rows_equal(
        actual_df,
        [
            (model.spell(p), model.length(p), s, min(model.length(p), 2))
            for p, s in model.mine(sequences, 5).items()
        ],
    )

    paths_before_rerun = list_paths(tmp_path)
    assert_rows_equal(mine_with_checkpoints(database, state_dir, 5), actual_df)
    for changed_args in (
        (database, state_dir, 6),
        (database, state_dir, 5, 3),
        (database.where("sid > 0"), state_dir, 5),
    ):
        with pytest.raises(ValueError, match="cannot go on"):
            mine_with_checkpoints(*changed_args)
    assert list_paths(tmp_path) == paths_before_rerun


def test_table_jobs_quarantine_all_invalid_rows(spark, odd_dir, expected, tmp_path):
    observations_df = read_table(spark, odd_dir, "observations")
    mine_table(observations_df, f"{tmp_path}/mined", max_length=1)
    assert spark.read.parquet(
        f"{tmp_path}/mined/quarantine"
    ).count() == observations_df.count() - len(expected.rows)
    with pytest.raises(ValueError, match="break the input rules"):
        validate(observations_df, f"{tmp_path}/strict", strict=True)
    assert spark.read.parquet(f"{tmp_path}/strict/accepted").count() == len(
        expected.rows
    )
    assert (
        validate(
            observations_df.where("prob = 0 OR sid = 66"),
            f"{tmp_path}/sound",
            strict=True,
        ).count()
        > 0
    )
    with pytest.raises(ValueError, match="prob is missing"):
        validate(observations_df.drop("prob"), f"{tmp_path}/shapeless")


def test_batch_reads_only_matching_eid_ranges(spark, limits, tmp_path):
    def make_batch(*eids, item="a"):
        keys_df = spark.range(1000).selectExpr(
            "id AS sid", f"explode(array({', '.join(map(str, eids))})) AS eid"
        )
        return keys_df.selectExpr(
            "sid", "bigint(eid) AS eid", f"'{item}' AS item", "0.5D AS prob"
        )

    def get_ranges_read(*eids):
        files = (
            EventStore(spark, str(tmp_path))
            .events(only=make_batch(*eids).select("sid", "eid"))
            .inputFiles()
        )
        return {path.split("/")[-2].rpartition("_")[2] for path in files}

    with limits(range_rows=1000):
        for version, eids in enumerate(
            [(-5, 3), (10**12,), (2 * 10**12,), (3 * 10**12,)]
        ):
            assert get_ranges_read(*eids) == set()
            EventStore(spark, str(tmp_path)).merge(version, make_batch(*eids))
        assert (
            get_ranges_read(3),
            get_ranges_read(4, 10**12),
            get_ranges_read(3, 3 * 10**12),
        ) == ({"0"}, {"1"}, {"0", "2"})
        EventStore(spark, str(tmp_path)).merge(4, make_batch(3, 4, item="b"))
    assert_rows_equal(
        EventStore(spark, str(tmp_path)).summary(),
        [(sid, 6, 7, 3.0, 4) for sid in range(1000)],
    )


def test_compaction_is_staggered_across_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["name"])
    assert {table._patience(f"p_{bucket}_0") for bucket in range(64)} == set(
        range(9, 17)
    )
