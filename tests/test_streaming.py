"""Tests that streaming jobs match batch results despite out-of-order rows and a mid-batch failure."""

import random
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from fogtrail.functions.probability import Threshold
from fogtrail.operators.watchlist import Watchlist
from fogtrail.plans.inputs import read_observed_rows, read_watchlist
from fogtrail.scaling.distribution import create_local_df
from fogtrail.sources.tables import SCHEMAS, read_table
from fogtrail.sources.versioned import VersionedTable
from fogtrail.streaming import observations
from fogtrail.streaming.feeds import read_line_stream, read_table_stream
from fogtrail.streaming.reviews import ReviewCorrections
from fogtrail.streaming.sequence_files import SequenceFilePatterns
from tests import model, samples
from tests.comparing import assert_rows_equal
from tests.stopping import stop_before_commit
from tests.test_costs import with_read_counter

pytestmark = pytest.mark.usefixtures("split_gateway")

ONE_PERCENT = Threshold(5, one_in=100)


@pytest.fixture
def replay(spark, expected, tmp_path):
    """Stream a table to a job in three batches; the second fails once before committing to ``last_table``."""

    def run(source_table, job_cls, last_table, **options):
        input_dir = tmp_path / "inbox"
        rows = [tuple(row.values()) for row in expected.table(source_table)]
        input_dir.mkdir()
        random.Random(11).shuffle(rows)

        def process_available():
            stream_df = (
                read_line_stream(spark, str(input_dir))
                if source_table == "sequence_lines"
                else read_table_stream(spark, str(input_dir), source_table)
            )
            return job_cls(spark, str(tmp_path / "state"), **options).catch_up(
                stream_df
            )

        for batch_id in range(3):
            if source_table == "sequence_lines":
                lines = (
                    (row[-1] or "").replace("\n", "\r") for row in rows[batch_id::3]
                )
                (input_dir / f"{batch_id}.txt").write_bytes("\n".join(lines).encode())
            else:
                samples.write_rows(
                    input_dir / f"{batch_id}.parquet", source_table, rows[batch_id::3]
                )
            if batch_id == 1:
                commit_failure = stop_before_commit(f"state/{last_table}/")
                with commit_failure, pytest.raises(
                    StreamingQueryException, match="Stopped"
                ):
                    process_available()
            result_df = process_available()
        return result_df

    return run


def test_event_table(spark, replay, expected, tmp_path):
    assert_rows_equal(
        replay("observations", observations.EventTable, "events"),
        expected.event_table(),
    )
    quarantine = observations.EventTable(spark, str(tmp_path / "state")).quarantine
    assert quarantine.history().count() == len(expected.table("observations")) - len(
        expected.rows
    )


def test_daily_item_support(replay, expected):
    assert_rows_equal(
        replay("observations", observations.DailyItemSupport, "supports"),
        expected.daily_item_support(),
    )


def test_watchlist_support(spark, replay, odd_dir, expected):
    actual_df = replay(
        "observations",
        observations.WatchlistSupport,
        "scores",
        watchlist=read_watchlist(spark, odd_dir),
    )
    assert_rows_equal(actual_df, expected.watchlist_support())


def test_pattern_alerts(spark, replay, odd_dir, expected):
    actual_df = replay(
        "observations",
        observations.PatternAlerts,
        "alerts",
        watchlist=read_watchlist(spark, odd_dir),
    )
    assert_rows_equal(actual_df, expected.pattern_alerts())


def test_sliding_patterns(replay, expected):
    actual_df = replay(
        "observations",
        observations.SlidingPatterns,
        "patterns",
        min_support=ONE_PERCENT,
        max_length=3,
    )
    assert_rows_equal(actual_df, expected.sliding_patterns())


def test_sequence_files(replay, expected):
    actual_df = replay(
        "sequence_lines",
        SequenceFilePatterns,
        "patterns",
        min_support=ONE_PERCENT,
        max_length=3,
    )
    assert_rows_equal(actual_df, expected.sequence_files())


def test_review_corrections(spark, replay, odd_dir, expected, tmp_path):
    ReviewCorrections(spark, str(tmp_path / "state")).create(
        read_observed_rows(spark, odd_dir)
    )
    assert_rows_equal(
        replay("event_reviews", ReviewCorrections, "supports"),
        expected.review_corrections(),
    )


def test_rejects_restart_with_different_parameters(spark, odd_dir, tmp_path):
    watchlist_df = read_table(spark, odd_dir, "watchlist")
    observations.PatternAlerts(spark, str(tmp_path), Watchlist(watchlist_df))
    observations.PatternAlerts(
        spark, str(tmp_path), Watchlist(watchlist_df.union(watchlist_df))
    )
    for watchlist, threshold in (
        (Watchlist(watchlist_df.where("pattern_id > 3")), 0.9),
        (Watchlist(watchlist_df), 0.5),
    ):
        with pytest.raises(ValueError, match="other parameters"):
            observations.PatternAlerts(spark, str(tmp_path), watchlist, threshold)


def test_rejects_restart_with_different_probability(spark, tmp_path):
    SequenceFilePatterns(spark, str(tmp_path), ONE_PERCENT, prob=0.8)
    with pytest.raises(ValueError, match="other parameters"):
        SequenceFilePatterns(spark, str(tmp_path), ONE_PERCENT, prob=0.5)


@pytest.mark.parametrize(
    "job", [observations.WatchlistSupport, observations.PatternAlerts]
)
@pytest.mark.parametrize("has_vectors", [True, False], ids=["continued", "rescored"])
def test_new_events_resume_from_state_and_late_events_rescan_history(
    spark, tmp_path, monkeypatch, job, has_vectors
):
    loaded_paths = []
    original_load = VersionedTable._load
    ingested_rows = []
    monkeypatch.setattr(
        VersionedTable,
        "_load",
        lambda *args: loaded_paths.extend(args[1]) or original_load(*args),
    )
    if not has_vectors:
        monkeypatch.setattr(
            "fogtrail.jobs.progress.PatternScan", mock.Mock(of=lambda _: None)
        )
    patterns = ["a|b", "a|b|a", "a,c|b", "b"]
    watchlist = Watchlist(
        create_local_df(spark, list(enumerate(patterns)), SCHEMAS["watchlist"])
    )
    batches = [
        [(sid, eid, "a", 0.5 + sid % 5 / 8) for sid in range(1000) for eid in (1, 3)],
        [
            (sid, eid, item, 0.97)
            for sid in range(1000)
            for eid, item in ((5, "b"), (6, "a"), (7, "b"))
        ],
        [
            (sid, *late_event, 1.0)
            for sid in range(0, 1000, 7)
            for late_event in ((1, "c"), (2, "b"))
        ]
        + [(1, 9, "a", 0.5)],
    ]
    for batch_id, rows in enumerate(batches):
        job_instance = job(spark, str(tmp_path), watchlist)
        ingested_rows = ingested_rows + rows
        job_instance.apply(
            create_local_df(spark, rows, SCHEMAS["observations"]), batch_id
        )
        assert any("/events/" in path for path in loaded_paths) == (
            batch_id == 2 or not has_vectors
        )
    sequences = model.group(ingested_rows)
    supports = []
    alerts = []
    for pattern_id, pattern in enumerate(map(model.parse, patterns)):
        supports.append(
            (
                pattern_id,
                model.support(sequences, pattern),
                len(model.scores(sequences, pattern)),
            )
        )
        for sid, events in sequences.items():
            prefix_probs = (
                (event.eid, model.probability(events[: i + 1], pattern))
                for i, event in enumerate(events)
            )
            alerts += [
                (sid, pattern_id, eid, prob)
                for eid, prob in prefix_probs
                if prob >= 0.9
            ][:1]
    assert_rows_equal(
        job_instance.result(),
        supports if job is observations.WatchlistSupport else alerts,
    )


def test_review_reads_only_reviewed_event(spark, tmp_path, monkeypatch):
    sequences = samples.parse_sequences("1:a;2:a,b", "1:a;3:b")
    job = ReviewCorrections(spark, str(tmp_path), min_support=0)
    job.create(samples.create_items_df(spark, sequences))
    loaded_dfs, read_events = [], job.store.events
    monkeypatch.setattr(
        job.store,
        "events",
        lambda *args: loaded_dfs.append(read_events(*args)) or loaded_dfs[-1],
    )
    for batch_id, (verdict, expected_supports) in enumerate(
        [("confirm", (1.5, 1.5)), ("reject", (1.0, 0.5))]
    ):
        job.apply(
            create_local_df(
                spark,
                [(batch_id, 0, 2, verdict, None, samples.START_TIME)],
                SCHEMAS["event_reviews"],
            ),
            batch_id,
        )
        assert_rows_equal(job.result(), zip("ab", expected_supports))
    assert {row[:2] for df in loaded_dfs for row in df.collect()} == {(0, 2)}


def test_review_batch_scans_events_twice_and_item_aggregates_once(
    spark, tmp_path, monkeypatch
):
    job = ReviewCorrections(spark, str(tmp_path), min_support=0)
    job.create(samples.create_items_df(spark, samples.parse_sequences(*["1:a"] * 20)))
    read_counters = {"events": [], "chances": [], "supports": []}
    original_load = VersionedTable._load

    def load_with_counter(table, *args):
        df, counter = with_read_counter(original_load(table, *args))
        read_counters[table.path.rpartition("/")[2]].append(counter)
        return df

    monkeypatch.setattr(VersionedTable, "_load", load_with_counter)
    reviews = [(sid, sid, 1, "confirm", None, samples.START_TIME) for sid in range(20)]
    job.apply(create_local_df(spark, reviews, SCHEMAS["event_reviews"]), 0)
    assert [
        sum(counter.value for counter in read_counters[name])
        for name in ("events", "chances")
    ] == [40, 20]
    assert_rows_equal(job.result(), [("a", 20.0)])
