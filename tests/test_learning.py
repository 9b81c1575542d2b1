"""Tests for the machine learning models, evaluated on held-out sequences."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from fogtrail.learning import prediction
from fogtrail.learning.anomalies import rank_anomalies
from fogtrail.learning.clustering import segment_sequences
from fogtrail.learning.prediction import NextItemModel
from fogtrail.operators.mining import mine
from fogtrail.plans import learning, results
from fogtrail.scaling.distribution import create_local_df
from tests import samples
from tests.comparing import assert_rows_equal
from tests.expected import Expected


@pytest.fixture(scope="module")
def devices(data_root) -> Expected:
    return Expected(f"{data_root}/sf0.01")


def test_failures_are_predicted_on_held_out_devices(spark, devices):
    labels = {row["sid"]: row["failed"] for row in devices.table("subjects")}
    predictions = learning.classify_sequences(spark, devices.data_dir).collect()
    assert sorted(row.sid for row in predictions) == sorted(devices.sequences)
    negative_scores, positive_scores = (
        np.array(
            [
                r.score
                for r in predictions
                if r.split == "test" and labels[r.sid] == label
            ]
        )
        for label in (0, 1)
    )
    roc_auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert roc_auc >= 0.7


def test_held_out_labels_do_not_leak_into_model(
    spark, odd_dir, split_gateway, tmp_path
):
    tables = samples.make_edge_case_tables()
    tables["subjects"] = [
        (sid, c, 1 - f if sid % 5 == 0 and f in (0, 1) else f)
        for sid, c, f in tables["subjects"]
    ]
    samples.write_tables(tmp_path, tables)
    assert_rows_equal(
        learning.classify_sequences(spark, str(tmp_path)),
        learning.classify_sequences(spark, odd_dir),
    )


def test_next_item_prediction_beats_popularity_baseline(spark, devices):
    held_out_items = {
        sid: s[-1].items
        for sid, s in devices.sequences.items()
        if sid % 5 == 0 and len(s) > 1
    }
    train_counts = Counter(
        item
        for sid, s in devices.sequences.items()
        if sid % 5
        for item in set().union(*(e.items for e in s))
    )
    baseline_items = {item for item, _ in train_counts.most_common(5)}
    predicted_items = defaultdict(set)
    for row in learning.predict_next_items(spark, devices.data_dir).collect():
        predicted_items[row.sid].add(row.item)
    assert {
        sid: len(items & train_counts.keys()) for sid, items in predicted_items.items()
    } == dict.fromkeys(held_out_items, 5)
    assert sum(
        bool(held_out_items[sid] & predicted_items[sid]) for sid in held_out_items
    ) >= 1.2 * sum(bool(items & baseline_items) for items in held_out_items.values())


def test_held_out_event_does_not_leak_into_prediction(
    spark, odd_dir, expected, limits, tmp_path
):
    held_out_keys = {
        (sid, sequence[-1].eid)
        for sid, sequence in expected.sequences.items()
        if sid % 5 == 0
    }
    tables = samples.make_edge_case_tables()
    tables["observations"] = [
        (*row[:2], "p", 1.0, *row[4:]) if row[:2] in held_out_keys else row
        for row in tables["observations"]
    ]
    samples.write_tables(tmp_path, tables)
    expected_rows = learning.predict_next_items(spark, odd_dir).collect()
    with limits(whole_rows=6, block_events=2):
        assert_rows_equal(
            learning.predict_next_items(spark, str(tmp_path)), expected_rows
        )


def test_item_with_several_weak_transitions_ranks_first(spark):
    lines = [f"1:{source};2:{source}{i}" for source in "abc" for i in range(12)] * 2
    train_sequences = samples.parse_sequences(
        *lines, *(f"1:{source};2:shared" for source in "abc"), prob=1.0
    )
    history = samples.database(spark, samples.parse_sequences("1:a,b,c", prob=1.0))
    predictions_df = NextItemModel.fit(
        samples.database(spark, train_sequences), n_items=5
    ).predict(history.blocks)
    assert predictions_df.where("place = 1").first().item == "shared"


@pytest.mark.parametrize("task_rows, n_columns", [(1_000_000, 1), (250, 3)])
def test_only_top_scoring_candidates_are_ranked(
    spark, limits, monkeypatch, task_rows, n_columns
):
    rng = random.Random(5)
    targets = [f"t{i}" for i in range(100)]
    fallback_items = ["t70", "t9", "elsewhere"]
    rates = {
        (source, target): rng.randint(1, 4) / 8
        for source in "abcdef"
        for target in targets
    }
    rates_df = create_local_df(
        spark,
        [(*pair, r) for pair, r in rates.items()],
        "from_item string, item string, rate double",
    )
    history_itemsets = [rng.sample("abcdef", 3) for _ in range(100)] + [["unseen"]]
    expected_rows = []
    for sid, itemset in enumerate(history_itemsets):
        scores = {
            item: sum(rates.get((source, item), 0) for source in itemset)
            for item in [*fallback_items, *sorted(targets)]
        }
        expected_rows += [
            (sid, *ranked_item)
            for ranked_item in enumerate(
                sorted(scores, key=scores.get, reverse=True)[:3], 1
            )
        ]
    ranking_inputs = []
    original_top_per_group = prediction.top_per_group
    monkeypatch.setattr(
        prediction,
        "top_per_group",
        lambda *args: ranking_inputs.append(args[0]) or original_top_per_group(*args),
    )
    histories = samples.database(
        spark,
        samples.parse_sequences(
            *(f"1:{','.join(itemset)}" for itemset in history_itemsets)
        ),
    )
    with limits(task_rows=task_rows):
        assert_rows_equal(
            NextItemModel(rates_df, fallback_items).predict(histories.blocks),
            expected_rows,
        )
    assert ranking_inputs[0].count() <= len(expected_rows) * (n_columns + 1)


def test_calibration_keeps_or_drops_entire_events(spark, tmp_path):
    timestamp = samples.START_TIME
    item_rows = ((1, "a", 0.1), (1, "b", 0.9), (2, "c", 0.1))
    observations = [
        (sid, *row, timestamp, timestamp) for sid in range(10) for row in item_rows
    ]
    reviews = [
        (1, 0, 1, "confirm", None, timestamp),
        (2, 0, 2, "reject", None, timestamp),
    ]
    samples.write_tables(
        tmp_path, {"observations": observations, "event_reviews": reviews}
    )
    assert_rows_equal(
        learning.mine_calibrated(spark, str(tmp_path)),
        [("a", 1, 10.0), ("b", 1, 10.0), ("a,b", 2, 10.0)],
    )


def test_queries_detect_injected_pattern_and_anomalies(spark, tmp_path):
    rng, observations = random.Random(3), []
    for sid in range(150):
        items = (
            ["first", "second"] if sid >= 3 else [f"odd{sid}-{i}" for i in range(12)]
        )
        for item in "xy":
            items.insert(rng.randint(0, len(items)), item)
        observations += [
            (sid, eid, item, 0.9, samples.START_TIME, samples.START_TIME)
            for eid, item in enumerate(items)
        ]
    samples.write_tables(tmp_path, {"observations": observations})
    patterns = {
        row.pattern
        for row in results.significant_patterns(spark, str(tmp_path)).collect()
    }
    assert "first|second" in patterns and not patterns & {"x|y", "y|x"}
    anomalies_df = learning.unusual_sequences(spark, str(tmp_path)).where("place <= 3")
    assert {row.sid for row in anomalies_df.collect()} == {0, 1, 2}


def test_sequences_are_assigned_to_nearest_centroid(
    spark, odd_dir, expected, split_gateway
):
    assignments = learning.cluster_sequences(spark, odd_dir).collect()
    assert sorted(row.sid for row in assignments) == sorted(expected.sequences)
    vectors = np.array(
        [
            [
                expected.scores(pattern).get(row.sid, 0)
                for _, pattern in expected.watched
            ]
            for row in assignments
        ]
    )
    segments = np.array([row.segment for row in assignments])
    assert set(segments) == set(range(8))
    distances = (
        (vectors[:, None] - [vectors[segments == s].mean(axis=0) for s in range(8)])
        ** 2
    ).sum(axis=2)
    assigned_distances = distances[np.arange(len(assignments)), segments]
    assert [row.sq_distance for row in assignments] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.95


@pytest.mark.parametrize("n_segments", [3, 5])
def test_rare_vectors_form_singleton_clusters(spark, n_segments):
    database = samples.database(
        spark, samples.parse_sequences(*["1:z"] * 300, "1:a", "1:b", prob=0.01)
    )
    assignments = segment_sequences(
        database, samples.create_patterns_df(spark, "ab"), n_segments
    ).members.collect()
    assert sorted(Counter(row.segment for row in assignments).values()) == [1, 1, 300]


def test_rare_items_and_reversed_order_rank_as_top_anomalies(spark):
    database = samples.database(
        spark,
        samples.parse_sequences(
            "1:x;2:y;3:z", "1:c;2:b;3:a", *["1:a;2:b;3:c"] * 20, prob=0.9
        ),
    )
    ranked_rows = rank_anomalies(database, mine(database, 5)).orderBy("place").collect()
    assert [(row.place, row.sid) for row in ranked_rows] == [
        (sid + 1, sid) for sid in range(22)
    ]
    assert [row.explained_share for row in ranked_rows[:3]] == pytest.approx(
        [0, 0, 0.9]
    )
