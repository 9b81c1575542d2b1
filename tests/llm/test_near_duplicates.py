import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fogtrail.llm import crowds, near_duplicates
from fogtrail.llm.alignment import Spans, within_edit_distance
from fogtrail.llm.components import connected_components
from fogtrail.llm.near_duplicates import (
    SimilarityCriteria,
    drop_near_duplicates,
    with_duplicate_classes,
)
from fogtrail.llm.order_minhash import hash_shingles, compute_sketches
from fogtrail.scaling.distribution import create_local_df
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    edit_distance,
    preserves_conflicting_columns,
    random_text,
    replace_random_words,
)


def reference_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def labelled_shingles(words):
    occurrences = Counter()
    for shingle in zip(*(words[i:] for i in range(5))):
        occurrences[shingle] += 1
        yield shingle, occurrences[shingle]


def is_near_duplicate(*texts):
    a, b = (re.findall(r"\w+", text.lower()) for text in texts)
    max_length = max(len(a), len(b))
    shared_shingles = set(labelled_shingles(a)) & set(labelled_shingles(b))
    starts_per_text = (
        [
            i
            for i, label in enumerate(labelled_shingles(words))
            if label in shared_shingles
        ]
        for words in (a, b)
    )
    n_covered = min(
        len({i + offset for i in starts for offset in range(5)})
        for starts in starts_per_text
    )
    return 5 * n_covered >= 4 * max_length and 5 * edit_distance(a, b) <= max_length


def sketch_similarity(a, b):
    left, right = compute_sketches(
        *hash_shingles(pa.array([a, b]), 5), n_sketches=400, n_samples=3
    )
    return (left == right).mean()


def test_sketches_capture_order_and_repetition_but_ignore_case_and_separators():
    parts = [random_text(seed, 200) for seed in range(8)]
    text = " ".join(parts)
    assert sketch_similarity(text, text.upper().replace(" ", " — ")) == 1
    assert sketch_similarity(text, replace_random_words(text, 5, 0)) > 0.8
    assert (
        sketch_similarity(text, " ".join(parts[::-1])) < 0.1
        and sketch_similarity(parts[0], " ".join([parts[0]] * 4)) < 0.1
    )


@pytest.mark.parametrize("task_links", [1000, 25])
def test_connected_components_handles_chain_star_and_pairs(spark, task_links):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *itertools.pairwise(chain),
        *((100, i) for i in range(100, 160)),
        (200, 201),
        (201, 200),
        (300, 301),
    ]
    actual = dict(
        connected_components(
            create_local_df(spark, edges, "a bigint, b bigint"), task_links
        ).collect()
    )
    assert reference_connected_components(
        actual, actual.items()
    ) == reference_connected_components(set(itertools.chain(*edges)), edges)
    assert len(set(actual.values())) == 4


@pytest.mark.parametrize("crowd", [1, 100])
def test_duplicate_classes_match_all_pairs_comparison(spark, crowd):
    texts = [random_text(seed, 70) for seed in range(4)]
    for seed in range(70):
        texts.append(
            replace_random_words(random.Random(seed).choice(texts), seed % 5, seed)
        )
    texts += [
        f"{random_text(seed, 12)} {random_text(0, 40)}" for seed in range(100, 120)
    ] + [texts[1][:-60], texts[2][150:]]
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(texts)), 2)
        if is_near_duplicate(texts[a], texts[b])
    ]
    actual = with_duplicate_classes(
        create_documents_df(spark, list(enumerate(texts))),
        SimilarityCriteria(crowd=crowd),
    ).collect()
    assert {
        row.doc_id: row.class_id for row in actual
    } == reference_connected_components(range(len(texts)), edges)
    assert preserves_conflicting_columns(actual)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_rare_shingles_find_all_cross_component_duplicates_with_few_false_positives(
    spark, limits, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(crowds, "BLOCK_BYTES", 4000)
    texts = [
        replace_random_words(random_text(seed % 2, 70), seed % 7, seed)
        for seed in range(60)
    ]
    texts += [
        f"{random_text(seed, 20)} {random_text(0, 50)}" for seed in range(100, 160)
    ]
    component_ids = [i % 2 if i < 40 else i for i in range(len(texts))]
    nodes_df = create_local_df(
        spark,
        list(zip(range(120), component_ids, texts)),
        "node bigint, component bigint, text string",
    )
    with limits(broadcast_bytes=broadcast_bytes):
        pairs_df = crowds.find_pairs_by_rare_shingles(
            nodes_df.withColumn("words", near_duplicates._words()), SimilarityCriteria()
        )
        candidates = {
            tuple(sorted(pair)) for pair in pairs_df.select("a", "b").collect()
        }
    cross_component_pairs = [
        (a, b)
        for a, b in itertools.combinations(range(120), 2)
        if component_ids[a] != component_ids[b]
    ]
    assert (
        set()
        < {
            (a, b)
            for a, b in cross_component_pairs
            if is_near_duplicate(texts[a], texts[b])
        }
        <= candidates
        and max(map(max, candidates)) < 60
    )


def test_detects_copies_with_up_to_one_in_twelve_words_changed(spark):
    originals = [random_text(seed, 120 + seed) for seed in range(300)]
    copies = [
        replace_random_words(text, (120 + i) // (12, 20, 40)[i % 3], i)
        for i, text in enumerate(originals)
    ]
    classes_df = with_duplicate_classes(
        create_documents_df(spark, list(enumerate(originals + copies)))
    )
    class_ids = dict(classes_df.select("doc_id", "class_id").collect())
    assert all(
        class_ids[i] == i and class_ids[300 + i] in (i, 300 + i) for i in range(300)
    )
    assert sum(class_ids[300 + i] == i for i in range(300)) >= 294


def test_edit_distance_exits_early_on_long_reordered_pair():
    class SpyArray(np.ndarray):
        def take(self, *args, **kwargs):
            take_calls.append(1)
            return np.asarray(self).take(*args, **kwargs)

    take_calls = []
    words = np.arange(5000)
    offsets = np.array([0, 5000])
    left = Spans.of(words, offsets)
    right = Spans.of(np.roll(words, 2500).view(SpyArray), offsets)
    assert (
        not within_edit_distance(left, right, np.array([1000]))[0]
        and len(take_calls) < 6000
    )


def test_ties_on_id_and_text_are_broken_by_remaining_columns(spark):
    tied_df = spark.range(30, 0, -1, 3).selectExpr(
        "5L AS doc_id", "'same' AS text", "map('k', id + 100) AS `odd.name`"
    )
    assert [tuple(row) for row in drop_near_duplicates(tied_df).collect()] == [
        (5, "same", {"k": 101})
    ]


def test_alignment_count_is_linear_in_group_size(spark, monkeypatch):
    duplicate_texts = [
        replace_random_words(random_text(0, 150), seed % 4, seed)
        for seed in range(1000)
    ]
    overlapping_texts = [
        f"{random_text(seed, 40)} {random_text(1, 90)}" for seed in range(2, 1002)
    ]
    alignment_counts = []
    original_similar = near_duplicates._similar

    def spy_similar(pairs_df, *args):
        alignment_counts.append(pairs_df.distinct().count())
        return original_similar(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_similar", spy_similar)
    actual = (
        with_duplicate_classes(
            create_documents_df(
                spark, list(enumerate(duplicate_texts + overlapping_texts))
            )
        )
        .select("doc_id", "class_id")
        .collect()
    )
    assert (
        dict(actual) == {i: i * (i >= 1000) for i in range(2000)}
        and sum(alignment_counts) < 10 * 2000
    )


def test_drop_near_duplicates_keeps_one_row_per_class(spark):
    copies = [
        (1000, replace_random_words(random_text(905, 30_000), 300, 0)),
        (None, random_text(907, 40)),
    ]
    copies += [(1001, "Hi!"), (1002, "hi")]
    actual = drop_near_duplicates(
        create_documents_df(spark, EDGE_CASE_ROWS + copies)
    ).collect()
    expected = set(EDGE_CASE_ROWS) - {(901, ""), (None, None)} | {(1001, "Hi!")}
    assert Counter(row[:2] for row in actual) == Counter(
        expected
    ) and preserves_conflicting_columns(actual)
