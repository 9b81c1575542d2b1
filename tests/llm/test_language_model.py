import math
import random
from collections import Counter

import numpy as np
import pytest

from fogtrail.llm.arrays import mix64
from fogtrail.llm.count_filter import CountFilter, build_shard
from fogtrail.llm.language_model import BACK_OFF, BACK_OFF_POWER, LanguageModel
from tests.comparing import assert_rows_equal
from tests.llm.samples import EDGE_CASE_ROWS, create_documents_df, random_text

TRAINING_ROWS = [
    (
        i,
        " ".join(
            random_text(seed, 6) for seed in random.Random(i).choices(range(60), k=8)
        ),
    )
    for i in range(150)
]
HELD_OUT_ROWS = [
    (200, f"{random_text(3, 6).upper()}\t{random_text(9, 6)}\u00a0x"),
    (201, " ".join(random_text(s, 6) for s in range(20))),
]


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def reference_scores(training_rows, rows):
    """Compute all expected output columns from exact in-memory unigram and bigram counts."""
    unigrams = Counter(token for _, text in training_rows for token in tokens(text))
    bigrams = Counter(
        bigram
        for _, text in training_rows
        for bigram in zip([None, *tokens(text)], tokens(text))
    )
    total = unigrams.total() + 0.1 * (len(unigrams) + 1)
    for doc_id, text in rows:
        base_score = score = 0.0
        for previous, token in zip([None, *tokens(text)], tokens(text)):
            unigram_prob = (unigrams[token] + 0.1) / total
            backoff_weight = BACK_OFF * max(unigrams[previous], 1) ** BACK_OFF_POWER
            base_score += math.log10(unigram_prob)
            score += math.log10(
                (bigrams[previous, token] + backoff_weight * unigram_prob)
                / (unigrams[previous] + backoff_weight)
            )
        yield doc_id, len(tokens(text)), sum(
            token in unigrams for token in tokens(text)
        ), base_score, score


def test_count_filter_has_low_quantization_error_and_false_positive_rate():
    keys = mix64(np.arange(50_000))
    counts = np.random.default_rng(0).zipf(2.0, 50_000)
    shard = build_shard(keys, counts)
    count_filter = CountFilter(shard, np.array([0, len(shard)]))
    ratios = count_filter.counts(keys) / counts
    assert (
        ratios.min() > 0.8
        and (ratios > 1.25).mean() < 0.02
        and shard.nbytes < 4 * len(keys)
    )
    assert (count_filter.counts(mix64(np.arange(50_000, 100_000))) > 0).mean() < 0.02


def test_baseline_matches_reference_and_model_score_approximates_it(spark):
    training_rows = TRAINING_ROWS + EDGE_CASE_ROWS
    rows = HELD_OUT_ROWS + EDGE_CASE_ROWS
    actual = (
        LanguageModel.fit(create_documents_df(spark, training_rows), shard_bytes=30_000)
        .score(create_documents_df(spark, rows))
        .collect()
    )
    expected = list(reference_scores(training_rows, rows))
    assert_rows_equal([row[:4] for row in actual], [row[:4] for row in expected])
    for doc_id in (201, 905):
        (score,), (expected_score,) = (
            [row[4] for row in results if row[0] == doc_id]
            for results in (actual, expected)
        )
        assert score == pytest.approx(expected_score, rel=0.03)


@pytest.mark.parametrize(
    ("order", "training"), [(3, TRAINING_ROWS), (2, [(1, "a " * 5000)]), (1, [])]
)
def test_scores_match_with_and_without_broadcast(spark, limits, order, training):
    model = LanguageModel.fit(create_documents_df(spark, training), order, 1000)
    docs_df = create_documents_df(spark, HELD_OUT_ROWS + EDGE_CASE_ROWS)
    broadcast_scores = model.score(docs_df).collect()
    with limits(broadcast_bytes=-1):
        assert_rows_equal(model.score(docs_df), broadcast_scores)
    assert_rows_equal(model.score(docs_df, worker_bytes=-1), broadcast_scores)


def test_word_order_affects_model_score_but_not_baseline(spark):
    text = HELD_OUT_ROWS[1][1]
    docs_df = create_documents_df(spark, [(0, text), (1, " ".join(text.split()[::-1]))])
    original, reordered = sorted(
        LanguageModel.fit(create_documents_df(spark, TRAINING_ROWS), order=3)
        .score(docs_df)
        .collect()
    )
    assert (
        original.base_score == pytest.approx(reordered.base_score)
        and original.score > original.base_score > reordered.score
    )


def test_scores_are_unchanged_with_relays_or_without_baseline(spark, monkeypatch):
    training_df = create_documents_df(spark, TRAINING_ROWS)
    docs_df = create_documents_df(spark, HELD_OUT_ROWS + EDGE_CASE_ROWS)
    monkeypatch.setattr("fogtrail.llm.language_model.count_shares", lambda *_: 9)
    direct_scores = LanguageModel.fit(training_df).score(docs_df).collect()
    monkeypatch.setattr("fogtrail.llm.relays.DIRECT_SHARDS", 2)
    model = LanguageModel.fit(training_df)
    assert_rows_equal(model.score(docs_df), direct_scores)
    assert model.filter_only().n_bytes < model.n_bytes
    assert_rows_equal(
        model.filter_only().score(docs_df),
        [(row.doc_id, row.n_tokens, row.score) for row in direct_scores],
    )
