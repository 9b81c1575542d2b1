"""Test the quality model against reference features, a dense solver and held-out labels. Low-quality text is synthetic."""

import itertools
import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from fogtrail.llm import quality
from fogtrail.llm.frames import map_texts
from fogtrail.llm.ngram_features import (
    LINE_ORDER,
    N_FEATURES,
    SHAPE_ORDER,
    TOKEN_ORDER,
    extract_binary_features,
)
from fogtrail.llm.quality import QualityModel
from fogtrail.llm.support_vectors import (
    TrainingConfig,
    fit_dual_coordinate_descent,
    fit_sigmoid,
    log_count_ratios,
    sigmoid,
)
from fogtrail.scaling.distribution import create_local_df
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    preserves_conflicting_columns,
    random_text,
)

ESCAPED_PUNCTUATION = re.escape(string.punctuation)


def make_high_quality_text(seed):
    return "\n".join(
        f"{random_text(seed * 10 + line, 8 + seed % 9).capitalize()}."
        for line in range(1 + seed % 5)
    )


def make_low_quality_text(seed):
    words = random_text(seed, 30).split()
    return [
        " | ".join(words),
        "!! ".join(words).upper(),
        f"{words[0]} " * 30,
        f"{make_high_quality_text(seed * 5)}\n" * 9,
    ][seed // 4 % 4]


def make_mixed_quality_rows(ids):
    return [
        (i, make_low_quality_text(i) if i % 4 == 0 else make_high_quality_text(i))
        for i in ids
    ]


def create_labels_df(spark, rows):
    return create_local_df(spark, list(rows), "doc_id bigint, quality int").selectExpr(
        "*", "'mine' AS text", "7 AS label"
    )


def scores(model, spark, rows):
    return {
        (row.doc_id, row.text): row.score
        for row in model.score(create_documents_df(spark, rows), 0.3).collect()
    }


def reference_features(text):
    def classify_char(char):
        return (char in string.ascii_uppercase) + 2 * (char in string.digits)

    raw_tokens = re.findall(
        rf"\n+|[{ESCAPED_PUNCTUATION}]+|[^ \t-\r{ESCAPED_PUNCTUATION}]+", text
    )
    tokens = [token.encode().lower() for token in raw_tokens]
    shapes = []
    last_word = None
    for token, lowered in zip(raw_tokens, tokens):
        is_word = token[0] not in string.punctuation + "\n"
        shape = (
            classify_char(token[0]),
            classify_char(token[-1]) * (len(lowered) > 1),
            lowered == last_word,
        )
        shapes.append(shape if is_word else token)
        last_word = lowered if is_word else last_word
    line_features, line_counts = [], Counter()
    for line in filter(None, text.split("\n")):
        end_punctuation = line[-1] * (line[-1] in string.punctuation)
        line_features.append(
            (
                len(line.encode()).bit_length() // 3,
                min(line_counts[line].bit_length(), 3),
                end_punctuation,
            )
        )
        line_counts[line] += 1
    feature_groups = enumerate(
        [(tokens, TOKEN_ORDER), (shapes, SHAPE_ORDER), (line_features, LINE_ORDER)]
    )
    return {
        (group_id, *sequence[i : i + n + 1])
        for group_id, (sequence, max_order) in feature_groups
        for n in range(max_order)
        for i in range(len(sequence))
    }


def test_hashed_feature_overlap_matches_ngram_overlap():
    texts = [
        "",
        "a",
        "A a, a!!\n\nThe THE the 42.",
        "the the",
        "x\nx\nx\nx\nx\n",
        "Été — 日本語 🙂",
        " \t",
    ]
    texts += [make_high_quality_text(1), make_low_quality_text(0)]
    features, offsets = extract_binary_features(pa.array(texts))
    feature_sets = [
        set(features[start:end]) for start, end in itertools.pairwise(offsets)
    ]
    for (features_a, text_a), (
        features_b,
        text_b,
    ) in itertools.combinations_with_replacement(zip(feature_sets, texts), 2):
        assert len(features_a & features_b) == len(
            reference_features(text_a) & reference_features(text_b)
        )


def test_log_count_ratios_use_smoothed_frequencies():
    ratios = log_count_ratios(np.array([[3.0, 0.0, 0.0], [0.0, 2.0, 7.0]]), 1.0)
    assert np.exp(ratios) == pytest.approx(
        [(1 / 12) / (4 / 6), (3 / 12) / (1 / 6), (8 / 12) / (1 / 6)]
    )


@pytest.mark.parametrize("cost", [0.01, 1.0])
def test_coordinate_descent_converges_to_dense_solver_optimum(cost):
    rng = np.random.default_rng(1)
    feature_matrix = rng.random((60, 12)) < 0.4
    ratios = rng.normal(size=12)
    labels = (feature_matrix[:, 0] ^ (rng.random(60) < 0.2)).astype(int)
    signed_features = (
        np.column_stack([feature_matrix * ratios, np.ones(60)])
        * (2 * labels - 1)[:, None]
    )
    duals = np.zeros(60)
    previous_duals = np.zeros(60)
    step_size = 1 / np.linalg.norm(signed_features, 2) ** 2
    for i in range(30_000):
        lookahead = duals + i / (i + 3) * (duals - previous_duals)
        duals, previous_duals = (
            np.clip(
                lookahead
                - step_size * (signed_features @ (lookahead @ signed_features) - 1),
                0,
                cost,
            ),
            duals,
        )
    config = TrainingConfig(cost=cost, tolerance=1e-4, max_passes=100_000)
    weights, bias = fit_dual_coordinate_descent(
        [np.flatnonzero(row) for row in feature_matrix], labels, ratios, config
    )
    # The dual objective is a lower bound on the primal loss, so a zero duality gap proves optimality.
    coefficients = np.append(weights / ratios, bias)
    loss = (
        coefficients @ coefficients / 2
        + cost * np.maximum(1 - signed_features @ coefficients, 0).sum()
    )
    assert loss == pytest.approx(
        duals.sum() - np.square(duals @ signed_features).sum() / 2, rel=1e-4
    )


def test_calibration_recovers_sigmoid_parameters_and_clamps_negative_slope():
    rng = np.random.default_rng(2)
    margins = rng.normal(size=20_000)
    labels = (rng.random(20_000) < sigmoid(2 * margins - 1)).astype(int)
    assert fit_sigmoid(margins, labels) == pytest.approx((2, -1), abs=0.1)
    assert fit_sigmoid(-margins, labels)[0] == 0


def test_tree_aggregation_counts_features_from_all_texts(spark, monkeypatch):
    monkeypatch.setattr(quality, "FAN_IN", 2)
    rows = [(i, int(i % 4 > 0), text) for i, text in make_mixed_quality_rows(range(40))]
    texts_df = create_local_df(
        spark, rows, "hash bigint, label int, text string"
    ).repartition(5)
    counts = quality._count_features_by_class(
        map_texts(
            texts_df,
            quality._featurize_batches,
            "hash bigint, label int, features binary",
        ),
        5,
    )
    for label in (0, 1):
        features, _ = extract_binary_features(
            pa.array([text for _, row_label, text in rows if row_label == label])
        )
        assert (counts[label] == np.bincount(features, minlength=N_FEATURES)).all()


@pytest.mark.parametrize(
    "bounds", [{}, {"max_rows": 100}, {"max_bytes": 40_000}], ids=str
)
def test_classifies_unseen_low_and_high_quality_text(spark, bounds):
    labels_df = create_labels_df(
        spark,
        [(i, int(i % 4 > 0)) for i in range(240)] + [(-i, 1) for i in range(1, 5000)],
    )
    model = QualityModel.fit(
        create_documents_df(spark, make_mixed_quality_rows(range(240))),
        labels_df,
        **bounds,
    )
    scored = model.score(
        create_documents_df(
            spark, make_mixed_quality_rows(range(1000, 1200)) + EDGE_CASE_ROWS
        ),
        0.3,
    ).collect()
    assert len(scored) == 200 + len(EDGE_CASE_ROWS) and preserves_conflicting_columns(
        scored
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    assert (
        sum(
            row.predicted == (row.doc_id % 4 > 0)
            for row in scored
            if row.doc_id in range(1000, 1200)
        )
        >= 196
    )
    assert len({row.score for row in scored if not row.text}) == 1


def test_scores_are_unaffected_by_ids_row_order_duplicates_and_invalid_labels(spark):
    rows = make_mixed_quality_rows(range(80))
    labels = [(i, int(i % 4 > 0)) for i in range(80)]
    clean_model = QualityModel.fit(
        create_documents_df(spark, rows), create_labels_df(spark, labels)
    )
    noisy_rows = (
        [(500 - i, text) for i, text in rows] * 2
        + [(i, make_low_quality_text(0)) for i in range(600, 700)]
        + EDGE_CASE_ROWS
    )
    random.Random(0).shuffle(noisy_rows)
    noisy_labels = [(i, i % 2) for i in range(600, 700)] + [
        (None, 1),
        (905, None),
        (906, 2),
        (500, 1),
    ]
    noisy_model = QualityModel.fit(
        create_documents_df(spark, noisy_rows),
        create_labels_df(
            spark, [(500 - i, label) for i, label in labels] + noisy_labels
        ),
    )
    assert scores(
        noisy_model, spark, make_mixed_quality_rows(range(60, 100))
    ) == scores(clean_model, spark, make_mixed_quality_rows(range(60, 100)))


@pytest.mark.parametrize(
    "marks, score",
    [([], 0.5), ([(1, 1)], 2 / 3), ([(1, 0), (2, 0), (900, 0)], 0.2)],
    ids=str,
)
def test_falls_back_to_smoothed_prior_with_fewer_than_two_classes(spark, marks, score):
    rows = make_mixed_quality_rows(range(8)) + EDGE_CASE_ROWS
    model = QualityModel.fit(
        create_documents_df(spark, rows), create_labels_df(spark, marks)
    )
    assert all(
        value == pytest.approx(score) for value in scores(model, spark, rows).values()
    )


def test_save_and_load_preserves_scores_and_rejects_overwrite(spark, tmp_path):
    labels_df = create_labels_df(spark, ((i, int(i % 4 > 0)) for i in range(40)))
    model = QualityModel.fit(
        create_documents_df(spark, make_mixed_quality_rows(range(40))), labels_df
    )
    model.save(spark, f"{tmp_path}/model")
    held_out_rows = make_mixed_quality_rows(range(40, 48)) + EDGE_CASE_ROWS
    assert scores(
        QualityModel.load(spark, f"{tmp_path}/model"), spark, held_out_rows
    ) == scores(model, spark, held_out_rows)
    with pytest.raises(AnalysisException, match="already exists"):
        model.save(spark, f"{tmp_path}/model")


def test_load_accepts_empty_model_and_rejects_feature_count_mismatch(spark, tmp_path):
    QualityModel(np.zeros(0, np.int32), np.zeros(0), 0.0).save(
        spark, f"{tmp_path}/flat"
    )
    assert set(
        scores(
            QualityModel.load(spark, f"{tmp_path}/flat"),
            spark,
            make_mixed_quality_rows(range(4)),
        ).values()
    ) == {0.5}
    incompatible_df = spark.read.parquet(f"{tmp_path}/flat").selectExpr(
        "16 AS n_features", "features", "weights", "bias"
    )
    incompatible_df.write.parquet(f"{tmp_path}/other")
    with pytest.raises(ValueError, match="features"):
        QualityModel.load(spark, f"{tmp_path}/other")
