import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from fogtrail.llm import toxicity
from fogtrail.llm.boosting import (
    BoostingParams,
    CalibratedForest,
    fit_forest,
    fit_isotonic,
)
from fogtrail.llm.toxicity import ToxicityModel
from fogtrail.llm.toxicity_features import FEATURE_NAMES, Lexicon, build_feature_matrix
from fogtrail.scaling.distribution import create_local_df
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    preserves_conflicting_columns,
    random_text,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"

# The abusive texts in this module are synthetic test data. These words are not in any built-in lexicon.
SYNTHETIC_TOXIC_WORDS = ["zorglub", "grumfax", "xyphoon"]


def make_toxic_text(seed):
    words = random_text(seed, 60).split()
    rng = random.Random(seed)
    for word in rng.choices(
        SYNTHETIC_TOXIC_WORDS if seed % 2 else ["idiot", "m0r0n", "STUPID"], k=3
    ):
        words.insert(rng.randrange(60), word)
    return " ".join(words)


def test_features_capture_proximity_capitals_and_obfuscation_per_document():
    texts = ["YOU are an 1d1ot!!", "sooo s t u p i d of you", "idiot", ""]
    features = build_feature_matrix(pa.array(texts), Lexicon({}, {}))
    actual = dict(zip(FEATURE_NAMES, features.T.tolist()))
    assert actual["insult_density"] == [0.25, 0, 1, 0]
    assert (
        actual["abuse_near_second_person"] == actual["disguised_abuse"] == [1, 0, 0, 0]
    )
    assert (
        actual["capital_rate"][0] == 3 / 18 and actual["exclamation_rate"][0] == 2 / 18
    )
    assert actual["stretch_rate"][1] > 0 and actual["spaced_letter_rate"][1] > 0
    assert (
        features
        == np.vstack(
            [build_feature_matrix(pa.array([text]), Lexicon({}, {})) for text in texts]
        )
    ).all()


def test_isotonic_regression_pools_violators():
    knots = fit_isotonic(np.array([1.0, 2, 3, 4, 4, 5]), np.array([0, 1, 0, 0, 1, 1]))
    assert np.interp([1, 2, 3, 4, 5], *knots).tolist() == [0, 0.5, 0.5, 0.5, 1]


def test_forest_matches_exhaustive_split_search():
    rng = np.random.default_rng(3)
    params = BoostingParams(n_trees=5)
    features = rng.integers(0, 9, (400, 4)).astype(float)
    labels = (rng.random(400) < features[:, 0] * features[:, 2] / 64).astype(int)

    def score_node(mask):
        return residuals[mask].sum() ** 2 / (hessians[mask].sum() + params.ridge)

    def build_leaves(mask, depth):
        if not depth:
            return [mask]
        splits = [
            (mask & (column <= threshold), mask & (column > threshold))
            for column in features.T
            for threshold in range(9)
        ]
        return [
            leaf
            for child in max(splits, key=lambda s: sum(map(score_node, s)))
            for leaf in build_leaves(child, depth - 1)
        ]

    margins = np.zeros(400)
    for _ in range(params.n_trees):
        predicted = 1 / (1 + np.exp(-margins))
        residuals, hessians = labels - predicted, predicted * (1 - predicted)
        for leaf in build_leaves(np.ones(400, bool), params.depth):
            margins[leaf] += (
                params.learning_rate
                * residuals[leaf].sum()
                / (hessians[leaf].sum() + params.ridge)
            )
    assert fit_forest(features, labels, params).margins(features) == pytest.approx(
        margins
    )


def test_forest_learns_feature_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(12_000, 3))
    true_probs = np.where((features[:, 0] > 0.3) ^ (features[:, 1] > -0.2), 0.9, 0.2)
    labels = (rng.random(len(features)) < true_probs).astype(int)
    model = CalibratedForest.fit(
        features[:8000], labels[:8000], np.arange(8000) % 4, BoostingParams()
    )
    assert (
        np.abs(model.probabilities(features[8000:]) - true_probs[8000:]).mean() < 0.04
    )


def test_classifies_unseen_texts_using_built_in_and_learned_words(spark):
    rows = [
        (i, make_toxic_text(i) if i % 5 == 0 else random_text(i, 60))
        for i in range(500)
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(400)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (7777, 1),
    ]
    documents_df = create_documents_df(
        spark,
        [
            *rows,
            *EDGE_CASE_ROWS,
            (1000, f"{random_text(0, 20_000)} {make_toxic_text(1)}"),
        ],
    )
    model = ToxicityModel.fit(
        documents_df, create_local_df(spark, labels, LABEL_SCHEMA), max_rows=350
    )
    assert {
        word.encode() for word in SYNTHETIC_TOXIC_WORDS
    } <= model.lexicon.words.keys()
    scored_rows = model.score(
        documents_df.selectExpr("*", "'old' AS score"), 0.3
    ).collect()
    assert {row.doc_id for row in scored_rows if row.predicted} == {
        *range(0, 500, 5),
        1000,
    }
    assert len(scored_rows) == documents_df.count() and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert preserves_conflicting_columns(scored_rows)


@pytest.mark.parametrize(("labels", "score"), [([], 0), ([(905, 1), (900, 1)], 1)])
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels, score):
    documents_df = create_documents_df(spark, EDGE_CASE_ROWS)
    scored_df = ToxicityModel.fit(
        documents_df, create_local_df(spark, labels, LABEL_SCHEMA)
    ).score(documents_df, 0.3)
    assert {row.score for row in scored_df.collect()} == {score}


def test_unmatched_labels_do_not_count_towards_sample_limit(spark):
    labels_df = spark.range(100_000).selectExpr("id AS doc_id", "int(id % 2) AS toxic")
    assert (
        toxicity._prepare_examples(
            create_documents_df(spark, [(i, random_text(i, 9)) for i in range(80)]),
            labels_df,
            100,
        ).count()
        == 80
    )


def test_learns_all_predictive_terms_unless_byte_limit_forces_downsampling(spark):
    terms = [
        "zq" + "".join(letters)
        for letters in itertools.product("bcdfghjklmnpqrst", repeat=4)
    ][:52_000]
    rows = [(i, " ".join(terms[i % 10 :: 10]) + f" {i}") for i in range(80)]
    documents_df = create_documents_df(
        spark, rows + [(i, random_text(i, 9)) for i in range(80, 1000)]
    )
    labels_df = create_local_df(
        spark, [(i, int(i < 80)) for i in range(1000)], LABEL_SCHEMA
    )
    assert {term.encode() for term in terms} <= ToxicityModel.fit(
        documents_df, labels_df
    ).lexicon.words.keys()
    assert (
        len(
            ToxicityModel.fit(
                documents_df, labels_df, max_lexicon_bytes=3 << 20
            ).lexicon.words
        )
        < 30_000
    )
