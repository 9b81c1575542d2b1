"""Predict calibrated toxicity probabilities using boosted trees over dense text features."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fogtrail.llm.arrays import pack, unpack
from fogtrail.llm.boosting import BoostingParams, CalibratedForest
from fogtrail.llm.frames import map_texts, make_text_udf
from fogtrail.llm.labelled import get_labelled_texts, resolve_labels
from fogtrail.llm.toxicity_features import (
    FEATURE_NAMES,
    TIERS,
    Lexicon,
    extract_distinct_terms,
    build_feature_matrix,
)
from fogtrail.scaling.distribution import ROW_OVERHEAD_BYTES, compute_aggregates
from fogtrail.scaling.scratch import materialize_with_aggregates

# Each lexicon holds out one fold. Forests are more expensive to train, so each holds out several.
N_FOLDS, N_FORESTS = 8, 4

# Minimum support for a term: the number of toxic texts containing it, and its word forms summed over those texts.
MIN_TOXIC_TEXTS, MIN_TOXIC_FORMS = 2, 6

LEXICON_BYTES_SQL = (
    f"coalesce(sum({ROW_OVERHEAD_BYTES}L + length(term) + 8 * size(factors)), 0)"
)


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    classifier: CalibratedForest

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_rows: int = 40_000,
        max_lexicon_bytes: int = 32 << 20,
        boosting_params: BoostingParams = BoostingParams(),
    ) -> ToxicityModel:
        """Train on the ``text`` column of ``documents``, using the ``doc_id, toxic`` rows in ``labels``.

        At most ``max_rows`` labelled texts are sampled by ID hash. All discriminative words and stems in the sample
        form the lexicon. Its size is checked before collecting, and the sample is halved until the lexicon fits in
        ``max_lexicon_bytes``. Only the lexicon and the feature matrix are collected to the driver. Features are
        computed out of fold to prevent target leakage.

        Labels other than 0 and 1, and labels with null or unknown IDs, are ignored. Texts are deduplicated, and
        conflicting labels resolve to toxic. With a single class, every score equals that class; with no labels, 0.
        """
        examples_df = _prepare_examples(documents, labels, max_rows)
        for iteration in itertools.count():
            terms_df, stats = materialize_with_aggregates(
                _select_discriminative_terms(examples_df), n_bytes=LEXICON_BYTES_SQL
            )
            if stats.n_bytes <= max(max_lexicon_bytes, 0):
                break
            examples_df = examples_df.where(F.xxhash64("hash", F.lit(iteration)) < 0)
        *held_out_lexicons, lexicon = _build_lexicons(terms_df)
        table = (
            _featurize_examples(examples_df, held_out_lexicons)
            .toArrow()
            .sort_by("hash")
        )
        feature_matrix = unpack(table["features"], np.float64)[0].reshape(
            -1, len(FEATURE_NAMES)
        )
        folds = table["fold"].to_numpy() % N_FORESTS
        return cls(
            lexicon,
            CalibratedForest.fit(
                feature_matrix, table["toxic"].to_numpy(), folds, boosting_params
            ),
        )

    def probability(self, text: Column | str = "text") -> Column:
        """Return the probability that the text as a whole is toxic. Null is scored as an empty string."""
        lexicon = self.lexicon
        classifier = self.classifier

        def score(texts: pa.Array) -> pa.Array:
            return pa.array(
                classifier.probabilities(build_feature_matrix(texts, lexicon))
            )

        return make_text_udf(score, "double")(text)

    def score(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Add or replace the columns ``score`` and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

        Every row, including duplicates, is scored using only its own text.
        """
        scored_df = documents.withColumn("score", self.probability())
        return scored_df.withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )


def _prepare_examples(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return a deduplicated sample of labelled texts with ``hash``, ``toxic`` and ``fold`` columns."""
    matched_df = resolve_labels(labels, "toxic", prevailing=1).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_df = matched_df.orderBy(F.xxhash64("doc_id")).limit(max_rows)
    deduped_df = get_labelled_texts(
        documents, sampled_df, prevailing=1
    ).withColumnRenamed("label", "toxic")
    examples_df, stats = materialize_with_aggregates(
        deduped_df.withColumn("fold", F.pmod("hash", N_FOLDS)), n_rows="count(*)"
    )
    # The sample can exceed max_rows when several texts share a doc_id.
    if stats.n_rows > max_rows:
        max_hash = compute_aggregates(
            examples_df.select("hash").orderBy("hash").limit(max_rows), last="max(hash)"
        ).last
        examples_df = examples_df.where(F.col("hash") <= max_hash)
    return examples_df.coalesce(documents.sparkSession.sparkContext.defaultParallelism)


def _select_discriminative_terms(examples_df: DataFrame) -> DataFrame:
    """Return ``is_stem, term, factors`` rows, with one ratio per held-out fold and a final one over all folds."""
    fold_counts = examples_df.groupBy("fold", "toxic").count().collect()

    def compute_frequency_ratio(held_out: int) -> Column:
        """Compute a term's toxic-to-clean frequency ratio, excluding the held-out fold."""
        n_clean, n_toxic = (
            sum(n for fold, toxic, n in fold_counts if fold != held_out and toxic == y)
            for y in (0, 1)
        )
        clean, toxic = (
            F.when((F.col("fold") != held_out) & (F.col("toxic") == y), F.col("forms"))
            for y in (0, 1)
        )
        ratio = (
            F.sum(toxic)
            / (F.zeroifnull(F.sum(clean)) + 1)
            * (n_clean / max(n_toxic, 1))
        )
        return F.when(
            (F.count(toxic) >= MIN_TOXIC_TEXTS) & (F.sum(toxic) >= MIN_TOXIC_FORMS),
            ratio,
        ).otherwise(0)

    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_indices, term_columns = extract_distinct_terms(batch["text"])
            yield pa.record_batch(
                {
                    "fold": batch["fold"].take(text_indices),
                    "toxic": batch["toxic"].take(text_indices),
                    **term_columns,
                }
            )

    terms_df = map_texts(
        examples_df,
        extract_terms,
        "fold bigint, toxic int, is_stem boolean, term binary, forms bigint",
    )
    ratios_df = terms_df.groupBy("is_stem", "term").agg(
        F.array(*map(compute_frequency_ratio, range(N_FOLDS + 1))).alias("factors")
    )
    return ratios_df.where(F.array_max("factors") >= TIERS[0])


def _build_lexicons(terms_df: DataFrame) -> list[Lexicon]:
    lexicon_tables = [({}, {}) for _ in range(N_FOLDS + 1)]
    for is_stem, term, ratios in sorted(terms_df.collect()):
        for tables, n_tiers in zip(
            lexicon_tables, np.searchsorted(TIERS, ratios, "right").tolist()
        ):
            if n_tiers:
                tables[is_stem][bytes(term)] = n_tiers
    return [Lexicon(*tables) for tables in lexicon_tables]


def _featurize_examples(examples_df: DataFrame, lexicons: list[Lexicon]) -> DataFrame:
    """Replace each example's ``text`` with ``features`` computed from its out-of-fold lexicon."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold in pc.unique(batch["fold"]):
                fold_batch = batch.filter(pc.equal(batch["fold"], fold))
                feature_matrix = build_feature_matrix(
                    fold_batch["text"], lexicons[fold.as_py()]
                )
                features = pack(
                    feature_matrix.ravel(),
                    np.arange(len(fold_batch) + 1) * len(FEATURE_NAMES),
                )
                yield fold_batch.select(["hash", "toxic", "fold"]).append_column(
                    "features", features
                )

    return map_texts(
        examples_df, featurize, "hash bigint, toxic int, fold bigint, features binary"
    )
