"""Quality scoring with a linear SVM over binary n-gram features scaled by naive Bayes log-count ratios (NBSVM)."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fogtrail.llm.arrays import parent_indices, pack, unpack
from fogtrail.llm.frames import map_texts, broadcast_with_worker_cache, make_text_udf
from fogtrail.llm.labelled import get_labelled_texts, resolve_labels
from fogtrail.llm.ngram_features import N_FEATURES, extract_binary_features
from fogtrail.llm.support_vectors import TrainingConfig, fit_calibrated, sigmoid
from fogtrail.scaling.scratch import materialize_with_aggregates

# Number of partial count tables each task merges during tree aggregation.
FAN_IN = 64

COUNTS = "cells binary, counts binary"


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A linear classifier. A text's log-odds of high quality are ``bias`` plus the ``weights`` of its ``features``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_rows: int = 20_000,
        max_bytes: int = 64 << 20,
        config: TrainingConfig = TrainingConfig(),
    ) -> QualityModel:
        """Train on the ``text`` of the ``documents`` that have a ``doc_id, quality`` row in ``labels``.

        The log-count ratios use every labelled text. The SVM is fitted on a sample selected by text hash and
        capped at ``max_rows`` texts or ``max_bytes`` of features.

        Labels other than 0 and 1, and labels with null or unknown ids, are ignored. Null text is treated as empty.
        Texts are deduplicated, and conflicting labels resolve to 0. With fewer than two classes, all texts get the
        same score, the smoothed positive rate. Other columns are ignored.
        """
        texts_df = get_labelled_texts(
            documents, resolve_labels(labels, "quality", prevailing=0), prevailing=0
        )
        features_df = map_texts(
            texts_df, _featurize_batches, "hash bigint, label int, features binary"
        )
        examples_df, stats = materialize_with_aggregates(
            features_df.withColumn("part", F.spark_partition_id()),
            n_parts="coalesce(max(part), 0) + 1",
        )
        sample = _sample_examples(examples_df, max_rows, max_bytes)
        features = [
            np.frombuffer(packed.as_buffer(), np.int32) for packed in sample["features"]
        ]
        counts = _count_features_by_class(examples_df, stats.n_parts)
        weights, bias = fit_calibrated(
            features, sample["label"].to_numpy(), counts, config
        )
        return cls(
            np.flatnonzero(weights).astype(np.int32), weights[weights != 0], bias
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a model written by :meth:`save`. Reject models with a different number of hashed features."""
        stored = (
            spark.read.parquet(path)
            .where(F.col("n_features") == N_FEATURES)
            .limit(2)
            .toArrow()
        )
        if len(stored) != 1:
            raise ValueError(
                f"{path} does not hold one model over {N_FEATURES} features"
            )
        features, weights = (
            stored[name][0].values.to_numpy() for name in ("features", "weights")
        )
        return cls(features, weights, stored["bias"][0].as_py())

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as one Parquet row in a new directory, so later datasets can be scored on the same scale."""
        row = {
            "n_features": N_FEATURES,
            "features": self.features,
            "weights": self.weights,
            "bias": float(self.bias),
        }
        spark.createDataFrame(pa.Table.from_pylist([row])).write.parquet(path)

    def probability(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is high quality. Null and empty texts use only the bias."""
        get_weights = broadcast_with_worker_cache(
            SparkSession.active(), (self.features, self.weights), _to_dense_weights
        )
        bias = self.bias

        def score_batch(texts: pa.Array) -> pa.Array:
            features, offsets = extract_binary_features(texts)
            return pa.array(
                sigmoid(
                    np.bincount(
                        parent_indices(offsets), get_weights()[features], len(texts)
                    )
                    + bias
                )
            )

        return make_text_udf(score_batch, "double")(text)

    def score(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Add or overwrite the ``score`` and ``predicted`` columns. ``predicted`` is 1 when ``score >= threshold``.

        Every row, including duplicates, is scored from its text alone.
        """
        scored_df = documents.withColumn("score", self.probability())
        return scored_df.withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )


def _to_dense_weights(model: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    return np.bincount(*model, minlength=N_FEATURES)


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.select(["hash", "label"]).append_column(
            "features", pack(*extract_binary_features(batch["text"]))
        )


def _sample_examples(examples_df: DataFrame, max_rows: int, max_bytes: int) -> pa.Table:
    """Collect the examples with the lowest hashes. Sizes are fetched first to enforce both limits up front."""
    sizes = (
        examples_df.select("hash", F.length("features").alias("n_bytes"))
        .orderBy("hash")
        .limit(max_rows)
        .toArrow()
    )
    n_rows = int(
        np.searchsorted(np.cumsum(sizes["n_bytes"].to_numpy()), max_bytes, "right")
    )
    is_sampled = (
        F.col("hash") <= sizes["hash"][n_rows - 1].as_py() if n_rows else F.lit(False)
    )
    return examples_df.where(is_sampled).toArrow().sort_by("hash")


def _count_features_by_class(examples_df: DataFrame, n_parts: int) -> np.ndarray:
    """Compute each feature's document frequency per class by tree aggregation of per-partition counts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacked = (
            (batch["label"].to_numpy(), *unpack(batch["features"], np.int32))
            for batch in batches
        )
        return _sum_counts(
            (label[parent_indices(offsets)] * N_FEATURES + features, 1)
            for label, features, offsets in unpacked
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _sum_counts(map(_unpack_counts, batches))

    counts_df = examples_df.select("label", "features").mapInArrow(
        count_partition, COUNTS
    )
    while n_parts > 1:
        n_parts = math.ceil(n_parts / FAN_IN)
        counts_df = counts_df.repartition(n_parts).mapInArrow(merge_counts, COUNTS)
    return (
        np.bincount(*_unpack_counts(counts_df.toArrow()), minlength=2 * N_FEATURES)
        .astype(float)
        .reshape(2, -1)
    )


def _sum_counts(
    partial_counts: Iterable[tuple[np.ndarray, np.ndarray | int]],
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(2 * N_FEATURES, np.int64)
    for indices, counts in partial_counts:
        np.add.at(totals, indices, counts)
    indices = np.flatnonzero(totals).astype(np.int32)
    offsets = np.array([0, len(indices)])
    yield pa.record_batch(
        {"cells": pack(indices, offsets), "counts": pack(totals[indices], offsets)}
    )


def _unpack_counts(rows: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return unpack(rows["cells"], np.int32)[0], unpack(rows["counts"], np.int64)[0]
