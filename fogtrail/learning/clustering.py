"""Clustering of sequences into segments by the patterns they contain."""

from __future__ import annotations

import warnings
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fogtrail.learning.features import (
    build_feature_entries,
    index_features,
    with_feature_vector,
)
from fogtrail.operators.sequences import SequenceDatabase
from fogtrail.scaling.distribution import broadcast_if_small, with_rank
from fogtrail.scaling.scratch import materialize


class Segmentation(NamedTuple):
    """Cluster assignments and centroids.

    Attributes:
        members: Each sequence's keys, ``segment`` and ``sq_distance`` to its centroid.
        means: The non-zero ``mean`` probability per segment and pattern.
    """

    members: DataFrame
    means: DataFrame


def segment_sequences(
    database: SequenceDatabase,
    patterns: DataFrame,
    n_segments: int,
    seed: int = 0,
    max_iterations: int = 300,
) -> Segmentation:
    """Cluster the sequences with k-means, using the probabilities of the given patterns as features.

    The model is fitted on distinct vectors weighted by their counts, since many sequences share a vector,
    especially the zero vector. Segments are numbered from 0, and none is empty if there are enough distinct vectors.
    A result that has not converged after ``max_iterations`` is returned with a warning.
    """
    keys = list(database.keys)
    features = materialize(index_features(patterns))
    n_features = features.count()
    sequences = materialize(build_feature_entries(database, features))
    vectors = with_feature_vector(
        materialize(sequences.groupBy("entries").count()), n_features
    )
    if vectors.isEmpty():
        members = sequences.withColumn("segment", F.lit(0))
    else:
        k_means = KMeans(
            k=n_segments,
            seed=seed,
            weightCol="count",
            predictionCol="segment",
            maxIter=max_iterations,
        )
        model = k_means.fit(vectors)
        if model.summary.numIter >= max_iterations:
            warnings.warn(
                f"the segments have not converged in {max_iterations} iterations",
                stacklevel=2,
            )
        members = model.transform(with_feature_vector(sequences, n_features)).drop(
            "features"
        )
        sizes = model.summary.clusterSizes
        empty_segments = [
            segment
            for segment in range(n_segments)
            if segment >= len(sizes) or not sizes[segment]
        ]
        members = materialize(
            _fill_empty_segments(members, empty_segments) if empty_segments else members
        )

    sizes = members.groupBy("segment").count()
    entries = members.select(*keys, "segment", F.inline_outer("entries"))
    sums = (
        entries.dropna(subset="slot")
        .groupBy("segment", "slot")
        .agg(F.expr("sum(prob) AS total"))
    )
    centroids = materialize(
        sums.join(sizes, "segment").selectExpr(
            "segment", "slot", "total / count AS mean"
        )
    )
    sq_norms = centroids.groupBy("segment").agg(F.expr("sum(mean * mean) AS norm"))
    partial_distances = entries.join(
        broadcast_if_small(centroids), ["segment", "slot"], "left"
    ).groupBy(*keys, "segment")
    partial_distances = partial_distances.agg(
        F.expr("coalesce(sum(prob * (prob - 2 * mean)), 0) AS own")
    )
    distances = partial_distances.join(
        broadcast_if_small(sq_norms), "segment", "left"
    ).selectExpr(
        *keys, "segment", "greatest(own + coalesce(norm, 0), 0D) AS sq_distance"
    )
    return Segmentation(
        distances,
        centroids.join(features, "slot").select("segment", "slot", "pattern", "mean"),
    )


def _fill_empty_segments(members: DataFrame, empty_segments: list[int]) -> DataFrame:
    """Reassign one distinct vector to each empty segment, without emptying any other segment."""
    vectors = members.select("segment", "entries").distinct()
    retained = vectors.groupBy("segment").agg(F.expr("min(entries) AS entries"))
    candidates = (
        vectors.join(retained, ["segment", "entries"], "left_anti")
        .orderBy(F.desc("entries"))
        .limit(len(empty_segments))
    )
    reassignments = with_rank(candidates, ["entries"], "rank").select(
        "entries", F.element_at(F.lit(empty_segments), F.expr("int(rank)")).alias("to")
    )
    joined = members.join(
        F.broadcast(reassignments.limit(len(empty_segments))), "entries", "left"
    )
    return joined.withColumn("segment", F.coalesce("to", "segment")).drop("to")
