"""Cluster near-duplicate documents: Order MinHash generates candidate pairs and banded alignment verifies them.

Large buckets are never expanded into all pairs. Exact duplicates are first collapsed into one node. Each bucket
member is then aligned with the bucket's centre, which resolves most groups of near duplicates. If a bucket still
spans several classes, a small one is compared pairwise, while a large one keeps only the pairs that share one of
the rarest shingles of the text in the smaller class. Every similar pair passes this filter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fogtrail.llm.arrays import list_array, offsets_of, pack, slice_by_bytes
from fogtrail.llm.components import connected_components
from fogtrail.llm.crowds import find_pairs_by_rare_shingles
from fogtrail.llm.frames import text_digest, make_text_udf, unique_column_name
from fogtrail.llm.nearness import SimilarityCriteria, are_near_duplicates
from fogtrail.llm.order_minhash import hash_shingles, compute_sketches
from fogtrail.llm.words import Words
from fogtrail.scaling.distribution import distinct_keys, prepare_join_side
from fogtrail.scaling.scratch import materialize, materialize_with_aggregates

ALIGN_BYTES = 1 << 20


def with_duplicate_classes(
    documents: DataFrame, nearness: SimilarityCriteria = SimilarityCriteria()
) -> DataFrame:
    """Add ``class_id``: the smallest ``doc_id`` in each connected component of near-duplicate documents.

    Null texts are treated as empty. Texts without words match only their exact duplicates. Every row is kept and
    classified by its text, even if its id is null or duplicated; a class with only null ids has a null ``class_id``.
    Other columns pass through, and an existing ``class_id`` column is replaced.
    """
    digest_col = unique_column_name(documents, "digest")
    classes = _compute_duplicate_classes(documents, nearness).select(
        F.col("digest").alias(digest_col), "class_id"
    )
    return (
        documents.drop("class_id")
        .withColumn(digest_col, text_digest())
        .join(classes, digest_col)
        .drop(digest_col)
    )


def drop_near_duplicates(
    documents: DataFrame, nearness: SimilarityCriteria = SimilarityCriteria()
) -> DataFrame:
    """Keep exactly one unmodified row, with the smallest ``doc_id``, per :func:`with_duplicate_classes` class.

    Ties are broken by the text digest, then by the row's JSON representation.
    """
    representatives = _compute_duplicate_classes(documents, nearness).where("is_first")
    temp_cols = digest_col, id_col, repeated_col = [
        unique_column_name(documents, name)
        for name in ("digest", "first_id", "repeated")
    ]
    representatives = prepare_join_side(
        representatives.select("digest", "doc_id", "is_repeated").toDF(*temp_cols)
    )
    matched = documents.join(
        representatives,
        (text_digest() == F.col(digest_col))
        & F.col("doc_id").eqNullSafe(F.col(id_col)),
    )
    ties = (
        matched.where(repeated_col)
        .select(digest_col, F.struct("*").alias("row"))
        .groupBy(digest_col)
    )
    deduplicated = ties.agg(F.expr("min_by(row, to_json(row)) AS row")).select("row.*")
    return matched.where(~F.col(repeated_col)).union(deduplicated).drop(*temp_cols)


def _compute_duplicate_classes(
    documents: DataFrame, nearness: SimilarityCriteria
) -> DataFrame:
    """Return ``digest``, smallest ``doc_id``, ``is_repeated``, ``class_id`` and ``is_first`` per distinct text."""
    rows = documents.select("doc_id", text_digest().alias("digest"), "text")
    agg_exprs = map(
        F.expr,
        (
            "min(doc_id) AS doc_id",
            "count(*) > 1 AS is_repeated",
            "first(buckets) AS buckets",
        ),
    )
    texts = (
        rows.withColumn("buckets", _compute_sketches(nearness))
        .groupBy("digest")
        .agg(*agg_exprs)
    )
    texts = materialize(texts.withColumn("node", F.monotonically_increasing_id()))
    members = _find_shared_buckets(texts)
    candidates = texts.join(members, "node", "left_semi").select(
        "digest", F.col("doc_id").alias("first_id"), "node"
    )
    sequences = rows.join(prepare_join_side(candidates), "digest").where(
        "doc_id <=> first_id"
    )
    sequences = materialize(
        sequences.select("node", _words().alias("words")).dropDuplicates(["node"])
    )

    centre_pairs = members.where("node != centre").selectExpr(
        "node AS a", "centre AS b"
    )
    initial_components = connected_components(
        _similar(centre_pairs, sequences, nearness)
    )
    extra_edges = _similar(
        _find_remaining_pairs(members, initial_components, sequences, nearness),
        sequences,
        nearness,
    )
    clustered = texts.join(
        connected_components(extra_edges.union(initial_components)), "node", "left"
    )
    clustered = clustered.withColumn("component", F.coalesce("component", "node"))
    representatives = clustered.groupBy("component").agg(
        F.expr("min(struct(doc_id IS NULL, doc_id, digest)) AS head")
    )
    return _join_summary(clustered, representatives).selectExpr(
        "digest",
        "doc_id",
        "is_repeated",
        "head.doc_id AS class_id",
        "digest = head.digest AS is_first",
    )


def _join_summary(df: DataFrame, summary: DataFrame) -> DataFrame:
    """Join ``df`` to an aggregate on its first column. The aggregate is materialized so skewed keys can be split."""
    return df.join(materialize(summary), summary.columns[0])


def _find_shared_buckets(texts: DataFrame) -> DataFrame:
    """Return ``bucket, node, centre`` for buckets of two or more. The centre has the most collisions overall."""
    members = texts.select("node", "doc_id", F.explode("buckets").alias("bucket"))
    shared = _join_summary(
        members, members.groupBy("bucket").count().where("count > 1")
    )
    shared = materialize(
        shared.withColumn(
            "met", F.sum(F.col("count") - 1).over(Window.partitionBy("node"))
        )
    )
    centres = shared.groupBy("bucket").agg(
        F.expr("min(struct(-met, doc_id, node)).node AS centre")
    )
    return materialize(
        _join_summary(shared, centres).select("bucket", "node", "centre")
    )


def _find_remaining_pairs(
    members: DataFrame,
    components: DataFrame,
    sequences: DataFrame,
    nearness: SimilarityCriteria,
) -> DataFrame:
    """Return the candidate pairs ``a, b`` within buckets that could still merge two ``components``."""
    non_centres = members.where("node != centre").join(components, "node", "left")
    non_centres = non_centres.selectExpr(
        "bucket", "node", "coalesce(component, node) AS component"
    )
    is_mixed = F.expr("min(component) < max(component) AS is_mixed")
    mixed_buckets = (
        non_centres.groupBy("bucket")
        .agg(F.count("*").alias("size"), is_mixed)
        .where("is_mixed")
    )
    unresolved, largest_bucket = materialize_with_aggregates(
        _join_summary(non_centres, mixed_buckets), size="max(size)"
    )
    small_buckets = unresolved.where(F.col("size") <= nearness.crowd).groupBy("bucket")
    small_buckets = small_buckets.agg(
        F.collect_list(F.struct("node", "component")).alias("members")
    )
    pairs = small_buckets.selectExpr("members", "inline(members) AS (a, own)")
    pairs = pairs.selectExpr("a", "own", "inline(members) AS (b, other)")
    if (largest_bucket.size or 0) > nearness.crowd:
        large_bucket_nodes = distinct_keys(
            unresolved.where(F.col("size") > nearness.crowd), ["node", "component"]
        )
        pairs = pairs.unionByName(
            find_pairs_by_rare_shingles(
                sequences.join(large_bucket_nodes, "node"), nearness
            )
        )
    return pairs.where("own != other").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )


def _similar(
    pairs: DataFrame, sequences: DataFrame, nearness: SimilarityCriteria
) -> DataFrame:
    @F.arrow_udf("boolean")
    def is_near_duplicate(left: pa.Array, right: pa.Array) -> pa.Array:
        masks = (
            are_near_duplicates(left[batch], right[batch], nearness)
            for batch in slice_by_bytes(left, ALIGN_BYTES)
        )
        return pa.array(np.concatenate(list(masks)))

    sequence_pairs = (
        pairs.distinct()
        .join(sequences.toDF("a", "left"), "a")
        .join(sequences.toDF("b", "right"), "b")
    )
    return sequence_pairs.where(is_near_duplicate("left", "right")).select("a", "b")


def _compute_sketches(nearness: SimilarityCriteria) -> Column:
    def sketch_texts(texts: pa.Array) -> pa.Array:
        shingles, offsets = hash_shingles(texts, nearness.shingle_words)
        has_words = np.diff(offsets) > 0
        sketches = compute_sketches(
            shingles, offsets, nearness.n_sketches, nearness.n_samples
        )[has_words]
        return list_array(
            sketches.ravel().view(np.int64), offsets_of(has_words * nearness.n_sketches)
        )

    return make_text_udf(sketch_texts, "array<bigint>")("text")


def _words() -> Column:
    def hash_words(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        return pack(words.hashes().astype(np.uint32), words.offsets)

    return make_text_udf(hash_words, "binary")("text")
