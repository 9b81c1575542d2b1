"""Encoding of sequences as sparse feature vectors of pattern probabilities."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fogtrail.operators.sequences import SequenceDatabase
from fogtrail.operators.support import containment
from fogtrail.scaling.distribution import broadcast_if_small, spread, with_rank


def index_features(patterns: DataFrame) -> DataFrame:
    """Assign each ``pattern`` a zero-based feature index, ``slot``. Duplicate patterns get separate indices."""
    return with_rank(patterns.select("pattern"), ["pattern"], "slot").selectExpr(
        "pattern", "int(slot - 1) AS slot"
    )


def build_feature_entries(database: SequenceDatabase, features: DataFrame) -> DataFrame:
    """Return each sequence's keys and ``entries``, its non-zero ``(slot, prob)`` pairs in ascending order."""
    keys = list(database.keys)
    scores = containment(database, features).join(
        broadcast_if_small(features), "pattern"
    )
    nonzero_entries = scores.select(*keys, F.struct("slot", "prob").alias("entry"))
    all_sequences = nonzero_entries.unionByName(
        database.sizes.select(*keys), allowMissingColumns=True
    )
    return (
        spread(all_sequences, keys)
        .groupBy(*keys)
        .agg(F.expr("sort_array(collect_list(entry)) AS entries"))
    )


def with_feature_vector(df: DataFrame, n_features: int) -> DataFrame:
    """Add ``features``, a sparse ML vector built from ``entries``. Parsing JSON does this with built-in functions."""
    sparse_sql = f"struct(0 AS type, {max(n_features, 1)} AS size, entries.slot AS indices, entries.prob AS values)"
    parsed = F.from_json(
        F.expr(f"to_json(struct({sparse_sql} AS vector))"),
        StructType().add("vector", VectorUDT()),
    )
    return df.withColumn("features", parsed.vector)
