"""Normalization, parent extraction and candidate generation for pattern tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fogtrail.functions import patterns as P
from fogtrail.scaling.distribution import tiled_join


def normalize(patterns: DataFrame) -> DataFrame:
    """Filter to rows with a well-formed ``pattern`` and normalize it."""
    return patterns.where(P.is_well_formed()).withColumn(
        "pattern", P.normalize_pattern()
    )


def malformed(patterns: DataFrame) -> DataFrame:
    """Return the rows that :func:`normalize` rejects, with the reason in ``status``."""
    status = F.expr("IF(pattern IS NULL, 'no_pattern', 'empty_item')")
    return patterns.where(~P.is_well_formed()).withColumn("status", status)


def add_pattern_metadata(patterns: DataFrame) -> DataFrame:
    """Add ``length``, ``n_elements``, both parents and the ``extension`` type to normalized patterns."""
    return patterns.withColumns(
        {
            "length": P.length(),
            "n_elements": P.n_elements(),
            "drop_last": P.drop_last(),
            "drop_first": P.drop_first(),
            "extension": P.extension_type(),
        }
    )


def generate_pair_candidates(
    items: DataFrame, allow_repeats: bool = False, by: Sequence[str] = ()
) -> DataFrame:
    """Generate two-item candidates from distinct items: ``a|b``, ``b|a``, ``a,b``, and ``a|a`` with repeats.

    A tiled self-join produces every pair in each ``by`` group, whether or not it occurs in the data. The
    miners, by contrast, only pair items that co-occur in a sequence.
    """
    left, right = (
        items.select(*by, F.col("pattern").alias(alias)) for alias in ("a", "b")
    )
    patterns_sql = f"array(IF(a != b OR {allow_repeats}, concat(a, '|', b), NULL), IF(a < b, concat(a, ',', b), NULL))"
    pairs = tiled_join(left, right, by, "a", "b")
    return pairs.selectExpr(*by, f"explode({patterns_sql}) AS pattern").where(
        "pattern IS NOT NULL"
    )


def extend(patterns: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Generate candidates whose two parents are both among distinct ``patterns`` of two or more items.

    Only the parents are required. Requiring every sub-pattern would prune ``a|b|a`` whenever ``a|a`` is
    not mined.
    """
    left = patterns.select(*by, P.head().alias("head"), P.drop_first().alias("overlap"))
    right = patterns.select(*by, "pattern", P.drop_last().alias("overlap"))
    pairs = tiled_join(left, right, [*by, "overlap"], "head", "pattern")
    return pairs.selectExpr(*by, "concat(head, pattern) AS pattern")
