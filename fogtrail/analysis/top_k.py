"""Top-k pattern mining, which requires no minimum support threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fogtrail.functions import patterns as P
from fogtrail.operators.index import OccurrenceIndex
from fogtrail.operators.mining import DEFAULT_MAX_LENGTH, Miner
from fogtrail.operators.sequences import SequenceDatabase
from fogtrail.operators.support import expected_support, score_items, sum_scores
from fogtrail.scaling.distribution import compute_aggregates, with_rank
from fogtrail.scaling.scratch import materialize, materialize_with_aggregates

DECIMALS = 6
TIE_TOLERANCE = 10.0**-DECIMALS


def mine_top_k(
    database: SequenceDatabase,
    k: int,
    min_length: int = 3,
    max_length: int = DEFAULT_MAX_LENGTH,
) -> DataFrame:
    """Return the top ``k`` patterns by support, rounded to six decimals, with their rank in ``place``.

    Ties are broken lexicographically. A pattern's prefix has at least the same support and sorts earlier, so
    beyond ``min_length`` only the current top ``k`` need to be extended, however many patterns tie with them.
    """
    if k < 1 or not 2 <= min_length <= max_length:
        raise ValueError("k must be at least 1, and 2 <= min_length <= max_length")
    database = database.stored()
    order = [F.round("support", DECIMALS).desc(), "pattern"]
    shortest = _mine_top_k_with_ties(database, k, min_length)
    extensions = shortest.select(
        P.drop_last().alias("ending"), P.tail().alias("tail"), "support"
    )
    suffix = F.regexp_extract(
        "pattern", rf"(?:\A|[,|])([^,|]+(?:[,|][^,|]+){{{min_length - 2}}})\z", 1
    )

    top_k = materialize(shortest.orderBy(*order).limit(k))
    for length in range(min_length, max_length):
        is_extendable = P.length() == length
        stats = compute_aggregates(
            top_k.withColumn("grows", is_extendable),
            n="count(*)",
            n_growing="count_if(grows)",
            last="min(support)",
        )
        if not stats.n_growing:
            break
        viable_extensions = extensions.where(
            F.col("support") >= (stats.last - TIE_TOLERANCE if stats.n == k else 0)
        )
        joined = (
            top_k.where(is_extendable)
            .select("pattern", suffix.alias("ending"))
            .join(viable_extensions, "ending")
        )
        extended = expected_support(
            database, materialize(joined.selectExpr("concat(pattern, tail) AS pattern"))
        )
        top_k = materialize(
            top_k.union(extended.select("pattern", "support")).orderBy(*order).limit(k)
        )
    return with_rank(top_k, order, "place").selectExpr(
        "pattern", "int(place) AS place", "support"
    )


def _mine_top_k_with_ties(database: SequenceDatabase, k: int, length: int) -> DataFrame:
    """Mine the top ``k`` patterns of the given length, including ties, in one run seeded with the item supports."""
    items = materialize(
        sum_scores(score_items(database.events(), database.keys)).drop("n_sids")
    )
    min_support = max(
        _kth_support_lower_bound(database, items, k, length) - 2 * TIE_TOLERANCE, 0.0
    )
    levels = dict(
        Miner(database, min_support, length).levels(
            1, items.where(F.col("support") >= min_support)
        )
    )
    return levels.get(length, items.limit(0)).select("pattern", "support")


def _kth_support_lower_bound(
    database: SequenceDatabase, items: DataFrame, k: int, length: int
) -> float:
    """Return a lower bound on the ``k``-th highest support at the given length, using only unsplit sequences.

    Any ``k`` patterns give a valid bound, so a beam search is sufficient. Returns 0 if there are fewer than ``k``.
    """
    unsplit = database.blocks.only_whole()
    beam_width = 2 * k
    while True:
        beam, truncated = items, False
        for _ in range(1, length):
            beam, beam_stats = materialize_with_aggregates(
                beam.orderBy(F.desc("support"), "pattern").limit(beam_width),
                n="count(*)",
            )
            beam = OccurrenceIndex.of_patterns(unsplit, beam).extension_supports(
                allow_repeats=False
            )
            truncated |= beam_stats.n == beam_width
        top_k_stats = compute_aggregates(
            beam.orderBy(F.desc("support")).limit(k), n="count(*)", last="min(support)"
        )
        if top_k_stats.n == k or not truncated:
            return top_k_stats.last if top_k_stats.n == k else 0.0
        beam_width *= 8
