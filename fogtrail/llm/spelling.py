"""Group rare spelling variants in a corpus under frequent words at edit distance 1.

Each word's reduced-alphabet neighbourhood is joined with the reduced vocabulary, and candidate pairs are verified
character by character. Shuffling about 150 neighbours per word would far exceed the corpus size, so the vocabulary
is shuffled instead. An edit within one *zone* (range of positions) of a word leaves the surrounding symbols
unchanged. Those symbols form the blocking key of a *slot*, which co-locates the words whose edits in that zone are
generated with all the words those edits can produce.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fogtrail.kernels.index import rebatch_by_group
from fogtrail.llm.alignment import Spans
from fogtrail.llm.arrays import run_starts
from fogtrail.llm.frames import make_text_udf, sanitize_text
from fogtrail.llm.neighbourhoods import (
    generate_candidate_pairs,
    to_code_points,
    find_single_edit_positions,
    reduce_alphabet,
    reduced_forms,
)
from fogtrail.scaling.distribution import (
    ROW_OVERHEAD_BYTES,
    broadcast_if_small,
    prepare_join_side,
    spread,
    union_all,
)
from fogtrail.scaling.scratch import materialize, materialize_with_aggregates

LATIN_LETTERS = r"A-Za-zÀ-ÿ"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

SLOT_BYTES = 1 << 23

# Each row represents the edits at ``zone_start <= position < zone_end`` in words of length ``probe_length``.
SLOT_HASH_SQL = """xxhash64(probe_length, zone_start, zone_end,
    substring(reduced, 1, zone_start), substring(reduced, length(reduced) - probe_length + zone_end + 1))"""
ZONE_MIDPOINT_SQL = "int((zone_start + zone_end) div 2)"
SPLIT_ZONE_SQL = f"stack(2, zone_start, {ZONE_MIDPOINT_SQL}, {ZONE_MIDPOINT_SQL}, zone_end) AS (zone_start, zone_end)"

# Chosen so that a task generates about as many neighbours as another operator's task reads rows.
ROWS_PER_WORD = 32


def extract_word_occurrences(
    documents: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id, word`` for each maximal run of at least ``min_length`` ``letters`` in ``text``, lowercasing A-Z.

    ``letters`` is the body of a regex character class. Null and empty texts yield no words, and duplicate rows are
    counted separately. Other columns are ignored.
    """
    matches = F.regexp_extract_all(
        sanitize_text(), F.lit(f"[{letters}]{{{max(min_length, 1)},}}"), 0
    )
    occurrences = documents.select("doc_id", F.explode(matches).alias("word"))
    return occurrences.withColumn(
        "word", F.translate("word", CAPITALS, CAPITALS.lower())
    )


def count_words(
    occurrences: DataFrame, min_length: int = 1, min_count: int = 1
) -> DataFrame:
    """Return each distinct ``word`` of at least ``min_length`` code points whose count ``n`` is at least ``min_count``."""
    counts = (
        occurrences.where(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    return counts.where(F.col("n") >= min_count)


def group_variants(
    vocabulary: DataFrame,
    dominance: float = 10,
    n_symbols: int = 8,
    slot_bytes: int = SLOT_BYTES,
) -> DataFrame:
    """Map spelling variants to their canonical forms, given distinct ``word, n`` rows as from :func:`count_words`.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. A word's ``form``
    is its most frequent neighbour, with ties broken by code-point order, provided that neighbour's count ``form_n``
    is at least ``dominance`` times ``n``; otherwise both are null. ``root`` is the last word in the chain of forms,
    and ``n_near`` counts all neighbours. Null and empty words and counts below 1 are dropped, other columns are
    ignored, and words may be of any length.

    Neither ``n_symbols`` (the size of the reduced alphabet) nor ``slot_bytes`` affects the result. A slot larger
    than ``slot_bytes`` has its zone halved until it fits, and is tiled if the zone is down to one character.
    """
    if dominance <= 1 or not 1 <= n_symbols <= 255:
        raise ValueError(
            f"need a dominance above 1 and 1 to 255 symbols, got {dominance} and {n_symbols}"
        )
    reduce_udf = make_text_udf(
        functools.partial(reduced_forms, n_symbols=n_symbols), "binary"
    )
    words = vocabulary.select(
        sanitize_text("word").alias("word"), F.col("n").cast("bigint")
    ).where("word != '' AND n > 0")
    words, stats = materialize_with_aggregates(
        words.withColumn("reduced", reduce_udf("word")), n_words="count(*)"
    )
    slots = spread(
        _slots(words, slot_bytes), ["slot"], ROWS_PER_WORD * stats.n_words
    ).sortWithinPartitions("slot")
    matches = slots.mapInArrow(
        functools.partial(_find_near_words, n_symbols=n_symbols),
        "word string, n_near bigint, best string, best_n bigint",
    )
    grouped = matches.unionByName(
        words.drop("reduced"), allowMissingColumns=True
    ).groupBy("word")
    best = F.expr(
        "min(IF(best IS NULL, NULL, struct(-best_n AS rank, best AS word))) AS best"
    )
    aggregated = grouped.agg(
        F.max("n").alias("n"), F.expr("coalesce(sum(n_near), 0) AS n_near"), best
    )

    def when_dominant(value: Column) -> Column:
        return F.when(
            -F.col("best.rank") >= F.try_multiply("n", F.lit(dominance)), value
        )

    with_forms = aggregated.withColumns(
        {
            "form": when_dominant(F.col("best.word")),
            "form_n": when_dominant(-F.col("best.rank")),
        }
    )
    return _resolve_roots(materialize(with_forms.drop("best"))).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def _slots(words: DataFrame, slot_bytes: int) -> DataFrame:
    """Assign words to bounded-size slots, on the probe side (``probes``), the build side (``is_listed``) or both."""
    probe_lengths_sql = (
        "explode(sequence(length(reduced) - 1, length(reduced) + 1)) AS probe_length"
    )
    rows = words.selectExpr("*", probe_lengths_sql).selectExpr(
        "*", "0 AS zone_start", "probe_length AS zone_end"
    )
    n_tiles = F.expr(
        f"ceil(sum({ROW_OVERHEAD_BYTES} + octet_length(word)) / {slot_bytes}) AS n_tiles"
    )
    # Halving the zone helps when a slot has many words, but would only replicate a few very long ones.
    can_halve = F.expr(
        "zone_end - zone_start > 1 AND count(*) > zone_end - zone_start AS can_halve"
    )
    assigned = []
    while rows is not None:
        rows = rows.selectExpr(
            "word", "n", "reduced", "probe_length", SPLIT_ZONE_SQL
        ).where("zone_start < zone_end")
        rows = rows.withColumn("slot", F.expr(SLOT_HASH_SQL))
        sizes = rows.groupBy("slot", "zone_start", "zone_end").agg(
            n_tiles, can_halve, F.count("*").alias("n_rows")
        )
        oversized = sizes.selectExpr(
            "slot", "least(n_tiles, n_rows) AS n_tiles", "can_halve"
        ).where("n_tiles > 1")
        oversized, stats = materialize_with_aggregates(
            oversized, n_slots="count(*)", n_halved="count_if(can_halve)"
        )
        rows = rows.join(
            broadcast_if_small(oversized, 2 * ROW_OVERHEAD_BYTES * stats.n_slots),
            "slot",
            "left",
        )
        assigned.append(
            _assign_tiles(rows.where("can_halve IS NOT TRUE").fillna(1, "n_tiles"))
        )
        rows = materialize(rows.where("can_halve")) if stats.n_halved else None
    return union_all(assigned)


def _assign_tiles(rows: DataFrame) -> DataFrame:
    """Replicate each word over a square tile grid: along one row on the probe side and one column on the build side."""
    salted = rows.selectExpr(
        "*",
        "pmod(xxhash64(word), n_tiles) AS home",
        "explode(sequence(0L, n_tiles - 1)) AS other",
    )
    tiled = salted.selectExpr(
        "*", "explode(IF(home = other, array(true), array(true, false))) AS in_row"
    )
    with_roles = tiled.selectExpr(
        "xxhash64(slot, IF(in_row, home, other), IF(in_row, other, home)) AS slot",
        "word",
        "n",
        "zone_start",
        "probe_length - zone_end AS n_after",
        "in_row AND length(reduced) = probe_length AS probes",
        "NOT in_row OR home = other AS is_listed",
    )
    return with_roles.where("probes OR is_listed")


def _find_near_words(
    batches: Iterator[pa.RecordBatch], n_symbols: int
) -> Iterator[pa.RecordBatch]:
    """Yield the neighbour count and best neighbour per slot and probe word. Pairs are aggregated within the task."""
    for rows, slot in rebatch_by_group(batches, ["slot"]):
        words = to_code_points(rows["word"])
        zone_start = rows["zone_start"].to_numpy()
        n_after = rows["n_after"].to_numpy()
        zones = Spans(
            reduce_alphabet(words.symbols, n_symbols),
            words.starts + zone_start,
            words.lengths - zone_start - n_after,
        )
        probe_rows, build_rows = (
            np.flatnonzero(rows[name].to_numpy(zero_copy_only=False))
            for name in ("probes", "is_listed")
        )
        pairs = [np.zeros(0, np.int64)]
        for word, candidate in generate_candidate_pairs(
            zones, slot, probe_rows, build_rows, n_symbols, words.lengths
        ):
            # A pair may match in two zones. Count it only in the zone where the words first differ.
            edit_pos = (
                np.minimum(
                    find_single_edit_positions(words.take(word), words.take(candidate)),
                    words.lengths[word] - 1,
                )
                - zone_start[word]
            )
            pairs.append(
                (word * len(rows) + candidate)[
                    (edit_pos >= 0) & (edit_pos < zones.lengths[word])
                ]
            )
        pairs = np.sort(np.concatenate(pairs))
        word, candidate = np.divmod(pairs[run_starts(pairs)], len(rows))
        rank_order = pc.sort_indices(
            rows, [("n", "descending"), ("word", "ascending")]
        ).to_numpy()
        group_starts = run_starts(word)
        best = rows.take(
            rank_order[
                np.minimum.reduceat(np.argsort(rank_order)[candidate], group_starts)
            ]
        )
        neighbour_counts = {
            "word": rows["word"].take(word[group_starts]),
            "n_near": np.diff(group_starts, append=len(word)),
        }
        yield pa.record_batch(
            neighbour_counts | {"best": best["word"], "best_n": best["n"]}
        )


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Resolve roots by pointer doubling over the few words that both have a form and are another word's form.

    Counts strictly increase along a chain, so there are no cycles and the loop terminates.
    """
    edges = words.where("form IS NOT NULL").selectExpr("word AS form", "form AS root")
    edges = materialize(
        edges.join(words.select("form").dropna().distinct(), "form", "left_semi")
    )
    n_updated = 1
    while n_updated:
        next_hop = edges.join(
            broadcast_if_small(edges.toDF("root", "further")), "root", "left"
        )
        next_hop, (n_updated,) = materialize_with_aggregates(
            next_hop, n_moved="count(further)"
        )
        edges = next_hop.selectExpr("form", "coalesce(further, root) AS root")
    # Words without a form bypass the join to avoid skew on the null key.
    with_roots = words.where("form IS NOT NULL").join(
        prepare_join_side(edges), "form", "left"
    )
    all_words = with_roots.unionByName(
        words.where("form IS NULL"), allowMissingColumns=True
    )
    return all_words.withColumn("root", F.coalesce("root", "form", "word"))
