"""Use prefix filtering to find candidate pairs that could merge components within a cluster of similar texts.

Texts in smaller components probe larger components for near-duplicates. A text is probed only if the shingles it shares
with larger components cover enough of it, and then only on the rarest: those without which coverage would be too low.
Members of the largest component, and texts that merely share a passage, therefore generate no pairs of their own.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fogtrail.llm import relays
from fogtrail.llm.arrays import (
    find_in_sorted,
    parent_indices,
    run_offsets,
    hash_to_range,
    slice_by_bytes,
    unpack,
)
from fogtrail.llm.frames import broadcast_with_worker_cache, repartition_groups
from fogtrail.llm.nearness import SimilarityCriteria, label_shingles
from fogtrail.scaling.distribution import (
    fits_broadcast_limit,
    prepare_join_side,
    tiled_join,
    total_bytes_sql,
)
from fogtrail.scaling.scratch import materialize, materialize_with_aggregates

BLOCK_BYTES = 1 << 20
LABELS = "node bigint, rank bigint, length bigint, label bigint"

# Components are ranked by the integer log2 of their size, then by component ID, which uses fewer bits than this.
NAME_BITS = 57


def find_pairs_by_rare_shingles(
    crowd: DataFrame, criteria: SimilarityCriteria
) -> DataFrame:
    """Return candidate pairs ``a, b`` with ranks ``own, other`` from ``node``, ``component`` and packed ``words``.

    The result includes every near-duplicate pair that spans two components.
    """
    rank = F.expr(f"shiftleft(bigint(log2(count(*))), {NAME_BITS}) | component AS rank")
    texts = crowd.join(
        prepare_join_side(crowd.groupBy("component").agg(rank)), "component"
    )
    texts = texts.selectExpr("node", "rank", "length(words) div 4 AS length", "words")
    texts, stats = materialize_with_aggregates(
        texts, n_bytes="coalesce(sum(4 * length), 1)"
    )
    probes = _build_probes(texts, math.ceil(stats.n_bytes / BLOCK_BYTES), criteria)
    probes, stats = materialize_with_aggregates(probes, n_bytes=total_bytes_sql(probes))
    probe_labels = (
        probes.select("label").toArrow()["label"].to_numpy()
        if fits_broadcast_limit(probes, stats.n_bytes)
        else None
    )
    postings = materialize(_build_postings(texts, probe_labels, criteria)).toDF(
        "b", "other", "length", "label"
    )
    pairs = tiled_join(
        probes.toDF("a", "own", "own_length", "label"), postings, ["label"], "a", "b"
    )
    length_filter = f"abs(length - own_length) <= greatest(length, own_length) * {criteria.edit_rate}D"
    return pairs.where(f"own < other AND {length_filter}").select(
        "a", "own", "b", "other"
    )


def _build_probes(
    texts: DataFrame, n_blocks: int, criteria: SimilarityCriteria
) -> DataFrame:
    """Select probe shingles for each block of texts, using each shingle's global frequency and maximum rank."""
    fanout = math.isqrt(n_blocks - 1) + 1

    def extract_shingles(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        labels, offsets = label_shingles(*unpack(block["words"], np.uint32), criteria)
        return (
            labels,
            offsets,
            hash_to_range(labels, fanout * fanout) << 32 | labels.astype(np.uint32),
        )

    def count_shingles(block: pa.Table) -> pa.Table:
        _, offsets, keys = extract_shingles(block)
        ranks = block["rank"].to_numpy()[parent_indices(offsets)]
        counts = np.rec.fromarrays(
            [keys, np.ones(len(keys)), -ranks], relays.COUNT_DTYPE
        )
        return relays.route_counts(
            relays.sum_by_key(counts), block["block"][0].as_py(), fanout
        )

    def select_probes(block: pa.Table, global_counts: pa.Table) -> pa.Table:
        (labels, offsets, keys), totals = extract_shingles(block), relays.sum_by_key(
            relays.unpack_counts(global_counts)
        )
        text_idx, (shared, totals_idx) = parent_indices(offsets), find_in_sorted(
            totals["key"], keys
        )
        has_higher_rank = (
            -totals["place"][totals_idx] > block["rank"].to_numpy()[text_idx[shared]]
        )
        shared = shared[has_higher_rank]
        log_frequency = np.frexp(totals["weight"][totals_idx[has_higher_rank]])[1]
        # Keep frequency ties in text order, so that each omitted shingle reduces coverage by one word.
        shared, selected = shared[np.lexsort((-log_frequency, text_idx[shared]))], [
            shared[:0]
        ]
        for start, end in itertools.pairwise(run_offsets(text_idx[shared])):
            indices = shared[start:end]
            row = text_idx[shared[start]]
            selected.append(
                indices[
                    _prefix_filter_length(
                        indices - offsets[row], block["length"][row].as_py(), criteria
                    ) :
                ]
            )
        return _build_label_rows(block, labels, offsets, np.concatenate(selected))

    bucketed = texts.withColumn("block", F.pmod(F.xxhash64("node"), n_blocks))
    blocks = repartition_groups(bucketed, "block", n_blocks).groupBy("block")
    global_counts = relays.aggregate_repeated_keys(
        blocks.applyInArrow(count_shingles, relays.COUNTS_SCHEMA), fanout
    )
    return blocks.cogroup(global_counts.groupBy("sender")).applyInArrow(
        select_probes, LABELS
    )


def _prefix_filter_length(
    places: np.ndarray, n_words: int, criteria: SimilarityCriteria
) -> int:
    """Return how many leading shingles at ``places`` together cover too few words for a near-duplicate match."""
    first_covering_shingle = np.full(n_words + criteria.shingle_words, len(places))
    for shift in range(criteria.shingle_words):
        np.minimum.at(first_covering_shingle, places + shift, np.arange(len(places)))
    return np.sort(first_covering_shingle[:n_words])[
        max(n_words - criteria.edits(n_words) - 1, 0)
    ]


def _build_postings(
    texts: DataFrame, probe_labels: np.ndarray | None, criteria: SimilarityCriteria
) -> DataFrame:
    """Build postings for ``probe_labels``, or for all labels if it is ``None`` (too large to broadcast)."""
    get_probe_labels = (
        None
        if probe_labels is None
        else broadcast_with_worker_cache(texts.sparkSession, probe_labels, np.sort)
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["words"])
        ):
            labels, offsets = label_shingles(
                *unpack(rows["words"], np.uint32), criteria
            )
            selected = (
                find_in_sorted(get_probe_labels(), labels.view(np.int64))[0]
                if get_probe_labels
                else np.arange(len(labels))
            )
            yield _build_label_rows(rows, labels, offsets, selected)

    return texts.mapInArrow(emit_postings, LABELS)


def _build_label_rows(
    texts: pa.Table | pa.RecordBatch,
    labels: np.ndarray,
    offsets: np.ndarray,
    selected: np.ndarray,
):
    rows = texts.select(["node", "rank", "length"]).take(
        parent_indices(offsets)[selected]
    )
    return rows.append_column("label", pa.array(labels[selected].view(np.int64)))
