"""Exact substring deduplication: remove byte ranges that already occur in an earlier document.

A suffix array of the whole corpus would not fit in memory, and most text has no duplicates. Related text is
therefore co-located first, and its suffixes are sorted locally using prefix-free parsing:

1. Documents are partitioned into blocks. The *anchor* of a ``min_bytes`` window is its minimizer: the smallest
   hash among its substrings of about half that length. Equal windows share an anchor, as do most adjacent ones.
2. Anchors are counted. Each repeated anchor is assigned a *family* based on its first occurrence. A passage and
   all its copies thus reach one family as long segments, which is the repetitive input the parsing is designed for.
3. Equal windows are adjacent in each family's suffix order. Their bytes are compared, so hash collisions cannot
   affect the result.
4. More frequent passages are split into shorter segments per family. Only an anchor that is a hot key by itself is
   salted across several families, and each family's first occurrences are then compared in a second pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from fogtrail.llm import relays
from fogtrail.llm.arrays import (
    GOLDEN_64,
    sliding_uint64,
    flatten_bytes,
    hash_spans,
    list_array,
    mix64,
    offsets_of,
    parent_indices_at,
    parent_indices,
    pack,
    expand_ranges,
    run_offsets,
    hash_to_range,
    struct_array,
    pack_spans,
    find_true_runs,
    unpack,
)
from fogtrail.llm.frames import (
    limit_arrow_batch_size,
    apply_to_hash_blocks,
    repartition_groups,
)
from fogtrail.llm.prefix_free import find_equal_prefix_runs, sort_suffixes
from fogtrail.llm.relays import partition_by_target

ANCHORS_SCHEMA = "shard bigint, block bigint, keys binary, weights binary, lines binary"
FAMILIES_SCHEMA = "block bigint, anchors binary, families binary"
SEGMENTS_SCHEMA = (
    "family bigint, block bigint, start bigint, doc_id bigint, text binary"
)
MARKS_SCHEMA = "shard bigint, spans binary, claims binary"
RESULT_SCHEMA = "key bigint, doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"

TILE_BYTES, SORT_BYTES = 1 << 14, 1 << 18
BLOCKS_PER_SHARD = 4

# Positions in a block are measured in fixed-size lines. A family id covers up to 2 ** LINE_BITS consecutive lines.
LINE_BYTES, LINE_BITS = 64, 6


def deduplicate_substrings(
    documents: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = 1 << 21,
    crowd: int = 512,
) -> DataFrame:
    """Remove from ``text`` every window of ``min_bytes`` bytes that also occurs in a document with a smaller id.

    Returns, per row, ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and the ``kept`` bytes, which may not
    be valid UTF-8. Matches never cross document boundaries and are evaluated on the original input. ``block_bytes``
    and ``crowd`` (the number of copies above which a passage is split across families) affect only performance.

    Null text is treated as empty. Rows with the same ``doc_id`` are all retained and are not deduplicated against
    each other. Rows with a null id never match any row. Other columns are ignored. Empty input gives empty output.
    """
    if min_bytes < 8:
        raise ValueError(f"min_bytes must be at least 8, got {min_bytes}")
    limit_arrow_batch_size(documents.sparkSession)
    rows = documents.selectExpr(
        "CAST(doc_id AS bigint)", "CAST(coalesce(text, '') AS binary) AS text"
    )
    return apply_to_hash_blocks(
        rows,
        block_bytes,
        partial(_deduplicate_blocks, min_bytes=min_bytes, crowd=crowd),
    )


def _deduplicate_blocks(
    blocks: GroupedData, n_blocks: int, min_bytes: int, crowd: int
) -> DataFrame:
    n_shards = -(-n_blocks // BLOCKS_PER_SHARD)
    if shards_per_relay := relays.get_shards_per_relay(n_shards):
        stages = _DedupStages(min_bytes, shards_per_relay**2, crowd)
        anchors = blocks.applyInArrow(
            lambda block: stages.tally_anchors(block, shards_per_relay),
            relays.COUNTS_SCHEMA,
        )
        families = relays.aggregate_repeated_keys(anchors, shards_per_relay).mapInArrow(
            stages.name_tallied, FAMILIES_SCHEMA
        )
    else:
        stages = _DedupStages(min_bytes, n_shards, crowd)
        anchors = blocks.applyInArrow(
            lambda block: stages.list_anchors(block), ANCHORS_SCHEMA
        )
        families = anchors.groupBy("shard").applyInArrow(
            lambda shard: stages.name_families(shard), FAMILIES_SCHEMA
        )
    with_families = blocks.cogroup(families.groupBy("block"))
    segments = with_families.applyInArrow(
        lambda block, assignments: stages.cut_stretches(block, assignments),
        SEGMENTS_SCHEMA,
    )
    sorted_segments = repartition_groups(
        segments, "family", n_blocks
    ).sortWithinPartitions("family")
    marks = sorted_segments.mapInArrow(stages.mark_repeats, MARKS_SCHEMA)
    spans = marks.groupBy("shard").applyInArrow(
        lambda shard: stages.settle_claims(shard), "block bigint, spans binary"
    )
    return blocks.cogroup(spans.groupBy("block")).applyInArrow(
        _remove_spans, RESULT_SCHEMA
    )


class _Block:
    """A block's documents, concatenated in an order that is deterministic across stages and task retries."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0].as_py()
        self.keys = rows["key"]
        self.doc_ids = rows["doc_id"]
        self.data, self.offsets = flatten_bytes(rows["text"])


@dataclass(frozen=True)
class _DedupStages:
    width: int
    n_shards: int
    crowd: int

    def anchor_runs(self, block: _Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and anchor (shard and 32-bit key) of each run of windows that share an anchor."""
        lengths = np.diff(block.offsets)
        n_excluded = np.where(
            block.doc_ids.is_null().to_numpy(),
            lengths,
            np.minimum(lengths, self.width - 1),
        )
        minimizers = _compute_minimizers(block.data, self.width)
        minimizers[expand_ranges(block.offsets[1:] - n_excluded, n_excluded)] = 0
        runs = run_offsets(minimizers)
        valid = np.flatnonzero(minimizers[runs[:-1]])
        hashes = mix64(minimizers[runs[valid]])
        return (
            runs[valid],
            runs[valid + 1],
            hash_to_range(hashes, self.n_shards) << 32 | hashes.astype(np.uint32),
        )

    def list_anchors(self, rows: pa.Table) -> pa.Table:
        """Return a block's distinct anchors by shard, with each anchor's weight (amount of text) and first line."""
        block = _Block(rows)
        anchors, weights, lines = self._distinct_anchors(block)
        offsets = run_offsets(anchors >> 32)
        fields = anchors.astype(np.uint32), weights.astype(np.uint32), lines
        shards = anchors[offsets[:-1]] >> 32
        columns = [
            shards,
            np.full(len(shards), block.number),
            *(pack(values, offsets) for values in fields),
        ]
        return pa.table(columns, ["shard", "block", "keys", "weights", "lines"])

    def name_families(self, shard: pa.Table) -> pa.Table:
        """Assign family ids to each block's repeated anchors. An odd id means the anchor is salted across families."""
        shard = shard.sort_by("block")
        keys, offsets = unpack(shard["keys"], np.uint32)
        indexed_keys = np.sort(
            keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
        )
        order = indexed_keys.astype(np.uint32)
        runs = run_offsets(indexed_keys >> 32)
        run_ids = np.empty(len(keys), np.int64)
        run_ids[order] = parent_indices(runs)
        weights = np.bincount(run_ids, unpack(shard["weights"], np.uint32)[0])[run_ids]
        block_ids = np.repeat(shard["block"].to_numpy(), np.diff(offsets))
        repeated = np.flatnonzero(weights > 1)
        first_indices = order[runs[run_ids[repeated]]]
        first_positions = (
            block_ids[first_indices] << 16
            | unpack(shard["lines"], np.uint16)[0][first_indices]
        )
        families = self._families(
            block_ids[repeated], weights[repeated], first_positions
        )
        anchors = np.int64(shard["shard"][0].as_py() << 32) | keys[repeated]
        offsets = run_offsets(block_ids[repeated])
        columns = [
            block_ids[repeated][offsets[:-1]],
            pack(anchors, offsets),
            pack(families, offsets),
        ]
        return pa.table(columns, ["block", "anchors", "families"])

    def tally_anchors(self, rows: pa.Table, shards_per_relay: int) -> pa.Table:
        """Count anchors like :meth:`list_anchors`, for a corpus with enough shards to require relays."""
        block = _Block(rows)
        anchors, weights, lines = self._distinct_anchors(block)
        counts = np.rec.fromarrays(
            [anchors, weights, np.int64(block.number << 16) | lines], relays.COUNT_DTYPE
        )
        return relays.route_counts(counts, block.number, shards_per_relay)

    def name_tallied(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Assign family ids like :meth:`name_families`, using the totals returned by the relays."""
        for replies in batches:
            totals, offsets = unpack(replies["tallies"], relays.COUNT_DTYPE)
            families = self._families(
                replies["sender"].to_numpy()[parent_indices(offsets)],
                totals["weight"],
                totals["place"],
            )
            columns = [
                replies["sender"],
                pack(totals["key"], offsets),
                pack(families, offsets),
            ]
            yield pa.record_batch(columns, ["block", "anchors", "families"])

    def cut_stretches(self, rows: pa.Table, assignments: pa.Table) -> pa.Table:
        """Extract a text segment for each run of windows assigned to the same family."""
        block = _Block(rows)
        starts, ends, anchors = self.anchor_runs(block)
        match_indices = pc.index_in(
            anchors, pa.array(unpack(assignments["anchors"], np.int64)[0])
        )
        repeated = np.flatnonzero(
            match_indices.is_valid().to_numpy(zero_copy_only=False)
        )
        starts, ends = starts[repeated], ends[repeated]
        families = unpack(assignments["families"], np.int64)[0][
            match_indices.drop_null().to_numpy()
        ]
        runs = run_offsets(families, starts - offsets_of(ends - starts)[:-1])
        starts = starts[runs[:-1]]
        ends = ends[runs[1:] - 1] + self.width - 1
        doc_ids = block.doc_ids.take(parent_indices_at(block.offsets, starts))
        texts = pack_spans(block.data, starts, ends)
        columns = [
            families[runs[:-1]],
            np.full(len(starts), block.number),
            starts,
            doc_ids,
            texts,
        ]
        return pa.table(columns, ["family", "block", "start", "doc_id", "text"])

    def mark_repeats(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the ``spans`` to remove as (block, start, end). Spans with ``claims`` are only candidates."""
        for segments in _rebatch_by_family(batches):
            data, offsets = flatten_bytes(segments["text"])
            family, block, start, doc_id = (
                column.to_numpy() for column in segments.columns[:4]
            )
            suffixes = sort_suffixes(
                data,
                expand_ranges(offsets[:-1], np.diff(offsets) - self.width + 1),
                self.width,
            )
            runs = find_equal_prefix_runs(data, suffixes, self.width)
            segment_ids = parent_indices(offsets)[suffixes]
            is_duplicate = doc_id[segment_ids] > np.repeat(
                np.minimum.reduceat(doc_id[segment_ids], runs[:-1]), np.diff(runs)
            )

            def to_block_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
                indices = parent_indices_at(offsets, starts)
                shift = start[indices] - offsets[indices]
                return np.column_stack(
                    [block[indices], starts + shift, ends + shift]
                ).astype(np.uint32)

            is_marked = np.zeros(len(data), bool)
            is_marked[suffixes[is_duplicate]] = True
            starts, ends = find_true_runs(is_marked, offsets)
            spans = to_block_spans(starts, ends + self.width - 1)
            shards, buffers = partition_by_target(
                spans, spans[:, 0] // BLOCKS_PER_SHARD
            )
            yield pa.record_batch(
                {
                    "shard": shards,
                    "spans": buffers,
                    "claims": pa.nulls(len(shards), pa.binary()),
                }
            )
            if len(
                unresolved := np.flatnonzero(
                    ~is_duplicate & (family & 1 == 1)[segment_ids]
                )
            ):
                starts, group_offsets = suffixes[unresolved], run_offsets(
                    parent_indices_at(runs, unresolved)
                )
                yield self._claim(
                    data,
                    starts,
                    group_offsets,
                    doc_id[segment_ids[unresolved]],
                    to_block_spans(starts, starts + self.width),
                )

    def settle_claims(self, marks: pa.Table) -> pa.Table:
        """Return, per block, the confirmed spans and the candidates whose window occurs earlier in another family."""
        confirmed, candidates = (
            marks.filter(predicate(marks["claims"]))
            for predicate in (pc.is_null, pc.is_valid)
        )
        claims = unpack(candidates["claims"], self._claim_type())[0]
        window_ids = (
            pack(claims["window"], np.arange(len(claims) + 1))
            .dictionary_encode()
            .indices.to_numpy()
        )
        min_doc_ids = np.full(len(claims), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, window_ids, claims["doc_id"])
        is_duplicate = np.repeat(
            claims["doc_id"] > min_doc_ids[window_ids], claims["n_spans"]
        )
        spans = np.vstack(
            [_unpack_spans(confirmed), _unpack_spans(candidates)[is_duplicate]]
        )
        return pa.table(
            list(partition_by_target(spans, spans[:, 0])), ["block", "spans"]
        )

    def _distinct_anchors(
        self, block: _Block
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts, ends, anchors = self.anchor_runs(block)
        anchors, first_indices, inverse = np.unique(
            anchors, return_index=True, return_inverse=True
        )
        weights = np.bincount(inverse, 1 + (ends - starts) // self.width)
        return anchors, weights, (starts[first_indices] // LINE_BYTES).astype(np.uint16)

    def _families(
        self, block_ids: np.ndarray, weights: np.ndarray, places: np.ndarray
    ) -> np.ndarray:
        """Compute family ids from each anchor's corpus-wide weight and first position (block and line)."""
        # Split by powers of two so that neighbouring anchors of a passage are treated alike.
        split_depth = np.ceil(np.log2(np.maximum(weights / self.crowd, 1))).astype(
            np.int64
        )
        dropped_bits = np.maximum(LINE_BITS - split_depth, 0)
        n_salts = 1 << np.maximum(split_depth - LINE_BITS, 0)
        base_key = places >> dropped_bits << 8 | split_depth
        return mix64(mix64(base_key) + (block_ids % n_salts).astype(np.uint64)) << 1 | (
            n_salts > 1
        )

    def _claim(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        group_offsets: np.ndarray,
        doc_ids: np.ndarray,
        spans: np.ndarray,
    ) -> pa.RecordBatch:
        """Build one first-occurrence claim per group of equal windows, sharded by the window's hash."""
        window_starts = starts[group_offsets[:-1]]
        claims = np.empty(len(group_offsets) - 1, self._claim_type())
        claims["window"] = (
            data[window_starts[:, None] + np.arange(self.width)]
            .ravel()
            .view(claims.dtype["window"])
        )
        claims["doc_id"], claims["n_spans"] = doc_ids[group_offsets[:-1]], np.diff(
            group_offsets
        )
        claim_shards = hash_to_range(
            hash_spans(data, window_starts, window_starts + self.width), self.n_shards
        )
        shards, buffers = partition_by_target(
            spans, np.repeat(claim_shards, np.diff(group_offsets))
        )
        return pa.record_batch(
            {
                "shard": shards,
                "spans": buffers,
                "claims": partition_by_target(claims, claim_shards)[1],
            }
        )

    def _claim_type(self) -> np.dtype:
        return np.dtype(
            [("window", f"V{self.width}"), ("doc_id", "<i8"), ("n_spans", "<i4")]
        )


def _compute_minimizers(data: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum substring hash of the window starting at each position. The result is never 0."""
    n_words = max(width // 16, 1)
    minimizers = np.empty(len(data), np.uint64)
    words = sliding_uint64(np.pad(data, (0, width)))
    n_substrings = width - 8 * n_words + 1
    for start in range(0, len(data), TILE_BYTES):
        end = min(start + TILE_BYTES, len(data))
        hashes = word_hashes = mix64(words[start : end + width - 8])
        for word_index in range(1, n_words):
            hashes = hashes[:-8] * GOLDEN_64 + word_hashes[8 * word_index :]
        covered = 1
        while step := min(covered, n_substrings - covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        minimizers[start:end] = hashes | 1
    return minimizers


def _rebatch_by_family(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup segments sorted by family into batches of about ``SORT_BYTES``, without splitting a family."""
    remainder = []
    for batch in batches:
        batch = pa.concat_batches([*remainder, batch])
        family_starts = run_offsets(batch["family"].to_numpy())[:-1]
        boundaries = family_starts[
            run_offsets(flatten_bytes(batch["text"])[1][family_starts] // SORT_BYTES)[
                :-1
            ]
        ]
        yield from (batch[start:end] for start, end in zip(boundaries, boundaries[1:]))
        remainder = [batch[boundaries[-1] :]]
    yield from remainder


def _unpack_spans(rows: pa.Table) -> np.ndarray:
    return unpack(rows["spans"], np.uint32)[0].reshape(-1, 3)


def _remove_spans(rows: pa.Table, marks: pa.Table) -> pa.Table:
    block = _Block(rows)
    starts, ends = np.sort(_unpack_spans(marks)[:, 1:].astype(np.int64), axis=0).T
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    is_removed = np.zeros(len(block.data), bool)
    is_removed[expand_ranges(starts, ends - starts)] = True
    starts, ends = find_true_runs(is_removed, block.offsets)
    span_offsets = np.searchsorted(starts, block.offsets)
    doc_starts = block.offsets[parent_indices_at(block.offsets, starts)]
    spans = list_array(
        struct_array(start=starts - doc_starts, end=ends - doc_starts), span_offsets
    )
    kept_bytes = pack(
        block.data[~is_removed], block.offsets - offsets_of(ends - starts)[span_offsets]
    )
    columns = [block.keys, block.doc_ids, np.diff(block.offsets), spans, kept_bytes]
    return pa.table(columns, ["key", "doc_id", "n_bytes", "spans", "kept"])
