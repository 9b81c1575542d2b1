"""Pack documents into fixed-capacity training sequences with very little padding."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fogtrail.llm.arrays import pack, expand_ranges
from fogtrail.llm.frames import map_texts, sanitize_text
from fogtrail.llm.packing_plan import PackingPlan, plan_sequences
from fogtrail.llm.tokenizing import ENCODE_BATCH_BYTES, broadcast_encoder
from fogtrail.scaling.distribution import (
    broadcast_if_small,
    create_local_df,
    total_bytes_sql,
)
from fogtrail.scaling.scratch import materialize, materialize_with_aggregates

PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
SLOTS_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, offset bigint"
SLOT_BYTES = 72


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int,
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenize ``doc_id, text`` rows, splitting only documents longer than ``capacity``.

    Returns ``doc_id, piece, start, length, ids``, with token ids as little-endian integers of width ``id_bytes``; an
    id that overflows raises an error. All pieces of a document except the first are full. A null or empty text yields
    only ``eos_id``. Rows with a null or duplicate ``doc_id`` are processed normally, and other columns are ignored.
    """
    get_encoder = broadcast_encoder(documents.sparkSession, tokenizer_path, eos_id)
    id_dtype = np.dtype(f"<u{id_bytes}")

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = get_encoder().encode(batch["text"])
            if ids.max() > np.iinfo(id_dtype).max:
                raise ValueError(
                    f"token id {ids.max()} does not fit into {id_bytes} bytes"
                )
            ids = ids.astype(id_dtype, copy=False)
            n_tokens = np.diff(offsets)
            n_pieces = -(-n_tokens // capacity)
            row = np.repeat(np.arange(len(batch)), n_pieces)
            piece = expand_ranges(0, n_pieces)
            start = np.maximum(n_tokens[row] - (n_pieces[row] - piece) * capacity, 0)
            bounds = np.append(offsets[row] + start, len(ids))
            columns = [
                batch["doc_id"].take(row),
                piece.astype(np.int32),
                start,
                np.diff(bounds),
                pack(ids, bounds),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "ids"]
            )

    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    return map_texts(texts, encode_and_split, PIECES_SCHEMA, ENCODE_BATCH_BYTES)


def pack_pieces(pieces: DataFrame, capacity: int, depth: int = 3) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length``, replacing existing columns of those names.

    Only the length histogram is collected to the driver. Patterns of up to ``depth`` lengths are fitted to it,
    and each piece is assigned a slot by its rank among pieces of the same length. There are about
    ``capacity**2 / 12`` patterns at depth 3, so use depth 2 beyond a few thousand tokens.

    Duplicate rows each get a slot, and pieces of equal length are interchangeable. Rows whose length is null or
    outside ``1..capacity`` cannot be packed and get nulls. Empty input returns no rows.
    """
    spark = pieces.sparkSession
    rows = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"),
        F.when(F.col("length").between(1, capacity), F.col("length"))
        .cast("bigint")
        .alias("length"),
    )
    # Compute ranks per input partition to avoid shuffling the pieces or sending all of one length to a single task.
    index_cols = {
        "part": F.spark_partition_id(),
        "arrival": F.monotonically_increasing_id(),
    }
    rows = materialize(rows.sortWithinPartitions("length").withColumns(index_cols))
    counts = rows.groupBy("length", "part").agg(
        F.count("*").alias("count"), F.min("arrival").alias("first")
    )
    counts, stats = materialize_with_aggregates(counts, n_bytes=total_bytes_sql(counts))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in counts.dropna().groupBy("length").sum("count").collect():
        histogram[length] = count
    slots = _slots(plan_sequences(histogram, depth))
    slots = broadcast_if_small(
        create_local_df(spark, slots, SLOTS_SCHEMA), SLOT_BYTES * len(slots)
    )

    n_preceding = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - F.col("count")
    rank_offsets = broadcast_if_small(
        counts.select("length", "part", (n_preceding - F.col("first")).alias("shift")),
        stats.n_bytes,
    )
    ranked = rows.join(rank_offsets, ["length", "part"], "left")
    ranked = ranked.selectExpr("row", "length AS needed", "arrival + shift AS rank")
    assigned = ranked.join(
        slots,
        F.expr("needed = length AND rank >= first_rank AND rank < end_rank"),
        "left",
    )
    return assigned.selectExpr(
        "row.*", "first_sequence + rank - first_rank AS sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, ``ids`` and per-piece metadata for masks and provenance.

    For each piece, ``offsets`` holds its position in the sequence, ``doc_ids`` its document id (possibly null or
    duplicated) and ``starts`` its position in that document. Pieces without a sequence are dropped and other columns
    are ignored. Empty input returns no rows.
    """
    sequences = (
        packed.where("sequence_id IS NOT NULL")
        .repartition("sequence_id")
        .groupBy("sequence_id")
    )
    parts = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, start, ids))) AS parts"
    )
    return sequences.agg(parts, F.sum("length").alias("n_tokens")).selectExpr(
        "sequence_id",
        "n_tokens",
        "aggregate(parts.ids, X'', (ids, more) -> concat(ids, more)) AS ids",
        "parts.offset AS offsets",
        "parts.doc_id AS doc_ids",
        "parts.start AS starts",
    )


def _slots(plan: PackingPlan) -> list[tuple[int, ...]]:
    """Return one row per slot of each pattern: its length, rank range, first sequence id and offset."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for lengths, count in sorted(plan.items(), reverse=True):
        offset = 0
        for length in lengths:
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += count
            offset += length
        first_sequence += count
    return slots
