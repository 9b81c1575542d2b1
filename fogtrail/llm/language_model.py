"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

Texts are tokenized on ASCII whitespace, with A-Z lowercased. An end token is appended, which also serves as the
context for a text's first word. All training n-grams are counted, without pruning. Exact word counts are stored
alongside the filter as a baseline for evaluating the model. Words are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from fogtrail.llm.arrays import (
    GOLDEN_64,
    find_in_sorted,
    flatten_bytes,
    hash_spans,
    is_one_of,
    mix64,
    offsets_of,
    pack,
    run_offsets,
    hash_to_range,
    slice_by_bytes,
    find_true_runs,
    unpack,
)
from fogtrail.llm.count_filter import CountFilter, build_shard
from fogtrail.llm.frames import (
    count_shares,
    resolve_filesystem,
    map_texts,
    apply_to_hash_blocks,
    broadcast_with_worker_cache,
    sanitize_text,
)
from fogtrail.llm.relays import get_shards_per_relay
from fogtrail.scaling.distribution import (
    fits_broadcast_limit,
    spread,
    compute_aggregates,
)
from fogtrail.scaling.scratch import new_scratch_path
from fogtrail.sources.tables import write_table

WHITE_SPACE = b" \t\n\v\f\r"
END_TOKEN = GOLDEN_64
PSEUDO_COUNT = 0.1

# A context seen c times gives the next lower order a back-off weight of BACK_OFF * c ** BACK_OFF_POWER pseudo-counts.
BACK_OFF, BACK_OFF_POWER = 6.0, 0.75

COUNT_BYTES, BLOCK_BYTES = 1 << 23, 1 << 21
SUMS = "shard bigint, is_word boolean, keys binary, counts binary"
SHARD_SCHEMA = "shard bigint, bits binary, words binary, counts binary, n_cells bigint, n_words bigint, n_tokens bigint"
LOOKUP_RESULT_SCHEMA = "shard bigint, block bigint, found binary"
SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)

CountLookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Scorer:
    """Computes log probabilities from the training totals and a count lookup function."""

    order: int
    n_tokens: int
    n_words: int

    def scores(self, batch: pa.RecordBatch, lookup: CountLookup) -> pa.RecordBatch:
        """Score each text in ``batch``. ``lookup`` maps sorted keys to their filter counts and exact word counts."""
        keys, offsets = hash_ngrams(batch["text"], self.order)
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        key_counts = lookup(unique_keys)
        counts = key_counts[inverse, 0]
        exact_counts = key_counts[inverse[0], 1]
        probability = self._unigram(counts[0])
        for context_len in range(1, self.order):
            context_counts = np.roll(counts[context_len - 1], 1)
            context_counts[offsets[:-1]] = counts[0, offsets[1:] - 1]
            # An n-gram cannot be more frequent than its prefix or suffix, so cap its count to reduce false positives.
            counts[context_len] = np.minimum(
                counts[context_len], np.minimum(counts[context_len - 1], context_counts)
            )
            backoff_weight = BACK_OFF * np.maximum(context_counts, 1) ** BACK_OFF_POWER
            probability = (counts[context_len] + backoff_weight * probability) / (
                context_counts + backoff_weight
            )
        token_metrics = (
            (exact_counts > 0).astype(np.int64),
            np.log10(self._unigram(exact_counts)),
            np.log10(probability),
        )
        columns = [
            batch["doc_id"],
            np.diff(offsets),
            *(np.add.reduceat(values, offsets[:-1]) for values in token_metrics),
        ]
        return pa.record_batch(
            columns, ["doc_id", "n_tokens", "n_known", "base_score", "score"]
        )

    def _unigram(self, counts: np.ndarray) -> np.ndarray:
        return (counts + PSEUDO_COUNT) / (
            self.n_tokens + PSEUDO_COUNT * (self.n_words + 1)
        )


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram model sharded by key. Each row of ``shards`` holds filter ``bits``, ``words`` and their ``counts``."""

    shards: DataFrame
    n_shards: int
    n_bytes: int
    scorer: Scorer
    has_baseline: bool = True

    @classmethod
    def fit(
        cls, documents: DataFrame, order: int = 2, shard_bytes: int = 1 << 23
    ) -> LanguageModel:
        """Count the n-grams up to ``order`` in ``text``, using one shard per ``shard_bytes`` of input.

        Counts are pre-aggregated before the shuffle, so frequent words do not cause skew. With many tasks, an
        intermediate relay stage merges the partial counts first. Null texts are treated as empty, and duplicate
        rows are counted each time. An empty input produces a model that scores every text as 0.
        """
        texts_df = documents.select(sanitize_text().alias("text"))
        n_shards = count_shares(texts_df, shard_bytes)
        fanout = get_shards_per_relay(n_shards)
        n_shards = fanout**2 or n_shards

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for texts in (batch["text"] for batch in batches):
                keys = np.hstack(
                    [
                        hash_ngrams(texts[row_slice], order)[0]
                        for row_slice in slice_by_bytes(texts)
                    ]
                )
                for is_word, ngram_keys in ((True, keys[0]), (False, keys[1:])):
                    unique_keys, counts = np.unique(ngram_keys, return_counts=True)
                    yield _partition_counts(
                        unique_keys,
                        counts.astype(np.uint32),
                        is_word,
                        fanout or n_shards,
                        is_final=not fanout,
                    )

        def merge_partial_counts(table: pa.Table) -> pa.Table:
            is_word = table["is_word"][0].as_py()
            return pa.table(
                _partition_counts(
                    *_merge_counts(table, np.uint64, np.uint32),
                    is_word,
                    n_shards,
                    is_final=True,
                )
            )

        counts_df = map_texts(texts_df, count_ngrams, SUMS, COUNT_BYTES)
        if fanout:
            relay_groups = counts_df.withColumn(
                "senders", F.spark_partition_id() % fanout
            ).groupBy("shard", "senders", "is_word")
            counts_df = relay_groups.applyInArrow(merge_partial_counts, SUMS)
        shards_df = counts_df.groupBy("shard").applyInArrow(
            lambda table: _build_shard_table(table, np.int64 if fanout else np.uint32),
            SHARD_SCHEMA,
        )
        saved_df = write_table(
            shards_df, new_scratch_path(documents.sparkSession, "language-model")
        )
        stats = compute_aggregates(
            saved_df,
            n_bytes="sum(8 * n_cells + 16 * n_words)",
            tokens="sum(n_tokens)",
            words="sum(n_words)",
        )
        return cls(
            saved_df,
            n_shards,
            stats.n_bytes or 0,
            Scorer(order, stats.tokens or 0, stats.words or 0),
        )

    def filter_only(self) -> LanguageModel:
        """Return a copy without exact word counts, which needs less worker memory and omits the baseline columns."""
        shards_df = self.shards.withColumns(
            {"words": F.lit(b""), "counts": F.lit(b""), "n_words": F.expr("0L")}
        )
        n_bytes = self.n_bytes - 16 * self.scorer.n_words * self.has_baseline
        return replace(self, shards=shards_df, n_bytes=n_bytes, has_baseline=False)

    def score(self, documents: DataFrame, worker_bytes: int = 256 << 20) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known`` and the log10 probabilities ``base_score`` and ``score`` per row.

        ``score`` interpolates all n-gram orders using only the filter. ``base_score`` uses the exact word counts
        with additive smoothing. A model of up to ``worker_bytes`` is broadcast to every worker. A larger model
        stays sharded and the lookup keys are shuffled to it instead, with identical results.

        A null or empty text is scored as just the end token. Null and duplicate ids are preserved, and other
        columns are ignored.
        """
        texts_df = documents.select(
            F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
        )
        if self.n_bytes > worker_bytes:
            scored_df = apply_to_hash_blocks(
                texts_df, BLOCK_BYTES, self._score_by_shard
            )
        else:
            get_lookup = self._broadcast()
            scorer = self.scorer
            scored_df = map_texts(
                texts_df,
                lambda batches: (
                    scorer.scores(batch, get_lookup()) for batch in batches
                ),
                SCORE_SCHEMA,
            )
        return (
            scored_df if self.has_baseline else scored_df.drop("n_known", "base_score")
        )

    def _broadcast(self) -> Callable[[], CountLookup]:
        """Broadcast all shards. Above the session's broadcast limit, workers read the shard files directly."""
        spark = self.shards.sparkSession
        sizes = np.zeros((2, self.n_shards), np.int64)
        for shard, *lengths in self.shards.select(
            "shard", "n_cells", "n_words"
        ).collect():
            sizes[:, shard] = lengths
        assemble = partial(
            _assemble_shards,
            sizes=sizes,
            count_type=np.min_scalar_type(self.scorer.n_tokens),
        )
        if fits_broadcast_limit(self.shards, self.n_bytes):
            return broadcast_with_worker_cache(spark, [self.shards.toArrow()], assemble)
        return broadcast_with_worker_cache(
            spark,
            self.shards.inputFiles(),
            lambda paths: assemble(map(_read_shards, paths)),
        )

    def _score_by_shard(self, blocks: GroupedData, _n_blocks: int) -> DataFrame:
        scorer, n_shards = self.scorer, self.n_shards

        def build_requests(block: pa.Table) -> pa.Table:
            keys = np.sort(np.unique(hash_ngrams(block["text"], scorer.order)[0]))
            shard_ids, offsets = _group_by_shard(keys, n_shards)
            block_ids = pa.repeat(block["block"][0], len(shard_ids))
            return pa.table(
                {"shard": shard_ids, "block": block_ids, "keys": pack(keys, offsets)}
            )

        def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            key_counts = unpack(responses.sort_by("shard")["found"], np.float64)[
                0
            ].reshape(-1, 2)
            scores = scorer.scores(
                block.combine_chunks().to_batches()[0], lambda _: key_counts
            )
            return pa.table(scores).append_column("key", block["key"])

        requests_df = blocks.applyInArrow(
            build_requests, "shard bigint, block bigint, keys binary"
        )
        colocated_df = spread(
            requests_df.unionByName(self.shards, allowMissingColumns=True), ["shard"]
        )
        responses_df = colocated_df.sortWithinPartitions("shard", "block").mapInArrow(
            _run_shard_lookups, LOOKUP_RESULT_SCHEMA
        )
        return blocks.cogroup(responses_df.groupBy("block")).applyInArrow(
            score_block, f"{SCORE_SCHEMA}, key bigint"
        )


def hash_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hashes and per-text token offsets. Row ``n`` hashes the ``n + 1`` tokens ending at each token."""
    data, byte_offsets = flatten_bytes(pc.ascii_lower(texts))
    starts, ends = find_true_runs(~is_one_of(data, WHITE_SPACE), byte_offsets)
    offsets = np.searchsorted(starts, byte_offsets)
    keys = [np.insert(hash_spans(data, starts, ends), offsets[1:], END_TOKEN)]
    offsets += np.arange(len(offsets))
    for context_len in range(1, order):
        context_hashes = np.roll(keys[-1], 1)
        context_hashes[offsets[:-1]] = context_len
        keys.append(mix64(context_hashes * GOLDEN_64 + keys[0]))
    return np.stack(keys), offsets


def _group_by_shard(
    sorted_keys: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    shard_ids = hash_to_range(sorted_keys, n_shards)
    offsets = run_offsets(shard_ids)
    return shard_ids[offsets[:-1]], offsets


def _partition_counts(
    keys: np.ndarray, counts: np.ndarray, is_word: bool, n_shards: int, is_final: bool
) -> pa.RecordBatch:
    """Partition keys and counts by shard into rows with the ``SUMS`` schema.

    For the final shuffle, higher-order n-gram keys are truncated to their low 32 bits, which is all the filter uses.
    """
    shard_ids, offsets = _group_by_shard(keys, n_shards)
    keys = keys.astype(np.uint32) if is_final and not is_word else keys
    binary_columns = {"keys": pack(keys, offsets), "counts": pack(counts, offsets)}
    return pa.record_batch(
        {
            "shard": shard_ids,
            "is_word": np.full(len(shard_ids), is_word),
            **binary_columns,
        }
    )


def _merge_counts(
    partial_counts: pa.Table, key_type: type, count_type: type
) -> tuple[np.ndarray, np.ndarray]:
    keys, inverse = np.unique(
        unpack(partial_counts["keys"], key_type)[0], return_inverse=True
    )
    return keys, np.bincount(
        inverse, unpack(partial_counts["counts"], count_type)[0]
    ).astype(np.int64)


def _build_shard_table(partial_counts: pa.Table, count_type: type) -> pa.Table:
    unigrams = _merge_counts(
        partial_counts.filter(partial_counts["is_word"]), np.uint64, count_type
    )
    higher_order = _merge_counts(
        partial_counts.filter(pc.invert(partial_counts["is_word"])),
        np.uint32,
        count_type,
    )
    bits = build_shard(*map(np.concatenate, zip(unigrams, higher_order)))
    binary_columns = {
        "bits": [bits.tobytes()],
        "words": [unigrams[0].tobytes()],
        "counts": [unigrams[1].tobytes()],
    }
    sizes = {
        "n_cells": [len(bits)],
        "n_words": [len(unigrams[0])],
        "n_tokens": [unigrams[1].sum()],
    }
    return pa.table({"shard": partial_counts["shard"][:1], **binary_columns, **sizes})


def _read_shards(path: str) -> pa.Table:
    filesystem, file_path = resolve_filesystem(path)
    with filesystem.open_input_file(file_path) as stream:
        return pq.ParquetFile(stream).read(use_threads=False)


def _assemble_shards(
    tables: Iterable[pa.Table], sizes: np.ndarray, count_type: np.dtype
) -> CountLookup:
    """Concatenate all shards into one lookup. ``sizes`` holds the number of filter cells and words per shard."""
    cell_offsets, word_offsets = map(offsets_of, sizes)
    bits = np.empty(cell_offsets[-1], np.uint64)
    words = np.empty(word_offsets[-1], np.uint64)
    counts = np.empty(len(words), count_type)
    for row in (
        table[i : i + 1].to_pylist()[0] for table in tables for i in range(len(table))
    ):
        cell_slice, word_slice = (
            slice(*offsets[row["shard"] :][:2])
            for offsets in (cell_offsets, word_offsets)
        )
        shard_arrays = (
            np.frombuffer(row[name], np.uint64) for name in ("bits", "words", "counts")
        )
        bits[cell_slice], words[word_slice], counts[word_slice] = shard_arrays
    return _make_lookup(bits, words, counts, cell_offsets)


def _make_lookup(
    bits: np.ndarray, words: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> CountLookup:
    def lookup(keys: np.ndarray) -> np.ndarray:
        key_counts = np.column_stack(
            [CountFilter(bits, offsets).counts(keys), np.zeros(len(keys))]
        )
        matched, word_indices = find_in_sorted(words, keys)
        key_counts[matched, 1] = counts[word_indices]
        return key_counts

    return lookup


def _run_shard_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look up the requested keys in each shard.

    A shard's data row must directly precede its lookup requests. A shard with no data row is treated as empty.
    """
    current_shard = None
    for batch in batches:
        offsets = run_offsets(batch["shard"].to_numpy())
        for shard_rows in (
            batch[start:end] for start, end in zip(offsets, offsets[1:])
        ):
            if shard_rows["shard"][0] != current_shard:
                bits, words, counts = (
                    unpack(shard_rows[name][:1], np.uint64)[0]
                    for name in ("bits", "words", "counts")
                )
                current_shard = shard_rows["shard"][0]
                lookup = _make_lookup(bits, words, counts, np.array([0, len(bits)]))
            requests = shard_rows.select(["shard", "block", "keys"]).drop_null()
            keys, key_offsets = unpack(requests["keys"], np.uint64)
            yield requests.set_column(
                2, "found", pack(lookup(keys).ravel(), 2 * key_offsets)
            )
