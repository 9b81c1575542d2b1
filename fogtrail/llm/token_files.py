"""Store a tokenized corpus as flat binary files that a trainer can memory-map.

The output folder contains ``shards/`` and a Parquet ``manifest`` listing each shard and its global token offset.
Each shard consists of two files:

- ``<name>.ids``: the concatenated token IDs, little-endian, as 16-bit integers if they all fit, otherwise 32-bit;
- ``<name>.index``: a ``HEADER_FORMAT`` header, then the Elias-Fano encoded document offsets and ``doc_id`` values.

Shard names are unique per task attempt and Spark commits the manifest, so orphaned files from failed or
retried tasks are never read.
"""

from __future__ import annotations

import itertools
import os
import struct
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fogtrail.llm.arrays import offsets_of, pack, run_offsets
from fogtrail.llm.elias_fano import EliasFano
from fogtrail.llm.frames import resolve_filesystem, map_texts, sanitize_text
from fogtrail.llm.tokenizing import (
    ENCODE_BATCH_BYTES,
    TOKEN_ID_DTYPE,
    Encoder,
    broadcast_encoder,
)
from fogtrail.scaling.distribution import (
    ROW_OVERHEAD_BYTES,
    broadcast_if_small,
    create_local_df,
)
from fogtrail.scaling.scratch import materialize
from fogtrail.sources.folders import glob_paths
from fogtrail.sources.tables import write_table

# Magic bytes, bytes per token ID, number of leading documents with a null doc_id, and minimum doc_id.
HEADER_FORMAT = "<4sIIq"
MAGIC = b"FTK1"

MANIFEST_SCHEMA = "name string, start bigint, n_documents bigint, n_tokens bigint"
DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
READ_BATCH_TOKENS = 1 << 20


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 23,
) -> DataFrame:
    """Tokenize ``doc_id, text`` rows into a new ``folder`` in ascending ``doc_id`` order and return the manifest.

    ``folder`` must be accessible to every executor through PyArrow: a mounted path, HDFS, S3 or GCS. Shards roll
    over after reaching ``shard_tokens``, and documents never span shards. Null or empty text encodes to just
    ``end_id``. Null ``doc_id`` values sort first, and rows with duplicate IDs are all kept, ordered by text hash.
    Other columns are ignored. Empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    if glob_paths(spark, folder):
        raise FileExistsError(folder)
    get_encoder = broadcast_encoder(spark, tokenizer_path, end_id)
    shard_dir = _shard_folder(folder)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for doc_ids, token_ids, lengths in _encode_shards(
            batches, get_encoder, shard_tokens
        ):
            name = uuid.uuid4().hex
            ShardReader.write(f"{shard_dir}/{name}", doc_ids, token_ids, lengths)
            entry = {
                "name": name,
                "start": start,
                "n_documents": len(lengths),
                "n_tokens": len(token_ids),
            }
            yield pa.RecordBatch.from_pylist([entry])
            start += len(token_ids)

    texts_df = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    texts_df = texts_df.withColumns(
        {"tie": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sorted_df = texts_df.orderBy("doc_id", "tie", "origin").select("doc_id", "text")
    shards_df = map_texts(
        sorted_df, write_shards, MANIFEST_SCHEMA, min(ENCODE_BATCH_BYTES, shard_tokens)
    )
    shards_df = materialize(shards_df.withColumn("part", F.spark_partition_id()))
    partition_sizes = dict(sorted(shards_df.groupBy("part").sum("n_tokens").collect()))
    partition_offsets = list(
        zip(partition_sizes, itertools.accumulate(partition_sizes.values(), initial=0))
    )
    offsets_df = create_local_df(spark, partition_offsets, "part int, before bigint")
    joined_df = shards_df.join(
        broadcast_if_small(offsets_df, len(partition_sizes) * ROW_OVERHEAD_BYTES),
        "part",
    )
    manifest_df = joined_df.selectExpr(
        "name", "before + start AS start", "n_documents", "n_tokens"
    )
    return write_table(manifest_df, f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: ``doc_id``, global token offset ``start``, ``n_tokens`` and 32-bit ``ids``."""
    shard_dir = _shard_folder(folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            shard = ShardReader.open(f"{shard_dir}/{entry['name']}")
            offsets = shard.offsets(0, len(shard))
            doc_ids = shard.doc_ids()
            for start, end in itertools.pairwise(
                run_offsets(offsets[1:] // READ_BATCH_TOKENS).tolist()
            ):
                bounds = offsets[start : end + 1]
                token_ids = pack(shard.ids(start, end), bounds - bounds[0])
                columns = [
                    doc_ids[start:end],
                    entry["start"] + bounds[:-1],
                    np.diff(bounds),
                    token_ids,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    manifest_df = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return manifest_df.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions"))
    ).mapInArrow(read_shards, DOCUMENTS_SCHEMA)


@dataclass(frozen=True)
class ShardReader:
    """Random-access reader for the documents in a shard. Does not require Spark, so data loaders can use it too."""

    path: str
    id_bytes: int
    n_unnamed: int
    first_doc_id: int
    boundaries: EliasFano
    id_distances: EliasFano

    @staticmethod
    def write(
        path: str, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        non_null_ids = doc_ids.drop_null().to_numpy()
        first_doc_id = int(non_null_ids[0]) if len(non_null_ids) else 0
        id_bytes = 2 if token_ids.max(initial=0) < 1 << 16 else 4
        fs, base_path = resolve_filesystem(path)
        fs.create_dir(base_path.rpartition("/")[0])
        with fs.open_output_stream(f"{base_path}.ids") as stream:
            stream.write(token_ids.astype(f"<u{id_bytes}").view(np.uint8))
        with fs.open_output_stream(f"{base_path}.index") as stream:
            stream.write(
                struct.pack(
                    HEADER_FORMAT, MAGIC, id_bytes, doc_ids.null_count, first_doc_id
                )
            )
            stream.write(
                EliasFano.of(offsets_of(lengths)).to_bytes()
                + EliasFano.of(non_null_ids - first_doc_id).to_bytes()
            )

    @classmethod
    def open(cls, path: str) -> ShardReader:
        """Open the shard at ``path``, given without the ``.ids`` or ``.index`` extension."""
        fs, base_path = resolve_filesystem(path)
        with fs.open_input_stream(f"{base_path}.index") as stream:
            index = stream.readall()
        if not index.startswith(MAGIC):
            raise ValueError(f"{path} is not a token shard")
        boundaries, end = EliasFano.read(index, struct.calcsize(HEADER_FORMAT))
        return cls(
            path,
            *struct.unpack_from(HEADER_FORMAT, index)[1:],
            boundaries,
            EliasFano.read(index, end)[0],
        )

    def __len__(self) -> int:
        return self.boundaries.count - 1

    def offsets(self, start: int, end: int) -> np.ndarray:
        """Return the token offsets of documents ``[start, end)``, followed by the end offset of the last one."""
        return self.boundaries.take(np.arange(start, end + 1)).astype(np.int64)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token IDs of documents ``[start, end)`` using a single read."""
        low, high = self.boundaries.take(np.array([start, end])).tolist()
        fs, base_path = resolve_filesystem(self.path)
        with fs.open_input_file(f"{base_path}.ids") as stream:
            buffer = stream.read_at((high - low) * self.id_bytes, low * self.id_bytes)
        return np.frombuffer(buffer, f"<u{self.id_bytes}", high - low).astype(
            TOKEN_ID_DTYPE
        )

    def doc_ids(self) -> pa.Array:
        non_null_ids = (
            self.id_distances.take(np.arange(self.id_distances.count)).view(np.int64)
            + self.first_doc_id
        )
        return pa.concat_arrays(
            [pa.nulls(self.n_unnamed, pa.int64()), pa.array(non_null_ids)]
        )


def _encode_shards(
    batches: Iterator[pa.RecordBatch],
    get_encoder: Callable[[], Encoder],
    shard_tokens: int,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Tokenize batches and yield the ``doc_id`` values, token IDs and document lengths of each shard in order."""
    for first_batch in batches:
        doc_ids, token_ids, lengths = [], [], []
        for batch in itertools.chain([first_batch], batches):
            encoded, offsets = get_encoder().encode(batch["text"])
            doc_ids.append(pa.concat_arrays([batch["doc_id"]]))
            token_ids.append(encoded)
            lengths.append(np.diff(offsets))
            if sum(map(len, token_ids)) >= shard_tokens:
                break
        yield pa.concat_arrays(doc_ids), np.concatenate(token_ids), np.concatenate(
            lengths
        )


def _shard_folder(folder: str) -> str:
    return f"{folder if ':/' in folder else os.path.abspath(folder)}/shards"
