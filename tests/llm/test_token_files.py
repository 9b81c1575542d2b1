import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fogtrail.llm.elias_fano import EliasFano
from fogtrail.llm.token_files import ShardReader, read_token_files, write_token_files
from fogtrail.llm.tokenizing import resolve_tokenizer_path
from tests.llm.samples import EDGE_CASE_ROWS, create_documents_df, random_text
from tests.llm.test_packing import make_reference_encoder


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50)), st.sampled_from([1, 300])
)
def test_elias_fano_round_trip(values, repeats):
    values = np.repeat(np.array(sorted(values), np.uint64), repeats)
    serialized = b"lead" + EliasFano.of(values).to_bytes()
    encoded, end_offset = EliasFano.read(serialized, 4)
    assert (
        end_offset == len(serialized)
        and encoded.take(np.arange(len(values))[::-1]).tolist() == values[::-1].tolist()
    )


def test_elias_fano_overhead_is_about_two_bits_per_boundary():
    boundaries = np.random.default_rng(0).integers(1, 2048, 50_000).cumsum()
    assert (
        8 * len(EliasFano.of(boundaries).to_bytes()) / len(boundaries)
        < np.log2(1024) + 2.2
    )


def test_elias_fano_rejects_unsorted_input_and_out_of_range_indices():
    with pytest.raises(ValueError):
        EliasFano.of(np.array([2, 1]))
    with pytest.raises(IndexError):
        EliasFano.of(np.array([1, 2])).take(np.array([2]))


def test_shard_supports_random_access_and_widens_dtype_for_large_ids(tmp_path):
    ShardReader.write(
        f"{tmp_path}/s",
        pa.array([None, -4, 9]),
        np.array([1, 70_000, 3, 4, 5]),
        np.array([1, 3, 1]),
    )
    shard = ShardReader.open(f"{tmp_path}/s")
    assert shard.ids(1, 2).tolist() == [
        70_000,
        3,
        4,
    ] and shard.doc_ids().to_pylist() == [None, -4, 9]
    assert np.fromfile(tmp_path / "s.ids", "<u4").tolist() == [1, 70_000, 3, 4, 5]


def test_token_files_round_trip_in_document_order(spark, tmp_path):
    rows = [(3 * i, random_text(i, i % 90)) for i in range(250)] + EDGE_CASE_ROWS
    output_dir = f"{tmp_path}/tokens"
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json")
    encode = make_reference_encoder("word_bpe_49k.json")
    assert (
        write_token_files(
            create_documents_df(spark, rows),
            output_dir,
            tokenizer_path,
            end_id=1,
            shard_tokens=3000,
        ).count()
        > 4
    )
    # Simulate an orphaned shard left by a failed task.
    ShardReader.write(
        f"{output_dir}/shards/orphan", pa.array([5]), np.array([7]), np.array([1])
    )
    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    expected = Counter(
        (doc_id, np.array([*encode(text), 1], "<u4").tobytes()) for doc_id, text in rows
    )
    assert Counter((row.doc_id, bytes(row.ids)) for row in actual) == expected
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(i for i, _ in rows if i is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *itertools.accumulate(row.n_tokens for row in actual[:-1]),
    ]
    with pytest.raises(FileExistsError):
        write_token_files(
            create_documents_df(spark, rows), output_dir, tokenizer_path, end_id=1
        )
