import functools
import itertools
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from fogtrail.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from fogtrail.llm.packing_plan import (
    pack_best_fit,
    enumerate_exact_patterns,
    fit_repeat_counts,
    plan_sequences,
)
from fogtrail.llm.queries import build_packing_layout
from fogtrail.llm.tokenizing import Encoder, resolve_tokenizer_path
from fogtrail.scaling.distribution import create_local_df
from tests.llm.samples import EDGE_CASE_ROWS, create_documents_df, random_text

FRAGMENTS = [
    *" \n\t.,'sT1é\u00a0\u0085\u2003\u0301Σ日",
    "  ",
    "the",
    "'ll",
    "<|endoftext|>",
]


def make_reference_encoder(name: str):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name):
    encoder = Encoder(
        Path(resolve_tokenizer_path(name)).read_text(), 2, cached_words=20
    )
    reference_encode = make_reference_encoder(name)

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        assert [
            ids[start:end].tolist() for start, end in itertools.pairwise(offsets)
        ] == [[*reference_encode(text), 2] for text in texts]

    assert_matches_reference()


def test_encoder_falls_back_to_full_text_when_splitting_would_change_tokens():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    ids, _ = Encoder(tokenizer.to_str(), 2).encode(pa.array(["One, two.\nThree"]))
    assert ids.tolist() == [*tokenizer.encode("One, two.\nThree").ids, 2]


@pytest.mark.parametrize("depth", [1, 2, 3, 4])
def test_enumerates_all_exact_fit_patterns(depth):
    expected = [
        c[::-1]
        for c in itertools.combinations_with_replacement(range(14), depth)
        if sum(c) == 13
    ]
    assert sorted(map(tuple, enumerate_exact_patterns(13, depth).tolist())) == sorted(
        expected
    )


def test_repeat_counts_satisfy_nnls_optimality_conditions():
    histogram = np.append(0, np.random.default_rng(0).integers(0, 5000, 40))
    patterns = enumerate_exact_patterns(40, 3)
    repeat_counts = fit_repeat_counts(patterns, histogram)
    slot_counts = np.stack([np.bincount(pattern, minlength=41) for pattern in patterns])
    negative_gradient = slot_counts @ (
        np.arange(41) / 41 * (histogram - repeat_counts @ slot_counts)
    )
    assert (
        repeat_counts.min() >= 0
        and negative_gradient.max() < 0.1
        and np.abs(negative_gradient[repeat_counts > 0]).max() < 1e-6
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**9]), min_size=1, max_size=24))
def test_plan_allocates_exactly_one_slot_per_piece(counts):
    plan = plan_sequences(np.array([0, *counts]))
    slot_counts = Counter()
    for lengths, count in plan.items():
        assert 0 < sum(lengths) <= len(counts)
        for length in lengths:
            slot_counts[length] += count
    assert slot_counts == +Counter(dict(enumerate(counts, 1)))


def test_plan_is_within_one_sequence_of_exhaustive_search():
    @functools.cache
    def count_min_sequences(lengths, remaining_capacity):
        if not lengths:
            return 0
        candidates = (
            count_min_sequences(lengths[:i] + lengths[i + 1 :], remaining_capacity - n)
            for i, n in enumerate(lengths)
            if n <= remaining_capacity
        )
        return min(
            [*candidates, 1 + count_min_sequences(lengths[:-1], 20 - lengths[-1])]
        )

    samples = (
        tuple(sorted(np.random.default_rng(seed).integers(3, 13, 13).tolist()))
        for seed in range(30)
    )
    optimality_gaps = Counter(
        plan_sequences(np.bincount(sample, minlength=21)).total()
        - count_min_sequences(sample, 0)
        for sample in samples
    )
    assert optimality_gaps.keys() <= {0, 1} and optimality_gaps[0] >= 27


def test_pattern_packing_uses_fewer_sequences_than_best_fit():
    histogram = np.bincount([40, 30, 30], minlength=101) * 600
    assert (plan_sequences(histogram).total(), pack_best_fit(histogram).total()) == (
        600,
        700,
    )


def test_pieces_cover_documents_and_fill_sequences_without_gaps(spark):
    rows = [(i, random_text(i, 5 + 7 * i)) for i in range(120)] + EDGE_CASE_ROWS
    encode = make_reference_encoder("byte_bpe_50k.json")
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array([*encode(text), 2], "<u4")
        for piece, (start, end) in enumerate(
            itertools.pairwise([0, *range(len(ids), 0, -1024)[::-1]])
        ):
            expected[
                doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())
            ] += 1
    layout = (
        build_packing_layout(create_documents_df(spark, rows))
        .orderBy("offset")
        .collect()
    )
    assert Counter(row[:5] for row in layout) == expected
    sequence_lengths = Counter()
    for row in layout:
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        max(sequence_lengths.values()) <= 1024
        and len(sequence_lengths) <= 1.02 * sequence_lengths.total() / 1024
    )


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    docs_df = create_documents_df(spark, [(i, random_text(i, i)) for i in range(30)])
    packed_df = pack_pieces(
        tokenize_and_split(docs_df, resolve_tokenizer_path("byte_bpe_50k.json"), 2, 32),
        32,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for row in packed_df.collect():
        assert (
            sequences[row.sequence_id].ids[
                4 * row.offset : 4 * (row.offset + row.length)
            ]
            == row.ids
        )
        assert row.offset in sequences[row.sequence_id].offsets


def test_packing_leaves_invalid_lengths_unassigned_and_handles_column_name_conflicts(
    spark,
):
    rows = [(length, "mine", "mine", "old") for length in (None, 0, 9, 4, 4)]
    packed_df = pack_pieces(
        create_local_df(
            spark, rows, "length int, part string, row string, offset string"
        ),
        8,
    )
    expected_slots = [
        (None, None, None),
        (0, None, None),
        (9, None, None),
        (4, 0, 0),
        (4, 0, 4),
    ]
    assert Counter(map(tuple, packed_df.collect())) == Counter(
        (n, "mine", "mine", *slot) for n, *slot in expected_slots
    )
