import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fogtrail.llm.prefix_free import parse, sort_suffixes
from fogtrail.llm.repeats import deduplicate_substrings
from tests.llm.samples import EDGE_CASE_ROWS, create_documents_df, random_text

BYTE_FRAGMENTS = [b"a", b"b", b"\0", b"\xff", b"abcab", b"a" * 9, b"the same words "]


def reference_remove_repeats(rows, width):
    rows, min_doc_id_by_window = [
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ], {}
    for doc_id, data in sorted(
        (row for row in rows if row[0] is not None), reverse=True
    ):
        min_doc_id_by_window.update(
            {data[i : i + width]: doc_id for i in range(len(data) - width + 1)}
        )
    for doc_id, data in rows:
        removal_mask = np.zeros(len(data), bool)
        for i in range(len(data) - width + 1):
            if (
                doc_id is not None
                and min_doc_id_by_window[data[i : i + width]] < doc_id
            ):
                removal_mask[i : i + width] = True
        spans = itertools.batched(
            np.flatnonzero(np.diff(removal_mask, prepend=False, append=False)).tolist(),
            2,
        )
        yield doc_id, len(data), tuple(spans), bytes(
            itertools.compress(data, ~removal_mask)
        )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from(BYTE_FRAGMENTS), min_size=1, max_size=60),
    st.sampled_from([1, 3, 20]),
    st.sampled_from([8, 50, 10_000]),
)
def test_prefix_free_suffix_sort_matches_naive_sort(fragments, trigger_modulus, depth):
    data = b"".join(fragments)
    suffix_array = sort_suffixes(
        np.frombuffer(data, np.uint8), np.arange(len(data)), depth, trigger_modulus
    )
    assert [data[i : i + depth] for i in suffix_array] == sorted(
        data[i : i + depth] for i in range(len(data))
    )


def test_repeated_text_barely_increases_dictionary_size():
    single_parse, repeated_parse = (
        parse(np.frombuffer(random_text(0, 1000).encode() * n, np.uint8))
        for n in (1, 50)
    )
    assert len(repeated_parse.dictionary) < 1.05 * len(single_parse.dictionary)


@pytest.mark.parametrize(
    ("width", "block_bytes", "crowd", "direct_shards"),
    [(50, 1 << 21, 512, 99), (50, 9000, 1, 99), (9, 20_000, 2, 99), (50, 4000, 1, 2)],
)
def test_removes_exactly_the_windows_seen_in_earlier_documents(
    spark, monkeypatch, width, block_bytes, crowd, direct_shards
):
    monkeypatch.setattr("fogtrail.llm.relays.DIRECT_SHARDS", direct_shards)
    rng = random.Random(width)
    passage = random_text(0, 120)
    footer = random_text(-999, 12)
    rows = [
        (500, "x" * 49),
        (501, "x" * 49),
        (502, "y" * 50),
        (503, "y" * 300),
        (504, "ab" * 90),
        (505, "ba" * 40),
    ]
    rows += [
        (1000, "a" * 70),
        (None, passage),
        (1001, random_text(909, 40)),
        (1002, random_text(905, 30_000)[-5000:]),
        *EDGE_CASE_ROWS,
    ]
    rows += [(600, passage[:200])] * 100 + [(None, None)] * 700
    for doc_id in rng.sample(range(300), 300):
        excerpts = (
            passage[start : start + rng.randrange(30, 150)]
            for start in rng.sample(range(600), doc_id % 3)
        )
        rows.append(
            (
                doc_id,
                random_text(doc_id % 200 + 1, 15).join(
                    [footer[doc_id % 7 :], *excerpts, footer]
                ),
            )
        )
    actual = deduplicate_substrings(
        create_documents_df(spark, rows), width, block_bytes, crowd
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in actual
    )
    assert actual == Counter(reference_remove_repeats(rows, width))
