import math

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fogtrail.llm import digests
from fogtrail.scaling.distribution import create_local_df
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    preserves_conflicting_columns,
    random_text,
    replace_random_words,
)


def reference_digest(text):
    """Compute the three header values and each bucket's quartile code, one sliding window at a time."""
    data = bytes(4) + (text or "").encode()
    counts = [0] * 256
    for end in range(4, len(data)):
        for (lag1, lag2), (a, b, c) in zip(
            digests.TRIPLETS, digests.MULTIPLIERS.tolist()
        ):
            counts[
                (data[end] * a + data[end - lag1] * b + data[end - lag2] * c) % 2**32
                >> 24
            ] += 1
    quartiles = sorted(counts)[63:255:64]
    header = [
        int(math.log(len(data) - 3, 1.2)),
        *(15 * q // max(quartiles[2], 1) for q in quartiles[:2]),
    ]
    return header, [sum(count > quartile for quartile in quartiles) for count in counts]


def spelled(text):
    header, codes = reference_digest(text)
    bit_planes = (
        int("".join(str(code >> bit & 1) for code in codes), 2) for bit in (1, 0)
    )
    return "{:02x}{:x}{:x}{:064x}{:064x}".format(*header, *bit_planes)


@settings(deadline=None)
@given(st.lists(st.text(max_size=80), min_size=1, max_size=5))
def test_digest_is_independent_of_other_texts_in_batch(texts):
    assert [
        digest.hex() for digest in digests.digest_texts(pa.array(texts)).to_pylist()
    ] == list(map(spelled, texts))


def test_fingerprints_match_reference_for_edge_case_rows(spark):
    rows = digests.with_fingerprint(
        create_documents_df(spark, EDGE_CASE_ROWS).selectExpr("*", "1 AS fingerprint")
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and preserves_conflicting_columns(rows)
    assert (
        all(row.fingerprint == spelled(row.text) for row in rows)
        and spelled(None) == "0" * 132
    )


def test_fingerprint_distance_matches_reference_and_increases_with_edits(spark):
    text = random_text(0, 300)
    other_texts = [
        *(replace_random_words(text, n, n) for n in (0, 3, 30)),
        random_text(1, 300),
        None,
    ]
    left = digests.fingerprint(F.lit(text))
    right = digests.fingerprint("text")
    df = create_local_df(spark, list(enumerate(other_texts)), "i int, text string")
    rows = sorted(
        df.select(
            "i",
            digests.fingerprint_distance(left, right),
            digests.fingerprint_similarity(left, right),
        ).collect()
    )
    for (_, distance, _), other_text in zip(rows, other_texts):
        header_diffs, code_diffs = (
            [abs(a - b) for a, b in zip(*parts)]
            for parts in zip(reference_digest(text), reference_digest(other_text))
        )
        assert distance == min(
            8 * min(header_diffs[0], 12)
            + sum(header_diffs[1:])
            + sum(code_diffs)
            + 3 * code_diffs.count(3),
            512,
        )
    similarities = [row[2] for row in rows]
    assert similarities == sorted(set(similarities), reverse=True) and (
        similarities[0],
        similarities[-1],
    ) == (1, 0)
    assert (
        df.select(
            digests.fingerprint_similarity(left, F.lit(None).cast("string"))
        ).first()[0]
        is None
    )
