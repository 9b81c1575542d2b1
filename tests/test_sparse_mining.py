"""Mining a large alphabet, where hardly any pair of items is shared by two sequences."""

import random

import numpy as np
import pyarrow as pa
import pytest

from fogtrail.kernels import keys
from fogtrail.operators.mining import mine
from fogtrail.operators.sieve import BloomFilterPass, pairs_are_sparse
from tests import model, samples
from tests.comparing import assert_rows_equal


def make_sparse_lines(n: int) -> list[str]:
    """Lines over 300 items, which share items but seldom a pair."""
    pick = random.Random(5)
    return [
        ";".join(
            f"{eid}:{pick.randrange(150)},{pick.randrange(150, 300)}"
            for eid in range(2)
        )
        for _ in range(n)
    ]


SHARED_PATTERN_LINES = [
    "1:a,b,é;2:c;3:a,d",
    "4:a,b,é;6:c,d;7:a;9:c",
    "1:b;2:a,c;3:a,d,10,9",
    "1:10,9;2:a",
]
LONG_SEQUENCE_LINE = ";".join(f"{eid}:a,c" for eid in range(6))
SEQUENCES = samples.parse_sequences(
    *make_sparse_lines(40), *SHARED_PATTERN_LINES, LONG_SEQUENCE_LINE, prob=0.9
)


def rows(
    min_support: float, max_length: int = 20, allow_repeats: bool = False
) -> list[tuple]:
    patterns = model.mine(SEQUENCES, min_support, max_length, allow_repeats)
    return [
        (model.spell(pattern), model.length(pattern), support)
        for pattern, support in patterns.items()
    ]


@pytest.fixture
def passes(monkeypatch) -> list[tuple[int, int]]:
    """Treats a few pairs as very many sparse ones, and notes the first and last length of each sieved pass."""
    noted, supports = [], BloomFilterPass.supports

    def noting(sieved, parents, n_parents, length, last_length):
        found, covered = supports(sieved, parents, n_parents, length, last_length)
        noted.append((length, covered))
        return found, covered

    monkeypatch.setattr("fogtrail.operators.mining.SPARSE_PAIRS", 0)
    monkeypatch.setattr("fogtrail.operators.mining.SPARSE_PARENTS", 10)
    monkeypatch.setattr("fogtrail.operators.sieve.SPARSE_REPEATS", np.inf)
    monkeypatch.setattr(BloomFilterPass, "supports", noting)
    return noted


@pytest.mark.parametrize("allow_repeats", [False, True])
def test_only_repeated_pairs_are_summed_and_triples_need_no_pass(
    spark, monkeypatch, passes, allow_repeats
):
    monkeypatch.setattr("fogtrail.operators.sieve.packed_totals", None)
    found = mine(samples.database(spark, SEQUENCES), allow_repeats=allow_repeats)
    assert_rows_equal(found, rows(1.2, allow_repeats=allow_repeats))
    assert passes[0] == (2, 3) and found.where("length > 4").count()


@pytest.mark.parametrize("limit", ["AHEAD_STARTS", "AHEAD_SLICES"])
def test_triples_get_their_own_pass_where_they_are_too_many(
    spark, monkeypatch, passes, limit
):
    monkeypatch.setattr(f"fogtrail.kernels.sieve.{limit}", 0)
    assert_rows_equal(
        mine(samples.database(spark, SEQUENCES), max_length=3), rows(1.2, 3)
    )
    assert passes == [(2, 2), (3, 3)]


def test_sparse_pairs_respect_length_items_and_long_sequences(spark, limits, passes):
    assert_rows_equal(
        mine(samples.database(spark, SEQUENCES), max_length=2), rows(1.2, 2)
    )
    items = samples.create_patterns_df(spark, "ac").toDF("item")
    confined = [row for row in rows(1.2, 2) if set(row[0]) <= set("ac,|")]
    assert_rows_equal(
        mine(samples.database(spark, SEQUENCES), max_length=2, items=items), confined
    )
    with limits(whole_rows=10):
        assert_rows_equal(
            mine(samples.database(spark, SEQUENCES), 2.2, 3), rows(2.2, 3)
        )
    assert passes[:3] == [(2, 2)] * 3


def test_a_few_common_items_make_pairs_dense(spark):
    even, skewed = (
        spark.range(1000).selectExpr(f"{sql} AS support")
        for sql in ("2D", "IF(id < 3, 1000D, 2D)")
    )
    assert pairs_are_sparse(even, 10_000)
    assert not pairs_are_sparse(skewed, 10_000) and not pairs_are_sparse(
        even, 1_000_000
    )


def test_repeated_keys_are_found_across_portions_from_four_bytes_each(monkeypatch):
    monkeypatch.setattr(keys, "SORTED_KEYS", 700)
    drawn = np.random.default_rng(1).integers(1 << 35, size=9000, dtype=np.uint64)
    parts = [*np.split(drawn, 9), drawn[::90], np.repeat(drawn[1], 5000)]
    packed = pa.Table.from_batches(keys.pack(parts, 32, np.uint32))
    assert sum(map(len, packed["keys"].to_pylist())) <= 4 * (9000 + 100 + 2)
    found = pa.Table.from_batches(keys.repeated(packed.sort_by("bucket").to_batches(7)))
    assert found["code"].to_pylist() == sorted([*drawn[::90].tolist(), int(drawn[1])])
