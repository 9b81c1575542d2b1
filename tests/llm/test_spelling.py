"""Test spelling variant grouping against a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from fogtrail.llm import spelling
from fogtrail.llm.alignment import Spans
from fogtrail.llm.neighbourhoods import (
    generate_candidate_pairs,
    to_code_points,
    find_single_edit_positions,
    reduce_alphabet,
    reduced_forms,
)
from fogtrail.llm.spelling import count_words, group_variants, extract_word_occurrences
from fogtrail.scaling.distribution import create_local_df
from tests.comparing import assert_rows_equal, format_schema
from tests.llm.samples import CONFLICTING_COLUMNS, create_documents_df, edit_distance

OUTPUT_SCHEMA = (
    "word string, form string, root string, n bigint, n_near bigint, form_n bigint"
)


def is_within_one_edit(word, other):
    shorter, longer = sorted((word, other), key=len)
    if len(longer) - len(shorter) > 1 or word == other:
        return False
    edit_pos = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return shorter[edit_pos + (len(shorter) == len(longer)) :] == longer[edit_pos + 1 :]


def reference_spelling_groups(counts, dominance=10):
    neighbours = {
        word: [other for other in counts if is_within_one_edit(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    forms = {
        word: other
        for word, other in top_neighbour.items()
        if counts[other] >= dominance * counts[word]
    }
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        yield word, forms.get(word), root, n, len(neighbours[word]), counts.get(
            forms.get(word)
        )


def random_word_counts(seed, n_words, alphabet="abcé𝔸", length_range=(1, 6)):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(*length_range)))
        for _ in range(n_words)
    )
    return {word: rng.choice([1, 2, 10, 20, 100, 1000]) for word in words}


def create_vocabulary_df(spark, rows):
    conflicting_exprs = (
        f"'mine' AS `{name}`"
        for name in [*CONFLICTING_COLUMNS, "slot", "reduced", "form", "root"]
    )
    return (
        create_local_df(spark, list(rows), "word string, n bigint")
        .repartition(3)
        .selectExpr("*", *conflicting_exprs)
    )


@pytest.mark.parametrize("n_symbols", [1, 2, 8])
def test_candidates_are_pairs_with_reduced_forms_within_one_edit(n_symbols):
    words = pa.array(list(random_word_counts(0, 150, "abcdefgh")))
    code_points = to_code_points(words)
    forms = reduced_forms(words, n_symbols).to_pylist()
    indices = np.arange(len(words))
    reduced = Spans(
        reduce_alphabet(code_points.symbols, n_symbols),
        code_points.starts,
        code_points.lengths,
    )
    batches = generate_candidate_pairs(
        reduced, indices % 2, indices, indices, n_symbols, code_points.lengths
    )
    pairs = itertools.product(indices.tolist(), repeat=2)
    expected = [
        (a, b)
        for a, b in pairs
        if a % 2 == b % 2 and edit_distance(forms[a], forms[b]) <= 1
    ]
    assert (
        sorted(
            pair
            for batch in batches
            for pair in zip(*(side.tolist() for side in batch))
        )
        == expected
    )


def test_verification_accepts_exactly_one_edit():
    words = [
        "".join(letters)
        for n in range(1, 6)
        for letters in itertools.product("aß", repeat=n)
    ]
    left, right = np.divmod(np.arange(len(words) ** 2), len(words))
    code_points = to_code_points(pa.array(words))
    accepted = (
        find_single_edit_positions(code_points.take(left), code_points.take(right)) >= 0
    )
    assert accepted.tolist() == [
        edit_distance(words[a], words[b]) == 1 for a, b in zip(left, right)
    ]


@pytest.mark.parametrize(
    "options",
    [{}, {"n_symbols": 2, "slot_bytes": 2000}],
    ids=["roomy", "halved and tiled"],
)
def test_forms_roots_and_counts_match_brute_force(spark, options):
    counts = random_word_counts(1, 700) | {
        "commonprefix" + word: n for word, n in random_word_counts(2, 200).items()
    }
    counts |= {"z" * (10 + i): 10**i for i in range(19)} | {
        "y" * 8: 2**63 - 1,
        "y" * 9: 2**63 - 1,
    }
    counts |= {
        "a" * 20_000: 50,
        "a" * 19_999: 5,
        "a" * 10_000 + "b" + "a" * 9_999: 2,
        "b" + "a" * 20_000: 6,
    }
    invalid_rows = [(None, 5), ("", 500), ("qq", None), ("qqq", 0)]
    assert_rows_equal(
        group_variants(
            create_vocabulary_df(spark, [*counts.items(), *invalid_rows]), **options
        ),
        list(reference_spelling_groups(counts)),
    )


def test_groups_variants_without_broadcast_joins(spark, limits):
    counts = random_word_counts(3, 200)
    with limits(broadcast_bytes=0):
        assert_rows_equal(
            group_variants(create_vocabulary_df(spark, counts.items()), dominance=1.5),
            list(reference_spelling_groups(counts, 1.5)),
        )


def test_common_prefix_does_not_skew_slot_sizes(spark):
    words = [
        "sharedbyallofthem" + "".join(suffix)
        for suffix in itertools.product("abcdefgh", repeat=4)
    ]
    table = pa.table(
        {
            "word": words,
            "n": [1] * len(words),
            "reduced": reduced_forms(pa.array(words), 8),
        }
    )
    slot_sizes_df = (
        spelling._slots(spark.createDataFrame(table), slot_bytes=8000)
        .groupBy("slot")
        .count()
    )
    assert slot_sizes_df.selectExpr("max(count)").first()[0] < 200


def test_words_are_maximal_runs_with_only_ascii_lowercased(spark):
    rows = [
        (1, "ÉCOLE école-Schule2Schule, ab Straße×2 слово"),
        (1, "Schule"),
        (None, "schule"),
        (2, None),
        (3, ""),
    ]
    occurrences_df = extract_word_occurrences(
        create_documents_df(spark, rows), min_length=3
    )
    assert_rows_equal(
        count_words(occurrences_df),
        [("École", 1), ("école", 1), ("schule", 4), ("straße×", 1)],
    )
    assert_rows_equal(
        count_words(occurrences_df, min_length=6, min_count=2), [("schule", 4)]
    )


def test_empty_vocabulary_returns_no_groups(spark):
    result_df = group_variants(create_vocabulary_df(spark, []))
    assert format_schema(result_df) == OUTPUT_SCHEMA and result_df.collect() == []


def test_rejects_dominance_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="dominance"):
        group_variants(create_vocabulary_df(spark, []), dominance=1)
