import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fogtrail.llm import decontamination, qgrams
from fogtrail.llm.alignment import Spans, within_edit_distance
from fogtrail.llm.arrays import flatten_bytes
from fogtrail.llm.decontamination import decontaminate, find_leaks
from fogtrail.llm.qgrams import MatchRule, PassageIndex
from fogtrail.scaling.distribution import create_local_df
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    edit_distance,
    preserves_conflicting_columns,
    random_text,
)

SMALL_RULE = MatchRule(passage_chars=12, stride=5, edit_rate=0.2, q=2, min_chars=4)
ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_matches(texts, items, rule):
    texts, items = (
        [" ".join(re.findall(r"[^\W_]+", text.lower())) for text in side]
        for side in (texts, items)
    )
    for t, text in enumerate(texts):
        for i, item in enumerate(items):
            length = min(len(item), rule.passage_chars)
            starts = [*range(0, len(item) - length, rule.stride), len(item) - length]
            passages = [item[start : start + length] for start in starts]
            edits, neg_bytes = min(
                (edit_distance(passage, text, inside=True), -len(passage.encode()))
                for passage in passages
            )
            if length and edits <= rule.edits(length) * (length >= rule.min_chars):
                yield t, i, edits, -neg_bytes


def search(texts, items, rule):
    return list(
        zip(*PassageIndex(pa.array(items, pa.string()), rule).search(pa.array(texts)))
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("abÉé .", max_size=40), min_size=1, max_size=5),
    st.lists(st.text("abé ", max_size=24), max_size=4),
)
def test_qgram_search_has_no_false_negatives_or_positives(texts, items):
    assert search(texts, items, SMALL_RULE) == list(
        brute_force_matches(texts, items, SMALL_RULE)
    )


def test_search_matches_brute_force_with_small_hit_batches(monkeypatch):
    rng = random.Random(0)
    texts, items = (
        ["".join(rng.choices("abc", k=length)) for _ in range(8)]
        for length in (200, 14)
    )
    monkeypatch.setattr(qgrams, "HITS_AT_ONCE", 50)
    assert (
        search(texts, items, SMALL_RULE)
        == list(brute_force_matches(texts, items, SMALL_RULE))
        != []
    )


def test_banded_edit_distance_matches_full_dp():
    rng = random.Random(1)
    left = ["".join(rng.choices("abcdef", k=rng.randrange(120))) for _ in range(80)]
    right = [
        text[rng.randrange(30) :] + "".join(rng.choices("ab", k=rng.randrange(30)))
        for text in left
    ]
    spans = [Spans.of(*flatten_bytes(pa.array(side))) for side in (left, right)]
    distances = np.array(list(map(edit_distance, left, right)))
    assert (
        within_edit_distance(*spans, distances).all()
        and not within_edit_distance(*spans, distances - 1).any()
    )


def test_rejects_rule_with_trivial_qgram_lemma_bound():
    with pytest.raises(ValueError):
        MatchRule(edit_rate=0.2)


@pytest.mark.parametrize("share_bytes", [1 << 20, 400])
def test_finds_exact_fuzzy_and_partial_leaks_without_false_positives(
    spark, share_bytes
):
    first = random_text(1, 16)
    second = random_text(2, 60)
    third = random_text(3, 16)
    items = [
        (1, first),
        (1, first),
        (1, first + " xx"),
        (2, second),
        (None, third),
        (4, None),
        (5, ""),
        (6, "yes"),
    ]
    rows = [
        (1, f"{random_text(11, 20_000)} {first}"),
        (2, first.upper().replace(" ", ",\n ")),
        (
            3,
            f"{random_text(13, 30)} {first[:20]}q{first[20:50]}zz{first[50:]} {random_text(14, 30)}",
        ),
        (4, f"{second[100:260]}. {third}"),
        (5, f"{random_text(15, 30)} {second[:50]}"),
    ]
    documents_df = create_documents_df(spark, rows + EDGE_CASE_ROWS)
    benchmark_df = create_local_df(spark, items, ITEMS_SCHEMA)
    contaminated_rows = (
        find_leaks(documents_df, benchmark_df, share_bytes=share_bytes)
        .where("size(leaks) > 0")
        .collect()
    )
    leaks = {row.doc_id: {leak[:2] for leak in row.leaks} for row in contaminated_rows}
    assert leaks == {1: {(1, 0)}, 2: {(1, 0)}, 3: {(1, 3)}, 4: {(2, 0), (None, 0)}}
    clean_rows = decontaminate(
        documents_df, benchmark_df, share_bytes=share_bytes
    ).collect()
    assert Counter(row[:2] for row in clean_rows) == Counter(
        rows[4:] + EDGE_CASE_ROWS
    ) and preserves_conflicting_columns(clean_rows)


def test_finds_short_items_and_keeps_documents_with_only_trivial_matches(spark):
    question = "中国古代四大发明分别是什么以及它们对世界有什么影响"
    benchmark_df = create_local_df(
        spark,
        [(1, "Who wrote the novel Emma?"), (2, question), (3, "Yes"), (4, "7")],
        ITEMS_SCHEMA,
    )
    texts = [
        "Quiz: who wrote the novel 'Emma'",
        f"问题{question}吗",
        "yes, 7",
        "Who wrote the novel Dune?",
    ]
    documents_df = create_documents_df(spark, list(enumerate(texts)))
    leaks = {
        row.doc_id: list(map(tuple, row.leaks))
        for row in find_leaks(documents_df, benchmark_df).collect()
    }
    assert leaks == {0: [(1, 0, 24)], 1: [(2, 0, 75)], 2: [(3, 0, 3), (4, 0, 1)], 3: []}
    assert {
        row.doc_id for row in decontaminate(documents_df, benchmark_df).collect()
    } == {2, 3}


def test_large_benchmark_materializes_matches_without_text(spark, monkeypatch):
    materialized_dfs = []
    materialize = decontamination.materialize
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    benchmark_df = create_local_df(
        spark, [(i, random_text(i, 16)) for i in range(6)], ITEMS_SCHEMA
    )
    documents_df = create_documents_df(
        spark, [(i, random_text(i, 40)) for i in range(3, 50)] * 2
    )
    assert decontaminate(documents_df, benchmark_df, share_bytes=400).count() == 88
    assert len(materialized_dfs) > 1 and {
        tuple(df.columns) for df in materialized_dfs
    } == {("digest", "leaks")}
    assert sum(df.count() for df in materialized_dfs) == 3


def test_empty_benchmark_keeps_all_documents(spark):
    assert decontaminate(
        create_documents_df(spark, EDGE_CASE_ROWS),
        create_local_df(spark, [], ITEMS_SCHEMA),
    ).count() == len(EDGE_CASE_ROWS)
