"""End-to-end tests for the built-in queries and the corpus pipeline."""

import hashlib
import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from fogtrail.llm import queries
from fogtrail.llm.qgrams import MatchRule
from fogtrail.llm.tables import SCHEMAS, read_corpus_table
from fogtrail.scaling.distribution import create_local_df
from fogtrail.sources.tables import write_table
from tests.comparing import assert_rows_equal, format_schema
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    preserves_conflicting_columns,
    random_text,
    replace_random_words,
)
from tests.llm.test_decontamination import brute_force_matches as plain_leaks
from tests.llm.test_near_duplicates import (
    is_near_duplicate,
    reference_connected_components,
)
from tests.llm.test_packing import make_reference_encoder
from tests.llm.test_pseudonyms import reference_encrypt_word
from tests.llm.test_templates import make_site_page
from tests.llm.test_toxicity import make_toxic_text

OUTPUT_SCHEMAS = {
    queries.pack_documents: (
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    ),
    queries.find_benchmark_leaks: (
        "doc_id bigint, contaminated boolean, n_items int, item_id bigint, edits bigint, n_bytes bigint"
    ),
    queries.pseudonymize_documents: "doc_id bigint, text string, n_replaced int",
    queries.score_toxicity: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.score_quality: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.export_token_files: "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    queries.group_near_duplicates: "doc_id bigint, class_id bigint, is_duplicate boolean",
    queries.extract_articles: "page_id bigint, url string, text string, n_chars bigint",
    queries.score_fluency: (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double"
    ),
    queries.remove_repeated_passages: (
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    ),
    corpus_pipeline.run: (
        "sequence_id bigint, n_tokens bigint, ids binary, offsets array<bigint>, doc_ids array<bigint>, "
        "starts array<bigint>"
    ),
}

# The email address is synthetic test data.
ITEM = random_text(2000, 12)
ADDRESS = "ann@example.com"
SYNTHETIC_ROWS = [
    (i, make_toxic_text(i) if i % 5 == 0 else random_text(i, 60)) for i in range(200)
]
SYNTHETIC_ROWS += [
    (300, replace_random_words(random_text(1, 60), 1, 0)),
    (301, f"{random_text(301, 40)} {ITEM}"),
    (302, f"to {ADDRESS}"),
]
LABELS = [(i, int(i % 5 == 0), int(i % 5 > 0)) for i in range(150)]
ROWS = (
    SYNTHETIC_ROWS
    + EDGE_CASE_ROWS[:5]
    + [(950, random_text(2, 60)), (951, random_text(951, 900))]
)
TEXTS = {doc_id: text or "" for doc_id, text in ROWS}
PAGES = [
    (
        i,
        f"http://a.example/{i}",
        make_site_page(i, [random_text(i, 30), "é &amp; 🙂"[: 9 * (i % 2)]]),
    )
    for i in range(40)
]


def write_tables(spark, output_dir, **rows_by_table):
    for name, schema in SCHEMAS.items():
        create_local_df(spark, rows_by_table.get(name, []), schema).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    tables = dict(
        documents=ROWS,
        labels=LABELS,
        benchmark=[(1, ITEM)],
        pages=[*PAGES, (99, None, None)],
    )
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), **tables)


@pytest.fixture(autouse=True)
def made_up_secret(monkeypatch):
    monkeypatch.setenv(queries.KEY_VARIABLE, "key")


@pytest.mark.parametrize("query", OUTPUT_SCHEMAS, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(spark, empty_dir, query):
    result_df = query(spark, empty_dir)
    assert (
        format_schema(result_df) == OUTPUT_SCHEMAS[query] and result_df.collect() == []
    )


def test_toxicity_meets_f1_threshold_on_held_out_sample_data(spark, data_root):
    sample_dir = f"{data_root}/sf0.01"
    predictions = queries.score_toxicity(spark, sample_dir).where("held_out")
    predictions = predictions.join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    ).collect()
    f1 = (
        2
        * sum(row.toxic * row.predicted for row in predictions)
        / sum(row.toxic + row.predicted for row in predictions)
    )
    assert f1 >= 0.9


def fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize(
    "query, n_folds, held",
    [(queries.score_toxicity, 4, 2), (queries.score_quality, 5, 0)],
    ids=["toxicity", "quality"],
)
def test_flipping_held_out_labels_does_not_change_scores(
    spark, corpus_dir, tmp_path, query, n_folds, held
):
    flipped_labels = [
        (i, *(label ^ (fold(i, n_folds) == held) for label in labels))
        for i, *labels in LABELS
    ]
    actual = query(spark, corpus_dir).collect()
    assert_rows_equal(
        actual,
        query(
            spark, write_tables(spark, tmp_path, documents=ROWS, labels=flipped_labels)
        ),
    )
    assert_rows_equal(
        [row[:2] for row in actual], [(i, fold(i, n_folds) == held) for i in TEXTS]
    )
    assert len({row.score for row in actual}) > 1 and all(
        row.predicted == (row.score >= 0.3) for row in actual
    )


def test_benchmark_leaks_match_brute_force_alignment(spark, corpus_dir):
    leaks = {
        list(TEXTS)[text_index]: match_stats
        for text_index, _, *match_stats in plain_leaks(
            TEXTS.values(), [ITEM], MatchRule()
        )
    }
    expected = [
        (i, True, 1, 1, *leaks[i]) if i in leaks else (i, False, 0, None, None, None)
        for i in TEXTS
    ]
    assert_rows_equal(queries.find_benchmark_leaks(spark, corpus_dir), expected)
    assert leaks.keys() == {301}


def test_only_email_address_is_pseudonymized(spark, corpus_dir):
    expected = [
        (
            i,
            text and text.replace(ADDRESS, reference_encrypt_word(ADDRESS)),
            int(i == 302),
        )
        for i, text in ROWS
    ]
    assert_rows_equal(queries.pseudonymize_documents(spark, corpus_dir), expected)


def test_missing_secret_falls_back_to_random_session_key(spark, monkeypatch):
    monkeypatch.delenv(queries.KEY_VARIABLE)
    keys = []
    for _ in range(2):
        with pytest.warns(UserWarning, match="no other session"):
            keys += [queries.get_pseudonym_key(spark), queries.get_pseudonym_key(spark)]
        spark.conf.unset(queries.KEY_SETTING)
    assert keys[0] == keys[1] != keys[2]


def test_token_files_match_reference_tokenizer_in_doc_id_order(spark, corpus_dir):
    encode = make_reference_encoder("word_bpe_49k.json")
    expected = []
    start = 0
    for doc_id, text in sorted(TEXTS.items()):
        ids = np.array([*encode(text), 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows_equal(queries.export_token_files(spark, corpus_dir), expected)


def test_duplicate_classes_match_all_pairs_comparison(spark, corpus_dir):
    words = {i: set(text.split()) for i, text in TEXTS.items()}
    candidates = [
        (a, b)
        for a in TEXTS
        for b in TEXTS
        if a < b and 2 * len(words[a] & words[b]) > len(words[a])
    ]
    edges = [(a, b) for a, b in candidates if is_near_duplicate(TEXTS[a], TEXTS[b])] + [
        (900, 901)
    ]
    expected = [
        (i, class_id, i != class_id)
        for i, class_id in reference_connected_components(TEXTS, edges).items()
    ]
    assert_rows_equal(queries.group_near_duplicates(spark, corpus_dir), expected)
    assert len(edges) == 3


def test_extracted_articles_match_source_text(spark, corpus_dir):
    texts = {i: random_text(i, 30) + "\né & 🙂" * (i % 2) for i in range(40)}
    expected = [(i, url, texts[i], len(texts[i])) for i, url, _ in PAGES]
    assert_rows_equal(
        queries.extract_articles(spark, corpus_dir), [*expected, (99, None, "", 0)]
    )


def test_fluency_baseline_matches_unigram_counts_from_training_folds(spark, corpus_dir):
    tokens_by_doc = {
        i: [*text.encode().lower().split(), None] for i, text in TEXTS.items()
    }
    counts = Counter(
        token for i, tokens in tokens_by_doc.items() if fold(i, 10) for token in tokens
    )
    n_train_tokens, expected = counts.total(), []
    for i, tokens in tokens_by_doc.items():
        base_score = sum(
            math.log10(
                (counts[token] + 0.1) / (n_train_tokens + 0.1 * (len(counts) + 1))
            )
            for token in tokens
        )
        expected.append(
            (
                i,
                not fold(i, 10),
                len(tokens),
                sum(token in counts for token in tokens),
                n_train_tokens,
                base_score,
            )
        )
    assert_rows_equal(queries.score_fluency(spark, corpus_dir).drop("score"), expected)


def test_removed_passages_match_sliding_window_reference(spark, corpus_dir):
    seen, expected = set(), []
    for doc_id, text in sorted(TEXTS.items()):
        data = text.encode()
        windows = [data[i : i + 50] for i in range(len(data) - 49)]
        removed = {
            i + offset
            for i, window in enumerate(windows)
            if window in seen
            for offset in range(50)
        }
        kept_sha256 = hashlib.sha256(
            bytes(byte for i, byte in enumerate(data) if i not in removed)
        ).hexdigest()
        expected.append(
            (
                doc_id,
                len(data),
                len(removed),
                sum(i - 1 not in removed for i in removed),
                kept_sha256,
            )
        )
        seen.update(windows)
    assert_rows_equal(queries.remove_repeated_passages(spark, corpus_dir), expected)
    assert any(n_removed for _, _, n_removed, *_ in expected)


def test_each_pipeline_stage_drops_only_expected_documents(spark, corpus_dir, tmp_path):
    docs_df = create_documents_df(spark, SYNTHETIC_ROWS + EDGE_CASE_ROWS)
    input_dtypes, rows, dropped_ids_by_stage = docs_df.dtypes, docs_df.collect(), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = write_table(stage(spark, docs_df, corpus_dir), f"{tmp_path}/{name}")
        previous_rows, rows = rows, docs_df.collect()
        dropped_ids_by_stage[name] = {row.doc_id for row in previous_rows} - {
            row.doc_id for row in rows
        }
        assert docs_df.dtypes == input_dtypes and preserves_conflicting_columns(rows)
    assert list(dropped_ids_by_stage.values()) == [
        set(range(0, 200, 5)),
        {300, 901},
        {301},
        set(),
    ]
    sequences = corpus_pipeline.pack(spark, docs_df, corpus_dir).collect()
    packed_doc_ids = (
        doc_id
        for row in sequences
        for doc_id, start in zip(row.doc_ids, row.starts)
        if start == 0
    )
    assert Counter(packed_doc_ids) == Counter(row.doc_id for row in rows)
    dates_df = create_documents_df(spark, [(1, "May 1, 1987"), (2, None)]).selectExpr(
        "*", "7 AS n_chars"
    )
    pseudonymized_rows = corpus_pipeline.replace_personal_data(
        spark, dates_df, corpus_dir
    ).collect()
    assert all(
        row.n_chars == (len(row.text) if row.text else 7) for row in pseudonymized_rows
    )


def test_pipeline_output_contains_token_ids_of_cleaned_documents(spark, corpus_dir):
    pieces_by_doc = defaultdict(dict)
    encode = make_reference_encoder("byte_bpe_50k.json")
    for row in corpus_pipeline.run(spark, corpus_dir).collect():
        ids = np.frombuffer(row.ids, "<u2")
        assert len(ids) == row.n_tokens <= 1024
        for doc_id, start, piece in zip(
            row.doc_ids, row.starts, np.split(ids, row.offsets[1:])
        ):
            pieces_by_doc[doc_id][start] = piece.tolist()
    clean_doc_ids = TEXTS.keys() - {*range(0, 200, 5), 300, 301, 901, 950}
    actual = {
        doc_id: sum((pieces[start] for start in sorted(pieces)), [])
        for doc_id, pieces in pieces_by_doc.items()
    }
    assert actual == {
        i: [*encode(TEXTS[i].replace(ADDRESS, reference_encrypt_word(ADDRESS))), 2]
        for i in clean_doc_ids
    }
