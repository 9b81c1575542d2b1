"""Synthetic text and the edge-case rows that every corpus operator must handle."""

from __future__ import annotations

import random

from fogtrail.scaling.distribution import create_local_df

SYLLABLES = "ba be bi co da de el en fa gi ho in ka la le mi mo na or pe qui ra re sa so ta ti un vé wa".split()
VOCABULARY = [a + b + c for a in SYLLABLES for b in SYLLABLES for c in ("", "n", "st")]

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "row part digest node leaks host block count".split()


def random_text(seed: int, n_words: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n_words))


def replace_random_words(text: str, n_words: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_words):
        words[index] = f"new{rng.random()}".replace(".", "")
    return " ".join(words)


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \n\t "),
    (903, "…¡!"),
    (904, "日本語 🙂 İ ǅ e\u0301 \x00 <|endoftext|>"),
    (905, random_text(905, 30_000)),
    (906, "a" * 20_000),
    (907, random_text(907, 40)),
    (907, random_text(907, 40)),
    (907, random_text(908, 40)),
    (None, random_text(909, 40)),
    (None, None),
    (-(2**63), random_text(910, 20)),
    (2**63 - 1, random_text(911, 20)),
]


def create_documents_df(spark, rows):
    """Create a multi-partition DataFrame from ``doc_id, text`` rows and add the conflicting columns."""
    df = create_local_df(spark, rows, "doc_id bigint, text string").repartition(3)
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def preserves_conflicting_columns(rows) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def edit_distance(pattern, text, inside: bool = False) -> int:
    """Compute Levenshtein distance over the full DP matrix, as a reference for the banded implementation."""
    row = [0 if inside else j for j in range(len(text) + 1)]
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row) if inside else row[-1]
