"""Test conversation repair against a brute-force search over edit scripts. All turns are synthetic test data."""

import functools
import hashlib
import itertools
import random
import re
from pathlib import Path
from urllib.parse import urlparse

import pytest

from fogtrail.llm import turn_edits
from fogtrail.llm.conversations import repair_conversations
from fogtrail.llm.turn_edits import EditCosts
from fogtrail.scaling.distribution import create_local_df
from fogtrail.scaling.scratch import get_shared_folder
from tests.comparing import assert_rows_equal, format_schema

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
REPORT_SCHEMA = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, repaired_sha256 string"
)
ROLES = ["user", "assistant"] * 4 + [
    "system",
    "system",
    "tool",
    "User",
    "agent",
    "",
    None,
]
TEXTS = ["Hello.", "Why?\n", "No! \t", "It was", "日本語。", " ", " \x0b", "", None]


def detect_faults(turns):
    seen = set()
    for role, text in turns:
        stripped = text.rstrip(" \t\n\v\f\r")
        truncation_fault = None if stripped[-1:] in tuple(".!?") else "truncated"
        yield (
            "blank"
            if not stripped
            else "duplicate" if (role, text) in seen else truncation_fault
        )
        seen.add((role, text))


def brute_force_repair(turns, faults, costs=EditCosts()):
    """Return the optimal ``(cost, audit, repaired turns)`` by trying every edit and validating roles with a regex."""

    @functools.cache
    def repair_suffix(position, initials, n_inserted):
        if not re.fullmatch("s?(ua)*u?", initials):
            return None
        candidates = (
            [(0, "", ())]
            if position == len(turns) and re.fullmatch("(s?(ua)+)?", initials)
            else []
        )
        edits = [
            (costs.insert, "I", ((role, ""),))
            for role in ("user", "assistant")
            if n_inserted < 3
        ]
        if position < len(turns):
            edits.append((costs.delete, "D", ()))
            if faults[position] in (None, "truncated"):
                penalty, (role, text) = (
                    costs.truncated * bool(faults[position]),
                    turns[position],
                )
                edits.append((penalty, "K", ((role, text),)))
                edits += [
                    (penalty + costs.rerole, "R", ((new_role, text),))
                    for new_role in ("user", "assistant")
                ]
        for cost, op, added in edits:
            next_initials = (
                initials + "".join(role[:1] or "?" for role, _ in added)
            ).replace("uaua", "ua")
            if suffix := repair_suffix(
                position + (op != "I"), next_initials, (n_inserted + 1) * (op == "I")
            ):
                candidates.append((cost + suffix[0], op + suffix[1], added + suffix[2]))
        return min(candidates, default=None)

    # Fill the cache from the last turn backward to limit recursion depth on long conversations.
    return [repair_suffix(position, "", 0) for position in range(len(turns), -1, -1)][
        -1
    ]


def compute_expected_repairs(rows):
    """Yield the report row and repaired turns for each conversation in ``conv_id, turn, role, text`` rows."""
    for conv_id in {row[0] for row in rows}:
        conv_rows = [
            (turn is not None, turn or 0, role or "", text or "")
            for c, turn, role, text in rows
            if c == conv_id
        ]
        turns, turn_numbers = [row[2:] for row in sorted(conv_rows)], {
            row[1] for row in conv_rows if row[0]
        }
        faults = list(detect_faults(turns))
        cost, audit, repaired = brute_force_repair(turns, faults)
        gaps = (
            min(
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers), 2**63 - 1
            )
            if turn_numbers
            else 0
        )
        illegal = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au")
            for a, b in itertools.pairwise(turns)
        )
        digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        yield (
            conv_id,
            gaps,
            *map(faults.count, turn_edits.FAULTS),
            illegal,
            cost,
            audit,
            digest,
        ), repaired


def random_rows(conv_id, n_turns, seed):
    rng = random.Random(seed)
    turn_numbers = [*range(n_turns + 2), None]
    texts = TEXTS + [f"Sentence {i}{'.' * (i % 4 > 0)}" for i in range(3 * n_turns)]
    return [
        (conv_id, rng.choice(turn_numbers), rng.choice(ROLES), rng.choice(texts))
        for _ in range(n_turns)
    ]


ROWS = [row for i in range(120) for row in random_rows(i, i % 12, i)] + random_rows(
    500, 300, 0
)
ROWS += random_rows(None, 5, 1) + [
    (2**63 - 1, turn, "user", "Far.") for turn in (-(2**63), 2**63 - 1)
]
ROWS += [
    (501, 2**60 + 1, "user", "long " * 200_000),
    (501, 2**60 + 3, "assistant", "Yes."),
    (501, None, None, None),
]


def table(spark, rows):
    conflicting_columns = (
        f"'mine' AS {name}" for name in ("fault", "copy", "edit", "cost", "step")
    )
    return (
        create_local_df(spark, rows, SCHEMA)
        .repartition(3)
        .selectExpr("*", *conflicting_columns)
    )


@pytest.mark.parametrize(
    "costs",
    [
        EditCosts(),
        EditCosts(1, 1, 1, 0),
        EditCosts(9, 20, 2, 5),
        EditCosts(2, 1, 30, 1),
    ],
    ids=str,
)
def test_planner_finds_lexicographically_first_min_cost_script(costs):
    turn_types = [(role, fault) for role in "suat" for fault in (None, "truncated")] + [
        ("u", "blank")
    ]
    advance = functools.cache(functools.partial(turn_edits.advance, costs))
    long_conversations = (
        random.Random(seed).choices(turn_types, k=30) for seed in range(100)
    )
    for conversation in itertools.chain(
        *(itertools.product(turn_types, repeat=n) for n in range(4)), long_conversations
    ):
        frontier = turn_edits.INITIAL_FRONTIER
        backpointers = []
        for role, fault in conversation:
            frontier, backpointer = advance(frontier, role, fault)
            backpointers.append(backpointer)
        start_state, steps = turn_edits.trace_back(
            backpointers, turn_edits.find_best_final_state(costs, frontier)
        )
        _, audit, _ = brute_force_repair(
            [(role, "") for role, _ in conversation],
            [fault for _, fault in conversation],
            costs,
        )
        assert (start_state, "".join(edit for _, edit, _ in steps)) == (
            turn_edits.START,
            audit.replace("I", ""),
        )
        assert max(backpointers, default=0) < 1 << 16


@pytest.mark.parametrize("held_chars", [1 << 24, 2000, 1])
def test_report_and_repaired_turns_match_brute_force_across_spill_thresholds(
    spark, held_chars
):
    repair = repair_conversations(table(spark, ROWS), held_chars=held_chars)
    expected = list(compute_expected_repairs(ROWS))
    assert_rows_equal(repair.report(), [report for report, _ in expected])
    expected_turns = [
        (report[0], index, *turn)
        for report, repaired in expected
        for index, turn in enumerate(repaired)
    ]
    assert_rows_equal(repair.conversations(), expected_turns)
    assert not list(Path(urlparse(get_shared_folder(spark)).path).glob("turns-*"))


def test_script_records_details_of_each_edit(spark):
    rows = [
        (7, 0, "system", "Be brief."),
        (7, 2, "assistant", "Hi."),
        (7, 2, "assistant", "Hi."),
    ]
    rows += [(7, 3, "user", "2 + 2"), (7, 4, "tool", "4.")]
    assert [
        tuple(row)[1:]
        for row in repair_conversations(table(spark, rows)).script().collect()
    ] == [
        (0, 0, "K", 0, None, 0, "system", "system", "Be brief."),
        (1, 1, "I", 3, None, None, None, "user", ""),
        (2, 2, "K", 0, None, 2, "assistant", "assistant", "Hi."),
        (3, None, "D", 4, "duplicate", 2, "assistant", "assistant", "Hi."),
        (4, 3, "K", 3, "truncated", 3, "user", "user", "2 + 2"),
        (5, 4, "R", 3, None, 4, "tool", "assistant", "4."),
    ]


def test_repairs_large_conversation_with_single_shuffle(spark):
    columns = (
        "'giant' AS conv_id",
        "id AS turn",
        "IF(id % 2 = 0, 'user', 'assistant') AS role",
        "id || '.' AS text",
    )
    turns_df = spark.range(20_000).where("id != 9000").selectExpr(*columns)
    report_df = repair_conversations(turns_df, held_chars=1 << 18).report()
    assert (
        report_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    (row,) = report_df.collect()
    assert (row.conv_id, row.gaps, row.illegal, row.cost) == ("giant", 1, 1, 3)
    assert row.audit == "K" * 9000 + "I" + "K" * 10_999


def test_empty_input_returns_empty_outputs(spark):
    repair = repair_conversations(table(spark, []))
    assert (
        format_schema(repair.report()) == REPORT_SCHEMA
        and format_schema(repair.conversations()) == SCHEMA
    )
    assert repair.report().collect() == repair.conversations().collect() == []


def test_rejects_zero_edit_cost():
    with pytest.raises(ValueError, match="must cost"):
        EditCosts(insert=0)
