"""Small test datasets. All data is synthetic, including the malformed lines."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fogtrail.operators.sequences import SequenceDatabase
from fogtrail.scaling.distribution import create_local_df
from tests import model

START_TIME = datetime(2025, 3, 3)
GATEWAY_SID = 4_000_000_001

# Sort order edge cases: "10" sorts before "9", and the full-width letter sorts before the emoji in UTF-8 but not UTF-16.
ITEMS = [
    "10",
    "9",
    "Aa",
    "BB",
    "low oil",
    "t(2)*",
    "Ｆ",
    "\U0001f525",
    "null",
    "tür",
    "tür",
    "x'\\",
]

WATCHLIST = [
    *(
        "10",
        "9,10",
        "10,9,9",
        "10|9",
        "9|9",
        "10|9|10",
        "10,9|Aa",
        "Aa|10,9",
        "ghost",
        "10|ghost",
        "10|9|ghost",
    ),
    *(
        "\U0001f525,Ｆ",
        "p|q,r|s",
        "p|s",
        "u|v|w",
        "10|9|Aa|BB|10|9",
        " 10|9",
        "",
        "10|",
        "10||9",
        ",9",
        None,
    ),
]

SEQUENCE_LINES = [
    *(
        "2:b;1:a",
        "1:a,a;2:b",
        "1:a;01:b;+1:c",
        "-7:a;;",
        "1:a,,;2:b:junk",
        "1: a;2:a ",
        "2147483647:a",
    ),
    *(
        None,
        "",
        "   ",
        "\t",
        ";",
        ";1:a",
        "1:a;;2:b",
        "x:a",
        "7.0:a",
        " 1:a",
        "2147483648:a",
        "١:a",
    ),
    *("1", "1:", "1:,a", "1:a,,b", "1::a", "1:a|b", "1:a\r", "1:a\n2:b"),
]

TRIPLE_LINES = [
    *("07 1 a", "7 01 b", "7 +1 c extra", "7 -1 a", "7 1 a\tb", "s,1 2 a", "7 3 a |"),
    *(
        None,
        "",
        "  ",
        "sid eid item",
        "7 1",
        "7  1 a",
        " 1 a",
        "7 1  a",
        "7\t1\ta",
        "7 7.0 a",
        "7 2147483648 a",
    ),
    *("7 1 a,b", "7 1 a|b", "7 1 a:b", "7 1 a;b", "7 1 a \r", "7 1 a\n7 2 b"),
]

TIMESTAMP_TYPE = pa.timestamp("us")
LINE_SCHEMA = {"line_id": pa.int64(), "file_name": pa.string(), "line": pa.string()}
EVENT_STRUCT = pa.struct(
    {"eid": pa.int64(), "items": pa.list_(pa.string()), "prob": pa.float64()}
)
TABLE_SCHEMAS = {
    "observations": dict(
        sid="int64",
        eid="int64",
        item="string",
        prob="double",
        observed_at=TIMESTAMP_TYPE,
        received_at=TIMESTAMP_TYPE,
    ),
    "triple_lines": LINE_SCHEMA,
    "sequence_lines": LINE_SCHEMA,
    "sequence_records": dict(record_id="int64", event_list=pa.list_(EVENT_STRUCT)),
    "event_reviews": dict(
        review_id="int64",
        sid="int64",
        eid="int64",
        verdict="string",
        new_prob="double",
        reviewed_at=TIMESTAMP_TYPE,
    ),
    "subjects": dict(sid="int64", cohort="string", failed="int32"),
    "pattern_lookups": dict(lookup_id="int64", sid="int64", pattern="string"),
    "watchlist": dict(pattern_id="int64", pattern="string"),
    "item_catalog": dict(item="string", category="string", severity="string"),
    "events": dict(user_id="int64", ts=TIMESTAMP_TYPE, event_type="string"),
    "orders": dict(o_orderkey="int64", o_custkey="int64", o_orderdate=TIMESTAMP_TYPE),
    "lineitem": dict(l_orderkey="int64", l_partkey="int64"),
    "part": dict(p_partkey="int64", p_type="string"),
}


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    columns = TABLE_SCHEMAS[table_name]
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        ),
        path,
    )


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> None:
    """Write every table to Parquet. Tables missing from ``tables`` are written with no rows."""
    for name in TABLE_SCHEMAS:
        write_rows(output_dir / f"{name}.parquet", name, tables.get(name, []))


def parse_sequences(*lines: str, prob: float = 0.5) -> dict:
    return model.group(
        (sid, eid, item, prob)
        for sid, line in enumerate(lines)
        for eid, item in model.parse_sequence_line(line)[1]
    )


def random_sequences(
    seed: int, n: int = 14, items: str = "abc", most_events: int = 8
) -> dict:
    """Generate random sequences short enough to enumerate their possible worlds."""
    rng = random.Random(seed)
    return model.group(
        (sid, eid, item, prob)
        for sid in range(n)
        for eid in rng.sample(range(-5, 10), 1 + sid % most_events)
        for prob in [rng.choice([1.0, 0.5, 0.3, 0.9, 0.05])]
        for item in rng.choices(items, k=2)
    )


def create_items_df(spark: SparkSession, sequences: dict) -> DataFrame:
    rows = [
        (sid, e.eid, item, e.prob)
        for sid, sequence in sequences.items()
        for e in sequence
        for item in e.items
    ]
    return create_local_df(
        spark, rows, "sid bigint, eid bigint, item string, prob double"
    )


def database(spark: SparkSession, sequences: dict) -> SequenceDatabase:
    return SequenceDatabase.from_rows(create_items_df(spark, sequences))


def create_patterns_df(spark: SparkSession, patterns) -> DataFrame:
    return create_local_df(
        spark, [(pattern,) for pattern in patterns], "pattern string"
    )


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for all tables, with injected patterns, one long sequence, nulls, duplicates and malformed values."""
    rng = random.Random(seed)
    observations = _make_observations(rng)
    event_keys = sorted({row[:2] for row in observations if None not in row[:2]})
    sids = [*range(-2, 70), GATEWAY_SID]

    reviews = [
        (
            i,
            *rng.choice([*event_keys[::4], (999, 1)]),
            verdict,
            rng.choice([0.25, 1.0, 0.0, 1.5, math.nan, None]),
            reviewed_at,
        )
        for i in range(260)
        for verdict in [
            rng.choice(
                [
                    "confirm",
                    "confirm",
                    "reject",
                    "rescore",
                    "rescore",
                    "CONFIRM",
                    "unsure",
                    None,
                ]
            )
        ]
        for reviewed_at in [START_TIME + timedelta(rng.randrange(3))]
    ]
    sequences = [_story(rng, sid) for sid in range(40)]
    lines = [
        ";".join(f"{eid}:{','.join(items)}" for eid, items, _ in sequence)
        for sequence in sequences
    ]
    triples = [
        f"{sid} {eid} {item}"
        for sid, sequence in enumerate(sequences)
        for eid, items, _ in sequence
        for item in items
    ]
    edge_case_events = [
        None,
        *(
            (None, ["p"], 0.5),
            (1, None, 0.5),
            (1, [], 0.9),
            (2, [None, "", "a|b", "p", "p"], 0.5),
            (2, ["10"], 0.75),
        ),
        *(
            (2, ["a,b"], 1.0),
            (3, ["q"], 0.0),
            (3, ["q"], 1.5),
            (3, ["q"], math.nan),
            (3, ["q"], None),
        ),
    ]
    records = [
        None,
        [],
        [None],
        *(
            sequence[::-1] + rng.sample(edge_case_events, 3)
            for sequence in sequences * 2
        ),
    ]
    return {
        "observations": observations,
        "event_reviews": reviews + reviews[:9],
        "sequence_lines": _make_line_rows(rng, lines + lines[:3] + SEQUENCE_LINES),
        "triple_lines": _make_line_rows(rng, triples + triples[:9] + TRIPLE_LINES),
        "sequence_records": list(enumerate(records)),
        "subjects": [
            (
                sid,
                rng.choice(["mill", "mill", "Mill", None]),
                [1, 0, 0, 1, 0, None, 2][sid % 3 + 3 * (sid % 7 == 0)],
            )
            for sid in sids[3:]
        ],
        "pattern_lookups": [
            (
                i,
                rng.choice([*sids[:25], None, 999, *[GATEWAY_SID] * 9]),
                rng.choice(WATCHLIST),
            )
            for i in range(300)
        ],
        "watchlist": list(enumerate(WATCHLIST + ["10|9"])),
        "item_catalog": [
            *(
                ("p", "pump", "info"),
                ("q", "pump", None),
                ("r", "a,b", "FAULT"),
                ("s", "seal", "fault"),
                ("u", "", "warn"),
            ),
            *(
                ("v", None, "fault"),
                ("w", "seal", "fault"),
                ("10", "Pump", "info"),
                ("9", "other", "fault"),
            ),
        ],
        "events": [
            (
                rng.choice([None, *range(-3, 9)]),
                rng.choice(
                    [None, *[START_TIME + timedelta(hours=rng.randrange(72))] * 9]
                ),
                event_type,
            )
            for event_type in rng.choices(
                ["view", "view", "click", "buy", "", "a|b", None], k=250
            )
        ],
        "orders": [
            (
                i,
                rng.choice([None, *range(8)]),
                rng.choice([None, *[START_TIME + timedelta(hours=7 * (i % 40))] * 9]),
            )
            for i in range(110)
        ],
        "lineitem": [
            (rng.randrange(115), rng.choice([None, *range(9)])) for _ in range(500)
        ],
        "part": list(
            enumerate(["TIN", "TIN", "BRASS", "BRASS", "STEEL", "", "A,B", None])
        ),
    }


def _story(rng: random.Random, sid: int) -> list[tuple]:
    """Generate one device's ``(eid, items, prob)`` events: a pattern selected by ``sid``, plus random noise."""
    injected_pattern = (
        [["p"], ["q", "r"], ["s"]] if sid % 3 == 0 else [["u"], ["v"], ["w"]]
    )
    itemsets = injected_pattern[: rng.choice([2, 3, 3, 3, 3])]
    for _ in range(rng.randrange(5)):
        itemsets.insert(
            rng.randrange(len(itemsets) + 1),
            rng.choices(ITEMS, [9, 6, 3, 2, *[1] * 8], k=2),
        )
    eid = rng.randrange(18_000 if sid % 3 == 0 else 36_000)
    sequence = []
    for items in itemsets:
        eid += rng.choice([1, 1, 2, 5, 10, 11, 30, 31, 900])
        sequence.append(
            (eid, items, rng.choice([1.0, 0.95, 0.9, 0.875, 0.75, 0.6, 0.5, 0.3]))
        )
    return sequence


def _make_observations(rng: random.Random) -> list[tuple]:
    sequences = {sid: _story(rng, sid) for sid in range(-2, 66)}
    burst_eids = [*range(10_000, 10_130), *rng.sample(range(10_200, 10_900), 40)]
    sequences[GATEWAY_SID] = [
        (
            eid,
            rng.choices(ITEMS[:5], [9, 6, 3, 1, 1], k=2),
            rng.choice([0.01, 0.05, 0.2]),
        )
        for eid in burst_eids
    ]
    rows = [
        (sid, eid, item, prob)
        for sid, sequence in sequences.items()
        for eid, items, prob in sequence
        for item in items
    ]
    for sid, eid, item, prob in rng.sample(rows, 4):
        rows += [
            (sid, eid, item, edge_case_prob)
            for edge_case_prob in (None, 0.0, -0.5, 1.5, math.nan, prob / 2, prob, prob)
        ]
        rows += [
            (sid, eid, edge_case_item, 1.0)
            for edge_case_item in (None, "", "a,b", "a|b", " 9", "a:b;c", "a\nb")
        ]
        rows += [
            (None, eid, item, prob),
            (sid, None, item, prob),
            (sid, eid + 3, item, None),
            (sid, eid + 4, item, 0.0),
        ]
    rows += [(66, 5, "10", 0.5), (67, 5, None, 0.5)]
    timestamped_rows = [
        (
            *row,
            observed_at if rng.random() > 0.02 else None,
            observed_at + timedelta(rng.choice([0, 0, 0, 0, 3, 9])),
        )
        for row in rows
        for observed_at in [START_TIME + timedelta(minutes=row[1] or 0)]
    ]
    return sorted(timestamped_rows, key=lambda row: row[-1])


def _make_line_rows(rng: random.Random, lines: list) -> list[tuple]:
    return [
        (i, f"part-{i % 3}.txt", line)
        for i, line in enumerate(rng.sample(lines, len(lines)))
    ]
