"""Tests for the text formats, file-to-file jobs and CLI. The malformed lines are synthetic."""

from collections import Counter

import pytest

from fogtrail import cli
from fogtrail.jobs import files
from fogtrail.operators.sequences import SequenceDatabase
from fogtrail.scaling.distribution import create_local_df
from fogtrail.sources import text
from fogtrail.sources.tables import read_table
from tests import model, samples
from tests.comparing import assert_rows_equal
from tests.expected import to_pattern_rows

SEQUENCE_LINES = [
    line for line in samples.SEQUENCE_LINES * 2 if line is not None and "\n" not in line
]
TRIPLE_LINES = [
    line for line in samples.TRIPLE_LINES * 2 if line is not None and "\n" not in line
]


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "sequences.txt").write_bytes("\n".join(SEQUENCE_LINES).encode())
    (tmp_path / "triples.txt").write_bytes("\n".join(TRIPLE_LINES).encode())
    return tmp_path


def read_output_lines(output_dir) -> list[str]:
    return sorted(
        line
        for part_file in output_dir.glob("part-*")
        for line in part_file.read_text().splitlines()
    )


@pytest.mark.parametrize("options", [[], ["--method", "index", "--splits", "2"]])
def test_mine_writes_single_pattern_file_and_quarantines_malformed_lines(
    spark, folder, options
):
    cli.main(["mine", f"{folder}/sequences.txt", f"{folder}/out", *options])
    assert len(list((folder / "out").glob("part-*"))) == 1
    expected_rows = to_pattern_rows(
        model.mine(samples.parse_sequences(*SEQUENCE_LINES, prob=0.8), 1.2)
    )
    assert_rows_equal(text.read_pattern_lines(spark, f"{folder}/out"), expected_rows)
    line_statuses = [
        (line, model.parse_sequence_line(line)[0]) for line in SEQUENCE_LINES
    ]
    quarantine_df = spark.read.parquet(f"{folder}/out-quarantine").select(
        "line", "status"
    )
    assert_rows_equal(
        quarantine_df, [row for row in line_statuses if row[1].startswith("bad")]
    )


@pytest.mark.parametrize(
    "options", [{"min_support": 99}, {"prob": 0, "min_support": 0}]
)
def test_empty_result_writes_empty_file(spark, folder, options):
    files.mine_files(
        spark, f"{folder}/sequences.txt", f"{folder}/out", splits=1, **options
    )
    assert [part_file.read_text() for part_file in (folder / "out").glob("part-*")] == [
        ""
    ]


def test_stored_database_formats_valid_lines_in_canonical_form(spark, folder):
    files.mine_files(
        spark,
        f"{folder}/sequences.txt",
        f"{folder}/out",
        method="store",
        prob=0.5,
        splits=1,
    )
    formatted_df = text.format_sequences(
        SequenceDatabase.load(spark, f"{folder}/out")
    ).select("line", "expected_events")
    line_counts = {
        "1:a;2:b": 3,
        "1:a,b,c": 1,
        "-7:a": 1,
        "1: a;2:a ": 1,
        "2147483647:a": 1,
    }
    assert Counter(map(tuple, formatted_df.collect())) == {
        (line, line.count(":") / 2): 2 * n for line, n in line_counts.items()
    }


def test_triples_can_be_stored_and_mined_later(spark, folder):
    cli.main(
        [
            "mine",
            f"{folder}/triples.txt",
            f"{folder}/stored",
            "--source-format=triples",
            "--method=store",
        ]
    )
    cli.main(
        [
            "mine",
            f"{folder}/stored",
            f"{folder}/out",
            "--source-format=database",
            "--min-support=0.6",
        ]
    )
    sequences = model.group(
        (*triple, 0.8) for triple in filter(None, map(model.read_triple, TRIPLE_LINES))
    )
    assert_rows_equal(
        text.read_pattern_lines(spark, f"{folder}/out"),
        to_pattern_rows(model.mine(sequences, 0.6)),
    )


def test_triples_are_converted_to_one_line_per_sid(spark, folder, layout):
    cli.main(["convert", f"{folder}/triples.txt", f"{folder}/out"])
    assert read_output_lines(folder / "out") == ["-1:a;1:a\tb,b,c;3:a", "1:a", "2:a"]


def test_load_triples_skips_blank_lines_and_quarantines_malformed_lines(spark, folder):
    triples_df = files.load_triples(
        spark, f"{folder}/triples.txt", f"{folder}/out", f"{folder}/rejects"
    )
    assert_rows_equal(triples_df, filter(None, map(model.read_triple, TRIPLE_LINES)))
    rejected_rows = [
        (line,)
        for line in TRIPLE_LINES
        if line.strip(" ") and not model.read_triple(line)
    ]
    assert_rows_equal(
        spark.read.parquet(f"{folder}/rejects").select("line"), rejected_rows
    )


@pytest.mark.parametrize(
    ("options", "error"),
    [
        ({"source": ""}, ValueError),
        ({"target": ""}, ValueError),
        ({"source": "/no/such/folder"}, FileNotFoundError),
        ({"method": "guess"}, ValueError),
        ({"max_length": 0}, ValueError),
        ({"prob": 1.5}, ValueError),
        ({"splits": 0}, ValueError),
        ({"source_format": "csv"}, ValueError),
    ],
)
def test_invalid_arguments_raise_before_writing_output(spark, folder, options, error):
    with pytest.raises(error):
        files.mine_files(
            spark,
            **{"source": f"{folder}/sequences.txt", "target": f"{folder}/out"}
            | options,
        )
    assert not list(folder.glob("out*"))


def test_existing_target_is_not_overwritten(spark, folder):
    with pytest.raises(SystemExit, match="exists already"):
        cli.main(["convert", f"{folder}/triples.txt", f"{folder}/sequences.txt"])
    assert (folder / "sequences.txt").read_bytes() == "\n".join(SEQUENCE_LINES).encode()


def test_pattern_lines_round_trip(spark, tmp_path):
    patterns = [("a,b|c", 1 / 3), (" (x), | \U0001f525", 1e-4), ("1.5", 1.2e21)]
    text.write_pattern_lines(
        create_local_df(spark, patterns, "pattern string, support double"),
        f"{tmp_path}/out",
        single_file=False,
    )
    assert sorted(
        map(tuple, text.read_pattern_lines(spark, f"{tmp_path}/out").collect())
    ) == sorted(patterns)


def test_format_sequences_rejects_items_containing_delimiters(spark):
    with pytest.raises(Exception, match="cannot hold the item a;b"):
        text.format_sequences(
            samples.database(spark, model.group([(1, 1, "a;b", 0.5)]))
        ).collect()


def test_strict_audit_raises_after_writing_quarantine(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="lines are malformed"):
        files.audit_sequence_lines(
            read_table(spark, odd_dir, "sequence_lines"),
            f"{tmp_path}/rejects",
            strict=True,
        )
    assert spark.read.parquet(f"{tmp_path}/rejects").columns == [
        "line_id",
        "file_name",
        "line",
        "status",
    ]
