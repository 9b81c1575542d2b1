"""Command-line interface: ``python -m fogtrail {mine,convert,load} SOURCE TARGET [options]``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from fogtrail.functions.probability import DEFAULT_MIN_SUPPORT, DEFAULT_PROBABILITY
from fogtrail.jobs import files
from fogtrail.operators.mining import DEFAULT_MAX_LENGTH
from fogtrail.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fogtrail", description="Mine sequential patterns from uncertain events."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, job, help_text: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, formatter_class=argparse.ArgumentDefaultsHelpFormatter
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("source", help="a file, folder or glob")
        subparser.add_argument("target", help="the folder to create")
        subparser.add_argument(
            "--quarantine", help="where malformed lines go, if not to TARGET-quarantine"
        )
        return subparser

    mine = add_command(
        "mine", files.mine_files, "write the frequent patterns of sequence files"
    )
    mine.add_argument(
        "--method",
        choices=files.FILE_METHODS,
        default="scan",
        help="store only saves the database",
    )
    mine.add_argument(
        "--source-format",
        choices=files.SOURCE_FORMATS,
        default="lines",
        help="what SOURCE holds",
    )
    mine.add_argument(
        "--min-support",
        type=float,
        default=DEFAULT_MIN_SUPPORT,
        help="an absolute expected count",
    )
    mine.add_argument(
        "--max-length",
        type=int,
        default=DEFAULT_MAX_LENGTH,
        help="the most items in a pattern",
    )
    mine.add_argument(
        "--prob",
        type=float,
        default=DEFAULT_PROBABILITY,
        help="the probability of every event",
    )
    mine.add_argument(
        "--splits",
        type=int,
        default=files.DEFAULT_SPLITS,
        help="the least number of input partitions",
    )
    mine.add_argument(
        "--allow-repeats", action="store_true", help="also mine patterns such as a|a"
    )
    mine.add_argument(
        "--single-file",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="write one part file",
    )
    add_command(
        "convert",
        files.convert_triples,
        "rewrite 'sid eid item' lines as sequence lines",
    )
    add_command(
        "load",
        files.load_triples,
        "write 'sid eid item' lines as a typed Parquet table",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    try:
        job(SparkSession.getActiveSession() or build_session(), **options)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        raise SystemExit(f"fogtrail: {error}") from error
