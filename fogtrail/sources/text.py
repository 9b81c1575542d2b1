"""Parse and format the three text formats using built-in Spark functions.

==============  ==========================  ================================
Format          Example                     Line contents
==============  ==========================  ================================
Triples         ``7 2 C``                   sid, eid and one item
Sequence lines  ``1:A,B;2:A,C;3:D``         one sequence, without its sid
Pattern lines   ``(A,B|C,0.5)``             a pattern and its support
==============  ==========================  ================================
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fogtrail.functions.evaluation import double, evaluate_once
from fogtrail.functions.probability import DEFAULT_PROBABILITY, validate_probability
from fogtrail.operators.folds import SqlFold
from fogtrail.operators.records import order_events
from fogtrail.operators.sequences import SequenceDatabase
from fogtrail.scaling.distribution import with_min_partitions

LINE_FEED = "\n"
LINE_COLUMNS = ("_metadata.file_path AS file_name", "value AS line")

IS_BLANK_SQL = "coalesce(trim(line), '') = ''"

# Lines matching these regexes are always valid, so the malformed-line check can skip parsing them again.
_ITEM = r"[^,;:|\r\n ]++"
_EVENT = rf"[0-9]{{1,9}}:{_ITEM}(?:,{_ITEM})*+"
PLAIN_TRIPLE_REGEX = rf"\A{_ITEM} [0-9]{{1,9}} {_ITEM}\z"
PLAIN_SEQUENCE_REGEX = rf"\A{_EVENT}(?:;{_EVENT})*+\z"

MALFORMED_STATUSES = ("bad_character", "bad_sid", "bad_eid", "bad_item")


class ParseResult(NamedTuple):
    """Accepted rows and malformed lines with their ``status``. Blank lines are excluded from both."""

    accepted: DataFrame
    malformed: DataFrame


def read_lines(spark: SparkSession, path: str, min_partitions: int = 1) -> DataFrame:
    """Recursively read text files from ``path`` as ``file_name`` and ``line``, splitting on line feeds only."""
    lines = spark.read.text(
        path, lineSep=LINE_FEED, recursiveFileLookup=True
    ).selectExpr(*LINE_COLUMNS)
    return with_min_partitions(lines, min_partitions)


def parse_triples(lines: DataFrame) -> ParseResult:
    """Split each ``line`` on single spaces into string ``sid``, numeric ``eid`` and ``item``; ignore extra fields."""
    valid_df = _split_triples(lines).where("status = 'ok'").select("sid", "eid", "item")
    return ParseResult(
        valid_df, _find_malformed_lines(lines, PLAIN_TRIPLE_REGEX, _split_triples)
    )


def validate_sequence_lines(lines: DataFrame) -> DataFrame:
    """Add a ``status``: ``blank``, a ``bad_*`` error, ``repairable`` (out of order or with duplicates) or ``ok``."""
    needs_repair_sql = """array_contains(transform(written, (event, i) ->
        event.eid <= get(written, i - 1).eid OR size(array_distinct(event.items)) < size(event.items)), true)"""
    status = F.expr(f"IF(status = 'ok' AND {needs_repair_sql}, 'repairable', status)")
    return _split_sequence_lines(lines).withColumn("status", status).drop("written")


def parse_sequence_lines(
    lines: DataFrame, prob: float = DEFAULT_PROBABILITY
) -> ParseResult:
    """Parse each ``line`` into ordered ``events``, each with existence probability ``prob``."""
    entry_sql = f"struct(e.eid AS eid, e.items AS items, {double(validate_probability(prob))} AS prob)"
    valid_df = _split_sequence_lines(lines).where("status = 'ok'")
    sequences_df = order_events(
        valid_df, f"transform(written, e -> {entry_sql})"
    ).select("events")
    return ParseResult(
        sequences_df,
        _find_malformed_lines(lines, PLAIN_SEQUENCE_REGEX, _split_sequence_lines),
    )


def assign_sequence_ids(sequences_df: DataFrame) -> SequenceDatabase:
    """Build a database by assigning a unique ``sid`` to each ``events`` row. Duplicates remain separate sequences."""
    return SequenceDatabase.from_sequences(
        sequences_df.withColumn("sid", F.monotonically_increasing_id())
    )


def format_sequences(database: SequenceDatabase) -> DataFrame:
    """Return each sequence's keys, formatted ``line``, ``n_events``, ``n_items`` and ``expected_events``.

    Long sequences are formatted block by block, and only the resulting strings are concatenated.
    """
    blocks = database.blocks
    item_sql = r"IF(item RLIKE '[:;\r\n]', raise_error(concat('a sequence line cannot hold the item ', item)), item)"
    event_sql = (
        f"concat(e.eid, ':', array_join(transform(e.items, item -> {item_sql}), ','))"
    )
    format_struct = "struct({} AS line, {} AS n_events, {} AS n_items, {} AS expected_events)".format
    block_sql = format_struct(
        f"array_join(transform(events, e -> {event_sql}), ';')",
        "bigint(size(events))",
        "bigint(size(flatten(events.items)))",
        "aggregate(events, 0D, (total, e) -> total + e.prob)",
    )
    df = blocks.whole.selectExpr(*blocks.keys, f"{block_sql} AS merged")
    if blocks.split is not None:
        sum_exprs = (
            f"a.{name} + b.{name}"
            for name in ("n_events", "n_items", "expected_events")
        )
        merge_sql = format_struct("concat_ws(';', a.line, b.line)", *sum_exprs)
        df = df.union(
            blocks.merge_split(
                block_sql,
                SqlFold(format_struct("string(NULL)", "0L", "0L", "0D"), merge_sql),
            )
        )
    return df.select(*blocks.keys, "merged.*")


def write_pattern_lines(
    patterns_df: DataFrame, path: str, single_file: bool = True
) -> None:
    """Write ``(pattern,support)`` lines to a new directory, as a single part file or one per task."""
    pattern_sql = r"IF(pattern RLIKE '[\r\n]', raise_error('a pattern line cannot hold a line break'), pattern)"
    lines = patterns_df.selectExpr(f"concat('(', {pattern_sql}, ',', support, ')')")
    (lines.repartition(1) if single_file else lines).write.text(path)


def read_pattern_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read pattern lines into ``pattern`` and ``support`` columns, splitting on the last comma."""
    lines = read_lines(spark, path).where(f"NOT {IS_BLANK_SQL}")
    inner_sql = """IF(line LIKE '(_%,_%)', substr(line, 2, length(line) - 2),
        raise_error(concat('not a pattern line: ', line)))"""
    lines = lines.selectExpr(f"{evaluate_once(inner_sql)} AS inner").selectExpr(
        "inner", "substring_index(inner, ',', -1) AS number"
    )
    return lines.selectExpr(
        "left(inner, length(inner) - length(number) - 1) AS pattern",
        "double(number) AS support",
    )


def _parse_eid_sql(expr: str) -> str:
    """Build SQL that parses an optionally signed 32-bit integer, yielding null for invalid input."""
    return (
        rf"bigint(IF({expr} RLIKE r'\A[+-]?[0-9]+\z', try_cast({expr} AS int), NULL))"
    )


def _split_sequence_lines(lines: DataFrame) -> DataFrame:
    """Add ``written`` (events in input order) and ``status``. Trailing separators and extra fields are ignored."""
    events_sql = f"""transform(
        transform(split(trim(TRAILING ';' FROM line), ';'), event -> split(event, ':', 3)),
        field -> struct({_parse_eid_sql("field[0]")} AS eid, split(trim(TRAILING ',' FROM get(field, 1)), ',') AS items))"""
    status_sql = rf"""CASE
        WHEN {IS_BLANK_SQL} THEN 'blank'
        WHEN contains(line, '|') OR contains(line, '\r') OR contains(line, '\n') THEN 'bad_character'
        WHEN exists(written, event -> event.eid IS NULL) THEN 'bad_eid'
        WHEN exists(written, event -> event.items IS NULL OR array_contains(event.items, '')) THEN 'bad_item'
        ELSE 'ok' END"""
    return lines.selectExpr("*", f"{evaluate_once(events_sql)} AS written").withColumn(
        "status", F.expr(status_sql)
    )


def _split_triples(lines: DataFrame) -> DataFrame:
    """Add the parsed ``sid``, ``eid`` and ``item`` columns and a validation ``status``."""
    parsed_df = lines.selectExpr(
        "*", f"""{evaluate_once("split(line, ' ', 4)")} AS fields"""
    ).selectExpr(
        "* EXCEPT (fields)",
        "get(fields, 0) AS sid",
        f"{evaluate_once(_parse_eid_sql('get(fields, 1)'))} AS eid",
        "get(fields, 2) AS item",
    )
    status_sql = rf"""CASE
        WHEN {IS_BLANK_SQL} THEN 'blank'
        WHEN contains(line, '\r') OR contains(line, '\n') THEN 'bad_character'
        WHEN sid = '' THEN 'bad_sid'
        WHEN eid IS NULL THEN 'bad_eid'
        WHEN coalesce(item, '') = '' OR item RLIKE '[,|:;]' THEN 'bad_item'
        ELSE 'ok' END"""
    return parsed_df.withColumn("status", F.expr(status_sql))


def _find_malformed_lines(
    lines: DataFrame, valid_regex: str, parse_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    parsed_df = parse_fn(lines.where(~F.col("line").rlike(valid_regex)))
    return parsed_df.where(F.col("status").isin(*MALFORMED_STATUSES)).select(
        *lines.columns, "status"
    )
