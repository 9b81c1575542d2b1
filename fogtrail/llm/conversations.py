"""Repair chat logs so that user and assistant turns alternate after an optional system turn.

Rows are shuffled once, by conversation. Spark sorts each partition to flag duplicates and order the turns, which
are then streamed through the ``turn_edits`` planner. Memory use is bounded regardless of conversation length.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import operator
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fogtrail.llm import turn_edits as edits
from fogtrail.llm.frames import resolve_filesystem, sanitize_text
from fogtrail.llm.turn_edits import EditCosts
from fogtrail.scaling.scratch import new_scratch_path

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"

MAX_BUFFERED_CHARS = 1 << 24
BATCH_CHARS = 1 << 22

# Estimated per-row memory overhead in a task, in addition to the row's text.
ROW_CHARS = 256

# IDs and turn numbers are passed as strings because pandas would cast nullable integers to floats.
EDIT_SCRIPT_SCHEMA = (
    "conv_id string, step bigint, position bigint, edit string, cost bigint, fault string, turn string, "
    "old_role string, role string, text string"
)
REPORT_SCHEMA = (
    "conv_id string, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "repaired_sha256 string, audit string"
)
SPILL_SCHEMA = pa.schema(
    [
        *((name, pa.string()) for name in ("fault", "turn", "role", "text")),
        ("pointers", pa.uint16()),
    ]
)

VALID_ROLE_TRANSITIONS = {"su", "ua", "au"}
MAX_COUNT = 2**63 - 1


@dataclass(frozen=True)
class RepairPlan:
    """The minimum-cost edit script for each conversation, exposed as three views. Each view recomputes the plan.

    Attributes:
        steps: Raw planner output. Each script is ordered and contained in a single partition.
        id_type: Data type of the input ``conv_id`` column.
    """

    steps: DataFrame
    id_type: str

    def script(self) -> DataFrame:
        """Return one row per edit, numbered by ``step``, with its ``edit`` code, ``cost`` and the turn's ``fault``.

        ``turn`` and ``old_role`` come from the input and are null for insertions. ``position`` is the zero-based
        turn index in the repaired conversation and is null for deletions.
        """
        position = F.when(F.col("edit") != edits.DELETE, F.col("position"))
        return self._with_id(self.steps).withColumns(
            {"turn": F.col("turn").cast("bigint"), "position": position}
        )

    def conversations(self) -> DataFrame:
        """Return the repaired ``conv_id, turn, role, text`` rows, with turns numbered from 0."""
        return (
            self.script()
            .where("position IS NOT NULL")
            .selectExpr("conv_id", "position AS turn", "role", "text")
        )

    def report(self) -> DataFrame:
        """Return one summary row per conversation.

        ``gaps`` counts missing turn numbers between the first and last turn, capped at the maximum bigint.
        ``blank``, ``duplicate`` and ``truncated`` count faults, and ``illegal`` counts invalid role transitions in
        the input. ``cost`` is the script's total cost and ``audit`` concatenates its one-letter edit codes.
        ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.
        """
        steps_df = self.steps.select(
            "conv_id", "edit", "cost", "fault", "turn", "old_role", "role", "text"
        )
        summary_df = self._with_id(
            steps_df.mapInPandas(_make_conversation_task(_summarise), REPORT_SCHEMA)
        )
        return summary_df.selectExpr("* EXCEPT (repaired_sha256)", "repaired_sha256")

    def _with_id(self, df: DataFrame) -> DataFrame:
        return df.withColumn("conv_id", F.col("conv_id").cast(self.id_type))


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    held_chars: int = MAX_BUFFERED_CHARS,
) -> RepairPlan:
    """Plan the minimum-cost repair of ``conv_id, turn, role, text`` rows. IDs may be integers or strings.

    Each turn is kept, reassigned to ``user`` or ``assistant``, or deleted, and empty turns with those roles may be
    inserted. Roles are compared by their first letter. Ties between scripts are broken alphabetically. A turn's
    fault is the first that applies: *blank* if it is all whitespace, *duplicate* if its role and text appeared
    earlier, *truncated* if it lacks sentence-ending punctuation. Blank and duplicate turns are always deleted.

    A task buffers up to roughly ``held_chars`` characters of a conversation. The rest is spilled, along with its
    backpointers, to a task-specific file in the shared scratch directory. Spilling does not affect the result.

    Null roles and texts are treated as empty, null turn numbers sort first, and null IDs form one conversation.
    Rows with the same turn number are ordered by role and text, so a repeated row is a duplicate. Other columns
    are ignored, and empty input produces empty views.
    """
    spill_prefix = new_scratch_path(turns.sparkSession, "turns")
    sorted_df = _with_faults(turns).sortWithinPartitions(
        "conv_id", "turn", "role", "text", "copy"
    )
    input_df = sorted_df.selectExpr(
        "string(conv_id) AS conv_id", "fault", "string(turn) AS turn", "role", "text"
    )

    def plan_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Frontiers store only small relative costs, so few distinct ones occur and most steps are cache hits.
        advance = functools.lru_cache(1 << 16)(functools.partial(edits.advance, costs))
        return _make_conversation_task(
            lambda group: _build_edit_script(
                group, costs, advance, _SpillBuffer(spill_prefix, held_chars)
            )
        )(batches)

    return RepairPlan(
        input_df.mapInPandas(plan_partition, EDIT_SCRIPT_SCHEMA),
        turns.select("conv_id").dtypes[0][1],
    )


def _with_faults(turns: DataFrame) -> DataFrame:
    """Repartition by conversation and flag each turn's fault.

    This is the only shuffle. The duplicate detection window reuses the partitioning and spills like any other sort.
    """
    cleaned_df = turns.select(
        "conv_id",
        F.col("turn").cast("bigint"),
        *(sanitize_text(c).alias(c) for c in ("role", "text")),
    )
    occurrence = F.row_number().over(
        Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    )
    last_char = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(last_char == "", edits.BLANK).when(
        F.col("copy") > 1, edits.DUPLICATE
    )
    fault = fault.when(~last_char.isin(*SENTENCE_ENDS), edits.TRUNCATED)
    return (
        cleaned_df.repartition("conv_id")
        .withColumn("copy", occurrence)
        .withColumn("fault", fault)
    )


def _make_conversation_task(
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
) -> Callable:
    """Build a ``mapInPandas`` function that streams each conversation through ``transform`` across batch boundaries.

    ``conv_id`` is the first input and output column. The last field returned by ``transform`` must be its large
    text field, which is used to size the output batches.
    """

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = (
            [batch[name].to_numpy(object, na_value=None) for name in batch]
            for batch in batches
        )
        rows = itertools.chain.from_iterable(
            zip(ids, zip(*rest)) for ids, *rest in columns
        )
        results, n_chars = [], 0
        for conv_id, group in itertools.groupby(rows, operator.itemgetter(0)):
            for result in transform(map(operator.itemgetter(1), group)):
                results.append((conv_id, *result))
                n_chars += ROW_CHARS + len(result[-1])
                if n_chars >= BATCH_CHARS:
                    yield pd.DataFrame(results)
                    results, n_chars = [], 0
        if results:
            yield pd.DataFrame(results)

    return process_partition


def _build_edit_script(
    turns: Iterator[tuple], costs: EditCosts, advance: Callable, buffer: _SpillBuffer
) -> Iterator[tuple]:
    """Yield ``EDIT_SCRIPT_SCHEMA`` rows, without ``conv_id``, for one conversation's ``fault, turn, role, text``."""
    try:
        frontier = edits.INITIAL_FRONTIER
        for fault, turn, role, text in turns:
            frontier, backpointers = advance(frontier, role[:1], fault)
            buffer.add((fault, turn, role, text, backpointers))
        position = 0
        for step, edit in enumerate(
            _apply(buffer, edits.find_best_final_state(costs, frontier), costs)
        ):
            yield step, position, *edit
            position += edit[0] != edits.DELETE
    finally:
        buffer.discard()


def _apply(buffer: _SpillBuffer, final_state: int, costs: EditCosts) -> Iterator[tuple]:
    def make_insertion(state: int) -> tuple:
        return (
            edits.INSERT,
            costs.insert,
            None,
            None,
            None,
            edits.EXPECTED_ROLE[state],
            "",
        )

    for (fault, turn, role, text, _), (state, edit, next_state) in buffer.replay(
        final_state
    ):
        if edit != edits.DELETE and next_state not in (
            edits.AFTER_SYSTEM,
            edits.NEXT_STATE[state],
        ):
            yield make_insertion(state)
            state = edits.NEXT_STATE[state]
        yield edit, costs.of(edit, fault), fault, turn, role, (
            edits.EXPECTED_ROLE[state] if edit == edits.REROLE else role
        ), text
    yield from map(
        make_insertion,
        (final_state, edits.NEXT_STATE[final_state])[
            : edits.MISSING_TURN_COUNTS[final_state]
        ],
    )


class _SpillBuffer:
    """Buffer for one conversation's ``SPILL_SCHEMA`` rows. All but the latest chunk spill to Parquet row groups."""

    def __init__(self, spill_prefix: str, held_chars: int) -> None:
        self._folder = spill_prefix
        self._held_chars = held_chars
        self._rows = []
        self._n_chars = 0
        self._writer = None

    def add(self, row: tuple) -> None:
        self._rows.append(row)
        self._n_chars += ROW_CHARS + len(row[2]) + len(row[3])
        if self._n_chars > self._held_chars:
            self._spill()

    def replay(self, state: int) -> Iterator[tuple[tuple, tuple]]:
        """Yield each row with its transition on the path to ``state``. The backward pass reads only backpointers."""
        state, buffered_steps = edits.trace_back([row[-1] for row in self._rows], state)
        if self._writer is not None:
            self._writer.close()
            with pq.ParquetFile(self._path, filesystem=self._files) as file:
                end_states = []
                for row_group in reversed(range(file.num_row_groups)):
                    end_states.append(state)
                    state, _ = edits.trace_back(
                        file.read_row_group(row_group, ["pointers"])[0].to_pylist(),
                        state,
                    )
                for row_group, state in enumerate(reversed(end_states)):
                    columns = file.read_row_group(row_group).to_pydict()
                    yield from zip(
                        zip(*columns.values()),
                        edits.trace_back(columns["pointers"], state)[1],
                    )
        yield from zip(self._rows, buffered_steps)

    def discard(self) -> None:
        """Delete the spill file, if one was created."""
        if self._writer is not None:
            self._writer.close()
            self._files.delete_file(self._path)

    def _spill(self) -> None:
        if self._writer is None:
            self._files, self._path = resolve_filesystem(
                f"{self._folder}-{uuid.uuid4().hex}.parquet"
            )
            self._writer = pq.ParquetWriter(
                self._path, SPILL_SCHEMA, filesystem=self._files, write_statistics=False
            )
        self._writer.write_table(
            pa.table([list(column) for column in zip(*self._rows)], schema=SPILL_SCHEMA)
        )
        self._rows, self._n_chars = [], 0


def _summarise(script: Iterator[tuple]) -> Iterator[tuple]:
    """Yield the ``REPORT_SCHEMA`` row, without ``conv_id``, for one edit script. Texts are not kept in memory."""
    fault_counts = Counter()
    audit = bytearray()
    digest = hashlib.sha256()
    separator = ""
    total_cost = gaps = invalid_transitions = 0
    prev_turn = prev_role_code = None
    for edit, cost, fault, turn, old_role, role, text in script:
        audit.append(ord(edit))
        fault_counts[fault] += 1
        total_cost += cost
        if turn is not None:
            gaps += 0 if prev_turn is None else max(int(turn) - prev_turn - 1, 0)
            prev_turn = int(turn)
        if edit != edits.INSERT:
            invalid_transitions += (
                prev_role_code is not None
                and prev_role_code + old_role[:1] not in VALID_ROLE_TRANSITIONS
            )
            prev_role_code = old_role[:1]
        if edit != edits.DELETE:
            digest.update(f"{separator}{role}:{text}".encode())
            separator = "\n"
    counts = (fault_counts[fault] for fault in edits.FAULTS)
    yield min(
        gaps, MAX_COUNT
    ), *counts, invalid_transitions, total_cost, digest.hexdigest(), audit.decode()
