"""Pack sorted item rows into lists of events."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fogtrail.kernels.segments import (
    Batches,
    to_list_array,
    to_struct_array,
    with_columns,
)

# SQL types for which Arrow equality matches Spark's grouping semantics.
KEY_TYPES = frozenset(
    {"boolean", "tinyint", "smallint", "int", "bigint", "string", "date"}
)


def pack_events(batches: Batches, keys: Sequence[str]) -> Batches:
    """Aggregate each group into one row of ``keys`` and ``events``.

    A group's rows must be contiguous and sorted by ``eid`` and ``item``. Each event gets its distinct items and
    its maximum ``prob``. A group that may continue in the next batch is deduplicated and carried over.
    """
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        distinct_idx = _find_group_starts(rows, [*keys, "eid", "item"])
        rows = with_columns(
            rows.take(distinct_idx),
            prob=np.maximum.reduceat(rows["prob"].to_numpy(), distinct_idx),
        )
        last_group_start = _find_group_starts(rows, keys)[-1]
        pending = [
            pa.record_batch(rows[last_group_start:].columns, schema=batch.schema)
        ]
        if last_group_start:
            yield _pack_batch(rows[:last_group_start], keys)
    for rows in pending:
        yield _pack_batch(rows, keys)


def _pack_batch(rows: pa.RecordBatch, keys: Sequence[str]) -> pa.RecordBatch:
    group_starts = _find_group_starts(rows, keys)
    event_starts = _find_group_starts(rows, [*keys, "eid"])
    events = to_struct_array(
        eid=rows["eid"].take(event_starts),
        items=to_list_array(rows["item"], np.diff(event_starts, append=len(rows))),
        prob=np.maximum.reduceat(rows["prob"].to_numpy(), event_starts),
    )
    n_events = np.diff(
        np.searchsorted(event_starts, group_starts), append=len(event_starts)
    )
    return with_columns(
        rows.select(keys).take(group_starts), events=to_list_array(events, n_events)
    )


def _find_group_starts(rows: pa.RecordBatch, names: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of equal values in the named columns, using null-safe equality."""
    is_first = np.arange(len(rows)) == 0
    for column in rows.select(names).columns:
        previous, current = column[:-1], column[1:]
        differs = pc.coalesce(
            pc.not_equal(previous, current),
            pc.xor(previous.is_null(), current.is_null()),
        )
        is_first[1:] |= differs.to_numpy(zero_copy_only=False)
    return np.flatnonzero(is_first)
