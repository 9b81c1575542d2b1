"""Expected directly-follows counts between items, computed per batch of blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fogtrail.kernels.segments import (
    Batches,
    parent_indices,
    expand_ranges,
    slice_by_cost,
)

TERMS_PER_SLICE = 1 << 21

# Number of item rows whose counts are pre-aggregated across blocks before being emitted.
SUMMED_ROWS = 1 << 15

OUTPUT_COLUMNS = ["from_item", "to_item", "expected_count"]


def sequence_counts(batches: Batches) -> Batches:
    """Yield partial ``(from_item, to_item, expected_count)`` sums over the ``events`` of whole sequences."""
    for batch in batches:
        event_items = batch["events"].flatten().field("items")
        encoded = pc.dictionary_encode(event_items.flatten())
        names = encoded.dictionary
        item_codes = encoded.indices.to_numpy().astype(np.int64)
        n_items = event_items.value_lengths().to_numpy()
        item_offsets = np.cumsum(n_items) - n_items
        for source, event_idx, weight in _iter_transition_probabilities(
            batch["events"], item_codes, len(names)
        ):
            for chunk in slice_by_cost(n_items[event_idx], TERMS_PER_SLICE):
                term_idx, target_idx = expand_ranges(
                    item_offsets[event_idx[chunk]], n_items[event_idx[chunk]]
                )
                pair_codes, pair_idx = np.unique(
                    source[chunk][term_idx] * len(names) + item_codes[target_idx],
                    return_inverse=True,
                )
                columns = [
                    *map(names.take, np.divmod(pair_codes, len(names))),
                    np.bincount(pair_idx, weight[chunk][term_idx]),
                ]
                yield pa.record_batch(columns, OUTPUT_COLUMNS)


def block_counts(batches: Batches) -> Batches:
    """Like :func:`sequence_counts`, but for blocks of long sequences, whose repeated items suit dense matrices.

    ``latest`` holds each item's probability of being in the last existing event before the block.
    """
    for batch in batches:
        n_items = batch["events"].flatten().field("items").value_lengths().to_numpy()
        for row_slice in slice_by_cost(
            np.bincount(parent_indices(batch["events"]), n_items), SUMMED_ROWS
        ):
            targets = pc.unique(
                batch["events"][row_slice].flatten().field("items").flatten()
            )
            sources = pc.unique(
                pa.concat_arrays(
                    [targets, batch["latest"][row_slice].flatten().field("item")]
                )
            )
            for target_slice in slice_by_cost(
                np.full(len(targets), len(sources)), 4 * TERMS_PER_SLICE
            ):
                counts = np.zeros((len(sources), len(targets[target_slice])))
                for events, latest in zip(
                    batch["events"][row_slice], batch["latest"][row_slice]
                ):
                    _accumulate_block_counts(
                        counts, events.values, latest.values, sources, target_slice
                    )
                source_idx, target_idx = counts.nonzero()
                yield pa.record_batch(
                    [
                        sources.take(source_idx),
                        targets[target_slice].take(target_idx),
                        counts[source_idx, target_idx],
                    ],
                    OUTPUT_COLUMNS,
                )


def _accumulate_block_counts(
    counts: np.ndarray,
    events: pa.StructArray,
    latest: pa.StructArray,
    names: pa.Array,
    target_slice: slice,
) -> None:
    """Add one block's transitions from all ``names`` to those in ``target_slice``, updating ``counts`` in place."""
    prob = events.field("prob").to_numpy()
    items = events.field("items")
    block_items, col_idx = np.unique(
        pc.index_in(items.flatten(), names).to_numpy(), return_inverse=True
    )
    incidence = np.zeros((len(prob), len(block_items)))
    incidence[parent_indices(items), col_idx] = 1
    # Entry (i, j) is the probability that event j is the first existing event at or after event i.
    upper_mask = np.triu(np.ones((len(prob) + 1, len(prob)), bool))
    next_event_prob = upper_mask * prob
    next_event_prob[:, 1:] *= np.cumprod(1 - next_event_prob, axis=1)[:, :-1]
    is_target = (block_items >= target_slice.start) & (block_items < target_slice.stop)
    next_item_prob = next_event_prob @ incidence[:, is_target]
    targets = block_items[is_target] - target_slice.start
    counts[np.ix_(block_items, targets)] += (incidence.T * prob) @ next_item_prob[1:]
    previous_items = pc.index_in(latest.field("item"), names).to_numpy()
    counts[np.ix_(previous_items, targets)] += np.outer(
        latest.field("weight").to_numpy(), next_item_prob[0]
    )


def _iter_transition_probabilities(
    sequences: pa.ListArray, item_codes: np.ndarray, n_names: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield item codes, event indices and the probability that the event exists and directly follows the item.

    Advances all sequences together, one event at a time, keeping one weight per sequence and distinct item.
    This avoids enumerating pairs of events.
    """
    events = sequences.flatten()
    n_events = sequences.value_lengths().to_numpy()
    event_offsets = np.cumsum(n_events) - n_events
    prob = events.field("prob").to_numpy()
    item_event = parent_indices(events.field("items"))
    item_sequence = parent_indices(sequences)[item_event]
    slots, item_slot = np.unique(
        item_sequence * n_names + item_codes, return_inverse=True
    )
    slot_sequence, slot_item = np.divmod(slots, n_names)
    position = item_event - event_offsets[item_sequence]
    slots_by_step = np.split(
        item_slot[np.argsort(position, kind="stable")],
        np.cumsum(np.bincount(position))[:-1],
    )

    active = item_slot[:0]
    weight = np.zeros(len(slots))
    pending, n_pending = [], 0
    for step, step_slots in enumerate(slots_by_step):
        active = active[n_events[slot_sequence[active]] > step]
        event_idx = event_offsets[slot_sequence[active]] + step
        pending.append((slot_item[active], event_idx, weight[active] * prob[event_idx]))
        n_pending += len(active)
        weight[active] *= 1 - prob[event_idx]
        active = np.append(
            active[weight[active] > 0], step_slots[weight[step_slots] == 0]
        )
        weight[step_slots] += prob[event_offsets[slot_sequence[step_slots]] + step]
        if n_pending >= TERMS_PER_SLICE or step == len(slots_by_step) - 1:
            yield tuple(map(np.concatenate, zip(*pending)))
            pending, n_pending = [], 0
