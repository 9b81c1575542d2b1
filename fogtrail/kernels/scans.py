"""Task functions for the broadcast scan. Each reads batches of blocks and passes the other columns through."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fogtrail.kernels import tallies
from fogtrail.kernels.lattice import Lattice
from fogtrail.kernels.occurrences import (
    Occurrences,
    ParentOccurrences,
    iter_occurrences_by_length,
    item_counts,
    build_item_lattice,
    onward,
    rebatch_by_block,
)
from fogtrail.kernels.segments import (
    Batches,
    SparseProbabilities,
    run_offsets,
    find_equal_ranges,
    to_list_array,
    parent_indices,
    expand_ranges,
    slice_by_cost,
    to_struct_array,
    with_columns,
)

# Budgets for the worst-case number of starts per pattern length and for the terms buffered before aggregation.
LEVEL_STARTS = 1 << 20
SUMMED_TERMS = 1 << 18

# Events in long sequences get denser as the data grows and can reach the worst case, so their starts are weighted higher.
LONG_WEIGHT = 4

# With a large alphabet nearly every start is in its own list, which uses far more memory per start than a long list.
ITEM_WEIGHT = 16

PROJECTED = {
    "member": "int",
    "n_starts": "int",
    "event": "int",
    "prob": "double",
    "rest_prob": "double",
}

# Batches of passthrough columns, each paired with its occurrence lists for the lattice's longest patterns.
LongestOccurrences = Iterator[tuple[pa.RecordBatch, Occurrences]]


def item_supports(batches: Batches) -> Batches:
    """Yield partial ``(pattern, support)`` sums for single items."""
    for batch in batches:
        for part in slice_by_cost(
            item_counts(batch["events"]) * ITEM_WEIGHT, LEVEL_STARTS
        ):
            rows = batch[part]
            lattice = build_item_lattice(rows["events"])
            for length, occurrences in iter_occurrences_by_length(
                rows["events"], lattice
            ):
                yield from compute_partial_sums(
                    rows.drop_columns(["events"]), lattice, length, [occurrences]
                )


def read_events(
    batches: Batches, lattice: Lattice, per_start: int = 1
) -> LongestOccurrences:
    for batch in _split_batches(batches, lattice, per_start):
        yield from _filter_longest(
            batch.drop_columns(["events"]),
            iter_occurrences_by_length(batch["events"], lattice),
            lattice,
        )


def projection_column_types(lattice: Lattice) -> dict[str, str]:
    """Map each list column of a projection to its SQL element type."""
    return PROJECTED | {"horizon": "int"} if lattice.max_gap else PROJECTED


def read_projection(
    batches: Batches,
    lattice: Lattice,
    length: int,
    places: np.ndarray,
    per_start: int = 1,
) -> LongestOccurrences:
    """Resume from the output of :func:`project` at ``length``. Pruned members have a negative index in ``places``."""
    fan_outs = (
        np.append(lattice.fan_outs(length), 1)[np.maximum(places, -1)] * per_start
    )
    for batch in batches:
        max_starts = (
            batch["n_starts"].flatten().to_numpy()
            * fan_outs[batch["member"].flatten().to_numpy()]
        )
        for part in slice_by_cost(
            np.bincount(parent_indices(batch["member"]), max_starts, len(batch)),
            LEVEL_STARTS,
        ):
            rows = batch[part]
            member, n_starts, event, prob, rest_prob = (
                rows[name].flatten().to_numpy() for name in PROJECTED
            )
            in_lattice = places[member] >= 0
            start = np.flatnonzero(np.repeat(in_lattice, n_starts))
            block = parent_indices(rows["member"])[in_lattice]
            code = lattice.codes[length - 1][places[member[in_lattice]]]
            bounds = np.append(0, np.cumsum(n_starts[in_lattice]))
            start_rest_prob = rest_prob[start] if length > 1 else np.ones(len(start))
            occurrences = Occurrences.folded(
                block,
                code,
                bounds,
                event[start].astype(np.int64),
                prob[start],
                start_rest_prob,
            )
            if lattice.max_gap:
                occurrences = replace(
                    occurrences, horizon=rows["horizon"].flatten().to_numpy()[start]
                )
            yield from _filter_longest(
                rows.drop_columns(list(projection_column_types(lattice))),
                onward(occurrences, length, lattice),
                lattice,
            )


def project(
    batches: Batches, lattice: Lattice, read: Callable = read_events
) -> Batches:
    """Emit one row per block with the occurrence lists of the longest patterns.

    Blocks with fewer than two starts are dropped because they cannot produce a child.
    """
    for groups, occurrences in read(batches, lattice):
        block_offsets = run_offsets(occurrences.block)
        n_lists = np.diff(block_offsets)
        n_starts = np.diff(occurrences.bounds[block_offsets])
        n_rest = n_starts * (len(lattice.codes) > 1)
        lists = [
            to_list_array(
                np.searchsorted(lattice.codes[-1], occurrences.code).astype(np.int32),
                n_lists,
            ),
            to_list_array(np.diff(occurrences.bounds).astype(np.int32), n_lists),
            to_list_array(occurrences.event.astype(np.int32), n_starts),
            to_list_array(occurrences.prob, n_starts),
            to_list_array(occurrences.rest_prob[: n_rest.sum()], n_rest),
        ]
        if lattice.max_gap:
            lists.append(to_list_array(occurrences.horizon.astype(np.int32), n_starts))
        columns = dict(zip(projection_column_types(lattice), lists))
        yield with_columns(
            groups.take(occurrences.block[block_offsets[:-1]]), **columns
        ).filter(n_starts > 1)


def extension_supports(
    batches: Batches,
    lattice: Lattice,
    allow_repeats: bool,
    last_length: int,
    read: Callable = read_events,
) -> Batches:
    """Yield partial support sums for descendants of the lattice's longest patterns, up to ``last_length``."""
    for groups, occurrences in read(batches, lattice):
        yield from _sum_descendant_supports(
            groups, occurrences, lattice, allow_repeats, last_length
        )


def _sum_descendant_supports(
    groups: pa.RecordBatch,
    parents: Occurrences,
    lattice: Lattice,
    allow_repeats: bool,
    last_length: int,
) -> Batches:
    """Sum supports depth-first, a few blocks at a time, because unpruned lists can multiply at every length."""
    length = len(lattice.codes) + 1
    parts = ParentOccurrences(parents).all_children(lattice, length, allow_repeats)
    if length >= last_length:
        yield from compute_partial_sums(groups, lattice, length, parts)
        return
    for children in rebatch_by_block(parts, LEVEL_STARTS // 16):
        yield from compute_partial_sums(groups, lattice, length, [children])
        extended_lattice = Lattice(
            lattice.items, [*lattice.codes, np.unique(children.code)]
        )
        yield from _sum_descendant_supports(
            groups, children, extended_lattice, allow_repeats, last_length
        )


def coded_child_supports(
    batches: Batches,
    lattice: Lattice,
    allow_repeats: bool,
    n_buckets: int,
    read: Callable = read_events,
) -> Batches:
    """Yield packed partial sums for children of the longest patterns. Codes are consistent across tasks."""
    per_start = ITEM_WEIGHT if len(lattice.codes) == 1 else 1
    terms = (
        (children.code, children.probabilities())
        for _, occurrences in read(batches, lattice, per_start=per_start)
        for children in ParentOccurrences(occurrences).all_children(
            lattice, len(lattice.codes) + 1, allow_repeats
        )
    )
    return tallies.pack_partial_sums(terms, n_buckets)


def spell_children(batches: Batches, lattice: Lattice) -> Batches:
    """Replace each ``code`` from :func:`coded_child_supports` with its decoded ``pattern``."""
    return _decode_patterns(batches, lattice, len(lattice.codes) + 1)


def compute_partial_sums(
    groups: pa.RecordBatch, lattice: Lattice, length: int, parts: Iterable[Occurrences]
) -> Batches:
    """Sum occurrence probabilities by pattern and by the columns of ``groups``, which has one row per block."""
    return _decode_patterns(_sum_by_code(groups, parts), lattice, length)


def _decode_patterns(batches: Batches, lattice: Lattice, length: int) -> Batches:
    for sums in batches:
        pattern = lattice.spell(length, sums["code"].to_numpy())
        yield sums.set_column(sums.schema.get_field_index("code"), "pattern", pattern)


def _sum_by_code(groups: pa.RecordBatch, parts: Iterable[Occurrences]) -> Batches:
    """Incrementally aggregate supports by group and code, flushing the partial sums when the buffer is full."""
    names = groups.schema.names

    def aggregate_terms(terms: list[pa.RecordBatch]) -> Batches:
        table = pa.Table.from_batches(terms)
        if not names and (codes := table["code"].to_numpy()).max(initial=0) < 4 * len(
            codes
        ):
            sums = np.bincount(codes, table["support"].to_numpy())
            yield pa.record_batch(
                {"code": np.flatnonzero(sums), "support": sums[sums > 0]}
            )
            return
        grouped = table.group_by([*names, "code"], use_threads=False)
        for sums in (
            grouped.aggregate([("support", "sum")]).combine_chunks().to_batches()
        ):
            yield with_columns(
                sums.select([*names, "code"]), support=sums["support_sum"]
            )

    pending, n_terms = [], 0
    for occurrences in parts:
        group_columns = {name: groups[name].take(occurrences.block) for name in names}
        pending.append(
            pa.record_batch(
                group_columns
                | {"code": occurrences.code, "support": occurrences.probabilities()}
            )
        )
        n_terms += len(occurrences.code)
        if n_terms >= SUMMED_TERMS:
            pending = list(aggregate_terms(pending))
            n_terms = 0
            if sum(map(len, pending)) >= 2 * SUMMED_TERMS:
                yield from pending
                pending = []
    if pending:
        yield from aggregate_terms(pending)


def scores(batches: Batches, lattice: Lattice, names: pa.Array) -> Batches:
    """Yield each block's ``(pattern, prob)`` rows with positive ``prob``, for members that are non-null in ``names``."""
    is_requested = names.is_valid().to_numpy(zero_copy_only=False)
    for batch in _split_batches(batches, lattice):
        for occurrences in _iter_member_occurrences(batch, lattice):
            selected = np.flatnonzero(
                is_requested[occurrences.code] & (occurrences.probabilities() > 0)
            )
            rows = batch.drop_columns(["events"]).take(occurrences.block[selected])
            yield with_columns(
                rows,
                pattern=names.take(occurrences.code[selected]),
                prob=occurrences.probabilities()[selected],
            )


def score_vectors(batches: Batches, lattice: Lattice, per_start: int = 1) -> Batches:
    """Compute a sparse ``scores`` vector per block, with each member's probability within that block only."""
    for batch in _split_batches(batches, lattice, per_start):
        levels = [
            (level.block, level.code, level.probabilities())
            for level in _iter_member_occurrences(batch, lattice)
        ]
        block, member, prob = map(np.concatenate, zip(*levels))
        order = np.lexsort((member, block))
        scores = SparseProbabilities(member[order], prob[order]).nested(
            np.bincount(block, minlength=len(batch))
        )
        yield with_columns(batch.drop_columns(["events"]), scores=scores)


def long_score_vectors(
    batches: Batches,
    lattice: Lattice,
    concatenate: Callable[
        [SparseProbabilities, SparseProbabilities], SparseProbabilities
    ],
) -> Batches:
    """Compute :func:`score_vectors` when even a single block's starts may not fit in memory.

    Such a block is scored in chunks of events, and the resulting vectors are combined with ``concatenate``.
    """
    fan_outs = lattice.fan_outs()
    for batch in _split_batches(batches, lattice):
        events = batch["events"].flatten()
        block = parent_indices(batch["events"])
        n_starts = _max_starts_per_event(events, lattice, fan_outs)
        start_offsets = np.cumsum(n_starts) - n_starts
        chunk = (start_offsets - start_offsets[np.searchsorted(block, block)]) // (
            LEVEL_STARTS // LONG_WEIGHT // 2
        )
        bounds = np.union1d(run_offsets(block), run_offsets(chunk))
        scored = score_vectors(
            [pa.record_batch({"events": to_list_array(events, np.diff(bounds))})],
            lattice,
            LONG_WEIGHT,
        )
        vectors = (
            vector
            for part in scored
            for vector in SparseProbabilities.each_of(part["scores"])
        )
        empty_vector = SparseProbabilities(np.zeros(0, np.int32), np.zeros(0))
        n_chunks = np.bincount(block[bounds[:-1]], minlength=len(batch))
        totals = [
            functools.reduce(concatenate, itertools.islice(vectors, n), empty_vector)
            for n in n_chunks
        ]
        scores = SparseProbabilities(*map(np.concatenate, zip(*totals))).nested(
            [len(total.member) for total in totals]
        )
        yield with_columns(batch.drop_columns(["events"]), scores=scores)


def item_starts(batches: Batches) -> Batches:
    """Yield ``(pattern, starts)`` for every item, treating each block as the last of its sequence."""
    for batch in batches:
        lattice = build_item_lattice(batch["events"])
        yield from starts(iter([batch]), lattice, lattice.items)


def starts(
    batches: Batches, lattice: Lattice, names: pa.Array, has_carry: bool = False
) -> Batches:
    """Yield ``(pattern, starts)`` for the named members. A sparse ``carry`` holds their probabilities in later blocks."""
    for batch in _split_batches(batches, lattice, per_block=len(names) * has_carry):
        eids = batch["events"].flatten().field("eid").to_numpy()
        passthrough = batch.drop_columns(["events"])
        carry = None
        if has_carry:
            passthrough = passthrough.drop_columns(["carry"])
            carry = np.zeros((len(batch), len(names)))
            member, prob = (
                column.to_numpy() for column in batch["carry"].flatten().flatten()
            )
            carry[parent_indices(batch["carry"]), member] = prob
        for occurrences in _iter_member_occurrences(batch, lattice, carry):
            yield build_index_rows(
                passthrough, occurrences, names.take(occurrences.code), eids
            )


def build_index_rows(
    blocks: pa.RecordBatch,
    occurrences: Occurrences,
    pattern: pa.Array,
    eids: np.ndarray,
) -> pa.RecordBatch:
    """Build one index row per occurrence list with a non-null ``pattern``, prefixed with its block's columns."""
    rows = with_columns(
        blocks.take(occurrences.block),
        pattern=pattern,
        starts=build_start_lists(occurrences, eids),
    )
    return rows.filter(pattern.is_valid())


def build_start_lists(occurrences: Occurrences, eids: np.ndarray) -> pa.ListArray:
    entries = to_struct_array(
        eid=eids[occurrences.event],
        prob=occurrences.prob,
        rest_prob=occurrences.rest_prob,
        suffix_prob=occurrences.suffix_prob,
    )
    return to_list_array(entries, np.diff(occurrences.bounds))


class PatternElements(NamedTuple):
    """The elements of ``patterns``, flattened in pattern order, as members of an itemset lattice."""

    patterns: pa.Array
    n_elements: np.ndarray
    member: np.ndarray


def steps(
    batches: Batches, lattice: Lattice, elements: PatternElements, needs_all: bool
) -> Batches:
    """Yield ``(pattern, steps)`` for blocks containing any element of a pattern, or all of them if ``needs_all``."""
    element_pattern, element_position = expand_ranges(
        np.zeros_like(elements.n_elements), elements.n_elements
    )
    for batch in _split_batches(
        batches, lattice, per_start=np.bincount(elements.member, minlength=1).max()
    ):
        events = batch["events"].flatten()
        occurrences = Occurrences.concatenate(
            list(_iter_member_occurrences(batch, lattice))
        )

        # Join occurrence lists to pattern elements on their itemset. A run is one (block, pattern) pair.
        order, begin, n_matches = find_equal_ranges(elements.member, occurrences.code)
        list_idx, match_idx = expand_ranges(begin, n_matches)
        pattern = element_pattern[order[match_idx]]
        position = element_position[order[match_idx]]
        runs, run = np.unique(
            occurrences.block[list_idx] * len(elements.patterns) + pattern,
            return_inverse=True,
        )
        run_block, run_pattern = np.divmod(runs, len(elements.patterns))
        is_selected = np.bincount(run) >= elements.n_elements[run_pattern] * needs_all

        # Merge each run's lists by event, recording which elements each event contains.
        match_idx, start = expand_ranges(
            occurrences.bounds[list_idx],
            np.diff(occurrences.bounds)[list_idx] * is_selected[run],
        )
        step_keys, step = np.unique(
            run[match_idx] * len(events) + occurrences.event[start], return_inverse=True
        )
        step_run, event = np.divmod(step_keys, len(events))
        widths = elements.n_elements[run_pattern[step_run]]
        hits = np.zeros(widths.sum(), bool)
        hits[(np.cumsum(widths) - widths)[step] + position[match_idx]] = True
        eid = events.field("eid").take(event)
        prob = events.field("prob").take(event)
        n_steps = np.bincount(step_run, minlength=len(runs))[is_selected]
        yield with_columns(
            batch.drop_columns(["events"]).take(run_block[is_selected]),
            pattern=elements.patterns.take(run_pattern[is_selected]),
            steps=to_list_array(
                to_struct_array(eid=eid, prob=prob, hits=to_list_array(hits, widths)),
                n_steps,
            ),
        )


def _filter_longest(
    groups: pa.RecordBatch, levels: Iterator[tuple[int, Occurrences]], lattice: Lattice
) -> LongestOccurrences:
    return (
        (groups, occurrences)
        for length, occurrences in levels
        if length == len(lattice.codes) and len(occurrences.code)
    )


def _iter_member_occurrences(
    batch: pa.RecordBatch, lattice: Lattice, carry: np.ndarray | None = None
) -> Iterator[Occurrences]:
    """Yield the occurrences for each pattern length, with codes replaced by member indices."""
    for length, occurrences in iter_occurrences_by_length(
        batch["events"], lattice, carry
    ):
        yield replace(occurrences, code=lattice.members(length, occurrences.code))


def _split_batches(
    batches: Batches, lattice: Lattice, per_start: int = 1, per_block: int = 0
) -> Batches:
    """Split batches so that each length's occurrences fit in memory even if every item starts every pattern it can."""
    fan_outs = lattice.fan_outs()
    for batch in batches:
        events = batch["events"]
        n_starts = np.bincount(
            parent_indices(events),
            _max_starts_per_event(events.flatten(), lattice, fan_outs),
            len(events),
        )
        for part in slice_by_cost(n_starts * per_start + per_block, LEVEL_STARTS):
            yield batch[part]


def _max_starts_per_event(
    events: pa.StructArray, lattice: Lattice, fan_outs: np.ndarray
) -> np.ndarray:
    """Return how many members of one length could start at each event. Items not in the lattice count as one."""
    items = events.field("items")
    item = pc.index_in(items.flatten(), lattice.items).fill_null(-1).to_numpy()
    return np.bincount(parent_indices(items), np.append(fan_outs, 1)[item], len(events))
