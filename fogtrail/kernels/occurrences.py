"""Occurrence lists for many patterns in a batch of blocks, and the joins that derive child lists from parent lists.

A pattern is only evaluated in blocks that contain both of its parents, so the cost scales with the number of
occurrences rather than the number of patterns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, fields, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fogtrail.kernels.lattice import Lattice
from fogtrail.kernels.segments import (
    run_offsets,
    find_equal_ranges,
    fold_backward,
    parent_indices,
    build_membership_filter,
    expand_ranges,
    slice_by_cost,
    spans,
)

# Number of starts joined per slice. Small slices bound memory usage and fit in the CPU cache.
SLICE_STARTS = 1 << 16

# The ``left`` list index, ``right`` list index and ``gap`` of each candidate child.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass
class Occurrences:
    """Lists of starts (the events at which a pattern can start in a block), in event order.

    ``block`` and ``code`` have one entry per list, ``bounds`` holds the list offsets, and the remaining fields
    have one entry per start.

    With a maximum gap, each start has a ``horizon``: the last event close enough to continue it. The lists then
    contain only the starts of occurrences that satisfy the gap constraint. Their probabilities allow any chain
    of such starts regardless of distance, so they are upper bounds.
    """

    block: np.ndarray
    code: np.ndarray
    bounds: np.ndarray
    event: np.ndarray
    prob: np.ndarray
    rest_prob: np.ndarray
    suffix_prob: np.ndarray
    horizon: np.ndarray | None = None

    @classmethod
    def folded(
        cls,
        block,
        code,
        bounds,
        event,
        prob,
        rest_prob,
        carry: np.ndarray | float = 0.0,
    ) -> Occurrences:
        """Build occurrences, computing ``suffix_prob``. ``carry`` is each pattern's probability in later blocks."""
        terms, last = prob * rest_prob, bounds[1:] - 1
        terms[last] += (1 - prob[last]) * carry
        return cls(
            block,
            code,
            bounds,
            event,
            prob,
            rest_prob,
            np.minimum(fold_backward(terms, 1 - prob, bounds), 1.0),
        )

    @classmethod
    def concatenate(cls, parts: list[Occurrences]) -> Occurrences:
        columns = (
            [getattr(part, field.name) for part in parts] for field in fields(cls)
        )
        combined = cls(
            *(
                None if column[0] is None else np.concatenate(column)
                for column in columns
            )
        )
        return replace(
            combined,
            bounds=np.cumsum(
                np.concatenate([[0], *(np.diff(part.bounds) for part in parts)])
            ),
        )

    def probabilities(self) -> np.ndarray:
        return self.suffix_prob[self.bounds[:-1]]

    def take(self, indices: np.ndarray) -> Occurrences:
        n_starts = np.diff(self.bounds)[indices]
        _, start = expand_ranges(self.bounds[indices], n_starts)
        columns = self.event, self.prob, self.rest_prob, self.suffix_prob, self.horizon
        starts = (None if column is None else column[start] for column in columns)
        return Occurrences(
            self.block[indices],
            self.code[indices],
            np.append(0, np.cumsum(n_starts)),
            *starts,
        )


class ParentOccurrences:
    """Occurrence lists for one pattern length, indexed for joining.

    A child pattern is the first item of the ``left`` parent prepended to the ``right`` parent, in an earlier
    event if ``gap`` is 1 or in the same event if it is 0.
    """

    def __init__(self, lists: Occurrences) -> None:
        self.lists = lists
        self.n_starts = np.diff(lists.bounds)
        self.first_start = lists.event[lists.bounds[:-1]]
        self.last_start = lists.event[lists.bounds[1:] - 1]
        self.stride = lists.event.max(initial=0) + 2
        # Each start gets an ascending key and two continuation probabilities, for a child starting in the same
        # or in an earlier event. A trailing sentinel keeps every search result in bounds.
        keys = (
            np.repeat(np.arange(len(self.n_starts)) * self.stride, self.n_starts)
            + lists.event
        )
        self.start_keys = np.append(keys, np.iinfo(np.int64).max)
        self.continuations = np.append(
            np.column_stack([lists.rest_prob, lists.suffix_prob]), [0.0, 0.0]
        )

    def all_children(
        self,
        lattice: Lattice,
        length: int,
        allow_repeats: bool,
        candidate_filter: Callable | None = None,
    ) -> Iterator[Occurrences]:
        """Join all pairs of lists in a block where left minus its first item equals right minus its last item.

        ``candidate_filter`` optionally selects children before the join, given their parents' lattice indices and gap.
        """
        level_idx = np.searchsorted(lattice.codes[length - 2], self.lists.code)
        for left, right, gap in (
            self.item_pairs(allow_repeats)
            if length == 2
            else self._overlapping(lattice, length)
        ):
            if candidate_filter is not None:
                selected = np.flatnonzero(
                    candidate_filter(level_idx[left], level_idx[right], gap)
                )
                left = left[selected]
                right = right[selected]
                gap = gap[selected]
            yield self.join(
                left,
                right,
                gap,
                lattice.encode(length, level_idx[left], level_idx[right], gap),
            )

    def item_pairs(self, allow_repeats: bool) -> Iterator[Pairs]:
        """Yield sequential and same-event pairs of single-item lists, block by block.

        Only pairs allowed by the lists' first and last starts are generated. Sorting by those starts makes each
        list's matches contiguous, which avoids building and then filtering a cross join.
        """
        block = self.lists.block * self.stride
        code = self.lists.code
        first = block + self.first_start
        last = block + self.last_start
        by_first = np.argsort(first)
        by_last = np.argsort(last)
        sorted_first = first[by_first]
        sorted_last = last[by_last]
        next_idx = np.arange(1, len(first) + 1)
        begin = np.searchsorted(sorted_last, sorted_first, side="right")
        n_sequential = (
            np.searchsorted(sorted_last, block[by_first] + self.stride) - begin
        )
        n_same_event = (
            np.searchsorted(sorted_first, last[by_first], side="right") - next_idx
        )
        # Either item of a same-event pair can be the left parent, so the cost includes the starts of both.
        n_starts = self.n_starts[by_first]
        cum_starts = np.cumsum(n_starts)
        cost = (
            (n_sequential + n_same_event) * n_starts
            + cum_starts[next_idx + n_same_event - 1]
            - cum_starts
        )
        for part in slice_by_cost(cost, SLICE_STARTS):
            left = np.repeat(by_first[part], n_sequential[part])
            right = by_last[spans(begin[part], n_sequential[part])]
            if not allow_repeats:
                differs = left != right
                left, right = left[differs], right[differs]
            a = np.repeat(by_first[part], n_same_event[part])
            b = by_first[spans(next_idx[part], n_same_event[part])]
            lower = np.where(code[a] < code[b], a, b)
            gap = np.repeat([1, 0], [len(left), len(lower)])
            yield np.append(left, lower), np.append(right, a + b - lower), gap

    def _overlapping(self, lattice: Lattice, length: int) -> Iterator[Pairs]:
        """Yield candidate pairs of multi-item parents. The left parent's first separator sets the child's gap."""
        prefix, suffix, gap = lattice.decode(length - 1, self.lists.code)
        block_key = self.lists.block * max(map(len, lattice.codes))
        order, begin, n_matches = find_equal_ranges(
            block_key + prefix, block_key + suffix
        )
        pair_filter = (
            build_membership_filter(lattice.codes[1])
            if length == 3 and lattice.has_all_pairs
            else None
        )
        for part in slice_by_cost(n_matches * self.n_starts, SLICE_STARTS):
            left, right = expand_ranges(begin[part], n_matches[part])
            left, right = left + part.start, order[right]
            is_candidate = self.last_start[right] - self.first_start[left] >= gap[left]
            if pair_filter:
                # The first and last items must also be a frequent pair. Repeated items may not have been counted.
                first, last = prefix[left], suffix[right]
                outer_code = lattice.encode(2, first, last, gap[left] | gap[right])
                is_candidate &= pair_filter(outer_code) | (first == last)
            pair = np.flatnonzero(is_candidate)
            yield left[pair], right[pair], gap[left[pair]]

    def listed_children(
        self, lattice: Lattice, length: int, carry: np.ndarray | None = None
    ) -> Iterator[Occurrences]:
        """Join parents only for the child patterns that are in the lattice.

        For sequences split across blocks, ``carry`` holds each member's probability in later blocks.
        """
        level, codes = lattice.codes[length - 2 : length]
        level_idx = np.searchsorted(level, self.lists.code)
        block = self.lists.block
        prefix, suffix, gap = lattice.decode(length, codes)
        _, begin, n_children = find_equal_ranges(prefix, level_idx)
        order = np.argsort(block * len(level) + level_idx, kind="stable")
        sorted_keys = np.append((block * len(level) + level_idx)[order], -1)
        might_contain = build_membership_filter(sorted_keys)
        for part in slice_by_cost(n_children * self.n_starts, SLICE_STARTS):
            left, child = expand_ranges(begin[part], n_children[part])
            left += part.start
            probe_keys = block[left] * len(level) + suffix[child]
            if carry is None:
                candidates = np.flatnonzero(might_contain(probe_keys))
                left = left[candidates]
                child = child[candidates]
                probe_keys = probe_keys[candidates]
            pos = np.searchsorted(sorted_keys[:-1], probe_keys)
            if carry is None:
                pair = np.flatnonzero(sorted_keys[pos] == probe_keys)
                yield self.join(
                    left[pair], order[pos[pair]], gap[child[pair]], codes[child[pair]]
                )
            else:
                right = np.where(
                    sorted_keys[pos] == probe_keys, np.append(order, -1)[pos], -1
                )
                rest_carry = carry[
                    block[left], lattice.offset(length - 1) + suffix[child]
                ]
                child_carry = carry[block[left], lattice.offset(length) + child]
                yield self.join(
                    left, right, gap[child], codes[child], rest_carry, child_carry
                )

    def join(
        self, left, right, gap, code, rest_carry=None, child_carry=None
    ) -> Occurrences:
        """Match each left start to the right parent's next start (``gap`` 1) or same-event start (``gap`` 0).

        Falls back to ``rest_carry`` past the right parent's last start, or where ``right`` is -1.
        """
        lists, n_starts = self.lists, self.n_starts[left]
        pair, start = expand_ranges(lists.bounds[left], n_starts)
        has_gap = gap[pair]
        probe_keys = (right * self.stride)[pair] + lists.event[start] + has_gap
        # Most lists are short, so the right parent's first start is usually the match.
        pos = lists.bounds[right][pair]
        unresolved = np.flatnonzero(self.start_keys[pos] < probe_keys)
        pos[unresolved] = np.searchsorted(self.start_keys, probe_keys[unresolved])
        is_match = (pos < lists.bounds[right + 1][pair]) & (
            (has_gap == 1) | (self.start_keys[pos] == probe_keys)
        )
        if lists.horizon is not None:
            is_match &= (
                self.start_keys[pos]
                <= (right * self.stride)[pair] + lists.horizon[start]
            )
        rest_prob = np.where(
            is_match,
            self.continuations[2 * pos + has_gap],
            0.0 if rest_carry is None else (rest_carry * gap)[pair],
        )
        selected = np.flatnonzero(rest_prob > 0)
        start = start[selected]
        bounds = run_offsets(pair[selected])
        pair = pair[selected[bounds[:-1]]]
        carry = 0.0 if child_carry is None else child_carry[pair]
        children = Occurrences.folded(
            lists.block[left[pair]],
            code[pair],
            bounds,
            lists.event[start],
            lists.prob[start],
            rest_prob[selected],
            carry,
        )
        return (
            children
            if lists.horizon is None
            else replace(children, horizon=lists.horizon[start])
        )


def rebatch_by_block(
    parts: Iterable[Occurrences], n_starts: int
) -> Iterator[Occurrences]:
    """Rebatch block-ordered parts into sorted batches of about ``n_starts`` starts, without splitting a block."""
    pending: list[Occurrences] = []

    def flush_before(end_block: float) -> Occurrences:
        lists = Occurrences.concatenate(pending)
        order = np.argsort(lists.block, kind="stable")
        n_complete = np.count_nonzero(lists.block < end_block)
        pending[:] = [lists.take(order[n_complete:])]
        return lists.take(order[:n_complete])

    for part in parts:
        if len(part.code):
            pending.append(part)
            if (
                sum(len(buffered.event) for buffered in pending) >= n_starts
                and pending[0].block.min() < part.block.max()
            ):
                yield flush_before(part.block.max())
    if pending:
        yield flush_before(np.inf)


def item_counts(events: pa.ListArray) -> np.ndarray:
    """Return the number of item rows in each block."""
    return np.bincount(
        parent_indices(events),
        events.flatten().field("items").value_lengths().to_numpy(),
        len(events),
    )


def build_item_lattice(events: pa.ListArray) -> Lattice:
    """Build a single-level lattice from the distinct items in a batch."""
    items = pc.unique(events.flatten().field("items").flatten())
    return Lattice(items, [np.arange(len(items))])


def iter_occurrences_by_length(
    events: pa.ListArray, lattice: Lattice, carry: np.ndarray | None = None
) -> Iterator[tuple[int, Occurrences]]:
    """Yield ``(length, occurrences)`` for the lattice's patterns in blocks of ``events``, shortest first."""
    flat_events = events.flatten()
    n_items = len(lattice.items)
    item = (
        pc.index_in(flat_events.field("items").flatten(), lattice.items)
        .fill_null(-1)
        .to_numpy()
    )
    event = parent_indices(flat_events.field("items"))[item >= 0]
    key = parent_indices(events)[event] * n_items + item[item >= 0]
    order = np.argsort(key, kind="stable")
    event = event[order]
    bounds = run_offsets(key[order])
    block, code = np.divmod(key[order[bounds[:-1]]], n_items)
    prob = flat_events.field("prob").to_numpy()[event]
    item_carry = 0.0 if carry is None else carry[block, code]
    occurrences = Occurrences.folded(
        block, code, bounds, event, prob, np.ones(len(event)), item_carry
    )
    if lattice.max_gap:
        occurrences = replace(
            occurrences, horizon=find_gap_window_ends(events, lattice.max_gap)[event]
        )
    return onward(occurrences, 1, lattice, carry)


def find_gap_window_ends(events: pa.ListArray, max_gap: int) -> np.ndarray:
    """For each flattened event, return the index of the last event in its block with an eid within ``max_gap``."""
    eid = events.flatten().field("eid").to_numpy()
    block = parent_indices(events)
    eids, rank = np.unique(eid, return_inverse=True)
    window_end = np.minimum(eids, np.iinfo(np.int64).max - max_gap) + max_gap
    last_rank = np.searchsorted(eids, window_end, side="right")[rank] - 1
    return (
        np.searchsorted(
            block * len(eids) + rank, block * len(eids) + last_rank, side="right"
        )
        - 1
    )


def onward(
    occurrences: Occurrences,
    first_length: int,
    lattice: Lattice,
    carry: np.ndarray | None = None,
) -> Iterator[tuple[int, Occurrences]]:
    """Yield the occurrences at ``first_length``, then those at each greater lattice length until none remain."""
    yield first_length, occurrences
    for length in range(first_length + 1, len(lattice.codes) + 1):
        if not len(occurrences.code):
            return
        occurrences = Occurrences.concatenate(
            list(ParentOccurrences(occurrences).listed_children(lattice, length, carry))
        )
        yield length, occurrences
