"""The compact form in which tasks hold a bounded set of patterns."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fogtrail.kernels.segments import (
    Batches,
    SparseProbabilities,
    parent_indices,
    expand_ranges,
    slice_by_cost,
    with_columns,
)

SEPARATOR = re.compile("[,|]")

# Terms of the vectors that are concatenated at once.
CUTS_PER_SLICE = 1 << 17


class Lattice(NamedTuple):
    """Patterns by length, together with all their ancestors. These members are numbered in that order.

    ``codes[k - 1]`` lists the patterns of ``k`` items in ascending order. An item's code is its position
    in ``items``. A longer pattern's code packs the positions of its two parents and ``later``, which is 1
    if its first separator is a pipe. ``has_all_pairs`` promises that no pair outside it is worth extending.
    With ``max_gap``, a member starts only where its elements can follow each other within that many eids.
    """

    items: pa.Array
    codes: list[np.ndarray]
    has_all_pairs: bool = False
    max_gap: int | None = None

    def offset(self, length: int) -> int:
        """The number of members that are shorter than ``length``."""
        return sum(map(len, self.codes[: length - 1]))

    def members(self, length: int, codes: np.ndarray) -> np.ndarray:
        return self.offset(length) + np.searchsorted(self.codes[length - 1], codes)

    def encode(self, length: int, drop_last, drop_first, later):
        return (drop_last * len(self.codes[length - 2]) + drop_first) * 2 + later

    def decode(
        self, length: int, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Undo :meth:`encode`. Both parents of an item are the empty pattern, at position 0."""
        if length == 1:
            return (np.zeros_like(codes),) * 3
        return *np.divmod(codes >> 1, len(self.codes[length - 2])), codes & 1

    def prefixes(self, length: int, codes: np.ndarray, n_items: int = 1) -> np.ndarray:
        """The codes of the patterns' first ``n_items`` items."""
        for k in range(length, n_items, -1):
            codes = self.codes[k - 2][self.decode(k, codes)[0]]
        return codes

    def fan_outs(self, n_items: int = 1) -> np.ndarray:
        """For each member of ``n_items`` items, the most members of one length that begin with it."""
        head = np.arange(len(self.codes[n_items - 1]))
        most = np.ones_like(head)
        for length, codes in enumerate(self.codes[n_items:], n_items + 1):
            head = head[self.decode(length, codes)[0]]
            most = np.maximum(most, np.bincount(head, minlength=len(most)))
        return most

    def descendant_counts(self) -> Iterator[float]:
        """How many candidates the longest members give rise to at each further length, if none fails."""
        length = len(self.codes)
        if length == 1:
            yield 1.5 * len(self.items) ** 2
            return
        drop_last, drop_first, _ = self.decode(length, self.codes[-1])
        chains = np.ones(len(drop_last))
        while True:
            chains = np.bincount(drop_first, chains, len(self.codes[-2]))[drop_last]
            yield chains.sum()

    def spell(self, length: int, codes: np.ndarray) -> pa.Array:
        codes, repeat = np.unique(codes, return_inverse=True)
        parts = []
        for k in range(length, 1, -1):
            _, drop_first, later = self.decode(k, codes)
            parts += [
                self.items.take(self.prefixes(k, codes)),
                pa.array([",", "|"]).take(later),
            ]
            codes = self.codes[k - 2][drop_first]
        return pc.binary_join_element_wise(*parts, self.items.take(codes), "").take(
            repeat
        )


def build_lattice(
    patterns: Iterable[str], max_bytes: float = math.inf
) -> tuple[Lattice, dict[str, int]] | None:
    """The lattice of normal-form patterns, and the number of each member.

    Returns None as soon as the members take more than ``max_bytes``.
    """
    parents: dict[int, dict[str, tuple]] = defaultdict(dict)
    pending = list(patterns)
    while pending:
        pattern = pending.pop()
        level = parents[1 + pattern.count(",") + pattern.count("|")]
        if pattern not in level:
            cuts = [found.start() for found in SEPARATOR.finditer(pattern)]
            level[pattern] = (
                (pattern[: cuts[-1]], pattern[cuts[0] + 1 :], pattern[cuts[0]] == "|")
                if cuts
                else ()
            )
            pending += level[pattern][:2]
            max_bytes -= len(pattern)
            if max_bytes < 0:
                return None

    items = sorted(parents[1])
    lattice = Lattice(pa.array(items, pa.string()), [np.arange(len(items))])
    place = {item: i for i, item in enumerate(items)}
    for length in range(2, len(parents) + 1):
        coded = sorted(
            (
                lattice.encode(length, place[drop_last], place[drop_first], later),
                pattern,
            )
            for pattern, (drop_last, drop_first, later) in parents[length].items()
        )
        lattice.codes.append(np.array([code for code, _ in coded]))
        place.update((pattern, i) for i, (_, pattern) in enumerate(coded))
    return lattice, {pattern: i for i, pattern in enumerate(place)}


class PatternCuts(NamedTuple):
    """Every way to cut a member before one of its elements, as member numbers; -1 is the empty pattern.

    The cuts are ordered by ``onward``, so that a stretch's members lead straight to the cuts that they can finish.
    """

    onward: np.ndarray
    member: np.ndarray
    before: np.ndarray
    through: np.ndarray

    @classmethod
    def of(cls, number: dict[str, int]) -> PatternCuts:
        cuts = []
        for pattern, member in number.items():
            elements = pattern.split("|")
            prefixes = [
                number["|".join(elements[: i + 1])] for i in range(len(elements))
            ]
            suffixes = [number["|".join(elements[i:])] for i in range(len(elements))]
            cuts += zip(suffixes, [member] * len(elements), [-1, *prefixes], prefixes)
        return cls(*np.array(sorted(cuts), int).reshape(-1, 4).T.copy())

    def concatenate(
        self,
        earlier: SparseProbabilities,
        later: SparseProbabilities,
        width: int | None = None,
    ) -> SparseProbabilities:
        """The members' probabilities in two stretches of events end to end, from those in each.

        Either the earlier stretch holds all of a member, or exactly the part before a cut and the later
        stretch the part from there onward. Members that neither stretch leads to cost nothing.

        With ``width``, the vectors hold many sequences, each numbered on from its own multiple of that.
        """
        if not (len(earlier.member) and len(later.member)):
            return earlier if len(earlier.member) else later
        onward = later.member % width if width else later.member
        begin = np.searchsorted(self.onward, onward)
        rest, cut = expand_ranges(
            begin, np.searchsorted(self.onward, onward, "right") - begin
        )
        first = (later.member - onward)[rest]
        before = self.before[cut]
        stops_at_cut = np.where(
            before < 0, 1.0, earlier.at(first + before)
        ) - earlier.at(first + self.through[cut])
        terms = np.append(earlier.prob, stops_at_cut * later.prob[rest])
        members, place = np.unique(
            np.append(earlier.member, first + self.member[cut])[terms > 0],
            return_inverse=True,
        )
        return SparseProbabilities(
            members, np.minimum(np.bincount(place, terms[terms > 0]), 1.0)
        )

    def concatenate_rows(self, batches: Batches) -> Batches:
        """Replace each row's vectors ``earlier`` and ``later`` by ``held``, their concatenation."""
        n_cuts = np.bincount(self.onward, minlength=1)
        width = len(n_cuts)

        def end_to_end(vectors: pa.ListArray) -> SparseProbabilities:
            member, prob = (column.to_numpy() for column in vectors.flatten().flatten())
            return SparseProbabilities(parent_indices(vectors) * width + member, prob)

        for batch in batches:
            later = batch["later"]
            n_terms = np.bincount(
                parent_indices(later),
                n_cuts[later.flatten().field("member").to_numpy()],
                len(batch),
            )
            for part in slice_by_cost(
                n_terms + batch["earlier"].value_lengths().to_numpy(), CUTS_PER_SLICE
            ):
                rows = batch[part]
                joined = self.concatenate(
                    end_to_end(rows["earlier"]), end_to_end(rows["later"]), width
                )
                row, member = np.divmod(joined.member, width)
                held = SparseProbabilities(member, joined.prob).nested(
                    np.bincount(row, minlength=len(rows))
                )
                yield with_columns(rows.drop_columns(["earlier", "later"]), held=held)
