"""Projected databases: the parts of the whole sequences that a mining run still needs, shrinking with each length.

Once the frequent items are known, the infrequent items, eids and item names can be dropped, along with any
sequence that has fewer than two items left. The same applies to the occurrences of longer frequent patterns.
Passes therefore read a projection, which is built and read without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from fogtrail.kernels import scans
from fogtrail.kernels.lattice import Lattice
from fogtrail.kernels.tallies import PACKED_SCHEMA
from fogtrail.operators.scan import (
    SUPPORT,
    PatternScan,
    bucket_count,
    packed_totals,
    sum_partial_supports,
)
from fogtrail.scaling.distribution import map_batches
from fogtrail.scaling.scratch import materialize


@dataclass(frozen=True)
class Projection:
    """One row per sequence, with the concatenated occurrence lists of ``patterns`` of a single ``length``.

    For each list, a row stores ``member`` (an index into ``patterns``) and ``n_starts``. For each start, it stores
    the ``event`` rank, ``prob`` and, above length 1, ``rest_prob``. A gap constraint adds ``horizon``.
    At length 0, rows still have their original ``events``.

    Attributes:
        by: The only key columns retained. Supports are summed per group.
    """

    rows: DataFrame
    by: Sequence[str] = ()
    length: int = 0
    patterns: Sequence[str] = ()

    def onto(self, scan: PatternScan, length: int) -> Projection:
        """Return a checkpointed projection onto the scan's patterns, or their ancestors, with ``length`` items."""
        lattice = scan.lattice._replace(codes=scan.lattice.codes[:length])
        patterns = list(scan.number)[
            lattice.offset(length) : lattice.offset(length + 1)
        ]
        schema = ", ".join(
            f"{name} array<{dtype}>"
            for name, dtype in scans.projection_column_types(lattice).items()
        )
        return Projection(
            materialize(self._run(scans.project, scan, schema, lattice)),
            self.by,
            length,
            patterns,
        )

    def extension_supports(
        self, scan: PatternScan, last_length: int, allow_repeats: bool
    ) -> DataFrame:
        """Compute supports for the descendants of the scan's longest patterns, up to ``last_length``."""
        kernel = partial(
            scans.extension_supports,
            allow_repeats=allow_repeats,
            last_length=last_length,
        )
        return sum_partial_supports(self._run(kernel, scan, SUPPORT))

    def child_supports(
        self,
        scan: PatternScan,
        min_support: float,
        allow_repeats: bool,
        n_children: int,
    ) -> DataFrame:
        """Return supports of at least ``min_support`` for children of the scan's longest patterns. ``by`` must be empty.

        Intended for large candidate sets (about ``n_children``) that are mostly pruned: candidates are shuffled as
        integer arrays, regardless of item name length, and only those that reach ``min_support`` are decoded.
        """
        n_buckets = bucket_count(self.rows.sparkSession, n_children)
        kernel = partial(
            scans.coded_child_supports, allow_repeats=allow_repeats, n_buckets=n_buckets
        )
        decode = partial(scans.spell_children, lattice=scan.lattice)
        return packed_totals(
            self._run(kernel, scan, PACKED_SCHEMA),
            n_children,
            min_support,
            decode,
            SUPPORT,
        )

    def _run(
        self,
        kernel: Callable,
        scan: PatternScan,
        output_schema: str,
        lattice: Lattice | None = None,
    ) -> DataFrame:
        """Run ``kernel`` on occurrences of the lattice's longest patterns, which must descend from ``self.patterns``."""
        kernel = partial(kernel, lattice=lattice or scan.lattice)
        if not self.length:
            return map_batches(self.rows, self.by, ["events"], kernel, output_schema)
        member_ids = np.array(
            [scan.number.get(pattern, -1) for pattern in self.patterns], np.int32
        )
        reader = partial(
            scans.read_projection,
            length=self.length,
            places=member_ids - scan.lattice.offset(self.length),
        )
        return map_batches(
            self.rows,
            self.by,
            list(scans.projection_column_types(scan.lattice)),
            partial(kernel, read=reader),
            output_schema,
        )
