"""Plan how many sequences use each combination of lengths. The cost depends on the capacity, not the corpus size.

The method is histogram packing by non-negative least squares (Krell et al., 2021).
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

PackingPlan = Counter[tuple[int, ...]]

# Stop fitting when the squared error, in pieces, improves by less than this. The rounding error is far larger.
TOLERANCE = 0.01

# Scoring all patterns is the most expensive step, so a shortlist of the best is reused for several iterations.
SHORTLIST, STEPS_PER_SHORTLIST = 2048, 16


def plan_sequences(histogram: np.ndarray, depth: int = 3) -> PackingPlan:
    """Return the number of sequences for each combination of lengths, giving every piece exactly one slot.

    ``histogram[n]`` counts the pieces of length ``n``, and its last index is the capacity.
    """
    patterns = enumerate_exact_patterns(len(histogram) - 1, depth)
    patterns = patterns[((histogram[patterns] > 0) | (patterns == 0)).all(axis=1)]
    repeats = fit_repeat_counts(patterns, histogram)
    # Rounding further down leaves more pieces for best-fit packing, which helps when counts are small.
    roundings = (
        np.floor(repeats + shift).astype(np.int64) for shift in (0.5, 0.0, -1.0)
    )
    return min(
        (
            _build_plan_with_residuals(patterns, rounded, histogram)
            for rounded in roundings
        ),
        key=Counter.total,
    )


def _build_plan_with_residuals(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> PackingPlan:
    """Apply each pattern up to its repeat count while enough pieces remain, then pack the rest by best fit."""
    plan = Counter()
    remaining = histogram.astype(np.int64)
    for index in np.flatnonzero(repeats > 0):
        lengths, slot_counts = np.unique(
            patterns[index][patterns[index] > 0], return_counts=True
        )
        if count := int(min(repeats[index], (remaining[lengths] // slot_counts).min())):
            remaining[lengths] -= count * slot_counts
            plan[tuple(np.repeat(lengths, slot_counts)[::-1].tolist())] = count
    return plan + pack_best_fit(remaining)


def enumerate_exact_patterns(capacity: int, depth: int) -> np.ndarray:
    """Return all combinations of at most ``depth`` lengths that sum to ``capacity``, longest first and zero-padded."""
    patterns = np.zeros((1, 0), np.int64)
    for open_slots in range(depth, 0, -1):
        free_space = capacity - patterns.sum(axis=1)
        max_length = np.minimum(free_space, patterns.min(axis=1, initial=capacity))
        n_choices = max_length - -(-free_space // open_slots) + 1
        parent = np.repeat(np.arange(len(patterns)), n_choices)
        decrement = np.arange(len(parent)) - (np.cumsum(n_choices) - n_choices)[parent]
        patterns = np.column_stack([patterns[parent], max_length[parent] - decrement])
    return patterns


def fit_repeat_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative pattern repeat counts to the histogram with the Lawson-Hanson active-set method.

    Squared errors are weighted by length because long pieces are harder to pack afterwards. The solution uses
    at most one pattern per length, so little is lost by rounding.
    """
    active = _ActiveSet(patterns, histogram)
    slots = np.ascontiguousarray(patterns.T)
    norms = np.sqrt(sum(active.weights[a] * (a == b) for a in slots for b in slots))
    best_error = np.inf
    while (
        len(patterns)
        and (error := active.weights @ active.residual() ** 2) < best_error - TOLERANCE
    ):
        best_error = error
        gains = (active.weights * active.residual())[slots].sum(axis=0) / norms
        shortlist = np.flatnonzero(
            gains >= np.quantile(gains, max(0, 1 - SHORTLIST / len(gains)))
        )
        shortlist_slots = slots[:, shortlist]
        shortlist_norms = norms[shortlist]
        for _ in range(STEPS_PER_SHORTLIST):
            gains = (active.weights * active.residual())[shortlist_slots].sum(
                axis=0
            ) / shortlist_norms
            if gains.max() <= TOLERANCE or not active.add(shortlist[gains.argmax()]):
                break
    return np.bincount(active.members, active.repeats, len(patterns))


class _ActiveSet:
    """The active patterns and their least-squares repeat counts, which are all positive between calls."""

    def __init__(self, patterns: np.ndarray, histogram: np.ndarray) -> None:
        self._patterns = patterns
        self._histogram = histogram
        self._inverse = _GramInverse(len(histogram))
        self.weights = np.arange(len(histogram)) / len(histogram)
        self.members = np.zeros(0, np.int64)
        self.repeats = np.zeros(0)

    def residual(self) -> np.ndarray:
        slot_repeats = np.repeat(self.repeats, self._patterns.shape[1])
        return self._histogram - np.bincount(
            self._patterns[self.members].ravel(), slot_repeats, len(self._histogram)
        )

    def add(self, pattern: int) -> bool:
        """Add a pattern unless it is linearly dependent on the members, and remove any whose count falls to zero."""
        column = self.weights * np.bincount(
            self._patterns[pattern], minlength=len(self.weights)
        )
        inner_products = column[self._patterns[self.members]].sum(axis=1)
        projection = inner_products[inner_products > 0] @ self._inverse.rows(
            np.flatnonzero(inner_products)
        )
        schur_complement = (
            column[self._patterns[pattern]].sum() - projection @ inner_products
        )
        if schur_complement <= 1e-9:
            return False
        self._inverse.grow(projection, schur_complement)
        step = np.append(-projection, 1) * (column @ self.residual() / schur_complement)
        self.members, self.repeats = np.append(self.members, pattern), np.append(
            self.repeats, 0
        )
        target = self.repeats + step
        while len(negative := np.flatnonzero(target < 0)):
            step_sizes = self.repeats[negative] / (
                self.repeats[negative] - target[negative]
            )
            self.repeats = np.maximum(
                self.repeats + step_sizes.min() * (target - self.repeats), 0
            )
            index = negative[step_sizes.argmin()]
            pivot_row = self._inverse.shrink(index)
            target = _swap_remove(target - pivot_row * target[index], index)
            self.members, self.repeats = _swap_remove(
                self.members, index
            ), _swap_remove(self.repeats, index)
        self.repeats = target
        return True


class _GramInverse:
    """The inverse Gram matrix of a changing set of columns. Rank-one updates are buffered and applied in batches."""

    def __init__(self, max_size: int, buffer_size: int = 64) -> None:
        self._matrix = np.zeros((max_size, max_size))
        self._size = 0
        self._vectors = np.zeros((max_size, buffer_size))
        self._factors = np.zeros(buffer_size)
        self._n_pending = 0

    def rows(self, places: np.ndarray | int) -> np.ndarray:
        pending = (self._vectors[places] * self._factors) @ self._vectors[
            : self._size
        ].T
        return self._matrix[places, : self._size] + pending

    def grow(self, projection: np.ndarray, schur_complement: float) -> None:
        self._matrix[self._size] = self._matrix[:, self._size] = self._vectors[
            self._size
        ] = 0
        self._size += 1
        self._update(np.append(projection, -1), 1 / schur_complement)

    def shrink(self, index: int) -> np.ndarray:
        """Replace column ``index`` with the last column, and return the removed row divided by its diagonal entry."""
        row = self.rows(index)
        self._update(row, -1 / row[index])
        self._size -= 1
        self._vectors[index], self._matrix[index] = (
            self._vectors[self._size],
            self._matrix[self._size],
        )
        self._matrix[:, index] = self._matrix[:, self._size]
        return row / row[index]

    def _update(self, vector: np.ndarray, factor: float) -> None:
        vectors = self._vectors[: self._size]
        vectors[:, self._n_pending], self._factors[self._n_pending] = vector, factor
        self._n_pending += 1
        if self._n_pending == len(self._factors):
            self._matrix[: self._size, : self._size] += (
                vectors * self._factors
            ) @ vectors.T
            self._factors[:], self._n_pending = 0, 0


def _swap_remove(values: np.ndarray, index: int) -> np.ndarray:
    values[index] = values[-1]
    return values[:-1]


def pack_best_fit(histogram: np.ndarray) -> PackingPlan:
    """Pack the histogram by best-fit decreasing, assigning equal-length pieces to identical sequences in bulk."""
    capacity = len(histogram) - 1
    bins_by_space: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in range(capacity, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            free_space = next(
                (
                    free_space
                    for free_space in range(length, capacity)
                    if bins_by_space.get(free_space)
                ),
                capacity,
            )
            pattern, available = (
                bins_by_space[free_space].pop()
                if free_space < capacity
                else ((), remaining)
            )
            pieces_per_bin = min(free_space // length, remaining)
            count = min(available, remaining // pieces_per_bin)
            if pattern and count < available:
                bins_by_space[free_space].append((pattern, available - count))
            bins_by_space[free_space - pieces_per_bin * length].append(
                (pattern + (length,) * pieces_per_bin, count)
            )
            remaining -= pieces_per_bin * count
    plan: PackingPlan = Counter()
    for sequences in bins_by_space.values():
        for lengths, count in sequences:
            plan[lengths] += count
    return plan
