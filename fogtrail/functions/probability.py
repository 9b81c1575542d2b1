"""Probability helpers for independent events, and thresholds on expected support."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_PROBABILITY = 0.8
DEFAULT_MIN_SUPPORT = 1.2
DEFAULT_DECIMALS = 9


def validate_probability(prob: float) -> float:
    if not 0 <= prob <= 1:
        raise ValueError(f"a probability must lie in [0, 1], got {prob}")
    return float(prob)


def at_least_one(prob: str = "prob") -> Column:
    """Aggregate a group of independent events into the probability that at least one occurs.

    ``1 - product(1 - p)`` cancels to zero for very small probabilities, where their sum is more accurate.
    """
    return F.when(F.sum(prob) < 1e-8, F.sum(prob)).otherwise(
        1 - F.product(1 - F.col(prob))
    )


def effective_threshold(
    threshold: Column | float, decimals: int = DEFAULT_DECIMALS
) -> Column | float:
    """Return the smallest value that meets ``threshold`` at a precision of ``decimals`` decimal places.

    The floating-point error of a distributed sum depends on summation order. A value that is mathematically
    equal to the threshold must pass regardless of that order.
    """
    return threshold - 0.5 * 10.0**-decimals


def meets_threshold(
    value: str, threshold: Column | float, decimals: int = DEFAULT_DECIMALS
) -> Column:
    """Check whether the SQL expression ``value`` is positive and at least ``threshold``, within rounding tolerance."""
    return (F.expr(value) >= effective_threshold(threshold, decimals)) & F.expr(
        f"{value} > 0"
    )


@dataclass(frozen=True)
class Threshold:
    """An inclusive minimum expected support of ``base + n_sequences / one_in``."""

    base: float = DEFAULT_MIN_SUPPORT
    one_in: float = math.inf
    decimals: int = DEFAULT_DECIMALS

    def __post_init__(self) -> None:
        if not (self.base >= 0 and self.one_in > 0):
            raise ValueError(f"a threshold needs base >= 0 and one_in > 0, got {self}")

    @classmethod
    def of(cls, min_support: Threshold | float) -> Threshold:
        """Coerce ``min_support`` to a Threshold, treating a plain number as an absolute expected count."""
        return (
            min_support
            if isinstance(min_support, Threshold)
            else cls(float(min_support))
        )

    def at(self, n_sequences: Column | int) -> Column | float:
        """Return the minimum expected count for a database of ``n_sequences`` sequences."""
        return self.base + n_sequences / self.one_in
