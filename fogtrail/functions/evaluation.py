"""Helpers for building SQL expression strings."""


def evaluate_once(sql: str) -> str:
    """Wrap an expensive select expression so that downstream filters and lambdas reuse its value.

    The optimizer inlines a plain expression wherever it is referenced, even in a lambda that runs for every
    element of an array. It never inlines the output of a generator.
    """
    return f"explode(array({sql}))"


def let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``value`` once and binds it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def double(value: float) -> str:
    """Format a Python number as a SQL double without loss of precision."""
    return f"double('{float(value)!r}')"
