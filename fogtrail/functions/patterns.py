"""Column expressions over pattern strings.

In ``a,b|c`` a comma separates the items of one element and a pipe starts an element that must match a
later event. A normalized pattern lists each element's distinct items in bytewise order. Functions
take a column name and return a Column, or a SQL string if their name ends in ``_sql``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_item(item: str) -> Column:
    """Check that a value is a valid pattern item: non-null, non-empty and free of separators."""
    return F.expr(is_valid_item_sql(item))


def is_valid_item_sql(item: str) -> str:
    return f"coalesce({item} != '' AND NOT contains({item}, ',') AND NOT contains({item}, '|'), false)"


def is_well_formed(pattern: str = "pattern") -> Column:
    """Check that a pattern is non-null and has no empty items."""
    return F.expr(rf"coalesce(NOT {pattern} RLIKE r'(\A|[,|])([,|]|\z)', false)")


def normalize_pattern(pattern: str = "pattern") -> Column:
    return F.expr(f"""array_join(
            transform(split({pattern}, '[|]'), e -> array_join(sort_array(array_distinct(split(e, ','))), ',')),
            '|')""")


def elements(pattern: str = "pattern") -> Column:
    """Split the pattern into an array of item arrays."""
    return F.expr(f"transform(split({pattern}, '[|]'), e -> split(e, ','))")


def items(pattern: str = "pattern") -> Column:
    """Return all items in order of appearance, including duplicates."""
    return F.expr(f"split({pattern}, '[,|]')")


def length(pattern: str = "pattern") -> Column:
    """Return the number of items in the pattern."""
    return F.expr(
        f"octet_length({pattern}) - octet_length(replace(replace({pattern}, ','), '|')) + 1"
    )


def n_elements(pattern: str = "pattern") -> Column:
    return F.expr(
        f"octet_length({pattern}) - octet_length(replace({pattern}, '|')) + 1"
    )


def head(pattern: str = "pattern") -> Column:
    """Return the first item with its trailing separator, or an empty string for a single-item pattern."""
    return F.expr(rf"regexp_extract({pattern}, r'\A[^,|]*[,|]', 0)")


def tail(pattern: str = "pattern") -> Column:
    """Return the last item with its leading separator, or an empty string for a single-item pattern."""
    return F.expr(rf"regexp_extract({pattern}, r'[,|][^,|]*\z', 0)")


def drop_first(pattern: str = "pattern") -> Column:
    """Return the pattern without its first item, or null for a single-item pattern."""
    return F.expr(rf"nullif(regexp_replace({pattern}, r'\A[^,|]*[,|]?', ''), '')")


def drop_last(pattern: str = "pattern") -> Column:
    """Return the pattern without its last item, or null for a single-item pattern."""
    return F.expr(rf"nullif(regexp_extract({pattern}, r'(?s)\A(.*)[,|]', 1), '')")


def extension_type(pattern: str = "pattern") -> Column:
    """Return how the first item extends the rest: ``sequence``, ``itemset``, or null for a single-item pattern."""
    return F.expr(
        f"CASE regexp_extract({pattern}, '[,|]', 0) WHEN '|' THEN 'sequence' WHEN ',' THEN 'itemset' END"
    )


def last_element(pattern: str = "pattern") -> Column:
    return F.substring_index(pattern, "|", -1)


def drop_last_element(pattern: str = "pattern") -> Column:
    """Return the pattern without its last element, or null for a single-element pattern."""
    return F.expr(rf"nullif(regexp_extract({pattern}, r'(?s)\A(.*)[|]', 1), '')")


def has_repeat(pattern: str = "pattern") -> Column:
    """Check whether any element starts with the last item of the previous element, as in ``a,b|b``."""
    return F.expr(rf"{pattern} RLIKE r'(?:\A|[,|])([^,|]+)[|]\1(?:[,|]|\z)'")


def single_item_deletions(pattern: str = "pattern") -> Column:
    """Return the distinct subpatterns formed by deleting one item, dropping any element left empty."""
    return F.expr(
        f"""array_remove(array_distinct(flatten(transform(split({pattern}, '[|]'), (element, i) ->
            transform(split(element, ','), item -> array_join(
                transform(split({pattern}, '[|]'), (e, j) ->
                    IF(i = j, nullif(array_join(array_remove(split(e, ','), item), ','), ''), e)),
                '|'))))), '')"""
    )
