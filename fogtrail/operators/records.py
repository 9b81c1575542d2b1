"""Shuffle-free cleaning and validation of nested records with one sequence per row."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fogtrail.functions.evaluation import let, evaluate_once
from fogtrail.functions.patterns import is_valid_item_sql
from fogtrail.sources.tables import require_schema

ENTRY_LIST_TYPE = "array<struct<eid: bigint, items: array<string>, prob: double>>"

VALID_ITEMS_SQL = f"filter(entry.items, item -> {is_valid_item_sql('item')})"

ENTRY_ERROR_SQL = f"""CASE
    WHEN entry IS NULL THEN 'no_entry'
    WHEN entry.eid IS NULL THEN 'no_eid'
    WHEN NOT coalesce(entry.prob > 0 AND entry.prob <= 1, false) THEN 'bad_prob'
    WHEN coalesce(array_size({VALID_ITEMS_SQL}), 0) = 0 THEN 'no_items' END"""


def order_events(rows: DataFrame, entries_sql: str) -> DataFrame:
    """Add sorted ``events``, built from ``entries_sql``, an array of valid ``(eid, items, prob)`` in any order.

    Entries with the same eid are merged into one event with their maximum probability and deduplicated items.
    """
    format_event = (
        "struct({} AS eid, sort_array(array_distinct({})) AS items, {} AS prob)".format
    )
    boundaries_sql = "filter(sequence(0, size(entries)), i -> NOT get(entries, i).eid <=> get(entries, i - 1).eid)"
    slices_sql = "transform(slice(cuts, 2, size(cuts)), (cut, i) -> slice(entries, cuts[i] + 1, cut - cuts[i]))"
    groups_sql = let("cuts", boundaries_sql, slices_sql)
    events_sql = f"""IF(size(array_distinct(entries.eid)) = size(entries),
        transform(entries, e -> {format_event("e.eid", "e.items", "e.prob")}),
        transform({groups_sql}, same -> {format_event("same[0].eid", "flatten(same.items)", "array_max(same.prob)")}))"""
    with_entries = rows.selectExpr(
        "*", f"{evaluate_once(f'sort_array({entries_sql})')} AS entries"
    )
    return with_entries.selectExpr(
        "* EXCEPT (entries)", f"{evaluate_once(events_sql)} AS events"
    )


def clean_records(records: DataFrame, column: str = "event_list") -> DataFrame:
    """Replace the entry list with ``events``, dropping invalid items, invalid entries and records left empty."""
    require_schema(records, f"{column} {ENTRY_LIST_TYPE}")
    entries_sql = f"""filter(
        transform({column}, entry -> struct(entry.eid AS eid, {VALID_ITEMS_SQL} AS items, entry.prob AS prob)),
        entry -> entry.eid IS NOT NULL AND entry.prob > 0 AND entry.prob <= 1 AND size(entry.items) > 0)"""
    return (
        order_events(records.where(f"size({column}) > 0"), entries_sql)
        .where("size(events) > 0")
        .drop(column)
    )


def find_record_errors(records: DataFrame, column: str = "event_list") -> DataFrame:
    """Return a row with a ``status`` for each entry or item (with ``item_no``) that :func:`clean_records` rejects."""
    require_schema(records, f"{column} {ENTRY_LIST_TYPE}")
    item_error_sql = f"struct(i AS item_no, IF({is_valid_item_sql('item')}, NULL, 'bad_item') AS status)"
    errors_sql = f"""filter(
        concat(
            array(struct(int(NULL) AS item_no, {ENTRY_ERROR_SQL} AS status)),
            coalesce(transform(entry.items, (item, i) -> {item_error_sql}), array())),
        fault -> fault.status IS NOT NULL)"""
    entries = records.selectExpr(
        f"* EXCEPT ({column})", f"posexplode({column}) AS (entry_no, entry)"
    )
    return entries.selectExpr("*", f"inline({errors_sql})")
