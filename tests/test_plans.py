"""Tests for every built-in query with an exact expected result, using small edge-case tables."""

import inspect
import random
from datetime import timedelta

import pytest

from fogtrail.plans import (
    equivalent_sql,
    indexing,
    items,
    learning,
    mining,
    preparation,
    results,
    scoring,
)
from tests import model, samples
from tests.columns import EXPECTED_SCHEMAS
from tests.comparing import assert_rows_equal, format_schema, run_sql
from tests.expected import Expected

QUERIES = {
    name: query
    for module in (preparation, items, mining, scoring, indexing, results, learning)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty-tables")
    samples.write_tables(data_dir, {})
    return str(data_dir)


@pytest.mark.parametrize("name", [name for name in QUERIES if hasattr(Expected, name)])
def test_query_matches_reference_model_and_equivalent_sql(
    spark, odd_dir, expected, split_gateway, name
):
    expected_rows = list(getattr(expected, name)())
    assert expected_rows
    result_df = QUERIES[name](spark, odd_dir)
    assert format_schema(result_df) == EXPECTED_SCHEMAS[name]
    actual_rows = result_df.collect()
    assert_rows_equal(actual_rows, expected_rows)
    if hasattr(equivalent_sql, name.upper()):
        assert_rows_equal(
            actual_rows, run_sql(getattr(equivalent_sql, name.upper()), odd_dir)
        )


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_expected_schema_on_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    assert format_schema(result_df) == EXPECTED_SCHEMAS[name]
    assert result_df.count() == (3 if name == "estimate_pair_volume" else 0)


def test_default_mining_finds_patterns_shared_by_two_customers(spark, tmp_path):
    rng = random.Random(3)
    # Orders are nine hours apart, so several fall on the same day. Some have a null customer or date.
    orders = [
        (
            i,
            rng.choice([None, *range(12)]),
            samples.START_TIME + timedelta(hours=9 * (i % 14)),
        )
        for i in range(70)
    ]
    orders.append((70, 1, None))
    lineitem = [(rng.randrange(73), rng.choice([None, *range(40)])) for _ in range(170)]
    samples.write_tables(tmp_path, {"orders": orders, "lineitem": lineitem * 2})
    purchases = [
        (*orders[order_key][1:], part)
        for order_key, part in lineitem
        if order_key < len(orders)
    ]
    rows = [
        (sid, day.toordinal(), str(part), 0.8)
        for sid, day, part in purchases
        if None not in (sid, day, part)
    ]
    expected_rows = [
        (model.spell(p), model.length(p), support)
        for p, support in model.mine(model.group(rows), 1.2).items()
    ]
    assert any("," in pattern for pattern, _, _ in expected_rows) and any(
        length > 2 for _, length, _ in expected_rows
    )
    assert_rows_equal(mining.mine_with_defaults(spark, str(tmp_path)), expected_rows)
