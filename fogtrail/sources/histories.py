"""Convert business tables to item rows. The rows must be assigned a probability before mining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fogtrail.functions.patterns import is_valid_item


def build_purchase_rows(
    orders: DataFrame, lineitem: DataFrame, part: DataFrame
) -> DataFrame:
    """Build item rows of purchased product types, with one sequence per customer and one event per order day."""
    product_types = part.where(is_valid_item("p_type")).selectExpr(
        "p_partkey AS l_partkey", "p_type AS item"
    )
    return _key_by_customer_and_day(orders, lineitem.join(product_types, "l_partkey"))


def build_part_rows(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Build item rows of purchased part keys as strings, with one sequence per customer and one event per order day."""
    line_items = lineitem.selectExpr("l_orderkey", "l_partkey AS item").where(
        "item IS NOT NULL"
    )
    return _key_by_customer_and_day(orders, line_items).withColumn(
        "item", F.expr("string(item)")
    )


def build_visit_rows(user_events: DataFrame, slot_hours: int = 4) -> DataFrame:
    """Build item rows of event types, with one sequence per ``user_id`` and ``day`` and one event per time slot."""
    valid_events = user_events.where(is_valid_item("event_type")).dropna(
        subset=["user_id", "ts"]
    )
    return valid_events.selectExpr(
        "user_id",
        "to_date(ts) AS day",
        f"hour(ts) div {slot_hours} AS eid",
        "event_type AS item",
    )


def _key_by_customer_and_day(orders: DataFrame, line_items: DataFrame) -> DataFrame:
    order_days = orders.selectExpr(
        "o_orderkey AS l_orderkey",
        "o_custkey AS sid",
        "unix_date(to_date(o_orderdate)) AS eid",
    )
    order_items = line_items.groupBy("l_orderkey").agg(
        F.collect_set("item").alias("items")
    )
    return order_items.join(order_days.dropna(), "l_orderkey").selectExpr(
        "sid", "eid", "explode(items) AS item"
    )
