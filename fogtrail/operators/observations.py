"""Validation and cleaning of input item rows with ``sid``, ``eid``, ``item`` and ``prob`` columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fogtrail.functions.evaluation import double
from fogtrail.functions.patterns import is_valid_item_sql
from fogtrail.functions.probability import DEFAULT_PROBABILITY, validate_probability
from fogtrail.operators.sequences import merge_events
from fogtrail.scaling.distribution import broadcast_if_small, prepare_join_side

# Spark orders NaN above every number, so the range checks reject it too.
IS_USABLE_SQL = f"sid IS NOT NULL AND eid IS NOT NULL AND prob > 0 AND prob <= 1 AND {is_valid_item_sql('item')}"

STATUS_SQL = f"""CASE
    WHEN sid IS NULL OR eid IS NULL THEN 'no_key'
    WHEN NOT {is_valid_item_sql("item")} THEN 'bad_item'
    WHEN prob IS NULL THEN 'no_prob'
    WHEN prob < 0 OR prob > 1 THEN 'bad_prob'
    WHEN prob = 0 THEN 'impossible'
    ELSE 'ok' END"""


def usable(rows: DataFrame) -> DataFrame:
    """Return the rows with non-null keys, an item that is valid in a pattern, and a probability in (0, 1]."""
    return rows.where(IS_USABLE_SQL)


def unusable(rows: DataFrame) -> DataFrame:
    """Return the rows that :func:`usable` rejects, with the first failed validation rule as ``status``."""
    return rows.withColumn("status", F.expr(STATUS_SQL)).where("status != 'ok'")


def flag_conflicts(rows: DataFrame) -> DataFrame:
    """Add ``status`` to usable rows: ``conflict`` if their event's rows differ in ``prob``, otherwise ``ok``."""
    event_flags = rows.groupBy("sid", "eid").agg(
        F.expr("min(prob) < max(prob) AS in_conflict")
    )
    conflicts = prepare_join_side(event_flags.where("in_conflict"))
    flagged = rows.join(conflicts, ["sid", "eid"], "left")
    return flagged.selectExpr(
        *rows.columns, "IF(in_conflict, 'conflict', 'ok') AS status"
    )


def with_probability(
    rows: DataFrame, prob: Column | float = DEFAULT_PROBABILITY
) -> DataFrame:
    """Set ``prob`` to a constant or an expression, and drop the rows with zero probability.

    A value outside [0, 1] raises an error.
    """
    if isinstance(prob, Column):
        prob = F.when(prob.between(0, 1), prob).otherwise(
            F.raise_error("a probability must lie in [0, 1]")
        )
    else:
        prob = F.lit(validate_probability(prob))
    return rows.withColumn("prob", prob.cast("double")).where("prob > 0")


def fill_probabilities(
    rows: DataFrame, default: float = DEFAULT_PROBABILITY
) -> tuple[DataFrame, DataFrame]:
    """Assign each event its maximum reported probability, which may be 0, or ``default`` if it has none.

    Returns:
        One row per event and item with ``prob`` and ``defaulted``, and the rejected rows with a ``status``.
    """
    default = double(validate_probability(default))
    with_status = rows.withColumn("status", F.expr(STATUS_SQL))
    is_accepted = F.expr("status IN ('ok', 'impossible', 'no_prob')")
    filled = merge_events(with_status.where(is_accepted)).selectExpr(
        "sid",
        "eid",
        "explode(items) AS item",
        f"coalesce(prob, {default}) AS prob",
        "prob IS NULL AS defaulted",
    )
    return filled, with_status.where(~is_accepted)


def roll_up(rows: DataFrame, catalog: DataFrame, fallback: str = "other") -> DataFrame:
    """Replace each ``item`` with its catalog ``category``, or with ``fallback`` if that is missing or invalid."""
    categories = catalog.where(is_valid_item_sql("category")).select("item", "category")
    joined = rows.join(broadcast_if_small(categories), "item", "left")
    return joined.withColumn("item", F.coalesce("category", F.lit(fallback))).drop(
        "category"
    )
