"""Sequential association rules of the form antecedent -> consequent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fogtrail.functions import patterns as P
from fogtrail.functions.probability import Threshold, meets_threshold
from fogtrail.operators.mining import mine
from fogtrail.operators.sequences import SequenceDatabase
from fogtrail.operators.support import expected_support, filter_frequent
from fogtrail.scaling.scratch import materialize


def sequential_rules(
    patterns: DataFrame, n_sequences: int, min_confidence: float = 0.0
) -> DataFrame:
    """Generate rules from a complete mining result, using each pattern's last element as the ``consequent``.

    ``confidence`` is the pattern's ``support`` divided by that of its ``antecedent``. ``lift`` is the confidence
    divided by the fraction of the ``n_sequences`` that contain the consequent.
    """
    rules = patterns.where(P.n_elements() > 1).select(
        P.drop_last_element().alias("antecedent"),
        P.last_element().alias("consequent"),
        "support",
    )
    for side in ("antecedent", "consequent"):
        rules = rules.join(
            patterns.selectExpr(f"pattern AS {side}", f"support AS {side}_support"),
            side,
        )
    rules = rules.withColumn("confidence", F.expr("support / antecedent_support"))
    lift = f"confidence * {n_sequences} / consequent_support AS lift"
    return rules.where(meets_threshold("confidence", min_confidence)).selectExpr(
        "antecedent", "consequent", "support", "confidence", lift
    )


def mine_precursors(
    database: SequenceDatabase,
    targets: DataFrame,
    min_support: Threshold | float,
    max_length: int,
) -> DataFrame:
    """Mine rules that predict an ``item`` in ``targets`` from up to ``max_length`` non-target items.

    Each item of such an antecedent must itself frequently precede the target. Antecedents are mined from those items
    only, so no pattern is extended past a target. Returns ``antecedent, consequent, support, confidence``.
    """
    database = database.stored()
    threshold = Threshold.of(min_support)
    pairs = mine(database, threshold, 2).where(P.n_elements() == 2)
    precursors = pairs.select(
        P.drop_last().alias("item"), P.last_element().alias("consequent")
    )
    precursors = precursors.join(
        targets.selectExpr("item AS consequent"), "consequent", "left_semi"
    )
    precursors = materialize(precursors.join(targets, "item", "left_anti"))
    antecedents = mine(database, threshold, max_length, items=precursors).selectExpr(
        "pattern AS antecedent", "length", "support AS antecedent_support"
    )
    matched_items = antecedents.withColumn(
        "item", F.explode(P.items("antecedent"))
    ).join(precursors, "item")
    rules = (
        matched_items.groupBy(*antecedents.columns, "consequent")
        .count()
        .where("count = length")
    )
    rules = materialize(
        rules.withColumn("pattern", F.concat_ws("|", "antecedent", "consequent"))
    )
    supports = expected_support(database, rules)
    frequent = filter_frequent(
        supports, threshold.at(database.n_sequences), threshold.decimals
    ).join(rules, "pattern")
    return frequent.selectExpr(
        "antecedent",
        "consequent",
        "support",
        "support / antecedent_support AS confidence",
    )
