"""Compute best matches, completion times, repeat counts and alerts for given patterns, each with one recurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fogtrail.functions.evaluation import double
from fogtrail.functions.probability import effective_threshold
from fogtrail.operators.folds import SqlFold
from fogtrail.operators.matching import match_patterns
from fogtrail.operators.recurrence import MATCH_RECURRENCE, Recurrence, Semiring
from fogtrail.operators.sequences import SequenceDatabase

# Slot k is the most probable choice of events for the first k elements.
BEST_MATCH = Recurrence(
    size=MATCH_RECURRENCE.size,
    slot="""IF(k > 0 AND s.hits[k - 1] AND x[k - 1].prob * s.prob > old.prob,
        struct(x[k - 1].prob * s.prob AS prob, concat(x[k - 1].eids, array(s.eid)) AS eids),
        old)""",
    semiring=Semiring(
        zero="struct(0D AS prob, cast(array() AS array<bigint>) AS eids)",
        one="struct(1D AS prob, cast(array() AS array<bigint>) AS eids)",
        plus="IF(v.prob > u.prob, v, u)",
        times="struct(u.prob * v.prob AS prob, concat(u.eids, v.eids) AS eids)",
    ),
)

# MATCH_RECURRENCE with an extra slot, which accumulates each step's distance from ``origin`` weighted by the
# probability of first completing at that step.
FIRST_COMPLETION = Recurrence(
    size=f"{MATCH_RECURRENCE.size} + 1",
    slot=f"""CASE
        WHEN k < size(x) - 1 THEN {MATCH_RECURRENCE.slot}
        WHEN s.hits[k - 2] THEN old + s.prob * (x[k - 2] - x[k - 1])
            * coalesce(try_subtract(s.eid, origin), double(s.eid) - origin)
        ELSE old END""",
)

# Slot k is the probability of waiting for element k, resetting after each completion. Greedily matching every
# element as early as possible maximizes the number of repeats. The last slot counts them.
REPEATS = Recurrence(
    size=MATCH_RECURRENCE.size,
    slot="""old
        - IF(k < size(s.hits) AND s.hits[k], s.prob * old, 0D)
        + IF(s.hits[pmod(k - 1, size(s.hits))], s.prob * x[pmod(k - 1, size(s.hits))], 0D)""",
)


def find_most_probable_matches(
    database: SequenceDatabase, patterns: DataFrame
) -> DataFrame:
    """Return the ``eids`` and joint ``match_prob`` of the most probable match per sequence and pattern."""
    states = BEST_MATCH.final_states(match_patterns(database.blocks, patterns))
    best_match_exprs = (
        "element_at(state, -1).prob AS match_prob",
        "element_at(state, -1).eids AS eids",
    )
    return states.selectExpr("* EXCEPT (state)", *best_match_exprs).where(
        "match_prob > 0"
    )


def compute_completion_times(
    database: SequenceDatabase, patterns: DataFrame
) -> DataFrame:
    """Return each pattern's ``support`` and mean time to completion, ``mean_wait``.

    Time is measured from a sequence's first event, whether or not it exists, to the end of the earliest
    occurrence. The mean is conditional on the pattern occurring.
    """
    blocks = database.blocks.with_carry(
        "events[0].eid", SqlFold("bigint(NULL)", "coalesce(a, b)")
    )
    blocks = blocks.select(
        "* EXCEPT (carry)", "coalesce(carry, events[0].eid) AS origin"
    )
    states = FIRST_COMPLETION.final_states(match_patterns(blocks, patterns))
    totals = states.groupBy("pattern").agg(
        F.expr("sum(element_at(state, -2)) AS support"),
        F.expr("sum(element_at(state, -1)) AS total_wait"),
    )
    return totals.where("support > 0").selectExpr(
        "pattern", "support", "total_wait / support AS mean_wait"
    )


def compute_expected_repeats(
    database: SequenceDatabase, patterns: DataFrame
) -> DataFrame:
    """Return ``repeats``, the expected number of non-overlapping occurrences, per sequence and pattern."""
    states = REPEATS.final_states(match_patterns(database.blocks, patterns))
    return states.selectExpr(
        "* EXCEPT (state)", "element_at(state, -1) AS repeats"
    ).where("repeats > 0")


def alert_threshold(level: float) -> float:
    """Return the minimum computed probability that counts as reaching ``level``."""
    if not 0 < level <= 1:
        raise ValueError(f"an alert level must lie in (0, 1], got {level}")
    return max(effective_threshold(level, decimals=12), level / 2)


def find_first_alerts(
    database: SequenceDatabase,
    patterns: DataFrame,
    level: float,
    initial_states: DataFrame | None = None,
) -> DataFrame:
    """Return the first ``alert_eid`` at which ``prob`` reaches ``level``, per sequence and pattern.

    If ``initial_states`` is given, only its sequences and patterns are evaluated, each resuming from the
    ``MATCH_RECURRENCE`` state in its ``entered`` column.
    """
    threshold_sql = double(alert_threshold(level))
    stop_condition = f"element_at(x, -1) >= {double(level)}"
    if initial_states is None:
        running_states = MATCH_RECURRENCE.running_states(
            match_patterns(database.blocks, patterns), until=stop_condition
        )
    else:
        keys = list(database.keys)
        resumed_blocks = database.blocks.map(
            lambda part: part.join(initial_states, keys, "left_semi")
        )
        runs = match_patterns(resumed_blocks, patterns, has_past=True)
        runs = runs.map(
            lambda part: part.join(initial_states, [*keys, "pattern"]), "entered"
        )
        running_states = MATCH_RECURRENCE.running_states(
            runs, until=stop_condition, start="entered"
        )
    first_alert_sql = f"""slice(filter(
        transform(steps, (s, i) -> struct(s.eid AS alert_eid, least(element_at(states[i + 1], -1), 1D) AS prob)),
        alert -> alert.prob >= {threshold_sql}), 1, 1)"""
    block_alerts = running_states.map(
        lambda part: part.selectExpr(*running_states.keys, f"inline({first_alert_sql})")
    )
    return block_alerts.per_sequence("min(alert_eid)", "min_by(prob, alert_eid)")
