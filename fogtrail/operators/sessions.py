"""Gap-based sessionization of sequences, with a maximum session size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fogtrail.functions.evaluation import let
from fogtrail.operators.folds import SqlFold
from fogtrail.operators.sequences import SequenceDatabase


def sessionize(
    database: SequenceDatabase, max_pause: int = 30, max_events: int = 100
) -> DataFrame:
    """Return the database's events with a 1-based ``session_no`` within each sequence.

    A burst of events ends when the gap to the next eid exceeds ``max_pause``. Each burst is split, from its
    start, into sessions of at most ``max_events``. Window functions are partitioned by block; the only state
    carried from earlier blocks is their last eid, the length of the open burst and the running session count.
    """
    if max_pause < 0 or max_events < 1:
        raise ValueError("max_pause must be at least 0 and max_events at least 1")

    def is_within_gap_sql(prev_eid: str, next_eid: str) -> str:
        return f"coalesce(try_subtract({next_eid}, {prev_eid}) <= {max_pause}, false)"

    def count_sessions_sql(burst_sizes: str) -> str:
        return f"aggregate({burst_sizes}, 0L, (total, n) -> total + (n + {max_events - 1}) div {max_events})"

    def summarize_range_sql(
        first_eid: str, last_eid: str, burst_sizes: str, n_closed_sessions: str
    ) -> str:
        """Summarize an event range. Only its first and last bursts can grow, so the rest reduce to a session count."""
        summary = f"""struct(
            {first_eid} AS first_eid,
            {last_eid} AS last_eid,
            filter(bursts, (n, i) -> i IN (0, size(bursts) - 1)) AS open,
            {n_closed_sessions} + {count_sessions_sql("slice(bursts, 2, greatest(size(bursts) - 2, 0))")} AS closed)"""
        return let("bursts", burst_sizes, summary)

    burst_boundaries = f"filter(sequence(0, size(events)), i -> NOT {is_within_gap_sql('get(events, i - 1).eid', 'get(events, i).eid')})"
    block_burst_sizes = let(
        "cuts",
        burst_boundaries,
        "transform(slice(cuts, 2, size(cuts)), (cut, i) -> bigint(cut - cuts[i]))",
    )
    merged_burst_sizes = f"""IF({is_within_gap_sql("a.last_eid", "b.first_eid")},
        concat(slice(a.open, 1, size(a.open) - 1), array(element_at(a.open, -1) + b.open[0]), slice(b.open, 2, 1)),
        concat(a.open, b.open))"""
    fold = SqlFold(
        start="struct(bigint(NULL) AS first_eid, bigint(NULL) AS last_eid, array(0L) AS open, 0L AS closed)",
        combine=summarize_range_sql(
            "a.first_eid", "b.last_eid", merged_burst_sizes, "a.closed + b.closed"
        ),
    )
    blocks = database.blocks.with_carry(
        summarize_range_sql(
            "events[0].eid", "element_at(events, -1).eid", block_burst_sizes, "0L"
        ),
        fold,
    )
    block_window = f"(PARTITION BY {', '.join(database.keys)}, block ORDER BY position)"
    running_window = block_window.replace(")", " ROWS UNBOUNDED PRECEDING)")
    continues_burst = is_within_gap_sql(
        f"coalesce(lag(event.eid) OVER {block_window}, eid_before)", "event.eid"
    )
    burst_start = f"coalesce(max(IF(follows, NULL, position)) OVER {running_window}, -events_before)"

    def assign_session_numbers(df: DataFrame) -> DataFrame:
        with_prior_state = df.selectExpr(
            "*",
            "carry.last_eid AS eid_before",
            "element_at(carry.open, -1) AS events_before",
            f"carry.closed + {count_sessions_sql('carry.open')} AS sessions_before",
        )
        return (
            with_prior_state.selectExpr(
                "* EXCEPT (events, carry)", "posexplode(events) AS (position, event)"
            )
            .withColumn("follows", F.expr(continues_burst))
            .withColumn(
                "opens", F.expr(f"(position - {burst_start}) % {max_events} = 0")
            )
            .selectExpr(
                *database.keys,
                f"sessions_before + count_if(opens) OVER {running_window} AS session_no",
                "event.*",
            )
        )

    return blocks.map(assign_session_numbers).rows()


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Aggregate sessionized events to one row per session: eid range, event count and expected event count."""
    agg_exprs = (
        "min(eid) AS first_eid",
        "max(eid) AS last_eid",
        "count(*) AS n_events",
        "sum(prob) AS expected_events",
    )
    return events.groupBy(*events.drop("eid", "items", "prob").columns).agg(
        *map(F.expr, agg_exprs)
    )
