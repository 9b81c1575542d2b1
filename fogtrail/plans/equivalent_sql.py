"""DuckDB SQL reference implementations over the same tables, for validating the predefined queries on small data.

Each public constant is named after the query it implements. Queries that list start positions use time and
memory quadratic in the sequence length.
"""

_EVENTS = """
WITH RECURSIVE
event AS (
    SELECT sid, eid, list_sort(list(DISTINCT item)) AS items, max(prob) AS prob
    FROM observations
    WHERE sid IS NOT NULL AND eid IS NOT NULL AND prob > 0 AND prob <= 1 AND regexp_full_match(item, '[^,|]+')
    GROUP BY sid, eid),
held AS (SELECT sid, unnest(items) AS item, eid, prob FROM event),
item_score AS (SELECT sid, item, 1 - product(1 - prob) AS prob FROM held GROUP BY sid, item),
timeline AS (SELECT sid, list({items: items, prob: prob} ORDER BY eid DESC) AS backward FROM event GROUP BY sid)"""

# Fold the events in reverse order. Accumulator entry i is the probability of the pattern suffix from element i.
_PROBABILITY = """list_reduce(
    list_transform(backward, lambda e: list_transform(elements, lambda x: e.prob * list_has_all(e.items, x)::INT)),
    lambda later, hit: list_transform(later, lambda p, i: p + hit[i] * (coalesce(later[i + 1], 1) - p)),
    list_transform(elements, lambda x: 0::DOUBLE))[1]"""

_ELEMENTS = "list_transform(string_split(pattern, '|'), lambda e: list_sort(list_distinct(string_split(e, ','))))"

_WATCHED = f"""watched AS (
    SELECT pattern_id, {_ELEMENTS} AS elements FROM watchlist
    WHERE regexp_full_match(pattern, '[^,|]+([,|][^,|]+)*'))"""

# Start positions of the patterns in "sought". Each folds the subsequent events twice: once for the full pattern,
# and once for the suffix after its first element.
_STARTS = f"""onward AS (
    SELECT *, list({{items: items, prob: prob}}) OVER (
        PARTITION BY sid ORDER BY eid DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS backward
    FROM event),
begun AS (
    SELECT sid, name, eid, prob, backward, elements, coalesce({_PROBABILITY}, 0) AS later_prob
    FROM sought JOIN onward ON list_has_all(items, elements[1])),
start AS (
    SELECT sid, name, eid, prob, rest_prob, prob * rest_prob + (1 - prob) * later_prob AS suffix_prob
    FROM (
        SELECT *, IF(len(elements) = 0, 1, {_PROBABILITY}) AS rest_prob
        FROM (SELECT * REPLACE (elements[2:] AS elements) FROM begun))
    WHERE rest_prob > 0)"""

_SCORES = f"""{_EVENTS},
{_WATCHED},
score AS (
    FROM (
        SELECT sid, pattern_id, {_PROBABILITY} AS prob
        FROM watched JOIN item_score ON item = elements[1][1] JOIN timeline USING (sid))
    WHERE prob > 0)"""

_MINED = f"""{_EVENTS},
bar AS (SELECT 5 + count(*) / 200 - 5e-10 AS needed FROM timeline),
level AS (
    SELECT sid, item AS pattern, 1 AS length, prob
    FROM item_score QUALIFY sum(prob) OVER (PARTITION BY item) >= (FROM bar)
    UNION ALL
    FROM (
        SELECT sid, pattern, length, {_PROBABILITY} AS prob
        FROM (
            SELECT *, {_ELEMENTS} AS elements
            FROM (
                SELECT a.sid, a.length + 1 AS length, least(a.prob, b.prob) AS at_most, unnest(CASE
                    WHEN a.length > 1 THEN [regexp_extract(a.pattern, '[^,|]+[,|]') || b.pattern]
                    WHEN a.pattern < b.pattern THEN [a.pattern || '|' || b.pattern, a.pattern || ',' || b.pattern]
                    WHEN a.pattern > b.pattern THEN [a.pattern || '|' || b.pattern] END) AS pattern
                FROM level a JOIN level b ON a.sid = b.sid
                    AND regexp_replace(a.pattern, '^[^,|]+[,|]?', '') = regexp_replace(b.pattern, '[,|]?[^,|]+$', ''))
            QUALIFY sum(at_most) OVER (PARTITION BY pattern) >= (FROM bar))
        JOIN timeline USING (sid))
    WHERE prob > 0
    QUALIFY sum(prob) OVER (PARTITION BY pattern) >= (FROM bar)),
mined AS (SELECT pattern, length, sum(prob) AS support FROM level GROUP BY pattern, length)"""

BUILD_SEQUENCES = f"""{_EVENTS}
SELECT sid, row_number() OVER (PARTITION BY sid ORDER BY eid)::INT AS event_no, eid,
    array_to_string(items, ',') AS itemset, prob
FROM event"""

SPLIT_SESSIONS = f"""{_EVENTS},
paused AS (SELECT *, coalesce(eid - lag(eid) OVER (PARTITION BY sid ORDER BY eid) > 30, true) AS pause FROM event),
burst AS (SELECT *, count_if(pause) OVER (PARTITION BY sid ORDER BY eid) AS burst_no FROM paused),
piece AS (SELECT *, (row_number() OVER (PARTITION BY sid, burst_no ORDER BY eid) - 1) // 100 AS piece_no FROM burst)
SELECT sid, row_number() OVER (PARTITION BY sid ORDER BY burst_no, piece_no)::INT AS session_no,
    min(eid) AS first_eid, max(eid) AS last_eid, count(*) AS n_events, sum(prob) AS expected_events
FROM piece GROUP BY sid, burst_no, piece_no"""

SEQUENCE_LENGTH_PROFILE = f"""{_EVENTS}
SELECT size_class, count(DISTINCT sid) AS n_sids, count(*) AS n_events, sum(len(items))::BIGINT AS n_items,
    list_unique(flatten(list(items)))::BIGINT AS n_distinct_items, max(len(items))::INT AS widest_event,
    sum(prob) AS expected_events
FROM (SELECT *, 1::BIGINT << (len(bin(count(*) OVER (PARTITION BY sid))) - 1) AS size_class FROM event)
GROUP BY size_class"""

ITEM_PROBABILITIES = f"{_EVENTS} FROM item_score"

FREQUENT_ITEMS = f"""{_EVENTS}
SELECT item AS pattern, sum(prob) AS support FROM item_score GROUP BY item HAVING round(support, 9) >= 1.2"""

ITEM_INDEX = f"""{_EVENTS}
SELECT *, 1 - product(1 - prob) OVER (PARTITION BY sid, item ORDER BY eid DESC) AS suffix_prob FROM held"""

SEQUENCE_EXTENSION = f"""{_EVENTS},
{_WATCHED},
sought AS (SELECT pattern_id AS name, elements FROM watched WHERE len(elements) > 1 AND len(elements[1]) = 1),
{_STARTS}
SELECT * RENAME (name AS pattern_id) FROM start"""

ITEMSET_EXTENSION = f"""{_EVENTS},
{_WATCHED},
sought AS (SELECT pattern_id AS name, elements FROM watched WHERE len(elements[1]) > 1),
{_STARTS}
SELECT * RENAME (name AS pattern_id) FROM start"""

ADVANCE_INDEX = f"""{_MINED},
sought AS (SELECT pattern AS name, {_ELEMENTS} AS elements FROM mined WHERE length = 3),
{_STARTS}
SELECT * RENAME (name AS pattern) FROM start"""

INDEX_SUPPORT = f"""{_EVENTS},
{_WATCHED},
sought AS (SELECT pattern_id AS name, elements FROM watched),
{_STARTS}
SELECT sid, name AS pattern_id, count(*) AS n_starts, min(eid) AS first_eid, max(eid) AS last_eid,
    arg_min(suffix_prob, eid) AS prob
FROM start GROUP BY sid, name"""

SEQUENCE_SUPPORT = f"{_SCORES} FROM score"

FREQUENT_CANDIDATES = f"""{_SCORES},
spelled AS (
    SELECT array_to_string(list_transform(elements, lambda e: array_to_string(e, ',')), '|') AS pattern,
        min(pattern_id) AS pattern_id
    FROM watched GROUP BY ALL)
SELECT pattern, sum(prob) AS support FROM score JOIN spelled USING (pattern_id)
GROUP BY pattern HAVING round(support, 9) >= 1.2"""

TOP_SEQUENCES_PER_PATTERN = f"""{_SCORES}
SELECT pattern_id, row_number() OVER (PARTITION BY pattern_id ORDER BY round(prob, 9) DESC, sid)::INT AS place,
    sid, prob
FROM score QUALIFY place <= 10"""

SCORE_PATTERN_LOOKUPS = f"""{_EVENTS}
SELECT lookup_id,
    CASE WHEN regexp_full_match(pattern, '[^,|]+([,|][^,|]+)*') THEN coalesce({_PROBABILITY}, 0) END AS prob
FROM (SELECT *, {_ELEMENTS} AS elements FROM pattern_lookups) LEFT JOIN timeline USING (sid)"""

MINE_OBSERVATIONS = f"{_MINED} FROM mined"

MINE_OBSERVATIONS_BY_INDEX = MINE_OBSERVATIONS

SCORE_MINED_PATTERNS = (
    f"{_MINED} SELECT sid, pattern, prob FROM level WHERE length >= 3"
)

SEQUENTIAL_RULES = f"""{_MINED}
SELECT a.pattern AS antecedent, c.pattern AS consequent, rule.support, rule.support / a.support AS confidence,
    confidence * (SELECT count(*) FROM timeline) / c.support AS lift
FROM mined rule
JOIN mined a ON a.pattern = regexp_extract(rule.pattern, '(?s)(.*)[|]', 1)
JOIN mined c ON c.pattern = split_part(rule.pattern, '|', -1)
WHERE round(confidence, 9) >= 0.3"""
