"""Expected results of each built-in query for a directory of input tables, computed with the reference model."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from functools import cache, cached_property

import numpy as np
import pyarrow.parquet as pq

from tests import model
from tests.model import TIE_TOLERANCE, length, probability, spell, remove_item


def monday(moment: datetime):
    return moment.date() - timedelta(moment.weekday())


def frequent(sequences: dict, one_in: float = 200, base: float = 5, **options) -> dict:
    return model.mine(sequences, base + len(sequences) / one_in, **options)


def to_pattern_rows(patterns: dict) -> list[tuple]:
    return [(spell(pattern), support) for pattern, support in patterns.items()]


def format_itemset(event: model.Event) -> str:
    return ",".join(sorted(event.items))


def summarize_sequence(sequence: list) -> tuple:
    return (
        len(sequence),
        sum(len(event.items) for event in sequence),
        sum(event.prob for event in sequence),
    )


def parents(pattern: tuple) -> tuple:
    if length(pattern) == 1:
        return None, None, None
    extension_type = "sequence" if len(pattern[0]) == 1 else "itemset"
    return (
        spell(remove_item(pattern, -1, -1)),
        spell(remove_item(pattern, 0, 0)),
        extension_type,
    )


def score_items(sequences: dict) -> dict:
    item_probs = defaultdict(dict)
    for key, sequence in sequences.items():
        for event in sequence:
            for item in event.items:
                prev_prob = item_probs[item].get(key, 0.0)
                item_probs[item][key] = prev_prob + (1 - prev_prob) * event.prob
    return item_probs


def split_by_group(sequences: dict) -> dict:
    """Split sequences keyed by ``(group, sid)`` into ``{group: {sid: sequence}}``."""
    groups = defaultdict(dict)
    for (name, sid), sequence in sequences.items():
        groups[name][sid] = sequence
    return groups


class InputTables:
    """The Parquet tables in a directory, lazily loaded as Python objects."""

    def __init__(self, data_dir: str) -> None:
        self.data_dir = data_dir
        self.table = cache(
            lambda name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        )
        self.scores = cache(lambda pattern: model.scores(self.sequences, pattern))

    def sequences_by(self, key, predicate=lambda row: True) -> dict:
        return model.group(
            (key(row), row["eid"], row["item"], row["prob"])
            for row in self.rows
            if predicate(row)
        )

    def sequences_where(self, predicate) -> dict:
        return self.sequences_by(lambda row: row["sid"], predicate)

    def periods(self, period_fn) -> dict:
        return split_by_group(
            self.sequences_by(
                lambda row: (period_fn(row["observed_at"]), row["sid"]),
                lambda row: row["observed_at"],
            )
        )

    def latest_reviews(self, verdicts=("confirm", "reject", "rescore")) -> dict:
        latest = {}
        for review in sorted(
            self.table("event_reviews"),
            key=lambda r: (r["reviewed_at"], r["review_id"]),
        ):
            prob = {"confirm": 1.0, "reject": 0.0}.get(
                review["verdict"], review["new_prob"] or math.nan
            )
            if review["verdict"] in verdicts and 0 <= prob <= 1:
                latest[review["sid"], review["eid"]] = prob, review["review_id"]
        return latest

    @cached_property
    def rows(self) -> list[dict]:
        return list(filter(model.is_usable, self.table("observations")))

    @cached_property
    def sequences(self) -> dict:
        return self.sequences_where(lambda row: True)

    @cached_property
    def events(self) -> list[tuple]:
        return [
            (sid, event)
            for sid, sequence in self.sequences.items()
            for event in sequence
        ]

    @cached_property
    def reviewed(self) -> dict:
        return model.group(
            (sid, eid, item, prob)
            for sid, eid, items, prob, _ in self.apply_event_reviews()
            for item in items.split(",")
        )

    @cached_property
    def records(self) -> dict:
        rows = (
            {
                "sid": record["record_id"],
                "eid": entry["eid"],
                "item": item,
                "prob": entry["prob"],
            }
            for record in self.table("sequence_records")
            for entry in filter(None, record["event_list"] or ())
            for item in entry["items"] or ()
        )
        return model.group(row.values() for row in rows if model.is_usable(row))

    @cached_property
    def lines(self) -> dict:
        lines = enumerate(self.table("sequence_lines"))
        return model.group(
            (i, eid, item, 0.8)
            for i, row in lines
            for eid, item in model.parse_sequence_line(row["line"])[1]
        )

    @cached_property
    def watched(self) -> list[tuple]:
        parsed = (
            (row["pattern_id"], model.parse(row["pattern"]))
            for row in self.table("watchlist")
        )
        return sorted(
            (pattern_id, pattern) for pattern_id, pattern in parsed if pattern
        )

    @cached_property
    def mined(self) -> dict:
        return frequent(self.sequences)

    @cached_property
    def sessions(self) -> dict:
        sessions = defaultdict(list)
        for sid, sequence in self.sequences.items():
            session_id = 1
            for prev_event, event in zip([sequence[0], *sequence], sequence):
                session_id += (
                    event.eid - prev_event.eid > 30
                    or len(sessions[sid, session_id]) == 100
                )
                sessions[sid, session_id].append(event)
        return sessions

    def support(self, pattern: tuple) -> float:
        return math.fsum(self.scores(pattern).values())

    def watched_runs(self):
        """Yield ``(pattern_id, pattern, sid, sequence)`` for each sequence in which a watchlist pattern can occur."""
        return (
            (i, pattern, sid, self.sequences[sid])
            for i, pattern in self.watched
            for sid in self.scores(pattern)
        )

    def starts(self, sid: int, pattern: tuple) -> list[tuple]:
        reversed_seq = self.sequences[sid][::-1]
        suffix_probs = model.history(reversed_seq, pattern[:0:-1])
        full_probs = model.history(reversed_seq, pattern[::-1])
        entries = zip(reversed_seq, suffix_probs, full_probs[1:])
        return [
            (e.eid, e.prob, suffix_prob, full_prob)
            for e, suffix_prob, full_prob in entries
            if suffix_prob and e.items.issuperset(pattern[0])
        ]

    def apply_event_reviews(self):
        latest = self.latest_reviews()
        rows = (
            (sid, e.eid, format_itemset(e), *latest.get((sid, e.eid), (e.prob, None)))
            for sid, e in self.events
        )
        return [row for row in rows if row[3] > 0]


class ExpectedPreparation(InputTables):
    def audit_sequence_files(self):
        line_ids = defaultdict(list)
        for row in self.table("sequence_lines"):
            line_ids[
                row["file_name"], model.parse_sequence_line(row["line"])[0]
            ].append(row["line_id"])
        return [(*key, len(ids), min(ids)) for key, ids in line_ids.items()]

    def validate_observations(self):
        probs, sids = defaultdict(set), defaultdict(list)
        for row in self.rows:
            probs[row["sid"], row["eid"]].add(row["prob"])
        for row in self.table("observations"):
            checks = {
                "no_key": None in (row["sid"], row["eid"]),
                "bad_item": not model.is_valid_item(row["item"]),
                "no_prob": row["prob"] is None,
                "bad_prob": not 0 <= (row["prob"] or 0) <= 1,
                "impossible": row["prob"] == 0,
                "conflict": len(probs[row["sid"], row["eid"]]) > 1,
            }
            sids[
                row["received_at"].date(), next(filter(checks.get, checks), "ok")
            ].append(row["sid"])
        return [
            (*key, len(group_sids), len(set(group_sids) - {None}))
            for key, group_sids in sids.items()
        ]

    def assign_event_probabilities(self):
        sequences = model.group(
            (
                row["sid"],
                row["eid"],
                row["item"],
                -1 if row["prob"] is None else row["prob"],
            )
            for row in self.table("observations")
            if model.is_usable(row | {"prob": row["prob"] or 1})
        )
        return [
            (sid, e.eid, item, 0.8 if e.prob < 0 else e.prob, e.prob < 0)
            for sid, sequence in sequences.items()
            for e in sequence
            for item in e.items
        ]

    def build_sequences(self):
        return [
            (sid, position, e.eid, format_itemset(e), e.prob)
            for sid, sequence in self.sequences.items()
            for position, e in enumerate(sequence, 1)
        ]

    def split_sessions(self):
        return [
            (*key, s[0].eid, s[-1].eid, len(s), summarize_sequence(s)[2])
            for key, s in self.sessions.items()
        ]

    def sequence_length_profile(self):
        buckets = defaultdict(list)
        for sequence in self.sequences.values():
            buckets[2 ** (len(sequence).bit_length() - 1)].append(sequence)
        for size, sequences in buckets.items():
            events = list(itertools.chain(*sequences))
            n_events, n_items, expected_events = summarize_sequence(events)
            distinct_items = set().union(*(e.items for e in events))
            max_itemset_size = max(len(e.items) for e in events)
            yield size, len(sequences), n_events, n_items, len(
                distinct_items
            ), max_itemset_size, expected_events


class ExpectedItems(InputTables):
    def item_counts(self):
        return Counter(
            item
            for sequence in self.records.values()
            for e in sequence
            for item in e.items
        ).items()

    def item_probabilities(self):
        return [
            (sid, item, p)
            for item, probs in score_items(self.sequences).items()
            for sid, p in probs.items()
        ]

    def frequent_items(self):
        return to_pattern_rows(model.mine(self.sequences, 1.2, 1))

    def match_itemsets(self):
        itemsets = {element for _, pattern in self.watched for element in pattern}
        return [
            (key, e.eid, ",".join(element), e.prob)
            for key, sequence in self.records.items()
            for e in sequence
            for element in filter(e.items.issuperset, itemsets)
        ]

    def direct_successions(self):
        pair_counts, item_counts = Counter(), Counter()
        for sequence in self.sequences.values():
            for i, source in enumerate(sequence):
                weight = source.prob
                item_counts.update(dict.fromkeys(source.items, weight))
                for target in itertools.takewhile(lambda _: weight, sequence[i + 1 :]):
                    pair_counts.update(
                        dict.fromkeys(
                            itertools.product(source.items, target.items),
                            weight * target.prob,
                        )
                    )
                    weight *= 1 - target.prob
        return [
            (a, b, count, count / item_counts[a])
            for (a, b), count in pair_counts.items()
            if count >= 1.2 - TIE_TOLERANCE
        ]

    def describe_patterns(self):
        counts = Counter(
            filter(
                None,
                (model.parse(row["pattern"]) for row in self.table("pattern_lookups")),
            )
        )
        return [
            (spell(pattern), n, length(pattern), len(pattern), *parents(pattern))
            for pattern, n in counts.items()
        ]

    def candidates(self, size: int) -> list[tuple]:
        items = [pattern[0][0] for pattern in self.mined if length(pattern) == 1]
        prefixes = [
            spell(pattern) for pattern in self.mined if length(pattern) == size - 1
        ]
        extensions = {
            model.parse("".join(parts))
            for parts in itertools.product(prefixes, ",|", items)
        }
        return [
            pattern
            for pattern in extensions
            if length(pattern) == size and not model.has_repeat(pattern)
            if remove_item(pattern, 0, 0) in self.mined
            and remove_item(pattern, -1, -1) in self.mined
        ]

    def pair_candidates(self):
        return [(spell(pattern), *parents(pattern)) for pattern in self.candidates(2)]

    def extend_candidates(self):
        return [(spell(pattern), *parents(pattern)) for pattern in self.candidates(3)]


class ExpectedMining(InputTables):
    def mine_observations(self):
        return [
            (spell(pattern), length(pattern), support)
            for pattern, support in self.mined.items()
        ]

    def mine_observations_by_index(self):
        return self.mine_observations()

    def mine_sequence_records(self):
        return to_pattern_rows(frequent(self.records))

    def mine_resume_after_stop(self):
        return [(*row, 1 if row[1] <= 2 else 2) for row in self.mine_observations()]

    def mine_with_repeats(self):
        return [
            (spell(p), s, model.has_repeat(p))
            for p, s in frequent(self.sequences, allow_repeats=True).items()
        ]

    def mine_certain_events(self):
        certain = model.group(
            (sid, e.eid, item, 1)
            for sid, e in self.events
            if e.prob >= 0.5
            for item in e.items
        )
        return [
            (pattern, int(n))
            for pattern, n in to_pattern_rows(frequent(certain, allow_repeats=True))
        ]

    def mine_order_baskets(self):
        orders = {
            row["o_orderkey"]: (row["o_custkey"], row["o_orderdate"])
            for row in self.table("orders")
        }
        part_types = {row["p_partkey"]: row["p_type"] for row in self.table("part")}
        purchases = (
            (*orders.get(r["l_orderkey"], (None, None)), part_types.get(r["l_partkey"]))
            for r in self.table("lineitem")
        )
        rows = (
            (c, day.toordinal(), part_type, 0.5)
            for c, day, part_type in purchases
            if c is not None and day and model.is_valid_item(part_type)
        )
        return to_pattern_rows(
            frequent(model.group(rows), one_in=2, base=0, max_length=4)
        )

    def mine_large_alphabet_pairs(self):
        return to_pattern_rows(model.mine(self.lines, 1.2, 2))

    def mine_sessions(self):
        return to_pattern_rows(frequent(self.sessions, max_length=5))

    def mine_per_cohort(self):
        cohorts = {
            row["sid"]: row["cohort"]
            for row in self.table("subjects")
            if row["cohort"] is not None
        }
        groups = split_by_group(
            self.sequences_by(
                lambda row: (cohorts.get(row["sid"], "unknown"), row["sid"])
            )
        )
        return [
            (name, p, s, s / len(group))
            for name, group in groups.items()
            for p, s in to_pattern_rows(frequent(group, 100))
        ]

    def mine_categories(self):
        categories = {
            row["item"]: row["category"]
            for row in self.table("item_catalog")
            if model.is_valid_item(row["category"])
        }
        category_sequences = model.group(
            (sid, e.eid, categories.get(item, "other"), e.prob)
            for sid, e in self.events
            for item in e.items
        )
        return to_pattern_rows(frequent(category_sequences, 50, max_length=5))

    def mine_fault_precursors(self):
        faults = {
            row["item"]
            for row in self.table("item_catalog")
            if row["severity"] == "fault"
        }
        mined = frequent(self.sequences, 500, max_length=5)
        return [
            (spell(p[:-1]), p[-1][0], support, support / mined[p[:-1]])
            for p, support in mined.items()
            if len(p) > 1
            and spell(p[-1:]) in faults
            and faults.isdisjoint(itertools.chain(*p[:-1]))
        ]

    def mine_top_k(self):
        for min_support in (
            len(self.sequences) / 2**exponent for exponent in range(3, 30)
        ):
            candidates = {
                p: s
                for p, s in model.mine(self.sequences, min_support).items()
                if length(p) >= 3
            }
            if len(candidates) >= 100:
                break
        top_k = sorted(
            to_pattern_rows(candidates),
            key=lambda row: (-round(row[1] + 1e-12, 6), row[0]),
        )[:100]
        return [
            (pattern, rank, support) for rank, (pattern, support) in enumerate(top_k, 1)
        ]

    def mine_gap_limited(self):
        gap_supports = {
            p: self.close_support(p, 10) for p in self.mined if length(p) <= 3
        }
        return [
            row
            for row in to_pattern_rows(gap_supports)
            if row[1] >= 5 + len(self.sequences) / 200 - TIE_TOLERANCE
        ]

    def close_support(self, pattern: tuple, max_gap: int) -> float:
        return math.fsum(
            model.gap_constrained_probability(self.sequences[sid], pattern, max_gap)
            for sid in self.scores(pattern)
        )


class ExpectedScoring(ExpectedMining):
    def sequence_support(self):
        return [
            (sid, i, self.scores(pattern)[sid])
            for i, pattern, sid, _ in self.watched_runs()
        ]

    def score_pattern_lookups(self):
        for row in self.table("pattern_lookups"):
            pattern = model.parse(row["pattern"])
            yield row["lookup_id"], pattern and probability(
                self.sequences.get(row["sid"], []), pattern
            )

    def frequent_candidates(self):
        return [
            row
            for row in to_pattern_rows({p: self.support(p) for _, p in self.watched})
            if row[1] >= 1.2 - TIE_TOLERANCE
        ]

    def support_with(self, pattern: tuple, prob_fn) -> float:
        rescored = {
            sid: [e._replace(prob=prob_fn(e.prob)) for e in self.sequences[sid]]
            for sid in self.scores(pattern)
        }
        return model.support(rescored, pattern)

    def probability_sweep(self):
        prob_fns = (lambda prob: prob, lambda _: 0.5, lambda _: 0.8)
        return [
            (i, *(self.support_with(p, fn) for fn in prob_fns), len(self.scores(p)))
            for i, p in self.watched
        ]

    def support_uncertainty(self):
        for i, pattern in self.watched:
            probs, support = self.scores(pattern).values(), self.support(pattern)
            margin = 1.96 * math.sqrt(sum(p * (1 - round(p, 14)) for p in probs))
            certain_support = self.support_with(pattern, math.floor)
            upper_bound = min(float(len(probs)), support + margin)
            yield i, support, max(certain_support, support - margin), upper_bound, int(
                certain_support
            ), len(probs)

    def top_sequences_per_pattern(self):
        for i, pattern in self.watched:
            top_k = sorted(
                self.scores(pattern).items(),
                key=lambda row: (-round(row[1] + 1e-14, 9), row[0]),
            )[:10]
            yield from ((i, rank, *row) for rank, row in enumerate(top_k, 1))

    def weekly_pattern_support(self):
        for (week, sequences), (i, pattern) in itertools.product(
            self.periods(monday).items(), self.watched
        ):
            support = model.support(sequences, pattern)
            yield week, i, support, support / len(sequences)

    def pattern_funnel(self):
        for i, pattern in self.watched:
            supports = [
                0,
                *(self.support(pattern[: n + 1]) for n in range(len(pattern))),
            ]
            for step, (prev_support, support) in enumerate(
                itertools.pairwise(supports), 1
            ):
                yield i, step, support, support / prev_support if prev_support else None

    def pending_pattern_completions(self):
        for i, pattern in self.watched:
            for sid, prefix_prob in (
                self.scores(pattern[:-1]).items() if len(pattern) >= 3 else ()
            ):
                if (
                    pending_prob := prefix_prob - self.scores(pattern).get(sid, 0)
                ) >= 0.6 - 1e-12:
                    yield sid, i, prefix_prob, pending_prob

    def support_by_max_gap(self):
        return [
            (i, gap, self.close_support(p, gap))
            for i, p in self.watched
            if len(p) == 2
            for gap in (5, 30, 240, 1440)
        ]

    def pattern_completion_time(self):
        weighted_times = Counter()
        for i, pattern, _, sequence in self.watched_runs():
            prob_pairs = itertools.pairwise(model.history(sequence, pattern))
            weighted_times[i, pattern] += sum(
                (b - a) * (e.eid - sequence[0].eid)
                for (a, b), e in zip(prob_pairs, sequence)
            )
        return [
            (i, self.support(pattern), total / self.support(pattern))
            for (i, pattern), total in weighted_times.items()
        ]

    def expected_pattern_repeats(self):
        repeats_by_pattern = defaultdict(list)
        for i, pattern, _, sequence in self.watched_runs():
            repeats_by_pattern[i].append(model.repeats(sequence, pattern))
        return [
            (i, sum(repeats), max(repeats)) for i, repeats in repeats_by_pattern.items()
        ]

    def pattern_overlap(self):
        for (i, left), (j, right) in itertools.combinations(self.watched, 2):
            common_sids = self.scores(left).keys() & self.scores(right).keys()
            joint_support = sum(
                model.joint_probability(self.sequences[sid], left, right)
                for sid in common_sids
            )
            if joint_support >= 1.2 - TIE_TOLERANCE:
                yield i, j, joint_support, joint_support / (
                    self.support(left) + self.support(right) - joint_support
                )

    def prioritize_event_reviews(self):
        influences = defaultdict(list)
        for _, pattern in self.watched:
            for sid in self.scores(pattern):
                for event, influence in model.event_influences(
                    self.sequences[sid], pattern
                ):
                    influences[sid, event.eid, event.prob].append(influence)
        for (sid, eid, prob), values in influences.items():
            variance_reduction = prob * (1 - prob) * sum(value**2 for value in values)
            if variance_reduction >= 0.01 - TIE_TOLERANCE:
                yield sid, eid, prob, sum(values), variance_reduction

    def refresh_support_after_reviews(self):
        return [
            (i, self.support(pattern), model.support(self.reviewed, pattern))
            for i, pattern in self.watched
        ]


class ExpectedIndexing(InputTables):
    def item_index(self):
        cumulative_probs = Counter()
        for sid, event in reversed(self.events):
            for item in event.items:
                cumulative_probs[sid, item] += (
                    1 - cumulative_probs[sid, item]
                ) * event.prob
                yield sid, item, event.eid, event.prob, cumulative_probs[sid, item]

    def sequence_extension(self):
        return [
            (sid, i, *start)
            for i, p, sid, _ in self.watched_runs()
            if parents(p)[2] == "sequence"
            for start in self.starts(sid, p)
        ]

    def itemset_extension(self):
        return [
            (sid, i, *start)
            for i, p, sid, _ in self.watched_runs()
            if parents(p)[2] == "itemset"
            for start in self.starts(sid, p)
        ]

    def advance_index(self):
        triples = [pattern for pattern in self.mined if length(pattern) == 3]
        return [
            (sid, spell(p), *start)
            for p in triples
            for sid in self.scores(p)
            for start in self.starts(sid, p)
        ]

    def index_support(self):
        for i, pattern, sid, _ in self.watched_runs():
            starts = self.starts(sid, pattern)
            yield sid, i, len(starts), min(starts)[0], max(starts)[0], self.scores(
                pattern
            )[sid]

    def frequent_from_index(self):
        for (i, pattern), min_eid in itertools.product(
            self.watched, (0, 10080, 20160, 30240)
        ):
            suffixes = {
                sid: [e for e in self.sequences[sid] if e.eid >= min_eid]
                for sid in self.scores(pattern)
            }
            probs = model.scores(suffixes, pattern).values()
            if sum(probs) >= 1.2 - TIE_TOLERANCE:
                yield i, min_eid, sum(probs), len(probs)

    def mine_with_occurrence_index(self):
        return [
            (
                spell(p),
                support,
                len(self.scores(p)),
                sum(len(self.starts(sid, p)) for sid in self.scores(p)),
            )
            for p, support in self.mined.items()
        ]


class ExpectedResults(ExpectedItems):
    def mining_level_report(self):
        for size in range(1, 21):
            n_candidates = len(
                score_items(self.sequences) if size == 1 else self.candidates(size)
            )
            supports = [
                support
                for pattern, support in self.mined.items()
                if length(pattern) == size
            ]
            if n_candidates:
                yield size, n_candidates, len(supports), max(supports, default=None)

    def threshold_sweep(self):
        mined = frequent(self.sequences, 400)
        for divisor, size in itertools.product((25, 50, 100, 200, 400), range(1, 21)):
            min_support = 5 + len(self.sequences) / divisor
            if supports := [
                s
                for pattern, s in mined.items()
                if length(pattern) == size and s >= min_support - TIE_TOLERANCE
            ]:
                yield divisor, size, min_support, len(supports), sum(supports)

    def raise_stored_threshold(self):
        return to_pattern_rows(
            frequent(
                self.sequences_where(lambda row: not set(row["item"]) & set("\r\n")), 50
            )
        )

    def score_mined_patterns(self):
        return [
            (sid, spell(p), prob)
            for p in self.mined
            if length(p) >= 3
            for sid, prob in self.scores(p).items()
        ]

    def closed_patterns(self):
        subsumed = set()
        for pattern, support in self.mined.items():
            subpatterns = (
                remove_item(pattern, i, j)
                for i, element in enumerate(pattern)
                for j in range(len(element))
            )
            subsumed.update(
                p
                for p in subpatterns
                if support >= 0.95 * self.mined.get(p, 0) - TIE_TOLERANCE
            )
        return to_pattern_rows(
            {p: support for p, support in self.mined.items() if p not in subsumed}
        )

    def maximal_patterns(self):
        pattern_sequences = {
            p: [model.Event(i, frozenset(element), 1) for i, element in enumerate(p)]
            for p in self.mined
        }
        return [
            (spell(p), length(p), support)
            for p, support in self.mined.items()
            if model.support(pattern_sequences, p) == 1
        ]

    def representative_patterns(self):
        coverage, patterns = Counter(), [
            pattern for pattern in self.mined if length(pattern) >= 3
        ]
        for rank in range(1, 21):
            gains = {
                p: sum(
                    max(0, prob - coverage[sid]) for sid, prob in self.scores(p).items()
                )
                for p in patterns
            }
            best = min(
                patterns, key=lambda p: (-round(gains[p], 6), spell(p)), default=None
            )
            if best and round(gains[best], 6) > 0:
                coverage |= Counter(self.scores(best))
                yield spell(best), rank, gains[best]

    def sequential_rules(self):
        for p, support in self.mined.items():
            if (
                len(p) > 1
                and (confidence := support / self.mined[p[:-1]]) >= 0.3 - TIE_TOLERANCE
            ):
                lift = confidence * len(self.sequences) / self.mined[p[-1:]]
                yield spell(p[:-1]), spell(p[-1:]), support, confidence, lift

    def validate_patterns_on_holdout(self):
        train, holdout = (
            self.sequences_where(
                lambda row, is_holdout=is_holdout: (row["sid"] % 5 == 0) == is_holdout
            )
            for is_holdout in (False, True)
        )
        for pattern, support in frequent(train).items():
            holdout_support = model.support(holdout, pattern)
            yield spell(pattern), support, holdout_support, (
                holdout_support / len(holdout) / (support / len(train))
                if holdout
                else None
            )

    def contrast_patterns(self):
        labels = {row["sid"]: row["failed"] for row in self.table("subjects")}
        healthy, failed = (
            self.sequences_where(
                lambda row, label=label: labels.get(row["sid"]) == label
            )
            for label in (0, 1)
        )
        for pattern, support in frequent(failed, 100).items():
            healthy_support = model.support(healthy, pattern)
            if (
                growth_rate := (support + 1)
                / (len(failed) + 1)
                / ((healthy_support + 1) / (len(healthy) + 1))
            ) >= 2 - TIE_TOLERANCE:
                yield spell(pattern), support, healthy_support, growth_rate

    def emerging_patterns(self):
        periods = self.periods(lambda moment: moment >= datetime(2025, 3, 17))
        baseline, recent = periods[False], periods[True]
        for pattern in frequent(baseline) | frequent(recent):
            baseline_support = model.support(baseline, pattern)
            recent_support = model.support(recent, pattern)
            growth_rate = (
                (recent_support + 1)
                / (len(recent) + 1)
                / ((baseline_support + 1) / (len(baseline) + 1))
            )
            if not 0.5 < growth_rate < 2:
                yield spell(pattern), baseline_support, recent_support, growth_rate

    def update_patterns_after_append(self):
        old = frequent(
            self.sequences_where(lambda row: row["received_at"] < datetime(2025, 3, 24))
        )
        new = self.mined
        status = {
            (True, True): "kept",
            (False, True): "added",
            (True, False): "dropped",
        }
        return [
            (spell(p), old.get(p), new.get(p), status[p in old, p in new])
            for p in old | new
        ]


class ExpectedStreams(InputTables):
    """Expected final results of the streaming jobs, which are independent of micro-batch boundaries."""

    def event_table(self):
        counts = Counter((row["sid"], row["eid"]) for row in self.rows)
        return [
            (sid, e.eid, format_itemset(e), e.prob, counts[sid, e.eid])
            for sid, e in self.events
        ]

    def daily_item_support(self):
        for day, sequences in self.periods(datetime.date).items():
            for item, probs in score_items(sequences).items():
                if sum(probs.values()) >= 1.2 - TIE_TOLERANCE:
                    yield day, item, sum(probs.values()), len(probs)

    def watchlist_support(self):
        return [
            (i, self.support(pattern), len(self.scores(pattern)))
            for i, pattern in self.watched
        ]

    def pattern_alerts(self):
        for i, pattern, sid, sequence in self.watched_runs():
            cumulative_probs = zip(sequence, model.history(sequence, pattern)[1:])
            yield from [
                (sid, i, event.eid, prob)
                for event, prob in cumulative_probs
                if prob >= 0.9 - 1e-12
            ][:1]

    def sliding_patterns(self):
        for start in {
            week - timedelta(offset_days)
            for week in self.periods(monday)
            for offset_days in (0, 7)
        }:
            days = {start + timedelta(n) for n in range(14)}
            window = self.sequences_where(
                lambda row, days=days: row["observed_at"]
                and row["observed_at"].date() in days
            )
            yield from (
                (start, *row)
                for row in to_pattern_rows(frequent(window, 100, max_length=3))
            )

    def sequence_files(self):
        return to_pattern_rows(frequent(self.lines, 100, max_length=3))

    def review_corrections(self):
        return to_pattern_rows(model.mine(self.reviewed, 1.2, 1))


class Expected(
    ExpectedPreparation,
    ExpectedScoring,
    ExpectedIndexing,
    ExpectedResults,
    ExpectedStreams,
):
    """Expected results for all queries, with one method named after each query."""

    def calibrate_probabilities(self):
        latest = self.latest_reviews(("confirm", "reject"))
        labels = defaultdict(list)
        for sid, event in self.events:
            if (sid, event.eid) in latest:
                labels[event.prob].append(int(latest[sid, event.eid][0]))
        probs = sorted(labels)
        n, positives = (
            [0, *itertools.accumulate(map(agg_fn, map(labels.get, probs)))]
            for agg_fn in (len, sum)
        )
        for k, prob in enumerate(probs):
            ends = range(k + 1, len(n))
            fitted = max(
                min((positives[j] - positives[i]) / (n[j] - n[i]) for j in ends)
                for i in range(k + 1)
            )
            yield prob, len(labels[prob]), sum(labels[prob]), fitted

    def mine_calibrated(self):
        reported, _, _, calibrated = zip(*self.calibrate_probabilities())
        rows = (
            (
                row["sid"],
                row["eid"],
                row["item"],
                float(np.interp(row["prob"], reported, calibrated)),
            )
            for row in self.rows
        )
        return [
            (spell(pattern), length(pattern), support)
            for pattern, support in frequent(model.group(rows)).items()
        ]
