"""Extract the main text of web pages, removing boilerplate that repeats across a site."""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fogtrail.llm.articles import EVERYWHERE, OFTEN, SOMETIMES, Page
from fogtrail.llm.frames import make_text_udf, sanitize_text, unique_column_name
from fogtrail.scaling.distribution import (
    ROW_OVERHEAD_BYTES,
    broadcast_if_small,
    prepare_join_side,
)
from fogtrail.scaling.scratch import materialize, materialize_with_aggregates


@dataclass(frozen=True)
class RecurrenceThreshold:
    """Minimum fraction and minimum number of a host's distinct pages that must contain a subtree."""

    share: float
    pages: int

    def holds(self) -> Column:
        return F.col("count") >= F.greatest(
            F.col("n_pages") * self.share, F.lit(self.pages)
        )


class BoilerplateThresholds(NamedTuple):
    """Recurrence thresholds for removing a subtree, depending on its position in the page.

    Attributes:
        around: Applies outside the body text. Ads and notices rotate, so a small fraction is enough to flag them.
        longest: Applies even to the page's longest text, which could be an article published under a few URLs.
        within: Applies even inside the body text, or in an element that the page marks as its article.
    """

    around: RecurrenceThreshold = RecurrenceThreshold(0.02, 2)
    longest: RecurrenceThreshold = RecurrenceThreshold(0.02, 10)
    within: RecurrenceThreshold = RecurrenceThreshold(0.8, 5)


def extract_main_text(
    pages: DataFrame, thresholds: BoilerplateThresholds = BoilerplateThresholds()
) -> DataFrame:
    """Add the article ``text`` from ``html``: one line per block, with whitespace collapsed and entities decoded.

    The first pass hashes every page's subtrees and counts them per ``url`` host. The second removes recurring
    subtrees, and then page-specific content that is marked up as an ad, a form, comments or similar.

    A null or empty page yields empty text. A page whose ``url`` is null or has no host is cleaned using only its
    markup. Pages whose texts differ only in digits count once, so duplicate articles are not mistaken for a
    template. Pages are parsed in full regardless of length or depth. All rows and other columns are preserved,
    except that an existing ``text`` column is replaced.
    """
    temp_cols = host_col, subtrees_col, levels_col = [
        unique_column_name(pages, name) for name in ("host", "subtrees", "levels")
    ]
    size_sql = f"coalesce(sum({ROW_OVERHEAD_BYTES}L + octet_length(host) + 12 * size(subtrees)), 0)"
    templates, stats = materialize_with_aggregates(
        find_site_templates(pages, thresholds), n_bytes=size_sql
    )
    templates = broadcast_if_small(templates.toDF(*temp_cols), stats.n_bytes)

    @F.arrow_udf("string")
    def main_text(sources: pa.Array, hashes: pa.Array, levels: pa.Array) -> pa.Array:
        def build_template(*lists: pa.ListScalar) -> dict[int, int]:
            return dict(
                zip(
                    *(
                        entries.values.to_numpy().tolist()
                        for entries in lists
                        if entries.is_valid
                    )
                )
            )

        rows = zip(sources, hashes, levels)
        return pa.array(
            (
                Page(source.as_py()).main_text(build_template(*template_lists))
                for source, *template_lists in rows
            ),
            pa.string(),
        )

    with_templates = pages.join(templates, _extract_host() == F.col(host_col), "left")
    return with_templates.withColumn(
        "text", main_text(sanitize_text("html"), subtrees_col, levels_col)
    ).drop(*temp_cols)


def find_site_templates(
    pages: DataFrame, thresholds: BoilerplateThresholds = BoilerplateThresholds()
) -> DataFrame:
    """Return, per ``host``, the hashes of recurring ``subtrees`` and their recurrence ``levels``.

    The entries per host are bounded by its mean subtrees per page divided by ``share``, regardless of page count.
    """

    def fingerprint_pages(sources: pa.Array) -> pa.Array:
        fingerprints = [
            (
                xxh3_64_intdigest(re.sub("[0-9]+", "", page.main_text()).encode()) >> 1,
                sorted(page.subtree_hashes()),
            )
            for page in map(Page, sources.to_pylist())
        ]
        return pa.array(
            fingerprints,
            pa.struct({"content": pa.int64(), "subtrees": pa.list_(pa.int64())}),
        )

    fingerprint = make_text_udf(
        fingerprint_pages, "content bigint, subtrees array<bigint>"
    )("html")
    host_pages = (
        pages.select(_extract_host().alias("host"), "html")
        .where("host != ''")
        .select("host", fingerprint.alias("outline"))
    )
    distinct_pages = host_pages.groupBy("host", "outline.content").agg(
        F.min("outline.subtrees").alias("subtrees")
    )
    distinct_pages = materialize(distinct_pages.drop("content"))
    page_counts = prepare_join_side(
        distinct_pages.groupBy("host").agg(F.count("*").alias("n_pages"))
    )
    subtree_counts = (
        distinct_pages.select("host", F.explode("subtrees").alias("subtree"))
        .groupBy("host", "subtree")
        .count()
    )
    recurring = subtree_counts.where(
        F.col("count") >= min(rule.pages for rule in thresholds)
    ).join(page_counts, "host")
    level = F.greatest(
        *(
            F.when(rule.holds(), level)
            for rule, level in zip(thresholds, (SOMETIMES, OFTEN, EVERYWHERE))
        )
    )
    recurring = materialize(
        recurring.select("host", "subtree", level.alias("level")).dropna()
    )
    templates = recurring.groupBy("host").agg(
        F.expr("collect_list(struct(subtree, level)) AS entries")
    )
    return templates.selectExpr(
        "host", "entries.subtree AS subtrees", "entries.level AS levels"
    )


def _extract_host() -> Column:
    return F.regexp_extract(
        F.lower("url"),
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]+)",
        1,
    )
