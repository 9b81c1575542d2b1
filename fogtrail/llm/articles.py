"""Extract a page's article text using the site-wide frequency of each subtree.

Recurring subtrees are removed as template boilerplate. Markup heuristics then remove boilerplate that frequency
cannot detect because it varies between pages, such as adverts and comments. Neither step removes the main content
(the page's body text) unless it appears on nearly every page of the site, and no element is dropped just for being
shorter than another.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping

from fogtrail.llm.html_blocks import (
    ASIDE,
    FURNITURE,
    HEADINGS,
    HINTED,
    PROSE_TAGS,
    UNMARKED,
    Element,
    Tree,
)

# Recurrence levels: how frequently a subtree appears across its site.
UNIQUE, SOMETIMES, OFTEN, EVERYWHERE = range(4)

# Per-character weights for scoring main content, indexed by strongest inherited boilerplate mark and recurrence level.
WEIGHT_BY_MARK = (1.0, 1.0, 0.2, 1e-4, 0.0)
WEIGHT_BY_RECURRENCE = (1.0, 1.0, 1e-3, 0.0)

LIST_TAGS = frozenset("ul ol div td".split())
CONTENT_HEADER_RE = re.compile(r"(article|entry|post)[-_]+header")
LINK_DENSITY_THRESHOLD = 0.8


class Page:
    def __init__(self, source: str) -> None:
        tree = Tree(source)
        self._elements = tree.elements
        self._lines = tree.lines
        # Per element: its strongest own or inherited mark, and its container (outermost <article>, or else <main>).
        self._mark = {None: UNMARKED}
        self._frame = {None: None}
        for wrapper in _iter_self_and_ancestors(
            next((element for element in self._elements if element.tag == "main"), None)
        ):
            wrapper.mark = UNMARKED
        enclosing_headers = {None: None}
        for element in self._elements:
            # Reparent headings so the title is kept when the article header (byline, date) is dropped.
            if element.tag in HEADINGS and (
                header := enclosing_headers[element.parent]
            ):
                element.parent = header.parent
            parent = element.parent
            name = element.tag + element.style
            is_content_header = "header" in name and (
                self._frame[parent] or CONTENT_HEADER_RE.search(name)
            )
            enclosing_headers[element] = enclosing_headers[parent] or (
                element if is_content_header else None
            )
            own_mark = (
                FURNITURE
                if element.mark == ASIDE and not element.heading
                else element.mark
            )
            self._mark[element], parent_container = (
                max(own_mark, self._mark[parent]),
                self._frame[parent],
            )
            is_container = element.tag in ("article", "main") and (
                not parent_container or parent_container.tag == "main"
            )
            self._frame[element] = element if is_container else parent_container

    def subtree_hashes(self) -> set[int]:
        """Return the hashes of all block elements that contain text."""
        return {element.hash for element in self._elements}

    def main_text(self, template: Mapping[int, int] | None = None) -> str:
        """Return the article text. ``template`` maps subtree hashes to recurrence levels."""
        recurrence = {
            element: (template or {}).get(element.hash, UNIQUE)
            for element in self._elements
        }
        content = self._story(recurrence)
        protected, prose, article_parts = self._around(content, recurrence)
        container, retained = self._frame[content[0]] if content else None, {None}
        for element in self._elements:
            if element.parent not in retained or recurrence[element] == EVERYWHERE:
                continue
            is_repeated = recurrence[element] > UNIQUE
            in_article = element in article_parts
            is_boilerplate = element.mark > (HINTED if in_article else UNMARKED)
            if element in protected:
                retained.add(element)
            elif element.tag in LIST_TAGS and _is_link_dense(element):
                if (
                    not is_repeated
                    and not is_boilerplate
                    and (element in prose or _is_article(self._frame[element]))
                ):
                    retained.add(element)
            elif (
                not is_boilerplate
                and not _is_teaser(element)
                and (not is_repeated or element in prose)
            ):
                retained.add(element)
        retained = {
            element
            for element in retained - {None}
            if self._belongs(element, container, recurrence[element])
        }
        return "\n".join(line for element, line in self._lines if element in retained)

    def _story(self, recurrence: dict[Element, int]) -> list[Element]:
        """Find the main content: the siblings sharing a tag and class with the highest weighted text length."""
        groups = defaultdict(list)
        scores = defaultdict(float)
        has_container = any(
            self._mark[container] <= HINTED
            for container in set(self._frame.values()) - {None}
        )
        for element in self._elements:
            mark, level, container = (
                self._mark[element],
                recurrence[element],
                self._frame[element],
            )
            if element.n_own > 0 and not (
                mark > HINTED and has_container and not container
            ):
                weight = (
                    WEIGHT_BY_MARK[mark]
                    * WEIGHT_BY_RECURRENCE[
                        SOMETIMES if container and level == OFTEN else level
                    ]
                )
                groups[element.parent, element.tag, element.style].append(element)
                scores[element.parent, element.tag, element.style] += (
                    element.n_own * weight
                )
        best_key = max(scores, key=scores.get, default=None)
        if not scores[best_key]:
            return []
        candidates = [
            element for element in groups[best_key] if recurrence[element] < EVERYWHERE
        ]
        min_mark = min(self._mark[element] for element in candidates)
        return [element for element in candidates if self._mark[element] == min_mark]

    def _around(
        self, content: list[Element], recurrence: dict[Element, int]
    ) -> tuple[set[Element], ...]:
        """Return three sets of elements related to the main content, each exempt from some filtering.

        The sets are the main content and its ancestors; nearby prose, which may recur because articles quote each
        other; and all article parts, whose names may derive from the article's text and look like boilerplate hints.
        """
        if not content:
            return set(), set(), set()
        protected = {*content, *_iter_self_and_ancestors(content[0])}
        prose = {content[0].parent, self._frame[content[0]]}
        seen_content = False
        # If the main content is served at several URLs, its headings and other parts recur equally often.
        content_level = recurrence[max(content, key=lambda element: element.n_own)]
        group_keys = {(node.parent, node.tag, node.style) for node in protected}
        article_parts = set()
        for element in self._elements:
            seen_content |= element is content[0]
            is_nearby = element.parent in prose or _is_article(self._frame[element])
            is_plain = (
                element.tag in PROSE_TAGS
                and not element.style
                and (seen_content or not _is_link_dense(element))
            )
            is_matching_sibling = (
                element.parent,
                element.tag,
                element.style,
            ) in group_keys and element not in protected
            is_related = is_nearby or is_matching_sibling or element.tag in HEADINGS
            if (
                is_nearby
                and is_plain
                or element.tag == "h1"
                or is_related
                and UNIQUE < recurrence[element] <= content_level
            ):
                prose.add(element)
            is_continuation = is_matching_sibling and (
                element.style or element.tag != "div"
            )
            if (
                self._frame[element]
                or element in prose
                or element.parent in article_parts
                or is_continuation
            ):
                article_parts.add(element)
        return protected, prose, article_parts

    def _belongs(
        self, element: Element, container: Element | None, recurrence: int
    ) -> bool:
        """If the main content is in an ``article`` or ``main``, reject text outside such elements, except the title."""
        if (
            not container
            or (enclosing := self._frame[element])
            and (container.tag == "main" or enclosing.tag == "article")
        ):
            return True
        return (
            element.tag == "h1"
            and recurrence < OFTEN
            and not (container.heading and container.heading.tag == "h1")
        )


def _is_article(container: Element | None) -> bool:
    return bool(container) and container.tag == "article"


def _is_link_dense(element: Element) -> bool:
    return element.n_link_chars > LINK_DENSITY_THRESHOLD * element.n_chars


def _is_teaser(element: Element) -> bool:
    return (
        element.tag == "article"
        and bool(element.heading)
        and _is_link_dense(element.heading)
    )


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent
