"""Parse an HTML page into a tree of block elements, each with a content hash of its subtree."""

from __future__ import annotations

import html
import re
from collections import Counter

from xxhash import xxh3_64_intdigest

# Tag categories: block and break tags start a new line, void tags have no content, and prose tags hold body text.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | frozenset(
    "p blockquote pre section ul ol li dl dt dd table thead tbody tr td th".split()
)
BREAK_TAGS = frozenset("br hr".split())
BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address article aside body caption center details dialog div fieldset figcaption figure footer form header "
    "hgroup main menu nav summary tfoot".split()
)
VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr html head".split()
)

# Open elements that each start tag implicitly closes, in addition to an open paragraph.
CLOSED_BY = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Boilerplate levels: how strongly an element's markup indicates that it is not main content.
UNMARKED, HINTED, LAYOUT, ASIDE, FURNITURE = range(5)

# Tags and ARIA roles that explicitly identify boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer header menu nav select".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog menu navigation search".split()
)

# Class and id keywords: third-party content, layout components, and neutral words that carry no signal alone.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts comment comments consent cookie cookies newsletter promo replies sponsor "
    "sponsored subscribe".split()
)
LAYOUT_WORDS = frozenset(
    "alert banner breadcrumb breadcrumbs dialog footer header masthead menu modal nav navbar navigation notice "
    "pagination popup related search share sidebar social widget".split()
)
NEUTRAL_WORDS = frozenset(
    "area article articles bar block body bottom box buttons container content entry form global icons inline inner "
    "item js left links list main page panel post posts primary reader right secondary section signup site slot "
    "sticky stories text top unit user wrap wrapper".split()
)
KNOWN_WORDS = ASIDE_WORDS | LAYOUT_WORDS | NEUTRAL_WORDS

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
MARKUP_RE = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)"
    r"|[!?][^>]*+>?)",
    re.DOTALL | re.IGNORECASE,
)
OVERSIZED_CHARREF_RE = re.compile(r"&#\d{20,};?")
CLASS_ID_ROLE_RE = re.compile(r"""\s(class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""")
HIDDEN_ATTRIBUTE_RE = re.compile(
    r"""\shidden(?:=|\s*/?$|\s+[\w-]+=)|aria-hidden=["']?true|display:\s*none"""
)


class Element:
    """A block element whose ``parts`` are its text lines and child elements in document order.

    ``n_chars`` and ``n_link_chars`` cover the whole subtree. ``n_own`` counts non-link characters in its own lines.
    """

    __slots__ = (
        "tag",
        "style",
        "mark",
        "parent",
        "parts",
        "n_chars",
        "n_link_chars",
        "n_own",
        "heading",
        "hash",
    )

    def __init__(
        self, tag: str, css_class: str, boilerplate_level: int, parent: Element | None
    ) -> None:
        self.tag = tag
        self.style = css_class
        self.mark = boilerplate_level
        self.parent = parent
        self.parts = []
        self.n_chars = self.n_link_chars = self.n_own = self.hash = 0
        self.heading: Element | None = self if tag in HEADINGS else None


class Tree:
    """A lenient HTML parser that accepts any string, including unclosed tags, unmatched end tags and deep nesting.

    ``elements`` lists the elements that contain text, parents first. ``lines`` lists ``(element, line)`` pairs in
    document order.
    """

    def __init__(self, source: str) -> None:
        self._top = Element("", "", UNMARKED, None)
        self.elements, self.lines = [self._top], []
        self._open = Counter()
        self._pending = []
        self._in_link = False
        self._in_code = False
        self._muting = ""
        self._mute_depth = 0
        self._muted_in = None
        tokens = MARKUP_RE.split(source)
        self._add_text(tokens[0])
        for slash, tag, attributes, text in zip(
            tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
        ):
            if slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes.lower())
            if text:
                self._add_text(text)
        self._end_line()
        while self._top:
            self._close()
        self.elements = [element for element in self.elements if element.n_chars]

    def _add_text(self, text: str) -> None:
        if not self._mute_depth:
            self._pending.append(
                html.unescape(OVERSIZED_CHARREF_RE.sub("\ufffd", text))
                if "&" in text
                else text
            )
            if self._in_link:
                n_chars = len(" ".join(self._pending[-1].split()))
                self._top.n_link_chars += n_chars
                self._top.n_own -= n_chars

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in BREAK_TAGS:
            self._end_line()
            return
        parsed_attrs = dict(CLASS_ID_ROLE_RE.findall(attributes)) if attributes else {}
        boilerplate_level = _mark(
            tag, attributes, {} if self._in_code or self._open["pre"] else parsed_attrs
        )
        if tag in BLOCK_TAGS:
            self._end_line()
            while self._top.tag == "p" or self._top.tag in CLOSED_BY.get(tag, ()):
                self._close()
            self._top = Element(
                tag, parsed_attrs.get("class", ""), boilerplate_level, self._top
            )
            self.elements.append(self._top)
            self._open[tag] += 1
        elif self._mute_depth:
            self._mute_depth += tag == self._muting
        elif (
            boilerplate_level > HINTED
            and tag not in VOID_TAGS
            and not attributes.endswith("/")
        ):
            self._muting, self._mute_depth, self._muted_in = tag, 1, self._top
        elif tag == "a":
            self._in_link = "href" in attributes
        elif tag == "code":
            self._in_code = True

    def _end_tag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
            while self._open[tag] and self._close().tag != tag:
                pass
        elif self._mute_depth:
            self._mute_depth -= tag == self._muting
        elif tag == "a":
            self._in_link = False
        elif tag == "code":
            self._in_code = False

    def _end_line(self) -> None:
        if self._pending:
            if line := " ".join("".join(self._pending).split()):
                self.lines.append((self._top, line))
                self._top.parts.append(line)
                self._top.n_chars += len(line)
                self._top.n_own += len(line)
            self._pending = []

    def _close(self) -> Element:
        element, self._top = self._top, self._top.parent
        self._open[element.tag] -= 1
        if self._mute_depth and element is self._muted_in:
            self._mute_depth = 0
        if element.n_chars:
            contents = (
                part if isinstance(part, str) else f"\0{part.hash}"
                for part in element.parts
            )
            element.hash = (
                xxh3_64_intdigest("\n".join([element.tag, *contents]).encode()) >> 1
            )
            if parent := element.parent:
                parent.parts.append(element)
                parent.n_chars += element.n_chars
                parent.n_link_chars += element.n_link_chars
                parent.heading = parent.heading or element.heading
        return element


def _mark(tag: str, attributes: str, names: dict[str, str]) -> int:
    """Return an element's boilerplate level based on its tag and attributes.

    A class or id is a strong signal only if all its words are known, as in ``site-footer``. Partial matches such as
    ``has-sidebar`` and ``related-work`` are only ``HINTED``.
    """
    if tag in ("body", "main"):
        return UNMARKED
    if (
        tag in BOILERPLATE_TAGS
        or names.get("role", "").strip("\"'") in BOILERPLATE_ROLES
        or HIDDEN_ATTRIBUTE_RE.search(attributes)
    ):
        return FURNITURE
    level = LAYOUT if tag == "form" else UNMARKED
    # Ignore heading ids, which are usually generated from the heading text.
    for (
        token
    ) in f"{names.get('class', '')} {'' if tag in HEADINGS else names.get('id', '')}".split():
        if (words := set(re.findall("[a-z]+", token))) <= KNOWN_WORDS:
            level = max(
                level,
                ASIDE * bool(words & ASIDE_WORDS),
                LAYOUT * bool(words & LAYOUT_WORDS),
            )
        elif words & ASIDE_WORDS or words & LAYOUT_WORDS:
            level = max(level, HINTED)
    return level
