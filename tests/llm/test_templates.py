import re
from collections import Counter
from xml.etree import ElementTree

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fogtrail.llm.articles import Page
from fogtrail.llm.html_blocks import Tree
from fogtrail.llm.templates import (
    BoilerplateThresholds,
    extract_main_text,
    find_site_templates,
)
from fogtrail.scaling.distribution import create_local_df
from tests.llm.samples import random_text

# All pages in this module, including their comments, are synthetic test data.
HTML_TO_TEXT_CASES = {
    "<p>a &amp;amp; <b>b</b>c&nbsp;\n d<br>e<p>1 < 2 &#8364;": "a &amp; bc d\ne\n1 < 2 €",
    "<title>t</title><style>p{}</style><script>a='</p>'</script><!-- <p>x --><p title='a>b'>text": "text",
    "<nav>menu</nav><div class='ad top'>buy</div><p>text</p><form>send</form><footer>legal": "text",
    "<p>site</p><article><header><h1>Title</h1>by me</header><p>text</article><div id=comments>hi</div>": "Title\ntext",
    "<article><p>the long story</p></article><article><h2><a href=b>more</a></h2><p>teaser": "the long story",
    "<article><p>the longer first part</p></article><article><p>part two</p>": "the longer first part\npart two",
    f"<div><p>{random_text(1, 24)}</div><article><p>a teaser</article>": f"{random_text(1, 24)}\na teaser",
    f"<article class='post category-social'><p>story</article><div id=comments><h2>9</h2><p>{random_text(1, 900)}": "story",
    f"<div><h2>Title</h2><p>story</div><div class=comment-list><h2>Replies</h2><p>{random_text(1, 900)}": "Title\nstory",
    "<div class='content has-sidebar'><h2>Title</h2><p>story</div><div class=site-footer>legal": "Title\nstory",
    "<div class='sidebar'><h2>Title</h2><p>story</div><nav>a long menu": "Title\nstory",
    "<div class='post ads'><h2>Title</h2><p>story</div>": "Title\nstory",
    "<nav>menu</nav><div class=cookie-notice>We use cookies.</div><article></article>": "",
    "<form><nav>menu</nav><h2>Title</h2><p>the story</p><div class=ad>buy it now, really</div>": "Title\nthe story",
    "<article><p>long intro<section id=related-work>a</section><section id=binary-search>b": "long intro\na\nb",
    "<pre>x <span class=hljs-comment># a</span></pre><p><code>y <span class=comment># b</span></code>": "x # a\ny # b",
    "<article><p>Sources:<ul><li><a href=a>one</a><li><a href=b>two</a></ul></article>": "Sources:\none\ntwo",
    "<div class=ad-leaderboard>buy</div><div><p>the story</div><div id=gdpr-notice>agree</div>": "the story",
    "<section><p>the long intro</section><section id=related-work><p>more</section>": "the long intro\nmore",
    "<article><header><div><h1>Title</h1>by me</div></header><p>story": "Title\nstory",
    "<div class=post-header><h1>Title</h1>by me</div><div><p>the story": "Title\nthe story",
    "<header><h1>Site</h1></header><h1>Title</h1><article><p>the story": "Title\nthe story",
    "<ul><li><a href=/>home</a></ul><p>Sources:<ul><li><a href=a>one</a></ul>": "Sources:\none",
    "<div class='with-sidebar'><main><p>the story</p></main><aside>tip</aside></div>": "the story",
    "<ul><li><a href=a>one</a><li><a href=b>two</a></ul><ul><li>eggs<li>see <a href=c>it</a></ul>": "eggs\nsee it",
    "<p>a <span class=ad>buy <span>it</span> now</span>b<button>ok</button></p><p hidden>x</p>": "a b",
    "<table><tr><td>a<td>b<tr><td>c</table></div></p>d<script>never closed": "a\nb\nc\nd",
    f"&#{'9' * 5000};": "\ufffd",
    "<div>" * 20_000 + "deep": "deep",
}
TAG_NAMES = "p div li h1 header article main nav a button script".split()
TAGS = [f"<{slash}{name}>" for slash in ("", "/") for name in TAG_NAMES]


@pytest.mark.parametrize(
    "source", HTML_TO_TEXT_CASES, ids=range(len(HTML_TO_TEXT_CASES))
)
def test_extracts_main_text_from_markup_only(source):
    assert Page(source).main_text() == HTML_TO_TEXT_CASES[source]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.sampled_from([*TAGS, "word", "<", "&#xD800;", "<!--", "<i class='"])),
    st.integers(1, 4),
)
def test_malformed_html_yields_non_empty_trimmed_lines(fragments, n_levels):
    page = Page("".join(fragments))
    text = page.main_text(
        {
            subtree_hash: subtree_hash % n_levels
            for subtree_hash in page.subtree_hashes()
        }
    )
    assert all(line and line == line.strip() for line in text.splitlines())


def make_site_page(page_index, paragraphs):
    """Build a page whose boilerplate is detectable only by repetition across pages, not by markup."""
    article_html = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f"<div class=x1><div>{random_text(-1, 60)}</div></div><div class=x2>{random_text(1000 + page_index % 4, 9)}</div>"
        f"<div class=x3>{article_html}<p>Sign up for more.</p></div>"
    )


def test_removes_recurring_subtrees_and_preserves_articles(spark):
    articles = [
        [random_text(i, 20), *["A stock phrase."] * (i % 2), random_text(100 + i, 10)]
        for i in range(2, 26)
    ]
    articles += [articles[0]] * 30 + [[random_text(0, 30_000)]]
    urls = ["https://www.Site.example/a", "http://site.example:80?b"]
    cases = [
        (urls[i % 2], make_site_page(i, paragraphs), "\n".join(paragraphs))
        for i, paragraphs in enumerate(articles)
    ]
    cases += [
        (
            "http://mirror.example/",
            "<p>One page.<p>Sign up for more.",
            "One page.\nSign up for more.",
        )
    ] * 9
    cases += [
        (None, "<p>Sign up for more.", "Sign up for more."),
        ("no url", "plain", "plain"),
    ]
    cases += [(urls[0], None, ""), (urls[0], "", "")]
    pages_df = create_local_df(
        spark, cases, "url string, html string, wanted string"
    ).repartition(3)
    rows = extract_main_text(
        pages_df.selectExpr("*", "1 AS host", "2 AS text")
    ).collect()
    assert len(rows) == len(cases) and [row.text for row in rows] == [
        row.wanted for row in rows
    ]
    assert {row.host for row in rows} == {1}


def test_preserves_article_duplicated_on_two_pages(spark):
    articles = [[random_text(i, 20), random_text(100 + i, 10)] for i in (0, *range(20))]
    footers = [f"Served at {random_text(200 + i, 1)}" for i in range(21)]
    rows = [
        (
            i,
            "http://a.example/",
            f"{make_site_page(i, articles[i])}<div>{footers[i]}</div>",
        )
        for i in range(21)
    ]
    actual = (
        extract_main_text(
            create_local_df(spark, rows, "id int, url string, html string")
        )
        .orderBy("id")
        .collect()
    )
    assert all(
        row.text.endswith("\n".join([*article, footer]))
        for row, article, footer in zip(actual, articles, footers)
    )
    assert not any(random_text(-1, 60) in row.text for row in actual) and actual[
        2
    ].text.startswith(articles[2][0])


def test_templates_match_brute_force_subtree_counts_per_host(spark):
    def make_page(i):
        content = re.sub(
            r"=(\w+)",
            r"='\1'",
            make_site_page(i, [random_text(i, 9), random_text(i // 3, 4)]),
        )
        return f"<body><nav><p>menu {'ab'[i % 2]}</p></nav>{content}</body>"

    pages_by_host = {
        "big.example": list(map(make_page, range(200))),
        "small.example": list(map(make_page, range(6))),
    }
    rows = [
        (f"http://{host}/{i}", html)
        for host, pages in pages_by_host.items()
        for i, html in enumerate(pages)
    ]
    actual = {
        row.host: row
        for row in find_site_templates(
            create_local_df(spark, rows, "url string, html string")
        ).collect()
    }
    for host, pages in pages_by_host.items():
        trees = (
            {
                ElementTree.tostring(node, "unicode")
                for node in ElementTree.fromstring(html).iter()
            }
            for html in pages
        )
        expected = {}
        for subtree, n in Counter(
            subtree for tree in trees for subtree in tree
        ).items():
            thresholds = (
                max(rule.pages, rule.share * len(pages))
                for rule in BoilerplateThresholds()
            )
            if levels := [
                level for level, min_pages in enumerate(thresholds, 1) if n >= min_pages
            ]:
                expected[Tree(subtree).elements[1].hash] = max(levels)
        assert (
            dict(zip(actual[host].subtrees, actual[host].levels)) == expected
            and len(set(expected.values())) > 1
        )
