"""Tests for main text extraction from synthetic pages, including deliberately malformed HTML."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from backlog_gate.llm.extraction import (
    TemplateRule,
    extract_main_text,
    extract_page_text,
)
from backlog_gate.llm.markup import Page
from tests.helpers import rows, table
from tests.llm.corpora import prose, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("no markup, 1 < 2 & 3 > 2", "no markup, 1 < 2 & 3 > 2"),
        ("<p> a\n\t b&nbsp;&amp;lt; &#x1F525;&eacute; </p>", "a b &lt; 🔥é"),
        (
            "<P>un<B>broken</b> <a href='>'>link</A><p>next<br>line",
            "unbroken link\nnext\nline",
        ),
        ("<p><b>open<br><p>still</p>after", "open\nstill\nafter"),
        (
            "<title>T</title><style>p{}</style><script>a='</p>'</script><!-- <p>x -->y",
            "y",
        ),
        ("<p>a<script>never closed<p>b", "a"),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f",
            "a\nb\nc\nd\ne\nf",
        ),
        (
            "<header><h1>Site</h1></header><nav>menu</nav><aside>x</aside><footer>y</footer>",
            "",
        ),
        (
            "<div class='top-ad'>x</div><div id=cookieNotice>y</div><div class=shadow>z</div>",
            "z",
        ),
        ("<h2 id=related-work>a</h2><div id=related>b</div>", "a"),
        (
            "<div hidden>x</div><p style='display: none'>y<p>z<button>b</button><svg/>!",
            "z!",
        ),
        (
            "x<article><header><h1>a</h1></header>b<form>c</form><footer>d</article>y",
            "a\nb",
        ),
        (
            "<article><p>a</p><article>reply</article><div class=comments>b</div></article>",
            "a",
        ),
        ("<article>a long story</article><article>ad</article>", "a long story"),
        ("<div role=navigation>x</div><div>y</div><div role=main><p>z</p></div>", "z"),
        ("<form><div class=has-sidebar><h1>a</h1><p>b</p></div></form>", "a\nb"),
        ("<ul><li><a>Home</a><li><a>Shop</a></ul><h1>a</h1><p>b", "a\nb"),
        (
            "<div>Sale</div><div><h1>Title</h1><div><p>first<p>second",
            "Title\nfirst\nsecond",
        ),
        (
            "<div><h1>Title</h1><p>story</div><div><p>a long answer<p>more</div>",
            "Title\nstory",
        ),
        (
            "<div><h1>Title</h1><p>By me</div><p>the story itself",
            "Title\nBy me\nthe story itself",
        ),
        (
            "<article><p>a</p><section><h3>2 Comments</h3><p>b<p>c</section></article>",
            "a",
        ),
        pytest.param("<div>" * 20_000 + "deep", "deep", id="deep"),
        pytest.param(f"a&#{'9' * 5000};b", "a\ufffdb", id="overlong reference"),
        pytest.param("<p>x" * 20_000, "\n".join("x" * 20_000), id="long"),
    ],
)
def test_extracts_text_from_single_page_markup(html, text):
    assert extract_page_text(Page(html)) == text


@settings(max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            "< > / ! - = ' & # ; a p li td nav main article script x".split()
        )
    )
)
def test_arbitrary_markup_yields_stripped_lines(tokens):
    assert all(
        line == line.strip()
        for line in extract_page_text(Page("".join(tokens))).splitlines()
    )


def site(host: str, articles: list[list[str]], tag: str) -> list[tuple[str, str, str]]:
    """Build ``(url, html, text)`` pages whose boilerplate is detectable only by repetition."""
    pages = []
    for index, paragraphs in enumerate(articles):
        body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        offer = f"<div>{f'Offer {index % 3} ends soon. ' * 30}</div>"
        html = (
            f"<div class=c{index}><p>{'Welcome to this site. ' * 40}</p><p>Since 1999</p></div>"
            f"<{tag}>{body}{offer}<p>Tell your friends about us.</p></{tag}>{offer}"
        )
        pages.append((f"http://{host}/{index}", html, "\n".join(paragraphs)))
    return pages


@pytest.mark.parametrize("broadcast_subtrees", [1 << 20, 0])
def test_boilerplate_removal_is_scoped_to_each_host(spark, broadcast_subtrees):
    rng = random.Random(0)

    def make_articles(count: int) -> list[list[str]]:
        return [prose(rng, 60).split("\n") + [f"End {i}"] for i in range(count)]

    articles_with_quote = [
        [*article, "A popular saying."] for article in make_articles(5)
    ]
    pages = site("one.test", make_articles(8) + articles_with_quote, "div")
    pages += site("two.test", make_articles(9) + make_articles(1) * 30, "article")
    other_host_html = "<article><p>News</p><p>Tell your friends about us.</p></article>"
    pages += [
        (url, other_host_html, "News\nTell your friends about us.")
        for url in ["a://b", None] * 6
    ]
    pages += [("http://one.test/", None, ""), (None, "", "")]

    df = table(
        spark,
        PAGES_SCHEMA,
        [(i // 2, url, html) for i, (url, html, _) in enumerate(pages)],
    )
    actual_df = extract_main_text(
        with_conflicting_columns(df),
        TemplateRule(broadcast_subtrees=broadcast_subtrees),
    )
    expected_df = table(
        spark,
        PAGES_SCHEMA,
        [(i // 2, url, text) for i, (url, _, text) in enumerate(pages)],
    )
    assert rows(actual_df) == rows(expected_df)


@pytest.mark.parametrize("broadcast_subtrees", [1 << 20, 0])
def test_removes_boilerplate_from_small_sections_of_large_host(
    spark, broadcast_subtrees
):
    sections = [
        section for section, size in enumerate([3, 7, 30] * 20) for _ in range(size)
    ]
    html = "<article><p>Start {0}</p><div>Offer for section {1}</div><p>End {0}</p></article>"
    pages = [
        (i, f"http://big.test/{i}", html.format(i, section))
        for i, section in enumerate(sections)
    ]
    rule = TemplateRule(broadcast_subtrees=broadcast_subtrees)
    actual = rows(
        extract_main_text(table(spark, PAGES_SCHEMA, pages), rule), "page_id", "text"
    )
    assert sum("Offer" in text for _, text in actual) == 0
    assert actual == [(i, f"Start {i}\nEnd {i}") for i in range(len(pages))]
