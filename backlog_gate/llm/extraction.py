"""Extract the main text of web pages by removing each site's template.

DOM subtrees are hashed and counted per host. Those that recur across a host's pages form its
template and are removed in a second pass. Elements marked up as menus, adverts, comments or similar
boilerplate are dropped too, which also covers hosts with too few pages to compare.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Set
from dataclasses import dataclass
from itertools import accumulate, compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backlog_gate.llm.batches import map_text_slices, text_or_empty
from backlog_gate.llm.groups import salted_left_join
from backlog_gate.llm.markup import HEADING_TAGS, PROSE_TAGS, Block, Element, Page, Role
from backlog_gate.llm.urls import url_host
from backlog_gate.storage import materialize

# Headings that introduce a reader comments section.
_COMMENTS_HEADING = re.compile(
    r"(\d+ )?(readers?'? )?(comments?|replies|responses)( ?\(\d+\))?|leave a (comment|reply)",
    re.I,
)


@dataclass(frozen=True)
class TemplateRule:
    """Template detection thresholds, as counts and a fraction of a host's distinct pages.

    A *recurring* subtree is removed if it lies outside the article or is a widget between its
    paragraphs, regardless of host size. Articles quote and copy each other, so their prose is
    removed only if it is *site-wide*. Templates are broadcast if they total at most
    ``broadcast_subtrees``; otherwise they are matched to each page's subtrees with a salted join.
    """

    recurring_pages: int = 3
    site_wide_pages: int = 5
    site_wide_share: float = 0.75
    broadcast_subtrees: int = 1 << 20


def page_outlines(pages: DataFrame) -> DataFrame:
    """Return ``site``, ``markup``, ``content`` and ``subtrees`` hashes for pages with a host."""
    outline = map_text_slices(
        F.col("html"), _compute_outlines, "content long, subtrees array<long>"
    )
    return (
        pages.filter(url_host(F.col("url")) != "")
        .select(*_page_keys(), outline.alias("page"))
        .select("site", "markup", "page.*")
    )


def site_templates(
    outlines: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Return one row per ``site`` and recurring ``subtree``, with a ``site_wide`` flag.

    Takes the output of ``page_outlines``. Each site's pages are deduplicated by text first.
    """
    distinct_pages = materialize(
        outlines.groupBy("site", "content").agg(F.min("subtrees").alias("subtrees"))
    )
    page_counts = distinct_pages.groupBy("site").agg(F.count("*").alias("site_pages"))
    recurring_subtrees = (
        distinct_pages.select("site", F.explode("subtrees").alias("subtree"))
        .groupBy("site", "subtree")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= rule.recurring_pages)
    )
    page_share = F.col("pages") / F.col("site_pages")
    is_site_wide = (F.col("pages") >= rule.site_wide_pages) & (
        page_share >= rule.site_wide_share
    )
    return salted_left_join(recurring_subtrees, page_counts, "site", "subtree").select(
        "site", "subtree", is_site_wide.alias("site_wide")
    )


def extract_main_text(
    pages: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Extract each row's main text from ``html``, returning ``page_id``, ``url`` and ``text``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Null HTML and pages without an article produce an empty string. Pages without a
    host have no template. Duplicate rows are preserved, and empty input returns an empty result.
    """
    outlines = materialize(page_outlines(pages))
    templates = materialize(site_templates(outlines, rule))
    keyed_pages = pages.select(
        "page_id", "url", text_or_empty(F.col("html")).alias("html"), *_page_keys()
    )
    if templates.count() <= rule.broadcast_subtrees:
        return _extract_with_broadcast(keyed_pages, templates)
    return _extract_with_join(keyed_pages, outlines, templates)


def extract_page_text(
    page: Page, recurring: Set[int] = frozenset(), site_wide: Set[int] = frozenset()
) -> str:
    """Return the page's article text with template elements removed."""
    dropped = _find_boilerplate_elements(page) | _select_subtrees(
        page, lambda el: el.digest in site_wide
    )
    template = _find_template_elements(page, recurring, dropped)
    content_mask = [
        not (b.is_link or b.element in dropped or b.element in template)
        for b in page.blocks
    ]
    prose_lengths: Counter[Element] = Counter()
    for block in compress(page.blocks, content_mask):
        if block.element.tag == "p":
            prose_lengths[block.element.parent] += len(block.text)

    widgets = {
        el for el in template if el.parent in prose_lengths and el.tag not in PROSE_TAGS
    }
    if articles := _find_article_elements(page, dropped):
        blocks = [
            block for el in articles for block in page.blocks[el.first : el.beyond]
        ]
    else:
        article = _find_main_container(page, content_mask, prose_lengths)
        blocks = page.blocks[article.first : article.beyond]
        blocks = [b for b in blocks if not b.is_link or b.element.tag in ("p", "h1")]
        dropped |= template - _select_subtrees(
            page, lambda el: el.parent in prose_lengths
        )
    dropped |= _select_subtrees(page, widgets.__contains__)
    return "\n".join(block.text for block in blocks if block.element not in dropped)


def _page_keys() -> tuple[Column, Column]:
    """Return the hash keys ``site`` (host) and ``markup`` (host and HTML)."""
    host = url_host(F.col("url"))
    html = text_or_empty(F.col("html"))
    return F.xxhash64(host).alias("site"), F.xxhash64(host, html).alias("markup")


def _extract_with_broadcast(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Extract text, looking up subtrees by binary search in one sorted template copy per task."""
    sorted_templates = templates.toArrow().sort_by(
        [("site", "ascending"), ("subtree", "ascending")]
    )
    template_sites, subtrees, is_site_wide = (
        column.to_numpy() for column in sorted_templates.columns
    )

    def extract_text(page: Page, site: int) -> str:
        start = template_sites.searchsorted(site)
        stop = template_sites.searchsorted(site, "right")
        if start == stop:
            return extract_page_text(page)
        digests = np.array([element.digest for element in page.elements], np.int64)
        indices = np.minimum(
            start + subtrees[start:stop].searchsorted(digests), stop - 1
        )
        indices = indices[subtrees[indices] == digests]
        matches = subtrees[indices]
        return extract_page_text(
            page, set(matches.tolist()), set(matches[is_site_wide[indices]].tolist())
        )

    @F.arrow_udf("string")
    def extract_text_udf(htmls: pa.Array, sites: pa.Array) -> pa.Array:
        texts = (
            extract_text(Page(html.as_py()), site.as_py())
            for html, site in zip(htmls, sites)
        )
        return pa.array(texts, pa.string())

    return pages.select(
        "page_id", "url", extract_text_udf("html", "site").alias("text")
    )


def _extract_with_join(
    pages: DataFrame, outlines: DataFrame, templates: DataFrame
) -> DataFrame:
    """Extract text, joining each page to only its own recurring subtrees.

    This keeps the collected arrays from growing with the size of the host.
    """
    subtree = F.col("subtree")
    join_key = F.xxhash64("site", subtree).alias("key")
    page_subtrees = outlines.select(
        "site", "markup", F.explode("subtrees").alias("subtree")
    ).select("*", join_key)
    page_templates = materialize(
        salted_left_join(
            page_subtrees.drop("site"),
            templates.select(join_key, "site_wide"),
            "key",
            "markup",
        )
        .filter(F.col("site_wide").isNotNull())
        .groupBy("markup")
        .agg(
            F.collect_set(subtree).alias("recurring"),
            F.collect_set(F.when(F.col("site_wide"), subtree)).alias("site_wide"),
        )
    )

    @F.arrow_udf("string")
    def extract_text_udf(
        htmls: pa.Array, recurring: pa.Array, site_wide: pa.Array
    ) -> pa.Array:
        texts = (
            extract_page_text(
                Page(html.as_py()),
                *(set(digests.as_py() or ()) for digests in template),
            )
            for html, *template in zip(htmls, recurring, site_wide)
        )
        return pa.array(texts, pa.string())

    pages = salted_left_join(pages, page_templates, "markup", "page_id", "url")
    return pages.select(
        "page_id",
        "url",
        extract_text_udf("html", "recurring", "site_wide").alias("text"),
    )


def _compute_outlines(htmls: pa.StringArray) -> pa.Array:
    """Compute each page's text hash and distinct subtree hashes."""

    def compute_outline(page: Page) -> tuple[int, list[int]]:
        content_hash = xxhash.xxh3_64_intdigest(extract_page_text(page).encode()) >> 1
        return content_hash, sorted({element.digest for element in page.elements})

    fields = {"content": pa.int64(), "subtrees": pa.list_(pa.int64())}
    return pa.array(
        [compute_outline(Page(html)) for html in htmls.to_pylist()], pa.struct(fields)
    )


def _select_subtrees(page: Page, predicate: Callable[[Element], bool]) -> set[Element]:
    """Return the elements that match ``predicate``, along with their descendants."""
    selected = set()
    for element in page.elements:
        if element.parent in selected or predicate(element):
            selected.add(element)
    return selected


def _find_template_elements(
    page: Page, recurring: Set[int], dropped: set[Element]
) -> set[Element]:
    """Find recurring elements. A page with nothing else is a duplicate and keeps its paragraphs."""
    count_paragraphs = _build_element_aggregator(
        block.element.tag == "p" for block in page.blocks
    )
    for is_exempt in (lambda _: False, count_paragraphs):
        template = _select_subtrees(
            page, lambda el: el.digest in recurring and not is_exempt(el)
        )
        if (
            {block.element for block in page.blocks if not block.is_link}
            - dropped
            - template
        ):
            return template
    return set()


def _find_boilerplate_elements(page: Page) -> set[Element]:
    """Find boilerplate such as menus, adverts, the page header and reader comments.

    An element containing the headline and most of the text is treated as a page wrapper and kept,
    even if its markup suggests a menu, advert or comment.
    """
    in_article = _select_subtrees(page, lambda el: el.role is Role.ARTICLE)
    in_main = _select_subtrees(page, lambda el: el.role is Role.MAIN)
    count_chars = _build_element_aggregator(len(block.text) for block in page.blocks)
    count_headlines = _build_element_aggregator(
        block.element.tag == "h1" for block in page.blocks
    )

    def is_boilerplate(element: Element) -> bool:
        if element.role is Role.HEADER:
            return element not in in_article and element not in in_main
        is_comment = element.role is Role.ARTICLE and element.parent in in_article
        if (first_block := page.blocks[element.first]).element.tag in HEADING_TAGS:
            is_comment |= bool(_COMMENTS_HEADING.fullmatch(first_block.text))
        if is_comment or element.role is Role.FURNITURE:
            return not (
                count_headlines(element)
                and 2 * count_chars(element) > count_chars(page.root)
            )
        return False

    return _select_subtrees(page, is_boilerplate)


def _find_article_elements(page: Page, dropped: set[Element]) -> list[Element]:
    """Find the outermost article elements, excluding teasers much shorter than the longest one."""
    count_chars = _build_element_aggregator(
        0 if block.element in dropped else len(block.text) for block in page.blocks
    )
    in_article = _select_subtrees(page, lambda el: el.role is Role.ARTICLE) - dropped
    articles = [
        el for el in page.elements if el in in_article and el.parent not in in_article
    ]
    max_length = max(map(count_chars, articles), default=0)
    return [article for article in articles if 4 * count_chars(article) >= max_length]


def _find_main_container(
    page: Page, content_mask: list[bool], prose_lengths: Counter[Element]
) -> Element:
    """Descend from the main element to the smallest container of the page's main content.

    Only blocks in ``content_mask`` count. A child qualifies if it has the headline, paragraphs and
    over a quarter of the text, or over two thirds of the text and no sibling paragraphs.
    """

    def build_aggregator(metric: Callable[[Block], int]) -> Callable[[Element], int]:
        return _build_element_aggregator(
            is_content * metric(block)
            for is_content, block in zip(content_mask, page.blocks)
        )

    count_chars = build_aggregator(lambda block: len(block.text))
    count_headlines = build_aggregator(lambda block: block.element.tag == "h1")
    count_paragraphs = build_aggregator(lambda block: block.element.tag == "p")

    article = next((el for el in page.elements if el.role is Role.MAIN), page.root)
    for child in page.elements:
        if child.parent is article and child.beyond - child.first > 1:
            is_titled = (
                count_headlines(child)
                and count_paragraphs(child)
                and 4 * count_chars(child) > count_chars(article)
            )
            has_most_text = (
                3 * count_chars(child) > 2 * count_chars(article)
                and article not in prose_lengths
            )
            preserves_content = (
                count_headlines(child) == count_headlines(article)
                and count_chars(child) > prose_lengths[article]
            )
            if preserves_content and (is_titled or has_most_text):
                article = child
    return article


def _build_element_aggregator(block_values: Iterable[int]) -> Callable[[Element], int]:
    """Return a function that sums ``block_values`` over an element's blocks using prefix sums."""
    prefix_sums = [0, *accumulate(block_values)]
    return lambda element: prefix_sums[element.beyond] - prefix_sums[element.first]
