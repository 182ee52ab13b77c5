"""Parse an HTML page into text blocks and the hashed block-level elements that contain them."""

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import Enum, auto
from html import unescape
from itertools import batched
from typing import NamedTuple

import xxhash

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|textarea|title)(?=[\s/>]).*?(?:</\1(?:[\s/][^>]*+)?(?:>|\Z)|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")

# HTML tags, grouped by how they affect text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS.union(
    "blockquote caption dd dl dt figcaption figure li ol p pre table tbody td tfoot th thead tr "
    "ul".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BLOCK_TAGS = PROSE_TAGS.union(
    _BOILERPLATE_TAGS,
    "address article center details div fieldset header hgroup main section summary".split(),
)
_TEXTLESS_TAGS = frozenset(
    "audio button canvas iframe label noscript object select svg template video".split()
)
_IGNORED_TAGS = frozenset(
    "area b base body col em embed font head html i img input link meta source strong track u "
    "wbr".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that mark an element as boilerplate or as article content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog footer masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo related replies reply "
    "search share sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Names containing these words describe layout or topic rather than role, e.g. "has-sidebar".
_QUALIFIERS = frozenset("category has no tag with without".split())


class Role(Enum):
    """The semantic role of an element, inferred from its own tag and attributes."""

    PLAIN = auto()
    ARTICLE = auto()
    MAIN = auto()
    HEADER = auto()
    FURNITURE = auto()
    HIDDEN = auto()


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element that spans the page's ``blocks[first:beyond]``.

    ``digest`` is a hash of the tags and text in the whole subtree. Attributes are excluded because
    they vary between pages that share a template.
    """

    tag: str
    role: Role
    parent: "Element | None"
    first: int
    beyond: int = 0
    digest: int = 0
    contents: list[str] = field(default_factory=list)


class Block(NamedTuple):
    """A text block, its innermost enclosing element, and whether it is mostly link text."""

    text: str
    element: Element
    is_link: bool


class Page:
    """A parsed page: its text ``blocks`` and its non-empty ``elements``, parents before children.

    Malformed HTML is tolerated: unclosed elements are closed with their parent, and unmatched end
    tags are ignored.
    """

    def __init__(self, html: str) -> None:
        self.root = self._inside = Element("", Role.PLAIN, None, 0)
        self.blocks: list[Block] = []
        self.elements: list[Element] = []
        self._open = [("", False)]
        self._open_counts = Counter()
        self._runs, self._linked = [], 0

        first, *rest = _MARKUP.split(
            _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html)
        )
        self._add(first)
        for _, closing_slash, tag, attributes, text in batched(rest, 5):
            if tag and (tag := tag.lower()) not in _IGNORED_TAGS:
                if tag in ("br", "hr"):
                    self._end_block()
                elif closing_slash:
                    self._close(tag)
                else:
                    self._begin(tag, attributes)
            if text:
                self._add(text)
        while len(self._open) > 1:
            self._pop()
        self._end_block()
        self.root.beyond = len(self.blocks)
        self.elements = [
            element for element in self.elements if element.beyond > element.first
        ]

    def _add(self, text: str) -> None:
        if not self._open[-1][1]:
            self._runs.append(unescape(text))
            self._linked += len(text.strip()) if self._open_counts["a"] else 0

    def _begin(self, tag: str, attributes: str) -> None:
        role = _infer_role(tag, attributes)
        if tag in _BLOCK_TAGS:
            while self._inside.tag == "p" or self._inside.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._pop()
            self._end_block()
            self._inside = Element(tag, role, self._inside, len(self.blocks))
            self.elements.append(self._inside)
            skip_text = role is Role.HIDDEN
        elif attributes.endswith("/") and tag != "a":
            return
        else:
            skip_text = tag in _TEXTLESS_TAGS or role in (Role.HIDDEN, Role.FURNITURE)
            skip_text &= not (self._open_counts["pre"] or self._open_counts["code"])
        self._open.append((tag, skip_text or self._open[-1][1]))
        self._open_counts[tag] += 1

    def _close(self, tag: str) -> None:
        if tag == "p":
            self._end_block()
        if self._open_counts[tag]:
            while self._pop() != tag:
                pass

    def _pop(self) -> str:
        tag, _ = self._open.pop()
        self._open_counts[tag] -= 1
        if tag in _BLOCK_TAGS:
            self._end_block()
            element, self._inside = self._inside, self._inside.parent
            element.beyond = len(self.blocks)
            if element.contents:
                subtree = "\n".join([tag, *element.contents]).encode()
                element.digest = xxhash.xxh3_64_intdigest(subtree) >> 1
                self._inside.contents.append(f"\t{element.digest}")
        return tag

    def _end_block(self) -> None:
        if self._runs:
            if text := " ".join("".join(self._runs).split()):
                self.blocks.append(
                    Block(text, self._inside, 2 * self._linked > len(text))
                )
                self._inside.contents.append(text)
            self._runs, self._linked = [], 0


def _infer_role(tag: str, attributes: str) -> Role:
    words: set[str] = set()
    declared_role = tag
    if attributes:
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        if "hidden" in attrs or _INVISIBLE.search(attrs.get("style", "")):
            return Role.HIDDEN
        declared_role = attrs.get("role", tag).lower()
        # Ignore a heading's id, which is usually a slug of its text.
        keys = ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
        for name in " ".join([attrs.get(key, "") for key in keys]).split():
            parts = {part.lower() for part in _NAME_PART.findall(name)}
            words |= parts if parts.isdisjoint(_QUALIFIERS) else set()
    if declared_role == "main":
        return Role.MAIN
    if tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS:
        return Role.FURNITURE
    if (tag == "header" or "header" in words) and words.isdisjoint(_ARTICLE_WORDS):
        return Role.HEADER
    return Role.ARTICLE if declared_role == "article" else Role.PLAIN
