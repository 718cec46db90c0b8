"""Tokenize an HTML page into block-level tags and the text between them.

A token is a hash that includes its DOM path, so the same tag or text under a different path yields
a different token. Malformed markup is parsed leniently, in a single pass and without recursion.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from xxhash import xxh64_intdigest

# Standard HTML tag names, grouped by how the parser handles them.
SKIPPED_TAGS = "iframe noembed noframes noscript script style template textarea title"
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("article body center div html main section td".split())
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg video".split()
)
BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | BOILERPLATE_TAGS
    | frozenset(
        "address blockquote caption dd details dl dt fieldset figcaption figure hgroup legend li ol p pre summary "
        "table tbody tfoot th thead tr ul".split()
    )
)
# Maps a start tag to the open elements it implicitly closes, in addition to `<p>`.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}
# Keywords in a class, id or role that commonly indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer header masthead menu nav navbar navigation newsletter notice popup "
    "promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_RE = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)"
    rf"|({SKIPPED_TAGS.replace(' ', '|')})(?=[\s/>]){_ATTRIBUTES_PATTERN}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?"
    rf"|[!?][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
# Python raises an error when parsing integers with thousands of digits.
_OVERLONG_CHAR_REF_RE = re.compile(r"&#[0-9]{1000,};?")
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Matches modifiers as in `has-sidebar` or `page-with-ads`, which describe the layout around the content.
_LAYOUT_MODIFIER_RE = re.compile(r"(?<![a-z])(?:has|no|with|without)[-_]\S+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def hash_token(text: str, parent_token: int) -> int:
    """Hash `text`, seeded with `parent_token`, into a token that fits a signed 64-bit integer."""
    return xxh64_intdigest(text.encode(), parent_token) >> 1


@dataclass(eq=False)
class Element:
    """A block element, with its start tag's `token` and the token positions of its `start` and `end` tags.

    `box` is the nearest layout container, which may be the element itself. `article` is the enclosing
    `<article>`, or else the enclosing `<main>`. `furniture` flags the element as boilerplate.
    """

    name: str
    token: int
    parent: Element | None
    start: int
    furniture: bool = False
    end: int = 0
    box: Element | None = None
    article: Element | None = None


class TextBlock(NamedTuple):
    """A run of `text` at token position `place`; `weight` is its length excluding link text."""

    place: int
    element: Element
    text: str
    weight: int


class Page:
    """A parsed page: its `tokens`, `elements` and text `blocks`. Blocks exclude boilerplate such as menus and ads."""

    def __init__(self, html: str):
        self.tokens: list[int] = []
        self.tags: set[int] = set()
        self.elements: list[Element] = []
        self.blocks: list[TextBlock] = []
        self._current = root = Element("", 0, None, -1)
        root.box = root
        self._open: list[tuple[str, Element | None]] = []
        self._open_names = Counter()
        self._text, self._linked = [], 0

        parts = _MARKUP_RE.split(_OVERLONG_CHAR_REF_RE.sub("\ufffd", html))
        self._add_text(parts[0])
        for closing_slash, name, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if closing_slash:
                self._end_tag(name.lower())
            elif name:
                self._start_tag(name.lower(), attributes)
            if text:
                self._add_text(text)
        while self._open:
            self._close()
        self._end_block()
        root.end = len(self.tokens)

        for element in self.elements:
            element.furniture |= element.parent.furniture
        self.blocks = [block for block in self.blocks if not block.element.furniture]

    def _add_text(self, text: str) -> None:
        self._text.append(unescape(text))
        if self._open_names["a"]:
            self._linked += len(text) + 1

    def _end_block(self) -> None:
        if not self._text:
            return
        if text := " ".join("".join(self._text).split()):
            self.blocks.append(
                TextBlock(
                    len(self.tokens),
                    self._current,
                    text,
                    max(0, len(text) - self._linked),
                )
            )
            self.tokens.append(hash_token(text, self._current.token))
        self._text, self._linked = [], 0

    def _start_tag(self, name: str, attributes: str) -> None:
        if name in VOID or name == "svg" and attributes.endswith("/"):
            if name in ("br", "hr"):
                self._text.append(" ")
            return
        label, is_boilerplate = (
            _classify_element(name, attributes) if attributes else ("", False)
        )
        element = None
        if name in BLOCK_TAGS:
            while (
                self._current.name == "p"
                or self._current.name in IMPLICITLY_CLOSED_BY.get(name, ())
            ):
                self._close()
        if name in BLOCK_TAGS or is_boilerplate:
            element = self._enter(
                name, label, is_boilerplate or name in BOILERPLATE_TAGS
            )
        self._open.append((name, element))
        self._open_names[name] += 1

    def _enter(self, name: str, label: str, is_boilerplate: bool) -> Element:
        self._end_block()
        parent = self._current
        # Treat a nested `<article>` as a comment on the outer one.
        is_boilerplate |= name == "article" and self._open_names["article"] > 0
        element = Element(
            name,
            hash_token(f"<{name} {label}", parent.token),
            parent,
            len(self.tokens),
            is_boilerplate,
        )
        element.box = element if name in CONTAINER_TAGS else parent.box
        element.article = element if name in ("article", "main") else parent.article
        if name == "main" or name == "h1" and self._open_names["article"] == 1:
            _unmark_content_ancestors(element.article)
        self.elements.append(element)
        self._add_tag(element.token)
        self._current = element
        return element

    def _end_tag(self, name: str) -> None:
        if self._open_names[name]:
            while self._close() != name:
                pass
        elif name in BLOCK_TAGS or name == "br":
            self._text.append(" ")

    def _close(self) -> str:
        name, element = self._open.pop()
        self._open_names[name] -= 1
        if element:
            self._end_block()
            element.end, self._current = len(self.tokens), element.parent
            self._add_tag(hash_token("</", element.token))
        return name

    def _add_tag(self, token: int) -> None:
        self.tokens.append(token)
        self.tags.add(token)


def _classify_element(name: str, attributes: str) -> tuple[str, bool]:
    """Return the words in an element's class, id and role, and whether it is hidden or has a boilerplate keyword."""
    attrs = {key.lower(): value for key, value in _ATTRIBUTE_RE.findall(attributes)}
    # Ignore heading and link ids, which repeat their text, and page-level classes, which list what the page contains.
    keys = (
        ()
        if name in ("html", "body")
        else ("class", "role") + ("id",) * (name not in HEADING_TAGS and name != "a")
    )
    identifiers = _LAYOUT_MODIFIER_RE.sub(
        "", " ".join(attrs[key] for key in keys if key in attrs)
    )
    words = [word.lower() for word in _NAME_WORD_RE.findall(identifiers)]
    is_hidden = (
        "hidden" in attrs
        or "style" in attrs
        and _HIDDEN_STYLE_RE.search(attrs["style"]) is not None
    )
    return " ".join(words), is_hidden or not BOILERPLATE_KEYWORDS.isdisjoint(words)


def _unmark_content_ancestors(element: Element | None) -> None:
    """Clear the boilerplate flag on a content element and its ancestors, such as a `sidebar-layout` wrapper.

    Boilerplate tags other than `<form>` stay flagged.
    """
    while element:
        element.furniture &= element.name in BOILERPLATE_TAGS and element.name != "form"
        element = element.parent
