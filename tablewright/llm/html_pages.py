"""Parse an HTML page into block elements and the text blocks they contain.

Malformed markup is handled much as browsers handle it: unclosed elements end with their parent, a
paragraph ends at the next block element, and an unmatched end tag closes nothing.
"""

import re
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Prose tags contain body text; container tags only group other elements.
PROSE_TAGS = HEADING_TAGS | {
    *(
        "address",
        "blockquote",
        "caption",
        "dd",
        "dl",
        "dt",
        "figcaption",
        "figure",
        "li",
        "ol",
    ),
    *("p", "pre", "summary", "ul"),
}
CONTAINER_TAGS = {
    *(
        "article",
        "aside",
        "center",
        "details",
        "dialog",
        "div",
        "fieldset",
        "footer",
        "form",
    ),
    *(
        "header",
        "hgroup",
        "main",
        "menu",
        "nav",
        "section",
        "table",
        "tbody",
        "td",
        "tfoot",
    ),
    *("th", "thead", "tr"),
}
_VOID_TAGS = {
    "area",
    "base",
    "col",
    "embed",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
_SKIPPED_TAGS = _VOID_TAGS | {"body", "head", "html"}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags and class, id or role keywords that identify non-content elements.
_NON_CONTENT_TAGS = {
    *(
        "aside",
        "audio",
        "button",
        "canvas",
        "dialog",
        "footer",
        "form",
        "header",
        "label",
        "menu",
    ),
    *("nav", "object", "select", "svg", "template", "video"),
}
_NON_CONTENT_KEYWORDS = {
    *(
        "ad",
        "ads",
        "advert",
        "advertisement",
        "alert",
        "banner",
        "breadcrumb",
        "breadcrumbs",
    ),
    *(
        "comment",
        "comments",
        "complementary",
        "consent",
        "contentinfo",
        "cookie",
        "cookies",
    ),
    *(
        "dialog",
        "footer",
        "header",
        "masthead",
        "menu",
        "modal",
        "nav",
        "navbar",
        "navigation",
    ),
    *(
        "newsletter",
        "notice",
        "pagination",
        "popup",
        "promo",
        "related",
        "replies",
        "share",
    ),
    *("sidebar", "social", "sponsor", "sponsored", "subscribe", "widget"),
}

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:-->|\Z))"
    rf"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}.*?(?:</\1[^>]*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*)({_ATTRIBUTES})(?:>|\Z)"
    r"|[!?/][^>]*(?:>|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile(r"(?:class|id|role|style)\s*=|hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class Element:
    """A block element. ``token`` is a hash of the tags and names on its path from the root."""

    tag: str
    token: int
    parent: "Element | None"
    position: int
    is_furniture: bool = False
    in_article: bool = False
    children: list["Element"] = field(default_factory=list)


class Block(NamedTuple):
    """Text between two block tags. ``token`` is a hash of the text and its parent's path."""

    token: int
    parent: Element
    position: int
    text: str
    link_chars: int


class Page:
    """A parsed page with its ``elements`` (parents first) and ``blocks`` in document order."""

    def __init__(self, html: str):
        self.elements = [Element("body", 0, None, -1)]
        self.blocks = []
        # Stack of open tags: (tag, element that receives its text, whether it is inside a link).
        self._open = [("", self.elements[0], False)]
        self._n_open: dict[str, int] = {}
        self._pieces, self._link_chars = [], 0
        end = 0
        for match in _MARKUP.finditer(html):
            if match.start() > end:
                self._add_text(html[end : match.start()])
            end = match.end()
            _, closing, tag, attributes = match.groups()
            if tag is None or (tag := tag.lower()) in _SKIPPED_TAGS:
                continue
            if tag in ("br", "hr"):
                self._pieces.append(" ")
            elif closing:
                self._close(tag)
            else:
                self._start(tag, attributes)
        self._add_text(html[end:])
        self._end_block()

    def _position(self) -> int:
        return len(self.elements) + len(self.blocks)

    def _add_text(self, raw_text: str) -> None:
        self._pieces.append(unescape(raw_text))
        if self._open[-1][2]:
            self._link_chars += len(self._pieces[-1].strip())

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            parent = self._open[-1][1]
            link_chars = min(len(text), self._link_chars)
            token = _hash_token(parent, text)
            self.blocks.append(Block(token, parent, self._position(), text, link_chars))
        self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in PROSE_TAGS or tag in CONTAINER_TAGS
        if not is_block and tag != "a" and attributes.endswith("/"):
            return
        while is_block and (
            (open_tag := self._open[-1][1].tag) == "p"
            or open_tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close(open_tag)
        _, element, in_link = self._open[-1]
        # In code and on headings, names like "comment" or "related-work" describe the text itself.
        ignore_keywords = (
            tag in HEADING_TAGS or self._n_open.get("pre") or self._n_open.get("code")
        )
        name, is_non_content = _classify_element(
            tag, attributes, element.in_article, bool(ignore_keywords)
        )
        if is_block or is_non_content:
            self._end_block()
            parent = element
            in_article = element.in_article or tag == "article"
            token = _hash_token(parent, f"<{tag} {name}")
            element = Element(
                tag, token, parent, self._position(), is_non_content, in_article
            )
            parent.children.append(element)
            self.elements.append(element)
        self._open.append(
            (tag, element, in_link or tag == "a" and "href" in attributes.lower())
        )
        self._n_open[tag] = self._n_open.get(tag, 0) + 1

    def _close(self, tag: str) -> None:
        can_close_blocks = (
            tag in PROSE_TAGS or tag in CONTAINER_TAGS or tag in _NON_CONTENT_TAGS
        )
        while self._n_open.get(tag):
            open_tag, element, _ = self._open[-1]
            if element is not self._open[-2][1]:
                if open_tag != tag and not can_close_blocks:
                    return
                self._end_block()
            self._open.pop()
            self._n_open[open_tag] -= 1
            if open_tag == tag:
                return
        if can_close_blocks:
            self._pieces.append(" ")


def _hash_token(parent: Element, text: str) -> int:
    return xxh3_64_intdigest(text.encode(), parent.token) >> 1


def _classify_element(
    tag: str, attributes: str, in_article: bool, ignore_keywords: bool
) -> tuple[str, bool]:
    """Return the element's name without numeric IDs and whether it is marked as non-content."""
    markers, name = {tag} & _NON_CONTENT_TAGS, ""
    if attributes and _RELEVANT_ATTRIBUTE.search(attributes):
        values = {
            key.lower(): "".join(value)
            for key, *value in _ATTRIBUTE.findall(attributes)
        }
        names = " ".join(values.get(key, "") for key in ("class", "id", "role"))
        name = re.sub(r"[-_]\d+", "", next(iter(names.split()), ""))
        if not ignore_keywords:
            markers |= (
                set(map(str.lower, _NAME_WORD.findall(names))) & _NON_CONTENT_KEYWORDS
            )
        if "hidden" in values or _INVISIBLE.search(values.get("style", "")):
            markers.add("hidden")
    # A header inside an article counts as content because it contains the title.
    return name, bool(markers - {"header"} if in_article else markers)
