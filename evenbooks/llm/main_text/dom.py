"""Parse the block structure of HTML pages into flat arrays of nodes in document order.

Malformed markup is handled much as browsers handle it and never raises. Inline elements get a node
only if their tag name or attributes suggest a role.
"""

import html
import re
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Attribute that labels an element in a training page as main text ("1") or not ("0").
LABEL_ATTRIBUTE = "data-main"

# Maps each role to its tag names and to the class, id and role attribute tokens that suggest it.
ROLES = {
    "content": ("article main", "article content entry main post prose story"),
    "menu": (
        "nav menu",
        "breadcrumb menu menubar nav navbar navigation pager pagination skip toolbar topnav",
    ),
    "frame": (
        "header footer",
        "colophon contentinfo copyright foot footer header legal logo masthead topbar",
    ),
    "sidebar": (
        "aside",
        "aside complementary popular rail recommended related side sidebar tags trending widget",
    ),
    "notice": (
        "dialog",
        "alert banner consent cookie dialog disclaimer gdpr modal notice overlay paywall popup",
    ),
    "advert": (
        "",
        "ad adsbygoogle advert advertisement advertising promo promotion sponsor sponsored",
    ),
    "form": (
        "form button select label fieldset search",
        "form login newsletter search share signup social subscribe",
    ),
    "comments": (
        "",
        "comment discussion disqus feedback replies reply respond response",
    ),
    "hidden": ("", "hidden"),
}
# Tag names by node kind. Unlisted tags are inline.
KINDS = {
    "text": "",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p blockquote pre figcaption address summary",
    "item": "li dt dd td th caption",
    "list": "ul ol dl menu table thead tbody tfoot tr figure",
    "box": "div section article main aside nav header footer form fieldset dialog details center hgroup search",
    "inline": "",
}

_KIND_BY_TAG = {
    tag: index for index, tags in enumerate(KINDS.values()) for tag in tags.split()
}
_TEXT, _BOX, _INLINE = (list(KINDS).index(kind) for kind in ("text", "box", "inline"))
_ROLE_BY_TAG = {
    tag: 1 << bit
    for bit, (tags, _) in enumerate(ROLES.values())
    for tag in tags.split()
}
_ROLE_BY_TOKEN = {
    token: 1 << bit
    for bit, (_, tokens) in enumerate(ROLES.values())
    for token in tokens.split()
}
_NON_NESTING_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_UNRENDERED_TAGS = "script|style|title|textarea|noscript|template|iframe|svg"
_MARKUP = re.compile(
    rf"<(?:({_UNRENDERED_TAGS})(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1(?=[\s/>])[^>]*+>|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)|!--.*?(?:-->|\Z)|[!?/][^>]*+(?:>|\Z))",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_TOKEN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Forest(NamedTuple):
    """DOM nodes of multiple pages. Node i's descendants are `range(i + 1, end[i])`; a root is its own parent.

    `roles` and `tag_roles` are bitmasks over `ROLES`, holding all hints and tag name hints respectively.
    `label` is -1 for unlabelled nodes. Text nodes in the same `block` are concatenated without a separator.
    """

    parent: np.ndarray
    kind: np.ndarray
    roles: np.ndarray
    tag_roles: np.ndarray
    label: np.ndarray
    block: np.ndarray
    end: np.ndarray
    link_chars: np.ndarray
    texts: list[str]


def parse(pages: Iterable[str]) -> Forest:
    builder = _ForestBuilder()
    for page in pages:
        builder.add_page(page)
    columns = np.array(builder.nodes, np.int64).reshape(-1, 6).T
    return Forest(
        *columns,
        np.array(builder.ends),
        np.array(builder.link_chars),
        list(map("".join, builder.pieces)),
    )


class _ForestBuilder:
    def __init__(self):
        self.nodes: list[tuple[int, ...]] = []
        self.ends: list[int] = []
        self.link_chars: list[int] = []
        self.pieces: list[list[str]] = []
        self._block = 0

    def add_page(self, page: str) -> None:
        # Stack of open elements: (tag name, node that holds its content, whether the element created that node).
        self._open = [("", self._add(len(self.nodes), _BOX), True)]
        self._open_names = Counter({"": 1})
        self._open_blocks = [""]
        parts = _MARKUP.split(page.removeprefix("\ufeff"))
        self._text(parts[0])
        for tag, attributes, text in zip(parts[2::4], parts[3::4], parts[4::4]):
            if tag and tag[0] == "/":
                self._end(tag[1:].lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._text(text)
        self._end("")

    def _add(
        self,
        parent: int,
        kind: int,
        roles: int = 0,
        tag_roles: int = 0,
        label: int = -1,
    ) -> int:
        self.nodes.append((parent, kind, roles, tag_roles, label, self._block))
        self.ends.append(len(self.nodes))
        self.link_chars.append(0)
        self.pieces.append([])
        return len(self.nodes) - 1

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _NON_NESTING_TAGS:
            self._block += tag in ("br", "hr")
            return
        kind = _KIND_BY_TAG.get(tag, _INLINE)
        if kind != _INLINE:
            while self._open_blocks[-1] == "p" or self._open_blocks[
                -1
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(self._open_blocks[-1])
            self._open_blocks.append(tag)
            self._block += 1
        elif tag == "a" and self._open[-1][0] == "a":
            self._end("a")
        roles, label = _parse_attribute_hints(attributes) if attributes else (0, -1)
        tag_roles = _ROLE_BY_TAG.get(tag, 0)
        node = self._open[-1][1]
        if has_own_node := kind != _INLINE or bool(roles | tag_roles) or label >= 0:
            node = self._add(node, kind, roles | tag_roles, tag_roles, label)
        self._open.append((tag, node, has_own_node))
        self._open_names[tag] += 1

    def _end(self, tag: str) -> None:
        self._block += tag in ("p", "br")
        closed_tag = None
        while self._open_names[tag] and closed_tag != tag:
            closed_tag, node, has_own_node = self._open.pop()
            self._open_names[closed_tag] -= 1
            if has_own_node:
                self.ends[node] = len(self.nodes)
            if closed_tag in _KIND_BY_TAG:
                self._open_blocks.pop()
                self._block += 1

    def _text(self, text: str) -> None:
        parent = self._open[-1][1]
        last_node = self.nodes[-1]
        continues_block = last_node[-1] == self._block and last_node[1] in (
            _TEXT,
            _INLINE,
        )
        if not (continues_block and last_node[:2] == (parent, _TEXT)):
            if not continues_block and not text.strip():
                return
            self._add(parent, _TEXT)
        self.pieces[-1].append(html.unescape(text))
        if self._open_names["a"]:
            self.link_chars[-1] += len(text.strip())


def _parse_attribute_hints(attributes: str) -> tuple[int, int]:
    """Parse a tag's attributes into a role bitmask and a training label."""
    roles, label = 0, -1
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop", "aria-label"):
            for token in map(str.lower, _TOKEN.findall(value)):
                roles |= _ROLE_BY_TOKEN.get(token) or _ROLE_BY_TOKEN.get(
                    token.removesuffix("s"), 0
                )
        elif name == "hidden" or name == "style" and _INVISIBLE.search(value):
            roles |= _ROLE_BY_TOKEN["hidden"]
        elif name == LABEL_ATTRIBUTE:
            label = int("1" in value)
    return roles, label
