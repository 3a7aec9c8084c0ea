"""Parse an HTML page into a tree of block elements with text nodes as leaves."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

LABEL_ATTRIBUTE = "data-label"

# Block-level tags, grouped by role.
KINDS = {
    "text": "",
    "page": "html body",
    "box": "div section center details summary hgroup",
    "paragraph": "p",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl li dt dd",
    "table": "table caption thead tbody tfoot tr td th",
    "exhibit": "blockquote pre figure figcaption",
    "article": "article",
    "main": "main",
    "header": "header",
    "margin": "nav menu aside footer address dialog",
    "form": "form fieldset legend",
}
# Tokens in id, class and role attributes that suggest main content or boilerplate.
CONTENT_HINTS = frozenset(
    "article body content entry main post prose story text".split()
)
CLUTTER_HINTS = frozenset("""
    ad adbox ads adsbygoogle advert alert banner breadcrumb comment comments complementary consent
    contentinfo cookie copyright dialog disclaimer discussion foot footer gdpr legal login masthead
    menu modal nav navbar navigation newsletter notice notices pager pagination popup promo rail
    recommended related replies reply respond responses search share sharing side sidebar signup
    skip social sponsor subscribe tags toolbar topbar trending widget
    """.split())
# Boilerplate hints that are unambiguous enough to match as substrings.
CLUTTER_STEMS = (
    "adbox advert breadcrumb comments cookie footer newsletter sidebar sponsor".split()
)
# Headings that introduce comment sections or related links.
CLUTTER_HEADING = re.compile(
    r"(?i)[\d\W]*(?:(?:reader |user )?comments?|replies|responses|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)|comentarios|commentaires|kommentare)[\d\W]*"
)

_KIND_OF = {
    tag: kind for kind, tags in enumerate(KINDS.values()) for tag in tags.split()
}
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PROSE_TAGS = frozenset("p pre h1 h2 h3 h4 h5 h6".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}


class Node(NamedTuple):
    """An element or text node. Nodes are indexed in document order, with the root at 0.

    `look` is a hash of the tag, class and hint tokens. `is_labelled` is used only for training.
    """

    parent: int
    depth: int
    kind: int
    is_labelled: bool = False
    content_hint: bool = False
    clutter_hint: bool = False
    look: int = 0
    chars: int = 0
    link_chars: int = 0


class _OpenElement(NamedTuple):
    tag: str
    node: int
    is_unseen: bool


class PageTree(HTMLParser):
    """HTML parser that collects a page's `nodes` and leaf `texts`, repairing malformed markup."""

    def __init__(self, html: str | None):
        super().__init__()
        self.nodes = [Node(-1, 0, _KIND_OF["html"])]
        self.texts = []
        self._path = [_OpenElement("", 0, False)]
        self._open_tags = Counter()
        self._pieces = []
        self._link_chars = 0
        self._link_depth = 0
        self.feed(_repair_html(html or ""))
        self.close()
        self._end_text()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        if tag in _KIND_OF:
            while self._path[-1].tag == "p" or self._path[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._leave()
        parent, attributes = self._path[-1], dict(attrs)
        hints = _extract_hints(attributes)
        if (
            tag in _NON_TEXT_TAGS
            or (parent.is_unseen and tag in _KIND_OF)
            or _is_hidden(tag, attributes)
        ):
            self._enter(_OpenElement(tag, parent.node, True))
        elif tag in _KIND_OF or (
            hints & CLUTTER_HINTS and parent.tag not in _PROSE_TAGS
        ):
            self._end_text()
            self._add_element(tag, attributes, hints)
        elif self._open_tags[tag] and tag != "a":
            # Track this element so its end tag does not close an ancestor with the same tag name.
            self._enter(parent._replace(tag=tag))
        if tag == "a" and "href" in attributes:
            self._link_depth = len(self._path)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if self._open_tags[tag]:
            while self._leave() != tag:
                pass
        elif tag in ("p", "br"):
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if not self._path[-1].is_unseen:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._link_depth else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...]>` as an HTML comment. Some parser versions raise on unknown sections."""
        return self.parse_bogus_comment(i, report)

    def parse_comment(self, i: int, report: int = 1) -> int:
        """Parse a comment, consuming the rest of the page if it is unterminated."""
        end = super().parse_comment(i, report)
        return len(self.rawdata) if end < 0 else end

    def _add_element(
        self, tag: str, attributes: dict[str, str | None], hints: set[str]
    ) -> None:
        parent = self._path[-1]
        label = attributes.get(LABEL_ATTRIBUTE)
        signature = zlib.crc32(
            repr((tag, attributes.get("class"), sorted(hints))).encode()
        )
        parent_node = self.nodes[parent.node]
        is_labelled = parent_node.is_labelled if label is None else label == "content"
        kind = _KIND_OF.get(tag, _KIND_OF["div"])
        hint_flags = bool(hints & CONTENT_HINTS), bool(hints & CLUTTER_HINTS)
        self._enter(_OpenElement(tag, len(self.nodes), parent.is_unseen))
        self.nodes.append(
            Node(
                parent.node,
                parent_node.depth + 1,
                kind,
                is_labelled,
                *hint_flags,
                signature,
            )
        )

    def _enter(self, element: _OpenElement) -> None:
        self._path.append(element)
        self._open_tags[element.tag] += 1

    def _leave(self) -> str:
        if self._path[-1].node != self._path[-2].node:
            self._end_text()
        if self._link_depth == len(self._path):
            self._link_depth = 0
        tag = self._path.pop().tag
        self._open_tags[tag] -= 1
        return tag

    def _end_text(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            parent_idx = self._path[-1].node
            parent_node = self.nodes[parent_idx]
            char_counts = {
                "chars": len(text),
                "link_chars": min(len(text), self._link_chars),
            }
            self.nodes.append(
                Node(
                    parent_idx,
                    parent_node.depth + 1,
                    0,
                    parent_node.is_labelled,
                    **char_counts,
                )
            )
            is_section_heading = (
                parent_node.kind == _KIND_OF["h2"]
                and parent_node.parent == parent_idx - 1
            )
            if is_section_heading and CLUTTER_HEADING.fullmatch(text):
                self.nodes[parent_idx - 1] = self.nodes[parent_idx - 1]._replace(
                    clutter_hint=True
                )
            self.texts.append(text)
        self._pieces, self._link_chars = [], 0


def _repair_html(html: str) -> str:
    """Strip a truncated final tag and replace numeric character references too long to parse.

    The truncated tag would otherwise be treated as text.
    """
    truncated_tag = re.compile("<[A-Za-z/!]").search(html, html.rfind(">") + 1)
    return re.sub(
        "&#[0-9]{100,}", "&#0", html[: truncated_tag.start()] if truncated_tag else html
    )


def _extract_hints(attributes: dict[str, str | None]) -> set[str]:
    attribute_text = " ".join(
        filter(None, map(attributes.get, ("id", "class", "role")))
    )
    if not attribute_text:
        return set()
    tokens = {
        token.lower() for token in re.findall("[A-Z]?[a-z]+|[A-Z]+", attribute_text)
    }
    return tokens.union(
        stem for stem in CLUTTER_STEMS if stem in attribute_text.lower()
    )


def _is_hidden(tag: str, attributes: dict[str, str | None]) -> bool:
    """Return whether an element is hidden.

    <html> and <body> are exempt, since pages hide them only until their scripts run.
    """
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return ("hidden" in attributes or "display:none" in style) and tag not in (
        "html",
        "body",
    )
