"""Parse HTML into a tree of block elements, with the text between them as leaf nodes."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import reduce
from html.parser import HTMLParser
from operator import or_

TEXT = "#text"

# Cues hint at an element's purpose, based on its tag or on words commonly used in an id, class or role.
_CUE_TAGS = {
    "article": "article",
    "content": "main",
    "masthead": "header",
    "menu": "nav menu",
    "footer": "footer",
    "sidebar": "aside",
    "notice": "form fieldset label dialog",
}
_CUE_WORDS = {
    "article": "article articlebody story",
    "content": "blog body content entry main post prose text",
    "masthead": "brand hdr head header logo masthead top topbar",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination skip toc toolbar",
    "footer": "bottom colophon contentinfo copyright foot footer ftr legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser trending widget",
    "advert": "ad ads adsbygoogle advert advertisement advertising banner promo promotion sponsor sponsored",
    "notice": "alert consent cookie cookies dialog gdpr login modal newsletter notice popup search signup subscribe",
    "comments": "comment commentlist comments discussion disqus feedback replies reply respond responses",
    "credits": "author byline meta share sharing social tags",
    "hidden": "hidden",
}
CUES = {name: 1 << bit for bit, name in enumerate(_CUE_WORDS)}
# Cues that indicate boilerplate. Headers are excluded because articles have headers of their own.
BOILERPLATE_MASK = sum(
    bit for name, bit in CUES.items() if name not in ("article", "content", "masthead")
)

_CUE_BY_TAG = {
    tag: CUES[name] for name, tags in _CUE_TAGS.items() for tag in tags.split()
}
_CUE_BY_WORD = {
    word: CUES[name] for name, words in _CUE_WORDS.items() for word in words.split()
}
_NAMING_ATTRIBUTES = {"id", "class", "role", "itemprop"}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+(?![a-z]|[0-9]+[a-z])|[A-Z]+(?![a-z])|[a-z0-9]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python refuses to parse integers with thousands of digits. They are not valid code points anyway.
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{64,};?")

# Element categories, based on the HTML standard.
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_CLOSED_BY_ANY_BLOCK = {"p", "head"}
_IMPLIED_END_TAGS = {
    "p": {"h1", "h2", "h3", "h4", "h5", "h6"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}


@dataclass
class Node:
    """An element or text node. Nodes are indexed in pre-order, so a subtree is `size` consecutive nodes."""

    tag: str
    parent: int
    cues: int = 0
    text: str = ""
    link_chars: int = 0
    controls: int = 0
    size: int = 1


def parse(html: str) -> list[Node]:
    """Parse any string into nodes, tolerating malformed HTML. The first node is the root, which is its own parent."""
    builder = _TreeBuilder()
    builder.feed(_OVERSIZED_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html))
    builder.close()
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node("#root", 0)]
        # Stack of open elements as (tag, node index). The index is None for skipped elements.
        self._open: list[tuple[str, int | None]] = [("#root", 0)]
        self._open_tags = Counter()
        self._block = 0
        self._run: list[str] = []
        self._link_chars = 0
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_included = self._open[-1][1] is not None
        if tag in ("input", "button", "select", "textarea"):
            self.nodes[self._block].controls += 1
        if tag in _INLINE_TAGS or tag in _VOID_TAGS:
            if is_included and tag == "a":
                self._in_link = any(name == "href" for name, _ in attrs)
            elif is_included and tag == "br":
                self._run.append(" ")
            elif is_included and tag == "hr":
                self._end_run()
        elif tag in _SKIPPED_TAGS or not is_included:
            self._push(tag, None)
        else:
            self._end_run()
            while self._open[-1][0] in _CLOSED_BY_ANY_BLOCK or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
            self.nodes.append(Node(tag, self._block, _extract_cues(tag, attrs)))
            self._block = len(self.nodes) - 1
            self._push(tag, self._block)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self._open[-1][1] is not None:
            self._run.append(data)
            self._link_chars += self._in_link and len(data.strip())

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip `<![...>` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        super().close()
        while self._open:
            self._pop()

    def _push(self, tag: str, node_index: int | None) -> None:
        self._open.append((tag, node_index))
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        tag, node_index = self._open.pop()
        self._open_tags[tag] -= 1
        if node_index is not None:
            self._end_run()
            self.nodes[node_index].size = len(self.nodes) - node_index
            self._block, self._in_link = self.nodes[node_index].parent, False
        return tag

    def _end_run(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            self.nodes.append(
                Node(
                    TEXT,
                    self._block,
                    text=text,
                    link_chars=min(self._link_chars, len(text)),
                )
            )
        self._run, self._link_chars = [], 0


def _extract_cues(tag: str, attributes: list[tuple[str, str | None]]) -> int:
    cues = _CUE_BY_TAG.get(tag, 0)
    for name, value in () if tag in ("html", "body") else attributes:
        if name in _NAMING_ATTRIBUTES:
            cues = reduce(
                or_,
                (
                    _CUE_BY_WORD.get(word.lower(), 0)
                    for word in _NAME_WORD.findall(value or "")
                ),
                cues,
            )
        elif name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value or ""):
            cues |= CUES["hidden"]
    return cues
