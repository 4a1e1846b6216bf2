"""Parse a web page into a tree of block elements and text blocks, each with its features.

Inline markup is flattened into the text of its block, and non-rendered content is dropped. An
element with a single child is merged into that child, so wrappers add features but no depth.
"""

import re
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

# HTML elements that start a text block, and those whose content is not rendered.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr label legend li main menu nav
    ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_HIDDEN_TAGS_PATTERN = "script|style|title|textarea|select|noscript|template|iframe|svg"

# Elements with an optional end tag, mapped to the open elements their start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    |<(?P<unshown>{_HIDDEN_TAGS_PATTERN})(?=[\s>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</(?P=unshown)\s*>|\Z)
    |<(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?
    |<[!?][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_STEM_PATTERN = re.compile("([A-Za-z][a-z]{1,4})[a-z]*")

# Python rejects integers with thousands of digits, and eight digits already exceed any code point.
_LONG_CHAR_REF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Node:
    """An element or a block of ``text``. Character counts include all descendants."""

    tag: str
    features: list[str]
    text: str = ""
    children: list["Node"] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    has_title: bool = False


def parse_page(html: str) -> tuple[list[Node], list[int]]:
    """Return the nodes that contain text, in document order, and their parent indices (-1 if none).

    Accepts any string. Unmatched end tags are ignored, and unclosed elements are closed at the end
    of the input. A numeric character reference outside the Unicode range becomes U+FFFD, regardless
    of its length.
    """
    root = _TreeBuilder().build(html)
    nodes = []
    parents = []
    stack = [(child, -1) for child in reversed(root.children)]
    seen_title = False
    while stack:
        node, parent = stack.pop()
        stack.extend((child, len(nodes)) for child in reversed(node.children))
        kind = "text" if node.text else "box"
        node.features += (
            kind,
            f"{kind} size {min(node.chars.bit_length(), 11)}",
            f"{kind} share {5 * node.chars // root.chars}",
            f"links {min(4 * node.link_chars // node.chars, 3)}",
            f"title {'within' if node.has_title else 'before' if seen_title else root.has_title}",
        )
        seen_title |= node.has_title and not node.children
        nodes.append(node)
        parents.append(parent)
    return nodes, parents


class _TreeBuilder:
    def __init__(self) -> None:
        self._open = [Node("", [])]
        self._open_counts = dict.fromkeys(_BLOCK_TAGS, 0)
        self._texts: list[str] = []
        self._link_chars = 0
        self._in_link = False

    def build(self, html: str) -> Node:
        offset = 0
        for markup in _MARKUP_PATTERN.finditer(html):
            self._add_text(html[offset : markup.start()])
            offset = markup.end()
            tag = (markup["tag"] or "").lower()
            if tag in _BLOCK_TAGS:
                self._end_block()
                if markup["closing"]:
                    self._close_through(tag)
                else:
                    self._start(tag, markup["attributes"])
            elif tag == "a":
                self._in_link = "href" in markup["attributes"].lower()
            elif tag == "br":
                self._add_text(" ")
        self._add_text(html[offset:])
        self._end_block()
        while len(self._open) > 1:
            self._close()
        return self._open[0]

    def _add_text(self, raw_text: str) -> None:
        if raw_text:
            self._texts.append(unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw_text)))
            self._link_chars += self._in_link * len(raw_text.strip())

    def _end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            self._attach(
                Node("", [], text, chars=len(text), link_chars=self._link_chars)
            )
            self._in_link = False
        self._texts, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        while (
            open_tag := self._open[-1].tag
        ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close()
        if tag != "hr":
            self._open.append(
                Node(tag, list(_extract_markup_features(tag, attributes)))
            )
            self._open_counts[tag] += 1

    def _close_through(self, tag: str) -> None:
        while self._open_counts[tag] and self._close() != tag:
            pass

    def _close(self) -> str:
        element = node = self._open.pop()
        self._open_counts[element.tag] -= 1
        if len(element.children) == 1:
            node = element.children[0]
            node.features += [
                name for name in element.features if name not in node.features
            ]
        node.has_title |= element.tag == "h1"
        if node.chars:
            self._attach(node)
        return element.tag

    def _attach(self, node: Node) -> None:
        parent = self._open[-1]
        parent.children.append(node)
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.has_title |= node.has_title


@lru_cache(maxsize=4096)
def _extract_markup_features(tag: str, attributes: str) -> tuple[str, ...]:
    stems = _NAME_STEM_PATTERN.findall(
        " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes))
    )
    return f"tag {tag}", *dict.fromkeys(f"name {stem.lower()}" for stem in stems)
