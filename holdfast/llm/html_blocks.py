"""Parse HTML into text blocks, each with its tag path from the root. Accepts malformed input."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from itertools import count, takewhile
from typing import NamedTuple

# HTML tags grouped by their role in the page layout.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS.union(
    "p pre blockquote ul ol li dl dt dd table caption thead tbody tfoot tr th td".split(),
    "figure figcaption hgroup".split(),
)
CONTAINER_TAGS = frozenset(
    "div section article main header center address details summary".split()
)
BOILERPLATE_TAGS = frozenset("nav aside footer form menu dialog fieldset".split())
_BLOCK_TAGS = PROSE_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS
_LAYOUT_TAGS = frozenset("div table tbody tr td".split())
_HIDDEN_TAGS = frozenset(
    "button select datalist svg canvas object audio video template".split()
)
_IGNORED_TAGS = frozenset(
    "html head body area base col embed img input link meta param source track wbr".split()
)

# Open elements that each start tag implicitly closes. Every block tag closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
} | dict.fromkeys(HEADING_TAGS, ("p", *HEADING_TAGS))

# Each alternative can match to the end of the input, so malformed markup scans in linear time.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
         (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Eight digits already exceed the Unicode range, and Python's int() rejects thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False)
class TagPath:
    """A group of elements that share the same sequence of tags and names from the root.

    A path is ``bare`` if it contains only layout tags with no class, id or role tokens. Such
    regions differ only by position, so each bare ``div`` or ``td`` with child blocks gets its own
    path.
    """

    parent: "TagPath | None"
    tag: str
    names: tuple[str, ...] = ()
    """Tokens from the class, id and role attributes."""
    bare: bool = False
    elements: int = 0
    children: dict = field(default_factory=dict, repr=False)


class Block(NamedTuple):
    """Text between two block boundaries, with HTML entities decoded and whitespace collapsed."""

    path: TagPath
    text: str
    link_length: int


class _Element(NamedTuple):
    tag: str
    path: TagPath
    linked: bool = False
    hidden: bool = False


class Page:
    """A parsed HTML page with its ``paths`` (parents first) and ``blocks`` (in document order)."""

    def __init__(self, html: str):
        self.paths = [TagPath(None, "body", bare=True)]
        self.blocks: list[Block] = []
        self._open = [_Element("body", self.paths[0])]
        self._open_tags = Counter()
        self._parts, self._link_length = [], 0

        pos = 0
        for match in _MARKUP.finditer(html):
            if match.start() > pos:
                self._add_text(html[pos : match.start()])
            pos = match.end()
            if match["closing"]:
                self._end(match["tag"].lower())
            elif match["tag"]:
                self._start(match["tag"].lower(), match["attributes"])
        self._add_text(html[pos:])
        self._end_block()

    def _add_text(self, raw: str) -> None:
        if not self._open[-1].hidden:
            raw = _DECIMAL_REFERENCE.sub(r"&#\1", raw) if "&#" in raw else raw
            self._parts.append(unescape(raw))
            if self._open[-1].linked:
                self._link_length += len(self._parts[-1])

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                link_length = min(self._link_length, len(text))
                self.blocks.append(Block(self._open[-1].path, text, link_length))
            self._parts, self._link_length = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._add_text(" ")
        elif tag == "hr":
            self._end_block()
        elif tag in _BLOCK_TAGS or not (
            tag in _IGNORED_TAGS or _is_self_closing(tag, attributes)
        ):
            names, hidden = _parse_attributes(attributes) if attributes else ((), False)
            path = (
                self._enter_block(tag, names)
                if tag in _BLOCK_TAGS
                else self._open[-1].path
            )
            parent = self._open[-1]
            hidden = hidden or parent.hidden or tag in _HIDDEN_TAGS
            self._open.append(_Element(tag, path, parent.linked or tag == "a", hidden))
            self._open_tags[tag] += 1

    def _enter_block(self, tag: str, names: tuple[str, ...]) -> TagPath:
        self._end_block()
        while self._open[-1].path.tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
            self._end(self._open[-1].path.tag)
        parent = self._open[-1].path
        is_region = parent.bare and parent.tag in ("div", "td")
        if is_region and parent is parent.parent.children[parent.tag, ()]:
            parent = self._set_apart(parent)
        if (tag, names) not in parent.children:
            bare = parent.bare and not names and tag in _LAYOUT_TAGS
            parent.children[tag, names] = TagPath(parent, tag, names, bare)
            self.paths.append(parent.children[tag, names])
        path = parent.children[tag, names]
        path.elements += 1
        return path

    def _set_apart(self, shared_path: TagPath) -> TagPath:
        """Move the innermost open block from its shared path to a new one."""
        new_path = TagPath(shared_path.parent, shared_path.tag, bare=True, elements=1)
        self.paths.append(new_path)
        shared_path.elements -= 1
        for index in takewhile(
            lambda i: self._open[i].path is shared_path, count(-1, -1)
        ):
            self._open[index] = self._open[index]._replace(path=new_path)
        return new_path

    def _end(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its descendants. Inline end tags stop at a block."""
        while self._open_tags[tag]:
            if self._open[-1].tag in _BLOCK_TAGS:
                if tag not in _BLOCK_TAGS and tag not in _HIDDEN_TAGS:
                    return
                self._end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return


def _is_self_closing(tag: str, attributes: str) -> bool:
    return tag != "a" and attributes.endswith("/")


def _parse_attributes(text: str) -> tuple[tuple[str, ...], bool]:
    """Return an element's class, id and role tokens, and whether it is hidden."""
    attributes = {name.lower(): value for name, value in _ATTRIBUTE.findall(text)}
    raw_names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    hidden = (
        "hidden" in attributes
        or "true" in attributes.get("aria-hidden", "")
        or _HIDING_STYLE.search(attributes.get("style", "")) is not None
    )
    return tuple(part.lower() for part in _NAME_PART.findall(raw_names)), hidden
