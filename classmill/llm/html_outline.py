"""Parse possibly malformed HTML into a tree of layout elements and their text blocks."""

import html
import re
from collections import Counter
from typing import NamedTuple

# Tags grouped by role: layout containers, block boundaries, and tags with no visible text.
CONTAINER_TAGS = frozenset(
    "address article aside center details dialog div dl fieldset figure footer form header main menu nav ol "
    "section table td ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | set("blockquote caption dd dt figcaption legend li p pre summary th tr".split())
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
_NO_CONTENT_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)

# The open blocks that each start tag implicitly closes. Any block tag closes a `p`.
_CELLS, _TERMS = ("td", "th"), ("dd", "dt")
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": _TERMS,
    "dt": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": (*_CELLS, "tr"),
}

_MARKUP = re.compile(
    r"""
    <(/?) ([a-zA-Z][^\s/>]*) ((?: [^>=]+ | =\s*(?:"[^"]*"|'[^']*')? )*) (?:>|\Z)  # a tag, its name and attributes
    | <!-- (?: -?> | .*? (?:--!?>|\Z) )                                          # a comment
    | <[!?/] [^>]* >?                                                            # a declaration or the like
    """,
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_HINT = re.compile("hidden|none", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#\d{1000,};?")


class Element(NamedTuple):
    """A layout element. `parent` is the index of an earlier element; `names` holds the raw id, classes and role."""

    parent: int
    tag: str
    names: str


class Block(NamedTuple):
    """Text with entities decoded and whitespace collapsed. About `link_chars` of its characters are inside links."""

    element: int
    tag: str
    text: str
    link_chars: int


class Outline(NamedTuple):
    """Elements and blocks in document order. Element 0 is the page root.

    Paragraphs, headings and list items without names belong to their container and get no element of their own.
    A heading that makes up most of the page title is tagged `h1`, regardless of its level.
    """

    elements: list[Element]
    blocks: list[Block]


def parse_outline(page: str) -> Outline:
    """Parse a page into an outline in linear time, without recursion at any nesting depth."""
    builder, position, title = _OutlineBuilder(), 0, ""
    while match := _MARKUP.search(page, position):
        if match.start() > position:
            builder.add_text(page[position : match.start()])
        position = match.end()
        is_end, tag, attributes = match.groups()
        if not tag or (tag := tag.lower()) in _NO_CONTENT_TAGS:
            continue
        if tag in ("br", "hr"):
            builder.end_text()
        elif is_end:
            builder.close(tag)
        elif tag in _RAW_TEXT_ENDS and not attributes.endswith("/"):
            end = _RAW_TEXT_ENDS[tag].search(page, position)
            if tag == "title" and not title:
                title = " ".join(_decode_entities(page[position : end.start()]).split())
            position = end.end()
        else:
            builder.open(tag, attributes)
    builder.add_text(page[position:])
    builder.end_text()

    def is_headline(block: Block) -> bool:
        return (
            block.tag in HEADING_TAGS
            and 2 * len(block.text) > len(title)
            and block.text in title
        )

    elements, blocks = builder.outline
    return Outline(
        elements,
        [block._replace(tag="h1") if is_headline(block) else block for block in blocks],
    )


class _OutlineBuilder:
    """Tracks open blocks on a stack of `(tag, element)`. Inline tags are ignored unless they are links or hidden."""

    def __init__(self) -> None:
        self.outline = Outline([Element(0, "body", "")], [])
        self._stack = [("body", 0)]
        self._n_open = Counter()
        self._runs = []
        self._link_chars = 0
        self._in_link = False
        self._hidden_tag = None
        self._hidden_depth = 0
        self._hidden_inside = 0

    def add_text(self, text: str) -> None:
        if not self._hidden_tag:
            text = _decode_entities(text)
            self._runs.append(text)
            self._link_chars += len(text.strip()) if self._in_link else 0

    def end_text(self) -> None:
        if self._runs:
            if text := " ".join("".join(self._runs).split()):
                tag, element = self._stack[-1]
                self.outline.blocks.append(
                    Block(element, tag, text, min(self._link_chars, len(text)))
                )
            self._runs, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_text()
            while self._stack[-1][0] == "p" or self._stack[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
        elif attributes.endswith("/") and tag != "a":
            return

        if self._hidden_tag:
            self._hidden_depth += tag == self._hidden_tag
        elif tag in _IGNORED_TAGS or attributes and _is_hidden(attributes):
            self._hidden_tag, self._hidden_depth, self._hidden_inside = (
                tag,
                1,
                len(self._stack) + is_block,
            )
        self._in_link |= tag == "a" and "href" in attributes.lower()

        if is_block:
            element = self._stack[-1][1]
            names = _get_element_names(attributes) if attributes else ""
            if names or tag in CONTAINER_TAGS:
                self.outline.elements.append(Element(element, tag, names))
                element = len(self.outline.elements) - 1
            self._stack.append((tag, element))
            self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_text()
            while self._n_open[tag] and self._pop() != tag:
                pass
            return
        self._in_link &= tag != "a"
        if tag == self._hidden_tag:
            self._hidden_depth -= 1
            self._hidden_tag = tag if self._hidden_depth else None

    def _pop(self) -> str:
        tag, _ = self._stack.pop()
        self._n_open[tag] -= 1
        self._in_link = False
        if len(self._stack) < self._hidden_inside:
            self._hidden_tag = None
        return tag


def _decode_entities(text: str) -> str:
    return (
        html.unescape(_OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE.findall(attributes)
    }


def _get_element_names(attributes: str) -> str:
    values = _parse_attributes(attributes)
    return " ".join(
        values[name] for name in ("id", "class", "role", "itemprop") if values.get(name)
    )


def _is_hidden(attributes: str) -> bool:
    if not _HIDDEN_HINT.search(attributes):
        return False
    values = _parse_attributes(attributes)
    has_hidden_style = _HIDDEN_STYLE.search(values.get("style", "")) is not None
    return has_hidden_style or "hidden" in values or values.get("aria-hidden") == "true"
