"""Parse a web page into a sequence of leaf text blocks and the tree of elements that contain them.

The parser follows HTML display rules only; it assigns no semantic meaning to elements or class names.
"""

from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML element categories: void, never rendered as text, inline form controls, and block-level.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template title video".split()
)
_CONTROL_TAGS = frozenset("button label select textarea".split())
_BLOCK_TAGS = _CONTROL_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p pre section summary table td th tr "
    "ul".split()
)
# Maps a start tag to the elements with optional end tags that it implicitly closes.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}
_NAME_ATTRIBUTES = frozenset(("class", "id", "role", "itemprop"))


@dataclass(slots=True, eq=False)
class Element:
    """An element that contains the blocks in the range [`first`, `end`). `names` holds its classes, `#id` and roles."""

    tag: str
    names: str
    parent: "Element | None"
    first: int
    end: int = 0


class Block(NamedTuple):
    """A leaf text block. `inline_names` comes from the inline elements that wrap the entire text within `element`."""

    text: str
    element: Element
    inline_names: str
    link_share: float


class Page(NamedTuple):
    """Text blocks and the elements that contain them, in document order. The first element is the page root."""

    blocks: list[Block]
    elements: list[Element]


def parse_page(html: str) -> Page:
    """Extract the visible text blocks, decoding character references and collapsing whitespace.

    Inline elements never end a block. Malformed markup is parsed on a best-effort basis: unmatched end tags are
    ignored, and unclosed elements are closed at the end of the page.
    """
    parser = _PageParser()
    parser.feed(html)
    parser.close()
    return parser.page()


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    breaks: bool
    unshown: bool
    block_tag: str
    inline_names: str


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self._blocks: list[Block] = []
        self._elements = [Element("page", "", None, 0)]
        self._open = [_OpenElement("", self._elements[0], True, False, "", "")]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._inline_names: set[str] = set()
        self._linked = 0

    def page(self) -> Page:
        self._end_block()
        for entry in self._open:
            entry.element.end = len(self._blocks)
        return Page(
            self._blocks,
            [element for element in self._elements if element.first < element.end],
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in ("html", "body"):
            if tag == "br":
                self.handle_data(" ")
            elif tag in ("hr", "body"):
                self._end_block()
            return
        if tag in _BLOCK_TAGS and tag not in _CONTROL_TAGS:
            while (
                enclosing := self._open[-1].block_tag
            ) == "p" or enclosing in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self.handle_endtag(enclosing)
        _, element, _, parent_hidden, block_tag, inline_names = self._open[-1]
        names, is_hidden = _parse_attributes(attrs) if attrs else ("", False)
        is_hidden = is_hidden or tag in _HIDDEN_TAGS
        if starts_block := tag in _BLOCK_TAGS and not parent_hidden:
            self._end_block()
            element = Element(tag, names, element, len(self._blocks))
            inline_names = ""
            self._elements.append(element)
        elif element.tag != "pre":
            inline_names = inline_names or names
        block_tag = tag if tag in _BLOCK_TAGS or is_hidden else block_tag
        self._open.append(
            _OpenElement(
                tag,
                element,
                starts_block,
                parent_hidden or is_hidden,
                block_tag,
                inline_names,
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            if tag in ("p", "br", "body"):
                self.handle_data(" ")
            return
        while True:
            if self._open[-1].breaks:
                # An inline end tag, as in `<b><p></b>`, does not close a block opened inside the inline element.
                if tag not in _BLOCK_TAGS:
                    self._open_tags[tag] -= 1
                    return
                self._end_block()
                self._open[-1].element.end = len(self._blocks)
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] = max(self._open_tags[closed_tag] - 1, 0)
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unshown:
            self._pieces.append(data)
            if visible_chars := len(data.strip()):
                self._inline_names.add(self._open[-1].inline_names)
                self._linked += visible_chars if self._open_tags["a"] else 0

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse `<![...>` as a comment, as browsers do. Some versions of the base class raise an error."""
        return self.parse_bogus_comment(start, report)

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                names = self._inline_names.pop() if len(self._inline_names) == 1 else ""
                self._blocks.append(
                    Block(
                        text,
                        self._open[-1].element,
                        names,
                        min(self._linked / len(text), 1.0),
                    )
                )
            self._pieces, self._inline_names, self._linked = [], set(), 0


def _parse_attributes(attrs: list[tuple[str, str | None]]) -> tuple[str, bool]:
    """Return an element's names (class, `#id`, role and itemprop values) and whether its attributes hide it."""
    attr_map = {name: value or "" for name, value in attrs}
    is_hidden = "hidden" in attr_map or "display:none" in attr_map.get(
        "style", ""
    ).replace(" ", "")
    return (
        " ".join(
            "#" * (name == "id") + value
            for name, value in attr_map.items()
            if name in _NAME_ATTRIBUTES
        ),
        is_hidden,
    )
