"""A simplified DOM for web pages: a tree of block elements with runs of visible text as leaves."""

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that begin a new text block.
_BLOCK_TAGS = HEADING_TAGS | frozenset("""
    address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup hr legend li main menu nav ol p pre search section summary table td th tr ul
    """.split())
# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as text. Raw text content is not parsed as markup either.
_RAW_TEXT_TAGS = (
    "iframe",
    "noembed",
    "noframes",
    "script",
    "style",
    "textarea",
    "title",
)
_SKIPPED_TAGS = frozenset(
    [
        *_RAW_TEXT_TAGS,
        *"audio button canvas noscript object select svg template video".split(),
    ]
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"tr", "td", "th"}} | dict.fromkeys(
    HEADING_TAGS, HEADING_TAGS
)
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass
class Node:
    """An element, or a text block if `text` is non-empty.

    Attributes:
        parent: The parent's index in the node list, or -1 for the root.
        depth: The number of ancestors.
        tag: An element's tag name.
        names: The lowercase tokens in an element's class, id, role and itemprop attributes.
        text: A block's text, decoded and trimmed, with whitespace collapsed.
        is_linked: Whether most of a block's text is inside links.
    """

    parent: int
    depth: int
    tag: str = ""
    names: frozenset[str] = frozenset()
    text: str = ""
    is_linked: bool = False


def parse_nodes(html: str, block_names: Collection[str] = ()) -> list[Node]:
    """Parse HTML into nodes in document order, root first. Missing and unmatched end tags are tolerated.

    An inline element that starts a text block and has a name token in `block_names` is treated as a block element.
    """
    builder = _TreeBuilder(block_names)
    builder.feed(html)
    builder.close()
    return builder.nodes


class _TreeBuilder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = _RAW_TEXT_TAGS

    def __init__(self, block_names: Collection[str]):
        super().__init__()
        self.nodes = [Node(-1, 0, "body")]
        self._block_names = block_names
        # Stack of open elements: (tag, index of the node that receives its content, or None if hidden).
        self._open: list[tuple[str, int | None]] = [("", 0)]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._linked_chars = 0
        self._link_depth = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if self._open_tags["p"] and self._open[-1][1] is not None:
                self.handle_endtag("p")
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_last()
        elif tag == "a":
            self._link_depth = (
                len(self._open) if any(name == "href" for name, _ in attrs) else None
            )
        elif tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            self._open_element(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = None
        elif tag == "p":
            self._end_block()
        if self._open_tags[tag]:
            while self._close_last() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self._open[-1][1] is not None and (self._parts or not data.isspace()):
            self._parts.append(data)
            if self._link_depth is not None:
                self._linked_chars += len(data.strip())

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        """Finish parsing, discarding any unterminated trailing tag or comment."""
        if not re.match(r"<[A-Za-z/!?]", self.rawdata):
            super().close()
        while len(self._open) > 1:
            self._close_last()
        self._end_block()

    def _open_element(self, tag: str, attributes: dict[str, str | None]) -> None:
        node_idx = self._open[-1][1]
        name_tokens = _extract_name_tokens(attributes) if attributes else frozenset()
        if (
            node_idx is None
            or tag in _SKIPPED_TAGS
            or (attributes and _is_hidden(attributes))
        ):
            node_idx = None
        elif tag in _BLOCK_TAGS or self._stands_as_block(name_tokens):
            self.nodes.append(
                Node(node_idx, self.nodes[node_idx].depth + 1, tag, name_tokens)
            )
            node_idx = len(self.nodes) - 1
        elif not self._open_tags[tag]:
            # Don't track inline formatting, so that its often misplaced end tags cannot close a block.
            return
        self._open.append((tag, node_idx))
        self._open_tags[tag] += 1

    def _stands_as_block(self, name_tokens: frozenset[str]) -> bool:
        return not (
            self._parts
            or self._open_tags["pre"]
            or name_tokens.isdisjoint(self._block_names)
        )

    def _close_last(self) -> str:
        tag, node_idx = self._open[-1]
        if node_idx != self._open[-2][1]:
            self._end_block()
        self._open.pop()
        self._open_tags[tag] -= 1
        if self._link_depth is not None and len(self._open) < self._link_depth:
            self._link_depth = None
        return tag

    def _end_block(self) -> None:
        node_idx = self._open[-1][1]
        if node_idx is not None and self._parts:
            if text := " ".join("".join(self._parts).split()):
                is_linked = 2 * self._linked_chars > len(text)
                self.nodes.append(
                    Node(
                        node_idx,
                        self.nodes[node_idx].depth + 1,
                        text=text,
                        is_linked=is_linked,
                    )
                )
            self._parts, self._linked_chars = [], 0


def _extract_name_tokens(attributes: dict[str, str | None]) -> frozenset[str]:
    """Tokenize the naming attributes, skipping generated parts (as in `css-1ad4f`) that form words only by chance."""
    raw_names = " ".join(attributes.get(name) or "" for name in _NAMING_ATTRIBUTES)
    tokens = (token.rstrip("0123456789") for token in re.split(r"[\W_]+", raw_names))
    return frozenset(
        part.lower()
        for token in tokens
        if token.isalpha()
        for part in _NAME_PART.findall(token)
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _INVISIBLE_STYLE.search(attributes.get("style") or "")
    )
