"""Lenient, linear-time HTML parser that builds a tree of the elements that contain text."""

import re
from collections import Counter
from collections.abc import Iterable
from enum import IntEnum
from html import unescape
from itertools import groupby
from typing import NamedTuple

Kind = IntEnum(
    "Kind",
    "ROOT TEXT PARAGRAPH HEADLINE HEADING ITEM INLINE LIST TABLE BOX SECTION FIGURE ARTICLE MAIN HEADER FORM FURNITURE",
    start=0,
)
Hint = IntEnum("Hint", "NONE CONTENT MIXED HEADER COMMENT FURNITURE", start=0)

_TAGS_BY_KIND = {
    Kind.PARAGRAPH: "p pre blockquote",
    Kind.HEADLINE: "h1",
    Kind.HEADING: "h2 h3 h4 h5 h6 caption summary",
    Kind.ITEM: "li dt dd",
    Kind.LIST: "ul ol dl",
    Kind.TABLE: "table thead tbody tfoot tr",
    Kind.BOX: "div center details hgroup td th",
    Kind.SECTION: "section",
    Kind.FIGURE: "figure figcaption",
    Kind.ARTICLE: "article",
    Kind.MAIN: "main",
    Kind.HEADER: "header",
    Kind.FORM: "form fieldset",
    Kind.FURNITURE: "nav menu aside footer address dialog legend button label select",
}
_KIND_BY_TAG = {
    tag: kind for kind, tags in _TAGS_BY_KIND.items() for tag in tags.split()
}
_INLINE_CONTROLS = {"button", "label", "select"}
_BREAK_TAGS = {"br", "hr"}
_NON_NODE_TAGS = set(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = (
    "script style title textarea iframe noscript template svg object canvas audio video"
)
_CLOSING_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?:[\s/][^>]*+)?(?:>|\Z)", re.IGNORECASE)
    for tag in _NON_TEXT_TAGS.split()
}
# Maps a start tag to the open elements it implicitly closes. Any block element also closes an open paragraph.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}

# Keywords in an element's class, id or role that indicate its purpose.
_HINT_WORDS = {
    Hint.CONTENT: "article body content entry main post prose story text",
    Hint.HEADER: "head header hdr masthead",
    Hint.COMMENT: "comment comments commentlist discussion disqus feedback replies reply respond responses",
    Hint.FURNITURE: """
        ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs byline complementary consent
        contentinfo cookie cookies copyright dialog disclaimer foot footer gdpr legal login logo menu modal nav navbar
        navigation newsletter notice pager pagination popular popup promo rail recommended related search share sharing
        side sidebar signup social sponsor sponsored subscribe tags teaser toolbar topbar trending widget""",
}
_HINT_BY_WORD = {
    word: hint for hint, words in _HINT_WORDS.items() for word in words.split()
}

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|<!--(?:-?>|.*?(?:-->|\Z))|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_LAYOUT_NAME_PATTERN = re.compile(
    r"\b(?:(?:has|no|with|without)[-_]\w+|comments[-_](?:open|closed|enabled|disabled))"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# html.unescape raises on numeric character references with thousands of digits.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Node(NamedTuple):
    """An element or text node. ``parent`` is an index into the page's node list, which is in document order."""

    parent: int
    depth: int
    kind: int
    hint: int = Hint.NONE
    characters: int = 0
    link_characters: int = 0
    block: int = 0
    text: str = ""


def parse(html: str) -> list[Node]:
    """Parse HTML into a root, text nodes, and their enclosing block elements and inline boilerplate elements.

    Unclosed elements are closed with their parent, unmatched end tags are ignored, and ``<br>`` ends a block.
    """
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            builder.add_text(html[position : match.start()])
        position = match.end()
        closing_slash, tag, attributes = match.groups()
        if tag is None or (tag := tag.lower()) in _NON_NODE_TAGS:
            continue
        if tag in _BREAK_TAGS:
            builder.end_run(ends_block=True)
        elif closing_slash:
            builder.close(tag)
        elif tag not in _CLOSING_TAG_PATTERNS:
            builder.open(tag, attributes)
        elif not attributes.endswith("/"):
            closing_match = _CLOSING_TAG_PATTERNS[tag].search(html, position)
            position = closing_match.end() if closing_match else len(html)
    builder.add_text(html[position:])
    builder.end_run(ends_block=True)
    return builder.nodes


def blocks(text_nodes: Iterable[Node]) -> list[str]:
    """Concatenate text nodes into one string per block, trimming and collapsing whitespace."""
    return [
        " ".join("".join(node.text for node in group).split())
        for _, group in groupby(text_nodes, lambda node: node.block)
    ]


def _infer_hint(attributes: str, kind: Kind) -> Hint:
    """Infer an element's purpose from its attributes. Heading ids are ignored because they often repeat the text."""
    hints = set()
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "role", "itemprop") or (
            name == "id" and kind not in (Kind.HEADLINE, Kind.HEADING)
        ):
            words = _NAME_WORD_PATTERN.findall(_LAYOUT_NAME_PATTERN.sub("", value))
            hints.update(_HINT_BY_WORD.get(word.lower(), Hint.NONE) for word in words)
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            return Hint.FURNITURE
    strongest_hint = max(hints, default=Hint.NONE)
    return (
        Hint.MIXED
        if strongest_hint == Hint.FURNITURE and Hint.CONTENT in hints
        else strongest_hint
    )


class _TreeBuilder:
    """Builds the tree lazily, creating a node for an open element only once it contains text."""

    def __init__(self) -> None:
        self.nodes = [Node(-1, 0, Kind.ROOT)]
        self.elements: list[tuple[str, Kind, Hint]] = []
        self.path = [0]
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.link_depth: int | None = None
        self.link_characters = 0
        self.block = 0

    def add_text(self, text: str) -> None:
        self.pieces.append(
            unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", text))
            if "&" in text
            else text
        )
        if self.link_depth is not None:
            self.link_characters += len(self.pieces[-1].strip())

    def end_run(self, ends_block: bool) -> None:
        if self.pieces:
            text = "".join(self.pieces)
            if length := len(text.strip()):
                nodes, path = self.nodes, self.path
                for _, kind, hint in self.elements[len(path) - 1 :]:
                    nodes.append(Node(path[-1], len(path), kind, hint))
                    path.append(len(nodes) - 1)
                text_fields = length, self.link_characters, self.block, text
                nodes.append(
                    Node(path[-1], len(path), Kind.TEXT, Hint.NONE, *text_fields)
                )
            self.pieces, self.link_characters = [] if length or ends_block else [" "], 0
        self.block += ends_block

    def open(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self.link_depth = (
                len(self.elements) if "href" in attributes.lower() else None
            )
        kind = _KIND_BY_TAG.get(tag, Kind.INLINE)
        hint = _infer_hint(attributes, kind) if attributes else Hint.NONE
        if kind == Kind.INLINE and hint != Hint.FURNITURE and not self.open_tags[tag]:
            return
        is_block = kind != Kind.INLINE and tag not in _INLINE_CONTROLS
        self.end_run(is_block)
        if is_block and self.open_tags["p"]:
            self.close("p")
        while self.elements and self.elements[-1][0] in _IMPLICITLY_CLOSED_BY.get(
            tag, ()
        ):
            self.close(self.elements[-1][0])
        self.elements.append((tag, kind, hint))
        self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if self.open_tags[tag]:
            self.end_run(ends_block=tag in _KIND_BY_TAG and tag not in _INLINE_CONTROLS)
            closed_tag = None
            while closed_tag != tag:
                closed_tag = self.elements.pop()[0]
                self.open_tags[closed_tag] -= 1
            del self.path[len(self.elements) + 1 :]
        if tag == "a" or len(self.elements) < (self.link_depth or 0):
            self.link_depth = None
