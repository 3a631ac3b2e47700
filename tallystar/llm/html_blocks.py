"""Parse an HTML page into a flat list of text blocks, each linked to its enclosing elements.

The parser makes a single pass over the tags and, like a browser, tolerates unclosed elements, unmatched end tags
and truncated pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Python raises an error when parsing integers with thousands of digits, and no number this long is a code point.
OVERSIZED_CHAR_REF_PATTERN = re.compile("&#[0-9]{100,};?")
NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as `has-sidebar` or `category-social` describe an element's contents, not its role.
MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S*")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# HTML element categories.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for name in "script style title textarea noscript iframe noframes".split()
}
NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist dialog label object select svg template video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_TAGS = HEADING_TAGS | frozenset(
    "p pre li dt dd td th blockquote caption figcaption summary".split()
)
GROUPING_TAGS = frozenset(
    "ul ol dl table thead tbody tfoot tr figure details hgroup hr".split()
)
BOILERPLATE_TAGS = frozenset("nav menu header footer aside form search address".split())
BLOCK_TAGS = (
    TEXT_TAGS
    | GROUPING_TAGS
    | BOILERPLATE_TAGS
    | frozenset("html body div section article main center fieldset".split())
)
CONTAINER_TAGS = BLOCK_TAGS - TEXT_TAGS - GROUPING_TAGS | {"td"}
CELL_CLOSING_TAGS = frozenset("td th tr tbody tfoot".split())
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": CELL_CLOSING_TAGS,
    "th": CELL_CLOSING_TAGS,
}

# Keywords commonly found in class, id and role attributes.
AD_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising promo promotion sponsor sponsored".split()
)
BOILERPLATE_NAMES = AD_NAMES | frozenset("""
    alert aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
    copyright disclaimer discussion foot footer gdpr login masthead menu menubar modal nav navbar navigation
    newsletter notice pager pagination popup recommended related replies reply responses search share sharing side
    sidebar signup skip social subscribe tags toolbar topbar widget
    """.split())
ARTICLE_NAMES = frozenset("article entry post story".split())
MAIN_NAMES = frozenset("content main".split())
UNMARKED, MAIN, ARTICLE = range(3)
# Headings of comment or related-article sections in English, German, French and Spanish, with an optional count.
BOILERPLATE_HEADING_PATTERN = re.compile(
    r"""[\W\d]*+
    ( (readers?'?\ |user\ )?comments? | replies | leave\ a\ (reply|comment) | related(\ (articles|posts|stories))?
    | (leser)?kommentare? | commentaires? | comentarios?
    )[\W\d]*+""",
    re.IGNORECASE | re.VERBOSE,
)


@dataclass(eq=False, repr=False)
class Region:
    """An element that contains text blocks, with properties inferred from its tag and attributes.

    Attributes:
        is_furniture: whether it is marked as boilerplate, such as a menu, ad or comment.
        set_apart: whether it or an ancestor is an element that never wraps an article, such as `nav` or `aside`.
        article: the innermost enclosing `article` element, or else the outermost element with an article keyword.
    """

    tag: str = "body"
    parent: Region | None = None
    depth: int = 0
    first_block: int = 0
    mark: int = UNMARKED
    is_furniture: bool = False
    set_apart: bool = False
    in_main: bool = False
    article: Region | None = None

    def lineage(self) -> Iterator[Region]:
        """Yield this region and its ancestors, up to the page root."""
        region = self
        while region:
            yield region
            region = region.parent


class ParseContext(NamedTuple):
    """Parser state that text inherits from the currently open elements."""

    region: Region
    container: Region
    block: str = "body"
    block_depth: int = 0
    linked: bool = False
    hidden: bool = False


@dataclass(eq=False)
class Block:
    """The text between two block tags. `region` is its innermost region, and `container` encloses its own element."""

    text: str
    words: int
    link_density: float
    tag: str
    region: Region
    container: Region

    @property
    def unlinked_words(self) -> float:
        return self.words * (1 - self.link_density)


def extract_text_blocks(html: str) -> list[Block]:
    """Return a page's visible text blocks in order, with character references decoded and whitespace collapsed."""
    parser, position = _BlockParser(), 0
    while markup := MARKUP_PATTERN.search(html, position):
        if markup.start() > position:
            parser.add_text(html[position : markup.start()])
        closing_slash, tag, raw_attributes = markup.groups("")
        position, tag = markup.end(), tag.lower()
        if closing_slash:
            parser.close(tag)
        elif tag in RAW_TEXT_END_PATTERNS and not raw_attributes.endswith("/"):
            position = RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
        elif tag:
            parser.open(tag, raw_attributes)
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._context = ParseContext(root := Region(), root)
        self._open: list[tuple[str, ParseContext]] = []
        self._open_count: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked_length = 0
        self._after_break = False

    def add_text(self, text: str) -> None:
        if not self._context.hidden:
            self._parts.append(
                text := unescape(OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", text))
            )
            self._after_break = self._after_break and text.isspace()
            if self._context.linked:
                self._linked_length += len("".join(text.split()))

    def end_block(self) -> None:
        if self._parts and (words := "".join(self._parts).split()):
            text = " ".join(words)
            # Estimate the word count from the text length for languages written without spaces.
            word_count = max(len(words), len(text) // 12)
            region, container, tag, *_ = self._context
            is_first_in_region = region.parent and region.first_block == len(
                self.blocks
            )
            if (
                is_first_in_region
                and tag in HEADING_TAGS
                and BOILERPLATE_HEADING_PATTERN.fullmatch(text)
            ):
                region.is_furniture = True
            link_density = self._linked_length / (len(text) - len(words) + 1)
            self.blocks.append(
                Block(text, word_count, link_density, tag, region, container)
            )
        self._parts, self._linked_length = [], 0

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag in BLOCK_TAGS or tag == "br" and self._after_break:
            self.end_block()
            while tag in IMPLICITLY_CLOSED_BY.get(self._context.block, ()):
                self._close_down_to(self._context.block_depth)
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif tag == "a":
            self.close("a")
        if tag not in VOID_TAGS and (
            tag in BLOCK_TAGS or tag == "a" or not raw_attributes.endswith("/")
        ):
            child_context = _enter_element(
                self._context, tag, raw_attributes, len(self._open), len(self.blocks)
            )
            self._open.append((tag, self._context))
            self._open_count[tag] += 1
            self._context = child_context

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if self._open_count[tag]:
            depth = len(self._open) - 1
            while self._open[depth][0] != tag:
                depth -= 1
            self._close_down_to(depth)

    def _close_down_to(self, depth: int) -> None:
        if depth < self._context.block_depth:
            self.end_block()
        while len(self._open) > depth:
            tag, self._context = self._open.pop()
            self._open_count[tag] -= 1


def _enter_element(
    parent: ParseContext, tag: str, raw_attributes: str, depth: int, first_block: int
) -> ParseContext:
    """Return the parse context inside a newly opened element."""
    attributes = (
        {
            key.lower(): value.strip("\"'")
            for key, value in ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        if raw_attributes
        else {}
    )
    labels = " ".join(
        attributes[key]
        for key in ("class", "id", "role", "itemprop")
        if key in attributes
    )
    names = (
        {
            token.lower()
            for token in NAME_TOKEN_PATTERN.findall(
                MODIFIER_CLASS_PATTERN.sub("", labels)
            )
        }
        if labels
        else set()
    )
    hidden_by_attribute = (
        "hidden" in attributes
        or "style" in attributes
        and bool(HIDDEN_STYLE_PATTERN.search(attributes["style"]))
    )
    hidden = parent.hidden or tag in NON_PROSE_TAGS or hidden_by_attribute
    if tag not in BLOCK_TAGS:
        linked = parent.linked or tag == "a" and "href" in attributes
        return parent._replace(hidden=hidden or bool(names & AD_NAMES), linked=linked)
    if tag in ("html", "body"):
        return ParseContext(parent.region, parent.region)
    region = _resolve_region(parent.region, tag, names, first_block)
    return ParseContext(region, parent.region, tag, depth, parent.linked, hidden)


def _resolve_region(
    parent: Region, tag: str, names: set[str], first_block: int
) -> Region:
    """Return a new region if the block element is a container or boilerplate, otherwise the parent region."""
    names = names | {tag}
    mark = (
        ARTICLE if names & ARTICLE_NAMES else MAIN if names & MAIN_NAMES else UNMARKED
    )
    # A header inside an article contains its title, while a nested article is a comment or a teaser.
    is_page_header = (
        "header" in names and ARTICLE not in (mark, parent.mark) and not parent.in_main
    )
    is_nested_article = (
        tag == "article"
        and parent.article is not None
        and parent.article.tag == "article"
    )
    has_boilerplate_tag = is_page_header if tag == "header" else tag in BOILERPLATE_TAGS
    is_boilerplate = (
        has_boilerplate_tag
        or is_page_header
        or is_nested_article
        or bool(names & BOILERPLATE_NAMES)
    )
    if tag not in CONTAINER_TAGS and not is_boilerplate:
        return parent
    is_outside_content = parent.set_apart or has_boilerplate_tag and tag != "form"
    region = Region(
        tag,
        parent,
        parent.depth + 1,
        first_block,
        max(mark, parent.mark),
        is_boilerplate,
        is_outside_content,
    )
    region.in_main = parent.in_main or tag == "main"
    region.article = (
        region
        if tag == "article" or mark == ARTICLE and not parent.article
        else parent.article
    )
    return region
