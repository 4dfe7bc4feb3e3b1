"""Parse HTML into a sequence of text blocks, each annotated with its DOM path."""

import re
import zlib
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# HTML tags grouped by parsing behaviour. All other tags are inline and don't end a block.
BLOCK_TAGS = """address article aside blockquote body button caption center dd details dialog div dl
    dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu
    nav ol option p pre section select summary table td th tr ul""".split()
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noscript script style textarea title".split()
_IGNORED_TAGS = set("audio canvas svg template video".split())
_CONTAINER_TAGS = set(
    "article aside body div footer form header main nav section td".split()
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}

# Bit flags for markup cues that apply to an element and its descendants. FURNITURE is boilerplate.
FURNITURE, MAIN, ARTICLE = 1, 2, 4
NUM_CUES = 3

# Tags and class, id or role keywords that set those flags.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select".split()
)
_BOILERPLATE_WORDS = set(
    """ad ads advert adverts advertisement alert aside banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disclaimer foot
    footer gdpr header legal login masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo recommended related replies reply search share sharing side sidebar
    signup social sponsor sponsored subscribe tags toolbar topbar widget""".split()
)
_MAIN_WORDS = {"main", "content"}
_ARTICLE_WORDS = {"article", "entry", "post", "story"}

NAME_BUCKETS = 64

# An element with a title and over this share of the text is a page wrapper, regardless of its name.
WRAPPER_SHARE = 0.8

_TAG_BITS = {tag: 1 << i for i, tag in enumerate(BLOCK_TAGS)}

# Unterminated markup extends to the end of the page, as in browsers. This avoids rescanning,
# whereas the standard library's parser takes quadratic time on unclosed tags.
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
    |(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
    |[!?/][^>]*+>?)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)\s*+(?:=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")
_NAME_WORD_PATTERN = re.compile(
    r"\b(?:has|no|with|tag|category)[-_]\S*|([A-Z]?[a-z]+|[A-Z]+)"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """A block-level element. `tags`, `names` and `cues` are bitsets over its full DOM path.

    `furniture_from` is the 1-based index of the outermost tag that marks it as boilerplate, or 0.
    """

    tag: str = "body"
    tags: int = _TAG_BITS["body"]
    names: int = 0
    cues: int = 0
    depth: int = 0
    container: "Element | None" = None
    furniture_from: int = 0


class Block(NamedTuple):
    """The text between two block boundaries, with its link density."""

    text: str
    link_share: float
    element: Element


def parse_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, with entities decoded and whitespace collapsed.

    Unclosed and unmatched tags are tolerated, as in browsers.
    """
    blocks = _BlockParser().read(html)
    wrapper_index = _find_page_wrapper(blocks)
    return _BlockParser(wrapper_index).read(html) if wrapper_index else blocks


def _find_page_wrapper(blocks: list[Block]) -> int:
    """Return the index of a boilerplate tag, such as a form, that actually wraps the page, or 0."""
    if any(b.element.cues and not b.element.cues & FURNITURE for b in blocks):
        return 0
    text_lengths, candidates = Counter(), set()
    for text, _, element in blocks:
        text_lengths[element.furniture_from] += len(text)
        if element.tags & (_TAG_BITS["article"] | _TAG_BITS["h1"]):
            candidates.add(element.furniture_from)
    return next(
        (
            i
            for i in candidates
            if text_lengths[i] > WRAPPER_SHARE * text_lengths.total()
        ),
        0,
    )


class _BlockParser:
    def __init__(self, wrapper_index: int = 0):
        self.wrapper, self.tags_read = wrapper_index, 0
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = 0
        # Open tags, each paired with its innermost block element, or None if its content is hidden.
        self.stack: list[tuple[str, Element | None]] = [("", Element())]
        self.open = Counter()

    def read(self, html: str) -> list[Block]:
        position = 0
        while match := _MARKUP_PATTERN.search(html, position):
            self.add_text(html[position : match.start()])
            position, (is_end_tag, tag, raw_attrs) = match.end(), match.groups("")
            tag = tag.lower()
            if is_end_tag:
                self.close_tag(tag)
            elif tag in _RAW_TEXT_END_PATTERNS and not self.open["svg"]:
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
            elif tag in _VOID_TAGS:
                self.add_text(" " if tag in ("br", "hr") else "")
            elif tag not in ("", "html", "head", "body"):
                self.open_tag(tag, raw_attrs)
        self.add_text(html[position:])
        self.end_block()
        return self.blocks

    def open_tag(self, tag: str, raw_attrs: str) -> None:
        if tag in _IGNORED_TAGS and raw_attrs.endswith("/"):
            return
        if tag in _TAG_BITS and tag not in ("button", "select", "option"):
            tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            while (current := self.stack[-1][1]) and current.tag in tags_to_close:
                self.close_tag(current.tag)
        parent = self.stack[-1][1]
        attrs = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        self.tags_read += 1
        element = parent and _make_child_element(
            parent, tag, attrs, self.tags_read == self.wrapper
        )
        if element and element is not parent:
            if element.cues & FURNITURE:
                element.furniture_from = parent.furniture_from or self.tags_read
            self.end_block()
        self.stack.append((tag, element))
        self.open[tag] += 1

    def close_tag(self, tag: str) -> None:
        if not self.open[tag]:
            if tag in ("p", "br"):
                self.add_text(" ")
            return
        closed_tag = None
        while closed_tag != tag:
            if self.stack[-1][1] not in (None, self.stack[-2][1]):
                self.end_block()
            closed_tag, _ = self.stack.pop()
            self.open[closed_tag] -= 1

    def add_text(self, text: str) -> None:
        if text and self.stack[-1][1]:
            if "&" in text:
                text = unescape(
                    _OVERSIZED_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
                )
            self.parts.append(text)
            self.linked += len(text) if self.open["a"] else 0

    def end_block(self) -> None:
        if self.parts:
            raw_text = "".join(self.parts)
            if text := " ".join(raw_text.split()):
                visible_element = next(
                    element for _, element in reversed(self.stack) if element
                )
                self.blocks.append(
                    Block(text, self.linked / len(raw_text), visible_element)
                )
            self.parts, self.linked = [], 0


def _make_child_element(
    parent: Element, tag: str, attrs: dict, is_wrapper: bool
) -> Element | None:
    """Return the element for a start tag, `parent` for a plain inline tag, or None if hidden."""
    if (
        tag in _IGNORED_TAGS
        or "hidden" in attrs
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
    ):
        return None
    attr_text = " ".join(
        filter(None, map(attrs.get, ("class", "id", "role", "itemprop")))
    )
    words = {word.lower() for word in _NAME_WORD_PATTERN.findall(attr_text) if word}
    boilerplate_hints = (
        set() if is_wrapper else words & _BOILERPLATE_WORDS | {tag} & _BOILERPLATE_TAGS
    )
    if parent.cues & ARTICLE:
        boilerplate_hints.discard("header")
    if tag not in _TAG_BITS and (not boilerplate_hints or parent.tag == "pre"):
        return parent

    cues = parent.cues | (FURNITURE if boilerplate_hints else 0)
    if tag == "main" or attrs.get("role") == "main":
        cues = MAIN
    elif not cues & FURNITURE:
        cues |= MAIN if words & _MAIN_WORDS else 0
        cues |= ARTICLE if tag == "article" or words & _ARTICLE_WORDS else 0
    name_bits = parent.names
    for word in words:
        name_bits |= 1 << zlib.crc32(word.encode()) % NAME_BUCKETS
    container = parent if parent.tag in _CONTAINER_TAGS else parent.container
    tag_bits = parent.tags | _TAG_BITS.get(tag, 0)
    return Element(tag, tag_bits, name_bits, cues, parent.depth + 1, container)
