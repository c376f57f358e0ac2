"""Lenient HTML parser that splits a page into text blocks linked to the element tree. Accepts any string."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum


class Region(IntEnum):
    """The type of a page region, as inferred from its markup."""

    BOILERPLATE = -1
    UNMARKED = 0
    MAIN = 1
    ARTICLE = 2


# Standard HTML tags, grouped by how they affect text extraction.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BLOCK_TAGS = HEADINGS | set(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)
IGNORED_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes when their end tag is omitted.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}} | dict.fromkeys(
    HEADINGS | {"p"}, HEADINGS
)

# Tags, and keywords in class, id and role attributes, that identify page regions.
LANDMARK_TAGS = {"aside", "dialog", "footer", "header", "menu", "nav"}
BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion "
    "disqus foot footer gdpr legal login masthead menu menubar modal nav navbar navigation newsletter notice pager "
    "pagination popup promo recommended related replies reply respond search share sharing side sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
HEADER_WORDS = {"head", "header"}
MAIN_WORDS = {"article", "content", "entry", "main", "post", "story"}

MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z)) | <(?:[!?]|/(?![a-z]))[^>]*+>?
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+)>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Modifier classes such as "has-sidebar" or "tag-social" do not indicate the element's own role.
MODIFIER_PATTERN = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")
NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False, slots=True)
class Element:
    """A tree node. ``box`` is its closest block-level element (possibly itself), and ``chars`` is its text length."""

    tag: str
    parent: "Element | None" = None
    depth: int = 0
    naming: str = ""
    box: "Element | None" = None
    in_link: bool = False
    unread: bool = False
    holds_headline: bool = False
    chars: int = 0
    region: Region = Region.UNMARKED


@dataclass(slots=True)
class Block:
    """The text between two block-level tags."""

    text: str
    link_share: float
    element: Element

    @property
    def box(self) -> Element:
        return self.element.box

    @property
    def container(self) -> Element:
        """The closest block-level ancestor with text beyond this block, or the root if there is none."""
        element = self.box
        while element.parent and element.chars <= len(self.text):
            element = element.parent.box
        return element

    @property
    def region(self) -> Region:
        return self.element.region


class Page:
    """A parsed page's ``title`` and ``blocks``, with character references decoded and whitespace collapsed."""

    def __init__(self, markup: str):
        root = Element("#root")
        root.box = root
        self.title = ""
        self.blocks: list[Block] = []
        self.elements = [root]
        self._current = root
        self._open: dict[str, list[Element]] = defaultdict(list)
        self._texts: list[tuple[str, Element]] = []
        self._read(markup)
        self._mark_regions()

    def _read(self, markup: str) -> None:
        position = 0
        while match := MARKUP_PATTERN.search(markup, position):
            self._add_text(markup[position : match.start()])
            position = match.end()
            tag = (match["tag"] or "").lower()
            if match["end"]:
                self._end(tag)
            elif tag in RAW_TEXT_TAGS and not match["attributes"].endswith("/"):
                position = RAW_TEXT_END_PATTERNS[tag].search(markup, position).start()
                if tag == "title" and not self.title:
                    self.title = " ".join(
                        _unescape(markup[match.end() : position]).split()
                    )
            elif tag:
                self._start(tag, match["attributes"])
        self._add_text(markup[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text and not self._current.unread:
            self._texts.append((_unescape(text), self._current))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        if tag in VOID_TAGS or (
            tag not in BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            return
        while tag in BLOCK_TAGS and (
            (box := self._current.box).tag == "p"
            or box.tag in IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close(box)
        parent, (identifiers, is_hidden, is_link) = self._current, _parse_attributes(
            attributes
        )
        element = Element(tag, parent, parent.depth + 1, identifiers)
        element.box = element if tag in BLOCK_TAGS else parent.box
        element.in_link = parent.in_link or is_link
        element.unread = (
            parent.unread
            or tag in IGNORED_TAGS
            or (is_hidden and tag not in ("html", "body"))
        )
        self.elements.append(element)
        self._open[tag].append(element)
        self._current = element

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        # A misplaced inline end tag must not close the enclosing block.
        may_close_blocks = tag in BLOCK_TAGS or tag in IGNORED_TAGS
        if self._open[tag] and (
            may_close_blocks or self._open[tag][-1].box is self._current.box
        ):
            self._close(self._open[tag][-1])

    def _close(self, element: Element) -> None:
        while self._current is not element.parent:
            self._current = self._open[self._current.tag].pop().parent

    def _end_block(self) -> None:
        if not self._texts:
            return
        texts, self._texts = self._texts, []
        if block_text := " ".join("".join(text for text, _ in texts).split()):
            sizes = [
                (size, element)
                for text, element in texts
                if (size := len(text.strip()))
            ]
            link_share = sum(size for size, element in sizes if element.in_link) / sum(
                size for size, _ in sizes
            )
            first = sizes[0][1]
            self.blocks.append(
                Block(
                    block_text,
                    link_share,
                    first if all(other is first for _, other in sizes) else first.box,
                )
            )

    def _mark_regions(self) -> None:
        for block in self.blocks:
            block.element.chars += len(block.text)
        for element in reversed(self.elements[1:]):
            element.parent.chars += element.chars
            element.parent.holds_headline |= element.holds_headline or element.tag in (
                "h1",
                "main",
            )
        for element in self.elements[1:]:
            element.region = _classify_region(
                element, page_chars=self.elements[0].chars
            )


def _classify_region(element: Element, page_chars: int) -> Region:
    parent_region = element.parent.region
    tag = element.tag
    if parent_region is Region.BOILERPLATE or tag in ("html", "body"):
        return parent_region
    tokens = {
        word.lower()
        for word in NAME_WORD_PATTERN.findall(MODIFIER_PATTERN.sub("", element.naming))
    }
    # Exempt article headers, which contain the headline, and a form or "sidebar-layout" that wraps the whole page.
    is_header = tag == "header" or not tokens.isdisjoint(HEADER_WORDS)
    if (
        is_header
        and parent_region is not Region.UNMARKED
        and (parent_region is Region.ARTICLE or element.holds_headline)
    ):
        return parent_region
    is_wrapper = tag == "main" or (
        element.holds_headline and 2 * element.chars > page_chars
    )
    has_boilerplate_hint = (
        tag == "form" or is_header or not tokens.isdisjoint(BOILERPLATE_WORDS)
    )
    if tag in LANDMARK_TAGS or (has_boilerplate_hint and not is_wrapper):
        return Region.BOILERPLATE
    if tag == "article":
        return Region.ARTICLE
    return (
        max(parent_region, Region.MAIN)
        if tag == "main" or not tokens.isdisjoint(MAIN_WORDS)
        else parent_region
    )


def _parse_attributes(attributes: str) -> tuple[str, bool, bool]:
    """Return an element's joined class, id, role and itemprop values, and whether it is hidden and is a link."""
    if not attributes:
        return "", False, False
    values = {
        name.lower(): "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    identifiers = " ".join(
        values[name] for name in ("class", "id", "role", "itemprop") if name in values
    )
    return (
        identifiers,
        "hidden" in values
        or bool(HIDDEN_STYLE_PATTERN.search(values.get("style", ""))),
        "href" in values,
    )


def _unescape(text: str) -> str:
    """Decode character references, first replacing huge out-of-range ones that could exceed Python's int digit limit."""
    return (
        html.unescape(re.sub("&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )
