"""Parse HTML into text lines, removing boilerplate that can be identified from the markup.

Adverts, comments and many menus vary from page to page, so comparing pages cannot detect them.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by layout and purpose.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
PROSE_TAGS = frozenset(
    "blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address article aside body br caption center details dialog div dl fieldset figure footer form head header "
    "hgroup hr html main menu nav ol section summary table title tr ul".split()
)
IGNORED_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog discussion footer gdpr header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply search share sidebar social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
# Allowlist for names such as "has-sidebar" or "entry-header", which contain a keyword but are not boilerplate.
ALLOWED_NAME_PATTERN = re.compile(
    r"(has|with|no|tag|category)[-_].*|.*[-_]enabled|(article|entry|post|story)[-_]*header"
)
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{20,};?")


class Page(NamedTuple):
    """A parsed page. `is_prose` flags the lines that are paragraphs or headings inside article markup."""

    headline: str
    lines: list[str]
    is_prose: list[bool]


def parse_page(html: str | None) -> Page:
    """Parse HTML into one line per content block, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    parser.feed(OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html or ""))
    # An empty comment terminates any unfinished tag or comment, which would otherwise take quadratic time to parse.
    parser.feed("<!---->")
    parser.close()
    _mark_content(parser.elements, parser.blocks)
    headline = " ".join(
        block.text for block in parser.blocks if block.element.tag in ("title", "h1")
    )
    content = [
        block
        for block in parser.blocks
        if block.element.is_content and (block.is_prose or not block.is_link)
    ]
    return Page(
        headline,
        [block.text for block in content],
        [block.is_prose for block in content],
    )


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: "_Element | None"
    in_article: bool = False
    is_furniture: bool = False
    is_content: bool = False
    has_headline: bool = False
    chars: int = 0


class _Block(NamedTuple):
    text: str
    element: _Element
    is_link: bool

    @property
    def is_prose(self) -> bool:
        return self.element.in_article and self.element.tag in PROSE_TAGS


class _OpenTag(NamedTuple):
    """An open tag, the block element its text belongs to, and whether that text is skipped."""

    name: str
    element: _Element
    is_skipped: bool


class _BlockParser(HTMLParser):
    """An HTML parser that collects block elements and their text, implicitly closing unclosed tags."""

    def __init__(self):
        super().__init__()
        self.elements = [_Element("", None)]
        self.blocks = []
        self._open = [_OpenTag("", self.elements[0], False)]
        self._open_tags = Counter()
        self._parts, self._link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and not self._open[-1].is_skipped:
            self._end_block()
            if tag not in VOID_TAGS:
                self.handle_endtag("p")
                if tag in PROSE_TAGS and tag == self._open[-1].element.tag:
                    self.handle_endtag(tag)
        if tag in VOID_TAGS:
            return
        _, element, is_skipped = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        is_boilerplate = _is_boilerplate(tag, attributes, element.in_article)
        if is_skipped or tag not in BLOCK_TAGS:
            is_skipped |= is_boilerplate
        else:
            in_article = (
                element.in_article
                or tag == "article"
                or attributes.get("itemprop") == "articleBody"
            )
            element = _Element(
                "main" if attributes.get("role") == "main" else tag,
                element,
                in_article,
                is_boilerplate,
            )
            self.elements.append(element)
        self._open.append(_OpenTag(tag, element, is_skipped))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            closed_tag, _, is_skipped = self._open[-1]
            if closed_tag in BLOCK_TAGS and not is_skipped:
                self._end_block()
            self._open.pop()
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_skipped:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._open_tags["a"] else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do; the standard parser would raise an error."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    _Block(
                        text, self._open[-1].element, 2 * self._link_chars > len(text)
                    )
                )
            self._parts, self._link_chars = [], 0


def _is_boilerplate(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    """Return whether an element is boilerplate. Headers inside an article are exempt, as they contain its headline."""
    indicators = {tag} & BOILERPLATE_TAGS
    if attributes and tag not in ("html", "body", "main"):
        if "hidden" in attributes or HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        ):
            return True
        names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
        names = " ".join(
            name
            for name in names.split()
            if not ALLOWED_NAME_PATTERN.fullmatch(name.lower())
        )
        indicators |= BOILERPLATE_KEYWORDS.intersection(
            map(str.lower, NAME_PART_PATTERN.findall(names))
        )
    return tag in IGNORED_TAGS or bool(
        indicators - {"header"} if in_article else indicators
    )


def _accumulate_text_stats(elements: list[_Element], blocks: list[_Block]) -> None:
    """Aggregate the blocks' non-link text lengths and headline flags up the element tree.

    The headlines are the `h1` blocks, or the `h2` blocks if there is no `h1`.
    """
    top_heading = min(
        {block.element.tag for block in blocks} & {"h1", "h2"}, default="h1"
    )
    for element in elements:
        element.chars, element.has_headline = 0, False
    for block in blocks:
        block.element.chars += 0 if block.is_link else len(block.text)
        block.element.has_headline = block.element.tag == top_heading
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.has_headline |= element.has_headline


def _mark_content(elements: list[_Element], blocks: list[_Block]) -> None:
    """Mark the article's non-boilerplate elements as content.

    Falls back to the innermost element that contains the headline and most of the text.
    """
    root = elements[0]

    def contains_main_content(element: _Element) -> bool:
        return (
            element.has_headline
            and element.tag not in PROSE_TAGS
            and 2 * element.chars > root.chars
        )

    _accumulate_text_stats(elements, blocks)
    for element in elements[1:]:
        element.is_furniture = element.parent.is_furniture or (
            element.is_furniture and not contains_main_content(element)
        )
    _accumulate_text_stats(
        elements, [block for block in blocks if not block.element.is_furniture]
    )
    articles = [
        element
        for element in elements[1:]
        if element.in_article and not element.parent.in_article
    ]
    regions = (
        [article for article in articles if article.has_headline]
        or [article for article in articles if 4 * article.chars > root.chars]
        or [
            element
            for element in elements
            if contains_main_content(element)
            or (element.tag == "main" and element.chars)
        ][-1:]
    )
    if regions and not any(region.has_headline for region in regions):
        preceding = elements[: elements.index(regions[0])]
        regions += [
            element
            for element in preceding
            if element.tag == "h1" and element.has_headline
        ][-1:]
    for region in regions or [root]:
        region.is_content = True
    for element in elements[1:]:
        element.is_content |= element.parent.is_content and not element.is_furniture
