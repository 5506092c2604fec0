"""Parse HTML into visible text blocks and a tree of block-level elements."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by their role in a page.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd blockquote pre figure figcaption address details summary "
    "table caption thead tbody tfoot tr th".split()
)
_LAYOUT_TAGS = frozenset("main article section div center td form fieldset".split())
_BOILERPLATE_TAGS = frozenset("nav header footer aside menu dialog".split())
_BLOCK_TAGS = PROSE_TAGS | _LAYOUT_TAGS | _BOILERPLATE_TAGS
_IGNORED_TAGS = frozenset(
    "title script style noscript template svg iframe object canvas video audio select button textarea".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}

# Tokens in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb breadcrumbs byline comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot "
    "footer gdpr header login masthead menu menubar modal nav navbar navigation newsletter notice pager pagination "
    "popup promo recommended related replies reply respond search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
# Modifier classes such as "has-sidebar" or "tag-social" do not identify the element's own role.
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
_EMPTY_COMMENT = re.compile(r"<!---?>")
# Eight significant digits already exceed the Unicode range, so longer references can be truncated safely.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """A block-level element. Counts include all descendants."""

    tag: str
    names: tuple[str, ...]
    parent: Element | None
    classes: str = ""
    n_blocks: int = 0
    n_chars: int = 0
    holds_headline: bool = False
    holds_main: bool = False
    in_article: bool = False
    in_furniture: bool = False


@dataclass(frozen=True)
class Block:
    """Contiguous text between block element boundaries, with whitespace collapsed."""

    element: Element
    text: str
    link_chars: int


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return a page's elements and text blocks in document order, tolerating missing or unmatched end tags.

    As in a browser, an unclosed tag or comment extends to the end of the page.
    """
    parser = _BlockParser()
    parser.feed(_normalize_html(html))
    # close() would emit unterminated markup as text and rescan the page for each "<" in it.
    if not _MARKUP_START.match(parser.rawdata):
        parser.close()
    parser.end_block()
    _propagate_counts_up(parser.elements)
    _propagate_flags_down(parser.elements)
    return parser.elements, parser.blocks


def _normalize_html(html: str) -> str:
    """Rewrite markup that browsers accept but ``HTMLParser`` rejects or parses incorrectly."""
    html = html.replace("<![", "<!-[").replace("--!>", "-->")
    return _LONG_CHAR_REFERENCE.sub(r"&#\1", _EMPTY_COMMENT.sub("<!---->", html))


def _propagate_counts_up(elements: list[Element]) -> None:
    for element in reversed(elements[1:]):
        parent = element.parent
        parent.n_blocks += element.n_blocks
        parent.n_chars += element.n_chars
        parent.holds_headline |= element.holds_headline or element.tag == "h1"
        parent.holds_main |= element.holds_main or element.tag == "main"


def _propagate_flags_down(elements: list[Element]) -> None:
    page_chars = elements[0].n_chars
    for element in elements[1:]:
        # A page-wide form or a class such as "sidebar-left" is not boilerplate when it wraps the article.
        wraps_article = element.holds_main or (
            element.holds_headline and 2 * element.n_chars > page_chars
        )
        has_hint = element.tag == "form" or (
            element.tag != "main" and not _BOILERPLATE_NAMES.isdisjoint(element.names)
        )
        is_boilerplate = element.tag in _BOILERPLATE_TAGS or (
            has_hint and not wraps_article
        )
        element.in_furniture = element.parent.in_furniture or is_boilerplate
        is_article = element.tag in ("article", "main") and not element.in_furniture
        element.in_article = element.parent.in_article or is_article


@dataclass(frozen=True)
class _OpenTag:
    tag: str
    element: Element
    is_hidden: bool = False
    is_link: bool = False


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("body", (), None)]
        self.blocks: list[Block] = []
        self._open = [_OpenTag("body", self.elements[0])]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr") and not self._open[-1].is_hidden:
            self._break_line(ends_block=tag == "hr" or self._after_break)
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            return
        names, is_hidden = (
            _parse_names_and_visibility(dict(attrs)) if attrs else ((), False)
        )
        if tag in _BLOCK_TAGS:
            while (
                open_tag := self._open[-1].element.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
            self.end_block()
            element = Element(
                tag, names, self._open[-1].element, dict(attrs).get("class") or ""
            )
            self.elements.append(element)
        else:
            if tag == "a" and self._open[-1].tag == "a":
                self.handle_endtag("a")
            element = self._open[-1].element
            is_code = self._n_open["pre"] or self._n_open["code"]
            is_hidden |= tag in _IGNORED_TAGS or not (
                is_code or _BOILERPLATE_NAMES.isdisjoint(names)
            )
            # Formatting-only tags are not tracked, so their misplaced end tags cannot split a block.
            if not (is_hidden or tag in ("a", "code") or self._n_open[tag]):
                return
        parent = self._open[-1]
        is_link = tag == "a" and any(name == "href" for name, _ in attrs)
        self._open.append(
            _OpenTag(
                tag, element, parent.is_hidden or is_hidden, parent.is_link or is_link
            )
        )
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._n_open[tag]:
            if self._open[-1].tag in _BLOCK_TAGS:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        current = self._open[-1]
        if not current.is_hidden:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if current.is_link else 0
            self._after_break &= data.isspace()

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[-1].element
            element.n_blocks += 1
            element.n_chars += len(text)
            self.blocks.append(Block(element, text, min(self._link_chars, len(text))))
        self._pieces, self._link_chars, self._after_break = [], 0, False

    def _break_line(self, ends_block: bool) -> None:
        if ends_block:
            self.end_block()
        else:
            self._pieces.append(" ")
            self._after_break = True


def _parse_names_and_visibility(
    attributes: dict[str, str | None],
) -> tuple[tuple[str, ...], bool]:
    attr_text = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    names = tuple(
        word.lower() for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", attr_text))
    )
    return names, is_hidden or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
