"""Split an HTML page into text lines with a streaming parser, without building a DOM tree."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser


def _name_set(words: str) -> frozenset[str]:
    return frozenset(words.split())


# HTML element categories. All other elements are treated as inline.
VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
CONTAINER_TAGS = _name_set(
    "article aside body center dialog div footer form header main nav section td"
)
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | _name_set(
        "address blockquote br caption dd details dl dt fieldset figcaption figure hgroup"
    )
    | _name_set(
        "hr html legend li menu ol p pre summary table tbody tfoot th thead tr ul"
    )
)
# Elements whose text is not part of the visible page content.
IGNORED_TAGS = _name_set(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video"
)
# Boilerplate markers: tags, ARIA roles, and words in a class or id.
BOILERPLATE_TAGS = _name_set("aside dialog footer header menu nav")
BOILERPLATE_ROLES = _name_set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search"
)
BOILERPLATE_WORDS = _name_set(
    "ad ads advert adverts advertisement advertising aside banner breadcrumb breadcrumbs byline "
    "comment comments consent cookie cookies copyright foot footer gdpr header masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo related replies reply "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget"
)
# Stems that mark boilerplate even inside compound names such as "commentlist" or "topnav".
BOILERPLATE_STEMS = re.compile(
    "advert|breadcrumb|comment(?!a)|cookie|footer|sidebar|menu$|nav$"
)

# Maps elements with an optional end tag to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Eight digits already exceed the Unicode range, and int() rejects several thousand digits.
_LONG_CHAR_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with its line range and relevant ancestors, which may include itself."""

    tag: str
    name: str = ""
    first_line: int = 0
    end_line: int = 0
    parent: Element | None = None
    block: Element | None = None
    box: Element | None = None
    outer_box: Element | None = None
    article: Element | None = None
    main: Element | None = None
    # Nearest form or element with a boilerplate class or id. Page wrappers sometimes match too.
    suspect: Element | None = None
    is_furniture: bool = False
    is_unseen: bool = False
    is_link: bool = False

    def holds(self, line_idx: int) -> bool:
        """Return whether this element contains the line at ``line_idx``."""
        return self.first_line <= line_idx < self.end_line


@dataclass(slots=True)
class Line:
    """Text between two block boundaries, with link counts and tags seen since the previous line."""

    text: str
    links: int
    link_chars: int
    tags: int
    inline_tags: int
    block: Element


def parse_lines(html: str) -> list[Line]:
    """Return a page's visible lines, with character references decoded and whitespace collapsed."""
    parser = _LineParser()
    # Browsers treat a marked section as a comment, but some HTMLParser versions reject it.
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html).replace("<![", "<! ["))
    parser.close()
    return parser.lines


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        root = Element("")
        root.block = root.box = root
        self.lines: list[Line] = []
        self._open = [root]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._links = self._link_chars = self._tags = self._inline_tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and not self._open[-1].is_unseen:
            self._end_line()
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].block.tag, ()):
            self._leave(self._open[-1].block.tag)
        self._tags += 1
        if tag not in VOID_TAGS:
            self._open.append(self._element(tag, dict(attrs)))
            self._open_tags[tag] += 1
            self._inline_tags += tag not in BLOCK_TAGS
            self._links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._leave(tag)
        elif tag in BLOCK_TAGS:
            self._end_line()

    def handle_data(self, data: str) -> None:
        current = self._open[-1]
        if not current.is_unseen:
            self._pieces.append(data)
            if current.is_link:
                self._link_chars += len(" ".join(data.split()))

    def close(self) -> None:
        """Flush the last line. An unterminated tag or comment is dropped, as in a browser."""
        self.feed("\n")
        self._end_line()
        for element in self._open:
            element.end_line = len(self.lines)

    def _element(self, tag: str, attrs: dict[str, str | None]) -> Element:
        parent = self._open[-1]
        name = f"{attrs.get('class') or ''} {attrs.get('id') or ''}".strip()
        role = attrs.get("role")
        is_suspect = tag == "form" or (
            bool(name) and _is_boilerplate_name(tag, name, parent)
        )
        element = Element(
            tag, name, first_line=len(self.lines), parent=parent, outer_box=parent.box
        )
        element.block = (
            element if tag in BLOCK_TAGS or tag in IGNORED_TAGS else parent.block
        )
        element.box = element if tag in CONTAINER_TAGS else parent.box
        is_article = tag == "article" or attrs.get("itemprop") == "articleBody"
        element.article = parent.article or (element if is_article else None)
        element.main = element if "main" in (tag, role) else parent.main
        element.suspect = element if is_suspect else parent.suspect
        is_article_header = tag == "header" and parent.article is not None
        is_landmark = (
            tag in BOILERPLATE_TAGS and not is_article_header
        ) or role in BOILERPLATE_ROLES
        element.is_furniture = parent.is_furniture or is_landmark
        is_hidden = "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style") or "")
        is_inline_boilerplate = is_suspect and tag in ("a", "ins", "span")
        element.is_unseen = bool(
            parent.is_unseen
            or tag in IGNORED_TAGS
            or is_hidden
            or is_inline_boilerplate
        )
        element.is_link = parent.is_link or (tag == "a" and "href" in attrs)
        return element

    def _leave(self, tag: str) -> None:
        """Close the innermost ``tag`` and its open descendants; inline tags never close a block."""
        while (
            tag in BLOCK_TAGS
            or tag in IGNORED_TAGS
            or self._open[-1].tag not in BLOCK_TAGS
        ):
            if self._open[-1].tag in BLOCK_TAGS:
                self._end_line()
            element = self._open.pop()
            element.end_line = len(self.lines)
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            counts = self._links, self._link_chars, self._tags, self._inline_tags
            self.lines.append(Line(text, *counts, self._open[-1].block))
            self._tags = 0
        self._pieces.clear()
        self._links = self._link_chars = self._inline_tags = 0


def _is_boilerplate_name(tag: str, name: str, parent: Element) -> bool:
    if tag in ("html", "body", "main") or tag in HEADING_TAGS:
        return False
    words = {word.lower() for word in _NAME_WORD.findall(name)}
    if parent.article:
        words.discard("header")
    return any(
        word in BOILERPLATE_WORDS or BOILERPLATE_STEMS.search(word) for word in words
    )
