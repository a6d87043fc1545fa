"""Text lines of an HTML page, each with the kind of place it stands in."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

ARTICLE, OTHER, FURNITURE = "article", "other", "furniture"

#: Elements without text for readers.
_SILENT = frozenset("head script style template noscript svg math iframe object select textarea button".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin and end a block of text.
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
#: Elements and roles that hold navigation, notices and the like.
_FURNITURE = frozenset("nav footer aside form dialog menu header".split())
_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu form".split())
#: Words in class and id attributes that name such a part of a page.
_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer masthead menu nav navbar navigation newsletter notice popup promo promotion related reply replies share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)


#: Place of lines in an article inside furniture: how many elements of furniture are around it, and its number.
_Wrapped = tuple[int, int]


def _is_furniture(tag: str, attributes: dict[str, str | None]) -> bool:
    if tag in ("html", "body"):
        return False
    names = re.split(r"[^a-z]+", f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower())
    return tag in _FURNITURE or attributes.get("role") in _ROLES or not _NAMES.isdisjoint(names)


class _Reader(HTMLParser):
    """Collects lines. ``open`` holds the open elements with their attributes and the place outside each of them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str | _Wrapped, str]] = []
        self.text: list[str] = []
        self.place: str | _Wrapped = OTHER
        self.wrapped = 0
        self.silent = 0
        self.open: list[tuple[str, dict[str, str | None], str | _Wrapped]] = []
        self.counts: dict[str, int] = {}

    def end_line(self) -> None:
        if line := " ".join("".join(self.text).split()):
            self.lines.append((self.place, line))
        self.text.clear()

    def move_to(self, place: str | _Wrapped) -> None:
        if place != self.place:
            self.end_line()
            self.place = place

    def place_in(self, tag: str, attributes: dict[str, str | None]) -> str | _Wrapped:
        in_article = self.place not in (OTHER, FURNITURE)
        if tag == "main" or attributes.get("role") == "main":
            return ARTICLE
        if tag == "article" or attributes.get("role") == "article":
            if self.place != FURNITURE:
                return self.place if in_article else ARTICLE
            if any(outside not in (OTHER, FURNITURE) for _, _, outside in self.open):
                return FURNITURE  # such as a reader's comment below an article
            self.wrapped += 1
            return sum(_is_furniture(outer, given) for outer, given, _ in self.open), self.wrapped
        if self.place == FURNITURE or (tag == "header" and in_article):  # an article's own heading
            return self.place
        return FURNITURE if _is_furniture(tag, attributes) else self.place

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            self.end_line()
            self.leave("p")  # a block ends an open paragraph
        elif tag == "br":
            self.text.append(" ")
        if tag in _VOID:
            return
        attributes = dict(attrs)
        place = self.place_in(tag, attributes)
        self.open.append((tag, attributes, self.place))
        self.counts[tag] = self.counts.get(tag, 0) + 1
        self.silent += tag in _SILENT
        self.move_to(place)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.end_line()
        self.leave(tag)

    def leave(self, tag: str) -> None:
        """Close the innermost open ``tag`` and what was left open inside it; a stray end tag does nothing."""
        while self.counts.get(tag):
            inner, _, outside = self.open.pop()
            self.counts[inner] -= 1
            self.silent -= inner in _SILENT
            self.move_to(outside)
            if inner == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.text.append(data)


def _wrapped_articles(lines: list[tuple[str | _Wrapped, str]]) -> int | None:
    """How deep in furniture the page's own articles stand; None if those in furniture are teasers or comments.

    A name such as "with-sidebar" can belong to a wrapper around the whole page. So
    a page without any other article has its own in furniture if one of them is
    longer than all loose text; those with the least furniture around them count.
    """
    if any(place == ARTICLE for place, _ in lines):
        return None
    sizes: Counter[str | _Wrapped] = Counter()
    for place, text in lines:
        sizes[place] += len(text)
    depth = min((place[0] for place in sizes if isinstance(place, tuple)), default=None)
    longest = max((n for place, n in sizes.items() if isinstance(place, tuple) and place[0] == depth), default=0)
    return depth if longest > sizes[OTHER] else None


def page_lines(html: str | None) -> list[tuple[str, str]]:
    """(place, text) of every block of text, white space collapsed, in page order.

    ARTICLE marks lines inside a declared article or main element, FURNITURE
    lines inside menus, headers, footers, sidebars, forms, adverts, notices and
    comments, OTHER the rest. A null page has no lines.
    """
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.end_line()
    if not reader.wrapped:
        return reader.lines
    own = _wrapped_articles(reader.lines)
    return [
        ((ARTICLE if place[0] == own else FURNITURE) if isinstance(place, tuple) else place, text)
        for place, text in reader.lines
    ]
