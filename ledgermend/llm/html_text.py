"""The main text of a web page, found by scoring the page's element tree.

Each text block passes points for its length and commas to the elements around it, less the
share of its characters inside links. The element with the most points is the article; what stands
beside it or the elements around it is kept too, unless it is nearly all links. Menus, headers,
footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are left out by their
tag, role, class or id. Inside an article a class or id must say nothing else, such as "reader-comments",
since many names there are made from headings, such as "related-work".

Character references are decoded, white space inside a block becomes one space, and blocks are
joined in page order by a line feed. A null, empty or textless page has the empty text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from html.parser import HTMLParser

from pyspark.sql import DataFrame

from ledgermend.llm.batches import map_texts

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
DROPPED = frozenset("nav footer aside form script style noscript template iframe object button select textarea svg "
                    "math canvas audio video menu dialog head title".split())
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar".split())
#: Words in a class or id that mark an element as no part of the article.
DROPPED_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices pagination "
    "popup promo promoted related replies reply respond search share sharedaddy sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split())
#: Inside an article, every further word of a class or id must be one of these for it to mark boilerplate.
BESIDE_DROPPED_WORDS = frozenset(
    "area articles bar block bottom box button buttons container content form google group icons inline inner item left "
    "link links list media message outer panel post posts reader readers right row section slot stories text thread top "
    "unit user wrap wrapper".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ROOTS = frozenset("html body main article".split())
#: An open element of the first kind ends where one of the second kind starts.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
            "th": {"td", "th", "tr"}, "option": {"option"}}
WORD = re.compile(r"[A-Za-z]+")
#: A part of the page with this share of its characters in links is a menu.
MENU_LINKS = 0.9


class Element:
    __slots__ = ("tag", "parent", "dropped", "in_article", "points", "chars", "linked")

    def __init__(self, tag: str, parent: Element | None, dropped: bool):
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.in_article = tag == "article" or parent is not None and parent.in_article
        #: Characters of the text inside, and those in links, are complete when the element is closed.
        self.points, self.chars, self.linked = 0.0, 0, 0


class Page(HTMLParser):
    """Collects (element, text, characters in links) for every block of text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.at = Element("html", None, False)
        self.open: Counter[str] = Counter()
        self.blocks: list[tuple[Element, str]] = []
        self.parts: list[str] = []
        self.linked = 0
        self.link: Element | None = None

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                linked, at = min(self.linked, len(text)), self.at
                self.blocks.append((at, text))
                points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked / len(text))
                at.points += points if at.tag not in PARAGRAPHS else 0
                share, above = 1.0, at.parent if at.tag in PARAGRAPHS else None
                while above is not None and share > 0.1:
                    above.points += points * share
                    share, above = share / 2, above.parent
                at.chars += len(text)
                at.linked += linked
            self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in VOID:
            self.parts.append(" ") if tag in ("br", "img") else None
            if tag == "hr":
                self.end_block()
            return
        if tag in INLINE:
            if tag == "a":
                self.link = self.at
            return
        self.end_block()
        if tag in ("html", "body") and self.at.parent is None and tag == self.at.tag:
            return
        ended = ENDED_BY.get(self.at.tag)
        while self.at.parent is not None and (self.at.tag == "p" or ended and tag in ended):
            self.leave()
            ended = ENDED_BY.get(self.at.tag)
        self.at = Element(tag, self.at, self.at.dropped or self.drops(tag, attrs))
        self.open[tag] += 1

    def marked(self, tag: str, name: str, value: str) -> bool:
        """Whether a class or id names boilerplate; ids of headings and of an article's sections do not."""
        if DROPPED_WORDS.isdisjoint(WORD.findall(value)):
            return False
        section, inside = name == "id" and tag == "section", self.at.in_article or tag == "article"
        if name == "id" and tag in HEADINGS or section and inside:
            return False
        return not (inside or section) or any(names_boilerplate(one) for one in value.split())

    def drops(self, tag: str, attrs: list) -> bool:
        if tag in DROPPED:
            return True
        if tag == "header":
            return not self.at.in_article
        if tag in ROOTS and tag != "article":
            return False
        for name, value in attrs:
            value = (value or "").lower()
            if (name in ("class", "id") and self.marked(tag, name, value)
                    or name == "role" and value in DROPPED_ROLES or name == "hidden"
                    or name == "aria-hidden" and value == "true"
                    or name == "style" and "display:none" in value.replace(" ", "")):
                return True
        return False

    def leave(self) -> None:
        if self.link is self.at:
            self.link = None
        left, self.at = self.at, self.at.parent
        self.open[left.tag] -= 1
        self.at.chars += left.chars
        self.at.linked += left.linked

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            if tag == "a":
                self.link = None
            return
        self.end_block()
        if self.open[tag]:
            while self.at.tag != tag:
                self.leave()
            self.leave()

    def handle_data(self, data: str) -> None:
        if not self.at.dropped:
            self.parts.append(data)
            if self.link is not None:
                self.linked += len(data)


PARAGRAPHS = frozenset("p pre blockquote li dd dt td th h1 h2 h3 h4 h5 h6 figcaption".split())


def names_boilerplate(name: str) -> bool:
    """Whether a class or id consists of words for boilerplate and words that often stand beside them."""
    words = set(WORD.findall(name))
    return not words.isdisjoint(DROPPED_WORDS) and words <= DROPPED_WORDS | BESIDE_DROPPED_WORDS


def within(element: Element | None, wanted: Callable[[Element], bool], known: dict[Element, bool]) -> bool:
    """Whether the element or one around it is wanted; ``known`` remembers the answers."""
    path = []
    while element is not None and element not in known:
        path.append(element)
        element = element.parent
    found = element is not None and known[element]
    for one in reversed(path):
        found = known[one] = found or wanted(one)
    return found


def is_link_list(element: Element) -> bool:
    """Whether the element is a list or table made up mostly of links."""
    return element.tag in ("ul", "ol", "table") and element.linked > 0.5 * element.chars


def main_text(html: str) -> str:
    page = Page()
    page.feed(html)
    page.close()
    page.end_block()
    while page.at.parent is not None:
        page.leave()
    around: dict[Element, None] = {}
    for element, _ in page.blocks:
        while element is not None and element not in around:
            around[element] = None
            element = element.parent
    containers = [e for e in around if e.tag not in PARAGRAPHS]
    if not containers:
        return ""
    best = max(containers, key=lambda e: e.points * (1 - e.linked / e.chars))
    above = best
    while above is not None and above.tag != "article":
        above = above.parent
    best = above or best
    path, above = [best], best
    while above.tag not in ROOTS and above.parent is not None:
        above = above.parent
        path.append(above)
    beside = {best.parent} if best.tag == "article" else set(path[1:])
    kept = {best} | {e for e in around if e.parent in beside and e.linked < MENU_LINKS * e.chars
                     and (best.tag != "article" or e.tag == "article")}.difference(path)
    # Without an element around the text, unmarked menus stand among its paragraphs.
    bare, in_kept, in_menu = best.tag in ("html", "body"), {}, {}
    return "\n".join(text for element, text in page.blocks if within(element, kept.__contains__, in_kept)
                     and not (bare and within(element, is_link_list, in_menu)))


def page_texts(pages: DataFrame, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (``page_id``, ``url``) with the page's main ``text`` and its ``n_chars``."""
    def compute(sources: list[str]) -> list[tuple]:
        texts = [main_text(s) for s in sources]
        return [(t, len(t)) for t in texts]

    return map_texts(pages, html, "text string, n_chars long", compute, keep or ["page_id", "url"])
