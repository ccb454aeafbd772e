"""Extract a page's main text by its text-to-tag ratio.

A streaming parser cuts the page into lines at block elements. Each line's ratio of text to tags is
smoothed over its neighbours, and lines above the page's spread form the content regions. A region
takes in all lines of the element that holds it, so short paragraphs of an article stay. Regions
around it stay too, however short, unless most of their text is links.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold regions, and others that begin a new line.
HOLDERS = frozenset("article body div main section td".split())
LINES = HOLDERS | frozenset(
    "address blockquote caption dd dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html li ol p pre "
    "summary details table tbody tfoot th thead tr ul".split()
)
#: Elements that never hold main text: what stands on both sides of one is the same line. Others hold
#: none unless they lie around it.
SILENT = frozenset("button canvas iframe noscript object option script select style svg template textarea title".split())
ASIDES = frozenset("aside dialog footer form head header menu nav".split())
#: Words in a class or id, and roles, that mark the same kinds of element.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertisements banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disclaimer disqus footer form gdpr header masthead menu modal nav navbar navigation newsletter "
    "notice notices pagination popup promo promotion recommended related replies respond share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that may stand beside those in a name, such as ``top-menu``. With any other word, as in
#: ``no-sidebar`` or ``ad-free``, the name says something else.
PLACE_WORDS = frozenset(
    "area articles bar block bottom box button buttons by container global google group icons inline inner item items "
    "law left links list main media mobile module outer page panel post posts primary reader readers right row "
    "secondary section site slot sticky stories sub title top unit user users wrap wrapper".split()
)
#: Asides that can be longer than the main text.
LONG_ASIDES = frozenset("aside comment comments dialog disqus footer header menu nav replies respond".split())
ASIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu navigation search".split())
#: Start tags that end an open element of the same kind, or a paragraph.
_SIBLINGS = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}}
_WORD = re.compile(r"[a-z]{2,}")
#: Letters of a class or id that are looked at for known words joined together.
JOINED_LETTERS = 40
#: Asides inside each other that are told apart. Those further in count as part of the last.
ASIDE_LEVELS = 50
#: The beginning of a tag, comment or declaration.
_MARKUP = re.compile(r"<[A-Za-z/!?]")
#: Weights of a line's neighbours, up to two lines away.
KERNEL = np.exp(-0.5 * np.arange(-2, 3) ** 2)
#: Characters a tag that make a line text whatever else the page holds. Higher ratios count as this
#: one, so that long paragraphs don't raise the level for others.
CLEAR_RATIO = 100


@lru_cache(maxsize=1 << 14)
def name_parts(word: str) -> frozenset[str]:
    """The known words that make up a word of a name, such as comment and list in ``commentlist``; the
    word itself if it is not made of them."""
    known = ASIDE_NAMES | PLACE_WORDS
    if word not in known and len(word) <= JOINED_LETTERS:
        for cut in range(len(word) - 2, 1, -1):
            if word[:cut] in known and (rest := name_parts(word[cut:])) <= known:
                return rest | {word[:cut]}
    return frozenset({word})


def aside_words(tag: str, attrs: list[tuple[str, str | None]]) -> set[str]:
    """What marks an element as a menu, advert, notice, form or the like; empty for others."""
    if tag in ASIDES:
        return {tag}
    if tag in ("html", "body") or not attrs:
        return set()
    named = {k: v or "" for k, v in attrs}
    found = {"hidden"} & named.keys() | {named.get("role", "").lower()} & ASIDE_ROLES
    for name in f"{named.get('class', '')} {named.get('id', '')}".lower().split():
        words = {part for word in _WORD.findall(name) for part in name_parts(word)}
        if words <= ASIDE_NAMES | PLACE_WORDS:
            found |= words & ASIDE_NAMES
    return found


@dataclass
class Line:
    """Text between two block tags, the tags inside it, and the elements that hold it.

    ``asides`` are the elements around it that are marked as asides, from the outermost.
    """

    holder: int
    asides: tuple[int, ...]
    tags: int = 1
    linked: int = 0  # characters in links
    parts: list[str] = field(default_factory=list)

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


class LineParser(HTMLParser):
    """Collects a page's lines. Elements that are never closed end with the one around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.asides: list[set[str]] = []
        self.articles: dict[int, tuple[str, tuple[int, ...]]] = {}  # tag and asides of each holder
        self._open: list[tuple[str, int, tuple[int, ...]]] = [("", 0, ())]  # tag, holder, asides
        self._holders = 0
        self.parents: dict[int, int] = {}  # the holder around each holder
        self._in_link = False
        self._silent_at = 0  # place in _open of a silent element that is open
        self._new_line()

    def _new_line(self) -> None:
        _, holder, asides = self._open[-1]
        self.lines.append(Line(holder, asides))

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i)

    def read(self, page: str) -> None:
        """Parse a whole page. A comment that is never closed runs to its end. A tag whose quotes are
        never closed ends at its first bracket, and one without a bracket is no text."""
        self.feed(page)
        while not self.cdata_elem and _MARKUP.match(self.rawdata):
            rest = self.rawdata.partition(">")[2]
            is_comment, self.rawdata = self.rawdata.startswith("<!--"), ""
            if is_comment:
                break
            self.feed(rest)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag == "body":
            self._open[1:], self._silent_at = [], 0
        if tag in SILENT or self._silent_at:
            if tag not in VOID:
                self._silent_at = self._silent_at or len(self._open)
                self._open.append((tag, *self._open[-1][1:]))
            return
        block = tag in LINES or tag in ASIDES
        if block:
            ends = _SIBLINGS.get(tag, set()) | {"p"}
            while self._open[-1][0] in ends or self._open[-1][0] and self._open[-1][0] not in LINES | ASIDES:
                self._open.pop()
        if tag not in VOID:
            _, parent, asides = self._open[-1]
            holder = parent
            marks = aside_words(tag, attrs)
            if marks and len(asides) < ASIDE_LEVELS:
                asides = (*asides, len(self.asides))
                self.asides.append(marks)
            in_article = holder < 0
            if tag in ("article", "main") and not in_article:
                self._holders += 1
                holder = -self._holders  # all of an article is one region
                self.articles[holder] = tag, asides
            elif tag in HOLDERS and not in_article:
                self._holders += 1
                holder = self._holders
                self.parents[holder] = parent
            if block or marks:
                self._open.append((tag, holder, asides))
        if block or self.lines[-1].asides != self._open[-1][2]:
            self._continue(block)
        self.lines[-1].tags += 1
        self._in_link |= tag == "a"
        if tag == "br":
            self.lines[-1].parts.append(" ")

    def _continue(self, block: bool) -> None:
        """Begin a line, or go on with the block's line after an inline advert."""
        self._new_line()
        if not block and len(self.lines) > 2:
            before, advert, now = self.lines[-3:]
            if before.asides == now.asides == advert.asides[:-1] != advert.asides:
                self.lines[-1] = before

    def handle_endtag(self, tag):
        at = next((i for i in range(len(self._open) - 1, 0, -1) if self._open[i][0] == tag), 0)
        if at:
            del self._open[at:]
        if self._silent_at >= len(self._open):
            self._silent_at = 0
            if tag in SILENT:
                return
        if self._silent_at:
            return
        block = tag in LINES or tag in ASIDES
        if block or self.lines[-1].asides != self._open[-1][2]:
            self._continue(block)
        self.lines[-1].tags += 1
        self._in_link &= tag != "a"

    def handle_data(self, data):
        if self._silent_at:
            return
        self.lines[-1].parts.append(data)
        if self._in_link:
            self.lines[-1].linked += len(data)


def _around_main_text(parser: LineParser, lines: list[Line], sizes: list[int]) -> set[int]:
    """The elements marked as asides that hold the page's article, or all of its text.

    The page's article is its main element, or else the longest of the articles with the fewest
    asides around them, unless there is more text around it. Comments and teasers can be articles too.
    Without one, an aside lies around the text if nothing but links and other asides is outside it.
    """
    own: Counter = Counter()
    free: Counter = Counter()
    for line, size in zip(lines, sizes):
        own[line.holder if line.holder < 0 else 0, line.asides] += size
        free[line.asides] += max(0, size - line.linked)
    levels: Counter = Counter()
    for (_, asides), size in own.items():
        levels[asides] += size
    ranked = [(tag == "main", -len(asides), own[holder, asides], holder) for holder, (tag, asides) in parser.articles.items() if own[holder, asides]]
    article, around = 0, set()
    if ranked:
        is_main, _, size, holder = max(ranked)
        asides = parser.articles[holder][1]
        if is_main or size > sum(levels[asides[:i]] for i in range(len(asides))):
            article, around = holder, set(asides)
    for (holder, asides), size in own.items():
        is_most = asides and holder == article and 2 * size > sum(sizes)
        is_all = not any(free[asides[:i]] for i in range(len(asides)) if not around.issuperset(asides[: i + 1]))
        if is_most and is_all and LONG_ASIDES.isdisjoint(parser.asides[asides[-1]]):
            around |= set(asides)
    return around


def _beside(lines: list[Line], texts: list[str], regions: set[int]) -> set[int]:
    """The regions with more text outside links than in them, if ``regions`` has any of their kind:
    articles, or parts of a page without one."""
    free: Counter = Counter()
    for line, text in zip(lines, texts):
        if text:
            free[line.holder] += len(text) - 2 * line.linked
    kinds = {holder < 0 for holder in regions}
    return {holder for holder, size in free.items() if size > 0 and (holder < 0) in kinds}


def main_text(html: str | None) -> str:
    """The page's main text: its blocks in page order, joined by an empty line."""
    if not html:
        return ""
    parser = LineParser()
    parser.read(html)
    lines = list({id(line): line for line in parser.lines}.values())
    texts = [line.text for line in lines]
    if parser.asides:
        around = _around_main_text(parser, lines, [len(text) for text in texts])
        texts = [text if around.issuperset(line.asides) else "" for text, line in zip(texts, lines)]
    ratio = np.array([len(text) / line.tags for text, line in zip(texts, lines)])
    around = np.convolve(np.ones(len(ratio)), KERNEL)[2:-2]
    smooth = np.convolve(np.minimum(ratio, CLEAR_RATIO), KERNEL)[2:-2] / around
    content = ((smooth >= min(smooth.std(), smooth.max())) | (ratio >= CLEAR_RATIO)) & (ratio > 0)
    if not content.any():
        content = ratio == ratio.max()
    regions = {line.holder for line, chosen in zip(lines, content) if chosen}
    regions |= _beside(lines, texts, regions)
    return "\n\n".join(text for text, line in zip(texts, lines) if text and line.holder in regions)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html): ``page_id, url, text, n_chars``.

    Character references are decoded, and white space inside a block becomes one blank. Menus,
    headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are
    left out, but not an element around the page's article or all of its text. NULL, empty and
    text-free pages give an empty text. Repeated rows are extracted each, other columns are ignored,
    and an empty table gives an empty result.
    """

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) for page in pages], dtype="object")

    found = pages.select("page_id", "url", extracted("html").alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
