"""Main text of web pages as the highest-scoring stretch of their tokens.

A page is a sequence of words and tags. Words score above zero and tags below, by weights learned
from labelled pages; the stretch with the largest sum is the article (Pasternack and Roth, 2009), and
a linear scan finds it. Pages that mark their article up as such serve as labelled pages. Short headlines, lists and closing lines at its ends score too little to be
reached, so the rest of the element that holds the article is taken as well. Parts that a page itself
marks as something else (menus, footers, forms, scripts, adverts and so on) score by a weight of their
own and never enter the text.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Elements whose content is not text of the page.
HIDDEN = frozenset("script style noscript template svg math iframe object canvas audio video head select textarea title".split())
RAW = frozenset("script style noscript template iframe textarea title".split())
# Elements that frame an article.
FRAME = frozenset("nav header footer aside form menu dialog button fieldset".split())
# Elements that can hold an article.
HOLDER = frozenset("article main section div".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split()
)
# Words of class names, ids and roles that name something around the article.
AROUND = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion nav navbar navigation menu breadcrumb breadcrumbs "
    "sidebar footer masthead comment comments disqus reply replies respond related recommended share sharing social cookie "
    "cookies consent popup modal newsletter subscribe signup login toolbar pagination pager complementary contentinfo".split()
)
# These name it only where no word of the article stands beside them, as in "story-banner".
AROUND_ALONE = frozenset("banner header side search notice widget widgets".split())
ARTICLE = frozenset("article content main post entry story body text page".split())
# Words that say nothing, but occur in names written as one word, such as "commentlist".
FILLING = frozenset(
    "list box area section form left right top bottom wrap wrapper container block posts articles stories thread item items links site "
    "user reader blog bar inner outer primary secondary".split()
)
# Names that begin or end with these tell a state or subject of the article, such as "comments-open".
STATE = frozenset("has with without no is category tag type status format open closed enabled disabled".split())
KNOWN = AROUND | AROUND_ALONE | ARTICLE | FILLING
PART = re.compile("|".join(sorted(KNOWN, key=len, reverse=True)))
WHOLE = re.compile(f"(?:{PART.pattern})+")
SPLIT = re.compile(r"[^A-Za-z]+|(?<=[a-z])(?=[A-Z])")
HEADING = frozenset("h1 h2 h3 h4 h5 h6".split())

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)|"
    r"<(?P<close>/?)(?P<tag>[A-Za-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)",
    re.S,
)
NAMED = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""")
SPACE = re.compile(r"\s+")


@dataclass(eq=False)
class Element:
    """An element that breaks the text, with the one around it."""

    tag: str = ""
    around: Element | None = None


@dataclass
class Block:
    """Text between two breaks of a page, with what stands in front of it and the element around it.

    ``plain`` tells that some of the text is not in links.
    """

    tags: list[str] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    framed: bool = False
    element: Element = field(default_factory=Element)
    plain: bool = False

    @cached_property
    def text(self) -> str:
        return SPACE.sub(" ", html.unescape("".join(self.parts))).strip()

    @cached_property
    def size(self) -> int:
        """Number of words."""
        return self.text.count(" ") + 1 if self.text else 0


def _words(name: str) -> list[str]:
    """The words of a name; one written as a single word is taken apart if all of it is known."""
    words = []
    for part in filter(None, SPLIT.split(name)):
        part = part.lower()
        words += PART.findall(part) if part not in KNOWN and len(part) < 40 and WHOLE.fullmatch(part) else [part]
    return words


@lru_cache(maxsize=10_000)
def _named(names: str) -> str:
    """What the names of an element make it: "around" the article, the article's own "header", or ""."""
    found = [w for n in names.split() if (w := _words(n)) and w[0] not in STATE and w[-1] not in STATE]
    article = any(ARTICLE.issuperset(w) for w in found)
    kind = ""
    for words in map(frozenset, found):
        if article and "sidebar" in words and words & {"left", "right"}:
            continue  # the layout of the element that holds the article
        if words & AROUND:
            return "around"
        alone = words & AROUND_ALONE
        if "header" in alone and words & ARTICLE:
            kind = "header"
        elif alone and not article and not words & ARTICLE and (alone - {"widget", "widgets"} or words <= KNOWN):
            return "around"
    return kind


def _kind(tag: str, attributes: str, in_article: bool) -> str:
    if tag == "header" and in_article:
        return "header"
    if tag in FRAME:
        return "around"
    if tag in ("body", "html", "main") or tag in HEADING or "=" not in attributes:
        return ""
    names = " ".join(m[1].strip("\"'") for m in NAMED.finditer(attributes))
    if tag == "article":  # its names often tell what it is about
        return "around" if any(KNOWN.issuperset(w) and AROUND & set(w) for w in map(_words, names.split())) else ""
    return _named(names) if names else ""


class _Open:
    """The open elements of a page, and whether one of them sets its content apart."""

    def __init__(self):
        self.stack: list[tuple[str, str, int]] = []
        self.count = Counter()
        self.framed = self.headers = self.form = 0
        self.element = Element()

    def push(self, tag: str, kind: str) -> None:
        if tag == "p" and self.stack and self.stack[-1][0] == "p":
            self.pop()
        if tag in ("main", "article") and not kind and self.framed == self.count["form"] == 1:
            self.stack[self.form] = ("form", "", 0)  # a form around the whole page sets nothing apart
            self.framed = 0
        if tag == "form":
            self.form = len(self.stack)
        frame = int(kind != "")
        if tag in HEADING and self.framed == self.headers == 1:
            frame = -1  # a headline in the article's own header is part of the article
        self.stack.append((tag, kind, frame))
        self.count[tag] += 1
        self.framed += frame
        self.headers += kind == "header"
        self.element = Element(tag, self.element)

    def pop(self) -> str:
        tag, kind, frame = self.stack.pop()
        self.count[tag] -= 1
        self.framed -= frame
        self.headers -= kind == "header"
        self.element = self.element.around
        return tag

    def close(self, tag: str) -> None:
        while self.count[tag] and self.pop() != tag:
            pass


def blocks(page: str) -> Iterator[Block]:
    """The page's blocks in order. Unclosed elements end with the element around them."""
    open_, unclosed = _Open(), set()
    now, at, link = Block(element=open_.element), 0, False
    while at < len(page):
        m = TOKEN.search(page, at)
        part = page[at : m.start() if m else len(page)]
        if part:
            now.parts.append(part)
            now.plain |= not link and not part.isspace()
        if not m:
            break
        at = m.end()
        if not m["tag"]:
            continue
        tag, attributes = m["tag"].lower(), m["attributes"]
        if tag in HIDDEN and not m["close"]:
            if not attributes.endswith("/") and tag not in unclosed:
                end = re.compile(rf"</{tag}\s*+>", re.I).search(page, at)
                if end:
                    at = end.end()
                elif tag in RAW:  # hides the rest
                    at = len(page)
                else:
                    unclosed.add(tag)
            continue
        kind = "" if m["close"] or tag == "a" else _kind(tag, attributes, open_.count["article"] > 0)
        if tag in INLINE and not kind and not open_.count[tag]:
            now.tags.append(m["close"] + tag)
            link = not m["close"] if tag == "a" else link
            continue
        now.framed = open_.framed > 0
        yield now
        if m["close"]:
            open_.close(tag)
        elif tag not in VOID and not attributes.endswith("/"):
            open_.push(tag, kind)
        now = Block([m["close"] + tag], element=open_.element)
    now.framed = open_.framed > 0
    yield now


Weights = dict[str, float]
WORD, FRAMED = "word", "framed word"

# Weights of tags that the labelled pages lack.
DEFAULT_WEIGHTS: Weights = {
    WORD: 1.0, FRAMED: -0.1, "li": -1.0, "/li": -1.0, "ul": -2.0, "/ul": -1.0, "a": -1.0, "/a": -0.5, "div": -0.5, "/div": -0.5,
    "td": -0.5, "tr": -0.5, "table": -1.0, "input": -3.0, "option": -3.0, "body": -1.0, "/body": -1.0,
}
# A tag never outweighs more words than this.
HEAVIEST = 3.0
# Labelled pages that the weights are learned from, and how many must have a tag for it to count.
SAMPLE, SUPPORT = 2_000, 5


def marked_article(page: str) -> str | None:
    """The text of the page's only article element, or None if it has none or several."""
    inside: dict[Element | None, Element | None] = {None: None}
    lines: dict[Element, list[str]] = {}
    for b in blocks(page):
        path, e = [], b.element
        while e not in inside:
            path.append(e)
            e = e.around
        for e in reversed(path):
            inside[e] = inside[e.around] or (e if e.tag == "article" else None)
        if (article := inside[b.element]) and not b.framed and b.text:
            lines.setdefault(article, []).append(b.text)
    return "\n".join(*lines.values()) if len(lines) == 1 else None


def learn_weights(pages: DataFrame, page: str = "html", text: str | None = "text", support: int = SUPPORT) -> Weights:
    """Weights from labelled pages: how much likelier a word or tag is inside the main text than outside.

    ``text`` names the column with a page's main text; if it is None, pages with a single article element
    label themselves and others are left out. Counts are added up by Spark, and only a number for each
    tag on at least ``support`` pages comes back. A word scores 1 and a tag from -3 to 0; tags that
    the pages lack keep their default, as do all without labelled pages.
    """

    @F.pandas_udf("array<struct<feature: string, inside: long, outside: long>>")
    def labelled(sources: pd.Series, texts: pd.Series) -> pd.Series:
        def one(source: str | None, wanted: str | None) -> list[dict]:
            wanted = wanted if text else marked_article(source or "")
            if not source or not wanted:
                return []
            lines, counts, tags = set(wanted.split("\n")), (Counter(), Counter()), []
            for b in blocks(source):
                tags += b.tags
                if b.text:  # tags count with the text that follows them
                    side = counts[b.framed or b.text not in lines]
                    side.update(tags)
                    side[WORD] += b.size
                    tags = []
            counts[1].update(tags)
            return [{"feature": f, "inside": counts[0][f], "outside": counts[1][f]} for f in counts[0] | counts[1]]

        return pd.Series([one(p, t) for p, t in zip(sources, texts, strict=True)])

    wanted = F.col(text) if text else F.lit(None)
    found = pages.select(F.explode(labelled(F.col(page).cast("string"), wanted.cast("string"))).alias("x")).groupBy("x.feature")
    counts = found.agg(F.sum("x.inside").alias("inside"), F.sum("x.outside").alias("outside"), F.count("*").alias("pages"))
    counts = counts.where(F.col("pages") >= support).collect()
    n_in, n_out = sum(r.inside for r in counts) + 1, sum(r.outside for r in counts) + 1
    odds = {r.feature: math.log((r.inside + 1) / n_in) - math.log((r.outside + 1) / n_out) for r in counts}
    word = max(odds.pop(WORD, 1.0), 0.1)
    return DEFAULT_WEIGHTS | {f: max(min(w / word, 0.0), -HEAVIEST) for f, w in odds.items()}


def sample_pages(pages: DataFrame, key: list[str], sample: int = SAMPLE) -> DataFrame:
    """About ``sample`` of the pages, chosen by the hash of their ``key``; all, if there are fewer."""
    share = F.pmod(F.xxhash64(*key), F.lit(1 << 40))
    return pages.where(share < int((1 << 40) * min(1.0, sample / max(pages.count(), 1))))


def main_text(page: str, weights: Weights = DEFAULT_WEIGHTS) -> str:
    """The blocks of the highest-scoring stretch and of the element that holds it, one a line.

    Blocks set apart by the page are left out, and so are those beyond the stretch that are only links.
    """
    found = list(blocks(page))
    best = total = 0.0
    start, span = 0, (0, 0)
    for k, b in enumerate(found):
        total += b.size * weights[FRAMED] if b.framed else b.size * weights[WORD] + sum(weights.get(t, 0.0) for t in b.tags)
        if total <= 0:
            total, start = 0.0, k + 1
        elif total >= best:
            best, span = total, (start, k + 1)
    held = _held(found, span)
    return "\n".join(
        b.text for k, b in enumerate(found) if not b.framed and (span[0] <= k < span[1] or b.plain and b.element in held) and b.text
    )


def _held(found: list[Block], span: tuple[int, int]) -> set[Element]:
    """The innermost element with most words of the stretch, or the article around it, and all within."""
    size = {b.element: 0 for b in found}
    for b in found[slice(*span)]:
        size[b.element] += 0 if b.framed else b.size
    most = sum(size.values()) / 2
    for e in reversed(size):
        if e.around in size:
            size[e.around] += size[e]
    home = next((e for e in reversed(size) if e.tag in HOLDER and size[e] > most), None)
    around = home
    while around and around.tag != "article":
        around = around.around
    held = {around or home} - {None}
    for e in size:
        if e.around in held:
            held.add(e)
    return held


def extract_text(page: Column, weights: Weights = DEFAULT_WEIGHTS) -> Column:
    """The main text of pages as a column; null and empty pages give an empty text."""

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pages.map(lambda p: main_text(p, weights) if p else "")

    return extracted(page.cast("string"))
