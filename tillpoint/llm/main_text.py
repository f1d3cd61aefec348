"""Main text of web pages as the maximum-scoring run of words and tags.

A page is read as a sequence in which words score above zero and tags below. One linear
scan finds the contiguous region with the highest sum, and that region is the main text.
The weights are learned from pages whose markup names the article, read as if all their
wrappers were plain ``div`` elements, so that they also hold where no name helps.

Elements named as menus, notices, adverts, forms or comments are left out wherever they
stand. But a form or a wrapper with such a name that holds most of the page's words is
left to the scan.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.sampling import hashed_sample

#: Labelled pages that the weights are learned from, at most.
MAX_EXAMPLES = 500

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|iframe|svg)\b(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?][^>]*>"
    r"|[^<]+|<",
    re.S | re.I,
)
_SPACE = re.compile(r"\s+")
_HINTS = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none", re.I)

#: Elements that never hold content.
_ASIDES = {"nav", "aside", "footer", "form", "head", "button", "select", "dialog", "menu", "object", "canvas", "audio", "video"}
#: Words of classes, ids and roles that mark such elements, if all words of the name do.
_ASIDE_WORDS = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "login", "menu", "modal", "nav",
    "navbar", "navigation", "newsletter", "notice", "notices", "popup", "promo", "recommended", "related", "replies",
    "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: Words that may stand beside them, as in ``comments-area``; ``has-sidebar`` names another element.
_PLACE_WORDS = {
    "area", "bar", "block", "bottom", "box", "buttons", "container", "form", "icons", "inner", "left", "links", "list",
    "main", "posts", "primary", "right", "secondary", "section", "site", "top", "wrapper",
}
_BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "ol", "p", "pre",
    "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
} | _ASIDES
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_ARTICLES = {"article", "main"}
#: Elements that only group others; they share one weight.
_WRAPPERS = {"article", "aside", "div", "footer", "form", "header", "main", "nav", "section"}
#: Costs of a wrapper's tag, in words, to choose from.
WRAPPER_COSTS = tuple(2.0**i for i in range(8))
#: Names of readers' comments, which may well be longer than the article.
_REPLIES = {"comment", "comments", "disqus", "replies"}
#: Open elements that end where another one begins.
_ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
    "tr": {"td", "th", "tr"}, **dict.fromkeys(("thead", "tbody", "tfoot"), {"td", "th", "tr", "thead", "tbody", "tfoot"}),
}


class Element:
    """An open element, and the parts it holds if it is an aside."""

    def __init__(self, name: str, marks: set[str], start: int) -> None:
        self.name, self.marks, self.start, self.end = name, marks, start, -1
        self.around_article = False


class Page:
    """The visible sequence of a page: texts and tags, with blocks and articles.

    ``plain`` keeps the asides, as if no element had a telling name. Reading takes time
    in proportion to the page, however its tags are nested or left open.
    """

    def __init__(self, source: str, plain: bool = False) -> None:
        self.parts: list[tuple[str, str, int]] = []  # text, tag name, block
        self.articles: list[tuple[int, int]] = []
        self._open: list[Element] = []
        self._open_blocks: list[int] = []  # their places among the open elements
        self._open_names: Counter = Counter()
        self._asides: list[Element] = []
        self._block = 0
        open_articles: list[int] = []
        for token in _TOKEN.finditer(source):
            raw, (_, closing, name, attributes) = token[0], token.groups()
            if name is None:
                if not (token[1] or raw[0] == "<" and raw != "<"):
                    self.parts.append((raw, "", self._block))
                continue
            name = name.lower()
            if not closing and name not in _EMPTY:
                self._end_before(name)
                if name in _ARTICLES and not (open_articles or self.articles or plain):
                    # an aside around the first article was left open, or is none
                    for element in self._open:
                        if element.marks and element.end < 0:
                            element.end, element.around_article = len(self.parts), True
                marks = set() if plain else self._marks(name, attributes, bool(open_articles))
                self._open_names[self._key(name)] += 1
                if name in _BLOCKS:
                    self._open_blocks.append(len(self._open))
                self._open.append(Element(name, marks, len(self.parts)))
                if marks:
                    self._asides.append(self._open[-1])
            if name in _BLOCKS:
                self._block += 1
            self.parts.append((" " if name == "br" else "", name, self._block))
            if closing:
                self._close(name)
            if name in _ARTICLES:
                if not closing:
                    open_articles.append(len(self.parts))
                elif open_articles:
                    self.articles.append((open_articles.pop(), len(self.parts)))
        self.articles += [(start, len(self.parts)) for start in open_articles]
        self._end(0)
        self._leave_out_asides()

    def _key(self, name: str) -> str | tuple[str, int]:
        """What open elements are counted by: inline ones belong to the block around them."""
        return name if name in _BLOCKS else (name, len(self._open_blocks))

    def _end(self, depth: int) -> None:
        """End the open elements from ``depth`` on, the last one first."""
        while len(self._open) > depth:
            element = self._open.pop()
            if element.name in _BLOCKS:
                self._open_blocks.pop()
            self._open_names[self._key(element.name)] -= 1
            if element.marks:
                self._block += 1
                if element.end < 0:
                    element.end = len(self.parts)

    def _close(self, name: str) -> None:
        """End the last open element of that name and all inside; an inline one ends no block."""
        if self._open_names[self._key(name)]:
            depth = len(self._open) - 1
            while self._open[depth].name != name:
                depth -= 1
            self._end(depth)

    def _end_before(self, name: str) -> None:
        """End the elements without end tag that cannot hold an element ``name``."""
        ended = _ENDED_BY.get(name, set()) | ({"p"} if name in _BLOCKS else set())
        while ended and self._open_blocks and self._open[self._open_blocks[-1]].name in ended:
            self._end(self._open_blocks[-1])

    @staticmethod
    def _marks(name: str, attributes: str, in_article: bool) -> set[str]:
        """What makes an element an aside: its own name, or those it was given."""
        if name in _ARTICLES:
            return set()
        if name in _ASIDES or name == "header" and not in_article:
            return {f"<{name}>"}
        if not attributes or name in ("html", "body"):
            return set()
        if _HIDDEN.search(attributes):
            return {"<hidden>"}
        found: set[str] = set()
        for hint in _HINTS.finditer(attributes):
            for given in (hint[1] or hint[2] or hint[3] or "").lower().split():
                words = {w for w in re.split(r"[^a-z]+", given) if w}
                if words <= _ASIDE_WORDS | _PLACE_WORDS:
                    found |= words & _ASIDE_WORDS
        return found

    def _leave_out_asides(self) -> None:
        """Drop the parts of asides, but not of large wrappers."""
        if not self._asides:
            return
        wrappers = [e for e in self._asides if e.marks == {"<form>"} or not any(m[0] == "<" for m in e.marks)]
        named = set(map(id, wrappers))
        asides = [e for e in self._asides if id(e) not in named]
        hidden = self._inside(asides)
        if wrappers:
            words, titles = [0], [0]
            for (text, name, _), out in zip(self.parts, hidden, strict=True):
                words.append(words[-1] + (0 if out or name else len(text.split())))
                titles.append(titles[-1] + (name == "h1"))
            for element in wrappers:
                large = 2 * (words[element.end] - words[element.start]) > words[-1]
                titled = titles[element.end] > titles[element.start] or not element.marks & _REPLIES
                if not (large and titled and (element.around_article or not self.articles)):
                    asides.append(element)
            hidden = self._inside(asides)
        places = [0]
        for out in hidden:
            places.append(places[-1] + (not out))
        self.parts = [part for part, out in zip(self.parts, hidden, strict=True) if not out]
        self.articles = [(places[a], places[b]) for a, b in self.articles if places[a] < places[b]]

    def _inside(self, elements: list[Element]) -> list[bool]:
        """Whether each part stands in one of the elements."""
        steps = [0] * (len(self.parts) + 1)
        for element in elements:
            if element.end > element.start:
                steps[element.start] += 1
                steps[element.end] -= 1
        return [depth > 0 for depth in accumulate(steps[:-1])]

    def region(self, weights: dict[str, float]) -> tuple[int, int]:
        """Bounds of the best region, widened to whole blocks."""
        start, end = best_region([_score(text, name, weights) for text, name, _ in self.parts])
        if start < end:
            first, last = self.parts[start][2], self.parts[end - 1][2]
            while start and self.parts[start - 1][2] == first:
                start -= 1
            while end < len(self.parts) and self.parts[end][2] == last:
                end += 1
        return start, end

    def text(self, start: int, end: int) -> str:
        """Blocks from ``start`` to ``end``, with single spaces inside."""
        blocks: dict[int, list[str]] = {}
        for text, _, block in self.parts[start:end]:
            if text:
                blocks.setdefault(block, []).append(text)
        cleaned = (_SPACE.sub(" ", html.unescape("".join(b))).strip() for b in blocks.values())
        return "\n\n".join(b for b in cleaned if b)


def best_region(scores: list[float]) -> tuple[int, int]:
    """Bounds of the contiguous run with the highest sum, the first on ties."""
    best, total, start, region = 0.0, 0.0, 0, (0, 0)
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, region = total, (start, i + 1)
    return region


def _score(text: str, name: str, weights: dict[str, float]) -> float:
    if not name:
        return len(text.split()) * weights[""]
    return weights.get("div" if name in _WRAPPERS else name, weights.get("*", -1.0))


def main_text(source: str | None, weights: dict[str, float]) -> str:
    """The text of the best region."""
    page = Page(source or "")
    return page.text(*page.region(weights))


def learn_weights(pages: DataFrame, html_column: str = "html") -> dict[str, float]:
    """Weights from pages whose markup names one article, the rest being other text.

    A word weighs 1. A tag costs up to 2 words, by the share of its kind that stands
    outside articles. A wrapper costs what makes the scan find most articles; of several
    such costs, the middle one. At most ``MAX_EXAMPLES`` pages, chosen by hash.
    """
    labelled = pages.where(F.col(html_column).rlike(r"(?i)<(article|main)\b")).select(F.col(html_column).alias("html"))
    chosen = hashed_sample(labelled, "html", MAX_EXAMPLES, "labelled-pages")
    counts = chosen.mapInPandas(_count_tags, "name string, inside long, n long").groupBy("name").agg(F.sum("inside"), F.sum("n")).collect()
    weights = {name: -max(0.1, 2 * (1 - inside / n)) for name, inside, n in counts} | {"": 1.0, "*": -1.0}

    def count_found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for source in batch["html"]:
                page = Page(source, plain=True)
                if len(page.articles) == 1:
                    want = page.text(*page.articles[0])
                    found.update(c for c in WRAPPER_COSTS if page.text(*page.region(weights | {"div": -c})) == want)
        yield pd.DataFrame(list(found.items()), columns=["cost", "n"])

    found = {r[0]: r[1] for r in chosen.mapInPandas(count_found, "cost double, n long").groupBy("cost").agg(F.sum("n")).collect()}
    best = [c for c in WRAPPER_COSTS if found.get(c, 0) == max(found.values(), default=0)]
    return weights | {"div": -best[len(best) // 2]}


def _count_tags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Tags of each name, and those of them inside an article."""
    total, inside = Counter(), Counter()
    for batch in batches:
        for source in batch["html"]:
            page = Page(source, plain=True)
            total.update(name for _, name, _ in page.parts if name)
            for start, end in page.articles[:1]:
                inside.update(name for _, name, _ in page.parts[start:end] if name)
    yield pd.DataFrame([(name, inside[name], n) for name, n in total.items()], columns=["name", "inside", "n"])


def extract_main_text(pages: DataFrame, id_column: str = "page_id", html_column: str = "html", keep: tuple[str, ...] = ("url",)) -> DataFrame:
    """The main text of every page, with the columns in ``keep``.

    Blocks are joined by an empty line. Returns one row per input row; ``text`` is
    empty for a null or empty page, and ``n_chars`` counts its code points.
    """
    weights = learn_weights(pages, html_column)

    @F.pandas_udf("string")
    def extract(sources: pd.Series) -> pd.Series:
        return pd.Series([main_text(s, weights) for s in sources], dtype="object")

    rows = pages.select(id_column, *keep, extract(F.col(html_column)).alias("text"))
    return rows.withColumn("n_chars", F.length("text").cast("long"))
