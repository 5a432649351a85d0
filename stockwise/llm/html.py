"""Main-text extraction from raw web pages by a maximum-scoring region.

A page is a sequence of words and tags.  Words score positive and tags
negative, with weights learned from pages that mark their article
explicitly; one linear scan finds the contiguous region with the highest
total.  Elements that are never article text (menus, forms, scripts,
adverts, reader comments, ...) contribute no words and are left out of the
region's text.  Those that wrap the page's article or most of its words, as
a form or a layout with a sidebar may, are searched for a region of their own.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pages drawn to fit the weights on, and the longest one used.
TRAINING_PAGES = 2_000
TRAINING_CHARS = 200_000

# A tag that is never closed reaches to the end of the page, as in browsers, so nothing is scanned twice.
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?:!|\?)[^>]*+(?:>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)([^>]*+)(?:>|\Z)",
    re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements whose content is raw text, not markup.
_RAW = frozenset({"script", "style", "textarea", "title", "noscript", "iframe", "xmp", "noembed", "noframes"})
#: Elements that never hold article text.
_NOISE = _RAW | {
    "head", "nav", "footer", "aside", "form", "button", "select", "template", "svg", "canvas", "object",
    "menu", "dialog", "audio", "video", "map", "datalist",
}
_VOID = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr",
})
#: Elements that start and end a block of text.
_BLOCK = frozenset({
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html",
    "li", "main", "ol", "p", "pre", "section", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul",
}) | _NOISE
#: Words in class, id and role values that mark page furniture.
_FURNITURE = frozenset({
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer",
    "menu", "menubar", "modal", "nav", "navbar", "navigation", "newsletter", "notification", "pagination",
    "popup", "promo", "related", "replies", "sharing", "sidebar", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
})
#: Words with other meanings too, and those that may stand beside them: share-links are furniture, a share-price is not.
_EVERYDAY = frozenset({"notice", "promotion", "search", "share", "social"})
_CONTAINERS = frozenset({
    "area", "bar", "block", "box", "button", "buttons", "container", "content", "form", "group", "icon", "icons",
    "inner", "item", "items", "link", "links", "list", "media", "page", "panel", "post", "section", "site", "tools",
    "top", "wrap", "wrapper",
})
_ARTICLE = frozenset({"article", "main"})
#: What a word in a marked article counts at least.
LEAST_IN_ARTICLE = 0.1
#: What the score of a region counts inside furniture that holds most of the words.
DOUBT = 0.5

Weights = dict[str, float]


class _Element(NamedTuple):
    start: int
    stop: int
    words: int


class _Part(NamedTuple):
    """A stretch of a page with a region of its own: its trust, bounds, open articles and the words it is measured by."""

    trust: float
    start: int
    stop: int
    articles: int
    words: int


def _has_furniture_name(attributes: str) -> bool:
    for match in _NAMES.finditer(attributes):
        for name in (match[1] or match[2] or match[3] or "").split():
            words = {w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)}
            if words & _FURNITURE or (words & _EVERYDAY and words <= _EVERYDAY | _CONTAINERS):
                return True
    return False


def _is_noise(name: str, attributes: str, in_article: bool) -> bool:
    if name in _NOISE or (name == "header" and not in_article):
        return True
    if not attributes or name in _ARTICLE or name in ("body", "html"):
        return False
    return _has_furniture_name(attributes)


def _outline(page: str) -> tuple[dict[int, _Element], _Element]:
    """Every element by where it starts, and the one that holds the article: the whole page if none is marked."""
    elements: dict[int, _Element] = {}
    opened: dict[str, list[tuple[int, int]]] = defaultdict(list)
    marked: dict[str, list[int]] = {"article": [], "main": []}
    words = at = 0
    while match := _TAG.search(page, at):
        words += len(page[at:match.start()].split())
        at = match.end()
        name = (match[2] or match[5] or "").lower()
        if not name or name in _VOID:
            continue
        if match[1] or match[4]:
            if opened[name]:
                start, before = opened[name].pop()
                elements[start] = _Element(start, match.start(), words - before)
            continue
        opened[name].append((match.start(), words))
        if name in _ARTICLE and not _has_furniture_name(match[3] or match[6] or ""):
            marked[name].append(match.start())
        if name in _RAW:
            close = re.compile(rf"</{name}\b", re.I).search(page, at)
            at = close.start() if close else len(page)
    words += len(page[at:].split())
    for start, before in (x for left in opened.values() for x in left):
        elements[start] = _Element(start, len(page), words - before)
    for starts in marked.values():
        found = [elements[start] for start in starts]
        largest = max(found, key=lambda e: e.words, default=None)
        if largest and 2 * largest.words > sum(e.words for e in found):  # not one of many teasers
            return elements, largest
    return elements, _Element(-1, len(page), words)


def _parts(page: str) -> Iterator[tuple[float, Iterator[tuple[str, int, Counter, str, bool]]]]:
    """The page without its furniture, then furniture that may hold the article: how far to trust it, and its blocks."""
    elements, article = _outline(page)
    parts = [_Part(1.0, 0, len(page), 0, article.words)]

    def wrapped(part: _Part, name: str, start: int, inside: int, articles: int) -> _Part | None:
        element = elements[start]
        stop = min(element.stop, part.stop)
        if name in _RAW or name in ("head", "header", "nav", "template"):
            return None
        if start < article.start < stop:
            return _Part(part.trust, inside, stop, articles, part.words)
        large = article.start < start < article.stop and 2 * element.words > part.words
        if large and (name == "form" or name not in _NOISE):
            return _Part(part.trust * DOUBT, inside, stop, articles, element.words)
        return None

    for part in parts:  # grows while its blocks are read
        yield part.trust, _blocks(page, part, parts, wrapped)


def _blocks(
    page: str, part: _Part, found: list[_Part], wrapped: Callable[[_Part, str, int, int, int], _Part | None]
) -> Iterator[tuple[str, int, Counter, str, bool]]:
    """Blocks in page order: kind, words, tags since the last block, text, inside an article.

    A block's kind is the element that opened it, with ``>a`` when most of
its characters are link text.  Furniture that may hold the article is added to ``found``.
    """
    parts: list[str] = []
    tags: Counter = Counter()
    opener, linked, in_link, article = "", 0, False, part.articles
    noise, depth, at, end = "", 0, part.start, part.stop

    def flush():
        text = " ".join(unescape("".join(parts)).split())
        if text:
            kind = f"{opener}>a" if 2 * linked > len(text) else opener
            return kind, text.count(" ") + 1, tags.copy(), text, article > 0
        return None

    while at < end:
        match = _TAG.search(page, at, end)
        start = match.start() if match else end
        if start > at and not noise:
            parts.append(page[at:start])
            if in_link:
                linked += start - at
        if not match:
            break
        at = match.end()
        name = (match[2] or match[5] or "").lower()
        if not name:
            continue
        closing, attributes = bool(match[1] or match[4]), match[3] or match[6] or ""
        if noise:
            if name == noise:
                depth += -1 if closing else 1
            if depth == 0 or (name in _ARTICLE and not closing and noise in ("nav", "head", "header")):
                noise = ""
            if noise or name not in _ARTICLE:
                continue
        opens_noise = not closing and name not in _VOID and _is_noise(name, attributes, article > 0)
        if name in _BLOCK or opens_noise:
            if block := flush():
                yield block
                tags.clear()
            parts.clear()
            linked, opener = 0, name
        elif name in ("br", "td", "th", "option"):
            parts.append(" ")
        tags[name] += 1
        if name == "a":
            in_link = not closing
        if name in _ARTICLE:
            article = max(0, article + (-1 if closing else 1))
        if opens_noise and not attributes.endswith("/"):
            noise, depth = name, 1
            if name in _RAW:
                close = re.compile(rf"</{name}\b", re.I).search(page, at, end)
                at = close.start() if close else end
            elif own := wrapped(part, name, start, at, article):
                found.append(own)
                at = own.stop
    if not noise and (block := flush()):
        yield block


def _best_region(blocks: Iterator[tuple[str, int, Counter, str, bool]], weights: Weights) -> tuple[float, list[str]]:
    """The contiguous blocks with the highest total; those of a marked article always add to it."""
    texts: list[str] = []
    best = total = 0.0
    first, span = 0, (0, 0)
    for i, (kind, words, tags, text, in_article) in enumerate(blocks):
        texts.append(text)
        if total > 0 and not in_article:
            total += sum(weights.get(f"<{tag}>", -0.1) * n for tag, n in tags.items())
        if total <= 0:
            total, first = 0.0, i
        weight = weights.get(kind, -0.2 if kind.endswith(">a") else 1.0)
        total += words * (max(weight, LEAST_IN_ARTICLE) if in_article else weight)
        if total > best:
            best, span = total, (first, i + 1)
    return best, texts[span[0]:span[1]]


def main_text(page: str | None, weights: Weights) -> str:
    """The blocks of the best-scoring region, one per line."""
    best, texts = 0.0, []
    for trust, blocks in _parts(page or ""):
        score, region = _best_region(blocks, weights)
        if trust * score > best:
            best, texts = trust * score, region
    return "\n".join(texts)


def _observations(page: str) -> Counter:
    """Words by block kind and tags by name, inside (1) and outside (0) the marked article."""
    seen: Counter = Counter()
    for trust, blocks in _parts(page):
        for kind, words, tags, _, inside in blocks:
            if trust < 1:
                continue
            seen[kind, int(inside)] += words
            for tag, n in tags.items():
                seen[f"<{tag}>", int(inside)] += n
    return seen


def fit_weights(pages: DataFrame, html: str = "html", max_pages: int = TRAINING_PAGES) -> Weights:
    """Word and tag weights from pages that mark their article with ``<article>`` or ``<main>``.

    About ``max_pages`` pages are drawn by a hash of their text, the same ones
    on every run, and the labelled ones among them are used.  Words weigh the log odds of their block kind lying inside a marked
    article, tags minus the share of such tags outside one; both lean on a
    weak prior, so kinds never seen keep sensible values.
    """
    share = min(1.0, max_pages / max(pages.count(), 1))
    drawn = F.pmod(F.xxhash64(html), F.lit(1 << 40)) < int(share * (1 << 40))
    sample = pages.filter(drawn).select(F.col(html).alias("page")).filter(
        F.col("page").rlike("(?i)<(article|main)[\\s>]") & (F.length("page") <= TRAINING_CHARS)
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for page in batch.column(0).to_pylist():
                seen.update(_observations(page))
        yield pa.RecordBatch.from_pydict({
            "feature": pa.array([k for k, _ in seen], pa.string()),
            "inside": pa.array([i for _, i in seen], pa.int32()),
            "n": pa.array(list(seen.values()), pa.int64()),
        })

    counts = Counter({
        (r.feature, r.inside): r.n
        for r in sample.mapInArrow(count, "feature string, inside int, n long")
        .groupBy("feature", "inside").agg(F.sum("n").alias("n")).collect()
    })
    weights = {}
    for feature in {k for k, _ in counts}:
        inside, outside = counts[feature, 1], counts[feature, 0]
        if feature.startswith("<"):
            weights[feature] = -0.1 - 0.9 * (outside + 1) / (inside + outside + 10)
        else:
            prior = (5, 10) if feature.endswith(">a") else (10, 4)
            weights[feature] = max(-3.0, min(3.0, math.log((inside + prior[0]) / (outside + prior[1]))))
    return weights


def extract_text(html: Column, weights: Weights) -> Column:
    """The main text of each page; an empty string for null pages and pages without any."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py(), weights) for page in pages], pa.string())

    return extract(html)
