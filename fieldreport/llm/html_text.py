"""The main text of web pages as their maximum-scoring subsequence.

A page is read as a sequence of words and tags. Words score positive and tags negative, and the
contiguous part with the highest sum is the article; one linear scan finds it. The weights come
from all pages that mark their article with a single <article> element: a word or tag scores the
logarithm of how much more common it is inside than outside. A tag never weighs more than half a
word, and one that only groups blocks a tenth, so that a short headline is no farther from its article
than a paragraph; but the borders of article and main elements hold. Elements that say themselves that they are no article text, such as
forms, navigation and adverts, are left out of the sequence before.

Defined results: a null or empty page, and one without words, gives an empty text. Repeated pages
each give a row. Unclosed elements and comments end with the page. Columns other than page_id,
url and html are not read.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
                   r"""|<(/?)([a-z][a-z0-9:-]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|<[/!?a-z][^>]*(?:>|\Z)""", re.I | re.S)
NAMED = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that do not end a block of text.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that hold no article text.
OUTSIDE = set("aside button datalist dialog footer form head menu nav object select video audio canvas".split())
#: Words that make a class, id or role that of an element outside the article,
OUTSIDE_NAMES = set("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr
notice notices popup modal overlay newsletter subscribe subscription signup login nav navbar navigation menu submenu breadcrumb breadcrumbs
masthead header footer sidebar aside complementary contentinfo widget comment comments disqus respond replies related recommended share
sharing social pagination pager toolbar search skip""".split())
#: where no other words stand beside them than these: "comment-list" is outside, but "no-comments" and "related-work" are not.
NEUTRAL_NAMES = set("""area bar block body bottom box buttons container content form group holder inner items left links list message outer panel
posts right section site slot stories thread top unit wrap wrapper""".split())
#: Names of an article, whose header belongs to it.
ARTICLE_NAMES = set("article post entry story".split())

WORD, GAP = "word", "gap"
#: Elements that group blocks of any kind.
GROUPING = set("blockquote div figure h1 h2 h3 h4 h5 h6 header p section".split())
#: The least weight of tags, of those that group blocks, and the weight of one that no marked page has.
LEAST_TAG, LEAST_GROUPING, OTHER_TAG = -0.5, -0.1, -0.05
#: No article reaches beyond these.
BORDERS = dict.fromkeys(["article", "/article", "main", "/main"], -1e6)
#: Weights where no page marks its article.
PLAIN = {WORD: 1.0} | BORDERS


def _is_outside(name: str, attributes: str, in_article: bool) -> bool:
    if name in OUTSIDE or name == "header" and not in_article:
        return True
    if name in ("html", "body", "main") or "=" not in attributes:
        return False
    names = [re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", one).lower()) for found in NAMED.findall(attributes) for one in "".join(found).split()]
    own_header = in_article or any(ARTICLE_NAMES.intersection(words) for words in names)
    return any(OUTSIDE_NAMES.intersection(words) and not set(words) - OUTSIDE_NAMES - NEUTRAL_NAMES and not (own_header and "header" in words) for words in names)


def sequence(page: str) -> Iterator[tuple[str, str]]:
    """Tags as (name, "") and texts as (WORD, text); elements that hold no article text are a GAP."""
    last, left_out, depth, in_article = 0, None, 0, 0
    for found in TOKEN.finditer(page):
        if left_out is None and found.start() > last:
            yield WORD, page[last : found.start()]
        last = found.end()
        if not found[3]:
            continue
        name, closes = found[3].lower(), bool(found[2])
        if left_out is not None:
            if name == left_out:
                depth += -1 if closes else 1
                if depth == 0:
                    left_out = None
                continue
            if closes or name not in ("article", "main") or _is_outside(name, found[4], True):
                continue
            left_out = None  # the element was never closed
        if not closes and name not in VOID and _is_outside(name, found[4], in_article > 0):
            left_out, depth = name, 1
            if name not in INLINE:
                yield GAP, ""
            continue
        if name == "article":
            in_article += -1 if closes else 1
        yield ("/" if closes else "") + name, ""
    if left_out is None and last < len(page):
        yield WORD, page[last:]


def best_region(scores: list[float]) -> tuple[int, int]:
    """First and last (exclusive) place of the contiguous part with the highest sum; empty if none is positive."""
    best, region, total, first = 0.0, (0, 0), 0.0, 0
    for place, score in enumerate(scores):
        if total <= 0:
            total, first = 0.0, place
        total += score
        if total > best:
            best, region = total, (first, place + 1)
    return region


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The article's blocks, one per line."""
    parts = list(sequence(page or ""))
    word = weights[WORD]
    first, last = best_region([word * len(text.split()) if kind == WORD else weights.get(kind, OTHER_TAG) for kind, text in parts])
    blocks, block = [], []
    for kind, text in [*parts[first:last], ("/p", "")]:
        if kind == WORD:
            block.append(text)
        elif kind == "br":
            block.append(" ")
        elif kind.lstrip("/") not in INLINE:
            blocks.append(" ".join(html.unescape("".join(block)).split()))
            block = []
    return "\n".join(filter(None, blocks))


def tag_weights(pages: DataFrame) -> dict[str, float]:
    """Weights of words and tags, from every page with one <article> element.

    Kinds that make up less than a ten-thousandth of the tokens are left out, which bounds the result.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inside, outside = Counter(), Counter()
            for page in batch.column(0):
                parts = list(sequence(page.as_py()))
                kinds = [kind for kind, _ in parts]
                if kinds.count("article") == 1:
                    first = kinds.index("article")
                    last = kinds.index("/article") if "/article" in kinds[first:] else len(kinds)
                    for place, (kind, text) in enumerate(parts):
                        (inside if first < place < last else outside)[kind] += len(text.split()) if kind == WORD else 1
            kinds = sorted({*inside, *outside})
            yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.string()), pa.array([inside[k] for k in kinds], pa.int64()), pa.array([outside[k] for k in kinds], pa.int64())], ["kind", "inside", "outside"])

    marked = pages.where("html LIKE '%<article%'").select("html").mapInArrow(count, "kind string, inside long, outside long")
    counts = marked.groupBy("kind").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
    total = F.sum(F.col("inside") + F.col("outside"))
    least = counts.agg(total).first()[0] or 0
    found = counts.where(F.col("inside") + F.col("outside") >= least / 10_000).toPandas()
    if not len(found):
        return PLAIN
    score = np.log((found["inside"] + 1) / (found["inside"].sum() + 1)) - np.log((found["outside"] + 1) / (found["outside"].sum() + 1))
    least = [LEAST_GROUPING if kind == GAP or kind.lstrip("/") in GROUPING else LEAST_TAG for kind in found["kind"]]
    learned = {kind: float(np.clip(value, 1, 2) if kind == WORD else np.clip(value / 10, low, -0.01)) for kind, value, low in zip(found["kind"], score, least)}
    return learned | BORDERS


def extracted(pages: DataFrame) -> DataFrame:
    """page_id, url and the main text of every page."""
    weights = tag_weights(pages)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), weights) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")
