"""Main text of web pages by a maximum-scoring subsequence of words and tags.

Words score 1 and tags score at most 0: the more a tag stands outside the main
text of labelled pages, the lower.  One linear scan finds the contiguous
stretch with the highest sum.
"""

from __future__ import annotations

import html
import re
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from belated.llm.columns import add_columns

LABELLED_PAGES = 1000
# A tag's score is this many times the logarithm of its odds of standing inside the main text.
TAG_WEIGHT = 12.0
# An element whose tag scores less than this is no part of the text.  The scan passes it at the price of
# PASSING words, so that an advert does not part an article, while the edge of an article or main element costs EDGE.
OUTSIDE, PASSING, EDGE = -24.0, 8, 60
# What is in a marked article or main element counts this many times, so that only a much longer text beside it wins.
MARKED = 10
PRIOR = 100

# Elements that hold no main text by their meaning, and names that mark such elements in class, id and role.
OUTSIDE_ELEMENTS = {
    "head", "title", "nav", "header", "footer", "aside", "form", "button", "select", "textarea", "script", "style",
    "noscript", "template", "iframe", "object", "svg", "canvas", "dialog", "menu"}
OUTSIDE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "form", "gdpr", "header",
    "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pagination",
    "popup", "promo", "promoted", "related", "replies", "respond", "search", "share", "sharing", "sidebar", "social",
    "sponsor", "sponsored", "subscribe", "widget"}
# With one of these, as in has-sidebar or comment-open, a name tells of the page and not of the element.
STATES = {"has", "with", "no", "without", "open", "closed"}
# A name that ends in one of these is that of a whole page or its layout, whatever kind of page it is.
LAYOUTS = {"app", "layout", "page", "site", "view"}
MAIN_ELEMENTS = {"article", "main"}
# An article in one of these is the main text only of a page that marks nothing else.
SIDE_ELEMENTS = {"aside", "footer", "nav"}
VOID_ELEMENTS = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE_ELEMENTS = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
    "var", "wbr"}

# A comment, an element whose content is no markup, a tag, or a declaration; each may be cut off by the page's end.
MARKUP = re.compile(r"""
    <!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|textarea|title|noscript|iframe|template)\b[^>]*+(?:>.*?(?:</(?P=raw)\s*>|\Z)|\Z)
    | <(?P<close>/?)(?P<name>[a-z][^\s/>]*+)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)(?:>|\Z)
    | </?[a-z!?][^>]*+(?:>|\Z)""", re.X | re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def _key(name: str, rest: str) -> str:
    """The kind of a tag: its name, with the first telling word of its class, id or role."""
    if "=" in rest and name not in ("html", "body"):
        for groups in NAMES.findall(rest):
            for whole in "".join(groups).lower().split():
                # An article is often named after what belongs to it.
                words = [whole] if name in MAIN_ELEMENTS else re.split("[_-]+", whole)
                telling = next((word for word in words if word in OUTSIDE_NAMES), None)
                if telling and not STATES & set(words) and words[-1] not in LAYOUTS:
                    return f"{name}.{telling}"
    return name


def _tokens(page: str):
    """(text before the tag, its name, its kind, whether it closes) for each piece of markup, then the last text."""
    at = 0
    for m in MARKUP.finditer(page):
        name = (m["name"] or "").lower()
        yield page[at:m.start()], name, _key(name, m["rest"]) if name and not m["close"] else name, bool(m["close"])
        at = m.end()
    yield page[at:], "", "", False


def _close(open_: list[tuple], name: str) -> list[tuple]:
    """Takes the last open element of this name and all in it off the list, and returns them."""
    at = next((k for k in range(len(open_) - 1, -1, -1) if open_[k][0] == name), len(open_))
    closed = open_[at:]
    del open_[at:]
    return closed


def _holders(tokens: list[tuple]) -> set[int]:
    """Which tokens open an element that is, or encloses, the marked main text.

    That is every main element, and of the articles (in it, if there is one)
    those with the fewest elements around them that belong outside: comments
    and teasers can be articles, too, but stand deeper in such elements than
    the text itself.
    """
    open_: list[tuple[str, int, tuple[bool, bool, int]]] = []
    around: dict[int, int] = {}
    mains: list[int] = []
    articles: list[int] = []
    least = (True, True, len(tokens))
    for k, (_, name, kind, closes) in enumerate(tokens):
        if closes:
            _close(open_, name)
        elif name and name not in VOID_ELEMENTS:
            _, around[k], (no_main, side, n) = open_[-1] if open_ else ("", -1, (True, False, 0))
            rank = no_main and name != "main", side or name in SIDE_ELEMENTS, n + _outside_by_meaning(kind)
            open_.append((name, k, rank))
            if name == "main":
                mains.append(k)
            elif name == "article" and rank <= least:
                if rank < least:
                    least, articles = rank, []
                articles.append(k)
    holders = {-1}
    for k in mains if mains and any(least[:2]) else mains + articles:
        while k not in holders:
            holders.add(k)
            k = around[k]
    return holders - {-1}


def count_tags(pages: list[str]) -> dict[str, list[int]]:
    """How often each kind of tag opens inside and outside the main text, which an article or main element marks.

    Elements that enclose the main text are on neither side.
    """
    counts: dict[str, list[int]] = {}
    for page in pages:
        tokens = list(_tokens(page))
        holders = _holders(tokens)
        open_: list[tuple[str, bool, bool]] = []
        inside = hidden = 0
        for k, (_, name, kind, closes) in enumerate(tokens):
            if closes:
                closed = _close(open_, name)
                inside -= sum(x[1] for x in closed)
                hidden -= sum(x[2] for x in closed)
            elif name:
                holds = k in holders
                if not (hidden or holds or name in MAIN_ELEMENTS or name in ("html", "body")):
                    counts.setdefault(kind, [0, 0])[not inside] += 1
                if name not in VOID_ELEMENTS:
                    # What is in a menu says nothing about lists and links elsewhere.
                    open_.append((name, holds and name in MAIN_ELEMENTS, not holds and _outside_by_meaning(kind)))
                    inside += open_[-1][1]
                    hidden += open_[-1][2]
    return counts


def tag_scores(counts: dict[str, list[int]]) -> dict[str, float]:
    """Scores of tags from their counts; tags without any keep what their meaning suggests."""
    scores = {}
    for kind in counts.keys() | OUTSIDE_ELEMENTS:
        inside, outside = counts.get(kind, (0, 0))
        outside += PRIOR * _outside_by_meaning(kind)
        scores[kind] = min(-0.1, TAG_WEIGHT * log((inside + 1) / (outside + 1)))
    return scores


def _outside_by_meaning(kind: str) -> bool:
    return "." in kind or kind in OUTSIDE_ELEMENTS


def main_text(page: str, scores: dict[str, float]) -> str:
    """The words of the best stretch, without those in elements that belong outside.

    An element that encloses the marked main text is never left out.  One that
    only the counts of its tag put outside stays, too, if it stands in the main
    text or the page marks none.  The header of an article, with its headline,
    belongs to the article.  No stretch mixes marked text with text beside it.
    """
    tokens = list(_tokens(page))
    holders = _holders(tokens)
    parts: list[str] = []
    open_: list[tuple[str, bool, bool]] = []
    inside, hidden, passed = 0, 0, False  # passed: an element without main text came after the last word
    total = best = 0.0
    begin = best_begin = best_end = 0
    worth, marked = 1, (0.0, 0)  # marked: sum and begin of the stretch at the end of the last marked element
    for k, (text, name, kind, closes) in enumerate(tokens):
        if text and not hidden:
            parts.append(text)
            if not text.isspace():
                passed = False
                total += worth * len(text.split())
                if total > best:
                    best, best_begin, best_end = total, begin, len(parts)
        if not name:
            continue
        if name not in INLINE_ELEMENTS:
            parts.append(" ")
        meant = _outside_by_meaning(kind) and not (kind == "header" and any(x[0] == "article" and x[1] for x in open_))
        score = scores.get(kind, 2 * OUTSIDE if meant else -0.1)
        if k in holders or inside and not meant:
            score = -0.1
        outside = score < OUTSIDE and (meant or bool(holders))
        if name in MAIN_ELEMENTS:
            total -= 0 if hidden else worth * EDGE
        elif not closes and not hidden and not (outside and passed):
            total -= worth * (min(PASSING, -score) if outside or not meant else -score)
            passed = outside
        if closes:
            closed = _close(open_, name)
            inside -= sum(x[1] for x in closed)
            hidden -= sum(x[2] for x in closed)
        elif name not in VOID_ELEMENTS:
            open_.append((name, k in holders and name in MAIN_ELEMENTS, outside))
            inside += open_[-1][1]
            hidden += outside
        if inside and worth == 1:
            worth, total, begin = MARKED, marked[0] - MARKED * EDGE, marked[1]
        elif not inside and worth > 1:
            worth, marked, total = 1, (total, begin), 0.0
        if total <= 0:
            total, begin = 0.0, len(parts)
    return " ".join(html.unescape("".join(parts[best_begin:best_end])).split())


TAGS = StructType([StructField("kind", StringType()), StructField("inside", LongType()), StructField("outside", LongType())])


def _count(column: pa.Array) -> list[pa.Array]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("inside", pa.int64()), ("outside", pa.int64())]))
    return [pa.array([[{"kind": k, "inside": a, "outside": b} for k, (a, b) in count_tags([page.as_py() or ""]).items()]
                      for page in column], kind)]


def extract_text(pages: DataFrame, markup: str = "html", page_id: str = "page_id", keep: list[str] | None = None,
                 labelled_pages: int = LABELLED_PAGES) -> DataFrame:
    """The columns of pages (keep: only these), text and its length n_chars in code points.

    Character references are decoded, white space becomes single spaces, and
    blocks are joined by a space.  A null or empty page has an empty text.
    The scores of tags are learned from at most labelled_pages pages with an
    article or main element, chosen by a hash of their id.
    """
    sample = pages.where(F.col(markup).rlike("(?i)<(article|main)[ >]")).select(F.col(page_id).alias("_id")) \
        .orderBy(F.xxhash64("_id"), "_id").limit(labelled_pages)
    counted = add_columns(
        pages.withColumn("_id", F.col(page_id)).join(F.broadcast(sample), "_id", "left_semi"), markup,
        StructType([StructField("tags", ArrayType(TAGS))]), _count, [])
    sums = counted.select(F.inline("tags")).groupBy("kind").agg(F.sum("inside"), F.sum("outside")).collect()
    scores = tag_scores({kind: [inside, outside] for kind, inside, outside in sums})

    def compute(column: pa.Array) -> list[pa.Array]:
        texts = [main_text(page.as_py() or "", scores) for page in column]
        return [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]

    return add_columns(pages, markup, StructType([
        StructField("text", StringType()), StructField("n_chars", LongType())]), compute, keep)
