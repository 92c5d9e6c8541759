"""Extract the main text of web pages as a maximum-scoring region.

A page is a row of tokens: words and tags. Words score above zero and tags below,
by weights learned from labelled pages. The contiguous stretch with the highest
total score is the content.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose text is never content, wherever they stand.
HIDDEN = "script style noscript template svg math iframe object select textarea button form title".split()
#: Elements that hold what surrounds an article.
AROUND = "nav header footer aside menu dialog".split()
#: Words in class, id or role that mark such a block.
AROUND_NAMES = (
    "ad ads advert advertisement sponsor sponsored promo banner menu nav navbar navigation breadcrumb breadcrumbs sidebar "
    "footer header masthead cookie cookies consent notice popup modal newsletter subscribe share sharing social related "
    "recommended comment comments respond reply replies disqus widget toolbar pagination search login signup"
).split()
#: Elements that end a block of text. All others stand inside one.
BLOCKS = (
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul"
).split()
VOID = "area base br col embed hr img input link meta param source track wbr".split()
LABELS = ("article", "main")
#: What a tag costs that no labelled page has.
UNSEEN = -0.5

TOKEN_START = re.compile(r"<[a-zA-Z/!?]")
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>|<[!?][^>]*>""", re.S)
#: The same for a page in which a quote is never closed: a tag ends at the next ">".
LOOSE_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?][^>]*>", re.S)
RAW = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "textarea", "title")}
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
PART = re.compile(r"[a-z]+")
_AROUND_NAMES = frozenset(AROUND_NAMES)
_COMMENT_NAMES = frozenset("comment comments reply replies respond".split())
_HAVING = frozenset("has with without no".split())
_WHOLE_NAMES = frozenset("content main article post page site wrapper container layout".split())

Weights = dict[str, float]


def is_around(name: str, attributes: str) -> bool:
    """Whether an element surrounds the content, by its own name or by the names it is given.

    The last part of a name says what the element is: "post-comments" are comments,
    a "sidebar-layout" is a layout. What an element has, as in "has-sidebar", says nothing.
    """
    if name in AROUND:
        return True
    if not attributes or name in ("html", "body"):
        return False
    for match in NAMED.finditer(attributes):
        for given in (match[1] or match[2] or match[3] or "").lower().split():
            parts = PART.findall(given)
            if (_COMMENT_NAMES if name in LABELS else _AROUND_NAMES).intersection(parts) and not _HAVING.intersection(parts) and parts[-1] not in _WHOLE_NAMES:
                return True
    return False


def element_end(page: str, name: str, at: int, broken: dict[str, bool]) -> int:
    """Where the element ends whose opening tag ends at ``at``; there at once if it is never closed.

    After one unclosed element, later ones of that name end at the next closing
    tag, so that a broken page is not searched to its end again and again.
    """
    if broken.get(name) is False:
        return at
    depth = 1
    for match in re.compile(rf"<(/?){re.escape(name)}(?=[\s/>])[^>]*>", re.I).finditer(page, at):
        depth += -1 if match[1] else 1
        if not depth or match[1] and name in broken:
            return match.end()
    broken[name] = name not in broken
    return at


def tokens(page: str) -> Iterator[tuple[str, str]]:
    """Tags as (kind, "") and text as ("", text).

    A tag's kind is its name, with "/" before it at the element's end. An element
    that is hidden or surrounds the content is one token, with "-" before its name.
    """
    at, search, broken = 0, 0, {}
    token, last = TOKEN, page.rfind(">")
    while (start := TOKEN_START.search(page, search)) and (start.start() < last or page.startswith("<!--", start.start())):
        match = token.match(page, start.start())
        if not match and (match := LOOSE_TOKEN.match(page, start.start())):
            token = LOOSE_TOKEN  # or each later tag would be searched to the end of the page
        if not match:
            search = start.start() + 1
            continue
        if match.start() > at:
            yield "", page[at : match.start()]
        at = match.end()
        search = at
        name = (match[2] or "").lower()
        if not name:
            continue
        if match[1]:
            yield f"/{name}", ""
        elif name not in VOID and (name in HIDDEN or is_around(name, match[3])):
            if name in RAW:
                end = RAW[name].search(page, at)
                at = end.end() if end else len(page)
            else:
                at = element_end(page, name, at, broken)
            yield f"-{name}", ""
        else:
            yield name, ""
        search = at
    if at < len(page):
        yield "", page[at:]


def learn_weights(pages: Iterable[str]) -> Weights:
    """Tag weights from labelled pages, whose content stands in one article or main element.

    A word earns 1. A tag costs as much as its share outside the content exceeds
    its share inside, as a logarithm, but never more than three words earn: the
    labelled pages may lack a tag that other articles use.
    """
    inside: Counter[str] = Counter()
    outside: Counter[str] = Counter()
    for page in pages:
        content = False
        for kind, text in tokens(page):
            if kind in LABELS:
                content = True
            elif kind.lstrip("/") in LABELS:
                content = False
            elif kind:
                (inside if content else outside)[kind] += 1
            else:
                (inside if content else outside)[""] += len(text.split())
    total_in, total_out = sum(inside.values()) + 1, sum(outside.values()) + 1
    odds = {k: math.log((inside[k] + 0.5) / total_in) - math.log((outside[k] + 0.5) / total_out) for k in {*inside, *outside}}
    return {k: min(-0.01, max(-3.0, v)) for k, v in odds.items() if k}


def main_text(page: str | None, weights: Weights) -> str:
    """The text of the best region: white space made single, blocks joined by a space.

    No region crosses the edge of an outermost article or main element. One that
    stands inside another is part of its content and costs what any tag does.
    """
    if not page:
        return ""
    parts = list(tokens(page))
    best, best_span, total, start = 0.0, (0, 0), 0.0, 0
    outer, depth = "", 0
    for n, (kind, text) in enumerate(parts):
        name = kind.lstrip("/")
        if name in LABELS and (not depth or name == outer):
            edge, outer = not depth, name
            depth = max(0, depth + (1 if kind == name else -1))
            total += -math.inf if edge or not depth else weights.get(kind, UNSEEN)
        elif kind:
            total += weights.get(kind, UNSEEN)
        else:
            total += len(text.split())
        if total <= 0:
            total, start = 0.0, n + 1
        elif total > best:
            best, best_span = total, (start, n + 1)
    text = "".join(" " if kind.lstrip("-/") in _BLOCKS else html.unescape(text) for kind, text in parts[slice(*best_span)])
    return " ".join(text.split())


_BLOCKS = frozenset((*BLOCKS, *HIDDEN))


def labelled_pages(pages: DataFrame, sample: int) -> list[str]:
    """At most ``sample`` distinct pages that mark their own content with one article or main element.

    Tasks first offer hashes of their pages; only the pages chosen by these reach
    Spark's driver, however many tasks there are.
    """
    marked = pages.filter(F.regexp_count("html", F.lit("(?i)<(article|main)[\\s>]")) == 1).select("html", F.xxhash64("html").alias("key"))
    chosen = [r["key"] for r in marked.select("key").distinct().orderBy("key").limit(sample).collect()]
    return [r["html"] for r in marked.filter(F.col("key").isin(chosen)).dropDuplicates(["key"]).collect()]


def extract_main_text(spark: SparkSession, pages: DataFrame, weights: Weights | None = None, sample: int = 200) -> DataFrame:
    """Add the main text of every page: page_id, url and text.

    Weights are learned from a sample of at most ``sample`` labelled pages unless
    given. Null and empty pages have an empty text. Pages of any length are read
    whole. One row per row of ``pages``.
    """
    weights = weights or learn_weights(labelled_pages(pages, sample))

    @F.pandas_udf("string")
    def extracted(page: pd.Series) -> pd.Series:
        return page.map(lambda p: main_text(p, weights))

    return pages.select("page_id", "url", extracted(F.coalesce("html", F.lit(""))).alias("text"))
