"""Extract the main text of web pages as the best-scoring stretch of each page.

Words count for a stretch and tags against it.  How much a tag costs is learned
from pages that mark their main text themselves: tags that are common inside it
cost little, and a tag hardly ever seen inside ends every stretch.  One scan over a
page finds the stretch with the highest total.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from math import inf, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patfold.llm.text import Texts, annotate, summarise

#: Skipped parts, tags and texts.  A quote counts only where a value begins, and what
#: is never closed reaches to the end of the page, so each character is read once.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b[^<>]*/>|<(script|style|noscript|template|textarea|svg|iframe)\b.*?(?:</\1\b[^>]*(?:>|\Z)|\Z)"
    r"|<(?:[!?]|/(?![a-z]))[^>]*(?:>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>]*+))*+)(?:>|\Z)|[^<]+|<",
    re.DOTALL | re.IGNORECASE,
)

#: Elements that are never main text, wherever they stand.
_ASIDE = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu"}

#: Elements named so by a whole class, id or role are most likely not main text either.
_ASIDE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie", "cookies",
    "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "promo", "related", "share", "sidebar", "social",
    "sponsored", "subscribe", "complementary", "contentinfo",
}
#: These are navigation only if they consist of links.
_LINK_NAMES = {"breadcrumb", "breadcrumbs", "menu", "nav", "navbar", "navigation"}
_ATTRIBUTE = re.compile(r"([^\s=/]++)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>]*+)))?+|.", re.DOTALL)

#: Text runs on across these.
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q",
           "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_BLOCKS = _ASIDE | {"article", "blockquote", "body", "caption", "dd", "div", "dl", "dt", "fieldset", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "html",
                    "li", "main", "ol", "p", "pre", "section", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_MAIN = ("article", "main")

#: How much more or less a tag costs than others, as long as no page has shown it.
_COSTS = dict.fromkeys(("div", "section"), 4) | dict.fromkeys((*(_INLINE - {"a"}), "blockquote", "h1", "h2", "h3", "h4", "h5", "h6", "p", "pre"), 0.1)

#: All elements of HTML, old ones included; any other name counts as ``custom``.
_ELEMENTS = frozenset("""
    a abbr acronym address applet area article aside audio b base basefont bdi bdo bgsound big blink blockquote body br button canvas caption
    center cite code col colgroup data datalist dd del details dfn dialog dir div dl dt em embed fieldset figcaption figure font footer form
    frame frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html i iframe image img input ins isindex kbd keygen label legend li link listing
    main map mark marquee math menu menuitem meta meter multicol nav nextid nobr noembed noframes noscript object ol optgroup option output p
    param picture plaintext portal pre progress q rb rp rt rtc ruby s samp script search section select slot small source spacer span strike
    strong style sub summary sup svg table tbody td template textarea tfoot th thead time title tr track tt u ul var video wbr xmp
""".split())

#: Start tags that end an open element without an end tag of its own, unless one of the last set lies between.
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_ENDS_P = _HEADINGS | {
    "address", "article", "aside", "blockquote", "center", "details", "dialog", "dir", "div", "dl", "fieldset", "figcaption", "figure", "footer",
    "form", "header", "hgroup", "hr", "li", "dd", "dt", "main", "menu", "nav", "ol", "p", "pre", "search", "section", "summary", "table", "ul",
}
_SCOPE = {"table", "td", "th", "caption", "object", "marquee", "html"}
_IMPLIED_ENDS = [
    (_ENDS_P, {"p"}, _SCOPE | {"button"}),
    ({"li"}, {"li"}, _SCOPE | {"ul", "ol", "menu", "dir"}),
    ({"dd", "dt"}, {"dd", "dt"}, _SCOPE | {"dl"}),
    ({"option", "optgroup"}, {"option"}, {"select"}),
    ({"optgroup"}, {"optgroup"}, {"select"}),
    ({"td", "th", "tr", "tbody", "thead", "tfoot"}, {"td", "th", "caption"}, {"table"}),
    ({"tr", "tbody", "thead", "tfoot"}, {"tr"}, {"table"}),
    ({"tbody", "thead", "tfoot"}, {"tbody", "thead", "tfoot", "caption"}, {"table"}),
    ({"body"}, {"head"}, set()),
]
_STARTS = {name: [(ends, scope) for starts, ends, scope in _IMPLIED_ENDS if name in starts] for starts, _, _ in _IMPLIED_ENDS for name in starts}
_TABLE_PARTS = {"table", "caption", "tbody", "thead", "tfoot", "tr", "td", "th"}


def page_parts(page: str) -> Iterator[tuple[str, str]]:
    """Texts as ``("", text)`` and tags as ``("p" or "/p", "")``, without elements that are never main text.

    An element that only its names speak against stays if the page's ``article``
    or ``main`` lies in it, or if it is named as a menu but most of its words are
    no links.
    """
    parts: list[tuple[str, str]] = []
    words, linked = [0], [0]  # before each part: all words, and those of links
    asides: list[tuple[int, set[str]]] = []  # first part of each, and the names that speak against it
    ends: dict[int, int] = {}
    opened = _Opened(ends)

    for found in _TOKEN.finditer(page):
        name = (found[3] or "").lower()
        if not name:
            if found[0][:2] in ("<!", "<?", "</") or found[1] or found[0].endswith("/>"):
                continue
            parts.append(("", found[0]))
            n = len(found[0].split())
            words.append(words[-1] + n)
            linked.append(linked[-1] + n * bool(opened.places["a"]))
            continue
        at = len(parts)
        if found[2]:
            scope = {"table"} if name in _TABLE_PARTS else _BLOCKS if name in _INLINE else _SCOPE
            opened.close(_HEADINGS if name in _HEADINGS else {name}, scope - {name}, at + 1)
        else:
            for names, scope in _STARTS.get(name, ()):
                opened.close(names, scope, at)
            if name not in _VOID:
                opened.add(name, at)
                if name in _ASIDE:
                    asides.append((at, {name}))
                elif name not in (*_MAIN, "body", "html") and (names := _aside_names(found[4])):
                    asides.append((at, names))
        parts.append((found[2] + (name if name in _ELEMENTS else "custom"), ""))
        words.append(words[-1])
        linked.append(linked[-1])

    done = 0
    main = next((k for k, (tag, _) in enumerate(parts) if tag in _MAIN), None)
    for start, names in asides:
        end = ends.get(start, len(parts))
        if start < done:
            continue
        if parts[start][0] not in _ASIDE:
            if main is not None and start < main < end:
                continue
            if names <= _LINK_NAMES and 2 * (linked[end] - linked[start]) < words[end] - words[start]:
                continue
        yield from parts[done:start]
        yield f"{parts[start][0]} aside", ""
        done = end
    yield from parts[done:]


class _Opened:
    """The elements open at a place of a page; ``ends`` gets the part at which each one ended."""

    def __init__(self, ends: dict[int, int]):
        self.ends, self.stack = ends, []
        self.places: dict[str, list[int]] = defaultdict(list)  # of each name in the stack

    def add(self, name: str, part: int) -> None:
        self.places[name].append(len(self.stack))
        self.stack.append((name, part))

    def close(self, names: set[str], scope: set[str], end: int) -> None:
        """End the innermost open element of these names and all inside it, unless one of ``scope`` lies between."""
        last = max((self.places[name][-1] for name in names if self.places.get(name)), default=-1)
        if last < 0 or last < len(self.stack) - 1 and any(self.places[name][-1] > last for name in scope if self.places.get(name)):
            return
        while len(self.stack) > last:
            name, part = self.stack.pop()
            self.places[name].pop()
            self.ends[part] = end


def _aside_names(attributes: str) -> set[str]:
    """Names of asides that are a whole class, id or role."""
    if "=" not in attributes:
        return set()
    named = (a or b or c for key, a, b, c in _ATTRIBUTE.findall(attributes) if key.lower() in ("class", "id", "role"))
    return _ASIDE_NAMES.intersection(" ".join(named).lower().split())


def learn_tag_weights(pages: DataFrame, rare: float = 0.01) -> dict[str, float]:
    """What each tag adds to a stretch, from all pages with one ``article`` or ``main`` element.

    The weight is the log-odds that the tag is inside, zero at most.  If fewer
    than ``rare`` of them are inside, it ends every stretch.  All elements that
    HTML doesn't know share one weight, so the table stays small for any pages.
    """

    def count(texts: Texts, piece: pa.RecordBatch) -> dict:
        inside: Counter[str] = Counter()
        total: Counter[str] = Counter()
        for k in range(len(texts)):
            tags = [tag for tag, _ in page_parts(texts[k].decode()) if tag]
            main = next((m for m in _MAIN if tags.count(m) == tags.count("/" + m) == 1), None)
            if main:
                total.update(tags)
                inside.update(tags[tags.index(main) + 1 : tags.index("/" + main)])
        return {"tag": list(total), "inside": [inside[t] for t in total], "total": list(total.values())}

    counted = summarise(pages.select(F.col("html").cast("string").alias("text")), count, "tag string, inside long, total long")
    summed = counted.groupBy("tag").agg(F.sum("inside").alias("inside"), F.sum("total").alias("total"))
    return {
        r.tag: -inf if r.inside < rare * r.total else min(0.0, log((r.inside + 0.5) / (r.total - r.inside + 0.5))) for r in summed.collect()
    }


def main_text(page: str, weights: dict[str, float], unknown: float = -3.0) -> str:
    """The blocks of the best stretch, one per line, with single spaces and character references decoded.

    Tags without a weight cost ``unknown``.  Wrappers cost four times that, since
    they mostly part the main text from something else, and tags of running text a tenth.
    """
    parts = list(page_parts(page))
    best, best_range, total, begin = 0.0, (0, 0), 0.0, 0
    for k, (tag, text) in enumerate(parts):
        total += weights.get(tag, unknown * _COSTS.get(tag.lstrip("/"), 1)) if tag else len(text.split())
        if total <= 0:
            total, begin = 0.0, k + 1
        elif total > best:
            best, best_range = total, (begin, k + 1)
    blocks = [""]
    for tag, text in parts[slice(*best_range)]:
        name = tag.lstrip("/")
        if not tag:
            blocks[-1] += text
        elif name == "br":
            blocks[-1] += " "
        elif name not in _INLINE:
            blocks.append("")
    lines = (" ".join(html.unescape(block).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, weights: dict[str, float], keep: list[str]) -> DataFrame:
    """``row`` (the ``keep`` columns) and ``main_text`` of every page; null and empty pages have an empty one."""

    def extract(texts: Texts, piece: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([main_text(texts[k].decode(), weights) for k in range(len(texts))], pa.string())]

    return annotate(pages, extract, "main_text string", keep, text="html")
