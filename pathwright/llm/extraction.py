"""Main text of web pages, by their markup and by the lines they share with their neighbours.

Pages are sorted by host and path, so that each stands next to the page with the nearest address,
which a site mostly builds from the same template. The text lines of the two are aligned by
longest common subsequence, and shared lines are deleted as furniture.

Markup overrules that comparison where it is clear. Lines in menus, headers, footers, sidebars,
notices, adverts, forms and reader comments go even if no neighbour repeats them. Lines in the
article stay even if one does, since articles are quoted and copied too. So the comparison
decides on pages that don't mark their article.

A NULL page has an empty text. Repeated pages are compared like others, but a page isn't compared
with an exact copy of itself, which would delete all of it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|<[!?][^>]*>""", re.S)
LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements whose content is no text, and those that hold page furniture.
SILENT = {"script", "style", "template", "noscript", "head", "svg", "iframe", "object", "select", "textarea", "button", "title"}
FURNITURE = {"nav", "header", "footer", "aside", "form", "dialog", "menu"}
#: Furniture that can wrap a whole page, article included.
WRAPPERS = {"header", "form"}
#: Names that say where an element stands. Only a whole class, id or role counts: others that hold
#: such a word, like ``has-sidebar`` or ``page-header``, mostly belong to the content.
LAYOUT_NAMES = {"banner", "breadcrumb", "breadcrumbs", "footer", "header", "menu", "nav", "navbar", "navigation", "sidebar", "widget"}
#: What may stand beside them in a name without changing what it says.
SITE_WORDS = {"area", "bottom", "left", "main", "primary", "right", "secondary", "site", "top", "widgets"}
#: Words for what is never part of an article, if the rest of the name says only what shape it has.
FOREIGN_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "comment", "comments", "consent", "cookie", "cookies", "disqus", "modal",
    "newsletter", "notice", "notices", "popup", "promo", "related", "share", "sharing", "social", "sponsor", "sponsored", "subscribe"}
SHAPE_WORDS = {
    "actions", "banner", "bar", "block", "box", "buttons", "container", "content", "form", "icons", "inner", "item", "items", "links",
    "list", "message", "overlay", "panel", "posts", "section", "signup", "slot", "thread", "unit", "wrap", "wrapper"}
#: Names with these words tell what an element has or allows, not what it is.
STATE_WORDS = {"has", "no", "with", "without", "open", "closed", "enabled", "disabled", "free"}
#: Their content isn't markup.
RAW = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in ("script", "style", "textarea", "title")}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: What an opening tag ends if it is open; every other block ends a paragraph.
ENDS = {"li": {"p", "li"}, "dt": {"p", "dt", "dd"}, "dd": {"p", "dt", "dd"}, "tr": {"p", "tr", "td", "th"},
        "td": {"p", "td", "th"}, "th": {"p", "td", "th"}}
#: An article inside dropped furniture counts, one inside closed elements doesn't.
ARTICLE, OPEN, DROPPED, CLOSED = 2, 1, 0, -1


def _named(attributes: str) -> int:
    """What the class, id and role of an element say about its content."""
    place = OPEN
    for m in LABEL.finditer(attributes):
        for name in (m[1] or m[2] or m[3] or "").lower().split():
            words = set(re.findall("[a-z]+", name))
            if words & STATE_WORDS:
                continue
            if words & FOREIGN_WORDS and words <= FOREIGN_WORDS | SHAPE_WORDS | LAYOUT_NAMES | SITE_WORDS:
                return CLOSED
            if words & LAYOUT_NAMES and words <= LAYOUT_NAMES | SITE_WORDS:
                place = DROPPED
    return place


def _place(tag: str, attributes: str, around: int) -> int:
    """Where the content of an element stands, given where the element stands."""
    if around == CLOSED or tag in SILENT:
        return CLOSED
    named = OPEN if tag in {"html", "body", "main"} else _named(attributes)
    if named == CLOSED:
        return CLOSED
    if tag in {"article", "main"}:
        return ARTICLE
    if named == DROPPED or around == DROPPED:
        return DROPPED if tag not in FURNITURE - WRAPPERS else CLOSED
    if tag in FURNITURE:  # an article has a header of its own, with its title
        return ARTICLE if tag == "header" and around == ARTICLE else DROPPED if tag in WRAPPERS else CLOSED
    return around


def lines(html: str) -> tuple[list[str], list[str]]:
    """Text blocks of a page in order: those in its article, and those that markup leaves open."""
    found: dict[int, list[str]] = {ARTICLE: [], OPEN: []}
    stack: list[tuple[str, int]] = []
    words: list[str] = []
    at = 0

    def close() -> None:
        if text := " ".join(unescape("".join(words)).split()):
            found[next((p for name, p in reversed(stack) if name not in INLINE), OPEN)].append(text)
        words.clear()

    def end(names: set[str], through: set[str] | None) -> None:
        """End the innermost open element of ``names``, unless one outside ``through`` is open in it."""
        for k in range(len(stack) - 1, -1, -1):
            if stack[k][0] in names:
                del stack[k:]
            elif through is None or stack[k][0] in through:
                continue
            return

    while m := TOKEN.search(html, at):
        if not stack or stack[-1][1] > DROPPED:
            words.append(html[at:m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if tag == "br":
            words.append(" ")
        if tag not in INLINE:
            close()
        if m[1]:
            end({tag}, INLINE if tag in INLINE else None)
        elif tag in RAW:
            over = RAW[tag].search(html, at)
            at = over.end() if over else len(html)
        elif tag not in VOID:
            if tag not in INLINE:
                end(ENDS.get(tag, {"p"}), INLINE)
            stack.append((tag, _place(tag, m[3], stack[-1][1] if stack else OPEN)))
    if not stack or stack[-1][1] > DROPPED:
        words.append(html[at:])
    close()
    return found[ARTICLE], found[OPEN]


def common(one: list[str], other: list[str]) -> set[int]:
    """Positions in ``one`` of a longest common subsequence with ``other``: the longest rising
    run of matching positions, found with one bisection for each match."""
    where: dict[str, list[int]] = {}
    for k, line in enumerate(other):
        where.setdefault(line, []).insert(0, k)
    tails: list[int] = []
    ends: list[tuple] = []  # for each length, the chain of positions that ends it
    for k, line in enumerate(one):
        for match in where.get(line, ()):
            at = bisect_left(tails, match)
            chain = (k, ends[at - 1] if at else None)
            tails[at:at + 1], ends[at:at + 1] = [match], [chain]
    out, chain = set(), ends[-1] if ends else None
    while chain:
        out.add(chain[0])
        chain = chain[1]
    return out


def without_shared(open_lines: list[str], neighbour: list[str]) -> str:
    shared = common(open_lines, neighbour)
    return "\n".join(line for k, line in enumerate(open_lines) if k not in shared)


def _difference(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Main texts of pages that come in order of host and path."""
    host, before, last = None, None, None  # last: the latest open lines; before: others ahead of them
    waiting: list[tuple] = []  # pages that begin a host, all with the same open lines

    def flush(neighbour: list[str]) -> list[tuple]:
        out = [(page, url, without_shared(last, neighbour)) for page, url in waiting]
        waiting.clear()
        return out

    for rows in batches:
        out = []
        for page, url, of, html in zip(rows["page"], rows["url"], rows["host"], rows["html"]):
            if of != host:
                out += flush([])
                host, before, last = of, None, None
            article, open_lines = lines(html)
            if article:
                out.append((page, url, "\n".join(article)))
                continue
            if last is not None and open_lines != last:
                out += flush(open_lines)
                before = last
            last = open_lines
            if before is None:
                waiting.append((page, url))
            else:
                out.append((page, url, without_shared(open_lines, before)))
        yield pd.DataFrame(out, columns=["page", "url", "text"])
    yield pd.DataFrame(flush([]), columns=["page", "url", "text"])


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """One row per page: its key, its address and ``text``, its lines joined by newlines.

    A page is compared with the one before it on its host, and the first one with the one after.
    A host that spreads over several tasks has a first page in each.
    """
    address = F.coalesce(F.col(url), F.lit(""))
    kind = pages.schema[key].dataType.simpleString()
    rows = pages.select(
        F.col(key).alias("page"), F.col(url).alias("url"), F.regexp_extract(address, "^[^/?#]*//([^/?#]*)", 1).alias("host"),
        F.regexp_extract(address, "^[^/?#]*//[^/?#]*([^?#]*)", 1).alias("path"), F.coalesce(F.col(html), F.lit("")).alias("html"))
    order = ["host", "path", "page"]
    found = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
        _difference, f"page {kind}, url string, text string")
    return found.select(F.col("page").alias(key), F.col("url").alias(url), "text")
