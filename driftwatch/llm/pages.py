"""Main text of web pages, by differencing each page with its neighbours.

Pages of a host that are next to each other by URL path tend to share a template.
Their text lines are aligned by longest common subsequence, and lines that both
have are the template's, not the page's. Markup then corrects that: menus, notices
and the like go even if no neighbour has them, and an article with lines of the page's
own stays whole, even if another page quotes it. An article that a neighbour has word for word, such as
a teaser on every page, is part of the template.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.common import free_name, map_batches

ARTICLE, CHROME, OPEN = "article", "chrome", "open"
BATCH = 1 << 22
_CHROME_TAGS = {
    "nav", "header", "footer", "aside", "form", "script", "style", "noscript", "template", "button", "select", "dialog",
    "iframe", "svg", "menu", "head",
}
_CHROME_NAMES = re.compile(
    r"(?i)(^|[\s_-])(ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notices?|popup|modal|newsletter|subscribe"
    r"|sidebar|menu|nav\w*|breadcrumbs?|header|footer|comments?|disqus|repl(y|ies)|share|social|related)($|[\s_-])"
)
#: Inside an article these words name its title block.
_TITLE_NAMES = re.compile(r"(?i)(?<![^\s_-])header(?![^\s_-])")
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6", "hgroup"}
_HEAD_TAGS = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
_ENDS_P = _HEADINGS | {
    "address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "header", "hr", "li", "listing", "main", "menu", "nav", "ol", "p", "pre", "search",
    "section", "summary", "table", "ul",
}
_CELLS, _GROUPS = {"td", "th"}, {"thead", "tbody", "tfoot", "caption", "colgroup"}
#: Elements without an end tag that a start tag ends, and the elements beyond which it ends none.
_ENDS = {
    **dict.fromkeys(_ENDS_P, ({"p"}, {"button", "caption", "object", "table", "td", "template", "th"})),
    "li": ({"li", "p"}, {"menu", "ol", "table", "template", "ul"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt", "p"}, {"dl", "table", "template"})),
    **dict.fromkeys(_CELLS, (_CELLS, {"table", "template"})),
    "tr": (_CELLS | {"tr", "caption", "colgroup"}, {"table", "template"}),
    **dict.fromkeys(_GROUPS, (_CELLS | _GROUPS | {"tr"}, {"table", "template"})),
}
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s",
    "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}


def _is_chrome(tag: str, given: dict[str, str | None], inside: bool) -> bool:
    """Whether an element's names say that it is chrome.

    Inside an article, a heading's or section's id is made from its title, so
    headings stay whatever they are called, and a section's id only counts as a whole.
    """
    names = [given.get(a) or "" for a in ("class", "id", "role")]
    if inside and tag in _HEADINGS:
        return False
    if inside:
        names = [_TITLE_NAMES.sub("", x) for x in names]
        if tag == "section" and not _CHROME_NAMES.fullmatch(names[1]):
            names[1] = ""
    return any(_CHROME_NAMES.search(x) for x in names)


class _Open:
    """A page's open elements, found by name and counted by kind without walking through them."""

    def __init__(self):
        self.items, self.places, self.kinds = [], defaultdict(list), Counter()

    def push(self, tag: str, kind: str | None) -> None:
        self.places[tag].append(len(self.items))
        self.items.append((tag, kind))
        self.kinds[kind] += 1

    def top(self) -> str | None:
        return self.items[-1][0] if self.items else None

    def last(self, tag: str) -> int:
        """Where the last element of a name stands; -1 if there is none."""
        return self.places[tag][-1] if self.places.get(tag) else -1

    def _forget(self, tag: str | None, kind: str | None) -> None:
        if tag:
            self.places[tag].pop()
            self.kinds[kind] -= 1

    def cut(self, at: int) -> None:
        """End the element at a place and all within it."""
        while len(self.items) > at:
            self._forget(*self.items.pop())

    def remove(self, at: int) -> None:
        """End the last element of its name alone; those within it stay open."""
        self._forget(*self.items[at])
        self.items[at] = None, None
        while self.items and not self.items[-1][0]:
            self.items.pop()


class _Lines(HTMLParser):
    """Collects a page's text blocks, each with the kind of element it stands in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines, self.text, self.open = [], [], _Open()

    def kind(self) -> str:
        return CHROME if self.open.kinds[CHROME] else ARTICLE if self.open.kinds[ARTICLE] else OPEN

    def end_block(self) -> None:
        if line := " ".join("".join(self.text).split()):
            self.lines.append((self.kind(), line))
        self.text = []

    def end_implied(self, tag: str) -> None:
        """Ends the elements whose end tag may be left out before ``tag``."""
        head = self.open.places["head"]
        if head and (tag == "body" or self.open.top() == "head" and tag not in _HEAD_TAGS):
            self.open.cut(head[0])
        if tag not in _ENDS:
            return
        ended, beyond = _ENDS[tag]
        limit = max(self.open.last(t) for t in beyond)
        within = [p[i] for t in ended if (p := self.open.places.get(t)) and (i := bisect_right(p, limit)) < len(p)]
        if within:
            self.open.cut(min(within))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE:
            self.end_block()
        self.end_implied(tag)
        if tag in _VOID:
            return
        given = dict(attrs)
        inside = self.open.kinds[ARTICLE] > 0
        named = _is_chrome(tag, given, inside)
        if tag in _CHROME_TAGS and not (tag == "header" and inside) or named and tag not in ("html", "body", "article", "main"):
            if tag in _INLINE:
                self.end_block()
            self.open.push(tag, CHROME)
        else:
            self.open.push(tag, ARTICLE if tag in ("article", "main") or given.get("role") == "main" else None)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE:
            self.end_block()

    def handle_endtag(self, tag: str) -> None:
        at = self.open.last(tag)
        marked = at >= 0 and self.open.items[at][1]
        if tag not in _INLINE or marked:
            self.end_block()
        if at >= 0 and (tag not in _INLINE or at == len(self.open.items) - 1 or marked):
            self.open.cut(at)
        elif at >= 0:
            self.open.remove(at)

    def handle_data(self, data: str) -> None:
        if self.open.top() == "head" and data.strip():
            self.end_block()
            self.open.cut(len(self.open.items) - 1)
        self.text.append(data)


def text_lines(html: str | None) -> list[tuple[str, str]]:
    """(kind, text) of a page's blocks in order; white space is one space."""
    page = _Lines()
    page.feed(html or "")
    page.close()
    page.end_block()
    return page.lines


def shared_lines(mine: list[str], theirs: list[str]) -> set[int]:
    """Places in ``mine`` of a longest common subsequence with ``theirs``.

    A row of the table of lengths is one integer with a bit for each line of
    ``mine``, so the table of two long pages stays small.
    """
    start, end = 0, 0
    while start < min(len(mine), len(theirs)) and mine[start] == theirs[start]:
        start += 1
    while end < min(len(mine), len(theirs)) - start and mine[-1 - end] == theirs[-1 - end]:
        end += 1
    found = {*range(start), *range(len(mine) - end, len(mine))}
    common = set(mine[start : len(mine) - end]) & set(theirs[start : len(theirs) - end])
    a = [i for i in range(start, len(mine) - end) if mine[i] in common]
    b = [x for x in theirs[start : len(theirs) - end] if x in common]
    at: dict[str, int] = {}
    for bit, i in enumerate(a):
        at[mine[i]] = at.get(mine[i], 0) | 1 << bit
    full = (1 << len(a)) - 1
    rows = [full]  # a zero bit: the subsequence grows by one at this line
    for line in b:
        row, hit = rows[-1], rows[-1] & at[line]
        rows.append((row + hit | row - hit) & full)
    i, j = len(a), len(b)
    while i and j:
        if rows[j] >> (i - 1) & 1:
            i -= 1
        elif not rows[j - 1] >> (i - 1) & 1:
            j -= 1
        else:
            found.add(a[i - 1])
            i, j = i - 1, j - 1
    return found


def main_text(lines: list[tuple[str, str]], neighbours: list[list[tuple[str, str]]]) -> str:
    """The page's own text: without lines it shares with a neighbour and without chrome.

    Articles stay whole if they have a line that no neighbour has. If none does, all of them stay, since the
    neighbour may have copied them.
    """
    own = _own(lines)
    shared = set()
    for other in neighbours:
        shared |= shared_lines([x for _, x in own], [x for _, x in other])
    stretches = groupby(range(len(own)), key=lambda i: own[i][0] == ARTICLE)
    articles = [list(places) for marked, places in stretches if marked]
    if articles:
        kept = [i for a in [a for a in articles if not shared.issuperset(a)] or articles for i in a]
    else:
        kept = [i for i in range(len(own)) if i not in shared]
    return " ".join(own[i][1] for i in kept)


def extract_text(pages: DataFrame, keep: list[str], url: str = "url", html: str = "html") -> DataFrame:
    """Per row: the columns ``keep`` and ``text``, the page's main text; empty if it has none.

    Pages are range-sorted by host and path, which spreads a large host over many
    tasks, and each is compared with the nearest pages before and after it on its
    host that say something else: a copy shares every line and would leave nothing.
    The first and last page of a range have one neighbour. Null pages are empty;
    pages with a null URL count as one host.
    """
    address = F.regexp_replace(F.coalesce(F.col(f"`{url}`"), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://|[?#].*$", "")
    host, path, body = (free_name(pages, x) for x in ("_host", "_path", "_html"))
    parts = F.split(address, "/", 2)
    given = pages.select(
        *[F.col(f"`{c}`") for c in keep], F.lower(F.get(parts, F.lit(0))).alias(host),
        F.coalesce(F.get(parts, F.lit(1)), F.lit("")).alias(path), F.col(f"`{html}`").alias(body),
    )
    ordered = given.repartitionByRange(host, path).sortWithinPartitions(host, path)

    def run(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        out, size = {c: [] for c in (*keep, "text")}, 0
        for kept, text in _texts((row for b in batches for row in zip(b[host], b[body], *(b[c] for c in keep), strict=True))):
            for column, value in zip(out.values(), [*kept, text], strict=True):
                column.append(value)
            size += len(text) + 100
            if size > BATCH:
                yield out
                out, size = {c: [] for c in (*keep, "text")}, 0
        yield out

    fields = "".join(f"`{c}` {pages.schema[c].dataType.simpleString()}, " for c in keep)
    return map_batches(ordered, run, f"{fields}text string")


def _texts(rows: Iterator[tuple]) -> Iterator[tuple[list, str]]:
    """(kept values, main text) of sorted rows (host, page, kept values ...).

    Copies that follow each other wait together for the next page that differs;
    only their kept values are held.
    """
    before, now, waiting = None, None, []  # (host, lines) of the last two pages that differ; kept values of the second's copies

    def finish(after: tuple | None) -> Iterator[tuple[list, str]]:
        if waiting:
            text = main_text(now[1], [x[1] for x in (before, after) if x and x[0] == now[0]])
            yield from ((kept, text) for kept in waiting)

    for where, html, *kept in rows:
        page = (where, text_lines(html))
        if not now or where != now[0] or _own(page[1]) != _own(now[1]):
            yield from finish(page)
            before, now, waiting = now, page, []
        waiting.append(kept)
    yield from finish(None)


def _own(lines: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """What a page says itself; its copy may have other menus or notices."""
    return [x for x in lines if x[0] != CHROME]
