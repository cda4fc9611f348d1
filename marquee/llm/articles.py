"""Main text of web pages by scoring their element tree.

Each paragraph gives points for its length and commas to the elements around
it, less to those further out, and less if much of it is links.  The element
with most points holds the article, or a section of it.  The article element
around it is kept or, without one, the closest element that holds nearly all prose
of the page, lists of links excepted.  Menus, adverts and the like are left out by
their element names and class names, unless the article itself turns out to be in them.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.tables import load

#: Where markup begins: a comment, an element without markup inside, a tag or a declaration.
_OPENING = re.compile(r"<(?:(!--)|(script|style|noscript|template|svg|iframe|textarea|title)\b|(/?)([a-z][a-z0-9:-]*)|[/!?])", re.I)
_ATTRIBUTES = re.compile(r"(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
              "strong sub sup time tt u var wbr".split())
_LEFT_OUT = set("nav footer aside form button select menu dialog head object audio video canvas".split())
#: A form may be around the whole page, and a head that isn't closed too.
_NEVER_ARTICLE = _LEFT_OUT - {"form", "head"}
#: Whole class names, ids and roles of readers' comments, with "-" for "_".
_COMMENTS = set("comment comments comment-list comment-section comments-area comments-section disqus disqus-thread".split())
#: Those of all that isn't part of an article.  Parts of names say little: "has-sidebar" is the layout around it.
_LEFT_OUT_NAMES = _COMMENTS | set(
    "ad ads ad-banner ad-container ad-slot ad-wrapper adsbygoogle advert adverts advertisement advertising banner "
    "breadcrumb breadcrumbs consent cookie cookies cookie-banner cookie-consent cookie-notice footer gdpr main-menu "
    "main-nav main-navigation masthead menu modal nav nav-menu navbar navigation newsletter newsletter-signup notice "
    "page-footer popup promo promoted related related-articles related-posts share share-buttons sharing side-bar "
    "sidebar signup site-footer site-header site-nav social social-links social-share sponsor sponsored subscribe "
    "toolbar widget widget-area".split())
_WHOLE = {"html", "body", "main", "article"}
#: Open elements that end when an element of this name begins, besides paragraphs.
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
              "tr": {"tr", "td", "th"}, "option": {"option"}}
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Text without a paragraph element around it counts as a paragraph from this many characters on.
_LONG = 80
_PARAGRAPHS = set("p pre li dd dt td th blockquote".split()) | _HEADINGS
#: Share of a page's prose that may be outside the article.
_LITTLE = 0.05
_PROSE = _PARAGRAPHS - _HEADINGS


def _tag_ends(page: str) -> tuple[list[int], list[int]]:
    """All quotes and ``>`` of a page, and for each where a tag ends in which it comes first; -1 if never."""
    marks = [m.start() for m in re.finditer("[>\"']", page)]
    ends, following = [-1] * (len(marks) + 1), {}
    for k in range(len(marks) - 1, -1, -1):
        sign = page[marks[k]]
        ends[k] = marks[k] if sign == ">" else ends[following.get(sign, len(marks) - 1) + 1]
        following[sign] = k
    return marks, ends


def _tags(page: str) -> Iterator[tuple[int, int, str, str, str]]:
    """Start and end of all markup in a page; for tags also the slash of closing ones, name and attributes.

    A tag whose quotes never close ends at the next ``>``.  The time is linear: from the first such tag on,
    all ends are looked up.
    """
    at, ends, last = 0, None, page.rfind(">")
    while opening := _OPENING.search(page, at):
        start, at = opening.span()
        comment, raw, slash, name = opening.groups()
        if comment or raw:
            end = re.compile("-->" if comment else rf"</{raw}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            yield start, at, "", "", ""
        elif at <= last:
            found = _ATTRIBUTES.match(page, at) if name and not ends else None
            if name and not found:
                ends = ends or _tag_ends(page)
            close = found.end() - 1 if found else ends[1][bisect_left(ends[0], at)] if name else -1
            inside = at
            at = (page.find(">", at) if close < 0 else close) + 1
            yield (start, at, slash, name, page[inside:close]) if close >= 0 else (start, at, "", "", "")


class _Tree:
    """Block elements of a page and the text blocks in them, in page order.

    Elements that begin at the places ``wanted`` aren't left out.
    """

    def __init__(self, page: str, wanted: frozenset[int] = frozenset()):
        self.tag, self.parent = ["body"], [0]
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters inside links
        self._stack, self._open = [0], Counter(body=1)
        self._left_out = 0  # elements on the stack that aren't part of an article
        self._gone, self._comments = [False], [False]
        self._begins, self._wanted = [-1], wanted
        self._lost = [0]  # characters of paragraphs, outside links, that were left out; by element
        self._text: list[str] = []
        self._links, self._in_link = 0, False
        at = 0
        for start, end, slash, name, attributes in _tags(page):
            self._add(page[at:start])
            at = end
            if name and slash:
                self._end(name.lower())
            elif name:
                self._begin(name.lower(), attributes, start)
        self._add(page[at:])
        self._flush()

    def _add(self, text: str) -> None:
        if self._left_out:
            size = 0 if self._in_link else len(text.strip())
            if size >= _LONG or self.tag[self._stack[-1]] in _PROSE:
                self._lost[self._stack[-1]] += size
        elif text:
            text = html.unescape(text) if "&" in text else text
            self._text.append(text)
            self._links += len(text) * self._in_link

    def _flush(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append((self._stack[-1], text, min(self._links, len(text))))
        self._text, self._links = [], 0

    def _pop(self) -> None:
        node = self._stack.pop()
        self._open[self.tag[node]] -= 1
        self._left_out -= self._gone[node]

    def _is_left_out(self, tag: str, attributes: str, names: set[str]) -> bool:
        if tag in _LEFT_OUT or tag == "header" and not self._open["article"]:
            return True
        if tag in _WHOLE or not attributes:
            return False
        return not _LEFT_OUT_NAMES.isdisjoint(names) or bool(_HIDDEN.search(attributes))

    def _begin(self, tag: str, attributes: str, at: int) -> None:
        if tag in ("br", "hr"):
            self._add(" ")
        if tag in _VOID:
            return
        names = {name for found in _NAMES.findall(attributes) for x in found for name in x.lower().replace("_", "-").split()}
        gone = at not in self._wanted and self._is_left_out(tag, attributes, names)
        if tag in _INLINE and not gone:
            self._in_link |= tag == "a"
            return
        if tag not in _INLINE:
            self._flush()
            self._in_link = False
            ended = _CLOSED_BY.get(tag, set()) | {"p"}
            while len(self._stack) > 1 and self.tag[self._stack[-1]] in ended:
                self._pop()
        self.tag.append(tag)
        self.parent.append(self._stack[-1])
        self._gone.append(gone)
        self._comments.append(gone and not _COMMENTS.isdisjoint(names))
        self._begins.append(at)
        self._lost.append(0)
        self._stack.append(len(self.tag) - 1)
        self._open[tag] += 1
        self._left_out += gone

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if tag in ("html", "body") or not self._open[tag]:
            return
        if tag not in _INLINE:
            self._flush()
        while self.tag[self._stack[-1]] != tag:
            self._pop()
        self._pop()

    def wrongly_left_out(self) -> frozenset[int]:
        """Where elements begin that were left out but hold an article, or most of the page's paragraphs.

        Inside an article, further articles are comments or teasers.  Comments, and
        what stands beside an article, may well be longer than the article.
        """
        n = len(self.tag)
        lost = self._lost[:]
        for node in range(n - 1, 0, -1):
            lost[self.parent[node]] += lost[node]
        if not lost[0]:
            return frozenset()
        inside = [False] * n
        for node in range(1, n):
            inside[node] = self.tag[node] in ("article", "main") or inside[self.parent[node]]
        kept = [(node, len(text) - linked) for node, text, linked in self.blocks if self.tag[node] not in _HEADINGS]
        half = (lost[0] + sum(size for _, size in kept)) / 2
        has_article = any(size and inside[node] for node, size in kept)
        found = set()
        for node in range(1, n):
            if self.tag[node] in ("article", "main") and lost[node]:
                up = self.parent[node]
                while up and self.tag[up] != "article":
                    found.add(up)
                    up = self.parent[up]
            if (self._gone[node] and lost[node] > half and self.tag[node] not in _NEVER_ARTICLE
                    and (inside[node] or not has_article) and not (self._comments[node] and kept)):
                found.add(node)
        return frozenset(self._begins[node] for node in found if self._gone[node])

    def main_text(self) -> str:
        """Text blocks of the best element and of the other sections around it, joined by spaces."""
        n = len(self.tag)
        points, length, links, held = [0.0] * n, [0] * n, [0] * n, [0] * n
        for node, text, linked in self.blocks:
            length[node] += len(text)
            links[node] += linked
            held[node] += len(text) if 2 * linked < len(text) else 0
            gain = (1 + len(text) / 100 + sum(map(text.count, ",،、，"))) * (1 - linked / len(text))
            up = self.parent[node] if self.tag[node] in _PARAGRAPHS else node
            while gain > 0.01:
                points[up] += gain
                if not up:
                    break
                up, gain = self.parent[up], gain / 2
        for node in range(n - 1, 0, -1):
            length[self.parent[node]] += length[node]
            links[self.parent[node]] += links[node]
            held[self.parent[node]] += held[node]
        prose = [1 - links[i] / max(length[i], 1) for i in range(n)]
        best = max(range(n), key=lambda i: points[i] * prose[i])
        whole = None
        for kind in ("article", "main"):
            up = best
            while up and whole is None:
                whole = up if self.tag[up] == kind else None
                up = self.parent[up]
        around = set()  # elements of which only the parts with prose are kept
        if whole is None:
            up = self.parent[best]
            around.add(up)
            while up and held[up] < (1 - _LITTLE) * held[0]:
                up = self.parent[up]
                around.add(up)
        kept = [False] * n
        for node in range(n):  # parents come before their children
            up = self.parent[node]
            kept[node] = kept[up] or node == (best if whole is None else whole)
            if not kept[node] and node not in around and up in around:
                kept[node] = prose[node] > 0.5 or self.tag[node] in _HEADINGS
                if not kept[node] and held[node] > _LITTLE * held[0]:
                    around.add(node)
        return " ".join(text for node, text, linked in self.blocks if kept[node] or node in around and 2 * linked < len(text))


def main_text(page: str | None) -> str:
    """Text of the article on a page, white space made single spaces; empty if there is none."""
    if not page:
        return ""
    tree = _Tree(page)
    wanted = tree.wrongly_left_out()
    return (_Tree(page, wanted) if wanted else tree).main_text()


def extract_articles(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Replace the raw page in ``html_col`` by its main text in ``text_col``.

    A null or empty page gives an empty text.  Markup that is cut off or wrongly
    nested is read as far as it goes.  Other columns are kept; one named like
    ``text_col`` is replaced.
    """
    kept = [c for c in pages.columns if c not in (html_col, text_col)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array((main_text(page.as_py()) for page in batch.column(html_col)), pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), texts], names=[*kept, text_col])

    return pages.mapInArrow(run, pages.select(*(F.col(f"`{c}`") for c in kept)).schema.add(text_col, "string"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every landed page and its number of characters."""
    found = extract_articles(load(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
