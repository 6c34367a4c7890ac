"""The main text of web pages, found by scoring the page's tree.

Each block of text gives its container points for its length and its commas,
fewer the more of it is links, and the containers around that one get a share.
The container with the most points is kept with those siblings that read like a
part of the same text. Menus, headers, footers, forms, adverts, notices and
comments are left out beforehand, by their tag or by the words in their class.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements that aren't text for readers of the article.
LEFT_OUT = set("""nav header footer aside form button select dialog menu iframe object svg canvas
    audio video map template noscript""".split())
#: The same by words of the class, id or role.
LEFT_OUT_WORDS = set("""ad ads advert adverts advertisement advertising sponsor sponsored promo
    banner cookie cookies consent gdpr notice popup modal newsletter subscribe sidebar menu nav
    navbar navigation breadcrumb breadcrumbs footer header masthead comment comments disqus share
    sharing social related widget toolbar complementary contentinfo""".split())
#: Those of the words that name a text of its own kind, never a wrapper around the page's text.
OWN_TEXTS = set("""cookie cookies consent gdpr notice popup modal newsletter subscribe comment
    comments disqus""".split())
#: Elements whose content isn't markup.
RAW = ("script", "style", "textarea", "title", "xmp")
#: Elements that hold a piece of text; their points go to the container around them.
PIECES = set("p h1 h2 h3 h4 h5 h6 li dt dd pre td th figcaption caption summary".split())
CONTAINERS = set("""html body main article section div ul ol dl table thead tbody tfoot tr
    blockquote figure details fieldset address center hgroup search hr""".split())
BLOCKS = PIECES | CONTAINERS | LEFT_OUT
#: An element of these that is still open ends where the next one begins.
SAME_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
             "td": {"td", "th"}, "th": {"td", "th"}}
ARTICLES = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>"""
    r"""|<[!?/][^>]*+>""", re.S)
_NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_CLASS = re.compile(_NAMED.pattern.replace("|id", ""), re.I)
_WORD = re.compile(r"[a-z]+")
#: A class such as "no-sidebar" tells what is beside or inside the element.
_BESIDE = re.compile(r"(?<![\w-])(?:no|with|without|has)[-_][\w-]+")
_RAW_END = {name: re.compile(f"</{name}", re.I) for name in RAW}


class Page:
    """A page as a tree of block elements and the pieces of text in them."""

    def __init__(self, source: str):
        self.tags, self.parents, self.out, self.holds = ["html"], [-1], [False], [False]
        #: Left out, unless most of the page's text is inside.
        self.may_wrap = [False]
        #: Element, text, characters in links, links.
        self.pieces: list[tuple[int, str, int, int]] = []
        self._text: list[str] = []
        self._linked = self._links = 0
        self._read(source)

    def _read(self, source: str) -> None:
        here, link, at = 0, False, 0
        last = source.rfind(">") + 1
        while True:
            found = _TAG.search(source, at, last) if at < last else None
            text = source[at:found.start() if found else len(source)]
            if not found:  # a tag that the end of the page cuts off isn't text
                text = re.sub(r"<(?:[a-zA-Z/!?].*)?\Z", "", text, flags=re.S)
            if text:
                self._text.append(text)
                self._linked += len(text) * link
            if not found:
                break
            at = found.end()
            closing, name, rest = found[1], (found[2] or "").lower(), found[3]
            if name in _RAW_END and not closing:
                end = _RAW_END[name].search(source, at)
                at = end.start() if end else len(source)
            elif name == "a":
                link = not closing
                self._links += link
            elif name == "br":
                self._text.append(" ")
            elif name in BLOCKS:
                self._end_piece(here)
                link = False
                here = self._close(here, name) if closing else self._open(here, name, rest)
        self._end_piece(here)

    def _end_piece(self, here: int) -> None:
        if self._text:
            text = " ".join(html.unescape("".join(self._text)).split())
            if text:
                self.pieces.append((here, text, self._linked, self._links))
            self._text = []
        self._linked = self._links = 0

    def _open(self, here: int, name: str, rest: str) -> int:
        if self.tags[here] == "p" or self.tags[here] in SAME_ENDS.get(name, ()):
            here = self.parents[here]
        if name in ("hr", "html", "body") and (name == "hr" or name in self.tags[1:]):
            return here
        out = name in LEFT_OUT
        wraps = name == "form"
        if rest and not out and name not in ("html", "body"):
            # Many sites make the ids of headings and paragraphs from their words.
            named = _CLASS if name == "p" or name in HEADINGS else _NAMED
            words = {w for value in named.findall(rest)
                     for w in _WORD.findall(_BESIDE.sub("", value.lower()))}
            out = not words.isdisjoint(LEFT_OUT_WORDS)
            wraps = out and words.isdisjoint(OWN_TEXTS)
        if name in ARTICLES and not out:
            around = here
            while around >= 0 and not self.holds[around]:
                self.holds[around] = True
                around = self.parents[around]
        self.tags.append(name)
        self.parents.append(max(here, 0))
        self.out.append(out)
        self.may_wrap.append(wraps)
        self.holds.append(False)
        return len(self.tags) - 1

    def _close(self, here: int, name: str) -> int:
        around = here
        while around > 0 and self.tags[around] != name:
            around = self.parents[around]
        return self.parents[around] if around > 0 else here

    def _hidden(self, shown: set[int]) -> list[bool]:
        """Whether each element is left out, by itself or with one around it."""
        hidden = [False] * len(self.tags)
        for i in range(1, len(hidden)):
            # Neither a form nor a class such as "sidebar-page" around the article hides it.
            fixed = self.tags[i] in LEFT_OUT and self.tags[i] != "form"
            own = self.out[i] and (fixed or not self.holds[i]) and i not in shown
            hidden[i] = own or hidden[self.parents[i]]
        return hidden

    def _wrappers(self) -> set[int]:
        """Elements to leave out by their name that hold most of the page's unlinked text."""
        wraps = {i for i, may in enumerate(self.may_wrap) if may}
        hidden = self._hidden(wraps)
        inside = [0] * len(self.tags)
        for i, text, in_links, _ in self.pieces:
            if not hidden[i] and i not in wraps:  # a form's own text labels its controls
                inside[i] += max(len(text) - in_links, 0)
        for i in range(len(inside) - 1, 0, -1):
            inside[self.parents[i]] += inside[i]
        return {i for i in wraps if inside[i] > inside[0] / 2}

    def main_text(self) -> str:
        """Pieces of the best container and of siblings like it, two line breaks between."""
        n = len(self.tags)
        hidden = self._hidden(set())
        if not any(tag in ARTICLES and not out for tag, out in zip(self.tags, hidden)):
            hidden = self._hidden(self._wrappers())
        pieces = [p for p in self.pieces if not hidden[p[0]]]
        if not pieces:
            return ""
        points, length, linked, links = ([0.0] * n for _ in range(4))
        for i, text, in_links, count in pieces:
            length[i] += len(text)
            linked[i] += min(in_links, len(text))
            links[i] += count
            worth = (1 + text.count(",") + min(len(text) / 100, 3)) * (
                1 - min(in_links / len(text), 1))
            around = self.parents[i] if self.tags[i] in PIECES and i else i
            for share in (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12):
                if around < 0:
                    break
                points[around] += worth * share
                around = self.parents[around]
        for i in range(n - 1, 0, -1):
            for total in (length, linked, links):
                total[self.parents[i]] += total[i]
        score = [(points[i] + 25 * (self.tags[i] in ARTICLES)) * (1 - linked[i] / length[i])
                 if length[i] and self.tags[i] not in PIECES else -1.0 for i in range(n)]
        best = around = max(range(n), key=lambda i: (score[i], i))
        while around > 0:  # all of an article, not one section of it
            if self.tags[around] in ARTICLES:
                best = around
            around = self.parents[around]
        marked = self.tags[best] in ARTICLES
        keep = [i == best for i in range(n)]
        prose: dict[int, tuple[int, int]] = {}  # first and last paragraph of each container
        for i in range(1, n):
            if self.tags[i] == "p" and linked[i] < length[i] / 4:
                prose[self.parents[i]] = (prose.get(self.parents[i], (i,))[0], i)
        for i in range(1, n):
            if keep[self.parents[i]]:
                # Lists of links inside the text are menus, unless the text goes on after them.
                first, last = prose.get(self.parents[i], (n, 0))
                among = self.tags[i] in ("ul", "ol") and first < i < last
                menu = (links[i] >= 3 and linked[i] > length[i] / 2
                        and self.tags[i] not in PIECES and not among)
                keep[i] = not menu
            elif self.parents[i] == self.parents[best] and length[i]:
                alike = score[i] >= max(10, score[best] / 5)
                long = self.tags[i] in PIECES and length[i] > 80 and linked[i] < length[i] / 4
                # Nothing tells where the text ends, so all but links beside it belongs to it.
                beside = not marked and (self.tags[i] in HEADINGS or linked[i] < length[i] / 4)
                keep[i] = keep[i] or alike or long or beside
        around = -1 if marked else self.parents[best]
        return "\n\n".join(text for i, text, in_links, _ in pieces
                           if keep[i] or i == around and in_links < len(text) / 4)


def main_text(source: str | None) -> str:
    """Main text of an HTML page; empty for null, empty and textless pages."""
    return Page(source).main_text() if isinstance(source, str) else ""


def with_main_text(pages: DataFrame, column: str = "text") -> DataFrame:
    """Add the main text of each row's whole ``html``."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for sources in batches:
            yield pd.Series([main_text(s) for s in sources], dtype=object)

    return pages.withColumn(column, extract("html"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """(page_id, url, text, n_chars) of every page; n_chars counts code points."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text",
                                        F.length("text").cast("long").alias("n_chars"))
