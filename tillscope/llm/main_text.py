"""The main text of web pages, chosen by the text and punctuation on each tag path."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.words import pieces

#: Elements that stand within a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong"
    " sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are never part of an article.
OUTSIDE = frozenset(
    "aside audio button canvas dialog footer form head header iframe map menu nav noscript object script select style svg template textarea title video".split()
)
#: Words in a class, id or role that mark an element as outside of the article.
OUTSIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie"
    " cookies copyright dialog disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notification pager"
    " pagination popup promo promotion recommended related replies respond search share sharing sidebar signup social sponsor sponsored"
    " subscribe subscription toolbar widget".split()
)
#: Words that make the rest of a name describe the article itself, as in "entry-header" or "has-sidebar".
ARTICLE_NAMES = frozenset("article content entry has main no page post story with without".split())
#: An open element of the key ends where one of its values begins.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？；：]")
_SCRIPT_END = re.compile("</(script|style)", re.IGNORECASE)
_TAG = re.compile("<[a-zA-Z/!?]")
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Weights of a block and its neighbours when the scores of a page are smoothed.
_KERNEL = np.exp(-np.arange(-2, 3) ** 2 / 2) / np.exp(-np.arange(-2, 3) ** 2 / 2).sum()


class _Element:
    """An element of the page; the blocks ``begin`` to ``end`` lie inside it, and ``path`` numbers its tag path."""

    __slots__ = ("tag", "parent", "path", "outside", "article", "begin", "end")

    def __init__(self, tag: str, parent: _Element | None, attributes: dict[str, str | None], path: int, begin: int):
        self.tag, self.parent, self.path, self.begin, self.end = tag, parent, path, begin, begin
        within = parent.article if parent else None
        names = _outside_names(attributes)
        self.article = self if tag in ("article", "main") and not within and not names else within
        outside = parent.outside if parent and not (self.article is self and parent.outside == "form") else ""
        if not outside and tag not in ("html", "body"):
            # the header of an article holds its title
            own = tag in OUTSIDE and not (tag == "header" and self.article)
            hidden = "hidden" in attributes or "display:none" in (attributes.get("style") or "").replace(" ", "").lower()
            outside = tag if own or hidden or names - ({"header"} if self.article else set()) else ""
        self.outside = outside


def _outside_names(attributes: dict[str, str | None]) -> frozenset[str]:
    """The words in an element's names that mark it as outside of the article."""
    names = [value for key in ("class", "id", "role") if (value := attributes.get(key))]
    return _marks(" ".join(names)) if names else frozenset()


@lru_cache(maxsize=4096)
def _marks(names: str) -> frozenset[str]:
    found = set()
    for name in names.split():
        words = {word.lower() for word in _NAME.findall(name)}
        if not words & ARTICLE_NAMES:
            found |= words & OUTSIDE_NAMES
    return frozenset(found)


class _Blocks(HTMLParser):
    """Cuts a page into blocks of text: (element, text, characters inside links)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[_Element, str, int]] = []
        self._open = [_Element("", None, {}, 0, 0)]
        self._tags: Counter[str] = Counter()
        self._paths: dict[tuple, int] = {}
        self._text: list[str] = []
        self._linked = self._links = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text and not self._open[-1].outside:
            self.blocks.append((self._open[-1], text, self._linked))
        self._text, self._linked = [], 0

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._open[-1]
        path = self._paths.setdefault((parent.path, tag, attributes.get("class")), len(self._paths) + 1)
        self._open.append(_Element(tag, parent, attributes, path, len(self.blocks)))
        self._tags[tag] += 1

    def _leave(self) -> None:
        element = self._open.pop()
        element.end = len(self.blocks)
        self._tags[element.tag] -= 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            if tag == "br":
                self._text.append(" ")
            elif tag == "a":
                self._links = 1  # links do not nest
            elif tag not in VOID:
                attributes = dict(attrs)
                if "hidden" in attributes or _outside_names(attributes):
                    self._end_block()
                    self._enter(tag, attributes)
            return
        self._end_block()
        self._links = 0
        if tag not in VOID:
            while (last := self._open[-1].tag) == "p" or tag in _ENDED_BY.get(last, ()):
                self._leave()
            self._enter(tag, dict(attrs))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # browsers ignore the slash

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._links = 0
        if tag not in INLINE or self._open[-1].tag == tag:
            self._end_block()
            if self._tags[tag]:
                while self._open[-1].tag != tag:
                    self._leave()
                self._leave()

    def handle_data(self, data: str) -> None:
        self._text.append(data)
        if self._links:
            self._linked += len(data.strip())

    def close(self) -> None:
        super().close()
        self._end_block()
        while len(self._open) > 1:
            self._leave()
        self._open[0].end = len(self.blocks)


def _chosen(blocks: list[tuple[_Element, str, int]]) -> np.ndarray:
    """Which blocks lie on a tag path that carries running text.

    A path's text ratio is the mean length of its blocks, without links; its
    punctuation ratio the mean number of marks.  Both are smoothed in page order and
    multiplied, and a path is chosen if the mean over its blocks reaches half the mean
    over the text of the page.
    """
    _, which = np.unique([element.path for element, _, _ in blocks], return_inverse=True)
    many = np.bincount(which)
    fused = np.ones(len(blocks))
    for values in ([len(text) - min(linked, len(text)) for _, text, linked in blocks], [1 + len(_PUNCTUATION.findall(text)) for _, text, _ in blocks]):
        ratio = (np.bincount(which, weights=values) / many)[which]
        fused *= np.convolve(np.pad(ratio, 2, mode="edge"), _KERNEL, mode="valid")
    score = np.bincount(which, weights=fused) / many
    typical = np.average(fused, weights=[len(text) for _, text, _ in blocks])
    return ((score >= typical / 2) & (score > 0))[which]


def _finished(html: str) -> str:
    """The page up to a tag or comment that its end cuts off."""
    tag = _TAG.search(html, html.rfind(">") + 1)
    html = html[: tag.start()] if tag else html
    comment = html.find("<!--", html.rfind("-->") + 1)
    return html if comment < 0 or _SCRIPT_END.search(html, comment) else html[:comment]


def main_text(html: str | None) -> str:
    """The article of a page, one line a block; empty if there is none.

    Blocks on chosen tag paths point to the article: the ``article`` or ``main``
    elements that hold most of their text, else the smallest element around them all.
    All its blocks belong to it, headings and short lines too, but those that tags or
    names mark as something else.  Without an ``article`` element, blocks that are
    mostly links are left out unless their path is chosen.
    """
    parser = _Blocks()
    parser.feed(_finished(html or ""))
    parser.close()
    blocks = parser.blocks
    if not blocks:
        return ""
    chosen = _chosen(blocks)
    seeds = np.flatnonzero(chosen)
    sizes = np.array([len(text) for _, text, _ in blocks])
    within = np.array([element.article is not None for element, _, _ in blocks])
    if 2 * sizes[chosen & within].sum() >= sizes[chosen].sum():
        return "\n".join(text for element, text, _ in blocks if element.article)
    around = blocks[seeds[0]][0]
    around = around.parent or around
    while around.end <= seeds[-1]:
        around = around.parent
    inside = zip(blocks[around.begin : around.end], chosen[around.begin : around.end], strict=True)
    return "\n".join(text for (_, text, linked), on in inside if on or 2 * linked <= len(text))


def extract_main_text(pages: DataFrame, html: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep`` and ``text``, the main text of every page (see :func:`main_text`).

    Pages that are null, empty or without an article have an empty text; repeated rows
    stay repeated.  A column of ``keep`` may have any name but ``text``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found = pa.array([main_text(page) for page in batch.column("text").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], batch.schema.names)

    rows = pages.select(*keep, F.col(html).alias("text"))
    return rows.mapInArrow(run, rows.schema)
