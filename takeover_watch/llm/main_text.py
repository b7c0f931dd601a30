"""The article of a web page, without what surrounds it.

The standard library's parser reports tags and text as it reads a page. Every
block element makes a line; its ratio of text to tags is high in articles and low
in menus. The ratios are smoothed with a Gaussian over neighbouring lines, a
threshold between the two clusters of ratios picks the lines that carry the
article. The smallest element around them is taken whole, so short lines between
long ones stay, and so is an <article> or <main> that this element lies in.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

_BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements never shown as text, and elements that surround an article.
_HIDDEN = frozenset("head script style noscript template svg math iframe object canvas audio video".split())
_AROUND = frozenset("nav footer aside form button select textarea menu dialog".split())
#: Words in class, id or role that mark the same things where the element does not.
_MARKED = frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies disqus footer masthead menu nav navbar navigation newsletter notice notices popup
    promo promoted related replies search share sharing sidebar social sponsored subscribe widget""".split())
#: Words that make a name tell what an element has or allows, not what it is: has-sidebar, share-enabled.
_STATES = frozenset("has have no not with without is show hide enable enabled disable disabled allow layout".split())
#: How much more text than all the rest of the page, and how many characters, a marked element without
#: an <article> holds if the mark is wrong.
WRAPPER, STORY = 20, 500
#: Elements that hold the article itself, and all that can hold several lines of it.
_ARTICLE = frozenset(("article", "main"))
_REGIONS = _ARTICLE | frozenset("section div td nav aside footer header form".split())
_SPACE = re.compile(r"\s+")
#: Width of the smoothing in lines.
SIGMA = 1.0


def _is_marked(names: str) -> bool:
    """Whether a name among these says that the element surrounds an article."""
    words = (set(re.split("[_-]+", name)) for name in names.lower().split())
    return any(w & _MARKED and not w & _STATES for w in words)


class _Lines(HTMLParser):
    """Collects the lines of a page: text, number of tags, region, whether it surrounds the article, innermost mark."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, bool, int]] = []
        #: Of each region: the one around it, the innermost article it is or lies in (0: none), first line, line after the last.
        self.regions: list[list[int]] = [[0, 0, 0, 0]]
        #: Of each element marked by its names: the one around it, and whether it holds an article (0: no element).
        self.marks: list[list[int]] = [[0, 0]]
        self._open: list[tuple[str, int, bool, bool, int]] = []  # tag, region, hidden, around, mark
        self._count: Counter[str] = Counter()  # open elements by tag
        self._text: list[str] = []
        self._tags = 0

    def _state(self) -> tuple[int, bool, bool, int]:
        return self._open[-1][1:] if self._open else (0, False, False, 0)

    def close(self) -> None:
        super().close()
        self.end_line()
        self._end(0)
        self.regions[0][3] = len(self.lines)

    def _end(self, k: int) -> None:
        """Close the open elements from the k-th on."""
        for tag, region, *_ in self._open[k:]:
            self._count[tag] -= 1
            if tag in _REGIONS:
                self.regions[region][3] = len(self.lines)
        del self._open[k:]

    def end_line(self) -> None:
        region, _, around, mark = self._state()
        if text := _SPACE.sub(" ", "".join(self._text)).strip():
            self.lines.append((text, self._tags, region, around, mark))
            self._tags = 0
        self._text.clear()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            self.end_line()
        self._tags += 1
        if tag == "br":
            self._text.append("\n")
        if tag in _EMPTY:
            return
        if tag == "p" and any(t == "p" for t, *_ in self._open[-3:]):
            self._close("p")  # a paragraph ends where the next one begins
        region, hidden, around, mark = self._state()
        outer = tag in _AROUND or tag == "header" and not self.regions[region][1]
        marked = tag not in ("html", "body") and _is_marked(" ".join(v for k, v in attrs if v and k in ("class", "id", "role")))
        if tag in _ARTICLE and not marked:
            inside = mark
            while inside and not self.marks[inside][1]:
                self.marks[inside][1] = 1
                inside = self.marks[inside][0]
        elif marked and tag not in _ARTICLE:
            self.marks.append([mark, 0])
            mark = len(self.marks) - 1
        if tag in _REGIONS:
            article = len(self.regions) if tag in _ARTICLE and not around else self.regions[region][1]
            self.regions.append([region, article, len(self.lines), 0])
            region = len(self.regions) - 1
        self._open.append((tag, region, hidden or tag in _HIDDEN, around or outer, mark))
        self._count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.end_line()
        self._tags += 1
        self._close(tag)

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and what was left open inside it."""
        if not self._count[tag]:
            return
        for k in range(len(self._open) - 1, -1, -1):
            if self._open[k][0] == tag:
                self._end(k)
                return
            if tag not in _BLOCKS and self._open[k][0] in _BLOCKS:
                return  # an inline end tag does not close blocks

    def handle_data(self, data: str) -> None:
        if not self._state()[1]:
            self._text.append(data)

    def around(self) -> list[bool]:
        """Whether each line surrounds the article.

        A mark is wrong on an element that holds nearly all text outside marked ones, or
        more of it than they leave if it holds an article. Outer elements are judged first.
        """
        own = [0] * len(self.marks)
        for text, _, _, around, mark in self.lines:
            own[mark] += 0 if around else len(text)
        inside = own.copy()
        for mark in range(len(self.marks) - 1, 0, -1):
            inside[self.marks[mark][0]] += inside[mark]
        free, right = own[0], [False] * len(self.marks)
        for mark, (outer, article) in enumerate(self.marks[1:], 1):
            right[mark] = right[outer] or inside[mark] <= (free if article else max(STORY, WRAPPER * free))
            free += 0 if right[mark] else own[mark]
        return [around or right[mark] for *_, around, mark in self.lines]


def _threshold(ratios: np.ndarray) -> float:
    """Where two clusters of ratios part: the middle between their means once they are stable."""
    cut = ratios.mean()
    while True:
        low, high = ratios[ratios < cut], ratios[ratios >= cut]
        if not len(low):
            return cut
        new = (low.mean() + high.mean()) / 2
        if new <= cut + 1e-9:
            return new
        cut = new


def main_text(html: str) -> str:
    """The blocks of the article joined by line ends; empty if a page has no article."""
    page = _Lines()
    page.feed(html)
    page.close()
    lines, regions = [(*line[:3], around) for line, around in zip(page.lines, page.around())], page.regions
    if not any(not around for *_, around in lines):
        return ""
    ratios = np.array([0.0 if around else len(text) / max(1, tags) for text, tags, _, around in lines])
    reach = np.arange(-3, 4)
    kernel = np.exp(-reach ** 2 / (2 * SIGMA ** 2))
    smooth = np.convolve(np.pad(ratios, 3), kernel / kernel.sum(), "valid")
    inside = np.flatnonzero([not around for *_, around in lines])
    chosen = inside[smooth[inside] >= min(_threshold(smooth), smooth[inside].max())]
    first, last = (lines[k][2] for k in (chosen[0], chosen[-1]))
    whole = first
    while regions[whole][3] <= chosen[-1]:
        whole = regions[whole][0]
    if whole:
        first = last = whole
    # Nothing but the page holds all of them: from the region of the first to that of the last.
    first, last = regions[first][1] or first, regions[last][1] or last
    begin = regions[first][2] if first else chosen[0]
    end = regions[last][3] if last else chosen[-1] + 1
    held = {lines[k][2] for k in chosen}
    return "\n".join(text for k, (text, _, region, around) in enumerate(lines)
                     if not around and (begin <= k < end or region in held))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text (empty if there is none), n_chars.

    Null and empty pages have no text; broken or unfinished markup is read as far
    as it goes; repeated rows are extracted each; an empty table gives an empty result.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h) for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    rows = pages.select(pages["page_id"].alias("page_id"), pages["url"].alias("url"),
                        F.coalesce(pages["html"], F.lit("")).alias("html"))
    kinds = dict(rows.dtypes)
    return rows.mapInArrow(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")
