"""Main text of web pages by the distribution of text over lines.

Markup is stripped so that every block of text becomes a line. Menus, forms and the like
are left out and leave a gap of empty lines, as do the edges of article and main elements.
The lengths of text are summed over sliding windows of lines. Where the sum surges from
nothing a region of text begins, and where it dives back to nothing the region ends. The
heaviest region shows where the article is, text in article and main elements weighing
double; regions in the same container, and others as dense, belong to it as well.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelkit.llm.frames import map_chunks, pick

WINDOW = 3  # lines
DENSE = 250  # characters in a window, from which a region outside the article's container is prose and not a teaser
MAIN_WEIGHT = 2  # of text in article and main elements
# Possessive groups keep a scan linear, also where the page ends inside a tag. Quotes count only at the start of a value;
# one that is never closed ends with the tag, or with a page that is cut there.
TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|noscript|template|textarea|iframe|svg|title)\b.*?(?:</\1\s*+>|\Z)
    |<(/?)([a-z][a-z0-9-]*+)((?:[\s/]++|=\s*+(?:"[^"]*+"|'[^']*+'|["'](?:[^<]*+\Z|[^>]*+)|[^\s>]*+)|[^\s/>=]++)*+)(?:>|\Z)
    |<[!?][^>]*+(?:>|\Z)|</?\Z""",
    re.I | re.S | re.X,
)
ASIDE_TAGS = frozenset("nav footer aside form button select menu dialog".split())
BLOCK_TAGS = frozenset("address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
MAIN_TAGS = frozenset(("article", "main"))
BOX_TAGS = frozenset(("article", "main", "div"))  # what holds an article; other blocks are parts of one
CELL_TAGS = BOX_TAGS | {"section", "td"}
# Elements that a start tag ends if they are still open; any other block ends a paragraph.
ENDED = {"li": {"p", "li"}, "dt": {"p", "dt", "dd"}, "dd": {"p", "dt", "dd"}, "td": {"p", "td", "th"}, "th": {"p", "td", "th"}, "tr": {"p", "td", "th", "tr"}}
ENDED |= dict.fromkeys(("tbody", "thead", "tfoot"), {"p", "td", "th", "tr", "tbody", "thead", "tfoot"})
OPEN_ENDED = frozenset(ENDED) | {"p"}  # their end tags may be missing
NAMED = re.compile(r"""\b(class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Words in the class, id or role of an element that is not part of the article.
ASIDE_NAMES = frozenset("""ad ads advert adverts advertisement advertising banner banners breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
disqus footer login menu modal nav navbar navigation newsletter notice notices overlay pagination popup promo promotion related replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
# Words beside those that change their sense, as in no-sidebar, comments-open or ad-free.
OTHER_SENSE = frozenset("count closed disabled enabled free has have hide layout less no non not off on open opened template with without".split())
# Left out even where they hold more text than the article.
NEVER_MAIN = frozenset("nav footer aside button select menu dialog".split())
REMARKS = frozenset("comment comments disqus related replies respond".split())


class Line(NamedTuple):
    text: str
    element: int
    plain: int  # characters outside links


class Page:
    """Elements of a page, by number in page order, and its lines of text. Element 0 holds all others."""

    def __init__(self, page: str) -> None:
        self.tags, self.attributes, self.parents = ["body"], [""], [0]
        self.mains, self.asides = [False], [False]
        self.lines: list[Line] = []
        self._read(page)

    def _read(self, page: str) -> None:
        stack, blocks, opened = [0], [0], defaultdict(list)  # the last two hold places in the stack
        buffer, outside, linked, at = [], [], False, 0

        def take(text: str) -> None:
            buffer.append(text)
            if not linked:
                outside.append(text)

        def close() -> None:
            text = " ".join(html.unescape("".join(buffer)).split())
            if text:
                plain = len(text) if len(outside) == len(buffer) else len(" ".join("".join(outside).split()))
                self.lines.append(Line(text, stack[-1], min(plain, len(text))))
            buffer.clear()
            outside.clear()

        def end(place: int, by_tag: bool) -> None:
            """End the elements from ``place`` on. One whose end tag is missing has no known end and is not left out."""
            while len(stack) > place:
                element = stack.pop()
                tag = self.tags[element]
                opened[tag].pop()
                if blocks[-1] == len(stack):
                    blocks.pop()
                if tag not in OPEN_ENDED and not (by_tag and len(stack) == place):
                    self.asides[element] = False

        for m in TAG.finditer(page):
            take(page[at : m.start()])
            at, tag = m.end(), (m[3] or "").lower()
            block = tag in BLOCK_TAGS
            if tag == "br":
                buffer.append(" ")
                outside.append(" ")
            elif tag == "a":
                linked = not m[2] and "href" in m[4].lower()
            if block:
                close()
                linked = False
            if m[2]:
                if opened[tag] and (block or opened[tag][-1] > blocks[-1]):
                    close()
                    end(opened[tag][-1], True)
                continue
            if block:
                ended = ENDED.get(tag, {"p"})
                while self.tags[stack[blocks[-1]]] in ended:
                    end(blocks[-1], False)
            if not tag or tag in VOID_TAGS:
                continue
            aside = _is_aside(tag, m[4], self.mains[stack[-1]])
            if block or aside:
                close()
                opened[tag].append(len(stack))
                if block:
                    blocks.append(len(stack))
                self.parents.append(stack[-1])
                self.mains.append(self.mains[stack[-1]] or tag in MAIN_TAGS)
                stack.append(len(self.tags))
                self.tags.append(tag)
                self.attributes.append(m[4].strip())
                self.asides.append(aside)
        take(page[at:])
        close()
        end(1, False)

    def inherited(self, own: list) -> list:
        """For each element its value in ``own`` or, where that is None, its parent's."""
        out = own[:1]
        for value, parent in zip(own[1:], self.parents[1:], strict=True):
            out.append(out[parent] if value is None else value)
        return out

    def hidden(self) -> list[bool]:
        """Whether each element lies in one that is left out. What holds most of the page's text is not."""
        asides, n = self.asides, len(self.tags)
        if True not in asides:
            return asides
        weight, blocks, holds_main = [0] * n, [0] * n, [t == "main" for t in self.tags]
        for line in self.lines:
            factor = MAIN_WEIGHT if self.mains[line.element] else 1
            weight[line.element] += line.plain * factor
            blocks[line.element] += factor
        for i in range(n - 1, 0, -1):
            holds_main[self.parents[i]] |= holds_main[i]
            if not asides[i]:
                weight[self.parents[i]] += weight[i]
                blocks[self.parents[i]] += blocks[i]
        asides = [a and not m for a, m in zip(asides, holds_main, strict=True)]
        remarks = [a and not REMARKS.isdisjoint(_words(x)) for a, x in zip(asides, self.attributes, strict=True)]
        # A single block beside other text is an advert or a note, however long.
        heavy = [i for i in range(n) if asides[i] and self.tags[i] not in NEVER_MAIN and weight[i] > weight[0] and (weight[0] == 0 or blocks[i] > 1 and not remarks[i])]
        i = max(heavy, key=lambda i: (not remarks[i], weight[i]), default=0)
        while i:
            asides[i] = False
            i = self.parents[i]
        return self.inherited([a or None for a in asides])


def _words(attributes: str) -> list[str]:
    return re.findall(r"[a-z]+", attributes.lower())


def _is_aside(tag: str, attributes: str, in_main: bool) -> bool:
    if tag in ASIDE_TAGS or tag == "header" and not in_main:
        return True
    if tag in ("html", "body") or tag in MAIN_TAGS or not attributes:
        return False
    for kind, *values in NAMED.findall(attributes):
        value = "".join(values)
        for name in [value] if kind.lower() == "aria-label" else value.split():
            words = set(_words(name))
            if words & ASIDE_NAMES and not words & OTHER_SENSE:
                return True
    return False


def _regions(sizes: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, end and largest window sum of each stretch of lines between a surge and a dive."""
    sums = np.convolve(np.append(sizes, [0] * WINDOW), np.ones(WINDOW, np.int64))[: len(sizes) + WINDOW]  # of a line and those before it
    full = np.concatenate(([False], sums > 0, [False]))
    surges, dives = np.flatnonzero(~full[:-1] & full[1:]), np.flatnonzero(full[:-1] & ~full[1:])
    return [(a, b, int(sums[a:b].max())) for a, b in zip(surges.tolist(), dives.tolist(), strict=True)]


def extract_text(page: str) -> str:
    """The article's blocks in page order, one a line; empty if the page has no text."""
    parsed = Page(page)
    hidden, mains = parsed.hidden(), parsed.mains
    shown = [line for line in parsed.lines if not hidden[line.element]]
    if not shown:
        return ""

    # Cells outside article and main elements that hold little but links are menus, and weigh nothing.
    cells = parsed.inherited([0] + [i if t in CELL_TAGS else None for i, t in enumerate(parsed.tags)][1:])
    surplus = defaultdict(int)
    for line in shown:
        surplus[cells[line.element]] += 2 * line.plain - len(line.text)
    menus = {c for c, x in surplus.items() if c and x < 0 and not mains[c]}
    if len(menus) == len(surplus):
        menus = set()

    sizes, places, before = [], [], None
    for line in parsed.lines:
        main = mains[line.element]
        if hidden[line.element]:
            before = before if main else None  # inside an article, what is left out doesn't part its text
            continue
        if main != before:
            sizes += [0] * WINDOW
        before = main
        places.append(len(sizes))
        sizes.append(0 if cells[line.element] in menus else len(line.text))
    sizes, places = np.array(sizes), np.array(places)
    in_main = np.array([mains[line.element] for line in shown])
    weights = np.zeros(len(sizes), np.int64)
    weights[places] = np.where(in_main, MAIN_WEIGHT, 1) * sizes[places]
    regions = _regions(sizes)
    first, last, peak = max(regions, key=lambda r: weights[r[0] : r[1]].sum())
    best = (places >= first) & (places < last)
    tagged = in_main[best].any()
    least = MAIN_WEIGHT * DENSE if tagged else min(DENSE, peak / 2)
    kept = np.zeros(len(sizes), bool)
    for a, b, top in regions:
        kept[a:b] = a == first or top >= least
    kept = kept[places] & (sizes[places] > 0)
    kept |= in_main if tagged else _same_container(parsed, shown, sizes[places], best)
    return "\n".join(line.text for line, k in zip(shown, kept, strict=True) if k)


def _same_container(parsed: Page, lines: list[Line], sizes: np.ndarray, best: np.ndarray) -> np.ndarray:
    """Which lines lie in the smallest container with most text of the ``best`` ones, or in one of its kind beside it."""
    boxes = parsed.inherited([0] + [i if t in BOX_TAGS else None for i, t in enumerate(parsed.tags)][1:])
    held = [0] * len(boxes)
    for line, size in zip(lines, (sizes * best).tolist(), strict=True):
        held[line.element] += size
    for i in range(len(held) - 1, 0, -1):
        held[parsed.parents[i]] += held[i]
    box = max(i for i in range(len(held)) if boxes[i] == i and 2 * held[i] > held[0])
    if box == 0:  # the page itself: only what lies in no other container
        return np.array([boxes[line.element] == 0 for line in lines]) & (sizes > 0)
    kind = (parsed.parents[box], parsed.tags[box], parsed.attributes[box])
    alike = [i == box or bool(kind[2]) and kind == (parsed.parents[i], parsed.tags[i], parsed.attributes[i]) for i in range(len(held))]
    inside = parsed.inherited([a or None for a in alike])
    return np.array([bool(inside[line.element]) for line in lines])


def extract_pages(pages: DataFrame) -> DataFrame:
    """Per row of ``pages``: page_id, url and ``text``, the article's text.

    A null or empty page has an empty text. Character references are decoded, white
    space in a block becomes one blank, and blocks are joined by line ends; nothing else
    of the article is dropped. Repeated rows get equal texts.
    """

    def work(batch: pa.RecordBatch, texts: list[str]) -> dict:
        return {"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array([extract_text(t) for t in texts], pa.string())}

    kind = dict(pages.dtypes)["page_id"]
    return map_chunks(pick(pages, page_id="page_id", url="url", html="html"), f"page_id {kind}, url string, text string", work, "html")
