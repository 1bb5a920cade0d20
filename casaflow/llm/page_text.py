"""The main text of web pages by minimum cut.

A page becomes a row of text blocks. Each block has a cost for calling it
content and a cost for calling it boilerplate; neighbours pay for getting
different labels, the more the closer they stand in the page's tree. The
cheapest labelling of the whole page is a minimum cut between a source
(content) and a sink (boilerplate). It follows from a maximum flow, which grows
along all shortest ways at once, so that long pages take time in proportion.
"""

from __future__ import annotations

import math
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casaflow.llm.tables import slices

#: Elements whose content is never text of the page.
SILENT = frozenset("script style template noscript svg math head title iframe object canvas audio video select".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a block; all others start a new one.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr ruby rt rp".split()
)
#: An opening tag of these ends an open paragraph, as browsers do.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr "
    "main menu nav ol p pre section table ul".split()
)
#: A tag or comment that the end of the page cuts off.
CUT_OFF = re.compile(r"<!--.*|<(?:[a-zA-Z/!?][^<>]*)?", re.DOTALL)
#: What an element's name says about the text in it: positive for content.
TAG_VOTES = {
    "article": 6.0, "main": 4.0, "nav": -12.0, "footer": -12.0, "header": -5.0, "aside": -12.0, "form": -12.0,
    "menu": -12.0, "button": -12.0, "textarea": -12.0, "dialog": -12.0, "address": -2.0, "p": 1.0, "blockquote": 1.0,
    "h1": 1.0, "h2": 1.0, "pre": 1.0,
}
#: Roles that say the same as a tag.
ROLE_TAGS = {
    "article": "article", "main": "main", "navigation": "nav", "contentinfo": "footer", "complementary": "aside", "banner": "header",
    "form": "form", "search": "form", "menu": "menu", "dialog": "dialog", "alertdialog": "dialog",
}
#: What words in class, id, role or aria-label hint at.
WORD_VOTES = {
    **dict.fromkeys("article content story post entry body text main".split(), 2.0),
    **dict.fromkeys(
        "ad ads advert advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent gdpr "
        "notice alert popup modal newsletter subscribe signup login comment comments disqus reply replies respond "
        "sidebar widget related recommended trending share sharing social breadcrumb breadcrumbs navigation nav navbar "
        "menu footer header masthead toolbar pagination pager copyright complementary contentinfo search tags".split(),
        -6.0,
    ),
}
#: Words for sections of readers' comments, where each comment may be an article of its own.
COMMENT_WORDS = frozenset("comment comments disqus reply replies respond".split())
#: What remains of a hint with each block element between it and the text, and the most that all hints together cost.
FADING, MOST_HINTS = 0.7, 6.0
#: Unlinked characters from which an element may be what the page is about, whatever its name.
LONG_TEXT = 250
#: Cost of different labels for neighbours with the same parent element, halved for each step further apart.
SMOOTHNESS = 1.5


@dataclass
class Block:
    """A run of text between block-level tags."""

    text: str
    path: tuple[int, ...]
    vote: float
    linked: int
    hints: tuple[tuple[int, float], ...] = ()


class BlockParser(HTMLParser):
    """Cuts a page into blocks, each with the path of open elements and their votes."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, int, float]] = []
        self.hints: dict[int, float] = {}
        self.unlinked: dict[int, int] = {}
        self.told = False
        self.count = self.silent = self.links = self.linked = 0
        self.parts: list[str] = []

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            # an article inside a comment section is a comment, so the lowest vote holds against all others
            votes = [vote for _, _, vote in self.open]
            vote = min([0.0, *votes]) if min([0.0, *votes]) <= -5 else sum(votes)
            path = tuple(number for name, number, _ in self.open if name not in INLINE)
            hints, share = [], 1.0
            for name, number, _ in reversed(self.open):
                if number in self.hints:
                    hints.append((number, self.hints[number] * share))
                share *= 1.0 if name in INLINE else FADING
            self.blocks.append(Block(text, path, vote, self.linked, tuple(hints)))
            if vote > -5:
                unlinked = max(0, len(text) - self.linked)
                self.told |= vote > 0 and unlinked > 0
                for number in (0, *(number for number, _ in hints)):
                    self.unlinked[number] = self.unlinked.get(number, 0) + unlinked
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag not in INLINE:
                self._end_block()
            return
        if tag not in INLINE:
            self._end_block()
            if tag in ENDS_PARAGRAPH:
                self._close("p", until=ENDS_PARAGRAPH - {"p"})
        hints = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role", "aria-label"))
        words = "".join(c if c.isalnum() else " " for c in hints.lower()).split()
        votes = [WORD_VOTES[word] for word in words if word in WORD_VOTES]
        hidden = any(name == "hidden" or (name, value) == ("aria-hidden", "true") for name, value in attrs)
        role = next((value for name, value in attrs if name == "role"), None)
        vote = TAG_VOTES.get(tag, TAG_VOTES.get(ROLE_TAGS.get(role, ""), 0.0)) - 12.0 * hidden
        if self.told and COMMENT_WORDS.intersection(words):
            vote -= 12.0  # comments follow what they are about; an element around both only has the word in its name
        self.count += 1
        if tag in ("html", "body"):
            vote = 0.0  # names there describe the whole page
        elif tag == "header" and any(name == "article" for name, _, _ in self.open):
            vote = max(vote, 0.0)  # that of the article, with its headline
        elif votes:
            self.hints[self.count] = min(votes)
        self.open.append((tag, self.count, vote))
        self.silent += tag in SILENT
        self.links += tag == "a"

    def _close(self, tag: str, until: frozenset[str] = frozenset()) -> None:
        """Close the innermost ``tag`` and what is open inside it, but nothing around an element in ``until``."""
        for place in range(len(self.open) - 1, -1, -1):
            if self.open[place][0] == tag:
                for name, _, _ in self.open[place:]:
                    self.silent -= name in SILENT
                    self.links -= name == "a"
                del self.open[place:]
                return
            if self.open[place][0] in until:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)
            self.linked += len(data) * (self.links > 0)

    def close(self) -> None:
        if self.cdata_elem is None and CUT_OFF.fullmatch(self.rawdata):
            self.rawdata = ""  # what the parser still waits for the end of
        super().close()
        self._end_block()
        for block in self.blocks:
            if block.vote > -5:
                hints = sum(hint * self._weight(number, hint) for number, hint in block.hints)
                block.vote += max(-MOST_HINTS, hints)

    def _weight(self, number: int, hint: float) -> float:
        """A bad name counts in full up to a quarter of the page's unlinked text, and not at all from half of it."""
        held = self.unlinked[number]
        if hint > 0 or held < LONG_TEXT:
            return 1.0
        return min(1.0, max(0.0, 2 - 4 * held / self.unlinked[0]))


def costs(block: Block) -> tuple[float, float]:
    """What it costs to call a block boilerplate, and to call it content."""
    words = block.text.count(" ") + 1
    link_share = min(1.0, block.linked / len(block.text))
    score = block.vote + 0.5 * math.log1p(words) - 4.0 * link_share * (block.vote < 5) - 0.5
    return max(score, 0.0), max(-score, 0.0)


def smoothness(blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
    """Edges between blocks: each with the next, and each with the next one of the same parent element."""
    last: dict[int, int] = {}
    for place, block in enumerate(blocks):
        if place:
            before = blocks[place - 1].path
            shared = next((n for n, (a, b) in enumerate(zip(before, block.path)) if a != b), min(len(before), len(block.path)))
            apart = max(len(before), len(block.path)) - shared
            yield place - 1, place, SMOOTHNESS * 0.5**apart
        parent = block.path[-2] if len(block.path) > 1 else 0
        if last.get(parent, place) < place - 1:
            yield last[parent], place, SMOOTHNESS / 4
        last[parent] = place


def minimum_cut(terminal: list[tuple[float, float]], edges: Iterator[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay on the source's side of a minimum cut.

    ``terminal`` has each node's capacity from the source and to the sink;
    ``edges`` join two nodes with equal capacity both ways.
    """
    source_left = [max(0.0, a - b) for a, b in terminal]
    sink_left = [max(0.0, b - a) for a, b in terminal]
    near: list[dict[int, float]] = [{} for _ in terminal]
    for a, b, capacity in edges:
        near[a][b] = near[a].get(b, 0.0) + capacity
        near[b][a] = near[b].get(a, 0.0) + capacity
    tiny = 1e-9
    while True:
        # how far each node is from those that the source still feeds
        level = {node: 0 for node, left in enumerate(source_left) if left > tiny}
        queue, reached = deque(level), False
        while queue:
            node = queue.popleft()
            reached |= sink_left[node] > tiny
            for other, capacity in near[node].items():
                if capacity > tiny and other not in level:
                    level[other] = level[node] + 1
                    queue.append(other)
        if not reached:
            return [node in level for node in range(len(terminal))]
        # send what fits along ways that lead one step further each time; a node without such a way is not tried again
        onward = {node: iter(list(near[node])) for node in level}
        for start in [node for node, steps in level.items() if steps == 0]:
            way = [start]
            while way and source_left[start] > tiny:
                node = way[-1]
                if sink_left[node] > tiny:
                    flow = min(source_left[start], sink_left[node], *(near[a][b] for a, b in zip(way, way[1:])))
                    source_left[start] -= flow
                    sink_left[node] -= flow
                    for a, b in zip(way, way[1:]):
                        near[a][b] -= flow
                        near[b][a] += flow
                    full = next((place for place, (a, b) in enumerate(zip(way, way[1:]), 1) if near[a][b] <= tiny), len(way))
                    del way[full:]
                    continue
                other = next((o for o in onward[node] if near[node][o] > tiny and level.get(o) == level[node] + 1), None)
                if other is None:
                    way.pop()
                else:
                    way.append(other)


def main_text(html: str | None) -> str:
    """The article of a page: its content blocks in page order, joined by one space."""
    if not html:
        return ""
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    blocks = parser.blocks
    content = minimum_cut([costs(block) for block in blocks], smoothness(blocks))
    return " ".join(block.text for block, kept in zip(blocks, content) if kept)


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of every page, with its length in code points.

    Needs page_id, url and html and ignores other columns. A null or empty
    page, or one without an article, has an empty text. Broken and cut-off
    markup is read as far as it goes. Repeated rows give repeated results.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "html"):
                texts = [main_text(html) for html in rows.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("page_id"), rows.column("url"), pa.array(texts, "string"), pa.array(map(len, texts), "int64")],
                    ["page_id", "url", "text", "n_chars"],
                )

    needed = pages.select(F.col("page_id").cast("long"), "url", "html")
    return needed.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
