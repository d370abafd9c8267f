"""The main text of web pages, separated from menus, adverts and the like by a minimum cut.

A page becomes a row of text blocks.  A linear classifier says for each block, from its place in the
page and its wording, what it costs to call it content or boilerplate.  Blocks that follow each
other, and blocks in the same element, pay for being told apart.  The cheapest labelling of all
blocks together is a minimum cut of the graph these costs make, found by maximum flow.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.batches import map_rows

# Elements whose text is never shown as such.
HIDDEN = {"script", "style", "noscript", "template", "head", "svg", "math", "iframe", "object", "canvas", "audio", "video",
          "select", "textarea", "button", "datalist"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that begin and end a block of text.
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt",
          "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr",
          "html", "legend", "li", "main", "menu", "nav", "ol", "p", "pre", "search", "section", "summary", "table", "tbody",
          "td", "tfoot", "th", "thead", "tr", "ul"}
# An element that ends when one of these begins beside it, its end tag left out.
ENDS_BEFORE = {"p": BLOCKS - {"body", "html"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
               "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"}}
AROUND_ITEMS = {"ul", "ol", "dl", "menu", "table"}

# Words of class names, ids and roles that tell what an element holds.
COMMENT_WORDS = {"comment", "comments", "commentlist", "disqus", "replies", "reply", "respond"}
BOILERPLATE_WORDS = COMMENT_WORDS | {
    "ad", "ads", "advert", "adverts", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "complementary", "consent",
    "contentinfo", "cookie", "cookies", "copyright", "disclaimer", "footer", "gdpr", "masthead", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "outbrain", "pagination", "popup", "promo", "promoted", "related", "share", "sharing",
    "sidebar", "signup", "skip", "social", "sponsor", "sponsored", "subscribe", "taboola", "toolbar", "widget"}
CONTENT_WORDS = {"article", "articlebody", "content", "entry", "main", "post", "story", "text"}
BOILERPLATE_TAGS = {"nav", "aside", "footer", "form", "menu", "dialog"}

# Costs.  A block's score is the sum of its evidence for content; its size is what the other label costs.
REGION = {"content": 4.0, "unknown": 0.0, "boilerplate": -8.0}
MOST_FOR_WORDS, WORDS_FOR_MOST = 3.0, 30
ALL_LINKS = -4.0
NEXT_BLOCK, SAME_ELEMENT = 0.5, 1.0


def name_words(attrs: list[tuple[str, str | None]]) -> set[str]:
    """The words in an element's class, id and role, in lower case."""
    named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
    return set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", named).lower()))


class PageBlocks(HTMLParser):
    """Collects a page's blocks: (text, share of it in links, region, number of the element around it)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, float, str, int]] = []
        # Open elements: tag, region, whether the region is certain, number.
        self.open: list[tuple[str, str, bool, int]] = [("", "unknown", False, 0)]
        self.depth: dict[str, int] = {}
        self.elements = self.hidden = self.links = 0
        self.text: list[str] = []
        self.linked = self.shown = 0
        # After the last tag only text counts; a tag or comment cut short by the page's end does not.
        last = html.rfind(">") + 1
        self.feed(html[:last])
        self.close()
        if not self.rawdata:
            self.handle_data(unescape(re.split("<[a-zA-Z/!?]", html[last:], maxsplit=1)[0]))
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            # A block's own element does not tie it to others; the one around it does.
            around = self.open[-2 if self.open[-1][0] in ENDS_BEFORE or self.open[-1][0][:1] == "h" else -1]
            self.blocks.append((text, self.linked / max(1, self.shown), self.open[-1][1], around[3]))
        self.text, self.linked, self.shown = [], 0, 0

    def region(self, tag: str, attrs: list[tuple[str, str | None]]) -> tuple[str, bool]:
        """What an element holds, and whether nothing inside it can be content."""
        _, region, certain, _ = self.open[-1]
        words = name_words(attrs) if attrs else set()
        if certain:
            return region, True
        if tag in ("nav", "aside", "footer") or words & COMMENT_WORDS:
            return "boilerplate", True
        if tag in ("article", "main") and not (region == "content" and words & BOILERPLATE_WORDS):
            return "content", False
        if tag in ("html", "body"):
            return region, False
        if tag in BOILERPLATE_TAGS or words & BOILERPLATE_WORDS and not words & CONTENT_WORDS:
            return "boilerplate", False
        if tag == "header" and region != "content":
            return "boilerplate", False
        return ("content" if words & CONTENT_WORDS else region), False

    def pop(self) -> str:
        tag = self.open.pop()[0]
        self.depth[tag] -= 1
        self.hidden -= tag in HIDDEN
        self.links -= tag == "a"
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag == "body" and self.depth.get("head"):
            self.handle_endtag("head")
        if tag in BLOCKS:
            self.end_block()
            while tag in ENDS_BEFORE.get(self.open[-1][0], ()):
                self.pop()
            if self.depth.get("p") and tag in ENDS_BEFORE["p"]:
                self.handle_endtag("p")
            # Inline elements left open end with the item they are in.
            for item in ("li", "dd", "dt", "td", "th", "tr"):
                if tag in ENDS_BEFORE[item] and self.depth.get(item):
                    self.end_item(item)
        if tag not in VOID and (tag in BLOCKS or tag in HIDDEN or tag == "a"):
            if tag == "a" and self.links:
                self.handle_endtag("a")
            self.elements += 1
            self.open.append((tag, *(self.region(tag, attrs) if tag != "a" else self.open[-1][1:3]), self.elements))
            self.depth[tag] = self.depth.get(tag, 0) + 1
            self.hidden += tag in HIDDEN
            self.links += tag == "a"

    def end_item(self, item: str) -> None:
        """End an open item unless a list or table inside it began since."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == item:
                while len(self.open) > at:
                    self.pop()
            elif self.open[at][0] in BLOCKS:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        if self.depth.get(tag):
            while self.pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)
            self.shown += len(data)
            self.linked += len(data) if self.links else 0


def block_score(text: str, linked: float, region: str) -> float:
    """Evidence that a block is content (above 0) or boilerplate (below)."""
    words = min(text.count(" ") + 1, WORDS_FOR_MOST)
    return REGION[region] + MOST_FOR_WORDS * words / WORDS_FOR_MOST + ALL_LINKS * linked


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes are content in the cheapest labelling; content where both labels cost the same.

    A label against a node's score costs the score's size, and each edge (a, b, cost) whose ends get
    different labels costs its own.  Flow runs from boilerplate to content (Dinic's algorithm).
    """
    n = len(scores)
    near: list[list[int]] = [[] for _ in range(n)]
    ends, room = [], []
    for a, b, cost in edges:
        near[a].append(len(ends))
        near[b].append(len(ends) + 1)
        ends += [b, a]
        room += [cost, cost]
    supply = [max(0.0, -s) for s in scores]
    demand = [max(0.0, s) for s in scores]
    while True:
        level = [0 if s > 1e-9 else -1 for s in supply]
        queue, reached = deque(i for i in range(n) if not level[i]), False
        while queue:
            node = queue.popleft()
            reached = reached or demand[node] > 1e-9
            for edge in near[node]:
                if room[edge] > 1e-9 and level[ends[edge]] < 0:
                    level[ends[edge]] = level[node] + 1
                    queue.append(ends[edge])
        if not reached:
            return [x < 0 for x in level]
        following = [0] * n
        for source in range(n):
            path, node = [], source
            while supply[source] > 1e-9:
                if demand[node] > 1e-9:
                    flow = min([supply[source], demand[node], *(room[e] for e in path)])
                    supply[source] -= flow
                    demand[node] -= flow
                    for edge in path:
                        room[edge] -= flow
                        room[edge ^ 1] += flow
                    path, node = [], source
                elif following[node] < len(near[node]):
                    edge = near[node][following[node]]
                    if room[edge] > 1e-9 and level[ends[edge]] == level[node] + 1:
                        path.append(edge)
                        node = ends[edge]
                    else:
                        following[node] += 1
                elif path:
                    node = ends[path.pop() ^ 1]
                    following[node] += 1
                else:
                    break


def main_text(html: str) -> str:
    """The main text of a page, a line per block."""
    blocks = PageBlocks(html).blocks
    edges, last_in = [(i, i + 1, NEXT_BLOCK) for i in range(len(blocks) - 1)], {}
    for i, (*_, element) in enumerate(blocks):
        if element in last_in:
            edges.append((last_in[element], i, SAME_ELEMENT))
        last_in[element] = i
    is_content = minimum_cut([block_score(*b[:3]) for b in blocks], edges)
    return "\n".join(b[0] for b, content in zip(blocks, is_content) if content)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Extract the main text of every whole page.

    Returns one row per input row: the id and url columns, ``text`` and ``n_chars`` (its code points).
    Character references are decoded and white space inside a block is one space; blocks stand in
    page order, each on a line.  A NULL or empty page, or one without main text, has an empty text;
    repeated rows are each extracted; other columns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html or "") for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["id", "url", "text", "n_chars"])

    narrow = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                          F.col(html_col).cast("string").alias("html"))
    kind = narrow.schema["id"].dataType.simpleString()
    out = map_rows(narrow, run, f"id {kind}, url string, text string, n_chars bigint")
    return out.withColumnsRenamed({"id": id_col, "url": url_col})
