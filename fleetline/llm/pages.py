"""Main text of web pages.

Every element of a page and every block of text in it is a node. Boosted trees
score each node by its subtree's text and link density, its attribute words,
its depth and its siblings. Decoding then picks the likeliest set of nodes in
which nothing is kept inside something dropped.

The trees are fitted to a bounded sample of the pages themselves. Its labels
come from the markup that authors use to name a page's parts (``article``,
``nav``, ``class="sidebar"`` ...). Half of the sample is shown to the trees
without those names, so that pages that lack them are judged by their shape.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.llm import boosting

#: Bound on the pages that the trees are fitted to, and on the nodes taken from each.
SAMPLE_PAGES = 2000
SAMPLE_NODES = 200
NODES_AT_ONCE = 5000

#: Elements whose text never shows as running text.
UNSEEN = frozenset("head title script style template noscript iframe svg object audio video canvas select textarea button".split())
#: Elements whose content is drawn, not read; unlike others they can close themselves.
DRAWN = frozenset("svg math".split())
#: Elements that can stand in a head; any other one ends it, as its end tag may be left out.
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter nobr output progress q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr "
    # Parts of a formula, which runs on in its sentence.
    "math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle "
    "msub msubsup msup mtable mtd mtext mtr munder munderover none semantics annotation annotation-xml".split()
)
#: What an opening tag closes if it is still open, and the elements that shield it.
CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, set())}
CLOSES |= {"tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}

SIDE_PARTS = frozenset("nav header footer aside form menu dialog".split())
SIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies copyright disqus footer form header "
    "login menu nav navbar navigation newsletter notice notices pagination popup promo promoted related replies reply share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)
MAIN_PARTS = frozenset("article main".split())
MAIN_WORDS = frozenset("article articlebody body content entry main post story text".split())

_WORD = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")


class Page(HTMLParser):
    """Nodes of a page in page order; a text block is a node with text and no tag."""

    def __init__(self, html: str):
        super().__init__()
        self.tags, self.names, self.parents, self.texts = ["#page"], [frozenset()], [-1], [None]
        self.open, self.block, self.unseen, self.linked = [0], None, 0, {}
        self.n_open, self.holders, self.ending = Counter(), [0], False
        self.feed(html)
        self.ending = True
        self.close()

    def parse_comment(self, i, report=1):
        """A comment without an end goes on to the end of the page."""
        end = super().parse_comment(i, report)
        return len(self.rawdata) if end < 0 and self.ending else end

    def parse_marked_section(self, i, report=1):
        """Sections such as ``<![if IE]>`` are comments up to the next ``>``, whatever they say."""
        end = self.rawdata.find(">", i)
        return end + 1 or (len(self.rawdata) if self.ending else -1)

    def handle_starttag(self, tag, attrs):
        if self.unseen and tag not in IN_HEAD:
            self._end_head(tag == "body")
        # What isn't seen stands between the words of a block without parting them.
        if not self.unseen and tag not in INLINE and tag not in UNSEEN:
            self.block = None
            closes, shields = CLOSES.get(tag, ({"p"}, {"button", "table"}))
            for k in range(len(self.open) - 1, 0, -1) if any(self.n_open[t] for t in closes) else ():
                if self.tags[self.open[k]] in closes:
                    self._leave(k)
                    break
                if self.tags[self.open[k]] in shields:
                    break
        elif tag == "br":
            self.handle_data(" ")
        if tag in VOID:
            return
        names = {w for k, v in attrs if k in ("class", "id", "role", "itemprop") and v for w in _WORD.findall(v.lower())}
        self._add(tag, frozenset(names), None)
        self.open.append(len(self.tags) - 1)
        self.holders.append(self.holders[-1] if tag in INLINE else self.open[-1])
        self.n_open[tag] += 1
        self.unseen += tag in UNSEEN

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and any(self.n_open[t] for t in DRAWN):
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        parts = not self.unseen and tag not in INLINE
        if self.n_open[tag]:
            self._leave(next(k for k in range(len(self.open) - 1, 0, -1) if self.tags[self.open[k]] == tag))
        if parts:
            self.block = None

    def handle_data(self, data):
        if self.unseen and not data.isspace():
            self._end_head(False)
        if self.unseen or not data:
            return
        if self.block is None:
            if data.isspace():
                return
            self._add("", frozenset(), [])
            self.block = len(self.tags) - 1
        self.texts[self.block].append(data)
        if any(self.tags[k] == "a" for k in self.open[-3:]):
            self.linked[self.block] = self.linked.get(self.block, 0) + len(data)

    def _add(self, tag, names, text):
        # Inline elements hold no blocks: text goes with the nearest block element.
        self.tags.append(tag)
        self.names.append(names)
        self.parents.append(self.holders[-1])
        self.texts.append(text)

    def _end_head(self, whole):
        """Leave an open head, if nothing is open in it or if it ends as a whole."""
        for k, x in enumerate(self.open) if self.n_open["head"] else ():
            if self.tags[x] == "head":
                if whole or k == len(self.open) - 1:
                    self._leave(k)
                break

    def _leave(self, k):
        self.n_open.subtract(self.tags[x] for x in self.open[k:])
        self.unseen -= sum(self.tags[x] in UNSEEN for x in self.open[k:])
        del self.open[k:], self.holders[k:]

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """A row of features for each node, and its label by the names of the page's parts."""
        n, parents = len(self.tags), self.parents
        chars = [0 if t is None else sum(map(len, t)) for t in self.texts]
        links = [self.linked.get(k, 0) for k in range(n)]
        elements, longest, children, order, depth = [1] * n, chars[:], [0] * n, [0] * n, [0] * n
        side, main, own_side, own_main = [0] * n, [0] * n, [0] * n, [0] * n
        for k in range(1, n):
            p = parents[k]
            order[k], depth[k] = children[p], depth[p] + 1
            children[p] += 1
            own_side[k] = int(self.tags[k] in SIDE_PARTS or bool(self.names[k] & SIDE_WORDS))
            own_main[k] = int(self.tags[k] in MAIN_PARTS or bool(self.names[k] & MAIN_WORDS))
            # A header inside an article holds its title, unless it is named otherwise.
            if main[p] and self.tags[k] == "header" and not self.names[k] & SIDE_WORDS:
                own_side[k] = 0
            side[k], main[k] = max(side[p], own_side[k]), max(main[p], own_main[k])
        for k in range(n - 1, 0, -1):
            p = parents[k]
            for total in (chars, links, elements):
                total[p] += total[k]
            longest[p] = max(longest[p], longest[k])
        within = [k if k == 0 else parents[k] for k in range(n)]
        rows = np.array(
            [
                np.log1p(chars), np.array(chars) / np.array(elements), np.array(links) / np.maximum(chars, 1), np.array(chars) / max(chars[0], 1), np.log1p(longest),
                depth, order, [children[k] for k in within], [chars[k] / max(elements[k], 1) for k in within], [links[k] / max(chars[k], 1) for k in within],
                [longest[k] for k in within], own_side, own_main, side, main,
            ], float,
        ).T
        labels = np.array([int(m and not s) for m, s in zip(main, side, strict=True)])
        if not labels.any():
            # No part is named as the main one: take the element with most text of its own outside links.
            own = np.zeros(n)
            for k in range(1, n):
                if self.texts[k] is not None and not side[k]:
                    own[parents[parents[k]] if children[parents[k]] == 1 else parents[k]] += chars[k] - links[k]
            top = int(own.argmax())
            for k in range(1, n):
                labels[k] = int((k == top or labels[parents[k]] or parents[k] == top) and not side[k])
        for k in range(n - 1, 0, -1):
            labels[parents[k]] |= labels[k]
        return rows, labels

    def main_text(self, chance: np.ndarray) -> str:
        """Text blocks of the likeliest choice of nodes in which a kept node's ancestors are all kept."""
        gain = np.log(np.clip(chance, 1e-6, 1)) - np.log(np.clip(1 - chance, 1e-6, 1))
        for k in range(len(gain) - 1, 0, -1):
            gain[self.parents[k]] += max(gain[k], 0)
        kept, blocks = [True] * len(gain), []
        for k in range(1, len(gain)):
            kept[k] = kept[self.parents[k]] and gain[k] > 0
            if kept[k] and self.texts[k] is not None and (text := _SPACE.sub(" ", "".join(self.texts[k])).strip()):
                blocks.append(text)
        return "\n".join(blocks)


NAMED = slice(-4, None)


def fit_node_model(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> boosting.Trees:
    """Fit the trees to at most about ``sample_pages`` pages, taken by a hash of their address."""
    share = min(1.0, sample_pages / max(1, pages.count()))
    sample = pages.where(F.pmod(F.xxhash64("url", "page_id"), F.lit(1_000_000)) < int(share * 1_000_000)).select("html")
    nodes = [np.frombuffer(r.nodes, np.float32).reshape(-1, 16) for r in sample.mapInArrow(_sample_nodes, "nodes binary").toLocalIterator()]
    data = np.concatenate([np.zeros((0, 16), np.float32), *nodes]).astype(float)
    unnamed = data.copy()
    unnamed[:, :-1][:, NAMED] = 0
    data = np.concatenate([data, unnamed])
    return boosting.fit(data[:, :-1], data[:, -1])


def extract_main_text(pages: DataFrame, model: boosting.Trees) -> DataFrame:
    """Per page: page_id, url, text (blocks joined by line ends, empty if none) and n_chars.

    Character references are decoded and white space inside a block becomes one
    space. NULL or empty pages have an empty text; repeated pages each get a row.
    """
    return pages.select("page_id", "url", "html").mapInArrow(partial(_extract, model), "page_id long, url string, text string, n_chars long")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page of the pages table."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract_main_text(pages, fit_node_model(pages))


def _sample_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for html in batch.column("html"):
            rows, labels = Page(html.as_py() or "").features()
            rows = np.column_stack([rows, labels]).astype(np.float32)
            rows = rows[:: -(-len(rows) // SAMPLE_NODES)]
            yield pa.RecordBatch.from_arrays([pa.array([rows.tobytes()], pa.binary())], ["nodes"])


def _extract(model: boosting.Trees, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first, waiting, nodes = 0, [], 0
        for k, html in enumerate(batch.column("html")):
            waiting.append(Page(html.as_py() or ""))
            nodes += len(waiting[-1].tags)
            if nodes >= NODES_AT_ONCE or k == batch.num_rows - 1:
                rows = [page.features()[0] for page in waiting]
                chances = np.split(model.probability(np.concatenate(rows)), np.cumsum([len(r) for r in rows])[:-1])
                texts = [page.main_text(c) for page, c in zip(waiting, chances, strict=True)]
                part = batch.slice(first, len(waiting))
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    ["page_id", "url", "text", "n_chars"],
                )
                first, waiting, nodes = k + 1, [], 0
