"""Main text of web pages: blocks are divided into content and boilerplate by a minimum cut."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from specrail.llm.shared import whole_text

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("script style noscript template svg head title iframe object canvas math".split())
ASIDE = set("nav footer aside menu button select textarea dialog".split())
MAIN = set("article main".split())
#: What a head can hold; anything else ends it, as its end tag may be left out.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements that end an open paragraph, as its end tag may be left out.
AFTER_PARAGRAPH = set(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hgroup hr main menu nav ol p pre section table ul".split()
)
#: A form around one of these is around the page, and says nothing about what is in it.
OF_PAGES = MAIN | {"nav", "h1"}
#: Words in a class, id or role that mark what is not the article, and those that only describe a layout.
_BOILERPLATE = re.compile(
    r"(?:\S*[_-])?(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|masthead|menu|modal|nav\w*|newsletter"
    r"|notices?|pager|pagination|popup|promo\w*|related|reply|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:[_-]\S*)?"
)
_LAYOUT = re.compile(r"(?:^|[_-])(?:has|is|no|not|with|without|enabled|disabled|hidden|layout|page|wrapper|open|closed)(?:$|[_-])")
_SPACE = re.compile(r"\s+")

#: Weights of the block classifier: positive for content. Where no element says what is the article, all text may be.
WITHIN_MAIN, WITHIN_ASIDE, LINKED, PER_WORD, MOST_WORDS, BIAS, UNMARKED = 4.0, -12.0, -3.0, 0.05, 40, -0.5, 1.0
#: Costs of dividing neighbours on the page, and neighbours under the same parent.
ADJACENT, SIBLINGS = 0.2, 0.6


def _is_marked(names: str, main: bool) -> bool:
    """Whether one of an element's names says that it is not part of the article. An article has a header of its own."""
    for name in names.split():
        if _BOILERPLATE.fullmatch(name) and not _LAYOUT.search(name) and not (main and "header" in name):
            return True
    return False


class Place(NamedTuple):
    """An open element: its tag, its number, and what it and those around it say about text in it."""

    tag: str
    number: int
    main: bool = False
    aside: bool = False
    unseen: bool = False
    form: int = 0
    marked: int = 0


@dataclass
class Block:
    parent: int
    place: Place
    text: list[str] = field(default_factory=list)
    linked: int = 0


class _Blocks(HTMLParser):
    """Collects the page's blocks of text with what their place in the page says about them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Place("", 0)]
        #: Forms and marked elements around the page's own parts; 0 stands for none.
        self.page_forms, self.page_marks = {0}, {0}
        self.blocks: list[Block] = []
        self.count, self.links, self.fresh = 0, 0, True

    def _end_head(self):
        if self.open[-1].tag == "head":
            self.open.pop()
            self.fresh = True

    def handle_starttag(self, tag, attrs):
        if tag not in IN_HEAD:
            self._end_head()
        if tag == "br":
            self.handle_data(" ")
        if tag not in INLINE:
            self.fresh = True
        if tag in VOID:
            return
        if tag in AFTER_PARAGRAPH:
            self._end_paragraph()
        self.count += 1
        around = self.open[-1]
        form = around.form or (self.count if tag == "form" else 0)
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
        named_main = "main" in names.split()
        main = around.main or tag in MAIN or named_main
        aside = around.aside or tag in ASIDE or (tag == "header" and not around.main)
        marked = around.marked
        if not marked and tag not in ("body", "html", *MAIN) and _is_marked(names, around.main):
            marked = self.count
        unseen = around.unseen or tag in UNSEEN or any(k == "hidden" for k, _ in attrs)
        if tag in OF_PAGES or (tag != "form" and named_main):
            self.page_forms.add(form)
        if tag == "main" or named_main:
            self.page_marks.add(marked)
        self.open.append(Place(tag, self.count, main, aside, unseen, form, marked))
        self.links += tag == "a"

    def _end_paragraph(self):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == "p":
                return self._close(i)
            if self.open[i].tag not in INLINE:
                return None

    def _close(self, i: int):
        self.links -= sum(x.tag == "a" for x in self.open[i:])
        del self.open[i:]

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.fresh = True
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                self._close(i)
                break

    def handle_data(self, data):
        if not data.isspace():
            self._end_head()
        if self.open[-1].unseen:
            return
        if self.fresh:
            parent = next(x.number for x in reversed(self.open) if x.tag not in INLINE and x.tag != "p")
            self.blocks.append(Block(parent, self.open[-1]))
            self.fresh = False
        self.blocks[-1].text.append(data)
        if self.links:
            self.blocks[-1].linked += len(data)


def _beliefs(parser: _Blocks, found: list[tuple[Block, str]]) -> list[float]:
    """How much the classifier takes each block for content; below 0 for boilerplate.

    A marked element that holds most of the page's text, with no article elsewhere, is around the page.
    """
    held = Counter()
    for block, text in found:
        held[block.place.marked] += len(text)
    mains = {b.place.marked for b, _ in found if b.place.main and not b.place.aside}
    around_page = {m for m, n in held.items() if 2 * n > held.total() and mains <= {m}} | parser.page_marks
    bias = BIAS if mains else UNMARKED
    beliefs = []
    for block, text in found:
        place, words = block.place, min(MOST_WORDS, text.count(" ") + 1)
        aside = place.aside or place.marked not in around_page or place.form not in parser.page_forms
        linked = min(1.0, block.linked / len(text))
        beliefs.append(bias + WITHIN_MAIN * place.main + WITHIN_ASIDE * aside + LINKED * linked + PER_WORD * words)
    return beliefs


def minimum_cut(beliefs: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Divide nodes in two at the least cost; true for the side of positive beliefs.

    A node on the side against its belief costs the belief's size, an edge between the sides its
    weight. Flow runs from nodes that believe in content to those that do not. Each search finds every node's distance
    from the former, and flow is then pushed along all shortest paths, until none is left; what can
    still be reached then is content.
    """
    least, left = 1e-9, list(beliefs)
    around: list[list[int]] = [[] for _ in beliefs]
    ends, room = [], []
    for a, b, weight in edges:
        for start, end in ((a, b), (b, a)):
            around[start].append(len(ends))
            ends.append(end)
            room.append(weight)
    while True:
        sources = [i for i, x in enumerate(left) if x > least]
        depth, reached, level = dict.fromkeys(sources, 0), False, sources
        while level and not reached:
            following = []
            for a in level:
                for edge in around[a]:
                    b = ends[edge]
                    if room[edge] > least and b not in depth:
                        depth[b] = depth[a] + 1
                        reached = reached or left[b] < -least
                        following.append(b)
            level = following
        if not reached:
            return [i in depth for i in range(len(beliefs))]
        tried = [0] * len(beliefs)
        for source in sources:
            path, node = [], source
            while left[source] > least:
                if left[node] < -least:
                    flow = min(left[source], -left[node], *(room[e] for e in path))
                    left[source] -= flow
                    left[node] += flow
                    for edge in path:
                        room[edge] -= flow
                        room[edge ^ 1] += flow
                    path, node = [], source
                elif tried[node] < len(around[node]):
                    edge = around[node][tried[node]]
                    if room[edge] > least and depth.get(ends[edge]) == depth[node] + 1:
                        path.append(edge)
                        node = ends[edge]
                    else:
                        tried[node] += 1
                elif path:
                    node = ends[path.pop() ^ 1]
                    tried[node] += 1
                else:
                    break


def main_text(html: str) -> str:
    """The article's blocks, one per line, white space within a block reduced to single spaces."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    found = [(b, t) for b in parser.blocks if (t := _SPACE.sub(" ", "".join(b.text)).strip())]
    edges, last = [], {}
    for i, (block, _) in enumerate(found):
        if i:
            edges.append((i - 1, i, ADJACENT))
        if block.parent in last:
            edges.append((last[block.parent], i, SIBLINGS))
        last[block.parent] = i
    content = minimum_cut(_beliefs(parser, found), edges)
    return "\n".join(t for (_, t), keep in zip(found, content) if keep)


def extracted_text(html_col: str = "html") -> Column:
    """The main text of each page; empty for a null or empty page and for one without an article.

    Pages are taken whole, and the time for one grows in proportion to its length. Each row is worked out by itself, so
    repeated rows and other columns change nothing, and an empty table gives an empty result.
    """

    @F.pandas_udf("string")
    def extract(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pages:
            yield pd.Series([main_text(h) for h in batch], dtype="object")

    return extract(whole_text(html_col))
