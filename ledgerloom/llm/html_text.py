"""Main text of web pages by composite text density.

Every node of a page's DOM gets a density: its characters per tag, lowered
where much of the text sits in links.  The sum of its children's densities is
high for a node that holds many text paragraphs.  The node with the greatest sum is
the core of the article; the lowest density on the path from it up to ``body`` is
the threshold for the rest: subtrees beside the core that reach it are parts of the
article too, and link lists below it are left out as clutter.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.tables import pages, texts_of

#: Elements whose text is never part of an article.
DROPPED = frozenset("script style noscript template head title nav header footer aside button select textarea iframe svg canvas object menu dialog".split())
#: The same for forms and for elements with one of these words in their class, id or role, unless they frame the article.
CLUTTER = frozenset(
    "ad ads advert advertisement advertising banner sponsored promo nav navbar navigation menu breadcrumb breadcrumbs sidebar footer masthead "
    "cookie cookies consent notice popup modal newsletter subscribe share social related comment comments disqus complementary contentinfo".split()
)
#: Words that name the frame of a page, as in ``content-sidebar-wrap``.
FRAMES = frozenset("wrap wrapper layout container content page site main has with grid row columns".split())
#: ``header`` inside one of these holds the article's own headline.
ARTICLES = frozenset(["article", "main"])
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: A start tag closes these open elements, up to the nearest of the elements after them.
PARAGRAPH_ENDS = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()
)
CLOSES = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}
CLOSES = {tag: (frozenset(closed.split()), frozenset(scope.split())) for tag, (closed, scope) in CLOSES.items()}
#: Elements that hold other blocks.
CONTAINERS = frozenset("article div dl main ol section table ul".split())
#: The threshold grows with the size of a text.  A smaller part of an article has at least so many characters outside links,
PROSE_CHARS = 200
#: and at most this share of its characters in links.
PROSE_LINKS = 0.2
#: A list of links has at least this share of its characters in them.
LIST_LINKS = 0.9
_WORDS = re.compile("[a-z]+")


class _Page(HTMLParser):
    """Builds the node lists ``tag, parent, parts``; a part is a text or the number of a child.

    Parents always come before their children, so passes over the page are
    loops over the lists, however deep it nests.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tag, self.parent, self.parts = ["#root"], [-1], [[]]
        #: Whether an element is clutter by its tag, whether its marks say so, and whether it could still be a frame.
        self.clutter, self.suspect, self.frame = [False], [False], [False]
        self.open = [0]
        self.open_tags: Counter[str] = Counter()

    def _close_from(self, depth: int) -> None:
        self.open_tags.subtract(self.tag[node] for node in self.open[depth:])
        del self.open[depth:]

    def _close(self, closed: frozenset[str], scope: frozenset[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tag[self.open[depth]]
            if tag in closed:
                self._close_from(depth)
                return
            if tag in scope or tag not in INLINE:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in PARAGRAPH_ENDS:
            if self.open_tags["p"]:
                self._close(frozenset(["p"]), frozenset())
        elif tag in CLOSES:
            closed, scope = CLOSES[tag]
            for depth in range(len(self.open) - 1, 0, -1):
                above = self.tag[self.open[depth]]
                if above in scope:
                    break
                if above in closed:
                    self._close_from(depth)
                    break
        node = len(self.tag)
        inside = self.open[-1]
        self.tag.append(tag)
        self.parent.append(inside)
        self.parts.append([])
        self.parts[inside].append(node)
        own_header = tag == "header" and any(self.open_tags[i] for i in ARTICLES)
        # The id of a section is often its headline, which can have any word.
        names = ("class", "role") if tag == "section" and any(self.open_tags[i] for i in ARTICLES) else ("class", "id", "role")
        marks = " ".join(value or "" for name, value in attrs if name in names).lower()
        self.clutter.append(tag in DROPPED and not own_header)
        words = frozenset(_WORDS.findall(marks))
        self.suspect.append(tag == "form" or (tag not in HEADINGS and tag not in ("body", "html") and not CLUTTER.isdisjoint(words)))
        self.frame.append(tag == "form" or not FRAMES.isdisjoint(words))
        if tag not in VOID:
            self.open.append(node)
            self.open_tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if not self.open_tags[tag]:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tag[self.open[depth]] == tag:
                self._close_from(depth)
                return

    def handle_data(self, data: str) -> None:
        self.parts[self.open[-1]].append(data)

    def judge_suspects(self) -> None:
        """Make suspects clutter, except frames around everything that could be the article.

        That is what ``main`` and ``article`` hold or, on a page without them, long paragraphs.
        """
        # 0 for nodes outside suspects, 1 for those inside frames only, 2 for clutter.
        state = [0]
        for node in range(1, len(self.tag)):
            own = 2 if self.clutter[node] or (self.suspect[node] and not self.frame[node]) else int(self.suspect[node])
            state.append(max(state[self.parent[node]], own))
        marked = [node for node, tag in enumerate(self.tag) if tag in ARTICLES and state[node] < 2]
        found = marked or [node for node, parts in enumerate(self.parts) if state[node] < 2 and sum(len(p) for p in parts if isinstance(p, str)) >= PROSE_CHARS]
        if found and all(state[node] for node in found):
            for node in found:
                while state[node]:
                    state[node], self.suspect[node] = 0, False
                    node = self.parent[node]
        self.clutter = [by_tag or by_mark for by_tag, by_mark in zip(self.clutter, self.suspect)]


def _densities(page: _Page) -> tuple[list[float], list[bool], list[bool]]:
    """Composite text density of every node, 0 for clutter and nodes without text, and whether it holds prose or mostly links."""
    size = len(page.tag)
    chars, links, tags, link_tags = [0] * size, [0] * size, [0] * size, [0] * size
    for node in range(1, size):
        page.clutter[node] |= page.clutter[page.parent[node]]
    for node in range(size - 1, -1, -1):
        if page.clutter[node]:
            continue
        chars[node] += sum(len(part.strip()) for part in page.parts[node] if isinstance(part, str))
        if page.tag[node] == "a":
            links[node], link_tags[node] = chars[node], link_tags[node] + 1
        above = page.parent[node]
        if above >= 0:
            chars[above] += chars[node]
            links[above] += links[node]
            tags[above] += tags[node] + 1
            link_tags[above] += link_tags[node]
    body = page.tag.index("body") if "body" in page.tag else 0
    link_share = links[body] / max(chars[body], 1)
    result = []
    for c, lc, t, lt in zip(chars, links, tags, link_tags):
        if not c:
            result.append(0.0)
            continue
        t, lt, lc = max(t, 1), max(lt, 1), max(lc, 1)
        base = math.log(math.log(c / max(c - lc, 1) * lc + link_share * c + math.e))
        result.append(c / t * math.log(max(c / lc * t / lt, 1.0)) / max(base, 0.1))
    prose = [c - lc >= PROSE_CHARS and lc <= PROSE_LINKS * c for c, lc in zip(chars, links)]
    return result, prose, [lt > 1 and lc >= LIST_LINKS * c for c, lc, lt in zip(chars, links, link_tags)]


def _whole_article(page: _Page, core: int, is_part: list[bool]) -> tuple[int, set[int]]:
    """The node that holds ``core`` and all parts beside it, and the containers in it that are no parts.

    Parts are looked for in the ``main`` element around the core, or else in the whole page.
    """
    top, known, beside = core, 0, []
    inside, above = core, page.parent[core]
    while above > 0 and page.tag[above] != "html" and page.tag[inside] != "main":
        children = [part for part in page.parts[above] if isinstance(part, int) and part != inside]
        beside.extend(part for part in children if page.tag[part] in CONTAINERS and not is_part[part])
        if any(is_part[part] for part in children):
            top, known = above, len(beside)
        inside, above = above, page.parent[above]
    return top, set(beside[:known])


def _blocks(page: _Page, top: int, left_out: set[int]) -> list[str]:
    """Texts of the blocks below ``top`` in page order, white space collapsed."""
    blocks, held = [], []

    def end_block() -> None:
        text = " ".join("".join(held).split())
        if text:
            blocks.append(text)
        held.clear()

    todo: list[int | str | None] = [top]
    while todo:
        part = todo.pop()
        if part is None:
            end_block()
        elif isinstance(part, str):
            held.append(part)
        elif part != top and (page.clutter[part] or part in left_out):
            continue
        elif page.tag[part] == "br":
            held.append(" ")
        elif page.tag[part] in INLINE:
            todo.extend(reversed(page.parts[part]))
        else:
            end_block()
            todo.append(None)
            todo.extend(reversed(page.parts[part]))
    end_block()
    return blocks


def main_text(html: str) -> str:
    """The article of a page: blocks joined by blank lines, without markup and clutter.

    Character references are decoded and white space inside a block becomes one
    space.  A page without article text gives an empty string.
    """
    page = _Page()
    page.feed(html)
    page.close()
    page.judge_suspects()
    density, prose, link_lists = _densities(page)
    sums = [0.0] * len(density)
    for node in range(1, len(density)):
        sums[page.parent[node]] += density[node]
    articles = [i for i, tag in enumerate(page.tag) if tag in ARTICLES and density[i] > 0 and not page.clutter[i]]
    core = max(articles or range(len(sums)), key=lambda i: (sums[i] or density[i], -i))
    path, threshold, in_main = page.parent[core], density[core], page.tag[core] == "main"
    while path > 0 and page.tag[path] != "html":
        threshold = min(threshold, density[path])
        in_main |= page.tag[path] == "main"
        path = page.parent[path]
    # Outside ``main``, a page that marks its articles has no others.
    marked = [in_main or not articles] * len(density)
    for node in articles:
        while node > 0 and not marked[node]:
            marked[node] = True
            node = page.parent[node]
    is_part = [m and d > 0 and (d >= threshold or p) for m, d, p in zip(marked, density, prose)]
    top, left_out = _whole_article(page, core, is_part)
    # Only link lists fall under the threshold: short paragraphs and headlines have few characters but no links.
    left_out |= {i for i in range(top + 1, len(density)) if page.tag[i] in ("ul", "ol", "div", "section", "table") and density[i] < threshold and link_lists[i]}
    return "\n\n".join(_blocks(page, top, left_out))


def extract_text(web_pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``web_pages`` (``page_id, url, html``).

    Null or empty html, and pages without article text, give an empty text.
    Repeated rows and null ids stay; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html) for html in texts_of(batch, "html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    kind = web_pages.schema["page_id"].dataType.simpleString()
    return web_pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kind}, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every crawled page."""
    return extract_text(pages(spark, tables))
