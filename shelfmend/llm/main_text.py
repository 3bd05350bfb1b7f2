"""The main text of web pages, found by a tree-structured graphical model over their elements.

Every block of a page is a node whose label says whether it belongs to the main text. What the
block looks like (its kind of tag, names in its class or id, how much of its text is links) speaks for
one label or the other, and so does the label of its parent. Messages go up the tree and down again
(sum-product), after which each node has its marginal probability of being main text. Text in blocks
of more than one half is kept. Links, emphasis and other elements within a line belong to their block.

``train`` counts looks and parent-child labels on labelled pages. ``semantic_labels`` labels pages that
mark their own article: elements inside ``article`` or ``main`` are main text, unless they or what
they stand in are named as something else (``nav``, ``footer``, class ``ad``, ``comments``, ...).
The model then also reads pages that mark nothing. It is fitted to at most ``TRAINING_PAGES`` different
pages that mark their article, chosen by a hash of their content, and is a table of a few hundred
numbers. Where no page marks its article, it is fitted to ``PLAIN_PAGE``.

A block is the text of a paragraph, heading, list item or the like. Inside it, white space becomes one
space; blocks are joined by an empty line.

Defined results for odd input: a null or empty page has no text; broken markup is read as far as it
goes; pages are read one by one, so repeated rows get equal texts; other columns do not matter; an
empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
import sys
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfmend.llm.packing import read_texts_in_small_batches

# Ship this module's functions to the Python workers by value (see functions.match_key).
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TRAINING_PAGES = 2_000
SMOOTHING = 0.5
#: The least chance, under either label, of each share of links: articles may well link more than those trained on.
LEAST_LINKS = 0.02
#: What most pages look like, for want of pages to learn from; it counts as so many pages.
PLAIN_PAGES = 100
PLAIN_PAGE = (
    "<body><header><a href=/>Site</a></header><nav><ul><li><a href=/>Home</a></ul></nav>"
    "<main><h1>Title</h1><p>First.<p>Second.<ul><li>Third.</ul></main><footer>Owner</footer></body>"
)
#: Log likelihood of what the labels rule out by definition: main text named as something else, or below such.
NEVER = -60.0

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that part one block of text from the next.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary table"
    " tbody td textarea tfoot th thead title tr ul".split()
)
#: Elements that never hold text for readers.
HIDDEN = frozenset("head iframe noscript object script style svg template title".split())
#: Elements, and words in class names and ids, that stand for something other than the main text.
ASIDE_TAGS = frozenset("aside button dialog fieldset footer form input label menu nav select textarea".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright"
    " disclaimer disqus footer form header login masthead menu modal nav navbar navigation newsletter notice notices"
    " pagination popup promo related replies reply responses search share sharing sidebar signup skip social sponsor"
    " sponsored subscribe toolbar widget".split()
)
#: First words of names that say what an element has or lacks, not what it is (``has-sidebar``, ``no-comments``).
ABOUT = frozenset("has is no not with without".split())
MAIN_TAGS = frozenset(("article", "main"))
WHITE = " \t\n\r\f\v"


class Node:
    """An element: its tag, parent, class and id words, the length of its text, whether it is named as
    something else than main text, or stands in such an element, and the block that it belongs to."""

    __slots__ = ("tag", "parent", "names", "chars", "link_chars", "aside", "in_aside", "in_main", "block")

    def __init__(self, tag: str, parent: Node | None, names: frozenset[str]) -> None:
        self.tag, self.parent, self.names = tag, parent, names
        self.chars = self.link_chars = 0
        self.aside = self.in_aside = self.in_main = False
        self.block = self


class PageReader(HTMLParser):
    """Reads a page into ``nodes`` (parents first) and ``texts``: (block number, node, text) in page order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.here = Node("html", None, frozenset())
        self.nodes = [self.here]
        self.texts: list[tuple[int, Node, str]] = []
        self.block = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.texts.append((self.block, self.here, " "))
        if tag in BLOCKS:
            self.block += 1
            self._close_paragraph()
        if tag in VOID:
            return
        if tag in ("li", "dt", "dd", "tr", "td", "th", "option") and self.here.tag == tag:
            self.here = self.here.parent
        given = [re.findall("[a-z]+", name) for k, v in attrs if v and k in ("class", "id", "role") for name in v.lower().split()]
        node = Node(tag, self.here, frozenset(w for words in given if words and words[0] not in ABOUT for w in words))
        self.nodes.append(node)
        self.here = node

    def _close_paragraph(self) -> None:
        """A new block ends an open paragraph, and with it the elements that are open inside it."""
        node = self.here
        while node.tag not in BLOCKS and node.parent:
            node = node.parent
        if node.tag == "p":
            self.here = node.parent

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.block += 1
        node = self.here
        while node.parent and node.tag != tag:
            if node.tag in BLOCKS and tag not in BLOCKS:
                return
            node = node.parent
        if node.parent:
            self.here = node.parent

    def handle_data(self, data: str) -> None:
        self.texts.append((self.block, self.here, data))


def read_page(html: str) -> PageReader:
    """The blocks of a page as ``nodes``, each below the block that it stands in, and its ``texts`` by block."""
    reader = PageReader()
    reader.feed(html)
    reader.close()
    for _, node, text in reader.texts:
        node.chars += len(text.strip(WHITE))
    for node in reversed(reader.nodes):
        if node.tag == "a":
            node.link_chars = node.chars
        if node.parent:
            node.parent.chars += node.chars
            node.parent.link_chars += node.link_chars
    _find_asides(reader.nodes)
    for node in reader.nodes:
        if node.parent:
            node.parent = node.parent.block
            if node.tag not in BLOCKS and not node.aside:
                node.block = node.parent
    reader.nodes = [node for node in reader.nodes if node.block is node]
    reader.texts = [(number, node.block, text) for number, node, text in reader.texts]
    return reader


def _find_asides(nodes: list[Node]) -> None:
    """Find the elements that are named as something else than main text.

    An article's own header is not, nor is whatever holds the page's article: the first element that
    marks one and isn't itself named otherwise (reader comments, which may be marked so too, come later).
    """
    around = set()
    node = next((x for x in nodes if x.tag in MAIN_TAGS and ASIDE_NAMES.isdisjoint(x.names)), None)
    while node:
        around.add(id(node))
        node = node.parent
    for node in nodes:
        above = node.parent
        node.in_main = node.tag in MAIN_TAGS or (above is not None and above.in_main)
        named = node.tag in HIDDEN or node.tag in ASIDE_TAGS or not ASIDE_NAMES.isdisjoint(node.names)
        node.aside = not node.in_main if node.tag == "header" else named and id(node) not in around and node.tag not in ("html", "body")
        node.in_aside = node.aside or (above is not None and above.in_aside)


def looks(node: Node) -> tuple[str, ...]:
    """What the model sees of an element."""
    if node.tag in MAIN_TAGS:
        kind = "main"
    else:
        kind = "aside" if node.aside else node.tag if node.tag in ("p", "html", "body") else "other"
    links = round(3 * node.link_chars / node.chars) if node.chars else -1
    return f"kind {kind}", f"links {links}"


def semantic_labels(page: PageReader) -> list[bool] | None:
    """Whether each node is main text, for pages that mark their article; else null."""
    if not any(node.tag in MAIN_TAGS for node in page.nodes):
        return None
    inside: dict[int, bool] = {}
    for node in page.nodes:
        above = node.parent is not None and inside[id(node.parent)]
        inside[id(node)] = (above or node.tag in MAIN_TAGS) and not node.in_aside
    return [inside[id(node)] for node in page.nodes]


def _under(parent: Node, label: int) -> str:
    return f"under {label} {'aside' if parent.aside else 'plain'}"


def count_page(html: str) -> Counter:
    """How often each look, and each parent's label, comes with each label on one labelled page."""
    page = read_page(html)
    labels = semantic_labels(page)
    counts: Counter = Counter()
    if labels is None:
        return counts
    of = {id(node): label for node, label in zip(page.nodes, labels, strict=True)}
    for node in page.nodes:
        label = int(of[id(node)])
        counts.update((look, label) for look in looks(node))
        if node.parent and not node.aside:
            counts[_under(node.parent, int(of[id(node.parent)])), label] += 1
    return counts


def train(pages: DataFrame, html_col: str = "html", most_pages: int = TRAINING_PAGES) -> dict[str, tuple[float, float]]:
    """For each look, and each parent's label, its log likelihood under the labels aside and main text."""
    marked = pages.select(F.xxhash64(html_col).alias("hash"), F.col(html_col).alias("html")).where(F.col("html").rlike(r"(?i)<(article|main)[\s>]"))
    # Only hashes are sorted and sent around; pages are counted where they lie.
    chosen = F.broadcast(marked.select("hash").distinct().orderBy("hash").limit(most_pages))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for key, html in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if key in seen:
                    continue
                seen.add(key)
                found = count_page(html.as_py())
                looks_, labels = zip(*found, strict=True) if found else ((), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key] * len(found), pa.int64()), pa.array(looks_, pa.string()), pa.array(labels, pa.int32()),
                     pa.array(list(found.values()), pa.int64())], ["hash", "look", "label", "n"]
                )

    per_page = marked.join(chosen, "hash", "left_semi").mapInArrow(count, "hash long, look string, label int, n long")
    once = per_page.groupBy("hash", "look", "label").agg(F.max("n").alias("n"))
    counted = once.groupBy("look", "label").agg(F.sum("n")).collect()
    if not counted:
        counted = [(look, label, n * PLAIN_PAGES) for (look, label), n in count_page(PLAIN_PAGE).items()]
    counts: dict[str, list[float]] = defaultdict(lambda: [SMOOTHING, SMOOTHING])
    for look, label, n in counted:
        counts[look][label] += n
    model = {}
    totals: dict[str, list[float]] = defaultdict(lambda: [0.0, 0.0])
    for look, n in counts.items():
        for label in (0, 1):
            totals[look.split()[0]][label] += n[label]
    for look, n in counts.items():
        group = look.split()[0]
        # A parent's label is given, not seen: its row is the chance of each label below it.
        by = (sum(n), sum(n)) if group == "under" else totals[group]
        least = LEAST_LINKS if group == "links" else 0.0
        model[look] = (math.log(max(least, n[0] / by[0])), math.log(max(least, n[1] / by[1])))
    return model | {"kind aside": (0.0, NEVER), "under 0 aside": (0.0, NEVER)}


def _add(a: float, b: float) -> float:
    high = max(a, b)
    return high + math.log(math.exp(a - high) + math.exp(b - high))


def main_text_odds(page: PageReader, model: dict[str, tuple[float, float]]) -> dict[int, float]:
    """The log odds of each node (by ``id``) being main text: messages from the leaves up, then back down."""
    even = (math.log(0.5), math.log(0.5))
    belief: dict[int, list[float]] = {}
    message: dict[int, tuple[float, float]] = {}
    below: dict[int, tuple] = {}
    for node in page.nodes:
        below[id(node)] = tuple(model.get(_under(node, label), even) for label in (0, 1))
        seen = [model.get(look, (0.0, 0.0)) for look in looks(node)]
        belief[id(node)] = [sum(x[0] for x in seen), sum(x[1] for x in seen)]
    for node in reversed(page.nodes):
        if node.parent:
            own = belief[id(node)]
            # An element that names itself says nothing about what it stands in.
            up = (0.0, 0.0)
            if not node.aside:
                up = tuple(_add(own[0] + row[0], own[1] + row[1]) for row in below[id(node.parent)])
            message[id(node)] = up
            above = belief[id(node.parent)]
            above[0] += up[0]
            above[1] += up[1]
    for node in page.nodes:
        if node.parent:
            above, up, own = belief[id(node.parent)], message[id(node)], belief[id(node)]
            under = below[id(node.parent)]
            rest = (above[0] - up[0], above[1] - up[1])
            for label in (0, 1):
                own[label] += _add(rest[0] + under[0][label], rest[1] + under[1][label])
    return {key: b[1] - b[0] for key, b in belief.items()}


def extract(html: str, model: dict[str, tuple[float, float]]) -> str:
    """The main text of one page."""
    page = read_page(html)
    odds = main_text_odds(page, model)
    blocks: dict[int, list[str]] = defaultdict(list)
    for block, node, text in page.texts:
        if odds[id(node)] > 0 and node.tag not in HIDDEN:
            blocks[block].append(text)
    joined = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n\n".join(text for text in joined if text)


def main_text(html: Column, model: dict[str, tuple[float, float]]) -> Column:
    """The main text of a column of pages."""

    @F.arrow_udf(StringType())
    def read(pages: pa.Array) -> pa.Array:
        return pa.array([extract(page.as_py() or "", model) for page in pages], pa.string())

    return read(html)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of all pages in ``folder``, by a model trained on them."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    read_texts_in_small_batches(pages)
    texts = pages.select("page_id", "url", main_text(F.col("html"), train(pages)).alias("text"))
    return texts.select("*", F.length("text").cast("long").alias("n_chars"))
