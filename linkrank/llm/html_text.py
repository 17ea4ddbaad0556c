"""Main text of web pages: flat text blocks, kept or dropped by a small decision tree.

A page is cut into blocks at block-level tags.  A block is described by its word count and link
density, those of the blocks around it, and whether it lies in an article or in page furniture
(menus, footers, sidebars, notices, adverts, forms, reader comments).  The tree is trained on a
small labelled table of blocks; pages are then judged one by one in the tasks that read them.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = ["words", "links", "words_before", "links_before", "words_after", "links_after", "furniture", "article"]

# Blocks of made-up pages, labelled by hand: the features above (link densities in percent), then
# 1 for main text.
LABELLED_BLOCKS = """
1 100 0 0 1 100 1 0 0 | 2 100 1 100 3 100 1 0 0 | 3 100 2 100 8 0 1 0 0 | 8 0 3 100 6 0 1 0 0 | 12 0 40 0 0 0 1 0 0
45 0 12 0 0 0 1 0 0 | 30 10 60 0 25 0 1 0 0 | 25 0 30 10 18 0 1 0 0 | 18 5 25 0 9 0 1 0 0 | 60 0 80 0 55 0 1 1 0
55 0 60 0 14 0 1 1 0 | 14 20 55 0 0 0 1 1 0 | 22 0 35 0 40 0 1 1 0 | 5 100 22 0 40 0 1 1 0 | 9 0 5 100 0 0 1 1 0
6 0 8 0 40 0 0 1 1 | 40 0 6 0 95 0 0 1 1 | 95 2 40 0 3 0 0 1 1 | 3 0 95 2 70 0 0 1 1 | 1 0 70 0 60 0 0 1 1
70 5 3 0 1 0 0 1 1 | 60 0 1 0 12 0 0 1 1 | 12 0 60 0 10 0 0 1 1 | 2 0 12 0 0 0 0 1 1 | 4 0 0 0 0 0 0 1 1
9 0 9 0 9 0 0 1 1 | 2 0 9 0 1 100 0 1 1 | 7 100 60 0 50 0 0 1 1 | 20 60 35 0 35 0 0 1 1 | 1 0 3 100 12 0 0 1 1
1 100 0 0 1 100 0 0 0 | 2 100 1 100 2 100 0 0 0 | 2 100 2 100 9 0 0 0 0 | 3 0 2 100 2 100 0 0 0 | 4 50 3 100 5 60 0 0 0
5 0 2 100 3 100 0 0 0 | 7 0 6 100 4 100 0 0 0 | 6 0 0 0 2 100 0 0 0 | 25 90 4 100 12 80 0 0 0 | 40 80 25 90 6 100 0 0 0
8 0 2 100 45 0 0 0 1 | 45 0 8 0 80 0 0 0 1 | 80 3 45 0 66 0 0 0 1 | 66 0 80 3 20 0 0 0 1 | 20 0 66 0 38 0 0 0 1
5 0 38 0 52 0 0 0 1 | 38 10 20 0 5 0 0 0 1 | 52 0 5 0 4 0 0 0 1 | 120 0 0 0 0 0 0 0 1 | 30 0 2 100 2 100 0 0 1
2 0 60 0 0 0 0 0 0 | 3 0 90 0 0 0 0 0 0 | 5 0 2 100 0 0 0 0 0 | 6 0 40 0 0 0 0 0 0 | 4 0 75 0 3 0 0 0 0
"""

_SCAN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?:\s(?:\"[^\"]*\"|'[^']*'|[^>\"'])*)?/>"
    r"|<(script|style|title|noscript|template|textarea|svg|iframe|select|button)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9]*)((?:\s+|/)(?:\"[^\"]*\"|'[^']*'|[^>\"'])*)?>"
    r"|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
_ENDS_WITH_NEXT = frozenset("p li dt dd tr td th option".split())
_FURNITURE_TAGS = frozenset("nav footer aside form menu dialog".split())
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "notice notices popup modal newsletter subscribe sidebar menu nav navbar navigation breadcrumb breadcrumbs footer "
    "comment comments respond replies reply related share sharing social login signup search toolbar masthead".split()
)
# Parts of names that say nothing about the content: a ``comments-area`` holds comments.
_NEUTRAL_PARTS = frozenset("area block box container inner list section site widget wrap wrapper".split())
_MAIN = re.compile(r"<main[\s>]", re.IGNORECASE)


class Block(NamedTuple):
    text: str
    words: int
    links: int  # percent of its words inside links
    furniture: bool
    article: bool


def _named_as_furniture(attributes: str | None) -> bool:
    """Whether a whole class, id or role is a furniture name, or made of such names only (``cookie-banner``)."""
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes or "")).lower().split()
    parts = ([p for p in re.split(r"[^a-z]+", n) if p and p not in _NEUTRAL_PARTS] for n in names)
    return any(p and _FURNITURE_NAMES.issuperset(p) for p in parts)


class _Place(NamedTuple):
    """Where an open element lies."""

    tag: str = ""
    furniture: bool = False  # in a menu, footer or the like by its tag
    named: tuple[int, ...] = ()  # the elements around it whose names say furniture
    article: bool = False
    hidden: bool = False


def blocks(page: str) -> list[Block]:
    """The page's text blocks in order, with character references decoded and white space folded.

    The names of an element do not make it furniture if it is or holds the page's main element, or,
    on a page without one, its first article.
    """
    out: list[tuple[Block, tuple[int, ...]]] = []
    open_tags = [_Place()]
    content_tag = "main" if _MAIN.search(page) else "article"
    content_seen = False
    wrappers: set[int] = set()  # elements named as furniture that hold the main content
    parts: list[str] = []
    linked = links_open = 0

    def add(text: str) -> None:
        nonlocal linked
        if open_tags[-1].hidden:
            return
        parts.append(text)
        if links_open:
            linked += len(html.unescape(text).split())

    def end_block() -> None:
        nonlocal linked
        if parts:
            words = html.unescape("".join(parts)).split()
            if words:
                place = open_tags[-1]
                share = min(100, 100 * linked // len(words))
                out.append((Block(" ".join(words), len(words), share, place.furniture, place.article), place.named))
            parts.clear()
        linked = 0

    at = 0
    for found in _SCAN.finditer(page):
        if found.start() > at:
            add(page[at : found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        closing = bool(found[2])
        if tag == "a":
            links_open = 0 if closing else 1
        elif tag == "br":
            add(" ")
        if tag not in _INLINE:
            end_block()
            links_open = 0
        if closing:
            for i in range(len(open_tags) - 1, 0, -1):
                if open_tags[i].tag == tag:
                    if tag in _INLINE and open_tags[i][1:3] != open_tags[i - 1][1:3]:
                        end_block()
                    del open_tags[i:]
                    break
        elif tag not in _EMPTY:
            if tag not in _INLINE:
                while open_tags[-1].tag in _INLINE:  # an inline element left open ends with its block
                    open_tags.pop()
                before = open_tags[-1].tag
                if before == "p" or before == tag and tag in _ENDS_WITH_NEXT or before == "option" and tag == "optgroup":
                    open_tags.pop()
            around = open_tags[-1]
            furniture = around.furniture or tag in _FURNITURE_TAGS or tag == "header" and not around.article
            named = around.named
            if tag == content_tag and not content_seen:
                content_seen = True
                wrappers.update(named)
            elif tag not in ("html", "body") and _named_as_furniture(found[4]):
                named = (*named, found.start())
            if (furniture, named) != around[1:3]:
                end_block()
            article = around.article or tag in ("article", "main")
            open_tags.append(_Place(tag, furniture, named, article, around.hidden or tag == "option"))
    if at < len(page):
        add(page[at:])
    end_block()
    return [b._replace(furniture=b.furniture or not wrappers.issuperset(named)) for b, named in out]


def features(found: list[Block]) -> list[tuple[int, ...]]:
    """One row of FEATURES for each block."""
    none = Block("", 0, 0, False, False)
    return [
        (b.words, b.links, p.words, p.links, n.words, n.links, int(b.furniture), int(b.article))
        for p, b, n in zip([none, *found], found, [*found[1:], none])
    ]


def fit_block_tree(spark: SparkSession, labelled: DataFrame | None = None) -> tuple:
    """Train the tree on a small table with the columns FEATURES and ``main`` (default: the built-in one).

    Returns nested tuples (feature, threshold, at most, above), with 0.0 or 1.0 as leaves.
    """
    if labelled is None:
        lines = F.explode(F.split(F.lit(re.sub(r"\s*[|\n]\s*", ",", LABELLED_BLOCKS.strip())), ","))
        values = spark.range(1).select(lines.alias("line")).select(F.split("line", " ").alias("v"))
        labelled = values.select(*[F.col("v")[i].cast("double").alias(c) for i, c in enumerate([*FEATURES, "main"])])
    rows = VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(labelled)
    model = DecisionTreeClassifier(featuresCol="_features", labelCol="main", maxDepth=6, maxBins=64).fit(rows)

    def read(node) -> tuple | float:
        if node.subtreeDepth() == 0:
            return float(node.prediction())
        split = node.split()
        return split.featureIndex(), split.threshold(), read(node.leftChild()), read(node.rightChild())

    return read(model._java_obj.rootNode())


def is_main(tree: tuple | float, row: tuple[int, ...]) -> bool:
    while isinstance(tree, tuple):
        feature, threshold, low, high = tree
        tree = low if row[feature] <= threshold else high
    return tree == 1.0


def main_text(page: str, tree: tuple) -> str:
    found = blocks(page)
    return " ".join(b.text for b, row in zip(found, features(found)) if is_main(tree, row))


def extract_text(
    pages: DataFrame, tree: tuple, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """One row per page: the id and url columns, ``text`` (empty if there is no main text) and ``n_chars``.

    A null page counts as empty.  Markup that never ends is read to the end of the page.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p or "", tree) for p in batch.column(2).to_pylist()]
            yield pa.record_batch(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=["row_id", "address", "text", "n_chars"],
            )

    rows = pages.select(F.col(id_column).alias("row_id"), F.col(url_column).alias("address"), F.col(html_column).alias("body"))
    kind = rows.schema["row_id"].dataType.simpleString()
    return rows.mapInArrow(extract, f"row_id {kind}, address string, text string, n_chars long").select(
        F.col("row_id").alias(id_column), F.col("address").alias(url_column), "text", "n_chars"
    )
