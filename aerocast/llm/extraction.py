"""Main text of web pages: flat text blocks, judged by a decision tree.

A page becomes a list of text blocks.  Each is described by its own number of
words and share of linked words, by those of its neighbours, and by where it
stands: inside an element that is named for an article, or for something
beside it.  The tree learns from a small table of labelled blocks.
"""

from __future__ import annotations

import csv
import re
from collections import Counter
from html import unescape
from importlib.resources import files
from itertools import groupby

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession

from aerocast.llm.texts import map_texts

#: Comments, elements without text for readers, and tags.  What the page never closes goes on to its end, as in
#: browsers, and nothing is tried twice, so a page is read in one pass.  Quotes count behind an equals sign only.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|svg|select|textarea|button|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))|[^>])*+)(?:>|\Z)", re.S | re.I)
#: Tags inside a line of text; all others begin a new block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Tags that never close.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
MAIN_TAGS = frozenset(("article", "main"))
SIDE_TAGS = frozenset(("nav", "aside", "footer", "form", "dialog", "menu", "header"))
#: Words in the class, id or role of an element that stands beside the article.
SIDE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disqus footer gdpr header login menu modal nav navbar navigation newsletter notice popup promo promotion related "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Names that tell what the page around has or lacks, such as "has-sidebar".
LAYOUT = re.compile(r"(?<![\w-])(?:has|no|with|without)[-_][\w-]*")
NAMED = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

Block = tuple[str, int, int, bool, bool]  # text, words, linked words, beside the article, inside it


def is_side(tag: str, attributes: str, in_main: bool, in_article: bool = False) -> bool:
    """Whether an element's names say that it stands beside the article; an article's own header doesn't.

    The names of the page and its main part describe layout, so they don't
    count.  Those of an article also tell state and topic ("comments-open"), so
    only whole names count, such as "comment", unless it stands in another one.
    """
    if tag in SIDE_TAGS:
        return tag != "header" or not in_main
    if tag in ("html", "body", "main"):
        return False
    between = r"[\s\"']+" if tag == "article" and not in_article else r"[^a-z]+"
    return any(not SIDE_NAMES.isdisjoint(re.split(between, LAYOUT.sub(" ", value.lower()))) for value in NAMED.findall(attributes))


def text_blocks(html: str) -> list[Block]:
    """The page's text blocks in order, with references decoded and white space made one space."""
    blocks, parts, linked = [], [], []
    opened: list[tuple[str, bool, bool]] = []  # tag, beside, inside
    depth = Counter()  # how many elements of each tag are open
    in_link = False

    def close_block():
        text = " ".join("".join(parts).split())
        if text:
            _, side, main = opened[-1] if opened else ("", False, False)
            blocks.append((text, len(text.split()), len(" ".join(linked).split()), side, main))
        parts.clear()
        linked.clear()

    def add(text: str):
        if text:
            text = unescape(text)
            parts.append(text)
            if in_link:
                linked.append(text)

    at = 0
    for m in MARKUP.finditer(html):
        add(html[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "a":
            in_link = not m[2]
        if tag == "br":
            parts.append(" ")
        if not tag or tag in INLINE:
            continue
        close_block()
        in_link = False
        if m[2]:
            while depth[tag]:
                depth[opened[-1][0]] -= 1
                if opened.pop()[0] == tag:
                    break
        elif tag not in VOID and not m[4].endswith("/"):
            _, side, main = opened[-1] if opened else ("", False, False)
            if tag in ("p", "li") and opened and opened[-1][0] == tag:  # closed by the next one
                opened.pop()
                depth[tag] -= 1
                _, side, main = opened[-1] if opened else ("", False, False)
            in_article = tag == "article" and depth[tag] > 0
            opened.append((tag, side or is_side(tag, m[4], main, in_article), main or tag in MAIN_TAGS))
            depth[tag] += 1
    add(html[at:])
    close_block()
    return blocks


def features(blocks: list[Block]) -> list[list[float]]:
    """Words and link density of the block before, the block and the one after, and where the block stands."""
    sizes = [(0.0, 0.0), *((float(n), k / n) for _, n, k, _, _ in blocks), (0.0, 0.0)]
    return [[*sizes[i], *sizes[i + 1], *sizes[i + 2], float(b[3]), float(b[4])] for i, b in enumerate(blocks)]


def labelled_blocks() -> list[tuple[int, list[float]]]:
    """(1 for main text, features) of every block in the labelled table."""
    with files("aerocast.llm").joinpath("labelled_blocks.csv").open(encoding="utf-8") as file:
        header, *lines = csv.reader(file)
        rows = [(page, int(main), ",".join(html)) for page, main, *html in lines]
    made = []
    for _, page in groupby(rows, key=lambda r: r[0]):
        blocks = [(main, b) for _, main, html in page for b in text_blocks(html)]
        made += zip([main for main, _ in blocks], features([b for _, b in blocks]))
    return made


def fit_tree(spark: SparkSession, labelled: list[tuple[int, list[float]]], depth: int = 5) -> tuple:
    """A decision tree as nested tuples: (feature, threshold, low side, high side), or a leaf's 0.0 or 1.0."""
    table = spark.createDataFrame([(float(y), Vectors.dense(x)) for y, x in labelled], ["label", "features"])
    model = DecisionTreeClassifier(maxDepth=depth, minInstancesPerNode=2, seed=1).fit(table.coalesce(1))

    def copied(node):
        if node.subtreeDepth() == 0:
            return node.prediction()
        return node.split().featureIndex(), node.split().threshold(), copied(node.leftChild()), copied(node.rightChild())

    return copied(model._java_obj.rootNode())


def judge(tree, x: list[float]) -> bool:
    while isinstance(tree, tuple):
        tree = tree[2] if x[tree[0]] <= tree[1] else tree[3]
    return tree > 0.5


def extract_text(pages: DataFrame, keep: list[str], html: str = "html") -> DataFrame:
    """Columns ``keep`` and ``text`` of every page: its main blocks in order, one per line.

    A page that is null, empty or without main text gets an empty text;
    repeated rows stay.
    """
    tree = fit_tree(pages.sparkSession, labelled_blocks())

    def main_text(page: str) -> str:
        blocks = text_blocks(page)
        return "\n".join(b[0] for b, x in zip(blocks, features(blocks)) if judge(tree, x))

    return map_texts(pages, html, keep, lambda t: {"text": [main_text(p) for p in t.to_pylist()]}, "text string")
