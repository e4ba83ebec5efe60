"""The main text of web pages, by classifying flat blocks of text.

A page is read as a flat list of text blocks. Each block is described by its
number of words and share of linked words, those of its two neighbours, and
whether it lies in an article or in a part that pages repeat. A decision tree,
trained on a small labelled table, tells main text from the rest.
"""

from __future__ import annotations

import re
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.tables import read

#: Labelled blocks: words, linked share; the same of the block before and after;
#: in an article; in a menu, advert, comment or the like; main text.
LABELLED = """
  1 0.0    0 0.0   90 0.0   1 0   1
  1 0.0   80 0.0    2 0.0   1 0   1
  7 0.0    3 1.0   60 0.0   1 0   1
  9 0.0   12 0.0  120 0.1   1 0   1
  2 1.0   40 0.0   50 0.0   1 0   1
 12 0.9   30 0.0   25 0.2   1 0   1
 35 0.1    8 0.0   44 0.0   1 0   1
150 0.0    1 0.0    1 0.0   1 0   1
 64 0.3   90 0.0    6 0.0   1 0   1
 40 0.0   70 0.0   14 0.1   1 0   1
  6 0.0    0 0.0    0 0.0   1 0   1
  4 0.0   20 0.0    8 1.0   1 0   1
  5 0.0    6 1.0    7 1.0   1 0   1
  3 1.0    2 1.0    2 1.0   1 0   1
  4 0.5    5 0.6    4 0.8   1 0   1
  8 1.0    9 0.9    9 1.0   1 0   1
 20 0.9   15 0.8   12 0.9   1 0   1
  5 0.0    3 0.0    2 0.0   1 0   1
  2 0.0    4 0.0    4 0.0   1 0   1
 18 0.0    5 1.0    3 1.0   1 0   1
  1 1.0    0 0.0    5 1.0   1 0   1
  4 0.0    1 0.0    0 0.0   1 0   1
  1 1.0    1 1.0    1 1.0   0 1   0
  2 1.0    0 0.0    2 1.0   0 1   0
  3 1.0    3 1.0    9 0.0   0 1   0
  8 0.0    1 1.0    9 0.0   0 1   0
 14 0.1   60 0.0    0 0.0   0 1   0
 30 0.0   80 0.0    5 0.5   0 1   0
 90 0.0   70 0.0   40 0.0   0 1   0
  5 0.0   40 0.0   60 0.0   1 1   0
 25 0.0   90 0.0   70 0.0   1 1   0
110 0.0   30 0.0   20 0.0   1 1   0
  2 1.0   50 0.0   45 0.0   1 1   0
 80 0.0   12 0.0   95 0.0   0 0   1
 45 0.1   60 0.0   30 0.0   0 0   1
 22 0.0   70 0.0   50 0.1   0 0   1
 16 0.0   90 0.0   12 0.0   0 0   1
120 0.2    2 1.0   40 0.0   0 0   1
 30 0.0    8 0.0    3 1.0   0 0   1
  8 0.0   60 0.0   75 0.0   0 0   1
  6 0.0    2 1.0   80 0.0   0 0   1
  3 0.0   40 0.0   55 0.0   0 0   1
  2 1.0    2 1.0    3 1.0   0 0   0
  4 1.0    1 1.0   60 0.0   0 0   0
 12 0.9   10 0.9   14 0.8   0 0   0
 25 0.8   20 0.9    6 1.0   0 0   0
  6 1.0   50 0.0    4 1.0   0 0   0
  3 0.0    2 1.0    2 1.0   0 0   0
  5 0.0    4 0.8    0 0.0   0 0   0
  4 0.0    3 0.0    2 0.0   0 0   0
  7 0.0    0 0.0    3 1.0   0 0   0
"""
#: Elements whose content isn't text of the page.
_HIDDEN = frozenset("script style title template textarea noscript iframe svg math select button option object".split())
#: Elements that don't end a block.
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ARTICLE = frozenset(("article", "main"))
_REPEATED = frozenset("nav header footer aside form menu dialog".split())
#: Words in class, id or role that mark repeated parts.
_MARKS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent gdpr notice notices alert popup modal overlay menu nav navbar navigation breadcrumb breadcrumbs "
    "header masthead footer contentinfo sidebar aside complementary widget related recommended share sharing social newsletter subscribe signup login search form comment comments disqus reply replies respond".split()
)
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


def _marked(attributes: str) -> bool:
    return any(_MARKS.intersection(re.split(r"[^a-z]+", names.lower())) for names in _NAMES.findall(attributes))


def blocks(page: str) -> tuple[list[str], np.ndarray]:
    """The text blocks of a page in order, and their features, a row each."""
    texts: list[str] = []
    rows: list[tuple] = []
    parts: list[tuple[str, bool]] = []
    stack: list[tuple[str, bool, bool]] = [("", False, False)]  # name, in an article, in a repeated part
    linked = False

    def close() -> None:
        text = " ".join(unescape("".join(p for p, _ in parts)).split())
        if text:
            links = sum(len(unescape(p).split()) for p, link in parts if link)
            words = text.count(" ") + 1
            texts.append(text)
            rows.append((words, min(links / words, 1), *stack[-1][1:]))
        parts.clear()

    at = 0
    while True:
        tag = _MARKUP.search(page, at)
        parts.append((page[at : tag.start() if tag else len(page)], linked))
        if not tag:
            break
        at = tag.end()
        end, name, attributes = tag.group(1, 2, 3) if tag[2] else tag.group(4, 5, 6)
        name = (name or "").lower()
        if not name:
            continue
        if name == "a":
            linked = not end
        if name in _HIDDEN and not end and not attributes.endswith("/"):
            over = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
            at = over.end() if over else len(page)
            parts.append((" ", False))
        elif name == "br":
            parts.append((" ", False))
        elif name not in _INLINE:
            close()
            linked = False
            if end:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
                if depth:
                    del stack[depth:]
            elif name not in _EMPTY:
                if name in ("p", "li", "td", "th", "tr", "dt", "dd", "option") and stack[-1][0] == name:
                    stack.pop()  # these end where the next one begins
                _, article, repeated = stack[-1]
                whole = name in ("html", "body") or name in _ARTICLE
                stack.append((name, article or name in _ARTICLE, repeated or name in _REPEATED or not whole and _marked(attributes)))
    close()
    table = np.array(rows, float).reshape(-1, 4)
    near = np.zeros((len(table) + 2, 2))
    near[1:-1] = table[:, :2]
    return texts, np.column_stack((table[:, :2], near[:-2], near[2:], table[:, 2:]))


def train(spark: SparkSession, labelled: str = LABELLED) -> tuple:
    """Fit the tree. Returns nested (feature, threshold, low side, high side), or a leaf's label."""
    rows = [list(map(float, line.split())) for line in labelled.strip().splitlines()]
    table = spark.createDataFrame([(Vectors.dense(row[:-1]), row[-1]) for row in rows], ["features", "label"])
    model = DecisionTreeClassifier(maxDepth=6, seed=1).fit(table.coalesce(1))

    def plain(node):
        if node.getClass().getSimpleName() == "LeafNode":
            return node.prediction() > 0
        return node.split().featureIndex(), node.split().threshold(), plain(node.leftChild()), plain(node.rightChild())

    return plain(model._call_java("rootNode"))


def _is_main(tree, features: np.ndarray) -> np.ndarray:
    if isinstance(tree, bool):
        return np.full(len(features), tree)
    feature, threshold, low, high = tree
    return np.where(features[:, feature] <= threshold, _is_main(low, features), _is_main(high, features))


def main_text(pages: DataFrame, tree: tuple) -> DataFrame:
    """Add ``text``, a page's main text, to ``pages`` (html and any other columns but html stay).

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by one. Null, empty and text-free pages give
    an empty text. Markup cut off or left open is read as browsers do, roughly.
    """
    pages = pages.drop("text")
    kept = [f for f in pages.schema if f.name != "html"]

    def extract(page: str | None) -> str:
        texts, features = blocks(page or "")
        return " ".join(t for t, keep in zip(texts, _is_main(tree, features)) if keep)

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = pa.array([extract(page) for page in part.column("html").to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), texts], [*(f.name for f in kept), "text"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return pages.mapInArrow(run, f"{schema}, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read(spark, data_dir, "pages").select("page_id", "url", "html")
    return main_text(pages, train(spark)).withColumn("n_chars", F.char_length("text").cast("long"))
