"""The main text of web pages, from flat text blocks and a small decision tree.

A page's markup is read once into text blocks, the stretches between block
elements.  Each block is described by its number of words and the share of
them inside links, the same of the blocks before and after it, and the kind
of region that it lies in: article, boilerplate (menus, page headers and
footers, sidebars, forms, notices, adverts, comments) or neither, by element
or by the words of class and id.  Boilerplate inside a line is left out of it.  A decision tree, fitted on the table
``EXAMPLES``, picks the blocks of the article.

Defined results: null and empty pages, and pages without a main block, give
an empty text; broken markup is read as far as it goes; an unclosed script,
style or comment hides the rest of the page; repeated rows and null ids are
kept; no pages give no rows.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

FEATURES = ("region", "words", "links", "words_before", "links_before", "words_after", "links_after")

#: Labelled blocks: region (1 article, -1 boilerplate, 0 neither), words, share of words in links, the same
#: two of the block before and after, and whether the block is main text (1) or not (0).
EXAMPLES = """
1 9 0.0 0 0.0 60 0.0 1
1 12 0.0 8 1.0 3 0.0 1
1 1 0.0 90 0.0 40 0.0 1
1 3 0.0 0 0.0 0 0.0 1
1 75 0.05 9 0.0 80 0.0 1
1 140 0.0 75 0.05 1 0.0 1
1 30 0.3 60 0.1 55 0.0 1
1 6 0.5 40 0.0 60 0.0 1
1 2 0.0 2 0.0 2 0.0 1
1 5 0.0 5 0.0 12 1.0 1
1 8 1.0 60 0.0 9 1.0 0
1 3 1.0 5 1.0 4 1.0 0
1 12 0.95 80 0.0 15 0.9 0
1 6 1.0 10 1.0 0 0.0 0
1 8 1.0 60 0.0 55 0.0 1
1 4 1.0 25 0.0 30 0.1 1
1 30 0.9 9 0.0 40 0.0 1
1 25 1.0 35 0.0 0 0.0 1
1 12 0.9 2 0.0 3 0.0 1
1 2 0.0 5 1.0 3 0.0 1
1 3 0.0 4 0.0 24 0.0 1
1 1 0.0 24 0.0 3 0.0 1
1 6 0.0 20 0.9 30 0.0 1
1 8 0.1 3 0.0 7 1.0 1
1 4 0.0 3 0.0 25 0.9 1
1 2 0.0 1 0.0 1 0.0 1
1 1 0.0 2 0.0 0 0.0 1
1 5 0.3 7 0.0 9 0.0 1
1 6 0.0 7 0.0 5 0.0 1
1 7 0.0 6 0.2 10 0.0 1
1 3 0.0 12 0.0 6 0.0 1
1 14 0.2 8 1.0 0 0.0 1
1 2 0.0 30 1.0 12 1.0 1
-1 5 1.0 4 1.0 6 1.0 0
-1 40 0.0 5 1.0 12 0.0 0
-1 120 0.0 80 0.0 90 0.0 0
-1 1 0.0 0 0.0 9 0.0 0
-1 9 0.2 60 0.0 0 0.0 0
-1 65 0.1 140 0.0 3 1.0 0
-1 15 0.0 0 0.0 60 0.0 0
-1 3 0.0 4 0.0 2 0.0 0
0 60 0.0 10 0.0 80 0.0 1
0 90 0.05 60 0.0 4 1.0 1
0 45 0.1 2 1.0 0 0.0 1
0 25 0.0 70 0.0 30 0.0 1
0 14 0.0 50 0.0 65 0.0 1
0 9 0.0 3 1.0 85 0.0 1
0 4 0.0 70 0.0 60 0.0 1
0 7 0.0 0 0.0 45 0.0 1
0 10 0.0 45 0.0 50 0.1 1
0 30 0.25 60 0.0 45 0.0 1
0 22 0.0 0 0.0 0 0.0 1
0 35 0.0 3 1.0 3 1.0 1
0 2 0.0 4 1.0 24 0.0 1
0 1 0.0 24 0.0 22 0.0 1
0 3 0.0 26 0.0 0 0.0 1
0 5 0.0 40 0.0 4 1.0 1
0 3 0.0 4 1.0 2 1.0 0
0 8 0.0 2 0.0 5 0.0 0
0 6 0.0 5 0.0 6 1.0 0
0 4 1.0 3 1.0 5 1.0 0
0 9 0.8 70 0.0 8 0.9 0
0 2 1.0 60 0.0 55 0.0 0
0 15 0.9 12 1.0 18 0.8 0
0 40 0.7 30 0.8 25 0.9 0
0 5 0.4 9 1.0 3 1.0 0
0 3 0.0 2 0.0 3 0.0 0
"""

#: Attributes up to the end of a tag; nothing is read twice, also where quotes or the tag stay open.
_ATTRIBUTES = r"(?:=\s*+\"[^\"]*+(?:\"|\Z)|=\s*+'[^']*+(?:'|\Z)|[^>])*+"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|svg|select|textarea|button|iframe|object|video|audio|canvas)(?![\w-])"
    rf"{_ATTRIBUTES}(?:>|\Z).*?(?:</\1\s*+>|\Z)"
    rf"|<(/?)([a-z][a-z0-9-]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter output q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr input link meta area embed source track param col base".split()
)
_EMPTY = frozenset("br wbr img input link meta area embed source track param col base".split())
#: Elements whose end tag may be left out; the next one of their kind ends them.
_OPEN_ENDED = frozenset("p li dt dd tr td th option".split())
_ARTICLE = frozenset("article main".split())
_ARTICLE_WORDS = frozenset("article story entry post content".split())
_BOILERPLATE = frozenset("nav footer aside form dialog menu".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement adsense sponsor sponsored promo promotion banner sidebar aside menu nav navbar "
    "navigation breadcrumb breadcrumbs masthead footer comment comments disqus replies respond cookie cookies consent gdpr "
    "notice notices alert newsletter subscribe signup social share sharing related recommended popup modal overlay login "
    "search pagination pager widget copyright legal disclaimer toolbar complementary contentinfo".split()
)
#: Beginnings of such words, for names written in one ("commentlist", "sidebarleft").
_BOILERPLATE_START = re.compile("comment(?!ar)|advert|adsby|sidebar|footer|disqus|cookie|newsletter|breadcrumb|sponsor")
#: Names with one of these words tell what an element has around it or is filed under, not what it is.
_ABOUT_OTHERS = frozenset("has with without no category tag".split())
_ATTRIBUTE = re.compile(r"([^\s=\"'/]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NOT_SHOWN = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.IGNORECASE)


@dataclass
class Block:
    """A stretch of text: its words, how many of them lie in links, and its region."""

    words: list[str]
    linked: int
    region: int


def blocks(page: str) -> list[Block]:
    """The text blocks of a page, in page order."""
    found: list[Block] = []
    open_: list[tuple[str, int]] = []  # elements and their regions
    count: Counter[str] = Counter()  # how many of each name are open
    plain: list[str] = []
    linked: list[str] = []
    in_link = False
    left_out: list[str] = []  # a boilerplate element inside a line, and those of its name in it

    def end_block() -> None:
        words = html.unescape("".join(plain)).split()
        if words:
            found.append(Block(words, len(html.unescape(" ".join(linked)).split()), open_[-1][1] if open_ else 0))
        plain.clear()
        linked.clear()

    at = 0
    for token in _TOKEN.finditer(page):
        text = page[at : token.start()]
        if text and not left_out:
            plain.append(text)
            if in_link:
                linked.append(text)
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        closing = bool(token[2])
        if name in _INLINE:
            if left_out:
                if name == left_out[0]:
                    left_out.pop() if closing else left_out.append(name)
            elif token[4] and name not in _EMPTY and _region(name, token[4], 0) < 0 and not count["pre"]:
                left_out.append(name)
            elif name == "a":
                in_link = not closing
            elif name == "br":
                plain.append(" ")
            continue
        end_block()
        if closing:
            if count[name]:
                while open_:
                    ended = open_.pop()[0]
                    count[ended] -= 1
                    if ended == name:
                        break
                left_out.clear()
            continue
        last = open_[-1][0] if open_ else ""
        if last == "p" or last == name and name in _OPEN_ENDED:
            open_.pop()
            count[last] -= 1
        if name != "hr":
            outer = open_[-1][1] if open_ else 0
            if name == "header" and not any(count[tag] for tag in _ARTICLE):
                outer = -1
            open_.append((name, _region(name, token[4], outer)))
            count[name] += 1
    if page[at:] and not left_out:
        plain.append(page[at:])
    end_block()
    return found


def _region(name: str, attributes: str, outer: int) -> int:
    if outer < 0 or name in _BOILERPLATE:
        return -1
    if attributes and name not in ("body", "html"):
        given = {key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)}
        if "hidden" in given or given.get("aria-hidden") == "true" or _NOT_SHOWN.search(given.get("style", "")):
            return -1
        for one in " ".join(given.get(key, "") for key in ("class", "id", "role")).split():
            words = {word.lower() for word in _NAME_WORD.findall(one)}
            if words & _ABOUT_OTHERS:
                continue
            if words & _BOILERPLATE_WORDS or outer == 0 and "header" in words or any(map(_BOILERPLATE_START.match, words)):
                return -1
            if words & _ARTICLE_WORDS:
                outer = 1
    return 1 if name in _ARTICLE else outer


def fit_tree(rows: np.ndarray, labels: np.ndarray) -> tuple | float:
    """A binary decision tree: (feature, limit, tree up to the limit, tree above it), or a leaf's share of ones."""
    share = float(labels.mean())
    best = (share * (1 - share) * len(labels) - 1e-9, None)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[:-1] + values[1:]) / 2:
            low = rows[:, feature] <= limit
            impurity = sum(p * (1 - p) * n for p, n in ((labels[s].mean(), s.sum()) for s in (low, ~low)))
            best = min(best, (impurity, (feature, float(limit))), key=lambda x: x[0])
    if best[1] is None:
        return share
    feature, limit = best[1]
    low = rows[:, feature] <= limit
    return feature, limit, fit_tree(rows[low], labels[low]), fit_tree(rows[~low], labels[~low])


@lru_cache(maxsize=1)
def default_tree() -> tuple | float:
    table = np.array([line.split() for line in EXAMPLES.strip().splitlines()], np.float64)
    return fit_tree(table[:, :-1], table[:, -1])


def main_text(page: str, tree: tuple | float | None = None) -> str:
    """The main blocks of a page, one a line."""
    tree = default_tree() if tree is None else tree
    found = blocks(page)
    sizes = [(0, 0.0), *((len(b.words), b.linked / len(b.words)) for b in found), (0, 0.0)]
    kept = []
    for i, block in enumerate(found):
        features = (block.region, *sizes[i + 1], *sizes[i], *sizes[i + 2])
        node = tree
        while isinstance(node, tuple):
            node = node[2] if features[node[0]] <= node[1] else node[3]
        if node >= 0.5:
            kept.append(" ".join(block.words))
    return "\n".join(kept)


def extract(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per page: its id, url and main ``text``."""
    rows = pages.select(F.col(id_col).alias("id"), "url", F.col(html_col).alias("html"))
    id_type = to_arrow_type(rows.schema["id"].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [main_text(page.as_py() or "") for page in part.column("html")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").cast(id_type), part.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"]
                )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, url string, text string").withColumnRenamed("id", id_col)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of the ``pages`` table."""
    out = extract(spark.read.parquet(f"{folder}/pages.parquet"))
    return out.withColumn("n_chars", F.length("text").cast("long"))
