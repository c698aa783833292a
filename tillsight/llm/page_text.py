"""The main text of web pages, found block by block.

A page becomes a flat list of text blocks.  A decision tree, trained on a small
labelled table, tells main text from the rest by the word counts and link
densities of a block and its neighbours, and by the elements around it.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.rows import hand_over_few_texts, with_computed
from tillsight.llm.words import each_text

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
UNSEEN = frozenset("script style noscript template title svg math iframe object canvas audio video select button textarea".split())
FURNITURE = frozenset("nav footer aside form menu dialog".split())
ARTICLE = frozenset(["article", "main"])
CONTAINERS = FURNITURE | ARTICLE | frozenset("header section div ul ol dl table blockquote figure body td li".split())
# Names that page authors give to parts around the main text
NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banners?|breadcrumbs?|comments?|cookies?|consent|disclaimer|disqus|footer|header|login|masthead|menus?|"
    r"nav|navbar|navigation|newsletter|notices?|pagination|popup|promos?|promotion|recommended|related|replies|share|sharing|sidebar|signup|"
    r"social|sponsor(?:ed|s)?|subscribe|tags|toolbar|widgets?)(?:$|[\s_-])", re.I)
FEATURES = ["words", "link_share", "words_before", "link_share_before", "words_after", "link_share_after", "article", "furniture"]

# A comment or a tag; what the page leaves open runs to its end
MARKUP = re.compile(r"""<!--(?:.*?-->|.*)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]|=\s*+"[^"]*+(?:"|\Z)|=\s*+'[^']*+(?:'|\Z)|=)*+)(?:>|\Z)""", re.S)
GIVEN = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
HIDDEN = re.compile(r"""\shidden(?:[\s/=]|\Z)|display\s*:\s*none""", re.I)


class _Around(NamedTuple):
    """What an open element says about the text in it."""

    tag: str = ""
    article: bool = False
    furniture: bool = False

    def entered(self, tag: str, given: str) -> _Around:
        article = self.article or tag in ARTICLE
        named = tag != "body" and (tag not in ARTICLE or self.article) and any(NAMES.search(x.strip("\"'")) for x in GIVEN.findall(given))
        return _Around(tag, article, self.furniture or named or tag in FURNITURE or tag == "header" and not article or bool(HIDDEN.search(given)))


def _flat(html: str) -> Iterator[tuple[str, int, _Around]]:
    """Each text block with the number of its words in links, and its surroundings."""
    parts: list[str] = []
    opened, counts, endless = [_Around()], Counter(), set()
    low = linked = 0
    in_link = False
    while low <= len(html):
        mark = MARKUP.search(html, low)
        text = unescape(html[low:mark.start() if mark else None])
        parts.append(text)
        linked += len(text.split()) if in_link else 0
        low = mark.end() if mark else len(html) + 1
        tag = (mark[2] or "").lower() if mark else "page"
        if tag in UNSEEN and not mark[1] and tag not in endless:
            after = re.compile(f"</{re.escape(tag)}", re.I).search(html, low)
            if after:
                low = after.start()
            elif tag in ("script", "style"):
                low = len(html)
            else:
                endless.add(tag)
        in_link = not mark[1] if tag == "a" else in_link
        if not tag or tag in INLINE:
            continue
        if text := " ".join("".join(parts).split()):
            yield text, linked, opened[-1]
        parts, linked = [], 0
        if tag in CONTAINERS and not mark[1]:
            opened.append(opened[-1].entered(tag, mark[3]))
            counts[tag] += 1
        elif counts[tag]:
            while (last := opened.pop().tag) != tag:
                counts[last] -= 1
            counts[tag] -= 1


def page_blocks(html: str) -> list[dict]:
    """The text blocks of a page, in order, with the values of ``FEATURES``.

    ``article`` is 1 in an article, 0 on pages without one, and -1 outside it.
    """
    blocks = list(_flat(html))
    outside = -1.0 if any(around.article for _, _, around in blocks) else 0.0
    words = [text.count(" ") + 1 for text, _, _ in blocks]
    sizes = [(0.0, 0.0), *[(float(n), min(1.0, linked / n)) for n, (_, linked, _) in zip(words, blocks, strict=True)], (0.0, 0.0)]
    return [{"text": text, "features": [*sizes[at + 1], *sizes[at], *sizes[at + 2], 1.0 if around.article else outside, float(around.furniture)]}
            for at, (text, _, around) in enumerate(blocks)]


_BLOCKS = "array<struct<text: string, features: array<double>>>"


def with_blocks(pages: DataFrame, html: str) -> DataFrame:
    """The rows of ``pages`` with ``blocks``, which replaces a column of that name."""
    kind = pa.list_(pa.struct([("text", pa.string()), ("features", pa.list_(pa.float64()))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 100):
                part = batch.slice(low, 100)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([page_blocks(x) for x in each_text(part.column(1))], kind)], names=["row", "blocks"])

    return with_computed(pages, [F.col(html).alias("html")], f"blocks {_BLOCKS}", run)


# Made-up page layouts.  {+n} stands for a main text of some n words, {-n} for other text of that length.
LAYOUTS = [
    "<nav><ul><li><a>{-1}</a><li><a>{-2}</a></ul></nav><div class=ad>{-12}</div><article><h1>{+8}</h1><p>{+40}<p>{+3}<p>{+70}</article><footer>{-9}</footer>",
    "<header><a>{-2}</a><p>{-10}</header><main><h1>{+6}</h1><p>{+50}<blockquote>{+15}</blockquote><p>{+1}</main><aside>{-30}<a>{-6}</a></aside>",
    "<div id=menu><a>{-1}</a> <a>{-1}</a> <a>{-2}</a></div><div class=post><h2>{+7}</h2><p>{+40} <a>{+2}</a> {+20}<p>{+35}<p>{+20} <a>{+4}</a></div><div class=comments><p>{-25}<p>{-50}</div>",
    "<article><h1>{+9}</h1><p>{+30}<ul><li>{+4}<li>{+5}</ul><p>{+80}<div class=share><a>{-1}</a></div><section class=comments><p>{-40}<p>{-3}</section></article>",
    "<div><a>{-2}</a><a>{-3}</a></div><div><a>{-2}</a></div><div><p>{+55}<p>{+30} <a>{+5}</a> {+12}<p>{+90}</div><div><a>{-5}</a></div><div><a>{-4}</a> {-2}</div>",
    "<div class=cookie-notice>{-35}</div><main><p>{+20}<p>{+2}<form>{-6}</form><p>{+65}</main><div>{-30}</div><footer><p>{-25}</footer>",
    "<table><tr><td><a>{-2}</a><br><a>{-2}</a><td><p>{+45}<p>{+38}<p>{+60}</table><p><a>{-3}</a> {-1}",
    "<article><p>{+12}<p>{+5} <a>{+3}</a><p><a>{+6}</a><p>{+25}</article><div>{-45}</div><div>{-20} <a>{-2}</a></div>",
    "<nav><a>{-2}</a></nav><main><h1>{+6}</h1><p>{+44}<p>{+2}<p>{+9}</main>",
    "<p>{+40}<p>{+20} <a>{+3}</a> {+9}<p>{+55}",
    "<h1>{+5}</h1><p>{+70}<p>{+12} <a>{+2}</a> {+8}<p>{+33}<div class=sidebar>{-22}</div><div class=newsletter>{-14}</div>",
]


def labelled_pages(spark: SparkSession, copies: int = 20) -> DataFrame:
    """``html, main``: made-up pages in usual layouts, and their main blocks."""
    pick, rows = random.Random(1), []
    for layout in LAYOUTS * copies:
        main: list[str] = []

        def filled(mark: re.Match, main: list[str] = main) -> str:
            text = " ".join(f"{mark[1]}{pick.randrange(10 ** 6)}" for _ in range(max(1, round(int(mark[2]) * 10 ** pick.uniform(-0.7, 0.7)))))
            if mark[1] == "+":
                main.extend(text.split())
            return text
        rows.append((re.sub(r"\{([+-])(\d+)\}", filled, layout), main))
    return spark.createDataFrame(rows, "html string, main array<string>")


def _rule(node, features: Column) -> Column:
    """A fitted tree as conditions on a block's features."""
    if node.numDescendants() == 0:
        return F.lit(node.prediction() == 1.0)
    split = node.split()
    return (F.when(features[split.featureIndex()] <= split.threshold(), _rule(node.leftChild(), features))
            .otherwise(_rule(node.rightChild(), features)))


def main_block_rule(labelled: DataFrame):
    """A function from a block's features to whether it is main text.

    labelled: ``html`` and ``main``, the words of its main text.  It is small:
    a table of some hundred pages.
    """
    blocks = (with_blocks(labelled.select("main", "html"), "html").select("main", F.explode("blocks").alias("block"))
              .select(array_to_vector("block.features").alias("features"),
                      F.array_contains("main", F.split("block.text", " ")[0]).cast("double").alias("label")))
    model = DecisionTreeClassifier(maxDepth=8, minInstancesPerNode=10, seed=1).fit(blocks)
    root = model._call_java("rootNode")
    return lambda features: _rule(root, features)


def extract_main_text(pages: DataFrame, html: str = "html", labelled: DataFrame | None = None) -> DataFrame:
    """The rows of ``pages`` with ``text``, the main text of the page, which
    replaces a column of that name.

    White space in a block becomes one space, and blocks are joined by one
    space.  Null and empty pages, and those without main text, give an empty
    text.  Pages may be cut off or badly nested.  Each page is handled alone, so
    repeated rows are extracted alike, and nothing is shuffled.

    labelled: pages to learn from, see ``main_block_rule``; ``labelled_pages`` if None.
    """
    hand_over_few_texts(pages)
    is_main = main_block_rule(labelled_pages(pages.sparkSession) if labelled is None else labelled)
    kept = [F.col(f"row.`{c}`") for c in pages.columns if c != "text"]
    whole = pages.select(F.struct(*[pages[f"`{c}`"] for c in pages.columns]).alias("row"), pages[f"`{html}`"].alias("html"))
    main = F.filter("blocks", lambda block: is_main(block["features"]))
    return (with_blocks(whole, "html")
            .select(*kept, F.array_join(F.transform(main, lambda block: block["text"]), " ").alias("text")))
