"""Extract the main text of web pages.

A page is a sequence of words and tags.  Words score positively, tags
negatively, and a linear scan finds the contiguous stretch with the largest
sum: the article.  The weights come from labelled pages, which are those that
mark their main text with an ``article`` element: a word weighs as much as the
share of main text in elements of its kind, and a tag costs more the more
often it stands outside the main text.  Kinds that the labelled pages lack
fall back on what their names say (``BOILERPLATE``).

Text beside the article counts for the outermost element that sets it apart,
such as the navigation, and not for the links and lists in there: these mean
what the elements around them mean, so an article keeps its own.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Element names, and words in class or id, of page parts that are not main text.
BOILERPLATE = set("""head script style noscript template iframe svg canvas object select option button textarea
form dialog nav menu header footer aside ad ads advert advertisement banner sponsored promo sidebar comment comments
cookie cookies consent notice newsletter subscribe share social related breadcrumb breadcrumbs popup modal""".split())
BLOCKS = set("""address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4
h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that their class or id never marks: it describes the page or the
#: text (``<body class="right-sidebar">``), not a part to leave out.
UNMARKED = set("html body main article title p h1 h2 h3 h4 h5 h6".split())
#: A class or id with one of these words names what lies inside or is missing.
ABOUT_OTHERS = set("has with no without".split())
PRIOR = 5.0
SEPARATION = 8.0
PLAIN_COST = 0.1


def kind_of(tag: str, attributes: list[tuple[str, str | None]], in_article: bool = False) -> str:
    """Element name and the names in its class and id, without their numbers.
    The header of an article is its headline, not that of the page."""
    tag = "headline" if in_article and tag == "header" else tag
    if not attributes or tag in UNMARKED:
        return tag
    names = " ".join(v.lower() for k, v in attributes if k in ("class", "id") and v).split()
    if in_article:
        names = [name for name in names if "header" not in name]
    return ".".join([tag, *sorted({re.sub(r"[0-9]+", "", name) for name in names})])


@lru_cache(maxsize=1 << 14)
def looks_like_boilerplate(kind: str) -> bool:
    tag, *names = kind.split(".")
    words = [re.split(r"[^a-z]+", name) for name in names]
    return tag == "title" or tag in BOILERPLATE or any(not ABOUT_OTHERS.intersection(own) and BOILERPLATE.intersection(own) for own in words)


@dataclass
class Weights:
    """Share of main text and cost of a tag, by element kind."""
    share: dict[str, float] = field(default_factory=dict)
    cost: dict[str, float] = field(default_factory=dict)

    def share_of(self, kind: str) -> float:
        return self.share.get(kind, 0.01 if looks_like_boilerplate(kind) else 1.0)

    def cost_of(self, kind: str) -> float:
        return self.cost.get(kind, SEPARATION if looks_like_boilerplate(kind) else PLAIN_COST)


class Page(HTMLParser):
    """Words and tags in page order.  ``parts`` holds each piece of text with its
    share, and None with its cost for each tag, then their block and element;
    ``elements`` holds kind, parent and whether the element is main text."""

    def __init__(self, html: str, weights: Weights):
        super().__init__(convert_charrefs=True)
        self.weights, self.block = weights, 0
        self.elements: list[tuple[str, int, bool]] = [("", 0, False)]
        #: Name, element, share, and whether an article is around.
        self.open: list[tuple[str, int, float, bool]] = [("", 0, 1.0, False)]
        self.parts: list[tuple[str | None, float, int, int]] = []
        self.feed(html)
        self.close()

    def tag(self, name: str, kind: str) -> None:
        """Nothing inside an article separates it from itself."""
        _, element, _, article = self.open[-1]
        self.block += name in BLOCKS
        self.parts.append((None, PLAIN_COST if article else self.weights.cost_of(kind), self.block, element))

    def handle_starttag(self, name, attributes):
        _, parent, share, article = self.open[-1]
        kind = kind_of(name, attributes, article)
        self.tag(name, kind)
        if name == "article" and not article and not any("comment" in self.elements[e][0] for _, e, _, _ in self.open):
            share = 1.0  # whatever the elements around it are called
        if name == "br":
            self.parts.append((" ", share, self.block, parent))
        main = (self.elements[parent][2] or name == "article") and not looks_like_boilerplate(kind)
        self.elements.append((kind, parent, main))
        if name not in VOID:
            self.open.append((name, len(self.elements) - 1, min(share, self.weights.share_of(kind)), article or name == "article"))

    def parse_marked_section(self, i, report=1):
        """Skip markup such as ``<![if IE]>`` up to its end, as browsers do."""
        return self.rawdata.find(">", i) + 1 or -1

    def handle_endtag(self, name):
        at = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] == name), 0)
        kind = self.elements[self.open[at][1]][0] if at else name
        if at:
            del self.open[at:]
        self.tag(name, kind)

    def handle_data(self, data):
        _, element, share, _ = self.open[-1]
        self.parts.append((data, share, self.block, element))

    def evidence(self) -> Iterator[tuple[str, int, int, int, int]]:
        """Kind, tags inside and outside the main text, and words inside and
        outside, for each element that says something about its kind: those
        with main text, and the outermost ones without."""
        inside, outside = [0] * len(self.elements), [0] * len(self.elements)
        for text, _, _, element in self.parts:
            if text:
                (inside if self.elements[element][2] else outside)[element] += len(text.split())
        for i in range(len(self.elements) - 1, 0, -1):
            parent = self.elements[i][1]
            inside[parent] += inside[i]
            outside[parent] += outside[i]
        for i, (kind, parent, main) in enumerate(self.elements):
            around = self.elements[parent][2]
            if kind.split(".")[0] == "article" and main and not around:
                yield kind, 0, 1, inside[i], 0
            elif "." not in kind and not looks_like_boilerplate(kind):
                continue
            elif main or inside[i]:
                yield kind, 1, 0, inside[i], 0
            elif around or inside[parent]:
                yield kind, 0, 1, 0, outside[i]

    def main_text(self) -> str:
        best = (0.0, 0, 0)
        total, start = 0.0, 0
        for i, (text, weight, _, _) in enumerate(self.parts):
            total += -weight if text is None else len(text.split()) * weight
            if total <= 0:
                total, start = 0.0, i + 1
            elif total > best[0]:
                best = (total, start, i + 1)
        blocks: dict[int, list[str]] = defaultdict(list)
        for text, share, block, _ in self.parts[best[1]:best[2]]:
            if text and share >= 0.5:
                blocks[block].append(text)
        lines = (" ".join("".join(pieces).split()) for pieces in blocks.values())
        return "\n\n".join(line for line in lines if line)


def learn(pages: DataFrame, key: str = "page_id", html: str = "html", sample: int = 2000) -> Weights:
    """Weights from at most ``sample`` labelled pages, those whose keys have the
    smallest hashes.  Without any, names alone decide."""
    labelled = pages.where(F.lower(html).contains("<article")).select(F.col(key).alias("key"), F.col(html).alias("html"))
    chosen = labelled.select("key").orderBy(F.xxhash64("key"), "key").limit(sample).distinct()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, list[int]] = defaultdict(lambda: [0] * 4)
        for batch in batches:
            for html in batch["html"]:
                for kind, *counts in Page(html, Weights()).evidence():
                    found[kind] = [a + b for a, b in zip(found[kind], counts)]
        yield pd.DataFrame([(k, *n) for k, n in found.items()], columns=columns)
    columns = ["kind", "tags_inside", "tags_outside", "words_inside", "words_outside"]
    totals = (labelled.join(F.broadcast(chosen), "key", "left_semi")
              .mapInPandas(count, "kind string, " + ", ".join(f"{c} long" for c in columns[1:]))
              .groupBy("kind").agg(*(F.sum(c).alias(c) for c in columns[1:])).collect())
    weights = Weights()
    for kind, tags_inside, tags_outside, words_inside, words_outside in totals:
        weights.cost[kind] = PLAIN_COST + SEPARATION * max(0.0, math.log((1 + tags_outside) / (1 + tags_inside)))
        if words_inside + words_outside:
            prior = 0.0 if looks_like_boilerplate(kind) else 1.0
            weights.share[kind] = max(0.01, (words_inside + PRIOR * prior) / (words_inside + words_outside + PRIOR))
    return weights


def main_text(html: Column, weights: Weights) -> Column:
    """The article of each page: its blocks in page order with an empty line
    between, references decoded and white space made single blanks.  Null,
    empty and text-free pages give the empty string."""
    def run(pages: pd.Series) -> pd.Series:
        return pd.Series([Page(page, weights).main_text() for page in pages], dtype=object)
    return F.pandas_udf(run, "string")(F.coalesce(html, F.lit("")))
