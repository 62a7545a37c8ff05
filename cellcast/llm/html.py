"""Main text of web pages from flat text blocks.

A page is read as a flat row of text blocks, cut at block-level tags. A decision tree, grown from
the small labelled table below, tells main text from the rest by a block's words and link density,
those of its neighbours, and whether it stands in an article or in a part that pages use for menus,
adverts, notices, forms or comments.

Null and empty pages, and pages without main text, give an empty text. Broken markup is read as far
as it goes. Line breaks inside a block count as white space.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.sources.tables import read_table

# Tags that don't end a text block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Elements whose text is never shown as page text.
HIDDEN = frozenset("head title script style template noscript svg iframe object select textarea button".split())

# Elements and words in class, id or role that mark the parts around the main text.
ASIDE_TAGS = frozenset("nav footer aside form dialog menu".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice popup promo promoted "
    "related replies share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# Words that may stand beside them in a name: "comments-area" is an aside, "has-sidebar" is none.
PART_WORDS = frozenset(
    "area article bar block body bottom box container form global group header inner item items left link links "
    "list main outer page panel post posts primary reader readers right secondary section site slot top unit user "
    "users visitor visitors wrap wrapper".split())
# Names of a page's own header; inside an article a header holds the title.
HEADER_NAMES = frozenset(map(frozenset, (["header"], *(["header", part] for part in (
    "page", "site", "main", "top", "global", "container", "wrapper", "wrap", "inner", "bar")))))
MAIN_TAGS = {"main": 1, "article": 2}
# Elements that hold the whole text, whatever their names say.
WHOLE_TAGS = frozenset(["html", "body", *MAIN_TAGS])
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "aside", "main")

# Labelled blocks: the features above (links: share of words in links), then 1 for main text.
LABELLED = """
5 0.0 0 0.0 80 0.0 0 1 1
1 0.0 60 0.0 45 0.0 0 1 1
90 0.0 5 0.0 70 0.02 0 1 1
45 0.1 90 0.0 3 0.0 0 1 1
3 0.0 45 0.0 0 0.0 0 1 1
12 0.0 3 1.0 30 0.0 0 1 1
8 0.5 60 0.0 40 0.0 0 1 1
2 1.0 50 0.0 60 0.0 0 1 1
200 0.05 10 0.0 150 0.0 0 1 1
7 0.0 12 0.0 1 0.0 0 1 1
1 0.0 8 0.0 2 0.0 0 1 1
9 0.0 1 1.0 4 0.0 0 1 1
2 0.0 1 0.0 1 0.0 0 1 1
35 0.0 2 0.0 6 0.5 0 1 1
4 0.0 9 0.0 14 0.0 0 1 1
15 0.7 3 0.0 2 0.0 0 1 1
6 1.0 5 1.0 7 1.0 0 1 1
300 0.0 1 1.0 3 0.1 0 1 1
11 0.0 0 0.0 0 0.0 0 1 1
60 0.0 6 0.0 75 0.0 0 0 1
75 0.03 60 0.0 40 0.0 0 0 1
40 0.0 75 0.0 55 0.1 0 0 1
25 0.0 40 0.0 30 0.0 0 0 1
120 0.1 2 1.0 90 0.0 0 0 1
14 0.0 70 0.0 65 0.0 0 0 1
6 0.0 80 0.0 90 0.0 0 0 1
9 0.0 50 0.0 35 0.0 0 0 1
1 1.0 0 0.0 1 1.0 1 0 0
1 1.0 1 1.0 1 1.0 1 0 0
3 1.0 1 1.0 12 0.0 1 0 0
12 0.0 1 1.0 60 0.0 1 0 0
40 0.0 12 0.0 80 0.0 1 0 0
90 0.0 70 0.0 20 0.0 1 0 0
25 0.2 90 0.0 15 0.0 1 0 0
15 0.1 80 0.0 0 0.0 1 0 0
14 0.0 95 0.0 85 0.0 1 0 0
1 1.0 40 0.0 120 0.0 1 0 0
55 0.0 35 0.0 64 0.0 1 0 0
7 0.3 150 0.0 45 0.0 1 0 0
110 0.0 48 0.0 33 0.0 1 0 0
30 0.0 60 0.0 25 0.0 1 1 0
65 0.0 70 0.0 90 0.0 1 1 0
2 0.0 30 0.0 55 0.0 1 1 0
50 0.0 40 0.0 45 0.0 1 1 0
4 1.0 70 0.0 5 1.0 1 1 0
1 1.0 0 0.0 1 1.0 0 0 0
2 1.0 1 1.0 2 1.0 0 0 0
5 1.0 2 1.0 6 1.0 0 0 0
6 0.8 5 1.0 4 0.9 0 0 0
20 0.9 6 0.8 15 1.0 0 0 0
3 0.0 2 1.0 4 1.0 0 0 0
4 0.0 3 0.5 2 1.0 0 0 0
8 0.4 4 1.0 0 0.0 0 0 0
"""


def grow(rows: np.ndarray, depth: int = 6) -> tuple | float:
    """A decision tree as nested (feature, limit, tree up to it, tree above it); a leaf is the share
    of main text. Each split takes the limit that leaves the fewest mixed rows (Gini)."""
    labels = rows[:, -1]
    if depth == 0 or labels.min() == labels.max():
        return float(labels.mean())
    best = (np.inf, 0, 0.0)
    for feature in range(rows.shape[1] - 1):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            sides = labels[rows[:, feature] <= limit], labels[rows[:, feature] > limit]
            mixed = sum(len(y) * y.mean() * (1 - y.mean()) for y in sides)
            best = min(best, (mixed, feature, float(limit)))
    _, feature, limit = best
    below = rows[:, feature] <= limit
    if below.all() or not below.any():
        return float(labels.mean())
    return feature, limit, grow(rows[below], depth - 1), grow(rows[~below], depth - 1)


def labelled_blocks() -> np.ndarray:
    return np.array([line.split() for line in LABELLED.split("\n") if line], dtype=float)


def is_main(tree: tuple | float, block: tuple) -> bool:
    while isinstance(tree, tuple):
        feature, limit, low, high = tree
        tree = low if block[feature] <= limit else high
    return tree >= 0.5


def names_aside(attrs: list[tuple[str, str | None]]) -> bool:
    """Whether a whole class name, id or role names an aside part."""
    return any(words & ASIDE_WORDS and words <= ASIDE_WORDS | PART_WORDS for words in name_words(attrs))


def name_words(attrs: list[tuple[str, str | None]]) -> list[set[str]]:
    """The words of each class name, id and role: "adBox" and "ad-300x250" both start with "ad"."""
    return [set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", re.sub(r"\d+(x\d+)?", " ", name)).lower()))
            for key, value in attrs if key in ("class", "id", "role") and value for name in value.split()]


class BlockReader(HTMLParser):
    """Reads a page as flat blocks: text, words, words in links, in an aside part, in an article.

    An element that is an aside by its name only, but contains an article, may be a wrapper around the
    main text. That is known at the end of the page, so blocks first keep the innermost such element."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, int, int, bool, int, int]] = []
        self.open: list[tuple[str, bool, bool, int, int]] = []  # tag, hidden, aside by tag, main, named
        self.named = [[0, False]]  # elements named as asides: the one around it, contains an article
        self.text: list[str] = []
        self.link_words = 0
        self.in_link = False

    def end_block(self):
        words = "".join(self.text).split()
        if words:
            _, _, aside, main, named = self.open[-1] if self.open else ("", False, False, 0, 0)
            self.found.append((" ".join(words), len(words), min(self.link_words, len(words)), aside, main, named))
        self.text, self.link_words = [], 0

    def blocks(self) -> list[tuple[str, int, int, bool, bool]]:
        """The page's blocks. A named element with an article is a wrapper, unless the page has more
        article text outside all named elements, as with teasers below an article."""
        words = [0] * len(self.named)
        for _, n, _, aside, main, named in self.found:
            words[named] += n if main and not aside else 0
        outside = words[0]
        for named in range(len(self.named) - 1, 0, -1):
            around, article = self.named[named]
            words[around] += words[named]
            self.named[around][1] |= article
        drop = [False, *(not article or words[i] < outside for i, (_, article) in enumerate(self.named[1:], 1))]
        return [(text, n, linked, aside or drop[named], main > 0) for text, n, linked, aside, main, named in self.found]

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.text.append(" ")
        if tag == "a":
            self.in_link = True
        if tag in VOID or tag in INLINE:
            return
        self.end_block()
        self.in_link = False
        if self.open and self.open[-1][0] == "p":  # a paragraph ends where the next block starts
            self.open.pop()
        _, hidden, aside, main, named = self.open[-1] if self.open else ("", False, False, 0, 0)
        if tag in MAIN_TAGS:
            # An article in another one, or named as a comment, is no sign of a wrapper.
            self.named[named][1] |= main < 2 and not names_aside(attrs)
        elif tag not in WHOLE_TAGS and (names_aside(attrs) or (not main and any(
                words in HEADER_NAMES for words in name_words(attrs)))):
            self.named.append([named, False])
            named = len(self.named) - 1
        # The header of an article holds its title; that of a page holds the site's.
        aside = aside or tag in ASIDE_TAGS or (tag == "header" and not main)
        self.open.append((tag, hidden or tag in HIDDEN, aside, max(main, MAIN_TAGS.get(tag, 0)), named))

    def handle_endtag(self, tag):
        if tag == "a":
            self.in_link = False
        if tag in INLINE:
            return
        self.end_block()
        for place in range(len(self.open) - 1, -1, -1):
            if self.open[place][0] == tag:
                del self.open[place:]
                break

    def handle_data(self, data):
        if self.open and self.open[-1][1]:
            return
        self.text.append(data)
        if self.in_link:
            self.link_words += len(data.split())


def main_text(html: str | None, tree: tuple | float) -> str:
    html = html or ""
    if (cut := html.rfind("<")) > html.rfind(">") and re.match("[A-Za-z/!]", html[cut + 1:]):
        html = html[:cut]  # a tag that the page's end cuts off
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    blocks = reader.blocks()
    sizes = [(0, 0.0)] + [(words, linked / words) for _, words, linked, _, _ in blocks] + [(0, 0.0)]
    return "\n".join(
        text for i, (text, _, _, aside, main) in enumerate(blocks, 1)
        if is_main(tree, (*sizes[i], *sizes[i - 1], *sizes[i + 1], aside, main)))


def extract(html: Column) -> Column:
    """The main text of a column of pages."""
    tree = grow(labelled_blocks())

    @F.pandas_udf("string")
    def extract_batch(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, tree) for page in pages], dtype=object)

    return extract_batch(html)


def html_text_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, base_dir, "pages")
    return (pages.select("page_id", "url", extract(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
