"""The main text of web pages, found by tag-path ratios.

Blocks of text that share a path of tags from the root play the same part in a page.
Article text has long blocks with much punctuation; menus, notices and links have short ones
with little. Each path is therefore weighed by its text and punctuation per block, evened out with
the paths beside it. Headings, lists and other short blocks are kept where they stand in the
element that holds the article; lists of links are menus there too.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.sources.tables import read_table

# elements that never hold an article's own text
LEFT_OUT = set("head script style noscript template nav header footer aside form button select textarea iframe "
               "svg menu dialog".split())
# names in class, id or role of such parts, by their first or last word: "cookie-notice", "site-header"
LEFT_OUT_NAMES = set("ad ads advert advertisement advertising banner breadcrumb comment comments consent cookie "
                     "cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice popup "
                     "promo related share sharing sidebar social sponsor sponsored subscribe widget".split())
COMMENTS = {"comment", "comments", "disqus"}  # these can be longer than the article
# words of names that tell what an element has or allows, not what it is: "no-sidebar", "comments-open"
SETTINGS = set("no not has have with without open opened closed enabled disabled".split())
# words that make a header the article's own: "entry-header"
ARTICLE_NAMES = set("article content entry post story".split())
# elements that belong to the text around them
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s "
             "samp small span strike strong sub sup time tt u var".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# elements whose end tag may be missing: what closes them, looking no further up than the second set
CLOSED_BY = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
             "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
             "th": ({"td", "th"}, {"tr", "table"})}
BESIDE = 0.1  # share of a path's weight that comes from each of the paths before and after it
AROUND = 0.9  # of the running text that the element taken for the article's holds
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")


def left_out_names(names: list[str], in_article: bool) -> set[str]:
    """The words by which an element with these names is to be left out.

    The header of an article holds its headline and is part of it.
    """
    found = set()
    for name in names:
        parts = [w for w in re.split("[_-]+", name) if w]
        if parts and not SETTINGS.intersection(parts):
            own = in_article or ARTICLE_NAMES.intersection(parts)
            found |= {parts[0], parts[-1]} - ({"header"} if own else set())
    return found & LEFT_OUT_NAMES


class Block(NamedTuple):
    path: tuple[str, ...]
    elements: tuple[int, ...]  # the numbers of the elements it stands in
    text: str
    links: bool  # whether most of it is links; headings are none


class TextBlocks(HTMLParser):
    """Collects the blocks of a page, each with its path of tags; markup may be incomplete."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool]] = []  # tag, step of the path, whether left out
        self.blocks: list[Block] = []
        self.text: list[str] = []
        self.numbers: list[int] = []  # of the open elements, in page order
        self.count = 0
        self.doubtful: set[int] = set()  # elements to leave out unless they hold most of the text
        self.in_link = False
        self.linked = 0  # characters of the present block that are links

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            heading = bool(self.open) and self.open[-1][0] in HEADINGS
            self.blocks.append(Block(tuple(step for _, step, _ in self.open), tuple(self.numbers), text,
                                     2 * self.linked > len(text) and not heading))
        self.text, self.linked = [], 0

    def close_last(self, tags: set[str], within: set[str]) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                del self.open[i:], self.numbers[i:]
                return
            if self.open[i][0] in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        names = [n for k, v in attrs if k in ("class", "id", "role") for n in (v or "").lower().split()]
        if tag in EMPTY:
            self.text.append(" ")
            return
        hidden = bool(self.open and self.open[-1][2])
        if tag == "a":
            self.in_link = True
        in_article = any(name in ("article", "main") for name, _, _ in self.open)
        unwanted = left_out_names(names, in_article) if names and tag not in ("html", "body") else set()
        if tag in INLINE and not unwanted:
            return
        self.end_block()
        if tag in CLOSED_BY:
            self.close_last(*CLOSED_BY[tag])
        elif tag not in INLINE:
            self.close_last({"p"}, {"article", "main", "section", "div", "td", "li", "blockquote", "body"})
            hidden = bool(self.open and self.open[-1][2])
        words = {w for n in names for w in re.split("[_-]+", n)}
        self.open.append((tag, ".".join([tag, *sorted(words)]), hidden or bool(unwanted & COMMENTS)
                          or tag in LEFT_OUT and not (tag == "header" and in_article)))
        if unwanted and tag not in ("article", "main"):
            self.doubtful.add(self.count)
        self.numbers.append(self.count)
        self.count += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if any(name == tag for name, _, _ in self.open):
            self.end_block()
            self.close_last({tag}, set())

    def wanted(self) -> list[Block]:
        """The blocks outside elements with names of other parts, where these do not hold most of the text.

        A single block, such as a notice on a page with little else, is never taken for the article.
        """
        held: Counter[int] = Counter()
        times: Counter[int] = Counter()
        for b in self.blocks:
            for element in self.doubtful.intersection(b.elements):
                held[element] += len(b.text)
                times[element] += 1
        half = sum(len(b.text) for b in self.blocks) / 2
        out = {element for element, n in held.items() if n <= half or times[element] == 1}
        return [b for b in self.blocks if out.isdisjoint(b.elements)]

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.text.append(data)
            self.linked += self.in_link * len(data.strip())


def article(path: tuple[str, ...]) -> tuple[str, ...]:
    """The path of the outermost marked article around a block; empty if there is none."""
    for i, step in enumerate(path):
        if step.split(".")[0] in ("article", "main"):
            return path[:i + 1]
    return ()


def smoothed(weight: dict[tuple[str, ...], float]) -> dict[tuple[str, ...], float]:
    """Weights of paths, in page order, with a share of those of the paths beside them."""
    values = list(weight.values())
    around = [values[0], *values, values[-1]]
    return {path: (1 - 2 * BESIDE) * w + BESIDE * (before + after)
            for (path, w), before, after in zip(weight.items(), around, around[2:])}


def without_menus(blocks: list[Block]) -> list[Block]:
    """Leaves out lists of links: blocks on one path in one element, most of them links without punctuation.

    A single link is none, nor are links among paragraphs or references written as sentences.
    """
    lists: dict[tuple, list[Block]] = defaultdict(list)
    for b in blocks:
        lists[b.path, b.elements[-2:-1]].append(b)
    menus = {key for key, found in lists.items() if len(found) > 1 and 2 * sum(b.links for b in found) > len(found)
             and sum(len(PUNCTUATION.findall(b.text)) for b in found) < len(found)}
    return [b for b in blocks if (b.path, b.elements[-2:-1]) not in menus]


def marked_text(blocks: list[Block], weight: dict[tuple[str, ...], float], threshold: float) -> list[Block]:
    """The blocks of marked articles that weigh at least ``threshold`` of the heaviest one."""
    total: dict[tuple[str, ...], float] = defaultdict(float)
    for b in blocks:
        total[article(b.path)] += weight[b.path]
    total.pop((), None)
    least = threshold * max(total.values())
    return without_menus([b for b in blocks if total.get(article(b.path), -1) >= least])


def unmarked_text(blocks: list[Block], weight: dict[tuple[str, ...], float], threshold: float) -> list[Block]:
    """The blocks on paths of running text, and all that stands with them but links before and after."""
    plain = [i for i, b in enumerate(blocks) if not b.links] or range(len(blocks))
    total: dict[tuple[str, ...], float] = defaultdict(float)
    for i in plain:
        total[blocks[i].path] += weight[blocks[i].path]
    least = threshold * weight[max(total, key=total.__getitem__)]
    running = {i for i in plain if weight[blocks[i].path] >= least}
    inside: Counter[int] = Counter()
    for i in running:
        for element in blocks[i].elements[:-1]:
            inside[element] += len(blocks[i].text)
    nearly_all = AROUND * sum(len(blocks[i].text) for i in running)
    holder = max((e for e, n in inside.items() if n >= nearly_all), default=None)  # numbers grow inwards
    first, last = min(running), max(running)
    return [b for i, b in enumerate(blocks) if i in running
            or (holder is None or holder in b.elements) and (not b.links or first < i < last)]


def main_text(html: str, threshold: float = 0.5) -> str:
    """The article's blocks in page order, two line feeds between them; empty if there are none.

    Every path weighs the mean text length of its blocks times their mean punctuation, smoothed along
    the page. Where a page marks its articles, only these count, without the menus in them. Elsewhere, paths of at least ``threshold`` of the
    weight of the path with most text are the article's, wherever they stand, and so are the
    other blocks of the innermost element around nearly all of that text.
    """
    parser = TextBlocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    blocks = parser.wanted()
    sums: dict[tuple[str, ...], list[int]] = defaultdict(lambda: [0, 0, 0])
    for b in blocks:
        for i, n in enumerate((1, len(b.text), len(PUNCTUATION.findall(b.text)))):
            sums[b.path][i] += n
    if not blocks:
        return ""
    weight = smoothed({path: chars / n * (1 + marks / n) for path, (n, chars, marks) in sums.items()})
    choose = marked_text if any(article(path) for path in sums) else unmarked_text
    return "\n\n".join(b.text for b in choose(blocks, weight, threshold))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and its length ``n_chars`` in code points for every page.

    A null, empty or text-free page gives the empty text; repeated rows stay.
    """
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = batch.pop("html").map(main_text)
            yield batch.assign(page_id=batch["page_id"].astype("Int64"), text=text, n_chars=text.str.len())

    return pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).mapInPandas(
        extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_table(spark, folder, "pages"))
