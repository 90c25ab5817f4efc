"""The main text of web pages, without the furniture of their sites.

Markup tells much of it: an article has an element of its own, and menus,
footers, adverts or comments have elements or names of theirs.  What markup
leaves open, the other pages of the same host tell.  Their texts are compared
with suffix arrays: the words of a host's pages are put in a row, and all places
in it are sorted by the words that follow.  Neighbours that go on alike for RUN
words but stand on different pages are repeated text.

On a page without an article, the words that no repeated run covers are kept.
Passages that only articles repeat stay, as quotes and reprints belong to the
text.  A block of an article goes if runs cover all of it that most articles of
the host have, COMMON at least, and several pages have outside of articles too:
a notice of the site without markup of its own.  An article's first block,
mostly its title, stays.

A host is cut into parts of about PART words, each with a suffix array of its
own.  The parts first compare the runs outside of articles, so that text shared
by two of them is found as well.  Whether most articles have a run shows in each
part.  Copies of a page count as one page, as all of it would else be repeated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from carflow.llm.tables import groups, map_batches

RUN = 8  # words that repeated text has at least
COMMON = 10  # articles
PART = 1 << 18  # words
WORD = 8  # characters of a word with its share of markup

# Elements without main text, and words in class, id or role that tell the same.
FURNITURE = set("aside button dialog footer form math nav select textarea".split())
# Elements that pages don't show as text.
HIDDEN = set("iframe noscript object script style svg template title".split())
FURNITURE_NAMES = set("""ad ads advert advertisement advertising adverts breadcrumb breadcrumbs comment comments consent cookie cookies
    disqus footer menu modal nav navbar navigation newsletter notice notices pagination popup promo related replies respond share
    sharing sidebar social sponsor sponsored subscribe""".split())
# The same for what may belong to an article when it stands within one.
PAGE_FURNITURE = {"header"}
PAGE_FURNITURE_NAMES = set("banner header login masthead search toolbar topbar widget widgets".split())
# Class names that begin so tell about the page, not about the element.
ABOUT_PAGE = {"has", "no", "with", "without"}

VOID = set("area base br col embed hr img input link meta source track wbr".split())
# Elements within a block of text; all others end it.
INLINE = set("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike
    strong sub sup time tt u var wbr""".split())
# Elements that end where the next of their kind begins.
REPEATED = set("dd dt li option td th tr".split())


def _named(attrs: list[tuple[str, str | None]]) -> set[str]:
    """The words of an element's class, id and role."""
    names = [re.findall("[a-z]+", name.lower()) for key, value in attrs if key in ("class", "id", "role") for name in (value or "").split()]
    return set(chain.from_iterable(words for words in names if words and words[0] not in ABOUT_PAGE))


class _Blocks(HTMLParser):
    """Collects (place, text) of each block; the place is article, main, open, furniture or hidden."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[tuple[str, str]] = []
        self.text: list[str] = []
        self.within = [("", "open")]  # the elements around, and the place that each gives its text

    def end_block(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.blocks.append((self.within[-1][1], text))
        self.text = []

    def leave(self, k: int) -> None:
        self.end_block()
        del self.within[k:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE:
            self.end_block()
            block = next((k for k in range(len(self.within) - 1, 0, -1) if self.within[k][0] not in INLINE), 0)
            if self.within[block][0] == "p" or tag in REPEATED and self.within[block][0] == tag:
                self.leave(block)
        if tag in VOID:
            return
        around = self.within[-1][1]
        names = _named(attrs) if attrs and (tag not in ("html", "body", "article", "main") or around == "article") else set()
        place = tag if tag in ("article", "main") and around != "article" else around
        if around == "hidden" or tag in HIDDEN:
            place = "hidden"
        elif around == "furniture" or tag in FURNITURE or names & FURNITURE_NAMES or around != "article" and (
                tag in PAGE_FURNITURE or names & PAGE_FURNITURE_NAMES):
            place = "furniture"
        if place != around:
            self.end_block()
        self.within.append((tag, place))

    def handle_endtag(self, tag: str) -> None:
        opened = next((k for k in range(len(self.within) - 1, 0, -1) if self.within[k][0] == tag), None)
        if opened is None:
            if tag == "p":
                self.end_block()
            return
        if tag not in INLINE or self.within[opened - 1][1] != self.within[-1][1]:
            self.leave(opened)
        else:
            del self.within[opened:]

    def handle_data(self, data: str) -> None:
        self.text.append(data)


def text_blocks(html: str) -> list[tuple[str, str]]:
    """(place, text) of each block of a page in order, white space as single spaces."""
    parser = _Blocks()
    parser.feed(html)
    if parser.rawdata.startswith("<!--"):  # a comment without an end takes the rest of the page
        parser.feed("-->")
    parser.close()
    parser.end_block()
    return parser.blocks


KEY = ["host", "part"]
PARSED = ("host string, part long, parts long, page_id long, url string, page long, article array<string>, places array<string>, "
          "blocks array<string>")


def _parsed(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The blocks of each page's articles, and those outside with their places."""
    articles, places, blocks, pages = [], [], [], []
    for html in batch["html"].to_pylist():
        found = [x for x in text_blocks(html or "") if x[0] != "hidden"]
        articles.append([text for place, text in found if place == "article"])
        places.append([place for place, _ in found if place != "article"])
        blocks.append([text for place, text in found if place != "article"])
        longest = max((text for place, text in found if place != "furniture"), key=len, default="")
        pages.append(xxh3_64_intdigest(longest))  # copies of a page share it
    lists = [pa.array(x, pa.list_(pa.string())) for x in (articles, places, blocks)]
    return pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(pages, pa.uint64()).view(pa.int64()), *lists],
                                      [x.split()[0] for x in PARSED.split(", ")])


class SuffixArray:
    """The places of a row of words, sorted by the RUN words that follow and then by page."""

    def __init__(self, words: np.ndarray, page: np.ndarray, row: np.ndarray):
        """``page`` and ``row`` tell where each word stands; a run doesn't go on into another row."""
        at = np.arange(max(len(words) - RUN + 1, 0))
        at = at[row[at] == row[at + RUN - 1]]
        rank, length = np.unique(words, return_inverse=True)[1], 1
        while length < RUN:  # ranks of so many words, from those of their halves or of parts that overlap
            step = min(length, RUN - length)
            rank = np.unique(rank[:-step] * len(words) + rank[step:], return_inverse=True)[1]
            length += step
        numbers, number = np.unique(page, return_inverse=True)
        order = np.argsort(rank[at] * len(numbers) + number[at])
        self.at, run = at[order], rank[at][order]
        self.page = page[self.at]
        self.first = np.flatnonzero(np.diff(run, prepend=-1))
        self.length = np.diff(np.append(self.first, len(at)))
        self.digest = np.zeros(len(self.first), np.uint64)
        for k in range(RUN):
            self.digest = (self.digest ^ words[self.at[self.first] + k]) * np.uint64(0x9E3779B97F4A7C15)
            self.digest ^= self.digest >> np.uint64(32)

    def pages(self, chosen: np.ndarray) -> np.ndarray:
        """How many pages have each run at ``chosen`` words."""
        chosen = chosen[self.at]
        run, page = np.repeat(np.arange(len(self.first)), self.length)[chosen], self.page[chosen]
        new = np.ones(len(run), bool)
        new[1:] = (run[1:] != run[:-1]) | (page[1:] != page[:-1])
        return np.bincount(run[new], minlength=len(self.first))

    def covered(self, runs: np.ndarray, n_words: int) -> np.ndarray:
        """Which words lie in one of the chosen ``runs``."""
        starts = self.at[np.repeat(runs, self.length)]
        edges = np.bincount(starts, minlength=n_words + 1) - np.bincount(starts + RUN, minlength=n_words + 1)[:n_words + 1]
        return np.cumsum(edges)[:n_words] > 0


def _array_of(page: np.ndarray, *columns: pa.Array) -> tuple[SuffixArray, np.ndarray]:
    """The suffix array over the blocks in all ``columns``, one after the other, and how many words each row of them has."""
    words = [" ".join(blocks).split(" ") if blocks else [] for column in columns for blocks in column.to_pylist()]
    sizes = np.array(list(map(len, words)), np.int64)
    flat = np.fromiter(map(xxh3_64_intdigest, chain.from_iterable(words)), np.uint64, sizes.sum())
    return SuffixArray(flat, np.repeat(np.tile(page, len(columns)), sizes), np.repeat(np.arange(len(words)), sizes)), sizes


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All runs of each part, with two pages that have them if there are two."""
    for rows in groups(batches, KEY):
        found, _ = _array_of(rows["page"].to_numpy(), rows["blocks"])
        size, ends = len(found.digest), (found.first, found.first + found.length - 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array([rows["host"][0].as_py()] * size, pa.string()), pa.array(np.full(size, rows["part"][0].as_py())),
             pa.array(found.digest.view(np.int64)), *(pa.array(found.page[x]) for x in ends)], [*KEY, "run", "a", "b"])


def _uncovered(blocks: list[str], covered: np.ndarray) -> Iterator[list[str]]:
    """The words of each block that aren't ``covered``."""
    at = 0
    for block in blocks:
        words = block.split(" ")
        yield [x for x, gone in zip(words, covered[at:at + len(words)], strict=True) if not gone]
        at += len(words)


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each page, without what its host repeats."""
    for rows in groups(batches, KEY):
        shared = np.array(list(chain.from_iterable(x or [] for x in rows["shared"].to_pylist())), np.int64).view(np.uint64)
        rows = rows.filter(rows["page"].is_valid())
        found, sizes = _array_of(rows["page"].to_numpy(), rows["blocks"], rows["article"])
        ends, outside = np.cumsum(sizes), np.arange(sizes.sum()) < sizes[:rows.num_rows].sum()
        repeated = (found.pages(outside) > 1) | np.isin(found.digest, shared, assume_unique=True)
        articles = len(np.unique(rows["page"].to_numpy()[sizes[rows.num_rows:] > 0]))
        notices = repeated & (found.pages(~outside) >= max(COMMON, articles / 2))
        covered = np.where(outside, found.covered(repeated, len(outside)), found.covered(notices, len(outside)))
        covered, texts = np.split(covered, ends[:-1]), []
        for k, (article, places, blocks) in enumerate(zip(*(rows[x].to_pylist() for x in ("article", "places", "blocks")), strict=True)):
            if article:
                gone = covered[rows.num_rows + k]
                if gone.any():
                    left = _uncovered(article, gone)
                    article = [block for n, (block, own) in enumerate(zip(article, left, strict=True)) if own or not n]
                texts.append(" ".join(article))
            else:
                place = "main" if "main" in places else "open"
                left = zip(places, _uncovered(blocks, covered[k]), strict=True)
                texts.append(" ".join(chain.from_iterable(own for there, own in left if there == place)))
        yield pa.RecordBatch.from_arrays([rows["page_id"], rows["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def _dealt(pages: DataFrame) -> DataFrame:
    """The blocks of all pages, each page in a part of its host."""
    host = F.regexp_extract(F.lower("url"), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^/?#]*\]|[^:/?#]*)", 1)
    alone = F.concat(F.lit("?"), F.xxhash64("page_id", "url", "html"))
    pages = pages.select(F.when(host != "", host).otherwise(alone).alias("host"), F.col("page_id").cast("long").alias("page_id"), "url", "html")
    # Few hosts have several parts, which each take megabytes of pages.
    large = pages.groupBy("host").agg(F.ceil(F.sum(F.length("html")) / (PART * WORD)).alias("parts")).filter("parts > 1")
    parts = F.coalesce("parts", F.lit(1).cast("long"))
    return map_batches(pages.join(F.broadcast(large), "host", "left").select(
        "host", F.pmod(F.xxhash64("page_id", "url"), parts).alias("part"), parts.alias("parts"), "page_id", "url", "html"), _parsed, PARSED)


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for each row of ``pages``, which has page_id, url and html.

    The text is that of the page's articles; without any, of its main element or
    else of all its blocks.  What the host's pages repeat is left out as told
    above.  Blocks are joined by a space, and white space within them is one
    space.  It is empty if nothing is left or html is null.  Pages without a host
    have nothing to compare; repeated rows are each returned.
    """
    dealt = _dealt(pages)  # parsed twice, as stored blocks would take about as much room as the pages
    runs = (dealt.filter("parts > 1").select(*KEY, "page", "blocks").repartition(*KEY).sortWithinPartitions(*KEY)
            .mapInArrow(_runs, "host string, part long, run long, a long, b long"))
    shared = (runs.groupBy("host", "run").agg(F.min("a").alias("a"), F.max("b").alias("b"), F.collect_list("part").alias("part"))
              .filter("a != b").select("host", F.explode("part").alias("part"), "run").groupBy(*KEY).agg(F.collect_list("run").alias("shared")))
    rows = dealt.drop("parts").unionByName(shared, allowMissingColumns=True)
    return (rows.repartition(*KEY).sortWithinPartitions(*KEY).mapInArrow(_without_repeats, "page_id long, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))
