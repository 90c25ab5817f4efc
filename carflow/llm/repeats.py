"""Passages that repeat across documents, by content-defined chunks.

A gear hash rolls over each text's bytes.  Where it is low at the start of a
word, a new chunk begins.  That depends on the last 16 bytes only, so after an
insertion the same text soon falls into the same chunks again, wherever it
stands.  From each chunk on, as many chunks as it takes to have enough words form
a window.  Windows whose digest occurs in several documents are repeated, and those
that overlap, here and in the same way in the first document that has them, form a
passage.  That document, the first by id, keeps it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from carflow.llm.tables import map_batches, text_buffer

GEAR = np.random.default_rng(2).integers(0, 1 << 16, 256, np.uint16)
SPAN = 16  # bytes that the hash depends on
SHORTEST, LONGEST = 16, 512  # bytes of a chunk; the last of a text may be shorter
WORDS, CHARACTERS = 3, 16  # one in so many begins a chunk; the latter in scripts that may have no spaces
PASSAGE = 18  # words; a passage of 50 words nearly always has more in whole chunks
# Scripts without spaces between words, by the first two bytes of their characters, and how many characters count as a word.
UNSPACED = [(0xE0B8, 0xE0BF, 4), (0xE180, 0xE182, 4), (0xE19E, 0xE19F, 4),  # Thai, Lao, Tibetan; Burmese; Khmer
            (0xE2BA, 0xE9BF, 2), (0xF0A0, 0xF0B3, 2)]  # Chinese and Japanese
QUARTERS = 4  # of a word, in which lengths are added up


def gear_hash(data: np.ndarray) -> np.ndarray:
    """For each position the sum of the gear values of the last SPAN bytes, each shifted by its distance."""
    total, width = GEAR[data], 1
    while width < SPAN:  # sums over twice as many bytes at each step
        earlier = np.zeros_like(total)
        earlier[width:] = total[:-width] << np.uint16(width)
        total, width = total + earlier, 2 * width
    return total


def word_quarters(data: np.ndarray, word: np.ndarray) -> np.ndarray:
    """At the first byte of each ``word``, and of each character of scripts without spaces, the quarters of a word it counts."""
    quarters = word.astype(np.uint8) * np.uint8(QUARTERS)
    at = np.flatnonzero(data[:-1] >= 0xE0)
    lead = data[at].astype(np.uint16) << np.uint16(8) | data[at + 1]
    for first, last, characters in UNSPACED:
        quarters[at[(lead >= first) & (lead <= last)]] = QUARTERS // characters
    return quarters


def chunk(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Chunks of all ``texts`` in a row: number of the text, first byte there, length in bytes, quarters of words that begin in it."""
    data, offsets = text_buffer(texts)
    if not len(data):
        return (np.zeros(0, np.int64),) * 4
    space = (data == 32) | (data >= 9) & (data <= 13)
    word = ~space
    word[1:] &= space[:-1]
    texts_begin = offsets[:-1][np.diff(offsets) > 0]
    word[texts_begin] = ~space[texts_begin]
    before = np.concatenate([[0], gear_hash(data)[:-1]])  # the hash up to the byte before
    low = word & (before < (1 << 16) // WORDS) | (data >= 0xE0) & (before < (1 << 16) // CHARACTERS)
    low[texts_begin] = True
    at = np.flatnonzero(low)
    # What was low shortly before rules a place out, whether it was one or not, so that this too depends on few bytes.
    at = at[(np.diff(at, prepend=-SHORTEST) >= SHORTEST) | np.isin(at, texts_begin, assume_unique=True)]
    gaps = np.diff(at, append=len(data))
    extra = (gaps - 1) // LONGEST
    more = np.repeat(at, extra) + LONGEST * (np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + 1)
    for _ in range(3):  # on to the next character
        more += (data[np.minimum(more, len(data) - 1)] & 0xC0 == 0x80) & (more < len(data))
    at = np.unique(np.concatenate([at, more[more < len(data)]]))
    owner = np.searchsorted(offsets, at, "right") - 1
    words = np.concatenate([[0], np.cumsum(word_quarters(data, word), dtype=np.int64)])
    ends = np.append(at[1:], len(data))
    return owner, at - offsets[owner], ends - at, words[ends] - words[at]


def windows(docs: DataFrame, least_words: int, id_col: str, text_col: str) -> DataFrame:
    """The fewest whole chunks with ``least_words`` from each chunk on: doc, digest, start, length, quarters of words before and in it.

    ``version`` tells the texts of a repeated id apart.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        owner, start, length, words = chunk(batch.column(1))
        data, offsets = text_buffer(batch.column(1))
        counted = np.concatenate([[0], np.cumsum(words)])
        after = np.searchsorted(counted, counted[:-1] + max(1, QUARTERS * least_words))  # number of the chunk after the window
        begin = np.flatnonzero(after <= np.searchsorted(owner, owner, "right"))  # others would go on in the next text
        after, earlier = after[begin], counted[np.searchsorted(owner, owner[begin])]  # the latter in other texts
        owner, start, end = owner[begin], start[begin], start[after - 1] + length[after - 1]
        raw, text = data.tobytes(), offsets[owner]
        digests = np.fromiter((xxh3_64_intdigest(raw[a:b]) for a, b in
                               zip((text + start).tolist(), (text + end).tolist(), strict=True)), np.uint64, len(begin))
        numbers = [pa.array(x, pa.int32()) for x in (start, end - start, counted[begin] - earlier, counted[after] - counted[begin])]
        return pa.RecordBatch.from_arrays([*(batch.column(k).take(pa.array(owner)) for k in (0, 2)), pa.array(digests.view(np.int64)), *numbers],
                                          ["doc", "version", "digest", "start", "length", "before", "quarters"])

    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("version")).dropna()
    return map_batches(rows, run, f"doc {docs.schema[id_col].dataType.simpleString()}, version long, digest long, "
                                  "start int, length int, before int, quarters int")


def repeated_passages(docs: DataFrame, least_words: int = PASSAGE, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Per passage that other documents have too: ``id_col``, version, start, length, words, first_id and kept.

    ``start`` and ``length`` count bytes of the text in UTF-8, and ``version`` is
    the text's xxhash64, as an id may come again with another text.  ``first_id`` is
    the smallest id of the documents with the passage, and has all of it in one
    piece; there it is kept.  Where parts of a passage have other first
    documents, passages overlap.  Passages with fewer than ``least_words`` in
    whole chunks are left alone, and so is what repeats within one document
    only.  Rows without an id or a text have no passages; rows with the same id
    count as one document.  In scripts without spaces 2 or 4 characters count as
    a word.
    """
    found = windows(docs, least_words, id_col, text_col)
    # One number for a text and a place in it, as most of what is shuffled are windows that don't repeat.
    place = (F.shiftright("version", 2) + F.col("start")).alias("place")
    repeated = (found.groupBy("digest").agg(F.min(F.struct("doc", place)).alias("first"), F.max("doc").alias("last"))
                .filter(F.col("first.doc") != F.col("last"))
                .select("digest", F.col("first.doc").alias("first_id"), F.col("first.place").alias("there")))
    parts = (found.join(repeated, "digest").dropDuplicates(["doc", "version", "start"])
             .withColumn("shift", F.col("start") - F.col("there")))
    # Windows with the same shift stand in the first document as they do here.
    same = ["doc", "version", "first_id", "shift"]
    order = Window.partitionBy(*same).orderBy("start")
    end = F.col("start") + F.col("length")
    new = F.coalesce(F.lag(end).over(order) < F.col("start"), F.lit(True))
    parts = parts.withColumn("new", new.cast("int")).withColumn("passage", F.sum("new").over(order))
    return (parts.groupBy(*same, "passage").agg(
                F.min("start").alias("start"), F.max(end).alias("end"),
                F.floor((F.max(F.col("before") + F.col("quarters")) - F.min("before")) / QUARTERS).cast("int").alias("words"))
            .select(F.col("doc").alias(id_col), "version", "start", (F.col("end") - F.col("start")).alias("length"), "words", "first_id",
                    (F.col("doc") == F.col("first_id")).alias("kept")))


def without_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with all their columns, and their texts without the ``passages`` that aren't kept; other texts as they are.

    Where a passage that is kept overlaps one that isn't, the text stays, so that each passage stays whole somewhere.
    """
    cuts = (passages.groupBy(F.col(id_col).alias("_doc"), F.col("version").alias("_version"))
            .agg(F.sort_array(F.collect_set(F.struct("kept", "start", "length"))).alias("_cuts"))
            .filter("not _cuts[0].kept"))
    own, names = docs.columns, [*docs.columns, "_cuts"]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column(text_col).to_pylist()
        for k, ranges in enumerate(batch.column("_cuts").to_pylist()):
            if ranges and texts[k]:
                raw = np.frombuffer(texts[k].encode(), np.uint8)
                stays = np.ones(len(raw), bool)
                for cut in ranges:  # those that are kept come last
                    stays[cut["start"]:cut["start"] + cut["length"]] = cut["kept"]
                texts[k] = raw[stays].tobytes().decode()
        return pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if c == text_col else batch.column(c) for c in own], own)

    joined = docs.join(cuts, (F.col(id_col) == F.col("_doc")) & (F.xxhash64(text_col) == F.col("_version")), "left").select(*names)
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in own)
    return map_batches(joined, run, schema)
