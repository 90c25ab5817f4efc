"""Ranked lexical search turned round: documents stream past an inverted index of the searching items.

The items' terms, not the documents', are indexed and sent to every task.  A
first pass counts those terms in each document, which gives the statistics of
the whole corpus.  A second one scores the counts against the index and keeps a
heap of the best documents of each item; the heaps of all tasks are then merged.
Items beyond ITEM_BYTES of text take turns in blocks, so that an index never
outgrows a task.

Scores are whole numbers, so that no order of addition changes them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carflow.llm.tables import map_batches, materialize, slices

ITEM_BYTES = 4 << 20  # text of the items of one index
CELLS = 1 << 21  # scores that a task holds at once
COUNTS = "doc long, n long, terms array<int>, times array<long>"
MERGED = 256  # tasks that merge the heaps of an item, before a last one does

# ASCII letters and digits and all other characters' bytes belong to terms; A-Z count as a-z.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return text.translate(TERM_BYTES).split()


def _counted(vocabulary: dict[bytes, int]) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """Per document: its number of terms, and which terms of the ``vocabulary`` it has how often."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, found, times = [], [], []
        for text in batch.column(1).cast(pa.binary()).to_pylist():
            words = terms(text or b"")
            counts = Counter(filter(vocabulary.__contains__, words))
            sizes.append(len(words))
            found.append([vocabulary[word] for word in counts])
            times.append(list(counts.values()))
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())),
             pa.array(times, pa.list_(pa.int64()))], ["doc", "n", "terms", "times"])

    return run


class ItemIndex:
    """For each term: its weight, and the items that hold it with their repeats."""

    def __init__(self, texts: list[bytes]):
        counts = [Counter(terms(text)) for text in texts]
        self.vocabulary = {word: k for k, word in enumerate(sorted(set(chain.from_iterable(counts))))}
        postings = sorted((self.vocabulary[word], item, n) for item, c in enumerate(counts) for word, n in c.items())
        term, self.item, self.repeats = np.array(postings, np.int64).reshape(-1, 3).T
        self.start = np.searchsorted(term, np.arange(len(self.vocabulary) + 1))
        self.n_items = len(texts)

    def weigh(self, documents_with: dict[int, int], n_docs: int, n_terms: int) -> None:
        self.weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * documents_with.get(k, 0) + 1)))
                                for k in range(len(self.vocabulary))], np.int64)
        self.n_docs, self.n_terms = n_docs, n_terms

    def scores(self, n: list[int], term: np.ndarray, times: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Scores of documents with ``n`` terms for each item; document ``row[i]`` has ``term[i]`` ``times[i]`` times."""
        length = np.array([25 + 75 * x * self.n_docs // self.n_terms for x in n], np.int64)
        value = self.weight[term] * (10**9 * times // (1000 * times + 8 * length[row]))
        total = np.zeros((len(n), self.n_items), np.int64)
        order = np.argsort(term, kind="stable")
        term, value, row = term[order], value[order], row[order]
        starts = np.flatnonzero(np.diff(term, prepend=-1))
        for a, b in zip(starts, [*starts[1:], len(term)], strict=True):
            at = slice(self.start[term[a]], self.start[term[a] + 1])
            total[row[a:b, None], self.item[at]] += value[a:b, None] * self.repeats[at]
        return total


def _heaps(shared, ids: pa.Array, k: int) -> Callable:
    """The ``k`` best documents of each item in a task: equal scores by rising id, none without a score."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: ItemIndex = shared.value
        item, score, doc = np.zeros((3, 0), np.int64)
        least = np.ones(index.n_items, np.int64)  # a score below this comes too late
        step = max(1, CELLS // max(index.n_items, 1))
        for batch in chain.from_iterable((b.slice(i, step) for i in range(0, b.num_rows, step)) for b in batches):
            sizes = batch["terms"].value_lengths().to_numpy()
            total = index.scores(batch["n"].to_pylist(), batch["terms"].flatten().to_numpy(),
                                 batch["times"].flatten().to_numpy(), np.repeat(np.arange(len(sizes)), sizes))
            row, column = np.nonzero(total >= least)
            item, score = np.concatenate([item, column]), np.concatenate([score, total[row, column]])
            doc = np.concatenate([doc, batch["doc"].to_numpy()[row]])
            order = np.lexsort((doc, -score, item))
            starts = np.searchsorted(item[order], np.arange(index.n_items + 1))
            order = order[slices(starts[:-1], np.minimum(np.diff(starts), k))]
            item, score, doc = item[order], score[order], doc[order]
            full = np.flatnonzero(np.bincount(item, minlength=index.n_items) == k)
            least[full] = score[np.searchsorted(item, full, "right") - 1]
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(item)), pa.array(doc), pa.array(score)], ["item", "doc", "score"])

    return run


def _best(found: DataFrame, keys: list, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): for each item the ``k`` documents that score highest, from rank 1.

    ``docs`` has doc_id (whole numbers) and text, ``items`` item_id and text.
    Terms are runs of ASCII letters, digits and characters beyond ASCII.  A
    term weighs more the fewer documents have it, and counts less for each
    repeat and in long documents.  Equal scores go by rising doc_id.
    Documents that share no term with an item aren't returned for it.

    Null and empty texts have no terms.  Documents without an id count in the
    statistics only; repeated rows are documents of their own.  Repeated items
    count once, and different texts of one item_id are one item.  Items
    without an id are left out.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), "text")
    items = (items.filter("item_id is not null and text is not null").select("item_id", "text").distinct()
             .groupBy("item_id").agg(F.concat_ws(" ", F.sort_array(F.collect_list("text"))).alias("text")))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // ITEM_BYTES
    found = []
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        index = ItemIndex(rows["text"].cast(pa.binary()).to_pylist())
        counted = materialize(map_batches(texts, _counted(index.vocabulary), COUNTS).filter("n > 0"), "terms")
        n_docs, n_terms = counted.agg(F.count(F.lit(1)), F.sum("n")).first()
        having = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
        index.weigh(dict(zip(*having.to_pydict().values(), strict=True)), n_docs, n_terms or 1)
        ids = rows["item_id"].combine_chunks()
        kind = items.schema["item_id"].dataType.simpleString()
        shared = docs.sparkSession.sparkContext.broadcast(index)
        heaps = materialize(counted.filter("doc is not null and size(terms) > 0").select("doc", "n", "terms", "times")
                            .mapInArrow(_heaps(shared, ids, k), f"item {kind}, doc long, score long"), "heaps")
        shared.destroy()
        found.append(heaps)
    merged = _best(reduce(DataFrame.union, found).withColumn("part", F.spark_partition_id() % MERGED), ["item", "part"], k)
    return _best(merged.drop("rank"), ["item"], k).select(
        F.col("item").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score")
