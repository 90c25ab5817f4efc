"""Near-duplicate vectors by the directions nearest to them.

A filter is a direction; a vector belongs to those nearest to it.  Similar
vectors share filters, unrelated ones seldom do.  The directions are product
codes: each is put together from one codeword for either half of the
dimensions, so that a vector finds its filters among millions by sorting two
short lists of scores.  There are several codes, and each turns the vectors in
its own way first, so that a pair that one misses is found by another, even if
few dimensions hold most of the length.  Vectors are joined on filters, and each
pair is verified by exact cosine in the first filter it shares.

Equal vectors are compared once.  A filter with many vectors is split into
parts, and each pair of parts is compared in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carflow.llm.tables import groups, materialize, pair_parts, smallest_linked
from carflow.llm.vectors import matrix, usable
from carflow.operators.graph import connected_components

CODES = 4
NEAREST = 10  # filters of each code that a vector belongs to
PART = 1000  # vectors of a filter that are compared at once, on average


class ProductCode:
    """The square of ``words`` filter directions for vectors of ``size`` dimensions; each ``number`` gives other ones."""

    def __init__(self, size: int, words: int, number: int):
        pick = np.random.default_rng([size, number])
        self.words, self.first, self.half = words, number * words ** 2, (size + 1) // 2
        self.turn = np.linalg.qr(pick.normal(size=(size, size)))[0]
        self.codes = [pick.normal(size=(words, n)) for n in (self.half, size - self.half)]
        for code in self.codes:
            code /= np.maximum(np.linalg.norm(code, axis=1, keepdims=True), 1e-300)
        # Places in the two sorted lists whose sum can be among the largest.
        self.pairs = np.array([(i, j) for i in range(NEAREST) for j in range(NEAREST) if (i + 1) * (j + 1) <= NEAREST]).T

    def decode(self, vectors: np.ndarray) -> np.ndarray:
        """The numbers of the NEAREST filters of each vector."""
        turned, total, number = vectors @ self.turn, 0, self.first
        for x, code, places, factor in zip((turned[:, :self.half], turned[:, self.half:]), self.codes, self.pairs,
                                           (self.words, 1), strict=True):
            scores = x @ code.T
            best = np.argpartition(-scores, NEAREST - 1, 1)[:, :NEAREST]
            scores = np.take_along_axis(scores, best, 1)
            order = np.argsort(-scores, 1)[:, places]
            total = total + np.take_along_axis(scores, order, 1)
            number = number + factor * np.take_along_axis(best, order, 1)
        return np.take_along_axis(number, np.argpartition(-total, NEAREST - 1, 1)[:, :NEAREST], 1)


def most_words(size: int, cosine: float) -> int:
    """Words of a code whose filters aren't closer together than vectors that link, as they would be in few dimensions."""
    if size < 3:
        return NEAREST
    at = np.linspace(-1, 1, 20_001)
    slices = np.maximum(1 - at ** 2, 0) ** ((size - 3) / 2)  # of the sphere
    share = slices[at >= cosine].sum() / slices.sum()
    return max(NEAREST, int(np.sqrt(1 / max(share, 1e-30))))


def filters_of(vectors: np.ndarray, codes: list[ProductCode]) -> np.ndarray:
    """The numbers of all filters of each vector."""
    step = max(1, (1 << 21) // codes[0].words)  # vectors at once, so that their scores stay small
    return np.concatenate([np.hstack([code.decode(vectors[k:k + step]) for code in codes])
                           for k in range(0, len(vectors), step)])


def linked(vectors: np.ndarray, filters: pa.ListArray, own: int, part: np.ndarray, cosine: float) -> np.ndarray:
    """Whether two vectors of a filter link, and do so in no earlier filter or other pair of parts."""
    links = vectors @ vectors.T >= cosine
    np.fill_diagonal(links, False)
    if part.min() != part.max():
        links &= part[:, None] != part[None, :]
    rows = np.flatnonzero(links.any(1))
    if len(rows):
        earlier = [x[x < own] for x in (filters[k].values.to_numpy() for k in rows.tolist())]
        names, column = np.unique(np.concatenate(earlier), return_inverse=True)
        member = np.zeros((len(rows), len(names)), np.float32)
        member[np.repeat(np.arange(len(rows)), list(map(len, earlier))), column] = 1
        links[np.ix_(rows, rows)] &= member @ member.T == 0
    return links


def near_duplicate_vectors(table: DataFrame, cosine: float = 0.98, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Per row: ``id_col``, n_links, component_id and kept.

    Two rows with equal labels, not null, link if their cosine is at least
    ``cosine``.  A component is named by its smallest id, whose row is kept.
    Vectors that can't be compared (see :func:`carflow.llm.vectors.usable`) and
    those of different lengths link with nothing.  Ids are whole numbers; a
    repeated row links with its copies.
    """
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                        F.when(usable(vector_col) & F.col(label_col).isNotNull(),
                               F.col(vector_col).cast("array<double>")).alias("v"))
    distinct = (rows.dropna(subset=["v"]).groupBy("label", "v")
                .agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies")))
    # A code has the square of its words as filters; with a few times the vectors, most of them hold one at most.
    words = max(64, int(np.sqrt(table.count() * 16 / CODES)))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes: dict[int, list[ProductCode]] = {}
        for batch in batches:
            vectors, filters = batch.column("v"), [None] * batch.num_rows
            sizes = vectors.value_lengths().to_numpy()
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                if size not in codes:
                    codes[size] = [ProductCode(size, min(words, most_words(size, cosine)), number) for number in range(CODES)]
                for k, own in zip(at, filters_of(matrix(vectors.take(pa.array(at))), codes[size]), strict=True):
                    filters[k] = own
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(filters, pa.list_(pa.int64()))],
                                             [*batch.schema.names, "filters"])

    label = table.schema[label_col].dataType.simpleString()
    coded = materialize(distinct.mapInArrow(
        decode, f"label {label}, v array<double>, rep long, copies long, filters array<long>")
        .withColumn("node", F.monotonically_increasing_id()), "caps")
    keys = ["label", "size", "filter"]
    posted = coded.select("node", "label", F.size("v").alias("size"), F.explode("filters").alias("filter"))
    parts = posted.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / PART).alias("parts"), F.count(F.lit(1)).alias("n"))
    posted = posted.join(parts.filter("n > 1").drop("n"), keys)  # a vector alone has nothing to be compared with
    posted = posted.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
    posted = pair_parts(posted.withColumn("meet_all", F.col("parts")))
    keys = [*keys, "a", "b"]

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in groups(batches, keys):
            if rows.num_rows == 1:
                continue
            ids, copies, part = (rows[c].to_numpy() for c in ("rep", "copies", "part"))
            if rows["a"][0] != rows["b"][0] and part.min() == part.max():
                continue  # the other part of the pair is empty
            links = linked(matrix(rows["v"]), rows["filters"], rows["filter"][0].as_py(), part, cosine)
            some = links.any(1)
            if some.any():
                yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (
                    ids, links @ copies, smallest_linked(links, ids))], ["rep", "n", "least"])

    vectors = coded.select("node", "rep", "copies", "v", "filters")
    found = materialize(posted.select("node", *keys, "part").join(vectors, "node").drop("node").repartition(*keys)
                        .sortWithinPartitions(*keys).mapInArrow(verify, "rep long, n long, least long"), "links")
    components = connected_components(found.select(F.col("rep").alias("src"), F.col("least").alias("dst")))
    known = (distinct.join(found.groupBy("rep").agg(F.sum("n").alias("n")), "rep", "left")
             .join(components.withColumnRenamed("node", "rep"), "rep", "left"))
    component = F.coalesce("component", "rep", "id")
    return (rows.join(known, ["label", "v"], "left")
            .select(F.col("id").alias(id_col),
                    (F.coalesce("n", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("long").alias("n_links"),
                    component.alias("component_id"), (F.col("id") == component).alias("kept")))
