"""Similarity join of documents on the Jaccard similarity of their word n-grams.

A document's distinct shingles are hashed into groups, and the numbers per
group are a point.  Two documents share at most as many shingles as the smaller
numbers of each group add up to.  Points are packed into the leaves of an
R-tree by size; a leaf's largest numbers bound all its points, so that most
pairs of leaves, and then most pairs of points, are ruled out.  Longer documents
have more groups, as the bound would else be loose.

One tree over a whole corpus would be searched almost everywhere, as points of
many dimensions have no near and far.  So there are many small trees: each has
two random orders of all shingles, and documents meet in it if their first
shingles are the same in both.  That is so with a chance equal to the square of
their similarity.  There are as many trees as it takes to miss a pair at the
least similarity in all of them only once in 10^10 cases.

Surviving pairs are only connected at first.  Each connected group is then
verified with whole shingle sets.  In both steps the documents of a large group
are split into parts: each part is compared within itself and with the first
one, and after that only documents outside the largest component with all
others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from carflow.llm.tables import byte_buffer, groups, map_batches, materialize, only_likely, pair_parts, smallest_linked
from carflow.llm.words import word_hashes
from carflow.operators.graph import connected_components

MISSED = 1e-10  # share of the least similar pairs that meet in no tree
LEAF = 16  # points
FILLED = 8  # shingles of a group on average, or down to half as many
MET = ["grp", "a", "b"]  # a group, and the parts of it that meet in a task
PART = 500  # documents that are compared at once, on average


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct hashes of ``words`` neighbouring words of each text; of all its words if it has fewer."""
    hashes, offsets = word_hashes(texts)
    hashes ^= hashes >> np.uint64(29)
    found = []
    for a, b in zip(offsets, offsets[1:], strict=False):
        size = min(words, b - a)
        if not size:
            found.append(np.zeros(0, np.uint64))
            continue
        mixed = np.full(b - a - size + 1, size, np.uint64)
        for k in range(size):
            mixed = (mixed ^ hashes[a + k:b - size + k + 1]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(32)
        found.append(np.unique(mixed))
    return found


def random_orders(percent: int) -> np.ndarray:
    """Numbers that put all shingles in random orders, two for each tree."""
    trees = ceil(log(MISSED) / log(1 - (percent / 100) ** 2)) if percent < 100 else 1
    return np.random.default_rng(1).integers(1, 2**63, (2, 2 * trees), np.uint64) | np.uint64(1)


def tree_keys(shingles: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """For each tree: the first shingles in its two orders, as one number."""
    first = np.full(orders.shape[1], np.iinfo(np.uint64).max)
    for k in range(0, len(shingles), 4096):
        first = np.minimum(first, ((shingles[k:k + 4096, None] ^ orders[0]) * orders[1]).min(0))
    return ((first[::2] * np.uint64(0x9E3779B97F4A7C15)) ^ first[1::2]).view(np.int64)


def group_counts(shingles: np.ndarray) -> np.ndarray:
    """How many shingles fall into each group, of which there are a power of two."""
    n_groups = 1 << max(4, int(len(shingles) // FILLED).bit_length())
    return np.bincount((shingles & np.uint64(n_groups - 1)).astype(np.int64), minlength=n_groups).astype("<u2")


def _enough(shared: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of ``a`` and ``b`` members with ``shared`` in common are similar: shared / union >= percent / 100."""
    return (100 + percent) * shared.astype(np.int64) >= percent * (a + b)


def tree_join(points: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Pairs of ``points`` that the summed minima of their coordinates allow to be similar."""
    order = np.lexsort((points.argmax(1), sizes))
    points, sizes = points[order], sizes[order]
    starts = np.arange(0, len(points), LEAF)
    most, smallest = np.maximum.reduceat(points, starts), sizes[starts]
    allowed = np.zeros((len(points),) * 2, bool)
    for k, start in enumerate(starts):
        own = slice(start, start + LEAF)
        near = _enough(np.minimum(most[k], most[k:]).sum(1, dtype=np.int64), smallest[k], smallest[k:], percent)
        for other in starts[k:][near]:
            there = slice(other, other + LEAF)
            shared = np.minimum(points[own, None], points[None, there]).sum(2, dtype=np.int64)
            allowed[own, there] = _enough(shared, sizes[own, None], sizes[None, there], percent)
    back = np.argsort(order)
    return (allowed | allowed.T)[np.ix_(back, back)]


def _ties(rows: pa.RecordBatch, links: np.ndarray) -> pa.RecordBatch:
    """Rows (src, dst) that connect what ``links`` does; between two parts only what connects their own components.

    Where the first part of a large group takes part, further rows have the
    group as ``member_of``, and as src one document of each component here.
    """
    ids, part = rows["doc"].to_numpy(), rows["part"].to_numpy()
    own, least = ids if part.min() == part.max() else smallest_linked(links & (part[:, None] == part), ids), smallest_linked(links, ids)
    ties = np.stack([own, least])
    ties = np.unique(ties[:, own != least], axis=1)
    heads = np.unique(least) if rows["parts"][0].as_py() > 1 and part.min() == 0 else ids[:0]
    n_ties, group = ties.shape[1], rows["grp"][0].as_py()
    columns = [np.concatenate([ties[0], heads]).tolist(), ties[1].tolist() + [None] * len(heads), [None] * n_ties + [group] * len(heads)]
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["src", "dst", "member_of"])


def _candidates(percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in groups(batches, MET):
            if rows.num_rows == 1:
                continue
            ids, sizes = rows["doc"].to_numpy(), rows["n"].to_numpy()
            data, offsets = byte_buffer(rows["counts"])
            data, offsets = data.view("<u2"), offsets // 2
            widths = np.diff(offsets)
            links = np.zeros((len(ids),) * 2, bool)
            for width in np.unique(widths):
                # Documents of similar size have as many groups or twice as many, which are then added in pairs.
                at = np.flatnonzero((widths == width) | (widths == 2 * width))
                points = np.stack([data[offsets[k]:offsets[k + 1]].reshape(-1, width).sum(0, dtype=np.uint32) for k in at])
                links[np.ix_(at, at)] |= tree_join(points, sizes[at], percent)
            yield _ties(rows, links)

    return run


def shared_members(sets: list[np.ndarray]) -> np.ndarray:
    """How many members each two of ``sets`` have in common."""
    owner = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    some = times > 1
    column, owner = (np.cumsum(some) - 1)[column[some[column]]], owner[some[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    shared = np.zeros((len(sets),) * 2, np.float32)
    for first in range(0, int(some.sum()), 4096):
        a, b = np.searchsorted(column, (first, first + 4096))
        member = np.zeros((len(sets), 4096), np.float32)
        member[owner[a:b], column[a:b] - first] = 1
        shared += member @ member.T
    return shared


def _verified(percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in groups(batches, MET):
            if rows.num_rows > 1:
                sets = [np.frombuffer(x, "<u8") for x in rows["shingles"].to_pylist()]
                sizes = np.array([len(x) for x in sets])
                links = _enough(shared_members(sets), sizes[:, None], sizes[None], percent)
                yield _ties(rows, links)

    return run


def _part(count: Column) -> Column:
    return F.pmod(F.xxhash64("doc"), count)


def _connected(rows: DataFrame, check: Callable) -> DataFrame:
    """(node, component) of the documents that ``check`` links within the groups ``grp`` of ``rows``.

    ``rows`` is read more than once.
    """
    def ties(dealt: DataFrame) -> DataFrame:
        return pair_parts(dealt).repartition(*MET).sortWithinPartitions(*MET).mapInArrow(check, "src long, dst long, member_of long")

    parts = rows.groupBy("grp").agg(F.ceil(F.count(F.lit(1)) / PART).alias("parts"))
    dealt = rows.join(parts, "grp").withColumn("part", _part(F.col("parts")))
    first = materialize(ties(dealt.withColumn("meet_all", F.lit(1))), "ties")
    found = connected_components(first)
    # Other groups may have connected what a task couldn't.
    left = (first.filter("member_of is not null").select(F.col("member_of").alias("grp"), F.col("src").alias("node")).distinct()
            .join(found, "node", "left").groupBy("grp").agg(F.count_distinct(F.coalesce("component", "node")).alias("n"))
            .filter("n > 1").select("grp"))
    left = materialize(left, "left")
    if left.isEmpty():
        return found
    # In groups that aren't connected yet, documents outside the largest component meet all others.
    large = (rows.select("doc", "grp").join(left, "grp")
             .join(found.withColumnRenamed("node", "doc"), "doc", "left").withColumn("component", F.coalesce("component", "doc")))
    main = (large.groupBy("grp", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("grp")
            .agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.sum("n").alias("all"), F.max("n").alias("most")))
    rest = (large.join(main.filter("most < all"), "grp")
            .withColumn("meet_all", F.ceil((F.col("all") - F.col("most")) / PART))
            .withColumn("parts", F.col("meet_all") + F.ceil(F.col("most") / PART))
            .withColumn("part", F.when(F.col("component") == F.col("main"), F.col("meet_all") + _part(F.col("parts") - F.col("meet_all")))
                        .otherwise(_part(F.col("meet_all"))))
            .select("doc", "grp", "part", "parts", "meet_all"))
    if rest.isEmpty():
        return found
    return connected_components(first.union(ties(rows.join(rest, ["doc", "grp"]))))


def similar_documents(docs: DataFrame, percent: int = 80, words: int = 5, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Per row: ``id_col``, n_shingles and component_id, the smallest id that similar documents lead to.

    Two documents are linked if the Jaccard similarity of their sets of
    ``words`` neighbouring words is at least ``percent`` / 100.  A-Z count as
    a-z, and words end at ASCII white space.  A text with fewer words is one
    shingle; a null or blank one has none and is linked with nothing.  Ids are
    whole numbers; repeated rows are each returned; other columns are left out.
    ``percent`` is from 50 to 100: less similar documents have too little in
    common for these trees.
    """
    if not 50 <= percent <= 100:
        raise ValueError(f"percent must be from 50 to 100, not {percent}")
    orders = random_orders(percent)

    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch.column(1), words)
        firsts = [tree_keys(x, orders) if len(x) else None for x in sets]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(x) for x in sets], pa.int64()),
             pa.array([xxh3_64_intdigest(x.tobytes()) for x in sets], pa.uint64()).view(pa.int64()),
             pa.array([group_counts(x).tobytes() for x in sets], pa.binary()), pa.array(firsts, pa.list_(pa.int64()))],
            ["id", "n", "digest", "counts", "firsts"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = materialize(map_batches(texts, describe, "id long, n long, digest long, counts binary, firsts array<long>"),
                            "sets")
    # Documents with equal sets go on as one.
    equal = materialize(described.filter("n > 0").groupBy("n", "digest").agg(
        F.min("id").alias("doc"), F.min(F.struct("counts", "firsts")).alias("x")).select("n", "digest", "doc", "x.*"), "equal")
    posted = equal.select("doc", F.posexplode("firsts").alias("tree", "first")).select("doc", F.xxhash64("tree", "first").alias("grp"))
    # Trees of the same near copies have mostly the same documents.  Those with the same first one in a random order
    # become one group, at most as many as there are trees, so that two documents are seldom compared again in each.
    shared = (posted.groupBy("grp").agg(F.count(F.lit(1)).alias("n"), F.min(F.xxhash64("doc")).alias("first"))
              .filter("n > 1").select("grp", "first"))
    met = posted.join(shared, "grp").select("doc", F.col("first").alias("grp")).distinct()
    points = met.join(equal.select("doc", "n", "counts"), "doc")
    candidates = _connected(materialize(points, "trees"), _candidates(percent))

    def whole(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = pa.array([x.tobytes() for x in shingle_sets(batch.column(2), words)], pa.binary())
        return pa.RecordBatch.from_arrays([*batch.columns[:2], sets], ["doc", "grp", "shingles"])

    # An id may come again with another text, of which only one is in the group.
    members = materialize(candidates.select(F.col("node").alias("id"), F.col("component").alias("grp")), "members")
    sets = materialize(map_batches(only_likely(texts, members).join(members, "id").select("id", "grp", "text"), whole,
                                   "doc long, grp long, shingles binary"), "groups")
    found = _connected(sets, _verified(percent))
    equal = equal.select("n", "digest", "doc").join(found.withColumnRenamed("node", "doc"), "doc", "left")
    return (described.select("id", "n", "digest").join(equal, ["n", "digest"], "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "doc", "id").alias("component_id")))
