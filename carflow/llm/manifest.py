"""A Merkle manifest of a dataset: a digest of all rows, and proofs that single rows belong to it.

Each group of rows has a binary tree over its leaves in order, and the groups'
roots are the leaves of one more tree.  While a level has several nodes, each
two neighbours become one, a last one without a neighbour too.

A tree is written as an append log in postorder, each node as soon as its
children are there.  Builders take aligned ranges of leaves, so that each
completes a subtree of its own; their roots are the leaves of the next
tier of builders.  Where a node stands in a log follows from the sizes of the
subtrees before it (``position``), so a proof reads its siblings from the log
without a search or links between nodes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carflow.llm.tables import groups, materialize

LEVELS = 10  # of a builder's subtree, so that it has up to 1,024 leaves
NO_SIBLING, RIGHT, LEFT = b"0", b"1", b"2"  # where the sibling of a node in a proof stands
STEP = 65  # bytes of a proof for each level: the side, and the sibling's digest as hex text


def row_digest(columns: list[str | Column]) -> Column:
    """The SHA-256 of a row as hex text: each value after its number of UTF-8 bytes and a colon, null as a dash."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-"))
                             for x in texts]), 256)


def position(level: int, index: int | np.ndarray, n_leaves: int) -> int | np.ndarray:
    """Where the log of a tree has its ``index``-th node of ``level``; leaves have level 0.

    After m leaves, all subtrees that they fill are written: 2m nodes less one
    for each bit set in m.  A filled subtree ends ``level`` nodes after its last
    leaf.  The unfilled ones at the right end follow at the very end, from below.
    """
    last = (index + 1) * (1 << level) - 1
    filled = 2 * last - np.bitwise_count(last).astype(np.int64) + level
    unfilled = 2 * n_leaves - int(n_leaves).bit_count() + level - (n_leaves & -n_leaves).bit_length()
    return np.where(last < n_leaves, filled, unfilled)


def subtree(leaves: list[bytes], height: int) -> list[bytes]:
    """The log of a tree of ``height`` levels above its leaves, whose last node is the root."""
    log, left = [], [b""] * (height + 1)  # left: by level, the last node that began a pair
    for k, node in enumerate(leaves, 1):
        log.append(node)
        level = 0
        while level < height and not k >> level & 1:
            node = sha256(left[level] + node).hexdigest().encode()
            log.append(node)
            level += 1
        left[level] = node
    n, node = len(leaves), b""
    for level in range((n & -n).bit_length() - 1, height):
        node = sha256((left[level] if n >> level & 1 else b"") + node).hexdigest().encode()
        log.append(node)
    return log


def _height(n_leaves: int) -> int:
    return (n_leaves - 1).bit_length()


def _numbered(leaves: DataFrame) -> DataFrame:
    """Add ``at``, each leaf's place in its tree from 0, and ``n``, the number of the tree's leaves."""
    ordered = materialize(leaves.repartitionByRange("tree", "id", "leaf").sortWithinPartitions("tree", "id", "leaf")
                          .withColumn("row", F.monotonically_increasing_id()), "leaves")
    part = F.shiftright("row", 33)
    # A row for each tree and task that has leaves of it.
    runs = ordered.groupBy("tree", part.alias("part")).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("size"))
    tree = Window.partitionBy("tree")
    before = F.sum("size").over(tree.orderBy("part")) - F.col("size")
    runs = runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("size").over(tree).alias("n"))
    return (ordered.withColumn("part", part).join(runs, ["tree", "part"])
            .withColumn("at", F.col("row") + F.col("shift")).drop("part", "row", "shift"))


LOG = "tree string, builder long, n long, root string, log binary, ids array<long>, claims array<string>"


def _build(levels: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in groups(batches, ["tree", "builder"]):
        log = subtree(rows["leaf"].cast(pa.binary()).to_pylist(), min(levels, _height(rows["n"][0].as_py())))
        own = [pa.array([log[-1].decode()]), pa.array([b"".join(log)]), pa.array([rows["id"].to_pylist()], pa.list_(pa.int64())),
               pa.array([rows["claim"].to_pylist()], pa.list_(pa.string()))]
        yield pa.RecordBatch.from_arrays([*(rows[c].slice(0, 1) for c in ("tree", "builder", "n")), *own],
                                         ["tree", "builder", "n", "root", "log", "ids", "claims"])


def _tiers(numbered: DataFrame, levels: int) -> list[DataFrame]:
    """The logs of all trees, from the builders over leaves to those over the roots of the tier before."""
    tiers = []
    while True:
        dealt = numbered.withColumn("builder", F.shiftright("at", levels))
        logs = materialize(dealt.repartition("tree", "builder").sortWithinPartitions("tree", "builder", "at")
                           .select("tree", "builder", "n", "id", "leaf", "claim").mapInArrow(partial(_build, levels), LOG), "log")
        tiers.append(logs)
        more = logs.filter(F.col("n") > 1 << levels)
        if more.isEmpty():
            return tiers
        numbered = more.select("tree", F.col("builder").alias("id"), F.col("root").alias("leaf"),
                               F.lit(None).cast("string").alias("claim"), F.col("builder").alias("at"),
                               F.ceil(F.col("n") / (1 << levels)).alias("n"))


def proofs(log: bytes, size: int, height: int) -> list[bytes]:
    """For each of the ``size`` leaves of a subtree: its siblings from below, read from the subtree's ``log``."""
    nodes, leaf = np.frombuffer(log, np.uint8).reshape(-1, STEP - 1), np.arange(size)
    found = np.full((size, height, STEP), ord("-"), np.uint8)
    for level in range(height):
        other = leaf >> level ^ 1
        there = other << level < size
        found[:, level, 0] = np.where(there, np.where(other & 1, ord(RIGHT), ord(LEFT)), ord(NO_SIBLING))
        found[there, level, 1:] = nodes[position(level, other[there], size)]
    return [x.tobytes() for x in found]


def fold(leaf: bytes, path: bytes) -> bytes:
    """The root that ``leaf`` and the siblings of a proof lead to."""
    for k in range(0, len(path), STEP):
        side, sibling = path[k:k + 1], path[k + 1:k + STEP]
        leaf = sha256(leaf + sibling if side == RIGHT else sibling + leaf if side == LEFT else leaf).hexdigest().encode()
    return leaf


def siblings_digest(path: bytes) -> str:
    """One digest for all siblings of a proof, in order."""
    return sha256(b"".join(path[k + 1:k + STEP] for k in range(0, len(path), STEP) if path[k:k + 1] != NO_SIBLING)).hexdigest()


def _own_proofs(row: dict, levels: int) -> list[bytes]:
    """The proofs of a builder's leaves up to the root of all."""
    return [path + row["above"] for path in proofs(row["log"], len(row["ids"]), min(levels, _height(row["n"])))]


def _below(levels: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The proofs that the builders of the tier below go on with."""
    for row in (x for batch in batches for x in batch.to_pylist()):
        size, first = len(row["ids"]), row["builder"] << levels
        yield pa.RecordBatch.from_arrays(
            [pa.array([row["tree"]] * size), pa.array(range(first, first + size), pa.int64()),
             pa.array(_own_proofs(row, levels), pa.binary())], ["tree", "builder", "above"])


def _audited(root: str, levels: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (x for batch in batches for x in batch.to_pylist()):
            size, paths = len(row["ids"]), _own_proofs(row, levels)
            leaves = [row["log"][64 * p:64 * p + 64].decode() for p in position(0, np.arange(size), size)]
            folded = [fold((claim or leaf).encode(), path).decode()
                      for leaf, claim, path in zip(leaves, row["claims"], paths, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["ids"], pa.int64()), pa.array(leaves), pa.array([row["subroot"]] * size),
                 pa.array([root] * size), pa.array([siblings_digest(x) for x in paths]), pa.array(folded)],
                ["id", "leaf", "subroot", "root", "proof", "folded"])

    return run


AUDIT = "id long, leaf string, subroot string, root string, proof string, folded string"
PROOFS = "tree string, builder long, above binary"


def audit(rows: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Build the manifest of ``rows`` and check each row's claimed digest against it.

    ``rows`` has ``tree`` (text, may be null), ``id`` (whole number), ``leaf``
    (the row's digest as hex text) and ``claim``, a digest to be checked in its
    place, null for the leaf itself.  Trees are ordered by their names' bytes,
    null first; leaves by id, null first, then by digest.

    Returns per row: id, leaf, subroot (of its tree), root (of all trees),
    proof (one digest of all siblings up to the root) and folded, the root that
    the claimed digest leads to.  The row is as claimed if that is the root.
    An empty table has no rows.
    """
    # Null sorts before all names, the empty one included.
    name = F.coalesce(F.concat(F.lit("+"), "tree"), F.lit(""))
    tiers = _tiers(_numbered(materialize(rows.select(name.alias("tree"), "id", "leaf", "claim"), "digests")), levels)
    ended = [tier.filter(F.col("n") <= 1 << levels).select(F.lit("").alias("tree"), F.col("tree").alias("id"),
                                                      F.col("root").alias("leaf")) for tier in tiers]
    trees = materialize(_numbered(reduce(DataFrame.union, ended)), "trees")
    upper = _tiers(trees.withColumn("id", F.col("at")).withColumn("claim", F.lit(None).cast("string")), levels)
    root = upper[-1].select("root").first()
    if root is None:
        return rows.sparkSession.createDataFrame([], AUDIT)

    def below(tier: DataFrame, above: DataFrame) -> DataFrame:
        return tier.join(above, ["tree", "builder"]).mapInArrow(partial(_below, levels), PROOFS)

    above = upper[-1].select("tree", "builder", F.lit(b"").alias("above"))
    for tier in reversed(upper):
        above = materialize(below(tier, above), "proofs")
    above = trees.join(above.select(F.col("builder").alias("at"), "above"), "at").select(
        F.col("id").alias("tree"), F.lit(0).cast("long").alias("builder"), "above")
    for tier in reversed(tiers[1:]):
        # Trees without a builder in this tier wait for theirs.
        waiting = above.join(tier.select("tree").distinct(), "tree", "left_anti")
        above = materialize(below(tier, above).union(waiting), "proofs")
    subroots = trees.select(F.col("id").alias("tree"), F.col("leaf").alias("subroot"))
    return tiers[0].join(above, ["tree", "builder"]).join(subroots, "tree").mapInArrow(_audited(root.root, levels), AUDIT)
