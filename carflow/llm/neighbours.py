"""Approximate nearest neighbours with a permutation index.

A vector is represented by its nearest pivots in order.  Each pivot has an
inverted file of the vectors that list it, with its place in their lists.  A
query reads the files of its own nearest pivots only; they add up to the
footrule distance between the two lists, where a pivot missing from a list
counts as just after its end.  The best by that distance are ranked again by
exact cosine.  Equal vectors of a segment are indexed as one, with their smallest
ids, so that copies never crowd out others or each other.

The index comes in segments of bounded size, and so do the queries; each
segment gives its own best candidates, so that as large a part of all vectors
is ranked exactly at any size, and recall stays as measured.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carflow.llm.tables import slices
from carflow.llm.vectors import matrix, usable_rows

PIVOTS = 512
LISTED = 128  # nearest pivots that represent a vector
RERANKED = 1000  # different vectors of a segment whose cosine with a query is worked out
SEGMENT = 20_000  # vectors indexed together, on average
QUERIES = 5_000  # queries answered together, on average


def pivots(size: int, seed: int = 0) -> np.ndarray:
    """Random directions, the same for all segments."""
    found = np.random.default_rng(seed).normal(size=(PIVOTS, size))
    return found / np.linalg.norm(found, axis=1)[:, None]


def nearest_pivots(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Numbers of each vector's nearest pivots, the nearest first."""
    return np.argsort(-(vectors @ directions.T), axis=1, kind="stable")[:, :LISTED]


class PivotIndex:
    """Inverted files of the pivots over one segment."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.directions = pivots(vectors.shape[1])
        listed = nearest_pivots(vectors, self.directions)
        order = np.argsort(listed, axis=None, kind="stable")
        self.posted, self.place = order // listed.shape[1], order % listed.shape[1]
        self.begin = np.searchsorted(listed.ravel()[order], np.arange(PIVOTS + 1))

    def candidates(self, listed: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` vectors whose pivot lists are nearest to ``listed`` by footrule distance."""
        # Of the distance between two lists only 2 * (LISTED - the later place) of each common pivot differs.
        files = [slice(*self.begin[p:p + 2]) for p in listed]
        near = np.concatenate([LISTED - np.maximum(self.place[x], k) for k, x in enumerate(files)])
        common = np.bincount(np.concatenate([self.posted[x] for x in files]), near, len(self.vectors))
        return np.argpartition(-common, count - 1)[:count] if count < len(common) else np.arange(len(common))


def distinct_vectors(vectors: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different ``vectors``, and the smallest ids of each, at most ``most``, with the row of their vector."""
    vectors, row = np.unique(vectors, axis=0, return_inverse=True)
    order = np.lexsort((ids, row))
    row = row[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < most
    return vectors, ids[order][kept], row[kept]


def nearest(table: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
            vector_col: str = "embedding", reranked: int = RERANKED) -> DataFrame:
    """The ``k`` rows of ``table`` nearest to each row of ``queries`` by cosine: query_id, rank, ``id_col``, score.

    A query's own id is no candidate; ties go to the smaller id; a query with
    fewer candidates gets all.  Vectors that can't be compared (see
    :func:`carflow.llm.vectors.usable`), have another length than the query or
    no id take no part; a repeated id counts once for each different vector.
    """
    key = table.schema[id_col].dataType.simpleString()

    def prepared(df: DataFrame) -> DataFrame:
        found = usable_rows(df, vector_col).select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
        return found.dropna(subset=["id"]).distinct().withColumn("size", F.size("v"))

    stored, asked = prepared(table), prepared(queries)
    n_segments = -(-table.count() // SEGMENT) or 1
    n_groups = -(-queries.count() // QUERIES) or 1

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def dealt(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    # Every group of queries meets every segment once.
    stored = stored.withColumn("segment", dealt(n_segments)).withColumn("part", each(n_groups))
    asked = asked.withColumn("part", dealt(n_groups)).withColumn("segment", each(n_segments))

    def search(own: pa.Table, wanted: pa.Table) -> pa.Table:
        rows: list[tuple[np.ndarray, ...]] = []
        if own.num_rows and wanted.num_rows:
            # One more than wanted, as the query's own id may be among them.
            vectors, ids, row = distinct_vectors(matrix(own["v"]), own["id"].to_numpy(), k + 1)
            first, index = np.searchsorted(row, np.arange(len(vectors) + 1)), PivotIndex(vectors)
            query_ids, asked = wanted["id"].to_numpy(), matrix(wanted["v"])
            for query, vector, listed in zip(query_ids, asked, nearest_pivots(asked, index.directions), strict=True):
                found = index.candidates(listed, reranked)
                score = (vectors[found] * vector).sum(1)  # the same for equal vectors in all segments
                best = np.lexsort((ids[first[found]], -score))[:k + 1]
                at = slices(first[found[best]], first[found[best] + 1] - first[found[best]])
                score = np.repeat(score[best], first[found[best] + 1] - first[found[best]])
                at, score = at[ids[at] != query], score[ids[at] != query]
                best = np.lexsort((ids[at], -score))[:k]
                rows.append((np.full(len(best), query), ids[at][best], score[best]))
        columns = [np.concatenate(x) for x in zip(*rows, strict=True)] or [np.zeros(0)] * 3
        return pa.table([pa.array(x).cast(t) for x, t in zip(columns, (own["id"].type, own["id"].type, pa.float64()), strict=True)],
                        ["query_id", "id", "score"])

    keys = ["size", "segment", "part"]
    found = asked.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInArrow(
        lambda wanted, own: search(own, wanted), f"query_id {key}, id {key}, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
