"""Running aggregates per key in a total order, without one task per key.

A running total "per key, over all rows up to this one" is usually written as
a window ``partitionBy(key).orderBy(pos)``.  That sends every row of a key to
one task, so a key holding a third of the data becomes a third of the job in
one task.  Here the order column is cut into ranges (chunks) from its
approximate quantiles, and the scan runs in two levels:

1. per (chunk, key): the aggregates of the chunk (map-side combined, small);
   a window over chunks gives each (chunk, key) the aggregates of all
   earlier chunks (at most ``chunks`` rows per key);
2. per (chunk, key): a running window inside the chunk, combined with the
   carried-in aggregates of the earlier chunks.

A hot key is thus spread over ``chunks`` tasks.  The result does not depend
on where the cuts fall, only on the chunk number growing with the order
column, so approximate quantiles are enough.  The order column must be
numeric, and unique within a key together with any tie-break columns; key
columns must not be null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carflow.session import shuffle_partitions

KINDS = ("count", "sum", "min", "max", "last")


@dataclass(frozen=True)
class Measure:
    """A running aggregate: ``kind`` of ``column`` named ``name``.

    ``last`` is the last non-null value in order.
    """

    name: str
    kind: str
    column: str | None = None

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"unknown running aggregate {self.kind!r}")


def chunk_bounds(df: DataFrame, order: str, chunks: int) -> list[float]:
    """Cut points of the order column at its approximate quantiles (driver gets ``chunks`` numbers)."""
    if chunks <= 1:
        return []
    probs = [i / chunks for i in range(1, chunks)]
    # Cut points only balance the chunks; correctness does not depend on them.
    cuts = df.approxQuantile(order, probs, max(1e-5, 1.0 / (2 * chunks)))
    return sorted(set(cuts))


def chunk_of(col: Column, bounds: list[float]) -> Column:
    """Number of cut points <= col, as a balanced tree of comparisons."""
    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(col >= F.lit(bounds[mid - 1]), build(mid, hi)).otherwise(build(lo, mid - 1))
    return build(0, len(bounds))


def _frame(w, inclusive: bool):
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)


def running_aggregates(df: DataFrame, keys: list[str], order: str, measures: list[Measure],
                       inclusive: bool = True, chunks: int | None = None,
                       tiebreak: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with one column per measure: the aggregate over rows of the same
    ``keys`` whose ``order`` is lower (``inclusive``: or equal).

    ``chunks`` defaults to the session's shuffle partition count, which on a
    cluster is sized to the data, so a hot key is spread over that many tasks.
    ``tiebreak`` columns complete the order where ``order`` alone repeats;
    chunks are cut on ``order`` only, so ties always share a chunk.
    """
    spark = df.sparkSession
    n_chunks = chunks or max(1, shuffle_partitions(spark))
    bounds = chunk_bounds(df, order, n_chunks)
    keys = list(keys)
    if not keys:
        df = df.withColumn("_all", F.lit(0))
        keys = ["_all"]
    base = df.withColumn("_chunk", chunk_of(F.col(order), bounds))
    part = ["_chunk", *keys]

    # Level 1: per (chunk, key) totals, then carry over earlier chunks.
    totals = []
    for m in measures:
        if m.kind == "count":
            totals.append(F.count(F.lit(1)).alias(m.name))
        elif m.kind == "sum":
            totals.append(F.sum(m.column).alias(m.name))
        elif m.kind == "min":
            totals.append(F.min(m.column).alias(m.name))
        elif m.kind == "max":
            totals.append(F.max(m.column).alias(m.name))
        else:
            col = F.col(m.column)
            rank = F.struct(F.col(order), *[F.col(t) for t in tiebreak])
            totals.append(F.max_by(col, F.when(col.isNotNull(), rank)).alias(m.name))
    per_chunk = base.groupBy(*part).agg(*totals)
    wc = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    for m in measures:
        c = F.col(m.name)
        if m.kind in ("count", "sum"):
            carry_cols.append(F.sum(c).over(wc).alias("_in_" + m.name))
        elif m.kind == "min":
            carry_cols.append(F.min(c).over(wc).alias("_in_" + m.name))
        elif m.kind == "max":
            carry_cols.append(F.max(c).over(wc).alias("_in_" + m.name))
        else:
            carry_cols.append(F.last(c, ignorenulls=True).over(wc).alias("_in_" + m.name))
    carry = per_chunk.select(*part, *carry_cols)

    # Level 2: running window inside each (chunk, key), plus the carried-in part.
    wl = Window.partitionBy(*part).orderBy(order, *tiebreak)
    frame = _frame(wl, inclusive)
    local = base
    for m in measures:
        if m.kind == "count":
            local = local.withColumn("_loc_" + m.name, F.count(F.lit(1)).over(frame))
        elif m.kind == "sum":
            local = local.withColumn("_loc_" + m.name, F.sum(m.column).over(frame))
        elif m.kind == "min":
            local = local.withColumn("_loc_" + m.name, F.min(m.column).over(frame))
        elif m.kind == "max":
            local = local.withColumn("_loc_" + m.name, F.max(m.column).over(frame))
        else:
            local = local.withColumn("_loc_" + m.name, F.last(m.column, ignorenulls=True).over(frame))
    joined = local.join(carry, on=part, how="left")
    outs = []
    for m in measures:
        loc, inc = F.col("_loc_" + m.name), F.col("_in_" + m.name)
        if m.kind == "count":
            outs.append((loc + F.coalesce(inc, F.lit(0))).cast("bigint").alias(m.name))
        elif m.kind == "sum":
            outs.append(F.when(loc.isNull() & inc.isNull(), F.lit(None))
                        .otherwise(F.coalesce(loc, F.lit(0)) + F.coalesce(inc, F.lit(0))).alias(m.name))
        elif m.kind == "min":
            outs.append(F.least(loc, inc).alias(m.name))
        elif m.kind == "max":
            outs.append(F.greatest(loc, inc).alias(m.name))
        else:
            outs.append(F.coalesce(loc, inc).alias(m.name))
    original = [c for c in df.columns if c != "_all"]
    return joined.select(*original, *outs)
