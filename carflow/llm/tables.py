"""Reading input tables, writing intermediate ones, and Arrow plumbing shared by the jobs of this package."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carflow.session import new_work_dir


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back: computed once, and safe from lost executors."""
    path = f"{new_work_dir(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str,
                max_bytes: int = 4 << 20) -> DataFrame:
    """``func`` over Arrow batches of at most about ``max_bytes``, so that memory doesn't follow text length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, int(batch.num_rows * max_bytes / max(batch.nbytes, 1)))
            for start in range(0, batch.num_rows, step):
                yield func(batch.slice(start, step))

    return df.mapInArrow(run, schema)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all ``texts`` in a row (null: empty), and where each begins, with the end last."""
    return byte_buffer(texts.fill_null("").cast(pa.binary()))


def byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``values``, none null, in a row, and where each begins, with the end last."""
    values = values.cast(pa.large_binary())
    if not len(values) or values.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(values) + 1, np.int64)
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
    return np.frombuffer(values.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of the ranges ``starts[i] : starts[i] + lengths[i]``, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """The rows of each key as one batch, from batches that are sorted by ``keys`` and have no null there."""
    left = None
    for batch in batches:
        if left is not None:
            batch = pa.Table.from_batches([left, batch]).combine_chunks().to_batches()[0]
        if not batch.num_rows:
            continue
        new = np.zeros(batch.num_rows - 1, bool)
        for key in keys:
            column = batch.column(key)
            new |= pc.not_equal(column.slice(1), column.slice(0, len(column) - 1)).to_numpy(zero_copy_only=False)
        starts = [0, *(np.flatnonzero(new) + 1).tolist()]
        for a, b in zip(starts, starts[1:], strict=False):
            yield batch.slice(a, b - a)
        left = batch.slice(starts[-1])
    if left is not None:
        yield left


def pair_parts(rows: DataFrame) -> DataFrame:
    """Deal out the rows of large groups so that pairs of their parts meet, each in its own ``a`` and ``b``.

    A row is in ``part`` of its group's ``parts``.  Each part meets itself, and
    the first ``meet_all`` parts, at least one, meet all others too.
    """
    part, parts, meet_all = (F.col(c).cast("long") for c in ("part", "parts", "meet_all"))
    zero = F.lit(0).cast("long")
    others = F.when(part < meet_all, F.sequence(zero, parts - 1)).otherwise(F.concat(F.sequence(zero, meet_all - 1), F.array(part)))
    return (rows.withColumn("other", F.explode(others)).withColumn("a", F.least("part", "other"))
            .withColumn("b", F.greatest("part", "other")).drop("other"))


def only_likely(rows: DataFrame, ids: DataFrame, words: int = 1 << 17) -> DataFrame:
    """``rows`` whose ``id`` is among ``ids``, and a few others: a cheap filter before a join that moves long texts.

    A bit for each hashed id goes to all tasks, 1 MB however many there are.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(64 * words))
    word, bit = F.shiftright(slot, 6), F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(63).cast("int"))
    bits = (ids.select(word.alias("word"), bit.alias("bits")).groupBy("word").agg(F.bit_or("bits").alias("bits"))
            .union(rows.sparkSession.range(words).select("id", F.lit(0).cast("long"))).groupBy("word").agg(F.bit_or("bits").alias("bits")))
    one = bits.agg(F.transform(F.sort_array(F.collect_list(F.struct("word", "bits"))), lambda x: x["bits"]).alias("bits"))
    return rows.filter(F.get(one.scalar(), word.cast("int")).bitwiseAND(bit) != 0)


def smallest_linked(links: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches by ``links``."""
    least = ids.copy()
    while True:
        offered = np.minimum(least, np.where(links, least[None, :], np.iinfo(np.int64).max).min(1))
        if (offered == least).all():
            return least
        least = offered
