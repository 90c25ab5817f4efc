"""A keyed table updated by merges that rewrite only what they change.

Rows lie in buckets by the hash of their key.  A merge reads the buckets that
hold keys of the increment, combines them with it, and writes them anew beside
the old ones: each bucket has two slots, of which one is current.  A last small
file then makes the merge count.  It names the increment and the current slots,
so a merge that fails half-way changes nothing, and merging an increment again
(a replayed micro-batch, or a second run over a file) does nothing.

A frame that ``read`` returned is good until the second merge after it.  On a
lakehouse format (Delta, Iceberg) the same merge is a ``MERGE INTO``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carflow.sources.tables import read_if_written

MERGES = "names array<string>, slots map<int,int>, merge int"


class KeyedTable:
    """``buckets`` is fixed by the first merge; a bucket should be small enough for one task."""

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: list[str], buckets: int = 16):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = keys
        self.buckets = buckets

    def merged_names(self) -> DataFrame:
        return read_if_written(self.spark, f"{self.path}/merges", MERGES).select(F.explode("names").alias("name"), "merge")

    def _newest(self) -> tuple[int, dict[int, int]]:
        """The number of the last merge, and the current slot of every bucket."""
        merges = read_if_written(self.spark, f"{self.path}/merges", MERGES)
        last = merges.agg(F.max_by(F.struct("merge", "slots"), "merge")).first()[0]
        return (last.merge, last.slots) if last else (-1, dict.fromkeys(range(self.buckets), -1))

    def _rows(self, slots: dict[int, int]) -> DataFrame:
        """The rows of these buckets; files of others aren't read."""
        current = F.lit(False)
        for slot in (0, 1):
            current |= (F.col("slot") == slot) & F.col("bucket").isin([b for b, s in slots.items() if s == slot])
        return read_if_written(self.spark, f"{self.path}/table", f"{self.schema}, bucket int, slot int").filter(current)

    def read(self) -> DataFrame:
        return self._rows(self._newest()[1]).drop("bucket", "slot")

    def merge(self, name: str | list[str], increment: DataFrame,
              combine: Callable[[DataFrame, DataFrame], DataFrame], copy: bool = True) -> bool:
        """Merge ``increment`` under ``name``.

        ``name`` may list several names (for example the files an increment
        holds); all are recorded.  ``combine(current, increment)`` gets the
        rows of all buckets that the increment has keys of, and returns what
        they hold from now on.  Both frames have each row's ``bucket``; a result
        that keeps it is written as it is dealt out, others are dealt by bucket.
        The increment is read twice, so it is written first, unless ``copy`` is
        false: then it must give the same rows again, as stored tables do.
        Returns False and changes nothing when any of the names was merged before.
        """
        names = [name] if isinstance(name, str) else list(name)
        if not self.merged_names().filter(F.col("name").isin(names)).isEmpty():
            return False
        last, slots = self._newest()
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(len(slots))).cast("int")
        if copy:
            arrived = f"{self.path}/arrived/merge={last + 1}"
            increment.write.mode("overwrite").parquet(arrived)
            increment = self.spark.read.schema(increment.schema).parquet(arrived)
        changed = {row[0]: slots[row[0]] for row in increment.select(bucket).distinct().collect()}
        merged = combine(self._rows(changed).drop("slot"), increment.withColumn("bucket", bucket))
        if "bucket" not in merged.columns:
            merged = merged.withColumn("bucket", bucket).repartition("bucket")
        to = F.lit(0)
        if ones := [b for b, slot in changed.items() if slot == 0]:
            to = F.when(F.col("bucket").isin(ones), 1).otherwise(0)
        (merged.withColumn("slot", to).write.mode("overwrite").option("compression", "zstd")
         .option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "slot").parquet(f"{self.path}/table"))
        slots = slots | {b: 1 if slot == 0 else 0 for b, slot in changed.items()}
        (self.spark.createDataFrame([(names, slots)], "names array<string>, slots map<int,int>").coalesce(1)
         .write.mode("overwrite").parquet(f"{self.path}/merges/merge={last + 1}"))
        return True
