"""Merging arriving export files into stored keyed tables.

Each arriving file is an increment.  Merges are associative (counts and sums
add, minima and maxima combine, the larger arrival position wins), so a set
of new files can be merged in one job with the same result as merging them
one at a time; the ledger of merged file names makes a re-run a no-op.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carflow.functions.dates import utc_day
from carflow.sources.schema import FIELD_NAMES, FIELD_TYPES
from carflow.streaming.keyed import KeyedTable

GROUP = ["brand", "model", "year"]

MODEL_YEAR_STATS_SCHEMA = ("brand string, model string, year int, n_listings bigint, total bigint, "
                           "min_cost int, max_cost int, n_files bigint")


def stats_increment(rows: DataFrame) -> DataFrame:
    """Per group: count, exact sum, min, max and the number of files holding it."""
    p = F.col("priceUsd")
    return rows.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n_listings"), F.sum(p.cast("bigint")).alias("total"),
        F.min(p).alias("min_cost"), F.max(p).alias("max_cost"),
        F.count_distinct("source_file").alias("n_files"))


def combine_stats(current: DataFrame, increment: DataFrame) -> DataFrame:
    both = current.unionByName(increment)
    return both.groupBy(*GROUP).agg(
        F.sum("n_listings").cast("bigint").alias("n_listings"), F.sum("total").cast("bigint").alias("total"),
        F.min("min_cost").alias("min_cost"), F.max("max_cost").alias("max_cost"),
        F.sum("n_files").cast("bigint").alias("n_files"))


def merge_files(table: KeyedTable, rows: DataFrame, files: list[str]) -> list[str]:
    """Merge the rows of those ``files`` not merged before; returns the files merged now.

    The ledger holds one row per merged file (a list the size of the number
    of files), so a re-run over the same files changes nothing.
    """
    done = {r.name for r in table.merged_names().select("name").collect()}
    new = [f for f in files if f not in done]
    if not new:
        return []
    table.merge(new, stats_increment(rows.filter(F.col("source_file").isin(new))), combine_stats)
    return new


def stats_view(table: KeyedTable) -> DataFrame:
    return table.read().select(
        *GROUP, "n_listings", F.col("total").cast("double").alias("total_cost"),
        F.col("min_cost").cast("double").alias("min_cost"), F.col("max_cost").cast("double").alias("max_cost"),
        "n_files")


def latest_increment(rows: DataFrame) -> DataFrame:
    """Each row as a version of its id; ``combine_current`` keeps the latest."""
    return rows.select(*FIELD_NAMES, "seq", F.lit(1).cast("bigint").alias("n_versions"))


def combine_current(current: DataFrame, increment: DataFrame) -> DataFrame:
    """Per id: the row with the largest seq and the number of rows.  Rows move once, to their bucket."""
    cols = [c for c in FIELD_NAMES if c != "id"] + ["seq"]
    return (current.unionByName(increment).repartition("bucket").groupBy("bucket", "id")
            .agg(F.max_by(F.struct(*cols), F.col("seq")).alias("_r"),
                 F.sum("n_versions").cast("bigint").alias("n_versions"))
            .select("id", *[F.col("_r." + c).alias(c) for c in cols], "n_versions", "bucket"))


HISTORY_SCHEMA = ", ".join([f"`{n}` {FIELD_TYPES[n]}" for n in FIELD_NAMES]
                           + ["version bigint", "from_seq bigint", "to_seq bigint", "n_rows bigint"])


def combine_history(history: DataFrame, rows: DataFrame) -> DataFrame:
    """Add later arrivals to the versions of each listing; a new version closes the one before.

    ``rows`` has the listing fields and seq, all above those merged before.  A
    row with the same fields as the version that runs is a re-send and only
    counts there.
    """
    arrived = rows.select(*FIELD_NAMES, F.col("seq").alias("from_seq"), F.lit(1).cast("bigint").alias("n_rows"), "bucket")
    both = history.select(arrived.columns).union(arrived).repartition("bucket")
    # All steps use one order within buckets, so rows move once, to their bucket.
    listing = Window.partitionBy("bucket", "id")
    order = listing.orderBy("from_seq")
    resent = reduce(Column.__and__, [F.col(name).eqNullSafe(F.lag(name).over(order)) for name in FIELD_NAMES])
    told = both.select("*", (F.lag("from_seq").over(order).isNotNull() & resent).alias("resent"),
                       F.sum("n_rows").over(order).alias("upto"), F.sum("n_rows").over(listing).alias("all"))
    before = F.col("upto") - F.col("n_rows")
    return told.filter("not resent").select(
        *FIELD_NAMES, F.row_number().over(order).cast("bigint").alias("version"), "from_seq",
        F.lead("from_seq").over(order).alias("to_seq"),
        (F.coalesce(F.lead(before).over(order), F.col("all")) - before).alias("n_rows"), "bucket")


HOUR_SCHEMA = "hour timestamp, n_records bigint, ids binary"
SKETCH_BITS = 14  # 16 KB for an hour; the standard error of an estimate is 0.8 %


def hour_summaries(records: DataFrame) -> DataFrame:
    """Per UTC hour of keyed records: their number, and a HyperLogLog sketch of their keys."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600)
    return records.filter("key is not null").groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n_records"), F.hll_sketch_agg("key", SKETCH_BITS).alias("ids"))


def combine_hours(current: DataFrame, increment: DataFrame) -> DataFrame:
    return current.unionByName(increment).groupBy("hour").agg(
        F.sum("n_records").alias("n_records"), F.hll_union_agg("ids").alias("ids"))


def distinct_by_period(hours: DataFrame) -> DataFrame:
    """Records and estimated distinct keys per UTC day, week (from Monday) and month, from the summaries of hours."""
    starts = F.explode(F.array(*[F.struct(F.lit(period).alias("period"), F.trunc(utc_day("hour"), period).alias("period_start"))
                                 if period != "day" else F.struct(F.lit("day").alias("period"), utc_day("hour").alias("period_start"))
                                 for period in ("day", "week", "month")]))
    return (hours.select(starts.alias("x"), "n_records", "ids").groupBy("x.period", "x.period_start")
            .agg(F.sum("n_records").alias("n_records"), F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("approx_ids")))


class BatchMerge:
    """``foreachBatch`` writer that merges a summary of each micro-batch into a keyed table."""

    def __init__(self, table: KeyedTable, summary: Callable[[DataFrame], DataFrame],
                 combine: Callable[[DataFrame, DataFrame], DataFrame]):
        self.table = table
        self.summary = summary
        self.combine = combine

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.table.merge(f"batch-{batch_id}", self.summary(batch), self.combine)
