"""Audits of the logs and of their readers.

* changelog compaction and parsing for the total and min/max cost logs;
* a per-partition integrity report (copies, offset holes, late timestamps);
* reader positions from the commit history, their lag and what they read next.

Records are de-duplicated on (topic, partition, offset) before anything is
counted.  Per-partition running maxima use the chunked prefix scan, so a log
partition, which holds a large share of all records, is not one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carflow.functions.text import utf8
from carflow.operators.prefix import Measure, running_aggregates
from carflow.sources.logs import distinct_records
from carflow.sources.schema import MIN_MAX_COST, TOTAL_COST, YEAR_COST

CHANGELOG_TOPICS = [TOTAL_COST, MIN_MAX_COST]

# A count: a decimal integer >= 1.  A measure: a finite decimal number, plain or in E notation.
COUNT_PATTERN = r"^0*[1-9][0-9]*\z"
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def changelog_records(cost_records: DataFrame) -> DataFrame:
    return distinct_records(cost_records.filter(F.col("topic").isin(CHANGELOG_TOPICS)))


LATEST_COST_SCHEMA = "topic string, partition int, key string, value string, offset bigint"
POSITION_SCHEMA = ("group_id string, topic string, partition int, committed_offset bigint, "
                   "committed_at timestamp, n_commits bigint, moved_back boolean, first_at timestamp, first_offset bigint")
READER = ["group_id", "topic", "partition"]


def latest_cost_records(records: DataFrame) -> DataFrame:
    """Per (topic, partition, key): the record with the largest offset, deletions kept."""
    rec = records.select("topic", "partition", utf8("key").alias("key"), utf8("value").alias("value"), "offset")
    latest = (rec.groupBy("topic", "partition", "key")
              .agg(F.max_by(F.struct("value", "offset"), F.col("offset")).alias("_c")))
    return latest.select("topic", "partition", "key", "_c.value", "_c.offset")


def combine_latest_cost(current: DataFrame, increment: DataFrame) -> DataFrame:
    """Upsert: the larger offset wins, so a re-merge or an older increment changes nothing."""
    return latest_cost_records_typed(current.unionByName(increment))


def latest_cost_records_typed(rows: DataFrame) -> DataFrame:
    latest = (rows.groupBy("topic", "partition", "key")
              .agg(F.max_by(F.struct("value", "offset"), F.col("offset")).alias("_c")))
    return latest.select("topic", "partition", "key", "_c.value", "_c.offset")


def combine_positions(current: DataFrame, increment: DataFrame) -> DataFrame:
    """Positions of two pieces of the commit history, one of them later than the other, as of the whole."""
    piece = F.struct("committed_at", "committed_offset", "first_at", "first_offset", "n_commits", "moved_back")
    both = (current.unionByName(increment).groupBy(*READER).agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
            .select(*READER, F.element_at("pieces", 1).alias("old"), F.element_at("pieces", -1).alias("new"),
                    (F.size("pieces") > 1).alias("two")))
    return both.select(
        *READER, "new.committed_offset", "new.committed_at",
        (F.col("new.n_commits") + F.when(F.col("two"), F.col("old.n_commits")).otherwise(0)).alias("n_commits"),
        (F.col("new.moved_back") | F.col("old.moved_back")
         | F.col("two") & (F.col("new.first_offset") < F.col("old.committed_offset"))).alias("moved_back"),
        "old.first_at", "old.first_offset")


def parsed_cost_values(cost_records: DataFrame) -> DataFrame:
    """Changelog records with ``valid`` and typed numbers (null unless valid)."""
    rec = changelog_records(cost_records).select(
        "topic", "partition", "offset", utf8("key").alias("key"), utf8("value").alias("_text"))
    parts = F.split(F.col("_text"), ":", -1)
    expected = F.when(F.col("topic") == TOTAL_COST, 2).otherwise(4)
    nums = [F.try_element_at(parts, F.lit(i)) for i in (2, 3, 4)]

    def number_ok(c):
        return F.coalesce(c.rlike(NUMBER_PATTERN) & ~F.isnan(c.try_cast("double"))
                          & (F.abs(c.try_cast("double")) < F.lit(float("inf"))), F.lit(False))

    count_ok = F.coalesce(F.element_at(parts, 1).rlike(COUNT_PATTERN)
                          & F.element_at(parts, 1).try_cast("bigint").isNotNull(), F.lit(False))
    measures_ok = F.when(F.col("topic") == TOTAL_COST, number_ok(nums[0])).otherwise(
        number_ok(nums[0]) & number_ok(nums[1]) & number_ok(nums[2]))
    valid = F.coalesce(F.col("_text").isNotNull() & (F.size(parts) == expected) & count_ok & measures_ok,
                       F.lit(False))
    is_mm = F.col("topic") == MIN_MAX_COST
    return (rec.withColumn("valid", valid)
            .select("topic", "partition", "offset", "key", "_text", "valid",
                    F.when(F.col("valid"), F.element_at(parts, 1).try_cast("bigint")).alias("n_listings"),
                    F.when(F.col("valid"), nums[0].try_cast("double")).alias("total_cost"),
                    F.when(F.col("valid") & is_mm, nums[1].try_cast("double")).alias("min_cost"),
                    F.when(F.col("valid") & is_mm, nums[2].try_cast("double")).alias("max_cost")))


def parse_cost_values(cost_records: DataFrame) -> DataFrame:
    return parsed_cost_values(cost_records).drop("_text")


def changelog_audit(cost_records: DataFrame, chunks: int | None = None) -> DataFrame:
    """Changelog records that delete a key, do not parse, contradict themselves or drop the count."""
    parsed = parsed_cost_values(cost_records)
    run = running_aggregates(parsed, ["topic", "partition", "key"], "offset",
                             [Measure("prev_n", "last", "n_listings")], inclusive=False, chunks=chunks)
    n, lo, hi, total = F.col("n_listings"), F.col("min_cost"), F.col("max_cost"), F.col("total_cost")
    inconsistent = (F.col("topic") == MIN_MAX_COST) & (
        (lo > hi) | (total < n.cast("double") * lo) | (total > n.cast("double") * hi))
    problem = (F.when(F.col("_text").isNull(), F.lit("deleted"))
               .when(~F.col("valid"), F.lit("unparsable"))
               .when(inconsistent, F.lit("inconsistent"))
               .when(F.col("prev_n").isNotNull() & (n <= F.col("prev_n")), F.lit("count_drop")))
    return (run.withColumn("problem", problem).filter(F.col("problem").isNotNull())
            .select("topic", "partition", "offset", "key", "problem", "prev_n", F.col("n_listings").alias("n")))


def log_integrity_report(*logs: DataFrame, chunks: int | None = None) -> DataFrame:
    """Per (topic, partition): rows, records, copies, offset range and holes, nulls, late records."""
    rows = None
    for log in logs:
        # Copies are identical, so null flags stand in for the key and value bytes
        # and the de-duplication shuffles a few bytes per record.
        part = log.select("topic", "partition", "offset", F.col("key").isNull().alias("_key_null"),
                          F.col("value").isNull().alias("_value_null"), "timestamp")
        rows = part if rows is None else rows.unionByName(part)
    counts = rows.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("n_rows"))
    rec = distinct_records(rows)
    late = running_aggregates(rec.select("topic", "partition", "offset", "timestamp"),
                              ["topic", "partition"], "offset",
                              [Measure("_max_before", "max", "timestamp")], inclusive=False, chunks=chunks)
    late_counts = late.groupBy("topic", "partition").agg(
        F.sum(F.when(F.col("timestamp") < F.col("_max_before"), 1).otherwise(0)).cast("bigint").alias("n_late"))
    per = rec.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_records"), F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.sum(F.col("_key_null").cast("int")).cast("bigint").alias("n_null_keys"),
        F.sum(F.col("_value_null").cast("int")).cast("bigint").alias("n_null_values"))
    out = per.join(counts, ["topic", "partition"]).join(late_counts, ["topic", "partition"], "left")
    return out.select(
        "topic", "partition", "n_rows", "n_records", (F.col("n_rows") - F.col("n_records")).alias("n_copies"),
        "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_records")).alias("n_missing"),
        "n_null_keys", "n_null_values", F.coalesce("n_late", F.lit(0)).cast("bigint").alias("n_late"))


def reader_positions(commits: DataFrame, chunks: int | None = None) -> DataFrame:
    """Each reader's current committed position per partition, from the commit history, and its first commit.

    ``moved_back`` compares each commit with the one before it in
    (committed_at, committed_offset) order, using the chunked prefix scan so a
    long history of one reader partition is not one task.
    """
    distinct = commits.select(*READER, "committed_offset", "committed_at").distinct()
    timed = distinct.withColumn("_at", F.unix_micros("committed_at"))
    prev = running_aggregates(timed, READER, "_at", [Measure("_prev", "last", "committed_offset")],
                              inclusive=False, chunks=chunks, tiebreak=("committed_offset",))
    moved = prev.withColumn("_back", F.col("committed_offset") < F.col("_prev"))
    commit = F.struct("committed_at", "committed_offset")
    return (moved.groupBy(*READER)
            .agg(F.max(commit).alias("_cur"), F.min(commit).alias("_first"), F.count(F.lit(1)).alias("n_commits"),
                 F.coalesce(F.max("_back"), F.lit(False)).alias("moved_back"))
            .select(*READER, "_cur.committed_offset", "_cur.committed_at", "n_commits", "moved_back",
                    F.col("_first.committed_at").alias("first_at"), F.col("_first.committed_offset").alias("first_offset")))


def partition_ends(*logs: DataFrame) -> DataFrame:
    """(topic, partition, end_offset = last offset + 1) over the given logs."""
    ends = None
    for log in logs:
        e = log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
        ends = e if ends is None else ends.unionByName(e)
    return ends.groupBy("topic", "partition").agg(F.max("end_offset").alias("end_offset"))


def reader_partitions(commits: DataFrame, ends: DataFrame) -> DataFrame:
    """Every (reader, partition of its topic) with its position; 0 where it never committed."""
    readers = commits.select("group_id", "topic").distinct()
    pos = reader_positions(commits).select("group_id", "topic", "partition", "committed_offset")
    return (readers.join(ends, on="topic")
            .join(pos, on=["group_id", "topic", "partition"], how="left")
            .withColumn("committed_offset", F.coalesce("committed_offset", F.lit(0)).cast("bigint")))


def reader_lag(commits: DataFrame, *logs: DataFrame) -> DataFrame:
    per = reader_partitions(commits, partition_ends(*logs))
    return per.select("group_id", "topic", "partition", "committed_offset", "end_offset",
                      F.greatest(F.col("end_offset") - F.col("committed_offset"), F.lit(0)).alias("lag"))


def resume_readers(commits: DataFrame, *logs: DataFrame) -> DataFrame:
    """The records each reader reads next: offsets at or after its position, copies once."""
    records = None
    for log in logs:
        r = distinct_records(log.select("topic", "partition", "offset"))
        records = r if records is None else records.unionByName(r)
    starts = reader_partitions(commits, partition_ends(*logs)).select(
        "group_id", "topic", "partition", F.col("committed_offset").alias("_from"))
    return (records.join(starts, on=["topic", "partition"])
            .filter(F.col("offset") >= F.col("_from"))
            .select("group_id", "topic", "partition", "offset"))


def reader_catch_up_time(commits: DataFrame, *logs: DataFrame, chunks: int | None = None) -> DataFrame:
    """Per reader and partition: how long records waited for the reader's first commit beyond them.

    Commits and records are put in order of falling offset; the earliest commit
    so far is then the first that passed a record.
    """
    key = ["group_id", "topic", "partition"]
    records = None
    for log in logs:
        r = distinct_records(log.select("topic", "partition", "offset", "timestamp"))
        records = r if records is None else records.unionByName(r)
    readers = commits.select("group_id", "topic").distinct()
    waiting = records.join(readers, "topic").select(
        *key, (-F.col("offset")).alias("_order"), F.lit(1).alias("_record"),
        F.unix_micros("timestamp").alias("_sent"), F.lit(None).cast("bigint").alias("_committed"))
    passing = commits.select(
        *key, (1 - F.col("committed_offset")).alias("_order"), F.lit(0).alias("_record"),
        F.lit(None).cast("bigint").alias("_sent"), F.unix_micros("committed_at").alias("_committed"))
    run = running_aggregates(waiting.union(passing), key, "_order", [Measure("_passed", "min", "_committed")],
                             inclusive=False, chunks=chunks, tiebreak=("_record",))
    taken = F.col("_passed") - F.col("_sent")
    return run.filter("_record = 1").groupBy(*key).agg(
        F.count("_passed").alias("n_passed"), F.count_if(F.col("_passed").isNull()).alias("n_waiting"),
        (F.min(taken) / 1e6).alias("min_seconds"), (F.avg(taken) / 1e6).alias("avg_seconds"),
        (F.max(taken) / 1e6).alias("max_seconds"))


def reconcile_results(published: DataFrame, expected: DataFrame) -> DataFrame:
    """Compare published results with expected ones by topic and key, to find lost, doubled or outdated ones.

    ``published`` (topic, partition, key, published) has a row for each log
    partition that holds the key, ``expected`` (topic, key, expected) one per key.
    """
    status = (F.when(F.col("published").isNull(), "missing").when(F.col("expected").isNull(), "unexpected")
              .when(F.col("published") == F.col("expected"), "equal").otherwise("differs"))
    return (published.join(expected, ["topic", "key"], "full_outer")
            .select("topic", "partition", "key", "expected", "published", status.alias("status")))


def published_results(cost_records: DataFrame) -> DataFrame:
    """What the result logs say now: the current value of each changelog key, and the number of year costs per year."""
    current = latest_cost_records(changelog_records(cost_records)).filter("value is not null").select(
        "topic", "partition", "key", F.col("value").alias("published"))
    facts = distinct_records(cost_records.filter(F.col("topic") == YEAR_COST)).groupBy("topic", utf8("key").alias("key")).agg(
        F.count(F.lit(1)).cast("string").alias("published"))
    return current.unionByName(facts.withColumn("partition", F.lit(None).cast("int")))
