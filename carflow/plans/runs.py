"""Jobs that run again and again on one work folder, each run going on where the last one stopped."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carflow.functions.codec import inspect_messages, listing_json
from carflow.functions.text import report_line, utf8
from carflow.operators import logs
from carflow.operators.messages import write_inspected
from carflow.session import new_work_dir
from carflow.sources.schema import FIELD_NAMES, MAIN_TOPIC, MIN_MAX_COST, TOTAL_COST, YEAR_COST
from carflow.sources.tables import read_table, stream_table
from carflow.streaming import log_streams, merges, service
from carflow.streaming.keyed import KeyedTable
from carflow.streaming.reading import GrowingLog, LogReader
from carflow.streaming.sinks import read_batches

UPDATES = "key string, value string, partition int, offset bigint"


def _last_batch(spark: SparkSession, path: str) -> int:
    return read_batches(spark, path, "key string").agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]


def _run_of(last_batches: list[int]) -> Column:
    """The number of the run, from 1, that wrote a micro-batch; ``last_batches`` has the last one of each run."""
    return F.size(F.filter(F.array(*map(F.lit, last_batches)), lambda last: last < F.col("batch_id"))) + 1


def log_service_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three price queries over a listing log that grows, and delivers its records again, in three runs.

    Returns what each run publishes: a year cost per new record, and the value
    of each changelog key that new records change.
    """
    work = new_work_dir(spark, "log-service")
    log = GrowingLog(read_table(spark, tables_dir, "listing_topic"), f"{work}/inbox")
    validation = log_streams.validation(f"{work}/logs/VALIDATED")
    outs = {topic: f"{work}/logs/{topic}" for topic in (YEAR_COST, TOTAL_COST, MIN_MAX_COST)}
    last: dict[str, list[int]] = {topic: [] for topic in outs}
    for share in (0.5, 1.0, 1.0):
        log.deliver(share)
        service.await_all([validation.start(log.stream())])
        validated = log_streams.read_validated(spark, validation.path)
        good = log_streams.good(validated)
        start = partial(log_streams.start_changelog)
        service.await_all([
            start(log_streams.year_costs(validated), outs[YEAR_COST], f"{work}/checkpoints/{YEAR_COST}", "append"),
            start(service.total_cost_updates(good), outs[TOTAL_COST], f"{work}/checkpoints/{TOTAL_COST}"),
            start(service.min_max_cost_updates(good), outs[MIN_MAX_COST], f"{work}/checkpoints/{MIN_MAX_COST}"),
            log_streams.start_quarantine(validated, f"{work}/quarantine", f"{work}/checkpoints/quarantine"),
        ])
        for topic, out in outs.items():
            last[topic].append(_last_batch(spark, out))
    found = None
    for topic, out in outs.items():
        rows = read_batches(spark, out, UPDATES).withColumn("run", _run_of(last[topic]))
        if topic != YEAR_COST:  # of several micro-batches in a run, the last value counts
            rows = rows.groupBy("run", "key").agg(F.max_by("value", "batch_id").alias("value")).withColumns(
                {"partition": F.lit(None).cast("int"), "offset": F.lit(None).cast("bigint")})
        rows = rows.select("run", F.lit(topic).alias("topic"), "key", "value", "partition", "offset")
        found = rows if found is None else found.union(rows)
    return found


def _listing_lines(records: DataFrame) -> DataFrame:
    """Report lines of listing messages; a bad one has its reason in place of a line."""
    line = report_line(service.LISTING_REPORT_PREFIX, utf8("key"), listing_json())
    return inspect_messages(records).select("partition", "offset", utf8("key").alias("key"),
                                            F.when(F.col("reason").isNull(), line).alias("line"), "reason", "field")


def _cost_lines(prefix: str, records: DataFrame) -> DataFrame:
    return service.cost_report_lines(records, prefix).join(records.select("partition", "offset", utf8("key").alias("key")),
                                                           ["partition", "offset"])


def resumed_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four readers' reports in two runs, from the positions that they had committed.

    The second run finds the whole log, but prints only what no reader has seen.
    """
    work = new_work_dir(spark, "resumed-reports")
    positions = logs.reader_positions(read_table(spark, tables_dir, "reader_commits"))
    listing_log, cost_log = (GrowingLog(read_table(spark, tables_dir, name), f"{work}/inbox/{name}")
                             for name in ("listing_topic", "cost_topic_records"))
    readers = {}
    for topic, name in service.READERS.items():
        prefix = service.YEAR_COST_REPORT_PREFIX if topic == YEAR_COST else service.COST_REPORT_PREFIX
        readers[topic] = LogReader(f"{work}/reports/{name}", _listing_lines if topic == MAIN_TOPIC else partial(_cost_lines, prefix),
                                   text_column="line")
        readers[topic].begin_at(positions.filter((F.col("group_id") == name) & (F.col("topic") == topic))
                                .select("partition", F.col("committed_offset").alias("next_offset")))
    last: dict[str, list[int]] = {topic: [] for topic in readers}
    for share in (0.5, 1.0):
        for log in (listing_log, cost_log):
            log.deliver(share)
        service.await_all([reader.start((listing_log if topic == MAIN_TOPIC else cost_log).stream().filter(F.col("topic") == topic))
                           for topic, reader in readers.items()])
        for topic, reader in readers.items():
            last[topic].append(_last_batch(spark, f"{reader.path}/rows"))
    found = None
    for topic, reader in readers.items():
        rows = read_batches(spark, f"{reader.path}/rows", "partition int, offset bigint, key string, line string").dropna(subset="line")
        rows = rows.select(_run_of(last[topic]).alias("run"), F.lit(service.READERS[topic]).alias("group_id"),
                           F.lit(topic).alias("topic"), "partition", "offset", "key", "line")
        found = rows if found is None else found.union(rows)
    return found


def reconcile_result_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published results against those that the listing log implies: lost, doubled and outdated ones."""
    inspected = write_inspected(read_table(spark, tables_dir, "listing_topic"), f"{new_work_dir(spark, 'reconcile')}/messages")
    good = inspected.filter("not bad")
    facts = log_streams.year_costs(good).groupBy("key").agg(F.count(F.lit(1)).cast("string").alias("value"))
    expected = None
    for topic, results in ((YEAR_COST, facts), (TOTAL_COST, service.total_cost_updates(good)),
                           (MIN_MAX_COST, service.min_max_cost_updates(good))):
        rows = results.select(F.lit(topic).alias("topic"), "key", F.col("value").alias("expected"))
        expected = rows if expected is None else expected.union(rows)
    return logs.reconcile_results(logs.published_results(read_table(spark, tables_dir, "cost_topic_records")), expected)


def listing_history(spark: SparkSession, tables_dir: str, parts: int = 3) -> DataFrame:
    """Every version of each listing with the span of arrivals in which it was valid, merged in ``parts`` arrivals."""
    listings = read_table(spark, tables_dir, "car_listings")
    table = KeyedTable(spark, f"{new_work_dir(spark, 'history')}/versions", merges.HISTORY_SCHEMA, ["id"], buckets=64)
    for bounds in seq_ranges(listings, parts):
        table.merge(f"seq-{bounds[0]}-{bounds[1]}", listings.filter(F.col("seq").between(*bounds)).select("seq", *FIELD_NAMES),
                    merges.combine_history, copy=False)
    return table.read()


def seq_ranges(listings: DataFrame, parts: int) -> list[tuple[int, int]]:
    """The arrival positions in ``parts`` ranges of about equal width."""
    first, last = listings.agg(F.min("seq"), F.max("seq")).first()
    if first is None:
        return []
    cuts = [first + (last + 1 - first) * k // parts for k in range(parts + 1)]
    return [(a, b - 1) for a, b in zip(cuts, cuts[1:], strict=False) if a < b]


def approx_distinct_ids_by_period(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Distinct listing ids per day, week and month, estimated from stored summaries of hours.

    A later run with the same ``work`` folder adds new messages to their hours,
    however late they come.
    """
    work = work or new_work_dir(spark, "distinct-ids")
    records = log_streams.keyed_records(f"{work}/records")
    service.await_all([records.start(stream_table(spark, tables_dir, "listing_topic"))])
    table = KeyedTable(spark, f"{work}/hours", merges.HOUR_SCHEMA, ["hour"])
    stream = spark.readStream.schema("key binary, timestamp timestamp").parquet(f"{records.path}/rows")
    service.await_all([stream.writeStream.foreachBatch(merges.BatchMerge(table, merges.hour_summaries, merges.combine_hours))
                       .option("checkpointLocation", f"{work}/checkpoints/hours").trigger(availableNow=True).start()])
    return merges.distinct_by_period(table.read())
