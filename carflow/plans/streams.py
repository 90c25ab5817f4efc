"""Jobs that run continuous queries or write tables.

Every run works in a fresh folder under the session's shared checkpoint
folder: the listing log, the result logs, checkpoints and keyed tables.
Continuous queries run with ``availableNow`` triggers, so a job processes
everything available, stops, and can be started again on the same
checkpoint; each job returns a batch DataFrame over what it wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carflow.sources.exports import read_avro_listings, scan_listings
from carflow.sources.schema import FIELD_NAMES, FIELD_TYPES, MIN_MAX_COST, TOTAL_COST, YEAR_COST
from carflow.sources.tables import read_if_written, read_table, stream_table
from carflow.session import new_work_dir
from carflow.streaming import log_streams, merges, service
from carflow.streaming.keyed import KeyedTable
from carflow.streaming.reading import GrowingLog, LogReader
from carflow.streaming.sinks import latest_values, read_batches

LISTINGS = "car_listings"
LISTING_LOG = "listing_topic"
COST_LOG = "cost_topic_records"

UPDATES = "key string, value string"

# Files per micro-batch when a stream replays a whole log.
FILES_PER_TRIGGER = 4
# Messages that one task lands and decodes, where a single export file is all that a run has to do.
MESSAGES_PER_FILE = 1 << 13


def _listings(spark, tables_dir):
    return read_table(spark, tables_dir, LISTINGS)


def _publish_new(spark, listings, work):
    """Publish the export files that no earlier run on the work folder took in.

    The list of files is written last.  A run that stops before that publishes
    them again in the same place, before any query has read them.
    """
    log = f"{work}/logs/MAIN_TOPIC"
    taken = read_if_written(spark, f"{work}/ingested", "source_file string, run int")
    run = (taken.agg(F.max("run")).first()[0] or 0) + 1
    new = listings.join(F.broadcast(taken.select("source_file")), on="source_file", how="left_anti")
    service.listing_messages(new).write.mode("overwrite").option("compression", "zstd").parquet(f"{log}/part=files-{run}")
    new.select("source_file").distinct().write.mode("overwrite").parquet(f"{work}/ingested/run={run}")
    return log


def _publish(spark, tables_dir, work, limit=None):
    log = f"{work}/logs/MAIN_TOPIC"
    service.publish_listings(_listings(spark, tables_dir), f"{log}/part=export-{uuid.uuid4().hex[:12]}", limit=limit)
    return log


# Ingest.

def ingest_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every listing to a fresh listing log and return the log's messages."""
    work = new_work_dir(spark, "ingest")
    log = _publish(spark, tables_dir, work)
    return spark.read.parquet(log).select("seq", "key", "value")


def ingest_first_n(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Publish only the first ``n`` listings in file order (the service's fixed limit was 20)."""
    work = new_work_dir(spark, "ingest-first-n")
    log = _publish(spark, tables_dir, work, limit=n)
    return spark.read.parquet(log).select("seq", "key", "value")


def ingest_avro_listings(spark: SparkSession, avro_path: str) -> DataFrame:
    """Publish every listing of the Avro files at ``avro_path`` to a fresh listing log; the messages, decoded again.

    A file that lacks a listing field fails the job before anything is published.
    """
    log = f"{new_work_dir(spark, 'avro-ingest')}/logs/MAIN_TOPIC"
    # Avro files carry no arrival position.
    listings = read_avro_listings(spark, avro_path).withColumn("seq", F.lit(None).cast("bigint"))
    service.publish_listings(listings, log)
    return service.decoded(spark.read.schema(service.LISTING_LOG_SCHEMA).parquet(log)).select(
        F.col("id").alias("key"), *FIELD_NAMES)


def listing_messages_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every listing as a message and decode it back with the listing schema."""
    from carflow.functions.codec import decode_trusted

    msgs = service.listing_messages(_listings(spark, tables_dir))
    return msgs.select("seq", decode_trusted(F.col("value")).alias("_l")).select(
        "seq", *[F.col("_l." + n).alias(n) for n in FIELD_NAMES])


def listings_by_year_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write typed listings partitioned by model year (overwriting) and read them back."""
    path = f"{new_work_dir(spark, 'by-year')}/listings"
    typed = scan_listings(_listings(spark, tables_dir))
    # Range-partitioning on (year, seq) gives each task a contiguous slice of one
    # year, so a year holding much of the data is written by many tasks while
    # each task still writes few folders.
    typed.repartitionByRange("year", "seq").write.mode("overwrite").partitionBy("year").parquet(path)
    back = spark.read.parquet(path)
    return back.select("seq", *[F.col(n).cast("int") if n == "year" else F.col(n) for n in FIELD_NAMES])


# The three continuous price queries.

def _run_price_query(spark, tables_dir, start, work):
    work = work or new_work_dir(spark, "price-query")
    log = _publish_new(spark, _listings(spark, tables_dir), work)
    out = f"{work}/out"
    service.await_all([start(spark, log, out, f"{work}/checkpoint", FILES_PER_TRIGGER)])
    return out


def year_cost_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The year cost query run continuously on the listing log.

    Like the next two, it goes on where an earlier run with the same ``work``
    folder stopped: only new listings are published and processed.
    """
    out = _run_price_query(spark, tables_dir, service.start_year_cost, work)
    return spark.read.parquet(out).select("seq", "key", "value")


def total_cost_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The total cost query run continuously on the listing log; last value per key."""
    out = _run_price_query(spark, tables_dir, service.start_total_cost, work)
    return latest_values(read_batches(spark, out, "key string, value string"))


def min_max_cost_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The min/max cost query run continuously on the listing log; last value per key."""
    out = _run_price_query(spark, tables_dir, service.start_min_max_cost, work)
    return latest_values(read_batches(spark, out, "key string, value string"))


def stream_restart_totals(spark: SparkSession, tables_dir: str, files_per_run: int = 1,
                          state_partitions: int = 4) -> DataFrame:
    """Run the total cost query once per arriving export file on one checkpoint.

    Messages are staged once per file (in arrival order, smallest seq first).
    Then, run after run, the next ``files_per_run`` files land in the query's
    input folder; the query takes one of them per micro-batch, so a micro-batch's
    updates are exactly the keys that file changed, runs until idle and stops;
    the next run restarts on the same checkpoint.  A final run without new
    files emits nothing.  By default the query stops after every file;
    ``files_per_run`` above 1 lands several files per start for the same rows
    at a lower cost (each file is still its own micro-batch).  The query's
    state holds one row per brand:year key, so it is given
    ``state_partitions`` state partitions, fixed by the first start.
    """
    work = new_work_dir(spark, "restart-totals")
    listings = _listings(spark, tables_dir)
    files = list(enumerate(_file_order(listings)))
    # One row per export file, held on the driver already, so its size is known.
    order = spark.createDataFrame(files, "chunk int, source_file string")
    stage, inbox, out, ckpt = (f"{work}/stage", f"{work}/inbox", f"{work}/out", f"{work}/checkpoint")
    msgs = service.listing_messages(listings, keep=("source_file",)).join(F.broadcast(order), on="source_file")
    (msgs.drop("source_file").repartitionByRange("chunk", "seq").write.partitionBy("chunk")
     .option("maxRecordsPerFile", MESSAGES_PER_FILE).parquet(stage))

    # An export file that lands alone is one micro-batch, however many tasks write and read it.
    alone = files_per_run == 1

    def land(chunk: int) -> None:
        # Files arrive in one flat folder, so each run lists a single directory.
        messages = spark.read.schema(service.LISTING_LOG_SCHEMA).parquet(f"{stage}/chunk={chunk}")
        (messages if alone else messages.coalesce(1)).write.mode("append").parquet(inbox)

    saved = spark.conf.get("spark.sql.shuffle.partitions")
    batch_chunks: list[str] = []
    position = 0
    while True:
        group = files[position:position + files_per_run]
        # Files land one after another, so each is newer than the last and the
        # source takes them in arrival order, one file per micro-batch.
        for chunk, name in group:
            land(chunk)
            batch_chunks.append(name)
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
        try:
            q = service.start_total_cost(spark, inbox, out, ckpt, max_files_per_trigger=None if alone else 1)
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", saved)
        service.await_all([q])
        if not group:
            break
        position += files_per_run
    updates = read_batches(spark, out, "key string, value string")
    progress = spark.createDataFrame(list(enumerate(batch_chunks)), "n int, chunk string")
    # Batch ids count only micro-batches that ran; they follow the landing order one to one.
    ids = updates.select("batch_id").distinct().withColumn("n", F.dense_rank().over(Window.orderBy("batch_id")) - 1)
    return (updates.join(ids, on="batch_id").join(F.broadcast(progress), on="n")
            .select("chunk", "key", "value"))


def full_run(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Ingest, run the three queries to completion, then the four readers; return the result logs.

    Pass the ``work`` folder of an earlier run to run again on its logs and
    checkpoints: the export is ingested again, so counts and totals grow
    while minima and maxima stay, and each reader reads only what is new.
    """
    work = work or new_work_dir(spark, "full-run")
    _publish(spark, tables_dir, work)
    _serve(spark, work)
    return _result_logs(spark, work)


def _serve(spark, work):
    """Run the three queries, then the four readers, on the work folder's listing log until nothing is left."""
    log = f"{work}/logs/MAIN_TOPIC"
    outs = {t: f"{work}/logs/{t}" for t in (YEAR_COST, TOTAL_COST, MIN_MAX_COST)}
    ckpts = {t: f"{work}/checkpoints/{service.QUERY_NAMES[t]}" for t in outs}
    service.await_all([
        service.start_year_cost(spark, log, outs[YEAR_COST], ckpts[YEAR_COST], FILES_PER_TRIGGER),
        service.start_total_cost(spark, log, outs[TOTAL_COST], ckpts[TOTAL_COST], FILES_PER_TRIGGER),
        service.start_min_max_cost(spark, log, outs[MIN_MAX_COST], ckpts[MIN_MAX_COST], FILES_PER_TRIGGER),
    ])
    reports = f"{work}/reports"
    year_stream = spark.readStream.schema("seq bigint, key string, value string").parquet(outs[YEAR_COST])
    changelog_schema = "key string, value string, batch_id int"
    service.await_all([
        service.start_report(service.listing_report_lines(service.read_log(spark, log)),
                             f"{reports}/mainConsumer", f"{work}/checkpoints/mainConsumer"),
        service.start_report(year_stream.select("seq", F.concat(F.lit(service.YEAR_COST_REPORT_PREFIX), "key",
                                                                F.lit(" => "), "value").alias("line")),
                             f"{reports}/yearCostConsumer", f"{work}/checkpoints/yearCostConsumer"),
        service.start_report(service.cost_log_report_lines(
            spark.readStream.schema(changelog_schema).parquet(outs[TOTAL_COST]), service.COST_REPORT_PREFIX),
            f"{reports}/brandTotalCostConsumer", f"{work}/checkpoints/brandTotalCostConsumer"),
        service.start_report(service.cost_log_report_lines(
            spark.readStream.schema(changelog_schema).parquet(outs[MIN_MAX_COST]), service.COST_REPORT_PREFIX),
            f"{reports}/minMaxConsumer", f"{work}/checkpoints/minMaxConsumer"),
    ])


def _result_logs(spark, work, after: dict[str, int] | None = None) -> DataFrame:
    """Year costs, and the last value of each changelog key, over the micro-batches ``after`` the given ones."""
    found = None
    for topic in (YEAR_COST, TOTAL_COST, MIN_MAX_COST):
        rows = read_batches(spark, f"{work}/logs/{topic}", "seq bigint, key string, value string" if topic == YEAR_COST else UPDATES)
        rows = rows.filter(F.col("batch_id") > (after or {}).get(topic, -1))
        if topic != YEAR_COST:
            rows = latest_values(rows).withColumn("seq", F.lit(None).cast("bigint"))
        rows = rows.select(F.lit(topic).alias("topic"), "key", "value", "seq")
        found = rows if found is None else found.union(rows)
    return found


def run_service(spark: SparkSession, listings: DataFrame, work: str) -> DataFrame:
    """One scheduled run on a work folder: ingest new export files, go on with every query and reader, stop.

    Returns what the three result logs gained since the last run that got this
    far: a row per new listing, and the last value of each changelog key that
    new listings changed.  So a run after one that stopped half-way returns its
    results, too.
    """
    told = read_if_written(spark, f"{work}/returned", "topic string, last int, run int")
    before = {r.topic: r.last for r in told.groupBy("topic").agg(F.max("last").alias("last")).collect()}
    _publish_new(spark, listings, work)
    _serve(spark, work)
    path = new_work_dir(spark, "service-run")
    _result_logs(spark, work, before).write.parquet(path)
    last = [(topic, read_batches(spark, f"{work}/logs/{topic}", UPDATES).agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0])
            for topic in (YEAR_COST, TOTAL_COST, MIN_MAX_COST)]
    run = (told.agg(F.max("run")).first()[0] or 0) + 1
    spark.createDataFrame(last, "topic string, last int").write.mode("overwrite").parquet(f"{work}/returned/run={run}")
    return spark.read.parquet(path)


def scheduled_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three scheduled runs on one work folder: half of the export files, all of them, and nothing new."""
    work = new_work_dir(spark, "scheduled-runs")
    listings = _listings(spark, tables_dir)
    order = Window.orderBy("first")
    files = (listings.groupBy("source_file").agg(F.min("seq").alias("first"))
             .select("source_file", F.row_number().over(order).alias("n"), F.count(F.lit(1)).over(Window.partitionBy()).alias("all")))
    early = listings.join(F.broadcast(files.filter("n <= ceil(all / 2)").select("source_file")), on="source_file", how="left_semi")
    found = None
    for run, arrived in enumerate((early, listings, listings), 1):
        added = run_service(spark, arrived, work).select(F.lit(run).alias("run"), "topic", "key", "value", "seq")
        found = added if found is None else found.unionByName(added)
    return found


# Readers of the logs.

def listing_report(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Reader ``mainConsumer``: a report line per listing message.

    Like the other readers, it goes on where an earlier run with the same
    ``work`` folder stopped, and prints only new records then.
    """
    work = work or new_work_dir(spark, "listing-report")
    log = _publish_new(spark, _listings(spark, tables_dir), work)
    out, ckpt = f"{work}/reports/mainConsumer", f"{work}/checkpoints/mainConsumer"
    service.await_all([service.start_report(service.listing_report_lines(service.read_log(spark, log)), out, ckpt)])
    return read_batches(spark, f"{out}/rows", "seq bigint, line string").select("seq", "line")


def _cost_report(spark, tables_dir, topic: str, prefix: str, work: str | None) -> DataFrame:
    reader = service.READERS[topic]
    path = f"{work or new_work_dir(spark, f'report-{reader}')}/reports/{reader}"
    records = stream_table(spark, tables_dir, COST_LOG).filter(F.col("topic") == topic)
    report = LogReader(path, lambda new: service.cost_report_lines(new, prefix), text_column="line")
    service.await_all([report.start(records)])
    return read_batches(spark, f"{path}/rows", "partition int, offset bigint, line string").drop("batch_id")


def year_cost_report(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Reader yearCostConsumer: a report line per year cost record."""
    return _cost_report(spark, tables_dir, YEAR_COST, service.YEAR_COST_REPORT_PREFIX, work)


def total_cost_report(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Reader brandTotalCostConsumer: a report line per total changelog record."""
    return _cost_report(spark, tables_dir, TOTAL_COST, service.COST_REPORT_PREFIX, work)


def min_max_cost_report(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Reader minMaxConsumer: a report line per min/max changelog record."""
    return _cost_report(spark, tables_dir, MIN_MAX_COST, service.COST_REPORT_PREFIX, work)


# Streams over the raw listing log.

def _validated(spark, tables_dir, work):
    """Take what is new on the raw listing log into the work folder's validated log."""
    path = f"{work}/logs/VALIDATED"
    service.await_all([log_streams.validation(path).start(stream_table(spark, tables_dir, LISTING_LOG))])
    return log_streams.read_validated(spark, path)


def _with_quarantine(spark, tables_dir, work, start_main):
    """Validate the log, then run the consumer and the quarantine on the validated log."""
    validated = _validated(spark, tables_dir, work)
    service.await_all([start_main(validated),
                       log_streams.start_quarantine(validated, f"{work}/quarantine", f"{work}/checkpoints/quarantine")])


def stream_year_cost_from_log(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The year cost query on the raw listing log, bad messages quarantined.

    Like all queries on the raw log, it goes on where an earlier run with the
    same ``work`` folder stopped.
    """
    work = work or new_work_dir(spark, "year-cost-from-log")
    out = f"{work}/logs/YEAR_COST"
    _with_quarantine(spark, tables_dir, work, lambda s: log_streams.start_year_cost_from_log(
        s, out, f"{work}/checkpoints/year-cost-stream"))
    return spark.read.parquet(out).select("partition", "offset", "key", "value")


def stream_total_cost_from_log(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The total cost query on the raw listing log, bad messages quarantined."""
    work = work or new_work_dir(spark, "total-cost-from-log")
    out = f"{work}/logs/TOTAL_COST"
    _with_quarantine(spark, tables_dir, work, lambda s: log_streams.start_total_cost_from_log(
        s, out, f"{work}/checkpoints/brand-total-cost-stream"))
    return latest_values(read_batches(spark, out, "key string, value string"))


def stream_min_max_cost_from_log(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The min/max cost query on the raw listing log, bad messages quarantined."""
    work = work or new_work_dir(spark, "min-max-from-log")
    out = f"{work}/logs/MIN_MAX_COST"
    _with_quarantine(spark, tables_dir, work, lambda s: log_streams.start_min_max_cost_from_log(
        s, out, f"{work}/checkpoints/min-max-total-stream"))
    return latest_values(read_batches(spark, out, "key string, value string"))


def archive_listing_log(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Copy every distinct listing-log record once into a folder partitioned by UTC day."""
    path = f"{work or new_work_dir(spark, 'archive')}/archive"
    service.await_all([log_streams.archive(path).start(stream_table(spark, tables_dir, LISTING_LOG))])
    return spark.read.parquet(f"{path}/rows").select("partition", "offset", "key", "value", "timestamp", "day")


def hourly_message_counts(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Records, bad records and distinct keys per hour, from two continuous queries on the validated log."""
    work = work or new_work_dir(spark, "hourly-counts")
    counts, keys = f"{work}/counts", f"{work}/keys"
    validated = _validated(spark, tables_dir, work)
    service.await_all([
        log_streams.start_changelog(log_streams.hourly_counts(validated), counts, f"{work}/checkpoints/counts"),
        log_streams.start_changelog(log_streams.hourly_distinct_keys(validated), keys, f"{work}/checkpoints/keys"),
    ])
    per_hour = _latest_rows(read_batches(spark, counts), ["window_start"])
    distinct = _latest_rows(read_batches(spark, keys, "window_start timestamp, n_distinct_keys bigint"),
                            ["window_start"])
    return (per_hour.join(distinct, on="window_start", how="left")
            .select("window_start", "window_end", "n_records", "n_bad",
                    F.coalesce("n_distinct_keys", F.lit(0)).cast("bigint").alias("n_distinct_keys")))


def approx_hourly_distinct_keys(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Per hour of producer time: exact records and a HyperLogLog estimate of distinct keys, continuously."""
    work = work or new_work_dir(spark, "approx-hourly")
    validated = _validated(spark, tables_dir, work)
    service.await_all([log_streams.start_changelog(log_streams.approx_hourly_keys(validated), f"{work}/hours",
                                                   f"{work}/checkpoints/hours")])
    return _latest_rows(read_batches(spark, f"{work}/hours"), ["window_start"])


def late_message_drop_counts(spark: SparkSession, tables_dir: str, deliveries: int = 4) -> DataFrame:
    """Messages per hour under a watermark: state is bounded, and messages later than the watermark are dropped.

    The log is taken in by ``deliveries`` runs as it grows, because a watermark
    moves between micro-batches only.
    """
    work = new_work_dir(spark, "watermarked-hourly")
    log = GrowingLog(read_table(spark, tables_dir, LISTING_LOG), f"{work}/inbox")
    validation = log_streams.validation(f"{work}/logs/VALIDATED")
    for n in range(1, deliveries + 1):
        log.deliver(n / deliveries)
        service.await_all([validation.start(log.stream())])
        counts = log_streams.watermarked_hourly_counts(log_streams.read_validated(spark, validation.path))
        service.await_all([log_streams.start_changelog(counts, f"{work}/hours", f"{work}/checkpoints/hours")])
    return _latest_rows(read_batches(spark, f"{work}/hours", "window_start timestamp, window_end timestamp, n_records bigint"),
                        ["window_start"])


def _latest_rows(updates: DataFrame, keys: list[str]) -> DataFrame:
    cols = [c for c in updates.columns if c not in keys and c != "batch_id"]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_r"))
    return latest.select(*keys, *[F.col("_r." + c).alias(c) for c in cols])


def stream_current_listings_from_log(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Upsert the good messages of the raw log into a table of the latest version per id."""
    work = work or new_work_dir(spark, "current-from-log")
    table = KeyedTable(spark, f"{work}/current", log_streams.CURRENT_LISTING_SCHEMA, ["id"])
    _with_quarantine(spark, tables_dir, work, lambda s: log_streams.start_current_listings(
        s, table, f"{work}/checkpoints/current"))
    return table.read()


# Keyed tables fed by export files.

def _file_order(listings: DataFrame) -> list[str]:
    order = listings.groupBy("source_file").agg(F.min("seq").alias("s")).orderBy("s")
    return [r.source_file for r in order.collect()]


def _arrivals(files: list[str], parts: int = 3) -> list[list[str]]:
    size = max(1, -(-len(files) // parts))
    return [files[i:i + size] for i in range(0, len(files), size)]


def current_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the export, file group by file group, into a table of the current version per id."""
    listings = _listings(spark, tables_dir)
    work = new_work_dir(spark, "current-listings")
    schema = ", ".join([f"`{n}` {FIELD_TYPES[n]}" for n in FIELD_NAMES] + ["seq bigint", "n_versions bigint"])
    table = KeyedTable(spark, f"{work}/current", schema, ["id"], buckets=64)
    groups = _arrivals(_file_order(listings))
    # Merge later arrivals first: the larger seq wins whatever the order.
    for i, group in reversed(list(enumerate(groups))):
        rows = scan_listings(listings.filter(F.col("source_file").isin(group)), keep=("seq",))
        table.merge(f"files-{i}", merges.latest_increment(rows), merges.combine_current, copy=False)
    # Re-merging an increment is a no-op.
    table.merge("files-0", merges.latest_increment(listings.select("seq", *FIELD_NAMES)), merges.combine_current)
    return table.read().select("id", *[n for n in FIELD_NAMES if n != "id"], "seq", "n_versions")


def incremental_model_year_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge arriving export files into stored brand/model/year statistics.

    Files arrive in order of their smallest seq and are merged as they come
    (here in three arrivals); the ledger remembers every merged file, so
    merging the first arrival again changes nothing.
    """
    listings = _listings(spark, tables_dir)
    work = new_work_dir(spark, "model-year-stats")
    table = KeyedTable(spark, f"{work}/stats", merges.MODEL_YEAR_STATS_SCHEMA, merges.GROUP)
    arrivals = _arrivals(_file_order(listings))
    for files in arrivals:
        merges.merge_files(table, listings, files)
    if arrivals and merges.merge_files(table, listings, arrivals[0]):
        raise RuntimeError("files merged before were merged again")
    return merges.stats_view(table)


# Learned models.

def price_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the fair-price model, save it, and write a prediction per listing."""
    from carflow.operators.ml import PriceModel, predict_prices

    work = new_work_dir(spark, "price-model")
    listings = _listings(spark, tables_dir)
    PriceModel.fit(listings).save(f"{work}/model")
    model = PriceModel.load(spark, f"{work}/model")
    predict_prices(listings, model).write.mode("overwrite").parquet(f"{work}/predictions")
    return spark.read.parquet(f"{work}/predictions")


def price_model_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the fair-price model on later-arriving listings, against a group-median baseline."""
    from carflow.operators.ml import holdout_report

    return holdout_report(_listings(spark, tables_dir))


def price_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unusual each listing's price is against the learned fair price."""
    from carflow.operators.ml import PriceModel, anomaly_scores

    listings = _listings(spark, tables_dir)
    return anomaly_scores(listings, PriceModel.fit(listings))


def listing_price_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market segments of listings by k-means over age, price and mileage."""
    from carflow.operators.ml import price_segments

    return price_segments(_listings(spark, tables_dir))
