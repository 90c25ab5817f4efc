"""The listing service as Structured Streaming jobs.

1. ``publish_listings``: validate an export against the listing schema and
   append every listing to the listing log as ``key = id``, ``value = JSON``.
2. Three continuous queries read the log from its earliest record, each with
   its own checkpoint, and progress independently:
   * year cost: every listing as ``year -> price`` (append, no state);
   * total cost: running ``count:total`` per ``brand:year`` (update mode);
   * min/max cost: running ``count:total:min:max`` per ``brand:model:year``.
   The aggregates keep per-key state in the checkpoint, never expire and use
   no watermark: a listing counts whenever it arrives.
3. Readers print every record of a log as a report line and remember their
   position in their own checkpoint, so a second run reads only new records.

A log is a Parquet folder here (``seq``, ``key``, ``value``); with the Kafka
package on the classpath the same queries read and write topics through the
``kafka`` format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carflow.functions.codec import decode_trusted, listing_json
from carflow.functions.text import (
    brand_model_year_key, brand_year_key, int_text, min_max_value, report_line, total_value)
from carflow.sources.exports import complete_listing, scan_listings
from carflow.sources.logs import kafka_options
from carflow.sources.schema import FIELD_NAMES
from carflow.streaming.sinks import BatchFolderSink

LISTING_LOG_SCHEMA = "seq bigint, key string, value string"

# Report prefixes of the four readers and the reader (consumer group) names.
LISTING_REPORT_PREFIX = "Received: "
YEAR_COST_REPORT_PREFIX = "Year->Cost received: "
COST_REPORT_PREFIX = "Received: "
READERS = {
    "MAIN_TOPIC": "mainConsumer",
    "YEAR_COST": "yearCostConsumer",
    "TOTAL_COST": "brandTotalCostConsumer",
    "MIN_MAX_COST": "minMaxConsumer",
}
QUERY_NAMES = {
    "YEAR_COST": "year-cost-stream",
    "TOTAL_COST": "brand-total-cost-stream",
    "MIN_MAX_COST": "min-max-total-stream",
}


def listing_messages(listings: DataFrame, limit: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Listings as log messages (``seq``, ``key`` = id, ``value`` = JSON), strictly typed.

    A missing schema field fails at plan time, a null required field when the
    job runs.  ``limit`` keeps the first N listings in file (seq) order, and
    ``keep`` names columns of the export that stay beside the message.
    """
    typed = scan_listings(listings, ("seq", *keep))
    if limit is not None:
        typed = typed.orderBy("seq").limit(limit)
    return typed.select("seq", F.col("id").alias("key"), listing_json().alias("value"), *keep)


def publish_listings(listings: DataFrame, log_path: str, limit: int | None = None) -> DataFrame:
    """Append the listings to the listing log; the job commits all messages or none.

    The log keeps the input's partitioning (one file per input split), so an
    export of any size is written by as many tasks as it is read with.
    """
    messages = listing_messages(listings, limit)
    messages.write.mode("append").option("compression", "zstd").parquet(log_path)
    return messages


def read_kafka_log(spark: SparkSession, bootstrap_servers: str, topic: str,
                   max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The listing log from a Kafka topic, from its earliest record, in the log folder's layout.

    Needs the spark-sql-kafka package on the classpath.  The record offset
    stands in for the arrival position.
    """
    reader = spark.readStream.format("kafka").options(**kafka_options(bootstrap_servers, topic))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(F.col("offset").alias("seq"), F.col("key").cast("string").alias("key"),
                                F.col("value").cast("string").alias("value"))


def publish_listings_to_kafka(listings: DataFrame, bootstrap_servers: str, topic: str,
                              limit: int | None = None) -> None:
    """Append the listings to a Kafka topic as ``key`` = id, ``value`` = JSON (at-least-once)."""
    (listing_messages(listings, limit).select("key", "value")
     .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())


def read_log(spark: SparkSession, log_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The listing log as a stream, from its earliest record."""
    reader = spark.readStream.schema(LISTING_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(log_path)


def decoded(messages: DataFrame) -> DataFrame:
    """Messages decoded to listings; a corrupt message or a null required field stops the query."""
    # Out of a one-row generator, so that the check below isn't pushed under it, where it would parse the JSON again for each field.
    listings = messages.select("seq", F.inline(F.array(decode_trusted(F.col("value").cast("string")))))
    at = F.concat(F.lit(" at seq "), F.coalesce(F.col("seq").cast("string"), F.lit("unknown")))
    return listings.filter(complete_listing(where=at)).select("seq", *FIELD_NAMES)


def year_cost_updates(listings: DataFrame) -> DataFrame:
    return listings.select("seq", int_text("year").alias("key"), int_text("priceUsd").alias("value"))


def total_cost_updates(listings: DataFrame) -> DataFrame:
    agg = (listings.groupBy(brand_year_key().alias("key"))
           .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("priceUsd").cast("bigint")).alias("t")))
    return agg.select("key", total_value("n", "t").alias("value"))


def min_max_cost_updates(listings: DataFrame) -> DataFrame:
    p = F.col("priceUsd").cast("bigint")
    agg = (listings.groupBy(brand_model_year_key().alias("key"))
           .agg(F.count(F.lit(1)).alias("n"), F.sum(p).alias("t"), F.min(p).alias("lo"), F.max(p).alias("hi")))
    return agg.select("key", min_max_value("n", "t", "lo", "hi").alias("value"))


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def start_year_cost(spark: SparkSession, log_path: str, out_path: str, checkpoint: str,
                    max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    stream = year_cost_updates(decoded(read_log(spark, log_path, max_files_per_trigger)))
    return _start_changelog(stream, out_path, checkpoint, available_now, "append")


def _start_changelog(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool, mode: str = "update") -> StreamingQuery:
    writer = (stream.writeStream.outputMode(mode).foreachBatch(BatchFolderSink(out_path))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def start_total_cost(spark: SparkSession, log_path: str, out_path: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    stream = total_cost_updates(decoded(read_log(spark, log_path, max_files_per_trigger)))
    return _start_changelog(stream, out_path, checkpoint, available_now)


def start_min_max_cost(spark: SparkSession, log_path: str, out_path: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    stream = min_max_cost_updates(decoded(read_log(spark, log_path, max_files_per_trigger)))
    return _start_changelog(stream, out_path, checkpoint, available_now)


def start_report(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write ``line`` as text (one folder per micro-batch) and keep the rows for checking."""
    sink = BatchFolderSink(f"{out_path}/rows", text_column="line", text_path=f"{out_path}/lines")
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def listing_report_lines(log_stream: DataFrame) -> DataFrame:
    """``Received: <id> => <listing JSON>`` per listing message."""
    return log_stream.select("seq", report_line(LISTING_REPORT_PREFIX, "key", "value").alias("line"))


def cost_report_lines(records: DataFrame, prefix: str) -> DataFrame:
    """Report lines of a result log read as binary records."""
    return records.select("partition", "offset", report_line(
        prefix, F.col("key").cast("string"), F.col("value").cast("string")).alias("line"))


def cost_log_report_lines(changelog: DataFrame, prefix: str) -> DataFrame:
    """Report lines of a changelog folder written by this package."""
    return changelog.select("key", report_line(prefix, "key", "value").alias("line"))


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for ``availableNow`` queries to finish; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()
