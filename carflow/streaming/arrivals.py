"""Avro export files that arrive in a folder, each published once.

A stream over the folder tells new files; its checkpoint remembers those taken
in.  It reads no contents.  Each micro-batch looks at the schema in the head of
its files, publishes those that hold listings, and sets the others aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carflow.sources.exports import AVRO_FORMAT, read_avro_listings, schema_differences
from carflow.sources.tables import read_if_written
from carflow.streaming import service

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
FILES_PER_TRIGGER = 1000


class ArrivingFiles:
    """Publishes the listings of new Avro files below ``folder`` on the listing log at ``log``."""

    def __init__(self, spark: SparkSession, folder: str, log: str, work: str):
        self.spark = spark
        self.folder = folder
        self.log = log
        self.work = work

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        good, bad = [], []
        for path in sorted(row.path for row in batch.select("path").collect()):
            schema = self.spark.read.format(AVRO_FORMAT).load(path).schema
            problems = [f"{name} ({issue})" for name, issue, _, _ in schema_differences(schema) if issue != "extra"]
            if problems:
                bad.append((path, ", ".join(problems)))
            else:
                good.append(path)
        # Folders by micro-batch: one that is repeated after a crash replaces what it had written.
        if good:
            listings = read_avro_listings(self.spark, good).withColumn("seq", F.lit(None).cast("bigint"))
            service.listing_messages(listings).write.mode("overwrite").option("compression", "zstd").parquet(f"{self.log}/batch_id={batch_id}")
        if bad:
            (self.spark.createDataFrame(bad, "path string, problems string")
             .write.mode("overwrite").parquet(f"{self.work}/set_aside/batch_id={batch_id}"))

    def run(self) -> DataFrame:
        """Take in all files that no earlier run did, and return the messages published now."""
        before = self._published().agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
        files = (self.spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("recursiveFileLookup", "true")
                 .option("pathGlobFilter", "*.avro").option("maxFilesPerTrigger", str(FILES_PER_TRIGGER)).load(self.folder))
        service.await_all([files.select("path").writeStream.foreachBatch(self)
                           .option("checkpointLocation", f"{self.work}/checkpoint").trigger(availableNow=True).start()])
        return self._published().filter(F.col("batch_id") > before).drop("batch_id")

    def _published(self) -> DataFrame:
        return read_if_written(self.spark, self.log, f"{service.LISTING_LOG_SCHEMA}, batch_id int")

    def set_aside(self) -> DataFrame:
        """(path, problems) of all files that don't hold listings."""
        return read_if_written(self.spark, f"{self.work}/set_aside", "path string, problems string, batch_id int").drop("batch_id")
