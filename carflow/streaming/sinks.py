"""Sinks for continuous queries.

* Results of the continuous queries use ``foreachBatch``: each micro-batch is written
  to ``batch_id=<n>`` with overwrite, so a micro-batch replayed after a crash
  replaces its own output instead of adding to it.  The current value of a
  key is the one in its highest batch.
* Reports write their lines as compressed text, one folder per micro-batch, and keep a
  Parquet copy with the record position for checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carflow.sources.tables import read_if_written


class BatchFolderSink:
    """``foreachBatch`` writer: one overwritten sub-folder per micro-batch."""

    def __init__(self, path: str, text_column: str | None = None, text_path: str | None = None):
        self.path = path
        self.text_column = text_column
        self.text_path = text_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = f"{self.path}/batch_id={batch_id}"
        batch.write.mode("overwrite").option("compression", "zstd").parquet(rows)
        if self.text_column and self.text_path:
            # Read back what was written, so that the micro-batch, state included, runs once.
            written = batch.sparkSession.read.schema(batch.schema).parquet(rows)
            written.select(self.text_column).write.mode("overwrite").option("compression", "gzip").text(f"{self.text_path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Everything a ``BatchFolderSink`` wrote, with its ``batch_id``; empty if nothing was written."""
    if schema is None:
        return spark.read.parquet(path)
    return read_if_written(spark, path, schema + ", batch_id int")


def latest_values(updates: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """The last value of each key of a changelog folder."""
    return updates.groupBy(key).agg(F.max_by(value, "batch_id").alias(value))
