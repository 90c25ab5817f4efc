"""Reading the service's tables from a folder.

A table ``name`` is the Parquet data at ``<tables_dir>/<name>.parquet``.
Batch reads go through ``spark.read.parquet`` so Catalyst prunes columns and
pushes filters into the scan.  Streaming reads name it by a pattern, as a file
stream source takes a plain path for a folder; so a table may be one file or a
folder of part files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one table."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one table; its schema comes from the file footer."""
    schema = read_table(spark, tables_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parque[t]")


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that a job writes later on: empty if its path doesn't exist; any other failure to read is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
