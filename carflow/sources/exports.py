"""Listing file exports: strict typed reads, schema drift and merging.

The service's reader matches a file's fields to the listing schema by name,
skips fields the schema does not know and rejects a file that lacks any
schema field, nullable or not, because no field has a default.  A null in a
required field is an error.  These rules are applied with plain column
expressions, so the checks run inside the scan's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carflow.sources.schema import (
    FIELD_NAMES, FIELD_TYPES, LISTING_FIELDS, LISTING_SCHEMA, avro_reader_schema, spark_type_name)

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

_SCHEMA_TYPE_NAMES = {"int": "INT", "string": "STRING"}


class SchemaMismatchError(ValueError):
    """A file does not hold listings: a schema field is missing or mistyped."""


def schema_differences(schema: T.StructType) -> list[tuple[str, str, str | None, str | None]]:
    """(field, issue, file_type, schema_type) for every difference from the listing schema.

    Names are compared exactly (case counts); order and nullability are ignored.
    """
    file_types = {f.name: spark_type_name(f.dataType) for f in schema.fields}
    out = []
    for name, kind, _ in LISTING_FIELDS:
        want = _SCHEMA_TYPE_NAMES[kind]
        if name not in file_types:
            out.append((name, "missing", None, want))
        elif file_types[name] != want:
            out.append((name, "type", file_types[name], want))
    for f in schema.fields:
        if f.name not in FIELD_TYPES:
            out.append((f.name, "extra", file_types[f.name], None))
    return out


def check_listing_schema(schema: T.StructType) -> None:
    """Raise if a file cannot be read as listings: a missing or mistyped field."""
    problems = [(name, issue) for name, issue, _, _ in schema_differences(schema)
                if issue in ("missing", "type")]
    if problems:
        detail = ", ".join(f"{name} ({issue})" for name, issue in problems)
        raise SchemaMismatchError(f"file does not match the listing schema: {detail}")


def complete_listing(prefix: str = "", where: Column | None = None) -> Column:
    """A filter condition: true, or a failure of the job that names the first required field that is null."""
    missing = F.coalesce(*[F.when(F.col(prefix + name).isNull(), F.lit(name)) for name, _, nullable in LISTING_FIELDS
                           if not nullable])
    message = F.concat(F.lit("null in required listing field "), missing, where if where is not None else F.lit(""))
    return F.when(missing.isNull(), F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))


def scan_listings(df: DataFrame, keep: tuple[str, ...] = ("seq",), strict: bool = True) -> DataFrame:
    """Type a listing export: ``keep`` columns first, then the 21 fields by name.

    Other file columns are dropped.  Raises at plan time when a schema field is
    missing or has another type; with ``strict`` a null required field fails
    the job, whichever columns are read.
    """
    check_listing_schema(df.schema)
    kept = [F.col(c) for c in keep if c in df.columns]
    return (df.filter(complete_listing()) if strict else df).select(*kept, *FIELD_NAMES)


def drift_report(spark: SparkSession, tables: dict[str, T.StructType]) -> DataFrame:
    """One row per schema difference of each named table's file schema."""
    rows = []
    for table, schema in tables.items():
        for field, issue, file_type, schema_type in schema_differences(schema):
            rows.append((table, field, issue, file_type, schema_type))
    return spark.createDataFrame(
        rows, "table string, field string, issue string, file_type string, schema_type string")


def conform_to_listing(df: DataFrame, source: str, seq_col: str | None = "seq") -> DataFrame:
    """Fit an export with drift into the listing schema, leniently.

    Fields are matched by name; absent fields become null; unknown columns are
    dropped; values are cast to the schema type.  Used where a drifted export
    must be combined with others rather than rejected.
    """
    cols = [F.lit(source).alias("source"),
            (F.col(seq_col) if seq_col and seq_col in df.columns else F.lit(None)).cast("bigint").alias("seq")]
    for field in LISTING_SCHEMA.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_avro_listings(spark: SparkSession, path: str) -> DataFrame:
    """Read Avro listing files with the listing schema as the reader schema.

    Passing the reader schema makes a file that lacks a schema field an error,
    as a nullable field without a default cannot be filled in.
    """
    return (spark.read.format(AVRO_FORMAT)
            .option("avroSchema", avro_reader_schema())
            .load(path))


def stream_avro_listings(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Avro listing files arriving in a folder, as a stream, with the same strict reader schema."""
    reader = (spark.readStream.format(AVRO_FORMAT).schema(LISTING_SCHEMA)
              .option("avroSchema", avro_reader_schema()))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def write_avro_listings(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write listings with the listing schema's own types and nullability."""
    (df.select(*FIELD_NAMES).write.format(AVRO_FORMAT).option("avroSchema", avro_reader_schema())
     .mode(mode).save(path))
