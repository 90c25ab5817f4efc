"""The listing record schema.

A listing is a flat record of 21 fields.  Fourteen are required; seven may be
null.  The schema is declared, never inferred, and nullable fields have no
default: a file that lacks one of them does not hold listings.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 listing fields in record order, with their type and whether they may be null.
LISTING_FIELDS: list[tuple[str, str, bool]] = [
    ("id", "string", False),
    ("addDate", "string", False),
    ("brandId", "int", False),
    ("brand", "string", False),
    ("modelId", "int", False),
    ("model", "string", False),
    ("title", "string", False),
    ("desc", "string", True),
    ("priceUsd", "int", False),
    ("year", "int", False),
    ("link", "string", False),
    ("fuelId", "int", False),
    ("fuel", "string", False),
    ("gearBoxId", "int", True),
    ("gearBox", "string", True),
    ("driveId", "int", True),
    ("drive", "string", True),
    ("location", "string", False),
    ("region", "string", False),
    ("race", "string", True),
    ("raceInt", "int", True),
]

FIELD_NAMES: list[str] = [name for name, _, _ in LISTING_FIELDS]
REQUIRED_FIELDS: list[str] = [name for name, _, nullable in LISTING_FIELDS if not nullable]
NULLABLE_FIELDS: list[str] = [name for name, _, nullable in LISTING_FIELDS if nullable]
INT_FIELDS: list[str] = [name for name, kind, _ in LISTING_FIELDS if kind == "int"]
FIELD_TYPES: dict[str, str] = {name: kind for name, kind, _ in LISTING_FIELDS}

_SPARK_TYPES = {"string": T.StringType(), "int": T.IntegerType()}

LISTING_SCHEMA = T.StructType(
    [T.StructField(name, _SPARK_TYPES[kind], nullable) for name, kind, nullable in LISTING_FIELDS])

# The export table carries an arrival position ahead of the listing fields.
SEQ_LISTING_SCHEMA = T.StructType([T.StructField("seq", T.LongType(), False)] + LISTING_SCHEMA.fields)

# A message on a log, as a Kafka source returns it.
LOG_RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Topic names of the service.
MAIN_TOPIC = "MAIN_TOPIC"
YEAR_COST = "YEAR_COST"
TOTAL_COST = "TOTAL_COST"
MIN_MAX_COST = "MIN_MAX_COST"


def spark_type_name(dtype: T.DataType) -> str:
    """Type names as the schema reports use them (INT, STRING, BIGINT, ...)."""
    return dtype.simpleString().upper()


def avro_reader_schema() -> str:
    """The listing schema as an Avro record schema (nullable fields as [type, null])."""
    import json

    fields = []
    for name, kind, nullable in LISTING_FIELDS:
        fields.append({"name": name, "type": [kind, "null"] if nullable else kind})
    return json.dumps({"type": "record", "name": "Listing", "namespace": "carflow", "fields": fields})
