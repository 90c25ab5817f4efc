"""Listing messages: encoding a listing as JSON and checking decoded ones.

A message value is a JSON object of the 21 listing fields by schema name,
nulls written as ``null`` and ints as JSON integers.  Decoding from a log
that others write must classify every bad record instead of guessing, so the
value is parsed once into a VARIANT and each field's JSON type is inspected.
All of it runs as built-in expressions inside the JVM.

A record is bad, by the first rule that applies:

``null_value``     the value is null
``not_json``       not UTF-8 text of a JSON object
``missing_field``  a listing field is absent (names are case sensitive)
``null_required``  a required field is JSON null
``wrong_type``     an int field that is not a JSON integer within 32 bits,
                   or a text field that is not a JSON string
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carflow.sources.schema import FIELD_NAMES, LISTING_FIELDS, LISTING_SCHEMA

REASONS = ["null_value", "not_json", "missing_field", "null_required", "wrong_type"]


def listing_json(prefix: str = "") -> Column:
    """The listing as a JSON object of its 21 fields in schema order, nulls kept."""
    return F.to_json(F.struct(*[F.col(prefix + name).alias(name) for name in FIELD_NAMES]),
                     {"ignoreNullFields": "false"})


def decode_trusted(value: Column) -> Column:
    """Decode a value this package wrote: a struct of the 21 typed fields."""
    return F.from_json(value, LISTING_SCHEMA, {"mode": "FAILFAST"})


def _path(name: str) -> str:
    return f"$.{name}"


def _field_status(item: Column, vtype: Column, kind: str, nullable: bool) -> Column:
    """One word per field: missing, nullreq (null in a required field), badtype or ok."""
    if kind == "int":
        good = (vtype == "BIGINT") & F.try_variant_get(item, "$", "int").isNotNull()
    else:
        good = vtype == "STRING"
    return (F.when(vtype.isNull(), F.lit("missing"))
            .when(vtype == "VOID", F.lit("ok" if nullable else "nullreq"))
            .when(good, F.lit("ok"))
            .otherwise(F.lit("badtype")))


def inspect_messages(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``reason``, ``field`` and the 21 typed fields to a frame of binary messages.

    ``reason`` is null for a good record.  For a bad record the typed fields
    are null.  The JSON text is parsed once into a VARIANT; each field gets a
    status word, and the first offending field in schema order is found with
    ``array_position`` over the statuses.

    The classification is emitted through a one-row ``inline`` generator:
    filters on ``reason`` then stay above it instead of being pushed down
    and re-evaluating the per-field checks inside the filter.
    """
    # The parser stops at the end of the first value.  So the value is put into an object and into a list whose
    # last items are only reached if nothing else follows it; no other text can go on like both.
    text = F.col(value_col).cast("string")
    whole = F.expr(f"is_valid_utf8(CAST(`{value_col}` AS STRING))")
    parsed = df.withColumn("_w", F.when(whole, F.try_parse_json(F.concat(F.lit('{"m":'), text, F.lit(',"end":0}')))))
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))
    alone = (F.try_variant_get("_w", "$.end", "int") == 0) & (F.try_variant_get(listed, "$[1]", "int") == 0)
    parsed = parsed.withColumn("_v", F.when(alone, F.variant_get("_w", "$.m", "variant")))
    v = F.col("_v")
    # Each field's value and JSON type are computed once, in their own projections.
    items = parsed.select(*df.columns, F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
                          .alias("_obj"),
                          *[F.variant_get(v, _path(name), "variant").alias("_i_" + name) for name in FIELD_NAMES])
    typed = items.select(*df.columns, "_obj",
                         *[F.col("_i_" + name) for name in FIELD_NAMES],
                         *[F.schema_of_variant(F.col("_i_" + name)).alias("_t_" + name) for name in FIELD_NAMES])
    statuses = F.array(*[_field_status(F.col("_i_" + name), F.col("_t_" + name), kind, nullable)
                         for name, kind, nullable in LISTING_FIELDS])
    values = [F.try_variant_get(F.col("_i_" + name), "$", kind).alias(name) for name, kind, _ in LISTING_FIELDS]
    checked = typed.select(*df.columns, "_obj", F.when(F.col("_obj"), statuses).alias("_st"), *values)
    names = F.array(*[F.lit(name) for name in FIELD_NAMES])

    def first(word: str) -> Column:
        return F.array_position(F.col("_st"), F.lit(word))

    reason = (F.when(F.col(value_col).isNull(), F.lit("null_value"))
              .when(~F.col("_obj"), F.lit("not_json"))
              .when(first("missing") > 0, F.lit("missing_field"))
              .when(first("nullreq") > 0, F.lit("null_required"))
              .when(first("badtype") > 0, F.lit("wrong_type")))
    position = (F.when(first("missing") > 0, first("missing"))
                .when(first("nullreq") > 0, first("nullreq"))
                .when(first("badtype") > 0, first("badtype")))
    field = F.when(position.isNotNull(), F.element_at(names, position.cast("int")))
    # Reason and field are computed in a projection, where repeated parts are
    # evaluated once; the generator below only wraps plain columns.
    decided = checked.select(*df.columns, reason.alias("_reason"), field.alias("_field"), *FIELD_NAMES)
    good = F.col("_reason").isNull()
    classified = F.struct(F.col("_reason").alias("reason"), F.col("_field").alias("field"),
                          *[F.when(good, F.col(name)).alias(name) for name in FIELD_NAMES])
    return decided.select(*df.columns, F.inline(F.array(classified)))
