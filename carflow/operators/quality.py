"""Data-quality checks on listing exports.

Exports are dirty: ids are re-sent (identically or with a new price), brand
spellings vary in case and blanks, joined key texts collide, codes and names
disagree, mileage text and number drift apart and posting dates arrive late
or unparseable.  Each check is a grouped aggregate or a chunked running scan;
none sends all rows of a key to one task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carflow.functions.codec import listing_json
from carflow.functions.dates import add_date_format, parse_add_date, trimmed
from carflow.functions.text import brand_model_year_key
from carflow.operators.prefix import Measure, running_aggregates
from carflow.sources.schema import FIELD_NAMES

# Coded attributes of a listing: attribute name, id column, name column.
CODED_ATTRIBUTES: list[tuple[str, str, str]] = [
    ("brand", "brandId", "brand"),
    ("model", "modelId", "model"),
    ("fuel", "fuelId", "fuel"),
    ("gearbox", "gearBoxId", "gearBox"),
    ("drive", "driveId", "drive"),
]


@F.pandas_udf(T.StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """White space trimmed and Unicode full case folding applied (``'Straße '`` -> ``'strasse'``)."""
    return names.map(lambda s: None if s is None else s.strip().casefold())


def parse_add_dates(listings: DataFrame) -> DataFrame:
    return listings.select("seq", parse_add_date("addDate").alias("added_at"),
                           add_date_format("addDate").alias("format"))


def duplicate_listing_ids(listings: DataFrame) -> DataFrame:
    """Ids held by two or more rows, with their number of distinct versions and prices.

    A version is identified by the SHA-256 digest of the listing's JSON form
    (all 21 fields, nulls written out), so the shuffle carries 32 bytes per row
    instead of the whole listing with its long texts.
    """
    version = F.sha2(listing_json(), 256)
    per_version = (listings.groupBy("id", version.alias("_v"))
                   .agg(F.count(F.lit(1)).alias("_n"), F.min("seq").alias("_lo"), F.max("seq").alias("_hi"),
                        F.first("priceUsd").alias("_p")))
    per_id = (per_version.groupBy("id")
              .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"),
                   F.count_distinct("_p").alias("n_prices"),
                   F.min("_lo").alias("first_seq"), F.max("_hi").alias("last_seq")))
    return per_id.filter(F.col("n_rows") >= 2).select(
        "id", F.col("n_rows").cast("bigint"), "n_versions", "n_prices", "first_seq", "last_seq")


def reprice_events(listings: DataFrame) -> DataFrame:
    """Each re-send of an id whose price differs from the previous row of that id."""
    arrivals = Window.partitionBy("id").orderBy("seq")
    prev = (listings.select("id", "seq", "priceUsd").withColumn("prev_seq", F.lag("seq").over(arrivals))
            .withColumn("old_price", F.lag("priceUsd").over(arrivals)))
    change = F.col("priceUsd").cast("bigint") - F.col("old_price").cast("bigint")
    return (prev.filter(F.col("prev_seq").isNotNull() & (F.col("priceUsd") != F.col("old_price")))
            .select("id", "seq", "prev_seq", "old_price", F.col("priceUsd").alias("new_price"),
                    change.alias("change"),
                    F.when(F.col("old_price") != 0, change / F.col("old_price")).alias("change_pct")))


def brand_norms(listings: DataFrame) -> DataFrame:
    """Distinct raw brand texts with their folded form (the UDF sees each text once)."""
    return listings.select("brand").distinct().withColumn("norm", fold_name("brand"))


def brand_name_variants(listings: DataFrame) -> DataFrame:
    """Brand spellings that differ only in case or surrounding blanks."""
    per_brand = listings.groupBy("brand").agg(F.count(F.lit(1)).alias("_n"),
                                              F.collect_set("brandId").alias("_ids"))
    folded = per_brand.join(brand_norms(listings), on="brand")
    out = (folded.groupBy("norm")
           .agg(F.sort_array(F.collect_list("brand")).alias("variants"),
                F.sum("_n").alias("n_listings"),
                F.size(F.array_distinct(F.flatten(F.collect_list("_ids")))).cast("bigint").alias("n_brand_ids")))
    return out.filter(F.size("variants") >= 2)


def group_key_collisions(listings: DataFrame) -> DataFrame:
    """Joined ``brand:model:year`` texts produced by more than one (brand, model) pair."""
    pairs = (listings.groupBy(brand_model_year_key().alias("key"), "brand", "model")
             .agg(F.count(F.lit(1)).alias("_n")))
    out = (pairs.groupBy("key")
           .agg(F.count(F.lit(1)).alias("n_pairs"),
                F.sort_array(F.collect_list(F.struct("brand", "model"))).alias("pairs"),
                F.sum("_n").cast("bigint").alias("n_listings")))
    return out.filter(F.col("n_pairs") >= 2)


def code_name_conflicts(listings: DataFrame) -> DataFrame:
    """(id, name) pairs of coded attributes that are not one to one."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(attr).alias("attribute"), F.col(id_col).cast("int").alias("id"),
                 F.col(name_col).alias("name"))
        for attr, id_col, name_col in CODED_ATTRIBUTES]))
    flat = listings.select(pairs.alias("_p")).select("_p.*").filter(
        F.col("id").isNotNull() & F.col("name").isNotNull())
    per = flat.groupBy("attribute", "id", "name").agg(F.count(F.lit(1)).alias("n_listings"))
    by_id = Window.partitionBy("attribute", "id")
    by_name = Window.partitionBy("attribute", "name")
    return (per.withColumn("_names", F.count(F.lit(1)).over(by_id))
            .withColumn("_ids", F.count(F.lit(1)).over(by_name))
            .filter((F.col("_names") >= 2) | (F.col("_ids") >= 2))
            .select("attribute", "id", "name", "n_listings"))


def model_catalog(listings: DataFrame) -> DataFrame:
    return (listings.groupBy("brandId", "brand", "modelId", "model")
            .agg(F.count(F.lit(1)).alias("n_listings"), F.min("seq").alias("first_seq"),
                 F.max("seq").alias("last_seq"), F.min("year").alias("min_year"), F.max("year").alias("max_year")))


def mileage_mismatches(listings: DataFrame) -> DataFrame:
    """Rows whose mileage text and number disagree, or where only one is given."""
    digits = F.regexp_extract(trimmed("race"), r"^([0-9]+)", 1)
    lead_text = F.when(F.col("race").isNotNull() & (digits != ""), F.regexp_replace(digits, r"^0+(?=[0-9])", ""))
    one_missing = F.col("race").isNull() != F.col("raceInt").isNull()
    both = F.col("race").isNotNull() & F.col("raceInt").isNotNull()
    differs = both & (lead_text.isNull() | (lead_text != F.col("raceInt").cast("string")))
    problem = F.when(one_missing, F.lit("one_missing")).when(differs, F.lit("differs"))
    return (listings.select("seq", "race", "raceInt", problem.alias("problem"))
            .filter(F.col("problem").isNotNull()))


def late_listings(listings: DataFrame, hours: float = 24.0, chunks: int | None = None) -> DataFrame:
    """Rows posted more than ``hours`` before the latest posting time seen in earlier arrivals."""
    dated = (listings.select("seq", "id", parse_add_date("addDate").alias("added_at"))
             .filter(F.col("added_at").isNotNull()))
    run = running_aggregates(dated, [], "seq", [Measure("max_before", "max", "added_at")],
                             inclusive=False, chunks=chunks)
    behind = (F.unix_micros("max_before") - F.unix_micros("added_at")) / F.lit(3_600_000_000.0)
    return (run.withColumn("behind_hours", behind)
            .filter(F.col("behind_hours") > hours)
            .select("seq", "id", "added_at", "max_before", "behind_hours"))


def listing_counts_by_arrival_file(listings: DataFrame) -> DataFrame:
    """Per arriving file: rows, ids, ids seen in earlier files, unparseable posting dates."""
    per_file = (listings.groupBy("source_file")
                .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                     F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_ids"),
                     F.sum(F.when(parse_add_date("addDate").isNull(), 1).otherwise(0)).cast("bigint")
                     .alias("n_bad_dates")))
    pairs = listings.groupBy("source_file", "id").agg(F.min("seq").alias("_file_first"))
    pairs = pairs.join(per_file.select("source_file", "first_seq"), on="source_file")
    first_file = F.min("first_seq").over(Window.partitionBy("id"))
    seen = (pairs.withColumn("_earliest", first_file)
            .filter(F.col("first_seq") > F.col("_earliest"))
            .groupBy("source_file").agg(F.count(F.lit(1)).alias("n_seen_before")))
    return (per_file.join(seen, on="source_file", how="left")
            .select("source_file", "first_seq", "last_seq", "n_rows", "n_ids",
                    F.coalesce("n_seen_before", F.lit(0)).cast("bigint").alias("n_seen_before"),
                    "n_bad_dates"))


def required_field_violations(export: DataFrame) -> DataFrame:
    """Records with a null in a required field the file has; ``null_fields`` in schema order."""
    from carflow.sources.schema import REQUIRED_FIELDS

    present = [f for f in REQUIRED_FIELDS if f in export.columns]
    nulls = F.filter(F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in present]), lambda x: x.isNotNull())
    return (export.select("id" if "id" in export.columns else F.lit(None).cast("string").alias("id"),
                          nulls.alias("null_fields"))
            .filter(F.size("null_fields") > 0))
