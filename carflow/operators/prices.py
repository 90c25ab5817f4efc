"""The service's three price queries as batch operators, and their changelogs.

* year cost: every listing as (year, price); no aggregation.
* total cost: count and exact total price per brand and year.
* min/max cost: count, total, minimum and maximum per brand, model and year.

Counts and sums are 64-bit (the exact integer sum, cast to double only for
output), so results do not depend on row order.  The typed aggregates group
on the columns; the key/value forms group on the joined ``brand:model:year``
text, where ``("X:Y", "Z")`` and ``("X", "Y:Z")`` meet, as the log does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carflow.functions.text import (
    brand_model_year_key, brand_year_key, int_text, min_max_value, total_value)
from carflow.operators.prefix import Measure, running_aggregates


def year_prices(listings: DataFrame) -> DataFrame:
    return listings.select("seq", "year", "priceUsd")


def year_cost_messages(listings: DataFrame) -> DataFrame:
    """One year -> price message per listing, as plain decimal digits."""
    return listings.select("seq", int_text("year").alias("key"), int_text("priceUsd").alias("value"))


def _count_total(price: str = "priceUsd"):
    return [F.count(F.lit(1)).alias("n_listings"),
            F.sum(F.col(price).cast("bigint")).cast("double").alias("total_cost")]


def _min_max(price: str = "priceUsd"):
    return [F.min(price).cast("double").alias("min_cost"), F.max(price).cast("double").alias("max_cost")]


def brand_year_totals(listings: DataFrame) -> DataFrame:
    return listings.groupBy("brand", "year").agg(*_count_total())


def brand_year_totals_by_region(listings: DataFrame) -> DataFrame:
    """The total cost aggregate split by region: count and exact total per region, brand and year."""
    return listings.groupBy("region", "brand", "year").agg(*_count_total())


def brand_model_year_stats(listings: DataFrame) -> DataFrame:
    return listings.groupBy("brand", "model", "year").agg(*_count_total(), *_min_max())


def total_cost_messages(listings: DataFrame) -> DataFrame:
    """Final content of the total cost log: ``brand:year`` -> ``count:total``."""
    return (brand_year_totals(listings)
            .select(brand_year_key().alias("key"), total_value("n_listings", "total_cost").alias("value")))


def min_max_cost_messages(listings: DataFrame) -> DataFrame:
    """Final content of the min/max cost log, grouped on the joined key text."""
    return (listings.groupBy(brand_model_year_key().alias("key"))
            .agg(*_count_total(), *_min_max())
            .select("key", min_max_value("n_listings", "total_cost", "min_cost", "max_cost").alias("value")))


def total_cost_changelog(listings: DataFrame, chunks: int | None = None) -> DataFrame:
    """Per listing in arrival order, its key's running ``count:total`` just after it."""
    keyed = listings.select("seq", brand_year_key().alias("key"), F.col("priceUsd").cast("bigint").alias("p"))
    run = running_aggregates(keyed, ["key"], "seq",
                             [Measure("n", "count"), Measure("total", "sum", "p")], chunks=chunks)
    return run.select("seq", "key", total_value("n", "total").alias("value"))


def min_max_cost_changelog(listings: DataFrame, chunks: int | None = None) -> DataFrame:
    """Per listing in arrival order, its joined key's running ``count:total:min:max``."""
    keyed = listings.select("seq", brand_model_year_key().alias("key"),
                            F.col("priceUsd").cast("bigint").alias("p"))
    run = running_aggregates(keyed, ["key"], "seq",
                             [Measure("n", "count"), Measure("total", "sum", "p"),
                              Measure("lo", "min", "p"), Measure("hi", "max", "p")], chunks=chunks)
    return run.select("seq", "key", min_max_value("n", "total", "lo", "hi").alias("value"))


def avg_price_by_brand_year(listings: DataFrame) -> DataFrame:
    return (listings.groupBy("brand", "year")
            .agg(F.count(F.lit(1)).alias("n_listings"), F.sum(F.col("priceUsd").cast("bigint")).alias("_s"))
            .select("brand", "year", "n_listings", (F.col("_s") / F.col("n_listings")).alias("avg_price")))


def price_stats_by_year(listings: DataFrame) -> DataFrame:
    return (listings.groupBy("year")
            .agg(*_count_total(), *_min_max(),
                 F.stddev_pop("priceUsd").alias("std_price"))
            .withColumn("avg_price", F.col("total_cost") / F.col("n_listings"))
            .select("year", "n_listings", "total_cost", "min_cost", "max_cost", "avg_price", "std_price"))
