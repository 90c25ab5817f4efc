"""Approximate summaries with bounded memory per group.

* distinct ids per brand: HyperLogLog++ (``approx_count_distinct``), a few
  kilobytes per group whatever the group's size;
* median per group: Greenwald-Khanna quantile summaries
  (``percentile_approx``), which return a value that occurs in the group;
* heavy hitters: grouped counts with map-side combining, kept when they reach
  the support threshold;
* stratified sample: each row kept by a seeded hash of its identity, so the
  sample does not depend on partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carflow.functions.text import brand_year_key

# Relative standard deviation of the distinct-count sketch (about 2 kB of state per group).
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 1000


def approx_distinct_ids_by_brand(listings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return (listings.groupBy("brand")
            .agg(F.count(F.lit(1)).alias("n_listings"),
                 F.approx_count_distinct("id", rsd).cast("bigint").alias("approx_ids")))


def approx_median_price_by_brand_model_year(listings: DataFrame,
                                            accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    return (listings.groupBy("brand", "model", "year")
            .agg(F.count(F.lit(1)).alias("n_listings"),
                 F.percentile_approx("priceUsd", 0.5, accuracy).cast("int").alias("approx_median")))


def heavy_hitter_brand_years(listings: DataFrame, support: float = 0.01) -> DataFrame:
    """``brand:year`` keys holding at least ``support`` of all rows, with their counts."""
    counts = listings.groupBy(brand_year_key().alias("key")).agg(F.count(F.lit(1)).alias("approx_count"))
    total = counts.agg(F.sum("approx_count")).scalar()
    return counts.filter(F.col("approx_count") >= F.lit(support) * total)


def uniform_from_hash(*cols, seed: int = 0):
    """A deterministic pseudo-random number in [0, 1) from the columns and a seed."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def stratified_listing_sample(listings: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each row kept independently with probability ``fraction``, reproducibly by seed.

    Keeping rows at the same rate in every brand makes each brand's share of
    the sample match its share of the listings, small brands included.
    """
    keep = uniform_from_hash(F.col("seq"), F.col("brand"), seed=seed) < F.lit(fraction)
    return listings.filter(keep).select("seq", "brand", "priceUsd")
