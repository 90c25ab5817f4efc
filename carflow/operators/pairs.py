"""Likely reposts: different listing ids describing the same car at nearly the same price.

Two current listings match when brand, model, year, city and mileage are
equal and their prices are both positive and within 1% of the larger.  The
pairs are found with an equi-join on the car attributes plus a logarithmic
price band: bands are as wide as the 1% ratio, so a matching pair lies in the
same or adjacent band.  Each row probes its own band and the next one, so
only near-price candidates meet; the exact 1% test is then done in integers.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carflow.operators.analytics import current_versions

SAME_CAR = ["brand", "model", "year", "location", "raceInt"]


def similar_listing_pairs(listings: DataFrame, tolerance: float = 0.01) -> DataFrame:
    cur = current_versions(listings.select("id", "seq", *SAME_CAR, "priceUsd"))
    width = -math.log(1.0 - tolerance) * (1 + 1e-9)
    cand = (cur.filter(F.col("raceInt").isNotNull() & (F.col("priceUsd") > 0))
            .withColumn("band", F.floor(F.log(F.col("priceUsd").cast("double")) / F.lit(width)).cast("bigint")))
    left = cand.select(*[F.col(c).alias("l_" + c) for c in ["id", "priceUsd", "band", *SAME_CAR]]).withColumn(
        "probe", F.explode(F.array(F.col("l_band"), F.col("l_band") + 1)))
    right = cand.select(*[F.col(c).alias("r_" + c) for c in ["id", "priceUsd", "band", *SAME_CAR]])
    cond = [F.col("probe") == F.col("r_band")] + [F.col("l_" + c) == F.col("r_" + c) for c in SAME_CAR]
    joined = left.join(right, on=cond, how="inner")
    once = ((F.col("probe") == F.col("l_band")) & (F.col("l_id") < F.col("r_id"))) | (F.col("probe") != F.col("l_band"))
    lp, rp = F.col("l_priceUsd").cast("bigint"), F.col("r_priceUsd").cast("bigint")
    close = F.abs(lp - rp) * F.lit(int(round(1 / tolerance))) <= F.greatest(lp, rp)
    matched = joined.filter(once & close & (F.col("l_id") != F.col("r_id")))
    a_first = F.col("l_id") < F.col("r_id")
    return matched.select(
        F.when(a_first, F.col("l_id")).otherwise(F.col("r_id")).alias("id_a"),
        F.when(a_first, F.col("r_id")).otherwise(F.col("l_id")).alias("id_b"),
        F.when(a_first, F.col("l_priceUsd")).otherwise(F.col("r_priceUsd")).alias("price_a"),
        F.when(a_first, F.col("r_priceUsd")).otherwise(F.col("l_priceUsd")).alias("price_b"))
