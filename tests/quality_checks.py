"""Checks of learned and approximate results that have no exact answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def price_model_errors(listings: DataFrame, predictions: DataFrame) -> tuple[float, float]:
    """(model, baseline) median |ln(predicted / price)| over training rows whose group has another row.

    The baseline predicts the median price of the row's brand/model/year group
    computed without the row itself.
    """
    w = Window.partitionBy("id").orderBy(F.desc("seq"))
    cur = (listings.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
           .filter((F.col("priceUsd") >= 100) & (F.col("priceUsd") < 2147483647) & F.col("year").between(1950, 2026)))
    g = ["brand", "model", "year"]
    rows = cur.select("seq", *g, "priceUsd")
    # Leave-one-out median: median of the other rows of the group.
    pairs = (rows.alias("a").join(rows.alias("b"), on=g)
             .filter(F.col("a.seq") != F.col("b.seq"))
             .groupBy(F.col("a.seq").alias("seq"))
             .agg(F.percentile(F.col("b.priceUsd"), 0.5).alias("loo_median")))
    joined = (rows.join(pairs, on="seq").join(predictions, on="seq")
              .select(F.abs(F.log(F.col("predicted_price") / F.col("priceUsd"))).alias("m"),
                      F.abs(F.log(F.col("loo_median") / F.col("priceUsd"))).alias("b")))
    r = joined.agg(F.percentile("m", 0.5), F.percentile("b", 0.5)).first()
    return float(r[0]), float(r[1])
