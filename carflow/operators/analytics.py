"""Price analytics over listing rows.

All group texts are raw (case, blanks and Unicode kept).  Aggregations rely
on Spark's partial (map-side) aggregation, so a hot brand costs no more
shuffle than a cold one.  Windows run only over already-aggregated rows
(one row per group or per distinct price), never over raw listing rows of a
group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carflow.functions.dates import parse_add_date, trimmed

# Asking-price bands: name and lower bound (inclusive); 'le_0' holds prices <= 0.
PRICE_BANDS: list[tuple[str, int]] = [
    ("le_0", None), ("lt_1k", 1), ("lt_5k", 1000), ("lt_10k", 5000),
    ("lt_25k", 10000), ("lt_50k", 25000), ("ge_50k", 50000),
]

GROUP = ["brand", "model", "year"]


def _exact_sum(col: str = "priceUsd"):
    return F.sum(F.col(col).cast("bigint"))


def brand_year_rollup(listings: DataFrame) -> DataFrame:
    """Counts and totals per (brand, year), per brand, and overall."""
    agg = (listings.rollup("brand", "year")
           .agg(F.count(F.lit(1)).alias("n_listings"), _exact_sum().cast("double").alias("total_cost"),
                F.grouping_id().alias("_g")))
    level = (F.when(F.col("_g") == 0, "brand_year").when(F.col("_g") == 1, "brand").otherwise("all"))
    return agg.select(level.alias("level"), "brand", "year", "n_listings", "total_cost")


def brand_share(listings: DataFrame) -> DataFrame:
    """Each brand's share of all listings and of the total asking price."""
    per = (listings.groupBy("brand")
           .agg(F.count(F.lit(1)).alias("n_listings"), _exact_sum().alias("_s")))
    totals = per.agg(F.sum("n_listings").alias("n"), F.sum("_s").alias("s"))
    all_n, all_s = totals.select("n").scalar(), totals.select("s").scalar()
    return per.select("brand", "n_listings", F.col("_s").cast("double").alias("total_cost"),
                      (F.col("n_listings") / all_n).alias("listing_share"),
                      (F.col("_s") / all_s).alias("cost_share"))


def price_band(col: str = "priceUsd"):
    p = F.col(col)
    expr = F.when(p <= 0, F.lit("le_0"))
    bands = PRICE_BANDS[1:]
    for (name, lo), nxt in zip(bands, bands[1:] + [(None, None)]):
        upper = nxt[1]
        expr = expr.when(p < upper, F.lit(name)) if upper is not None else expr.otherwise(F.lit(name))
    return expr


def price_band_counts(listings: DataFrame) -> DataFrame:
    per = listings.groupBy("brand", price_band().alias("band")).agg(F.count(F.lit(1)).alias("n_listings"))
    w = Window.partitionBy("brand")
    return per.withColumn("share", F.col("n_listings") / F.sum("n_listings").over(w))


def region_price_stats(listings: DataFrame) -> DataFrame:
    return (listings.groupBy("region", "location")
            .agg(F.count(F.lit(1)).alias("n_listings"), _exact_sum().alias("_s"),
                 F.min("priceUsd").cast("double").alias("min_cost"),
                 F.max("priceUsd").cast("double").alias("max_cost"),
                 F.count_distinct("brand").alias("n_brands"))
            .select("region", "location", "n_listings", (F.col("_s") / F.col("n_listings")).alias("avg_price"),
                    "min_cost", "max_cost", "n_brands"))


def fuel_gearbox_mix(listings: DataFrame) -> DataFrame:
    """Per (fuel, gearBox); a null gearbox is its own group."""
    return (listings.groupBy("fuel", "gearBox")
            .agg(F.count(F.lit(1)).alias("n_listings"), _exact_sum().alias("_s"),
                 F.avg("raceInt").alias("avg_mileage"))
            .select("fuel", "gearBox", "n_listings", (F.col("_s") / F.col("n_listings")).alias("avg_price"),
                    "avg_mileage"))


def distinct_ids_by_brand_year(listings: DataFrame) -> DataFrame:
    return (listings.groupBy("brand", "year")
            .agg(F.count(F.lit(1)).alias("n_listings"), F.count_distinct("id").alias("n_ids")))


def top_models_per_brand(listings: DataFrame, k: int = 5) -> DataFrame:
    """Per brand, models ranked by listing count; ties at the cut kept."""
    per = listings.groupBy("brand", "model").agg(F.count(F.lit(1)).alias("n_listings"))
    w = Window.partitionBy("brand").orderBy(F.desc("n_listings"))
    return (per.withColumn("rank", F.rank().over(w).cast("int"))
            .filter(F.col("rank") <= k))


def top_brand_years_by_total(listings: DataFrame, k: int = 10) -> DataFrame:
    """The k brand/year groups with the largest total price, ties kept.

    A ``rank() <= k`` filter is planned as a per-partition group limit before
    the single-partition ranking, so only k groups (plus ties) per partition
    leave their task.
    """
    per = (listings.groupBy("brand", "year")
           .agg(F.count(F.lit(1)).alias("n_listings"), _exact_sum().alias("_s")))
    w = Window.orderBy(F.desc("_s"))
    return (per.select("brand", "year", "n_listings", F.col("_s").cast("double").alias("total_cost"),
                       F.rank().over(w).cast("int").alias("rank"))
            .filter(F.col("rank") <= k))


def year_over_year_brand_price(listings: DataFrame) -> DataFrame:
    per = (listings.groupBy("brand", "year")
           .agg((_exact_sum() / F.count(F.lit(1))).alias("avg_price")))
    w = Window.partitionBy("brand").orderBy("year")
    return (per.withColumn("prev_year", F.lag("year").over(w))
            .withColumn("prev_avg_price", F.lag("avg_price").over(w))
            .withColumn("change", F.col("avg_price") - F.col("prev_avg_price")))


def posting_day(col: str = "addDate"):
    """UTC calendar day of a parsed posting date (the text's own date part)."""
    t = trimmed(col)
    parsed = parse_add_date(col)
    day = F.when(t.rlike(r"^\d{2}\."), F.to_date(F.substring(t, 1, 10), "dd.MM.yyyy")).otherwise(
        F.to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))
    return F.when(parsed.isNotNull(), day)


def daily_posting_counts(listings: DataFrame) -> DataFrame:
    return (listings.groupBy(posting_day().alias("day"), "brand")
            .agg(F.count(F.lit(1)).alias("n_listings"), F.count_distinct("id").alias("n_ids"),
                 _exact_sum().alias("_s"))
            .select("day", "brand", "n_listings", "n_ids", (F.col("_s") / F.col("n_listings")).alias("avg_price")))


def median_price_by_brand_model_year(listings: DataFrame) -> DataFrame:
    """Exact quartiles (linear interpolation) per brand, model and year."""
    q = F.percentile(F.col("priceUsd"), [0.25, 0.5, 0.75])
    return (listings.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n_listings"), q.alias("_q"))
            .select(*GROUP, "n_listings", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3")))


def price_outliers(listings: DataFrame, min_rows: int = 10, fence: float = 3.0) -> DataFrame:
    """Listings priced beyond q1 - fence*iqr or q3 + fence*iqr of their group."""
    stats = (listings.groupBy(*GROUP)
             .agg(F.count(F.lit(1)).alias("_n"), F.percentile(F.col("priceUsd"), [0.25, 0.75]).alias("_q"))
             .filter(F.col("_n") >= min_rows)
             .select(*GROUP, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3")))
    iqr = F.col("q3") - F.col("q1")
    side = (F.when(F.col("priceUsd") < F.col("q1") - fence * iqr, F.lit("low"))
            .when(F.col("priceUsd") > F.col("q3") + fence * iqr, F.lit("high")))
    return (listings.select("seq", *GROUP, "priceUsd").join(stats, on=GROUP, how="inner")
            .withColumn("side", side).filter(F.col("side").isNotNull())
            .select("seq", *GROUP, "priceUsd", "q1", "q3", "side"))


def price_percentile_in_group(listings: DataFrame) -> DataFrame:
    """Percent rank of each listing's price in its group.

    Counted over distinct prices: rows are first reduced to (group, price,
    count), a running sum over the distinct prices of a group gives the rows
    below each price, and the result is joined back to the listings.
    """
    per_price = listings.groupBy(*GROUP, "priceUsd").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*GROUP).orderBy("priceUsd")
    ranked = (per_price
              .withColumn("_below", F.coalesce(
                  F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn("n_in_group", F.sum("_c").over(Window.partitionBy(*GROUP)))
              .select(*GROUP, "priceUsd", "_below", "n_in_group"))
    pct = F.when(F.col("n_in_group") <= 1, F.lit(0.0)).otherwise(
        F.col("_below") / (F.col("n_in_group") - 1))
    return (listings.select("seq", *GROUP, "priceUsd")
            .join(ranked, on=[*GROUP, "priceUsd"], how="inner")
            .select("seq", F.col("n_in_group").cast("bigint"), pct.alias("pct_rank")))


def current_versions(listings: DataFrame, key: str = "id", order: str = "seq") -> DataFrame:
    """The row with the largest ``order`` per ``key``, plus ``n_versions`` (rows per key)."""
    cols = [c for c in listings.columns if c != key]
    latest = (listings.groupBy(key)
              .agg(F.max_by(F.struct(*cols), F.col(order)).alias("_r"), F.count(F.lit(1)).alias("n_versions")))
    return latest.select(key, *[F.col("_r." + c).alias(c) for c in cols], "n_versions")


def current_brand_year_totals(listings: DataFrame) -> DataFrame:
    cur = current_versions(listings.select("id", "seq", "brand", "year", "priceUsd"))
    return (cur.groupBy("brand", "year")
            .agg(F.count(F.lit(1)).alias("n_listings"), _exact_sum().cast("double").alias("total_cost"))
            .withColumn("avg_price", F.col("total_cost") / F.col("n_listings")))
