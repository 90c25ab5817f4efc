"""What cars are worth: prices of like cars compared over time, age, words and offers.

Like cars share brand, model and model year, as exact text.  Prices are compared
by their logarithm, so that a tenth less counts the same for cheap and dear cars.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carflow.functions.dates import utc_day
from carflow.operators.analytics import current_versions

GROUP = ["brand", "model", "year"]
LEAST_PRICE, NO_PRICE = 100, 2147483647  # below, and from the second on, a price is a placeholder

YEARS_APART, MILEAGE_APART = 1, 20  # of comparable offers; mileage in thousands of km
MILEAGE_BAND = 100  # mileages whose offers one task compares


def real_price() -> Column:
    return (F.col("priceUsd") >= LEAST_PRICE) & (F.col("priceUsd") < NO_PRICE)


def _log_price() -> Column:
    return F.log(F.col("priceUsd").cast("double"))


def current_offers(listings: DataFrame, *columns: str) -> DataFrame:
    """The current version of each listing id, if its price is real."""
    return current_versions(listings.select("id", "seq", "priceUsd", *columns)).filter(real_price())


def brand_price_index(messages: DataFrame) -> DataFrame:
    """Per brand and UTC month: listings, and 100 times the geometric mean of their prices relative to like cars.

    A price is compared with those of its group over all months, so a changing
    mix of models and years doesn't move the index.  Groups seen in one month
    only have nothing to be compared with and are left out.
    """
    month = F.trunc(utc_day(), "month").alias("month")
    monthly = messages.filter(real_price()).groupBy(*GROUP, month).agg(
        F.count(F.lit(1)).alias("n"), F.sum(_log_price()).alias("logs"))
    group = Window.partitionBy(*GROUP)  # a row for each month
    compared = (monthly.withColumn("months", F.count(F.lit(1)).over(group)).filter("months > 1")
                .withColumn("usual", F.sum("logs").over(group) / F.sum("n").over(group)))
    return compared.groupBy("brand", "month").agg(
        F.sum("n").alias("n_listings"), (100 * F.exp(F.sum(F.expr("logs - n * usual")) / F.sum("n"))).alias("price_index"))


def model_depreciation(listings: DataFrame) -> DataFrame:
    """Per brand and model: the share of its price that a car keeps when it is a year older.

    It follows from the slope of a line through the logarithms of prices over
    model years, and is null if all cars are of one year.
    """
    cars = current_offers(listings, *GROUP).filter(F.col("year").between(1950, 2026))
    age = F.col("year") - 2000  # small numbers keep the sums exact
    found = cars.groupBy("brand", "model").agg(
        F.count(F.lit(1)).alias("n_listings"), F.count_distinct("year").alias("n_years"),
        F.regr_slope(_log_price(), age.cast("double")).alias("slope"))
    return found.select("brand", "model", "n_listings", "n_years",
                        F.when(F.col("n_years") > 1, F.exp(-F.col("slope"))).alias("value_kept"))


def description_word_premiums(listings: DataFrame) -> DataFrame:
    """Per word of sellers' descriptions: listings with it, and their price level, 100 being that of like cars."""
    offers = current_offers(listings, *GROUP, "desc")
    usual = (offers.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n"), F.avg(_log_price()).alias("usual"))
             .filter("n > 1").drop("n"))
    words = F.array_distinct(F.transform(F.regexp_extract_all("desc", F.lit(r"\p{L}+"), F.lit(0)), F.lower))
    compared = offers.join(usual, GROUP).select(F.explode(words).alias("word"), (_log_price() - F.col("usual")).alias("above"))
    return compared.groupBy("word").agg(F.count(F.lit(1)).alias("n_listings"), (100 * F.exp(F.avg("above"))).alias("price_level"))


def market_prices(listings: DataFrame, least: int = 5) -> DataFrame:
    """The median price of like cars on offer, where there are at least ``least``."""
    found = current_offers(listings, *GROUP).groupBy(*GROUP).agg(
        F.percentile("priceUsd", F.lit(0.5)).alias("market_price"), F.count(F.lit(1)).alias("n_market"))
    return found.filter(F.col("n_market") >= least)


def bargains(messages: DataFrame, market: DataFrame, percent: int = 70) -> DataFrame:
    """Listings at ``percent`` of the market price or less, in batch or as a stream."""
    cheap = (F.col("priceUsd") >= LEAST_PRICE) & (100 * F.col("priceUsd").cast("bigint") <= percent * F.col("market_price"))
    return messages.join(market, GROUP).filter(cheap).select("id", *GROUP, "priceUsd", "market_price", "n_market")


def comparable_offers(listings: DataFrame) -> DataFrame:
    """Per current offer with a mileage: how many comparable ones there are, their median price, and the cheaper ones.

    Comparable are offers of the same brand and model, at most a year and
    20,000 km apart.  Offers aren't paired, as a common model would give the
    square of its number.  Equal offers are summed up first.  The sums of a
    model are then dealt out by bands of mileage, each with the margin that its
    offers are compared with, so a sum goes to two bands at most.
    """
    offers = current_offers(listings, *GROUP, "raceInt").dropna(subset=[*GROUP, "raceInt"])
    # 64 bits, as neighbours of the largest numbers would else overflow.
    offers = offers.withColumns({c: F.col(c).cast("bigint") for c in ("year", "raceInt")})
    car = [*GROUP, "raceInt", "priceUsd"]
    first, last = (F.floor((F.col("raceInt") + apart) / MILEAGE_BAND) for apart in (-MILEAGE_APART, MILEAGE_APART))
    sums = offers.groupBy(*car).agg(F.count(F.lit(1)).alias("n")).withColumn("band", F.explode(F.sequence(first, last)))
    found = sums.groupBy("brand", "model", "band").applyInArrow(_compared_in_band, (
        "brand string, model string, year bigint, raceInt bigint, priceUsd int, "
        "n_comparable bigint, median_price double, n_cheaper bigint"))
    return offers.join(found, car).select("id", "priceUsd", "n_comparable", "median_price", "n_cheaper")


def _compared_in_band(sums: pa.Table) -> pa.Table:
    """Compares the cars of a band of mileage with those around them; the margins of the band are only compared with."""
    sums = sums.sort_by([("raceInt", "ascending")])
    year, miles, n = (sums[c].to_numpy() for c in ("year", "raceInt", "n"))
    prices, price = np.unique(sums["priceUsd"].to_numpy(), return_inverse=True)
    own = miles // MILEAGE_BAND == sums["band"][0].as_py()
    rows, results = [np.zeros(0, np.int64)], [np.zeros((4, 0), np.int64)]
    for y in np.unique(year[own]):
        near = np.flatnonzero(abs(year - y) <= YEARS_APART)
        mine = np.flatnonzero(own & (year == y))
        at, begins = np.unique(miles[mine], return_index=True)
        lows, highs = np.searchsorted(miles[near], at - MILEAGE_APART), np.searchsorted(miles[near], at + MILEAGE_APART, "right")
        # The offers at each price within reach, which moves on with the mileage.
        offered, low, high = np.zeros(len(prices), np.int64), 0, 0
        for cars, new_low, new_high in zip(np.split(mine, begins[1:]), lows, highs, strict=True):
            np.add.at(offered, price[near[high:new_high]], n[near[high:new_high]])
            np.subtract.at(offered, price[near[low:new_low]], n[near[low:new_low]])
            low, high = new_low, new_high
            upto = np.cumsum(offered)
            below = upto[price[cars]] - offered[price[cars]]
            # Without the offer itself, the middle prices have these ranks; those from its own rank on move up by one.
            middle = [prices[np.searchsorted(upto, np.minimum(rank + (rank > below), upto[-1]))] for rank in (upto[-1] // 2, (upto[-1] + 1) // 2)]
            rows.append(cars)
            results.append(np.stack([np.full(len(cars), upto[-1] - 1), *middle, below]))
    others, a, b, below = np.concatenate(results, axis=1)
    return (sums.select(["brand", "model", "year", "raceInt", "priceUsd"]).take(np.concatenate(rows))
            .append_column("n_comparable", pa.array(others))
            .append_column("median_price", pa.array((a + b) / 2, mask=others == 0))
            .append_column("n_cheaper", pa.array(below)))
