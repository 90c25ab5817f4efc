"""Jobs that compare asking prices: over time, by age and description, and with offers of like cars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carflow.operators import market
from carflow.operators.messages import clean_listing_messages
from carflow.session import new_work_dir
from carflow.sources.tables import read_table, stream_table
from carflow.streaming import log_streams, service


def brand_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each brand's asking prices move from month to month for like cars."""
    messages = clean_listing_messages(read_table(spark, tables_dir, "listing_topic"), f"{new_work_dir(spark, 'price-index')}/messages")
    return market.brand_price_index(messages)


def model_depreciation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of its value each car model keeps per year of age."""
    return market.model_depreciation(read_table(spark, tables_dir, "car_listings"))


def description_word_premiums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which words in sellers' descriptions go with higher or lower prices than like cars have."""
    return market.description_word_premiums(read_table(spark, tables_dir, "car_listings"))


def comparable_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many comparable cars are on offer beside each, their median price, and how many are cheaper."""
    return market.comparable_offers(read_table(spark, tables_dir, "car_listings"))


def stream_bargain_alerts(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Alerts to cars far below the market price, as their messages arrive on the log.

    A car at the same price alerts once, also over runs with the same ``work``
    folder.  Market prices are those of the first run there.
    """
    work = work or new_work_dir(spark, "bargains")
    prices, alerts = f"{work}/market", f"{work}/alerts"
    market.market_prices(read_table(spark, tables_dir, "car_listings")).write.mode("ignore").parquet(prices)
    validation = log_streams.validation(f"{work}/logs/VALIDATED")
    service.await_all([validation.start(stream_table(spark, tables_dir, "listing_topic"))])
    validated = log_streams.read_validated(spark, validation.path)
    found = market.bargains(log_streams.good(validated), spark.read.parquet(prices))
    alerted = (found.dropDuplicates(["id", *market.GROUP, "priceUsd"]).writeStream.format("parquet").option("path", alerts)
               .option("checkpointLocation", f"{work}/checkpoints/alerts").trigger(availableNow=True).start())
    service.await_all([alerted, log_streams.start_quarantine(validated, f"{work}/quarantine", f"{work}/checkpoints/quarantine")])
    return spark.read.schema(found.schema).parquet(alerts).select("id", *market.GROUP, "priceUsd", "market_price", F.col("n_market"))
