"""Approximate summaries stay within their stated error against exact counts."""

import math
import os

from pyspark.sql import functions as F

from carflow.plans import batch, streams


def _listings(spark, data_root, scale="sf0.01"):
    return spark.read.parquet(os.path.join(data_root, scale, "car_listings.parquet"))


def test_approx_distinct_ids_within_five_percent(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    got = {r.brand: r for r in batch.approx_distinct_ids_by_brand(spark, tables).collect()}
    exact = {r.brand: r for r in _listings(spark, data_root).groupBy("brand").agg(
        F.count("*").alias("n"), F.countDistinct("id").alias("d")).collect()}
    assert got.keys() == exact.keys()
    for brand, e in exact.items():
        g = got[brand]
        assert g.n_listings == e.n and g.approx_ids >= 1
        assert abs(g.approx_ids - e.d) <= 0.05 * e.d or e.d < 100


def test_approx_median_rank_error(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    med = batch.approx_median_price_by_brand_model_year(spark, tables)
    rows = _listings(spark, data_root).join(med, ["brand", "model", "year"])
    checks = rows.groupBy("brand", "model", "year", "n_listings", "approx_median").agg(
        F.sum((F.col("priceUsd") < F.col("approx_median")).cast("int")).alias("below"),
        F.sum((F.col("priceUsd") <= F.col("approx_median")).cast("int")).alias("at_most"),
        F.sum((F.col("priceUsd") == F.col("approx_median")).cast("int")).alias("hits")).collect()
    for r in checks:
        n = r.n_listings
        assert r.hits >= 1
        assert r.below <= 0.51 * n + 1 and r.at_most >= 0.49 * n - 1


def test_heavy_hitters_bounds(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    got = {r.key: r.approx_count for r in batch.heavy_hitter_brand_years(spark, tables).collect()}
    df = _listings(spark, data_root)
    n = df.count()
    exact = {r.k: r.c for r in df.groupBy(F.concat_ws(":", "brand", "year").alias("k")).agg(
        F.count("*").alias("c")).collect()}
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.005 * n:
            assert k not in got
    for k, c in got.items():
        assert abs(c - exact[k]) <= 0.001 * n


def test_stratified_sample_size_and_reproducibility(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    a = batch.stratified_listing_sample(spark, tables)
    b = batch.stratified_listing_sample(spark, tables)
    assert sorted(a.collect()) == sorted(b.collect())
    sizes = {r.brand: r.k for r in a.groupBy("brand").agg(F.count("*").alias("k")).collect()}
    for r in _listings(spark, data_root).groupBy("brand").agg(F.count("*").alias("n")).collect():
        k = sizes.get(r.brand, 0)
        assert abs(k - 0.01 * r.n) <= 3 * math.sqrt(0.0099 * r.n) + 1


def test_approx_hourly_keys(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    got = {r.window_start: r for r in streams.approx_hourly_distinct_keys(spark, tables).collect()}
    exact = {r.window_start: r for r in streams.hourly_message_counts(spark, tables).collect()}
    for ws, g in got.items():
        e = exact[ws]
        assert abs(g.approx_keys - e.n_distinct_keys) <= max(0.05 * e.n_distinct_keys, 1)
