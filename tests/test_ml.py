"""The fair-price model beats a leave-one-out group median and is reproducible."""

import os
from carflow.plans import streams
from tests.quality_checks import price_model_errors


def test_price_model_beats_group_median(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    pred = streams.price_prediction(spark, tables)
    listings = spark.read.parquet(os.path.join(tables, "car_listings.parquet"))
    assert pred.count() == listings.count()
    assert pred.filter("predicted_price <= 0 OR predicted_price IS NULL").count() == 0
    model_err, baseline_err = price_model_errors(listings, pred)
    assert model_err < baseline_err
    again = streams.price_prediction(spark, tables)
    assert sorted(again.collect()) == sorted(pred.collect())


def test_segments_cover_every_row(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    out = streams.listing_price_clusters(spark, tables)
    assert out.count() == spark.read.parquet(os.path.join(tables, "car_listings.parquet")).count()
    assert out.filter("segment IS NOT NULL").select("segment").distinct().count() > 1


def test_model_beats_baseline_on_later_listings(spark, data_root):
    row = streams.price_model_holdout(spark, os.path.join(data_root, "sf0.01")).first()
    assert row.n_train > 0 and row.n_test > 0
    assert row.model_median_abs_log_error < row.baseline_median_abs_log_error
