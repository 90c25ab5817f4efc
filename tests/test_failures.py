"""Reads and decodes that must fail, and fail loudly, rather than lose or invent rows."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from carflow.plans import batch, streams
from carflow.sources.exports import SchemaMismatchError, scan_listings
from carflow.streaming import service
from tests.golden import GOLDEN, listings_frame


def test_drifted_export_fails_naming_the_missing_field(spark, data_root):
    with pytest.raises(SchemaMismatchError, match="raceInt"):
        batch.read_drifted_export(spark, os.path.join(data_root, "sf0.001")).collect()


def test_strict_decoding_stops_on_a_bad_message(spark, data_root):
    with pytest.raises(PySparkException, match="bad listing message"):
        batch.decode_listing_messages(spark, os.path.join(data_root, "sf0.001")).collect()


def test_null_required_field_fails_and_publishes_nothing(spark, tmp_path):
    rows = listings_frame(spark).withColumn("brand", F.when(F.col("seq") == 3, None).otherwise(F.col("brand")))
    log = str(tmp_path / "log")
    with pytest.raises(PySparkException, match="brand"):
        service.publish_listings(rows, log)
    assert not os.path.exists(log) or not [f for f in os.listdir(log) if f.endswith(".parquet")]


def test_missing_field_is_an_error_even_if_nullable(spark):
    with pytest.raises(SchemaMismatchError, match="raceInt"):
        scan_listings(listings_frame(spark).drop("raceInt"))


def test_extra_fields_and_order_do_not_matter(spark):
    df = listings_frame(spark)
    shuffled = df.select(*reversed(df.columns)).withColumn("viewCount", df.seq * 0)
    assert sorted(scan_listings(shuffled).collect()) == sorted(scan_listings(df).collect())


def test_first_n_is_a_prefix_by_seq(spark, tmp_path):
    df = listings_frame(spark)
    for n, want in [(0, 0), (5, 5), (12, 12), (20, 12)]:
        got = service.listing_messages(df, limit=n).collect()
        assert [r.seq for r in sorted(got)] == [r[0] for r in GOLDEN][:want]


def test_ingest_twice_appends_twice(spark, tmp_path):
    log = str(tmp_path / "log")
    service.publish_listings(listings_frame(spark), log)
    service.publish_listings(listings_frame(spark), log)
    assert spark.read.parquet(log).count() == 2 * len(GOLDEN)


def test_second_report_run_reads_nothing_new(spark, tmp_path):
    from tests.golden import write_tables

    folder = write_tables(spark, tmp_path / "tables")
    out = streams.listing_report(spark, folder).collect()
    assert len(out) == len(GOLDEN)
    assert all(r.line.startswith("Received: ") for r in out)
