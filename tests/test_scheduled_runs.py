"""Runs on one work folder add up to one run over everything."""

import os

import pytest
from pyspark.sql import functions as F

from carflow.plans import streams


def test_runs_add_up_and_resume(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    found = streams.scheduled_runs(spark, tables).collect()
    assert {r.run for r in found} == {1, 2}
    latest = {}
    for r in sorted(found, key=lambda r: r.run):
        latest[r.topic, r.key, r.seq] = r.value
    whole = {(r.topic, r.key, r.seq): r.value for r in streams.full_run(spark, tables).collect()}
    assert latest == whole
    assert len([r for r in found if r.topic == "YEAR_COST"]) == len([k for k in whole if k[0] == "YEAR_COST"])


def test_price_queries_go_on_where_they_stopped(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    first = sorted(streams.total_cost_stream(spark, tables, str(tmp_path)).collect())
    updates = spark.read.parquet(str(tmp_path / "out")).count()
    assert sorted(streams.total_cost_stream(spark, tables, str(tmp_path)).collect()) == first
    assert spark.read.parquet(str(tmp_path / "out")).count() == updates


def test_a_run_after_a_crash_returns_what_was_published(spark, data_root, tmp_path, monkeypatch):
    listings = spark.read.parquet(os.path.join(data_root, "sf0.001", "car_listings.parquet"))
    half = listings.filter(F.crc32("source_file") % 2 == 0)

    def stop(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(streams, "_serve", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            streams.run_service(spark, half, str(tmp_path))
    found = streams.run_service(spark, listings, str(tmp_path)).filter("topic = 'YEAR_COST'")
    assert sorted(r.seq for r in found.collect()) == sorted(r.seq for r in listings.select("seq").collect())
    assert streams.run_service(spark, listings, str(tmp_path)).count() == 0
