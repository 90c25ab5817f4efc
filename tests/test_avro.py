"""Avro listing files: strict reads by field name with the listing reader schema."""

import pytest
from pyspark.sql import functions as F

from carflow.sources.exports import AVRO_FORMAT, read_avro_listings, write_avro_listings
from carflow.sources.schema import FIELD_NAMES
from tests.golden import listings_frame


def test_avro_round_trip(spark, tmp_path):
    df = listings_frame(spark).select(*FIELD_NAMES)
    path = str(tmp_path / "export.avro")
    write_avro_listings(df, path)
    assert sorted(read_avro_listings(spark, path).collect()) == sorted(df.collect())


def test_reordered_fields_and_extra_field_read_the_same(spark, tmp_path):
    df = listings_frame(spark).select(*FIELD_NAMES)
    path = str(tmp_path / "drifted.avro")
    (df.select(*reversed(FIELD_NAMES)).withColumn("viewCount", F.lit(7))
     .write.format(AVRO_FORMAT).save(path))
    assert sorted(read_avro_listings(spark, path).select(*FIELD_NAMES).collect()) == sorted(df.collect())


def test_missing_nullable_field_is_an_error(spark, tmp_path):
    path = str(tmp_path / "no_race_int.avro")
    listings_frame(spark).select(*[n for n in FIELD_NAMES if n != "raceInt"]).write.format(AVRO_FORMAT).save(path)
    with pytest.raises(Exception):
        read_avro_listings(spark, path).collect()


def test_avro_files_as_a_stream(spark, tmp_path):
    from carflow.sources.exports import stream_avro_listings
    from carflow.streaming.service import await_all

    df = listings_frame(spark).select(*FIELD_NAMES)
    inbox = str(tmp_path / "inbox")
    write_avro_listings(df.filter("year >= 2010"), inbox, mode="append")
    write_avro_listings(df.filter("year < 2010"), inbox, mode="append")
    out = str(tmp_path / "out")
    q = (stream_avro_listings(spark, inbox, max_files_per_trigger=1).writeStream.format("parquet")
         .option("path", out).option("checkpointLocation", str(tmp_path / "ckpt"))
         .trigger(availableNow=True).start())
    await_all([q])
    assert sorted(spark.read.parquet(out).select(*FIELD_NAMES).collect()) == sorted(df.collect())


def test_ingest_publishes_every_listing(spark, tmp_path):
    from carflow.plans.streams import ingest_avro_listings

    df = listings_frame(spark).select(*FIELD_NAMES)
    write_avro_listings(df.union(df.limit(1)), str(tmp_path / "export"))
    found = ingest_avro_listings(spark, str(tmp_path / "export"))
    assert sorted(found.select(*FIELD_NAMES).collect()) == sorted(df.union(df.limit(1)).collect())
    assert found.filter("key != id").count() == 0
