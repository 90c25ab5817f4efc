"""Bad input is classified or stops a job; it is never dropped without a word.  All broken rows are made up here."""

import json
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from carflow.operators import logs, quality
from carflow.sources.exports import scan_listings
from carflow.sources.schema import TOTAL_COST
from carflow.sources.tables import stream_table
from carflow.streaming import service
from carflow.streaming.keyed import KeyedTable
from tests.golden import listings_frame

LOG = "topic string, partition int, offset long, timestamp timestamp, timestampType int, key binary, value binary"


def message_log(spark, values):
    return spark.createDataFrame([("MAIN_TOPIC", 0, k, None, 0, b"k", v) for k, v in enumerate(values)], LOG)


def good_message(spark):
    return service.listing_messages(listings_frame(spark)).first().value


def test_null_required_fields_fail_whatever_is_read(spark):
    broken = listings_frame(spark).withColumn("title", F.when(F.col("seq") > 3, F.col("title")))
    for read in (lambda df: df.count(), lambda df: df.select("priceUsd").collect()):
        with pytest.raises(PySparkException, match="title"):
            read(scan_listings(broken))


def test_streams_stop_at_a_message_without_a_required_field(spark, tmp_path):
    value = json.loads(good_message(spark))
    del value["title"]
    spark.createDataFrame([(1, "k", json.dumps(value))], service.LISTING_LOG_SCHEMA).write.parquet(f"{tmp_path}/log")
    query = service.start_total_cost(spark, f"{tmp_path}/log", f"{tmp_path}/out", f"{tmp_path}/ckpt")
    with pytest.raises(PySparkException, match="title at seq 1"):
        service.await_all([query])


def test_cost_values_that_are_no_numbers(spark):
    values = ["1:2.0", "1:abc", "1:", "1:2.0\n", "1\n:2.0", ":", "", "1:1e999", "0:1.0", "1:2:3"]
    rows = [(TOTAL_COST, 0, k, None, 0, b"a:1", v.encode()) for k, v in enumerate(values)]
    found = logs.parse_cost_values(spark.createDataFrame(rows, LOG)).collect()
    assert {r.offset for r in found if r.valid} == {0}
    assert all(r.total_cost is None and r.n_listings is None for r in found if not r.valid)
    audit = logs.changelog_audit(spark.createDataFrame(rows, LOG)).collect()
    assert {r.offset for r in audit if r.problem == "unparsable"} == set(range(1, len(values)))


def test_streams_read_files_and_folders(spark, tmp_path, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.001", "reader_commits.parquet"))
    table.repartition(3).write.parquet(f"{tmp_path}/folder/reader_commits.parquet")
    for folder in (f"{tmp_path}/folder", os.path.join(data_root, "sf0.001")):
        out = tmp_path / f"out{folder.count('folder')}"
        query = (stream_table(spark, folder, "reader_commits").writeStream.format("parquet")
                 .option("path", str(out)).option("checkpointLocation", f"{out}-ckpt").trigger(availableNow=True).start())
        query.awaitTermination()
        assert spark.read.parquet(str(out)).count() == table.count() > 0


def test_a_failed_read_never_empties_a_table(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/t", "k string, n bigint", ["k"])
    assert table.read().count() == 0

    def row(k):
        return spark.createDataFrame([(k, 1)], "k string, n bigint")

    assert table.merge("one", row("a"), lambda a, b: a.union(b))
    for file in (tmp_path / "t" / "merges").glob("*/part-*"):
        file.write_bytes(b"not parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        table.merge("two", row("b"), lambda a, b: a.union(b))
    assert spark.read.parquet(f"{tmp_path}/t/table").count() == 1


def test_repricing_takes_one_scan_and_one_exchange(spark):
    rows = [("a", 1, 5), ("a", 2, 5), ("a", 3, 7), ("b", 4, 0), ("b", 9, 2)]
    found = quality.reprice_events(spark.createDataFrame(rows, "id string, seq bigint, priceUsd int"))
    assert sorted((r.id, r.seq, r.prev_seq, r.change, r.change_pct) for r in found.collect()) == [("a", 3, 2, 2, 0.4), ("b", 9, 4, 2, None)]
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    assert plan.count("Exchange ") == 1
