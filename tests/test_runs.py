"""Runs on growing logs and folders: nothing is lost, nothing counts twice, and runs add up."""

import os
from collections import Counter, defaultdict
from math import log

import pytest
from pyspark.sql import functions as F

from carflow.__main__ import main
from carflow.plans import batch, market, runs, streams
from carflow.sources.exports import write_avro_listings
from carflow.sources.schema import FIELD_NAMES
from carflow.streaming import merges
from carflow.streaming.arrivals import ArrivingFiles
from carflow.streaming.keyed import KeyedTable
from tests.golden import listings_frame


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_service_runs_add_up_to_one_run(spark, tables):
    found = runs.log_service_runs(spark, tables).collect()
    assert {r.run for r in found} == {1, 2}
    facts = [(r.partition, r.offset, r.key, r.value) for r in found if r.topic == "YEAR_COST"]
    assert sorted(facts) == sorted(map(tuple, streams.stream_year_cost_from_log(spark, tables).collect()))
    for topic, whole in (("TOTAL_COST", streams.stream_total_cost_from_log), ("MIN_MAX_COST", streams.stream_min_max_cost_from_log)):
        latest = {r.key: r.value for r in sorted(found, key=lambda r: r.run) if r.topic == topic}
        assert latest == {r.key: r.value for r in whole(spark, tables).collect()}


def test_readers_go_on_from_their_positions(spark, tables):
    found = runs.resumed_reports(spark, tables).collect()
    positions = {(r.group_id, r.topic, r.partition): r.committed_offset for r in batch.reader_positions(spark, tables).collect()}
    bad = {(r.partition, r.offset) for r in batch.quarantine_bad_messages(spark, tables).collect()}
    want = set()
    for name in ("listing_topic", "cost_topic_records"):
        records = spark.read.parquet(f"{tables}/{name}.parquet").select("topic", "partition", "offset").distinct().collect()
        ends = defaultdict(int)
        for r in records:
            ends[r.topic, r.partition] = max(ends[r.topic, r.partition], r.offset + 1)
        for r in records:
            reader = streams.service.READERS[r.topic]
            if r.offset >= positions.get((reader, r.topic, r.partition), 0) and (r.topic != "MAIN_TOPIC" or (r.partition, r.offset) not in bad):
                want.add((1 if r.offset < ends[r.topic, r.partition] // 2 else 2, reader, r.topic, r.partition, r.offset))
    assert Counter(tuple(r)[:5] for r in found) == Counter(want)
    lines = {(r.partition, r.offset): r.line for r in streams.total_cost_report(spark, tables).collect()}
    assert all(lines[r.partition, r.offset] == r.line for r in found if r.topic == "TOTAL_COST")


def test_reconciliation_tells_lost_doubled_and_outdated_results(spark):
    from carflow.operators.logs import reconcile_results

    published = [("T", 0, "same", "1"), ("T", 0, "old", "1"), ("T", 1, "old", "2"), ("T", 0, "extra", "1"), ("Y", None, "same", "2")]
    expected = [("T", "same", "1"), ("T", "old", "2"), ("T", "lost", "1"), ("Y", "same", "1")]
    found = reconcile_results(spark.createDataFrame(published, "topic string, partition int, key string, published string"),
                              spark.createDataFrame(expected, "topic string, key string, expected string"))
    assert {(r.topic, r.partition, r.key): r.status for r in found.collect()} == {
        ("T", 0, "same"): "equal", ("T", 0, "old"): "differs", ("T", 1, "old"): "equal", ("T", 0, "extra"): "unexpected",
        ("T", None, "lost"): "missing", ("Y", None, "same"): "differs"}


def test_history_is_the_same_for_any_batches(spark, tmp_path):
    base = listings_frame(spark).filter("seq = 1").select(*FIELD_NAMES)
    prices = [5, 5, 7, 7, 5, None, 5, 9]  # made-up prices of one listing; null leaves out an arrival
    rows = None
    for seq, price in enumerate(prices):
        if price:
            row = base.withColumns({"priceUsd": F.lit(price), "seq": F.lit(seq).cast("bigint")})
            rows = row if rows is None else rows.union(row)
    rows = rows.union(rows.withColumn("id", F.lit("other")).filter("seq in (2, 3)"))
    results = []
    for cuts in ([8], [1, 3, 5, 8], [4, 8]):
        table = KeyedTable(spark, str(tmp_path / str(len(cuts))), merges.HISTORY_SCHEMA, ["id"])
        for a, b in zip([0, *cuts], cuts, strict=False):
            for _ in range(2):
                table.merge(f"{a}", rows.filter(F.col("seq").between(a, b - 1)), merges.combine_history)
        results.append(sorted((r.id, r.version, r.priceUsd, r.from_seq, r.to_seq, r.n_rows) for r in table.read().collect()))
    own = base.first().id
    assert results[0] == results[1] == results[2] == sorted(
        [(own, 1, 5, 0, 2, 2), (own, 2, 7, 2, 4, 2), (own, 3, 5, 4, 7, 2), (own, 4, 9, 7, None, 1), ("other", 1, 7, 2, None, 2)])


@pytest.mark.parametrize("combine, more", [
    (merges.combine_history, {"version": "bigint", "from_seq": "bigint", "to_seq": "bigint", "n_rows": "bigint"}),
    (merges.combine_current, {"seq": "bigint", "n_versions": "bigint"})])
def test_a_merge_moves_listings_once(spark, capsys, combine, more):
    stored = listings_frame(spark).select(*FIELD_NAMES, *[F.lit(1).cast(kind).alias(name) for name, kind in more.items()],
                                          F.lit(0).alias("bucket"))
    combine(stored, stored.withColumn("seq", F.lit(2).cast("bigint"))).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_a_merge_rewrites_only_touched_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "k string, n bigint", ["k"], buckets=8)
    rows = spark.range(100).select(F.col("id").cast("string").alias("k"), F.lit(1).cast("bigint").alias("n"))

    def add(current, increment):
        return current.union(increment).groupBy("k").agg(F.sum("n").alias("n"))

    table.merge("all", rows, add)
    before = {str(f) for f in tmp_path.glob("table/*/*/*.parquet")}
    for n in range(3):
        table.merge(f"one-{n}", rows.limit(1), add)
    changed = {f.parent.parent.name for f in tmp_path.glob("table/*/*/*.parquet") if str(f) not in before}
    assert len(changed) == 1
    found = {r.k: r.n for r in table.read().collect()}
    assert len(found) == 100 and sum(found.values()) == 103


def test_arriving_avro_files_are_published_once(spark, tmp_path):
    folder = str(tmp_path / "in")
    listings = listings_frame(spark)

    def run():
        return ArrivingFiles(spark, folder, str(tmp_path / "log"), str(tmp_path / "work")).run().count()

    write_avro_listings(listings.filter("seq < 5"), f"{folder}/a")
    first = run()
    write_avro_listings(listings.filter("seq >= 5"), f"{folder}/b")
    listings.drop("raceInt").coalesce(1).write.format("org.apache.spark.sql.avro.AvroFileFormat").save(f"{folder}/drifted")
    assert all(".zstd." in f.name for f in tmp_path.glob("log/*/part-*"))
    assert first == listings.filter("seq < 5").count() and run() == listings.filter("seq >= 5").count() and run() == 0
    aside = ArrivingFiles(spark, folder, str(tmp_path / "log"), str(tmp_path / "work")).set_aside().collect()
    assert [("drifted" in r.path, r.problems) for r in aside] == [(True, "raceInt (missing)")]


def test_estimates_by_period(spark, tables, tmp_path):
    records = spark.read.parquet(f"{tables}/listing_topic.parquet").dropDuplicates(["partition", "offset"]).filter("key is not null")
    exact = records.groupBy(F.trunc("timestamp", "month").alias("m")).agg(F.count("*").alias("n"), F.count_distinct("key").alias("d"))
    found = runs.approx_distinct_ids_by_period(spark, tables, str(tmp_path)).collect()
    assert found and sorted(found) == sorted(runs.approx_distinct_ids_by_period(spark, tables, str(tmp_path)).collect())
    months = {r.period_start: r for r in found if r.period == "month"}
    for r in exact.collect():
        assert months[r.m].n_records == r.n and abs(months[r.m].approx_ids - r.d) <= max(1, 0.05 * r.d)
    assert all(r.period_start.weekday() == 0 for r in found if r.period == "week")
    assert {sum(r.n_records for r in found if r.period == p) for p in ("day", "week", "month")} == {records.count()}


def test_price_index_averages_out(spark, tables):
    sums = defaultdict(float)
    for r in market.brand_price_index(spark, tables).collect():
        sums[r.brand] += r.n_listings * log(r.price_index / 100)
    assert sums and all(abs(x) < 1e-6 for x in sums.values())


def test_bargains_alert_once(spark, tables, tmp_path):
    from carflow.operators.market import bargains, market_prices

    got = [tuple(r) for r in market.stream_bargain_alerts(spark, tables, str(tmp_path)).collect()]
    messages = batch.clean_listing_messages(spark, tables)
    want = bargains(messages, market_prices(spark.read.parquet(f"{tables}/car_listings.parquet"))).distinct()
    assert sorted(got) == sorted(map(tuple, want.collect()))
    assert len(market.stream_bargain_alerts(spark, tables, str(tmp_path)).collect()) == len(got)


def test_bargains_are_far_below_like_cars(spark):
    cars = spark.createDataFrame([("a", "m", 2010, 1000.0, 5)], "brand string, model string, year int, market_price double, n_market long")
    rows = [(str(p), "a", "m", 2010, p) for p in (99, 100, 700, 701)] + [("x", "A", "m", 2010, 500)]
    found = market.market.bargains(spark.createDataFrame(rows, "id string, brand string, model string, year int, priceUsd int"), cars)
    assert sorted(r.priceUsd for r in found.collect()) == [100, 700]


def test_command_line_resumes(spark, data_root, tmp_path, capsys):
    tables, work = os.path.join(data_root, "sf0.001"), str(tmp_path)
    assert main(["run", "year_cost_report", tables, "--work", work, "--show", "1"]) == 0
    lines = spark.read.text(f"{work}/reports/yearCostConsumer/lines").count()
    assert main(["run", "year_cost_report", tables, "--work", work, "--show", "1"]) == 0
    assert spark.read.text(f"{work}/reports/yearCostConsumer/lines").count() == lines > 0
    assert main(["run", "brand_share", tables, "--work", work]) == 2
