"""Laws of the continuous queries and keyed tables: replays, re-merges and batching change nothing."""

import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carflow.functions.codec import decode_trusted, listing_json
from carflow.sources.schema import FIELD_NAMES
from carflow.streaming import merges, service
from carflow.streaming.keyed import KeyedTable
from carflow.streaming.sinks import BatchFolderSink, latest_values, read_batches
from tests.golden import FINAL_TOTAL_COST, listings_frame


def test_replayed_micro_batch_replaces_its_output(spark, tmp_path):
    sink = BatchFolderSink(str(tmp_path / "out"))
    batch = spark.createDataFrame([("k", "1:1.0")], "key string, value string")
    sink(batch, 0)
    sink(batch, 0)
    sink(spark.createDataFrame([("k", "2:3.0")], "key string, value string"), 1)
    updates = read_batches(spark, str(tmp_path / "out"))
    assert updates.count() == 2
    assert latest_values(updates).collect()[0].value == "2:3.0"


def test_reports_are_stored_small(spark, tmp_path):
    lines = spark.range(2000).selectExpr("concat('Received: ', id, ' => ', repeat('listing ', 20)) as line")
    BatchFolderSink(str(tmp_path / "rows"), "line", str(tmp_path / "lines"))(lines, 0)
    assert sorted(spark.read.text(str(tmp_path / "lines")).select("value").collect()) == sorted(lines.collect())
    assert sum(f.stat().st_size for f in tmp_path.glob("lines/*/part-*")) * 5 < lines.selectExpr("sum(length(line))").first()[0]


def test_final_totals_do_not_depend_on_batching(spark, tmp_path):
    for files_per_trigger in (1, 3, 12):
        work = tmp_path / f"split{files_per_trigger}"
        log = str(work / "log")
        service.publish_listings(listings_frame(spark).repartition(12), log)
        q = service.start_total_cost(spark, log, str(work / "out"), str(work / "ckpt"), files_per_trigger)
        service.await_all([q])
        out = {r.key: r.value for r in latest_values(read_batches(spark, str(work / "out"))).collect()}
        assert out == FINAL_TOTAL_COST, files_per_trigger


def test_keyed_merges_ignore_order_and_replays(spark, tmp_path):
    rows = listings_frame(spark).select("seq", *FIELD_NAMES)
    schema = ", ".join(["id string"] + [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields
                                        if f.name not in ("id", "seq")] + ["seq bigint", "n_versions bigint"])
    parts = [rows.filter(F.col("seq") < 4), rows.filter((F.col("seq") >= 4) & (F.col("seq") < 8)),
             rows.filter(F.col("seq") >= 8)]
    results = []
    for order in ([0, 1, 2], [2, 0, 1]):
        table = KeyedTable(spark, str(tmp_path / f"t{order[0]}"), schema, ["id"])
        for i in order:
            table.merge(f"part-{i}", merges.latest_increment(parts[i]), merges.combine_current)
        assert not table.merge("part-1", merges.latest_increment(parts[1]), merges.combine_current)
        results.append(sorted(table.read().collect()))
    assert results[0] == results[1]
    versions = {r.id: r.n_versions for r in results[0]}
    assert versions["a1"] == 2 and len(versions) == 11


ALPHABET = string.printable + "ЁёЖжЗз€🚗 \u0000"


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=60)), min_size=1, max_size=6))
def test_json_round_trip_for_any_text(spark, texts):
    base = listings_frame(spark).limit(1).first().asDict()
    data = []
    for i, t in enumerate(texts):
        row = dict(base, seq=i, desc=t, title=t if t is not None else "x")
        data.append(tuple(row[f.name] for f in listings_frame(spark).schema.fields))
    df = spark.createDataFrame(data, listings_frame(spark).schema).select("seq", *FIELD_NAMES)
    back = df.select("seq", decode_trusted(listing_json()).alias("l")).select("seq", "l.*")
    assert sorted(back.collect()) == sorted(df.collect())


def test_year_cost_restart_neither_repeats_nor_loses(spark, tmp_path):
    rows = listings_frame(spark)
    log, out, ckpt = str(tmp_path / "log"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    service.publish_listings(rows.filter(F.col("seq") < 6), log)
    service.await_all([service.start_year_cost(spark, log, out, ckpt)])
    service.publish_listings(rows.filter(F.col("seq") >= 6), log)
    service.await_all([service.start_year_cost(spark, log, out, ckpt)])
    service.await_all([service.start_year_cost(spark, log, out, ckpt)])
    got = sorted((r.seq, r.key, r.value) for r in spark.read.parquet(out).collect())
    want = sorted((r.seq, str(r.year), str(r.priceUsd)) for r in rows.collect())
    assert got == want
