"""The three price queries on made-up listings with every awkward case."""

from carflow.operators import prices
from carflow.plans import streams
from tests.golden import (FINAL_MIN_MAX_COST, FINAL_TOTAL_COST, GOLDEN, RUNNING_TOTALS, listings_frame,
                          write_tables)


def test_total_cost_messages(spark):
    out = {r.key: r.value for r in prices.total_cost_messages(listings_frame(spark)).collect()}
    assert out == FINAL_TOTAL_COST


def test_min_max_cost_messages_merge_joined_keys(spark):
    out = {r.key: r.value for r in prices.min_max_cost_messages(listings_frame(spark)).collect()}
    assert out == FINAL_MIN_MAX_COST


def test_typed_stats_keep_colon_pairs_apart(spark):
    rows = prices.brand_model_year_stats(listings_frame(spark)).collect()
    assert len(rows) == 8
    xy = {(r.brand, r.model): (r.n_listings, r.total_cost) for r in rows if r.year == 2000}
    assert xy == {("X:Y", "Z"): (1, 100.0), ("X", "Y:Z"): (1, -5.0)}


def test_total_cost_changelog_running_values(spark):
    out = prices.total_cost_changelog(listings_frame(spark), chunks=3).orderBy("seq").collect()
    assert [r.value for r in out] == RUNNING_TOTALS


def test_year_cost_messages(spark):
    out = prices.year_cost_messages(listings_frame(spark)).orderBy("seq").collect()
    assert len(out) == len(GOLDEN)
    assert (out[0].key, out[0].value) == ("2010", "9000")
    assert out[7].value == "-5" and out[8].value == "2147483647"


def test_total_cost_stream_final_values(spark, tmp_path):
    folder = write_tables(spark, tmp_path / "tables")
    out = {r.key: r.value for r in streams.total_cost_stream(spark, folder).collect()}
    assert out == FINAL_TOTAL_COST


def test_min_max_cost_stream_final_values(spark, tmp_path):
    folder = write_tables(spark, tmp_path / "tables")
    out = {r.key: r.value for r in streams.min_max_cost_stream(spark, folder).collect()}
    assert out == FINAL_MIN_MAX_COST


def test_restart_per_file_emits_changed_keys_only(spark, tmp_path):
    folder = write_tables(spark, tmp_path / "tables")
    out = streams.stream_restart_totals(spark, folder, files_per_run=1).collect()
    first = {r.key: r.value for r in out if r.chunk == "f1"}
    second = {r.key: r.value for r in out if r.chunk == "f2"}
    assert first == {"Audi:2010": "3:35000.0", "Audi:2012": "1:13000.0"}
    expected_second = dict(FINAL_TOTAL_COST)
    expected_second.pop("Audi:2012")
    assert second == expected_second


def test_full_run_twice_doubles_counts_keeps_extremes(spark, tmp_path):
    """A second run on the same logs and checkpoints ingests again: counts double, extremes stay."""
    folder = write_tables(spark, tmp_path / "tables")
    work = str(tmp_path / "service")
    first = {(r.topic, r.key): r.value for r in streams.full_run(spark, folder, work).collect()
             if r.topic != "YEAR_COST"}
    assert first[("TOTAL_COST", "Audi:2010")] == "4:43500.0"
    second = streams.full_run(spark, folder, work).collect()
    out = {(r.topic, r.key): r.value for r in second if r.topic != "YEAR_COST"}
    assert out[("TOTAL_COST", "Audi:2010")] == "8:87000.0"
    assert out[("MIN_MAX_COST", "Audi:A4:2010")] == "6:57000.0:8500.0:11000.0"
    assert sum(1 for r in second if r.topic == "YEAR_COST") == 2 * len(GOLDEN)
