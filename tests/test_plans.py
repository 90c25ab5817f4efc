"""Physical plans: aggregates shuffle once after a partial aggregate, scans are pruned, no Python."""

import os
from carflow.plans import batch


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_brand_year_totals_one_exchange_partial_aggregate(spark, data_root):
    df = batch.brand_year_totals(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan and "partial_sum" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_projection_reads_only_needed_columns(spark, data_root):
    df = batch.year_prices(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<seq:bigint,priceUsd:int,year:int>" in plan or \
           "ReadSchema: struct<seq:bigint,year:int,priceUsd:int>" in plan
