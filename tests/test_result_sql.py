"""Every job with a SQL statement of its result gives the same rows as DuckDB running it."""

import os

import pytest

from carflow.__main__ import jobs
from carflow.plans import result_sql
from tests.support import diff, duckdb_rows, spark_rows

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "carflow", "plans", "sql")
# Checked on built rows in test_golden instead: one restart per export file is slow on real tables.
SLOW = {"stream_restart_totals"}
NAMES = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql") and f[:-4] not in SLOW)



@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_result_sql(spark, data_root, name, scale):
    tables = os.path.join(data_root, scale)
    got = spark_rows(jobs()[name](spark, tables))
    want = duckdb_rows(tables, result_sql(name))
    assert got == want, diff(got, want)
