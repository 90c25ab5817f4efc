"""End-to-end jobs.  Each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is the folder holding the service's tables as
``<name>.parquet``.  Jobs that write (logs, checkpoints, keyed tables) use a
fresh folder under the session's shared checkpoint folder per run.
"""

from importlib import resources


def result_sql(name: str) -> str:
    """The DuckDB statement that states what job ``name`` returns (tables as views)."""
    return resources.files("carflow.plans").joinpath("sql", f"{name}.sql").read_text()
