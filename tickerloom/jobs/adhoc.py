"""Run ad hoc SQL queries against the stored tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tickerloom.schema import STORED_TABLES
from tickerloom.sources.store import Store
from tickerloom.sources.tables import has_table, read_table


def run_sql(
    spark: SparkSession,
    data_dir: str,
    sql: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register the six stored tables as temporary views by name and run a Spark SQL query.

    Report and quarantine tables in the store are also registered. ``parameters`` binds named
    markers such as ``:ticker``. The views remain registered in the session for subsequent
    queries.
    """
    store = Store(spark, data_dir)
    views = {name: store[name].read() for name in store.table_names()}
    for table in STORED_TABLES:
        if table.name not in views and has_table(spark, data_dir, table):
            views[table.name] = read_table(spark, data_dir, table)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(parameters) if parameters else None)
