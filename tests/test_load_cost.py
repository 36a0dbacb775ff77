"""Tests that a small load into a large table shuffles far fewer rows than the table holds."""

from tests.builders import PRICE_HEADER, company, create_dataframe, staged_file
from tests.event_log import collect_task_metrics
from tickerloom.jobs.load import load_runs
from tickerloom.jobs.prepare import create_tables
from tickerloom.schema import COMPANIES, PRICES, STAGED_FILES
from tickerloom.session import new_scratch_path
from tickerloom.sources.store import Store

TICKERS, DAYS = 100, 2000


def load_around_stored_days(spark):
    store = Store(spark, new_scratch_path(spark, "store"))
    create_tables(store)
    store[COMPANIES].append(create_dataframe(spark, COMPANIES, [company("7")]))
    date_expr = f"date_add(DATE'2020-01-01', int(id % {DAYS})) AS date"
    existing_df = spark.range(TICKERS * DAYS).selectExpr(
        "id", f"string(id div {DAYS}) AS ticker", date_expr
    )
    store[PRICES].append(existing_df)
    rows = [f"7,{day},1,1,1,1,1" for day in ("2019-12-31", "2020-01-01", "2026-01-02")]
    files_df = create_dataframe(
        spark, STAGED_FILES, [staged_file("7_stock_prices.csv", PRICE_HEADER, *rows)]
    )

    assert [attempt.added_rows for attempt in load_runs(store, files_df, [PRICES])] == [
        2
    ]


def test_incremental_load_does_not_shuffle_every_existing_key(tmp_path):
    jobs = {"load": load_around_stored_days}
    spark_conf = {"spark.sql.shuffle.partitions": "4"}
    tasks = [
        task
        for stage in collect_task_metrics(jobs, spark_conf, tmp_path)["load"]
        for task in stage
    ]
    shuffle_records_read = sum(
        task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks
    )
    assert shuffle_records_read < TICKERS * DAYS / 10
