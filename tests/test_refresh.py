"""Tests for the scheduled refresh and the jobs that apply vendor restatements."""

import re
from math import inf

import pytest

from tests.builders import (
    NEXT_RUN,
    price_feed_row,
    company,
    create_dataframe,
    statement_feed_row,
    period_row,
    sorted_values,
    values,
)
from tickerloom.jobs import restate
from tickerloom.jobs.collect import collect
from tickerloom.jobs.offers import read_pending_candidates
from tickerloom.jobs.staging_area import StagingArea
from tickerloom.plans import reports
from tickerloom.schema import (
    BALANCE,
    INCOME,
    LOADED_TABLES,
    PRICE_FEED,
    PRICES,
    STATEMENT_FEED,
)
from tickerloom.session import ScratchSpace
from tickerloom.sources.store import StoredTable


def test_codegen_for_casting_collected_rows_stays_under_jit_limit(
    spark, store, tmp_path, capsys
):
    staging = StagingArea(spark, str(tmp_path / "staging"))
    bars_df = create_dataframe(
        spark, PRICE_FEED, [price_feed_row("AAA", "2025-01-02", 1.0)]
    )
    collect(staging, ["AAA"], price_feed=bars_df, tables=[PRICES])
    with ScratchSpace(spark) as scratch:
        files_df = scratch.materialize(staging.files(), "files")
        read_pending_candidates(
            store, files_df, LOADED_TABLES, scratch, collected=True
        ).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_upsert_is_atomic_and_idempotent(spark, store, monkeypatch):
    existing_rows = [
        period_row("AAA", "2024-12-31", total_debt=1, cash=2),
        period_row("AAA", "2024-12-31", None, total_debt=3),
    ]
    store[BALANCE].append(create_dataframe(spark, BALANCE, existing_rows))
    feed_rows = [
        statement_feed_row(
            "AAA", "Total Debt", {"2024-12-31": 5.0, "2025-12-31": 6.0}, kind="balance"
        ),
        statement_feed_row(
            "AAA", "Cash And Cash Equivalents", {"2024-12-31": inf}, kind="balance"
        ),
    ]

    def run_upsert():
        merged_df = restate.upsert_restatements(
            store, create_dataframe(spark, STATEMENT_FEED, feed_rows), BALANCE
        )
        return sorted_values(merged_df, "total_debt", "cash", "outcome")

    def fail_commit(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "commit", fail_commit)
        run_upsert()
    assert sorted_values(store[BALANCE].read(), "total_debt") == [("1.00",), ("3.00",)]

    assert run_upsert() == [
        ("3.00", None, "unchanged"),
        ("5.00", "2.00", "updated"),
        ("6.00", None, "inserted"),
    ]
    assert {outcome for *_, outcome in run_upsert()} == {"unchanged"}
    ids = [row_id for (row_id,) in sorted_values(store[BALANCE].read(), "id")]
    assert ids[:2] == [row["id"] for row in existing_rows] and ids[2] > ids[1]
    assert store[BALANCE].columns == BALANCE.columns


def test_incremental_growth_report_matches_full_recomputation(spark, store):
    existing_rows = [
        period_row(ticker, f"{year}-12-31", revenue=revenue)
        for ticker in ("AAA", "BBB")
        for year, revenue in ((2021, 100), (2023, 300), (2024, 330))
    ]
    store[INCOME].append(create_dataframe(spark, INCOME, existing_rows))
    feed_rows = [
        statement_feed_row(
            "AAA", "Total Revenue", {"2022-12-31": 200.0, "2023-12-31": 1.0}
        ),
        statement_feed_row("AAA", "EBITDA", {"2025-12-31": 9.0}),
        statement_feed_row(
            "AAA", "Total Revenue", {"2025-12-31": 400.0}, run_date=NEXT_RUN
        ),
    ]
    feed_df = create_dataframe(spark, STATEMENT_FEED, feed_rows)
    restate.build_growth_report(store)

    changes_df = restate.refresh_growth_report(store, feed_df)

    assert sorted_values(
        changes_df, "period_date", "yoy_growth_pct", "change_type"
    ) == [
        ("2022-12-31", "100.00", "inserted"),
        ("2023-12-31", "50.00", "updated"),
        ("2025-12-31", None, "inserted"),
    ]
    assert restate.refresh_growth_report(store, feed_df).isEmpty()
    new_rows = [
        period_row("AAA", "2022-12-31", revenue=200),
        period_row("AAA", "2025-12-31"),
    ]
    expected_df = reports.revenue_trends(
        create_dataframe(spark, INCOME, existing_rows + new_rows)
    )
    assert sorted_values(store[restate.GROWTH_REPORT].read()) == values(expected_df)
