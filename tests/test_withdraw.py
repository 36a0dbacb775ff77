"""Tests for withdrawing (rolling back) a loaded run."""

import pytest

from tests.builders import (
    NEXT_RUN,
    RUN,
    THIRD_RUN,
    create_dataframe,
    period_row,
    sorted_values,
)
from tests.test_load import income_file
from tickerloom.jobs.compact import compact
from tickerloom.jobs.load import load_runs
from tickerloom.jobs.withdraw import withdraw_run, withdrawn_table_name
from tickerloom.schema import INCOME, STAGED_FILES
from tickerloom.sources.store import StoredTable


@pytest.fixture
def files(spark, store):
    """Load three runs into a table with one existing row and return their staged files."""
    store[INCOME].append(
        create_dataframe(spark, INCOME, [period_row("AAA", "2020-12-31", revenue=0)])
    )
    keys_by_run = {
        RUN: ["AAA,2020-12-31", "AAA,2021-12-31", "AAA,2022-12-31", ",2021-12-31"],
        NEXT_RUN: ["AAA,2021-12-31", "AAA,2021-12-31", ",2021-12-31"],
        THIRD_RUN: ["AAA,2021-12-31"],
    }
    staged = [
        income_file(
            *(
                f"{key},annual,{run_no}{n}"
                for n, key in enumerate(keys_by_run[run_date])
            ),
            run_date=run_date,
        )
        for run_no, run_date in enumerate(keys_by_run, start=1)
    ]
    load_runs(store, create_dataframe(spark, STAGED_FILES, staged), [INCOME])
    return create_dataframe(spark, STAGED_FILES, staged)


def read_revenues(store, table=INCOME):
    return [
        revenue
        for (revenue,) in sorted_values(store[table].read().selectExpr("int(revenue)"))
    ]


def test_successive_withdrawals_backfill_keys_from_later_runs(store, files):
    compact(store, min_folders=2)
    withdraw_run(store, RUN, files, [INCOME])
    assert read_revenues(store) == [0, 20, 22]
    withdraw_run(store, NEXT_RUN, files, [INCOME])
    assert read_revenues(store) == [0, 30]
    assert read_revenues(store, withdrawn_table_name(INCOME)) == [11, 12, 13, 20, 22]


def test_withdrawal_retry_is_idempotent_and_run_is_not_reloaded(
    store, files, monkeypatch
):
    def crash(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "substitute", crash)
        withdraw_run(store, RUN, files, [INCOME])
    assert read_revenues(store) == [0, 11, 12, 13, 22]

    withdraw_run(store, RUN, files, [INCOME])
    version = store[INCOME].version
    withdraw_run(store, RUN, files, [INCOME])

    assert load_runs(store, files, [INCOME]) == []
    assert (read_revenues(store), store[INCOME].version) == ([0, 20, 22], version)
    assert read_revenues(store, withdrawn_table_name(INCOME)) == [11, 12, 13]
