"""Apply vendor restatements and late-arriving periods to stored data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerloom.functions.numbers import as_money, growth_percent
from tickerloom.functions.sql import literal, literals, aliased_columns, all_not_null
from tickerloom.jobs.inserts import IdAllocator
from tickerloom.operators.keyed import first_per_key, union_all
from tickerloom.operators.ordered import with_row_index
from tickerloom.plans import feeds, reports
from tickerloom.schema import COMPANIES, INCOME, PERIOD_KEY, PERIOD_TYPES, LoadedTable
from tickerloom.session import ScratchSpace, materialize
from tickerloom.sources.partitioned import PartitionedTable
from tickerloom.sources.store import Store

GROWTH_REPORT = "growth_report"


def upsert_restatements(
    store: Store, statement_feed_df: DataFrame, table: LoadedTable = INCOME
) -> DataFrame:
    """Upsert the vendor's latest figures into a statement table, never overwriting with null.

    The merged table is written to new files and swapped in with a single commit. Returns its rows
    with their ``outcome``: inserted, updated or unchanged.
    """
    measures = table.money_columns
    measure_lines_df = feeds.select_measure_lines(statement_feed_df).filter(
        f"kind = {literal(table.kind)} AND period_type IN ({literals(PERIOD_TYPES)})"
    )
    latest_amount = "max_by(amount, struct(run_date, fetch_id))"
    source_df = (
        feeds.extract_money_figures(measure_lines_df)
        .groupBy(*PERIOD_KEY)
        .agg(
            *aliased_columns(
                **{
                    f"new_{m}": f"{latest_amount} FILTER (WHERE measure = '{m}')"
                    for m in measures
                }
            )
        )
        .join(store[COMPANIES].read(), "ticker", "left_semi")
    )

    target = store[table]
    version = target.version
    stored_df = target.read()
    columns = target.columns
    allocator = IdAllocator(target)
    is_changed = " OR ".join(
        f"coalesce(new_{m}, {m}) IS DISTINCT FROM {m}" for m in measures
    )
    # Keep null-key rows out of the join: they never match and could cause partition skew.
    keyed_df, null_key_df = (
        stored_df.filter(f"{negation} {all_not_null(PERIOD_KEY)}")
        for negation in ("", "NOT")
    )
    with ScratchSpace(store.spark) as scratch:
        source_df = scratch.materialize(source_df, "newest-figures")
        restated_df = keyed_df.join(source_df, list(PERIOD_KEY), "left").selectExpr(
            *(
                f"coalesce(new_{c}, {c}) AS {c}" if c in measures else c
                for c in columns
            ),
            f"IF({is_changed}, 'updated', 'unchanged') AS outcome",
        )
        unmatched_df = with_row_index(
            source_df.join(keyed_df, list(PERIOD_KEY), "left_anti"), "number", scratch
        )
        inserts_df = unmatched_df.selectExpr(
            f"{allocator.expression('number')} AS id",
            *PERIOD_KEY,
            *(f"new_{m} AS {m}" for m in measures),
            "'inserted' AS outcome",
        )
        merged_df = union_all(
            [
                restated_df,
                inserts_df,
                null_key_df.selectExpr("*", "'unchanged' AS outcome"),
            ]
        )
        # The outcome column is written to the data files but left out of the table schema.
        target.commit(
            [target.write(merged_df)], columns, allocator.progress, replacing=version
        )
    return target.read(outcome="string").selectExpr(*PERIOD_KEY, *measures, "outcome")


def build_growth_report(store: Store) -> None:
    """Compute ``GROWTH_REPORT``, one row per ticker and annual period, from the income table."""
    income_df = store[INCOME].read().filter("ticker IS NOT NULL")
    _growth_report(store).replace(reports.revenue_trends(income_df))


def refresh_growth_report(store: Store, statement_feed_df: DataFrame) -> DataFrame:
    """Merge the feed's new annual periods into the report and return the changed rows.

    A late-arriving period also updates the following period's row. Only tickers in the feed are
    recomputed, and only partitions with changed rows are rewritten.
    """
    report = _growth_report(store)
    candidates_df = _first_annual_revenues(statement_feed_df).join(
        store[COMPANIES].read(), "ticker", "left_semi"
    )
    existing_df = (
        report.table.read()
        .join(candidates_df, "ticker", "left_semi")
        .selectExpr(
            "ticker",
            "period_date",
            "revenue",
            "prev_revenue AS old_prev_revenue",
            "false AS is_new",
        )
    )
    # Both sides have one row per ticker and date, so a single shuffle by ticker serves all steps.
    periods_df = union_all(
        [existing_df, candidates_df.selectExpr("*", "true AS is_new")]
    ).repartition("ticker")
    changes_df = materialize(
        first_per_key(periods_df, ["ticker", "period_date"], ["is_new"])
        .selectExpr(
            "*",
            "lag(revenue) OVER (PARTITION BY ticker ORDER BY period_date) AS prev_revenue",
        )
        .filter("is_new OR prev_revenue IS DISTINCT FROM old_prev_revenue")
        .selectExpr(
            "ticker",
            "period_date",
            "revenue",
            "prev_revenue",
            f"{growth_percent('revenue', 'prev_revenue')} AS yoy_growth_pct",
            "IF(is_new, 'inserted', 'updated') AS change_type",
        ),
        "growth-changes",
    )
    report.merge(changes_df.drop("change_type"), report.partitions_of(changes_df))
    return changes_df


def _growth_report(store: Store) -> PartitionedTable:
    return PartitionedTable(store[GROWTH_REPORT], key=("ticker", "period_date"))


def _first_annual_revenues(statement_feed_df: DataFrame) -> DataFrame:
    """Return the revenue a first-write-wins load would store for each ticker and annual period."""
    annual_df = statement_feed_df.filter(
        f"kind = {literal(INCOME.kind)} AND period_type = 'annual'"
    )
    cells_df = feeds.explode_cells(feeds.parse_statement_lines(annual_df)).selectExpr(
        "ticker",
        "period_date",
        *feeds.RESPONSE_ORDER,
        "measure IS DISTINCT FROM 'revenue' AS is_other_item",
        "line_id",
        "cell_no",
        "amount",
    )
    # The earliest response containing the period takes precedence, even if it has no revenue line.
    order_by = (*feeds.RESPONSE_ORDER, "is_other_item", "line_id", "cell_no")
    return first_per_key(cells_df, ["ticker", "period_date"], order_by).selectExpr(
        "ticker",
        "period_date",
        f"IF(is_other_item, NULL, {as_money('amount')}) AS revenue",
    )
