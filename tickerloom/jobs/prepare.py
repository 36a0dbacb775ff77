"""Prepare the store: create its tables, register companies and migrate money columns.

Every step is idempotent, so the whole preparation runs before each load.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tickerloom.functions.numbers import as_money, as_wide_decimal
from tickerloom.functions.sql import literal, names_where
from tickerloom.operators.keyed import first_per_key, union_all
from tickerloom.schema import (
    COMPANIES,
    MAX_LENGTH,
    MONEY,
    PERIODIC_TABLES,
    STORED_TABLES,
    WATCHLIST,
    FactTable,
    Table,
)
from tickerloom.sources.store import Store

log = logging.getLogger(__name__)

REJECTED_ENTRIES = "rejected_watchlist_entries"

_ENTRY_RULES = {
    "missing_ticker": "ticker IS NULL",
    "missing_name": "name IS NULL",
    **{
        f"{column}_too_long": f"length({column}) > {limit}"
        for column, limit in MAX_LENGTH.items()
        if column in WATCHLIST.columns
    },
}
_AUDIT_COLUMNS = ("id", "created_at")


def prepare_store(store: Store, watchlist_df: DataFrame | None = None) -> None:
    """Prepare a new or existing store for loading."""
    create_tables(store)
    if watchlist_df is not None:
        register_companies(store, watchlist_df)
    migrate_money_columns(store)


def create_tables(store: Store) -> None:
    """Create each missing table with its declared schema."""
    for table in STORED_TABLES:
        store[table].create(table.columns)


def register_companies(
    store: Store, watchlist_df: DataFrame, now: datetime | None = None
) -> None:
    """Insert the first valid entry for each new ticker. Existing companies are never updated.

    Invalid entries don't fail the job; they go to ``REJECTED_ENTRIES`` with their rule violations.
    """
    entries_df = watchlist_df.selectExpr(
        "*", f"{names_where(_ENTRY_RULES)} AS broken_rules"
    )
    store[REJECTED_ENTRIES].replace(entries_df.filter("size(broken_rules) > 0"))

    timestamp_expr = f"TIMESTAMP_NTZ'{now.isoformat()}'" if now else "localtimestamp()"
    # An externally created table may use TIMESTAMP rather than TIMESTAMP_NTZ.
    created_at = f"CAST({timestamp_expr} AS {store[COMPANIES].columns['created_at']})"
    new_companies_df = (
        first_per_key(
            entries_df.filter("size(broken_rules) = 0"), ["ticker"], ["entry_id"]
        )
        .join(store[COMPANIES].read(), "ticker", "left_anti")
        .selectExpr("*", f"{created_at} AS created_at")
        .selectExpr(*COMPANIES.columns)
    )
    if not new_companies_df.isEmpty():
        store[COMPANIES].append(new_companies_df)


def migrate_money_columns(
    store: Store, tables: Sequence[FactTable] = PERIODIC_TABLES
) -> dict[FactTable, dict[str, str]]:
    """Cast all money columns to the ``MONEY`` decimal type and return their previous types.

    Tables whose types already match are skipped. Others are rewritten to new files and swapped
    in with a single commit. Amounts that overflow the type become null.
    """
    old_types = {}
    for table in tables:
        columns = store[table].columns
        old_types[table] = {name: columns[name] for name in table.money_columns}
        outdated_columns = [
            name for name, data_type in old_types[table].items() if data_type != MONEY
        ]
        if outdated_columns:
            log.info(
                "Migrating %s of %s to %s.",
                ", ".join(outdated_columns),
                table.name,
                MONEY,
            )
            select_exprs = [
                (
                    f"{_to_money(name, data_type)} AS {name}"
                    if name in outdated_columns
                    else f"`{name}`"
                )
                for name, data_type in columns.items()
            ]
            store[table].replace(store[table].read().selectExpr(*select_exprs))
    return old_types


def describe_store(store: Store) -> DataFrame:
    """Return the type, row count and non-null count of each non-audit column in the store."""

    def build_stats_expr(name: str, data_type: str) -> str:
        return (
            f"{literal(data_type)} AS data_type, "
            f"count(*) AS row_count, count(`{name}`) AS filled_count"
        )

    return union_all(
        _profile_columns(
            store,
            table,
            {
                name: build_stats_expr(name, data_type)
                for name, data_type in store[table].columns.items()
                if name not in _AUDIT_COLUMNS
            },
        )
        for table in STORED_TABLES
    )


def describe_migration(
    store: Store, old_types: Mapping[FactTable, Mapping[str, str]]
) -> DataFrame:
    """Return each money column's previous type and post-migration control totals."""

    def build_stats_expr(name: str, old_type: str) -> str:
        return f"""{literal(old_type)} AS old_type, {old_type != MONEY} AS changed,
            count(*) AS row_count, count({name}) AS filled_count, sum({as_wide_decimal(name)}) AS total,
            min({name}) AS min_amount, max({name}) AS max_amount"""

    return union_all(
        _profile_columns(
            store,
            table,
            {
                name: build_stats_expr(name, old_type)
                for name, old_type in columns.items()
            },
        )
        for table, columns in old_types.items()
    )


def _to_money(column: str, data_type: str) -> str:
    return (
        as_money(column) if data_type == "double" else f"try_cast({column} AS {MONEY})"
    )


def _profile_columns(
    store: Store, table: Table, aggregates: Mapping[str, str]
) -> DataFrame:
    """Compute all column aggregates in a single scan and return one row per column."""
    struct_exprs = ", ".join(
        f"struct({literal(name)} AS column_name, {fields})"
        for name, fields in aggregates.items()
    )
    profile_df = store[table].read().selectExpr(f"array({struct_exprs}) AS entries")
    return profile_df.selectExpr(
        f"{literal(table.name)} AS table_name", "inline_outer(entries)"
    )
