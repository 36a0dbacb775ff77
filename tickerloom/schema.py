"""Feed, staging and store table schemas shared by all jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

MONEY = "decimal(20,2)"
PRICE = "decimal(10,2)"

PRICE_COLUMNS = ("open", "high", "low", "close")
PERIOD_KEY = ("ticker", "period_date", "period_type")
PERIOD_TYPES = ("annual", "quarterly")

# Maximum length of each stored string column, in code points.
MAX_LENGTH = {
    "ticker": 10,
    "period_type": 10,
    "name": 100,
    "headquarters": 100,
    "business_model": 50,
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name and its columns with their Spark SQL types."""

    name: str
    columns: Mapping[str, str]

    @property
    def ddl(self) -> str:
        return to_ddl(self.columns)


@dataclass(frozen=True, eq=False)
class FactTable(Table):
    """A stored fact table whose key includes a date.

    Keys with no null columns are unique, so the date range bounds the row count per ticker.
    Rows with a null ticker have no such bound.
    """

    key: tuple[str, ...]

    @property
    def date_column(self) -> str:
        return self.key[1]

    @property
    def value_columns(self) -> list[str]:
        return [name for name in self.columns if name != "id" and name not in self.key]

    @property
    def money_columns(self) -> list[str]:
        return [name for name, data_type in self.columns.items() if data_type == MONEY]


@dataclass(frozen=True, eq=False)
class LoadedTable(FactTable):
    """A fact table loaded from staged CSV files."""

    kind: str
    """The table's identifier in feeds and file names."""

    labels: Mapping[str, str]
    """Maps each decimal column to its label in the vendor's data."""

    required_labels: tuple[str, ...]
    """Labels required in the CSV header."""

    file_pattern: str
    """Regex searched for in file names to route files to this table."""

    headline: str
    """The table's representative column in load summaries."""

    count_label: str | None = None
    """The source label of the table's integer column, if any."""

    @property
    def datasets(self) -> list[str]:
        """Dataset names, one per vendor request: prices, or a statement and period type."""
        if "period_type" not in self.key:
            return [self.kind]
        return [f"{self.kind}_{period_type}" for period_type in PERIOD_TYPES]


_PERIOD_COLUMNS = {
    "id": "bigint",
    "ticker": "string",
    "period_date": "date",
    "period_type": "string",
}
_COMPANY_COLUMNS = {
    "ticker": "string",
    "name": "string",
    "headquarters": "string",
    "founded": "int",
    "business_model": "string",
}


def _build_statement_table(
    name: str, kind: str, file_pattern: str, headline: str, labels: Mapping[str, str]
) -> LoadedTable:
    return LoadedTable(
        name=name,
        columns=_PERIOD_COLUMNS | dict.fromkeys(labels, MONEY),
        key=PERIOD_KEY,
        kind=kind,
        labels=labels,
        required_labels=PERIOD_KEY,
        file_pattern=file_pattern,
        headline=headline,
    )


PRICE_FEED = Table(
    "price_feed",
    {
        "bar_id": "bigint",
        "fetch_id": "bigint",
        "run_date": "date",
        "ticker": "string",
        "bar_time": "timestamp_ltz",
        "utc_offset_min": "int",
        **dict.fromkeys(PRICE_COLUMNS, "double"),
        "volume": "bigint",
        "dividends": "double",
        "stock_splits": "double",
    },
)

STATEMENT_FEED = Table(
    "statement_feed",
    {
        "line_id": "bigint",
        "fetch_id": "bigint",
        "run_date": "date",
        "ticker": "string",
        "kind": "string",
        "period_type": "string",
        "line_item": "string",
        "cells": "array<struct<period_end:date,amount:double>>",
    },
)

STAGED_FILES = Table(
    "staged_files",
    {"file_id": "bigint", "run_date": "date", "file_name": "string", "body": "string"},
)

METRIC_FILES = Table("metric_files", STAGED_FILES.columns)

# One row per load attempt, file and table, with the digest, input rows and rule violations.
FILE_REPORT = "load_file_report"

WATCHLIST = Table("watchlist", {"entry_id": "bigint"} | _COMPANY_COLUMNS)

COMPANIES = Table("companies", _COMPANY_COLUMNS | {"created_at": "timestamp_ntz"})

PRICES = LoadedTable(
    name="stock_prices",
    columns={
        "id": "bigint",
        "ticker": "string",
        "date": "date",
        **dict.fromkeys(PRICE_COLUMNS, PRICE),
        "volume": "bigint",
    },
    key=("ticker", "date"),
    kind="stock_prices",
    labels={name: name for name in PRICE_COLUMNS},
    required_labels=("ticker", "date", *PRICE_COLUMNS, "volume"),
    file_pattern=r"_stock_prices\.csv\z",
    headline="close",
    count_label="volume",
)

# The three statement tables map their twelve stored measures to the vendor's line item names.
INCOME = _build_statement_table(
    name="income_statements",
    kind="income",
    file_pattern=r"_income_(annual|quarterly)\.csv\z",
    headline="revenue",
    labels={
        "revenue": "Total Revenue",
        "gross_profit": "Gross Profit",
        "operating_income": "Operating Income",
        "net_income": "Net Income",
        "ebitda": "EBITDA",
    },
)

BALANCE = _build_statement_table(
    name="balance_sheets",
    kind="balance",
    file_pattern="balance",
    headline="total_assets",
    labels={
        "total_assets": "Total Assets",
        "total_debt": "Total Debt",
        "cash": "Cash And Cash Equivalents",
        "total_equity": "Stockholders Equity",
    },
)

CASH_FLOWS = _build_statement_table(
    name="cash_flows",
    kind="cashflow",
    file_pattern="cashflow",
    headline="free_cash_flow",
    labels={
        "operating_cash_flow": "Operating Cash Flow",
        "capital_expenditure": "Capital Expenditure",
        "free_cash_flow": "Free Cash Flow",
    },
)

OPERATING_METRICS = LoadedTable(
    name="operating_metrics",
    columns={
        **_PERIOD_COLUMNS,
        "installed_mw": "decimal(10,2)",
        "customers": "int",
        "recurring_revenue": MONEY,
    },
    key=PERIOD_KEY,
    kind="metrics",
    labels={"installed_mw": "Installed MW", "recurring_revenue": "Recurring Revenue"},
    required_labels=PERIOD_KEY,
    file_pattern=r"_metrics_(annual|quarterly)\.csv\z",
    headline="recurring_revenue",
    count_label="Customers",
)

STATEMENT_TABLES = (INCOME, BALANCE, CASH_FLOWS)
# Tables populated from the vendor feeds, in load order.
LOADED_TABLES = (PRICES, *STATEMENT_TABLES)
PERIODIC_TABLES = (*STATEMENT_TABLES, OPERATING_METRICS)
FACT_TABLES = (PRICES, *PERIODIC_TABLES)
STORED_TABLES = (COMPANIES, *FACT_TABLES)
ALL_TABLES = (
    PRICE_FEED,
    STATEMENT_FEED,
    STAGED_FILES,
    METRIC_FILES,
    WATCHLIST,
    *STORED_TABLES,
)
