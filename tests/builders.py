"""Build small tables for tests. Unspecified columns get a default value or null."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickerloom.schema import (
    ALL_TABLES,
    MONEY,
    OPERATING_METRICS,
    PRICE,
    STATEMENT_FEED,
    Table,
)

RUN = date(2026, 3, 1)
NEXT_RUN = date(2026, 3, 8)
THIRD_RUN = date(2026, 3, 15)

PRICE_HEADER = "ticker,date,open,high,low,close,volume"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY: pa.decimal128(20, 2),
    PRICE: pa.decimal128(10, 2),
    STATEMENT_FEED.columns["cells"]: pa.list_(
        pa.struct({"period_end": pa.date32(), "amount": pa.float64()})
    ),
}

_ids = itertools.count(1)


def to_date(value: str | date | None) -> date | None:
    return date.fromisoformat(value) if isinstance(value, str) else value


def company(ticker: str, business_model: str | None = "TPO") -> dict:
    return {
        "ticker": ticker,
        "name": f"{ticker} Inc.",
        "business_model": business_model,
    }


def price_row(
    ticker: str | None, trade_date: str | date, close: object, **others: object
) -> dict:
    return {
        "id": next(_ids),
        "ticker": ticker,
        "date": to_date(trade_date),
        "close": close,
        **others,
    }


def period_row(
    ticker: str | None,
    period_end: str | date,
    period_type: str | None = "annual",
    **values,
) -> dict:
    key = {
        "ticker": ticker,
        "period_date": to_date(period_end),
        "period_type": period_type,
    }
    return {"id": next(_ids), **key, **values}


def price_feed_row(
    ticker: str,
    trade_date: str | date,
    close: float | None,
    offset: int = -300,
    **others,
) -> dict:
    """Build a price bar timestamped at midnight for an exchange ``offset`` minutes from UTC."""
    return {
        "bar_id": next(_ids),
        "fetch_id": 1,
        "run_date": RUN,
        "ticker": ticker,
        "bar_time": datetime.combine(to_date(trade_date), time(), UTC)
        - timedelta(minutes=offset),
        "utc_offset_min": offset,
        "close": close,
        **others,
    }


def statement_feed_row(
    ticker: str, label: str | None, amounts: Mapping[str | None, float | None], **others
) -> dict:
    """Build an annual income statement line item with one cell per period end."""
    return {
        "line_id": next(_ids),
        "fetch_id": 1,
        "run_date": RUN,
        "ticker": ticker,
        "kind": "income",
        "period_type": "annual",
        "line_item": label,
        "cells": [
            {"period_end": to_date(end), "amount": amount}
            for end, amount in amounts.items()
        ],
        **others,
    }


def staged_file(name: str, *lines: str, run_date: date = RUN) -> dict:
    body = "".join(f"{line}\n" for line in lines)
    return {
        "file_id": next(_ids),
        "run_date": run_date,
        "file_name": name,
        "body": body,
    }


def arrow_table(columns: Mapping[str, str], rows: Iterable[dict]) -> pa.Table:
    def coerce(value: object, data_type: str) -> object:
        return (
            Decimal(str(value))
            if value is not None and "decimal" in data_type
            else value
        )

    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    records = [
        {name: coerce(row.get(name), data_type) for name, data_type in columns.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(table.columns, rows), table.ddl)


def write_data_folder(folder: Path, tables: Mapping[Table, list[dict]]) -> str:
    """Write all tables (empty if omitted), using the legacy type for ``recurring_revenue``."""
    for table in ALL_TABLES:
        legacy_types = (
            {"recurring_revenue": "bigint"} if table is OPERATING_METRICS else {}
        )
        arrow_data = arrow_table(
            {**table.columns, **legacy_types}, tables.get(table, [])
        )
        pq.write_table(arrow_data, folder / f"{table.name}.parquet")
    return str(folder)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in DataFrame order, converting dates and decimals to strings."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(
            str(value) if isinstance(value, date | Decimal) else value for value in row
        )
        for row in selected_df.collect()
    ]


def sorted_values(df: DataFrame, *columns: str) -> list[tuple]:
    """Like :func:`values`, but sorted in ascending order with nulls last."""
    return sorted(values(df, *columns), key=lambda row: [(v is None, v) for v in row])
