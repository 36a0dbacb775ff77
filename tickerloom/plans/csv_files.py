"""Convert vendor responses into lines for staged CSV files.

Each file type has a fixed header, so lines can be formatted independently. Lines are globally sorted
by file, so a large response can span as many tasks as it needs. Each output row has the ``line``
text, the ``RESPONSE_KEY`` columns, ``subfolder``, ``file_name``, ``layout`` and ``date``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit

from tickerloom.functions.csv_text import escape_cell, format_line
from tickerloom.functions.numbers import format_double
from tickerloom.functions.sql import case_when, literal, aliased_columns
from tickerloom.plans import feeds
from tickerloom.schema import PERIOD_KEY, PRICES, STATEMENT_TABLES, LoadedTable
from tickerloom.sources.staging import ITEMS

RESPONSE_KEY = ("ticker", "dataset", *feeds.RESPONSE_ORDER)

LAYOUTS = {
    PRICES.kind: PRICES.required_labels,
    **{table.kind: (*PERIOD_KEY, *table.labels.values()) for table in STATEMENT_TABLES},
    ITEMS: (*PERIOD_KEY, "line_item", "amount"),
}
HEADERS = {layout: ",".join(labels) + "\n" for layout, labels in LAYOUTS.items()}

_FILE_NAME = (
    f"concat(ticker, '_', dataset, IF(layout = '{ITEMS}', '.{ITEMS}', ''), '.csv')"
)


def build_price_lines(bars_df: DataFrame) -> DataFrame:
    """Format each response's distinct bars in ingestion order, so a day's first bar is loaded."""
    cells = [
        escape_cell("ticker"),
        *(f"string({name})" for name in PRICES.required_labels[1:]),
    ]
    sorted_df = bars_df.orderBy("subfolder", "ticker", "bar_id")
    return _to_csv_lines(
        sorted_df.withColumn("layout", lit(PRICES.kind)), _array_sql(cells)
    )


def build_statement_lines(
    lines_df: DataFrame, tables: Sequence[LoadedTable], subfolder_expr: str
) -> DataFrame:
    """Build the lines of two CSV files per response, both sorted by period descending.

    The wide file is pivoted to one row per period and one column per measure. The long file keeps
    every line item, with one row per period and label.
    """
    column_indices = {
        name: str(index) for table in tables for index, name in enumerate(table.labels)
    }
    # Emit each figure twice: as a line item row, and as its measure's column in the period's row.
    stack_expr = f"stack(2, true, 0, false, {case_when('measure', column_indices)}) AS (is_item, column)"
    amount_exprs = [
        f"max(IF(column = {index}, amount, NULL))"
        for index in sorted({*column_indices.values()})
    ]
    width_expr = case_when(
        "kind", {table.kind: str(len(table.labels)) for table in tables}
    )
    sorted_df = (
        feeds.extract_figures(feeds.parse_statement_lines(lines_df))
        .selectExpr("*", stack_expr)
        .filter("NOT is_item OR label IS NOT NULL")
        .withColumn("label", expr("IF(is_item, label, NULL)"))
        .groupBy(*feeds.STATEMENT_RESPONSE_KEY, "period_date", "is_item", "label")
        .agg(
            *aliased_columns(
                amounts=f"slice({_array_sql(amount_exprs)}, 1, IF(is_item, 1, {width_expr}))"
            )
        )
        .selectExpr("*", f"{subfolder_expr} AS subfolder")
        .orderBy(
            "subfolder", *feeds.STATEMENT_KEY, "is_item", desc("period_date"), "label"
        )
        .selectExpr(
            "*",
            f"{feeds.STATEMENT_DATASET} AS dataset",
            f"IF(is_item, {literal(ITEMS)}, kind) AS layout",
            "period_date AS date",
        )
    )
    cells_expr = f"""concat(
        array({escape_cell("ticker")}, string(date), period_type),
        IF(is_item, array({escape_cell("label")}), array()),
        transform(amounts, amount -> {format_double("nanvl(amount, NULL)")}))"""
    return _to_csv_lines(sorted_df, cells_expr)


def _to_csv_lines(df: DataFrame, cells_expr: str) -> DataFrame:
    return df.select(
        "subfolder",
        *RESPONSE_KEY,
        "layout",
        "date",
        *aliased_columns(file_name=_FILE_NAME, line=format_line(cells_expr)),
    )


def _array_sql(values: Sequence[str]) -> str:
    return f"array({', '.join(values)})"
