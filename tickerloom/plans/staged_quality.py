"""Data quality checks for staged files before they are loaded."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tickerloom.functions.csv_text import first_line, split_cells
from tickerloom.functions.numbers import is_number
from tickerloom.functions.sql import case_when, literals, aliased_columns, all_not_null
from tickerloom.operators.keyed import union_all
from tickerloom.plans import staged
from tickerloom.schema import STATEMENT_TABLES, LoadedTable
from tickerloom.session import materialize


def constraint_violations(files: DataFrame, companies: DataFrame) -> DataFrame:
    """Find staged rows that would fail to load, returning one row per rule violation."""
    staged_rows = staged.offered_rows(staged.route_files(files))
    unknown_tickers = staged.find_unknown_tickers(
        staged.extract_tickers(files), companies
    )
    rule_expr = f"explode_outer({staged.broken_rules()}) AS rule"
    return (
        staged.flag_unknown_tickers(
            staged_rows, materialize(unknown_tickers, "unknown-tickers")
        )
        .selectExpr("file_id", "table_name", "row_no", rule_expr, "ticker")
        .filter("rule IS NOT NULL")
    )


def load_audit(
    files: DataFrame, stored_tables: Mapping[LoadedTable, DataFrame]
) -> DataFrame:
    """Count the staged rows, and those already stored, per file and target table."""
    routed = staged.route_files(files, list(stored_tables), keep_unrouted=True)
    stored_keys = union_all(
        df.selectExpr(
            *staged.staged_key_exprs(table), "0L AS salt", "true AS is_stored"
        )
        for table, df in stored_tables.items()
    )
    # Salt join keys that contain a null: they never match and could skew one partition.
    salt_expr = f"IF({all_not_null(staged.STAGED_ROW_KEY)}, 0, xxhash64(file_id, row_no)) AS salt"
    return (
        staged.offered_rows(routed, keep_empty_files=True)
        .selectExpr("*", salt_expr)
        .join(stored_keys, [*staged.STAGED_ROW_KEY, "salt"], "left")
        .groupBy("file_id", "table_name", "run_date", "file_name")
        .agg(
            *aliased_columns(
                rows_offered="count(row_no)", already_stored="count(is_stored)"
            )
        )
    )


def unparsed_amounts(files: DataFrame) -> DataFrame:
    """Report non-empty statement cells that load as null, with the reason and their frequency."""
    measures = case_when(
        "table_name",
        {table.name: f"array({literals(table.labels)})" for table in STATEMENT_TABLES},
    )
    unparsed = ", ".join(
        f"IF(amount_{slot} IS NULL, text_{slot}, NULL)" for slot in staged.AMOUNT_SLOTS
    )
    return (
        staged.offered_rows(staged.route_files(files, STATEMENT_TABLES))
        .selectExpr(
            "file_id",
            "table_name",
            f"posexplode_outer(array({unparsed})) AS (slot, cell)",
        )
        .filter("cell IS NOT NULL")
        .selectExpr("file_id", f"get({measures}, slot) AS measure", "cell")
        .groupBy("measure", "cell")
        .agg(
            *aliased_columns(
                cell_count="count(*)", file_count="count(DISTINCT file_id)"
            )
        )
        .selectExpr(
            "measure",
            "cell",
            f"IF({is_number('cell')}, 'too_large', 'not_a_number') AS reason",
            "cell_count",
            "file_count",
        )
    )


def header_drift(files: DataFrame) -> DataFrame:
    """Detect header labels added to or removed from a file since the last run that staged it."""
    window = "PARTITION BY file_name ORDER BY run_date"

    def build_diff_expr(left: str, right: str, change_type: str) -> str:
        change_struct = f"struct(label AS label, '{change_type}' AS change_type)"
        return f"transform(array_except({left}, {right}), label -> {change_struct})"

    added = build_diff_expr("labels", "previous_labels", "added")
    removed = build_diff_expr("previous_labels", "labels", "removed")
    return (
        files.filter(staged.IS_CSV)
        .selectExpr("file_name", "run_date", f"{first_line('body')} AS line")
        .filter("line <> ''")
        .selectExpr(
            "file_name",
            "run_date",
            f"array_remove({split_cells('line')}, '') AS labels",
        )
        .selectExpr(
            "*",
            f"lag(run_date) OVER ({window}) AS previous_run",
            f"lag(labels) OVER ({window}) AS previous_labels",
        )
        .selectExpr("*", f"inline(concat({added}, {removed}))")
        .selectExpr("file_name", "run_date", "label", "previous_run", "change_type")
    )
