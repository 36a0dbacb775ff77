"""Read staged CSV files: route by file name, map cells by header, then cast and validate rows.

``files`` always has one row per file, with ``file_id``, ``run_date``, ``file_name`` and
``body``. Headers are resolved once per file, and only ticker validation requires a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tickerloom.functions.csv_text import cell_at, position_of, split_cells, split_lines
from tickerloom.functions.dates import parse_date
from tickerloom.functions.numbers import (
    fits_price,
    is_number,
    parse_bigint,
    parse_decimal,
)
from tickerloom.functions.sql import case_when, literal, literals, names_where
from tickerloom.operators.keyed import salted_join
from tickerloom.schema import (
    LOADED_TABLES,
    MAX_LENGTH,
    OPERATING_METRICS,
    PRICES,
    LoadedTable,
)

FILE_COLUMNS = ("file_id", "run_date", "file_name")
# Key columns of a staged row, shared by all tables. Prices have an empty period type.
STAGED_ROW_KEY = ("table_name", "ticker", "row_date", "period_type")

IS_CSV = "endswith(file_name, '.csv')"
UNROUTED = "unrouted"

# A staged row has a numbered amount slot for each label of its target table.
AMOUNT_SLOTS = range(max(len(table.labels) for table in LOADED_TABLES))
STAGED_VALUE_COLUMNS = (*(f"amount_{slot}" for slot in AMOUNT_SLOTS), "whole_number")

_IS_PRICES = f"table_name = {literal(PRICES.name)}"
_IS_METRICS = f"table_name = {literal(OPERATING_METRICS.name)}"


def _is_invalid_number(text_column: str, is_valid: str) -> str:
    return f"({text_column} <> 'NaN' AND ({is_valid}) IS NOT TRUE)"


_INVALID_NUMBER_CHECKS = [
    *(
        _is_invalid_number(f"text_{slot}", fits_price(f"amount_{slot}"))
        for slot in range(len(PRICES.labels))
    ),
    _is_invalid_number("count_text", "whole_number IS NOT NULL"),
]
_OVERFLOW_CHECKS = [
    f"{is_number('text_0')} AND ({fits_price('amount_0')}) IS NOT TRUE",
    f"{is_number('count_text')} AND try_cast(whole_number AS int) IS NULL",
]

# Row-level validation rules. Ticker validation is separate because it needs the company table.
ROW_RULES = {
    "bad_date": "row_date IS NULL",
    "bad_number": f"{_IS_PRICES} AND ({' OR '.join(_INVALID_NUMBER_CHECKS)})",
    "missing_column": "NOT has_required_labels",
    "overflow": f"{_IS_METRICS} AND ({' OR '.join(_OVERFLOW_CHECKS)})",
    "too_long": (
        f"length(ticker) > {MAX_LENGTH['ticker']} "
        f"OR length(period_type) > {MAX_LENGTH['period_type']}"
    ),
}
RULES = (*ROW_RULES, "unknown_ticker")
IS_INVALID = f"({' OR '.join(RULES)})"


def broken_rules(flag_template: str = "{}") -> str:
    """Build an array of violated rule names. ``flag_template`` can wrap flags in an aggregate."""
    return names_where({rule: flag_template.format(rule) for rule in RULES})


def matches_pattern(table: LoadedTable) -> str:
    """Build a predicate for file names that match the table's pattern, including extra copies."""
    return f"file_name RLIKE r'{table.file_pattern}'"


def names_dataset(table: LoadedTable) -> str:
    """Build a predicate matching only the file names the collect job uses for the table."""
    return " OR ".join(
        f"endswith(file_name, '_{dataset}.csv')" for dataset in table.datasets
    )


def route_files(
    files: DataFrame,
    tables: Sequence[LoadedTable] = LOADED_TABLES,
    *,
    takes: Callable[[LoadedTable], str] = matches_pattern,
    keep_unrouted: bool = False,
) -> DataFrame:
    """Route files by name only, returning one row per file and target ``table_name``."""
    if not keep_unrouted:
        files = files.filter(" OR ".join(map(takes, tables)))
    targets = names_where({table.name: takes(table) for table in tables})
    return files.selectExpr("*", f"explode_outer({targets}) AS target").selectExpr(
        *files.columns, f"coalesce(target, '{UNROUTED}') AS table_name"
    )


def with_header(files: DataFrame) -> DataFrame:
    """Replace ``body`` with the ``header`` labels (null for an empty file) and ``data_lines``."""
    other_columns = [name for name in files.columns if name != "body"]
    return files.selectExpr(
        *other_columns, f"{split_lines('body')} AS lines"
    ).selectExpr(
        *other_columns,
        f"{split_cells('get(lines, 0)')} AS header",
        "slice(lines, 2, size(lines)) AS data_lines",
    )


def data_rows(parsed_files: DataFrame, *, keep_empty_files: bool = False) -> DataFrame:
    """Explode data lines into rows with a 1-based ``row_no``, the raw ``line`` and its ``cells``.

    With ``keep_empty_files``, a file without data lines keeps one row with a null ``row_no``.
    """
    other_columns = [name for name in parsed_files.columns if name != "data_lines"]
    # An inner explode would add a filter on the array's size and so split each body twice.
    rows = parsed_files.selectExpr(
        *other_columns, "posexplode_outer(data_lines) AS (place, line)"
    )
    if not keep_empty_files:
        rows = rows.filter("line IS NOT NULL")
    cells_expr = f"{split_cells('line')} AS cells"
    return rows.selectExpr(*other_columns, "place + 1 AS row_no", "line", cells_expr)


def scan_mixed_csv(files: DataFrame) -> DataFrame:
    """Unpivot every ``.csv`` file to one row per cell, labelled using that file's header."""
    labels = "array_remove(array_distinct(header), '')"
    positions = f"transform({labels}, l -> struct(l AS label, {position_of('header', 'l')} AS at))"
    parsed_files = with_header(files.filter(IS_CSV)).selectExpr(
        "file_id", "data_lines", f"{positions} AS bindings"
    )
    return (
        data_rows(parsed_files)
        .selectExpr("file_id", "row_no", "cells", "inline_outer(bindings)")
        .filter("label IS NOT NULL")
        .selectExpr("file_id", "row_no", "label", f"{cell_at('cells', 'at')} AS cell")
    )


def extract_tickers(files: DataFrame) -> DataFrame:
    """Return ``file_id``, ``run_date`` and ``ticker`` for each row of files routed to a table."""
    routed = files.filter(" OR ".join(map(matches_pattern, LOADED_TABLES)))
    file_columns = ("file_id", "run_date")
    position = position_of("header", literal("ticker"))
    parsed_files = with_header(routed).selectExpr(
        *file_columns, "data_lines", f"{position} AS ticker_at"
    )
    return data_rows(parsed_files).selectExpr(
        *file_columns, f"{cell_at('cells', 'ticker_at')} AS ticker"
    )


def offered_rows(
    routed_files: DataFrame,
    tables: Sequence[LoadedTable] = LOADED_TABLES,
    *,
    keep_empty_files: bool = False,
) -> DataFrame:
    """Parse routed files into typed rows in a single pass, using a common schema for all tables.

    Each row has the file's columns, ``row_no``, ``line``, the ``STAGED_ROW_KEY`` columns, a flag
    for each of the ``ROW_RULES``, ``text_N`` and ``amount_N`` for each of the ``AMOUNT_SLOTS``,
    and its volume or customer count as ``whole_number``. Unparseable values become null.
    See :func:`table_column_exprs`.
    """

    def case_by_table(build_expr: Callable[[LoadedTable], str]) -> str:
        return case_when(
            "table_name", {table.name: build_expr(table) for table in tables}
        )

    slot_labels = case_by_table(
        lambda table: f"array({literals(table.labels.values())})"
    )
    required_labels = case_by_table(
        lambda table: f"array({literals(table.required_labels)})"
    )
    labels = {
        "ticker": literal("ticker"),
        "date_text": case_by_table(lambda table: literal(table.date_column)),
        "period_text": literal("period_type"),
        "count_text": case_by_table(
            lambda table: (
                literal(table.count_label) if table.count_label else "string(NULL)"
            )
        ),
        **{f"text_{slot}": f"get({slot_labels}, {slot})" for slot in AMOUNT_SLOTS},
    }
    file_columns = routed_files.drop("body", "table_name").columns
    parsed_files = with_header(routed_files).selectExpr(
        *file_columns,
        "table_name",
        "data_lines",
        *(
            f"{position_of('header', label)} AS {name}_at"
            for name, label in labels.items()
        ),
        f"size(array_except({required_labels}, header)) = 0 AS has_required_labels",
    )
    raw_rows = data_rows(parsed_files, keep_empty_files=keep_empty_files).selectExpr(
        "*", *(f"{cell_at('cells', f'{name}_at')} AS {name}" for name in labels)
    )
    typed_rows = raw_rows.selectExpr(
        "*",
        f"{parse_date('date_text')} AS row_date",
        f"IF({_IS_PRICES}, '', period_text) AS period_type",
        f"{parse_bigint('count_text')} AS whole_number",
        *(f"{parse_decimal(f'text_{slot}')} AS amount_{slot}" for slot in AMOUNT_SLOTS),
    )
    return typed_rows.selectExpr(
        *file_columns,
        "row_no",
        "line",
        *STAGED_ROW_KEY,
        *(f"text_{slot}" for slot in AMOUNT_SLOTS),
        *STAGED_VALUE_COLUMNS,
        *(
            f"line IS NOT NULL AND ({check}) IS TRUE AS {rule}"
            for rule, check in ROW_RULES.items()
        ),
    )


def check_tickers(summaries: DataFrame, companies: DataFrame) -> DataFrame:
    """Add the ``unknown_ticker`` flag to summaries. Expects few rows per file and ticker."""
    tracked_tickers = companies.selectExpr("ticker", "true AS is_tracked")
    return summaries.join(tracked_tickers, "ticker", "left").selectExpr(
        *summaries.columns,
        "ticker IS NOT NULL AND is_tracked IS NULL AS unknown_ticker",
    )


def find_unknown_tickers(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Return distinct ``file_id`` and ``ticker`` pairs whose ticker is not in ``companies``."""
    file_tickers = (
        df.filter("ticker IS NOT NULL").select("file_id", "ticker").distinct()
    )
    return salted_join(
        file_tickers, companies.select("ticker"), ["ticker"], "file_id", "left_anti"
    )


def flag_unknown_tickers(df: DataFrame, unknown_tickers: DataFrame) -> DataFrame:
    """Add the ``unknown_ticker`` flag to each row, using the :func:`find_unknown_tickers` result.

    Materialize that result first. It is usually small, and if Spark knows its size, it can
    broadcast it and avoid shuffling the rows.
    """
    flagged = df.join(
        unknown_tickers.selectExpr("*", "true AS flag"), ["file_id", "ticker"], "left"
    )
    return flagged.selectExpr(*df.columns, "flag IS NOT NULL AS unknown_ticker")


def table_column_exprs(table: LoadedTable) -> list[str]:
    """Build expressions that map a staged row to the target table's key and value columns."""
    key_exprs = [
        f"row_date AS {name}" if name == table.date_column else name
        for name in table.key
    ]
    slot_columns = {name: f"amount_{slot}" for slot, name in enumerate(table.labels)}
    value_exprs = (
        f"try_cast({slot_columns.get(name, 'whole_number')} AS {table.columns[name]}) AS {name}"
        for name in table.value_columns
    )
    return [*key_exprs, *value_exprs]


def staged_key_exprs(table: LoadedTable) -> list[str]:
    """Build expressions that map a stored row's key to the ``STAGED_ROW_KEY`` columns."""
    return [
        f"{literal(table.name)} AS table_name",
        "ticker",
        f"{table.date_column} AS row_date",
        "'' AS period_type" if table is PRICES else "period_type",
    ]


def conform_rows(files: DataFrame, table: LoadedTable) -> DataFrame:
    """Dry-run one table's load, returning all staged rows, valid or not, in the table's schema."""
    staged_rows = offered_rows(route_files(files, [table]))
    return staged_rows.selectExpr("file_id", "row_no", *table_column_exprs(table))
