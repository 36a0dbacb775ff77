"""Shared DuckDB SQL expressions and CTEs for rounding, price bars, statements and staged rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from tickerloom.schema import LOADED_TABLES, PRICE_COLUMNS, PRICES, STATEMENT_TABLES


def ratio(numerator: str, denominator: str, places: int = 2, factor: int = 1) -> str:
    """Build SQL for a quotient rounded half away from zero.

    Uses integer arithmetic because DuckDB divides decimals as doubles.
    """
    num, den = (
        f"(({expr})::DECIMAL(34,2) * 100)::HUGEINT" for expr in (numerator, denominator)
    )
    scale = factor * 10**places
    magnitude = f"(2 * abs({num}) * {scale} + abs({den})) // nullif(2 * abs({den}), 0)"
    signed = f"(sign({num}) * sign({den}) * ({magnitude}))::DECIMAL(34,0)"
    return f"({signed} * {10**-places:.{places}f})::DECIMAL(38,{places})"


def percent(numerator: str, denominator: str, places: int = 2) -> str:
    return ratio(numerator, denominator, places, factor=100)


def growth(current: str, previous: str, places: int = 2) -> str:
    return percent(f"{current}::DECIMAL(30,2) - {previous}", previous, places)


def to_money(expr: str) -> str:
    return f"TRY_CAST(({expr})::VARCHAR AS DECIMAL(20,2))"


def to_price(expr: str) -> str:
    return f"TRY_CAST({to_money(expr)} AS DECIMAL(10,2))"


def nan_to_null(expr: str) -> str:
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def is_number(expr: str) -> str:
    return rf"regexp_full_match({expr}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"


def number(expr: str, data_type: str = "DECIMAL(20,2)") -> str:
    return f"""CASE WHEN NOT {is_number(expr)} THEN NULL
        WHEN abs(TRY_CAST({expr} AS DOUBLE)) < 0.001 THEN 0
        ELSE TRY_CAST(trim({expr}) AS {data_type}) END::{data_type}"""


def parse_date(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '\d\d\d\d-\d\d-\d\d') AND {expr} >= '0001'
        THEN TRY_CAST({expr} AS DATE) END"""


def cell(label: str) -> str:
    """Build SQL to look up a cell by header label in ``csv_rows`` or a CTE derived from it."""
    return f"nullif(cells[list_position(header, '{label}')], '')"


def normalize_text(expr: str) -> str:
    return rf"lower(trim({expr}, E' \t\r\n'))"


def union_all(items: Iterable, build_select: Callable[..., str]) -> str:
    return "\nUNION ALL\n".join(map(build_select, items))


GROSS_MARGIN = percent("gross_profit", "revenue")
NET_MARGIN = percent("net_income", "revenue")
DEBT_TO_EQUITY = ratio("total_debt", "total_equity")
IS_TRACKED = "ticker IN (SELECT ticker FROM companies)"
IN_RANGE = "date >= DATE '2019-01-01' AND date < run_date"
IS_ANNUAL = "period_type = 'annual' AND ticker IS NOT NULL"
IS_QUARTERLY = "period_type = 'quarterly' AND ticker IS NOT NULL"

BARS_CTE = f"""bars AS (
    SELECT DISTINCT bar_id, fetch_id, run_date, ticker, volume, dividends, stock_splits,
        make_timestamp(epoch_us(bar_time) + utc_offset_min::BIGINT * 60000000)::DATE AS date,
        {", ".join(f"{nan_to_null(name)} AS {name}" for name in PRICE_COLUMNS)}
    FROM price_feed)"""

LATEST_BARS_CTE = f"""{BARS_CTE},
last_bars AS (
    FROM bars QUALIFY 1 = row_number() OVER (
        PARTITION BY ticker, date ORDER BY run_date DESC, fetch_id DESC, bar_id DESC)),
splits AS (FROM last_bars WHERE isfinite(stock_splits) AND stock_splits > 0)"""

RETURNS_CTE = """returns AS (
    SELECT ticker, date,
        (close * 100)::DOUBLE / lag((close * 100)::DOUBLE) OVER (PARTITION BY ticker ORDER BY date)
            - 1 AS daily_return
    FROM stock_prices WHERE ticker IS NOT NULL AND close > 0
    QUALIFY daily_return IS NOT NULL)"""

_MEASURE_ROWS = ", ".join(
    f"('{table.name}', '{table.kind}', '{label}', '{measure}')"
    for table in STATEMENT_TABLES
    for measure, label in table.labels.items()
)
MEASURES_CTE = f"measures(table_name, kind, label, measure) AS (VALUES {_MEASURE_ROWS})"

FIGURES_CTE = rf"""{MEASURES_CTE},
lines AS (
    SELECT * FROM (
        SELECT DISTINCT ON (line_id) *,
            CASE kind WHEN 'income' THEN line_item ELSE trim(line_item, E' \t\r\n') END AS label
        FROM statement_feed)
    LEFT JOIN measures USING (kind, label)),
cells AS (
    SELECT * EXCLUDE (cell), cell.period_end AS period_date, cell.amount AS amount,
        {to_money("cell.amount")} AS money
    FROM (
        SELECT * EXCLUDE (cells), unnest(cells) AS cell,
            generate_subscripts(cells, 1)::INT AS cell_no
        FROM lines)
    WHERE cell.period_end IS NOT NULL),
figures AS (
    SELECT * FROM cells
    QUALIFY 1 = row_number() OVER (
        PARTITION BY run_date, fetch_id, ticker, kind, period_type, label, period_date
        ORDER BY line_id, cell_no)),
newest_figures AS (
    SELECT * FROM figures WHERE money IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY ticker, kind, period_type, label, period_date
        ORDER BY run_date DESC, fetch_id DESC))"""

CSV_ROWS_CTE = r"""csv_lines AS (
    SELECT file_id, run_date, file_name, row_no,
        list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda c: CASE WHEN c LIKE '"%"' THEN replace(c[2:-2], '""', '"') ELSE c END) AS cells
    FROM (
        SELECT *, unnest(texts) AS line, generate_subscripts(texts, 1)::INT - 1 AS row_no
        FROM (
            SELECT * EXCLUDE (body),
                list_filter(regexp_split_to_array(body, '\r?\n'), lambda t: t <> '') AS texts
            FROM staged_files))),
headers AS (SELECT file_id, cells AS header FROM csv_lines WHERE row_no = 0),
csv_rows AS (SELECT * FROM csv_lines JOIN headers USING (file_id) WHERE row_no > 0),
routes AS (
    SELECT file_id, 'stock_prices' AS table_name FROM staged_files
    WHERE ends_with(file_name, '_stock_prices.csv')
    UNION ALL
    SELECT file_id, 'income_statements' FROM staged_files
    WHERE ends_with(file_name, '_income_annual.csv')
        OR ends_with(file_name, '_income_quarterly.csv')
    UNION ALL
    SELECT file_id, 'balance_sheets' FROM staged_files WHERE contains(file_name, 'balance')
    UNION ALL
    SELECT file_id, 'cash_flows' FROM staged_files WHERE contains(file_name, 'cashflow'))"""

_STORED_ROWS = union_all(
    LOADED_TABLES,
    lambda table: f"""SELECT '{table.name}' AS table_name, ticker,
        {table.date_column} AS row_date,
        {"''" if table is PRICES else "period_type"} AS period_type,
        {table.headline}::DECIMAL(20,2) AS amount
    FROM {table.name}""",
)
STORED_CTE = f"stored AS ({_STORED_ROWS})"

_HEADLINES = (
    f"WHEN '{t.name}' THEN {cell(t.labels[t.headline])}" for t in LOADED_TABLES
)
HEADLINE_CELL = f"CASE table_name {' '.join(_HEADLINES)} END"

VOLUME = f"TRY_CAST({number(cell('volume'), 'DECIMAL(20,0)')} AS BIGINT)"
_HAS_INVALID_PRICE = " OR ".join(
    f"({cell(name)} <> 'NaN' AND TRY_CAST({number(cell(name))} AS DECIMAL(10,2)) IS NULL)"
    for name in PRICE_COLUMNS
)

STAGED_ROWS_CTE = rf"""{CSV_ROWS_CTE}, {STORED_CTE},
keyed_rows AS (
    SELECT *, {cell("ticker")} AS ticker,
        CASE table_name WHEN 'stock_prices' THEN '' ELSE {cell("period_type")} END AS period_type,
        CASE table_name WHEN 'stock_prices' THEN {cell("date")}
            ELSE {cell("period_date")} END AS date_text,
        {parse_date("date_text")} AS row_date
    FROM csv_rows JOIN routes USING (file_id)),
offers AS (
    SELECT *, ticker IS NULL OR period_type IS NULL AS has_null_key,
        EXISTS (
            SELECT 1 FROM stored s
            WHERE s.table_name = k.table_name AND s.ticker = k.ticker
                AND s.row_date = k.row_date AND s.period_type = k.period_type) AS is_stored,
        list_filter([
            CASE WHEN NOT list_has_all(header, CASE table_name
                WHEN 'stock_prices'
                THEN ['ticker', 'date', 'open', 'high', 'low', 'close', 'volume']
                ELSE ['ticker', 'period_date', 'period_type'] END) THEN 'missing_column' END,
            CASE WHEN row_date IS NULL THEN 'bad_date' END,
            CASE WHEN length(ticker) > 10 OR length(period_type) > 10 THEN 'too_long' END,
            CASE WHEN ticker IS NOT NULL AND NOT {IS_TRACKED} THEN 'unknown_ticker' END,
            CASE WHEN table_name = 'stock_prices'
                AND ({_HAS_INVALID_PRICE} OR ({cell("volume")} <> 'NaN' AND {VOLUME} IS NULL))
                THEN 'bad_number' END
        ], lambda rule: rule IS NOT NULL) AS broken_rules
    FROM keyed_rows k)"""


def strict_load_cte(tables: Iterable = LOADED_TABLES) -> str:
    """Build the CTEs ``loads`` (status per run and table) and ``added`` (inserted rows)."""
    steps = ", ".join(f"({step}, '{table.name}')" for step, table in enumerate(tables))
    return f"""{STAGED_ROWS_CTE},
steps(step, table_name) AS (VALUES {steps}),
counted AS (
    SELECT r.run_date, t.step, t.table_name, count(o.row_no) AS offered_rows,
        count(o.row_no) FILTER (WHERE len(broken_rules) > 0) AS invalid_rows
    FROM (SELECT DISTINCT run_date FROM staged_files) r
    JOIN steps t ON true
    LEFT JOIN offers o ON o.run_date = r.run_date AND o.table_name = t.table_name
    GROUP BY ALL),
loads AS (
    SELECT *, CASE
        WHEN sum(invalid_rows) OVER (PARTITION BY run_date ORDER BY step) > invalid_rows
            THEN 'skipped'
        WHEN invalid_rows > 0 THEN 'failed' ELSE 'committed' END AS status
    FROM counted),
added AS (
    SELECT * FROM offers JOIN loads USING (run_date, table_name)
    WHERE status = 'committed' AND NOT is_stored
    QUALIFY has_null_key OR 1 = row_number() OVER (
        PARTITION BY table_name, ticker, row_date, period_type
        ORDER BY run_date, file_name, row_no))"""
