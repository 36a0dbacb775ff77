"""Generate a small test dataset with a high proportion of edge-case rows.

All data is synthetic, including the malformed CSV text. Values are sampled from
short lists so that ties, duplicates and collisions are common.
"""

from __future__ import annotations

import itertools
import random
from datetime import date, timedelta
from math import inf, nan

from tests import builders
from tickerloom.plans.revisions import IMPAIRMENT_LABEL
from tickerloom.schema import (
    COMPANIES,
    LOADED_TABLES,
    METRIC_FILES,
    OPERATING_METRICS,
    PRICE_COLUMNS,
    PRICE_FEED,
    PRICES,
    STAGED_FILES,
    STATEMENT_FEED,
    STATEMENT_TABLES,
    WATCHLIST,
    LoadedTable,
    Table,
)

TRACKED_TICKERS = [
    "AAA",
    "BBB",
    "NA",
    "A/B:%2F",
    ".IDX",
    'Q,"X',
    "É電 +",
    "it's\\",
    "𝒵",
    "balance",
]
UNTRACKED_TICKERS = ["aaa", " AAA", "ZZZ", "WAYTOOLONGTICKER"]
RUN_DATES = [date(2026, 3, 1) + timedelta(weeks=week) for week in range(6)]
PERIOD_ENDS = [
    date(year, month, last_day)
    for year in range(2021, 2026)
    for month, last_day in ((3, 31), (6, 30), (9, 30), (12, 31))
]
IRREGULAR_PERIOD_ENDS = [date(2023, 12, 2), date(2024, 1, 31), date(2021, 6, 1)]

AMOUNTS = [
    None,
    0,
    1,
    -1,
    "0.01",
    200,
    201,
    -201,
    20000,
    22469,
    10049996,
    10**9,
    -4 * 10**6,
]
HUGE_AMOUNTS = ["999999999999999999.99", "-999999999999999999.99"]
CLOSES = [None, 0, -1, "0.01", 10, "10.01", "10.02", 20]
FEED_PRICES = [
    None,
    nan,
    0.0,
    -0.004,
    10.0,
    10.005,
    10.004999,
    1.005,
    2.675,
    99999999.994,
    1e-7,
]
OUT_OF_RANGE_PRICES = [inf, -inf, 99999999.995, 4294967295.0]
FEED_AMOUNTS = [
    None,
    nan,
    inf,
    0.0,
    1.005,
    -2.675,
    200.0,
    201.0,
    1e9,
    1e18,
    2.82879384806159e17,
]
NUMBER_CELLS = [
    "",
    "NaN",
    "1",
    "10.005",
    " 12 ",
    "1e3",
    "-.5",
    "+7.",
    '"3.5"',
    "0.495",
    "0e50",
]
MALFORMED_CELLS = [
    '"1,250"',
    "$75",
    "2.5d",
    "inf",
    " ",
    "1e30",
    "0x1F",
    "−5",
    "1e-999999999",
    '""',
]


def generate_messy_tables(seed: int) -> dict[Table, list[dict]]:
    rng = random.Random(seed)
    business_models = ["TPO", "TPO", "Loan", "tpo", None]
    return {
        COMPANIES: [
            builders.company(ticker, rng.choice(business_models))
            | {"headquarters": rng.choice(["North", "South", None])}
            for ticker in [*TRACKED_TICKERS, "IDLE"]
        ],
        WATCHLIST: _generate_watchlist(rng),
        PRICES: _generate_prices(rng),
        **{
            table: _generate_periods(rng, table.value_columns, AMOUNTS)
            for table in STATEMENT_TABLES
        },
        OPERATING_METRICS: _generate_operating_metrics(rng),
        PRICE_FEED: _add_duplicates(rng, _generate_price_feed(rng)),
        STATEMENT_FEED: _add_duplicates(rng, _generate_statement_feed(rng)),
        STAGED_FILES: _generate_staged_files(rng),
        METRIC_FILES: _generate_metric_files(rng),
    }


def _choose_with_edge_cases(
    rng: random.Random, edge_case_rate: float, edge_cases: list, normal_values: list
) -> object:
    return rng.choice(edge_cases if rng.random() < edge_case_rate else normal_values)


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates


def _generate_watchlist(rng: random.Random) -> list[dict]:
    return [
        {
            "entry_id": entry_id,
            "ticker": rng.choice(
                [*TRACKED_TICKERS[:2], *UNTRACKED_TICKERS, "", "𝒵" * 10, None]
            ),
            "name": rng.choice(["One", "Two", "", "𝒵" * 100, "x" * 101, None]),
            "headquarters": rng.choice(["North", None, None, "x" * 101]),
            "founded": rng.choice([1999, None]),
            "business_model": rng.choice(["TPO", None, "x" * 50, "x" * 51]),
        }
        for entry_id in rng.sample(range(-50, 50), 60)
    ]


def _generate_prices(rng: random.Random) -> list[dict]:
    rows = []
    for ticker in [*TRACKED_TICKERS[:6], "ZZZ", None, None]:
        density = rng.choice([0.02, 0.3, 0.7, 0.7])
        for offset in range(500):
            if rng.random() < density:
                other_prices = {name: rng.choice(CLOSES) for name in PRICE_COLUMNS[:3]}
                close = _choose_with_edge_cases(
                    rng, 0.2, [*CLOSES, "99999999.99"], [10, "10.01", "10.02"]
                )
                volume = rng.choice([None, 0, -5, 100, 300, 2**63 - 1])
                trade_date = date(2026, 2, 27) - timedelta(offset)
                rows.append(
                    builders.price_row(
                        ticker, trade_date, close, volume=volume, **other_prices
                    )
                )
    return rows


def _generate_periods(
    rng: random.Random, columns: list[str], amounts: list
) -> list[dict]:
    rows = []
    for ticker, period_type, period_end in itertools.product(
        [*TRACKED_TICKERS, "ZZZ", None, None, None],
        ["annual", "quarterly", "Annual", None],
        PERIOD_ENDS + IRREGULAR_PERIOD_ENDS,
    ):
        is_regular = period_end in PERIOD_ENDS and (
            period_type == "quarterly" or period_end.month == 12
        )
        if rng.random() < (0.8 if is_regular else 0.1):
            values = {
                name: _choose_with_edge_cases(rng, 0.02, HUGE_AMOUNTS, amounts)
                for name in columns
            }
            rows.append(builders.period_row(ticker, period_end, period_type, **values))
    # Assign sparse IDs that do not follow date order.
    for row, row_id in zip(rows, rng.sample(range(2**25), len(rows))):
        row["id"] = row_id
    return rows


def _generate_operating_metrics(rng: random.Random) -> list[dict]:
    return [
        row
        | {
            "installed_mw": rng.choice(
                [None, 0, "0.01", 8, "99999999.99", "-99999999.99"]
            ),
            "customers": rng.choice([None, 0, 3, 2**31 - 1, -(2**31)]),
            "recurring_revenue": rng.choice(
                [None, 0, 201, 10**18 - 1, 10**18, -(2**63)]
            ),
        }
        for row in _generate_periods(rng, [], [])
    ]


def _generate_price_feed(rng: random.Random) -> list[dict]:
    trade_dates = [
        date(2018, 12, 31),
        date(2019, 1, 1),
        *(RUN_DATES[0] + timedelta(n) for n in range(-25, 10)),
    ]
    rows = []
    for _ in range(120):
        run_date = rng.choice(RUN_DATES)
        ticker = _choose_with_edge_cases(rng, 0.2, UNTRACKED_TICKERS, TRACKED_TICKERS)
        response_fields = {"run_date": run_date, "fetch_id": rng.randrange(40)}
        for trade_date in rng.choices(trade_dates, k=rng.choice([1, 1, 5, 30])):
            out_of_range_rate = 0.02 if run_date == RUN_DATES[2] else 0
            row = builders.price_feed_row(
                ticker,
                trade_date,
                None,
                rng.choice([-720, -300, 0, 330, 840]),
                **response_fields,
            )
            row["bar_time"] += timedelta(
                microseconds=rng.choice([0, 0, 86_399_999_999])
            )
            row |= {
                name: _choose_with_edge_cases(
                    rng, out_of_range_rate, OUT_OF_RANGE_PRICES, FEED_PRICES
                )
                for name in PRICE_COLUMNS
            }
            row["volume"] = rng.choice([None, 0, 100, 2**63 - 1])
            row["stock_splits"] = _choose_with_edge_cases(
                rng, 0.2, [2.0, 0.1, -1.0, nan, inf, None], [0.0]
            )
            row["dividends"] = _choose_with_edge_cases(
                rng, 0.2, [0.25, 1.5, -1.0, nan, inf, None], [0.0]
            )
            rows.append(row)
    for row, bar_id in zip(rows, rng.sample(range(-(2**15), 2**15), len(rows))):
        row["bar_id"] = bar_id
    return rows


def _generate_statement_feed(rng: random.Random) -> list[dict]:
    edge_case_labels = [
        None,
        "",
        " ",
        "ticker",
        'A "B", C',
        "Two\nLines",
        IMPAIRMENT_LABEL,
        "𝒵",
        "ｚ",
    ]
    period_ends = [None, *PERIOD_ENDS[-5:], date(2026, 1, 31)]
    rows = []
    for _ in range(400):
        table = rng.choice(STATEMENT_TABLES)
        response_fields = {
            "ticker": _choose_with_edge_cases(
                rng, 0.15, UNTRACKED_TICKERS, TRACKED_TICKERS
            ),
            "run_date": rng.choice(RUN_DATES),
            "fetch_id": rng.randrange(40),
            "kind": table.kind,
            "period_type": _choose_with_edge_cases(
                rng, 0.1, ["ttm", "Annual"], ["annual", "annual", "quarterly"]
            ),
        }
        for _ in range(rng.choice([1, 4, 9])):
            padding = _choose_with_edge_cases(
                rng, 0.15, [" {}", "{}\t", "{}\r\n", "{} "], ["{}"]
            )
            labels = [padding.format(label) for label in table.labels.values()]
            cells = [
                {
                    "period_end": rng.choice(period_ends),
                    "amount": rng.choice(FEED_AMOUNTS),
                }
                for _ in range(rng.choice([0, 1, 4, 6]))
            ]
            label = _choose_with_edge_cases(rng, 0.3, edge_case_labels, labels)
            cells = _choose_with_edge_cases(rng, 0.1, [None], [cells])
            rows.append(response_fields | {"line_item": label, "cells": cells})
    for row, line_id in zip(rows, rng.sample(range(2**25), len(rows))):
        row["line_id"] = line_id
    return rows


def _generate_staged_files(rng: random.Random) -> list[dict]:
    files = []
    for run_date, table, file_index in itertools.product(
        RUN_DATES, LOADED_TABLES, range(6)
    ):
        dataset = table.kind if table is PRICES else f"{table.kind}_annual"
        suffix = _choose_with_edge_cases(
            rng, 0.2, [".CSV", ".csv.bak", "_ttm.csv", ".csv\n"], [".csv"]
        )
        is_faulty = (RUN_DATES.index(run_date), LOADED_TABLES.index(table)) in {
            (1, 0),
            (2, 2),
            (4, 3),
        }
        body = _choose_with_edge_cases(
            rng, 0.1, ["", "\r\n\n"], [_generate_csv_body(rng, table, is_faulty)]
        )
        file_name = f"F{file_index}_{dataset}{suffix}"
        files.append(
            builders.staged_file(file_name, run_date=run_date) | {"body": body}
        )
    multi_table_file = builders.staged_file(
        "old_balance_cashflow.csv", run_date=RUN_DATES[0]
    )
    return [
        *files,
        multi_table_file
        | {"body": _generate_csv_body(rng, STATEMENT_TABLES[1], False)},
        builders.staged_file(
            "notes.txt", "Checked", "by hand", run_date=date(2026, 5, 1)
        ),
    ]


def _generate_metric_files(rng: random.Random) -> list[dict]:
    return [
        builders.staged_file(
            f"F{file_index}_metrics_{period_type}.csv", run_date=run_date
        )
        | {
            "body": _generate_csv_body(
                rng, OPERATING_METRICS, is_faulty=run_date == RUN_DATES[1]
            )
        }
        for run_date, file_index, period_type in itertools.product(
            RUN_DATES, range(3), ["annual", "ttm"]
        )
    ]


def _generate_csv_body(rng: random.Random, table: LoadedTable, is_faulty: bool) -> str:
    def maybe_quote(text: str) -> str:
        needs_quotes = "," in text or '"' in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def generate_cell(label: str) -> str:
        error_rate = 0.15 if is_faulty else 0
        if label == "ticker":
            return maybe_quote(
                _choose_with_edge_cases(
                    rng, error_rate, UNTRACKED_TICKERS, [*TRACKED_TICKERS, ""]
                )
            )
        if label == "period_type":
            valid_length_values = ["annual", "annual", "quarterly", "FY", ""]
            return _choose_with_edge_cases(
                rng, error_rate, ["half-yearly"], valid_length_values
            )
        if label == table.date_column:
            invalid_dates = [
                "",
                "2025-02-30",
                "2025-1-1",
                " 2025-12-31",
                "2025-12-31T00",
                "0000-01-01",
            ]
            return maybe_quote(
                _choose_with_edge_cases(
                    rng, error_rate, invalid_dates, list(map(str, PERIOD_ENDS[-4:]))
                )
            )
        if table is PRICES:
            overflow_values = ["99999999.995", "9223372036854775807.5"]
            return _choose_with_edge_cases(
                rng, error_rate, MALFORMED_CELLS + overflow_values, NUMBER_CELLS
            )
        if label in ("Installed MW", "Customers"):
            return _choose_with_edge_cases(
                rng,
                error_rate,
                ["1e30", "2147483647.5"],
                [*NUMBER_CELLS, *MALFORMED_CELLS[:5]],
            )
        return rng.choice([*NUMBER_CELLS, *MALFORMED_CELLS, "999999999999999999.995"])

    optional_labels = [
        *table.labels.values(),
        "",
        'A "B", C',
        f" {table.labels[table.headline]}",
    ]
    if table is OPERATING_METRICS:
        optional_labels.append(table.count_label)
    labels = [*table.required_labels, *rng.choices(optional_labels, k=6)]
    rng.shuffle(labels)
    if is_faulty and rng.random() < 0.3:
        labels.remove(rng.choice(table.required_labels))
    min_cell_count = 1 if is_faulty else labels.index(table.date_column) + 1
    lines = [",".join(map(maybe_quote, labels))]
    for _ in range(rng.choice([0, 3, 12])):
        cells = [*map(generate_cell, labels), "surplus"]
        lines.append(
            ",".join(
                cells[
                    : _choose_with_edge_cases(
                        rng, 0.2, [min_cell_count, None], [len(labels)]
                    )
                ]
            )
        )
    line_endings = ["\n", "\r\n", "\n\n", "\r\n\r\n"]
    return (
        rng.choice(["", "\n"])
        + rng.choice(line_endings).join(lines)
        + rng.choice(["", *line_endings])
    )
