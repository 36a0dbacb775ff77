"""Report vendor data that fails to load only because of case or whitespace mismatches.

Loads require exact matches on tickers and labels. These reports show what could be recovered
manually and what the vendor should be asked to fix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerloom.functions.numbers import as_money, fits_money
from tickerloom.functions.sql import case_when, literal, aliased_columns
from tickerloom.operators.keyed import last_per_key
from tickerloom.plans import feeds
from tickerloom.plans.feed_quality import count_ticker_rows
from tickerloom.plans.feeds import FIGURE_KEY, RESPONSE_ORDER
from tickerloom.schema import STATEMENT_TABLES


def _normalize_text(expr: str) -> str:
    return f"lower({feeds.trim_whitespace(expr)})"


def misspelled_tickers(
    price_feed: DataFrame,
    statement_feed: DataFrame,
    staged_files: DataFrame,
    companies: DataFrame,
) -> DataFrame:
    """Return unknown tickers that differ from a tracked ticker only in case or padding.

    ``meant_ticker`` is null when the match is ambiguous (``candidate_count`` is greater than 1).
    """
    ticker_lookup = companies.groupBy(
        *aliased_columns(spelling=_normalize_text("ticker"))
    ).agg(
        *aliased_columns(
            meant_ticker="IF(count(*) = 1, min(ticker), NULL)",
            candidate_count="count(*)",
        )
    )
    return (
        count_ticker_rows(price_feed, statement_feed, staged_files)
        .join(companies, "ticker", "left_anti")
        .selectExpr("*", f"{_normalize_text('ticker')} AS spelling")
        .join(ticker_lookup, "spelling")
        .selectExpr("source", "ticker", "row_count", "meant_ticker", "candidate_count")
    )


def mislabelled_figures(statement_feed: DataFrame) -> DataFrame:
    """Return measures whose latest valid figure has a label with mismatched case or padding.

    An exact label takes precedence, so variants in the same response are not reported.
    """
    matched_measure = case_when(
        f"concat(kind, '|', {_normalize_text('label')})",
        {
            f"{table.kind}|{label.lower()}": literal(measure)
            for table in STATEMENT_TABLES
            for measure, label in table.labels.items()
        },
    )
    candidates = (
        feeds.extract_figures(
            feeds.parse_statement_lines(statement_feed).filter(
                f"{matched_measure} IS NOT NULL"
            )
        )
        .filter(fits_money("amount"))
        .selectExpr(
            "* EXCEPT (measure)",
            f"{matched_measure} AS measure",
            "measure IS NOT NULL AS is_exact",
        )
    )
    return (
        last_per_key(candidates, FIGURE_KEY, (*RESPONSE_ORDER, "is_exact", "label"))
        .filter("NOT is_exact")
        .selectExpr(
            *FIGURE_KEY, "label", f"{as_money('amount')} AS amount", *RESPONSE_ORDER
        )
    )
