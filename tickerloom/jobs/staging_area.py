"""Query the files that collection runs have staged and the responses they have skipped."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickerloom.functions.csv_text import cell_at, unescape_cell
from tickerloom.functions.sql import literal, literals, aliased_columns
from tickerloom.plans import staged
from tickerloom.plans.csv_files import LAYOUTS, RESPONSE_KEY
from tickerloom.plans.feeds import RESPONSE_ORDER
from tickerloom.schema import PRICE_COLUMNS, PRICES, LoadedTable
from tickerloom.sources.staging import DATASET, ITEMS, StagingFolder

_IS_ITEM = f"layout = {literal(ITEMS)}"


class StagingArea:
    """A staging folder and the collection log in its ``_log`` subfolder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.folder = StagingFolder(spark, self.path)
        self.response_log = self.folder.log["responses"]

    def files(self, run_dates: Iterable[date] | None = None) -> DataFrame:
        """Read the loadable files and their content, optionally only for the given run dates."""
        run_filter = (
            "true"
            if run_dates is None
            else f"subfolder IN ({literals(map(str, run_dates))})"
        )
        return self.folder.read(
            self.folder.collected().filter(f"NOT {_IS_ITEM} AND {run_filter}")
        )

    def listing(self) -> DataFrame:
        """List each staged file with its source response, row count and date range."""
        return (
            self.folder.collected()
            .filter(f"NOT {_IS_ITEM}")
            .groupBy(*DATASET, *RESPONSE_ORDER, "file_name")
            .agg(
                *aliased_columns(
                    data_rows="sum(data_rows)",
                    first_date="min(first_date)",
                    last_date="max(last_date)",
                )
            )
        )

    def skipped(self) -> DataFrame:
        """Return the ``empty`` responses and per-ticker ``absent`` datasets, which have no file."""
        skipped_df = self.response_log.read().filter("outcome <> 'staged'")
        return skipped_df.selectExpr("collection_no", *RESPONSE_KEY, "outcome")

    def summary(self) -> DataFrame:
        """Count the latest collection's staged, empty and absent outcomes per dataset."""
        latest_df = self.response_log.read().filter(
            f"collection_no = {self.response_log.version}"
        )
        count_exprs = {
            name: f"count_if(outcome = '{name}')"
            for name in ("staged", "empty", "absent")
        }
        return (
            latest_df.groupBy("dataset")
            .agg(*aliased_columns(**count_exprs))
            .orderBy("dataset")
        )

    def price_rows(self) -> DataFrame:
        """Parse the staged price files into unrounded price bars."""
        dtypes = {
            "date": "date",
            **dict.fromkeys(PRICE_COLUMNS, "double"),
            "volume": "bigint",
        }
        cast_exprs = {
            name: f"{dtype}({_cell(PRICES.kind, name)})"
            for name, dtype in dtypes.items()
        }
        return self._rows_of(PRICES).select(
            "run_date", "ticker", *aliased_columns(**cast_exprs)
        )

    def statement_rows(self, table: LoadedTable) -> DataFrame:
        """Return a statement table's staged measures, unrounded, per run, ticker and period."""
        period_columns = aliased_columns(
            period_type=_cell(table.kind, "period_type"),
            period_date=f"date({_cell(table.kind, 'period_date')})",
        )
        measure_exprs = {
            measure: f"max(double(IF({_IS_ITEM}, NULL, {_cell(table.kind, label)})))"
            for measure, label in table.labels.items()
        }
        item_count_expr = (
            f"count_if({_IS_ITEM} AND {_cell(ITEMS, 'amount')} IS NOT NULL)"
        )
        by_period = self._rows_of(table).groupBy("run_date", "ticker", *period_columns)
        return by_period.agg(
            *aliased_columns(filled_items=item_count_expr, **measure_exprs)
        )

    def _rows_of(self, table: LoadedTable) -> DataFrame:
        entries_df = self.folder.collected().filter(
            f"dataset IN ({literals(table.datasets)})"
        )
        files_df = self.folder.read(entries_df).select("run_date", "layout", "body")
        ticker_expr = unescape_cell(_cell(table.kind, "ticker"))
        return staged.data_rows(staged.with_header(files_df)).selectExpr(
            "*", f"{ticker_expr} AS ticker"
        )


def _cell(layout: str, label: str) -> str:
    return cell_at("cells", str(LAYOUTS[layout].index(label)))
