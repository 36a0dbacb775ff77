"""Streaming queries on the price feed: price ingestion and yearly statistics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickerloom.functions.numbers import as_price, fits_price, mean_price
from tickerloom.functions.sql import aliased_columns
from tickerloom.jobs.inserts import IdAllocator, filter_by_date_range, clustering_order
from tickerloom.operators.keyed import first_per_key, last_per_key
from tickerloom.operators.ordered import with_row_index
from tickerloom.plans import feeds
from tickerloom.plans.feeds import BAR_ORDER
from tickerloom.schema import COMPANIES, PRICE_COLUMNS, PRICE_FEED, PRICES
from tickerloom.sources.partitioned import DEFAULT_BUCKETS, PartitionedTable
from tickerloom.sources.store import Store
from tickerloom.streaming.runner import MicroBatch, read_landing_stream, start

QUARANTINED_BARS = "quarantined_bars"
YEARLY_PRICES = "yearly_prices"

_HAS_BAD_PRICE = " OR ".join(f"({fits_price(name)}) IS FALSE" for name in PRICE_COLUMNS)


def start_price_ingest(
    store: Store,
    landing_dir: str,
    *,
    history_start: date = feeds.HISTORY_START,
    every: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Start a stream that appends the first bar per tracked ticker and date to the price table.

    Keys already in the table are skipped. A bar with a price that does not fit the column type is
    written to ``QUARANTINED_BARS``, and a later bar for the same date can still be ingested.
    """

    def filter_tracked_tickers(df: DataFrame) -> DataFrame:
        return df.join(store[COMPANIES].read(), "ticker", "left_semi")

    def process_batch(batch: MicroBatch) -> None:
        min_date, max_date, has_invalid_bars = batch.rows.selectExpr(
            "min(date)", "max(date)", f"bool_or({_HAS_BAD_PRICE})"
        ).first()

        quarantine = store[QUARANTINED_BARS]
        quarantine.create(dict(batch.rows.dtypes))
        if has_invalid_bars:
            invalid_bars = filter_tracked_tickers(
                batch.rows.filter(_HAS_BAD_PRICE).distinct()
            )
            batch.append(
                quarantine, invalid_bars.join(quarantine.read(), "bar_id", "left_anti")
            )

        deduped_bars = first_per_key(
            batch.rows.filter(f"NOT ({_HAS_BAD_PRICE})"), PRICES.key, ["bar_id"]
        )
        existing_prices = filter_by_date_range(
            store[PRICES].read(), PRICES, min_date, max_date
        )
        id_allocator = IdAllocator(store[PRICES])
        new_bars = filter_tracked_tickers(
            deduped_bars.join(existing_prices, list(PRICES.key), "left_anti")
        )
        new_rows = with_row_index(new_bars, "number", batch.scratch).selectExpr(
            f"{id_allocator.expression('number')} AS id",
            *PRICES.key,
            *(f"{as_price(name)} AS {name}" for name in PRICE_COLUMNS),
            "volume",
            "bar_id",
        )
        batch.append(
            store[PRICES],
            new_rows.sortWithinPartitions(clustering_order(PRICES)),
            id_allocator.progress,
        )

    bars = (
        feeds.parse_bars(
            read_landing_stream(store.spark, landing_dir, PRICE_FEED, max_files)
        )
        .filter(feeds.in_requested_range(history_start))
        .selectExpr(*PRICES.key, *PRICES.value_columns, "bar_id")
    )
    return start(store, "price_ingest", bars, process_batch, every)


def read_ingested_bars(store: Store) -> DataFrame:
    """Return the price rows written by the ingest stream, with their source ``bar_id``."""
    ingested_bars = store[PRICES].read(bar_id="bigint").filter("bar_id IS NOT NULL")
    return ingested_bars.selectExpr(*PRICES.key, "bar_id", *PRICES.value_columns)


def start_yearly_prices(
    store: Store,
    landing_dir: str,
    *,
    every: str | None = None,
    max_files: int | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Start a stream that maintains the mean, minimum and maximum close per ticker and year.

    A revised bar can invalidate a minimum or maximum, so each row also stores its daily closes
    (at most 366). The table is partitioned by year and ticker, and each batch reads only the
    affected partitions.
    """
    daily_key = ("ticker", "year", "date")
    yearly_table = PartitionedTable(
        store[YEARLY_PRICES], daily_key[:2], "year", buckets
    )

    def process_batch(batch: MicroBatch) -> None:
        closes = batch.hold(last_per_key(batch.rows, daily_key, BAR_ORDER))
        partitions = yearly_table.partitions_of(closes)
        if yearly_table.table.exists:
            existing_stats = yearly_table.read(partitions).join(
                closes, ["ticker", "year"], "left_semi"
            )
            closes = closes.unionByName(
                existing_stats.selectExpr("ticker", "year", "inline(days)")
            )
        updated_stats = (
            last_per_key(closes, daily_key, BAR_ORDER)
            .selectExpr("*", f"{as_price('close')} AS price")
            .groupBy("ticker", "year")
            .agg(
                *aliased_columns(
                    trading_days="count(*)",
                    avg_annual_price=mean_price("sum(price)", "count(*)"),
                    min_price="min(price)",
                    max_price="max(price)",
                    days=f"collect_list(struct(date, {', '.join(BAR_ORDER)}, close))",
                )
            )
        )
        batch.merge(yearly_table, updated_stats, partitions)

    bars = (
        feeds.parse_bars(
            read_landing_stream(store.spark, landing_dir, PRICE_FEED, max_files)
        )
        .filter(fits_price("close"))
        .selectExpr(
            "ticker", "trunc(date, 'year') AS year", "date", *BAR_ORDER, "close"
        )
    )
    return start(store, YEARLY_PRICES, bars, process_batch, every)


def yearly_prices(store: Store) -> DataFrame:
    """Return the current price statistics, one row per ticker and year."""
    return store[YEARLY_PRICES].read().drop("days")
