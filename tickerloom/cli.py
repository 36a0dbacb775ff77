"""The command line: ``python -m tickerloom --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs import (
    adhoc,
    compact,
    load,
    prepare,
    publish,
    quarantine,
    restate,
    withdraw,
)
from tickerloom.jobs.collect import collect
from tickerloom.jobs.load_results import build_outcome_table
from tickerloom.jobs.refresh import refresh
from tickerloom.jobs.staging_area import StagingArea
from tickerloom.plans.feeds import HISTORY_START
from tickerloom.queries.catalog import QUERIES
from tickerloom.schema import (
    COMPANIES,
    FACT_TABLES,
    LOADED_TABLES,
    PRICE_FEED,
    STAGED_FILES,
    STATEMENT_FEED,
    STATEMENT_TABLES,
    STORED_TABLES,
    WATCHLIST,
)
from tickerloom.session import build_session
from tickerloom.sources.staging import StagingFolder
from tickerloom.sources.store import Store
from tickerloom.sources.tables import (
    combine_data_dirs,
    read_feed,
    read_table,
    read_tables,
    shallow_clone_tables,
)
from tickerloom.streaming import prices, progress, staged, statements
from tickerloom.streaming.backfill import backfill, build_feed_replay

# Each stream, and the tables whose landing folders it watches.
_STREAMS = {
    "staged-load": (staged.start_staged_load, [STAGED_FILES]),
    "price-ingest": (prices.start_price_ingest, [PRICE_FEED]),
    "yearly-prices": (prices.start_yearly_prices, [PRICE_FEED]),
    "latest-kpi": (statements.start_latest_kpi, [STATEMENT_FEED]),
    "restatement-alerts": (statements.start_restatement_alerts, [STATEMENT_FEED]),
    "run-progress": (progress.start_run_progress, [PRICE_FEED, STATEMENT_FEED]),
}

_QUERY_OPTIONS = ("tickers", "model_path")

_FOLDERS = {
    "store": "the store's folder",
    "data": "a store, or a folder with a NAME.parquet for each table",
    "feeds": "a folder with price_feed.parquet and statement_feed.parquet",
    "staging": "the folder of staged CSV files",
    "landing": "a folder with a subfolder per landing table, such as price_feed",
    "output": "the folder of the store that receives the results",
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a load or a run failed, and 2 for a wrong path."""
    options = _build_parser().parse_args(arguments)
    if options.run is _list:
        return _list()
    logging.basicConfig(format="%(levelname)s %(message)s")
    log = logging.getLogger(__package__)
    log.setLevel(logging.INFO)
    try:
        return int(bool(options.run(build_session(), options)))
    except FileNotFoundError as error:
        log.error("%s", error)
        return 2


def _list() -> int:
    """List the queries."""
    for name, query in QUERIES.items():
        print(f"{name:33}{inspect.getdoc(query).splitlines()[0]}")
    return 0


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one query over one or more data folders, which it leaves unchanged."""
    query = QUERIES[options.name]
    settings = {
        name: vars(options)[name] for name in _QUERY_OPTIONS if vars(options)[name]
    }
    for name in settings.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{options.name} does not take --{name.replace('_', '-')}.")
    _output_result(
        query(
            spark, combine_data_dirs(spark, options.data, options.staging), **settings
        ),
        options,
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Answer a Spark SQL question about the stored tables."""
    _output_result(adhoc.run_sql(spark, options.data, options.text), options)


def _prepare(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create missing tables, register companies and migrate money columns."""
    store = Store(spark, options.store)
    if options.adopt:
        shallow_clone_tables(
            store, options.adopt, [t for t in STORED_TABLES if not store[t].exists]
        )
    prepare.prepare_store(store, _read_watchlist(spark, options))


def _collect(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stage the feeds as CSV files, for the companies in the store."""
    staging = StagingArea(spark, options.staging)
    collect(
        staging,
        options.tickers or Store(spark, options.store)[COMPANIES].read(),
        price_feed=read_feed(spark, options.feeds, PRICE_FEED),
        statement_feed=read_feed(spark, options.feeds, STATEMENT_FEED),
        start=options.start,
        folder_per_run=not options.one_folder,
    )
    staging.summary().show()


def _load(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Load the staged CSV files that are new or have changed into the store."""
    store = Store(spark, options.store)
    files = StagingFolder(spark, options.staging, options.run_date)
    if options.quarantine:
        outcomes = quarantine.load_with_quarantine(store, files)
        outcomes.groupBy("table_name", "outcome").count().orderBy(
            "table_name", "outcome"
        ).show()
        return False
    loads = (load.load_metrics if options.metrics else load.load_runs)(store, files)
    build_outcome_table(spark, loads).show(len(loads))
    return any(attempt.status == load.FAILED for attempt in loads)


def _withdraw(spark: SparkSession, options: argparse.Namespace) -> None:
    """Take a wrongly loaded run back out, and let the other staged runs supply its keys."""
    store = Store(spark, options.store)
    withdraw.withdraw_run(store, options.run_date, options.staging, FACT_TABLES)
    changes = withdraw.describe_withdrawals(store, FACT_TABLES)
    changes.groupBy("table_name", "new_run").count().orderBy(
        "table_name", "new_run"
    ).show()


def _refresh(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Collect, prepare and load every run that is not in the store yet."""
    store = Store(spark, options.store)
    staging = StagingArea(spark, options.staging)
    # Companies are registered first, so that this refresh already collects them.
    prepare.prepare_store(store, _read_watchlist(spark, options))
    report = refresh(
        store,
        staging,
        read_feed(spark, options.feeds, PRICE_FEED),
        read_feed(spark, options.feeds, STATEMENT_FEED),
        tickers=store[COMPANIES].read(),
        start=options.start,
        retry_delay_seconds=options.retry_delay,
        retry_rejected=options.retry_rejected,
    )
    if report.loads:
        staging.summary().show()
        build_outcome_table(spark, report.loads).show(len(report.loads))
    return bool(report.failed_runs)


def _restate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the vendor's newest figures into the three statement tables."""
    store = Store(spark, options.store)
    feed = read_feed(spark, options.feeds, STATEMENT_FEED)
    for table in STATEMENT_TABLES:
        print(table.name)
        restate.upsert_restatements(store, feed, table).groupBy(
            "outcome"
        ).count().show()


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite the tables that many loads or batches have left in small files."""
    compact.compact(Store(spark, options.store), options.min_folders)


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the report pack and the dashboard's data, or the reports of chosen companies."""
    output = Store(spark, options.output)
    tables = read_tables(spark, options.data, *LOADED_TABLES)
    if options.tickers:
        companies = read_table(spark, options.data, COMPANIES)
        publish.publish_selected_companies(output, options.tickers, companies, *tables)
        output[publish.UNREPORTED_TICKERS].read().show(len(options.tickers))
    else:
        publish.publish_reports(output, *tables)
        publish.publish_dashboard(output, *tables)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job from its saved progress."""
    start, tables = _STREAMS[options.name]
    store = Store(spark, options.store)
    landing = {table: f"{options.landing}/{table.name}" for table in tables}
    if options.backfill:
        feeds = [
            build_feed_replay(spark, options.backfill, table, path)
            for table, path in landing.items()
        ]
        backfill(feeds, lambda: start(store, *landing.values()))
    else:
        job = start(
            store, *landing.values(), every=options.every, max_files=options.max_files
        )
        job.awaitTermination()


def _read_watchlist(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame | None:
    if not options.watchlist:
        return None
    reader = spark.read.schema(WATCHLIST.ddl)
    if options.watchlist.endswith(".csv"):
        return reader.csv(
            options.watchlist, header=True, enforceSchema=False, escape='"'
        )
    return reader.parquet(options.watchlist)


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result.write.save(options.save, format=options.format, header=True)
    else:
        result.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickerloom")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run, *folders: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for folder in folders:
            sub.add_argument(
                f"--{folder}", required=True, metavar="PATH", help=_FOLDERS[folder]
            )
        return sub

    command(_list)
    query = command(_query)
    sql = command(_sql, "data")
    preparing = command(_prepare, "store")
    collecting = command(_collect, "feeds", "store", "staging")
    loading = command(_load, "staging", "store")
    withdrawing = command(_withdraw, "staging", "store")
    refreshing = command(_refresh, "feeds", "staging", "store")
    command(_restate, "feeds", "store")
    compacting = command(_compact, "store")
    publishing = command(_publish, "data", "output")
    stream = command(_stream, "landing", "store")

    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the list command"
    )
    query.add_argument(
        "--data", nargs="+", default=[], metavar="PATH", help=_FOLDERS["data"]
    )
    query.add_argument("--staging", metavar="PATH", help=_FOLDERS["staging"])
    query.add_argument(
        "--model-path", metavar="PATH", help="where a model and its quality go"
    )
    for sub in (query, publishing):
        sub.add_argument("--tickers", nargs="+", help="report on just these companies")
    sql.add_argument("text", help="the SQL query")
    for sub in (query, sql):
        sub.add_argument("--rows", type=int, default=20, help="how many rows to print")
        sub.add_argument(
            "--save", metavar="PATH", help="write all rows to this new folder instead"
        )
        sub.add_argument(
            "--format", choices=["parquet", "csv", "json"], default="parquet"
        )
    for sub in (preparing, refreshing):
        sub.add_argument(
            "--watchlist", metavar="PATH", help="companies to add, as CSV or Parquet"
        )
    for sub in (collecting, refreshing):
        sub.add_argument(
            "--start",
            type=date.fromisoformat,
            default=HISTORY_START,
            help="first day of prices",
        )
    preparing.add_argument(
        "--adopt", metavar="PATH", help="start from this data folder's tables"
    )
    collecting.add_argument(
        "--tickers", nargs="+", help="these instead of the store's companies"
    )
    collecting.add_argument(
        "--one-folder", action="store_true", help="no subfolder per run"
    )
    kind = loading.add_mutually_exclusive_group()
    kind.add_argument(
        "--quarantine", action="store_true", help="set bad rows aside and go on"
    )
    kind.add_argument(
        "--metrics", action="store_true", help="load the operating metrics instead"
    )
    loading.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="the run of files outside dated subfolders",
    )
    withdrawing.add_argument(
        "run_date", type=date.fromisoformat, help="the run to take out"
    )
    refreshing.add_argument("--retry-delay", type=float, default=300, metavar="SECONDS")
    refreshing.add_argument(
        "--retry-rejected",
        action="store_true",
        help="take up rejected runs without new responses",
    )
    compacting.add_argument(
        "--min-folders",
        type=int,
        default=16,
        help="leave tables with fewer small folders alone",
    )
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--max-files", type=int, metavar="N", help="the most files in one batch"
    )
    mode = stream.add_mutually_exclusive_group()
    mode.add_argument(
        "--every", metavar="INTERVAL", help='keep watching, such as "1 minute"'
    )
    mode.add_argument(
        "--backfill", metavar="PATH", help="first land this data folder's feeds"
    )
    return parser
