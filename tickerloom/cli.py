"""Command-line interface: ``tickerloom COMMAND STORE [options]``."""

from __future__ import annotations

import argparse
import datetime
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tickerloom.finance.valuation import REPORT_LAG_DAYS
from tickerloom.jobs import backup, companies, derived, prices, statements
from tickerloom.jobs.refresh import RefreshFeeds, refresh
from tickerloom.plans.catalog import discover_queries
from tickerloom.session import create_session_builder
from tickerloom.sources import feeds
from tickerloom.sources.csv_files import read_csv
from tickerloom.sources.landed import read_landed_files
from tickerloom.sources.store import Store
from tickerloom.sources.ticker_maps import read_ticker_map
from tickerloom.sources.views import run_sql
from tickerloom.streaming.logs import stream_hourly_counts
from tickerloom.streaming.multiples import stream_valuations
from tickerloom.streaming.prices import stream_prices
from tickerloom.tables import ALL_TABLES, MANUAL_ENTRIES, PRICE, STORE_TABLES

_LISTING_DDL = "ticker string, company_name string, sector string"

_DATE_RANGE_OPTIONS = ("first_date", "last_date")
_REPORT_OPTIONS = ("first_year", "last_year", "by_calendar", "true_tax_rate")

_REQUIRED_PATH_KWARGS = {"required": True, "metavar": "PATH"}
_FLAG_KWARGS = {"action": "store_true"}
_DATE_KWARGS = {"type": datetime.date.fromisoformat, "metavar": "YYYY-MM-DD"}

# A trailing "?" marks the optional variant of an otherwise required option.
_OPTIONS: dict[str, dict] = {
    "--companies": {
        **_REQUIRED_PATH_KWARGS,
        "help": "ticker, company_name and sector, as Parquet or .csv",
    },
    "--prices": {**_REQUIRED_PATH_KWARGS, "help": "the price feed"},
    "--prices?": {"metavar": "PATH", "help": "the price feed"},
    "--sheets": {"metavar": "PATH", "help": "a folder of wide CSV price sheets"},
    "--entries": {**_REQUIRED_PATH_KWARGS, "help": "the typed entries"},
    "--market-caps": {**_REQUIRED_PATH_KWARGS, "help": "the market-cap feed"},
    "--statements": {**_REQUIRED_PATH_KWARGS, "help": "the statement feed"},
    "--labels": {"help": "a table of statement labels; by default the standard ones"},
    "--tickers": {
        "help": "a JSON map from ticker to id; by default the store's companies"
    },
    "--files": {**_REQUIRED_PATH_KWARGS, "help": "a folder of text files"},
    "--backup": {**_REQUIRED_PATH_KWARGS, "help": "the backup's folder"},
    "--landing": {
        **_REQUIRED_PATH_KWARGS,
        "help": "the folder in which Parquet files land",
    },
    "--checkpoint": {
        **_REQUIRED_PATH_KWARGS,
        "help": "a shared folder for this stream's progress",
    },
    "--files-per-batch": {"type": int, "help": "the most files in one batch"},
    "--state-partitions": {
        "type": int,
        "help": "how many partitions hold the stream's state",
    },
    "--first-date": {**_DATE_KWARGS, "help": "the first trading day to process"},
    "--last-date": {**_DATE_KWARGS, "help": "the last trading day to load"},
    "--first-year": {"type": int, "help": "the first year to load"},
    "--last-year": {"type": int, "help": "the last year to load"},
    "--new-days-only": {
        **_FLAG_KWARGS,
        "help": "start each company at its last stored day",
    },
    "--incremental": {
        **_FLAG_KWARGS,
        "help": "value only the months that are out of date",
    },
    "--by-calendar": {**_FLAG_KWARGS, "help": "give null after a skipped report"},
    "--true-tax-rate": {
        **_FLAG_KWARGS,
        "help": "store a rate in effective_tax_rate_ttm, not a sum",
    },
    "--lag-days": {
        "type": int,
        "default": REPORT_LAG_DAYS,
        "help": "days until a report counts",
    },
    "--quiet-days": {
        "type": int,
        "default": 90,
        "help": "days without a price that end a listing",
    },
    "--run-id": {
        "help": "a name under which finished jobs are skipped when starting again"
    },
    "--output": {
        "help": "a new folder for the whole result; otherwise its first rows are shown"
    },
    "text": {"help": "a Spark SQL query"},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
}

Command = Callable[[Store, Namespace], None]
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[name] = (command, options)
        return command

    return register


def _read_tickers(store: Store, args: Namespace) -> DataFrame | None:
    return read_ticker_map(store.spark, args.tickers) if args.tickers else None


def _read_daily_feeds(store: Store, args: Namespace) -> tuple[DataFrame, DataFrame]:
    price_feed_df = feeds.read_price_feed(store.spark, args.prices)
    return price_feed_df, feeds.read_market_cap_feed(store.spark, args.market_caps)


def _read_statement_feeds(store: Store, args: Namespace) -> tuple[DataFrame, DataFrame]:
    statement_feed_df = feeds.read_statement_feed(store.spark, args.statements)
    return statement_feed_df, feeds.read_statement_labels(store.spark, args.labels)


def _get_options(args: Namespace, *names: str) -> dict[str, object]:
    return {name: getattr(args, name) for name in names}


def _show_load_summary(result: prices.PriceLoadResult) -> None:
    result.rows.groupBy("outcome").count().show()
    result.rejected.groupBy("reason").count().show()


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=False)


@_register_command("init", "--companies")
def _init(store: Store, args: Namespace) -> None:
    """create the missing tables and register new companies"""
    if args.companies.endswith(".csv"):
        listing_df = read_csv(store.spark, args.companies, _LISTING_DDL)
    else:
        listing_df = store.spark.read.schema(_LISTING_DDL).parquet(args.companies)
    companies.initialize_store(store, listing_df)


@_register_command(
    "load-prices",
    "--prices",
    "--market-caps",
    "--tickers",
    "--first-date",
    "--last-date",
    "--new-days-only",
)
def _load_prices(store: Store, args: Namespace) -> None:
    """insert new trading days and update revised ones"""
    result = prices.load_price_feed(
        store,
        *_read_daily_feeds(store, args),
        _read_tickers(store, args),
        **_get_options(args, *_DATE_RANGE_OPTIONS, "new_days_only"),
    )
    _show_load_summary(result)


@_register_command(
    "load-statements",
    "--statements",
    "--labels",
    "--tickers",
    "--first-year",
    "--last-year",
    "--by-calendar",
    "--true-tax-rate",
)
def _load_statements(store: Store, args: Namespace) -> None:
    """append the reports that are not stored yet"""
    result = statements.load_statement_feed(
        store,
        *_read_statement_feeds(store, args),
        _read_tickers(store, args),
        **_get_options(args, *_REPORT_OPTIONS),
    )
    print(
        f"{result.added.count()} reports added, {result.already_stored.count()} already stored,"
        f" {result.unknown_symbols.count()} unknown symbols"
    )


@_register_command("restate", "--statements", "--labels", "--tickers")
def _restate(store: Store, args: Namespace) -> None:
    """take over restated income figures and rebuild their quarterly and trailing values"""
    statements.restate_from_feed(
        store, *_read_statement_feeds(store, args), _read_tickers(store, args)
    )


@_register_command(
    "load-sheet-prices",
    "--files",
    "--market-caps",
    "--tickers",
    "--first-date",
    "--last-date",
)
def _load_sheet_prices(store: Store, args: Namespace) -> None:
    """insert and update trading days from wide CSV price sheets"""
    files_df = read_landed_files(store.spark, args.files, "prices")
    market_caps_df = feeds.read_market_cap_feed(store.spark, args.market_caps)
    date_range = _get_options(args, *_DATE_RANGE_OPTIONS)
    _show_load_summary(
        prices.load_sheet_prices(
            store, files_df, market_caps_df, _read_tickers(store, args), **date_range
        )
    )


@_register_command("load-sheets", "--files")
def _load_sheets(store: Store, args: Namespace) -> None:
    """collect wide CSV price sheets, unchecked, in the table sheet_price"""
    prices.load_price_sheets(
        store, read_landed_files(store.spark, args.files, "prices")
    )


@_register_command("load-typed", "--files")
def _load_manual_statements(store: Store, args: Namespace) -> None:
    """load hand-typed statement files"""
    statements.load_typed_files(
        store, read_landed_files(store.spark, args.files, "manual")
    )


@_register_command("load-entries", "--entries", "--tickers")
def _load_manual_entries(store: Store, args: Namespace) -> None:
    """replace the provider's figures by those typed from filings"""
    entries_df = store.spark.read.schema(MANUAL_ENTRIES.ddl).parquet(args.entries)
    statements.load_typed_entries(store, entries_df, _read_tickers(store, args))


@_register_command("standardize-sectors", "--output")
def _standardize_sectors(store: Store, args: Namespace) -> None:
    """recode the stored sectors and fill blanks from company names"""
    _write_or_show(companies.standardize_stored_sectors(store).filter("changed"), args)


@_register_command("check-prices", "--prices")
def _check_prices(store: Store, args: Namespace) -> None:
    """quarantine every price cell that breaks a rule, without loading anything"""
    price_feed_df = feeds.read_price_feed(store.spark, args.prices)
    prices.check_price_feed(store, price_feed_df).groupBy("rule_name").count().show()


@_register_command("check-ticker-maps", "--files", "--output")
def _check_ticker_maps(store: Store, args: Namespace) -> None:
    """compare JSON ticker maps with the registered companies"""
    files_df = read_landed_files(store.spark, args.files, "tickers")
    _write_or_show(companies.check_ticker_maps(store, files_df), args)


@_register_command("ratios", "--by-calendar")
def _rebuild_ratios(store: Store, args: Namespace) -> None:
    """rebuild the ratio table"""
    derived.build_ratio_table(store, args.by_calendar)


@_register_command("multiples", "--lag-days", "--first-date", "--incremental")
def _rebuild_multiples(store: Store, args: Namespace) -> None:
    """rebuild the multiple table, its days from a date on, or whatever is out of date"""
    if args.incremental:
        derived.update_multiple_table(store, args.lag_days)
    else:
        derived.build_multiple_table(store, args.lag_days, args.first_date)


@_register_command(
    "refresh",
    *(
        "--prices?",
        "--sheets",
        "--market-caps",
        "--statements",
        "--labels",
        "--tickers",
    ),
    *("--first-date", "--last-date", "--first-year", "--last-year"),
    *("--by-calendar", "--true-tax-rate", "--lag-days", "--incremental", "--run-id"),
)
def _refresh(store: Store, args: Namespace) -> None:
    """run the loads, then rebuild ratios and multiples"""
    all_feeds = RefreshFeeds(
        feeds.read_price_feed(store.spark, args.prices) if args.prices else None,
        feeds.read_market_cap_feed(store.spark, args.market_caps),
        *_read_statement_feeds(store, args),
        sheets=(
            read_landed_files(store.spark, args.sheets, "prices")
            if args.sheets
            else None
        ),
    )
    options = _get_options(
        args,
        "lag_days",
        "run_id",
        "incremental",
        *_DATE_RANGE_OPTIONS,
        *_REPORT_OPTIONS,
    )
    refresh(store, all_feeds, tickers=_read_tickers(store, args), **options)


@_register_command(
    "stream-prices", "--landing", "--checkpoint", "--market-caps", "--files-per-batch"
)
def _stream_prices(store: Store, args: Namespace) -> None:
    """upsert the price files that landed since the last run"""
    market_caps_df = feeds.read_market_cap_feed(store.spark, args.market_caps)
    stream_prices(
        store, args.landing, args.checkpoint, market_caps_df, args.files_per_batch
    )


@_register_command(
    "stream-multiples", "--landing", "--checkpoint", "--lag-days", "--files-per-batch"
)
def _stream_multiples(store: Store, args: Namespace) -> None:
    """value the market caps that landed since the last run"""
    stream_valuations(
        store, args.landing, args.checkpoint, args.lag_days, args.files_per_batch
    )


@_register_command(
    "stream-logs",
    "--landing",
    "--checkpoint",
    "--files-per-batch",
    "--state-partitions",
)
def _stream_logs(store: Store, args: Namespace) -> None:
    """count the log lines that landed since the last run"""
    options = _get_options(args, "files_per_batch", "state_partitions")
    stream_hourly_counts(store, args.landing, args.checkpoint, **options)


@_register_command("remove-dormant", "--quiet-days", "--output")
def _remove_dormant(store: Store, args: Namespace) -> None:
    """remove the companies that stopped trading, unless the portfolio holds them"""
    dormant_df = companies.find_dormant_companies(store.read(PRICE), args.quiet_days)
    _write_or_show(companies.remove_companies(store, dormant_df), args)


@_register_command("export", "--backup")
def _export(store: Store, args: Namespace) -> None:
    """back up the seven main tables as compressed CSV"""
    backup.export_tables(store, filter(store.has, STORE_TABLES), args.backup)


@_register_command("restore", "--backup")
def _restore(store: Store, args: Namespace) -> None:
    """replace the main tables by those of a backup"""
    backup.restore_tables(store, STORE_TABLES, args.backup)


@_register_command("compact")
def _compact(store: Store, _args: Namespace) -> None:
    """merge the small files that many appends leave behind"""
    for table in ALL_TABLES:
        store.compact(table)


@_register_command("unused-folders")
def _list_unused_folders(store: Store, _args: Namespace) -> None:
    """list the folders that no table uses any more"""
    for table in ALL_TABLES:
        for folder in store.unused_folders(table):
            print(folder)


@_register_command("sql", "text", "--output")
def _run_sql(store: Store, args: Namespace) -> None:
    """answer a SQL query over the stored tables and the company_snapshot view"""
    _write_or_show(run_sql(store, args.text), args)


@_register_command("query", "name", "--output")
def _run_query(store: Store, args: Namespace) -> None:
    """run a ready-made query; the store is not changed"""
    _write_or_show(discover_queries()[args.name](store.spark, store.root), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickerloom")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("store", help="the store's folder")
        for option in options:
            subparser.add_argument(option.removesuffix("?"), **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the command, creating a SparkSession if none is provided."""
    args = _build_parser().parse_args(argv)
    if spark is None:
        logging.basicConfig(format="%(levelname)s %(message)s")
        logging.getLogger(__package__).setLevel(logging.INFO)
        spark = create_session_builder().getOrCreate()
    args.command(Store(spark, args.store), args)
