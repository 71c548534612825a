"""Schemas, keys, partitioning and validation rules for every table the library reads or writes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True, eq=False)
class TableSpec:
    """An immutable table definition.

    Attributes:
        name: The table name in a store and in SQL.
        ddl: The schema, as comma-separated ``name type`` pairs.
        key: The primary key columns. Loads and checks identify rows by these columns only.
        row_id: A surrogate key column that identifies rows in reports. If missing on write, it is
            set to a hash of the primary key, so it is stable across runs.
        partition_by: A SQL expression that defines independently rewritten partitions.
        dated_by: A date column used to partition the table by month, formatted like ``202503``.
        rules: Named SQL validation conditions. As with a CHECK constraint, only false is a
            violation; null passes.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    row_id: str | None = None
    partition_by: str | None = None
    dated_by: str | None = None
    rules: Mapping[str, str] = field(default_factory=dict)

    @property
    def partition(self) -> str | None:
        """The SQL partition expression, or None if the table is unpartitioned."""
        month_expr = (
            self.dated_by and f"year({self.dated_by}) * 100 + month({self.dated_by})"
        )
        return self.partition_by or month_expr

    @property
    def types(self) -> dict[str, str]:
        """The SQL type of each column, in schema order."""
        return dict(column.split() for column in self.ddl.split(","))

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return list(self.types)


def _build_double_columns_ddl(names: Iterable[str]) -> str:
    return ", ".join(f"{name} double" for name in names)


DAY_KEY = ("company_id", "date")
PERIOD_COLUMNS = ("period_year", "period_month")
REPORT_KEY = ("company_id", *PERIOD_COLUMNS)

QUOTE_COLUMNS = ("open", "close", "high", "low")
BAR_COLUMNS = (*QUOTE_COLUMNS, "volume")
PRICE_VALUE_COLUMNS = (*BAR_COLUMNS, "market_cap")

# Maps the provider's price feed field names to column names.
FEED_FIELD_TO_COLUMN = {column.capitalize(): column for column in BAR_COLUMNS}

# Flow measures have three bases: _c (year to date), _q (quarter), _ttm (trailing twelve months).
INCOME_ITEMS = ("revenue", "gross_profit", "operating_profit", "ebitda", "net_income")
FINANCIAL_MEASURES = (
    *(f"{item}_{basis}" for basis in ("ttm", "q", "c") for item in INCOME_ITEMS),
    "effective_tax_rate_ttm",
    "cash_and_cash_equivalents",
    "current_assets",
    "fixed_assets",
    "long_term_debt",
    "short_term_debt",
    "gross_debt",
    "net_debt",
    "equity",
    "eps_c",
    "eps_q",
    "eps_ttm",
    "dividend_ttm",
)
RATIO_MEASURES = (
    "current_ratio",
    *(f"debt_to_{denominator}" for denominator in ("equity", "assets", "ebitda")),
    *(
        f"{profit}_margin_{basis}"
        for profit in ("net_income", "gross_profit", "operating")
        for basis in ("ttm", "q", "c")
    ),
    *(f"{ratio}_{basis}" for ratio in ("roe", "roa") for basis in ("ttm", "q")),
    "roic_ttm",
    "asset_turnover",
    *(
        f"{item}_growth_{comparison}"
        for item in ("revenue", "net_income", "eps")
        for comparison in ("ttm_yoy", "q_yoy", "q_qoq")
    ),
)
MULTIPLE_MEASURES = ("pe", "pb", "ps", "ev_ebitda", "dividend_yield")

_BAR_DDL = f"{_build_double_columns_ddl(QUOTE_COLUMNS)}, volume bigint"
_PRICE_DDL = f"company_id bigint, date date, {_BAR_DDL}, market_cap double"
_PERIOD_DDL = "period_year int, period_month int"
_REPORT_DDL = f"company_id bigint, {_PERIOD_DDL}, date_of_publish date"

# The seven core tables of a store.

COMPANY = TableSpec(
    "company",
    "company_id bigint, ticker string, company_name string, sector string,"
    " created_at timestamp_ntz",
    key=("company_id",),
    rules={
        "ticker_missing": "ticker IS NOT NULL",
        "name_missing": "company_name IS NOT NULL",
    },
)
PRICE = TableSpec(
    "price",
    f"price_id bigint, {_PRICE_DDL}",
    key=DAY_KEY,
    row_id="price_id",
    dated_by="date",
    rules={f"negative_{column}": f"{column} >= 0" for column in BAR_COLUMNS},
)
FINANCIAL = TableSpec(
    "financial",
    f"financial_id bigint, {_REPORT_DDL}, {_build_double_columns_ddl(FINANCIAL_MEASURES)}",
    key=REPORT_KEY,
    row_id="financial_id",
    partition_by="period_year",
)
RATIO = TableSpec(
    "ratio",
    f"{_REPORT_DDL}, {_build_double_columns_ddl(RATIO_MEASURES)}",
    key=REPORT_KEY,
    partition_by="period_year",
)
MULTIPLE = TableSpec(
    "multiple",
    f"company_id bigint, date_of_price date, {_PERIOD_DDL}, {_build_double_columns_ddl(MULTIPLE_MEASURES)},"
    " peg double",
    key=("company_id", "date_of_price"),
    dated_by="date_of_price",
)
PORTFOLIO = TableSpec(
    "portfolio",
    "portfolio_id bigint, company_id bigint, date_purchased date, shares bigint,"
    " purchase_price double",
    key=("portfolio_id",),
    rules={
        "company_missing": "company_id IS NOT NULL",
        "date_missing": "date_purchased IS NOT NULL",
        "shares_not_positive": "shares IS NOT NULL AND shares > 0",
        "price_missing_or_negative": "purchase_price IS NOT NULL AND purchase_price >= 0",
    },
)
APP_LOGS = TableSpec(
    "app_logs",
    "log_id bigint, ts timestamp_ntz, action string, level string, message string",
    key=("log_id",),
)

STORE_TABLES = (COMPANY, PRICE, FINANCIAL, RATIO, MULTIPLE, PORTFOLIO, APP_LOGS)

# Raw input tables.

PRICE_FEED = TableSpec(
    "price_feed",
    "fetch_id bigint, fetched_at timestamp_ntz, date date, ticker string, field string,"
    " value double",
    rules={
        "date_missing": "date IS NOT NULL",
        "ticker_missing": "ticker IS NOT NULL",
        "field_unknown": f"field IS NOT NULL AND field IN {tuple(FEED_FIELD_TO_COLUMN)}",
        "negative_value": "value >= 0",
    },
)
MARKET_CAP_FEED = TableSpec(
    "market_cap_feed",
    "line_id bigint, fetched_at timestamp_ntz, hgdg_hs_kodu string, hgdg_tarih date, pd double,"
    " pd_usd double",
)
# A statement feed also has one string column per period; these columns vary by delivery.
STATEMENT_FEED = TableSpec(
    "statement_feed", "symbol string, financial_item_name_en string"
)
STATEMENT_LABELS = TableSpec(
    "statement_labels", "label string, item string", key=("label",)
)
CHECKED_QUOTES = TableSpec(
    "checked_quotes", f"check_id bigint, {_PRICE_DDL}", key=("check_id",)
)
MANUAL_ENTRIES = TableSpec(
    "manual_entries",
    "entry_id bigint, corrects_entry_id bigint, company_text string, symbol string,"
    " period_text string, item string, amount_text string, published_text string",
    key=("entry_id",),
)
LANDED_FILES = TableSpec(
    "landed_files",
    "file_id bigint, kind string, file_name string, received_at timestamp_ntz, body string",
    key=("file_id",),
)

# Auxiliary tables, created in a store on a job's first run.

QUARANTINE = TableSpec(
    "quarantine",
    "source string, reason string, record string",
    key=("source", "reason", "record"),
    partition_by="concat_ws('-', source, left(get_json_object(record, '$.date'), 4))",
)
PRICE_FEED_QUARANTINE = TableSpec(
    "price_feed_quarantine",
    "fetch_id bigint, date date, ticker string, field string, value double, rule_name string",
)
SHEET_PRICE = TableSpec(
    "sheet_price",
    f"ticker string, date date, company_id bigint, file_id bigint, {_BAR_DDL}",
    key=("ticker", "date"),
    dated_by="date",
)
MANUAL_FILE = TableSpec(
    "manual_file", "file_name string, file_id bigint", key=("file_name",)
)
MANUAL_FIGURE = TableSpec(
    "manual_figure",
    "file_id bigint, line_no int, file_name string, symbol string, period_text string,"
    " item string, amount double",
    key=("file_id", "line_no"),
)
PENDING_REMOVAL = TableSpec(
    "pending_removal",
    "company_id bigint, ticker string, price_rows bigint, financial_rows bigint",
    key=("company_id",),
)
VALUATION_INPUT = TableSpec(
    "valuation_input", "table_name string, partition string, folder string"
)
STREAMED_CELLS = TableSpec(
    "streamed_cells",
    "batch string, fetch_id bigint, ticker string, date date, "
    + ", ".join(
        f"{column}_sum double, {column}_cells bigint" for column in BAR_COLUMNS
    ),
    dated_by="date",
)
DISPLACED_PRICE = TableSpec(
    "displaced_price",
    f"{PRICE.ddl}, was_stored boolean",
    key=DAY_KEY,
    dated_by="date",
)
LIVE_MULTIPLE = TableSpec(
    "live_multiple",
    f"company_id bigint, date date, {_PERIOD_DDL}, market_cap double,"
    f" {_build_double_columns_ddl(MULTIPLE_MEASURES)}, line_id bigint",
    key=DAY_KEY,
    dated_by="date",
)
HOURLY_LOG_COUNT = TableSpec(
    "hourly_log_count",
    "hour_start timestamp_ntz, action string, log_lines bigint, warnings bigint, errors bigint",
    key=("hour_start", "action"),
    partition_by="year(hour_start)",
)

# Deleting a company cascades to these tables.
COMPANY_DEPENDENTS = (LIVE_MULTIPLE, DISPLACED_PRICE, MULTIPLE, RATIO, FINANCIAL, PRICE)

# Every table with a fixed schema.
ALL_TABLES = (
    *STORE_TABLES,
    PRICE_FEED,
    MARKET_CAP_FEED,
    STATEMENT_LABELS,
    CHECKED_QUOTES,
    MANUAL_ENTRIES,
    LANDED_FILES,
    QUARANTINE,
    PRICE_FEED_QUARANTINE,
    SHEET_PRICE,
    MANUAL_FILE,
    MANUAL_FIGURE,
    PENDING_REMOVAL,
    VALUATION_INPUT,
    STREAMED_CELLS,
    DISPLACED_PRICE,
    LIVE_MULTIPLE,
    HOURLY_LOG_COUNT,
)
