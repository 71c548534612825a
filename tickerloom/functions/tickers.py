"""Conversions between tickers and the symbols used by the market-cap and statement feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerloom.functions.columns import ColumnOrName
from tickerloom.functions.text import strip_suffix

EXCHANGE_SUFFIX = ".IS"


def to_ticker(symbol: ColumnOrName) -> Column:
    """Convert a symbol to a ticker by appending the exchange suffix."""
    return F.concat(symbol, F.lit(EXCHANGE_SUFFIX))


def to_symbol(ticker: ColumnOrName) -> Column:
    """Convert a ticker to a symbol by removing the exchange suffix."""
    return strip_suffix(ticker, EXCHANGE_SUFFIX)
