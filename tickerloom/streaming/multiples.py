"""Incrementally update daily valuation multiples as market caps arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerloom.finance.prices import get_latest_market_caps
from tickerloom.finance.valuation import REPORT_LAG_DAYS, multiples, with_lagged_report
from tickerloom.jobs.companies import ticker_map
from tickerloom.sources.store import Store
from tickerloom.streaming.landing import run_available_now, read_landing_stream
from tickerloom.tables import (
    DAY_KEY,
    FINANCIAL,
    LIVE_MULTIPLE,
    MARKET_CAP_FEED,
    PERIOD_COLUMNS,
)


def stream_valuations(
    store: Store,
    landing: str,
    checkpoint: str,
    lag_days: int = REPORT_LAG_DAYS,
    files_per_batch: int | None = None,
) -> None:
    """Upsert multiples into ``live_multiple`` for market caps new since the last run, then stop.

    Each row is versioned by its source ``line_id`` and is only overwritten by a later line, so
    out-of-order arrival and replayed batches do not change the result.
    """

    def apply_batch(batch_df: DataFrame, _batch: str) -> None:
        market_caps_df = get_latest_market_caps(batch_df).join(
            ticker_map(store), "ticker"
        )
        multiples_df = with_lagged_report(
            market_caps_df, store.read(FINANCIAL), lag_days
        ).select(*DAY_KEY, *PERIOD_COLUMNS, "market_cap", *multiples(), "line_id")
        store.upsert(LIVE_MULTIPLE, multiples_df, version="line_id")

    store.create(LIVE_MULTIPLE)
    stream_df = read_landing_stream(
        store.spark, landing, MARKET_CAP_FEED, files_per_batch
    )
    run_available_now(stream_df, checkpoint, apply_batch)
