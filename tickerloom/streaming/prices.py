"""Incrementally update the price table as downloads arrive.

The result matches a single batch load of all received data, regardless of how the cells are split
across files or the order in which the files arrive. This relies on two auxiliary tables:

* ``streamed_cells`` stores sums and counts per download and day, because a later file can add
  cells to a bar, or make it negative so that an older download's bar takes precedence again.
* ``displaced_price`` backs up the price table's contents from before the stream first wrote a
  day, so they can be restored if no valid bar remains for that day.

Tables are used instead of streaming state because revisions can be arbitrarily late: state without
a watermark would stay on the executors forever, whereas a batch reads only the affected months.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.finance.prices import TICKER_DATE_KEY
from tickerloom.functions.dates import in_date_range
from tickerloom.functions.numbers import finite_or_null
from tickerloom.functions.tickers import to_ticker
from tickerloom.jobs.companies import ticker_map
from tickerloom.jobs.prices import prepare_price_load, write_price_changes
from tickerloom.operators.changes import filter_new_rows, filter_existing_rows
from tickerloom.operators.reshape import build_pivot_columns
from tickerloom.operators.sets import union_all
from tickerloom.scratch import materialize
from tickerloom.sources.store import Store, partition_expr, list_partitions
from tickerloom.streaming.landing import run_available_now, read_landing_stream
from tickerloom.tables import (
    BAR_COLUMNS,
    DAY_KEY,
    DISPLACED_PRICE,
    FEED_FIELD_TO_COLUMN,
    PRICE,
    PRICE_FEED,
    STREAMED_CELLS,
)

_DAY_KEY_COLUMNS = list(DAY_KEY)


def stream_prices(
    store: Store,
    landing: str,
    checkpoint: str,
    market_cap_feed: DataFrame,
    files_per_batch: int | None = None,
) -> None:
    """Upsert the price files that have arrived since the last run into the store, then stop."""
    for table in (PRICE, STREAMED_CELLS, DISPLACED_PRICE):
        store.create(table)
    cells = read_landing_stream(store.spark, landing, PRICE_FEED, files_per_batch)
    run_available_now(cells, checkpoint, partial(_apply_batch, store, market_cap_feed))


def _apply_batch(
    store: Store, market_cap_feed: DataFrame, cells: DataFrame, batch: str
) -> None:
    """Recompute every day affected by ``cells``. Replaying the last ``batch`` is idempotent."""
    totals_df = materialize(
        _aggregate_cell_totals(cells).withColumn("batch", F.lit(batch))
    )
    months, min_date, max_date = totals_df.agg(
        F.collect_set(partition_expr(STREAMED_CELLS)), F.min("date"), F.max("date")
    ).first()
    store.append(STREAMED_CELLS, totals_df, batch)
    batch_keys_df = totals_df.select(*TICKER_DATE_KEY).distinct()
    bars_df = _compute_bars_from_totals(
        filter_existing_rows(
            store.read(STREAMED_CELLS, months), batch_keys_df, TICKER_DATE_KEY
        )
    )
    join_condition = [
        to_ticker("hgdg_hs_kodu") == F.col("ticker"),
        F.col("hgdg_tarih") == F.col("date"),
    ]
    market_caps_df = market_cap_feed.filter(
        in_date_range("hgdg_tarih", min_date, max_date)
    )
    load = prepare_price_load(
        store,
        bars_df,
        market_caps_df.join(batch_keys_df, join_condition, "semi"),
        ticker_map(store),
    )

    rejected_keys_df = (
        load.rejected.select(*TICKER_DATE_KEY)
        .distinct()
        .join(ticker_map(store), "ticker")
    )
    restore_keys_df = rejected_keys_df.join(load.rows, _DAY_KEY_COLUMNS, "left_anti")
    backup_df = store.read(DISPLACED_PRICE, months)
    _restore_displaced_prices(
        store, backup_df.join(restore_keys_df, _DAY_KEY_COLUMNS, "left_semi")
    )
    displaced_df = _get_displaced_prices(load.rows, store.read(PRICE, months))
    store.append(DISPLACED_PRICE, filter_new_rows(displaced_df, backup_df, DAY_KEY))
    write_price_changes(store, load)


def _aggregate_cell_totals(cells: DataFrame) -> DataFrame:
    def build_field_aliases(suffix: str) -> dict[str, str]:
        return {
            field: f"{column}_{suffix}"
            for field, column in FEED_FIELD_TO_COLUMN.items()
        }

    cleaned_df = cells.withColumn("value", finite_or_null("value"))
    return cleaned_df.groupBy("fetch_id", *TICKER_DATE_KEY).agg(
        *build_pivot_columns("field", "value", build_field_aliases("sum"), "sum"),
        *build_pivot_columns("field", "value", build_field_aliases("cells"), "count"),
    )


def _compute_bars_from_totals(totals_df: DataFrame) -> DataFrame:
    mean_exprs = (
        F.try_divide(F.sum(f"{column}_sum"), F.sum(f"{column}_cells")).alias(column)
        for column in BAR_COLUMNS
    )
    return totals_df.groupBy("fetch_id", *TICKER_DATE_KEY).agg(*mean_exprs)


def _get_displaced_prices(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    updates_df = incoming_df.filter(F.col("outcome") == "update")
    overwritten_df = stored_df.join(updates_df, _DAY_KEY_COLUMNS, "left_semi")
    insert_keys_df = incoming_df.filter(F.col("outcome") == "insert").select(
        *_DAY_KEY_COLUMNS
    )
    return union_all(
        [overwritten_df.withColumn("was_stored", F.lit(True)), insert_keys_df]
    )


def _restore_displaced_prices(store: Store, backup_df: DataFrame) -> None:
    """Roll back the days in ``backup_df`` to their state before the stream first wrote them."""
    if not (months := list_partitions(PRICE, backup_df)):
        return
    restored_df = backup_df.filter("was_stored").drop("was_stored")

    def exclude_backup_keys(df: DataFrame) -> DataFrame:
        return df.join(backup_df, _DAY_KEY_COLUMNS, "left_anti")

    store.rewrite(
        PRICE, lambda df: union_all([exclude_backup_keys(df), restored_df]), months
    )
    store.rewrite(DISPLACED_PRICE, exclude_backup_keys, months)
