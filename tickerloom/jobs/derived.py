"""Jobs that derive tables from prices and reports. Each run overwrites rather than appends."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.finance.ratios import compute_report_ratios
from tickerloom.finance.valuation import REPORT_LAG_DAYS, compute_daily_multiples
from tickerloom.jobs.journal import logged_job, step
from tickerloom.operators.checks import require_valid_keys
from tickerloom.sources.store import Store, partition_expr
from tickerloom.tables import (
    FINANCIAL,
    MULTIPLE,
    PRICE,
    RATIO,
    VALUATION_INPUT,
    TableSpec,
)


def _validate_input_keys(table: TableSpec, df: DataFrame) -> DataFrame:
    """Validate the input keys that carry over to the output. Only the key columns are shuffled."""
    with step(f"check the keys of {table.name}"):
        require_valid_keys(df, table.key, f"table {table.name}")
    return df


@logged_job("build_ratios")
def build_ratio_table(store: Store, by_calendar: bool = False) -> None:
    """Compute the ratios of every stored report. See ``finance.quarters`` for ``by_calendar``."""
    reports = _validate_input_keys(FINANCIAL, store.read(FINANCIAL))
    with step("write ratios"):
        store.replace(RATIO, compute_report_ratios(reports, by_calendar))


@logged_job("build_multiples")
def build_multiple_table(
    store: Store,
    lag_days: int = REPORT_LAG_DAYS,
    first_date: datetime.date | None = None,
) -> None:
    """Compute daily multiples from stored prices, with a report publication lag of ``lag_days``.

    If ``first_date`` is set, earlier multiples are preserved, and earlier monthly partitions are
    neither read nor written. Use ``update_multiple_table`` to detect stale months automatically.
    """
    prices = store.read_days(PRICE, first_date, None)
    multiples = _compute_multiples(store, prices, lag_days)
    with step("write multiples"):
        if first_date is None:
            store.replace(MULTIPLE, multiples)
        else:
            store.rewrite(
                MULTIPLE,
                lambda df: df.filter(
                    F.col("date_of_price") < F.lit(first_date)
                ).unionByName(multiples),
                near=prices.withColumnRenamed("date", "date_of_price"),
            )


@logged_job("build_multiples")
def update_multiple_table(store: Store, lag_days: int = REPORT_LAG_DAYS) -> None:
    """Recompute only the stale months, producing the same result as ``build_multiple_table``.

    Each run saves a snapshot of the tables' folders. A month is stale if the folders have since
    changed for its prices, its multiples, or the reports of the same or an earlier year. This works
    regardless of which job made the change or whether an earlier run was interrupted. The first
    run does a full rebuild.
    """
    for table in (MULTIPLE, VALUATION_INPUT):
        store.create(table)
    changes = set(
        map(tuple, store.read(VALUATION_INPUT).collect())
    ) ^ _get_valuation_inputs(store, lag_days)
    if not changes:
        return
    if all(partition.isdigit() for _, partition, _ in changes):
        months = {partition for name, partition, _ in changes if name != FINANCIAL.name}
        if years := [int(year) for name, year, _ in changes if name == FINANCIAL.name]:
            stored_months = store.folders(MULTIPLE).values()
            months |= {
                month for month in stored_months if int(month) // 100 >= min(years)
            }
        is_stale = {
            table: partition_expr(table).isin(*months) for table in (PRICE, MULTIPLE)
        }
        multiples = _compute_multiples(
            store, store.read(PRICE, months).filter(is_stale[PRICE]), lag_days
        )
        with step("write multiples"):
            store.rewrite(
                MULTIPLE,
                lambda df: df.filter(~is_stale[MULTIPLE]).unionByName(multiples),
                months,
            )
    else:
        build_multiple_table(store, lag_days)
    snapshot = store.spark.createDataFrame(
        sorted(_get_valuation_inputs(store, lag_days)), VALUATION_INPUT.ddl
    )
    store.replace(VALUATION_INPUT, snapshot.coalesce(1))


def _compute_multiples(store: Store, prices: DataFrame, lag_days: int) -> DataFrame:
    prices = _validate_input_keys(PRICE, prices)
    reports = _validate_input_keys(FINANCIAL, store.read(FINANCIAL))
    return compute_daily_multiples(prices, reports, lag_days)


def _get_valuation_inputs(store: Store, lag_days: int) -> set[tuple[str, str, str]]:
    """Return the current ``valuation_input`` rows. A row with no partition affects all months."""
    return {("lag_days", "", str(lag_days))} | {
        (table.name, partition or "", folder)
        for table in (PRICE, FINANCIAL, MULTIPLE)
        for folder, partition in store.folders(table).items()
    }
