"""Examples of applying user-defined pandas functions to the price table."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators.user_functions import (
    Reducer,
    apply_groups,
    apply_rows,
    reduce_groups,
)
from tickerloom.plans.inputs import read_table
from tickerloom.tables import DAY_KEY, PRICE, QUOTE_COLUMNS

# Pickle this module's functions by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EWM_ALPHA = 0.1


def _compute_bar_features(bars: pd.DataFrame) -> pd.DataFrame:
    change_sign = np.sign(bars["close"] - bars["open"])
    return pd.DataFrame(
        {
            "typical_price": (bars["high"] + bars["low"] + bars["close"]) / 3,
            "direction": change_sign.map({1.0: "up", -1.0: "down", 0.0: "flat"}),
        }
    )


def _compute_close_range(days: pd.DataFrame) -> tuple[float, float]:
    close = days["close"].to_numpy()
    return np.fmin.reduce(close), np.fmax.reduce(close)


def _sum_value_and_volume(days: pd.DataFrame) -> np.ndarray:
    volume = days["volume"].to_numpy(dtype=float)
    traded_value = days["close"].to_numpy() * volume
    valid_mask = ~np.isnan(traded_value)
    return np.array([traded_value[valid_mask].sum(), volume[valid_mask].sum()])


def _smooth_close_prices(history: pd.DataFrame) -> dict[str, np.ndarray]:
    dates = history["date"].to_numpy()
    closes = history["close"].to_numpy()
    sort_indices = dates.argsort()
    sort_indices = sort_indices[~np.isnan(closes[sort_indices])]
    close_series = pd.Series(closes[sort_indices])
    return {
        "date": dates[sort_indices],
        "mean_close": np.full(len(sort_indices), close_series.mean()),
        "smoothed_close": close_series.ewm(alpha=_EWM_ALPHA, adjust=False)
        .mean()
        .to_numpy(),
    }


def custom_row_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's typical price and direction with a row-wise pandas function."""
    bars = read_table(spark, data_dir, PRICE).select(*DAY_KEY, *QUOTE_COLUMNS)
    return apply_rows(
        bars,
        _compute_bar_features,
        "typical_price double, direction string",
        keep=DAY_KEY,
    )


def custom_group_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's max plus min close and volume-weighted close with custom reducers."""
    reducers = {
        "max_plus_min": Reducer(
            summarize=_compute_close_range,
            merge=lambda a, b: (np.fmin(a[0], b[0]), np.fmax(a[1], b[1])),
            finish=lambda min_max: min_max[1] + min_max[0],
        ),
        "weighted_close": Reducer(
            summarize=_sum_value_and_volume,
            merge=np.add,
            finish=lambda sums: sums[0] / sums[1] if sums[1] else None,
        ),
    }
    prices = read_table(spark, data_dir, PRICE).select("company_id", "close", "volume")
    return reduce_groups(prices, ["company_id"], reducers)


def custom_group_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's mean and exponentially smoothed close with a grouped map function."""
    closes = read_table(spark, data_dir, PRICE).select(*DAY_KEY, "close")
    schema = "date date, mean_close double, smoothed_close double"
    return apply_groups(closes, ["company_id"], _smooth_close_prices, schema)
