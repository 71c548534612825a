"""Exact medians for groups of any size.

Spark's built-in ``median`` holds all distinct values of a group in one task's memory. This module
first uses a histogram to find a narrow range containing the median. Clamping values to that range
preserves the median and lets each task pre-aggregate the out-of-range values into two rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.numbers import finite_or_null, magnitude_bucket
from tickerloom.operators.joins import with_group_values
from tickerloom.operators.windows import cumulative_window
from tickerloom.scratch import materialize

# Buckets per power of two in each histogram pass. Regardless of the data, a group's histogram has
# at most a few million buckets, and a last-pass bucket at most a few million distinct doubles.
_RESOLUTIONS = (2**6, 2**18, 2**30)

# Ranges with at most this many rows are sorted directly, without further refinement.
SORT_LIMIT = 1_000_000


def compute_mean_and_median(
    df: DataFrame, keys: Sequence[str], value_col: str, sort_limit: int = SORT_LIMIT
) -> DataFrame:
    """Compute the count ``n``, ``mean`` and ``median`` of the finite values in each group.

    For an even count, the median is the mean of the two middle values. Null keys form their own
    group, and a group with no finite values has ``n`` 0. With no keys, the result is a single row.
    """
    finite_value = finite_or_null(F.col(value_col).cast("double"))
    values_df = materialize(df.select(*keys, finite_value.alias("_original")))
    values_df = values_df.withColumn("_value", F.col("_original"))
    clamped_df = values_df
    for resolution in _RESOLUTIONS:
        bounds_df = materialize(
            _find_median_buckets(
                clamped_df, keys, magnitude_bucket("_value", resolution)
            )
        )
        clamped_value = F.least(F.greatest("_value", "_low"), "_high").alias("_value")
        clamped_df = with_group_values(values_df, bounds_df, keys).select(
            *keys, "_original", clamped_value
        )
        needs_refinement = (F.col("_inside") > sort_limit) & (
            F.col("_low") < F.col("_high")
        )
        if bounds_df.filter(needs_refinement).isEmpty():
            break
    median = (F.col("_low") / 2 + F.col("_high") / 2).alias("median")
    return _find_median_buckets(clamped_df, keys, F.col("_value")).select(
        *keys, "n", "mean", median
    )


def _find_median_buckets(
    values_df: DataFrame, keys: Sequence[str], bucket: Column
) -> DataFrame:
    """Return the bounds and row count of the one or two buckets with each group's middle values."""
    histogram = values_df.groupBy(*keys, bucket.alias("_bucket")).agg(
        F.count("_original").alias("_count"),
        F.sum("_original").alias("_sum"),
        F.min("_value").alias("_min"),
        F.max("_value").alias("_max"),
    )
    ordered_window = Window.partitionBy(*keys).orderBy("_bucket")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count = F.col("_count")
    running_count = F.sum(count).over(cumulative_window(ordered_window))
    total = F.sum(count).over(full_window)
    contains_median = (
        (count > 0)
        & (2 * running_count >= total)
        & (2 * (running_count - count) <= total)
    )
    is_median_bucket = F.col("_chosen")
    return (
        histogram.withColumn("_chosen", contains_median)
        .groupBy(*keys)
        .agg(
            F.zeroifnull(F.sum(count)).alias("n"),
            F.try_divide(F.sum("_sum"), F.sum(count)).alias("mean"),
            F.min(F.when(is_median_bucket, F.col("_min"))).alias("_low"),
            F.max(F.when(is_median_bucket, F.col("_max"))).alias("_high"),
            F.sum(F.when(is_median_bucket, count)).alias("_inside"),
        )
    )
