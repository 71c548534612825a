"""Outlier-robust means using iterative sigma clipping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.numbers import finite_or_null
from tickerloom.operators.joins import with_group_values
from tickerloom.scratch import materialize


def clip_outliers(
    df: DataFrame, keys: Sequence[str], value_col: str, num_stddevs: float = 3.0
) -> DataFrame:
    """Sigma-clip each group until no outliers remain and return its summary statistics.

    An outlier is more than ``num_stddevs`` population standard deviations from the mean. Returns
    ``kept``, ``removed``, ``passes`` (those that removed values) and the final ``mean`` and ``std``.

    The retained values always form an interval, so two bounds per group are enough to track them.
    Each pass reads the values of the unconverged groups and aggregates them map-side.
    """
    if num_stddevs < 1:
        raise ValueError("less than one deviation could remove every value of a group")
    value = F.col("_value")
    values_df = df.select(*keys, finite_or_null(value_col).alias("_value"))
    values_df = materialize(values_df.filter(value.isNotNull()))
    agg_exprs = [
        F.count("*").alias("kept"),
        F.avg(value).alias("mean"),
        F.stddev_pop(value).alias("std"),
        F.min(value).alias("_low"),
        F.max(value).alias("_high"),
    ]
    stats_df = materialize(
        values_df.groupBy(*keys).agg(
            F.count("*").alias("_total"), F.lit(0).alias("passes"), *agg_exprs
        )
    )

    def is_outlier(column: str) -> Column:
        return F.abs(F.col(column) - F.col("mean")) > num_stddevs * F.col("std")

    # A constant group has no outliers, even if floating-point error shifts its mean slightly.
    has_outliers = (F.col("_low") < F.col("_high")) & (
        is_outlier("_low") | is_outlier("_high")
    )
    while not stats_df.filter(has_outliers).isEmpty():
        inliers_df = with_group_values(values_df, stats_df, keys).filter(
            has_outliers
            & value.between(F.col("_low"), F.col("_high"))
            & ~is_outlier("_value")
        )
        updated_stats_df = inliers_df.groupBy(*keys).agg(
            F.max("_total").alias("_total"),
            (F.max("passes") + 1).alias("passes"),
            *agg_exprs,
        )
        stats_df = materialize(
            updated_stats_df.unionByName(stats_df.filter(~has_outliers))
        )
    removed_count = F.col("_total") - F.col("kept")
    return stats_df.select(
        *keys, "kept", removed_count.alias("removed"), "passes", "mean", "std"
    )
