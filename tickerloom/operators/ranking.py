"""Distributed ranking for groups or tables too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.columns import ColumnOrName
from tickerloom.functions.numbers import finite_or_null
from tickerloom.operators.joins import join_null_safe, salted_join
from tickerloom.operators.reshape import build_pivot_columns
from tickerloom.operators.windows import cumulative_window
from tickerloom.scratch import materialize
from tickerloom.session import get_shuffle_partitions


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based bigint row number within each group. ``order_by`` must not produce ties.

    A global sort range-partitions the data evenly, so a large group spans many partitions. A row's
    number is its position within its partition plus the group's row count in earlier partitions.
    Only those counts, one per group and partition, go through a window. The sorted data is
    materialized because recomputing the sort could produce different partition boundaries.
    """
    sorted_df = materialize(
        df.orderBy(*keys, *order_by).withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    running_count = F.sum("_rows").over(
        cumulative_window(Window.partitionBy(*keys).orderBy("_slice"))
    )
    offsets_df = (
        sorted_df.groupBy(*keys, "_slice")
        .agg(F.count("*").alias("_rows"), F.max("_place").alias("_last_place"))
        .select(*keys, "_slice", (running_count - F.col("_last_place")).alias("_shift"))
    )
    return join_null_safe(sorted_df, offsets_df, [*keys, "_slice"]).select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(output_col)
    )


def compute_percentile_ranks(
    df: DataFrame, id_col: str, measure_cols: Sequence[str]
) -> DataFrame:
    """Replace each measure with the fraction of rows with a lower value, counting ties as half.

    Missing values stay null, and rows with no measures are dropped. As in ``add_row_numbers``, the
    distinct values are range-partitioned so that no single task has to process an entire measure.
    """
    long_df = df.unpivot(id_col, list(measure_cols), "_measure", "_value")
    long_df = materialize(long_df.filter(finite_or_null("_value").isNotNull()))
    value_counts = materialize(
        long_df.groupBy("_measure", "_value")
        .agg(F.count("*").alias("_ties"))
        .repartitionByRange("_measure", "_value")
        .withColumn("_slice", F.spark_partition_id())
    )
    measure_window = Window.partitionBy("_measure")
    running_count = F.sum("_rows").over(
        cumulative_window(measure_window.orderBy("_slice"))
    )
    offsets_df = (
        value_counts.groupBy("_measure", "_slice")
        .agg(F.sum("_ties").alias("_rows"))
        .withColumn("_before", running_count - F.col("_rows"))
        .withColumn("_all", F.sum("_rows").over(measure_window))
    )
    partition_window = cumulative_window(
        Window.partitionBy("_measure", "_slice").orderBy("_value")
    )
    rows_below = (
        F.col("_before") + F.sum("_ties").over(partition_window) - F.col("_ties") / 2
    )
    # Safe to broadcast: each measure spans consecutive partitions, so there is about one row per partition.
    percentiles_df = (
        value_counts.repartitionById(get_shuffle_partitions(df.sparkSession), "_slice")
        .join(F.broadcast(offsets_df), ["_measure", "_slice"])
        .select("_measure", "_value", (rows_below / F.col("_all")).alias("_share"))
    )
    return (
        salted_join(long_df, percentiles_df, ["_measure", "_value"], "inner")
        .groupBy(id_col)
        .agg(
            *build_pivot_columns(
                "_measure", "_share", dict(zip(measure_cols, measure_cols)), "max"
            )
        )
    )
