"""Masking of invalid values and imputation of missing ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.joins import with_group_values
from tickerloom.operators.medians import compute_mean_and_median


def mask_unless(df: DataFrame, condition: Column, columns: Sequence[str]) -> DataFrame:
    """Set ``columns`` to null where ``condition`` is false or null, keeping every row."""
    return df.withColumns({name: F.when(condition, F.col(name)) for name in columns})


def fill_nulls(df: DataFrame, column: str, fill_col: str, flag_col: str) -> DataFrame:
    """Fill nulls in ``column`` from ``fill_col``, truncating if ``column`` has an integer type.

    Drops ``fill_col`` and adds ``flag_col``, which is true where a value was imputed.
    """
    fill_value = F.col(fill_col).try_cast(df.schema[column].dataType)
    updates = {
        flag_col: F.col(column).isNull() & fill_value.isNotNull(),
        column: F.coalesce(column, fill_value),
    }
    return df.withColumns(updates).drop(fill_col)


def fill_with_mean(
    df: DataFrame, column: str, flag_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Impute nulls with the group mean. See ``fill_nulls``."""
    means = df.groupBy(*keys).agg(F.avg(column).alias("_fill"))
    return fill_nulls(with_group_values(df, means, keys), column, "_fill", flag_col)


def fill_with_median(
    df: DataFrame, column: str, flag_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Impute nulls with the exact group median. See ``fill_nulls``."""
    medians = compute_mean_and_median(df, keys, column).select(
        *keys, F.col("median").alias("_fill")
    )
    return fill_nulls(with_group_values(df, medians, keys), column, "_fill", flag_col)
