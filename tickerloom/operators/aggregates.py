"""Skew-tolerant deduplication, top-N selection and per-key counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.columns import ColumnOrName
from tickerloom.operators.sets import union_with_source


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: ColumnOrName
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by``, including its nulls.

    ``order_by`` must be non-null and unique within a key. ``max_by`` allows partial aggregation
    before the shuffle, whereas a ranking window would have to sort the rows first.
    """
    value_cols = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(
        *(F.max_by(name, order_by).alias(name) for name in value_cols)
    )


def get_top_n(
    df: DataFrame, order_by: Sequence[ColumnOrName], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows under a total ordering, numbered from 1 in ``rank_col``."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark pushes the limit below the shuffle, so no single task receives all of a large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def count_by_source(sources: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Count the rows for every key in any source, returning one count column per source.

    The sources are unioned rather than joined, so join fan-out cannot inflate the counts.
    """
    union_df = union_with_source(
        {name: df.select(*keys) for name, df in sources.items()}, "_source"
    )
    counts = (F.count_if(F.col("_source") == name).alias(name) for name in sources)
    return union_df.groupBy(*keys).agg(*counts)
