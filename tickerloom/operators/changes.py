"""Change detection and upserts. Keys must be unique in both the source and the target."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.columns import all_of
from tickerloom.operators.joins import join_null_safe, join_with_indicator, salted_join


def filter_new_rows(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in the target."""
    return join_null_safe(source_df, target_df.select(*keys), keys, "left_anti")


def filter_existing_rows(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is already in the target."""
    return join_null_safe(source_df, target_df.select(*keys), keys, "left_semi")


def classify_changes(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Label each source row with an ``outcome`` of ``insert``, ``update`` or ``unchanged``.

    Shared columns are compared with null-safe equality. Target-only columns are added to the
    result so that updated rows are complete.
    """
    compare_cols = [
        name
        for name in target_df.columns
        if name in source_df.columns and name not in keys
    ]
    joined_df = join_with_indicator(
        source_df, target_df, keys, suffixes=("", "_stored")
    )
    is_unchanged = all_of(
        F.col(name).eqNullSafe(F.col(f"{name}_stored")) for name in compare_cols
    )
    is_new = F.col("found_in") == "left_only"
    outcome = (
        F.when(is_new, "insert").when(is_unchanged, "unchanged").otherwise("update")
    )
    temp_cols = ["found_in", *(f"{name}_stored" for name in compare_cols)]
    return joined_df.withColumn("outcome", outcome).drop(*temp_cols)


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    version: str | None = None,
) -> DataFrame:
    """Return the target with source rows inserted or updated. Source nulls overwrite values too.

    Columns missing from the source keep their target values and are null in inserted rows. If a
    ``version`` column is given, a source row never replaces a target row with a higher version.
    """
    return _merge(target_df, source_df, keys, version, "full").select(
        *target_df.columns
    )


def get_upsert_changes(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    version: str | None = None,
) -> DataFrame:
    """Return only the rows that ``upsert`` would insert or update, labeled in ``outcome``."""
    return _merge(target_df, source_df, keys, version, "right").filter(
        F.col("outcome").isNotNull()
    )


def _merge(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    version: str | None,
    how: str,
) -> DataFrame:
    source_cols = set(source_df.columns)
    if unknown_cols := source_cols - set(target_df.columns):
        raise ValueError(f"cannot upsert unknown columns {sorted(unknown_cols)}")

    use_source_sql = "new._arrived"
    if version is not None:
        use_source_sql += f" AND (old.`{version}` > new.`{version}`) IS NOT TRUE"

    def build_merge_expr(name: str) -> str:
        if name not in source_cols:
            return f"old.`{name}`"
        return f"IF({use_source_sql}, new.`{name}`, old.`{name}`)"

    unchanged_sql = " AND ".join(
        f"{build_merge_expr(name)} <=> old.`{name}`" for name in source_df.columns
    )
    outcome_sql = f"CASE WHEN old._stored IS NULL THEN 'insert' WHEN NOT ({unchanged_sql}) THEN 'update' END"
    join_condition = [F.expr(f"old.`{key}` <=> new.`{key}`") for key in keys]
    return (
        target_df.withColumn("_stored", F.lit(True))
        .alias("old")
        .join(
            source_df.withColumn("_arrived", F.lit(True)).alias("new"),
            join_condition,
            how,
        )
        .selectExpr(
            *(f"{build_merge_expr(name)} AS `{name}`" for name in target_df.columns),
            f"{outcome_sql} AS outcome",
        )
    )


def update_columns(
    df: DataFrame, assignments: Mapping[str, Column], where: Column
) -> DataFrame:
    """Update columns in rows matching ``where``. All expressions use the pre-update values."""
    return df.withColumns(
        {
            name: F.when(where, value).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )


def get_high_water_marks(
    target_df: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Return the latest date for each key as ``high_water``."""
    return target_df.groupBy(*keys).agg(F.max(date_col).alias("high_water"))


def filter_from_high_water_mark(
    source_df: DataFrame, high_water_df: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Add each key's ``high_water`` mark and drop the source rows dated before it.

    Keys without a high-water mark keep all their rows.
    """
    is_earlier = (F.col(date_col) < F.col("high_water")).eqNullSafe(True)
    return salted_join(source_df, high_water_df, keys).filter(~is_earlier)
