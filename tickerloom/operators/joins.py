"""Join helpers, including null-safe, salted, indicator and as-of joins."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.categories import first_matching_condition
from tickerloom.functions.columns import all_of
from tickerloom.session import get_shuffle_partitions

# Hot key threshold and target salt bucket size, as fractions of an average shuffle partition.
_HOT_KEY_FRACTION = 1 / 4
_SALT_BUCKET_FRACTION = 1 / 32


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join with null-safe equality on the join keys."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Left, inner, semi or anti join a skewed DataFrame to an unskewed lookup table.

    Rows are first counted per key to detect hot keys. These are salted with a hash of the whole
    row, which is deterministic across task retries, and the lookup row is replicated for each salt
    bucket. Spark can still broadcast a lookup table it knows to be small, avoiding the shuffle.

    Args:
        match_nulls: Whether null join keys match each other.
        counts: Precomputed row ``count`` per key, if available. Rare keys may be omitted.
    """
    num_buckets = _get_salt_bucket_count(
        df.groupBy(*keys).count() if counts is None else counts, keys
    )
    salt = F.when(
        num_buckets > 1, F.pmod(F.xxhash64(*df.columns), num_buckets)
    ).otherwise(0)
    joinable_df = (
        lookup_df
        if match_nulls
        else lookup_df.filter(all_of(F.isnotnull(key) for key in keys))
    )
    replicated_df = joinable_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    salted_df = df.withColumn("_salt", salt.cast("int"))
    return join_null_safe(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def _get_salt_bucket_count(counts: DataFrame, keys: Sequence[str]) -> Column:
    """Return the number of salt buckets for a row's key: a power of two, at most its row count.

    Hot key hashes are inlined in the expression as literals. Regardless of the data, there are at
    most four hot keys per shuffle partition.
    """
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(counts.schema[key].dataType) for key in keys)
    )
    total = counts.agg(F.sum("count")).scalar()
    partition_share = (
        F.col("count") / total * get_shuffle_partitions(counts.sparkSession)
    ).alias("share")
    target_buckets = F.least(F.floor(F.col("share") / _SALT_BUCKET_FRACTION), "count")
    hot_keys = counts.select("*", partition_share).filter(
        (F.col("share") > _HOT_KEY_FRACTION) & (target_buckets > 1)
    )
    hashes_by_bucket_count = defaultdict(list)
    for hash_value, num_buckets in hot_keys.select(key_hash, target_buckets).collect():
        hashes_by_bucket_count[2 ** (num_buckets.bit_length() - 1)].append(hash_value)
    cases = (
        F.when(key_hash.isin(hashes), num_buckets)
        for num_buckets, hashes in hashes_by_bucket_count.items()
    )
    return F.coalesce(*cases, F.lit(1))


def with_totals(df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame to every row.

    Uses a scalar subquery, which is evaluated once and avoids joining or shuffling ``df``.
    """
    totals_struct = totals_df.select(F.struct(*totals_df.columns)).scalar()
    return df.withColumn("_totals", totals_struct).select(*df.columns, "_totals.*")


def with_group_values(
    df: DataFrame, group_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-group values onto each row. Null keys match; with no keys, all rows are one group.

    Materialize ``group_df`` so that Spark can choose the join strategy from its actual size. If
    both sides are shuffled, adaptive query execution can split skewed partitions.
    """
    if not keys:
        return with_totals(df, group_df)
    return join_null_safe(df, group_df, keys, how)


def join_with_indicator(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Perform an inner or outer join and add a column indicating which side each row came from.

    ``found_in`` is ``both``, ``left_only`` or ``right_only``. Non-key columns present on both
    sides are renamed with ``suffixes``.
    """
    overlapping_cols = (set(left.columns) & set(right.columns)) - set(keys)

    def prepare_side(df: DataFrame, suffix: str, marker_col: str) -> DataFrame:
        renamed_df = df.withColumnsRenamed(
            {name: name + suffix for name in overlapping_cols}
        )
        return renamed_df.withColumn(marker_col, F.lit(True))

    joined_df = prepare_side(left, suffixes[0], "_left").join(
        prepare_side(right, suffixes[1], "_right"), list(keys), how
    )
    in_left = F.col("_left")
    in_right = F.col("_right")
    indicator = first_matching_condition(
        {"both": in_left & in_right, "left_only": in_left, "right_only": in_right}
    )
    return joined_df.withColumn("found_in", indicator).drop("_left", "_right")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_date_col: str,
    right_date_col: str,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Left join each row to the latest right row with the same key dated on or before it.

    Both sides are unioned and forward-filled over a window, which takes one shuffle and avoids the
    fan-out of a range join. Intended for panel data, where the number of dates bounds the rows per
    key. Each right row is packed into a struct so that values from different rows are never mixed.
    Among right rows with the same date, the one with the greatest ``tie_break`` is used.
    """
    value_cols = [name for name in right.columns if name not in keys]
    candidates_df = right.na.drop(subset=[*keys, right_date_col]).select(
        *keys,
        F.col(right_date_col).alias(left_date_col),
        F.struct(*value_cols).alias("_offer"),
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(left_date_col, "_is_left", *(f"_offer.{name}" for name in tie_break))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        left.withColumn("_is_left", F.lit(True))
        .unionByName(
            candidates_df.withColumn("_is_left", F.lit(False)), allowMissingColumns=True
        )
        .withColumn("_match", F.last("_offer", ignorenulls=True).over(window))
        .filter("_is_left")
        .select(*left.columns, "_match.*")
    )
