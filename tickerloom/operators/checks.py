"""Data quality checks that return violations as DataFrames to be counted, stored or displayed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.categories import first_matching_condition
from tickerloom.functions.columns import all_of, any_of
from tickerloom.functions.numbers import finite_or_null
from tickerloom.operators.joins import salted_join
from tickerloom.operators.reshape import explode_variants
from tickerloom.scratch import materialize

_MAX_ERROR_EXAMPLES = 3


class KeyViolationError(ValueError):
    """Raised when key columns contain nulls or duplicates."""


def find_rule_violations(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return each row once per rule it violates, with the rule identified in ``rule_name``.

    Rules are SQL predicates. As with a CHECK constraint, false is a violation but null is not.
    """
    violations = {name: ~F.expr(rule) for name, rule in rules.items()}
    violated_rules = F.array(
        *(F.when(is_violated, name) for name, is_violated in violations.items())
    )
    invalid_df = df.filter(any_of(violations.values()))
    return invalid_df.withColumn("rule_name", F.explode(violated_rules)).filter(
        "rule_name IS NOT NULL"
    )


def count_rule_violations(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Count the violating ``rows`` for each ``rule_name`` in a single pass."""
    counts = df.agg(
        *(F.count_if(~F.expr(rule)).alias(name) for name, rule in rules.items())
    )
    return counts.unpivot([], list(rules), "rule_name", "rows")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count in ``copies``, ignoring keys with a null."""
    non_null_df = df.filter(all_of(F.col(key).isNotNull() for key in keys))
    return (
        non_null_df.groupBy(*keys)
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )


def find_invalid_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, with their row count in ``copies``."""
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("copies"))
    return key_counts.filter(
        (F.col("copies") > 1) | any_of(F.col(key).isNull() for key in keys)
    )


def require_valid_keys(df: DataFrame, keys: Sequence[str], dataset_name: str) -> None:
    """Raise ``KeyViolationError`` unless every key is non-null and unique."""
    examples = find_invalid_keys(df, keys).orderBy(*keys).take(_MAX_ERROR_EXAMPLES)
    if examples:
        example_dicts = [example.asDict() for example in examples]
        raise KeyViolationError(
            f"{dataset_name} has missing or repeated keys, such as {example_dicts}"
        )


def flag_orphans(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Add ``is_orphan``, which is true where a non-null foreign key has no matching parent row.

    Orphan keys are first computed from the distinct child keys. There are far fewer of them than
    parent rows, so they can usually be broadcast. If a shuffle is needed, hot keys are salted.
    """
    child_keys = child_df.select(key).filter(F.col(key).isNotNull()).distinct()
    orphan_keys = child_keys.join(parent_df, key, "left_anti").withColumn(
        "is_orphan", F.lit(True)
    )
    return salted_join(child_df, materialize(orphan_keys), [key]).na.fill(
        {"is_orphan": False}
    )


def reconcile(
    expected_df: DataFrame,
    actual_df: DataFrame,
    keys: Sequence[str],
    tolerances: Mapping[str, float],
) -> DataFrame:
    """Compare actual with expected values, returning one row per expected row and ``field``.

    Adds ``expected``, ``actual``, their relative ``deviation``, and a ``status``: ``missing_row``,
    ``not_comparable``, ``pass`` if the deviation is below the field's tolerance, or ``fail``.
    """
    passthrough_cols = [name for name in expected_df.columns if name not in tolerances]
    actual_cols = (F.col(name).alias(f"{name}_actual") for name in tolerances)
    joined_df = salted_join(
        expected_df,
        actual_df.select(*keys, *actual_cols, F.lit(True).alias("_stored")),
        keys,
    )
    fields = explode_variants(
        {
            "field": F.lit(name),
            "expected": finite_or_null(F.col(name).cast("double")),
            "actual": F.col(f"{name}_actual").cast("double"),
            "tolerance": F.lit(tolerance),
        }
        for name, tolerance in tolerances.items()
    )
    expected = F.col("expected")
    deviation = F.col("deviation")
    status = first_matching_condition(
        {
            "missing_row": F.isnull("_stored"),
            "not_comparable": deviation.isNull(),
            "pass": deviation < F.col("tolerance"),
            "fail": F.lit(True),
        }
    )
    return (
        joined_df.select(*passthrough_cols, "_stored", fields)
        .withColumn(
            "deviation",
            F.when(expected > 0, F.abs(F.col("actual") - expected) / expected),
        )
        .select(
            *passthrough_cols,
            "field",
            "expected",
            "actual",
            "deviation",
            status.alias("status"),
        )
    )


def profile_nulls(df: DataFrame, entity_col: str) -> DataFrame:
    """Return ``total_rows``, ``null_rows``, ``null_share`` and ``owners`` for each column.

    ``owners`` is the number of distinct ``entity_col`` values with a null in that column.
    Pre-aggregating by ``entity_col`` computes all of these distinct counts with a single shuffle.
    """
    quoted_cols = [f"`{name}`" for name in df.columns]
    entity_counts = df.groupBy(F.col(entity_col).alias("_owner")).agg(
        F.count("*").alias("_rows"),
        *(F.expr(f"count({name}) AS {name}") for name in quoted_cols),
    )
    stats_template = (
        "struct(sum(_rows - {0}) AS null_rows, count_if({0} < _rows) AS owners) AS {0}"
    )
    totals = entity_counts.agg(
        F.zeroifnull(F.sum("_rows")).alias("total_rows"),
        *(F.expr(stats_template.format(name)) for name in quoted_cols),
    )
    return totals.unpivot("total_rows", None, "column_name", "tally").select(
        "column_name",
        "total_rows",
        F.zeroifnull("tally.null_rows").alias("null_rows"),
        F.try_divide("tally.null_rows", "total_rows").alias("null_share"),
        "tally.owners",
    )
