"""Correlation, regression and t-tests, computed from moments aggregated in a single pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.distributions import two_sided_p_value
from tickerloom.functions.numbers import clamp
from tickerloom.operators.reshape import explode_variants


def _is_non_constant(col_name: str) -> Column:
    """Check whether values differ. Uses min and max, as rounding can make a variance nonzero."""
    return F.min(col_name) < F.max(col_name)


def _compute_moments(expr: str) -> Column:
    """Aggregate a SQL expression to its count ``n``, ``mean`` and centered sum of ``squares``."""
    return F.expr(f"""struct(
            count({expr}) AS n,
            avg({expr}) AS mean,
            IF(min({expr}) < max({expr}), var_pop({expr}) * count({expr}), 0) AS squares
        )""")


def fit_linear_regression(
    df: DataFrame, keys: Sequence[str], x: str, y: str
) -> DataFrame:
    """Regress ``y`` on ``x`` per group, ignoring rows where either is missing.

    Returns ``n``, ``slope``, Pearson's ``r`` and ``p_value``. The last three are null for fewer
    than three pairs or a constant x. A constant y gives a slope of 0 and a null correlation.
    """
    can_fit = (F.count("*") >= 3) & _is_non_constant(x)
    covariance = F.covar_pop(x, y)
    slope = F.when(
        _is_non_constant(y), F.try_divide(covariance, F.var_pop(x))
    ).otherwise(0.0)
    correlation = F.try_divide(covariance, F.sqrt(F.var_pop(x)) * F.sqrt(F.var_pop(y)))
    fitted_df = (
        df.na.drop(subset=[x, y])
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            F.when(can_fit, slope).alias("slope"),
            F.when(can_fit & _is_non_constant(y), clamp(correlation, -1.0, 1.0)).alias(
                "r"
            ),
        )
    )
    r, dof = F.col("r"), F.col("n") - 2
    t_stat = r * F.sqrt(F.try_divide(dof, 1 - r * r))
    p_value = F.when(F.abs(r) == 1, 0.0).otherwise(two_sided_p_value(t_stat, dof))
    return fitted_df.withColumn("p_value", p_value)


def two_sample_ttests(
    df: DataFrame,
    flag_col: str,
    measures: Sequence[str],
    sides: tuple[str, str] = ("a", "b"),
) -> DataFrame:
    """Run a pooled-variance t-test per ``measure``, comparing rows by the boolean ``flag_col``.

    ``sides`` names the true and false samples. Returns ``n_<side>`` and ``mean_<side>`` for each,
    then ``t_stat``, ``df`` (degrees of freedom) and ``p_value``. The last three are null if either
    sample has fewer than two values or both are constant.
    """
    moments_df = df.agg(
        *(
            _compute_moments(f"IF(`{flag_col}`, `{name}`, NULL)").alias(f"{name}_a")
            for name in measures
        ),
        *(
            _compute_moments(f"IF(!`{flag_col}`, `{name}`, NULL)").alias(f"{name}_b")
            for name in measures
        ),
    )
    per_measure_df = moments_df.select(
        explode_variants(
            {"measure": F.lit(name), "a": f"{name}_a", "b": f"{name}_b"}
            for name in measures
        )
    )
    a, b = F.col("a"), F.col("b")
    is_testable = (a["n"] >= 2) & (b["n"] >= 2) & (a["squares"] + b["squares"] > 0)
    dof = F.when(is_testable, a["n"] + b["n"] - 2)
    std_error = F.sqrt((a["squares"] + b["squares"]) / dof * (1 / a["n"] + 1 / b["n"]))
    return per_measure_df.select(
        "measure",
        a["n"].alias(f"n_{sides[0]}"),
        b["n"].alias(f"n_{sides[1]}"),
        a["mean"].alias(f"mean_{sides[0]}"),
        b["mean"].alias(f"mean_{sides[1]}"),
        F.when(is_testable, F.try_divide(a["mean"] - b["mean"], std_error)).alias(
            "t_stat"
        ),
        dof.alias("df"),
    ).withColumn("p_value", two_sided_p_value(F.col("t_stat"), F.col("df")))


def paired_ttests(df: DataFrame, conditions: Mapping[object, str]) -> DataFrame:
    """Run a paired t-test for every pair in a small set of columns, given one row per subject.

    ``conditions`` maps labels to columns. Returns the labels ``a`` and ``b``, the count ``n`` of
    subjects with both values, the ``mean_difference`` of a minus b, ``t_stat`` and ``p_value``.
    The last two are null unless the differences vary.
    """
    pairs = [(a, b) for a in conditions for b in conditions]
    moments_df = df.agg(
        *(
            _compute_moments(f"`{conditions[a]}` - `{conditions[b]}`").alias(
                f"_test_{i}"
            )
            for i, (a, b) in enumerate(pairs)
        )
    )
    exploded_pairs = explode_variants(
        {"a": F.lit(a), "b": F.lit(b), "difference": f"_test_{i}"}
        for i, (a, b) in enumerate(pairs)
    )
    n, mean, sum_squares = (
        F.col(f"difference.{name}") for name in ("n", "mean", "squares")
    )
    std_error = F.sqrt(F.try_divide(F.try_divide(sum_squares, n - 1), n))
    t_stat = F.try_divide(mean, std_error).alias("t_stat")
    return (
        moments_df.select(exploded_pairs)
        .select("a", "b", n.alias("n"), mean.alias("mean_difference"), t_stat)
        .withColumn("p_value", two_sided_p_value(F.col("t_stat"), F.col("n") - 1))
    )
