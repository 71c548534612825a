"""Probability distribution functions for significance tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerloom.functions.numbers import clamp

# P-values below this threshold carry no additional information and are reported as zero.
MIN_P_VALUE = 1e-12

# Above this many degrees of freedom, floating-point error exceeds the difference between
# Student's t and the normal distribution.
_NORMAL_APPROX_DOF = 1e9

# Apache Commons Math ships with Spark.
_BETA_JAVA_CLASS = "org.apache.commons.math3.special.Beta"


def _regularized_beta(x: Column, a: Column, b: Column) -> Column:
    return F.reflect(F.lit(_BETA_JAVA_CLASS), F.lit("regularizedBeta"), x, a, b).cast(
        "double"
    )


def two_sided_p_value(t_stat: Column, degrees_of_freedom: Column) -> Column:
    """Return the two-sided p-value of a t-statistic under Student's t-distribution."""
    dof = clamp(degrees_of_freedom.cast("double"), 0.0, _NORMAL_APPROX_DOF)
    t_squared = t_stat * t_stat
    half = F.lit(0.5)
    # The formulas are equivalent. The first is numerically stable near zero, the second in the tails.
    p_central = 1 - _regularized_beta(t_squared / (dof + t_squared), half, dof / 2)
    p_tail = _regularized_beta(dof / (dof + t_squared), dof / 2, half)
    p_value = (
        F.when(t_squared < 2, p_central)
        .when(p_tail < MIN_P_VALUE, 0.0)
        .otherwise(p_tail)
    )
    return F.when(t_stat.isNotNull() & (dof > 0), p_value)
