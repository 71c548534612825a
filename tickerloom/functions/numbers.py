"""Numeric parsing, arithmetic and formatting. Missing or undefined results are null, never NaN."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerloom.functions.columns import ColumnOrName, as_column

_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_PLAIN_NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"

# Offset that makes log2(abs(x)) positive for every non-zero double.
_EXPONENT_OFFSET = 1075


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    number = as_column(number)
    return F.when(F.abs(number) < math.inf, number)


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a decimal number with optional exponent and surrounding spaces; null if invalid.

    A plain cast is too lenient: it would accept ``NaN`` and ``12d``.
    """
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def remove_commas(text: ColumnOrName) -> Column:
    """Remove all commas from the text."""
    return F.replace(text, F.lit(","), F.lit(""))


def extract_first_number(text: ColumnOrName) -> Column:
    """Extract the first number from free text such as ``-1,200.50 TL``; null if there is none."""
    matches = F.regexp_extract_all(remove_commas(text), F.lit(_PLAIN_NUMBER_PATTERN), 0)
    return F.get(matches, 0).cast("double")


def truncate(number: ColumnOrName) -> Column:
    """Truncate the number to a bigint, returning null on overflow."""
    return as_column(number).try_cast("bigint")


def total(terms: Iterable[ColumnOrName]) -> Column:
    """Return the sum of the terms, or null if any of them is null."""
    return reduce(operator.add, map(as_column, terms))


def growth(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return ``value / base - 1``, or null for a zero base. Does not adjust for a negative base."""
    return F.try_divide(value, base) - 1


def clamp(number: ColumnOrName, low: float, high: float) -> Column:
    """Clamp the number to ``[low, high]``, preserving nulls."""
    number = as_column(number)
    return F.when(number < low, low).when(number > high, high).otherwise(number)


def format_thousands(number: ColumnOrName) -> Column:
    """Format with thousands separators, no exponent, and the fewest digits that round-trip.

    Before Java 19, the JVM prints an extra digit for some doubles, so lower precisions are tried
    first.
    """
    number = finite_or_null(number)
    abs_value = F.abs(number)
    candidates = [
        F.format_string(f"%.{digits - 1}e", abs_value) for digits in (15, 16, 17)
    ]
    exact_candidates = F.filter(
        F.array(*candidates), lambda x: x.try_cast("double") == abs_value
    )
    sign = F.when(number < 0, "-").otherwise("")
    return F.concat(
        sign, F.get(F.transform(exact_candidates, _expand_scientific_notation), 0)
    )


def _expand_scientific_notation(scientific: Column) -> Column:
    """Convert scientific notation to a grouped decimal, e.g. ``1.23450e+03`` to ``1,234.5``."""
    exponent = F.substring_index(scientific, "e", -1).cast("int")
    mantissa = F.replace(F.substring_index(scientific, "e", 1), F.lit("."))
    digits = F.concat(
        F.repeat(F.lit("0"), -exponent), mantissa, F.repeat(F.lit("0"), exponent)
    )
    integer_length = F.greatest(exponent, F.lit(0)) + 1
    integer_part = F.regexp_replace(
        F.left(digits, integer_length), r"\B(?=(?:...)+$)", ","
    )
    fractional_part = F.concat(F.lit("."), F.substr(digits, integer_length + 1))
    return F.concat(integer_part, F.regexp_replace(fractional_part, r"\.?0*$", ""))


def magnitude_bucket(number: ColumnOrName, buckets_per_doubling: int) -> Column:
    """Return a log-scale bucket index that is monotonically non-decreasing for finite ``number``.

    There are ``buckets_per_doubling`` buckets between any x and 2x, so the value range does not
    need to be known in advance.
    """
    number = as_column(number)
    magnitude = F.signum(number) * (F.log2(F.abs(number)) + _EXPONENT_OFFSET)
    return F.when(number == 0, 0).otherwise(F.floor(magnitude * buckets_per_doubling))
