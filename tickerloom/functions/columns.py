"""Helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``. An existing ``Column`` is returned unchanged."""
    return F.col(column) if isinstance(column, str) else column


def alias_columns(expressions: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` or ``agg``."""
    return [
        as_column(expression).alias(name) for name, expression in expressions.items()
    ]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions)


def any_not_null(columns: Iterable[ColumnOrName]) -> Column:
    """Check whether at least one of the columns is not null."""
    return any_of(as_column(column).isNotNull() for column in columns)
