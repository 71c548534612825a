"""Wide/long reshaping. Pivot labels are always explicit, so building a plan triggers no job."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.columns import ColumnOrName, any_not_null, alias_columns
from tickerloom.functions.text import extract_fields, find_all
from tickerloom.operators.sets import union_all

Label = int | str


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Trim and lowercase the column names, replacing inner whitespace with underscores."""
    return df.toDF(*("_".join(name.lower().split()) for name in df.columns))


def explode_variants(variants: Iterable[Mapping[str, ColumnOrName]]) -> Column:
    """Return a ``select`` expression that emits one row per variant.

    All variants must define the same columns.
    """
    return F.inline(
        F.array(*(F.struct(*alias_columns(variant)) for variant in variants))
    )


def explode_with_position(
    df: DataFrame, array: Column, pos_col: str, value_col: str
) -> DataFrame:
    """Explode ``array`` into ``value_col``, with each element's 1-based position in ``pos_col``."""
    # A plain explode makes Spark add an empty-array filter, which evaluates each array twice.
    exploded_df = df.select("*", F.posexplode_outer(array).alias(pos_col, value_col))
    return exploded_df.filter(F.col(pos_col).isNotNull()).withColumn(
        pos_col, F.col(pos_col) + 1
    )


def extract_records(
    df: DataFrame,
    id_cols: Sequence[str],
    text_col: str,
    pattern: str,
    fields: Sequence[str],
) -> DataFrame:
    """Return one row per regex match in ``text_col``.

    Each row has the ``id_cols``, a 1-based ``record_no`` and one field per capture group. The text
    is searched once and the fields are extracted from each match, so the pattern must not use
    lookahead or lookbehind beyond the match.
    """
    records_df = explode_with_position(
        df, find_all(text_col, pattern), "record_no", "_record"
    )
    return records_df.select(
        *id_cols,
        "record_no",
        *alias_columns(extract_fields("_record", pattern, fields)),
    )


def build_pivot_columns(
    label: str, value: str, aliases: Mapping[Label, str], agg_func: str = "avg"
) -> list[Column]:
    """Build one ``agg`` expression per label in ``aliases``, using the SQL function ``agg_func``.

    Unlike ``GroupedData.pivot``, this needs a single shuffle, can be combined with other
    aggregates, and lets Spark prune unused columns. The FILTER clause, which is only available in
    SQL, makes each row update only the aggregate for its own label.
    """
    return [
        F.expr(
            f"{agg_func}(`{value}`) FILTER (WHERE `{label}` = {_to_sql_literal(pivot_label)}) AS `{alias}`"
        )
        for pivot_label, alias in aliases.items()
    ]


def _to_sql_literal(label: Label) -> str:
    if isinstance(label, int):
        return str(label)
    return "'" + label.replace("\\", "\\\\").replace("'", "\\'") + "'"


def pivot_with_totals(
    df: DataFrame,
    index: str,
    label: str,
    labels: Sequence[Label],
    value: str,
    aggregates: Mapping[str, str],
) -> DataFrame:
    """Build a pivot table with columns ``<aggregate>_<label>`` and ``<aggregate>_all``.

    ``aggregates`` maps names to SQL functions. The result has one row per ``index`` value and a
    grand total row flagged by ``is_total``. Totals are always computed from the input rows, never
    from the pivoted values.
    """
    agg_exprs = [
        expr
        for pivot_label in labels
        for name, agg_func in aggregates.items()
        for expr in build_pivot_columns(
            label, value, {pivot_label: f"{name}_{pivot_label}"}, agg_func
        )
    ]
    agg_exprs += [
        F.call_function(agg_func, value).alias(f"{name}_all")
        for name, agg_func in aggregates.items()
    ]
    df = df.filter(F.col(label).isin(*labels))
    return union_all(
        [
            df.groupBy(index).agg(F.lit(False).alias("is_total"), *agg_exprs),
            df.agg(F.lit(True).alias("is_total"), *agg_exprs),
        ]
    )


def stack(
    df: DataFrame,
    id_cols: Sequence[str],
    label: str,
    prefixes: Sequence[str],
    suffixes: Sequence[str],
) -> DataFrame:
    """Unpivot columns ``<prefix>_<suffix>`` to one row per prefix with columns ``value_<suffix>``.

    Rows whose values are all null are dropped.
    """
    variants = (
        {
            label: F.lit(prefix),
            **{f"value_{suffix}": f"{prefix}_{suffix}" for suffix in suffixes},
        }
        for prefix in prefixes
    )
    stacked_df = df.select(*id_cols, explode_variants(variants))
    return stacked_df.filter(any_not_null(f"value_{suffix}" for suffix in suffixes))


def unstack(
    df: DataFrame,
    id_cols: Sequence[str],
    label: str,
    prefixes: Sequence[str],
    suffixes: Sequence[str],
) -> DataFrame:
    """Pivot rows back to ``<prefix>_<suffix>`` columns. This is the inverse of ``stack``."""
    agg_exprs = (
        expr
        for prefix in prefixes
        for suffix in suffixes
        for expr in build_pivot_columns(
            label, f"value_{suffix}", {prefix: f"{prefix}_{suffix}"}, "max"
        )
    )
    return df.groupBy(*id_cols).agg(*agg_exprs)


def transpose(
    df: DataFrame,
    id_cols: Sequence[str],
    index: str,
    aliases: Mapping[Label, str],
    label: str,
) -> DataFrame:
    """Swap rows and columns within each ``id_cols`` group.

    The ``index`` values in ``aliases`` become columns. Every other column becomes a row, with its
    name in the ``label`` column.
    """
    measure_cols = [name for name in df.columns if name not in (*id_cols, index)]
    return (
        df.unpivot([*id_cols, index], measure_cols, label, "_value")
        .groupBy(*id_cols, label)
        .agg(*build_pivot_columns(index, "_value", aliases, "max"))
    )
