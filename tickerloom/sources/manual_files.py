"""Parser for manual statement files: free-text preamble, header, semicolon-delimited records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.categories import first_matching_condition
from tickerloom.functions.numbers import extract_first_number
from tickerloom.functions.text import extract_fields, split_lines
from tickerloom.operators.reshape import explode_with_position
from tickerloom.sources.landed import filter_by_kind

_HEADER_PATTERN = r"(?i)\Asymbol;period;item;amount\z"

# Parse with a regex: lines with stray or unclosed quotes must be rejected, but Spark's CSV reader
# would repair them.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^;"]*+)'
_FIELD_NAMES = ("symbol", "period_text", "item", "amount")
_RECORD_PATTERN = rf"\A{';'.join([_FIELD_PATTERN] * len(_FIELD_NAMES))}\z"


def _find_header_line_no(lines: Column) -> Column:
    """Return the 1-based line number of the header, or 0 if there is none."""
    is_header = F.transform(
        lines, lambda line: F.replace(line, F.lit(" ")).rlike(_HEADER_PATTERN)
    )
    return F.array_position(is_header, True).cast("int")


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(F.when(field.startswith('"'), unquoted).otherwise(field), F.lit(""))


def get_latest_versions(files_df: DataFrame) -> DataFrame:
    """Return the highest ``file_id`` with a non-null body for each ``file_name``."""
    with_body_df = filter_by_kind(files_df, "manual").filter(F.col("body").isNotNull())
    return with_body_df.groupBy("file_name").agg(F.max("file_id").alias("file_id"))


def find_unreadable_files(files_df: DataFrame) -> DataFrame:
    """Return the files with a null body or a missing header, along with the ``reason``."""
    reason = first_matching_condition(
        {
            "body_lost": F.col("body").isNull(),
            "header_missing": _find_header_line_no(split_lines("body")) == 0,
        }
    )
    checked_df = filter_by_kind(files_df, "manual").select(
        "file_id", "file_name", reason.alias("reason")
    )
    return checked_df.filter(F.col("reason").isNotNull())


def parse_figure_lines(files_df: DataFrame) -> DataFrame:
    """Return each non-empty ``line`` after the header, with parsed fields if it is ``accepted``."""
    file_lines_df = (
        filter_by_kind(files_df, "manual")
        .select("file_id", "file_name", split_lines("body").alias("lines"))
        .withColumn("header_no", F.nullifzero(_find_header_line_no(F.col("lines"))))
    )
    data_lines = F.slice("lines", F.col("header_no") + 1, F.array_size("lines"))
    parsed_df = (
        explode_with_position(file_lines_df, data_lines, "figure_no", "line")
        .filter(F.col("line") != "")
        .withColumns(extract_fields("line", _RECORD_PATTERN, _FIELD_NAMES))
    )
    return parsed_df.select(
        "file_id",
        (F.col("header_no") + F.col("figure_no")).alias("line_no"),
        "file_name",
        "line",
        F.col("line").rlike(_RECORD_PATTERN).alias("accepted"),
        *(
            _unquote(F.col(name)).alias(name)
            for name in ("symbol", "period_text", "item")
        ),
        extract_first_number("amount").alias("amount"),
    )
