"""Parser for wide price sheets: CSV with a date column, then one column per field and ticker.

Tickers vary between sheets, so there is no common schema. Instead, cells are matched to their
file's header by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.dates import parse_iso_date
from tickerloom.functions.numbers import parse_decimal
from tickerloom.functions.text import split_lines, text_after, text_before
from tickerloom.operators.reshape import explode_with_position
from tickerloom.sources.landed import filter_by_kind


def _extract_data_lines(files_df: DataFrame) -> DataFrame:
    sheets_df = (
        filter_by_kind(files_df, "prices")
        .select("file_id", split_lines("body").alias("lines"))
        .withColumn("headers", F.split(F.get("lines", 0), ","))
    )
    return (
        explode_with_position(sheets_df, F.col("lines"), "line_no", "line")
        .filter((F.col("line_no") > 1) & (F.col("line") != ""))
        .withColumn("date", parse_iso_date(text_before("line", ",")))
    )


def parse_sheet_cells(files_df: DataFrame) -> DataFrame:
    """Unpivot dated lines into ``file_id``, ``ticker``, ``date``, ``field`` and ``value``."""
    valid_lines_df = _extract_data_lines(files_df).filter(F.col("date").isNotNull())
    cells_df = explode_with_position(
        valid_lines_df, F.split("line", ","), "cell_no", "text"
    )
    return (
        cells_df.filter(F.col("cell_no") > 1)
        .withColumn("header", F.try_element_at("headers", "cell_no"))
        .select(
            "file_id",
            text_after("header", "_").alias("ticker"),
            "date",
            text_before("header", "_").alias("field"),
            parse_decimal("text").alias("value"),
        )
        .filter(F.col("ticker").isNotNull())
    )


def find_undated_lines(files_df: DataFrame) -> DataFrame:
    """Return ``file_id``, ``line_no`` and ``line`` for data lines without a valid leading date."""
    return (
        _extract_data_lines(files_df)
        .filter(F.col("date").isNull())
        .select("file_id", "line_no", "line")
    )
