"""Parsers for web access records in log messages or plain-text log files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators.reshape import extract_records

# host - user_name [time_text] "request" status size
_RECORD_PATTERN = (
    r"([0-9]{1,3}(?:\.[0-9]{1,3}){3})\s-\s(-|[\p{L}\p{Nd}_]++)"
    r'\s\[([^\]]++)\]\s"([^"]++)"\s[0-9]++\s[0-9]++'
)
_FIELDS = ("host", "user_name", "time_text", "request")


def parse_access_records(
    logs_df: DataFrame, id_cols: Sequence[str], text_col: str = "message"
) -> DataFrame:
    """Extract one row per record in ``text_col``, with ``id_cols`` and a 1-based ``record_no``."""
    return extract_records(logs_df, id_cols, text_col, _RECORD_PATTERN, _FIELDS)


def read_access_logs(
    spark: SparkSession, path: str, whole_files: bool = False
) -> DataFrame:
    """Read access records and their ``file_path`` from plain or compressed text files.

    Files are split across tasks and parsed line by line. Set ``whole_files`` for multiline
    records; each file must then fit in a task's memory.
    """
    raw_df = spark.read.text(path, wholetext=whole_files).select(
        "_metadata.file_path", "value"
    )
    return parse_access_records(raw_df, ["file_path"], "value")
