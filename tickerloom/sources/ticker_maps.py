"""Parse ticker map files: JSON objects that map tickers to company IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.sources.landed import filter_by_kind, read_landed_files

# Spark's JSON reader accepts trailing text, nulls and single quotes, so validate the format first.
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_KEY_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_PAIR_PATTERN = rf"{_KEY_PATTERN}{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}-?(?:0|[1-9][0-9]*+){_WHITESPACE_PATTERN}"
_INTEGER_MAP_PATTERN = rf"\A{_WHITESPACE_PATTERN}\{{{_WHITESPACE_PATTERN}(?:{_PAIR_PATTERN}(?:,{_WHITESPACE_PATTERN}{_PAIR_PATTERN})*+)?\}}{_WHITESPACE_PATTERN}\z"


def _parse_map_files(files_df: DataFrame) -> DataFrame:
    """Parse ticker map files into ``entries``, which is null unless the entire body is valid."""
    parsed_map = F.when(
        F.col("body").rlike(_INTEGER_MAP_PATTERN),
        F.from_json("body", "map<string, string>"),
    )
    all_ids_valid = F.forall(
        F.map_values("digits"), lambda value: value.try_cast("bigint").isNotNull()
    )
    return (
        filter_by_kind(files_df, "tickers")
        .withColumn("digits", parsed_map)
        .withColumn("entries", F.when(all_ids_valid, F.col("digits")))
    )


def parse_ticker_mappings(files_df: DataFrame) -> DataFrame:
    """Return the ``mapped_id`` and ``file_id`` of the latest entry for each ``ticker``."""
    entries_df = _parse_map_files(files_df).select(
        "file_id", F.posexplode_outer("entries").alias("position", "ticker", "digits")
    )
    entry = F.struct(
        "file_id", "position", F.col("digits").cast("bigint").alias("mapped_id")
    )
    return (
        entries_df.filter(F.col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(F.max(entry).alias("last"))
        .select("ticker", "last.mapped_id", "last.file_id")
    )


def find_unreadable_maps(files_df: DataFrame) -> DataFrame:
    """Return the map files that cannot be parsed and are treated as empty, with a ``reason``."""
    reason = F.when(F.col("body").isNull(), "body_lost").otherwise("not_a_ticker_map")
    unreadable_df = _parse_map_files(files_df).filter(F.col("entries").isNull())
    return unreadable_df.select("file_id", "file_name", reason.alias("reason"))


def read_ticker_map(spark: SparkSession, path: str) -> DataFrame:
    """Read ``ticker`` to ``company_id`` mappings from a path. A missing file yields no rows."""
    mappings_df = parse_ticker_mappings(read_landed_files(spark, path, "tickers"))
    return mappings_df.select("ticker", F.col("mapped_id").alias("company_id"))
