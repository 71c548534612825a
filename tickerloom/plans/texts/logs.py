"""Parsing and aggregation of job and web server logs."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.categories import level_rank
from tickerloom.functions.dates import epoch_seconds, next_month_end
from tickerloom.functions.text import (
    extract_fields,
    find_all,
    match_position,
    text_before,
)
from tickerloom.jobs.journal import summarize_job_health
from tickerloom.operators.reshape import explode_with_position
from tickerloom.plans.inputs import AS_OF, read_table
from tickerloom.sources.access_logs import parse_access_records
from tickerloom.sources.store import Store
from tickerloom.tables import APP_LOGS

_LOG_LEVELS = ("INFO", "WARN", "ERROR")
_TAG_PATTERN = r"#[\p{L}\p{Nd}_]*+(?=\s)"
_RETRY_PATTERN = r"retry ([0-9]{1,9}) of ([0-9]{1,9})(?![0-9])"


def access_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the web access records in the log into host, user, time and request."""
    return parse_access_records(read_table(spark, data_dir, APP_LOGS), ["log_id"])


def log_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mention count, message count and first and last timestamp for each hashtag.

    A tag is counted only if it is followed by whitespace.
    """
    tags_df = read_table(spark, data_dir, APP_LOGS).select(
        "ts", find_all("message", _TAG_PATTERN).alias("tags")
    )
    # Explode each message's mentions followed by its distinct tags. Both counts are then plain
    # sums, which avoids a distinct count that would shuffle the message IDs.
    exploded_df = explode_with_position(
        tags_df, F.concat("tags", F.array_distinct("tags")), "place", "tag"
    )
    is_mention = F.col("place") <= F.array_size("tags")
    return exploded_df.groupBy("tag").agg(
        F.count_if(is_mention).alias("mentions"),
        F.count_if(~is_mention).alias("messages"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def log_alert_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the retry counts and headline from log lines above INFO level."""
    retry_fields = extract_fields(
        "message", _RETRY_PATTERN, ["attempt", "max_attempts"]
    )
    return (
        read_table(spark, data_dir, APP_LOGS)
        .withColumn("level_rank", level_rank("level", _LOG_LEVELS))
        .filter(F.col("level_rank") > 1 + _LOG_LEVELS.index("INFO"))
        .select(
            "log_id",
            "level",
            "level_rank",
            *(value.cast("int").alias(name) for name, value in retry_fields.items()),
            match_position("message", _RETRY_PATTERN).alias("retry_position"),
            F.array_size(F.split("message", ";")).alias("pieces"),
            text_before("message", ";").alias("headline"),
        )
    )


def log_calendar_fields(
    spark: SparkSession, data_dir: str, as_of: datetime.date = AS_OF
) -> DataFrame:
    """Derive calendar fields, age in days and follow-up dates for each log line."""
    date = F.col("ts").cast("date")
    extractors = (F.year, F.month, F.day, F.hour, F.minute, F.second)
    return read_table(spark, data_dir, APP_LOGS).select(
        "log_id",
        *(
            extractor("ts").alias(f"ts_{extractor.__name__}")
            for extractor in extractors
        ),
        F.weekday(date).alias("weekday_no"),
        (F.weekday(date) + 1).alias("iso_weekday"),
        epoch_seconds("ts").alias("epoch_seconds"),
        F.datediff(F.lit(as_of), date).alias("age_days"),
        (F.col("ts") + F.expr("INTERVAL '12 3' DAY TO HOUR")).alias("follow_up"),
        F.date_add(date, 7).alias("week_later"),
        F.add_months(date, 1).alias("month_later"),
        next_month_end(date).alias("next_month_end"),
    )


def job_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last success and unresolved errors for each job and company.

    A log line is attributed to the companies whose tickers appear in its message, or to a null
    ``company_id`` if there are none. ``open_errors`` counts the errors after the last success.
    """
    return summarize_job_health(Store(spark, data_dir))
