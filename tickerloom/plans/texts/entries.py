"""Cleaning, name matching and correction tracking for data entered manually from filings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.finance.names import match_names
from tickerloom.functions.columns import alias_columns
from tickerloom.functions.dates import parse_mixed_date
from tickerloom.functions.numbers import extract_first_number
from tickerloom.functions.periods import is_quarter_end, parse_period
from tickerloom.operators.chains import find_roots
from tickerloom.operators.cleaning import mask_unless
from tickerloom.operators.joins import salted_join
from tickerloom.plans.inputs import read_table, read_tables
from tickerloom.tables import COMPANY, MANUAL_ENTRIES, PERIOD_COLUMNS


def clean_manual_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each entry's period, amount and filing date. Invalid values become null."""
    parsed_df = read_table(spark, data_dir, MANUAL_ENTRIES).select(
        "entry_id",
        *alias_columns(parse_period("period_text")),
        extract_first_number("amount_text").alias("amount"),
        parse_mixed_date("published_text").alias("published"),
    )
    return mask_unless(parsed_df, is_quarter_end(), PERIOD_COLUMNS)


def match_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each entry's free-text company name to a registered company, where possible."""
    entries_df, company_df = read_tables(spark, data_dir, MANUAL_ENTRIES, COMPANY)
    return match_names(entries_df, company_df, "entry_id", "company_text")


def entry_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each correction to its target entry and count the other corrections of that entry."""
    entries_df = read_table(spark, data_dir, MANUAL_ENTRIES)
    join_key = "corrects_entry_id"
    corrections_df = entries_df.filter(F.col(join_key).isNotNull()).select(
        "entry_id", join_key, F.col("amount_text").alias("new_amount_text")
    )
    counts_df = corrections_df.groupBy(join_key).agg((F.count("*") - 1).alias("rivals"))
    targets_df = counts_df.join(
        entries_df.drop(join_key), F.col(join_key) == F.col("entry_id"), "left"
    ).select(
        join_key,
        F.col("entry_id").isNotNull().alias("target_found"),
        F.col("amount_text").alias("old_amount_text"),
        "rivals",
    )
    amount_differs = ~F.col("old_amount_text").eqNullSafe(F.col("new_amount_text"))
    return salted_join(corrections_df, targets_df, [join_key]).select(
        "entry_id",
        join_key,
        "target_found",
        "old_amount_text",
        "new_amount_text",
        F.when(F.col("target_found"), amount_differs).alias("amount_differs"),
        "rivals",
    )


def entry_correction_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each correction chain to its root entry. The root is null if there is a cycle."""
    entries_df = read_table(spark, data_dir, MANUAL_ENTRIES)
    return find_roots(entries_df, "entry_id", "corrects_entry_id").select(
        "entry_id",
        F.col("root").alias("root_entry_id"),
        F.col("depth").cast("int"),
        "family_size",
    )
