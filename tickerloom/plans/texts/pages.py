"""Table extraction from landed web pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerloom.plans.inputs import read_table
from tickerloom.sources.web_tables import extract_table_cells
from tickerloom.tables import LANDED_FILES


def page_table_cells(
    spark: SparkSession, data_dir: str, table_no: int = 2
) -> DataFrame:
    """Extract one table's cells per page, by default the second (the first is the site menu)."""
    return extract_table_cells(read_table(spark, data_dir, LANDED_FILES), table_no)
