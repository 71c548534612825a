"""Ratios and growth rates, computed from stored reports or directly from the statement feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.finance.quarters import QUARTERS_PER_YEAR, growth_over_quarters
from tickerloom.finance.ratios import INVESTED_CAPITAL_EXPR, ratio
from tickerloom.finance.statements import (
    REPORTED_INCOME_ITEMS,
    build_reports,
    full_metric_definitions,
    simple_metric_definitions,
    with_flow_columns,
)
from tickerloom.jobs.derived import build_ratio_table
from tickerloom.operators.reshape import explode_variants
from tickerloom.plans.inputs import read_statement_items, create_scratch_store
from tickerloom.tables import FINANCIAL, RATIO, REPORT_KEY


def calc_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ratio table: 28 leverage, margin, return and growth ratios per stored report."""
    store = create_scratch_store(spark, data_dir, FINANCIAL)
    build_ratio_table(store)
    return store.read(RATIO)


def strict_quarter_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly, TTM and growth values per income item, null after a missing report."""
    items = read_statement_items(spark, data_dir, REPORTED_INCOME_ITEMS)
    growth_columns = {
        f"{item}_{horizon}": growth_over_quarters(
            f"{item}_q", quarters, by_calendar=True
        )
        for item in REPORTED_INCOME_ITEMS
        for horizon, quarters in (("qoq", 1), ("yoy", QUARTERS_PER_YEAR))
    }
    item_rows = explode_variants(
        {
            "item": F.lit(item),
            **{f"value_{basis}": f"{item}_{basis}" for basis in ("c", "q", "ttm")},
            **{f"growth_{horizon}": f"{item}_{horizon}" for horizon in ("qoq", "yoy")},
        }
        for item in REPORTED_INCOME_ITEMS
    )
    return (
        with_flow_columns(items, REPORTED_INCOME_ITEMS, by_calendar=True)
        .withColumns(growth_columns)
        .select(*REPORT_KEY, item_rows)
        .filter(F.col("value_c").isNotNull())
    )


def simple_definitions_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare simple and full definitions of EBITDA, gross debt and net debt per feed report."""
    definitions = {
        "simple": simple_metric_definitions(),
        "full": full_metric_definitions(),
    }
    metric_columns = (
        formulas[metric].alias(f"{metric}_{variant}")
        for metric in definitions["full"]
        for variant, formulas in definitions.items()
    )
    return read_statement_items(spark, data_dir).select(*REPORT_KEY, *metric_columns)


def roic_with_tax_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return on invested capital per feed report, using the actual effective tax rate."""
    return build_reports(
        read_statement_items(spark, data_dir), true_tax_rate=True
    ).select(
        *REPORT_KEY,
        F.col("effective_tax_rate_ttm").alias("tax_rate_ttm"),
        F.expr(INVESTED_CAPITAL_EXPR).alias("invested_capital"),
        ratio("roic_ttm").alias("roic_ttm"),
    )
