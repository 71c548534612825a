"""Stock screens and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.finance.scores import score_companies
from tickerloom.finance.snapshots import build_company_snapshots
from tickerloom.finance.valuation import multiple
from tickerloom.functions.text import like_ignoring_case
from tickerloom.operators.ranking import add_row_numbers
from tickerloom.plans.inputs import read_tables
from tickerloom.tables import COMPANY, FINANCIAL, PRICE


def value_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return companies with a P/E from 5 to 15 and gross debt below equity, lowest P/E first.

    Banks and property companies are excluded. Holding companies are exempt from the debt filter.
    """
    snapshots = build_company_snapshots(
        *read_tables(spark, data_dir, COMPANY, PRICE, FINANCIAL), "inner"
    )
    is_holding_company = like_ignoring_case("company_name", "%holding%")
    screened = snapshots.withColumn("pe", multiple("pe")).filter(
        F.col("pe").between(5, 15)
        & ~F.col("sector").isin("Banking", "Property")
        & ((F.col("gross_debt") < F.col("equity")) | is_holding_company)
    )
    candidates = screened.select("company_id", "ticker", "sector", "market_cap", "pe")
    return add_row_numbers(
        candidates, ["pe", F.desc("market_cap"), "company_id"], "list_position"
    )


def company_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank actively traded companies on value, quality, growth and safety.

    Scores range from 0 to 100, where 50 is a mid-ranked company. See ``finance.scores`` for the
    metrics and weights.
    """
    return score_companies(*read_tables(spark, data_dir, COMPANY, PRICE, FINANCIAL))
