"""Test the physical plan properties that determine whether a query scales on a cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.executed import executed
from tickerloom import Store
from tickerloom.finance.ratios import compute_report_ratios
from tickerloom.finance.statements import build_reports
from tickerloom.finance.valuation import compute_daily_multiples
from tickerloom.operators.joins import with_group_values
from tickerloom.plans.catalog import discover_queries
from tickerloom.plans.inputs import read_statement_items
from tickerloom.tables import FINANCIAL, PRICE

QUERIES = discover_queries()

pytestmark = pytest.mark.usefixtures("many_partitions")


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


@pytest.fixture
def plan(spark, awkward_dir, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", 2000)
    return lambda name: get_physical_plan(QUERIES[name](spark, awkward_dir))


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("access_log_records", 0),
        ("clean_manual_entries", 0),
        ("financial_by_basis", 0),
        ("log_tag_counts", 1),
        ("multiples_as_published", 1),
        ("purchase_check_sets", 1),
    ],
)
def test_shuffle_count(plan, name, expected):
    assert count_shuffles(plan(name)) == expected


def test_report_windows_share_one_shuffle_and_one_sort(spark, awkward_dir):
    ratios_plan = get_physical_plan(
        compute_report_ratios(Store(spark, awkward_dir).read(FINANCIAL))
    )
    assert (count_shuffles(ratios_plan), ratios_plan.count("Sort [")) == (1, 1)
    items_df = read_statement_items(spark, awkward_dir)
    items_plan = get_physical_plan(items_df)
    reports_plan = get_physical_plan(build_reports(items_df))
    assert count_shuffles(reports_plan) == count_shuffles(items_plan) + 1
    assert reports_plan.count("Sort [") == items_plan.count("Sort [") + 1


def test_valuation_prunes_price_scan_to_three_columns(spark, awkward_dir):
    store = Store(spark, awkward_dir)
    physical_plan = get_physical_plan(
        compute_daily_multiples(store.read(PRICE), store.read(FINANCIAL))
    )
    assert "struct<company_id:bigint,date:date,market_cap:double>" in physical_plan


def test_sector_leaders_applies_group_limit_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .* 3, Partial", plan("sector_leaders"))


def test_with_group_values_splits_skewed_partition(spark, set_conf):
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(100_000, numPartitions=8).withColumn(
        "key", F.least("id", F.lit(1000))
    )
    joined_df = with_group_values(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    joined_df.toArrow()
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    ("name", "feed", "scans"),
    [
        ("load_prices", "price_feed", 1),
        ("load_prices", "market_cap_feed", 1),
        ("calc_multiples", "price", 2),
    ],
)
def test_large_input_scan_count(
    spark, sample_dir, set_conf, tmp_path, name, feed, scans
):
    set_conf("spark.sql.maxMetadataStringLength", 2000)
    with executed(spark, tmp_path) as run:
        QUERIES[name](spark, sample_dir).count()
    assert sum(f"/{feed}.parquet" in plan for plan in run.all_plans) == scans
