"""Test that query results can be recomputed after executor loss."""

from __future__ import annotations

import pytest

from tests.comparison import assert_matches_sql
from tickerloom.plans.catalog import discover_queries, load_reference_sql


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached blocks, as Spark does when an executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "name", ["company_timeline", "entry_correction_roots", "sector_ratios"]
)
def test_multi_step_query_recomputes_after_executor_loss(spark, awkward_dir, name):
    result_df = discover_queries()[name](spark, awkward_dir)
    result_df.collect()
    simulate_executor_loss(spark)
    assert_matches_sql(result_df, load_reference_sql(name), awkward_dir)
