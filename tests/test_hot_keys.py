"""Test that tasks stay balanced with a third of the rows on one key and AQE skew joins off."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.executed import executed
from tickerloom.finance.names import match_names
from tickerloom.operators.chains import find_roots
from tickerloom.operators.checks import flag_orphans, reconcile
from tickerloom.operators.medians import compute_mean_and_median
from tickerloom.operators.ranking import compute_percentile_ranks

SIZE, THIRD = 30_000, 10_000


def orphans(rows):
    flagged_df = flag_orphans(rows, rows.filter(f"key >= {2 * THIRD}"), "key")
    return flagged_df.groupBy("is_orphan").count(), [(True, 2 * THIRD), (False, THIRD)]


def chains(rows):
    """Link the first third of the rows to row 0 and each later third to the previous third."""
    parent = F.when(F.col("id") > 0, F.greatest(F.col("id") - THIRD, F.lit(0)))
    roots_df = find_roots(rows.withColumn("parent", parent), "id", "parent")
    return roots_df.groupBy("root", "family_size").agg(F.max("depth")), [(0, SIZE, 3)]


def names(rows):
    names_df = rows.selectExpr("id", "concat('Name', key) AS typed")
    company_df = rows.selectExpr(
        "id AS company_id",
        "concat(id, '.IS') AS ticker",
        "concat('Name', id) AS company_name",
    )
    matched_df = match_names(names_df, company_df, "id", "typed")
    return matched_df.agg(
        F.count("company_id"), F.count_if(F.col("company_id") == 0)
    ), [(SIZE, THIRD)]


def ties(rows):
    return compute_percentile_ranks(rows, "id", ["key"]).agg(
        F.min("key"), F.count("key")
    ), [(1 / 6, SIZE)]


def checks(rows):
    reference_df = rows.selectExpr("id", "nullif(key, 0) AS key", "1 AS x")
    reconciled_df = reconcile(
        reference_df, rows.selectExpr("id AS key", "1 AS x"), ["key"], {"x": 0.01}
    )
    return reconciled_df.groupBy("status").count(), [
        ("missing_row", THIRD),
        ("pass", 2 * THIRD),
    ]


@pytest.mark.parametrize("case", [orphans, chains, names, ties, checks])
def test_shuffle_read_skew_is_bounded(spark, set_conf, many_partitions, tmp_path, case):
    set_conf("spark.sql.adaptive.skewJoin.enabled", False)
    set_conf("spark.sql.shuffle.partitions", 16)
    skewed_df = spark.range(SIZE).selectExpr("id", f"if(id < {THIRD}, 0, id) AS key")
    with executed(spark, tmp_path) as run:
        assert_rows_equal(*case(skewed_df))
    stage_reads = run.shuffle_reads.values()
    max_shares = [
        max(task_reads) / sum(task_reads)
        for task_reads in stage_reads
        if sum(task_reads) >= THIRD
    ]
    assert max_shares and max(max_shares) < 0.12


def test_medians_with_high_cardinality_key(spark):
    df = spark.range(36_000).selectExpr("id div 3 AS key", "id AS value")
    expected = [(key, 3, 3.0 * key + 1, 3.0 * key + 1) for key in range(12_000)]
    assert_rows_equal(compute_mean_and_median(df, ["key"], "value"), expected)
