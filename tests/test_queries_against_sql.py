"""Test each catalog query against its reference SQL on sample, edge-case and empty tables.

Query planning dominates the runtime on tables this small, so the comparisons run concurrently and
each test waits for its own result.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables
from tests.comparison import assert_matches_sql
from tests.conftest import LARGE_DATA_CONF
from tests.executed import executed
from tickerloom.plans.catalog import discover_queries, load_reference_sql

QUERIES = discover_queries()
CASES = [
    (tables, name)
    for tables in ("sample", "awkward", "empty")
    for name in QUERIES
    if load_reference_sql(name) or tables != "sample"
]

# Row counts for queries that have no reference SQL and return rows even for empty tables.
FIXED_ROW_COUNTS = {"early_filer_ttests": 5, "seasonal_paired_ttests": 16}


def compare(tables, name, spark, folder):
    spark.sparkContext.setJobDescription(f"{name} on {tables}")
    result_df = QUERIES[name](spark, folder)
    if sql := load_reference_sql(name):
        assert_matches_sql(result_df, sql, folder)
    else:
        assert (
            len(result_df.collect()) == FIXED_ROW_COUNTS.get(name, 0)
            or tables != "empty"
        )


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir, tmp_path_factory):
    empty_dir = write_tables(
        tmp_path_factory.mktemp("empty"),
        dict.fromkeys(generate_edge_case_tables(0), []),
    )
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}
    sessions = {tables: spark.newSession() for tables in data_dirs}
    for key, value in LARGE_DATA_CONF.items():
        sessions["awkward"].conf.set(key, value)
    sessions["awkward"].conf.set("spark.sql.maxMetadataStringLength", 2000)

    selected_cases = {
        (
            item.callspec.params.get("tables", "awkward"),
            item.callspec.params["name"],
        ): None
        for item in request.session.items
        if item.path == request.path
    }
    with executed(spark, tmp_path_factory.mktemp("events")) as run, ThreadPoolExecutor(
        6
    ) as pool:
        futures = {
            (tables, name): pool.submit(
                compare, tables, name, sessions[tables], data_dirs[tables]
            )
            for tables, name in selected_cases
        }
    return futures, run.plans


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query(comparisons, tables, name):
    futures, _ = comparisons
    futures[tables, name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_plans_avoid_cross_joins_python_udfs_and_unbounded_broadcasts(
    comparisons, name
):
    _, plans = comparisons
    query_plans = plans[f"{name} on awkward"]
    plan_text = "".join(query_plans)
    assert (
        query_plans
        and "CartesianProduct" not in plan_text
        and "NestedLoopJoin" not in plan_text
    )
    assert bool(
        re.search("EvalPython|MapInArrow|InPandas", plan_text)
    ) == name.startswith("custom_")
    for plan in query_plans:
        if "BroadcastExchange" in plan:
            assert name == "market_beta" or re.search("statement_labels|_slice", plan)
