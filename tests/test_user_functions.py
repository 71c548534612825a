"""Tests that UDFs receive complete, correct groups regardless of how Spark batches the rows."""

from __future__ import annotations

import collections
import operator
import statistics

import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.builders import day, create_df
from tests.comparison import assert_rows_equal
from tickerloom.operators.user_functions import (
    Reducer,
    apply_groups,
    apply_rows,
    reduce_groups,
    make_batch_function,
    stream_groups,
)

LARGE_ID = 2**53
KEYS = [(LARGE_ID, "a")] * 40 + [
    (LARGE_ID + 1, "a"),
    (LARGE_ID + 1, None),
    (None, None),
    (None, None),
]
GROUP_SIZES = collections.Counter(KEYS)


@pytest.fixture
def rows(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    set_conf("spark.sql.shuffle.partitions", 2)
    return create_df(
        spark, "id bigint, tag string, n int", [(*key, n) for n, key in enumerate(KEYS)]
    )


def test_apply_rows_with_per_row_function(spark):
    df = create_df(
        spark, "id bigint, date date", [(LARGE_ID + 1, day("2025-01-31")), (None, None)]
    )
    batch_fn = make_batch_function(
        lambda row: {"month": row.date.month, "same": row.date}
    )
    result_df = apply_rows(df, batch_fn, "month int, same date", keep=["id"])
    assert_rows_equal(
        result_df, [(LARGE_ID + 1, 1, day("2025-01-31")), (None, None, None)]
    )


def test_udf_can_return_dict_of_columns(rows):
    doubled_df = apply_rows(
        rows, lambda batch: {"twice": 2 * batch["n"]}, "twice int", keep=["n"]
    )
    assert_rows_equal(doubled_df, [(n, 2 * n) for n in range(len(KEYS))])


def test_apply_rows_raises_if_udf_drops_rows(rows):
    with pytest.raises(PythonException, match="rows into 0"):
        apply_rows(rows, lambda batch: batch.head(0), "n int").collect()


def test_apply_groups_passes_complete_groups(rows):
    def get_size_if_duplicated(group):
        return pd.DataFrame({"size": [len(group)] * (len(group) > 1)})

    result_df = apply_groups(rows, ["id", "tag"], get_size_if_duplicated, "size int")
    assert_rows_equal(
        result_df, [(*key, size) for key, size in GROUP_SIZES.items() if size > 1]
    )


@pytest.mark.parametrize("batch_rows", [1, 10_000])
def test_large_integers_keep_precision_in_columns_with_nulls(
    spark, set_conf, batch_rows
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    set_conf("spark.sql.shuffle.partitions", 1)
    values = [(1, LARGE_ID + 1, True), (2, None, None), (3, 7, False)]
    df = create_df(spark, "key int, n bigint, flag boolean", values).coalesce(1)
    schema = "n bigint, flag boolean"
    for batch_fn in (
        lambda batch: batch,
        make_batch_function(lambda row: row._asdict()),
    ):
        assert_rows_equal(apply_rows(df, batch_fn, schema, keep=["key"]), values)
    assert_rows_equal(apply_groups(df, ["key"], lambda group: group, schema), values)
    max_reducer = Reducer(lambda batch: batch["n"].max(), max, lambda n: n, "bigint")
    assert_rows_equal(
        reduce_groups(df, ["key"], {"n": max_reducer}), [row[:2] for row in values]
    )


def test_large_group_is_passed_in_full_or_streamed_in_ordered_batches(spark):
    size = 4_100_000
    df = spark.range(size).selectExpr("0 AS key", f"{size - 1} - id AS n")

    def check_batch_order(batches):
        offset = 0
        for batch in batches:
            yield {
                "in_order": [(batch["n"] == range(offset, offset + len(batch))).all()],
                "rows": [len(batch)],
            }
            offset += len(batch)

    batch_stats_df = stream_groups(
        df, ["key"], check_batch_order, "in_order boolean, rows int", order=["n"]
    )
    assert_rows_equal(
        batch_stats_df.selectExpr("every(in_order)", "sum(rows)", "max(rows)"),
        [(True, size, 10_000)],
    )
    assert_rows_equal(
        apply_groups(df, ["key"], lambda group: {"rows": [len(group)]}, "rows int"),
        [(0, size)],
    )


def test_reducers_support_arbitrary_accumulator_types(rows):
    reducers = {
        "distinct": Reducer(lambda batch: set(batch["n"]), set.union, len, "bigint"),
        "median": Reducer(
            lambda batch: batch["n"].tolist(), operator.add, statistics.median
        ),
    }
    medians = [19.5, 40.0, 41.0, 42.5]
    assert_rows_equal(
        reduce_groups(rows, ["id", "tag"], reducers),
        [
            (*key, size, median)
            for (key, size), median in zip(GROUP_SIZES.items(), medians)
        ],
    )


def test_reduce_groups_supports_global_aggregation_and_nan_keys(rows):
    reducers = {"size": Reducer(len, operator.add, int, "int")}
    assert_rows_equal(reduce_groups(rows, [], reducers), [(len(KEYS),)])
    nan_key_df = reduce_groups(
        rows.withColumn("key", F.sqrt(-1 - F.col("n"))), ["key"], reducers
    )
    assert_rows_equal(nan_key_df.drop("key"), [(len(KEYS),)])


def test_skewed_group_is_reduced_across_multiple_tasks(spark, set_conf):
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(200_000, numPartitions=8).withColumn(
        "key", F.least("id", F.lit(1))
    )

    def count_by_partition(batch):
        return collections.Counter({TaskContext.get().partitionId(): len(batch)})

    reducers = {
        "shares": Reducer(
            count_by_partition,
            lambda a, b: a + b,
            lambda c: [*c.values()],
            "array<int>",
        )
    }
    rows_per_task = (
        reduce_groups(df, ["key"], reducers).orderBy(F.desc("key")).first().shares
    )
    assert sum(rows_per_task) == 199_999
    assert max(rows_per_task) <= 50_000
