"""Test the distributed operators against Python reference implementations on skewed data."""

from __future__ import annotations

import collections
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from tests.builders import day, create_df
from tests.comparison import assert_rows_equal
from tickerloom import Store
from tickerloom.operators.aggregates import get_latest_per_key
from tickerloom.operators.chains import find_roots
from tickerloom.operators.cleaning import fill_with_mean, fill_with_median
from tickerloom.operators.joins import asof_join, join_with_indicator, salted_join
from tickerloom.operators.medians import compute_mean_and_median
from tickerloom.operators.outliers import clip_outliers
from tickerloom.operators.ranking import add_row_numbers, compute_percentile_ranks
from tickerloom.operators.reshape import (
    normalize_column_names,
    build_pivot_columns,
    stack,
    unstack,
)
from tickerloom.tables import FINANCIAL, INCOME_ITEMS, REPORT_KEY

pytestmark = pytest.mark.usefixtures("many_partitions")


def create_grouped_df(spark, groups):
    rows = [(key, value) for key, values in groups.items() for value in values]
    random.Random(0).shuffle(rows)
    return create_df(spark, "key string, value double", rows)


@pytest.mark.parametrize("sort_limit", [1, 1_000_000])
def test_medians_are_exact(spark, sort_limit):
    rng = random.Random(1)
    groups = {
        None: [rng.gauss(0, 1) for _ in range(3000)],
        "crowded": [1 + rng.random() * 1e-12 for _ in range(501)],
        "ties": [rng.choice([0.0, -0.0, 1.0, 2.0]) for _ in range(100)],
        "far apart": [-1e300, -1e-300, 1e-300, 3e300],
        "one": [7.0, None, math.nan, math.inf],
        "none": [None],
    }
    finite_values = {
        key: [x for x in values if x is not None and math.isfinite(x)]
        for key, values in groups.items()
    }
    assert_rows_equal(
        compute_mean_and_median(
            create_grouped_df(spark, groups), ["key"], "value", sort_limit
        ),
        [
            (
                key,
                len(xs),
                *(
                    (statistics.fmean(xs), statistics.median(xs))
                    if xs
                    else (None, None)
                ),
            )
            for key, xs in finite_values.items()
        ],
    )


def test_imputation_flags_only_filled_rows(spark):
    df = create_df(
        spark, "key string, n bigint", [("a", 0), ("a", 5), ("a", None), (None, None)]
    )
    expected_a = [("a", 0, False), ("a", 5, False), ("a", 2, True)]
    assert_rows_equal(
        fill_with_mean(df, "n", "filled", ["key"]), [*expected_a, (None, None, False)]
    )
    assert_rows_equal(
        fill_with_median(df, "n", "filled"), [*expected_a, (None, 2, True)]
    )


def reference_sigma_clip(values):
    remaining, passes = values, 0
    while True:
        mean, stddev = statistics.mean(remaining), statistics.pstdev(remaining)
        inliers = [x for x in remaining if abs(x - mean) <= 3 * stddev]
        if len(inliers) == len(remaining):
            return len(remaining), len(values) - len(remaining), passes, mean, stddev
        remaining, passes = inliers, passes + 1


def test_clip_outliers_iterates_until_convergence(spark):
    rng = random.Random(2)
    groups = {
        None: [rng.gauss(0, 1) / rng.gauss(0, 1) for _ in range(2000)],
        "one at a time": [0.0] * 20 + [10.0**power for power in range(12)],
        "constant": [0.1] * 30,
        "single": [5.0],
    }
    assert_rows_equal(
        clip_outliers(create_grouped_df(spark, groups), ["key"], "value"),
        [(key, *reference_sigma_clip(values)) for key, values in groups.items()],
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_row_numbers_are_consecutive_across_partitions(spark, keys):
    rng = random.Random(3)
    rows = [
        (n, rng.choice(["hot"] * 6 + ["a", "z", None]), rng.randint(0, 9))
        for n in range(2000)
    ]
    group_counts, expected = collections.Counter(), []
    for row in sorted(rows, key=lambda row: (-row[2], row[0])):
        group = row[1] if keys else "all"
        group_counts[group] += 1
        expected.append((*row, group_counts[group]))
    df = create_df(spark, "id bigint, key string, size int", rows)
    assert_rows_equal(
        add_row_numbers(df, [F.desc("size"), "id"], "place", keys), expected
    )


def test_percentile_ranks_count_ties_as_half(spark):
    rng = random.Random(4)
    columns = [
        [rng.choice([None, 0.0, 0.0, rng.random()]) for _ in range(300)] for _ in "ab"
    ]

    def reference_rank(x, column):
        non_null = [other for other in column if other is not None]
        if x is not None:
            return statistics.fmean(
                (other < x) + (other == x) / 2 for other in non_null
            )
        return None

    rows = list(zip(range(300), *columns))
    assert_rows_equal(
        compute_percentile_ranks(
            create_df(spark, "id int, a double, b double", rows), "id", ["a", "b"]
        ),
        [
            (n, *map(reference_rank, values, columns))
            for n, *values in rows
            if values != [None, None]
        ],
    )


def test_find_roots_handles_any_depth_and_returns_null_for_cycles(spark):
    rng = random.Random(5)
    parents = {n: n - 1 for n in range(700)}
    parents |= {n: 350 for n in range(1000, 1500)}
    parents |= {2000 + n: 2000 + (n + 1) % 37 for n in range(37)}
    parents |= {
        n: rng.choice([None, n, 2000, *range(3000, 3100)]) for n in range(3000, 3100)
    }

    def find_root_and_depth(node):
        for depth in range(len(parents)):
            if parents[node] not in parents:
                return node, depth
            node = parents[node]
        return None, None

    edges_df = create_df(spark, "id bigint, parent bigint", parents.items())
    roots = {node: find_root_and_depth(node) for node in parents}
    tree_sizes = collections.Counter(
        root for root, _ in roots.values() if root is not None
    )
    assert_rows_equal(
        find_roots(edges_df, "id", "parent"),
        [
            (node, root, depth, tree_sizes.get(root))
            for node, (root, depth) in roots.items()
        ],
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, many_partitions):
    keys = ["hot"] * 9000 + ["a", "a", "b", None]
    df = create_df(spark, "id int, key string", enumerate(keys))
    lookup_df = create_df(
        spark, "key string, label string", [("hot", "H"), ("a", "A"), (None, "N")]
    )
    joined_df = salted_join(df, lookup_df, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    assert_rows_equal(
        joined_df.groupBy("key", "label").count(),
        [("hot", "H", 9000), ("a", "A", 2), ("b", None, 1), (None, None, 1)],
    )
    assert (
        max(row["count"] for row in joined_df.groupBy("task").count().collect()) < 1500
    )


def test_get_latest_per_key_preserves_nulls(spark):
    df = create_df(
        spark,
        "key int, line int, x double",
        [(1, 2, None), (1, 1, 5.0), (None, 3, 1.0)],
    )
    assert_rows_equal(
        get_latest_per_key(df, ["key"], "line"), [(1, 2, None), (None, 3, 1.0)]
    )


def test_asof_join_matches_brute_force_search(spark):
    rng = random.Random(6)
    keys = [1, 2, None]
    dates = [None, *(day(f"2025-01-{n:02}") for n in range(1, 20))]
    left = [(key, date) for key in keys for date in dates]
    right = [(rng.choice(keys), rng.choice(dates), serial) for serial in range(30)]

    def find_latest_match(key, date):
        if key is None or date is None:
            return None, None
        candidates = [
            (d, serial) for k, d, serial in right if k == key and d and d <= date
        ]
        return max(candidates, default=(None, None))

    joined_df = asof_join(
        create_df(spark, "key int, date date", left),
        create_df(spark, "key int, since date, serial int", right),
        ["key"],
        "date",
        "since",
        ["serial"],
    )
    assert_rows_equal(joined_df, [(*row, *find_latest_match(*row)) for row in left])


def test_join_with_indicator_labels_source_of_each_row(spark):
    left_df, right_df = (
        create_df(spark, "key int, x int", [(0, None), (key, key)]) for key in (1, 2)
    )
    joined_df = join_with_indicator(left_df, right_df, ["key"], "full")
    assert joined_df.columns == ["key", "x_x", "x_y", "found_in"]
    assert_rows_equal(
        joined_df,
        [
            (0, None, None, "both"),
            (1, 1, None, "left_only"),
            (2, None, 2, "right_only"),
        ],
    )


def test_stack_unstack_round_trip(spark, awkward_dir):
    financial_df = Store(spark, awkward_dir).read(FINANCIAL)
    reshape_args = (REPORT_KEY, "item", INCOME_ITEMS, ["c", "q", "ttm"])
    restored_df = unstack(stack(financial_df, *reshape_args), *reshape_args)
    assert_rows_equal(restored_df, financial_df.select(*restored_df.columns).collect())


def test_pivot_labels_support_quotes_and_backslashes(spark):
    df = create_df(
        spark, "label string, x double", [("it's", 1.0), ("it's", 2.0), ("a\\", 5.0)]
    )
    pivot_columns = build_pivot_columns(
        "label", "x", {"it's": "first", "a\\": "second", "absent": "third"}
    )
    assert_rows_equal(df.agg(*pivot_columns), [(1.5, 5.0, None)])


def test_column_names_are_normalized(spark):
    raw_df = spark.range(1).toDF(" Net\xa0Sales  TL ")
    assert normalize_column_names(raw_df).columns == ["net_sales_tl"]
