"""Validate the significance tests against NumPy, numerical integration and published t-tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import create_df
from tests.comparison import assert_rows_equal, open_duckdb
from tickerloom.functions.distributions import two_sided_p_value
from tickerloom.operators.statistics import (
    fit_linear_regression,
    paired_ttests,
    two_sample_ttests,
)
from tickerloom.plans.research import significance


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_duckdb_query(data_dir, sql):
    with open_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def integrate_p_value(t_stat, dof):
    """Compute a two-sided p-value by Gauss-Legendre quadrature.

    With t = sqrt(dof) * tan(angle), Student's density is proportional to cos(angle)^(dof - 1).
    """
    nodes, weights = np.polynomial.legendre.leggauss(400)

    def integrate_tail(start):
        half_width = (math.pi / 2 - start) / 2
        return half_width * float(
            weights @ np.cos(start + half_width * (nodes + 1)) ** (dof - 1)
        )

    p_value = integrate_tail(math.atan(abs(t_stat) / math.sqrt(dof))) / integrate_tail(
        0
    )
    return p_value if p_value >= 1e-12 else 0.0


def test_p_values_match_published_t_tables(spark):
    cases = [
        (12.706205, 1, 0.05),
        (-2.228139, 10, 0.05),
        (2.749996, 30, 0.01),
        (1.959964, 10**12, 0.05),
        (2.575829, 10**9, 0.01),
        (0.0, 5, 1.0),
        (50.0, 100, 0.0),
        (None, 5, None),
        (1.0, 0, None),
    ]
    cases_df = create_df(spark, "t double, df bigint, printed double", cases)
    for row in cases_df.withColumn(
        "p", two_sided_p_value(F.col("t"), F.col("df"))
    ).collect():
        assert row.p == (row.printed and pytest.approx(row.printed, rel=1e-5))


def test_leverage_return_correlation(spark, data_dir):
    sectors = run_duckdb_query(
        data_dir,
        """SELECT sector, list([gross_debt / assets, net_income_ttm / assets])
           FROM (SELECT *, fixed_assets + current_assets AS assets FROM financial)
           JOIN company USING (company_id)
           WHERE assets > 0 AND gross_debt + net_income_ttm IS NOT NULL GROUP BY ALL""",
    )
    expected = []
    for sector, pairs in sectors:
        n, variables = len(pairs), np.array(pairs).T
        if n < 3 or not np.ptp(variables, axis=1).all():
            expected.append((sector, n, None, None))
            continue
        r = float(np.corrcoef(variables)[0, 1])
        expected.append(
            (sector, n, r, integrate_p_value(r * ((n - 2) / (1 - r * r)) ** 0.5, n - 2))
        )
    assert_rows_equal(
        significance.leverage_return_correlation(spark, data_dir), expected
    )


def test_early_filer_ttests(spark, data_dir):
    ratios = {
        "gross_margin": ("gross_profit_q", "revenue_q"),
        "operating_margin": ("operating_profit_q", "revenue_q"),
        "net_margin": ("net_income_q", "revenue_q"),
        "current_ratio": ("current_assets", "short_term_debt"),
        "debt_to_equity": ("gross_debt", "equity"),
    }
    expected = []
    for measure, (numerator, denominator) in ratios.items():
        rows = run_duckdb_query(
            data_dir,
            f"""SELECT date_of_publish - last_day(make_date(period_year, period_month, 1)) <= 45,
                       {numerator} / {denominator}
                FROM financial WHERE period_month % 3 = 0 AND {denominator} <> 0 AND {numerator} NOTNULL""",
        )
        a, b = (
            np.array([x for is_early, x in rows if bool(is_early) is group])
            for group in (True, False)
        )
        dof = len(a) + len(b) - 2
        pooled_var = (len(a) * a.var() + len(b) * b.var()) / dof
        t_stat = (a.mean() - b.mean()) / math.sqrt(
            pooled_var * (1 / len(a) + 1 / len(b))
        )
        p = integrate_p_value(t_stat, dof)
        expected.append(
            (measure, len(a), len(b), a.mean(), b.mean(), t_stat, dof, p, p <= 0.1)
        )
    significant_fraction = sum(row[-1] for row in expected) / len(expected)
    result_df = significance.early_filer_ttests(spark, data_dir)
    assert_rows_equal(result_df, [(*row, significant_fraction) for row in expected])


def test_seasonal_paired_ttests(spark, data_dir):
    margins = {month: {} for month in (3, 6, 9, 12)}
    for month, company_id, margin in run_duckdb_query(
        data_dir,
        """SELECT period_month, company_id, avg(gross_profit_q / revenue_q) FROM financial
           WHERE period_month % 3 = 0 AND revenue_q > 0 AND gross_profit_q NOTNULL GROUP BY ALL""",
    ):
        margins[month][company_id] = margin
    expected = []
    for month_a, a in margins.items():
        for month_b, b in margins.items():
            diffs = np.array(
                [a[company_id] - b[company_id] for company_id in a.keys() & b.keys()]
            )
            ttest_result = None, None
            if np.ptp(diffs) > 0:
                t_stat = diffs.mean() / (diffs.std(ddof=1) / math.sqrt(len(diffs)))
                ttest_result = t_stat, integrate_p_value(t_stat, len(diffs) - 1)
            expected.append((month_a, month_b, len(diffs), diffs.mean(), *ttest_result))
    assert_rows_equal(significance.seasonal_paired_ttests(spark, data_dir), expected)


def test_linear_regression_handles_degenerate_inputs(spark):
    groups = {
        "line": [(1.0, 6.0), (2.0, 4.0), (3.0, 2.0), (4.0, None)],
        "too few": [(1.0, 1.0), (2.0, 3.0)],
        "constant x": [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0)],
        "constant y": [(1.0, 0.1), (2.0, 0.1), (4.0, 0.1)],
    }
    rows = [(key, *pair) for key, pairs in groups.items() for pair in pairs]
    assert_rows_equal(
        fit_linear_regression(
            create_df(spark, "key string, x double, y double", rows), ["key"], "x", "y"
        ),
        [
            ("line", 3, -2.0, -1.0, 0.0),
            ("too few", 2, None, None, None),
            ("constant x", 3, None, None, None),
            ("constant y", 3, 0.0, None, None),
        ],
    )


def test_ttests_handle_degenerate_inputs(spark):
    rows = [(True, 0.1, 1.0), (True, 0.1, 2.0), (False, 0.3, 3.0), (False, 0.3, None)]
    df = create_df(spark, "side boolean, flat double, sparse double", rows)
    assert_rows_equal(
        two_sample_ttests(df, "side", ["flat", "sparse"]),
        [
            ("flat", 2, 2, 0.1, 0.3, None, None, None),
            ("sparse", 2, 1, 1.5, 3.0, None, None, None),
        ],
    )
    constant_diff_df = create_df(
        spark, "x double, y double", [(1.0, 2.0), (5.0, 6.0), (9.0, None)]
    )
    paired_df = paired_ttests(constant_diff_df, {1: "x", 2: "y"}).filter("a < b")
    assert_rows_equal(paired_df, [(1, 2, 2, -1.0, None, None)])
