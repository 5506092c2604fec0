"""Tests that compare approximate aggregations with exact results."""

import math
from fractions import Fraction

import pytest

from carestrata.estimates import queries
from tests.support import run_reference_sql, physical_plan, to_tuples


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(estimated, exact, n_exact_columns):
    estimates, counts = (
        {row[:n_exact_columns]: row[n_exact_columns:] for row in rows}
        for rows in (estimated, exact)
    )
    assert len(estimated) == len(exact) and estimates.keys() == counts.keys()
    for key in counts:
        assert estimates[key] == pytest.approx(counts[key], rel=0.04, abs=1), key


def test_approx_distinct_patients(spark, data_dir):
    exact = to_tuples(
        run_reference_sql(data_dir, "estimates", "exact_distinct_patients")
    )
    assert_close_counts(
        to_tuples(queries.approx_distinct_patients(spark, data_dir)), exact, 4
    )


def test_approx_active_patients(spark, data_dir):
    exact = to_tuples(run_reference_sql(data_dir, "estimates", "exact_active_patients"))
    assert_close_counts(
        to_tuples(queries.approx_active_patients(spark, data_dir)), exact, 2
    )


def test_approx_amount_quantiles(spark, data_dir):
    amounts_by_group = {
        row[:2]: row[2]
        for row in to_tuples(run_reference_sql(data_dir, "estimates", "sorted_amounts"))
    }
    result = queries.approx_amount_quantiles(spark, data_dir)
    assert "SinglePartition" not in physical_plan(result)
    actual_rows = to_tuples(result)
    assert len(actual_rows) == len(amounts_by_group)
    for breakdown, code, n, min_amount, *estimates, max_amount in actual_rows:
        amounts = amounts_by_group[breakdown, code]
        assert (n, min_amount, max_amount) == (
            len(amounts),
            min(amounts, default=None),
            max(amounts, default=None),
        )
        for percentile, estimate in zip((50, 90, 99), estimates):
            rank = Fraction(percentile * n, 100)
            tolerance = Fraction(n, 1000) + 1
            allowed = amounts[
                max(math.ceil(rank - tolerance), 1) - 1 : math.floor(rank + tolerance)
            ]
            assert estimate in (allowed or [None])


def test_approx_heavy_hitters(spark, data_dir):
    exact = {
        row[:2]: row[2:]
        for row in to_tuples(
            run_reference_sql(data_dir, "estimates", "exact_value_counts")
        )
    }
    estimated = {
        row[:2]: row[2:]
        for row in to_tuples(queries.approx_heavy_values(spark, data_dir))
    }
    assert {
        key for key, (count, n) in exact.items() if count > n / 500
    } <= estimated.keys()
    for key, (estimate, n_rows) in estimated.items():
        count, n = exact[key]
        assert n_rows == n and count >= n / 1000 and abs(estimate - count) <= n / 1000
