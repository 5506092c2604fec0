"""Tests that compare estimated monthly row counts with the final counts after late-arriving data is loaded."""

from datetime import date

import pytest

from carestrata.quality.queries import open_month_estimates
from tests.support import to_multiset, to_tuples


def test_monthly_estimate_is_independent_of_number_of_months_requested(
    spark, small_dir
):
    one_month, three_months, twelve_months = (
        to_multiset(open_month_estimates(spark, small_dir, date(2025, 1, 1), n))
        for n in (1, 3, 12)
    )
    assert one_month < three_months < twelve_months and len(twelve_months) == 12


def test_estimates_predict_final_row_counts(spark, medium_dir):
    estimates = to_tuples(open_month_estimates(spark, medium_dir, date(2025, 1, 1), 6))
    final_counts = dict(
        row[:2]
        for row in to_tuples(
            open_month_estimates(spark, medium_dir, date(2026, 1, 1), 18)
        )
    )
    for month, _, _, estimated_count in estimates:
        assert estimated_count == pytest.approx(final_counts[month], rel=0.03)
    estimate_error, baseline_error = (
        sum(abs(final_counts[row[0]] - row[column_index]) for row in estimates)
        for column_index in (3, 1)
    )
    assert estimate_error < baseline_error / 3
