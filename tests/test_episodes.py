"""Tests for episodes of care, with and without hot keys. All records are synthetic."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from carestrata.journeys.queries import care_episodes
from carestrata.operators.skew import HOT_KEY_ROWS_CONF
from carestrata.session import session_settings
from tests.support import (
    assert_tables_equal,
    to_multiset,
    run_reference_sql,
    physical_plan,
    count_shuffled_rows,
    write_inputs,
)


def visit(patient_id, day_offset, visit_id="V", amount=Decimal("2.50")):
    return (
        visit_id,
        patient_id,
        str(date(2024, 1, 1) + timedelta(day_offset)),
        None,
        amount,
    )


def test_unskewed_visits_are_shuffled_and_sorted_once(spark, tmp_path):
    visits = [visit(f"P{i}", day) for i in range(20) for day in range(0, 200, 20)]
    episodes = care_episodes(spark, write_inputs(tmp_path, {"raw_visits": visits}))
    assert physical_plan(episodes).count("Sort [") == 1
    assert count_shuffled_rows(spark, episodes.collect) == len(visits)


def test_hot_key_visits_are_preaggregated_by_day_before_partitioning_by_patient(
    spark, tmp_path
):
    visits = [visit("P0", day) for day in (0, 30, 61)] * 4000 + [
        visit(f"P{i}", 0) for i in range(1, 11)
    ]
    data_dir = write_inputs(tmp_path, {"raw_visits": visits})
    episodes = care_episodes(spark, data_dir)
    assert count_shuffled_rows(spark, episodes.collect) == 2 * 3 + 10
    assert_tables_equal(episodes, run_reference_sql(data_dir, "journeys", "episodes"))


@pytest.mark.parametrize(
    "hot_rows", ["1", "5", "100"], ids=["all hot", "one hot", "none hot"]
)
def test_null_duplicate_and_undated_visits_match_reference_at_any_hot_key_threshold(
    spark, tmp_path, hot_rows
):
    visits = [
        visit("P1", 0),
        visit("P1", 0, None),
        visit("P1", 30, ""),
        visit("P1", 61, None, None),
        visit("", 0),
    ]
    visits += [visit(None, 0), ("V", "P1", "2024-02-30"), ("V", "P2", None)]
    data_dir = write_inputs(tmp_path, {"raw_visits": visits * 2})
    with session_settings(spark, {HOT_KEY_ROWS_CONF: hot_rows}):
        assert_tables_equal(
            care_episodes(spark, data_dir),
            run_reference_sql(data_dir, "journeys", "episodes"),
        )


@pytest.mark.parametrize("quiet_days", [0, -1])
def test_same_day_visits_share_an_episode_regardless_of_inactivity_gap(
    spark, tmp_path, quiet_days
):
    data_dir = write_inputs(
        tmp_path, {"raw_visits": [visit("P1", 0), visit("P1", 0), visit("P1", 1)]}
    )
    episodes = care_episodes(spark, data_dir, quiet_days)
    assert to_multiset(
        episodes.select("episode_no", "visit_days", "total_visits")
    ) == to_multiset([(1, 1, 2), (2, 1, 1)])
