"""Tests for the patient summary logic and its build job. All patient records are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException, PySparkException

from carestrata.operators.checks import ChecksFailed, find_null_rows
from carestrata.operators.skew import HOT_KEY_ROWS_CONF
from carestrata.plans.build import build
from carestrata.plans.queries import check_not_null, spend_sum
from carestrata.plans.staging import staged_patients, staged_visits
from carestrata.plans.summary import SUMMARY, patient_summary, summarize_inputs
from carestrata.schemas import RAW_PATIENTS, RAW_VISITS
from carestrata.session import session_settings
from carestrata.sources.raw import append_raw, reload_raw
from carestrata.storage.warehouse import Warehouse
from tests.support import (
    assert_tables_equal,
    to_multiset,
    run_reference_sql,
    with_failing_row,
    make_df,
    physical_plan,
    write_inputs,
)

CLEAN_PATIENTS = [
    ("E1", "ana", "lee", "F", "1990-02-28"),
    ("E2", "bo", "kim", "M", "2000-02-29"),
]
EDGE_CASE_PATIENTS = [
    ("E3", "cy", None, None, "2021-02-29"),
    ("E4", "di", "ng", "F", "1970-01-01"),
    ("E4", "DI", "Ng", "F", "1970-01-01"),
    ("E5", "ed", "oh", "M", "1980-05-05"),
    ("E5", "ed", "oh", "m", "1980-05-05"),
    ("E6", " hal", "", "M", None),
    (None, "fay", "po", "F", "n/a"),
    (None, "gus", "qi", "M", ""),
]
VISITS = [
    ("W1", "E1", "2024-01-10", "D1", Decimal("10.10")),
    ("W2", "E1", "2024-13-01", "D1", Decimal("20.20")),
    (None, "E1", "2024-03-01", "D2", Decimal("5.00")),
    ("W3", "E3", "n/a", None, None),
    ("W4", "E4", "2024-02-02", "D3", Decimal("100.00")),
    ("W5", "E5", "2024-04-04", "D3", Decimal("7.50")),
    ("W6", "E6", "2024-05-05", "D4", Decimal("99999999.99")),
    ("W6", "E6", "2024-05-05", "D4", Decimal("99999999.99")),
    ("W7", "E6", "2024-05-06", "D4", Decimal("-0.98")),
    ("W8", "E9", "2024-06-06", "D5", Decimal("1.00")),
    ("W9", None, "2024-07-07", "D5", Decimal("2.00")),
]
CLEAN_SUMMARY = [
    ("E1", "ANA LEE", "F", date(1990, 2, 28), 2, Decimal("35.30"), date(2024, 3, 1)),
    ("E2", "BO KIM", "M", date(2000, 2, 29), 0, Decimal("0.00"), None),
]
EDGE_CASE_SUMMARY = [
    ("E3", None, None, None, 1, Decimal("0.00"), None),
    ("E4", "DI NG", "F", date(1970, 1, 1), 2, Decimal("200.00"), date(2024, 2, 2)),
    ("E5", "ED OH", "M", date(1980, 5, 5), 1, Decimal("7.50"), date(2024, 4, 4)),
    ("E5", "ED OH", "m", date(1980, 5, 5), 1, Decimal("7.50"), date(2024, 4, 4)),
    ("E6", " HAL ", "M", None, 3, Decimal("199999999.00"), date(2024, 5, 6)),
    (None, "FAY PO", "F", None, 0, Decimal("0.00"), None),
    (None, "GUS QI", "M", None, 0, Decimal("0.00"), None),
]


@pytest.fixture
def loaded(spark, warehouse):
    reload_raw(warehouse, "raw_patients", make_df(spark, CLEAN_PATIENTS, RAW_PATIENTS))
    reload_raw(warehouse, "raw_visits", make_df(spark, VISITS, RAW_VISITS))
    return warehouse


def test_build_is_idempotent_and_passes_checks(loaded):
    for _ in range(2):
        assert to_multiset(build(loaded)) == to_multiset(
            (SUMMARY, "patient_id", check, 0, "pass")
            for check in ("unique", "not_null")
        )
        assert to_multiset(loaded.analytics.read(SUMMARY)) == to_multiset(CLEAN_SUMMARY)


def test_failed_checks_raise_but_leave_table_published(spark, loaded):
    append_raw(loaded, "raw_patients", make_df(spark, EDGE_CASE_PATIENTS, RAW_PATIENTS))
    with pytest.raises(ChecksFailed) as exc_info:
        build(loaded)
    assert {row.check_name: row.failures for row in exc_info.value.failed} == {
        "unique": 1,
        "not_null": 2,
    }
    assert to_multiset(loaded.analytics.read(SUMMARY)) == to_multiset(
        CLEAN_SUMMARY + EDGE_CASE_SUMMARY
    )


def test_failed_write_preserves_existing_table_and_retries_after_one_minute(
    spark, loaded, monkeypatch
):
    build(loaded)
    append_raw(loaded, "raw_patients", make_df(spark, EDGE_CASE_PATIENTS, RAW_PATIENTS))
    sleep_calls = []

    def fake_sleep(seconds):
        sleep_calls.append((seconds, to_multiset(loaded.analytics.read(SUMMARY))))

    def fail_first_attempt(patients, visits):
        summary = patient_summary(patients, visits)
        return summary if sleep_calls else with_failing_row(summary)

    monkeypatch.setattr("carestrata.plans.build.sleep", fake_sleep)
    build(loaded, report_only=True, model=fail_first_attempt)
    assert sleep_calls == [(60, to_multiset(CLEAN_SUMMARY))]
    assert to_multiset(loaded.analytics.read(SUMMARY)) == to_multiset(
        CLEAN_SUMMARY + EDGE_CASE_SUMMARY
    )


def test_build_reads_rows_appended_by_another_session(spark, loaded):
    build(loaded)
    other_warehouse = Warehouse(
        spark.newSession(), loaded.root.uri, *[loaded.raw.schema] * 3
    )
    append_raw(
        other_warehouse,
        "raw_patients",
        make_df(spark, EDGE_CASE_PATIENTS[:1], RAW_PATIENTS),
    )
    build(loaded)
    assert to_multiset(loaded.analytics.read(SUMMARY)) == to_multiset(
        CLEAN_SUMMARY + EDGE_CASE_SUMMARY[:1]
    )


def test_build_fails_when_retries_are_exhausted(loaded):
    attempts = []

    def fail_every_attempt(patients, visits):
        attempts.append(None)
        return with_failing_row(patient_summary(patients, visits))

    with pytest.raises(PySparkException):
        build(loaded, retry_delay_seconds=0, model=fail_every_attempt)
    assert len(attempts) == 2
    assert not loaded.analytics.table(SUMMARY).exists()


def test_nothing_is_published_without_both_sources(spark, warehouse):
    reload_raw(warehouse, "raw_patients", make_df(spark, CLEAN_PATIENTS, RAW_PATIENTS))
    with pytest.raises(AnalysisException, match="raw_visits"):
        build(warehouse, retries=0)
    assert not spark.catalog.tableExists(warehouse.staging.qualified("stg_patients"))


def test_summary_shuffles_each_side_once_with_filter_pushdown_and_column_pruning(
    spark, small_dir
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(
            patient_summary(
                staged_patients(spark, small_dir), staged_visits(spark, small_dir)
            )
        )
    assert plan.count("Exchange hashpartitioning") == 2
    assert "PushedFilters: [IsNotNull(patient_id)]" in plan
    assert not any(term in plan for term in ("diagnosis_code", "created_at", "Python"))


def test_null_ids_bypass_join_when_null_is_the_only_hot_key(spark, tmp_path):
    patients = [(None, "no", f"id {n % 7}") for n in range(60)] + [
        (f"P{n}", "a", "b") for n in range(30)
    ]
    data_dir = write_inputs(
        tmp_path, {"raw_patients": patients, "raw_visits": [("V1", "P1"), ("V2", None)]}
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_KEY_ROWS_CONF: "20"}
    ):
        summary = summarize_inputs(spark, data_dir)
        plan = physical_plan(summary)
        check_plan = physical_plan(check_not_null(spark, data_dir))
        assert_tables_equal(
            summary, run_reference_sql(data_dir, "plans", "patient_summary")
        )
    assert (
        "_salt" not in plan
        and plan.count("Join") == 1
        and plan.count("Exchange hashpartitioning") == 3
    )
    assert "PushedFilters: [IsNull(patient_id)]" in physical_plan(
        find_null_rows(summary, "patient_id")
    )
    assert (
        "PushedFilters: [IsNull(patient_id)]" in check_plan
        and check_plan.count("FileScan") == 1
    )


def test_spend_sum_is_null_for_all_null_amounts_and_zero_for_offsetting_amounts(
    spark, tmp_path
):
    amounts = {
        "none": [None, None],
        "cancel": [Decimal("5.10"), Decimal("-5.10"), None],
    }
    visits = [
        ("V", patient_id, None, None, amount)
        for patient_id in amounts
        for amount in amounts[patient_id]
    ]
    data_dir = write_inputs(tmp_path, {"raw_visits": visits})
    assert to_multiset(spend_sum(spark, data_dir)) == to_multiset(
        [("none", None), ("cancel", Decimal("0.00"))]
    )
