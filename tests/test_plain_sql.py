"""Compare each query that has an exact result against its reference SQL."""

import re
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from carestrata.catalogue import get_all_queries
from carestrata.plain_sql import plain_sql
from carestrata.session import session_settings
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_tables_equal,
    to_multiset,
    run_reference_sql,
    physical_plan,
    run_sql,
)

STATEMENTS = {
    "source_scan": ("sources", "raw_visits"),
    "raw_table_reload": ("sources", "control_totals"),
    "raw_append": ("sources", "visits_after_append"),
    "load_timestamp_default": ("sources", "patients_after_append"),
    "load_visit_csv_files": ("sources", "csv_file_outcomes"),
    "quarantine_visit_csv_lines": ("sources", "csv_line_outcomes"),
    "load_patient_json_files": ("sources", "json_line_outcomes"),
    "stg_patients": ("plans", "staged_patients"),
    "stg_visits": ("plans", "staged_visits"),
    "fct_patient_summary": ("plans", "patient_summary"),
    "build_and_validate": ("plans", "key_check_report"),
    "load_and_build": ("plans", "patient_summary_after_append"),
    "view_and_table_refresh": ("plans", "model_sizes_by_phase"),
    "model_scan": ("plans", "model_sizes"),
    "materialize_view": ("plans", "staged_patients_after_append"),
    "materialize_table": ("plans", "visit_totals"),
    "check_unique": ("plans", "repeated_summary_ids"),
    "check_not_null": ("plans", "summary_rows_without_id"),
    "patient_visits_left_join": ("plans", "patients_with_visits"),
    "group_by_patient": ("plans", "patient_groups"),
    "visit_count": ("plans", "visits_per_id"),
    "spend_sum": ("plans", "spend_per_id"),
    "latest_visit": ("plans", "latest_date_per_id"),
    "upper_names": ("plans", "upper_cased_names"),
    "full_name_concat": ("plans", "full_names"),
    "null_to_zero": ("plans", "spend_or_zero"),
    "upsert_patients": ("incremental", "merged_patients"),
    "upsert_visits": ("incremental", "merged_visits"),
    "deduplicated_patient_summary": ("incremental", "summary_of_current_rows"),
    "incremental_summary_merge": ("plans", "patient_summary_after_append"),
    "summary_changes": ("incremental", "summary_changes"),
    "backfill_visit_months": ("incremental", "stored_months"),
    "patient_history": ("incremental", "patient_versions"),
    "visits_with_patient_as_loaded": ("incremental", "visits_with_known_patient"),
    "summary_at_past_loads": ("incremental", "past_summaries"),
    "purge_expired_patients": ("retention", "rows_after_purge"),
    "raw_source_checks": ("quality", "source_check_report"),
    "raw_column_profile": ("quality", "column_profile"),
    "try_parse_date": ("quality", "dates_by_format"),
    "unparsed_date_shapes": ("quality", "unparsed_shapes"),
    "implausible_visit_dates": ("quality", "implausible_dates"),
    "orphan_visits": ("quality", "orphans"),
    "spend_reconciliation": ("quality", "reconciliation"),
    "repeated_patient_ids": ("quality", "repeated_patients"),
    "repeated_visit_ids": ("quality", "repeated_visits"),
    "late_visit_lag": ("quality", "load_lag"),
    "open_month_estimates": ("quality", "month_completeness"),
    "daily_load_anomalies": ("quality", "load_anomalies"),
    "diagnosis_spend_rollup": ("reports", "spend_by_diagnosis"),
    "spend_by_age_and_gender": ("reports", "spend_by_demographics"),
    "monthly_visit_trend": ("reports", "monthly_trend"),
    "top_diagnoses_per_month": ("reports", "top_diagnoses"),
    "top_spenders": ("reports", "highest_spend"),
    "spend_concentration": ("reports", "concentration"),
    "latest_visit_details": ("reports", "latest_visits"),
    "overdue_chronic_patients": ("reports", "overdue_chronic"),
    "amount_outliers": ("reports", "outliers"),
    "refund_matching": ("reports", "refunds_with_charges"),
    "patient_timeline": ("journeys", "timeline"),
    "care_episodes": ("journeys", "episodes"),
    "index_visit_windows": ("journeys", "index_periods"),
    "cohort_retention": ("journeys", "retention"),
    "return_rate_by_diagnosis": ("journeys", "return_rates"),
    "diagnosis_transitions": ("journeys", "transitions"),
    "comorbidity_pairs": ("journeys", "comorbidities"),
    "frequent_diagnosis_sets": ("journeys", "diagnosis_sets"),
    "patient_identity_clusters": ("identity", "persons"),
    "similar_patient_names": ("identity", "similar_ids"),
    "export_disclosure_risks": ("sharing", "small_groups"),
}
QUERIES = get_all_queries()
SETTINGS = {"small_dir": {}, "awkward_dir": LARGE_SCALE_SETTINGS, "empty_dir": {}}


@pytest.fixture(scope="module", params=SETTINGS)
def runs(spark, request):
    """Yield the input directory and a future per selected query. The jobs are small, so they run concurrently."""
    data_dir = request.getfixturevalue(request.param)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    query_names = [
        params["name"] for params in selected_params if params["runs"] == request.param
    ]
    with session_settings(spark, SETTINGS[request.param]), ThreadPoolExecutor(
        4
    ) as pool:
        yield data_dir, {
            name: pool.submit(result_of, name, spark, data_dir) for name in query_names
        }


def result_of(name, spark, data_dir):
    result = QUERIES[name](spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", physical_plan(result)
    )
    return result.toArrow()


@pytest.mark.parametrize(
    ("name", "parameters", "default_sql", "changed_sql"),
    [
        (
            "summary_at_past_loads",
            {"dates": [date(year, 1, 1) for year in (2027, 2025, 2026)]},
            "2024-01",
            "2027-01",
        ),
        (
            "purge_expired_patients",
            {"cutoff": date(2025, 6, 1)},
            "2024-01-01",
            "2025-06-01",
        ),
        ("late_visit_lag", {"late_after_days": 1}, "> 30", "> 1"),
        ("daily_load_anomalies", {"factor": 4}, " 2 THEN", " 4 THEN"),
        ("top_diagnoses_per_month", {"places": 2}, "<= 10", "<= 2"),
        ("top_spenders", {"ranks": 330}, "<= 100", "<= 330"),
        (
            "overdue_chronic_patients",
            {"as_of": date(2025, 6, 1)},
            "2026-01-01",
            "2025-06-01",
        ),
        ("amount_outliers", {"factor": 1.5}, "+ 3 * (", "+ 1.5 * ("),
        ("care_episodes", {"quiet_days": 7}, "> 30", "> 7"),
        ("index_visit_windows", {"period_days": 90}, "+ 30", "+ 90"),
        ("return_rate_by_diagnosis", {"days": 3}, "+ 30", "+ 3"),
        ("comorbidity_pairs", {"min_patients": 2}, ">= 5", ">= 2"),
        (
            "frequent_diagnosis_sets",
            {"min_patients": 2, "min_support": 0.02},
            "10, n / 200",
            "2, n / 50",
        ),
        ("similar_patient_names", {"max_edits": 0}, "edits <= 2", "edits <= 0"),
    ],
)
def test_non_default_parameters_match_modified_reference_sql(
    spark, small_dir, name, parameters, default_sql, changed_sql
):
    expected = run_sql(
        small_dir, plain_sql(*STATEMENTS[name]).replace(default_sql, changed_sql)
    )
    assert to_multiset(expected) != to_multiset(
        run_reference_sql(small_dir, *STATEMENTS[name])
    )
    assert_tables_equal(QUERIES[name](spark, small_dir, **parameters), expected)
