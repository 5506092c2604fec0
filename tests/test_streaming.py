"""Test each streaming job on edge-case rows in three micro-batches, crashing just before the second is committed."""

import re
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from carestrata.plans.staging import staged_patients
from carestrata.plans.summary import summary_keys
from carestrata.schemas import RAW_TABLES
from carestrata.session import session_settings
from carestrata.streaming import patients, visits
from carestrata.streaming.runner import read_landing_stream
from tests.awkward import make_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_tables_equal,
    to_multiset,
    run_reference_sql,
    physical_plan,
    stop,
    get_parquet_mtimes,
    read_column_from_new_files,
)

TABLES = make_edge_case_tables()


@pytest.fixture
def run_with_crash(spark, warehouse, tmp_path, monkeypatch):
    def write_landing_file(name, batch_index):
        folder = Path(tmp_path, name)
        folder.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(TABLES[name][batch_index::3], RAW_TABLES[name]),
            folder / f"{batch_index}.parquet",
        )

    def run(start_query, table, *sources):
        def process_available_files():
            streams = [
                read_landing_stream(
                    spark, str(tmp_path / name), name, files_per_batch=1
                )
                for name in sources
            ]
            start_query(warehouse, *streams).awaitTermination()

        def crash_after_second_batch(write):
            def wrapper(*args):
                written = write(*args)
                return stop() if len(table.batch_ids()) == 2 else written

            return wrapper

        for name in sources:
            write_landing_file(name, 0)
            write_landing_file(name, 1)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(table, "append", crash_after_second_batch(table.append))
            patch.setattr(table, "merge", crash_after_second_batch(table.merge))
            process_available_files()
        for name in sources:
            write_landing_file(name, 2)
        process_available_files()
        assert len(table.batch_ids()) == 3
        return spark.table(table.name)

    return run


def test_staging_writes_each_row_exactly_once(run_with_crash, warehouse, awkward_dir):
    actual_df = run_with_crash(
        visits.start_staging,
        warehouse.staging.table(visits.STAGED_VISITS),
        "raw_visits",
    )
    assert_tables_equal(
        actual_df, run_reference_sql(awkward_dir, "plans", "staged_visits")
    )


def test_visits_are_deduplicated_across_batches(run_with_crash, warehouse, awkward_dir):
    actual_df = run_with_crash(
        visits.start_dropping_copies,
        warehouse.staging.table(visits.DISTINCT_VISITS),
        "raw_visits",
    )
    assert_tables_equal(
        actual_df.drop("created_at"),
        run_reference_sql(awkward_dir, "streaming", "distinct_visits"),
    )
    assert to_multiset(actual_df) <= to_multiset(TABLES["raw_visits"])


def test_late_arriving_rows_are_counted_under_their_load_date(
    run_with_crash, warehouse, awkward_dir
):
    actual_df = run_with_crash(
        visits.start_load_monitor,
        warehouse.analytics.table(visits.LOAD_MONITOR),
        "raw_visits",
    )
    assert_tables_equal(
        actual_df, run_reference_sql(awkward_dir, "streaming", "counts_per_load_day")
    )


@pytest.mark.usefixtures("at_scale")
def test_streaming_summary_matches_batch_summary(
    run_with_crash, warehouse, awkward_dir
):
    actual_df = run_with_crash(
        patients.start_summary,
        warehouse.analytics.table(patients.LIVE_SUMMARY),
        *RAW_TABLES,
    )
    assert_tables_equal(
        actual_df, run_reference_sql(awkward_dir, "plans", "patient_summary")
    )


@pytest.mark.usefixtures("at_scale")
def test_key_warnings_do_not_depend_on_arrival_order(
    run_with_crash, warehouse, awkward_dir
):
    actual_df = run_with_crash(
        patients.start_key_checks,
        warehouse.analytics.table(patients.KEY_WARNINGS),
        "raw_patients",
    )
    assert_tables_equal(
        actual_df, run_reference_sql(awkward_dir, "streaming", "key_warnings")
    )


def test_key_warnings_plan_uses_partial_window_group_limit_of_two(spark, awkward_dir):
    keys_df = summary_keys(staged_patients(spark, awkward_dir), ["created_at"])
    assert re.search(
        r"WindowGroupLimit .* 2, Partial", physical_plan(patients.key_warnings(keys_df))
    )


@pytest.mark.usefixtures("at_scale")
def test_early_visits_are_resolved_by_load_time_only(
    run_with_crash, warehouse, awkward_dir
):
    actual_df = run_with_crash(
        patients.start_early_visits,
        warehouse.analytics.table(patients.EARLY_VISITS),
        *RAW_TABLES,
    )
    assert_tables_equal(
        actual_df, run_reference_sql(awkward_dir, "streaming", "early_visits")
    )


def test_early_visits_for_hot_key_are_spread_across_partitions(
    spark, warehouse, tmp_path
):
    load_times = [
        datetime(2024, 1, day, hour) for day in range(1, 21) for hour in range(20)
    ]
    hot_key_visits = [
        (f"V{n}", "P0", None, None, None, loaded_at)
        for n, loaded_at in enumerate(load_times)
    ]
    rows_by_source = {
        "raw_visits": [*hot_key_visits, ("W", "P1", None, None, None, load_times[0])],
        "raw_patients": [("P1", None, None, None, None, load_times[1])],
    }
    for name in RAW_TABLES:
        (tmp_path / name).mkdir()
    for name, rows in rows_by_source.items():
        pq.write_table(
            make_arrow_table(rows, RAW_TABLES[name]), tmp_path / name / "rows.parquet"
        )
        streams = [
            read_landing_stream(spark, str(tmp_path / source), source)
            for source in RAW_TABLES
        ]
        patients.start_early_visits(warehouse, *streams).awaitTermination()

    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        early_visits_df = warehouse.analytics.read(patients.EARLY_VISITS)
        assert to_multiset(early_visits_df.select("status")) == {
            ("waiting",): len(hot_key_visits),
            ("resolved",): 1,
        }
        assert (
            max(to_multiset(early_visits_df.select(spark_partition_id())).values())
            < len(hot_key_visits) / 3
        )


@pytest.mark.parametrize(
    "start",
    [patients.start_summary, patients.start_key_checks, patients.start_early_visits],
)
def test_single_patient_batch_writes_only_that_patients_rows(
    spark, warehouse, tmp_path, start
):
    sources = (
        ["raw_patients"] if start is patients.start_key_checks else list(RAW_TABLES)
    )

    def write_and_process_files(tables, file_name):
        for name in tables:
            (tmp_path / name).mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(tables[name], RAW_TABLES[name]),
                tmp_path / name / file_name,
            )
        start(
            warehouse,
            *[
                read_landing_stream(spark, str(tmp_path / name), name)
                for name in sources
            ],
        ).awaitTermination()

    write_and_process_files({name: TABLES[name] for name in sources}, "all.parquet")
    warehouse_mtimes = get_parquet_mtimes(warehouse.root)
    analytics_mtimes = get_parquet_mtimes(warehouse.analytics.folder)
    late_patient_rows = [
        ("P39", name, "x", None, None, datetime(2024, 6, 1)) for name in "ab"
    ]
    write_and_process_files({"raw_patients": late_patient_rows}, "one.parquet")
    assert set(
        read_column_from_new_files(warehouse_mtimes, warehouse.root, "patient_id")
    ) == {"P39"}
    assert read_column_from_new_files(
        analytics_mtimes, warehouse.analytics.folder, "patient_id"
    )
