from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, spark_partition_id, when

from carestrata.incremental import current
from carestrata.incremental.months import (
    read_month_partitions,
    refresh_month_partitions,
)
from carestrata.incremental.summary import IncrementalSummary, filter_to_batch_patients
from carestrata.operators.checks import ChecksFailed
from carestrata.operators.skew import find_hot_keys
from carestrata.plans.staging import STG_PATIENTS, STG_VISITS
from carestrata.schemas import (
    NEW_PATIENTS,
    NEW_VISITS,
    RAW_PATIENTS,
    RAW_VISITS,
    SchemaMismatchError,
)
from carestrata.session import session_settings
from carestrata.sources.inputs import read_input
from carestrata.storage.folders import Folder
from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_tables_equal,
    to_multiset,
    run_reference_sql,
    make_df,
    physical_plan,
    count_rows_read,
    stop,
    get_parquet_mtimes,
    read_column_from_new_files,
)

TABLES = make_edge_case_tables()


def patients(spark, row_slice):
    return STG_PATIENTS.apply(
        make_df(spark, TABLES["raw_patients"][row_slice], RAW_PATIENTS)
    )


def visits(spark, row_slice):
    return STG_VISITS.apply(make_df(spark, TABLES["raw_visits"][row_slice], RAW_VISITS))


def test_out_of_order_batches_match_full_rebuild(spark, warehouse, awkward_dir):
    summary = IncrementalSummary(warehouse, compact_after=2)
    summary.apply("a", visits=visits(spark, slice(0, None, 3)))
    summary.apply("b", patients(spark, slice(0, -4)), visits(spark, slice(1, None, 3)))
    summary.apply("c", visits=visits(spark, slice(2, None, 3)))
    summary.apply("d", patients=patients(spark, slice(-4, None)))
    assert not summary.apply("a", visits=visits(spark, slice(0, None, 3)))
    assert_tables_equal(
        summary.table.read(), run_reference_sql(awkward_dir, "plans", "patient_summary")
    )


@pytest.mark.usefixtures("at_scale")
def test_shuffle_joins_handle_empty_batches_and_null_duplicate_and_hot_keys(
    spark, warehouse, awkward_dir
):
    summary = IncrementalSummary(warehouse, compact_after=2)
    for batch_number, row_slice in enumerate(
        [slice(0, None, 3), slice(0), slice(1, None, 3), slice(2, None, 3)]
    ):
        summary.apply(
            str(batch_number), patients(spark, row_slice), visits(spark, row_slice)
        )
    assert_tables_equal(
        summary.table.read(), run_reference_sql(awkward_dir, "plans", "patient_summary")
    )


@pytest.mark.usefixtures("at_scale")
def test_batch_scans_stored_totals_once_and_stored_patients_twice(spark, warehouse):
    def make_batch(n_patients):
        patient_ids = [f"P{i}" for i in range(n_patients)]
        return (
            STG_PATIENTS.apply(
                make_df(
                    spark, [(patient_id,) for patient_id in patient_ids], RAW_PATIENTS
                )
            ),
            STG_VISITS.apply(
                make_df(
                    spark, [("V", patient_id) for patient_id in patient_ids], RAW_VISITS
                )
            ),
        )

    summary = IncrementalSummary(warehouse)
    n_stored = 500
    summary.apply("start", *make_batch(n_stored))
    assert (
        2 * n_stored
        <= count_rows_read(spark, lambda: summary.apply("next", *make_batch(1)))
        < 3.1 * n_stored
    )


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("hot_id", ["P0", None])
def test_batch_filter_distributes_known_hot_key_across_partitions(spark, hot_id):
    df = make_df(
        spark,
        [(hot_id, i) for i in range(400)] + [("P1", 0)],
        "patient_id string, n int",
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        filtered_df = filter_to_batch_patients(
            df,
            make_df(spark, [(hot_id,)], "patient_id string"),
            find_hot_keys(df, ["patient_id"]),
        )
        partition_sizes = to_multiset(filtered_df.select(spark_partition_id())).values()
    assert sum(partition_sizes) == 400 and max(partition_sizes) < 400 / 3


def test_interrupted_batch_completes_on_retry(
    spark, warehouse, awkward_dir, monkeypatch
):
    summary = IncrementalSummary(warehouse, compact_after=2)
    summary.apply("a", patients(spark, slice(0, 100)), visits(spark, slice(0, 200)))
    rows_before = to_multiset(summary.table.read())
    interrupted_batch = (
        "b",
        patients(spark, slice(100, None)),
        visits(spark, slice(200, -3)),
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(summary.table, "patch", stop)
        summary.apply(*interrupted_batch)
    assert to_multiset(summary.table.read()) == rows_before

    summary.apply("c", visits=visits(spark, slice(-3, None)))
    assert summary.apply(*interrupted_batch)
    assert_tables_equal(
        summary.table.read(), run_reference_sql(awkward_dir, "plans", "patient_summary")
    )


def test_single_patient_batch_writes_only_affected_rows(spark, warehouse):
    summary = IncrementalSummary(warehouse)
    summary.apply("start", patients(spark, slice(None)), visits(spark, slice(None)))
    mtimes_before = get_parquet_mtimes(warehouse.root)
    summary.apply(
        "visit",
        visits=STG_VISITS.apply(
            make_df(spark, [("V", "QUIET1", "2026-02-01")], RAW_VISITS)
        ),
    )
    assert (
        read_column_from_new_files(mtimes_before, warehouse.root, "patient_id")
        == ["QUIET1"] * 2
    )
    mtimes_before = get_parquet_mtimes(warehouse.root)
    summary.apply(
        "no-id",
        patients=STG_PATIENTS.apply(
            make_df(spark, [(None, "new", "comer")], RAW_PATIENTS)
        ),
    )
    assert (
        read_column_from_new_files(mtimes_before, warehouse.root, "full_name")
        == ["NEW COMER"] * 2
    )


@pytest.mark.parametrize(
    ("store", "merge", "source", "schema", "row"),
    [
        (
            current.store_current_patients,
            current.merge_patients,
            "raw_patients",
            NEW_PATIENTS,
            (0, "QUIET1", "new"),
        ),
        (
            current.store_current_visits,
            current.merge_visits,
            "raw_visits",
            NEW_VISITS,
            (0, "QUIET1", "V0"),
        ),
    ],
)
def test_single_row_merge_writes_one_row_and_reads_without_shuffling_unchanged_rows(
    spark, warehouse, awkward_dir, store, merge, source, schema, row
):
    table = warehouse.analytics.table("current")
    store(table, read_input(spark, awkward_dir, source))
    mtimes_before = get_parquet_mtimes(table.folder)
    n_rows = table.read().count()
    merge(table, make_df(spark, [row], schema), "one")
    assert read_column_from_new_files(mtimes_before, table.folder, "patient_id") == [
        "QUIET1"
    ]
    for df in (table.read(), warehouse.analytics.read("current")):
        assert to_multiset(df.select("action")) == {
            ("updated",): 1,
            ("unchanged",): n_rows - 1,
        }
        assert "SortMergeJoin" not in physical_plan(df)


def test_visit_batch_replay_is_idempotent_including_null_ids(
    spark, warehouse, awkward_dir
):
    table = warehouse.analytics.table("visits")
    batch = read_input(spark, awkward_dir, "new_visits")
    current.store_current_visits(table, read_input(spark, awkward_dir, "raw_visits"))
    assert [current.merge_visits(table, batch, "next") for _ in range(2)] == [
        True,
        False,
    ]
    assert_tables_equal(
        table.read(), run_reference_sql(awkward_dir, "incremental", "merged_visits")
    )


def test_failed_merge_leaves_table_unchanged(spark, warehouse, awkward_dir):
    table = warehouse.analytics.table("visits")
    batch = read_input(spark, awkward_dir, "new_visits")
    current.store_current_visits(table, read_input(spark, awkward_dir, "raw_visits"))
    rows_before = to_multiset(table.read())
    with pytest.raises(SchemaMismatchError):
        current.merge_visits(
            table,
            batch.withColumn("total_amount", col("total_amount").cast("double")),
            "next",
        )
    with pytest.raises(Exception, match="stopped by the test"):
        failing_column = when(
            col("arrival_id") > 50, raise_error("stopped by the test")
        ).otherwise("P1")
        current.merge_visits(
            table, batch.withColumn("patient_id", failing_column), "next"
        )
    assert to_multiset(warehouse.analytics.read("visits")) == rows_before
    assert current.merge_visits(table, batch, "next")


def test_merging_same_patients_with_new_batch_id_leaves_rows_unchanged(
    spark, warehouse, awkward_dir
):
    table = warehouse.analytics.table("patients")
    batch = read_input(spark, awkward_dir, "new_patients")
    current.store_current_patients(
        table, read_input(spark, awkward_dir, "raw_patients")
    )
    for batch_id in ("next", "resent"):
        current.merge_patients(table, batch, batch_id)
    merged_rows = to_multiset(
        run_reference_sql(awkward_dir, "incremental", "merged_patients")
    )
    assert to_multiset(table.read()) == to_multiset(
        (*row[:-1], "unchanged") for row in merged_rows
    )


def test_deduplicated_summary_is_not_published_when_checks_fail(
    spark, warehouse, awkward_dir, monkeypatch
):
    table = warehouse.analytics.table("summary")
    raw_dfs = [
        read_input(spark, awkward_dir, name) for name in ("raw_patients", "raw_visits")
    ]
    current.publish_deduplicated_summary(table, *raw_dfs)
    monkeypatch.setattr(current, "current_patients", lambda df: df)
    with pytest.raises(ChecksFailed):
        current.publish_deduplicated_summary(table, *raw_dfs)
    assert_tables_equal(
        table.read(),
        run_reference_sql(awkward_dir, "incremental", "summary_of_current_rows"),
    )


def test_resumed_backfill_adds_no_duplicates_and_preserves_existing_files(
    spark, tmp_path, monkeypatch
):
    def make_visits(*days):
        return STG_VISITS.apply(
            make_df(spark, [(day, None, day) for day in days], RAW_VISITS)
        )

    def get_mtimes():
        return {
            path: path.stat().st_mtime_ns for path in Path(tmp_path).rglob("*.parquet")
        }

    def rename_once(source, target):
        monkeypatch.setattr(Folder, "rename", stop)
        original_rename(source, target)

    folder = Folder(spark, str(tmp_path))
    original_rename = Folder.rename
    stored_dates = ["2024-01-05", "2024-02-05"]
    late_dates = ["2024-02-06", "2024-03-01", "n/a"]
    refresh_month_partitions(folder, make_visits(*stored_dates), "start")
    mtimes_before = get_mtimes()
    monkeypatch.setattr(Folder, "rename", rename_once)
    with pytest.raises(InterruptedError):
        refresh_month_partitions(folder, make_visits(*late_dates), "late")
    monkeypatch.undo()

    assert len(refresh_month_partitions(folder, make_visits(*late_dates), "late")) == 2
    assert refresh_month_partitions(folder, make_visits(*late_dates), "late") == []
    assert mtimes_before.items() <= get_mtimes().items()
    assert to_multiset(read_month_partitions(folder).select("visit_id")) == to_multiset(
        (day,) for day in stored_dates + late_dates
    )
