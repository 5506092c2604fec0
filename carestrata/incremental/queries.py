"""Merge and history queries over an input directory. All writes go to a scratch warehouse."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from carestrata.functions.measures import visit_measures
from carestrata.incremental import current
from carestrata.incremental.history import (
    patient_versions,
    build_summaries_as_of,
    join_patients_as_of_load,
)
from carestrata.incremental.months import (
    read_month_partitions,
    refresh_month_partitions,
)
from carestrata.incremental.summary import IncrementalSummary
from carestrata.operators.keyed import diff_snapshots
from carestrata.plans.staging import (
    STG_PATIENTS,
    STG_VISITS,
    staged_patients,
    staged_visits,
)
from carestrata.plans.summary import SUMMARY_KEYS, patient_summary
from carestrata.sources.inputs import read_input, read_next_batches
from carestrata.sources.raw import conform_to_schema, current_load_time
from carestrata.storage.scratch import create_scratch_folder
from carestrata.storage.tables import Table
from carestrata.storage.warehouse import Warehouse

_YEAR_STARTS = (date(2024, 1, 1), date(2025, 1, 1), date(2026, 1, 1))


def upsert_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each patient's current row, upsert the next batch, and return the merged table."""
    table = _create_scratch_table(spark, "current_patients")
    current.store_current_patients(table, read_input(spark, data_dir, "raw_patients"))
    current.merge_patients(table, read_input(spark, data_dir, "new_patients"), "next")
    return table.read()


def upsert_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each visit's latest version, upsert new, resent and corrected visits, and return the merged table."""
    table = _create_scratch_table(spark, "current_visits")
    current.store_current_visits(table, read_input(spark, data_dir, "raw_visits"))
    current.merge_visits(table, read_input(spark, data_dir, "new_visits"), "next")
    return table.read()


def deduplicated_patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and publish a summary built from the current row of each patient and visit."""
    table = _create_scratch_table(spark, "deduplicated_patient_summary")
    raw_patients = read_input(spark, data_dir, "raw_patients")
    raw_visits = read_input(spark, data_dir, "raw_visits")
    current.publish_deduplicated_summary(table, raw_patients, raw_visits)
    return table.read()


def incremental_summary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the summary, then update it incrementally from the next visit and patient batches."""
    new_patients, new_visits = _stage_next_batches(spark, data_dir)
    summary = IncrementalSummary(Warehouse.scratch(spark))
    summary.apply(
        "start", staged_patients(spark, data_dir), staged_visits(spark, data_dir)
    )
    summary.apply("next-visits", visits=new_visits)
    summary.apply("next-patients", patients=new_patients)
    return summary.table.read()


def summary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary rows inserted or updated by the next batches, with their old and new measures."""
    patients = staged_patients(spark, data_dir)
    visits = staged_visits(spark, data_dir)
    new_patients, new_visits = _stage_next_batches(spark, data_dir)
    new_summary = patient_summary(
        patients.unionByName(new_patients), visits.unionByName(new_visits)
    )
    return diff_snapshots(patient_summary(patients, visits), new_summary, SUMMARY_KEYS)


def backfill_visit_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition visits by month, refresh the partitions affected by the next batch, and return monthly measures."""
    folder = create_scratch_folder(spark, "visit-months")
    _, new_visits = _stage_next_batches(spark, data_dir)
    refresh_month_partitions(folder, staged_visits(spark, data_dir), "start")
    refresh_month_partitions(folder, new_visits, "next")
    batch_rows = count_if(col("batch_id") == "next")
    counts = (
        count("*").alias("row_count"),
        batch_rows.alias("batch_rows"),
        (batch_rows > 0).alias("refreshed"),
    )
    return (
        read_month_partitions(folder)
        .groupBy("visit_month")
        .agg(*counts, *visit_measures())
    )


def patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the SCD Type 2 patient history, with one validity period per version."""
    table = _create_scratch_table(spark, "patient_history")
    table.replace(patient_versions(read_input(spark, data_dir, "raw_patients")))
    return table.read()


def visits_with_patient_as_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit once, with the patient attributes as of the visit's load time."""
    visits = read_input(spark, data_dir, "raw_visits").select(
        "visit_id", "patient_id", "total_amount", "created_at"
    )
    return join_patients_as_of_load(visits, read_input(spark, data_dir, "raw_patients"))


def summary_at_past_loads(
    spark: SparkSession, data_dir: str, dates: Sequence[date] = _YEAR_STARTS
) -> DataFrame:
    """Rebuild the summary as of the start of each date."""
    return build_summaries_as_of(
        staged_patients(spark, data_dir), staged_visits(spark, data_dir), dates
    )


def _create_scratch_table(spark: SparkSession, name: str) -> Table:
    return Warehouse.scratch(spark).analytics.table(name)


def _stage_next_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Apply the staging models to the next patient and visit batches, using the current time as the load time."""
    batches = read_next_batches(spark, data_dir)
    load_time = current_load_time(spark)
    return [
        model.apply(conform_to_schema(batches[model.source], model.source, load_time))
        for model in (STG_PATIENTS, STG_VISITS)
    ]
