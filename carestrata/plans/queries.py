"""Queries that run the models and the build on an input directory, publishing only to a scratch warehouse."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from carestrata.functions.measures import amount_sum
from carestrata.functions.nulls import present, zero_if_null
from carestrata.functions.text import full_name
from carestrata.operators.checks import find_null_rows, find_duplicate_values
from carestrata.plans.build import build, publish_staging, publish_summary
from carestrata.plans.staging import (
    STG_PATIENTS,
    STG_VISITS,
    StagingModel,
    staged_patients,
    staged_visits,
)
from carestrata.plans.summary import (
    SUMMARY,
    patient_groups,
    patient_summary,
    patient_visits,
    registered_ids,
    summarize_inputs,
    visit_totals,
)
from carestrata.schemas import RAW_TABLES, TOTAL_AMOUNT_TYPE
from carestrata.sources.inputs import read_input, read_next_batches
from carestrata.sources.raw import (
    append_batches,
    append_raw,
    register_external_source,
    reload_raw,
    reload_sources,
)
from carestrata.storage.scratch import materialize
from carestrata.storage.warehouse import Warehouse


def stg_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the patient staging view, with names upper-cased and the birth date parsed."""
    return _publish_and_read_view(spark, data_dir, STG_PATIENTS)


def stg_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the visit staging view, with the visit date parsed."""
    return _publish_and_read_view(spark, data_dir, STG_VISITS)


def fct_patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the patient summary table, built from both staging views."""
    warehouse = _create_warehouse_from_inputs(spark, data_dir)
    publish_staging(warehouse)
    publish_summary(warehouse)
    return warehouse.analytics.read(SUMMARY)


def build_and_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full build and return its check report, whether or not the checks pass."""
    return build(_create_warehouse_from_inputs(spark, data_dir), report_only=True)


def load_and_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both raw tables, append the next batches, run the build and checks, and return the stored summary."""
    warehouse = Warehouse.scratch(spark)
    reload_sources(warehouse, data_dir)
    append_batches(warehouse, read_next_batches(spark, data_dir), "next")
    build(warehouse, report_only=True)
    return warehouse.analytics.read(SUMMARY)


def view_and_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model statistics after a build, an append and a rebuild.

    The views reflect appended rows immediately, while the table is stale until the rebuild.
    """
    warehouse = Warehouse.scratch(spark)

    def snapshot_stats(phase: str) -> DataFrame:
        return materialize(
            _compute_model_stats(warehouse).select(lit(phase).alias("phase"), "*")
        )

    reload_sources(warehouse, data_dir)
    publish_staging(warehouse)
    publish_summary(warehouse)
    stats_after_build = snapshot_stats("built")
    append_batches(warehouse, read_next_batches(spark, data_dir), "next")
    stats_after_append = snapshot_stats("appended")
    publish_staging(warehouse)
    publish_summary(warehouse)
    return stats_after_build.unionByName(stats_after_append).unionByName(
        snapshot_stats("rebuilt")
    )


def model_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all three models, then read each by its published name and return its row count and total amount."""
    warehouse = _create_warehouse_from_inputs(spark, data_dir)
    publish_staging(warehouse)
    publish_summary(warehouse)
    return _compute_model_stats(warehouse)


def materialize_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the patient view, append the next batch, and read the view, which includes it without a rebuild."""
    warehouse = Warehouse.scratch(spark)
    reload_raw(warehouse, "raw_patients", read_input(spark, data_dir, "raw_patients"))
    STG_PATIENTS.publish(warehouse)
    append_raw(
        warehouse, "raw_patients", read_next_batches(spark, data_dir)["raw_patients"]
    )
    return warehouse.staging.read(STG_PATIENTS.name).drop("created_at")


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read a table of visit totals per patient id, including unregistered ids."""
    analytics = Warehouse.scratch(spark).analytics
    analytics.table("visit_totals").replace(
        visit_totals(staged_visits(spark, data_dir))
    )
    return analytics.read("visit_totals")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient ids with more than one summary row, which fail the uniqueness check."""
    return find_duplicate_values(summarize_inputs(spark, data_dir), "patient_id")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary rows with a null patient id, which fail the not-null check."""
    # Null ids never join to a visit, but the optimizer cannot infer that, so pass in no visits.
    summary = patient_summary(
        staged_patients(spark, data_dir), staged_visits(spark, data_dir).limit(0)
    )
    return find_null_rows(summary, "patient_id")


def patient_visits_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join staged patients to their visits. A patient row without visits appears once, with nulls."""
    return patient_visits(
        staged_patients(spark, data_dir), staged_visits(spark, data_dir)
    )


def group_by_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each summary group with its patient row count, the factor by which its totals are multiplied."""
    return patient_groups(staged_patients(spark, data_dir))


def visit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null visit ids per patient id."""
    return visit_totals(staged_visits(spark, data_dir)).select(
        "patient_id", "total_visits"
    )


def spend_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact amount billed per patient id, net of refunds, or null if all its amounts are null."""
    visits = staged_visits(spark, data_dir).filter(present("patient_id"))
    return visits.groupBy("patient_id").agg(
        F.sum(col("total_amount").cast(TOTAL_AMOUNT_TYPE)).alias("total_spent")
    )


def latest_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest parsed visit date per patient id."""
    return visit_totals(staged_visits(spark, data_dir)).select(
        "patient_id", "latest_visit_date"
    )


def upper_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient row's raw names alongside the upper-cased staged names."""
    raw_name_cols = {
        "raw_first_name": col("first_name"),
        "raw_last_name": col("last_name"),
    }
    patients = STG_PATIENTS.apply(
        read_input(spark, data_dir, "raw_patients").withColumns(raw_name_cols)
    )
    return patients.select("patient_id", *raw_name_cols, "first_name", "last_name")


def full_name_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged patient row's full name, or null if the first or last name is null."""
    patients = staged_patients(spark, data_dir)
    return patients.select(
        "patient_id", "first_name", "last_name", full_name().alias("full_name")
    )


def null_to_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered patient's nullable amount sum and the reported spend, which defaults to zero."""
    return (
        registered_ids(staged_patients(spark, data_dir))
        .join(
            spend_sum(spark, data_dir).toDF("patient_id", "amount_sum"),
            "patient_id",
            "left",
        )
        .withColumn("total_spent", zero_if_null("amount_sum"))
    )


def _create_warehouse_from_inputs(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    for name in RAW_TABLES:
        register_external_source(warehouse, data_dir, name)
    return warehouse


def _publish_and_read_view(
    spark: SparkSession, data_dir: str, model: StagingModel
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    register_external_source(warehouse, data_dir, model.source)
    model.publish(warehouse)
    return warehouse.staging.read(model.name)


def _compute_model_stats(warehouse: Warehouse) -> DataFrame:
    """Return each published model's materialization type, row count and total amount."""
    models = [
        (warehouse.staging, STG_PATIENTS.name, lit(None).cast(TOTAL_AMOUNT_TYPE)),
        (warehouse.staging, STG_VISITS.name, amount_sum()),
        (warehouse.analytics, SUMMARY, amount_sum("total_spent")),
    ]
    model_stats = []
    for layer, name, amount in models:
        is_view = (
            warehouse.spark.catalog.getTable(layer.qualified(name)).tableType == "VIEW"
        )
        model_stats.append(
            layer.read(name).select(
                lit(name).alias("model"),
                lit("view" if is_view else "table").alias("materialized"),
                count("*").alias("row_count"),
                amount.alias("amount_total"),
            )
        )
    return reduce(DataFrame.unionByName, model_stats)
