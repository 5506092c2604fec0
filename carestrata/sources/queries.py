"""Ingestion jobs that load an input directory into a scratch warehouse and return the results read back from it."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct, when

from carestrata.functions.measures import amount_sum, sum_counts
from carestrata.functions.nulls import zero_if_null
from carestrata.schemas import RAW_TABLES, TOTAL_AMOUNT_TYPE
from carestrata.sources.deliveries import patient_json_loader, visit_csv_loader
from carestrata.sources.inputs import read_input, read_next_batches
from carestrata.sources.raw import (
    append_raw,
    register_external_source,
    timestamp_literal,
    read_source,
    reload_raw,
)
from carestrata.sources.records import LOADED
from carestrata.storage.warehouse import Warehouse


def source_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the visits input as an external raw table and read it by name."""
    warehouse = Warehouse.scratch(spark)
    register_external_source(warehouse, data_dir, "raw_visits")
    return read_source(warehouse, "raw_visits")


def raw_table_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both raw tables twice and return their control totals to show that reloading is idempotent."""
    warehouse = Warehouse.scratch(spark)
    for _ in range(2):
        for name in RAW_TABLES:
            reload_raw(
                warehouse, name, read_input(spark, data_dir, name).drop("created_at")
            )
    return reduce(
        DataFrame.unionByName,
        [
            _compute_control_totals(name, read_source(warehouse, name))
            for name in RAW_TABLES
        ],
    )


def raw_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the next visit batch and return all raw rows, flagging those timestamped by this load."""
    return _append_next_batch(spark, data_dir, "raw_visits")


def load_timestamp_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the next patient batch, which has no created_at, and flag the rows defaulted to the load time."""
    return _append_next_batch(spark, data_dir, "raw_patients")


def load_visit_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each visit CSV file atomically and return the outcome per file."""
    loader = visit_csv_loader(Warehouse.scratch(spark))
    loader.load(read_input(spark, data_dir, "visit_lines"), whole_files=True)
    file_totals_df = (
        loader.loaded_rows()
        .groupBy("file_name")
        .agg(count("*").alias("rows"), amount_sum().alias("amount"))
    )
    outcomes_df = loader.outcomes.read().drop("loaded_at")
    return outcomes_df.join(file_totals_df, "file_name", "left").select(
        *outcomes_df.columns,
        zero_if_null("rows").alias("loaded_rows"),
        zero_if_null("amount").alias("loaded_amount"),
    )


def quarantine_visit_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid CSV records, quarantine invalid lines, and return the outcome per line."""
    loader = visit_csv_loader(Warehouse.scratch(spark))
    loader.load(read_input(spark, data_dir, "visit_lines"))
    return loader.line_outcomes().select(
        "file_name",
        "line_no",
        "status",
        "visit_id",
        "patient_id",
        "visit_date",
        "diagnosis_code",
        "total_amount",
    )


def load_patient_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load patient JSON Lines files, quarantine invalid lines, and return the outcome per line."""
    loader = patient_json_loader(Warehouse.scratch(spark))
    loader.load(read_input(spark, data_dir, "patient_lines"))
    uses_load_time = when(
        col("status") == LOADED, col("created_at").eqNullSafe(col("loaded_at"))
    )
    return loader.line_outcomes().select(
        *[
            "file_name",
            "line_no",
            "status",
            "patient_id",
            "first_name",
            "last_name",
            "gender",
            "dob",
        ],
        when(~uses_load_time, col("created_at")).alias("given_created_at"),
        uses_load_time.alias("stamped"),
    )


def _append_next_batch(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    reload_raw(warehouse, table_name, read_input(spark, data_dir, table_name))
    loaded_at = append_raw(
        warehouse, table_name, read_next_batches(spark, data_dir)[table_name]
    )
    uses_load_time = col("created_at").eqNullSafe(timestamp_literal(loaded_at))
    audit_columns = {
        "given_created_at": when(~uses_load_time, col("created_at")),
        "stamped": uses_load_time,
    }
    return (
        read_source(warehouse, table_name).withColumns(audit_columns).drop("created_at")
    )


def _compute_control_totals(table_name: str, df: DataFrame) -> DataFrame:
    """Return one row of control totals for reconciling a load with its source."""
    data_columns = df.drop("created_at").columns
    occurrences = col("count")
    null_cells = reduce(
        add, [col(column).isNull().cast("int") for column in data_columns]
    )
    amount = (
        F.sum(col("total_amount") * occurrences)
        if "total_amount" in data_columns
        else lit(None)
    )
    timestamp_stats_df = df.agg(
        struct(
            count("created_at").alias("stamped_rows"),
            count_distinct("created_at").alias("distinct_stamps"),
        )
    )
    totals_df = (
        df.groupBy(*data_columns)
        .count()
        .select(
            lit(table_name).alias("table_name"),
            sum_counts(occurrences).alias("row_count"),
            count("*").alias("distinct_rows"),
            sum_counts(null_cells * occurrences).alias("null_cells"),
            amount.cast(TOTAL_AMOUNT_TYPE).alias("amount_total"),
        )
    )
    return totals_df.withColumn("stamps", timestamp_stats_df.scalar()).select(
        *totals_df.columns, "stamps.*"
    )
