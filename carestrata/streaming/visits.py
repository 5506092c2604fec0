"""Streaming jobs that consume raw visits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from carestrata.functions.dates import load_date
from carestrata.functions.measures import amount_sum
from carestrata.plans.staging import STG_VISITS
from carestrata.storage.warehouse import Warehouse
from carestrata.streaming.runner import (
    LARGE_STATE_SETTINGS,
    SMALL_STATE_SETTINGS,
    start_stream,
)

STAGED_VISITS = "staged_visits"
DISTINCT_VISITS = "distinct_visits"
LOAD_MONITOR = "load_monitor"


def start_staging(
    warehouse: Warehouse, raw_visits: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Stage incoming visits and append them to the staging table ``staged_visits``."""
    staged_visits = STG_VISITS.apply(raw_visits)
    table = warehouse.staging.table(STAGED_VISITS)
    table.create_if_missing(staged_visits.schema)
    return start_stream(warehouse, STAGED_VISITS, staged_visits, table.append, every)


def start_dropping_copies(
    warehouse: Warehouse, raw_visits: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate visits into the staging table ``distinct_visits``, no matter how late duplicates arrive.

    Duplicates match on every column except ``created_at``, so corrections are kept. ``dropDuplicates`` would
    send all duplicates of a visit to one task; an aggregation combines them before the shuffle. A visit is
    new if and only if its first and last occurrences arrived in the same batch.
    """
    table = warehouse.staging.table(DISTINCT_VISITS)
    table.create_if_missing(raw_visits.schema)
    new_visits = (
        # In a stream, current_timestamp() is the batch start time, which is stable across replays.
        raw_visits.withColumn("batch_time", current_timestamp())
        .groupBy(*raw_visits.drop("created_at").columns)
        .agg(
            F.min("created_at").alias("created_at"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .select(*raw_visits.columns)
    )
    return start_stream(
        warehouse,
        DISTINCT_VISITS,
        new_visits,
        table.append,
        every,
        "update",
        LARGE_STATE_SETTINGS,
    )


def start_load_monitor(
    warehouse: Warehouse, raw_visits: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the analytics table ``load_monitor``: row, null and bad date counts and total amount per load date."""
    null_count_cols = {
        "null_visit_ids": "visit_id",
        "null_patient_ids": "patient_id",
        "null_amounts": "total_amount",
        "bad_dates": "visit_date",
    }
    daily_metrics = (
        STG_VISITS.apply(raw_visits)
        .groupBy(load_date().alias("load_date"))
        .agg(
            count("*").alias("row_count"),
            *[
                count_if(col(column).isNull()).alias(metric)
                for metric, column in null_count_cols.items()
            ],
            amount_sum().alias("amount_total"),
        )
    )
    table = warehouse.analytics.table(LOAD_MONITOR)
    table.create_if_missing(daily_metrics.schema)

    def write_batch(snapshot_df: DataFrame, batch_id: str) -> bool:
        return table.merge(batch_id, lambda _: snapshot_df)

    return start_stream(
        warehouse,
        LOAD_MONITOR,
        daily_metrics,
        write_batch,
        every,
        "complete",
        SMALL_STATE_SETTINGS,
    )
