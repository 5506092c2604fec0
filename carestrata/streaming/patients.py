"""Streaming jobs that consume raw patients, alone or together with raw visits.

A new row can change previously written results, so these jobs persist their state in tables and
update only the patients affected by each micro-batch.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, lit, row_number, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from carestrata.functions.nulls import present
from carestrata.incremental.summary import IncrementalSummary, filter_to_batch_patients
from carestrata.operators.joins import lookup_join
from carestrata.operators.skew import NO_HOT_KEYS
from carestrata.plans.staging import STG_PATIENTS, STG_VISITS
from carestrata.plans.summary import PATIENT_KEY, SUMMARY_KEYS, summary_keys
from carestrata.schemas import TIMESTAMP_NTZ, TEXT, columns
from carestrata.storage.patches import MergeKeySpec, as_inserts, as_deletes, as_upserts
from carestrata.storage.scratch import materialize, scratch_scope
from carestrata.storage.tables import COMPACTION_THRESHOLD, Table
from carestrata.storage.warehouse import Warehouse
from carestrata.streaming.runner import start_paired_stream, start_stream

LIVE_SUMMARY = "live_patient_summary"
KEY_WARNINGS = "key_warnings"
EARLY_VISITS = "early_visits"
# Reads join a table to its patches on its key. Keying by patient alone would send a hot catch-all account to one task.
_EARLY_VISITS_KEY = ("patient_id", "created_at")


def start_summary(
    warehouse: Warehouse,
    raw_patients: DataFrame,
    raw_visits: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally maintain the analytics table ``live_patient_summary`` over all rows received so far."""
    summary = IncrementalSummary(warehouse, LIVE_SUMMARY)

    def write_batch(patients: DataFrame, visits: DataFrame, batch_id: str) -> bool:
        return summary.apply(batch_id, patients, visits)

    staged_streams = STG_PATIENTS.apply(raw_patients), STG_VISITS.apply(
        raw_visits
    ).drop("diagnosis_code", "created_at")
    return start_paired_stream(
        warehouse, LIVE_SUMMARY, *staged_streams, write_batch, every
    )


def start_key_checks(
    warehouse: Warehouse, raw_patients: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the analytics table ``key_warnings``: patient ids that would fail the next build's checks."""
    seen_keys_table = warehouse.staging.table(f"{KEY_WARNINGS}_seen")
    warnings_table = warehouse.analytics.table(KEY_WARNINGS)
    schema = columns(
        patient_id=TEXT,
        check_name=TEXT,
        n_records=LongType(),
        failing_since=TIMESTAMP_NTZ,
    )
    warnings_table.create_if_missing(schema, keying=MergeKeySpec(PATIENT_KEY))

    def write_batch(batch_df: DataFrame, batch_id: str) -> bool:
        seen_keys_table.append(_first_loads(batch_df, SUMMARY_KEYS), batch_id)

        # New rows cannot make a failing id pass, so warnings are upserted and never deleted.
        def build_patch(_: DataFrame) -> DataFrame:
            return as_upserts(
                key_warnings(
                    filter_to_batch_patients(
                        seen_keys_table.read(),
                        seen_keys_table.read(batch_ids=[batch_id]),
                    )
                )
            )

        is_new_batch = warnings_table.patch(batch_id, build_patch)
        if len(seen_keys_table.appended_ids()) >= COMPACTION_THRESHOLD:
            seen_keys_table.compact(lambda df: _first_loads(df, SUMMARY_KEYS))
        return is_new_batch

    keys_df = summary_keys(STG_PATIENTS.apply(raw_patients), ["created_at"])
    return start_stream(warehouse, KEY_WARNINGS, keys_df, write_batch, every)


def start_early_visits(
    warehouse: Warehouse,
    raw_patients: DataFrame,
    raw_visits: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the analytics table ``early_visits``: visits loaded before their patient, ``waiting`` or ``resolved``.

    A patient's first load time can only decrease, so a visit that was not early can never become early.
    Only early visits are stored, and they are re-evaluated when their patient's first load time changes.
    """
    load_cols = ["patient_id", "created_at"]
    patients = raw_patients.select(*load_cols).filter(present(*load_cols))
    visits = raw_visits.select(
        "visit_id", "patient_id", "total_amount", "created_at"
    ).filter(present(*load_cols))
    first_loads_table = warehouse.staging.table(f"{EARLY_VISITS}_first_loads")
    first_loads_table.create_if_missing(
        patients.schema, keying=MergeKeySpec(PATIENT_KEY)
    )
    early_visits_table = warehouse.analytics.table(EARLY_VISITS)
    schema = StructType(
        [*visits.schema, *columns(patient_loaded_at=TIMESTAMP_NTZ, status=TEXT)]
    )
    early_visits_table.create_if_missing(schema, keying=MergeKeySpec(_EARLY_VISITS_KEY))

    def write_batch(
        new_patients: DataFrame, new_visits: DataFrame, batch_id: str
    ) -> bool:
        if batch_id in first_loads_table.batch_ids():
            if batch_id not in early_visits_table.batch_ids():
                raise RuntimeError(
                    f"{first_loads_table.name} has taken batch {batch_id} ahead of {early_visits_table.name}"
                )
            return False
        with scratch_scope():
            load_times = materialize(
                _compute_batch_first_loads(first_loads_table, new_patients, new_visits)
            )
            is_new_batch = early_visits_table.patch(
                batch_id,
                lambda _: _build_early_visits_patch(
                    early_visits_table.read_written(), load_times, new_visits
                ),
            )
            # Commit the load times last so that a batch replayed after an interruption detects the same changes.
            first_loads_table.patch(
                batch_id, lambda _: _build_first_loads_patch(load_times)
            )
        return is_new_batch

    return start_paired_stream(
        warehouse, EARLY_VISITS, patients, visits, write_batch, every
    )


def key_warnings(keys_df: DataFrame) -> DataFrame:
    """Return each failing patient id with its summary row count and the time it started failing.

    ``keys_df`` holds the summary keys and ``created_at``. A null id fails ``not_null`` on its first
    summary row; any other id fails ``unique`` on its second.
    """
    has_id = col("patient_id").isNotNull()
    failure_threshold = when(has_id, 2).otherwise(1)
    summary_rows = _first_loads(keys_df, SUMMARY_KEYS)
    # A constant bound on the rank lets Spark keep only two rows per id in each task before the shuffle.
    load_order_window = Window.partitionBy("patient_id").orderBy(
        asc_nulls_last("created_at")
    )
    first_failures = (
        summary_rows.withColumn("place", row_number().over(load_order_window))
        .filter((col("place") <= 2) & (col("place") == failure_threshold))
        .select("patient_id", "created_at")
    )
    return (
        summary_rows.select("patient_id", lit(1).alias("summary_row"))
        .unionByName(first_failures, allowMissingColumns=True)
        .groupBy(
            "patient_id",
            when(has_id, "unique").otherwise("not_null").alias("check_name"),
        )
        .agg(
            count("summary_row").alias("n_records"),
            F.max("created_at").alias("failing_since"),
        )
        .filter(col("n_records") >= failure_threshold)
    )


def _compute_batch_first_loads(
    first_loads_table: Table, new_patients: DataFrame, new_visits: DataFrame
) -> DataFrame:
    """Return first load times for a batch's registered ids, before (``known_at``) and after (``first_load``) it."""
    load_times = new_patients.withColumn("known_at", lit(None).cast(TIMESTAMP_NTZ))
    if first_loads_table.batch_ids():
        # Populate the batch cache first. Otherwise both sides of the union would scan its files concurrently.
        new_patients.write.format("noop").mode("append").save()
        patient_ids = materialize(
            new_patients.select("patient_id")
            .union(new_visits.select("patient_id"))
            .distinct()
        )
        # A load time is only ever replaced by an earlier one, so the minimum written value is the current one.
        stored_load_times = _lookup_first_loads(
            first_loads_table.read_written(), patient_ids
        )
        load_times = load_times.unionByName(
            stored_load_times.withColumn("known_at", col("created_at"))
        )
    earliest_loads = _first_loads(
        load_times, PATIENT_KEY, F.min("known_at").alias("known_at")
    )
    return earliest_loads.withColumnRenamed("created_at", "first_load")


def _filter_changed_first_loads(load_times: DataFrame) -> DataFrame:
    return load_times.filter(~col("first_load").eqNullSafe(col("known_at")))


def _build_first_loads_patch(load_times: DataFrame) -> DataFrame:
    """Build a patch that upserts the batch's new or changed first load times."""
    return as_upserts(
        _filter_changed_first_loads(load_times).withColumnRenamed(
            "first_load", "created_at"
        ),
        col("known_at").isNull(),
    )


def _build_early_visits_patch(
    stored_visits: DataFrame, load_times: DataFrame, new_visits: DataFrame
) -> DataFrame:
    """Build a patch that inserts new early visits and re-evaluates stored ones whose patient's first load changed."""
    first_load = col("first_load")
    is_early = present("status")
    status = when(first_load.isNull(), "waiting").when(
        first_load > col("created_at"), "resolved"
    )
    status_cols = {"patient_loaded_at": first_load, "status": status}
    incoming_visits = lookup_join(
        new_visits, load_times.drop("known_at"), PATIENT_KEY
    ).withColumns(status_cols)
    # Each load time change rewrites all of the patient's visits, so rows with a previous value are already superseded.
    is_current = col("patient_loaded_at").eqNullSafe(col("known_at"))
    affected_visits = lookup_join(
        stored_visits.drop("status"),
        _filter_changed_first_loads(load_times),
        PATIENT_KEY,
        "inner",
    ).filter(is_current)
    # A delete needs only the key, so null out its other columns.
    non_key_cols = {
        name: when(is_early, col(name))
        for name in stored_visits.columns
        if name not in _EARLY_VISITS_KEY
    }
    reevaluated_visits = affected_visits.withColumns(status_cols).withColumns(
        non_key_cols
    )
    return as_inserts(incoming_visits.filter(is_early)).unionByName(
        as_deletes(reevaluated_visits, stays=is_early), allowMissingColumns=True
    )


def _lookup_first_loads(first_loads: DataFrame, patient_ids: DataFrame) -> DataFrame:
    """Look up stored first loads for materialized, distinct ``patient_ids``. Each id has at most one row per patch."""
    return lookup_join(first_loads, patient_ids, PATIENT_KEY, "semi", hot=NO_HOT_KEYS)


def _first_loads(
    df: DataFrame, keys: tuple[str, ...], *extra_aggs: Column
) -> DataFrame:
    return df.groupBy(*keys).agg(F.min("created_at").alias("created_at"), *extra_aggs)
