"""Purge long-inactive patients from the raw tables and the published summary."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.types import DateType, LongType

from carestrata.functions.dates import load_date, parse_date
from carestrata.functions.nulls import present
from carestrata.operators.joins import lookup_join
from carestrata.plans.summary import PATIENT_KEY, SUMMARY
from carestrata.schemas import RAW_TABLES, TEXT, columns
from carestrata.storage.tables import Table
from carestrata.storage.warehouse import Warehouse

PURGE_LOG = "purge_log"
_PURGE_PENDING = "purge_pending"


def get_patient_activity(raw_patients: DataFrame, raw_visits: DataFrame) -> DataFrame:
    """Return ``patient_id`` and ``last_active`` (load date, or visit date if later) for each raw row with an id."""
    patient_activity = raw_patients.select(
        "patient_id", load_date().alias("last_active")
    )
    visit_activity = raw_visits.select(
        "patient_id", greatest(load_date(), parse_date("visit_date"))
    )
    return patient_activity.union(visit_activity).filter(present("patient_id"))


def purge_expired(warehouse: Warehouse, cutoff: date) -> list[str]:
    """Delete all rows for patient ids last active before ``cutoff``. Ids with no activity date are retained.

    Each table is rewritten atomically, and the cutoff and deleted row count are recorded, without ids, in the
    analytics table ``purge_log``. Expired ids are checkpointed during the purge because they could not be derived
    from undated rows after a failure. Rerunning completes an interrupted purge and is otherwise a no-op.

    Previous table versions written through this ``warehouse`` instance are deleted. Returns the paths of superseded
    versions written by other runs, which still contain the purged rows until a retention job deletes them.
    """
    patients, visits = map(warehouse.raw.table, RAW_TABLES)
    pending = warehouse.staging.table(_PURGE_PENDING)
    purge_log = warehouse.analytics.table(PURGE_LOG)
    pending.create_if_missing(columns(patient_id=TEXT, last_active=DateType()))
    purge_log.create_if_missing(
        columns(cutoff=DateType(), table_name=TEXT, removed_rows=LongType())
    )

    activity = get_patient_activity(patients.read(), visits.read()).union(
        pending.read()
    )
    latest_activity = activity.groupBy("patient_id").agg(
        F.max("last_active").alias("last_active")
    )
    pending.replace(latest_activity.filter(col("last_active") < cutoff))
    tables = [
        table
        for table in (warehouse.analytics.table(SUMMARY), patients, visits)
        if table.exists()
    ]
    for table in tables:
        _purge_table(table, pending.read().select("patient_id"), cutoff, purge_log)
    pending.replace(pending.read().limit(0))
    pending.discard_own_versions()
    return [uri for table in (*tables, pending) for uri in table.superseded()]


def _purge_table(
    table: Table, expired_ids: DataFrame, cutoff: date, purge_log: Table
) -> None:
    n_rows = lookup_join(
        table.read().select("patient_id"), expired_ids, PATIENT_KEY, "semi"
    ).count()
    batch_prefix = f"{cutoff}-{table.folder.name}-"
    if n_rows or not any(
        batch_id.startswith(batch_prefix) for batch_id in purge_log.batch_ids()
    ):
        # Log before deleting, keyed by table version, so a deletion is counted exactly once across retries.
        values = lit(cutoff), lit(table.folder.name), lit(n_rows).cast("long")
        purge_log.append(
            table.spark.range(0, 1, 1, 1)
            .select(*values)
            .toDF(*purge_log.read().columns),
            batch_prefix + table.version(),
        )
    if n_rows:
        table.compact(
            lambda df: lookup_join(df, expired_ids, PATIENT_KEY, "anti").select(
                *df.columns
            )
        )
    table.discard_own_versions()
