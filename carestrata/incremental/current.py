"""Current-state patient and visit tables, maintained by batch upserts.

Ties in load time are broken by the raw values, so deduplication never depends on row order. A merge writes
only the rows that it inserts or updates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from carestrata.functions.nulls import present
from carestrata.operators.checks import require_checks_passed
from carestrata.operators.keyed import filter_effective_changes, max_row_per_key
from carestrata.plans.staging import STG_PATIENTS, STG_VISITS
from carestrata.plans.summary import check_summary_key, patient_summary
from carestrata.schemas import verify_schema
from carestrata.storage.patches import MergeKeySpec, as_inserts, as_upserts
from carestrata.storage.tables import Table

PATIENT_ATTRIBUTES = ("first_name", "last_name", "gender", "dob")
VISIT_ATTRIBUTES = ("patient_id", "visit_date", "diagnosis_code", "total_amount")
_VISIT_PRECEDENCE = (
    "created_at",
    "total_amount",
    "patient_id",
    "visit_date",
    "diagnosis_code",
)
_UNCHANGED_DEFAULTS = {"action": "'unchanged'"}


def current_patients(raw_patients: DataFrame) -> DataFrame:
    """Return the most recently loaded raw row for each non-null patient id."""
    return max_row_per_key(
        raw_patients.filter(present("patient_id")),
        ["patient_id"],
        ["created_at", *PATIENT_ATTRIBUTES],
    )


def current_visits(raw_visits: DataFrame) -> DataFrame:
    """Return the most recently loaded raw row for each visit id, plus all rows with a null or empty id."""
    latest = max_row_per_key(
        raw_visits.filter(_has_visit_id()), ["visit_id"], _VISIT_PRECEDENCE
    )
    return latest.unionByName(raw_visits.filter(~_has_visit_id()))


def get_latest_batch_patients(new_patients: DataFrame) -> DataFrame:
    """Return the row with the highest ``arrival_id`` for each non-null patient id in a batch."""
    return max_row_per_key(
        new_patients.filter(present("patient_id")), ["patient_id"], ["arrival_id"]
    )


def store_current_patients(table: Table, raw_patients: DataFrame) -> None:
    """Create or overwrite the target table for :func:`merge_patients`."""
    patients = current_patients(raw_patients).select(
        "patient_id", *PATIENT_ATTRIBUTES, _inserted()
    )
    table.replace(patients, keying=MergeKeySpec(["patient_id"], _UNCHANGED_DEFAULTS))


def store_current_visits(table: Table, raw_visits: DataFrame) -> None:
    """Create or overwrite the target table for :func:`merge_visits`."""
    visits = current_visits(raw_visits).select(
        "visit_id", *VISIT_ATTRIBUTES, _inserted()
    )
    table.replace(visits, keying=MergeKeySpec(["visit_id"], _UNCHANGED_DEFAULTS))


def merge_patients(table: Table, batch: DataFrame, batch_id: str) -> bool:
    """Upsert a batch idempotently, keeping the latest arrival per id. Rows with a null id are dropped.

    The table's ``action`` column records what the latest merge did to each row.
    """
    verify_schema("new_patients", batch.schema)
    return table.patch(
        batch_id,
        lambda target: _upsert(
            target, get_latest_batch_patients(batch), "patient_id", PATIENT_ATTRIBUTES
        ),
    )


def merge_visits(table: Table, batch: DataFrame, batch_id: str) -> bool:
    """Upsert a batch like :func:`merge_patients`, but always insert visits with a null or empty id."""
    verify_schema("new_visits", batch.schema)
    changes = max_row_per_key(
        batch.filter(_has_visit_id()), ["visit_id"], ["arrival_id"]
    )
    unkeyed_inserts = as_inserts(
        batch.filter(~_has_visit_id()).select(
            "visit_id", *VISIT_ATTRIBUTES, _inserted()
        )
    )
    return table.patch(
        batch_id,
        lambda target: _upsert(target, changes, "visit_id", VISIT_ATTRIBUTES).union(
            unkeyed_inserts
        ),
    )


def publish_deduplicated_summary(
    table: Table, raw_patients: DataFrame, raw_visits: DataFrame
) -> None:
    """Summarize deduplicated patients and visits, and publish the result only if both key checks pass."""
    patients = STG_PATIENTS.apply(current_patients(raw_patients))
    summary = patient_summary(patients, STG_VISITS.apply(current_visits(raw_visits)))
    table.replace(
        summary,
        audit=lambda written_df: require_checks_passed(
            check_summary_key(table.folder.name, written_df)
        ),
    )


def _has_visit_id() -> Column:
    return col("visit_id").isNotNull() & (col("visit_id") != "")


def _upsert(
    target: DataFrame, changes: DataFrame, key: str, attribute_cols: tuple[str, ...]
) -> DataFrame:
    return as_upserts(
        filter_effective_changes(target, changes, key, attribute_cols),
        is_new=col("action") == "inserted",
    )


def _inserted() -> Column:
    return lit("inserted").alias("action")
